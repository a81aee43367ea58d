"""Ranking helpers.

Top-k filters are written as a rank window followed by a filter on the rank
column; Spark then inserts a partial ``WindowGroupLimit`` before the shuffle,
so each task forwards only its own top rows (with ties) and the final window
sees a few rows per group.

A rank over a whole table without a cut-off cannot use that trick. For those,
:func:`global_rank` counts the rows of each distinct value, adds up the counts
of greater values over range-partitioned values, and gives every row the rank
of its value. Equal values are counted where they lie and never meet in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratedig.sources.tables import checkpoint_folder


def top_with_ties(df: DataFrame, order: list[Column], n: int, rank_col: str,
                  partition_by: list[str] | None = None, dense: bool = False) -> DataFrame:
    """Rows whose rank (with gaps, or dense) is at most ``n``; ties at the cut are kept."""
    w = Window.partitionBy(*(partition_by or [])).orderBy(*order)
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(rank_col, fn.over(w).cast("int")).where(F.col(rank_col) <= n)


# A value held by more than one in so many rows is frequent. There are at most so many of them.
FREQUENT = 1000


def global_rank(df: DataFrame, value: str, rank_col: str, dense: bool = False) -> DataFrame:
    """Rank every row by ``value`` descending over the whole frame, distributed; NULL ranks last.

    The rows are checkpointed, so what they come from runs once.
    """
    checkpoint_folder(df.sparkSession)
    rows = df.checkpoint()
    # The range partitions of the distinct values are checkpointed too: both sums below must see the same.
    values = rows.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    values = values.repartitionByRange(F.col("_value").desc()).withColumn("_part", F.spark_partition_id()).checkpoint()
    step = F.lit(1) if dense else F.col("_rows")
    greater = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = values.groupBy("_part").agg(F.sum(step).alias("_step"))
    parts = parts.select("_part", F.coalesce(F.sum("_step").over(greater.orderBy("_part")), F.lit(0)).alias("_before"))
    in_part = F.coalesce(F.sum(step).over(greater.partitionBy("_part").orderBy(F.col("_value").desc())), F.lit(0))
    ranks = values.withColumn("_in_part", in_part).join(F.broadcast(parts), "_part").select(
        "_value", "_rows", (F.col("_before") + F.col("_in_part") + 1).cast("int").alias(rank_col)
    )
    # Rows of frequent values stay where they are; the others meet their value's rank.
    frequent = F.col("_rows") * FREQUENT > values.agg(F.sum("_rows")).scalar()
    same = F.col(value).eqNullSafe(F.col("_value"))
    few, rest = F.broadcast(ranks.where(frequent)), ranks.where(~frequent)
    return rows.join(few, same).unionByName(rows.join(few, same, "left_anti").join(rest, same)).drop("_value", "_rows")
