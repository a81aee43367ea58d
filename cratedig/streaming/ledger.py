"""Tables that micro-batches add to exactly once, or merge into by key.

A stream that must ignore repeated deliveries, however late, would need every key it ever saw in its state.
These tables keep the keys in storage instead, in parts. A batch only reads the parts that its own keys fall
into, and ids that grow over time fall into few. A batch that is replayed after a stop gives the same rows and
replaces what it wrote before, so nothing is lost and nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from cratedig.sources.tables import is_complete

# Ids of one part; a part of the sales fact then takes a few hundred megabytes.
IDS_PER_PART = 5_000_000
# Ids that are merged in one task, some megabytes of the sales fact.
IDS_PER_TASK = 100_000


def id_range(column: str) -> Column:
    """The part that an id falls into."""
    return F.expr(f"`{column}` div {IDS_PER_PART}")


def run_batches(stream: DataFrame, checkpoint: str, name: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Hand everything that has arrived to ``handle``, batch by batch, and remember how far it got."""
    def handled(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    query = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handled).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _write_parts(rows: DataFrame, path: str, *parts: str) -> None:
    """Write the rows, replacing the parts that they belong to and no others."""
    rows.hint("rebalance", parts[0]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def _read(rows: DataFrame, path: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _touched(rows: DataFrame) -> Column:
    """Whether a stored part is one of those that the rows fall into; a batch has few."""
    return F.col("part").isin([r.part for r in rows.select("part").distinct().collect()])


def add_new(rows: DataFrame, keys: list[str], part: Column, path: str, batch_id: int) -> DataFrame:
    """Store one row for each key that no earlier batch brought, and return these rows.

    ``part`` must follow from the keys. Every batch of a stream must call this, also without rows.
    """
    rows = rows.withColumns({"part": part, "batch": F.lit(batch_id).cast("long")}).dropDuplicates(["part", *keys])
    if batch_id:
        earlier = _read(rows, path).where(_touched(rows) & (F.col("batch") < batch_id))
        rows = rows.join(earlier.select("part", *keys), ["part", *keys], "left_anti")
    _write_parts(rows, path, "part", "batch")
    return _read(rows, path).where(F.col("batch") == batch_id).drop("part", "batch")


def merge(rows: DataFrame, key: str, path: str, batch_id: int) -> None:
    """Put the rows in a table that holds each key once; a row replaces the one that had its key.

    The touched parts are first written in full beside the table. A stop while they replace the old parts then
    loses nothing, since the replayed batch finds them there. The first batch has nothing to lose and goes straight in.

    Rows are moved once, by ranges of ids, which both finds repeated keys and keeps parts in few files.
    """
    beside = f"{path}-merging"
    few = F.expr(f"`{key}` div {IDS_PER_TASK}")
    merged = rows.withColumns({"part": id_range(key), "few": few}).repartition("few").dropDuplicates(["part", "few", key]).drop("few")
    if not batch_id:
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)
        return
    merged = merged.withColumn("batch", F.lit(batch_id).cast("long"))
    written = is_complete(rows.sparkSession, beside) and _read(merged, beside).where(F.col("batch") == batch_id).limit(1).count()
    if not written:
        old = merged.sparkSession.read.schema(StructType([f for f in merged.schema if f.name != "batch"])).parquet(path)
        kept = old.where(_touched(merged)).join(merged.select(key), key, "left_anti")
        merged.unionByName(kept.withColumn("batch", F.lit(batch_id).cast(LongType()))).write.mode("overwrite").parquet(beside)
    _write_parts(_read(merged, beside).drop("batch"), path, "part")
