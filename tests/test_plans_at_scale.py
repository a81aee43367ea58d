"""What keeps plans fit for large stores: ranks without a gathering of equal values, and intermediates that go."""

import gc
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cratedig import jobs
from cratedig.functions import ranking
from cratedig.sources import tables


@pytest.mark.parametrize("dense", [True, False])
def test_ranks_over_a_whole_table_equal_a_plain_rank(spark, dense):
    # Two thirds of the values are equal, some are missing and the rest are spread.
    rows = spark.range(20_000).selectExpr("id", "CAST(CASE WHEN id % 3 > 0 THEN 500 WHEN id % 10 = 0 THEN NULL ELSE pmod(hash(id), 3000) END AS DECIMAL(18,2)) AS sales")
    rank = F.dense_rank() if dense else F.rank()
    want = rows.withColumn("place", rank.over(Window.orderBy(F.col("sales").desc())).cast("int"))
    got = ranking.global_rank(rows, "sales", "place", dense=dense)
    assert got.columns == ["id", "sales", "place"] and got.count() == 20_000
    assert got.exceptAll(want).count() == 0
    assert ranking.global_rank(rows.limit(0), "sales", "place").count() == 0


def test_equal_values_are_not_shuffled_together(spark):
    rows = spark.range(1000).selectExpr("id", "1 AS sales")
    plan = ranking.global_rank(rows, "sales", "place")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


@pytest.mark.parametrize("report", ["country_sales_rank", "entry_city_per_country"])
def test_home_counts_do_not_copy_lines(spark, sf0001, report):
    plan = getattr(jobs, report)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan


def test_tracks_of_homes_are_only_counted_for_who_uses_them(spark, sf0001):
    plan = jobs.entry_city_per_country(spark, sf0001).select("country", "city")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [invoice_line_id") == 1


def test_sums_per_invoice_need_no_shuffle_after_the_sales_join(spark, sf0001):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)
    try:
        per_invoice = jobs.track_invoice_details(spark, sf0001).groupBy("invoice_id").count()
        plan = per_invoice._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert plan.count("Exchange hashpartitioning") == 4  # two for each of the two joins


def test_inactive_customers_need_the_sales_once(spark, sf0001):
    report = jobs.inactive_customers(spark, sf0001)
    report.collect()
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan or "ReusedSubquery" in plan


def test_checkpoints_go_when_no_longer_needed(spark):
    tables.checkpoint_folder(spark)
    rows = spark.range(10).checkpoint()
    folder = spark.sparkContext.getCheckpointDir()

    def kept():
        files, target = tables._file_system(spark, folder)
        return len(files.listStatus(target))

    before = kept()
    assert rows.count() == 10
    del rows
    for _ in range(20):
        gc.collect()
        spark._jvm.System.gc()
        if kept() < before:
            return
        time.sleep(0.5)
    pytest.fail("the checkpoint is still there")
