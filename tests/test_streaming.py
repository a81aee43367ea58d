"""Streaming jobs: results equal the batch answer over everything delivered, across batches and restarts."""

import datetime as dt
import itertools
import os
import time

import pytest
from pyspark.sql import functions as F

from cratedig.streaming import ledger, sales_stream
from cratedig.sources.tables import table_path

import compare

_start = int(time.time())


@pytest.fixture(scope="module")
def arrivals(spark, data_root, tmp_path_factory):
    """Invoice lines and invoices of the small store, split into files that arrive in date order.

    The third line file also re-delivers copies of lines from the end of the
    second one (repeated deliveries), dated well within the accepted lateness.
    """
    folder = str(data_root / "sf0.001")
    root = tmp_path_factory.mktemp("arrivals")
    lines = spark.read.parquet(table_path(folder, "invoice_line"))
    invoice = spark.read.parquet(table_path(folder, "invoice"))
    dated = lines.join(invoice.select("invoice_id", "invoice_date"), "invoice_id", "left")
    cut1, cut2 = "2018-01-01", "2020-01-01"
    parts = {
        "a": dated.where(F.col("invoice_date").isNull() | (F.col("invoice_date") < cut1)),
        "b": dated.where((F.col("invoice_date") >= cut1) & (F.col("invoice_date") < cut2)),
        "c": dated.where(F.col("invoice_date") >= cut2).unionByName(
            dated.where((F.col("invoice_date") >= "2019-12-01") & (F.col("invoice_date") < cut2))),
    }
    for name, df in parts.items():
        df.select(*lines.columns).coalesce(1).write.parquet(str(root / "lines" / f"part_{name}"))
    for i, (lo, hi) in enumerate([("1900-01-01", cut1), (cut1, cut2), (cut2, "2100-01-01")]):
        invoice.where((F.col("invoice_date") >= lo) & (F.col("invoice_date") < hi)).coalesce(1).write.parquet(
            str(root / "invoices" / f"part_{i}"))
    return {"folder": folder, "root": root}


_arrivals = itertools.count()


def _stage(root, kind, names, dest):
    """Copy the chosen part folders' files into the stream source folder ``dest``.

    The file source takes files in modification-time order, so each copied
    file is stamped a second after the one before: parts arrive in the order
    given, even when copies land within the same clock tick.
    """
    import shutil

    dest.mkdir(parents=True, exist_ok=True)
    for n in names:
        for f in sorted((root / kind / n).glob("*.parquet")):
            target = dest / f"{n}-{f.name}"
            if not target.exists():
                shutil.copy(f, target)
                stamp = _start + next(_arrivals)
                os.utime(target, (stamp, stamp))


def _all_lines(spark, source):
    return spark.read.parquet(str(source))


def test_revenue_by_country_across_restarts(spark, arrivals, tmp_path):
    src, out = tmp_path / "src", str(tmp_path / "out")
    inv = table_path(arrivals["folder"], "invoice")
    _stage(arrivals["root"], "lines", ["part_a"], src)
    sales_stream.streaming_revenue_by_country(spark, str(src), inv, out, files_per_batch=1)
    _stage(arrivals["root"], "lines", ["part_b", "part_c"], src)
    got = sales_stream.streaming_revenue_by_country(spark, str(src), inv, out, files_per_batch=1).collect()
    again = sales_stream.streaming_revenue_by_country(spark, str(src), inv, out, files_per_batch=1).collect()
    lines = _all_lines(spark, src).dropDuplicates(["invoice_line_id"])
    want = lines.join(spark.read.parquet(inv), "invoice_id").groupBy("billing_country").agg(
        F.sum(F.col("unit_price") * F.col("quantity")).cast("decimal(18,2)").alias("revenue"),
        F.count(F.lit(1)).alias("line_count")).collect()
    assert compare.as_bag(got) == compare.as_bag(want) == compare.as_bag(again)


def test_daily_sales_accepts_late_and_repeated_lines(spark, arrivals, tmp_path):
    src, out = tmp_path / "src", str(tmp_path / "out")
    inv = table_path(arrivals["folder"], "invoice")
    _stage(arrivals["root"], "lines", ["part_a", "part_b", "part_c"], src)
    got = sales_stream.streaming_daily_sales(spark, str(src), inv, out, files_per_batch=1).collect()
    lines = _all_lines(spark, src).dropDuplicates(["invoice_line_id"]).join(
        spark.read.parquet(inv).select("invoice_id", "invoice_date"), "invoice_id")
    want = lines.groupBy(F.date_trunc("day", "invoice_date").cast("timestamp_ntz").alias("sale_day")).agg(
        F.count_distinct("invoice_id").alias("invoices"), F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("unit_price") * F.col("quantity")).cast("decimal(18,2)").alias("revenue")).collect()
    assert compare.as_bag(got) == compare.as_bag(want)


def test_line_quarantine_reasons(spark, arrivals, tmp_path):
    src, out = tmp_path / "src", str(tmp_path / "out")
    folder = arrivals["folder"]
    _stage(arrivals["root"], "lines", ["part_a", "part_b"], src)
    sales_stream.streaming_line_quarantine(spark, str(src), table_path(folder, "invoice"),
                                           table_path(folder, "track"), out, files_per_batch=1)
    _stage(arrivals["root"], "lines", ["part_c"], src)
    got = sales_stream.streaming_line_quarantine(spark, str(src), table_path(folder, "invoice"),
                                                 table_path(folder, "track"), out, files_per_batch=1).collect()
    sql = f"""
        SELECT DISTINCT l.invoice_line_id,
               CASE WHEN i.invoice_id IS NULL THEN 'missing_invoice'
                    WHEN t.track_id IS NULL THEN 'missing_track'
                    WHEN l.quantity IS NULL THEN 'null_quantity'
                    WHEN l.quantity <= 0 THEN 'non_positive_quantity'
                    WHEN l.unit_price < 0 THEN 'negative_price' END AS reason
        FROM read_parquet('{src}/*.parquet') l
        LEFT JOIN (SELECT DISTINCT invoice_id FROM read_parquet('{folder}/invoice.parquet')) i USING (invoice_id)
        LEFT JOIN (SELECT DISTINCT track_id FROM read_parquet('{folder}/track.parquet')) t USING (track_id)"""
    import duckdb

    want = [r for r in duckdb.sql(sql).fetchall() if r[1] is not None]
    assert compare.as_bag(got) == compare.as_bag(want) and want
    assert len(got) == len({r.invoice_line_id for r in got})


def test_active_customers_by_month(spark, arrivals, tmp_path):
    src, out = tmp_path / "src", str(tmp_path / "out")
    _stage(arrivals["root"], "invoices", ["part_0", "part_2"], src)
    sales_stream.streaming_active_customers_by_month(spark, str(src), out, files_per_batch=1)
    _stage(arrivals["root"], "invoices", ["part_1"], src)
    got = sales_stream.streaming_active_customers_by_month(spark, str(src), out, files_per_batch=1).collect()
    inv = spark.read.parquet(table_path(arrivals["folder"], "invoice")).where(F.col("customer_id").isNotNull())
    want = inv.groupBy(F.date_format("invoice_date", "yyyy-MM").alias("month_year")).agg(
        F.count_distinct("customer_id").alias("active_customers"), F.count_distinct("invoice_id").alias("invoices")
    ).collect()
    assert compare.as_bag(got) == compare.as_bag(want)


def test_incremental_merge_holds_each_line_once(spark, arrivals, tmp_path):
    src, out = tmp_path / "src", str(tmp_path / "out")
    folder = arrivals["folder"]
    args = (table_path(folder, "invoice"), table_path(folder, "track"), out)
    _stage(arrivals["root"], "lines", ["part_a"], src)
    sales_stream.sales_fact_incremental_merge(spark, str(src), *args, files_per_batch=1)
    _stage(arrivals["root"], "lines", ["part_b", "part_c"], src)
    got = sales_stream.sales_fact_incremental_merge(spark, str(src), *args, files_per_batch=1)
    rerun = sales_stream.sales_fact_incremental_merge(spark, str(src), *args, files_per_batch=1)
    from cratedig.plans.facts import track_invoice_details

    want = track_invoice_details(_all_lines(spark, src).dropDuplicates(["invoice_line_id"]),
                                 spark.read.parquet(table_path(folder, "track")),
                                 spark.read.parquet(table_path(folder, "invoice")))
    assert got.count() == got.select("invoice_line_id").distinct().count()
    assert compare.as_bag(got.collect()) == compare.as_bag(want.collect()) == compare.as_bag(rerun.collect())
    stored = spark.read.parquet(f"{out}/fact")
    assert stored.count() == stored.select("invoice_line_id").distinct().count()


def _store(spark, folder, lines, dates):
    """A made-up store: lines (id, invoice, track, quantity) at 1.00 each, and the invoices' dates."""
    spark.createDataFrame([(n, dt.datetime.fromisoformat(d)) for n, d in dates.items()], "invoice_id BIGINT, invoice_date TIMESTAMP_NTZ").selectExpr(
        "invoice_id", "7L AS customer_id", "invoice_date", *[f"'x' AS billing_{c}" for c in ("address", "city", "state", "country", "postal_code")]
    ).write.mode("overwrite").parquet(f"{folder}/invoice")
    spark.range(1, 4).selectExpr("id AS track_id", "'t' AS name", "1L AS album_id", "1L AS media_type_id", "1L AS genre_id").write.mode("overwrite").parquet(f"{folder}/track")
    for n, rows in enumerate(lines):
        (spark.createDataFrame(rows, "invoice_line_id BIGINT, invoice_id BIGINT, track_id BIGINT, quantity INT")
         .selectExpr("invoice_line_id", "invoice_id", "track_id", "CAST(1 AS DECIMAL(10,2)) AS unit_price", "quantity").coalesce(1).write.parquet(f"{folder}/made/part_{n}"))


def test_lines_count_however_late_and_often_they_come(spark, tmp_path):
    dates = {1: "2020-12-01 10:00:00", 2: "2020-01-05 00:00:00", 3: "2016-01-01 23:59:59"}
    _store(spark, tmp_path, [[(1, 1, 1, 1), (2, 1, 2, None)], [(3, 2, 1, 5), (1, 1, 1, 1), (9, 8, 1, 1)], [(4, 3, 1, 2), (5, 2, 3, 1), (3, 2, 1, 5)]], dates)
    for n in range(3):  # the job stops after each file
        _stage(tmp_path, "made", [f"part_{n}"], tmp_path / "src")
        daily = sales_stream.streaming_daily_sales(spark, str(tmp_path / "src"), str(tmp_path / "invoice"), str(tmp_path / "out"))
    got = {(str(r.sale_day)[:10], r.invoices, r.lines, int(r.revenue)) for r in daily.collect()}
    assert got == {("2020-12-01", 1, 2, 1), ("2020-01-05", 1, 2, 6), ("2016-01-01", 1, 1, 2)}


def test_the_first_merge_writes_its_rows_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "IDS_PER_PART", 10)
    rows = spark.range(25).selectExpr("id", "id * 2 AS twice")
    ledger.merge(rows.union(rows), "id", str(tmp_path / "table"), 0)
    assert [p.name for p in tmp_path.iterdir()] == ["table"]
    got = spark.read.parquet(str(tmp_path / "table")).collect()
    assert sorted((r.id, r.twice, r.part) for r in got) == [(n, 2 * n, n // 10) for n in range(25)]


def test_a_merge_that_stopped_half_way_loses_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "IDS_PER_PART", 10)
    _store(spark, tmp_path, [[(1, 1, 1, 1), (2, 1, 2, 1), (11, 1, 1, 1)], [(2, 1, 2, 8), (12, 1, 3, 1), (13, 1, 9, 1)]], {1: "2020-12-01 10:00:00"})
    args = (spark, str(tmp_path / "src"), str(tmp_path / "invoice"), str(tmp_path / "track"), str(tmp_path / "out"))
    _stage(tmp_path, "made", ["part_0"], tmp_path / "src")
    sales_stream.sales_fact_incremental_merge(*args)

    def stop(rows, path, *parts):
        # As if the old part were gone and the new one not yet in its place.
        (tmp_path / "out" / "fact" / "part=0").rename(tmp_path / "gone")
        raise RuntimeError("stopped")

    _stage(tmp_path, "made", ["part_1"], tmp_path / "src")
    with monkeypatch.context() as m, pytest.raises(Exception, match="stopped"):
        m.setattr(ledger, "_write_parts", stop)
        sales_stream.sales_fact_incremental_merge(*args)
    got = sales_stream.sales_fact_incremental_merge(*args).collect()
    assert sorted((r.invoice_line_id, r.quantity) for r in got) == [(1, 1), (2, 8), (11, 1), (12, 1)]
    assert [r.invoice_line_id for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()] == [13]
