"""Jobs that write tables: idempotent reruns, complete snapshots and read-back equality."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cratedig import jobs
from cratedig.plans import snapshots
from cratedig.sources.tables import TABLES, Store, latest_version, table_path


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_writes_every_table_unchanged(spark, sf0001, scratch):
    summary = {r.table_name: r for r in snapshots.ingest_store_tables(spark, sf0001, f"{scratch}/a").collect()}
    assert set(summary) == set(TABLES)
    raw = Store.read(spark, sf0001)
    for name, df in raw.tables().items():
        written = spark.read.parquet(table_path(f"{scratch}/a", name))
        assert summary[name].row_count == df.count() == written.count()
    assert summary["invoice_line"].repeated_key_rows > 0
    again = {r.table_name: tuple(r) for r in snapshots.ingest_store_tables(spark, sf0001, f"{scratch}/a").collect()}
    assert again == {k: tuple(v) for k, v in summary.items()}


def test_clean_snapshot_is_idempotent(spark, sf001, scratch):
    first = {r.table_name: r for r in snapshots.clean_store_snapshot(spark, sf001, f"{scratch}/one").collect()}
    assert len(first) == 11
    assert first["playlist"].rows_after < first["playlist"].rows_before
    for t in ("track", "employee", "store_customer"):
        assert first[t].changed_rows > 0
    second = {r.table_name: r for r in snapshots.clean_store_snapshot(spark, f"{scratch}/one", f"{scratch}/two").collect()}
    for t, r in second.items():
        assert r.changed_rows == 0 and r.rows_before == r.rows_after == first[t].rows_after
    raw_lines = spark.read.parquet(table_path(sf001, "invoice_line"))
    assert _bag(raw_lines) == _bag(spark.read.parquet(table_path(f"{scratch}/one", "invoice_line")))


def _revenue(df):
    return df.agg(F.sum(F.col("unit_price") * F.col("quantity"))).collect()[0][0]


def test_sales_fact_build_replaces_on_rerun(spark, sf0001, scratch):
    snapshots.clean_store_snapshot(spark, sf0001, f"{scratch}/snap")
    first = snapshots.sales_fact_build(spark, f"{scratch}/snap", f"{scratch}/fact").count()
    again = snapshots.sales_fact_build(spark, f"{scratch}/snap", f"{scratch}/fact")
    view = jobs.track_invoice_details(spark, sf0001)
    assert first == again.count() == view.count()
    assert _bag(again.drop("sale_year")) == _bag(view)
    assert _revenue(again) == _revenue(view)
    assert again.where(F.col("sale_year") != F.year("invoice_date")).count() == 0


def test_market_entry_report_counts_match_reports(spark, sf0001, scratch):
    counts = {r.report_name: r.row_count for r in snapshots.market_entry_report(spark, sf0001, f"{scratch}/m").collect()}
    assert list(counts) == list(snapshots.REPORTS)
    for name in ("top_tracks", "yearly_churn", "risk_by_country"):
        assert counts[name] == getattr(jobs, name)(spark, sf0001).count()
        written = spark.read.parquet(f"{scratch}/m/reports/market=USA/year=2020/{name}")
        assert written.count() == counts[name]


def test_add_release_year_fails_when_present(spark, sf0001, scratch):
    wide = snapshots.add_release_year(spark, sf0001, f"{scratch}/album.parquet")
    assert wide.columns[-1] == "release_year"
    assert wide.where(F.col("release_year").isNotNull()).count() == 0
    with pytest.raises(ValueError):
        snapshots.add_release_year(spark, scratch, f"{scratch}/album2")


def test_profile_table_one_row_per_buyer(spark, sf0001, scratch):
    prof = snapshots.customer_profile_table(spark, sf0001, f"{scratch}/profiles")
    assert prof.count() == prof.select("customer_id").distinct().count() > 0


def test_profile_table_is_refreshed_in_place(spark, sf0001):
    first, second = jobs.customer_profile_table(spark, sf0001), jobs.customer_profile_table(spark, sf0001)
    folders = {df.inputFiles()[0].rsplit("/", 2)[0] for df in (first, second)}
    assert len(folders) == 1 and _bag(first) == _bag(second)
    (folder,) = folders
    newest = latest_version(spark, folder)
    assert second.inputFiles()[0].startswith(newest) and not first.inputFiles()[0].startswith(newest)
    spark.range(1).write.parquet(f"{folder}/version=999")
    (Path(folder.removeprefix("file://")) / "version=999" / "_SUCCESS").unlink()
    assert latest_version(spark, folder) == newest  # a version without an end is not read
