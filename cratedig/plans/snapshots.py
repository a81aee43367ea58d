"""Jobs that write tables: typed ingestion, the cleaned snapshot, the sales fact and the report set.

Every job writes to folders it is given and returns what it wrote, read back
from storage. Writes replace earlier outputs at the same path, so a job that is
retried after a lost executor or rerun on the same input leaves identical
content. No job writes to a path it reads from. Row counts are gathered with
``observe`` while the data is written, so no table is scanned twice for them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cratedig.operators import cleaning
from cratedig.plans import customers, facts, geography, products, risk
from cratedig.sources.tables import (
    TABLES,
    Store,
    add_column,
    ingest_summary,
    read_table,
    table_path,
    write_snapshot,
    write_version,
)


def _apart(source: str, target: str) -> None:
    """Refuse to overwrite the tables that a job reads."""
    if source.removeprefix("file://").rstrip("/") == target.removeprefix("file://").rstrip("/"):
        raise ValueError(f"the target must not be the source: {source}")


def ingest_store_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read the raw tables with their declared schemas and write each as a typed snapshot.

    Fails on a missing or mistyped declared column. Returns per table the rows
    read, rows with a NULL key and rows repeating a key, taken from the
    written snapshot.
    """
    _apart(source, target)
    Store.read(spark, source, validate=True).write(target)
    return ingest_summary(Store.read(spark, target, validate=True))


def _differs(cols: list[str]) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(c).eqNullSafe(F.col(f"_was_{c}"))
    return cond


def clean_store_snapshot(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Apply every cleaning rule to the raw store and write the complete cleaned snapshot.

    Returns per table the rows read and written and the written rows whose
    values differ from their input row.
    """
    _apart(source, target)
    raw = Store.read(spark, source, validate=True)
    rules: dict[str, Callable[[DataFrame], DataFrame]] = {
        "playlist": cleaning.delete_playlists,
        "track": lambda t: cleaning.fill_composer(cleaning.normalize_composer(t)),
        "employee": cleaning.prefix_employee_phones,
        "store_customer": cleaning.clean_customer_contacts,
    }
    summary = []
    for name, df in raw.tables().items():
        cols = df.columns
        before, after = Observation(f"{name}_in"), Observation(f"{name}_out")
        tracked = df.observe(before, F.count(F.lit(1)).alias("rows")).select(
            *cols, *[F.col(c).alias(f"_was_{c}") for c in cols]
        )
        cleaned = rules.get(name, lambda d: d)(tracked)
        out = cleaned.observe(after, F.count(F.lit(1)).alias("rows"), F.count_if(_differs(cols)).alias("changed"))
        write_snapshot(out.select(*cols), table_path(target, name))
        summary.append((name, before.get["rows"], after.get["rows"], after.get["changed"]))
    return spark.createDataFrame(
        summary, "table_name STRING, rows_before BIGINT, rows_after BIGINT, changed_rows BIGINT"
    )


def cleaning_change_log(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Clean the raw store into ``target/snapshot`` and write what that changed, value by value, to ``target/changes``.

    The raw tables can be restored from the snapshot and the log.
    """
    clean_store_snapshot(spark, source, f"{target}/snapshot")
    raw, clean = Store.read(spark, source), Store.read(spark, f"{target}/snapshot")
    for n, name in enumerate(("playlist", "track", "employee", "store_customer")):
        before, after = raw.table(name), clean.table(name)
        key, *values = before.columns
        now = after.select(F.col(key), F.lit(True).alias("kept"), *[F.col(c).alias(f"new_{c}") for c in values])
        changes = [
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("old_value"), F.col(f"new_{c}").cast("string").alias("new_value"))
            for c in values
        ]
        both = before.join(now, key, "left").select(F.col(key).alias("row_id"), "kept", F.inline(F.array(*changes)))
        removed = F.col("kept").isNull()
        both.where((removed & (F.col("column_name") == values[0])) | (~removed & ~F.col("old_value").eqNullSafe(F.col("new_value")))).select(
            F.lit(name).alias("table_name"), "row_id", "column_name", F.when(removed, "removed").otherwise("updated").alias("change"),
            "old_value", "new_value",
        ).write.mode("append" if n else "overwrite").parquet(f"{target}/changes")
    return spark.read.parquet(f"{target}/changes")


def sales_fact_build(spark: SparkSession, snapshot: str, target: str) -> DataFrame:
    """Write the sales fact from a cleaned snapshot, partitioned by sale year, and read it back.

    Overwriting the whole table makes a rerun replace, never append. Rows are brought together by year, and
    adaptive execution splits a large year over several tasks and files.
    """
    store = Store.read(spark, snapshot)
    fact = facts.with_sale_year(facts.sales_fact(store))
    write_snapshot(fact.hint("rebalance", "sale_year"), target, partition_by=["sale_year"])
    return read_fact(spark, target)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The written sales fact with its columns in their declared order."""
    return spark.read.parquet(path).select(*facts.FACT_COLUMNS, F.col("sale_year").cast("int"))


REPORTS = (
    "top_tracks", "top_track_artists", "top_track_genres", "customer_share_by_country",
    "customer_share_by_city", "customer_share_by_company", "revenue_by_location", "top_customers_by_country",
    "top_track_per_customer", "purchase_behavior", "yearly_churn", "monthly_churn", "genre_sales_share",
    "top_genre_artists", "multi_genre_customers", "genre_rank", "inactive_customers", "album_recommendations",
    "genre_market_comparison", "segment_comparison", "product_affinity", "risk_by_country", "risk_by_genre",
    "risk_by_album", "risky_customer_history", "country_customer_averages", "entry_city_per_country",
)


def market_reports(store: Store, fact: DataFrame, market: str, year: int) -> dict[str, DataFrame]:
    """Every market-entry report over one cleaned store and its (already built) sales fact."""
    sbc = facts.track_sales_by_country(fact, store.track, store.album, store.artist, store.genre)
    cbd = facts.customer_billing_details(store.store_customer, fact)
    li = facts.customer_track_invoice(store.invoice_line, store.invoice)
    c = store.store_customer
    return {
        "top_tracks": products.top_tracks(sbc, market),
        "top_track_artists": products.top_track_artists(sbc, market),
        "top_track_genres": products.top_track_genres(sbc, market),
        "customer_share_by_country": geography.customer_share_by_country(cbd),
        "customer_share_by_city": geography.customer_share_by_city(cbd),
        "customer_share_by_company": geography.customer_share_by_company(cbd),
        "revenue_by_location": geography.revenue_by_location(fact),
        "top_customers_by_country": geography.top_customers_by_country(cbd),
        "top_track_per_customer": customers.top_track_per_customer(li, store.track),
        "purchase_behavior": customers.purchase_behavior(fact),
        "yearly_churn": customers.yearly_churn(fact),
        "monthly_churn": customers.monthly_churn(fact),
        "genre_sales_share": products.genre_sales_share(sbc, market),
        "top_genre_artists": products.top_genre_artists(sbc, market),
        "multi_genre_customers": customers.multi_genre_customers(fact, c),
        "genre_rank": products.genre_rank(sbc, market),
        "inactive_customers": customers.inactive_customers(fact, c),
        "album_recommendations": products.album_recommendations(fact, sbc, market),
        "genre_market_comparison": products.genre_market_comparison(sbc, market),
        "segment_comparison": customers.segment_comparison(li),
        "product_affinity": products.product_affinity(li, store.track, store.album, store.artist, store.genre),
        "risk_by_country": risk.risk_by_country(fact, c, year),
        "risk_by_genre": risk.risk_by_genre(fact, c, store.genre, year),
        "risk_by_album": risk.risk_by_album(fact, c, store.album, year),
        "risky_customer_history": risk.risky_customer_history(fact, c, year),
        "country_customer_averages": geography.country_customer_averages(store.invoice_line, store.invoice, c),
        "entry_city_per_country": geography.entry_city_per_country(fact, c),
    }


def market_entry_report(spark: SparkSession, source: str, target: str, market: str = "USA",
                        year: int = 2020) -> DataFrame:
    """Clean the raw store, build the fact once, and write every report for one market and year.

    Layout under ``target``: ``snapshot/`` (cleaned tables), ``fact/`` (sales
    fact by sale year) and ``reports/market=<m>/year=<y>/<report>/``. A rerun
    replaces all of them. Returns ``(report_name, row_count)`` per report.
    """
    snapshot, fact_path = f"{target}/snapshot", f"{target}/fact"
    clean_store_snapshot(spark, source, snapshot)
    sales_fact_build(spark, snapshot, fact_path)
    store = Store.read(spark, snapshot)
    fact = read_fact(spark, fact_path).drop("sale_year")
    counts = []
    for name, report in market_reports(store, fact, market, year).items():
        obs = Observation(name)
        write_snapshot(report.observe(obs, F.count(F.lit(1)).alias("rows")),
                       f"{target}/reports/market={market}/year={year}/{name}")
        counts.append((name, obs.get["rows"]))
    return spark.createDataFrame(counts, "report_name STRING, row_count BIGINT")


def customer_profile_table(spark: SparkSession, source: str, target: str, year: int = 2020) -> DataFrame:
    """Refresh the table of buyer profiles at ``target``: one row per ``customer_id``.

    Meant to run after each sales load. The profiles come from the current store
    and become the table's newest version (see ``latest_version``).
    """
    store = cleaning.clean_store(Store.read(spark, source))
    fact = facts.sales_fact(store)
    profiles = risk.customer_lifetime_value(fact, store.store_customer, store.album, store.artist, store.genre,
                                            year=year)
    return write_version(profiles.repartition("customer_id"), target)


def add_release_year(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the album table widened by an empty ``release_year INT`` column and read it back."""
    album = read_table(spark, source, "album", validate=True)
    write_snapshot(add_column(album, "release_year", "int"), target)
    return spark.read.parquet(target)


__all__ = [
    "TABLES", "ingest_store_tables", "clean_store_snapshot", "cleaning_change_log", "sales_fact_build", "read_fact",
    "market_entry_report", "customer_profile_table", "add_release_year", "market_reports", "REPORTS",
]
