"""Structured Streaming jobs over arriving invoices and invoice lines.

Sources are folders (or glob patterns) of Parquet files read with the declared
schema; invoices and tracks are static lookups joined to each micro-batch.
Every job keeps its progress in a checkpoint folder, so a restart resumes
exactly where the last committed batch ended.

Repeated deliveries are recognised by tables of what earlier batches brought
(see :mod:`cratedig.streaming.ledger`), not by streaming state. Memory stays
bounded, and there is no watermark, so a row counts however late it comes.
Each batch adds its totals to a small table, and reading a result sums them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.functions.columns import MONEY, line_amount
from cratedig.plans.facts import FACT_COLUMNS, track_invoice_details
from cratedig.sources.tables import SCHEMAS, deal_finely
from cratedig.streaming.ledger import add_new, id_range, merge, run_batches


def table_stream(spark: SparkSession, source: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of one store table's rows from Parquet files arriving under ``source``."""
    deal_finely(spark, source)
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _new_lines(batch: DataFrame, invoice: DataFrame, columns: list[str], out: str, batch_id: int) -> DataFrame:
    """Lines of known invoices that no earlier batch brought, with columns of their invoices."""
    lines = batch.join(invoice, "invoice_id").select("invoice_line_id", "invoice_id", *columns, line_amount().alias("amount"))
    return add_new(lines, ["invoice_line_id"], id_range("invoice_line_id"), f"{out}/lines", batch_id)


def streaming_revenue_by_country(spark: SparkSession, line_source: str, invoice_path: str, out: str,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Keep revenue and line counts per billing country current from arriving invoice lines."""
    invoice = spark.read.parquet(invoice_path).select("invoice_id", "billing_country")

    def add(batch: DataFrame, batch_id: int) -> None:
        _new_lines(batch, invoice, ["billing_country"], out, batch_id).groupBy("billing_country").agg(
            F.sum("amount").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("line_count")
        ).write.mode("overwrite").parquet(f"{out}/totals/batch={batch_id}")

    run_batches(table_stream(spark, line_source, "invoice_line", files_per_batch), f"{out}/_checkpoint", "revenue_by_country", add)
    return spark.read.parquet(f"{out}/totals").groupBy("billing_country").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("line_count").alias("line_count")
    )


def streaming_daily_sales(spark: SparkSession, line_source: str, invoice_path: str, out: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Daily invoices, lines and revenue by invoice date; late lines update their day, however late.

    An invoice counts in the batch that brings its first line.
    """
    invoice = spark.read.parquet(invoice_path).select(
        "invoice_id", F.date_trunc("day", "invoice_date").cast("timestamp_ntz").alias("sale_day")
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        lines = _new_lines(batch, invoice, ["sale_day"], out, batch_id)
        invoices = add_new(lines.select("invoice_id", "sale_day"), ["invoice_id"], id_range("invoice_id"), f"{out}/invoices", batch_id)
        counted = lines.select("sale_day", F.lit(0).alias("invoices"), F.lit(1).alias("lines"), "amount").unionByName(
            invoices.select("sale_day", F.lit(1).alias("invoices"), F.lit(0).alias("lines"), F.lit(None).cast(MONEY).alias("amount")))
        counted.groupBy("sale_day").agg(
            F.sum("invoices").alias("invoices"), F.sum("lines").alias("lines"), F.sum("amount").cast(MONEY).alias("revenue")
        ).write.mode("overwrite").parquet(f"{out}/totals/batch={batch_id}")

    run_batches(table_stream(spark, line_source, "invoice_line", files_per_batch), f"{out}/_checkpoint", "daily_sales", add)
    return spark.read.parquet(f"{out}/totals").groupBy("sale_day").agg(
        F.sum("invoices").alias("invoices"), F.sum("lines").alias("lines"), F.sum("revenue").cast(MONEY).alias("revenue")
    )


def line_reason(has_invoice: F.Column, has_track: F.Column) -> F.Column:
    """The first reason that makes a line unusable, or NULL for a good line."""
    q, p = F.col("quantity"), F.col("unit_price")
    return (
        F.when(~has_invoice, F.lit("missing_invoice"))
        .when(~has_track, F.lit("missing_track"))
        .when(q.isNull(), F.lit("null_quantity"))
        .when(q <= 0, F.lit("non_positive_quantity"))
        .when(p < 0, F.lit("negative_price"))
    )


def checked_lines(lines: DataFrame, invoice: DataFrame, track: DataFrame) -> DataFrame:
    """Lines with a ``reason`` column (NULL for good lines)."""
    inv = invoice.select("invoice_id").distinct().withColumn("_inv", F.lit(True))
    trk = track.select("track_id").distinct().withColumn("_trk", F.lit(True))
    return (
        lines.join(inv, "invoice_id", "left")
        .join(trk, "track_id", "left")
        .withColumn("reason", line_reason(F.col("_inv").isNotNull(), F.col("_trk").isNotNull()))
        .drop("_inv", "_trk")
    )


def streaming_line_quarantine(spark: SparkSession, line_source: str, invoice_path: str, track_path: str,
                              out: str, files_per_batch: int | None = None) -> DataFrame:
    """Set aside arriving lines that cannot be used, with the reason; pass good lines on unchanged.

    Both tables hold a line once, as it was first delivered.
    """
    invoice, track = spark.read.parquet(invoice_path), spark.read.parquet(track_path)

    def sort_out(batch: DataFrame, batch_id: int) -> None:
        checked = checked_lines(batch, invoice, track)
        for table, rows in (
            ("quarantine", checked.where(F.col("reason").isNotNull()).select("invoice_line_id", "reason")),
            ("accepted", checked.where(F.col("reason").isNull()).select(*SCHEMAS["invoice_line"].names)),
        ):
            add_new(rows, ["invoice_line_id"], id_range("invoice_line_id"), f"{out}/{table}", batch_id)

    run_batches(table_stream(spark, line_source, "invoice_line", files_per_batch), f"{out}/_checkpoint", "line_quarantine", sort_out)
    return spark.read.schema("invoice_line_id BIGINT, reason STRING").parquet(f"{out}/quarantine").select("invoice_line_id", "reason")


def streaming_active_customers_by_month(spark: SparkSession, invoice_source: str, out: str,
                                        files_per_batch: int | None = None) -> DataFrame:
    """Distinct buying customers and invoices per calendar month from arriving invoices."""

    def add(batch: DataFrame, batch_id: int) -> None:
        month = F.date_format("invoice_date", "yyyy-MM")
        bought = batch.where(F.col("customer_id").isNotNull()).select("invoice_id", "customer_id", month.alias("month_year"))
        invoices = add_new(bought, ["invoice_id"], id_range("invoice_id"), f"{out}/invoices", batch_id)
        customers = add_new(invoices.select("customer_id", "month_year"), ["customer_id", "month_year"], F.col("month_year"), f"{out}/customers", batch_id)
        counted = customers.select("month_year", F.lit(1).alias("active_customers"), F.lit(0).alias("invoices")).unionByName(
            invoices.select("month_year", F.lit(0).alias("active_customers"), F.lit(1).alias("invoices")))
        counted.groupBy("month_year").agg(
            F.sum("active_customers").alias("active_customers"), F.sum("invoices").alias("invoices")
        ).write.mode("overwrite").parquet(f"{out}/totals/batch={batch_id}")

    run_batches(table_stream(spark, invoice_source, "invoice", files_per_batch), f"{out}/_checkpoint", "active_customers", add)
    return spark.read.parquet(f"{out}/totals").groupBy("month_year").agg(
        F.sum("active_customers").alias("active_customers"), F.sum("invoices").alias("invoices")
    )


def sales_fact_incremental_merge(spark: SparkSession, line_source: str, invoice_path: str, track_path: str,
                                 out: str, files_per_batch: int | None = None) -> DataFrame:
    """Merge arriving invoice lines into the stored sales fact by ``invoice_line_id``.

    A repeated delivery replaces the earlier row in the fact's files. Lines without an invoice or a track are
    merged into a quarantine table instead.
    """
    invoice, track = spark.read.parquet(invoice_path), spark.read.parquet(track_path)

    def merge_lines(batch: DataFrame, batch_id: int) -> None:
        merge(track_invoice_details(batch, track, invoice), "invoice_line_id", f"{out}/fact", batch_id)
        unmatched = checked_lines(batch, invoice, track).where(F.col("reason").isin("missing_invoice", "missing_track"))
        merge(unmatched.select(*SCHEMAS["invoice_line"].names), "invoice_line_id", f"{out}/quarantine", batch_id)

    lines = table_stream(spark, line_source, "invoice_line", files_per_batch)
    run_batches(lines, f"{out}/_checkpoint", "sales_fact_merge", merge_lines)
    return spark.read.schema(track_invoice_details(lines, track, invoice).schema).parquet(f"{out}/fact").select(*FACT_COLUMNS)
