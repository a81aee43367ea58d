"""Cheap summaries for very large sales tables: distinct buyers, value quantiles, heavy hitters.

Each summary is a grouped aggregate with map-side combining, so the shuffle
carries one small state per group and task instead of raw rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def approx_distinct_buyers_by_country(invoice: DataFrame, log_entries: int = 14) -> DataFrame:
    """Estimated distinct buyers per billing country, from one theta sketch each.

    A sketch keeps ``2 ** log_entries`` hashes. It counts exactly until it is full, and then with a standard
    error of about one part in the square root of that number.
    """
    sketch = F.theta_sketch_agg("customer_id", log_entries)
    return invoice.groupBy("billing_country").agg(F.theta_sketch_estimate(sketch).cast("double").alias("approx_buyers"))


def approx_invoice_value_quantiles(invoice_line: DataFrame, invoice: DataFrame, accuracy: int = 20000) -> DataFrame:
    """Median, 90th and 99th percentile of invoice value per billing country, approximated.

    An invoice's value sums its line amounts (NULL amounts add nothing);
    invoices without lines are left out.
    """
    values = (
        invoice_line.groupBy("invoice_id")
        .agg(F.coalesce(F.sum(F.col("unit_price") * F.col("quantity")), F.lit(0)).cast("double").alias("value"))
        .join(invoice.select("invoice_id", "billing_country"), "invoice_id", "inner")
    )
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return values.groupBy("billing_country").agg(F.count(F.lit(1)).alias("invoices"), q.alias("_q")).select(
        "billing_country", "invoices",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def heavy_hitter_tracks(invoice_line: DataFrame, share: float = 0.01, tracked: int = 16_384) -> DataFrame:
    """Tracks named on at least ``share`` of all invoice lines, with their estimated line counts.

    One pass: a frequent-items sketch follows at most ``tracked`` tracks while the lines are counted. An
    estimate is off by at most about ``3.5 / tracked`` of all lines.
    """
    most = F.call_function("approx_top_k", F.col("track_id"), F.lit(math.ceil(2 / share)), F.lit(tracked))
    found = invoice_line.agg(F.count(F.lit(1)).alias("lines"), most.alias("most"))
    return found.select("lines", F.inline("most")).where(F.col("count") >= F.lit(share) * F.col("lines")).select(
        F.col("item").alias("track_id"), F.col("count").cast("double").alias("est_lines")
    )
