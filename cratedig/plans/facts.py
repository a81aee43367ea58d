"""The sales fact and the views stacked on it.

``track_invoice_details`` is the central fact: one row per invoice line with
its track and invoice attributes. Everything else aggregates it. Joins are
declared plainly so that Catalyst can prune columns and push filters into the
Parquet scans, and adaptive execution picks broadcast or shuffle joins from
the measured sizes at run time (the track table grows with the data, so it is
never hinted to broadcast). Skewed join keys, such as one very popular track,
are split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.functions.columns import revenue
from cratedig.sources.tables import Store

FACT_COLUMNS = (
    "invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity",
    "track_name", "album_id", "media_type_id", "genre_id",
    "customer_id", "invoice_date", "billing_address", "billing_city",
    "billing_state", "billing_country", "billing_postal_code",
)


def track_invoice_details(invoice_line: DataFrame, track: DataFrame, invoice: DataFrame) -> DataFrame:
    """Every invoice line whose track and invoice exist, with their attributes.

    Invoices come last. So their wide billing columns are never moved once per line, and lines of one invoice stay
    together, which saves a later shuffle to whoever sums them per invoice.
    """
    t = track.select(
        "track_id", F.col("name").alias("track_name"), "album_id", "media_type_id", "genre_id"
    )
    i = invoice.select(
        "invoice_id", "customer_id", "invoice_date", "billing_address", "billing_city",
        "billing_state", "billing_country", "billing_postal_code",
    )
    lines = invoice_line.select("invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity")
    return lines.join(t, "track_id", "inner").join(i, "invoice_id", "inner").select(*FACT_COLUMNS)


def sales_fact(store: Store) -> DataFrame:
    return track_invoice_details(store.invoice_line, store.track, store.invoice)


def album_artist_details(album: DataFrame, artist: DataFrame) -> DataFrame:
    """Each album whose artist exists, with the artist's name."""
    a = album.select("album_id", F.col("title").alias("album_title"), "artist_id")
    r = artist.select("artist_id", F.col("name").alias("artist_name"))
    return a.join(r, "artist_id", "inner").select("album_id", "album_title", "artist_id", "artist_name")


def billed_lines(invoice_line: DataFrame, invoice: DataFrame) -> DataFrame:
    """Invoice lines of existing invoices with the invoice's billing country."""
    return invoice_line.select("invoice_id", "track_id", "unit_price", "quantity").join(
        invoice.select("invoice_id", "billing_country"), "invoice_id", "inner"
    )


def track_sales_by_country(lines: DataFrame, track: DataFrame, album: DataFrame, artist: DataFrame,
                           genre: DataFrame) -> DataFrame:
    """Revenue per billing country and track, for tracks whose album, artist and genre exist.

    ``lines`` holds ``billing_country, track_id, unit_price, quantity`` per
    invoice line (the sales fact, or :func:`billed_lines`). Lines are summed
    per (country, track) before any catalogue join, so the map-side partial
    sums absorb hot tracks and the joins see one row per country and track
    instead of one per line. The inner join to ``track`` drops lines of
    unknown tracks exactly as the sales fact does.
    """
    sales = lines.groupBy("billing_country", "track_id").agg(revenue().alias("total_sales"))
    t = track.select("track_id", F.col("name").alias("track_name"), "album_id", "genre_id")
    g = genre.select("genre_id", F.col("name").alias("genre_name"))
    return (
        sales.join(t, "track_id", "inner")
        .join(album_artist_details(album, artist), "album_id", "inner")
        .join(g, "genre_id", "inner")
        .select(
            "billing_country", "track_id", "track_name", "album_id", "album_title",
            "artist_id", "artist_name", "genre_id", "genre_name", "total_sales",
        )
    )


def customer_billing_details(customer: DataFrame, fact: DataFrame) -> DataFrame:
    """Every customer with lifetime revenue; NULL revenue for customers who never bought."""
    spend = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        revenue().alias("total_amount")
    )
    return customer.select(
        "customer_id", "first_name", "last_name", "company", "city", "state", "country",
        "email", "support_rep_id",
    ).join(spend, "customer_id", "left")


def customer_track_invoice(invoice_line: DataFrame, invoice: DataFrame) -> DataFrame:
    """Every invoice line with its invoice's customer, date and billing place; orphans kept."""
    i = invoice.select("invoice_id", "customer_id", "invoice_date", "billing_city", "billing_country")
    return invoice_line.select(
        "invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity"
    ).join(i, "invoice_id", "left").select(
        "invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity",
        "customer_id", "invoice_date", "billing_city", "billing_country",
    )


def with_sale_year(fact: DataFrame) -> DataFrame:
    return fact.withColumn("sale_year", F.year("invoice_date").cast("int"))

