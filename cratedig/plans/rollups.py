"""Summaries that combine other reports: a revenue rollup and the market-entry scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.functions.columns import MONEY, revenue
from cratedig.plans.geography import country_customer_averages, country_sales_rank, entry_city_per_country
from cratedig.plans.risk import risk_by_country


def revenue_rollup_year_genre_country(fact: DataFrame, genre: DataFrame) -> DataFrame:
    """Revenue and lines by (year, genre, billing country) with year-genre, year and grand subtotals.

    ``level`` tells subtotals from NULL data values: 3 is the full grouping,
    2 drops the country, 1 keeps only the year and 0 is the grand total. The
    genre comes from the genre table, so a line whose genre is unknown has a
    NULL genre id and name.
    """
    g = genre.select(F.col("genre_id").alias("g_id"), F.col("name").alias("genre_name"))
    rows = fact.join(g, fact["genre_id"] == g["g_id"], "left").select(
        F.year("invoice_date").cast("int").alias("years"),
        F.struct(F.col("g_id").alias("genre_id"), "genre_name").alias("genre"),
        "billing_country", "unit_price", "quantity",
    )
    # The rollup copies each of its rows once a level, so it starts from sums rather than from lines.
    summed = rows.groupBy("years", "genre", "billing_country").agg(revenue().alias("revenue"), F.count(F.lit(1)).alias("lines"))
    rolled = summed.rollup("years", "genre", "billing_country").agg(
        F.grouping_id().alias("gid"), F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("lines").alias("lines")
    )
    level = F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    return rolled.select(
        level.cast("int").alias("level"), "years",
        F.col("genre.genre_id").alias("genre_id"), F.col("genre.genre_name").alias("genre_name"),
        "billing_country", "revenue", "lines",
    )


def market_entry_scorecard(fact: DataFrame, invoice_line: DataFrame, invoice: DataFrame, customer: DataFrame,
                           top_countries: int = 10, year: int = 2020) -> DataFrame:
    """One row per top home country: rank, revenue share, buyer averages, risk share and entry cities."""
    ranked = country_sales_rank(fact, customer).where(
        (F.col("country_rank") <= top_countries) & F.col("country").isNotNull()
    )
    averages = country_customer_averages(invoice_line, invoice, customer).select(
        "country", "cnt_of_customers", "avg_tot_amount_spent_per_cust"
    )
    risky = risk_by_country(fact, customer, year).select("country", "percent_of_risky_customer")
    cities = (
        entry_city_per_country(fact, customer, top_countries)
        .where(F.col("city").isNotNull())
        .groupBy("country")
        .agg(F.array_join(F.array_sort(F.collect_list("city")), ", ").alias("entry_cities"))
    )
    return (
        ranked.join(averages, "country", "left")
        .join(risky, "country", "left")
        .join(cities, "country", "left")
        .select(
            "country", "country_rank", "sales_generated", "percent_of_total_country_sale",
            "cnt_of_customers", "avg_tot_amount_spent_per_cust",
            F.coalesce("percent_of_risky_customer", F.lit(0).cast("decimal(18,2)")).alias("percent_of_risky_customer"),
            "entry_cities",
        )
    )
