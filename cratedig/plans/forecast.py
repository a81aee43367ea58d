"""Monthly revenue of each market for the next half year, with the last half year as a check.

A market's forecast is its mean month over the last twelve, grown by how these twelve compare with the twelve
before them. Growth is drawn towards none for markets with little revenue, whose yearly change is mostly chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.functions.columns import MONEY, revenue

AHEAD = 6
# Revenue a year at which half of a market's own growth is believed.
HALF_BELIEVED = 2000.0


def market_revenue_forecast(fact: DataFrame) -> DataFrame:
    """Revenue and forecast of each billing country for the last six months with sales and the six after them.

    The forecasts of past months only use the sales before the first of them.
    """
    month = (F.year("invoice_date") * 12 + F.month("invoice_date") - 1).alias("month")
    monthly = fact.where("billing_country IS NOT NULL").groupBy("billing_country", month).agg(F.coalesce(revenue(), F.lit(0)).cast(MONEY).alias("revenue"))
    last = monthly.agg(F.max("month")).scalar()
    back = F.lit(last) - F.col("month")  # 0 in the last month

    def total(first: int, months: int) -> Column:
        """The revenue of some months, counted back from the last."""
        return F.coalesce(F.sum(F.when(back.between(first, first + months - 1), F.col("revenue"))), F.lit(0)).cast("double")

    def mean_and_growth(first: int) -> Column:
        year, before = total(first, 12), total(first + 12, 12)
        own = F.when((year > 0) & (before > 0), F.log(year / before)).otherwise(0.0)
        return F.struct((year / 12).alias("mean"), (own * before / (before + HALF_BELIEVED)).alias("growth"))

    recent = [F.coalesce(F.sum(F.when(back == n, F.col("revenue"))), F.lit(0)).cast(MONEY) for n in range(AHEAD)]
    markets = monthly.groupBy("billing_country").agg(
        mean_and_growth(AHEAD).alias("then"), mean_and_growth(0).alias("now"), F.array(*recent).alias("recent"), F.max(F.lit(last)).alias("last")
    )

    def row(at: int) -> Column:
        """A month counted from the last one; forecasts lie this far from the middle of the year that they rest on."""
        past = at <= 0
        base, ahead = ("then", at + AHEAD) if past else ("now", at)
        number = F.col("last") + at
        return F.struct(
            F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1).alias("sale_month"),
            (F.col("recent")[-at] if past else F.lit(None).cast(MONEY)).alias("revenue"),
            (F.col(f"{base}.mean") * F.exp(F.col(f"{base}.growth") * (ahead + 5.5) / 12)).alias("forecast"),
        )

    return markets.select("billing_country", F.inline(F.array(*[row(at) for at in range(1 - AHEAD, AHEAD + 1)])))
