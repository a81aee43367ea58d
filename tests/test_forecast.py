"""The revenue forecast: what it returns, what it may know, and that it beats repeating last year's month."""

from pyspark.sql import functions as F

from cratedig import jobs
from cratedig.plans import forecast


def _errors(rows, fact):
    """Summed absolute errors of the forecast and of each country's revenue twelve months earlier."""
    earlier = {(r[0], r[1]): float(r[2] or 0) for r in fact.groupBy("billing_country", F.date_format(F.add_months("invoice_date", 12), "yyyy-MM")).agg(
        F.sum(F.col("unit_price") * F.col("quantity"))).collect()}
    past = [r for r in rows if r.revenue is not None]
    return (sum(abs(r.forecast - float(r.revenue)) for r in past),
            sum(abs(earlier.get((r.billing_country, r.sale_month), 0) - float(r.revenue)) for r in past))


def test_forecast_beats_last_years_months(spark, sf001):
    fact = jobs.track_invoice_details(spark, sf001)
    rows = jobs.market_revenue_forecast(spark, sf001).collect()
    countries = {r[0] for r in fact.select("billing_country").distinct().collect() if r[0] is not None}
    months = [f"2020-{n:02d}" for n in range(7, 13)] + [f"2021-{n:02d}" for n in range(1, 7)]
    assert sorted((r.billing_country, r.sale_month) for r in rows) == sorted((c, m) for c in countries for m in months)
    assert all(r.forecast is not None and (r.revenue is None) == (r.sale_month >= "2021") for r in rows)
    own, repeated = _errors(rows, fact)
    assert own < repeated


def test_past_forecasts_do_not_know_later_sales(spark, sf001):
    fact = jobs.track_invoice_details(spark, sf001)
    # Made-up sales: the last half year sells ten times as much.
    changed = fact.withColumn("quantity", F.when(F.col("invoice_date") >= "2020-07-01", F.col("quantity") * 10).otherwise(F.col("quantity")))
    first, second = ({(r.billing_country, r.sale_month): r.forecast for r in forecast.market_revenue_forecast(f).where("revenue IS NOT NULL").collect()}
                     for f in (fact, changed))
    assert first == second
    assert forecast.market_revenue_forecast(fact.limit(0)).count() == 0
