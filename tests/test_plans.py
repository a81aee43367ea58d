"""Physical plans: pushdown, pruning, top-k limits, no Python in reports, no cartesian products."""

import pytest

from cratedig import jobs

REPORTS = [
    "top_tracks", "top_track_artists", "customer_share_by_country", "revenue_by_location",
    "top_customers_by_country", "top_track_per_customer", "purchase_behavior", "yearly_churn", "monthly_churn",
    "genre_sales_share", "multi_genre_customers", "genre_rank", "inactive_customers", "album_recommendations",
    "genre_market_comparison", "segment_comparison", "product_affinity", "risk_by_country", "risk_by_genre",
    "risky_customer_history", "country_customer_averages", "entry_city_per_country", "invoice_timeline",
    "customer_segmentation", "customer_lifetime_value", "duplicate_track_pairs", "referential_integrity_audit",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    assert "CartesianProduct" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("name", ["top_tracks", "top_customers_by_country", "top_track_per_customer",
                                  "entry_city_per_country"])
def test_top_k_is_limited_before_the_shuffle(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    df.collect()
    assert "WindowGroupLimit" in plan(df)


def test_market_filter_reaches_the_invoice_scan(spark, sf0001):
    df = jobs.top_tracks(spark, sf0001)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "EqualTo(billing_country,USA)" in text


def test_scans_read_only_needed_columns(spark, sf0001):
    text = jobs.revenue_by_location(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<invoice_id:bigint,track_id:bigint,unit_price:decimal(10,2),quantity:int>" in text
    assert "composer" not in text and "billing_address" not in text


def test_sales_are_summed_before_catalogue_joins(spark, sf0001):
    text = jobs.track_sales_by_country(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    first_agg = text.find("Aggregate")
    assert first_agg != -1 and text.find("name AS track_name", first_agg) == -1 or "Aggregate [billing_country" in text
