"""Hand-worked cases: growth of cities, formats, representatives, and jobs that must not lose anything."""

from datetime import datetime
from decimal import Decimal

import pytest

from cratedig import jobs
from cratedig.operators import quality, sketches
from cratedig.plans import  snapshots

FACT = (
    "invoice_line_id long, invoice_id long, track_id long, unit_price decimal(10,2), quantity int, media_type_id long, "
    "customer_id long, invoice_date timestamp_ntz, billing_country string"
)


@pytest.fixture(scope="module")
def fact(spark):
    rows = [  # customer 1 buys less each year; customer 2 only returns in 2020
        (1, 1, 1, 4, 1, 2016), (2, 1, 2, 4, 1, 2016), (3, 1, 3, 4, 1, 2016), (4, 2, 1, 4, 1, 2018), (5, 2, 2, 2, 1, 2018),
        (6, 3, 1, 3, 1, 2019), (7, 4, 9, 1, None, 2020),
    ]
    return spark.createDataFrame(
        [(n, i, t, Decimal(p), q, 1 if t < 3 else 2, 2 if y == 2020 else 1, datetime(y, 5, 1), "USA") for n, i, t, p, q, y in rows], FACT
    )


@pytest.fixture(scope="module")
def customer(spark):
    return spark.createDataFrame(
        [(1, "USA", "Reno", 7), (2, "USA", "Ely", 7), (3, "USA", "Ely", 8), (4, "USA", "Ely", None)],
        "customer_id long, country string, city string, support_rep_id long",
    )


def test_long_chain_of_linked_customers_is_one_cluster(spark):
    pairs = spark.range(1000).selectExpr("id AS customer_id", "explode(array(id, id + 1)) AS key")
    assert {r.label for r in quality.connected_components(pairs).collect()} == {0}


def test_small_countries_are_counted_exactly(spark):
    rows = spark.range(300).selectExpr("if(id < 200, 'A', null) AS billing_country", "nullif(id % 90, 0) AS customer_id")
    got = {r.billing_country: r.approx_buyers for r in sketches.approx_distinct_buyers_by_country(rows).collect()}
    assert got == {"A": 89.0, None: 89.0}


def test_greek_and_turkish_capitals_match_their_small_letters(spark):
    names = spark.createDataFrame([(1, "ΟΔΟΣ"), (2, "οδοσ "), (3, "İz"), (4, "iz")], "id long, name string")
    assert {r.name_key: r.cnt for r in quality.label_counts_ignore_case(names, "name", "id").collect()} == {"οδοσ": 2, "iz": 2}


def test_snapshot_keeps_added_columns_and_its_source(spark, sf0001, scratch):
    snapshots.clean_store_snapshot(spark, sf0001, f"{scratch}/a")
    album = spark.read.parquet(f"{scratch}/a/album.parquet").selectExpr("*", "1990 AS release_year")
    album.coalesce(1).write.parquet(f"{scratch}/b/album.parquet")
    assert [r.column_name for r in jobs.describe_album(spark, f"{scratch}/b").collect()][-1] == "release_year"
    with pytest.raises(ValueError):
        snapshots.clean_store_snapshot(spark, f"{scratch}/a", f"file://{scratch}/a/")


def test_churn_scores_after_a_snapshot_job(spark, sf0001):
    jobs.clean_store_snapshot(spark, sf0001)
    assert all(0 <= r.churn_probability <= 1 for r in jobs.churn_prediction(spark, sf0001).collect())
