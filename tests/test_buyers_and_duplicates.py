"""Hand-worked cases of profiles, retention, releases and merged duplicates, on rows made up for the tests."""

from datetime import datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cratedig import jobs
from cratedig.plans import merging, profiles, releases, retention
from cratedig.sources.tables import SCHEMAS, SIDE_SCHEMAS, read_table

FACT = (
    "invoice_id long, customer_id long, invoice_date timestamp_ntz, track_id long, album_id long, unit_price decimal(10,2), "
    "quantity int, billing_country string"
)


def sales(spark, rows):
    return spark.createDataFrame([(i, c, datetime.fromisoformat(d), t, a, D(p), q, m) for i, c, d, t, a, p, q, m in rows], FACT)


def side(spark, table, rows):
    return spark.createDataFrame(rows, (SCHEMAS | SIDE_SCHEMAS)[table])


@pytest.fixture(scope="module")
def fact(spark):
    return sales(spark, [  # customer 1 buys three lines, then two, then one; nobody else's purchases fall twice
        (1, 1, "2017-01-31", 1, 1, "1", 1, "USA"), (1, 1, "2017-01-31", 2, 1, "1", 1, "USA"), (1, 1, "2017-01-31", 3, 2, "1", 1, "USA"),
        (2, 1, "2018-02-01", 1, 1, "1", 1, "USA"), (2, 1, "2018-02-01", 2, 1, "1", 1, "USA"), (3, 1, "2020-01-01", 1, 1, "5", None, "USA"),
        (3, 1, "2020-01-01", 1, 1, "5", 1, "USA"), (4, 2, "2017-01-01", 9, 2, "4", 2, "USA"), (5, 2, "2017-03-01", 9, None, "4", 1, "Peru"),
        (6, 9, "2018-05-05", 9, 2, "2", 1, "USA"), (7, None, "2020-05-05", 9, 2, "2", 1, "USA"),
    ])


def test_risk_factors_count_every_customer_under_each(spark, fact):
    people = spark.range(1, 5).toDF("customer_id")
    invoice = fact.select("invoice_id", "customer_id").distinct()
    demographic = side(spark, "customer_demographic", [(1, 1986, " Male"), (2, 1991, None), (3, None, "male"), (77, 1990, "x")])
    payment = side(spark, "invoice_payment", [(1, "card "), (2, "Cash"), (3, None), (4, "cash"), (5, "CASH"), (6, "card")])
    got = {(r.factor, r.value): tuple(r)[2:] for r in profiles.churn_risk_factors(fact, fact, people, invoice, demographic, payment).collect()}
    risky = (1, 1, D("100.00"), 4.0)
    assert got == {
        ("age", "30"): risky, ("age", "20"): (1, 0, D("0.00"), 0.0), ("age", None): (2, 0, D("0.00"), 0.0),
        ("gender", "male"): (2, 1, D("50.00"), 2.0), ("gender", None): (2, 0, D("0.00"), 0.0),
        ("payment_method", "card"): risky, ("payment_method", "cash"): (1, 0, D("0.00"), 0.0), ("payment_method", None): (2, 0, D("0.00"), 0.0),
        ("customer_type", "New"): (2, 1, D("50.00"), 2.0), ("customer_type", None): (2, 0, D("0.00"), 0.0),
    }
    calm = profiles.churn_risk_factors(fact.where("customer_id = 2"), fact, people, invoice, demographic, payment)
    assert calm.where("risk_ratio IS NOT NULL").count() == 0


def test_market_profiles_total_the_same(spark, fact):
    demographic = side(spark, "customer_demographic", [(1, 1987, "F"), (2, 1900, "f ")])
    payment = side(spark, "invoice_payment", [(1, "card"), (4, " Card"), (99, "x")])
    got = {(r.attribute, r.value): tuple(r)[2:] for r in profiles.market_profile_breakdown(fact, demographic, payment).collect()}
    assert got == {
        ("age", "30"): (1, 3, D("10.00"), D("3.33")), ("age", "110"): (1, 1, D("8.00"), D("8.00")), ("age", None): (1, 2, D("4.00"), D("2.00")),
        ("gender", "f"): (2, 4, D("18.00"), D("4.50")), ("gender", None): (1, 2, D("4.00"), D("2.00")),
        ("payment_method", "card"): (2, 2, D("11.00"), D("5.50")), ("payment_method", None): (2, 4, D("11.00"), D("2.75")),
    }


def test_cohorts_by_month_of_the_first_purchase(fact):
    got = {tuple(r) for r in retention.customer_retention_cohorts(fact).collect()}
    assert got == {
        ("2017-01", 0, 2, 2, D("100.00")), ("2017-01", 2, 2, 1, D("50.00")), ("2017-01", 13, 2, 1, D("50.00")),
        ("2017-01", 36, 2, 1, D("50.00")), ("2018-05", 0, 1, 1, D("100.00")),
    }


def test_customers_won_kept_regained_and_lost(spark, fact):
    people = spark.createDataFrame([(1, "USA"), (2, "USA"), (3, "USA")], "customer_id long, country string")
    got = {tuple(r) for r in retention.regional_churn(fact, people).collect()}
    assert got == {("USA", 2017, 2, 2, 0, 0, 0, None), ("USA", 2018, 1, 0, 1, 0, 1, D("50.00")), ("USA", 2019, 0, 0, 0, 0, 1, D("100.00")),
                   ("USA", 2020, 1, 0, 0, 1, 0, None)}


def test_only_albums_without_any_physical_track_are_candidates(spark, fact):
    track = side(spark, "track", [(n, "t", a, m, 1, None, 1) for n, a, m in [(1, 1, 1), (9, 2, 1), (10, 2, None), (11, 3, 2), (12, 3, 1), (13, None, 2)]])
    album = side(spark, "album", [(1, "A", 1), (2, "B", 8), (3, "C", 1)])
    artist, media = side(spark, "artist", [(1, "x")]), side(spark, "media_type", [(1, "MP3"), (2, "Vinyl record")])
    more = sales(spark, [(8, 3, "2020-01-01", 12, 3, "50", 1, "USA"), (9, 3, "2020-01-01", 5, 44, "50", 1, "USA")])
    got = {tuple(r) for r in releases.physical_release_candidates(fact.unionByName(more), track, album, artist, media).collect()}
    assert got == {(1, "A", "x", D("9.00"), 5, 1, 2), (2, "B", None, D("13.00"), 5, 3, 1)}


def test_release_dates_that_do_not_exist_are_set_aside(spark, scratch):
    side(spark, "album", [(1, "a", 1), (2, "b", None), (3, "c", 1)]).withColumn("release_year", F.lit(7)).write.parquet(f"{scratch}/s/album.parquet")
    dates = ["1998", " 1997-05 ", "2000-02-29", "2001-02-29", "1900-02-29", "0000", "1990-13", "1990-00", "1990-01-00", "1990-04-31", "990", "soon", "", None, "19９0"]
    rows = [(n, 1, d) for n, d in enumerate(dates)] + [(50, 2, "1990-1"), (51, None, "1980"), (52, 8, "1980"), (53, 3, "0001-12-31")]
    side(spark, "album_release", rows).write.parquet(f"{scratch}/s/album_release.parquet")
    got = releases.album_release_years(spark, f"{scratch}/s", f"{scratch}/t")
    assert got.columns == ["album_id", "title", "artist_id", "release_year"]
    assert {(r.album_id, r.release_year) for r in got.collect()} == {(1, 1997), (2, None), (3, 1)}
    aside = {r.release_id: r.reason for r in spark.read.parquet(f"{scratch}/t/album_release_quarantine.parquet").collect()}
    impossible = dict.fromkeys(range(3, 10), "impossible_date")
    assert aside == impossible | {10: "not_a_date", 11: "not_a_date", 12: "no_date", 13: "no_date", 14: "not_a_date", 50: "not_a_date",
                                  51: "missing_album", 52: "missing_album"}


def test_merged_duplicates_leave_nothing_to_merge(spark, sf0001, scratch):
    lines = merging.merge_store_duplicates(spark, sf0001, f"{scratch}/a")
    assert lines.columns == ["invoice_line_id", "invoice_id", "track_id", "customer_id", "unit_price", "quantity"]
    amount = F.sum(F.col("unit_price") * F.col("quantity"))
    once = jobs.invoice_line_dedup(spark, sf0001)
    assert lines.count() == once.count() and lines.agg(amount).first() == once.agg(amount).first()
    replaced = {t: {r.old_id: r.kept_id for r in spark.read.parquet(f"{scratch}/a/replaced_id.parquet").where(F.col("table_name") == t).collect()}
                for t in ("store_customer", "track")}
    assert all(replaced.values())
    buyer = {r.invoice_id: r.customer_id for r in read_table(spark, sf0001, "invoice").collect()}
    was = {r.invoice_line_id: r for r in once.collect()}
    for r in lines.collect():
        old = was[r.invoice_line_id]
        assert r.track_id == replaced["track"].get(old.track_id, old.track_id)
        assert r.customer_id == replaced["store_customer"].get(buyer.get(r.invoice_id), buyer.get(r.invoice_id))
    kept = {r.track_id for r in read_table(spark, f"{scratch}/a", "track").collect()}
    assert kept == {r.track_id for r in read_table(spark, sf0001, "track").collect()} - set(replaced["track"])
    merging.merge_store_duplicates(spark, f"{scratch}/a", f"{scratch}/b")
    assert spark.read.parquet(f"{scratch}/b/replaced_id.parquet").count() == 0


def test_catalogue_names_merge_through_artists(spark, scratch):
    tables = {
        "genre": [(5, "Rock"), (3, " rock "), (4, None), (6, None), (7, " "), (8, "")],
        "media_type": [(1, "CD"), (2, "CD")], "artist": [(1, "Ann"), (2, "ANN"), (3, "Bo")],
        "album": [(1, "Live", 1), (2, "live ", 2), (3, "Live", 3), (4, "Live", None), (5, "Live", None), (6, "Live", 99)],
        "track": [(1, "x", 2, 2, 5, None, 1), (2, "x", 77, None, 4, None, 1)], "album_release": [(1, 2, "1990"), (2, None, "1990")],
    }
    for name, rows in tables.items():
        side(spark, name, rows).write.parquet(f"{scratch}/s/{name}.parquet")
    got = {tuple(r) for r in merging.merge_catalogue_duplicates(spark, f"{scratch}/s", f"{scratch}/t").collect()}
    assert got == {("genre", 5, 3), ("media_type", 2, 1), ("artist", 2, 1), ("album", 2, 1)}
    assert {(r.track_id, r.album_id, r.media_type_id, r.genre_id) for r in read_table(spark, f"{scratch}/t", "track").collect()} == {(1, 1, 1, 3), (2, 77, None, 4)}
    assert {(r.release_id, r.album_id) for r in read_table(spark, f"{scratch}/t", "album_release").collect()} == {(1, 1), (2, None)}
    assert {(r.album_id, r.artist_id) for r in read_table(spark, f"{scratch}/t", "album").collect()} == {(1, 1), (3, 3), (4, None), (5, None), (6, 99)}
    assert merging.merge_catalogue_duplicates(spark, f"{scratch}/t", f"{scratch}/u").count() == 0
