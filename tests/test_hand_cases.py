"""Small hand-worked cases that pin the semantics of the reports, including odd rows."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cratedig.functions.columns import churn_text, half_up_ratio, month_boundaries, months_back, percent
from cratedig.operators import cleaning, quality
from cratedig.sources.tables import SCHEMAS, SchemaMismatch, add_column, conform, describe_table


def ts(s):
    return dt.datetime.fromisoformat(s)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def fact_rows(spark, rows):
    """Sales-fact rows from (line_id, invoice_id, track_id, price, qty, customer, date, country, genre, album)."""
    out = []
    for lid, inv, trk, price, qty, cust, date, country, genre, album in rows:
        out.append((lid, inv, trk, D(price), qty, f"t{trk}", album, 1, genre, cust, ts(date), "addr", "city",
                    None, country, None))
    schema = ("invoice_line_id BIGINT, invoice_id BIGINT, track_id BIGINT, unit_price DECIMAL(10,2), quantity INT, "
              "track_name STRING, album_id BIGINT, media_type_id BIGINT, genre_id BIGINT, customer_id BIGINT, "
              "invoice_date TIMESTAMP_NTZ, billing_address STRING, billing_city STRING, billing_state STRING, "
              "billing_country STRING, billing_postal_code STRING")
    return spark.createDataFrame(out, schema)


def test_foreign_key_counts_null_and_orphan(spark):
    child = spark.createDataFrame([(1, 1), (2, 9), (3, None)], "id BIGINT, k BIGINT")
    parent = spark.createDataFrame([(1,), (1,)], "k BIGINT")  # a parent key present twice counts once
    row = quality.check_foreign_key("fk", child, "k", parent, "k").collect()[0]
    assert (row.child_rows, row.null_keys, row.orphan_rows) == (3, 1, 1)
    orphans = quality.orphans("fk", child, "id", "k", parent, "k").collect()
    assert [(r.child_id, r.orphan_key) for r in orphans] == [(2, 9)]


def test_duplicate_rows_ignore_null_names(spark):
    df = frame(spark, "playlist", [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, None)])
    got = sorted(r.playlist_id for r in quality.duplicate_rows(df, "name", "playlist_id").collect())
    assert got == [1, 2]


def test_duplicate_pairs_both_directions_with_name_count(spark):
    df = frame(spark, "track", [
        (1, "x", 10, 1, 1, None, 100), (2, "x", 10, 1, 1, "c", 100), (3, "x", 11, 1, 1, None, 100),
        (4, "y", None, 1, 1, None, 5), (5, "y", None, 1, 1, None, 5),  # NULL album equals nothing
    ])
    got = quality.duplicate_pairs(df, "track_id", "name", ["album_id", "genre_id", "milliseconds"]).collect()
    assert sorted((r.t1_track_id, r.t2_track_id, r.t1_cnt, r.t2_cnt) for r in got) == [(1, 2, 3, 3), (2, 1, 3, 3)]


def test_composer_rules(spark):
    df = frame(spark, "track", [
        (1, "a", 1, 1, 1, "A/B", 1), (2, "b", 1, 1, 1, "A/AC/DC", 1), (3, "c", 1, 1, 1, None, 1),
        (4, "d", 1, 1, 1, "A / B ", 1), (5, "e", 1, 1, 1, "", 1),
    ])
    once = cleaning.fill_composer(cleaning.normalize_composer(df))
    got = {r.track_id: r.composer for r in once.collect()}
    assert got == {1: "A, B", 2: "A/AC/DC", 3: "Unknown", 4: "A ,  B ", 5: ""}
    twice = cleaning.fill_composer(cleaning.normalize_composer(once))
    assert sorted(twice.collect()) == sorted(once.collect())


def test_phone_prefix_uses_old_phone(spark):
    df = frame(spark, "employee", [
        (1, "f", "l", "t", "1", None, "e"), (2, "f", "l", "t", "1", "+2", "e"),
        (3, "f", "l", "t", "+1", "2", "e"), (4, "f", "l", "t", None, "2", "e"),
    ])
    got = {r.employee_id: (r.phone, r.fax) for r in cleaning.prefix_employee_phones(df).collect()}
    assert got == {1: ("+1", "+"), 2: ("+1", "++2"), 3: ("+1", "2"), 4: (None, "2")}
    again = {r.employee_id: (r.phone, r.fax) for r in
             cleaning.prefix_employee_phones(cleaning.prefix_employee_phones(df)).collect()}
    assert again == got


def test_customer_fills_only_null(spark):
    df = frame(spark, "store_customer", [
        (1, "a", "b", None, "ad", "c", None, "X", None, None, None, "e", 1),
        (2, "a", "b", "", "ad", "c", " ", "X", "", "", "", "e", 1),
    ])
    got = {r.customer_id: (r.company, r.state, r.postal_code, r.phone, r.fax) for r in
           cleaning.clean_customer_contacts(df).collect()}
    assert got == {1: ("NA", "None", "None", "None", "None"), 2: ("", " ", "", "", "")}


def test_delete_playlists_keeps_null_ids(spark):
    df = spark.createDataFrame([(2, "a"), (3, "b"), (None, "c")], SCHEMAS["playlist"])
    got = sorted((r.playlist_id or 0) for r in cleaning.delete_playlists(df).collect())
    assert got == [0, 3]


def test_half_up_ratio_is_exact(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (1, 3), (2, 3), (57, 200), (5, 0)], "n BIGINT, d BIGINT")
    got = [r.p for r in df.select(half_up_ratio("n", "d").alias("p")).collect()]
    assert got == [D("0.13"), D("-0.13"), D("0.33"), D("0.67"), D("0.29"), None]
    pct = [r.p for r in df.select(percent("n", "d").alias("p")).collect()]
    assert pct[:3] == [D("12.50"), D("-12.50"), D("33.33")]


def test_month_arithmetic(spark):
    df = spark.createDataFrame(
        [(ts("2017-01-01 00:00:00"), ts("2020-01-31 00:00:00")), (ts("2017-01-31 00:00:00"), ts("2020-02-01 00:00:00")),
         (ts("2020-05-31 10:00:00"), ts("2020-05-31 10:00:00"))], "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ")
    got = df.select(month_boundaries("a", "b").alias("m"), months_back("b", 3).alias("back")).collect()
    assert [r.m for r in got] == [36, 37, 0]
    assert got[2].back == ts("2020-02-29 10:00:00")


def test_churn_text(spark):
    df = spark.createDataFrame([(1, 8), (2, 7), (3, 7), (4, 9)], "y INT, n BIGINT")
    from pyspark.sql import Window
    w = Window.orderBy("y")
    prev = F.lag("n").over(w)
    got = [r.c for r in df.select(churn_text(percent(prev - F.col("n"), prev), prev.isNull()).alias("c"))
           .orderBy("y").collect()]
    assert got == ["%", "12.50%", "0.00%", "Gain"]


def test_schema_checks(spark):
    bad = spark.createDataFrame([(1, "x")], "album_id STRING, title STRING")
    with pytest.raises(SchemaMismatch):
        conform(bad, "album")
    album = frame(spark, "album", [(1, "t", 2)])
    assert [tuple(r) for r in describe_table(album).collect()] == [
        (1, "album_id", "bigint"), (2, "title", "string"), (3, "artist_id", "bigint")]
    wide = add_column(album, "release_year", "int")
    assert wide.columns[-1] == "release_year" and wide.collect()[0].release_year is None
    with pytest.raises(ValueError):
        add_column(wide, "Release_Year", "int")
