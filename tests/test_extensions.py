"""Sketches, mining and models checked against brute force or held-out accuracy."""

import itertools
import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from cratedig import jobs
from cratedig.operators import  mining, quality, sketches
from cratedig.sources.tables import SCHEMAS


def _table(folder, name, cols):
    return duckdb.sql(f"SELECT {cols} FROM read_parquet('{folder}/{name}.parquet')").fetchall()


def test_approx_distinct_buyers_within_bounds(spark, sf001):
    got = {r.billing_country: r.approx_buyers for r in jobs.approx_distinct_buyers_by_country(spark, sf001).collect()}
    exact = defaultdict(set)
    for country, cust in _table(sf001, "invoice", "billing_country, customer_id"):
        exact[country]
        if cust is not None:
            exact[country].add(cust)
    assert set(got) == set(exact)
    for country, ids in exact.items():
        n = len(ids)
        if n < 100:
            assert got[country] == n
        else:
            assert abs(got[country] - n) <= 0.05 * n


def test_invoice_value_quantiles_within_two_percent(spark, sf001):
    rows = jobs.approx_invoice_value_quantiles(spark, sf001).collect()
    values = defaultdict(list)
    sql = """
        SELECT i.billing_country, coalesce(sum(l.unit_price * l.quantity), 0)::DOUBLE
        FROM read_parquet('{f}/invoice_line.parquet') l JOIN read_parquet('{f}/invoice.parquet') i USING (invoice_id)
        GROUP BY l.invoice_id, i.billing_country""".format(f=sf001)
    for country, v in duckdb.sql(sql).fetchall():
        values[country].append(v)
    assert len(rows) == len(values)
    for r in rows:
        vs = sorted(values[r.billing_country])
        assert r.invoices == len(vs)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = next(v for i, v in enumerate(vs) if (i + 1) >= q * len(vs))
            assert abs(got - exact) <= 0.02 * abs(exact) + 1e-9


def test_heavy_hitters_bounds(spark, sf001):
    got = {r.track_id: r.est_lines for r in jobs.heavy_hitter_tracks(spark, sf001).collect()}
    counts = Counter(t for (t,) in _table(sf001, "invoice_line", "track_id"))
    n = sum(counts.values())
    for track, f in counts.items():
        if f >= 0.01 * n:
            assert track in got
        if f < 0.005 * n:
            assert track not in got
    for track, est in got.items():
        assert abs(est - counts[track]) <= 0.001 * n


@pytest.mark.parametrize("min_support", [1, 2, 4, 30])
def test_co_purchase_pairs_with_very_large_invoices(spark, min_support):
    rng = random.Random(min_support)
    baskets = [set(range(60)), set(range(0, 80, 2)), set(range(3))] + [{rng.randrange(12) for _ in range(4)} for _ in range(60)]
    lines = spark.createDataFrame([(n, t) for n, b in enumerate(baskets) for t in [*b, min(b)]], "invoice_id long, track_id long")
    want = Counter(p for b in baskets for p in itertools.combinations(sorted(b), 2))
    got = {(r.track_a, r.track_b): r.invoices_together for r in mining.co_purchase_track_pairs(lines, min_support).collect()}
    assert got == {p: n for p, n in want.items() if n >= min_support}


def test_co_purchase_pairs_brute_force(spark, sf001):
    got = {(r.track_a, r.track_b): r.invoices_together for r in mining.co_purchase_track_pairs(
        spark.read.parquet(f"{sf001}/invoice_line.parquet"), min_support=3).collect()}
    baskets = defaultdict(set)
    for inv, trk in _table(sf001, "invoice_line", "invoice_id, track_id"):
        baskets[inv].add(trk)
    pairs = Counter()
    for items in baskets.values():
        pairs.update(itertools.combinations(sorted(items), 2))
    assert got == {p: c for p, c in pairs.items() if c >= 3}


def test_similar_playlists_brute_force(spark):
    # Made-up memberships: playlists 1 and 2 are near copies, 3 overlaps a little, 4 is empty of shared tracks.
    rows = [(1, t) for t in range(10)] + [(2, t) for t in range(9)] + [(2, 9), (2, 9)] \
        + [(3, t) for t in range(5, 15)] + [(4, 100)] + [(5, t) for t in range(9)] + [(6, None)]
    df = spark.createDataFrame(rows, SCHEMAS["playlist_track"])
    got = {(r.playlist_a, r.playlist_b): (r.shared, round(r.jaccard, 6))
           for r in mining.similar_playlists(df, 0.8).collect()}
    sets = defaultdict(set)
    for p, t in rows:
        if t is not None:
            sets[p].add(t)
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        jac = inter / len(sets[a] | sets[b])
        if inter and jac >= 0.8:
            want[(a, b)] = (inter, round(jac, 6))
    assert got == want and want


def test_similar_playlists_on_store(spark, sf001):
    pt = spark.read.parquet(f"{sf001}/playlist_track.parquet")
    sets = defaultdict(set)
    for p, t in _table(sf001, "playlist_track", "playlist_id, track_id"):
        sets[p].add(t)
    for t in (0.8, 0.1):
        got = {(r.playlist_a, r.playlist_b) for r in mining.similar_playlists(pt, t).collect()}
        want = set()
        for a, b in itertools.combinations(sorted(sets), 2):
            inter = len(sets[a] & sets[b])
            if inter and inter / len(sets[a] | sets[b]) >= t:
                want.add((a, b))
        assert got == want


def test_frequent_genre_sets_brute_force(spark, sf0001):
    got = {tuple(r.genres): r.customers for r in jobs.frequent_genre_sets(spark, sf0001).collect()}
    sql = f"""
        SELECT i.customer_id, t.genre_id FROM read_parquet('{sf0001}/invoice_line.parquet') l
        JOIN read_parquet('{sf0001}/invoice.parquet') i USING (invoice_id)
        JOIN read_parquet('{sf0001}/track.parquet') t USING (track_id) WHERE i.customer_id IS NOT NULL"""
    baskets = defaultdict(set)
    for cust, genre in duckdb.sql(sql).fetchall():
        baskets[cust]
        if genre is not None:
            baskets[cust].add(genre)
    need = 0.2 * len(baskets)
    want, level = {}, [frozenset([g]) for g in sorted({g for b in baskets.values() for g in b})]
    while level:
        kept = []
        for s in level:
            c = sum(1 for b in baskets.values() if s <= b)
            if c >= need:
                want[tuple(sorted(s))] = c
                kept.append(s)
        level = list({a | b for a in kept for b in kept if len(a | b) == len(a) + 1})
    assert got == want


def test_customer_clusters_union_find(spark, sf001):
    import unicodedata
    import re

    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in jobs.customer_duplicate_clusters(spark, sf001).collect()}
    rows = _table(sf001, "store_customer", "customer_id, email, phone")
    parent = {c: c for c, _, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    keys = defaultdict(list)
    for c, email, phone in rows:
        if email is not None and email.strip():
            keys["e" + unicodedata.normalize("NFC", email.strip().lower())].append(c)
        digits = re.sub(r"[^0-9]", "", phone or "")
        if len(digits) >= 7:
            keys["p" + digits].append(c)
    for members in keys.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for c in parent:
        groups[find(c)].append(c)
    want = {c: (min(g), len(g)) for g in groups.values() if len(g) > 1 for c in g}
    assert got == want and want


def test_connected_components_chain(spark):
    # A chain a-b-c-d linked through alternating keys needs several rounds.
    pairs = spark.createDataFrame([(1, "k1"), (2, "k1"), (2, "k2"), (3, "k2"), (3, "k3"), (4, "k3"), (9, "k9")],
                                  "customer_id BIGINT, key STRING")
    got = {r.customer_id: r.label for r in quality.connected_components(pairs).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 9: 9}


def test_rollup_levels_total_the_same(spark, sf001):
    df = jobs.revenue_rollup_year_genre_country(spark, sf001)
    totals = {r.level: (r.revenue, r.lines) for r in df.groupBy("level").agg(
        F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines")).collect()}
    assert set(totals) == {0, 1, 2, 3}
    assert len({v for v in totals.values()}) == 1
    fact_lines = jobs.track_invoice_details(spark, sf001).count()
    assert totals[0][1] == fact_lines


def test_recommendations_are_new_tracks(spark, sf0001):
    recs = jobs.track_recommendations(spark, sf0001)
    fact = jobs.track_invoice_details(spark, sf0001)
    assert recs.join(fact, ["customer_id", "track_id"], "left_semi").count() == 0
    per_customer = recs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("r"))
    assert per_customer.where((F.col("n") > 10) | (F.col("r") != F.col("n"))).count() == 0


def test_spend_forecast_shape(spark, sf0001):
    out = jobs.customer_spend_forecast(spark, sf0001)
    rows = out.collect()
    assert rows and all(r.forecast_revenue >= 0 for r in rows)
    assert len({r.forecast_year for r in rows}) == 1


def test_ignore_case_counts(spark):
    df = spark.createDataFrame([(1, "Rock"), (2, "rock  "), (3, " rock"), (4, None), (5, None)], SCHEMAS["genre"])
    got = {r.name_key: (r.cnt, r.spellings) for r in quality.label_counts_ignore_case(df, "name", "genre_id").collect()}
    assert got == {"rock": (2, 2), " rock": (1, 1), None: (2, 0)}


@pytest.mark.parametrize("share", [0.001, 0.05])
def test_heavy_hitters_share_parameter(spark, sf0001, share):
    lines = spark.read.parquet(f"{sf0001}/invoice_line.parquet")
    got = {r.track_id for r in sketches.heavy_hitter_tracks(lines, share).collect()}
    counts = Counter(t for (t,) in _table(sf0001, "invoice_line", "track_id"))
    n = sum(counts.values())
    assert got == {t for t, c in counts.items() if c >= share * n}
