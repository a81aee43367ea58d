"""Offers, the launch plan and the log of cleaning, by hand-worked rows made up for the tests or brute force."""

from collections import Counter, defaultdict
from decimal import Decimal as D

from cratedig import jobs
from cratedig.plans import releases, retention, snapshots
from cratedig.sources.tables import SCHEMAS, read_table
from test_hand_cases import fact_rows, frame


def test_offers_are_the_best_albums_that_customers_lack(spark):
    def falling(person, first, albums, genre):
        """Lines of a customer who buys less each year, one for each album and year."""
        years = [(2017, albums), (2018, albums[:-1]), (2019, albums[:-2])]
        return [(first + 10 * y + n, first + y, a, "1", 1, person, f"{y}-01-01", "USA", genre, a) for y, own in years for n, a in enumerate(own)]

    rows = falling(1, 10**5, [1, 2, 4], 1) + falling(2, 2 * 10**5, [1, 2, 3, 4, 5], 1) + falling(3, 3 * 10**5, [8, 9, 77], None) + falling(4, 4 * 10**5, [6, 7, 5], 2)
    rows += [(1, 1, a, p, 1, 9, "2020-01-01", "Peru", 1, a) for a, p in [(1, "90"), (2, "80"), (3, "70"), (4, "70"), (5, "60"), (50, "75")]]
    rows += [(2, 2, 8, "5", None, 9, "2020-01-01", "Peru", 2, 8)]
    people = frame(spark, "store_customer", [(n, "f", "l", None, "a", "c", None, "x", None, None, None, f"e{n}", 7) for n in range(1, 10)])
    albums = frame(spark, "album", [(n, f"A{n}", 1) for n in range(1, 10)])
    got = {tuple(r) for r in retention.retention_offers(fact_rows(spark, rows), people, albums).collect()}
    # Customer 2 has every album of the genre that the album table knows; customer 3 has no known genre.
    assert got == {(1, "e1", 7, 1, 3, "A3"), (2, "e2", 7, 1, None, None), (3, "e3", 7, None, None, None), (4, "e4", 7, 2, 8, "A8")}


def test_launch_plan_covers_the_demand_of_entry_cities(spark):
    fact = fact_rows(spark, [(n, n, t, p, 1, c, "2020-01-01", "Peru", 1, a) for n, (t, p, c, a) in enumerate(
        [(1, "5", 1, 1), (1, "1", 2, 1), (2, "6", 1, 2), (3, "3", 2, 3), (4, "9", 1, 4), (2, "1", 3, 2), (5, "50", None, 1)])])
    people = frame(spark, "store_customer", [(n, "f", "l", None, "a", city, None, "X", None, None, None, None, None) for n, city in [(1, None), (2, None), (3, "c")]])
    track = frame(spark, "track", [(n, "t", n, 2 if n == 4 else 1, 1, None, 1) for n in range(1, 5)])
    album, artist = frame(spark, "album", [(n, f"A{n}", 1) for n in range(1, 5)]), frame(spark, "artist", [(1, "Ann")])
    media = frame(spark, "media_type", [(1, "MP3"), (2, "Vinyl record")])
    got = {tuple(r) for r in releases.physical_launch_plan(fact, people, track, album, artist, media).collect()}
    assert got == {
        ("X", None, 1, "A1", "Ann", D("6.00"), 2, 2, 1, D("80.00")), ("X", None, 2, "A2", "Ann", D("6.00"), 1, 1, 1, D("80.00")),
        ("X", None, 3, "A3", "Ann", D("3.00"), 1, 1, 3, D("100.00")),
    }


def test_launch_plan_of_repeated_customers_and_missing_values(spark):
    """Customer 1 was entered twice; some lines lack a quantity, an album or a customer."""
    fact = fact_rows(spark, [(n, n, t, "2", q, c, "2020-01-01", "Peru", 1, a) for n, (t, q, c, a) in enumerate(
        [(1, 3, 1, 1), (1, None, 1, 1), (2, None, 2, 2), (3, 9, 1, None), (1, 5, None, 1), (4, 1, 1, 4), (5, 1, 1, 5), (1, 1, 8, 1)])])
    people = frame(spark, "store_customer", [(n, "f", "l", None, "a", "c", None, "X", None, None, None, None, None) for n in (1, 1, 2)])
    track = frame(spark, "track", [(n, "t", a, m, 1, None, 1) for n, a, m in [(1, 1, 1), (2, 2, None), (3, None, 2), (4, 4, 1), (6, 4, 2), (5, 5, 1)]])
    album, artist = frame(spark, "album", [(1, "A1", 1), (2, None, 9), (4, "A4", 1)]), frame(spark, "artist", [(1, "Ann")])
    media = frame(spark, "media_type", [(1, "MP3"), (2, "Vinyl record")])
    got = {tuple(r) for r in releases.physical_launch_plan(fact, people, track, album, artist, media).collect()}
    assert got == {("X", "c", 1, "A1", "Ann", D("12.00"), 6, 2, 1, D("100.00")), ("X", "c", 2, None, None, D("0.00"), 0, 1, 2, D("100.00"))}


def test_launch_plan_leaves_out_other_sales_before_lines_are_joined(spark, sf0001):
    plan = jobs.physical_launch_plan(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    for key, table in (("customer_id", "invoice_id"), ("album_id", "track_id")):
        kept = plan.split(f"Join LeftSemi, ({key}")[1]
        assert kept.split("Relation [")[1].startswith(table)


def test_change_log_restores_the_raw_store(spark, sf0001, scratch):
    log = snapshots.cleaning_change_log(spark, sf0001, scratch).collect()
    assert len({(r.table_name, r.row_id, r.column_name) for r in log}) == len(log)
    changes = defaultdict(dict)
    for r in log:
        changes[r.table_name, r.row_id][r.column_name] = r
    changed = {r.table_name: r.changed_rows for r in jobs.clean_store_snapshot(spark, sf0001).collect()}
    assert Counter(t for (t, _), c in changes.items() if all(r.change == "updated" for r in c.values())) == {t: n for t, n in changed.items() if n}
    for table in ("playlist", "track", "employee", "store_customer"):
        key = SCHEMAS[table].names[0]
        restored = {r[key]: r.asDict() | {c: x.old_value for c, x in changes.get((table, r[key]), {}).items()}
                    for r in read_table(spark, f"{scratch}/snapshot", table).collect()}
        restored |= {n: {key: n, "name": c["name"].old_value} for (t, n), c in changes.items() if t == table and "name" in c and c["name"].change == "removed"}
        assert restored == {r[key]: r.asDict() for r in read_table(spark, sf0001, table).collect()}
    assert snapshots.cleaning_change_log(spark, f"{scratch}/snapshot", f"{scratch}/again").count() == 0
