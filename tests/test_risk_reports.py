"""Hand-worked values of the risk and market-entry reports, on sales made up for the tests.

Customer 1 buys three lines, then two, then one, and none in 2020: high risk. Customer 2 falls only once, and
customer 3 falls twice but rises in 2020.
"""

from datetime import datetime
from decimal import Decimal as D

import pytest

from cratedig.operators import quality
from cratedig.plans import  rollups
from cratedig.sources.tables import SCHEMAS, Store
from test_hand_cases import fact_rows, frame


@pytest.fixture(scope="module")
def fact(spark):
    return fact_rows(spark, [
        (1, 1, 1, "2", 1, 1, "2017-01-01", "USA", 1, 1), (2, 1, 2, "2", 1, 1, "2017-01-01", "USA", 1, 1), (3, 1, 3, "2", 1, 1, "2017-01-01", "USA", 3, 2),
        (4, 2, 1, "2", 1, 1, "2018-01-01", "USA", 1, 1), (5, 2, 3, "2", 1, 1, "2018-01-01", "USA", 3, 2), (6, 3, 1, "2", 1, 1, "2019-01-01", "USA", 1, 1),
        (7, 4, 1, "4", 2, 2, "2017-06-30", "USA", 1, 1), (8, 4, 4, "1", 1, 2, "2017-06-30", "USA", 2, 3), (9, 5, 4, "1", None, 2, "2020-06-30", "USA", 2, 3),
        (10, 6, 4, "1", 1, 3, "2017-01-01", "Peru", 2, 3), (11, 6, 4, "1", 1, 3, "2017-01-01", "Peru", 2, 3), (12, 6, 4, "1", 1, 3, "2017-01-01", "Peru", 2, 3),
        (13, 7, 4, "1", 1, 3, "2018-01-01", "Peru", 2, 3), (14, 7, 4, "1", 1, 3, "2018-01-01", "Peru", 2, 3), (15, 8, 4, "1", 1, 3, "2019-02-01", "Peru", 2, 3),
        (16, 9, 4, "1", 1, 3, "2020-12-30", "Peru", 2, 3), (17, 9, 4, "1", 1, 3, "2020-12-30", "Peru", 2, 3), (18, 10, 4, "1", 1, None, "2020-12-30", "Peru", 2, 3),
    ])


@pytest.fixture(scope="module")
def customer(spark):
    homes = [(1, "USA", "Reno"), (2, "USA", "Ely"), (3, "Peru", "Lima"), (4, "USA", "Reno"), (5, "Chile", None)]
    return frame(spark, "store_customer", [(n, f"F{n}", "L", None, "a", city, None, country, None, None, None, None, None) for n, country, city in homes])


@pytest.fixture(scope="module")
def catalogue(spark):
    album = frame(spark, "album", [(1, "A", 1), (2, "B", 1), (3, "C", 2)])
    return album, frame(spark, "artist", [(1, "Ann"), (2, "Bo")]), frame(spark, "genre", [(1, "Rock"), (2, "Jazz"), (3, None)])


def test_scorecard_joins_all_measures_of_a_country(fact, customer):
    lines = fact.select("invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity")
    invoices = fact.select("invoice_id", "customer_id").distinct()
    got = {tuple(r) for r in rollups.market_entry_scorecard(fact, lines, invoices, customer).collect()}
    assert got == {("USA", 1, D("21.00"), D("72.41"), 2, D("10.50"), D("33.33"), "Reno"), ("Peru", 2, D("8.00"), D("27.59"), 1, D("8.00"), D("0.00"), "Lima")}


def test_strict_mode_names_the_broken_links(spark):
    rows = {name: [] for name in SCHEMAS} | {
        "employee": [(1, "f", "l", "t", None, None, "e")], "store_customer": [(1, "f", "l", None, "a", "c", None, "x", None, None, None, None, 1)],
        "invoice": [(1, 1, datetime(2020, 1, 1), "a", None, None, None, None), (2, None, datetime(2020, 1, 1), "a", None, None, None, None)],
        "track": [(1, "t", None, None, None, None, None)], "invoice_line": [(1, 1, 1, D(1), 1)],
    }
    sound = Store({name: frame(spark, name, r) for name, r in rows.items()})
    assert quality.require_foreign_keys(sound).count() == 4
    broken = sound.with_tables(invoice_line=frame(spark, "invoice_line", [(1, 1, 9, D(1), 1)]))
    with pytest.raises(quality.ForeignKeyViolation, match="track"):
        quality.require_foreign_keys(broken)
