"""Column expressions shared by the reports.

Every helper returns a built-in Spark ``Column`` so that the expressions stay
inside whole-stage code generation; nothing here runs Python per row.

The store's reports follow a few arithmetic conventions that differ from
Spark's defaults:

* money is ``unit_price * quantity`` summed into ``DECIMAL(18,2)``;
* ratios are rounded half away from zero, computed exactly in integers so that
  no intermediate rounding can move a value that sits at a half;
* "integer" means of counts truncate toward zero instead of rounding;
* a month difference counts calendar-month boundaries crossed, and a day
  difference counts midnights crossed;
* moving a timestamp back by months keeps the time of day and clamps to the
  last day of a shorter month.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(price: str | Column = "unit_price", quantity: str | Column = "quantity") -> Column:
    """Amount of one invoice line; NULL when the quantity is NULL."""
    return col(price) * col(quantity)


def revenue(price: str | Column = "unit_price", quantity: str | Column = "quantity") -> Column:
    """Sum of line amounts as ``DECIMAL(18,2)``; lines with a NULL quantity add nothing."""
    return F.sum(line_amount(price, quantity)).cast(MONEY)


def int_div(num: str | Column, den: str | Column) -> Column:
    """Integer quotient truncated toward zero; NULL when the divisor is 0 or NULL."""
    d = col(den)
    return F.when(d != 0, F.call_function("div", col(num), d))


def truncated_mean(values: str | Column) -> Column:
    """Mean of integer values truncated toward zero (an integer average)."""
    v = col(values)
    return int_div(F.sum(v), F.count(v))


def _as_units(x: Column) -> Column:
    # Values carry at most two decimals (money or counts): scale them to exact integers.
    return (x.cast("decimal(38,2)") * F.lit(100)).cast("decimal(38,0)")


def half_up_ratio(num: str | Column, den: str | Column, places: int = 2, factor: int = 1) -> Column:
    """``round(factor * num / den, places)``, half away from zero, as ``DECIMAL(18, places)``.

    The quotient is computed as an exact integer division of scaled integers,
    so no intermediate rounding happens. NULL when ``den`` is 0 or NULL.
    Inputs must have at most two decimal places (money or counts).
    """
    n = _as_units(col(num))
    d = _as_units(col(den))
    a = F.abs(n) * F.lit(factor * 10**places)
    b = F.abs(d)
    q = F.call_function("div", a * F.lit(2) + b, b * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    scaled = signed.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-places))
    return F.when(d != 0, scaled.cast(f"decimal(18,{places})"))


def percent(num: str | Column, den: str | Column) -> Column:
    """100 * num / den rounded half away from zero to two places."""
    return half_up_ratio(num, den, places=2, factor=100)


def round_half_up(x: str | Column, places: int = 0) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals)."""
    return F.round(col(x), places)


def month_boundaries(start: str | Column, end: str | Column) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end`` (Jan 31 to Feb 1 is 1)."""
    s, e = col(start), col(end)
    return (F.lit(12) * (F.year(e) - F.year(s)) + F.month(e) - F.month(s)).cast("int")


def midnights_between(start: str | Column, end: str | Column) -> Column:
    """Midnights crossed from ``start`` to ``end``, as an integer."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start))).cast("int")


def months_back(ts: str | Column, months: int) -> Column:
    """Move a timestamp back by calendar months, keeping the time and clamping the day."""
    return col(ts) - F.make_ym_interval(F.lit(0), F.lit(months))


def text_concat(*parts: str | Column) -> Column:
    """Concatenate texts treating NULL as empty text."""
    return F.concat_ws("", *[col(p) for p in parts])


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """``first last`` with a NULL part counting as empty text."""
    return text_concat(first, F.lit(" "), last)


def churn_text(rate: Column, first_row: Column) -> Column:
    """Churn label: a bare '%' on the first period, 'Gain' for a negative rate, else 'x.xx%'."""
    return (
        F.when(first_row, F.lit("%"))
        .when(rate.isNull(), F.lit(None).cast("string"))
        .when(rate < 0, F.lit("Gain"))
        .otherwise(F.concat(rate.cast("decimal(18,2)").cast("string"), F.lit("%")))
    )
