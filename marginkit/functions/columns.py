"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs Python at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginkit.schemas import MONEY

# Text that reads as a decimal number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Highest rim size an open-ended band accepts.
OPEN_RIM_MAX = 9999


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def z(c: str | Column) -> Column:
    """The value, or 0 when NULL."""
    return F.coalesce(col(c), F.lit(0))


def money(c: str | Column) -> Column:
    """Exact money value at six decimal places."""
    return col(c).cast(MONEY)


def lenient_integer(c: str | Column, target: str = "bigint") -> Column:
    """Read text as a whole number, forgiving padding and a decimal form.

    Outer spaces are removed; text that reads as a decimal number becomes that
    number rounded half away from zero; anything else, and values out of range,
    become NULL. '007' -> 7, ' 42 ' -> 42, '18.0' -> 18, 'N/A' -> NULL.
    """
    text = F.trim(col(c))
    whole = text.try_cast("decimal(38,0)")
    return F.when(text.rlike(NUMBER_TEXT), whole.try_cast(target))


def strict_date(c: str | Column, column_name: str) -> Column:
    """ISO ``YYYY-MM-DD`` text as a date; NULL stays NULL, anything else fails the run."""
    text = col(c)
    parsed = F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
    error = F.raise_error(
        F.concat(F.lit(f"invalid ISO date in {column_name}: '"), text, F.lit("'"))
    )
    return F.when(text.isNull(), F.lit(None).cast("date")).otherwise(
        F.coalesce(parsed, error.cast("date"))
    )


def trim_upper(c: str | Column) -> Column:
    """Text without outer spaces, upper-cased (NULL stays NULL)."""
    return F.upper(F.trim(col(c)))


def postal_zone(c: str | Column) -> Column:
    """First three characters of a postal code with all spaces removed, upper-cased.

    NULL counts as empty text, so a missing code gives ''.
    """
    packed = F.replace(F.coalesce(col(c), F.lit("")), F.lit(" "), F.lit(""))
    return F.upper(F.left(packed, F.lit(3)))


def rim_band(matrix: str | Column) -> tuple[Column, Column]:
    """Parse rim-band text into an inclusive integer range (rim_min, rim_max).

    Text containing '18' is [0, 18]; otherwise text containing '19' is
    [19, open]; anything else, NULL included, is [0, open].
    """
    m = col(matrix)
    has18 = m.contains("18")
    has19 = m.contains("19")
    rim_min = F.when(has18, F.lit(0)).when(has19, F.lit(19)).otherwise(F.lit(0))
    rim_max = F.when(has18, F.lit(18)).otherwise(F.lit(OPEN_RIM_MAX))
    return rim_min.cast("int"), rim_max.cast("int")


def margin_pct(
    profit: str | Column,
    revenue: str | Column,
    cost: str | Column,
    category: str | Column,
) -> Column:
    """Net margin percent with the delivery and zero-revenue rules.

    DELIVERY lines have no margin; otherwise profit / revenue * 100 in double
    precision; with zero revenue, -100 when there is a positive cost, else 0.
    """
    profit, revenue, cost, category = col(profit), col(revenue), col(cost), col(category)
    return (
        F.when(category == F.lit("DELIVERY"), F.lit(None).cast("double"))
        .when(revenue != 0, profit.cast("double") / revenue.cast("double") * F.lit(100.0))
        .when(cost > 0, F.lit(-100.0))
        .otherwise(F.lit(0.0))
    )


def month_start(c: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(col(c), "month")


def wall_clock(at: dt.datetime | str) -> Column:
    """A zone-free timestamp literal (landing stamps carry no time zone)."""
    text = at.isoformat(sep=" ") if isinstance(at, dt.datetime) else at
    return F.lit(text).cast("timestamp_ntz")
