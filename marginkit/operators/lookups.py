"""Generic lookup operators: dedup by maximum, dictionary joins, band (range)
joins, effective-dated periods and the as-of join.

Joins of sales lines against a lookup never shuffle the sales side when the
lookup is small: the lookup is broadcast only after its row count has been
checked against a bound. Above the bound the join is left to Spark's planner
(sort-merge with adaptive skew splitting), so a lookup that grows with the
data never has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Session setting bounding the rows of a lookup that may be broadcast.
BROADCAST_ROWS_CONF = "spark.marginkit.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
# A row counts once more for each so many bytes of text, so wide rows reach the bound earlier.
ROW_BYTES = 256


def broadcast_row_limit(spark: SparkSession) -> int:
    value = spark.conf.get(BROADCAST_ROWS_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


def row_counts(lookups: Mapping[str, DataFrame]) -> dict[str, int]:
    """Row counts of several lookups in one Spark job; wide rows count more than once."""
    return {name: size for name, (size, _) in key_counts(lookups, {}).items()}


def key_counts(lookups: Mapping[str, DataFrame], keys: Mapping[str, str]) -> dict[str, tuple[int, int]]:
    """The same counts, each with the rows of the most frequent key where ``keys`` names its column."""
    if not lookups:
        return {}

    def counted(name: str, df: DataFrame) -> DataFrame:
        width = F.octet_length(F.concat_ws("", *[F.col(c).cast("string") for c in df.columns]))
        weight = F.sum(1 + F.floor(width / ROW_BYTES)).alias("n")
        by_key = df.groupBy(keys[name]) if name in keys else df.groupBy()
        total = by_key.agg(weight, F.count("*").alias("rows")).agg(F.sum("n").alias("n"), F.max("rows").alias("longest"))
        return total.select(F.lit(name).alias("lookup"), F.coalesce("n", F.lit(0)).alias("n"), "longest")

    parts = [counted(name, df) for name, df in lookups.items()]
    rows = reduce(DataFrame.unionByName, parts).collect()
    return {r["lookup"]: (int(r["n"]), int(r["longest"] or 0)) for r in rows}


def sized(df: DataFrame, rows: int | None, limit: int) -> DataFrame:
    """Hint a broadcast when the lookup's checked row count is within the limit."""
    if rows is not None and rows <= limit:
        return F.broadcast(df)
    return df


def spread_nulls(key: Column, by: Sequence[str]) -> Column:
    """A long ``key`` in which numbers above any long stand for NULL, chosen by the ``by`` columns.

    Rows with a NULL key match nothing. In a join that shuffles they would all meet
    in one task; this way they go to all tasks.
    """
    beyond = F.lit(Decimal(10**19)) + F.pmod(F.xxhash64(*by), F.lit(1_000_000))
    return F.coalesce(key.cast("decimal(20,0)"), beyond.cast("decimal(20,0)"))


def collapse_max(df: DataFrame, keys: Sequence[str], values: Mapping[str, str]) -> DataFrame:
    """One row per distinct key (NULLs grouping together) with the largest
    non-null value of each column, taken independently.

    ``values`` maps output name to input column. Spark aggregates partially
    before the shuffle, so only one row per key and map task crosses the wire.
    """
    return df.groupBy(*keys).agg(*[F.max(src).alias(out) for out, src in values.items()])


def dictionary_join(
    left: DataFrame,
    lookup: DataFrame,
    pairs: Sequence[tuple[Column, Column]],
) -> DataFrame:
    """Left join on equality of every (left, lookup) pair; NULL keys never match.

    A line matching k lookup rows appears k times; with none it appears once
    with the lookup's columns NULL.
    """
    cond = reduce(lambda a, b: a & b, [lc == rc for lc, rc in pairs])
    return left.join(lookup, cond, "left")


def band_join(
    left: DataFrame,
    bands: DataFrame,
    pairs: Sequence[tuple[Column, Column]],
    value: Column,
    low: Column,
    high: Column,
) -> DataFrame:
    """Left range join: equal keys and ``value`` within the inclusive band [low, high].

    The equality keys let Spark hash (or sort-merge) the join and test the
    band as a residual, never a nested loop. Overlapping bands on a key
    multiply the line, once per band it falls in.
    """
    cond = reduce(lambda a, b: a & b, [lc == rc for lc, rc in pairs])
    return left.join(bands, cond & value.between(low, high), "left")


def nearest(df: DataFrame, key: str, date: str, value: str, out: str, later: bool = False) -> DataFrame:
    """Add ``out``: the non-null ``value`` of the key's closest earlier (or later) date.

    Rows are ordered within one key and calendar year, and one row for each year
    hands its value on to the next years. So a task never holds more than a year
    of one key's dates, however long its history is. Dates are unique within a
    key; rows without a key or a date get NULL.
    """
    # The year's own value that a reader in another year would meet first.
    handed_on = F.min_by if later else F.max_by
    in_order = (lambda c: F.col(c).desc()) if later else (lambda c: F.col(c).asc())
    before = (Window.unboundedPreceding, -1)
    dated = df.withColumn("_year", F.year(date))
    within = Window.partitionBy(key, "_year").orderBy(in_order(date)).rowsBetween(*before)
    across = Window.partitionBy("_key").orderBy(in_order("_of")).rowsBetween(*before)
    years = (
        dated.filter(F.col(key).isNotNull() & F.col("_year").isNotNull())
        .groupBy(F.col(key).alias("_key"), F.col("_year").alias("_of"))
        .agg(handed_on(value, F.when(F.col(value).isNotNull(), F.col(date))).alias("_own"))
        .select("_key", "_of", F.last("_own", ignorenulls=True).over(across).alias("_handed"))
    )
    known = F.col(key).isNotNull() & F.col(date).isNotNull()
    return (
        dated.withColumn("_near", F.when(known, F.last(value, ignorenulls=True).over(within)))
        .join(years, (F.col(key) == F.col("_key")) & (F.col("_year") == F.col("_of")), "left")
        .withColumn(out, F.coalesce("_near", "_handed"))
        .drop("_year", "_near", "_key", "_of", "_handed")
    )


def to_periods(df: DataFrame, key: str, start: str, end: str = "valid_to") -> DataFrame:
    """Turn change dates into half-open periods [start, end).

    ``end`` is the next later start of the same key, NULL for the latest one
    and for a row without a start date. Equal neighbouring values are not
    merged. Starts are unique within a key.
    """
    return nearest(df, key, start, start, end, later=True)


def values_by_day(days: DataFrame, changes: DataFrame, key: str, day: str, start: str, value: str) -> DataFrame:
    """The ``value`` in force on each day of ``days``: one row for each key and day.

    ``days`` holds ``key`` and ``day``, repeats included; ``changes`` holds ``key``,
    ``start`` and ``value``. Both are merged in date order and the last change is
    carried on, also where it sets the value to NULL. The work is the same for a key
    with a few changes and for one with thousands.
    """
    change = F.struct(F.col(value))
    asked = days.select(key, day, F.lit(None).cast(changes.select(change.alias("c")).schema["c"].dataType).alias("_change"))
    merged = (
        asked.unionByName(changes.select(key, F.col(start).alias(day), change.alias("_change")))
        .filter(F.col(key).isNotNull() & F.col(day).isNotNull())
        .groupBy(key, day)
        .agg(F.max("_change").alias("_change"))
    )
    carried = nearest(merged, key, day, "_change", "_earlier")
    return carried.select(key, day, F.coalesce("_change", "_earlier")[value].alias(value))


def asof_join(
    left: DataFrame,
    periods: DataFrame,
    left_key: Column,
    period_key: Column,
    at: Column,
    start: Column,
    end: Column,
) -> DataFrame:
    """Left as-of join: the period of the same key in force at ``at``.

    A period [start, end) is in force when start <= at and (at < end or end is
    NULL). Periods of a key do not overlap, so each line matches at most one;
    NULL keys, NULL dates and periods without a start match nothing. Each line is
    tested against all periods of its key, so use ``values_by_day`` for long histories.
    """
    cond = (left_key == period_key) & (start <= at) & (end.isNull() | (at < end))
    return left.join(periods, cond, "left")

