"""Prices of parts with long histories: periods and as-of prices against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from marginkit.operators.lookups import to_periods, values_by_day
from marginkit.plans.build import NetMarginBuild
from marginkit.sources.feeds import read_feeds
from tests.feeds_builder import D, make_feeds, sale


@pytest.fixture(scope="module")
def history():
    """Made-up changes: one part with many over 40 years, one with two far apart, some without a price."""
    draw = random.Random(5)
    first = dt.date(1985, 1, 1)
    days = draw.sample(range(40 * 365), 900)
    rows = [(1, first + dt.timedelta(d), None if d % 11 == 0 else d) for d in days]
    return [*rows, (2, dt.date(1990, 12, 31), 7), (2, dt.date(2020, 1, 1), 8), (2, None, 9), (3, None, 1)]


def test_periods_end_at_the_next_change_in_any_year(spark, history):
    changes = spark.createDataFrame(history, "part long, start date, price long")
    got = {(r.part, r.start): r.valid_to for r in to_periods(changes, "part", "start").collect()}
    starts = {p: sorted(s for q, s, _ in history if q == p and s) for p in (1, 2, 3)}
    later = {(p, s): min((d for d in starts[p] if s and d > s), default=None) for p, s, _ in history}
    assert got == later


def test_prices_are_carried_to_each_day(spark, history):
    changes = spark.createDataFrame(history, "part long, start date, price long")
    draw = random.Random(6)
    asked = [(draw.choice([1, 2, 3, 4]), dt.date(1984, 6, 1) + dt.timedelta(draw.randrange(42 * 365))) for _ in range(500)]
    days = spark.createDataFrame([*asked, *asked[:9], (None, asked[0][1]), (1, None)], "part long, day date")
    found = values_by_day(days, changes, "part", "day", "start", "price").collect()
    prices = {(r.part, r.day): r.price for r in found}
    assert len(prices) == len(found)
    for part, day in asked:
        known = [(s, price) for p, s, price in history if p == part and s and s <= day]
        assert prices[part, day] == (max(known, key=lambda c: c[0])[1] if known else None)


def test_both_ways_to_a_list_price_agree(spark, modelled):
    folder, model = modelled
    by_day = NetMarginBuild(read_feeds(spark, folder), long_history=0)
    assert "_p_day" in by_day.asof_list_price._jdf.queryExecution().analyzed().toString()
    expected = Counter((r["order_number"], r["invoice_number"], r["mspn"], r["list_price"]) for r in model["asof_list_price"])
    got = Counter((r.order_number, r.invoice_number, r.mspn, r.list_price) for r in by_day.asof_list_price.collect())
    assert got == expected


def test_a_long_history_is_looked_up_by_day(spark):
    first = dt.date(2024, 1, 1)
    prices = [(1, "7000001", "m", D(100 + n), str(first + dt.timedelta(n))) for n in range(400)]
    build = NetMarginBuild(make_feeds(spark, [sale(orderDate="2025-01-10", invoiceDate="2025-01-12")], raw_list_prices=prices))
    assert [r.list_price for r in build.asof_list_price.collect()] == [D(475)]
    assert "_p_day" in build.asof_list_price._jdf.queryExecution().analyzed().toString()
