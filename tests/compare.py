"""Bag comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

_SIX = Decimal("0.000001")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 7)
    if isinstance(v, Decimal):
        return v.quantize(_SIX)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def model_rows(rows: list[dict]) -> list[tuple]:
    return [tuple(_norm(x) for x in r.values()) for r in rows]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def assert_same_bag(df, con, sql: str, check_columns: bool = True) -> int:
    cols, expected = duck_rows(con, sql)
    if check_columns:
        assert df.columns == cols, f"columns differ:\n spark {df.columns}\n sql   {cols}"
    got = spark_rows(df)
    ce, cg = Counter(expected), Counter(got)
    if ce != cg:
        missing = list((ce - cg).elements())[:5]
        extra = list((cg - ce).elements())[:5]
        raise AssertionError(
            f"bags differ: {len(expected)} expected rows, {len(got)} got\n"
            f" only in SQL: {missing}\n only in Spark: {extra}"
        )
    return len(got)
