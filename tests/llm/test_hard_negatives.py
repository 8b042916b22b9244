"""Hard negatives against a search through all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from marginkit.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, vector array<float>, score string"


def by_search(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    known = [
        (key, label, [math.floor(256 * x) for x in vector])
        for key, label, vector, _ in rows
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    ]
    found = []
    for anchor, own, vector in known:
        if anchor not in anchors:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), key, label) for key, label, v in known if key != anchor)
        for top, positive, _ in [row for row in ranked if row[2] == own][:5]:
            near = [row for row in ranked if row[2] != own and -80 * top <= -100 * row[0] <= -100 * top][:5]
            found += [(anchor, positive, i + 1, row[1], -top, -row[0]) for i, row in enumerate(near)]
    return sorted(found)


@pytest.fixture(scope="module")
def vectors():
    draw = random.Random(3)
    shapes = [[draw.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    rows = []
    for key in range(400):
        # Few distinct values, so that many scores tie.
        vector = [round(x + draw.choice([0, 0.25, -0.25]), 2) for x in draw.choice(shapes)]
        rows.append((key, draw.choice([1, 1, 2, 3]), vector, "x"))
    odd = [(None, [1.0] * 6), (1, None), (1, [None] * 6), (2, [float("nan")] * 6), (2, [float("inf")] * 6), (2, []), (3, [1.0])]
    return rows + [(1000 + i, label, vector, None) for i, (label, vector) in enumerate(odd)]


@pytest.mark.parametrize("broadcast_bytes", [1 << 26, 0])
def test_negatives_are_those_of_a_full_search(spark, vectors, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(mining, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", 7)
    monkeypatch.setattr(mining, "ROW_BLOCK", 64)
    table = spark.createDataFrame(vectors, SCHEMA).repartition(3)
    found = mining.hard_negatives(table, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == by_search(vectors, set(range(0, 1010, 20)))


def test_no_anchor_or_no_row_gives_nothing(spark, vectors):
    table = spark.createDataFrame(vectors, SCHEMA)
    assert mining.hard_negatives(table, F.lit(False)).count() == 0
    assert mining.hard_negatives(table.limit(0), F.lit(True)).count() == 0
