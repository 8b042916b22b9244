"""Repair of conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from marginkit.llm import conversations

SPACE = " \t\n\v\f\r"
NEXT = {"": "u", "s": "u", "a": "u", "u": "a"}
ROLES = {"u": "user", "a": "assistant"}


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    """(cost, edits, repaired turns) by trying every edit at every turn."""
    seen, faults = set(), []
    for turn in turns:
        words = turn[1].strip(SPACE)
        faults.append("gone" if not words or turn in seen else "" if words[-1] in ".!?" else "cut")
        seen.add(turn)

    @cache
    def rest(i: int, last: str, inserted: int) -> tuple:
        found = [(0, "", ())] if i == len(turns) and last in ("", "a") else []

        def edit(letter: str, cost: int, tail: tuple, *made: tuple) -> None:
            found.append((cost + tail[0], letter + tail[1], made + tail[2]))

        after = NEXT[last]
        if inserted < 3:
            edit("I", 2, rest(i, after, inserted + 1), (ROLES[after], ""))
        if i < len(turns):
            role, text = turns[i]
            edit("D", 3, rest(i + 1, last, 0))
            if faults[i] != "gone":
                extra = faults[i] == "cut"
                edit("R", 2 + extra, rest(i + 1, after, 0), (ROLES[after], text))
                if role[:1] == after or (role[:1] == "s" and last == ""):
                    edit("K", extra, rest(i + 1, role[:1], 0), (role, text))
        return min(found) if found else (10**6, "", ())

    return rest(0, "", 0)


@pytest.fixture(scope="module")
def damaged():
    """Made-up turns with faults of every kind; conversation ids include a null."""
    draw = random.Random(5)
    rows = []
    for conv_id in [None, *range(150)]:
        for turn in range(draw.randrange(12)):
            role = draw.choice(["system", "user", "user", "assistant", "assistant", "tool", ""])
            text = draw.choice(["", " \n", "Yes.", "No!", "So \t", "And", "Fine? ", f"Turn {turn}."])
            rows.append((conv_id, draw.choice([None, turn, turn, turn + 2]), role, text))
    return rows


@pytest.mark.parametrize("held_bytes", [1 << 22, 12])
def test_repairs_are_the_cheapest(spark, damaged, monkeypatch, held_bytes):
    # With 12 bytes held, every longer conversation goes through its file in several blocks.
    monkeypatch.setattr(conversations, "HELD_BYTES", held_bytes)
    by_id: dict = {}
    for conv_id, turn, role, text in damaged:
        by_id.setdefault(conv_id, []).append((turn is not None, turn or 0, role, text))
    expected = {}
    for conv_id, turns in by_id.items():
        cost, audit, made = cheapest([turn[2:] for turn in sorted(turns)])
        expected[conv_id] = (cost, audit, made)
    table = spark.createDataFrame(
        [(*row, 0) for row in damaged], "conv_id long, turn long, role string, text string, place int"
    )
    report = {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in conversations.repair_report(table).collect()}
    assert report == {
        key: (cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest())
        for key, (cost, audit, made) in expected.items()
    }
    found: dict = {}
    for row in sorted(conversations.repaired(table).collect(), key=lambda r: r.place):
        assert row.place == len(found.setdefault(row.conv_id, []))
        found[row.conv_id].append((row.role, row.text))
    assert found == {key: list(made) for key, (_, _, made) in expected.items() if made}


def test_counts_and_listed_conversations(spark):
    turns = [
        (1, 3, "system", "Be kind."), (1, 4, "user", "Hi"), (1, 4, "user", "Hi"), (1, 9, "user", "Well?"),
        (1, None, None, None),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    listed = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:6] for r in conversations.repair_report(table, listed).collect()}
    # gaps, blank, duplicate, truncated, illegal
    assert found == {1: (4, 1, 1, 1, 3), 2: (0, 0, 0, 0, 0)}
    assert conversations.repair_report(table.limit(0)).count() == 0
