"""Repair of damaged conversations with the cheapest edits.

A sound conversation is empty or alternates user and assistant turns, after at most
one system turn, and ends with the assistant. Turns are dealt to tasks by
conversation and sorted by turn. Each task reads a conversation twice from its
sorted rows: first only roles and faults, through which it carries the state of a
dynamic program, then the texts, to which it applies the chosen edits. What it keeps
of a row in between is four bytes, and those move to a file when a conversation is
very long, so one giant conversation needs no more memory than a small one.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")

# Faults of a turn; blank and duplicate turns must go.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
# First letters of roles, each numbered by the state that keeping such a turn leads to.
INITIALS = {"s": 1, "u": 2, "a": 3}
OTHER_ROLE = 0
SOUND_NEIGHBOURS = {(1, 2), (2, 3), (3, 2)}

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1

# What the repaired conversation ends with so far, and what may come next.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Turns to insert at the end of the conversation after each state.
TO_END = (0, 2, 1, 0)
# Ways to deal with a turn: the letters of the edits, in the order of the codes.
STEPS = ("D", "IK", "IR", "K", "R")
# A state that costs this much more than another can never be the cheapest in the
# end: four for two inserted turns and three for a deleted one lead anywhere.
HOPELESS = DELETE_COST + 2 * INSERT_COST + 1

# Bytes of back pointers of one conversation held in memory, and read at once from a file.
HELD_BYTES = 1 << 22
BATCH_ROWS = 4096
BATCH_CHARS = 1 << 22


@lru_cache(maxsize=100_000)
def _advance(states: tuple, initial: int, fault: int) -> tuple[int, tuple, bytes]:
    """One turn of the dynamic program.

    ``states`` holds (state, extra cost, rank of its edits in dictionary order).
    Returns the cost that all new states share, the new states, and for each state the
    step and the state before it as one byte.
    """
    best: dict[int, tuple] = {}

    def offer(state: int, cost: int, rank: int, step: str, before: int) -> None:
        found = (cost, rank, step, before)
        if state not in best or found < best[state]:
            best[state] = found

    for before, cost, rank in states:
        offer(before, cost + DELETE_COST, rank, "D", before)
        if fault in (BLANK, DUPLICATE):
            continue
        stays = cost + (TRUNCATED_COST if fault == TRUNCATED else 0)
        if initial == SYSTEM and before == START:
            offer(SYSTEM, stays, rank, "K", before)
        for inserted, state in (("", before), ("I", NEXT[before])):
            after, total = NEXT[state], stays + INSERT_COST * len(inserted)
            offer(after, total + REROLE_COST, rank, inserted + "R", before)
            if initial == after:
                offer(after, total, rank, inserted + "K", before)
    least = min(found[0] for found in best.values())
    alive = {state: found for state, found in best.items() if found[0] - least < HOPELESS}
    order = sorted(alive, key=lambda state: alive[state][1:3])
    trail = bytearray(4)
    for state, (_, _, step, before) in alive.items():
        trail[state] = STEPS.index(step) * 4 + before
    return least, tuple((s, alive[s][0] - least, i) for i, s in enumerate(order)), bytes(trail)


class _Conversation:
    """One conversation on its way through a task: ``note`` every turn, ``settle``, then ``mend`` every turn."""

    def __init__(self, spill_folder: str | None) -> None:
        self.trail = SpooledTemporaryFile(HELD_BYTES, dir=spill_folder)
        self.states: tuple = ((START, 0, 0),)
        self.rows = self.gaps = self.illegal = self.cost = self.inserted_last = 0
        self.faults = [0, 0, 0, 0]
        self.first_turn = self.last_turn = self.last_initial = None
        self.turns = 0
        self.audit: list[str] = []
        self.state = START

    def note(self, turn: int | None, initial: int, fault: int) -> None:
        least, self.states, trail = _advance(self.states, initial, fault)
        self.cost += least
        self.trail.write(trail)
        self.rows += 1
        self.faults[fault] += 1
        self.illegal += self.last_initial is not None and (self.last_initial, initial) not in SOUND_NEIGHBOURS
        self.last_initial = initial
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1

    def settle(self) -> None:
        """Choose the cheapest edits and leave their steps, one byte a turn, in the trail."""
        cost, _, state = min((extra + INSERT_COST * TO_END[s], rank, s) for s, extra, rank in self.states)
        self.cost += cost
        self.inserted_last = TO_END[state]
        stop = 4 * self.rows
        while stop:
            start = max(0, stop - HELD_BYTES)
            self.trail.seek(start)
            block = self.trail.read(stop - start)
            steps = bytearray(len(block) // 4)
            for row in range(len(steps) - 1, -1, -1):
                step, state = divmod(block[4 * row + state], 4)
                steps[row] = step
            # The steps of a block take a quarter of its own place.
            self.trail.seek(start)
            self.trail.write(steps)
            stop = start
        self.steps = self._steps()
        if self.turns:
            self.gaps = self.last_turn - self.first_turn + 1 - self.turns

    def _steps(self) -> Iterator[int]:
        # Blocks were cut from the end, so the first one may be short.
        size, stop = 4 * self.rows, 4 * self.rows % HELD_BYTES or HELD_BYTES
        start = 0
        while start < size:
            stop = min(stop, size)
            self.trail.seek(start)
            yield from self.trail.read((stop - start) // 4)
            start, stop = stop, stop + HELD_BYTES

    def _inserted(self) -> tuple[str, str, str]:
        self.state = NEXT[self.state]
        return "I", ROLES[self.state], ""

    def mend(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """The (edit, role, text) that one turn becomes."""
        step = STEPS[next(self.steps)]
        self.audit.append(step)
        if step == "D":
            return
        if len(step) == 2:
            yield self._inserted()
        if step[-1] == "K":
            self.state = INITIALS[role[:1]]
            yield "K", role, text
        else:
            self.state = NEXT[self.state]
            yield "R", ROLES[self.state], text

    def end(self) -> Iterator[tuple[str, str, str]]:
        """The turns to insert behind the last one."""
        self.audit.append("I" * self.inserted_last)
        for _ in range(self.inserted_last):
            yield self._inserted()
        self.trail.close()


def _spill_folder() -> str | None:
    """A folder that Spark gives this executor for spilled data."""
    folders = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return next((folder for folder in folders if folder and os.path.isdir(folder)), None)


def _mended(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation id, conversation, edited turn) in order; the turn is None behind the last one."""
    folder = _spill_folder()
    key, conversation, settled = None, None, False

    def finished() -> Iterator[tuple]:
        if not settled:
            conversation.settle()
        for turn in conversation.end():
            yield key, conversation, None, turn
        yield key, conversation, None, None

    for batch in batches:
        columns = [batch[name].to_pylist() for name in ("conv_id", "place", "look", "turn", "kind", "role", "text")]
        for conv_id, place, look, turn, kind, role, text in zip(*columns):
            if conversation is None or conv_id != key:
                if conversation is not None:
                    yield from finished()
                key, conversation, settled = conv_id, _Conversation(folder), False
            if place is None:
                continue  # the conversation is only listed
            if look == 0:
                conversation.note(turn, *divmod(kind, 4))
                continue
            if not settled:
                conversation.settle()
                settled = True
            for edited in conversation.mend(role, text):
                yield key, conversation, turn, edited
    if conversation is not None:
        yield from finished()


def _in_turn_order(turns: DataFrame, listed: DataFrame | None) -> DataFrame:
    """Every conversation's turns in one task and in order, once without and once with their texts."""
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.lit(True).alias("is_turn"),
    )
    if listed is not None:
        rows = rows.unionByName(
            listed.select("conv_id", F.lit(False).alias("is_turn")).distinct(), allowMissingColumns=True
        )
    dealt = rows.repartition("conv_id")
    # Both windows and the last sort keep the rows where they are.
    in_order = [F.col("turn").asc_nulls_first(), "role", "text"]
    same = Window.partitionBy("conv_id", "is_turn", F.xxhash64("role", "text"), "role", "text")
    repeated = F.row_number().over(same.orderBy(F.col("turn").asc_nulls_first())) > 1
    place = F.row_number().over(Window.partitionBy("conv_id", "is_turn").orderBy(*in_order))
    tail = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    fault = (
        F.when(tail == "", BLANK)
        .when(F.col("repeated"), DUPLICATE)
        .when(~tail.isin(*SENTENCE_ENDS), TRUNCATED)
        .otherwise(SOUND)
    )
    initial = F.lit(OTHER_ROLE)
    for letter, number in INITIALS.items():
        initial = F.when(F.substring("role", 1, 1) == letter, number).otherwise(initial)
    placed = (
        dealt.withColumn("repeated", repeated)
        .withColumn("kind", (initial * 4 + fault).cast("int"))
        .withColumn("place", F.when(F.col("is_turn"), place))
    )
    looks = placed.withColumn("look", F.explode(F.array(F.lit(0), F.lit(1))))
    shown = F.col("look") == 1
    return looks.select(
        "conv_id",
        "place",
        "look",
        "turn",
        "kind",
        F.when(shown, F.col("role")).alias("role"),
        F.when(shown, F.col("text")).alias("text"),
    ).sortWithinPartitions("conv_id", "look", "place")


def _in_batches(rows: Iterator[tuple], types: list[pa.DataType], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size; the last column may hold long texts."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[-1])
        if len(held) >= BATCH_ROWS or chars >= BATCH_CHARS:
            yield _batch(held, types, names)
            held, chars = [], 0
    if held:
        yield _batch(held, types, names)


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=names)


def _run(
    turns: DataFrame,
    listed: DataFrame | None,
    fields: str,
    rows_of: Callable[[Iterator[tuple]], Iterator[tuple]],
) -> DataFrame:
    schema = T.StructType([T.StructField("conv_id", turns.schema["conv_id"].dataType), *T.StructType.fromDDL(fields)])
    types, names = [to_arrow_type(field.dataType) for field in schema], schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(rows_of(_mended(batches)), types, names)

    return _in_turn_order(turns, listed).mapInArrow(run, schema)


def repaired(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after the cheapest repair.

    Returns (conv_id, place, edit, turn, role, text): ``place`` counts from 0, ``edit``
    is K for a kept turn, R for one with a new role and I for an inserted one, whose
    ``turn`` is null. Blank turns and repeated ones (same role and text earlier in the
    conversation) are always deleted.

    Null roles and texts count as empty, null turns come first, and turns of the same
    number are taken by role and text. A null id is a conversation of its own. Texts of
    any length are kept whole, other columns are ignored, and an empty table gives none.
    """

    def rows(mended: Iterator[tuple]) -> Iterator[tuple]:
        place = 0
        for conv_id, _, turn, edited in mended:
            if edited is None:
                place = 0
                continue
            edit, role, text = edited
            yield conv_id, place, edit, None if edit == "I" else turn, role, text
            place += 1

    return _run(turns, None, "place long, edit string, turn long, role string, text string", rows)


def repair_report(turns: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count
    turns by their first fault; ``illegal`` counts neighbours whose roles do not follow
    each other. ``cost`` and ``audit`` give the repair: Delete, Insert, Keep or Rerole for
    each turn, the first in dictionary order where several cost the same.
    ``repaired_sha256`` is the digest of the repaired turns as lines ``role:text``.

    With ``listed``, every ``conv_id`` of that table appears, also without any turn. Odd
    input is treated as in ``repaired``.
    """

    def rows(mended: Iterator[tuple]) -> Iterator[tuple]:
        digest, joint = hashlib.sha256(), ""
        for conv_id, conversation, _, edited in mended:
            if edited is not None:
                digest.update(f"{joint}{edited[1]}:{edited[2]}".encode())
                joint = "\n"
                continue
            done = conversation
            _, blank, duplicate, truncated = done.faults
            counts = (done.gaps, blank, duplicate, truncated, done.illegal, done.cost)
            yield conv_id, *counts, digest.hexdigest(), "".join(done.audit)
            digest, joint = hashlib.sha256(), ""

    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    found = _run(turns, listed, f"{counts}, repaired_sha256 string, audit string", rows)
    return found.select("conv_id", *[c.split()[0] for c in counts.split(", ")], "audit", "repaired_sha256")
