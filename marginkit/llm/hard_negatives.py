"""Hard negatives of labelled vectors: rows of another label that score almost like a positive.

Anchors meet all rows in blocks, twice. The first time each block gives an anchor's
nearest rows of its own label, of which the positives are chosen. The second time it
gives, below each positive's score, the nearest rows of other labels. These candidates
are shuffled and sorted by (anchor, descending score, id). One pass over that order
opens a window at every positive and hands the negatives that follow to the open
windows, so no anchor's rows are ever held together.

A block's best few rows always include those of all rows that lie in it, so nothing
is lost by not shuffling the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows and anchors in a block, and anchors that are scored at once.
ROW_BLOCK = 8192
ANCHOR_BLOCK = 1024
AT_ONCE = 256
# Anchor blocks are broadcast up to this many bytes; beyond, rows and anchors are shuffled.
BROADCAST_BYTES = 64 << 20

NOTHING = np.iinfo(np.int64).min
CANDIDATE = "anchor_id long, score long, vec_id long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _filled(lists: pa.Array, filler: float) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, short ones filled up."""
    lengths = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False)
    filled = np.full((len(lengths), int(lengths.max(initial=0))), filler, dtype=values.dtype)
    filled[np.arange(filled.shape[1]) < lengths[:, None]] = values
    return filled


def _in_blocks(rows: DataFrame, scale: int, most: int) -> DataFrame:
    """Rows packed as blocks of at most ``most``, each in ascending order of id."""
    names = ["ids", "labels", "matrix"] + ["limits"] * ("limits" in rows.columns)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, most):
                part = batch.slice(start, most)
                if size + part.num_rows > most:
                    yield block(held)
                    held, size = [], 0
                held.append(part)
                size += part.num_rows
        if held:
            yield block(held)

    def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).sort_by("vec_id").combine_chunks()
        vectors = _filled(table["vector"].combine_chunks(), 0).astype("<f8")
        columns = [table["vec_id"].to_numpy().astype("<i8"), table["label"].to_numpy().astype("<i8")]
        columns.append(np.floor(scale * vectors))
        if "limits" in names:
            columns.append(_filled(table["limits"].combine_chunks(), NOTHING).astype("<i8"))
        return pa.RecordBatch.from_pydict({name: [column.tobytes()] for name, column in zip(names, columns)})

    return rows.mapInArrow(pack, ", ".join(f"{name} binary" for name in names))


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors."""
    shared = min(anchors.shape[1], rows.shape[1])
    anchors, rows = anchors[:, :shared], rows[:, :shared]
    largest = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * shared
    if largest < 2**53:  # every partial sum is exact in floating point
        return (anchors @ rows.T).astype(np.int64)
    if largest < 2**56:  # leaves room for percentages
        return anchors.astype(np.int64) @ rows.astype(np.int64).T
    raise ArithmeticError("a score of these vectors is too large for whole numbers of 64 bits")


def _best(scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (row, column) of the ``most`` highest scores of each row; ties go to the first column."""
    if scores.shape[1] > most:
        floor = np.partition(scores, -most, axis=1)[:, -most]
    else:
        floor = np.full(len(scores), NOTHING)
    row, column = np.nonzero((scores >= floor[:, None]) & (scores > NOTHING))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < most], column[rank < most]


def _meet(rows: DataFrame, anchors: DataFrame, blocks: int, anchor_bytes: int, choose: Callable) -> DataFrame:
    """What ``choose`` finds in every pair of an anchor block and a row block.

    ``choose(anchor_block, row_block)`` gives the places of an anchor and a row, and their score.
    """
    spark = rows.sparkSession
    numbered = anchors.withColumn("block", F.spark_partition_id())
    every = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    renamed = [F.col(c).alias(f"anchor_{c}") for c in anchors.columns]
    if anchor_bytes <= BROADCAST_BYTES:
        pairs = every.join(F.broadcast(numbered.select("block", *renamed)), "block")
    else:
        # Copies of each anchor block share the rows between them.
        copies = int(spark.conf.get("spark.sql.shuffle.partitions"))
        spread = F.pmod(F.xxhash64("ids"), F.lit(copies)).cast("int")
        copied = numbered.select("block", *renamed, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
        pairs = every.withColumn("copy", spread).join(copied, ["block", "copy"])

    def unpacked(row: dict, prefix: str) -> dict[str, np.ndarray]:
        ids = np.frombuffer(row[f"{prefix}ids"], "<i8")
        block = {"ids": ids, "labels": np.frombuffer(row[f"{prefix}labels"], "<i8")}
        for name, kind in (("matrix", "<f8"), ("limits", "<i8")):
            if f"{prefix}{name}" in row:
                block[name] = np.frombuffer(row[f"{prefix}{name}"], kind).reshape(len(ids), -1)
        return block

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                found, all_anchors = unpacked(row, ""), unpacked(row, "anchor_")
                for start in range(0, len(all_anchors["ids"]), AT_ONCE):
                    some = {name: values[start : start + AT_ONCE] for name, values in all_anchors.items()}
                    at, column, score = choose(some, found)
                    ids = [some["ids"][at], score, found["ids"][column]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values) for values in ids], names=["anchor_id", "score", "vec_id"]
                    )

    return pairs.drop("block", "copy").mapInArrow(run, CANDIDATE)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """The nearest rows of another label below each positive of each anchor.

    ``vectors`` has the columns vec_id, label (whole numbers) and vector. A score is the
    inner product of two vectors whose components were multiplied by ``scale`` and rounded
    down. An anchor's positives are its ``positives`` best other rows of its label; a
    positive's negatives are the ``negatives`` best rows of other labels that score at
    most as much as it and at least ``least_percent`` of that. Ties go to the smaller id.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Rows with a null id or label, a null vector, or a component that is null or not finite
    take no part. Vectors of different length are compared as if zeros followed the
    shorter one. Rows that share an anchor's id are never its positives. Other columns are
    ignored; an empty table, or one without anchors, gives no rows.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & usable
    narrow = [F.col(c).cast("long").alias(c) for c in ("vec_id", "label")] + [F.col("vector")]
    rows = vectors.filter(known).select(*narrow)
    # One row stands for an anchor id that several rows share.
    anchors = (
        vectors.filter(known & is_anchor)
        .select(narrow[0], F.struct(*narrow[1:]).alias("rest"))
        .groupBy("vec_id")
        .agg(F.min("rest").alias("rest"))
        .select("vec_id", "rest.*")
    )
    sizes = anchors.agg(F.count("*").alias("n"), F.sum(8 * F.size("vector") + 64).alias("bytes")).first()
    count, anchor_bytes = sizes["n"], sizes["bytes"] or 0
    blocks = max(1, -(-count // ANCHOR_BLOCK))
    row_blocks = _in_blocks(rows, scale, ROW_BLOCK)

    def same_label(some: dict, found: dict) -> tuple:
        scores = _scores(some["matrix"], found["matrix"])
        own = (some["labels"][:, None] == found["labels"]) & (some["ids"][:, None] != found["ids"])
        at, column = _best(np.where(own, scores, NOTHING), positives)
        return at, column, scores[at, column]

    def below_positives(some: dict, found: dict) -> tuple:
        scores = _scores(some["matrix"], found["matrix"])
        other = some["labels"][:, None] != found["labels"]
        places = [np.zeros(0, dtype=np.int64)]
        for limit in some["limits"].T:
            # No score is as low as the limit that stands for a missing positive.
            inside = other & (scores <= limit[:, None]) & (100 * scores >= least_percent * limit[:, None])
            at, column = _best(np.where(inside, scores, NOTHING), negatives)
            places.append(at * scores.shape[1] + column)
        at, column = np.divmod(np.unique(np.concatenate(places)), scores.shape[1])
        return at, column, scores[at, column]

    def dealt(some: DataFrame) -> DataFrame:
        return _in_blocks(some.repartition(blocks, "vec_id"), scale, count or 1)

    near = _meet(row_blocks, dealt(anchors), blocks, anchor_bytes, same_label)
    best_first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    chosen = near.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= positives).drop("rank")
    limits = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("limits"))
    below = _meet(row_blocks, dealt(anchors.join(limits, "vec_id")), blocks, anchor_bytes, below_positives)
    candidates = chosen.withColumn("is_negative", F.lit(False)).unionByName(below.withColumn("is_negative", F.lit(True)))
    in_order = candidates.repartition("anchor_id").sortWithinPartitions(
        "anchor_id", F.desc("score"), "is_negative", "vec_id"
    )
    return in_order.mapInArrow(_windows(negatives, least_percent), RESULT)


def _windows(negatives: int, least_percent: int) -> Callable:
    """One pass over candidates in order: every positive opens a window for the negatives after it."""

    def mined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        anchor, open_windows = None, []
        for batch in batches:
            columns = [batch[name].to_pylist() for name in ("anchor_id", "score", "vec_id", "is_negative")]
            for anchor_id, score, vec_id, is_negative in zip(*columns):
                if anchor_id != anchor:
                    anchor, open_windows = anchor_id, []
                if not is_negative:
                    open_windows.append([vec_id, score, 0])
                    continue
                open_windows = [w for w in open_windows if w[2] < negatives and 100 * score >= least_percent * w[1]]
                for window in open_windows:
                    window[2] += 1
                    yield anchor_id, window[0], window[2], vec_id, window[1], score

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = mined(batches)
        while part := list(islice(rows, ROW_BLOCK)):
            columns = [pa.array(column, pa.int64()) for column in zip(*part)]
            columns[2] = columns[2].cast(pa.int32())
            yield pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in RESULT.split(", ")])

    return run
