"""Remove passages that an earlier document already holds.

A window is a fixed number of consecutive words of one document. The words of a
window go if the same words also start in a document with a smaller doc_id.

Every document may be the source of any other, so windows meet by their hashes
and not by reading each document against all others. Two steps keep that small:

1. A window's marker is the least hash of its short word groups. Equal windows
   have equal markers, and neighbouring windows mostly share one, so markers are
   few. Markers that occur in several documents are noted in a bitmap of fixed
   size.
2. Only windows whose marker is in the bitmap are hashed whole and grouped. Each
   marker has two bits there; a chance hit costs a row and changes nothing.

Minima are pre-aggregated before each shuffle, so a passage that very many
documents share is no larger than any other when it is grouped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginkit.llm.tables import checkpointed, small

WINDOW = 13
#: Words of one group; a window's marker is chosen among its groups.
GROUP = 5
#: Bits of the marker bitmap as a power of two (8 MB). A full bitmap lets all windows pass.
BITMAP_POWER = 26
#: Removed word ranges of up to so many documents (tens of bytes each) are broadcast.
BROADCAST_DOCS = 500_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """Hash of each word, computed once and kept up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive word hashes."""
    count = len(words) - size + 1
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * _FACTOR + words[k : k + count]
    total ^= total >> np.uint64(31)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(29))


def _markers(words: np.ndarray, window: int) -> np.ndarray:
    """Marker of every window: the least hash of its word groups."""
    groups = _run_hashes(words, min(GROUP, window))
    return np.lib.stride_tricks.sliding_window_view(groups, window - min(GROUP, window) + 1).min(axis=1)


def _hashed_texts(batch: pd.DataFrame, window: int, known: _WordHashes) -> Iterator[tuple[int, np.ndarray]]:
    """(row of the batch, word hashes) of every text that has a window."""
    for row, text in enumerate(batch["text"]):
        words = (text or "").encode().split()
        if len(words) >= window:
            yield row, np.fromiter((known[w] for w in words), np.uint64, len(words))


def shared_markers(docs: DataFrame, window: int) -> np.ndarray:
    """Bitmap, in 64-bit words, of the markers that occur in more than one document."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _WordHashes()
        for batch in batches:
            ids, found = batch["doc_id"].to_numpy(), [(r, np.unique(_markers(w, window))) for r, w in _hashed_texts(batch, window, known)]
            if found:
                rows = np.repeat([r for r, _ in found], [len(m) for _, m in found])
                yield pd.DataFrame({"marker": np.concatenate([m for _, m in found]).view(np.int64), "doc_id": ids[rows]})

    markers = docs.filter("doc_id is not null").select("doc_id", "text").mapInPandas(find, "marker long, doc_id long")
    shared = markers.groupBy("marker").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    places = [F.shiftrightunsigned("marker", 64 - BITMAP_POWER), F.col("marker").bitwiseAND((1 << BITMAP_POWER) - 1)]
    place = F.col("place")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    marked = shared.select(F.explode(F.array(*places)).alias("place"))
    filled = marked.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_POWER - 6), np.int64)
    bitmap[filled["at"].to_numpy()] = filled["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _in_bitmap(bitmap: np.ndarray, markers: np.ndarray) -> np.ndarray:
    high, low = markers >> np.uint64(64 - BITMAP_POWER), markers & np.uint64((1 << BITMAP_POWER) - 1)
    bits = [bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) for place in (high, low)]
    return bits[0] & bits[1] & np.uint64(1)


def word_ranges(starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and ends of the stretches that windows at ``starts`` cover."""
    starts = np.sort(starts)
    gaps = np.flatnonzero(np.diff(starts) > window)
    return starts[np.append(0, gaps + 1)], starts[np.append(gaps, len(starts) - 1)] + window


def repeated_ranges(docs: DataFrame, window: int) -> DataFrame:
    """(row_key, begins, ends): word ranges that documents with a smaller doc_id also hold."""
    bitmap = docs.sparkSession.sparkContext.broadcast(shared_markers(docs, window))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, shared = _WordHashes(), bitmap.value
        for batch in batches:
            found = []
            for row, words in _hashed_texts(batch, window, known):
                hits = np.flatnonzero(_in_bitmap(shared, _markers(words, window)))
                if len(hits):
                    found.append((row, _run_hashes(words, window)[hits].view(np.int64), *word_ranges(hits.astype(np.int32), 1)))
            if found:
                rows, hashes, begins, ends = zip(*found, strict=True)
                keys = batch[["doc_id", "row_key"]].iloc[list(rows)].reset_index(drop=True)
                yield keys.assign(hashes=hashes, begins=begins, ends=ends)

    # One row for each document, as the hashes are most of what has to be stored. Windows
    # mostly follow one another, so their places are kept as runs.
    listed = checkpointed(
        docs.mapInPandas(find, "doc_id long, row_key long, hashes array<long>, begins array<int>, ends array<int>")
    )
    runs = F.transform(F.arrays_zip("begins", "ends"), lambda run: F.sequence(run.begins, run.ends - 1))
    placed = F.arrays_zip("hashes", F.flatten(runs).alias("starts"))
    windows = listed.select("doc_id", "row_key", F.explode(placed).alias("at")).select(
        "doc_id", "row_key", F.col("at.hashes").alias("hash"), F.col("at.starts").alias("start")
    )
    first = windows.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    starts = (
        windows.join(first.select("hash", "low"), "hash")
        .filter("low < doc_id")
        .groupBy("row_key")
        .agg(F.collect_list("start").alias("starts"))
    )

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ranges = [word_ranges(np.asarray(x), window) for x in batch["starts"]]
            yield pd.DataFrame(
                {"row_key": batch["row_key"], "begins": [b for b, _ in ranges], "ends": [e for _, e in ranges]}
            )

    return checkpointed(starts.mapInPandas(merge, "row_key long, begins array<int>, ends array<int>"))


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) of every row.

    Words are runs of anything but ASCII white space, unchanged, and the kept ones
    are joined by single spaces. Windows are judged on the input, not on what is
    left. Null and empty texts have no words. Rows of one doc_id are one document
    and do not remove each other's words; rows without a doc_id are kept whole.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    repeats = repeated_ranges(keyed.filter("doc_id is not null"), window)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, begins, ends in zip(batch["text"], batch["begins"], batch["ends"], strict=True):
                words = (text or "").encode().split()
                kept, at = [], 0
                for begin, end in zip(begins, ends, strict=True) if begins is not None else ():
                    kept += words[at:begin]
                    at = end
                kept += words[at:]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            result = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])
            yield result.assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", "n_words", "n_removed", "kept_text"]]

    return keyed.join(small(repeats, BROADCAST_DOCS), "row_key", "left").drop("row_key").mapInPandas(
        cut, "doc_id long, n_words long, n_removed long, kept_text string"
    )
