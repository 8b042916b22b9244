"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint takes, for each bit, the majority over the hashes
of its word shingles. Documents whose fingerprints differ in few bits are near
duplicates.

Covering hashing finds them without a miss. Each bit position gets a non-zero
vector of r + 1 bits, and each non-zero vector v of r + 1 bits makes a mask of the
positions whose vector has an odd product with v. The vectors of any r positions
leave some v whose product with all of them is even, so that mask skips exactly
where two fingerprints within r bits may differ, and they collide in its table.

Only distinct fingerprints are compared, so exact copies cost nothing. Buckets
are counted before anything is gathered. Small ones are compared in memory. In
larger ones each fingerprint is expanded to all points within r / 2 bits: two
fingerprints are within r bits if and only if they share such a point, so one
link to the least fingerprint at each point joins them, in linear work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginkit.llm.components import connected_components
from marginkit.llm.tables import checkpointed

BITS = 64
HASH_SEED = 42
#: Largest number of distinct fingerprints of one bucket compared in memory.
BUCKET_ROWS = 4096
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text: ASCII letters in lower case, words split at ASCII white space.

    A text with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    hashed = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashed), BLOCK):
        block = hashed[at : at + BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashed)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row."""

    def one_batch(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    return docs.select("doc_id", F.pandas_udf(one_batch, "long")("text").alias("fingerprint"))


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """Masks of which at least one skips any given ``radius`` positions."""
    vectors = range(1, 1 << (radius + 1))
    return [
        sum(1 << i for i in range(bits) if (v & vectors[i % len(vectors)]).bit_count() & 1) for v in vectors
    ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def spanning_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """A star of links for each group of fingerprints joined by steps within ``radius`` bits.

    ``members`` are signed longs; bits are counted on the same values without a sign.
    """
    links, left = [], members.view(np.uint64)
    while len(left) > 1:
        root, left, queue = left[0], left[1:], [left[0]]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= radius
            if near.any():
                found, left = left[near], left[~near]
                links += [(_signed(int(root)), _signed(int(x))) for x in found]
                queue += list(found)
    return links


def near_links(prints: DataFrame, radius: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``radius`` bits of each other.

    ``prints`` has one column fingerprint of distinct values. The links keep who
    is joined to whom, directly or by way of others; they are not all pairs.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    keys = [
        F.xxhash64(F.lit(table), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))))
        for table, mask in enumerate(covering_masks(radius))
    ]
    placed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    candidates = checkpointed(placed.join(shared, "bucket"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [x for m in batch["members"] for x in spanning_links(np.asarray(m, np.int64), radius)]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    small = (
        candidates.filter(F.col("n") <= bucket_rows)
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
        .select("members")
        .distinct()
        .mapInPandas(compare, "a long, b long")
    )
    flips = [
        _signed(sum(1 << i for i in places))
        for size in range(radius // 2 + 1)
        for places in combinations(range(BITS), size)
    ]
    points = (
        candidates.filter(F.col("n") > bucket_rows)
        .select("fingerprint")
        .distinct()
        .select("fingerprint", F.explode(F.array(*[F.lit(x) for x in flips])).alias("flip"))
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))
    )
    least = points.groupBy("point").agg(F.min("fingerprint").alias("least"))
    large = points.join(least, "point").select(F.col("least").alias("a"), F.col("fingerprint").alias("b"))
    return small.unionByName(large.filter("a <> b").distinct())


def near_duplicates(
    docs: DataFrame, shingle_words: int, radius: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    ``component_id`` is the least doc_id that can be reached over fingerprints
    within ``radius`` bits. Null, empty and blank texts have fingerprint 0 and are
    linked like any other. Repeated rows get the same result. An empty table gives
    an empty result.
    """
    marked = checkpointed(with_fingerprints(docs, shingle_words))
    prints = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")))
    roots = connected_components(near_links(prints.select("fingerprint"), radius, bucket_rows))
    rooted = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root")
    )
    first = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return marked.join(rooted.join(first, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def representatives(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """One document of each group of near duplicates: the one with the least doc_id.

    Rows that repeat a doc_id count as one document, of which one row stays. Rows
    without a doc_id all stay, as nothing says which of them to keep.
    """
    kept = near_duplicates(docs, shingle_words, radius).filter("doc_id = component_id").select("doc_id").distinct()
    chosen = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return chosen.unionByName(docs.filter("doc_id is null"))
