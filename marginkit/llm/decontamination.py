"""Find benchmark passages in documents with spaced seeds.

A seed is a fixed mask over consecutive words: the words at its kept positions are
hashed, the others are ignored. So a passage in which single words were replaced
still shares seeds with the benchmark item. Every position of every document is
hashed under each mask and joined with the seeds of the benchmark. An item shorter
than the masks has one seed, the hash of all its words.

A shared seed lines a document up with an item. The words are then compared all
along that line: an equal word counts 1, a different one -1, and the best stretch
must reach ``min_score``, or the item's length if that is less. Chance hits on
common phrases end there.

All of it is DataFrame work. Documents are shuffled only if very many of them hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginkit.llm.tables import checkpointed, small

#: 1: the word is hashed, 0: it is ignored. A stretch that scores 10 with at most one
#: word in five replaced always has four equal words in a row, so the first mask finds
#: it. The second one finds those with more words replaced that have no such run.
MASKS = ("1111", "11011")
#: Equal words less different ones that the best stretch of a line must reach.
MIN_SCORE = 10
#: Tables of up to so many rows of a few dozen bytes are broadcast.
BROADCAST_ROWS = 1_000_000


def _word_hashes(text: Column) -> Column:
    """Hashes of a text's words, without case, punctuation and markup signs."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(table: DataFrame, key: str, masks: tuple[str, ...], at: str) -> DataFrame:
    """(key, at, seed) for each word position of the column ``words`` and each mask.

    At the end of a text, where a mask reaches beyond it, only the words there are hashed.
    """
    starts = F.sequence(F.lit(0), F.size("words") - 1)

    def under(mask: str) -> Column:
        kept = [k for k, bit in enumerate(mask) if bit == "1"]
        return F.transform(starts, lambda i: F.xxhash64(F.lit(mask), *[F.get("words", i + k) for k in kept]))

    return (
        table.filter(F.size("words") > 0)
        .select(key, F.size("words").alias("places"), F.posexplode(F.concat(*map(under, masks))).alias("place", "seed"))
        .select(key, (F.col("place") % F.col("places")).alias(at), "seed")
    )


def find_passages(
    docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS, min_score: int = MIN_SCORE
) -> DataFrame:
    """(doc_id, item_id, score) for each benchmark item found in each document.

    ``score`` is that of the best stretch. Documents without a passage have no
    row. Null and empty texts hold none and are never found. Of an item with fewer
    than ``min_score`` words all must be there in a row. Repeated rows and passages
    give one row. An empty table on either side gives an empty result.
    """
    items = checkpointed(benchmark.select("item_id", _word_hashes(F.col("text")).alias("words")))
    span, length = max(map(len, masks)), F.size("words")
    short = [r.n for r in items.select(length.alias("n")).filter(F.col("n").between(1, span - 1)).distinct().collect()]
    seeds = _seeds(items.filter(length >= span), "item_id", masks, "item_at")
    for n in short:
        seeds = seeds.unionByName(_seeds(items.filter(length == n), "item_id", ("1" * n,), "item_at").filter("item_at = 0"))
    item_seeds = checkpointed(seeds.distinct())
    every = tuple(dict.fromkeys([*masks, *["1" * n for n in short]]))
    doc_seeds = _seeds(docs.select("doc_id", _word_hashes(F.col("text")).alias("words")), "doc_id", every, "doc_at")
    lines = checkpointed(
        doc_seeds.join(small(item_seeds, BROADCAST_ROWS), "seed")
        .select("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    hit = small(lines.select("doc_id").distinct(), BROADCAST_ROWS)
    hit_docs = docs.select("doc_id", "text").join(hit, "doc_id").select("doc_id", _word_hashes(F.col("text")).alias("doc_words"))
    item_words = items.select("item_id", F.col("words").alias("item_words"))
    return (
        hit_docs.join(small(lines, BROADCAST_ROWS), "doc_id")
        .join(small(item_words, BROADCAST_ROWS // 10), "item_id")
        .select("doc_id", "item_id", F.size("item_words").alias("length"), _best_stretch().alias("score"))
        .filter(F.col("score") >= F.least(F.lit(min_score), "length"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("score").alias("score"))
    )


def _best_stretch() -> Column:
    """Highest sum over a stretch of the line: 1 for an equal word, -1 for another."""
    length = F.size("item_words")
    in_doc = F.slice("doc_words", F.greatest(F.col("shift"), F.lit(0)) + 1, length)
    in_item = F.slice("item_words", F.greatest(-F.col("shift"), F.lit(0)) + 1, length)
    steps = F.zip_with(in_doc, in_item, lambda a, b: F.when(a == b, 1).otherwise(-1))

    def step(acc: Column, x: Column) -> Column:
        run = F.greatest(acc["run"] + x, F.lit(0))
        return F.struct(run.alias("run"), F.greatest(acc["best"], run).alias("best"))

    zero = F.struct(F.lit(0).alias("run"), F.lit(0).alias("best"))
    return F.aggregate(steps, zero, step, lambda acc: acc["best"])


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found."""
    found = checkpointed(find_passages(docs, benchmark).select("doc_id").distinct())
    return docs.join(small(found, BROADCAST_ROWS), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
