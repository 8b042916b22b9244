"""Document fingerprints from spot signatures.

Common words are spread evenly over running text and rare in menus and lists. Each
of them is an anchor, and the content words that follow it make a short chain.
The set of a text's chains is its fingerprint. It changes only where the text
changes, so the overlap of two sets tells how much two texts share.

The start of a text is an anchor too, so every text has at least one signature.
Texts such as tables, or in other languages, hold hardly any of the common words. So
the further a word is from the last common word, the likelier it starts a chain by
itself, and before the first one every word does. A word's hash decides, and one
changed word never changes more than the chains close to it.
All of it is built-in functions on the text column.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginkit.llm.tables import small

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from has have in is it not of on or that the this to was were which with "
    "als auch auf aus bei das dem den der des die ein eine einen für im ist mit nicht sich sind und von zu "
    "au aux avec ce dans de des du elle en est et il la le les ne pas par pour que qui sur un une "
    "al como con del el es las lo los más no para por se su una y"
).split()

#: From so many words behind a common word on, every word starts a chain by itself.
FAR = 16

#: Rows of one block when neighbours in doc_id order are paired.
BLOCK_ROWS = 4000
#: Quantiles of doc_id that the blocks are cut at.
MAX_CUTS = 1000
#: Up to so many blocks (two longs each) are broadcast.
BROADCAST_BLOCKS = 2_000_000

_MARK = "\u0001"
_PART = "\u0002"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _chained(words: str) -> Column:
    """Content words, each with the anchors just before it and a mark after every anchor.

    Words that start a chain by themselves have a mark before them.
    """
    marked = F.transform(
        words, lambda w: F.when(w.isin(*ANCHORS), F.concat(F.lit(_PART), w, F.lit(_MARK))).otherwise(w)
    )
    # A run of common words stays with the content word after it, where a new part begins.
    joined = F.replace(F.array_join(marked, " "), F.lit(f"{_MARK} "), F.lit(_MARK))
    parts = F.split(F.replace(joined, F.lit(_MARK + _PART), F.lit(_MARK)), f" ?{_PART}")

    def started(part: Column, number: Column) -> Column:
        far = lambda w, place: (number == 0) | (F.pmod(F.xxhash64(w), F.lit(FAR)) < place)
        return F.transform(
            F.split(part, " "), lambda w, place: F.when(far(w, place), F.concat(F.lit(_MARK), w)).otherwise(w)
        )

    # A text that begins with a common word, or has none at all, keeps an empty first part for its start.
    return F.flatten(F.transform(parts, started))


def _signatures(chained: str) -> Column:
    """Sorted set of 32-bit hashes of anchor, content word and next content word."""
    following = F.slice(chained, F.lit(2), F.size(chained))
    hashes = F.zip_with(
        chained,
        following,
        lambda word, after: F.when(
            F.contains(word, F.lit(_MARK)),
            F.xxhash64(F.substring_index(word, _MARK, -2), F.substring_index(after, _MARK, -1)).bitwiseAND(
                F.lit(0xFFFFFFFF)
            ),
        ),
    )
    return F.array_sort(F.array_distinct(F.array_compact(hashes)))


def with_signatures(df: DataFrame, texts: dict[str, Column]) -> DataFrame:
    """``df`` with one signature set for each named text."""
    split = df.withColumns({f"{name}_words": _words(text) for name, text in texts.items()})
    chained = split.withColumns({f"{name}_chain": _chained(f"{name}_words") for name in texts})
    return chained.withColumns({name: _signatures(f"{name}_chain") for name in texts}).drop(
        *[f"{name}_{step}" for name in texts for step in ("words", "chain")]
    )


def as_text(signatures: Column) -> Column:
    """A signature set as one string of eight hex digits for each signature."""
    return F.array_join(F.transform(signatures, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def length_partition(signatures: Column, threshold: float = 0.8) -> Column:
    """Number of the set's length range.

    Two sets that share ``threshold`` of their union lie in the same range or in
    neighbouring ones, as the shorter has at least that share of the longer.
    """
    return F.floor(F.log(F.size(signatures).cast("double")) / -math.log(threshold)).cast("int")


def likeness(a: Column, b: Column, floor: float = 0.0) -> Column:
    """Jaccard likeness of two signature sets.

    The ratio of their lengths bounds it from above. Where that bound is under
    ``floor`` the sets are not compared and the likeness is 0.
    """
    short, long = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(short / long < floor, 0.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def with_next_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): each text with that of the next doc_id, the last with the first.

    Rows are dealt into blocks of neighbouring ids, and the first row of each
    block is also given to the block before. So texts are shuffled once and no
    task sees more than a block. Nulls are read as empty texts. Rows of one doc_id
    are ordered by text.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = docs.count()
    cuts = min(MAX_CUTS, rows // BLOCK_ROWS)
    bounds = docs.agg(F.percentile_approx("doc_id", [i / cuts for i in range(cuts)] if cuts else [0.0])).first()[0] or [0]
    last = docs.agg(F.max("doc_id")).first()[0] or 0
    pieces = max(1, rows // (BLOCK_ROWS * len(bounds)))
    edges = F.array(*[F.lit(int(x)) for x in [*bounds, last + 1]])
    cut = F.greatest(F.size(F.filter(edges, lambda x: x <= F.col("doc_id"))), F.lit(1))
    placed = docs.withColumn("cut", F.coalesce(cut, F.lit(1)))
    width = F.greatest(F.get(edges, F.col("cut")) - F.get(edges, F.col("cut") - 1), F.lit(1))
    piece = F.floor((F.col("doc_id") - F.get(edges, F.col("cut") - 1)) / width * pieces)
    placed = placed.withColumn("block", F.col("cut") * (pieces + 1) + F.coalesce(piece, F.lit(0))).drop("cut")

    blocks = placed.groupBy("block").agg(F.min("doc_id").alias("first_id"))
    before = F.coalesce(
        F.lag("block").over(Window.orderBy("block")), F.max("block").over(Window.partitionBy())
    )
    heads = blocks.select("first_id", before.alias("before"))
    lent = placed.join(small(heads, BROADCAST_BLOCKS), placed["doc_id"] == heads["first_id"]).select(
        "doc_id", "text", F.col("before").alias("block"), F.lit(True).alias("lent")
    )
    in_order = Window.partitionBy("block").orderBy("lent", "doc_id", "text")
    return (
        placed.withColumn("lent", F.lit(False))
        .unionByName(lent)
        .withColumn("next_text", F.lead("text").over(in_order))
        .filter("not lent")
        .select("doc_id", "text", F.coalesce("next_text", F.lit("")).alias("next_text"))
    )


def edit_report(docs: DataFrame) -> DataFrame:
    """How well fingerprints hold when half of each text is replaced.

    The last half of every text is replaced by the start of the next document.
    Returns the fingerprints of both texts, and the likeness of the document's
    fingerprint to the edited text's and to the next document's.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    kept = F.substring(F.col("text"), F.lit(1), F.col("n_chars").cast("int") - half)
    texts = (
        with_next_text(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("edited", F.concat(kept, F.substring(F.col("next_text"), F.lit(1), half)))
    )
    signed = with_signatures(
        texts, {"own": F.col("text"), "changed": F.col("edited"), "following": F.col("next_text")}
    )
    return signed.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
        length_partition(F.col("own")).alias("length_partition"),
    )
