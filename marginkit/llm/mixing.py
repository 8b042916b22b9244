"""Mix document sources to target weights with Pareto order sampling.

A source shares its target among its documents by length: each doubling of a
document's words raises the number of times that it is wanted by ``LENGTH_GAIN``,
up to the most copies allowed. The whole part of that number is certain: each
document gets so many copies. The rest is an inclusion probability p. Documents are ranked by random odds over inclusion
odds, ``(u / (1 - u)) / (p / (1 - p))``, and the lowest ranks get one more copy
until the source's words reach its target. That is Pareto order sampling with
the sample's size fixed in words, so a source misses its target by at most half
of one document.

The cut between taken and left documents is found from a histogram of ranks and a
finer one of the bin that the cut falls in; only the rows of one fine bin are sorted. So no source is ever gathered
in one task, however many of the rows it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginkit.llm.tables import checkpointed, small, with_row, word_count

#: Weights of the sources in code point order, repeated as often as needed.
SOURCE_WEIGHTS = (5, 2, 1)
#: No document, and so no source, is taken more often than this.
MAX_COPIES = 3
#: A document twice as long is wanted so many times as often.
LENGTH_GAIN = 1.1
#: Bins of the rank histogram of one source, and fine bins of one of them.
RANK_BINS = 1 << 14
#: A plan of up to so many sources (a few dozen bytes each) is broadcast.
BROADCAST_SOURCES = 100_000


def shared_out(parts: DataFrame, whole: Column, group: list[str], order: list[Column], out: str) -> DataFrame:
    """Share ``whole`` among the ``parts`` of each group by weight, as the column ``out``.

    A share stops at the part's ``cap`` and the excess goes to the others by weight,
    so all shares are ``least(cap, level * weight)`` for one common level.
    ``level_cap`` is the level at which a part reaches its cap.
    """
    everything = Window.partitionBy(*group)
    by_cap = everything.orderBy("level_cap", *order)
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_cap.rowsBetween(0, Window.unboundedFollowing)
    # The level if exactly the parts before this one, in order of their caps, are capped.
    left = whole - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = parts.withColumn("level", F.try_divide(left, F.sum("weight").over(onwards)))
    fits = F.when(F.col("level") <= F.col("level_cap"), F.struct("level_cap", "level"))
    common = levels.withColumn("common", F.min(fits).over(everything)["level"])
    share = F.when(F.col("common").isNull(), F.col("cap")).otherwise(F.least("cap", F.col("common") * F.col("weight")))
    return common.withColumn(out, share).drop("weight", "cap", "level_cap", "level", "common")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, max_copies: int = MAX_COPIES
) -> DataFrame:
    """Target size of every source: (source, source_size, target).

    Sources share the total size by weight, each up to ``max_copies`` times its own
    size. The windows run over one row for each source.
    """
    in_name_order = [F.col("source").isNull(), F.col("source")]
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(Window.orderBy(*in_name_order)) - 1)
        .withColumn(
            "weight",
            F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights)),
        )
        .withColumn("cap", F.col("source_size") * F.lit(float(max_copies)))
        .withColumn("level_cap", F.col("cap") / F.col("weight"))
    )
    total = F.sum("source_size").over(Window.partitionBy())
    return shared_out(sources, total, [], in_name_order, "target").drop("place")


def length_class(size: Column) -> Column:
    """0 for an empty document, else the number of binary digits of its size."""
    return F.when(size > 0, F.length(F.bin(size))).otherwise(0)


def class_plan(sizes: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES, gain: float = LENGTH_GAIN) -> DataFrame:
    """One row for each source and length class: its certain copies and inclusion probability p.

    ``missing`` is the number of words that the source still needs beside certain copies.
    """
    gained = F.pow(F.lit(float(gain)), F.col("length_class"))
    classes = (
        sizes.groupBy("source", length_class(F.col("size")).alias("length_class"))
        .agg(F.sum("size").alias("class_size"))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("weight", F.col("class_size") * gained)
        .withColumn("cap", F.col("class_size") * F.lit(float(max_copies)))
        .withColumn("level_cap", F.lit(float(max_copies)) / gained)
    )
    # Rounded, so that a share of one whole copy is not taken for slightly less.
    wanted = F.round(F.coalesce(F.try_divide(F.col("class_target"), F.col("class_size")), F.lit(0.0)), 9)
    certain = F.sum(F.col("copies") * F.col("class_size")).over(Window.partitionBy("source"))
    return (
        shared_out(classes, F.col("target"), ["source"], [F.col("length_class")], "class_target")
        .withColumn("copies", F.floor(wanted))
        .withColumn("p", wanted - F.col("copies"))
        .withColumn("missing", F.round(F.col("target") - certain))
        .drop("class_size", "class_target")
    )


def rank_key(doc_id: Column, p: Column, seed: int) -> Column:
    """Pareto rank as r / (1 + r), which keeps the order and lies in [0, 1]."""
    u = (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = u / (1 - u)
    wanted = p / (1 - p)
    return odds / (odds + wanted)


def plan_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    max_copies: int = MAX_COPIES,
    seed: int = 17,
) -> DataFrame:
    """One row for each source and length class: target, certain copies, p and rank cut.

    ``docs`` needs doc_id, text and source.
    """
    sizes = checkpointed(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    plan = checkpointed(class_plan(sizes, source_targets(sizes, weights, max_copies), max_copies))
    ranked = (
        _join_plan(sizes.filter("size > 0"), plan.filter("p > 0"))
        .withColumn("rank", rank_key(F.col("doc_id"), F.col("p"), seed))
        .select("source", "doc_id", "size", "missing", "rank", F.lit(0).cast("long").alias("before"))
    )
    near_cut = _cut_bin(_cut_bin(ranked, RANK_BINS), RANK_BINS**2)
    in_bin = Window.partitionBy("source").orderBy("rank", "doc_id", "size")
    upto = F.col("before") + F.sum("size").over(in_bin.rowsBetween(Window.unboundedPreceding, 0))
    # The row that crosses the target is taken if that ends nearer to it.
    nearer = upto - F.col("size") / 2 <= F.col("missing")
    cuts = (
        near_cut.withColumn("taken", nearer)
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("taken"), F.struct("rank", "doc_id", "size"))).alias("last"),
            F.min("rank").alias("first_rank"),
        )
        .select(
            F.col("source").alias("cut_source"),
            # If no row of the bin is taken, the cut lies before its first row.
            F.coalesce(F.col("last.rank"), F.col("first_rank")).alias("cut_rank"),
            F.col("last.doc_id").alias("cut_doc_id"),
            F.coalesce(F.col("last.size"), F.lit(-1)).alias("cut_size"),
        )
    )
    return checkpointed(plan.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source"))


def _cut_bin(ranked: DataFrame, bins: int) -> DataFrame:
    """The rows of each source's bin, of ``bins`` equal ones, in which its missing words are reached.

    ``before`` counts the words of lower ranks outside the rows.
    """
    so_far = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    binned = ranked.withColumn("bin", F.floor(F.col("rank") * bins))
    cut = (
        binned.groupBy("source", "bin")
        .agg(F.sum("size").alias("bin_size"), F.first("missing").alias("missing"), F.first("before").alias("start"))
        .withColumn("before", F.col("start") + F.coalesce(F.sum("bin_size").over(so_far), F.lit(0)))
        .filter((F.col("before") < F.col("missing")) & (F.col("before") + F.col("bin_size") >= F.col("missing")))
        .select(F.col("source").alias("cut_source"), F.col("bin").alias("cut_bin"), "before")
    )
    in_cut = F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("bin") == F.col("cut_bin"))
    return binned.drop("before").join(small(checkpointed(cut), BROADCAST_SOURCES), in_cut).drop("cut_source", "cut_bin", "bin")


def _join_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Each row with the plan of its source and length class; a small plan is broadcast."""
    plan = small(plan, BROADCAST_SOURCES).withColumnsRenamed({"source": "plan_source", "length_class": "plan_class"})
    same = F.col("source").eqNullSafe(F.col("plan_source")) & (length_class(F.col("size")) == F.col("plan_class"))
    return rows.join(plan, same).drop("plan_source", "plan_class")


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    max_copies: int = MAX_COPIES,
    seed: int = 17,
) -> DataFrame:
    """Each document with its number of copies in the mix.

    Adds to ``row`` (the whole input row) the columns size, source_size, target
    and copies. The draw depends on doc_id and seed only, so reruns agree.

    A null or empty text has size 0, no copies and takes no words. A null source is a
    source like any other. Rows with equal doc_id, source and size share one
    rank and are taken or left together at the cut. An empty table gives an
    empty result.
    """
    plan = plan_mix(docs, weights, max_copies, seed)
    rows = with_row(docs).select(
        "row",
        F.col("row.doc_id").alias("doc_id"),
        F.col("row.source").alias("source"),
        word_count(F.col("row.text")).alias("size"),
    )
    rank = rank_key(F.col("doc_id"), F.col("p"), seed)
    below_cut = F.struct(rank.alias("rank"), "doc_id", "size") <= F.struct(
        F.col("cut_rank").alias("rank"), F.col("cut_doc_id").alias("doc_id"), F.col("cut_size").alias("size")
    )
    extra = (F.col("p") > 0) & F.col("cut_rank").isNotNull() & below_cut
    return _join_plan(rows, plan).select(
        "row",
        "size",
        "source_size",
        "target",
        (F.col("copies") + F.when(extra, 1).otherwise(0)).cast("long").alias("copies"),
    )


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken): the words that the mix takes of each document."""
    return mix(docs).select(
        F.col("row.doc_id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, numbered by ``copy``.

    Documents without a word are not part of it. An input column ``copy`` is replaced.
    """
    taken = mix(docs).filter("copies > 0 and size > 0")
    others = [F.col(f"row.`{c}`") for c in docs.columns if c != "copy"]
    return taken.select(*others, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
