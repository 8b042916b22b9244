"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginkit.llm.tables import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node with a link, root being its component's least node.

    ``links`` has the columns a and b of one orderable type, in any order and with
    repeats; links of a node to itself are left out. Each round points all
    neighbours of a node at the least of them, first the larger neighbours, then
    the smaller ones, until every node points at its root. Rounds grow with the
    logarithm of the longest chain. Minima are pre-aggregated before the shuffle,
    so a node with very many links does not gather them in one task.
    """
    edges = checkpointed(_larger_first(links))
    state = _fingerprint(edges)
    while True:
        edges = checkpointed(_small_star(_large_star(edges)))
        before, state = state, _fingerprint(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _larger_first(links: DataFrame) -> DataFrame:
    return (
        links.filter("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (
        both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    turned = edges.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return turned.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed % (1 << 31))).first())
