"""Allow or block urls by rules, and by the words in their names where no rule fits.

Host names run words together ("freebets"). A Viterbi search over word counts cuts
each name into its most likely words. Multinomial naive Bayes, trained on example
names, then weighs the words of host and path. Other forms of an example word
("gamblers") weigh as much as the word itself.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginkit.llm.site_names import ALLOWED_NAMES, BLOCKED_NAMES
from marginkit.llm.tables import checkpointed, on_batches

#: (host and path prefix, verdict). A rule also covers the subdomains of its host.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

#: Share of unwanted sites expected before a name is read.
BLOCK_PRIOR = 0.3
#: What each example word counts at least when names are cut.
EXAMPLE_COUNT = 100
#: Longest piece that can be one word.
MAX_PIECE = 24
#: What is no text of a page: scripts, styles, comments, tags and character names.
MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"

_ENDING = re.compile(r"(?<=\w{4})(?:ings?|ers?|ed|es|e|y|ies)$|(?<=\w{3})s$")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null without one."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        site, slash, start = rule.partition("/")
        covers = (host == site) | F.endswith(host, F.lit(f".{site}"))
        fits.append(
            F.when(
                covers & F.startswith(path, F.lit(slash + start)),
                F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")),
            )
        )
    return F.coalesce(*fits)


def stem(word: str) -> str:
    """A word without its ending, which all its forms share."""
    return _ENDING.sub("", word)


@dataclass
class NameModel:
    """Word counts for cutting names, their total, and log odds of blocked over allowed stems.

    ``counts`` needs only the words that occur within a name.
    """

    counts: dict[str, int]
    total: int
    odds: dict[str, float]

    def cut(self, name: str) -> list[str]:
        """Most likely words of a name; an unknown piece costs more with each letter."""
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            ways = []
            for start in range(max(0, end - MAX_PIECE), end):
                piece = name[start:end]
                seen = self.counts.get(piece)
                likely = math.log(seen / self.total) if seen else -math.log(self.total) - 3.0 * len(piece)
                ways.append((best[start][0] + likely, start))
            best.append(max(ways))
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return words[::-1]

    def blocked(self, host: str, path: str) -> float:
        """Probability that a site is unwanted; names without known words keep the prior."""
        names = re.findall(r"[^\W\d_]+", f"{host} {path}".lower())
        odds = math.log(BLOCK_PRIOR / (1 - BLOCK_PRIOR))
        odds += sum(self.odds.get(stem(word), 0.0) for name in names for word in self.cut(name))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def known_pieces(words: DataFrame, names: DataFrame, telling: set[str]) -> dict[str, int]:
    """Counts of the ``words`` that occur within a name which holds a telling stem.

    No other name can change a verdict, however it is cut.
    """
    ends = lambda i: F.sequence(F.lit(2), F.least(F.lit(MAX_PIECE), F.length("name") - i + 1))
    pieces = F.transform(
        F.sequence(F.lit(1), F.length("name") - 1), lambda i: F.transform(ends(i), lambda n: F.substring(F.col("name"), i, n))
    )
    found = (
        names.distinct()
        .filter((F.length("name") > 1) & F.col("name").rlike("|".join(sorted(telling))))
        .select(F.explode(F.flatten(pieces)).alias("word"))
        .distinct()
    )
    return {r.word: r.n for r in words.join(found, "word").collect()}


def train(texts: DataFrame, names: DataFrame) -> NameModel:
    """Learn word odds from the example names, and count the words of the column ``text``.

    ``names`` holds the runs of letters, as ``name``, that will be cut.
    """
    examples = [re.findall(r"\w+", listed) for listed in (BLOCKED_NAMES, ALLOWED_NAMES)]
    classes = [Counter(map(stem, words)) for words in examples]
    every = set(classes[0]) | set(classes[1])
    share = [{w: math.log((c[w] + 0.5) / (sum(c.values()) + 0.5 * len(every))) for w in every} for c in classes]
    words = checkpointed(
        texts.select(F.explode(_letter_runs(F.col("text"))).alias("word"))
        .filter(F.length("word").between(2, MAX_PIECE))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    total = words.agg(F.sum("n")).first()[0] or 0
    known = known_pieces(words, names, every)
    floor = max(EXAMPLE_COUNT, total // 10_000)
    listed = every.union(*examples)
    counts = known | {w: known.get(w, 0) + floor for w in listed}
    return NameModel(counts, total + floor * len(listed) + 1, {w: share[0][w] - share[1][w] for w in every})


def _letter_runs(text: Column) -> Column:
    return F.split(F.lower(text), r"[^\p{L}]+")


def judged(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, blocked) of every page's url.

    A rule's verdict stands. Else a site is blocked if its words make that more
    likely than not; ``blocked`` holds this probability for every url. Null urls
    and urls without ``://`` have an empty host and path and are allowed. Word
    counts come from the text of all pages.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    names = parts.select(F.explode(_letter_runs(F.concat_ws(" ", "host", "path"))).alias("name"))
    model = train(pages.select(F.regexp_replace("html", MARKUP, " ").alias("text")), names)

    def chances(names: pd.Series) -> pd.Series:
        return names.map({n: model.blocked(*n.split("/", 1)) for n in names.unique()})

    blocked = on_batches(chances, "double")(F.concat("host", F.lit("/"), F.regexp_replace("path", "^/", "")))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return parts.select("*", rule.alias("fit"), blocked.alias("blocked")).select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("blocked") > 0.5, "block").otherwise("allow")).alias("verdict"),
        "blocked",
    )
