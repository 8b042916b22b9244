"""Find personal data in texts: patterns propose spans, checks confirm them.

A regular expression proposes spans of each kind. A validator (Luhn for cards,
mod-97 for bank accounts, value ranges) confirms or drops them, and words just
before or after a span raise its score. Spans that score ``KEEP_SCORE`` or more count.

Everything is a Spark SQL expression on the text, so the work stays in the scan's
stage and nothing is shuffled. The patterns are written without backtracking
(possessive repeats, starts only at the start of a run), which keeps their cost
linear in the text and free of deep recursion on very long runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginkit.llm.tables import with_row

#: A span counts from this score on.
KEEP_SCORE = 0.5
#: Added to the score when a context word stands shortly before or after the span.
CONTEXT_SCORE = 0.4
#: Code points on each side of a span that are searched for context words.
CONTEXT_CHARS = 40
#: Spans that are placed together. A list grows by copying, so long ones are built from parts.
PART = 128

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_count(low: int, high: int) -> Callable[[Column], Column]:
    return lambda match: F.length(_digits(match)).between(low, high)


def _card(match: Column) -> Column:
    return F.call_function("luhn_check", _digits(match))


def _ip(match: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return match.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _iban(match: Column) -> Column:
    """Mod-97 over the account number: country and check digits last, letters as 10 to 35."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    code = lambda c: F.when(c <= "9", F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(
        F.split(turned, ""),
        F.lit(0),
        lambda acc, c: (acc * F.when(c <= "9", 10).otherwise(100) + code(c)) % 97,
    )
    return F.length(plain).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` proposes spans, ``valid`` confirms the matched text, ``score`` is
    what a confirmed span has by itself, and ``context`` holds the words that
    raise it.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column] | None = None
    score: float = 1.0
    context: tuple[str, ...] = ()


#: Characters of an account number by country, as the public registry of formats gives them.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers in one piece or in groups of four, each ending where its country's format ends."""
    forms = []
    for length, countries in IBAN_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        last = rf"(?:\x20?[A-Z0-9]{{{rest}}})" if rest else ""
        forms.append(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}")
    listed = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
    forms.append(rf"(?!{listed})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?")
    return rf"\b(?:{'|'.join(forms)})\b"


_LOCAL = "A-Za-z0-9._%+-"

#: Kinds that count wherever their form and check hold.
BASE_KINDS = (
    Kind("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _ip),
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])", _card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _digit_count(8, 15)),
)

#: Kinds that need a checksum or a telling word nearby.
SCORED_KINDS = (
    Kind("iban", _iban_pattern(), _iban, 0.8, ("iban", "account")),
    Kind("secret", r"\b[0-9A-Fa-f]{32,64}\b", None, 0.2, ("token", "secret", "password", "api key", "apikey")),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", None, 0.2, ("ssn", "social security")),
)


def _length(pairs: Column) -> Column:
    """Code points that gaps and matches take together."""
    return F.aggregate(pairs, F.lit(0), lambda sum_, pair: sum_ + pair["gap"] + F.length(pair["match"]))


def matches_of(text: Column, kind: Kind) -> Column:
    """What a kind's pattern matches, each with the length of the text between it and the match before."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.transform(F.split(text, kind.pattern, -1), F.length)
    pairs = F.arrays_zip(matches.alias("match"), F.slice(gaps, F.lit(1), F.size(matches)).alias("gap"))
    return F.when(text.rlike(kind.pattern), pairs)


def spans_of(text: Column, pairs: Column, kind: Kind) -> Column:
    """Kept spans of one kind in text order, in code points with exclusive ends.

    ``pairs`` is the stored column of the kind's matches. Start positions come from
    the lengths of the matches and of the gaps between them.
    """
    start = lambda acc, pair: acc["at"] + pair["gap"]

    def score(acc: Column, pair: Column) -> Column:
        base = F.lit(kind.score)
        if kind.context:
            at = start(acc, pair)
            before = F.substring(text, F.greatest(at - CONTEXT_CHARS, F.lit(0)) + 1, F.least(at, F.lit(CONTEXT_CHARS)))
            after = F.substring(text, at + F.length(pair["match"]) + 1, F.lit(CONTEXT_CHARS))
            near = F.lower(F.concat(before, F.lit("\n"), after)).rlike(r"\b(?:" + "|".join(kind.context) + r")\b")
            base = base + F.when(near, CONTEXT_SCORE).otherwise(0.0)
        return F.when(kind.valid(pair["match"]), base).otherwise(0.0) if kind.valid else base

    def step(acc: Column, pair: Column) -> Column:
        at = start(acc, pair)
        end = at + F.length(pair["match"])
        span = F.struct(
            F.lit(kind.name).alias("kind"), at.alias("start"), end.alias("end"), score(acc, pair).alias("score")
        )
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    last = F.greatest(F.size(pairs) - 1, F.lit(0))
    parts = F.transform(F.sequence(F.lit(0), last, F.lit(PART)), lambda i: F.slice(pairs, i + 1, PART))
    # The place where each part begins, and one more for the end.
    begins = F.aggregate(
        parts,
        F.array(F.lit(0)),
        lambda acc, part: F.concat(acc, F.array(F.element_at(acc, -1) + _length(part))),
    )
    found = F.flatten(
        F.zip_with(
            parts,
            F.slice(begins, F.lit(1), F.size(parts)),
            lambda part, begin: F.aggregate(
                part,
                F.struct(begin.alias("at"), F.array().cast(SPANS).alias("spans")),
                step,
                lambda acc: F.filter(acc["spans"], lambda s: s["score"] >= KEEP_SCORE),
            ),
        )
    )
    return F.when(pairs.isNotNull(), found).otherwise(F.array().cast(SPANS))


def find_spans(docs: DataFrame, kinds: tuple[Kind, ...] = BASE_KINDS + SCORED_KINDS) -> DataFrame:
    """Every input row as ``row``, its text (null: empty) and its spans.

    Spans are ordered by kind as listed, then by start. Spans of different kinds
    may overlap. Texts without personal data have an empty list.
    """
    rows = with_row(docs).withColumn("text", F.coalesce("row.text", F.lit("")))
    # Matches are columns of their own, so that they are searched once and not for every part.
    matched = rows.withColumns({f"{kind.name}_matches": matches_of(F.col("text"), kind) for kind in kinds})
    spans = [spans_of(F.col("text"), F.col(f"{kind.name}_matches"), kind) for kind in kinds]
    return matched.select("row", "text", F.concat(*spans).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def span_report(docs: DataFrame) -> DataFrame:
    """For each document: counts of the base kinds, a digest of their spans, and all spans."""
    names = [kind.name for kind in BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(names))
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    return find_spans(docs).select(
        F.col("row.doc_id").alias("doc_id"),
        *[count(name) for name in names],
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def redacted(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind, such as ``<EMAIL>``.

    Overlapping spans become one placeholder, of the one that starts first. Texts
    without spans, null ones included, stay as they are.
    """

    ends = lambda part: F.array_max(F.transform(part, lambda s: s["end"]))

    def cleaned(part: Column, begin: Column) -> Column:
        """The text from ``begin`` to the last end of these spans, without them."""

        def step(acc: Column, s: Column, piece: Column) -> Column:
            gap = F.substring(piece, acc["at"] - begin + 1, s["start"] - acc["at"])
            longer = F.struct(
                s["end"].alias("at"), F.concat(acc["out"], gap, F.lit("<"), F.upper(s["kind"]), F.lit(">")).alias("out")
            )
            inside = F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["out"].alias("out"))
            return F.when(s["start"] >= acc["at"], longer).otherwise(inside)

        start = F.struct(begin.alias("at"), F.lit("").alias("out"))
        # The piece of text is cut once, as the only item of an array.
        piece = F.array(F.substring(F.col("text"), begin + 1, F.greatest(ends(part) - begin, F.lit(0))))
        return F.transform(
            piece, lambda cut: F.aggregate(part, start, lambda acc, s: step(acc, s, cut), lambda acc: acc["out"])
        )[0]

    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    found = find_spans(docs).withColumn("in_order", ordered)
    last = F.greatest(F.size("in_order") - 1, F.lit(0))
    parts = F.transform(F.sequence(F.lit(0), last, F.lit(PART)), lambda i: F.slice("in_order", i + 1, PART))
    reached = F.aggregate(
        parts, F.array(F.lit(0)), lambda acc, part: F.concat(acc, F.array(F.greatest(F.element_at(acc, -1), ends(part))))
    )
    placed = found.withColumns({"parts": parts, "reached": reached})
    begins = F.slice("reached", F.lit(1), F.size("parts"))
    rest = F.substring(F.col("text"), F.element_at("reached", -1) + 1, F.length("text"))
    clean = F.concat(F.array_join(F.zip_with("parts", begins, cleaned), ""), rest)
    text = F.when(F.size("spans") > 0, clean).otherwise(F.col("row.text"))
    return placed.select("row", text.alias("clean_text")).select(
        *[F.col("clean_text").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    )
