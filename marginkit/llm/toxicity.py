"""Score texts for toxicity after undoing disguised spellings.

Writers hide toxic words behind digits and signs ("1d10t"), repeated letters and
separators ("i.d.i.o.t"). Each such token is read as a noisy form of a plain word:
every character opens a few letters it may stand for, and a Viterbi search through
this lattice takes the most likely word under a character model. The model holds
trigram counts of all words of the corpus. In a run of single letters ("y o u  i d i o t")
the search may also end a word and start the next one.

The restored words are scored by how much more often they occur in texts labelled
toxic, and a logistic regression on the strongest ones gives the probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginkit.llm.labelled import TRAIN_ROWS, fold, logistic_fit, training_texts
from marginkit.llm.tables import checkpointed, on_batches, with_row

FOLDS, HELD_OUT = 4, 2
#: Score from which a text counts as toxic.
THRESHOLD = 0.3
#: Trigrams of Latin letters, which stand-in signs can lead to. The alphabet bounds their number.
LATIN = r"^[\^a-z\x{DF}-\x{24F}]{2}[a-z\x{DF}-\x{24F}$]\z"
#: Longest token that is read as one word. Longer ones are decoded in pieces of this
#: length, of which each shares half with the next.
MAX_TOKEN = 40
#: A text's strongest words that the regression looks at.
TOP_WORDS = 3

#: Letters that a digit or sign may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l",
}
#: Log probabilities of the channel: a stand-in sign, a dropped separator, a dropped repeat.
SIGN, SEPARATOR, REPEAT = math.log(0.3), math.log(0.5), math.log(0.5)
#: The same for one of two equal letters, which plain words often have.
DOUBLE = math.log(0.001)

_EDGES = re.compile(r"^[^\w@$!|+€£]+|[\W_]+$")
_TRIPLE = re.compile(r"(.)\1\1")
_LONG_REPEAT = re.compile(r"(.)\1{3,}", re.DOTALL)
_SPACED = re.compile(r"(?<![^\s])(?:[^\W_][\s._*-]){3,}[^\W_](?![^\W_])")


def options(token: str, several: bool = False) -> list[list[tuple[str, float]]]:
    """The lattice: for each run of one character, the letters it may be and their log probability.

    Where a token may hold ``several`` words, two equal letters may belong to two of them, so both stay.
    """
    steps = []
    for run in re.finditer(r"(.)\1*", token, re.DOTALL):
        char, count = run[1], len(run[0])
        letters = char if char.isalpha() else STANDS_FOR.get(char, "")
        cost = 0.0 if char.isalpha() else SIGN
        if not letters:
            steps.append([("", SEPARATOR)])
            continue
        lengths = {1: cost} if count == 1 else {2: cost, 1: cost + (DOUBLE if count == 2 else REPEAT)}
        if several and count == 2:
            del lengths[1]
        steps.append([(letter * n, c) for letter in letters for n, c in lengths.items()])
    return steps


def decode(token: str, model: dict[str, float], several: bool = False) -> str:
    """Most likely plain word for a token: Viterbi over states of the last two letters.

    With ``several``, the token may hold more than one word; they are parted by spaces.
    """
    least = model[""]
    best = {"^^": (0.0, "")}
    for step in [*options(token, several), [("$", 0.0)]]:
        following: dict[str, tuple[float, str]] = {}
        for state, (score, word) in best.items():
            for letters, cost in step:
                total, last = score + cost, state
                for letter in letters:
                    total += model.get(last + letter, least)
                    last = last[1] + letter
                if last not in following or total > following[last][0]:
                    following[last] = (total, word + letters)
        if several:
            ended = [(score + model.get(state + "$", least), word + " ") for state, (score, word) in following.items() if state[1] not in "^$"]
            if ended:
                following["^^"] = max([*ended, following.get("^^", ended[0])])
        best = following
    return max(best.values())[1].removesuffix("$")


@dataclass
class Restorer:
    """Restores the words of texts; tokens decoded before are remembered up to a bound.

    ``lexicon`` may hold log probabilities of whole words, which help to part words
    that were written together.
    """

    model: dict[str, float]
    known: dict[str, str] = field(default_factory=dict)
    lexicon: dict[str, float] = field(default_factory=dict)

    def word(self, token: str) -> str:
        """The plain word of a token; those of a long token are parted by spaces."""
        plain = _EDGES.sub("", token)
        if (plain.isalpha() and not _TRIPLE.search(plain)) or not any(map(str.isalpha, plain)):
            return plain
        plain = _LONG_REPEAT.sub(r"\1\1\1", plain)
        if plain not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            self.known[plain] = decode(plain, self.model) if len(plain) <= MAX_TOKEN else " ".join(self.parted(plain))
        return self.known[plain]

    def parted(self, run: str) -> set[str]:
        """The words of a run that holds several.

        A word cut by the edge of a piece is whole in the next piece, so it is left out.
        """
        half, found = MAX_TOKEN // 2, set()
        for i in range(0, max(len(run) - half, 1), half):
            words = self.cut(decode(run[i : i + MAX_TOKEN], self.model, several=True).replace(" ", ""))
            found.update(words[i > 0 : len(words) - (i + MAX_TOKEN < len(run))])
        return found

    def cut(self, letters: str) -> list[str]:
        """Most likely words of letters written together."""
        least = self.model[""]
        best: list[tuple[float, int]] = [(0.0, 0)] + [(-math.inf, 0)] * len(letters)
        for start in range(len(letters)):
            score, state = best[start][0], "^^"
            for end in range(start + 1, len(letters) + 1):
                score += self.model.get(state + letters[end - 1], least)
                state = state[1] + letters[end - 1]
                whole = best[start][0] + self.lexicon.get(letters[start:end], -math.inf)
                best[end] = max(best[end], (max(whole, score + self.model.get(state + "$", least)), start))
        words, end = [], len(letters)
        while end:
            start = best[end][1]
            words.append(letters[start:end])
            end = start
        return words[::-1]

    def words(self, text: str) -> set[str]:
        text = text.lower()
        found = {word for token in set(text.split()) for word in self.word(token).split(" ")}
        for run in _SPACED.finditer(text):
            letters = _LONG_REPEAT.sub(r"\1\1\1", re.sub(r"[\s._*-]", "", run[0]))
            found |= self.parted(letters)
            if len(letters) <= MAX_TOKEN:
                found.add(decode(letters, self.model))
        found.discard("")
        return found


def character_model(docs: DataFrame) -> dict[str, float]:
    """Log probabilities of a letter after two others, over all words of all documents.

    The key "" holds the value for unseen trigrams. Words start with ^^ and end with $.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words: Counter = Counter()
            for text in batch["text"]:
                words.update((text or "").lower().split())
            grams: Counter = Counter()
            for token, n in words.items():
                word = _EDGES.sub("", token)
                if word.isalpha():
                    padded = f"^^{word}$"
                    for i in range(len(padded) - 2):
                        grams[padded[i : i + 3]] += n
            if grams:
                yield pd.DataFrame({"gram": list(grams), "n": list(grams.values())})

    grams = docs.select("text").mapInPandas(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = {r.gram: r.n for r in grams.filter(F.col("gram").rlike(LATIN)).collect()}
    after: Counter = Counter()
    for gram, n in counts.items():
        after[gram[:2]] += n
    model = {gram: math.log((n + 0.1) / (after[gram[:2]] + 5)) for gram, n in counts.items()}
    return model | {"": math.log(1e-5)}


@dataclass(frozen=True)
class ToxicityModel:
    letters: dict[str, float]
    words: dict[str, tuple[int, int]]
    totals: tuple[int, int]
    weights: np.ndarray

    def evidence(self, found: set[str], label: int | None = None) -> list[float]:
        """Log odds of the strongest words over the base rate, and the square of the first.

        The square lets one word that is nearly always toxic decide alone.
        For a text of the training sample, its own ``label`` is taken out of the
        counts, so it does not vouch for itself.
        """
        base = self.totals[1] / max(sum(self.totals), 1)
        lifts = []
        for word in found & self.words.keys():
            toxic, clean = self.words[word]
            if label is not None:
                toxic, clean = toxic - label, clean - 1 + label
            share = (toxic + base) / (toxic + clean + 1)
            lifts.append(math.log(share / (1 - share)) - math.log(base / (1 - base)))
        top = sorted((x for x in lifts if x > 0), reverse=True)[:TOP_WORDS]
        return [*top, *[0.0] * (TOP_WORDS - len(top)), top[0] ** 2 / 5 if top else 0.0]

    def restorer(self) -> Restorer:
        total = sum(map(sum, self.words.values()))
        return Restorer(self.letters, lexicon={w: math.log(sum(n) / total) for w, n in self.words.items()})

    def scores(self, evidence: list[list[float]]) -> np.ndarray:
        x = np.asarray(evidence, float).reshape(-1, TOP_WORDS + 1)
        return 1 / (1 + np.exp(-(x @ self.weights[:-1] + self.weights[-1])))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic), without the held-out fold.

    With labels of one kind only, every text gets the same score.
    """
    letters = character_model(docs)
    sample = checkpointed(training_texts(docs, labels, "toxic", FOLDS, HELD_OUT, rows).select(
        "label", on_batches(lambda texts: _restored(texts, letters), "array<string>")("text").alias("words")
    ))
    totals = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    if not clean or not toxic:
        flat = math.log((toxic + 0.1) / (clean + 0.9))
        return ToxicityModel(letters, {}, (clean, toxic), np.array([0.0] * (TOP_WORDS + 1) + [flat]))
    counts = (
        sample.select("label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
        .filter((F.col("toxic") > 1) & (F.col("toxic") * (clean + toxic) > F.col("n") * toxic))
    )
    words = {r.word: (r.toxic, r.n - r.toxic) for r in counts.collect()}
    draft = ToxicityModel(letters, words, (clean, toxic), np.zeros(TOP_WORDS + 2))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = [draft.evidence(set(w), int(y)) for w, y in zip(batch["words"], batch["label"], strict=True)]
            yield pd.DataFrame({"x": x, "y": batch["label"].astype(float)})

    fitted = sample.mapInPandas(describe, "x array<double>, y double").toPandas()
    weights = logistic_fit(np.array(fitted["x"].tolist()), fitted["y"].to_numpy())
    return ToxicityModel(letters, words, (clean, toxic), weights)


def _restored(texts: pd.Series, letters: dict[str, float]) -> pd.Series:
    restorer = Restorer(letters)
    return pd.Series([sorted(restorer.words(text)) for text in texts])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with the column toxic_score, from 0 to 1.

    Null and empty texts are scored as texts without any telling word. A column of
    that name in the input is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def one_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = shared.value
        restorer = found.restorer()
        for texts in batches:
            yield pd.Series(found.scores([found.evidence(restorer.words(text or "")) for text in texts]))

    return docs.withColumn("toxic_score", F.pandas_udf(one_batch, "double")("text"))


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document."""
    return score(docs.select("doc_id", "text"), train(docs, labels)).select(
        "doc_id",
        (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def clean_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score under the threshold."""
    kept = score(with_row(docs).withColumn("text", F.col("row.text")), train(docs, labels))
    return kept.filter(F.col("toxic_score") < THRESHOLD).select("row.*")
