"""Score text quality from simple statistics with a kernel model.

Each text becomes a short row of statistics. Random Fourier features turn inner
products into a Gaussian kernel, so a linear ridge fit on them follows curved
borders. Every partition sums its part of the normal equations and only those sums
are gathered. Isotonic regression on texts left out of the fit turns the ridge
value into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginkit.llm.labelled import TRAIN_ROWS, fold, training_texts
from marginkit.llm.tables import checkpointed, on_batches

FOLDS, HELD_OUT = 3, 1
THRESHOLD = 0.5
#: Random features, kernel width in standard deviations, and ridge penalty for each row.
FEATURES, WIDTH, PENALTY = 256, 3.0, 1e-4
#: Every so many-th training text calibrates the score and is not fitted on.
CALIBRATE = 5
#: Tasks that sum the normal equations.
PARTS = 16

# Byte classes: other, letter in lower case or not ASCII, upper case, digit, space, line end, stop, sign.
_CLASSES = np.zeros(256, np.uint8)
_CLASSES[ord("a") : ord("z") + 1] = _CLASSES[128:] = 1
_CLASSES[ord("A") : ord("Z") + 1] = 2
_CLASSES[ord("0") : ord("9") + 1] = 3
_CLASSES[[9, 32]] = 4
_CLASSES[[10, 13]] = 5
_CLASSES[[ord(c) for c in ".,;:?'-"]] = 6
_CLASSES[[ord(c) for c in "!\"#$%&()*+/<=>@[\\]^_`{|}~"]] = 7


def statistics(text: str | None) -> list[float]:
    """Shares of character classes, word lengths and repetition of a text."""
    raw = (text or "").encode()
    words = raw.lower().split()
    n, size = max(len(words), 1), max(len(raw), 1)
    shares = np.bincount(_CLASSES[np.frombuffer(raw, np.uint8)], minlength=8) / size
    counts = Counter(words)
    return [
        *shares.tolist(),
        float(np.log1p(len(words))),
        sum(map(len, words)) / n / 10,
        len(counts) / n,
        max(counts.values(), default=0) / n,
        sum(map(eq, words, words[1:])) / n,
        sum(not w.isalnum() and w.isascii() for w in counts) / max(len(counts), 1),
        float(not words),
    ]


STATISTICS = len(statistics(""))


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the rising step function closest to y, by pooling neighbours that fall."""
    order = np.argsort(x, kind="stable")
    pools: list[list[float]] = []
    for at, value in zip(x[order], y[order], strict=True):
        pools.append([value, 1.0, at, at])
        while len(pools) > 1 and (pools[-2][0] >= pools[-1][0] or pools[-2][3] == pools[-1][2]):
            value, weight, low, high = pools.pop()
            before = pools[-1]
            before[0] = (before[0] * before[1] + value * weight) / (before[1] + weight)
            before[1] += weight
            before[3] = high
    return np.array([k for p in pools for k in p[2:]]), np.array([p[0] for p in pools for _ in range(2)])


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        waves = np.cos((x - self.mean) / self.scale @ self.directions + self.phases)
        return np.column_stack([waves * np.sqrt(2 / FEATURES), np.ones(len(x))])

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability, with a small share of the ridge value to order ties."""
        raw = self.features(x) @ self.weights
        return np.clip(0.98 * np.interp(raw, self.knots, self.levels) + 0.02 * np.clip(raw, 0, 1), 0, 1)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS, seed: int = 7) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality), without the held-out fold.

    Without any usable label every text scores one half.
    """
    described = on_batches(lambda texts: pd.Series([statistics(t) for t in texts]), "array<double>")
    sample = checkpointed(
        training_texts(docs, labels, "quality", FOLDS, HELD_OUT, rows).select(
            described("text").alias("x"),
            F.col("label").cast("double").alias("y"),
            (F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATE)) == 0).alias("calibrates"),
        )
    )
    random = np.random.default_rng(seed)
    moments = sample.select(
        *[f(F.col("x")[i]).alias(f"{f.__name__}_{i}") for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)]
    ).first()
    mean, scale = (np.array([v or 0.0 for v in part]) for part in (moments[:STATISTICS], moments[STATISTICS:]))
    directions = random.normal(0, 1 / WIDTH, (STATISTICS, FEATURES))
    phases = random.uniform(0, 2 * np.pi, FEATURES)
    flat = np.array([0.0]), np.array([0.5])
    draft = QualityModel(mean, np.maximum(scale, 1e-6), directions, phases, np.zeros(FEATURES + 1), *flat)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        square, right = np.zeros((FEATURES + 1, FEATURES + 1)), np.zeros(FEATURES + 1)
        for batch in batches:
            z = draft.features(np.array(batch["x"].tolist()))
            square += z.T @ z
            right += z.T @ batch["y"].to_numpy()
        yield pd.DataFrame({"square": [square.tobytes()], "right": [right.tobytes()]})

    fitted = sample.filter("not calibrates").repartition(PARTS)
    square, right, n = np.zeros((FEATURES + 1, FEATURES + 1)), np.zeros(FEATURES + 1), fitted.count()
    for part in fitted.mapInPandas(sums, "square binary, right binary").collect():
        square += np.frombuffer(part.square).reshape(square.shape)
        right += np.frombuffer(part.right)
    if not n:
        return draft
    weights = np.linalg.solve(square + PENALTY * n * np.eye(len(right)), right)
    ridge = QualityModel(draft.mean, draft.scale, directions, phases, weights, *flat)
    left = sample.filter("calibrates").toPandas()
    if left.empty:
        return QualityModel(draft.mean, draft.scale, directions, phases, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    knots = isotonic(ridge.features(np.array(left["x"].tolist())) @ weights, left["y"].to_numpy())
    return QualityModel(draft.mean, draft.scale, directions, phases, weights, *knots)


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document; null texts are read as empty."""
    model = train(docs, labels)

    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([statistics(t) for t in texts]).reshape(-1, STATISTICS)))

    scored = on_batches(scores, "double")
    return docs.select("doc_id", scored("text").alias("score")).select(
        "doc_id",
        (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
