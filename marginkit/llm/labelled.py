"""Bounded training samples of labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginkit.llm.tables import checkpointed

#: Most labelled rows that a classifier is fitted on. Larger label sets are cut
#: to the rows with the lowest hashes, which is a fixed random sample.
TRAIN_ROWS = 100_000


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: crc32 of the id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def training_texts(
    docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, rows: int = TRAIN_ROWS
) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents outside the held-out fold.

    Labels that are null are left out, and a document labelled more than once
    keeps its larger label.
    """
    usable = labels.filter(F.col(label).isNotNull() & (fold(F.col("doc_id"), folds) != held_out))
    sample = checkpointed(
        usable.groupBy("doc_id").agg(F.max(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")


def logistic_fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, the intercept last."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + penalty * len(y) * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + (penalty * len(y) + 1e-9) * np.eye(x.shape[1])
        change = np.linalg.solve(curve, slope)
        weights -= change
        if np.abs(change).max() < 1e-8:
            break
    return weights
