"""Helpers that the text operators share: reading a table and cutting lineage."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.sources.storage import shared_root

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    The copy outlives lost executors, so later stages never recompute it.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_row(docs: DataFrame) -> DataFrame:
    """The whole input row as the one column ``row``.

    Operators add their working columns beside it, so no column of the input
    can clash with them, and ``select("row.*")`` gives the input back.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else as it is.

    It is counted first, so give a table that is cheap to read again.
    """
    return F.broadcast(df) if df.count() <= rows else df


def on_batches(function: Callable[[pd.Series], pd.Series], kind: str) -> Callable[..., Column]:
    """A column function that runs ``function`` on Arrow batches of one column."""

    def one_batch(values: pd.Series) -> pd.Series:
        return function(values)

    return F.pandas_udf(one_batch, kind)
