"""Readers for the eight landed feeds.

Feeds are read with explicit schemas (no inference) so a reshaped upstream
file fails at the scan instead of drifting silently into the build.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginkit.schemas import FEED_NAMES, raw_schema, sales_required_columns

# Session setting that names how many partitions the landed sales are dealt to.
SALES_PARTITIONS_CONF = "spark.marginkit.sales.partitions"


class RawFeeds:
    """The eight landed feeds of one build, each opened when it is first used.

    A feed is a DataFrame or a function that opens one, so a job never touches
    feeds that it does not need.
    """

    def __init__(self, spark: SparkSession | None = None, **feeds: DataFrame | Callable[[], DataFrame]) -> None:
        self.spark = spark or feeds["raw_sales"].sparkSession
        self._feeds = feeds

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._feeds:
            raise AttributeError(name)
        if not isinstance(self._feeds[name], DataFrame):
            self._feeds[name] = self._feeds[name]()
        return self._feeds[name]

    def with_sales(self, sales: DataFrame) -> "RawFeeds":
        """Same lookups, other sales rows (a landed batch, a replay window...)."""
        return RawFeeds(self.spark, **(self._feeds | {"raw_sales": sales}))

    def as_openers(self) -> dict[str, DataFrame | Callable[[], DataFrame]]:
        """The feeds as given or opened so far, to build other feeds from."""
        return dict(self._feeds)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self._feeds}


class MissingColumnsError(ValueError):
    """A landed feed lacks columns its contract requires."""


def feed_path(directory: str, feed: str) -> str:
    return os.path.join(directory, f"{feed}.parquet")


def read_feed(spark: SparkSession, directory: str, feed: str) -> DataFrame:
    """One landed Parquet feed under its declared schema."""
    return spark.read.schema(raw_schema(feed)).parquet(feed_path(directory, feed))


def read_feeds(spark: SparkSession, directory: str, sales_partitions: int | None = None) -> RawFeeds:
    """All eight feeds landed as ``<feed>.parquet`` under ``directory``.

    A sales feed landed as one file with one row group is scanned in a single task,
    and every narrow step after it would run there too. For such a feed name the
    number of partitions to deal it to, here or in ``spark.marginkit.sales.partitions``.
    Otherwise it is read as it landed, without a shuffle.
    """
    feeds = {name: partial(read_feed, spark, directory, name) for name in FEED_NAMES}
    partitions = sales_partitions or int(spark.conf.get(SALES_PARTITIONS_CONF, None) or 0)
    if partitions:
        feeds["raw_sales"] = lambda: read_feed(spark, directory, "raw_sales").repartition(partitions)
    return RawFeeds(spark, **feeds)


def require_columns(df: DataFrame, required: list[str], feed: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"feed {feed} is missing required columns: {', '.join(missing)}"
        )


def conform_sales_table(df: DataFrame) -> DataFrame:
    """A landed sales table under the feed contract.

    Every required raw column must be present under its exact name; the job
    fails naming the missing ones. Extra columns (such as the landing stamp)
    are not returned; values and types pass through untouched.
    """
    required = sales_required_columns()
    require_columns(df, required, "raw_sales")
    return df.select(*required)


def load_table_feed(spark: SparkSession, table_or_path: str) -> DataFrame:
    """Read a landed sales table (catalog name or Parquet path) under the feed contract."""
    if os.sep in table_or_path or table_or_path.endswith(".parquet"):
        df = spark.read.parquet(table_or_path)
    else:
        df = spark.table(table_or_path)
    return conform_sales_table(df)


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


# Marker the CSV parser gives an unquoted empty cell, so that only such a cell
# reads as NULL while a quoted empty field ("") stays an empty text.
_UNQUOTED_EMPTY = "\u0000<null>\u0000"


def load_csv_feed(spark: SparkSession, path: str, feed: str = "raw_sales") -> DataFrame:
    """Read a feed delivered as headed comma-separated text, every column as text.

    Fields may be quoted (RFC 4180, doubled quotes) and may hold commas, quotes
    or line breaks, so records are parsed across lines. An empty cell reads as
    NULL; a quoted empty string stays ''. Outer spaces are kept. Columns are
    selected by their raw names, so the header order does not matter.
    """
    columns = [f.name for f in raw_schema(feed).fields]
    header = spark.read.option("header", True).option("multiLine", True).csv(path).columns
    require_columns_list = [c for c in columns if c not in header]
    if require_columns_list:
        raise MissingColumnsError(
            f"feed {feed} is missing required columns: {', '.join(require_columns_list)}"
        )
    df = (
        spark.read.schema(text_schema(header))
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", _UNQUOTED_EMPTY)
        .option("emptyValue", "")
        .option("enforceSchema", False)
        .csv(path)
    )
    return df.select(*columns)


def read_csv_feeds(spark: SparkSession, directory: str) -> RawFeeds:
    """All eight feeds delivered as ``<feed>.csv`` under ``directory``, with their declared types.

    Empty text counts as NULL. Text that does not fit its column's type fails the run.
    """

    def typed(feed: str) -> DataFrame:
        text = load_csv_feed(spark, os.path.join(directory, f"{feed}.csv"), feed)
        return text.select(
            *[F.nullif(F.col(f.name), F.lit("")).cast(f.dataType).alias(f.name) for f in raw_schema(feed).fields]
        )

    return RawFeeds(spark, **{name: partial(typed, name) for name in FEED_NAMES})
