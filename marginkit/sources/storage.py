"""Where jobs write, and how tables are replaced or appended.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
so every executor sees the same files and a lost executor never takes output
with it. Only a local-mode session without that setting gets a scratch folder
of its own.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHECKPOINT_CONF = "spark.checkpoint.dir"
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Partitions that one task writes side by side; rows of any further ones are sorted first.
MOST_OPEN_FILES = 200


class NoSharedFolderError(RuntimeError):
    """The session names no shared folder to write to."""


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (set for local sessions that lack one)."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise NoSharedFolderError(
        f"set {CHECKPOINT_CONF} to a folder every executor can reach before running this job"
    )


def shared_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_root(spark), "marginkit", *parts])


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Let tasks write the rows of many partitions as they come.

    Otherwise each task sorts all its rows by partition first, which takes memory for whole
    rows and spills once they do not fit. A value that the session sets is kept.
    """
    before = spark.conf.get(OPEN_FILES_CONF, None)
    if int(before or 0) == 0:
        spark.conf.set(OPEN_FILES_CONF, MOST_OPEN_FILES)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(OPEN_FILES_CONF)
        else:
            spark.conf.set(OPEN_FILES_CONF, before)


def replace_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the whole table at ``path`` with ``df`` (every partition)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace only the partitions ``df`` holds, leaving the others as they are.

    Writing the same partition again replaces it, so a retried batch never
    doubles its rows.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table_if_present(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        return read_table(spark, path, schema)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
