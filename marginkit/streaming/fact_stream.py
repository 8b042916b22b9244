"""Keep the fact (and both quarantines) current as sales lines land.

The sales feed is read as a file stream; the seven lookups are static. A fact
row depends only on its own sales row and the lookups, so each micro-batch is
built on its own, in one pass over its rows. Lookups are derived and size-checked
once, persisted, and shared by every batch.

Exactly once: every batch writes its rows into a ``batch_id`` partition with
dynamic partition overwrite. If a batch is replayed after a failure (the
checkpoint records progress), it replaces its own partition instead of
appending a second copy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marginkit.plans.build import NetMarginBuild
from marginkit.plans.runs import add_batch, read_batches
from marginkit.policy import DEFAULT_POLICY, Policy
from marginkit.schemas import raw_schema
from marginkit.sources.feeds import RawFeeds

BATCH_COLUMN = "batch_id"


def landed_sales_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sales files landing in ``landing_dir``, read in arrival order as a stream."""
    reader = spark.readStream.schema(raw_schema("raw_sales"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


@dataclass
class FactStream:
    """A running fact stream and where it writes."""

    query: StreamingQuery
    sink_dir: str
    lookups: list[DataFrame]

    def stop(self) -> None:
        self.query.stop()
        for df in self.lookups:
            df.unpersist()


def _writer(template: NetMarginBuild, sink_dir: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        add_batch(template.with_sales(batch), sink_dir, BATCH_COLUMN, batch_id)

    return write_batch


def start_fact_stream(
    lookups: RawFeeds,
    sales_stream: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    policy: Policy = DEFAULT_POLICY,
    available_now: bool = False,
    processing_time: str | None = None,
) -> FactStream:
    """Start maintaining the fact of landed sales under ``sink_dir``.

    ``lookups`` supplies the seven static feeds (its sales feed is ignored).
    """
    template = NetMarginBuild(lookups, policy)
    template.size_lookups()
    persisted = list(template.lookup_relations().values())
    for df in persisted:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    writer = (
        sales_stream.writeStream.foreachBatch(_writer(template, sink_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return FactStream(writer.start(), sink_dir, persisted)


def read_stream_table(spark: SparkSession, sink_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """What the stream has written to one of its tables so far (without batch ids)."""
    return read_batches(spark, sink_dir, name, schema)


def read_stream_fact(spark: SparkSession, sink_dir: str, schema: T.StructType) -> DataFrame:
    """The fact rows the stream has appended so far, in the fact's declared columns."""
    return read_stream_table(spark, sink_dir, "net_margin_fact", schema)
