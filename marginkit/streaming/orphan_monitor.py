"""Keep the orphan-spelling summary current as sales lines land.

A stateful streaming aggregation: per raw supplier spelling, the line count,
sell-out total and first and last invoice date of orphaned lines. The
aggregate state lives in the stream's checkpoint (state store), so a stop
and restart resumes without losing or double-counting rows. Each trigger
replaces a small snapshot table with the complete summary (one row per
spelling, bounded by the number of distinct spellings).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marginkit.operators.reports import orphan_supplier_report
from marginkit.plans.build import NetMarginBuild
from marginkit.policy import DEFAULT_POLICY, Policy
from marginkit.sources.feeds import RawFeeds
from marginkit.sources.storage import replace_table

PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def orphan_summary_stream(
    lookups: RawFeeds, sales_stream: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """The streaming orphan summary (stream-static joins against the mappings)."""
    build = NetMarginBuild(lookups.with_sales(sales_stream), policy)
    return orphan_supplier_report(build.orphan_quarantine)


@contextmanager
def small_state(spark: SparkSession) -> Iterator[None]:
    """Let a stream started here keep its state in no more partitions than there are cores.

    Each batch saves every partition, also the empty ones, and the state is one row per
    spelling. A stream that has a checkpoint keeps the number it began with.
    """
    before = spark.conf.get(PARTITIONS_CONF)
    spark.conf.set(PARTITIONS_CONF, min(int(before), spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS_CONF, before)


def start_orphan_monitor(
    lookups: RawFeeds,
    sales_stream: DataFrame,
    snapshot_dir: str,
    checkpoint_dir: str,
    policy: Policy = DEFAULT_POLICY,
    available_now: bool = False,
) -> StreamingQuery:
    """Start maintaining the orphan summary snapshot at ``snapshot_dir``."""
    summary = orphan_summary_stream(lookups, sales_stream, policy)

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, snapshot_dir)

    writer = (
        summary.writeStream.outputMode("complete")
        .foreachBatch(write_snapshot)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with small_state(summary.sparkSession):
        return writer.start()
