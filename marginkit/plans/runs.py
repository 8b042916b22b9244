"""Jobs that write: the full build, partial rebuilds, incremental refresh and replays.

The full build reads the dates of all landed rows first, then writes the fact and both
quarantines in one more pass over the sales and counts broken checks as the rows go by.
Partial rebuilds read only the sales they need and publish their rows together with the
stored rows that stay. Readers see every run's tables at once or not at all.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginkit.functions.columns import wall_clock
from marginkit.operators import quality
from marginkit.plans.build import NetMarginBuild
from marginkit.policy import DEFAULT_POLICY, NO_MATCH, Policy
from marginkit.schemas import FACT_COLUMNS, LOADED_AT, MARGIN_QUARANTINE_COLUMNS, ORPHAN_COLUMNS, raw_schema
from marginkit.sources.feeds import RawFeeds
from marginkit.sources.published import MONTH, Part, PublishedTables
from marginkit.sources.storage import read_table_if_present, replace_partitions, unsorted_partitions

log = logging.getLogger(__name__)

FACT_TABLE = "net_margin_fact"
ORPHAN_TABLE = "orphan_quarantine"
MARGIN_TABLE = "margin_quarantine"
CHECKS_TABLE = "checks"
HIGH_WATER_MARK = "high_water_mark"
BATCH_COLUMN = "load_batch"


# Tables that a run writes in one pass, by folder below the run's own, and their partitions.
LINES = "lines"
LINE_TABLES = (FACT_TABLE, ORPHAN_TABLE, MARGIN_TABLE)
LINE_PARTITIONS = ("relation", "formula_version", MONTH)
LINE_COLUMNS = tuple(dict.fromkeys([*FACT_COLUMNS, *MARGIN_QUARANTINE_COLUMNS, *ORPHAN_COLUMNS]))
# The supplier dictionary as corrected by a repair.
MAPPING_TABLE = "supplier_mapping"
# Spellings that one repair may correct; they are kept with the list of runs.
MOST_CORRECTIONS = 10_000


@dataclass
class BuildResult:
    """Where a build published its tables, and the checks that failed."""

    root: str
    run: str
    fact_schema: T.StructType
    failures: list[tuple[str, str, str, int]] = field(default_factory=list)


def lookup_checks(build: NetMarginBuild) -> DataFrame:
    """The checks that need no sales, as (check_name, relation, detail, violations)."""

    def named(name: str, relation: str, detail: str, broken: DataFrame) -> DataFrame:
        count = broken.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
        return count.select(
            F.lit(name).alias("check_name"), F.lit(relation).alias("relation"), F.lit(detail).alias("detail"), "violations"
        )

    nulls = quality.lookup_null_counts(build).select(
        F.lit("not_null").alias("check_name"), "relation", F.col("column_name").alias("detail"), "violations"
    )
    exclusive = quality.rebate_exclusive(build.stage_rebate_terms)
    return (
        nulls.unionByName(named("rebate_exclusive", "stage_rebate_terms", "rebate_pct and rebate_amount", exclusive))
        .unionByName(named("join_fanout", "lookups", "keys with more than one row", quality.join_fanout(build)))
    )


def read_all_dates(build: NetMarginBuild) -> int:
    """Read the dates of every landed row, also of rows that no table will hold.

    A date that cannot be read fails the run here, before it writes. Returns how many
    sales rows lack a product id, which the same pass counts.
    """

    def latest(df: DataFrame, *dates: str, missing=F.lit(0)) -> DataFrame:
        return df.agg(F.greatest(*[F.max(d) for d in (*dates, dates[0])]).alias("latest"), missing.alias("missing"))

    no_product = F.count_if(F.col("article_id").isNull())
    feeds = [
        latest(build.stage_sales, "order_date", "invoice_date", missing=no_product),
        latest(build.stage_list_prices, "effective_from", missing=F.count_if(F.lit(False))),
        latest(build.stage_rebate_agreements, "rebate_start_date", "rebate_end_date", missing=F.count_if(F.lit(False))),
    ]
    return sum(row["missing"] for row in reduce(DataFrame.unionByName, feeds).collect())


def write_lines(build: NetMarginBuild, tables: PublishedTables, run: str) -> tuple[list[Part], list[tuple]]:
    """Write the fact and both quarantines in one pass over the sales.

    Returns the parts written and the results of the checks counted on the way. If an
    executor is lost and part of the pass runs again, broken rows may count twice.
    """
    checks = quality.line_checks()
    seen = Observation()
    broken = [quality.violations(check).alias(f"n{i}") for i, check in enumerate(checks)]
    sizes = [F.count_if(F.col("relation") == table).alias(table) for table in LINE_TABLES]
    rows = build.outcomes.observe(seen, *broken, *sizes)
    kept = rows.filter(F.col("relation").isNotNull()).select(
        *LINE_COLUMNS, "relation", F.trunc("invoice_date", "month").alias(MONTH)
    )
    with unsorted_partitions(build.spark):
        kept.write.partitionBy(*LINE_PARTITIONS).option("compression", "zstd").parquet(f"{tables.folder(run)}/{LINES}")
    counts = seen.get
    results = [(c.check_name, c.relation, c.detail, int(counts[f"n{i}"])) for i, c in enumerate(checks)]
    return [tables.part(run, t, f"{LINES}/relation={t}") for t in LINE_TABLES if counts[t]], results


def run_full_build(
    feeds: RawFeeds,
    root: str,
    policy: Policy = DEFAULT_POLICY,
    checks: bool = True,
    table: str | None = None,
) -> BuildResult:
    """Build and publish the fact, both quarantines and the check results under ``root``.

    With ``table``, SQL users can read the fact under that name. The tables replace
    those of earlier runs when all of them are complete. Failed checks are logged and
    returned; they do not stop the publication (the quarantines already hold the bad rows).
    """
    build = NetMarginBuild(feeds, policy)
    spark, tables = build.spark, PublishedTables(build.spark, root)
    no_product = read_all_dates(build)
    build.size_lookups()
    result = BuildResult(root, tables.new_run(), build.net_margin_fact.schema)
    parts, found = write_lines(build, tables, result.run)
    if checks:
        found += [("not_null", "stage_sales", "article_id", no_product)]
        found += [tuple(row) for row in lookup_checks(build).collect()]
        schema = "check_name string, relation string, detail string, violations bigint"
        spark.createDataFrame(found, schema).coalesce(1).write.parquet(f"{tables.folder(result.run)}/{CHECKS_TABLE}")
        parts.append(tables.part(result.run, CHECKS_TABLE, CHECKS_TABLE))
        result.failures = [tuple(check) for check in found if check[3]]
        for failure in result.failures:
            log.warning("check failed: %s on %s (%s): %d violations", *failure)
    tables.publish(result.run, parts, str(policy))
    if table is not None:
        tables.name(table, FACT_TABLE, result.fact_schema)
    return result


def read_published_fact(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The published fact with its declared column order and types."""
    return PublishedTables(spark, root).read(FACT_TABLE, schema)


# -- partial rebuilds ------------------------------------------------------------


def restate_open_months(
    feeds: RawFeeds, root: str, first_open: dt.date, policy: Policy = DEFAULT_POLICY
) -> BuildResult:
    """Rebuild the published tables from the month of ``first_open`` on, after a lookup was corrected.

    Only sales invoiced in open months are read and written. Rows of closed months, in the
    fact and in both quarantines, stay in the files that hold them. After a repair of the
    supplier dictionary, pass the feeds through ``with_repaired_mapping`` to keep it.
    """
    first_open = first_open.replace(day=1)
    open_sales = feeds.raw_sales.filter(F.col("invoiceDate") >= first_open.isoformat())
    read_all_dates(NetMarginBuild(feeds, policy))
    build = NetMarginBuild(feeds.with_sales(open_sales), policy)
    tables = PublishedTables(build.spark, root)
    build.size_lookups()
    result = BuildResult(root, tables.new_run(), build.net_margin_fact.schema)
    parts, _ = write_lines(build, tables, result.run)
    before = tables.current()
    stay = [p.until(first_open) if p.relation in LINE_TABLES else p for p in (before.parts if before else ())]
    tables.publish(result.run, stay + parts, f"months from {first_open} on; {policy}")
    return result


def with_repaired_mapping(feeds: RawFeeds, root: str) -> RawFeeds:
    """The feeds with the supplier dictionary that the last repair left, if there was one."""
    tables, schema = PublishedTables(feeds.spark, root), raw_schema("raw_supplier_mapping")
    current = tables.current()
    if current is None or all(part.relation != MAPPING_TABLE for part in current.parts):
        return feeds
    return RawFeeds(feeds.spark, **(feeds.as_openers() | {"raw_supplier_mapping": tables.read(MAPPING_TABLE, schema)}))


def corrected_mapping(mapping: DataFrame, corrections: DataFrame) -> tuple[DataFrame, list[str]]:
    """The landed supplier dictionary after ``corrections`` (supplier, clean_supplier), and the spellings changed.

    A correction fills every row of its spelling that names no clean supplier, and adds
    a row where the spelling has none. Rows that name a supplier stay. Spellings compare
    exactly. A spelling corrected in two different ways is an error.
    """
    wanted = corrections.filter(F.col("supplier").isNotNull() & F.col("clean_supplier").isNotNull()).distinct()
    rows = wanted.join(
        mapping.select(F.col("Messy_Sales_Name").alias("supplier"), F.col("Clean_Board_Name").alias("known")),
        "supplier",
        "left",
    )
    nameless = F.col("known").isNull() | (F.col("known") == NO_MATCH)
    changed = [
        (row["supplier"], row["clean_supplier"])
        for row in rows.filter(nameless).select("supplier", "clean_supplier").distinct().limit(MOST_CORRECTIONS + 1).collect()
    ]
    spellings = [supplier for supplier, _ in changed]
    if len(changed) > MOST_CORRECTIONS:
        raise ValueError(f"more than {MOST_CORRECTIONS} corrections: correct the feed and run a full build")
    if len(set(spellings)) < len(spellings):
        raise ValueError("a supplier spelling is corrected in different ways")
    fixes = mapping.sparkSession.createDataFrame(changed, "supplier string, fixed string")
    joined = mapping.join(F.broadcast(fixes), F.col("Messy_Sales_Name") == F.col("supplier"), "full")
    clean = F.col("Clean_Board_Name")
    filled = F.when(clean.isNull() | (clean == NO_MATCH), F.coalesce("fixed", clean)).otherwise(clean)
    return joined.select(
        F.coalesce("Messy_Sales_Name", "supplier").alias("Messy_Sales_Name"), filled.alias("Clean_Board_Name"), "Notes"
    ), spellings


def repair_orphaned_lines(
    feeds: RawFeeds, root: str, corrections: DataFrame, policy: Policy = DEFAULT_POLICY
) -> BuildResult:
    """Correct the supplier dictionary and bring the lines that this frees into the published tables.

    Only sales with a corrected spelling are read. Their rows leave the fact and both
    quarantines, and come back as the corrected dictionary makes them: in the fact, or
    in the margin quarantine. The dictionary is stored with them, and the next repair
    starts from it. Applying the same corrections again changes nothing.
    """
    feeds = with_repaired_mapping(feeds, root)
    mapping, spellings = corrected_mapping(feeds.raw_supplier_mapping, corrections)
    repaired = RawFeeds(feeds.spark, **(feeds.as_openers() | {"raw_supplier_mapping": mapping}))
    freed = NetMarginBuild(
        repaired.with_sales(feeds.raw_sales.filter(F.col("supplier").isin(spellings))), policy
    )
    tables = PublishedTables(freed.spark, root)
    before = tables.current()
    if not spellings:
        return BuildResult(root, before.run if before else "", freed.net_margin_fact.schema)
    result = BuildResult(root, tables.new_run(), freed.net_margin_fact.schema)
    mapping.coalesce(1).write.parquet(f"{tables.folder(result.run)}/{MAPPING_TABLE}")
    freed.size_lookups()
    parts, _ = write_lines(freed, tables, result.run)
    parts.append(tables.part(result.run, MAPPING_TABLE, MAPPING_TABLE))
    old = [part for part in (before.parts if before else ()) if part.relation != MAPPING_TABLE]
    stay = [part.without(spellings) if part.relation in LINE_TABLES else part for part in old]
    tables.publish(result.run, stay + parts, f"{len(spellings)} supplier spellings corrected; {policy}")
    return result


# -- replays ------------------------------------------------------------------


def landed_by(feeds: RawFeeds, at: dt.datetime | str) -> RawFeeds:
    """The feeds as they stood at ``at``: sales rows landed at or before it."""
    return feeds.with_sales(feeds.raw_sales.filter(F.col(LOADED_AT) <= wall_clock(at)))


def landed_after(feeds: RawFeeds, at: dt.datetime | str) -> RawFeeds:
    return feeds.with_sales(feeds.raw_sales.filter(F.col(LOADED_AT) > wall_clock(at)))


def fact_as_of_load(feeds: RawFeeds, at: dt.datetime | str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The fact as it stood when only rows landed by ``at`` were known."""
    return NetMarginBuild(landed_by(feeds, at), policy).net_margin_fact


def restatement(feeds: RawFeeds, at: dt.datetime | str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per version and invoice month, what lines landed after ``at`` added to the fact.

    Fact rows depend only on their own sales row and the lookups, so the
    difference between the full fact and the fact as of ``at`` is exactly
    the fact of the later rows; only those are built.
    """
    added = NetMarginBuild(landed_after(feeds, at), policy).net_margin_fact
    return added.groupBy(
        "formula_version", F.trunc("invoice_date", "month").alias("invoice_month")
    ).agg(
        F.count(F.lit(1)).alias("rows_added"),
        F.sum("revenue").cast("decimal(28,6)").alias("revenue_added"),
        F.sum("net_profit").cast("decimal(28,6)").alias("net_profit_added"),
    )


# -- batches added to stored tables -----------------------------------------------


def add_batch(build: NetMarginBuild, store: str, column: str, batch: str | int) -> None:
    """Add the fact and quarantine rows of a build to the tables under ``store``, in one pass over its sales.

    The rows go to partitions of their own, named by ``column`` and ``batch``. Adding a
    batch again replaces its rows.
    """
    # Without the count between them, Spark would work out all measures once more for the filter.
    rows = build.outcomes.observe(Observation(), F.count(F.lit(1)).alias("rows"))
    stamped = rows.filter(F.col("relation").isNotNull()).select(*LINE_COLUMNS, "relation", F.lit(batch).alias(column))
    replace_partitions(stamped, store, ("relation", column))


def read_batches(spark: SparkSession, store: str, relation: str, schema: T.StructType) -> DataFrame:
    """All batches of one stored table in the given columns; empty if no batch had a row for it."""
    rows = read_table_if_present(spark, f"{store}/relation={relation}", schema)
    return spark.createDataFrame([], schema) if rows is None else rows.select(*schema.fieldNames())


# -- incremental refresh --------------------------------------------------------


@dataclass
class RefreshResult:
    previous_mark: dt.datetime | None
    new_mark: dt.datetime | None
    batch: str | None
    fact_schema: T.StructType | None = None


def _batch_name(previous: dt.datetime | None) -> str:
    return "initial" if previous is None else "after_" + previous.strftime("%Y%m%dT%H%M%S%f")


def read_high_water_mark(spark: SparkSession, store: str) -> dt.datetime | None:
    marks = read_table_if_present(spark, f"{store}/{HIGH_WATER_MARK}")
    if marks is None:
        return None
    row = marks.agg(F.max("high_water_mark").alias("m")).first()
    return row["m"] if row else None


def refresh_fact(
    feeds: RawFeeds,
    store: str,
    policy: Policy = DEFAULT_POLICY,
    until: dt.datetime | str | None = None,
) -> RefreshResult:
    """Add to a stored fact the rows of sales landed since the stored high-water mark.

    Stored rows are never rewritten. The new rows go to a batch partition named
    after the previous mark, so a run that fails before advancing the mark is
    simply redone into the same partition. ``until`` bounds what this run
    takes (for a backfill in steps); without it every newer row is taken.
    """
    spark = feeds.raw_sales.sparkSession
    previous = read_high_water_mark(spark, store)
    sales = feeds.raw_sales
    if previous is not None:
        sales = sales.filter(F.col(LOADED_AT) > wall_clock(previous))
    if until is not None:
        sales = sales.filter(F.col(LOADED_AT) <= wall_clock(until))
    newest = sales.agg(F.max(LOADED_AT).alias("m")).first()["m"]
    build = NetMarginBuild(feeds.with_sales(sales), policy)
    if newest is None:
        return RefreshResult(previous, previous, None, build.net_margin_fact.schema)
    batch = _batch_name(previous)
    build.size_lookups()
    add_batch(build, f"{store}/{LINES}", BATCH_COLUMN, batch)
    mark = spark.createDataFrame([(newest,)], "high_water_mark timestamp_ntz")
    # Marks are added, never replaced, so an interrupted write leaves the last one in place.
    mark.write.mode("append").parquet(f"{store}/{HIGH_WATER_MARK}")
    return RefreshResult(previous, newest, batch, build.net_margin_fact.schema)


def read_stored_fact(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """The stored fact (all batches) in its declared columns."""
    return read_batches(spark, f"{store}/{LINES}", FACT_TABLE, schema)
