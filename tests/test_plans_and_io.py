"""Plan shape, feed loading, publication and incremental refresh."""

from __future__ import annotations

import io
import os
import re
import tempfile
from collections import Counter
from contextlib import redirect_stdout

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginkit.plans import jobs, runs
from marginkit.plans.build import NetMarginBuild
from marginkit.policy import DEFAULT_POLICY
from marginkit.schemas import raw_schema
from marginkit.sources.feeds import MissingColumnsError, conform_sales_table, load_csv_feed, read_feeds
from marginkit.sources.published import PublishedTables
from marginkit.sources.storage import OPEN_FILES_CONF
from marginkit.streaming.fact_stream import landed_sales_stream, read_stream_table, start_fact_stream
from marginkit.streaming.orphan_monitor import PARTITIONS_CONF, start_orphan_monitor
from tests.compare import spark_rows
from tests.feeds_builder import D, make_feeds, sale


def physical_plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_fact_plan_is_one_pass_without_python_or_nested_loops(spark, sf_dir):
    plan = physical_plan(NetMarginBuild(read_feeds(spark, sf_dir)).net_margin_fact)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("raw_sales.parquet") == 1
    assert "PushedFilters: [IsNotNull(status), In(lineCategory" in plan


def test_the_listing_deals_out_the_sales_and_not_the_costed_lines(spark, sf_dir):
    listing = jobs.fact_listing(spark, sf_dir)
    ranges = [line for line in physical_plan(listing).splitlines() if "rangepartitioning" in line]
    assert ranges and all("orderNumber" in line and "formula_version" not in line for line in ranges)
    rows = [(row["order_number"] or "", row["formula_version"]) for row in listing.collect()]
    assert rows == sorted(rows) and len(rows) == NetMarginBuild(read_feeds(spark, sf_dir)).net_margin_fact.count()


def test_the_steps_of_a_line_are_short_enough_to_compile(spark, sf_dir):
    build = NetMarginBuild(read_feeds(spark, sf_dir))
    build.size_lookups()
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for lines in (build.net_margin_fact, build.outcomes):
            with redirect_stdout(io.StringIO()) as code:
                lines.explain("codegen")
            assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code.getvalue()))) < 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_lookups_are_broadcast_only_below_the_checked_bound(spark, sf_dir):
    feeds = read_feeds(spark, sf_dir)
    small = physical_plan(NetMarginBuild(feeds).shipping_costs)
    assert "BroadcastHashJoin" in small
    bounded = NetMarginBuild(feeds, broadcast_rows=10)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical_plan(bounded.asof_list_price)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert bounded.lookup_rows()["price_periods"] > 10
    assert "stage_supplier_rates" in bounded.lookup_rows() and "rebate_dictionary" not in bounded.lookup_rows()
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


@pytest.mark.parametrize("policy", [DEFAULT_POLICY, jobs.OVERRIDE_POLICY])
def test_lines_are_not_shuffled_for_prices_that_no_rebate_needs(spark, sf_dir, policy):
    feeds = read_feeds(spark, sf_dir)
    plain = NetMarginBuild(feeds, policy)
    bounded = NetMarginBuild(feeds, policy, broadcast_rows=plain.lookup_size("price_periods") - 1, lookup_rows={"dedup_shipping_fees": 1})
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        price_joins = [node for node in physical_plan(bounded.net_margin_fact).split("\n\n") if "_p_mspn" in node and "Left keys" in node]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert price_joins and all("BroadcastHashJoin" in node for node in price_joins)
    fact = Counter(spark_rows(plain.net_margin_fact))
    assert Counter(spark_rows(bounded.net_margin_fact)) == fact
    assert any(row["rebate_amount"] for row in plain.net_margin_fact.select("rebate_amount").collect())


def test_lines_meet_large_rebate_terms_once_and_not_once_per_version(spark, sf_dir):
    feeds = read_feeds(spark, sf_dir)
    plain = NetMarginBuild(feeds)
    bounded = NetMarginBuild(feeds, lookup_rows={**plain.size_lookups(), "rebate_dictionary": plain.broadcast_rows + 1})
    for lines in (bounded.net_margin_fact, bounded.outcomes):
        logical = lines._jdf.queryExecution().optimizedPlan().toString()
        assert logical.index("Generate explode") < logical.index("_reference_id")
    assert Counter(spark_rows(bounded.net_margin_fact)) == Counter(spark_rows(plain.net_margin_fact))


def test_sales_table_contract(spark, sf_dir):
    raw = spark.read.parquet(os.path.join(sf_dir, "raw_sales.parquet"))
    conformed = conform_sales_table(raw)
    assert "loadedAt" not in conformed.columns and len(conformed.columns) == 21
    with pytest.raises(MissingColumnsError, match="supplier, invoiceDate"):
        conform_sales_table(raw.drop("supplier", "invoiceDate"))


def test_csv_feed_keeps_text_exactly(spark):
    columns = [f.name for f in raw_schema("raw_sales").fields]
    header = list(reversed(columns))

    def line(values: dict) -> str:
        return ",".join(values.get(c, "") for c in header)

    # Made-up rows for the test: commas, doubled quotes, a line break inside a
    # quoted field, outer spaces, a quoted empty text and an empty cell.
    text = "\n".join(
        [
            ",".join(header),
            line({"orderNumber": "SO1", "supplier": '"Acme, ""Tyres"""', "warehouseName": '"  wh\n1 "'}),
            line({"orderNumber": "SO2", "supplier": '""', "customerPostalCode": " a1a 1a1 "}),
        ]
    )
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "sales.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text + "\n")
    df = load_csv_feed(spark, path)
    assert df.columns == columns
    got = {r["orderNumber"]: r for r in df.collect()}
    assert got["SO1"]["supplier"] == 'Acme, "Tyres"'
    assert got["SO1"]["warehouseName"] == "  wh\n1 "
    assert got["SO2"]["supplier"] == ""
    assert got["SO2"]["warehouseName"] is None
    assert got["SO2"]["customerPostalCode"] == " a1a 1a1 "


def test_publish_replaces_and_prunes_by_version(spark, sf_dir, tmp_path):
    target = str(tmp_path / "fact")
    first = jobs.publish_fact(spark, sf_dir, target)
    n = first.count()
    n_financial = first.filter(F.col("formula_version") == "FINANCIAL_V1").count()
    again = jobs.publish_fact(spark, sf_dir, target)
    assert again.count() == n
    one = PublishedTables(spark, target).read("net_margin_fact", first.schema).filter(F.col("formula_version") == "FINANCIAL_V1")
    assert "PartitionFilters: [isnotnull(formula_version" in physical_plan(one)
    assert one.count() == n_financial


def test_refresh_adds_only_new_rows_and_is_idempotent(spark, sf_dir, tmp_path):
    feeds = read_feeds(spark, sf_dir)
    store = str(tmp_path / "store")
    first = runs.refresh_fact(feeds, store, until="2025-06-30 00:00:00")
    assert first.batch == "initial"
    second = runs.refresh_fact(feeds, store)
    assert second.previous_mark == first.new_mark
    third = runs.refresh_fact(feeds, store)
    assert third.batch is None
    stored = runs.read_stored_fact(spark, store, second.fact_schema)
    full = NetMarginBuild(feeds).net_margin_fact
    assert stored.count() == full.count()
    assert stored.exceptAll(full).count() == 0 and full.exceptAll(stored).count() == 0


def test_a_refresh_reads_the_new_sales_twice(spark, sf_dir, tmp_path):
    tasks = spark.sparkContext.accumulator(0)
    feeds = read_feeds(spark, sf_dir)

    def counted(batches):
        tasks.add(1)
        yield from batches

    sales = feeds.raw_sales.coalesce(1).mapInArrow(counted, feeds.raw_sales.schema)
    runs.refresh_fact(feeds.with_sales(sales), str(tmp_path / "store"))
    assert tasks.value == 2


def test_the_stream_keeps_the_fact_and_both_quarantines(spark, sf_dir, tmp_path):
    feeds, places = read_feeds(spark, sf_dir), [str(tmp_path / name) for name in ("landing", "sink", "checkpoint")]
    build = NetMarginBuild(feeds)
    for part in feeds.raw_sales.randomSplit([1.0, 1.0], seed=1):
        part.write.mode("append").parquet(places[0])
        running = start_fact_stream(feeds, landed_sales_stream(spark, places[0]), *places[1:], available_now=True)
        running.query.awaitTermination()
        running.stop()
    for table in ("net_margin_fact", "orphan_quarantine", "margin_quarantine"):
        built = build.relation(table)
        assert Counter(spark_rows(read_stream_table(spark, places[1], table, built.schema))) == Counter(spark_rows(built))


def test_the_orphan_monitor_keeps_no_more_state_partitions_than_cores(spark, sf_dir, tmp_path):
    feeds, before = read_feeds(spark, sf_dir), spark.conf.get(PARTITIONS_CONF)
    places = [str(tmp_path / name) for name in ("landing", "summary", "checkpoint")]
    feeds.raw_sales.write.parquet(places[0])
    query = start_orphan_monitor(feeds, landed_sales_stream(spark, places[0]), *places[1:], available_now=True)
    query.awaitTermination()
    kept = [name for name in os.listdir(tmp_path / "checkpoint" / "state" / "0") if name.isdigit()]
    assert len(kept) == spark.sparkContext.defaultParallelism < int(before)
    assert spark.conf.get(PARTITIONS_CONF) == before
    assert Counter(spark_rows(spark.read.parquet(places[1]))) == Counter(spark_rows(jobs.orphan_supplier_report(spark, sf_dir)))


def test_full_build_publishes_fact_quarantines_and_checks(spark, sf_dir, tmp_path):
    root = str(tmp_path / "build")
    result = runs.run_full_build(read_feeds(spark, sf_dir), root)
    tables, build = PublishedTables(spark, root), NetMarginBuild(read_feeds(spark, sf_dir))
    for table in ("net_margin_fact", "orphan_quarantine", "margin_quarantine"):
        built = build.relation(table)
        assert Counter(spark_rows(tables.read(table, built.schema))) == Counter(spark_rows(built))
    checks = tables.read("checks", T.StructType.fromDDL("check_name string, relation string, detail string, violations long"))
    assert sorted(tuple(c) for c in checks.collect() if c["violations"]) == sorted(result.failures)
    assert checks.filter(F.col("check_name") == "not_null").count() == 26
    failed = {f[0] for f in result.failures}
    assert "fact_arithmetic" not in failed and "accepted_values" not in failed


def test_a_relation_opens_only_the_feeds_it_needs(spark, sf_dir, tmp_path):
    for feed in ("raw_sales", "raw_supplier_mapping"):
        os.symlink(os.path.join(sf_dir, f"{feed}.parquet"), tmp_path / f"{feed}.parquet")
    assert jobs.resolve_supplier(spark, str(tmp_path)).count() == jobs.resolve_supplier(spark, sf_dir).count()


@pytest.mark.parametrize(
    "sales,lookups",
    [
        ([sale(), sale(status="PENDING", orderDate="2025-99-01")], {}),
        ([sale(), sale(lineCategory="SERVICE", invoiceDate="2025-99-01")], {}),
        ([sale()], {"raw_list_prices": [(1, "N/A", "m", D(1), "2025-99-01")]}),
        ([sale()], {"raw_rebates_board": [("unused", "Expired", None, "2025-99-01")]}),
    ],
)
def test_an_unreadable_date_on_any_row_stops_the_build_before_it_writes(spark, tmp_path, sales, lookups):
    target = tmp_path / "fact"
    with pytest.raises(Exception, match="2025-99-01"):
        runs.run_full_build(make_feeds(spark, sales, **lookups), str(target))
    assert not target.exists()


def test_the_full_build_reads_the_sales_twice(spark, sf_dir, tmp_path):
    tasks = spark.sparkContext.accumulator(0)
    feeds = read_feeds(spark, sf_dir)

    def counted(batches):
        tasks.add(1)
        yield from batches

    sales = feeds.raw_sales.coalesce(1).mapInArrow(counted, feeds.raw_sales.schema)
    runs.run_full_build(feeds.with_sales(sales), str(tmp_path / "build"))
    assert tasks.value == 2


def test_lines_are_written_without_sorting_them_by_partition(spark, sf_dir, tmp_path):
    open_files = spark.sparkContext.accumulator(0)
    before = spark.conf.get(OPEN_FILES_CONF, None)
    feeds = read_feeds(spark, sf_dir)

    def watched(batches):
        open_files.add(int(TaskContext.get().getLocalProperty(OPEN_FILES_CONF) or 0))
        yield from batches

    sales = feeds.raw_sales.coalesce(1).mapInArrow(watched, feeds.raw_sales.schema)
    build = NetMarginBuild(feeds.with_sales(sales))
    tables = PublishedTables(spark, str(tmp_path))
    runs.write_lines(build, tables, tables.new_run())
    assert open_files.value > 0
    assert spark.conf.get(OPEN_FILES_CONF, None) == before


def test_a_number_ends_where_its_text_ends(spark):
    sales = [sale(partNumber=text) for text in ("42", " 42 ", "42\n", "42\r\n", "4\n2")]
    found = NetMarginBuild(make_feeds(spark, sales)).stage_sales.collect()
    assert [row["mspn"] for row in found] == [42, 42, None, None, None]


def test_quarantines_are_stored_and_replaced(spark, sf_dir, tmp_path):
    for job in (jobs.orphan_quarantine, jobs.margin_quarantine):
        target = str(tmp_path / job.__name__)
        first = job(spark, sf_dir, target).count()
        assert first == job(spark, sf_dir, target).count() == PublishedTables(spark, target).read(job.__name__, job(spark, sf_dir, target).schema).count() > 0
