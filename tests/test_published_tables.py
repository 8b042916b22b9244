"""Runs that change published tables: partial rebuilds, broken-off runs and returns."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marginkit.plans import runs
from marginkit.plans.build import NetMarginBuild
from marginkit.policy import Policy
from marginkit.schemas import raw_schema
from marginkit.sources.feeds import RawFeeds, read_feeds
from marginkit.sources.published import PublishedTables, UnknownRunError
from tests.compare import spark_rows
from tests.feeds_builder import LOOKUP_DEFAULTS, D, make_feeds, sale

TABLES = ("net_margin_fact", "orphan_quarantine", "margin_quarantine")


def stored(spark, root: str, build: NetMarginBuild) -> dict[str, Counter]:
    tables = PublishedTables(spark, root)
    return {name: Counter(spark_rows(tables.read(name, build.relation(name).schema))) for name in TABLES}


def built(build: NetMarginBuild) -> dict[str, Counter]:
    return {name: Counter(spark_rows(build.relation(name))) for name in TABLES}


def data_files(root: str) -> dict[str, float]:
    found = [os.path.join(folder, name) for folder, _, names in os.walk(f"{root}/data") for name in names]
    return {path: os.path.getmtime(path) for path in found}


def with_feed(feeds: RawFeeds, **changed) -> RawFeeds:
    return RawFeeds(feeds.spark, **(feeds.as_openers() | changed))


@pytest.fixture(scope="module")
def feeds(spark, data_root):
    return read_feeds(spark, str(data_root / "odd" if (data_root / "odd").is_dir() else data_root / "sf0.001"))


@pytest.fixture()
def root(spark, feeds, tmp_path):
    folder = str(tmp_path / "store")
    runs.run_full_build(feeds, folder, checks=False)
    return folder


def test_open_months_follow_the_corrected_feed_and_closed_ones_stay(spark, feeds, root):
    first_open = dt.date(2025, 9, 1)
    dearer = with_feed(
        feeds,
        raw_supplier_board=feeds.raw_supplier_board.withColumn(
            "BaseShippingChargePerTyre", (F.col("BaseShippingChargePerTyre") + 20).cast("decimal(18,2)")
        ),
    )
    files = data_files(root)
    runs.restate_open_months(dearer, root, first_open + dt.timedelta(days=12))
    assert files.items() <= data_files(root).items()
    old, new, first = NetMarginBuild(feeds), NetMarginBuild(dearer), F.lit(first_open)
    expected = {
        name: Counter(spark_rows(old.relation(name).filter(F.col("invoice_date") < first)))
        + Counter(spark_rows(new.relation(name).filter(F.col("invoice_date") >= first)))
        for name in TABLES
    }
    assert stored(spark, root, old) == expected != built(old)
    runs.restate_open_months(dearer, root, first_open)
    assert stored(spark, root, old) == expected
    runs.restate_open_months(feeds, root, first_open)
    assert stored(spark, root, old) == built(old)


def corrections(spark, *rows):
    return spark.createDataFrame(rows, "supplier string, clean_supplier string")


# Made-up dictionary: a spelling without a supplier, one entered twice, one marked as no match.
MAPPING = [("Acme Tyres", "ACME", None), ("Acm", None, "new?"), ("Two", None, None), ("Two", "ACME", None), ("None", "NO_MATCH", None)]


def test_a_repair_equals_a_build_with_the_corrected_dictionary(spark, tmp_path):
    suppliers = ["Acme Tyres", "Acm", "Acm", "Two", "None", "Unseen", "unseen", "It's \\ \"new\"", None]
    sales = [sale(orderNumber=f"SO{i}", supplier=name) for i, name in enumerate(suppliers)]
    sales += [sale(supplier="Acm", supplierTotalBuyingPrice=D(1)), sale(supplier="Acm", lineCategory="DELIVERY")]
    feeds = make_feeds(spark, sales, raw_supplier_mapping=MAPPING, raw_supplier_board=[("ACME", D(3))])
    root = str(tmp_path / "store")
    runs.run_full_build(feeds, root)
    fixes = [("Acm", "ACME"), ("Two", "ACME"), ("None", "ACME"), ("Unseen", "ACME"), ("It's \\ \"new\"", "ACME"), ("Acme Tyres", "OTHER")]
    runs.repair_orphaned_lines(feeds, root, corrections(spark, *fixes))
    mended = [(name, "ACME", note) for name, _, note in MAPPING] + [("Unseen", "ACME", None), ("It's \\ \"new\"", "ACME", None)]
    schema = raw_schema("raw_supplier_mapping")
    expected = NetMarginBuild(with_feed(feeds, raw_supplier_mapping=spark.createDataFrame(mended, schema)))
    assert stored(spark, root, expected) == built(expected)
    assert {row[4] for row in stored(spark, root, expected)["orphan_quarantine"]} == {"unseen", None}
    dictionary = PublishedTables(spark, root).read("supplier_mapping", schema)
    assert Counter(map(tuple, dictionary.collect())) == Counter(mended)
    published = PublishedTables(spark, root).current()
    runs.repair_orphaned_lines(feeds, root, corrections(spark, *fixes))
    assert PublishedTables(spark, root).current() == published
    # The next repair starts from the stored dictionary.
    runs.repair_orphaned_lines(feeds, root, corrections(spark, ("unseen", "ACME")))
    assert {row[4] for row in stored(spark, root, expected)["orphan_quarantine"]} == {None}


def test_a_spelling_cannot_be_corrected_in_two_ways(spark):
    mapping = spark.createDataFrame(LOOKUP_DEFAULTS["raw_supplier_mapping"], raw_schema("raw_supplier_mapping"))
    with pytest.raises(ValueError, match="different ways"):
        runs.corrected_mapping(mapping, corrections(spark, ("New", "A"), ("New", "B")))


def test_a_run_that_breaks_off_changes_nothing_and_earlier_runs_can_return(spark, feeds, root):
    tables, build = PublishedTables(spark, root), NetMarginBuild(feeds)
    first = tables.current()
    tight = Policy(margin_upper_bound=30)
    second = runs.run_full_build(feeds, root, tight, checks=False)
    published = stored(spark, root, build)
    assert published == built(NetMarginBuild(feeds, tight)) != built(build)
    # The last of several tasks fails while the others have written their files.
    sales = feeds.raw_sales.repartition(4)
    stop = F.when(F.spark_partition_id() == 3, F.raise_error(F.lit("broken off")))
    broken = feeds.with_sales(sales.withColumn("customerPostalCode", F.coalesce(stop, "customerPostalCode")))
    before = data_files(root)
    with pytest.raises(Exception, match="broken off"):
        runs.run_full_build(broken, root, checks=False)
    assert len(data_files(root)) >= len(before) and stored(spark, root, build) == published
    for _ in range(2):
        tables.return_to(first.run)
        assert stored(spark, root, build) == built(build)
    assert tables.runs().count() == 3
    tables.return_to(second.run)
    assert stored(spark, root, build) == published
    with pytest.raises(UnknownRunError):
        tables.return_to("never ran")


def test_sql_users_read_the_last_run_by_name(spark, feeds, tmp_path):
    build, root = NetMarginBuild(feeds), str(tmp_path / "store")
    spark.range(3).write.saveAsTable("margin_by_name")
    spark.range(5).createOrReplaceTempView("margin_by_name")
    for policy in (Policy(margin_upper_bound=30), Policy()):
        runs.run_full_build(feeds, root, policy, checks=False, table="margin_by_name")
    assert spark.table("margin_by_name").count() == 5
    named = spark.table("spark_catalog.default.margin_by_name")
    assert named.schema.simpleString() == build.net_margin_fact.schema.simpleString()
    assert Counter(spark_rows(named)) == built(build)["net_margin_fact"]
    kept = [t.name for t in spark.catalog.listTables() if t.name.startswith("margin_by_name_before_")]
    assert len(kept) == 1 and spark.table(kept[0]).count() == 3
