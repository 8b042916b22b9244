"""Every report returns the same bag as its SQL over the modelled relations."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from marginkit.plans import jobs
from marginkit.plans.build import RELATION_NAMES, NetMarginBuild
from marginkit.plans.reference_sql import SQL_DIR, reference_sql
from marginkit.sources.feeds import read_feeds
from tests import line_model
from tests.compare import assert_same_bag, model_rows, spark_rows
from tests.conftest import duck_over, feed_rows


@pytest.fixture(scope="module")
def tables(spark, modelled):
    """A folder of feeds and a DuckDB session with the feeds and the modelled relations."""
    folder, model = modelled
    build = NetMarginBuild(read_feeds(spark, folder))
    frames = build.relations() | {
        "costed": build.costed, "rebate_inputs": build.rebate_inputs, "financial": build.rebated
    }
    con = duck_over(folder)
    for name, df in frames.items():
        schema = to_arrow_schema(df.schema)
        con.register(name, pa.Table.from_pylist([{c: r[c] for c in schema.names} for r in model[name]], schema))
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
def test_report_matches_sql(spark, tables, name):
    folder, con = tables
    assert_same_bag(getattr(jobs, name)(spark, folder), con, reference_sql(name))


@pytest.mark.parametrize("name", ["net_margin_fact", "publish_fact", "incremental_fact_refresh", "fact_listing"])
def test_every_way_to_the_fact_gives_the_modelled_rows(spark, modelled, name):
    folder, model = modelled
    assert Counter(spark_rows(getattr(jobs, name)(spark, folder))) == Counter(model_rows(model["net_margin_fact"]))


def test_override_policy_and_replays(spark, modelled):
    folder, _ = modelled
    feeds = feed_rows(folder)
    other = line_model.relations(feeds, jobs.OVERRIDE_POLICY)["net_margin_fact"]
    assert Counter(spark_rows(jobs.policy_override(spark, folder))) == Counter(model_rows(other))
    by = {True: [], False: []}
    for row in feeds["raw_sales"]:
        if row["loadedAt"] is not None:
            by[str(row["loadedAt"]) <= jobs.DEFAULT_REPLAY_AT].append(row)
    early, late = (line_model.relations(feeds | {"raw_sales": by[k]})["net_margin_fact"] for k in (True, False))
    assert Counter(spark_rows(jobs.fact_as_of_load(spark, folder))) == Counter(model_rows(early))
    added = Counter((r["formula_version"], r["invoice_date"].replace(day=1)) for r in late)
    assert {(r[0], r[1]): r[2] for r in jobs.fact_restatement_diff(spark, folder).collect()} == added


def test_fact_listing_is_in_order(spark, sf_dir):
    keys = [(r["order_number"] or "", r["formula_version"]) for r in jobs.fact_listing(spark, sf_dir).collect()]
    assert keys == sorted(keys)


def test_stored_fact_agrees_with_its_own_amounts(spark, modelled):
    assert jobs.audit_fact_arithmetic(spark, modelled[0]).count() == 0


def test_rebates_by_either_date(spark, modelled):
    folder, model = modelled
    expected = {}
    for line in model["rebate_inputs"]:
        sums = expected.setdefault(line["clean_supplier"], [0, 0])
        for i, field in enumerate(("order_date", "invoice_date")):
            sums[i] += line_model.earned(line, line_model.Policy(rebate_date_field=field)) or 0
    got = {r[0]: [r[1], r[2]] for r in jobs.rebate_policy_what_if(spark, folder).collect()}
    assert got == expected


def test_views_and_named_relations(spark, modelled):
    folder, model = modelled
    lines = Counter(r["line_category"] for r in model["line_revenue"])
    assert {r[0]: r[1] for r in jobs.query_layer_views(spark, folder).collect()} == lines
    assert set(RELATION_NAMES) <= {t.name for t in spark.catalog.listTables()}
    built = jobs.build_named_relation(spark, folder, "line_profit")
    assert Counter(spark_rows(built)) == Counter(model_rows(model["line_profit"]))
