"""Every named relation of the build equals the line-by-line model."""

from __future__ import annotations

from collections import Counter

import pytest

from marginkit.operators import quality
from marginkit.plans.build import RELATION_NAMES, NetMarginBuild
from marginkit.sources.feeds import read_feeds
from tests.compare import model_rows, spark_rows


@pytest.mark.parametrize("name", RELATION_NAMES)
def test_relation_matches_model(spark, modelled, name):
    folder, model = modelled
    df = NetMarginBuild(read_feeds(spark, folder)).relation(name)
    assert not model[name] or df.columns == list(model[name][0])
    assert Counter(spark_rows(df)) == Counter(model_rows(model[name]))


def test_null_counts_are_those_of_the_relations(spark, modelled):
    folder, model = modelled
    got = {(r[0], r[1]): r[2] for r in quality.build_null_counts(NetMarginBuild(read_feeds(spark, folder))).collect()}
    assert got == {(rel, c): sum(r[c] is None for r in model[rel]) for rel, c in quality.REQUIRED_COLUMNS}
    assert len(got) == 26


def test_row_accounting_adds_up(spark, modelled):
    folder, model = modelled
    size = {name: len(rows) for name, rows in model.items()}
    got = {(r[0], r[1]): r[2] for r in quality.row_accounting(NetMarginBuild(read_feeds(spark, folder))).collect()}
    assert got == {
        (None, "out_of_scope"): size["stage_sales"] - size["scope_sales"],
        (None, "orphan"): size["orphan_quarantine"],
        ("COMMERCIAL_V1", "fact"): size["commercial_rows"],
        ("COMMERCIAL_V1", "quarantined"): size["margin_quarantine"],
        ("FINANCIAL_V1", "fact"): size["financial_rows"],
        ("FINANCIAL_V1", "dropped"): size["financial_margin"] - size["financial_rows"],
    }
