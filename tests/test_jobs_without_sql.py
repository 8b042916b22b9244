"""Jobs whose result SQL does not state exactly, checked against brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from marginkit.functions.text import normal_form_text
from marginkit.plans import jobs
from marginkit.plans.build import NetMarginBuild
from marginkit.sources.feeds import read_feeds


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def exact_quantile(values: list[float], p: float) -> float:
    ordered = sorted(values)
    need = max(1, math.ceil(min(max(p, 0.0), 1.0) * len(ordered)))
    return ordered[need - 1]


def test_margin_quantiles_within_tolerance(spark, folder):
    fact = NetMarginBuild(read_feeds(spark, folder)).net_margin_fact
    margins = defaultdict(list)
    for r in fact.filter("formula_version = 'COMMERCIAL_V1' AND line_category <> 'DELIVERY'").collect():
        margins[r["clean_supplier"]].append(r["net_margin_pct"])
    got = {r["clean_supplier"]: r for r in jobs.margin_quantiles_approx(spark, folder).collect()}
    assert set(got) == set(margins)
    for supplier, values in margins.items():
        assert got[supplier]["n"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            low, high = exact_quantile(values, q - 0.01), exact_quantile(values, q + 0.01)
            assert low <= got[supplier][col] <= high


def test_distinct_orders_within_five_percent(spark, folder):
    fact = NetMarginBuild(read_feeds(spark, folder)).net_margin_fact
    exact = defaultdict(set)
    for r in fact.filter("formula_version = 'COMMERCIAL_V1'").collect():
        month = r["invoice_date"].replace(day=1) if r["invoice_date"] else None
        if r["order_number"] is not None:
            exact[(r["clean_supplier"], month)].add(r["order_number"])
        else:
            exact.setdefault((r["clean_supplier"], month), set())
    got = {(r[0], r[1]): r[2] for r in jobs.distinct_orders_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, orders in exact.items():
        assert abs(got[key] - len(orders)) <= 0.05 * len(orders)


def test_supplier_suggestions_match_brute_force(spark, folder):
    build = NetMarginBuild(read_feeds(spark, folder))
    lines = Counter(r["supplier"] for r in build.orphan_quarantine.collect() if r["supplier"] is not None)
    known = defaultdict(set)
    for r in build.stage_supplier_mapping.collect():
        if r["clean_supplier"] is not None and r["clean_supplier"] != "NO_MATCH":
            known[normal_form_text(r["messy_sales_name"])].add(r["clean_supplier"])
    expected = Counter()
    for spelling, n in lines.items():
        for clean in known.get(normal_form_text(spelling), {None}):
            expected[(spelling, clean, n)] += 1
    got = Counter(tuple(r) for r in jobs.supplier_name_suggestions(spark, folder).collect())
    assert got == expected


def test_normal_form_ignores_case_spacing_punctuation_and_accents():
    assert normal_form_text("  Pneus Côté & Fils, Inc. ") == normal_form_text("PNEUS COTE AND FILS INC")
    assert normal_form_text("Ｔｙｒｅ_Co") == "tyre co"
