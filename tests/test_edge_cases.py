"""Edge cases of the build on small hand-built feeds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marginkit.plans.build import NetMarginBuild
from marginkit.policy import Policy
from tests.feeds_builder import D, make_feeds, sale


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_lenient_integers(spark):
    values = ["N/A", "007", " 42 ", "18.0", '18"', "18.5", "-2.5", "", None, "1e3", "n/a"]
    sales = [sale(partNumber=v, rimDiameter=v, orderNumber=f"SO{i}") for i, v in enumerate(values)]
    staged = NetMarginBuild(make_feeds(spark, sales)).stage_sales
    got = {r["order_number"]: (r["mspn"], r["rim_diameter"]) for r in staged.collect()}
    expected = [None, 7, 42, 18, None, 19, -3, None, None, 1000, None]
    assert [got[f"SO{i}"][0] for i in range(len(values))] == expected
    assert [got[f"SO{i}"][1] for i in range(len(values))] == expected


def test_invalid_date_fails_the_run(spark):
    build = NetMarginBuild(make_feeds(spark, [sale(orderDate="2025/03/01")]))
    with pytest.raises(Exception, match="invalid ISO date"):
        build.stage_sales.collect()


def test_scope_keeps_only_exact_matches_on_or_after_cutoff(spark):
    sales = [
        sale(orderNumber="SO1", invoiceDate="2025-01-01"),
        sale(orderNumber="SO2", invoiceDate="2024-12-31"),
        sale(orderNumber="SO3", invoiceDate=None),
        sale(orderNumber="SO4", lineCategory="SERVICE"),
        sale(orderNumber="SO5", status="INVOICED "),
        sale(orderNumber="SO6", lineCategory="article"),
    ]
    scoped = NetMarginBuild(make_feeds(spark, sales)).scope_sales
    assert rows(scoped, "order_number") == [("SO1",)]


def test_asof_price_boundaries(spark):
    prices = [
        (1, "7000001", "m", D("100.00"), "2025-01-01"),
        (1, "7000001", "m", D("300.00"), "2025-03-01"),
        (1, "7000001", "m", D("200.00"), "2025-06-01"),
    ]
    orders = {"SO1": "2024-12-31", "SO2": "2025-02-28", "SO3": "2025-03-01", "SO4": "2025-07-01"}
    sales = [sale(orderNumber=k, orderDate=v, invoiceDate="2025-07-02") for k, v in orders.items()]
    build = NetMarginBuild(make_feeds(spark, sales, raw_list_prices=prices))
    got = dict(rows(build.asof_list_price, "order_number", "list_price"))
    assert got == {"SO1": None, "SO2": D("100"), "SO3": D("300"), "SO4": D("200")}


def test_zero_price_ends_previous_period_and_null_date_matches_nothing(spark):
    prices = [
        (1, "7000001", "m", D("100.00"), "2025-01-01"),
        (1, "7000001", "m", D("0.00"), "2025-03-01"),
        (1, "7000001", "m", D("500.00"), None),
    ]
    sales = [sale(orderDate="2025-04-01", invoiceDate="2025-04-02")]
    build = NetMarginBuild(make_feeds(spark, sales, raw_list_prices=prices))
    assert rows(build.asof_list_price, "list_price") == [(None,)]
    periods = {r["effective_from"]: r["valid_to"] for r in build.price_periods.collect()}
    assert periods[None] is None
    assert periods[dt.date(2025, 1, 1)] == dt.date(2025, 3, 1)


def test_delivery_charge_may_be_negative(spark):
    sales = [
        sale(
            lineQuantity=2,
            DeliveryShippingFeePerTireExclTaxes=D("1.00"),
            DeliveryContributionFeePerTireExclTaxes=D("3.00"),
        )
    ]
    build = NetMarginBuild(make_feeds(spark, sales))
    (r,) = build.shipping_costs.collect()
    assert r["delivery_customer_charge"] == D("-4") and r["delivery_contribution_total"] == D("6")
    assert build.line_revenue.first()["revenue"] == D("100")


@pytest.mark.parametrize("cost,margin", [("5.00", -100.0), ("0.00", 0.0), ("-5.00", 0.0)])
def test_zero_revenue_margin_rule(spark, cost, margin):
    sales = [
        sale(
            articlesTotalSelloutPriceExclTaxesExclDiscount=D("0.00"),
            supplierTotalBuyingPrice=D(cost),
        )
    ]
    build = NetMarginBuild(make_feeds(spark, sales))
    assert build.commercial_margin.first()["net_margin_pct"] == margin


def test_bounds_are_inclusive(spark):
    sales = [
        sale(orderNumber="SO1", supplierTotalBuyingPrice=D("20.00")),
        sale(orderNumber="SO2", supplierTotalBuyingPrice=D("125.00")),
        sale(orderNumber="SO3", supplierTotalBuyingPrice=D("126.00")),
    ]
    build = NetMarginBuild(make_feeds(spark, sales))
    assert rows(build.commercial_rows, "order_number", "net_margin_pct") == [
        ("SO1", 80.0),
        ("SO2", -25.0),
    ]
    assert rows(build.margin_quarantine, "order_number", "quarantine_reason") == [
        ("SO3", "MARGIN_TOO_LOW")
    ]


def test_two_agreements_double_only_the_financial_row(spark):
    terms = [(1, "RA-1", Decimal("0.0500"), None), (1, "RA-2", None, D("9.00"))]
    board = [
        ("RA-1", "4. In Place", "2025-01-01", "2025-12-31"),
        ("RA-2", "Expired", "2025-01-01", "2025-12-31"),
    ]
    prices = [(1, "7000001", "m", D("100.00"), "2025-01-01")]
    feeds = make_feeds(
        spark, [sale()], raw_rebates_template=terms, raw_rebates_board=board, raw_list_prices=prices
    )
    fact = NetMarginBuild(feeds).net_margin_fact
    got = rows(fact, "formula_version", "rebate_agreement_number", "rebate_amount", "revenue")
    assert got == [
        ("COMMERCIAL_V1", None, D("0"), D("100")),
        ("FINANCIAL_V1", "RA-1", D("5"), D("105")),
        ("FINANCIAL_V1", "RA-2", D("9"), D("109")),
    ]


def test_rate_and_amount_from_different_rows(spark):
    terms = [(1, "RA-1", Decimal("0.0500"), D("0.00")), (1, "RA-1", Decimal("0.0000"), D("9.00"))]
    board = [("RA-1", "4. In Place", "2025-01-01", "2025-12-31")]
    priced = make_feeds(
        spark,
        [sale()],
        raw_rebates_template=terms,
        raw_rebates_board=board,
        raw_list_prices=[(1, "7000001", "m", D("100.00"), "2025-01-01")],
    )
    unpriced = make_feeds(spark, [sale()], raw_rebates_template=terms, raw_rebates_board=board)
    assert NetMarginBuild(priced).rebate_amount.first()["rebate_amount"] == D("5")
    assert NetMarginBuild(unpriced).rebate_amount.first()["rebate_amount"] == D("9")
    from marginkit.operators import quality

    assert quality.rebate_exclusive(NetMarginBuild(priced).stage_rebate_terms).count() == 0
    conflicts = quality.rebate_term_conflicts(NetMarginBuild(priced).stage_rebate_terms).collect()
    assert [r["single_row_conflict"] for r in conflicts] == [False]


def test_agreement_window_is_closed_and_null_end_is_ineligible(spark):
    terms = [(1, "RA-1", None, D("9.00")), (2, "RA-2", None, D("9.00"))]
    board = [
        ("RA-1", "4. In Place", "2025-01-01", "2025-03-10"),
        ("RA-2", "4. In Place", "2025-01-01", None),
    ]
    sales = [sale(orderNumber="SO1", referenceId=1), sale(orderNumber="SO2", referenceId=2)]
    build = NetMarginBuild(make_feeds(spark, sales, raw_rebates_template=terms, raw_rebates_board=board))
    assert rows(build.rebate_eligibility, "order_number", "rebate_eligible") == [
        ("SO1", "Yes"),
        ("SO2", "No"),
    ]
    by_invoice = NetMarginBuild(
        make_feeds(spark, sales, raw_rebates_template=terms, raw_rebates_board=board),
        Policy(rebate_date_field="invoice_date"),
    )
    assert rows(by_invoice.rebate_eligibility, "order_number", "rebate_eligible") == [
        ("SO1", "No"),
        ("SO2", "No"),
    ]


def test_overlapping_bands_multiply_the_line(spark):
    fees = [
        ("ACME", "DEPOT 1", "A1A", D("4.00"), "ALL"),
        ("ACME", "DEPOT 1", "A1A", D("6.00"), "<= 18"),
        ("ACME", "DEPOT 1", "A1A1A1", D("9.00"), "ALL"),
        ("ACME", "DEPOT 1", "a1a ", D("1.00"), "> 18"),
    ]
    build = NetMarginBuild(make_feeds(spark, [sale(rimDiameter=None)], raw_shipping_fees=fees))
    got = rows(build.band_fee_join, "supplier_delivery_fee_per_tyre")
    assert got == [(D("4"),), (D("6"),)]
    assert build.net_margin_fact.count() == 4
    bands = {(r["rim_min"], r["rim_max"]) for r in build.stage_fee_bands.collect()}
    assert bands == {(0, 9999), (0, 18)}


def test_supplier_exact_and_warehouse_case_insensitive(spark):
    sales = [
        sale(orderNumber="SO1", supplier="acme tyres"),
        sale(orderNumber="SO2", warehouseName="  Wh 1 "),
        sale(orderNumber="SO3", supplier=None, lineCategory="DELIVERY"),
    ]
    build = NetMarginBuild(make_feeds(spark, sales))
    assert rows(build.orphan_quarantine, "order_number") == [("SO1",)]
    got = dict(rows(build.resolve_warehouse, "order_number", "clean_warehouse"))
    assert got["SO2"] == "DEPOT 1" and got["SO3"] is None


def test_delivery_lines_reach_both_versions_with_null_margin(spark):
    sales = [
        sale(
            lineCategory="DELIVERY",
            articleId=0,
            referenceId=0,
            partNumber=None,
            articlesTotalSelloutPriceExclTaxesExclDiscount=D("0.00"),
            supplierTotalBuyingPrice=D("0.00"),
            deliveryFeeTotalExclTaxes=D("25.00"),
        )
    ]
    board = [("ACME", D("5.00"))]
    fact = NetMarginBuild(make_feeds(spark, sales, raw_supplier_board=board)).net_margin_fact
    got = rows(fact, "formula_version", "net_margin_pct", "base_shipping_cost", "revenue")
    assert got == [("COMMERCIAL_V1", None, D("5"), D("25")), ("FINANCIAL_V1", None, D("5"), D("25"))]


def test_identical_lines_stay_repeated(spark):
    fact = NetMarginBuild(make_feeds(spark, [sale(), sale()])).net_margin_fact
    assert fact.count() == 4


def test_financial_below_commercial_is_reported(spark):
    terms = [(1, "RA-1", None, D("10.00"))]
    board = [("RA-1", "4. In Place", "2025-01-01", "2025-12-31")]
    sales = [
        sale(
            articlesTotalSelloutPriceExclTaxesExclDiscount=D("0.00"),
            supplierTotalBuyingPrice=D("37.00"),
        )
    ]
    build = NetMarginBuild(make_feeds(spark, sales, raw_rebates_template=terms, raw_rebates_board=board))
    from marginkit.operators import quality

    (r,) = quality.version_order(build.rebated).collect()
    assert r["net_margin_pct"] == -100.0 and r["financial_net_margin_pct"] == -270.0


def test_result_does_not_depend_on_partitioning(spark, sf_dir):
    from collections import Counter

    from marginkit.sources.feeds import read_feeds
    from tests.compare import spark_rows

    feeds = read_feeds(spark, sf_dir)
    shuffled = feeds.with_sales(feeds.raw_sales.repartition(3, F.rand(7)))
    a = Counter(spark_rows(NetMarginBuild(feeds).net_margin_fact))
    b = Counter(spark_rows(NetMarginBuild(shuffled).net_margin_fact))
    assert a == b
