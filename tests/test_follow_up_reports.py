"""Rate-card gaps, margin trends, accruals and order results against brute force."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from marginkit.operators import quality, reports
from marginkit.plans import jobs
from marginkit.plans.build import NetMarginBuild
from marginkit.sources.feeds import read_feeds
from tests import line_model
from tests.compare import model_rows, spark_rows
from tests.feeds_builder import D, make_feeds, sale


def test_fee_card_gaps(spark, modelled):
    folder, model = modelled
    cards = {(f["clean_supplier"], f["warehouse"], f["fsa"], f["rim_min"], f["rim_max"]) for f in model["dedup_shipping_fees"]}
    lines, units = Counter(), Counter()
    for s in model["costable_sales"]:
        zone, rim = (s["customer_postal_code"] or "").replace(" ", "")[:3].upper(), s["rim_diameter"] or 0
        if s["line_category"] != "DELIVERY" and s["clean_warehouse"] is not None and zone and 0 <= rim <= 9999:
            place = (s["clean_supplier"], s["clean_warehouse"], zone)
            bands = [(0, 18) if rim <= 18 else (19, 9999), (0, 9999)]
            if not any((*place, *b) in cards for b in bands):
                lines[(*place, *bands[0])] += 1
                units[(*place, *bands[0])] += s["line_quantity"] or 0
    got = {tuple(r)[:5]: (r["lines"], r["units"]) for r in jobs.fee_card_gaps(spark, folder).collect()}
    assert got == {k: (n, units[k]) for k, n in lines.items()}


def test_order_profit(spark, modelled):
    folder, model = modelled
    kept, held = defaultdict(list), Counter()
    for r in model["commercial_rows"]:
        kept[r["order_number"]].append(r)
    for r in model["orphan_quarantine"] + model["margin_quarantine"]:
        held[r["order_number"]] += 1
    got = jobs.order_profit(spark, folder).collect()
    assert Counter(r["order_number"] for r in got) == Counter(set(kept) | set(held))
    for r in got:
        rows = kept[r["order_number"]]
        assert (r["lines"], r["held_lines"]) == (len(rows), held[r["order_number"]])
        assert r["delivery_revenue_total"] == sum(x["revenue"] for x in rows if x["line_category"] == "DELIVERY")
        assert r["shipping_cost_total"] == sum(x["base_shipping_cost"] + x["supplier_delivery_fee"] for x in rows)
        revenue, profit = sum(x["revenue"] for x in rows), sum(x["net_profit"] for x in rows)
        assert (r["revenue_total"], r["net_profit_total"]) == (revenue, profit)
        assert r["net_margin_pct"] == (float(profit) / float(revenue) * 100 if revenue else None)


def test_rebate_accrual(spark, modelled):
    folder, model = modelled
    policy = line_model.DEFAULT_POLICY
    expected = {
        (a["agreement_number"], a["rebate_start_date"], a["rebate_end_date"]): [0, 0, 0, 0, 0]
        for a in model["stage_rebate_agreements"]
        if a["rebate_status"] in policy.rebate_valid_statuses and None not in (a["rebate_start_date"], a["rebate_end_date"])
    }
    terms = line_model.indexed(model["dedup_rebate_terms"], "reference_id")
    periods = line_model.indexed(model["price_periods"], "mspn")
    for s in model["stage_sales"]:
        if s["line_category"] not in policy.categories or s["sales_status"] not in ("INVOICED", "PENDING") or not s["order_date"]:
            continue
        price = None
        for p in periods.get((s["mspn"],), []):
            if p["effective_from"] and p["effective_from"] <= s["order_date"] and (not p["valid_to"] or s["order_date"] < p["valid_to"]):
                price = p["list_price"]
        for term in terms.get((s["reference_id"],), []):
            for (number, start, end), sums in expected.items():
                line = s | term | {"list_price": price, "rebate_status": "Expired", "rebate_start_date": start, "rebate_end_date": end}
                if number == term["rebate_agreement_number"] and number is not None:
                    if (rebate := line_model.earned(line, policy)) is not None:
                        part = 4 if s["sales_status"] == "PENDING" or not s["invoice_date"] else 3 if s["invoice_date"] < dt.date(2025, 1, 1) else 2
                        sums[0] += 1
                        sums[1] += s["line_quantity"] or 0
                        sums[part] += rebate
    got = {tuple(r)[:3]: list(r)[3:] for r in jobs.rebate_accrual_by_agreement_window(spark, folder).collect()}
    assert got == expected


def test_margin_trend_has_no_change_after_a_gap(spark):
    months = [("A", 1, 10.0, 12.0), ("A", 2, 14.0, 18.0), ("A", 4, 40.0, 41.0), ("A", 5, 41.0, None), ("NO_MATCH", 1, 5.0, 5.0)]
    rows = [
        (version, supplier, dt.date(2025, month, 1), margin)
        for supplier, month, *margins in months
        for version, margin in zip(("COMMERCIAL_V1", "FINANCIAL_V1"), margins, strict=True)
    ]
    by_month = spark.createDataFrame(rows, "formula_version string, clean_supplier string, invoice_month date, margin_pct double")
    got = {r["invoice_month"].month: tuple(r)[4:] for r in reports.margin_trend_by_supplier(by_month).collect()}
    assert got == {1: (None, None, False), 2: (4.0, 6.0, True), 4: (None, None, False), 5: (1.0, None, False)}


def test_a_missing_formula_version_is_a_violation(spark):
    build = NetMarginBuild(make_feeds(spark, [sale()]))
    broken = build.net_margin_fact.withColumn("formula_version", F.lit(None).cast("string"))
    counts = {r["relation"]: r["violations"] for r in quality.build_null_counts(build, broken).collect() if r["violations"]}
    assert counts == {"commercial_rows": 1, "financial_rows": 1, "net_margin_fact": 2}


def test_fact_is_the_same_when_no_lookup_is_broadcast(spark, modelled):
    folder, model = modelled
    fact = NetMarginBuild(read_feeds(spark, folder), broadcast_rows=0).net_margin_fact
    assert Counter(spark_rows(fact)) == Counter(model_rows(model["net_margin_fact"]))


# Made-up sales with results worked out by hand: order, supplier, sell-out, discount, buying
# price, category, units, postal code, rim, part, then the expected cost and rebate.
WORKED_LINES = [
    ("S1", "North Inc", 220, -20, 150, "ARTICLE", 2, "A1A 1A1", "18", "1", "184", "20"),
    ("S2", "North Inc", 300, -15, 210, "RIM", 1, "A1A 2B2", "20", "2", "230", "10"),
    ("S3", "South Ltd", 180, -5, 120, "ARTICLE", 1, "B2B 3C3", "17", "3", "137.5", "0"),
    ("S6", "North Inc", 100, 0, 150, "ARTICLE", 1, "A1A 1A1", "18", "6", None, None),
    ("S7", "South Ltd", 500, 0, 50, "ARTICLE", 1, "B2B 3C3", "17", "7", None, None),
    ("S5", "Nobody", 160, 0, 110, "ARTICLE", 1, "K1A 4D4", "18", "5", None, None),
]


def test_worked_lines(spark):
    sales = [
        sale(
            orderNumber=o, supplier=s, articlesTotalSelloutPriceExclTaxesExclDiscount=D(sell), lineTotalDiscountExclTaxes=D(off),
            supplierTotalBuyingPrice=D(buy), lineCategory=kind, lineQuantity=n, customerPostalCode=code, rimDiameter=rim,
            partNumber=part, referenceId=int(part), warehouseName="hub",
        )
        for o, s, sell, off, buy, kind, n, code, rim, part, _, _ in WORKED_LINES
    ]
    feeds = make_feeds(
        spark, sales,
        raw_supplier_mapping=[("North Inc", "north", None), ("South Ltd", "south", None)],
        raw_supplier_board=[("north", D("5")), ("south", D("6.5"))],
        warehouse_mapping=[("north", "HUB", "n1"), ("south", "HUB", "s1")],
        raw_shipping_fees=[
            ("north", "n1", "A1A", D(12), "<= 18"), ("north", "n1", "A1A", D(10), "<= 18"),
            ("north", "n1", "A1A", D(15), ">= 19"), ("south", "s1", "B2B", D(11), "ALL"),
        ],
        raw_list_prices=[(1, "1", "m", D(180), "2025-01-01"), (1, "1", "m", D(200), "2025-03-01"), (1, "1", "m", D(190), "2025-03-01"), (2, "2", "m", D(250), "2025-01-01")],
        raw_rebates_template=[(1, "R1", D("0.05"), D(0)), (1, "R1", D("0.03"), D(0)), (2, "R1", D("0.04"), D(0)), (3, "R2", D("0.06"), D(0))],
        raw_rebates_board=[("R1", "4. In Place", "2025-01-01", "2025-12-31"), ("R2", "Pending", "2025-01-01", "2025-12-31")],
    )
    build = NetMarginBuild(feeds)
    financial = {r["order_number"]: (r["total_cost"], r["rebate_amount"]) for r in build.financial_rows.collect()}
    assert financial == {o: (D(cost), D(rebate)) for o, *_, cost, rebate in WORKED_LINES if cost}
    held = {r["order_number"]: r["quarantine_reason"] for r in build.margin_quarantine.collect()}
    assert held == {"S6": "MARGIN_TOO_LOW", "S7": "MARGIN_TOO_HIGH"}
    assert [r["order_number"] for r in build.orphan_quarantine.collect()] == ["S5"]
