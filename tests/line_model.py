"""What each relation of the build must hold, worked out one sales line at a time.

A plain Python account of the business rules for small feeds. It follows a line
through the lookups as a clerk would, and shares no code with the Spark jobs
beyond the policy and the declared column lists.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from marginkit import schemas
from marginkit.policy import DEFAULT_POLICY, Policy

LINE = schemas.LINE_IDENTITY
AGREEMENT = ("rebate_agreement_number", "max_rebate_pct", "max_rebate_amount", "rebate_status", "rebate_start_date", "rebate_end_date")

# Columns of the relations that show one step of a line.
STEP_COLUMNS = {
    "postal_zone": ("order_number", "invoice_number", "customer_postal_code", "customer_fsa"),
    "band_fee_join": (*LINE, "customer_fsa", "rim_diameter", "clean_warehouse", "supplier_delivery_fee_per_tyre"),
    "flat_rate_join": (*LINE, "base_shipping_charge_per_tyre"),
    "delivery_charges": (*LINE, "delivery_customer_charge", "delivery_contribution_total"),
    "line_revenue": (*LINE, "revenue"),
    "line_cost": (*LINE, "total_cost"),
    "line_profit": (*LINE, "revenue", "total_cost", "net_profit"),
    "commercial_margin": (*LINE, *schemas.MEASURE_COLUMNS),
    "asof_list_price": (*LINE, "mspn", "order_date", "list_price"),
    "attach_rebates": (*LINE, "reference_id", *AGREEMENT),
    "rebate_eligibility": (
        *LINE, "rebate_agreement_number", "rebate_status", "order_date", "rebate_start_date",
        "rebate_end_date", "max_rebate_pct", "max_rebate_amount", "list_price", "rebate_eligible",
    ),
    "rebate_amount": (*LINE, "rebate_agreement_number", "rebate_eligible", "rebate_amount"),
    "financial_revenue": (*LINE, "rebate_agreement_number", "revenue", "rebate_amount", "financial_revenue"),
    "financial_margin": (
        *LINE, "rebate_agreement_number", "financial_revenue", "total_cost", "financial_net_profit",
        "financial_net_margin_pct",
    ),
    "resolve_warehouse": schemas.RESOLVED_COLUMNS,
    "costable_sales": schemas.RESOLVED_COLUMNS,
    "orphan_quarantine": schemas.ORPHAN_COLUMNS,
    "shipping_costs": schemas.ENRICHED_COLUMNS,
    "margin_quarantine": schemas.MARGIN_QUARANTINE_COLUMNS,
    "commercial_rows": schemas.FACT_COLUMNS,
    "financial_rows": schemas.FACT_COLUMNS,
    "net_margin_fact": schemas.FACT_COLUMNS,
}


def whole(text: str | None, bits: int) -> int | None:
    cell = (text or "").strip(" ")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", cell, re.ASCII | re.IGNORECASE):
        return None
    number = int(Decimal(cell).to_integral_value(ROUND_HALF_UP))
    return number if number.bit_length() < bits else None


def day(text: str | None) -> dt.date | None:
    return None if text is None else dt.date.fromisoformat(text)


def tidy(text: str | None) -> str | None:
    return None if text is None else text.strip(" ").upper()


def cents(value) -> Decimal:
    return Decimal(value).quantize(Decimal("0.000001"), ROUND_HALF_UP)


def indexed(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    found = defaultdict(list)
    for row in rows:
        if None not in (key := tuple(row[k] for k in keys)):
            found[key].append(row)
    return found


def largest(rows: list[dict], keys: tuple[str, ...], **values: str) -> list[dict]:
    """One row for each key, with the largest known value of each column."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[k] for k in keys)].append(row)
    return [
        dict(zip(keys, key, strict=True))
        | {out: max((r[c] for r in group if r[c] is not None), default=None) for out, c in values.items()}
        for key, group in groups.items()
    ]


def staged_sale(raw: dict) -> dict:
    names = {"partNumber": "mspn", "status": "sales_status"}
    parsed = {
        "partNumber": lambda v: whole(v, 64),
        "rimDiameter": lambda v: whole(v, 32),
        "orderDate": day,
        "invoiceDate": day,
    }
    return {
        names.get(c) or re.sub(r"(?<=[a-z])(?=[A-Z])", "_", c).lower(): parsed.get(c, lambda v: v)(v)
        for c, v in raw.items()
        if c != schemas.LOADED_AT
    }


def band(text: str | None) -> dict:
    if "18" in (text or ""):
        return {"rim_min": 0, "rim_max": 18}
    return {"rim_min": 19 if "19" in (text or "") else 0, "rim_max": 9999}


def staged(feeds: dict[str, list[dict]]) -> dict[str, list[dict]]:
    def table(feed, **columns):
        return [{c: (f(r) if callable(f) else r[f]) for c, f in columns.items()} for r in feeds[feed]]

    fees = table(
        "raw_shipping_fees", clean_supplier="Supplier", warehouse=lambda r: tidy(r["Warehouse"]),
        fsa=lambda r: tidy(r["Postal_Code"]), matrix="Matrix", shipping_fee="Shipping_Fee",
    )
    return {
        "stage_sales": [staged_sale(r) for r in feeds["raw_sales"]],
        "stage_supplier_mapping": table(
            "raw_supplier_mapping", messy_sales_name="Messy_Sales_Name", clean_supplier="Clean_Board_Name", notes="Notes"
        ),
        "stage_supplier_rates": table(
            "raw_supplier_board", clean_supplier="Name_Supplier", base_shipping_charge_per_tyre="BaseShippingChargePerTyre"
        ),
        "stage_warehouse_mapping": table(
            "warehouse_mapping", clean_supplier="clean_supplier", warehouse_name=lambda r: tidy(r["warehouse_name"]),
            clean_warehouse=lambda r: tidy(r["clean_warehouse"]),
        ),
        "stage_fee_bands": [
            {c: r[c] for c in ("clean_supplier", "warehouse", "fsa")} | band(r["matrix"]) | {"shipping_fee": r["shipping_fee"]}
            for r in fees
        ],
        "stage_list_prices": table(
            "raw_list_prices", article_id="Article_ID", mspn=lambda r: whole(r["MSPN"], 64),
            manufacturer_name="manufacturer_name_encoded", list_price=lambda r: r["List_Price"] or None,
            effective_from=lambda r: day(r["Effective_From_List_Price"]),
        ),
        "stage_rebate_terms": table(
            "raw_rebates_template", reference_id="referenceID", rebate_agreement_number="RebateAgreementNumber",
            rebate_pct="rebate_pct", rebate_amount="rebate_amount",
        ),
        "stage_rebate_agreements": table(
            "raw_rebates_board", agreement_number="AgreementNumber", rebate_status="Status",
            rebate_start_date=lambda r: day(r["Period_Start"]), rebate_end_date=lambda r: day(r["Period_End"]),
        ),
    }


def price_periods(prices: list[dict]) -> list[dict]:
    known = largest([p for p in prices if p["mspn"] is not None], ("mspn", "effective_from"), list_price="list_price")
    changes = defaultdict(list)
    for p in known:
        if p["effective_from"] is not None:
            changes[p["mspn"]].append(p["effective_from"])

    def end(p):
        later = [d for d in changes[p["mspn"]] if p["effective_from"] is not None and d > p["effective_from"]]
        return min(later, default=None)

    return [p | {"valid_to": end(p)} for p in known]


def percent(line: dict, profit: Decimal, revenue: Decimal) -> float | None:
    if line["line_category"] == "DELIVERY":
        return None
    if revenue:
        return float(profit) / float(revenue) * 100
    return -100.0 if line["total_cost"] > 0 else 0.0


def costs(line: dict, fee: dict, rate: dict) -> dict:
    """The line with its shipping costs and commercial measures."""
    units = line["line_quantity"] or 0
    each = {k: line[f"delivery_{k}_fee_per_tire_excl_taxes"] or 0 for k in ("shipping", "contribution")}
    zone_fee, flat = fee.get("shipping_fee"), rate.get("base_shipping_charge_per_tyre")
    out = line | {
        "supplier_delivery_fee_per_tyre": zone_fee,
        "supplier_delivery_fee": cents(units * (zone_fee or 0)),
        "base_shipping_charge_per_tyre": flat,
        "base_shipping_cost": cents(units * (flat or 0)),
        "delivery_customer_charge": cents(units * (each["shipping"] - each["contribution"])),
        "delivery_contribution_total": cents(units * each["contribution"]),
    }
    income = (
        "articles_total_sellout_price_excl_taxes_excl_discount", "line_total_discount_excl_taxes",
        "delivery_fee_total_excl_taxes", "fitting_sellin_price",
    )
    out["revenue"] = cents(sum(line[c] or 0 for c in income))
    out["total_cost"] = cents((line["supplier_total_buying_price"] or 0) + out["base_shipping_cost"] + out["supplier_delivery_fee"])
    out["net_profit"] = out["revenue"] - out["total_cost"]
    out["net_margin_pct"] = percent(out, out["net_profit"], out["revenue"])
    return out


def earned(line: dict, policy: Policy) -> Decimal | None:
    """Rebate of a line under one agreement, None where it earns none."""
    on, start, end = line[policy.rebate_date_field], line["rebate_start_date"], line["rebate_end_date"]
    if line["rebate_status"] not in policy.rebate_valid_statuses or None in (on, start, end) or not start <= on <= end:
        return None
    share, fixed = line["max_rebate_pct"] or 0, line["max_rebate_amount"] or 0
    if share > 0 and line["list_price"] is not None:
        return cents(share * line["list_price"] * (line["line_quantity"] or 0))
    return cents(fixed * (line["line_quantity"] or 0)) if fixed > 0 else None


def rebated(line: dict, policy: Policy) -> dict:
    rebate = earned(line, policy)
    revenue = line["revenue"] + (rebate or 0)
    profit = revenue - line["total_cost"]
    return line | {
        "rebate_eligible": "No" if rebate is None else "Yes",
        "rebate_amount": rebate or cents(0),
        "financial_revenue": revenue,
        "financial_net_profit": profit,
        "financial_net_margin_pct": percent(line, profit, revenue),
    }


def relations(feeds: dict[str, list[dict]], policy: Policy = DEFAULT_POLICY) -> dict[str, list[dict]]:
    """Every named relation, and the wide lines (costed, rebate_inputs, financial) behind the steps."""
    t = staged(feeds)
    low, high = policy.margin_lower_bound, policy.margin_upper_bound

    def plausible(line, margin):
        return line["line_category"] == "DELIVERY" or (margin is not None and low <= margin <= high)

    t["scope_sales"] = [
        s for s in t["stage_sales"]
        if s["line_category"] in policy.categories and s["sales_status"] == policy.invoiced_status
        and s["invoice_date"] is not None and s["invoice_date"] >= policy.invoice_cutoff
    ]
    spellings = indexed(t["stage_supplier_mapping"], "messy_sales_name")
    t["resolve_supplier"] = [
        s | {"clean_supplier": "NO_MATCH" if m.get("clean_supplier") is None else m["clean_supplier"]}
        for s in t["scope_sales"] for m in spellings.get((s["supplier"],), [{}])
    ]
    depots = indexed(t["stage_warehouse_mapping"], "clean_supplier", "warehouse_name")
    t["resolve_warehouse"] = [
        s | {"clean_warehouse": w.get("clean_warehouse")}
        for s in t["resolve_supplier"] for w in depots.get((s["clean_supplier"], tidy(s["warehouse_name"])), [{}])
    ]
    t["orphan_quarantine"] = [
        s for s in t["resolve_warehouse"]
        if s["clean_supplier"] == "NO_MATCH" and s["line_category"] != "DELIVERY"
    ]
    t["costable_sales"] = [
        s for s in t["resolve_warehouse"] if s["clean_supplier"] != "NO_MATCH" or s["line_category"] == "DELIVERY"
    ]

    def zone(line):
        return (line["customer_postal_code"] or "").replace(" ", "")[:3].upper()

    t["postal_zone"] = [s | {"customer_fsa": zone(s)} for s in t["stage_sales"]]
    t["dedup_shipping_fees"] = largest(
        t["stage_fee_bands"], ("clean_supplier", "warehouse", "fsa", "rim_min", "rim_max"), shipping_fee="shipping_fee"
    )
    cards = indexed(t["dedup_shipping_fees"], "clean_supplier", "warehouse", "fsa")
    flat = indexed(t["stage_supplier_rates"], "clean_supplier")
    by_fee, by_rate, t["costed"] = [], [], []
    for s in t["costable_sales"]:
        card = cards.get((s["clean_supplier"], s["clean_warehouse"], zone(s)), [])
        fees = [f for f in card if f["rim_min"] <= (s["rim_diameter"] or 0) <= f["rim_max"]] or [{}]
        rates = flat.get((s["clean_supplier"],), [{}])
        line = s | {"customer_fsa": zone(s)}
        by_fee += [costs(line, f, {}) for f in fees]
        by_rate += [costs(line, {}, r) for r in rates]
        t["costed"] += [costs(line, f, r) for f in fees for r in rates]
    t["band_fee_join"], t["flat_rate_join"] = by_fee, by_rate
    t["delivery_charges"] = [costs(s, {}, {}) for s in t["costable_sales"]]
    for step in ("shipping_costs", "line_revenue", "line_cost", "line_profit", "commercial_margin"):
        t[step] = t["costed"]

    def reason(margin):
        return "MARGIN_NULL" if margin is None else "MARGIN_TOO_HIGH" if margin > high else "MARGIN_TOO_LOW"

    t["margin_quarantine"] = [
        s | {"quarantine_reason": reason(s["net_margin_pct"])} for s in t["costed"] if not plausible(s, s["net_margin_pct"])
    ]
    no_rebate = dict.fromkeys(("rebate_agreement_number", "rebate_start_date", "rebate_end_date", "rebate_eligible"))
    t["commercial_rows"] = [
        s | no_rebate | {"rebate_amount": cents(0), "formula_version": "COMMERCIAL_V1"}
        for s in t["costed"] if plausible(s, s["net_margin_pct"])
    ]

    t["price_periods"] = price_periods(t["stage_list_prices"])
    t["dedup_list_prices"] = [{c: p[c] for c in ("mspn", "effective_from", "list_price")} for p in t["price_periods"]]
    t["price_periods"] = [{c: p[c] for c in ("mspn", "effective_from", "list_price", "valid_to")} for p in t["price_periods"]]
    t["dedup_rebate_terms"] = largest(
        t["stage_rebate_terms"], ("reference_id", "rebate_agreement_number"), max_rebate_pct="rebate_pct", max_rebate_amount="rebate_amount"
    )
    board = indexed(t["stage_rebate_agreements"], "agreement_number")
    t["rebate_dictionary"] = [
        term | {c: a.get(c) for c in ("rebate_status", "rebate_start_date", "rebate_end_date")}
        for term in t["dedup_rebate_terms"] for a in board.get((term["rebate_agreement_number"],), [{}])
    ]
    prices, terms = indexed(t["price_periods"], "mspn", "effective_from"), indexed(t["rebate_dictionary"], "reference_id")
    history = indexed([p for (p,) in prices.values()], "mspn")

    def price_on(line):
        known = [p for p in history.get((line["mspn"],), []) if line["order_date"] and p["effective_from"] <= line["order_date"]]
        return max(known, key=lambda p: p["effective_from"])["list_price"] if known else None

    t["asof_list_price"] = [s | {"list_price": price_on(s)} for s in t["costed"]]
    t["rebate_inputs"] = [
        s | {c: term.get(c) for c in AGREEMENT}
        for s in t["asof_list_price"] for term in terms.get((s["reference_id"],), [{}])
    ]
    t["attach_rebates"] = t["rebate_inputs"]
    t["financial"] = [rebated(s, policy) for s in t["rebate_inputs"]]
    for step in ("rebate_eligibility", "rebate_amount", "financial_revenue", "financial_margin"):
        t[step] = t["financial"]
    t["financial_rows"] = [
        s | {
            "revenue": s["financial_revenue"], "net_profit": s["financial_net_profit"],
            "net_margin_pct": s["financial_net_margin_pct"], "formula_version": "FINANCIAL_V1",
        }
        for s in t["financial"] if plausible(s, s["financial_net_margin_pct"])
    ]
    t["net_margin_fact"] = t["commercial_rows"] + t["financial_rows"]
    return {name: [{c: r[c] for c in STEP_COLUMNS.get(name, r)} for r in rows] for name, rows in t.items()}
