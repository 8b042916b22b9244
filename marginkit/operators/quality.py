"""Data-quality checks and audits of the build.

A check returns its violations; it passes when it returns nothing (or only
zero counts). Audits test guarantees the design states in prose: lookups
that should hold one row per key, version ordering, the fact's own
arithmetic and row accounting from feed to outcome.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginkit.functions.columns import margin_pct, money, z
from marginkit.operators.routing import in_scope
from marginkit.policy import COMMERCIAL, FINANCIAL, FORMULA_VERSIONS

# Columns that must never be NULL, per named relation (in check order).
REQUIRED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("stage_sales", "article_id"),
    ("stage_supplier_rates", "clean_supplier"),
    ("stage_supplier_mapping", "messy_sales_name"),
    ("stage_supplier_mapping", "clean_supplier"),
    ("stage_rebate_terms", "reference_id"),
    ("stage_rebate_agreements", "agreement_number"),
    ("stage_list_prices", "article_id"),
    ("dedup_shipping_fees", "clean_supplier"),
    ("dedup_shipping_fees", "warehouse"),
    ("dedup_shipping_fees", "fsa"),
    ("resolve_warehouse", "clean_supplier"),
    ("orphan_quarantine", "clean_supplier"),
    ("shipping_costs", "clean_supplier"),
    ("line_revenue", "revenue"),
    ("line_cost", "total_cost"),
    ("line_profit", "net_profit"),
    ("margin_quarantine", "quarantine_reason"),
    ("commercial_rows", "formula_version"),
    ("financial_rows", "formula_version"),
    ("dedup_rebate_terms", "reference_id"),
    ("rebate_dictionary", "reference_id"),
    ("price_periods", "mspn"),
    ("rebate_eligibility", "rebate_eligible"),
    ("rebate_amount", "rebate_amount"),
    ("financial_revenue", "financial_revenue"),
    ("net_margin_fact", "formula_version"),
)


# The required columns of the landed sales, and those that only need the lookups.
SALES_COLUMNS = (("stage_sales", "article_id"),)
_LINE_RELATIONS = {
    "resolve_warehouse", "orphan_quarantine", "shipping_costs", "line_revenue", "line_cost", "line_profit",
    "margin_quarantine", "commercial_rows", "financial_rows", "rebate_eligibility", "rebate_amount",
    "financial_revenue", "net_margin_fact",
}
LOOKUP_COLUMNS = tuple(
    pair for pair in REQUIRED_COLUMNS if pair[0] not in _LINE_RELATIONS and pair not in SALES_COLUMNS
)


def null_counts(relations: dict[str, DataFrame], required=REQUIRED_COLUMNS) -> DataFrame:
    """(relation, column_name, violations): NULLs in each required column.

    One aggregation per relation counts all of its required columns in a
    single pass; every pair appears, with 0 when the check passes.
    """
    by_relation: dict[str, list[str]] = {}
    for rel, column in required:
        by_relation.setdefault(rel, []).append(column)
    parts = []
    for rel, columns in by_relation.items():
        counts = relations[rel].agg(
            *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
        )
        pairs = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("violations"))
                for i, c in enumerate(columns)
            ]
        )
        parts.append(
            counts.select(F.lit(rel).alias("relation"), F.inline(pairs)).select(
                "relation", "column_name", F.col("violations").cast("bigint")
            )
        )
    return reduce(DataFrame.unionByName, parts)


@dataclass(frozen=True)
class LineCheck:
    """A check of single rows of ``NetMarginBuild.outcomes``: rows that meet ``violated`` break it."""

    check_name: str
    relation: str
    detail: str
    violated: Column


def line_checks() -> list[LineCheck]:
    """The checks that need the sales, all countable in one pass over the outcomes of the lines.

    Every resolved line has one orphan or commercial row, every costed line one
    commercial row, and every line and agreement one financial row.
    """
    outcome = F.col("outcome")
    costed, financial = outcome == COMMERCIAL, outcome == FINANCIAL
    orphan, suspicious = outcome == "orphan_quarantine", outcome == "margin_quarantine"
    in_fact = F.col("relation") == "net_margin_fact"
    required = [
        ("resolve_warehouse", "clean_supplier", "clean_supplier", costed | orphan),
        ("orphan_quarantine", "clean_supplier", "clean_supplier", orphan),
        ("shipping_costs", "clean_supplier", "clean_supplier", costed),
        ("line_revenue", "revenue", "revenue", costed),
        ("line_cost", "total_cost", "total_cost", costed),
        ("line_profit", "net_profit", "net_profit", costed),
        ("margin_quarantine", "quarantine_reason", "quarantine_reason", suspicious),
        ("commercial_rows", "formula_version", "formula_version", in_fact & costed),
        ("financial_rows", "formula_version", "formula_version", in_fact & financial),
        ("rebate_eligibility", "rebate_eligible", "rebate_eligible", financial),
        ("rebate_amount", "rebate_amount", "rebate_amount", financial),
        ("financial_revenue", "financial_revenue", "revenue", financial),
        ("net_margin_fact", "formula_version", "formula_version", in_fact),
    ]
    checks = [
        LineCheck("not_null", relation, detail, member & F.col(column).isNull())
        for relation, detail, column, member in required
    ]
    accepted = F.col("formula_version").isin(*FORMULA_VERSIONS)
    lower = F.col("net_margin_pct") < F.col("commercial_margin_pct")
    return checks + [
        LineCheck("accepted_values", "net_margin_fact", "formula_version", in_fact & ~accepted),
        LineCheck("version_order", "financial_margin", "financial margin below commercial", financial & lower),
        LineCheck("fact_arithmetic", "net_margin_fact", "measures disagree with amounts", in_fact & ~amounts_agree()),
    ]


def violations(check: LineCheck) -> Column:
    """Number of rows that break a check."""
    return F.count_if(F.coalesce(check.violated, F.lit(False))).cast("bigint")


def build_null_counts(build, fact: DataFrame | None = None) -> DataFrame:
    """The not-null checks of a build; those that need the sales take one pass over the costed lines.

    ``fact`` may be a stored fact, which is then checked in place of the built one. In
    it, rows without an eligibility are the commercial ones, whatever their version says.
    """
    checks = [check for check in line_checks() if check.check_name == "not_null"]
    parts = []
    if fact is not None:
        eligible = F.col("rebate_eligible")
        members = {
            "commercial_rows": fact.filter(eligible.isNull()),
            "financial_rows": fact.filter(eligible.isNotNull()),
            "net_margin_fact": fact,
        }
        checks = [check for check in checks if check.relation not in members]
        parts.append(null_counts(members, [(name, "formula_version") for name in members]))
    counts = build.outcomes.agg(*[violations(check).alias(f"_n{i}") for i, check in enumerate(checks)])
    pairs = [
        F.struct(
            F.lit(check.relation).alias("relation"),
            F.lit(check.detail).alias("column_name"),
            F.col(f"_n{i}").alias("violations"),
        )
        for i, check in enumerate(checks)
    ]
    parts.append(counts.select(F.inline(F.array(*pairs))))
    return reduce(DataFrame.unionByName, [*parts, lookup_null_counts(build, LOOKUP_COLUMNS + SALES_COLUMNS)])


def lookup_null_counts(build, required=None) -> DataFrame:
    """The not-null checks of the staged and derived lookups."""
    required = LOOKUP_COLUMNS if required is None else required
    return null_counts({relation: getattr(build, relation) for relation, _ in required}, required)


def accepted_values(
    df: DataFrame, column: str, accepted: Sequence[str] = FORMULA_VERSIONS
) -> DataFrame:
    """Distinct non-null values outside the accepted list, with their row counts."""
    c = F.col(column)
    return (
        df.filter(c.isNotNull() & ~c.isin(list(accepted)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def both_rate_and_amount(pct: str, amount: str) -> Column:
    return (z(pct) > 0) & (z(amount) > 0)


def rebate_exclusive(terms: DataFrame) -> DataFrame:
    """Staged rebate terms setting both a rate and a fixed amount on one row."""
    return terms.filter(both_rate_and_amount("rebate_pct", "rebate_amount"))


def rebate_term_conflicts(terms: DataFrame) -> DataFrame:
    """Deduplicated terms with both a rate and an amount, and whether a single
    staged row already carried both (which the row-level check catches)."""
    per_key = terms.groupBy("reference_id", "rebate_agreement_number").agg(
        F.max("rebate_pct").alias("max_rebate_pct"),
        F.max("rebate_amount").alias("max_rebate_amount"),
        F.bool_or(both_rate_and_amount("rebate_pct", "rebate_amount")).alias(
            "single_row_conflict"
        ),
    )
    return per_key.filter(both_rate_and_amount("max_rebate_pct", "max_rebate_amount"))


def _repeated_keys(lookup: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    known = df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    return (
        known.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(
            F.lit(lookup).alias("lookup"),
            F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_text"),
            F.col("n").cast("bigint"),
        )
    )


def overlapping_bands(
    lookup: str, bands: DataFrame, keys: Sequence[str], low: str, high: str
) -> DataFrame:
    """Keys of a banded rate card on which two bands overlap.

    Bands of a key are sorted by lower bound; a band overlaps an earlier one
    when its lower bound is at most the running maximum of earlier upper
    bounds. No pairs are formed, so a key with many bands stays linear.
    """
    known = bands.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    w = Window.partitionBy(*keys).orderBy(F.col(low), F.col(high))
    prior_high = F.max(F.col(high)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = known.withColumn("_overlaps", F.col(low) <= prior_high)
    return (
        flagged.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.bool_or("_overlaps").alias("_any"))
        .filter(F.col("_any"))
        .select(
            F.lit(lookup).alias("lookup"),
            F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_text"),
            F.col("n").cast("bigint"),
        )
    )


def join_fanout(build) -> DataFrame:
    """Lookup keys with more than one row, and fee keys with overlapping bands."""
    parts = [
        _repeated_keys("stage_supplier_mapping", build.stage_supplier_mapping, ["messy_sales_name"]),
        _repeated_keys("stage_supplier_rates", build.stage_supplier_rates, ["clean_supplier"]),
        _repeated_keys(
            "stage_warehouse_mapping",
            build.stage_warehouse_mapping,
            ["clean_supplier", "warehouse_name"],
        ),
        _repeated_keys(
            "stage_rebate_agreements", build.stage_rebate_agreements, ["agreement_number"]
        ),
        _repeated_keys("rebate_dictionary", build.rebate_dictionary, ["reference_id"]),
        overlapping_bands(
            "dedup_shipping_fees",
            build.dedup_shipping_fees,
            ["clean_supplier", "warehouse", "fsa"],
            "rim_min",
            "rim_max",
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def version_order(rebated: DataFrame) -> DataFrame:
    """Line-agreement rows whose financial margin is below the commercial one."""
    return rebated.filter(
        F.col("net_margin_pct").isNotNull()
        & F.col("financial_net_margin_pct").isNotNull()
        & (F.col("financial_net_margin_pct") < F.col("net_margin_pct"))
    ).select(
        "order_number",
        "invoice_number",
        "supplier",
        "clean_supplier",
        "line_category",
        "line_quantity",
        "rebate_agreement_number",
        "net_margin_pct",
        "financial_net_margin_pct",
    )


def _close(a: Column, b: Column, rel: float = 1e-9) -> Column:
    both_null = a.isNull() & b.isNull()
    near = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b), F.lit(1e-300))
    return both_null | F.coalesce(near, F.lit(False))


def _expected_measures() -> dict[str, Column]:
    """For each measure, whether it follows from the row's own amounts."""
    revenue = money(
        z("articles_total_sellout_price_excl_taxes_excl_discount")
        + z("line_total_discount_excl_taxes")
        + z("delivery_fee_total_excl_taxes")
        + z("fitting_sellin_price")
        + F.col("rebate_amount")
    )
    cost = money(
        z("supplier_total_buying_price") + F.col("base_shipping_cost") + F.col("supplier_delivery_fee")
    )
    profit = money(F.col("revenue") - F.col("total_cost"))
    margin = margin_pct("net_profit", "revenue", "total_cost", "line_category")
    return {
        "revenue_ok": F.col("revenue").eqNullSafe(revenue),
        "cost_ok": F.col("total_cost").eqNullSafe(cost),
        "profit_ok": F.col("net_profit").eqNullSafe(profit),
        "margin_ok": _close(F.col("net_margin_pct"), margin),
    }


def amounts_agree() -> Column:
    """Whether all measures of a fact row follow from its own amounts."""
    return reduce(lambda a, b: a & b, _expected_measures().values())


def fact_arithmetic(fact: DataFrame) -> DataFrame:
    """Fact rows whose measures disagree with their own amount columns."""
    flags = _expected_measures()
    flagged = fact.select(
        "order_number", "invoice_number", "formula_version", *[flag.alias(name) for name, flag in flags.items()]
    )
    return flagged.filter(~reduce(lambda a, b: a & b, [F.col(name) for name in flags]))


def row_accounting(build) -> DataFrame:
    """(formula_version, outcome, n) for all six outcomes of a sales row.

    All outcomes of in-scope lines are counted in one pass, and every outcome
    appears even when its count is 0.
    """

    def row(version: str | None, outcome: str, count: str) -> Column:
        return F.struct(
            F.lit(version).cast("string").alias("formula_version"),
            F.lit(outcome).alias("outcome"),
            F.col(count).cast("bigint").alias("n"),
        ).alias("row")

    outcome, kept = F.col("outcome"), F.col("relation").isNotNull()
    lines = build.outcomes.agg(
        F.count_if(outcome == "orphan_quarantine").alias("_orphan"),
        F.count_if((outcome == COMMERCIAL) & kept).alias("_commercial"),
        F.count_if((outcome == COMMERCIAL) & ~kept).alias("_quarantined"),
        F.count_if((outcome == FINANCIAL) & kept).alias("_financial"),
        F.count_if((outcome == FINANCIAL) & ~kept).alias("_dropped"),
    )
    unscoped = build.stage_sales.agg(F.count_if(~F.coalesce(in_scope(build.policy), F.lit(False))).alias("_unscoped"))
    return unscoped.select(row(None, "out_of_scope", "_unscoped")).select("row.*").unionByName(
        lines.select(
            F.inline(
                F.array(
                    row(None, "orphan", "_orphan"),
                    row(COMMERCIAL, "fact", "_commercial"),
                    row(COMMERCIAL, "quarantined", "_quarantined"),
                    row(FINANCIAL, "fact", "_financial"),
                    row(FINANCIAL, "dropped", "_dropped"),
                )
            )
        )
    )
