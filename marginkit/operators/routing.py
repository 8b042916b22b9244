"""Scope, name resolution and routing of lines to the fact or a quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginkit.functions.columns import margin_pct, money, trim_upper
from marginkit.operators.lookups import dictionary_join
from marginkit.policy import COMMERCIAL, DELIVERY, FINANCIAL, NO_MATCH, Policy
from marginkit.schemas import (
    FACT_COLUMNS,
    MARGIN_QUARANTINE_COLUMNS,
    ORPHAN_COLUMNS,
    RESOLVED_COLUMNS,
)


def in_scope(policy: Policy) -> Column:
    """An accepted category, invoiced, on or after the invoice cutoff.

    Category and status are compared exactly; the result is NULL or false for a row with a NULL.
    """
    return (
        F.col("line_category").isin(list(policy.categories))
        & (F.col("sales_status") == F.lit(policy.invoiced_status))
        & (F.col("invoice_date") >= F.lit(policy.invoice_cutoff))
    )


def scope_sales(sales: DataFrame, policy: Policy) -> DataFrame:
    return sales.filter(in_scope(policy))


def resolve_supplier(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """Attach the clean supplier by exact spelling; 'NO_MATCH' when unmapped or mapped to NULL."""
    m = mapping.select(
        F.col("messy_sales_name").alias("_messy"), F.col("clean_supplier").alias("_clean")
    )
    joined = dictionary_join(sales, m, [(F.col("supplier"), F.col("_messy"))])
    return joined.withColumn(
        "clean_supplier", F.coalesce(F.col("_clean"), F.lit(NO_MATCH))
    ).drop("_messy", "_clean")


def resolve_warehouse(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Attach the clean warehouse by clean supplier and the trimmed, upper-cased typed name."""
    m = mapping.select(
        F.col("clean_supplier").alias("_w_supplier"),
        F.col("warehouse_name").alias("_w_name"),
        F.col("clean_warehouse"),
    )
    joined = dictionary_join(
        lines,
        m,
        [
            (F.col("clean_supplier"), F.col("_w_supplier")),
            (trim_upper("warehouse_name"), F.col("_w_name")),
        ],
    )
    return joined.select(*RESOLVED_COLUMNS)


def is_delivery() -> Column:
    return F.col("line_category") == F.lit(DELIVERY)


def costable_sales(resolved: DataFrame) -> DataFrame:
    """Lines that can be costed: a mapped supplier, or a DELIVERY line."""
    return resolved.filter((F.col("clean_supplier") != F.lit(NO_MATCH)) | is_delivery())


def is_orphan() -> Column:
    """A line other than DELIVERY whose supplier spelling maps to no clean supplier."""
    return (F.col("clean_supplier") == F.lit(NO_MATCH)) & (F.col("line_category") != F.lit(DELIVERY))


def orphan_quarantine(resolved: DataFrame) -> DataFrame:
    return resolved.filter(is_orphan()).select(*ORPHAN_COLUMNS)


def quarantine_reason(margin: str, policy: Policy) -> Column:
    m = F.col(margin)
    return (
        F.when(m > F.lit(policy.margin_upper_bound), F.lit("MARGIN_TOO_HIGH"))
        .when(m < F.lit(policy.margin_lower_bound), F.lit("MARGIN_TOO_LOW"))
        .when(m.isNull(), F.lit("MARGIN_NULL"))
    )


def margin_quarantine(costed: DataFrame, policy: Policy) -> DataFrame:
    """Non-delivery lines whose commercial margin is out of bounds or missing."""
    with_reason = costed.withColumn("quarantine_reason", quarantine_reason("net_margin_pct", policy))
    return with_reason.filter(
        (F.col("line_category") != F.lit(DELIVERY)) & F.col("quarantine_reason").isNotNull()
    ).select(*MARGIN_QUARANTINE_COLUMNS)


def within_bounds(margin: str, policy: Policy) -> Column:
    """DELIVERY lines, or a margin inside the inclusive bounds."""
    return is_delivery() | F.col(margin).between(
        F.lit(policy.margin_lower_bound), F.lit(policy.margin_upper_bound)
    )


def commercial_rows(costed: DataFrame, policy: Policy) -> DataFrame:
    """COMMERCIAL_V1 fact rows: no rebate, so the rebate fields are NULL and 0."""
    kept = costed.filter(within_bounds("net_margin_pct", policy))
    return kept.select(
        *[c for c in FACT_COLUMNS[:24]],
        F.lit(None).cast("string").alias("rebate_agreement_number"),
        F.lit(None).cast("date").alias("rebate_start_date"),
        F.lit(None).cast("date").alias("rebate_end_date"),
        F.lit(None).cast("string").alias("rebate_eligible"),
        money(F.lit(0)).alias("rebate_amount"),
        F.lit(COMMERCIAL).alias("formula_version"),
    )


def financial_rows(financial: DataFrame, policy: Policy) -> DataFrame:
    """FINANCIAL_V1 fact rows, filtered on the financial margin alone."""
    kept = financial.filter(within_bounds("financial_net_margin_pct", policy))
    return kept.select(
        *FACT_COLUMNS[:20],
        F.col("financial_revenue").alias("revenue"),
        F.col("total_cost"),
        F.col("financial_net_profit").alias("net_profit"),
        F.col("financial_net_margin_pct").alias("net_margin_pct"),
        "rebate_agreement_number",
        "rebate_start_date",
        "rebate_end_date",
        "rebate_eligible",
        "rebate_amount",
        F.lit(FINANCIAL).alias("formula_version"),
    )


def add_version_measures(lines: DataFrame, is_financial: Column) -> DataFrame:
    """Rebate, revenue, profit and margin of rebated lines that appear once per version.

    A commercial row earns no rebate: its rebate is 0, its eligibility and agreement
    are NULL, so one revenue, profit and margin formula serves both versions (revenue
    plus rebate, minus cost).
    """
    of_rebate = ("rebate_agreement_number", "rebate_start_date", "rebate_end_date", "rebate_eligible")
    rebated = lines.withColumns(
        {name: F.when(is_financial, F.col(name)) for name in of_rebate}
        | {"rebate_amount": F.when(is_financial, F.col("rebate_amount")).otherwise(money(F.lit(0)))}
    )
    return (
        rebated.withColumn("revenue", money(F.col("revenue") + F.col("rebate_amount")))
        .withColumn("net_profit", money(F.col("revenue") - F.col("total_cost")))
        .withColumn(
            "net_margin_pct", margin_pct("net_profit", "revenue", "total_cost", "line_category")
        )
    )


def version_rows(lines: DataFrame, is_financial: Column, policy: Policy) -> DataFrame:
    """Fact rows of both versions from lines with the measures of their version.

    Each row is kept or dropped by its own version's margin bounds.
    """
    kept = lines.filter(within_bounds("net_margin_pct", policy))
    return kept.select(
        *FACT_COLUMNS[:29],
        F.when(is_financial, F.lit(FINANCIAL)).otherwise(F.lit(COMMERCIAL)).alias("formula_version"),
    )
