"""Supplier rebates: term dedup, agreement dictionary, eligibility and amount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginkit.functions.columns import money, z
from marginkit.operators.lookups import collapse_max, dictionary_join
from marginkit.policy import Policy

DICTIONARY_COLUMNS = (
    "rebate_agreement_number",
    "max_rebate_pct",
    "max_rebate_amount",
    "rebate_status",
    "rebate_start_date",
    "rebate_end_date",
)


def dedup_rebate_terms(terms: DataFrame) -> DataFrame:
    """One row per (reference, agreement) with the largest rate and the largest
    amount, taken independently (they may come from different rows)."""
    return collapse_max(
        terms,
        ["reference_id", "rebate_agreement_number"],
        {"max_rebate_pct": "rebate_pct", "max_rebate_amount": "rebate_amount"},
    )


def rebate_dictionary(deduped: DataFrame, agreements: DataFrame) -> DataFrame:
    """Each deduplicated term with its agreement's status and validity window.

    An agreement entered twice doubles its terms; a term without an agreement
    keeps NULL status and dates.
    """
    a = agreements.select(
        F.col("agreement_number").alias("_agreement"),
        "rebate_status",
        "rebate_start_date",
        "rebate_end_date",
    )
    joined = dictionary_join(
        deduped, a, [(F.col("rebate_agreement_number"), F.col("_agreement"))]
    )
    return joined.select(
        "reference_id",
        "rebate_agreement_number",
        "max_rebate_pct",
        "max_rebate_amount",
        "rebate_status",
        "rebate_start_date",
        "rebate_end_date",
    )


def attach_rebates(lines: DataFrame, dictionary: DataFrame, key: Column) -> DataFrame:
    """Every dictionary row whose reference_id is the line's ``key``; NULL never matches."""
    d = dictionary.withColumnRenamed("reference_id", "_reference_id")
    joined = dictionary_join(lines, d, [(key, F.col("_reference_id"))])
    return joined.drop("_reference_id")


def eligibility_column(policy: Policy) -> Column:
    """'Yes' when the agreement status is valid, the policy date lies in the
    closed agreement window, and either a rate with a list price or a fixed
    amount applies; 'No' otherwise, NULLs included."""
    on = F.col(policy.rebate_date_field)
    status_ok = F.col("rebate_status").isin(list(policy.rebate_valid_statuses))
    in_window = on.between(F.col("rebate_start_date"), F.col("rebate_end_date"))
    pays = ((z("max_rebate_pct") > 0) & F.col("list_price").isNotNull()) | (
        z("max_rebate_amount") > 0
    )
    return F.when(status_ok & in_window & pays, F.lit("Yes")).otherwise(F.lit("No"))


def rebate_amount_column() -> Column:
    """Rate times list price per unit when a rate and price apply, else the fixed
    per-unit amount, times quantity; 0 when not eligible. Never NULL."""
    eligible = F.col("rebate_eligible") == "Yes"
    qty = z("line_quantity")
    by_rate = F.col("max_rebate_pct") * F.col("list_price") * qty
    by_amount = F.col("max_rebate_amount") * qty
    return money(
        F.when(
            eligible & (z("max_rebate_pct") > 0) & F.col("list_price").isNotNull(), by_rate
        )
        .when(eligible & (z("max_rebate_amount") > 0), by_amount)
        .otherwise(F.lit(0))
    )


def add_rebate(df: DataFrame, policy: Policy) -> DataFrame:
    """rebate_eligible and rebate_amount of each line and matched agreement."""
    return df.withColumn("rebate_eligible", eligibility_column(policy)).withColumn(
        "rebate_amount", rebate_amount_column()
    )
