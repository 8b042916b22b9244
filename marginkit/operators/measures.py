"""Money measures of an order line: shipping costs, revenue, cost, profit, margin.

Amounts are exact decimals at six places; only the margin percent is a double.
A missing amount counts as zero, so a line whose fee or rate is not found
costs nothing for it rather than losing its measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginkit.functions.columns import margin_pct, money, postal_zone, z


def add_postal_zone(df: DataFrame) -> DataFrame:
    """customer_fsa: the three-character postal zone of the customer's postal code."""
    return df.withColumn("customer_fsa", postal_zone("customer_postal_code"))


def shipping_cost_columns() -> dict:
    """Supplier shipping costs (zone fee and flat rate, per unit times quantity)
    and the customer delivery charge net of contribution (audit only)."""
    qty = z("line_quantity")
    fee = z("delivery_shipping_fee_per_tire_excl_taxes")
    contribution = z("delivery_contribution_fee_per_tire_excl_taxes")
    return {
        "supplier_delivery_fee": money(qty * z("supplier_delivery_fee_per_tyre")),
        "base_shipping_cost": money(qty * z("base_shipping_charge_per_tyre")),
        "delivery_customer_charge": money(qty * (fee - contribution)),
        "delivery_contribution_total": money(qty * contribution),
    }


def revenue_column():
    """Sell-out plus discount (signed as landed) plus delivery fee plus fitting."""
    return money(
        z("articles_total_sellout_price_excl_taxes_excl_discount")
        + z("line_total_discount_excl_taxes")
        + z("delivery_fee_total_excl_taxes")
        + z("fitting_sellin_price")
    )


def total_cost_column():
    """Buying price plus both supplier shipping costs (no fitting cost)."""
    return money(
        z("supplier_total_buying_price") + F.col("base_shipping_cost") + F.col("supplier_delivery_fee")
    )


def add_measures(df: DataFrame) -> DataFrame:
    """revenue, total_cost, net_profit and net_margin_pct of each enriched line."""
    return (
        df.withColumns({"revenue": revenue_column(), "total_cost": total_cost_column()})
        .withColumn("net_profit", money(F.col("revenue") - F.col("total_cost")))
        .withColumn(
            "net_margin_pct",
            margin_pct("net_profit", "revenue", "total_cost", "line_category"),
        )
    )


def add_financial_measures(df: DataFrame) -> DataFrame:
    """Rebate-inclusive revenue, profit and margin; cost is unchanged."""
    return (
        df.withColumn("financial_revenue", money(F.col("revenue") + F.col("rebate_amount")))
        .withColumn(
            "financial_net_profit", money(F.col("financial_revenue") - F.col("total_cost"))
        )
        .withColumn(
            "financial_net_margin_pct",
            margin_pct(
                "financial_net_profit", "financial_revenue", "total_cost", "line_category"
            ),
        )
    )
