"""Conform each landed feed to its staged schema.

Staging is the only layer that knows raw column names: one ``select`` per
feed renames, casts and trims; nothing is filtered or deduplicated here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginkit.functions.columns import (
    lenient_integer,
    money,
    rim_band,
    strict_date,
    trim_upper,
)
from marginkit.schemas import RATE


def stage_sales(raw: DataFrame) -> DataFrame:
    """Order lines under snake-case names: exact money, strict dates, lenient integers."""
    return raw.select(
        F.col("articleId").cast("bigint").alias("article_id"),
        F.col("referenceId").cast("bigint").alias("reference_id"),
        lenient_integer("partNumber", "bigint").alias("mspn"),
        F.col("orderNumber").alias("order_number"),
        F.col("invoiceNumber").alias("invoice_number"),
        strict_date("orderDate", "orderDate").alias("order_date"),
        F.col("supplier"),
        strict_date("invoiceDate", "invoiceDate").alias("invoice_date"),
        money("articlesTotalSelloutPriceExclTaxesExclDiscount").alias(
            "articles_total_sellout_price_excl_taxes_excl_discount"
        ),
        money("lineTotalDiscountExclTaxes").alias("line_total_discount_excl_taxes"),
        money("deliveryFeeTotalExclTaxes").alias("delivery_fee_total_excl_taxes"),
        money("supplierTotalBuyingPrice").alias("supplier_total_buying_price"),
        money("fittingSellinPrice").alias("fitting_sellin_price"),
        F.col("lineCategory").alias("line_category"),
        F.col("lineQuantity").cast("int").alias("line_quantity"),
        money("DeliveryShippingFeePerTireExclTaxes").alias(
            "delivery_shipping_fee_per_tire_excl_taxes"
        ),
        money("DeliveryContributionFeePerTireExclTaxes").alias(
            "delivery_contribution_fee_per_tire_excl_taxes"
        ),
        F.col("status").alias("sales_status"),
        F.col("customerPostalCode").alias("customer_postal_code"),
        lenient_integer("rimDiameter", "int").alias("rim_diameter"),
        F.col("warehouseName").alias("warehouse_name"),
    )


def stage_supplier_mapping(raw: DataFrame) -> DataFrame:
    """Messy spelling to clean supplier, untouched (exact matching happens downstream)."""
    return raw.select(
        F.col("Messy_Sales_Name").alias("messy_sales_name"),
        F.col("Clean_Board_Name").alias("clean_supplier"),
        F.col("Notes").alias("notes"),
    )


def stage_supplier_rates(raw: DataFrame) -> DataFrame:
    """Flat per-unit shipping cost by clean supplier."""
    return raw.select(
        F.col("Name_Supplier").alias("clean_supplier"),
        money("BaseShippingChargePerTyre").alias("base_shipping_charge_per_tyre"),
    )


def stage_warehouse_mapping(raw: DataFrame) -> DataFrame:
    """Typed warehouse spelling to clean warehouse, both trimmed and upper-cased."""
    return raw.select(
        F.col("clean_supplier"),
        trim_upper("warehouse_name").alias("warehouse_name"),
        trim_upper("clean_warehouse").alias("clean_warehouse"),
    )


def stage_fee_bands(raw: DataFrame) -> DataFrame:
    """Zone shipping rate card with integer rim bands, before dedup.

    Warehouse and zone are trimmed and upper-cased but never shortened, so a
    fee keyed by a full postal code stays whole (and matches no zone).
    """
    rim_min, rim_max = rim_band("Matrix")
    return raw.select(
        F.col("Supplier").alias("clean_supplier"),
        trim_upper("Warehouse").alias("warehouse"),
        trim_upper("Postal_Code").alias("fsa"),
        rim_min.alias("rim_min"),
        rim_max.alias("rim_max"),
        money("Shipping_Fee").alias("shipping_fee"),
    )


def stage_list_prices(raw: DataFrame) -> DataFrame:
    """Manufacturer list prices: lenient part number, a zero price as missing."""
    price = money("List_Price")
    return raw.select(
        F.col("Article_ID").cast("bigint").alias("article_id"),
        lenient_integer("MSPN", "bigint").alias("mspn"),
        F.col("manufacturer_name_encoded").alias("manufacturer_name"),
        F.when(price != 0, price).alias("list_price"),
        strict_date("Effective_From_List_Price", "Effective_From_List_Price").alias(
            "effective_from"
        ),
    )


def stage_rebate_terms(raw: DataFrame) -> DataFrame:
    """Rebate terms per product reference and agreement: a rate or a fixed per-unit amount."""
    return raw.select(
        F.col("referenceID").cast("bigint").alias("reference_id"),
        F.col("RebateAgreementNumber").alias("rebate_agreement_number"),
        F.col("rebate_pct").cast(RATE).alias("rebate_pct"),
        money("rebate_amount").alias("rebate_amount"),
    )


def stage_rebate_agreements(raw: DataFrame) -> DataFrame:
    """Agreement status and closed validity window."""
    return raw.select(
        F.col("AgreementNumber").alias("agreement_number"),
        F.col("Status").alias("rebate_status"),
        strict_date("Period_Start", "Period_Start").alias("rebate_start_date"),
        strict_date("Period_End", "Period_End").alias("rebate_end_date"),
    )
