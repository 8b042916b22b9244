"""Schemas of the landed feeds and of the relations the build publishes."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 6)
RATE = T.DecimalType(7, 6)
TOTAL = T.DecimalType(28, 6)

# Landed feeds as they arrive: raw names and landed types.
RAW_SCHEMAS: dict[str, str] = {
    "raw_sales": (
        "articleId BIGINT, referenceId BIGINT, partNumber STRING, orderNumber STRING, "
        "invoiceNumber STRING, orderDate STRING, supplier STRING, invoiceDate STRING, "
        "articlesTotalSelloutPriceExclTaxesExclDiscount DECIMAL(18,2), "
        "lineTotalDiscountExclTaxes DECIMAL(18,2), deliveryFeeTotalExclTaxes DECIMAL(18,2), "
        "supplierTotalBuyingPrice DECIMAL(18,2), fittingSellinPrice DECIMAL(18,2), "
        "lineCategory STRING, lineQuantity INT, DeliveryShippingFeePerTireExclTaxes DECIMAL(18,2), "
        "DeliveryContributionFeePerTireExclTaxes DECIMAL(18,2), status STRING, "
        "customerPostalCode STRING, rimDiameter STRING, warehouseName STRING, loadedAt TIMESTAMP_NTZ"
    ),
    "raw_supplier_mapping": "Messy_Sales_Name STRING, Clean_Board_Name STRING, Notes STRING",
    "raw_supplier_board": "Name_Supplier STRING, BaseShippingChargePerTyre DECIMAL(18,2)",
    "warehouse_mapping": "clean_supplier STRING, warehouse_name STRING, clean_warehouse STRING",
    "raw_shipping_fees": (
        "Supplier STRING, Warehouse STRING, Postal_Code STRING, Shipping_Fee DECIMAL(18,2), "
        "Matrix STRING"
    ),
    "raw_list_prices": (
        "Article_ID BIGINT, MSPN STRING, manufacturer_name_encoded STRING, "
        "List_Price DECIMAL(18,2), Effective_From_List_Price STRING"
    ),
    "raw_rebates_template": (
        "referenceID BIGINT, RebateAgreementNumber STRING, rebate_pct DECIMAL(7,4), "
        "rebate_amount DECIMAL(18,2)"
    ),
    "raw_rebates_board": (
        "AgreementNumber STRING, Status STRING, Period_Start STRING, Period_End STRING"
    ),
}

FEED_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Column on which the sales feed records when a row landed.
LOADED_AT = "loadedAt"


def raw_schema(feed: str) -> T.StructType:
    return T.StructType.fromDDL(RAW_SCHEMAS[feed])


def sales_required_columns() -> list[str]:
    """Raw sales columns every landed sales feed must carry (all but the landing stamp)."""
    return [f.name for f in raw_schema("raw_sales").fields if f.name != LOADED_AT]


# Columns of the published fact, in order.
FACT_COLUMNS: tuple[str, ...] = (
    "article_id",
    "reference_id",
    "order_number",
    "invoice_number",
    "supplier",
    "clean_supplier",
    "invoice_date",
    "order_date",
    "line_category",
    "line_quantity",
    "articles_total_sellout_price_excl_taxes_excl_discount",
    "line_total_discount_excl_taxes",
    "delivery_fee_total_excl_taxes",
    "fitting_sellin_price",
    "supplier_total_buying_price",
    "delivery_customer_charge",
    "delivery_contribution_fee_per_tire_excl_taxes",
    "delivery_contribution_total",
    "base_shipping_cost",
    "supplier_delivery_fee",
    "revenue",
    "total_cost",
    "net_profit",
    "net_margin_pct",
    "rebate_agreement_number",
    "rebate_start_date",
    "rebate_end_date",
    "rebate_eligible",
    "rebate_amount",
    "formula_version",
)

# Columns of a resolved (supplier and warehouse) sales line, in order.
RESOLVED_COLUMNS: tuple[str, ...] = (
    "article_id",
    "reference_id",
    "mspn",
    "customer_postal_code",
    "rim_diameter",
    "warehouse_name",
    "clean_warehouse",
    "order_number",
    "invoice_number",
    "supplier",
    "clean_supplier",
    "invoice_date",
    "order_date",
    "articles_total_sellout_price_excl_taxes_excl_discount",
    "line_total_discount_excl_taxes",
    "delivery_fee_total_excl_taxes",
    "supplier_total_buying_price",
    "fitting_sellin_price",
    "line_category",
    "line_quantity",
    "delivery_shipping_fee_per_tire_excl_taxes",
    "delivery_contribution_fee_per_tire_excl_taxes",
    "sales_status",
)

# Columns of an enriched (shipping-costed) sales line, in order.
ENRICHED_COLUMNS: tuple[str, ...] = (
    "article_id",
    "reference_id",
    "mspn",
    "customer_postal_code",
    "customer_fsa",
    "rim_diameter",
    "warehouse_name",
    "clean_warehouse",
    "order_number",
    "invoice_number",
    "supplier",
    "clean_supplier",
    "invoice_date",
    "order_date",
    "articles_total_sellout_price_excl_taxes_excl_discount",
    "line_total_discount_excl_taxes",
    "delivery_fee_total_excl_taxes",
    "supplier_total_buying_price",
    "fitting_sellin_price",
    "line_category",
    "line_quantity",
    "delivery_shipping_fee_per_tire_excl_taxes",
    "delivery_contribution_fee_per_tire_excl_taxes",
    "sales_status",
    "supplier_delivery_fee_per_tyre",
    "supplier_delivery_fee",
    "base_shipping_charge_per_tyre",
    "base_shipping_cost",
    "delivery_customer_charge",
    "delivery_contribution_total",
)

MEASURE_COLUMNS: tuple[str, ...] = ("revenue", "total_cost", "net_profit", "net_margin_pct")

ORPHAN_COLUMNS: tuple[str, ...] = (
    "article_id",
    "reference_id",
    "order_number",
    "invoice_number",
    "supplier",
    "clean_supplier",
    "invoice_date",
    "articles_total_sellout_price_excl_taxes_excl_discount",
    "line_total_discount_excl_taxes",
    "delivery_fee_total_excl_taxes",
    "fitting_sellin_price",
    "line_category",
    "line_quantity",
    "delivery_shipping_fee_per_tire_excl_taxes",
    "sales_status",
)

MARGIN_QUARANTINE_COLUMNS: tuple[str, ...] = ENRICHED_COLUMNS + MEASURE_COLUMNS + (
    "quarantine_reason",
)

# Identity of a line in the narrow per-step reports.
LINE_IDENTITY: tuple[str, ...] = (
    "order_number",
    "invoice_number",
    "supplier",
    "clean_supplier",
    "line_category",
    "line_quantity",
)
