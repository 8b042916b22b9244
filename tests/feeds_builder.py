"""Small hand-built feeds for edge-case tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from marginkit.schemas import FEED_NAMES, raw_schema
from marginkit.sources.feeds import RawFeeds

D = Decimal

SALE_DEFAULTS = {
    "articleId": 1,
    "referenceId": 1,
    "partNumber": "7000001",
    "orderNumber": "SO1",
    "invoiceNumber": "IN1-1",
    "orderDate": "2025-03-10",
    "supplier": "Acme Tyres",
    "invoiceDate": "2025-03-12",
    "articlesTotalSelloutPriceExclTaxesExclDiscount": D("100.00"),
    "lineTotalDiscountExclTaxes": D("0.00"),
    "deliveryFeeTotalExclTaxes": D("0.00"),
    "supplierTotalBuyingPrice": D("50.00"),
    "fittingSellinPrice": D("0.00"),
    "lineCategory": "ARTICLE",
    "lineQuantity": 1,
    "DeliveryShippingFeePerTireExclTaxes": None,
    "DeliveryContributionFeePerTireExclTaxes": None,
    "status": "INVOICED",
    "customerPostalCode": "A1A 1A1",
    "rimDiameter": "17",
    "warehouseName": "wh 1",
    "loadedAt": dt.datetime(2025, 3, 13, 8, 0, 0),
}

LOOKUP_DEFAULTS = {
    "raw_supplier_mapping": [("Acme Tyres", "ACME", None)],
    "raw_supplier_board": [("ACME", D("0.00"))],
    "warehouse_mapping": [("ACME", "WH 1", "DEPOT 1")],
    "raw_shipping_fees": [],
    "raw_list_prices": [],
    "raw_rebates_template": [],
    "raw_rebates_board": [],
}


def sale(**changes) -> dict:
    row = dict(SALE_DEFAULTS)
    row.update(changes)
    return row


def make_feeds(spark: SparkSession, sales: list[dict], **lookups) -> RawFeeds:
    frames = {}
    sales_schema = raw_schema("raw_sales")
    frames["raw_sales"] = spark.createDataFrame(
        [tuple(r[f.name] for f in sales_schema.fields) for r in sales], sales_schema
    )
    for name in FEED_NAMES[1:]:
        rows = lookups.get(name, LOOKUP_DEFAULTS[name])
        frames[name] = spark.createDataFrame(rows, raw_schema(name))
    return RawFeeds(**frames)
