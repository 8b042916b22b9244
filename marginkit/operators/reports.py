"""Reports over the fact, the quarantines and the landed feeds.

Every report is a declarative aggregation: Spark aggregates partially on the
map side, so a hot supplier or month never sends more than one partial row
per task across the shuffle. Top-k reports use ``row_number`` with a rank
filter, which Spark turns into a per-partition group limit before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginkit.functions.columns import OPEN_RIM_MAX, lenient_integer, month_start, strict_date, z
from marginkit.functions.text import name_normal_form
from marginkit.operators.lookups import broadcast_row_limit, row_counts, sized
from marginkit.operators.rebates import eligibility_column, rebate_amount_column
from marginkit.operators.routing import within_bounds
from marginkit.policy import COMMERCIAL, DELIVERY, FINANCIAL, NO_MATCH, Policy
from marginkit.schemas import LINE_IDENTITY, LOADED_AT, TOTAL, sales_required_columns



def not_delivery() -> Column:
    return F.col("line_category") != F.lit(DELIVERY)


def total(c: str | Column) -> Column:
    """Exact sum at the report's decimal width."""
    return F.sum(F.col(c) if isinstance(c, str) else c).cast(TOTAL)


def n_rows() -> Column:
    return F.count(F.lit(1))


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows of each partition in the given order, numbered ``rank`` 1..k."""
    w = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k)


# -- fact reports -------------------------------------------------------------


def version_counts(fact: DataFrame) -> DataFrame:
    return fact.groupBy("formula_version").agg(n_rows().alias("n"))


def version_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("formula_version").agg(
        n_rows().alias("n"),
        total("revenue").alias("revenue_total"),
        total("total_cost").alias("total_cost_total"),
        total("net_profit").alias("net_profit_total"),
        total("rebate_amount").alias("rebate_total"),
    )


def fact_listing(fact: DataFrame) -> DataFrame:
    """The whole fact by order number, then version (binary, i.e. code point, order)."""
    return fact.orderBy("order_number", "formula_version")


def margin_by_supplier_month(fact: DataFrame) -> DataFrame:
    rolled = fact.groupBy(
        "formula_version", "clean_supplier", month_start("invoice_date").alias("invoice_month")
    ).agg(
        n_rows().alias("lines"),
        total("revenue").alias("revenue_total"),
        total("total_cost").alias("total_cost_total"),
        total("net_profit").alias("net_profit_total"),
    )
    return rolled.withColumn(
        "margin_pct",
        F.when(
            F.col("revenue_total") != 0,
            F.col("net_profit_total").cast("double")
            / F.col("revenue_total").cast("double")
            * F.lit(100.0),
        ),
    )


def rebate_by_agreement(fact: DataFrame) -> DataFrame:
    earned = fact.filter(
        (F.col("formula_version") == FINANCIAL) & (F.col("rebate_eligible") == "Yes")
    )
    return earned.groupBy(
        "rebate_agreement_number", month_start("invoice_date").alias("invoice_month")
    ).agg(
        n_rows().alias("lines"),
        F.sum(z("line_quantity")).cast("bigint").alias("units"),
        total("rebate_amount").alias("rebate_total"),
    )


def top_products_by_profit(fact: DataFrame, k: int = 20) -> DataFrame:
    per_product = (
        fact.filter(not_delivery())
        .groupBy("formula_version", "article_id")
        .agg(n_rows().alias("lines"), total("net_profit").alias("net_profit_total"))
    )
    ranked = top_k(
        per_product,
        ["formula_version"],
        [F.col("net_profit_total").desc(), F.col("article_id").asc()],
        k,
    )
    return ranked.select(
        "formula_version", F.col("rank").cast("int"), "article_id", "lines", "net_profit_total"
    )


def margin_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of commercial margin per supplier.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy), merged across partitions, so no group is ever collected.
    """
    lines = fact.filter(
        (F.col("formula_version") == COMMERCIAL) & not_delivery() & F.col("net_margin_pct").isNotNull()
    )
    q = F.percentile_approx("net_margin_pct", [0.5, 0.9], accuracy)
    return (
        lines.groupBy("clean_supplier")
        .agg(n_rows().alias("n"), q.alias("_q"))
        .select("clean_supplier", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def distinct_orders(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct orders per supplier and invoice month."""
    lines = fact.filter(F.col("formula_version") == COMMERCIAL)
    return lines.groupBy(
        "clean_supplier", month_start("invoice_date").alias("invoice_month")
    ).agg(F.approx_count_distinct("order_number", rsd).cast("bigint").alias("orders"))


# -- quarantine and lookup-gap reports ---------------------------------------


def orphan_supplier_report(orphans: DataFrame) -> DataFrame:
    return orphans.groupBy("supplier").agg(
        n_rows().alias("lines"),
        F.sum(z("articles_total_sellout_price_excl_taxes_excl_discount")).cast(TOTAL).alias(
            "sellout_total"
        ),
        F.min("invoice_date").alias("first_invoice"),
        F.max("invoice_date").alias("last_invoice"),
    )


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("clean_supplier", "quarantine_reason").agg(
        n_rows().alias("lines"),
        total("revenue").alias("revenue_total"),
        total("total_cost").alias("total_cost_total"),
    )


def unmapped_warehouse_report(costable: DataFrame) -> DataFrame:
    lost = costable.filter(not_delivery() & F.col("clean_warehouse").isNull())
    return lost.groupBy("clean_supplier", "warehouse_name").agg(
        n_rows().alias("lines"), F.sum(z("line_quantity")).cast("bigint").alias("units")
    )


def missing_fee_report(enriched: DataFrame) -> DataFrame:
    missing = enriched.filter(not_delivery() & F.col("supplier_delivery_fee_per_tyre").isNull())
    return missing.groupBy("clean_supplier", "clean_warehouse", "customer_fsa").agg(
        n_rows().alias("lines"), F.sum(z("line_quantity")).cast("bigint").alias("units")
    )


def missing_list_price_report(rebate_inputs: DataFrame) -> DataFrame:
    unpriced = rebate_inputs.filter((z("max_rebate_pct") > 0) & F.col("list_price").isNull())
    return unpriced.groupBy("mspn").agg(
        n_rows().alias("lines"),
        F.count_if(z("max_rebate_amount") > 0).cast("bigint").alias("amount_fallback_lines"),
    )


def zero_revenue_lines(costed: DataFrame) -> DataFrame:
    return costed.filter(not_delivery() & (F.col("revenue") == 0)).select(
        *LINE_IDENTITY, "total_cost", "net_margin_pct"
    )


def top_loss_lines(costed: DataFrame, k: int = 10) -> DataFrame:
    lines = costed.filter(not_delivery())
    ranked = top_k(
        lines,
        ["clean_supplier"],
        [F.col("net_profit").asc(), F.col("order_number").asc(), F.col("invoice_number").asc()],
        k,
    )
    return ranked.select(
        "clean_supplier",
        F.col("rank").cast("int"),
        "order_number",
        "invoice_number",
        "net_profit",
        "net_margin_pct",
    )


def shipping_cost_by_zone(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("clean_supplier", "customer_fsa").agg(
        n_rows().alias("lines"),
        F.sum(z("line_quantity")).cast("bigint").alias("units"),
        total("base_shipping_cost").alias("base_shipping_total"),
        total("supplier_delivery_fee").alias("zone_fee_total"),
    )


def delivery_recovery(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(
        "clean_supplier", month_start("invoice_date").alias("invoice_month")
    ).agg(
        F.sum(z("delivery_fee_total_excl_taxes")).cast(TOTAL).alias("delivery_fee_total"),
        total("delivery_customer_charge").alias("customer_charge_total"),
        total("delivery_contribution_total").alias("contribution_total"),
        F.sum(F.col("base_shipping_cost") + F.col("supplier_delivery_fee"))
        .cast(TOTAL)
        .alias("shipping_cost_total"),
    )


def margin_bound_sweep(
    costed: DataFrame,
    lower: Sequence[int] = (-50, -25, -10, 0),
    upper: Sequence[int] = (40, 60, 80, 100),
) -> DataFrame:
    """Kept / too low / too high / NULL-margin counts for each pair of bounds.

    All pairs are counted in one pass over the lines, then unpivoted.
    """
    m = F.col("net_margin_pct")
    delivery = F.col("line_category") == F.lit(DELIVERY)
    aggs, pairs = [], []
    for lo in lower:
        for hi in upper:
            i = len(pairs)
            aggs += [
                F.count_if(delivery | m.between(lo, hi)).alias(f"k{i}"),
                F.count_if(not_delivery() & (m < lo)).alias(f"l{i}"),
                F.count_if(not_delivery() & (m > hi)).alias(f"h{i}"),
                F.count_if(not_delivery() & m.isNull()).alias(f"n{i}"),
            ]
            pairs.append(
                F.struct(
                    F.lit(lo).cast("int").alias("lower_bound"),
                    F.lit(hi).cast("int").alias("upper_bound"),
                    F.col(f"k{i}").cast("bigint").alias("kept"),
                    F.col(f"l{i}").cast("bigint").alias("too_low"),
                    F.col(f"h{i}").cast("bigint").alias("too_high"),
                    F.col(f"n{i}").cast("bigint").alias("null_margin"),
                )
            )
    return costed.agg(*aggs).select(F.inline(F.array(*pairs)))


def rebate_policy_what_if(rebate_inputs: DataFrame, policy: Policy) -> DataFrame:
    """Per supplier, rebates earned with eligibility by order date versus invoice date.

    Both policies are evaluated on the same joined rows in one pass.
    """
    by_order = policy.with_changes(rebate_date_field="order_date")
    by_invoice = policy.with_changes(rebate_date_field="invoice_date")
    amounts = rebate_inputs.select(
        "clean_supplier",
        "line_quantity",
        "max_rebate_pct",
        "max_rebate_amount",
        "list_price",
        eligibility_column(by_order).alias("_e_order"),
        eligibility_column(by_invoice).alias("_e_invoice"),
    )
    with_order = amounts.withColumn("rebate_eligible", F.col("_e_order")).withColumn(
        "_a_order", rebate_amount_column()
    )
    both = with_order.withColumn("rebate_eligible", F.col("_e_invoice")).withColumn(
        "_a_invoice", rebate_amount_column()
    )
    return both.groupBy("clean_supplier").agg(
        total("_a_order").alias("rebate_by_order_date"),
        total("_a_invoice").alias("rebate_by_invoice_date"),
    )


def supplier_name_suggestions(
    orphans: DataFrame, mapping: DataFrame, mapping_rows: int | None, limit: int
) -> DataFrame:
    """Suggest a clean supplier for each orphaned spelling.

    Orphans are first reduced to one row per spelling; only those distinct
    spellings (and the mapping's) are normalised, then matched on the normal
    form against mapped spellings.
    """
    spellings = (
        orphans.filter(F.col("supplier").isNotNull())
        .groupBy("supplier")
        .agg(n_rows().alias("lines"))
        .withColumn("_form", name_normal_form(F.col("supplier")))
    )
    known = (
        mapping.filter(
            F.col("clean_supplier").isNotNull() & (F.col("clean_supplier") != F.lit(NO_MATCH))
        )
        .select(
            name_normal_form(F.col("messy_sales_name")).alias("_m_form"),
            F.col("clean_supplier").alias("suggested_clean_supplier"),
        )
        .distinct()
    )
    known = sized(known, mapping_rows, limit)
    joined = spellings.join(known, F.col("_form") == F.col("_m_form"), "left")
    return joined.select("supplier", "suggested_clean_supplier", "lines")


def orphan_rebate_terms(terms: DataFrame, agreements: DataFrame, sales: DataFrame) -> DataFrame:
    """Deduplicated rebate terms that can never pay, with the reason.

    'agreement_missing': no agreement row carries the term's agreement number.
    'reference_unused': no landed sales row, in or out of scope, carries its
    reference. Sales references are reduced to distinct values (partially
    aggregated on the map side) before the anti join.
    """
    keys = ["reference_id", "rebate_agreement_number"]
    known_agreements = agreements.select(F.col("agreement_number").alias("_agreement")).distinct()
    used_references = (
        sales.select(F.col("reference_id").alias("_reference"))
        .filter(F.col("_reference").isNotNull())
        .distinct()
    )
    no_agreement = terms.join(
        known_agreements, F.col("rebate_agreement_number") == F.col("_agreement"), "left_anti"
    ).select(*keys, F.lit("agreement_missing").alias("reason"))
    unused = terms.join(
        used_references, F.col("reference_id") == F.col("_reference"), "left_anti"
    ).select(*keys, F.lit("reference_unused").alias("reason"))
    return no_agreement.unionByName(unused)


# -- feed reports -------------------------------------------------------------


def sales_feed_profile(raw: DataFrame) -> DataFrame:
    """NULL and distinct non-null value counts of every landed column.

    NULLs are counted in one pass. Distinct values come from one unpivot to
    (column, value-as-text) and a two-level aggregation, so the shuffle is
    partially aggregated per column instead of one count-distinct per column.
    """
    columns = raw.columns
    nulls = raw.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    ).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                    for i, c in enumerate(columns)
                ]
            )
        )
    )
    as_text = raw.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in columns
                ]
            )
        )
    ).filter(F.col("value").isNotNull())
    distinct = (
        as_text.groupBy("column_name", "value")
        .agg(F.lit(1).alias("_one"))
        .groupBy("column_name")
        .agg(n_rows().alias("distinct_values"))
    )
    return nulls.join(distinct, "column_name", "left").select(
        "column_name",
        F.col("nulls").cast("bigint"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def late_landed_lines(raw: DataFrame, days: int = 30) -> DataFrame:
    invoiced = raw.filter(F.col("invoiceDate").isNotNull()).withColumn(
        "_invoice_date", strict_date("invoiceDate", "invoiceDate")
    )
    deadline = F.date_add(F.col("_invoice_date"), days).cast("timestamp_ntz")
    return invoiced.groupBy(month_start("_invoice_date").alias("invoice_month")).agg(
        n_rows().alias("lines"),
        F.count_if(F.col(LOADED_AT) >= deadline).cast("bigint").alias("late_lines"),
    )


def duplicate_sales_lines(raw: DataFrame) -> DataFrame:
    """Groups of landed rows equal in every column but the landing stamp.

    Grouping treats NULL as equal to NULL. Rows are first counted by a hash of
    their columns, which shuffles two numbers a row. Only rows whose hash repeats
    are grouped exactly. The distinct count of landing stamps is planned as a
    two-level aggregation, so a huge group of copies is reduced on the map side
    before it reaches one task.
    """
    keys = sales_required_columns()
    marked = raw.withColumn("_mark", F.xxhash64(*keys))
    repeated = marked.groupBy("_mark").agg(n_rows().alias("_rows")).filter("_rows > 1").select("_mark")
    repeated = sized(repeated, row_counts({"marks": repeated})["marks"], broadcast_row_limit(raw.sparkSession))
    groups = marked.join(repeated, "_mark", "left_semi").groupBy(*keys).agg(
        n_rows().alias("copies"), F.count_distinct(F.col(LOADED_AT)).alias("loads")
    )
    return groups.filter(F.col("copies") > 1).select(
        F.col("orderNumber").alias("order_number"),
        F.col("invoiceNumber").alias("invoice_number"),
        "copies",
        F.col("loads").cast("bigint"),
    )


def sales_cast_rejects(raw: DataFrame) -> DataFrame:
    """Part numbers and rim sizes that the lenient integer reading turns into NULL."""
    checks = F.array(
        F.struct(
            F.lit("partNumber").alias("column_name"),
            F.col("partNumber").alias("raw_value"),
            lenient_integer("partNumber", "bigint").isNull().alias("_rejected"),
        ),
        F.struct(
            F.lit("rimDiameter").alias("column_name"),
            F.col("rimDiameter").alias("raw_value"),
            lenient_integer("rimDiameter", "int").isNull().alias("_rejected"),
        ),
    )
    exploded = raw.select(
        F.col("orderNumber").alias("order_number"),
        F.col("invoiceNumber").alias("invoice_number"),
        F.inline(checks),
    )
    return exploded.filter(F.col("raw_value").isNotNull() & F.col("_rejected")).select(
        "order_number", "invoice_number", "column_name", "raw_value"
    )


# -- supplier, order and agreement follow-up -----------------------------------


def fee_card_gaps(zoned: DataFrame, fees: DataFrame) -> DataFrame:
    """Zones and rim bands with costed lines but no row on the rate card.

    ``zoned`` are costable lines with their postal zone. A fee row fills its own band,
    or both bands if it holds for all rims; its fee may be missing.
    """
    rim = z("rim_diameter")
    lines = zoned.filter(
        not_delivery() & F.col("clean_warehouse").isNotNull() & (F.col("customer_fsa") != "") & rim.between(0, OPEN_RIM_MAX)
    )
    small = rim <= 18
    keys = ["clean_supplier", "clean_warehouse", "customer_fsa", "rim_min", "rim_max"]
    used = (
        lines.withColumns(
            {"rim_min": F.when(small, 0).otherwise(19), "rim_max": F.when(small, 18).otherwise(OPEN_RIM_MAX)}
        )
        .groupBy(*keys)
        .agg(n_rows().alias("lines"), F.sum(z("line_quantity")).cast("bigint").alias("units"))
    )
    u, f = used.alias("u"), fees.alias("f")
    same_band = (F.col("u.rim_min") == F.col("f.rim_min")) & (F.col("u.rim_max") == F.col("f.rim_max"))
    all_rims = (F.col("f.rim_min") == 0) & (F.col("f.rim_max") == OPEN_RIM_MAX)
    return u.join(
        f,
        (F.col("u.clean_supplier") == F.col("f.clean_supplier"))
        & (F.col("u.clean_warehouse") == F.col("f.warehouse"))
        & (F.col("u.customer_fsa") == F.col("f.fsa"))
        & (same_band | all_rims),
        "left_anti",
    )


def margin_trend_by_supplier(by_month: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Change of each supplier's margins from one calendar month to the next, in points.

    A first month, or one after a gap, has no change. ``by_month`` is
    ``margin_by_supplier_month``.
    """

    def margin(version: str) -> Column:
        return F.max(F.when(F.col("formula_version") == version, F.col("margin_pct")))

    months = (
        by_month.filter(F.col("clean_supplier") != NO_MATCH)
        .groupBy("clean_supplier", "invoice_month")
        .agg(margin(COMMERCIAL).alias("commercial_margin_pct"), margin(FINANCIAL).alias("financial_margin_pct"))
    )
    w = Window.partitionBy("clean_supplier").orderBy("invoice_month")
    follows = F.lag("invoice_month").over(w) == F.add_months("invoice_month", -1)

    def change(column: str) -> Column:
        return F.when(follows, F.col(column) - F.lag(column).over(w))

    changed = months.withColumns(
        {"commercial_change": change("commercial_margin_pct"), "financial_change": change("financial_margin_pct")}
    )
    largest = F.greatest(F.abs("commercial_change"), F.abs("financial_change"))
    return changed.withColumn("moves_sharply", F.coalesce(largest > threshold, F.lit(False)))


def rebate_accrual(accruing: DataFrame, windows: DataFrame, policy: Policy) -> DataFrame:
    """Rebates earned over each whole agreement window, also by lines not invoiced yet."""
    pending = (F.col("sales_status") != policy.invoiced_status) | F.col("invoice_date").isNull()
    early = F.col("invoice_date") < F.lit(policy.invoice_cutoff)
    parts = {
        "rebate_invoiced": ~pending & ~early,
        "rebate_before_cutoff": ~pending & early,
        "rebate_pending": pending,
    }
    earned = (
        accruing.filter(F.col("rebate_eligible") == "Yes")
        .groupBy("rebate_agreement_number", "rebate_start_date", "rebate_end_date")
        .agg(
            n_rows().alias("lines"),
            F.sum(z("line_quantity")).cast("bigint").alias("units"),
            *[total(F.when(part, F.col("rebate_amount"))).alias(name) for name, part in parts.items()],
        )
        .withColumnRenamed("rebate_agreement_number", "agreement_number")
    )
    keys = ["agreement_number", "rebate_start_date", "rebate_end_date"]
    return windows.select(*keys).join(earned, keys, "left").fillna(0, ["lines", "units"]).select(
        *keys, "lines", "units", *[z(name).cast(TOTAL).alias(name) for name in parts]
    )


def order_profit(costed: DataFrame, orphans: DataFrame, policy: Policy) -> DataFrame:
    """What each whole order earns, and how many of its lines are still held in quarantine.

    Held lines add nothing to the totals.
    """
    kept = F.coalesce(within_bounds("net_margin_pct", policy), F.lit(False))
    amounts = {
        "delivery_revenue_total": F.when(F.col("line_category") == DELIVERY, F.col("revenue")),
        "shipping_cost_total": F.col("base_shipping_cost") + F.col("supplier_delivery_fee"),
        "revenue_total": F.col("revenue"),
        "total_cost_total": F.col("total_cost"),
        "net_profit_total": F.col("net_profit"),
    }
    lines = costed.select("order_number", kept.alias("kept"), *[F.when(kept, a).alias(n) for n, a in amounts.items()])
    held = orphans.select("order_number", F.lit(False).alias("kept"))
    orders = (
        lines.unionByName(held, allowMissingColumns=True)
        .groupBy("order_number")
        .agg(
            F.count_if("kept").alias("lines"),
            F.count_if(~F.col("kept")).alias("held_lines"),
            *[z(F.sum(name)).cast(TOTAL).alias(name) for name in amounts],
        )
    )
    revenue = F.col("revenue_total").cast("double")
    share = F.col("net_profit_total").cast("double") / revenue * 100
    return orders.withColumn("net_margin_pct", F.when(F.col("revenue_total") != 0, share))
