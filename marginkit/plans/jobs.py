"""Runnable jobs: each takes a session and the folder the eight feeds landed in.

Every job reads the feeds with their declared schemas, builds only what it
needs, and returns a lazy DataFrame (jobs that publish tables return the
table read back). Run parameters default to the business defaults of
``Policy`` and can be passed by keyword.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from marginkit.operators import measures, quality, reports
from marginkit.plans import runs
from marginkit.plans.build import RELATION_NAMES, NetMarginBuild
from marginkit.policy import DEFAULT_POLICY, Policy
from marginkit.sources import feeds as feed_io
from marginkit.sources.published import PublishedTables, full_name
from marginkit.sources.storage import shared_path

log = logging.getLogger(__name__)

# Replay points used when a job is run without explicit times.
DEFAULT_REPLAY_AT = "2025-09-30 23:59:59.999999"
DEFAULT_REFRESH_MARK = "2026-01-01 00:00:00"

# Policy of the override example: only agreements in place, eligibility by
# invoice date, tighter bounds.
OVERRIDE_POLICY = Policy(
    rebate_valid_statuses=("4. In Place",),
    rebate_date_field="invoice_date",
    margin_lower_bound=-10,
    margin_upper_bound=60,
)


def _build(spark: SparkSession, feeds_dir: str, policy: Policy = DEFAULT_POLICY) -> NetMarginBuild:
    return NetMarginBuild(feed_io.read_feeds(spark, feeds_dir), policy)


def _run_folder(spark: SparkSession, job: str) -> str:
    return shared_path(spark, job, uuid.uuid4().hex)


def _stored(spark: SparkSession, feeds_dir: str, name: str, target: str | None) -> DataFrame:
    """One relation as a published table of its own, replaced and read back."""
    tables = PublishedTables(spark, target or shared_path(spark, name))
    return tables.replace(name, relation(spark, feeds_dir, name))


# -- staged and intermediate relations ---------------------------------------


def relation(spark: SparkSession, feeds_dir: str, name: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One named staged or intermediate relation (built with its ancestors only)."""
    return _build(spark, feeds_dir, policy).relation(name)


def stage_sales(spark, feeds_dir):
    return relation(spark, feeds_dir, "stage_sales")


def stage_supplier_mapping(spark, feeds_dir):
    return relation(spark, feeds_dir, "stage_supplier_mapping")


def stage_supplier_rates(spark, feeds_dir):
    return relation(spark, feeds_dir, "stage_supplier_rates")


def stage_warehouse_mapping(spark, feeds_dir):
    return relation(spark, feeds_dir, "stage_warehouse_mapping")


def stage_fee_bands(spark, feeds_dir):
    return relation(spark, feeds_dir, "stage_fee_bands")


def stage_list_prices(spark, feeds_dir):
    return relation(spark, feeds_dir, "stage_list_prices")


def stage_rebate_terms(spark, feeds_dir):
    return relation(spark, feeds_dir, "stage_rebate_terms")


def stage_rebate_agreements(spark, feeds_dir):
    return relation(spark, feeds_dir, "stage_rebate_agreements")


def scope_sales(spark, feeds_dir):
    return relation(spark, feeds_dir, "scope_sales")


def resolve_supplier(spark, feeds_dir):
    return relation(spark, feeds_dir, "resolve_supplier")


def resolve_warehouse(spark, feeds_dir):
    return relation(spark, feeds_dir, "resolve_warehouse")


def costable_sales(spark, feeds_dir):
    return relation(spark, feeds_dir, "costable_sales")


def orphan_quarantine(spark, feeds_dir, target: str | None = None):
    """Replace the stored orphan quarantine table and read it back."""
    return _stored(spark, feeds_dir, "orphan_quarantine", target)


def postal_zone(spark, feeds_dir):
    return relation(spark, feeds_dir, "postal_zone")


def dedup_shipping_fees(spark, feeds_dir):
    return relation(spark, feeds_dir, "dedup_shipping_fees")


def band_fee_join(spark, feeds_dir):
    return relation(spark, feeds_dir, "band_fee_join")


def flat_rate_join(spark, feeds_dir):
    return relation(spark, feeds_dir, "flat_rate_join")


def delivery_charges(spark, feeds_dir):
    return relation(spark, feeds_dir, "delivery_charges")


def shipping_costs(spark, feeds_dir):
    return relation(spark, feeds_dir, "shipping_costs")


def line_revenue(spark, feeds_dir):
    return relation(spark, feeds_dir, "line_revenue")


def line_cost(spark, feeds_dir):
    return relation(spark, feeds_dir, "line_cost")


def line_profit(spark, feeds_dir):
    return relation(spark, feeds_dir, "line_profit")


def commercial_margin(spark, feeds_dir):
    return relation(spark, feeds_dir, "commercial_margin")


def margin_quarantine(spark, feeds_dir, target: str | None = None):
    """Replace the stored margin quarantine table and read it back."""
    return _stored(spark, feeds_dir, "margin_quarantine", target)


def commercial_rows(spark, feeds_dir):
    return relation(spark, feeds_dir, "commercial_rows")


def dedup_list_prices(spark, feeds_dir):
    return relation(spark, feeds_dir, "dedup_list_prices")


def price_periods(spark, feeds_dir):
    return relation(spark, feeds_dir, "price_periods")


def asof_list_price(spark, feeds_dir):
    return relation(spark, feeds_dir, "asof_list_price")


def dedup_rebate_terms(spark, feeds_dir):
    return relation(spark, feeds_dir, "dedup_rebate_terms")


def rebate_dictionary(spark, feeds_dir):
    return relation(spark, feeds_dir, "rebate_dictionary")


def attach_rebates(spark, feeds_dir):
    return relation(spark, feeds_dir, "attach_rebates")


def rebate_eligibility(spark, feeds_dir):
    return relation(spark, feeds_dir, "rebate_eligibility")


def rebate_amount(spark, feeds_dir):
    return relation(spark, feeds_dir, "rebate_amount")


def financial_revenue(spark, feeds_dir):
    return relation(spark, feeds_dir, "financial_revenue")


def financial_margin(spark, feeds_dir):
    return relation(spark, feeds_dir, "financial_margin")


def financial_rows(spark, feeds_dir):
    return relation(spark, feeds_dir, "financial_rows")


# -- the fact ---------------------------------------------------------------


def net_margin_fact(
    spark: SparkSession, feeds_dir: str, policy: Policy = DEFAULT_POLICY, target: str | None = None
) -> DataFrame:
    """Full build: publish the fact, both quarantines and the checks; return the fact.

    The tables under ``target`` replace those of the run before. Failed checks are
    logged; the published fact is returned as read back.
    """
    root = target or shared_path(spark, "net_margin_fact")
    result = runs.run_full_build(feed_io.read_feeds(spark, feeds_dir), root, policy)
    return runs.read_published_fact(spark, root, result.fact_schema)


def fact_from_csv_feeds(
    spark: SparkSession, feeds_dir: str, table: str = "net_margin_fact", target: str | None = None
) -> DataFrame:
    """Full build from feeds delivered as CSV text; returns the fact as the named table holds it."""
    root = target or shared_path(spark, "fact_from_csv_feeds")
    runs.run_full_build(feed_io.read_csv_feeds(spark, feeds_dir), root, table=table)
    return spark.table(full_name(spark, table))


def publish_fact(spark: SparkSession, feeds_dir: str, target: str | None = None) -> DataFrame:
    """Replace the stored fact (partitioned by formula_version) and read it back."""
    tables = PublishedTables(spark, target or shared_path(spark, "publish_fact"))
    return tables.replace("net_margin_fact", _build(spark, feeds_dir).net_margin_fact, ("formula_version",))


def policy_override(spark: SparkSession, feeds_dir: str, policy: Policy = OVERRIDE_POLICY) -> DataFrame:
    """The full build (fact and quarantines) under another policy; no job logic changes."""
    return net_margin_fact(spark, feeds_dir, policy, shared_path(spark, "policy_override"))


def build_named_relation(
    spark: SparkSession, feeds_dir: str, name: str = "shipping_costs", policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build one named relation and its ancestors only, then run its checks.

    Failing not-null checks of the relation are logged; the relation is returned.
    """
    build = _build(spark, feeds_dir, policy)
    df = build.relation(name)
    required = [pair for pair in quality.REQUIRED_COLUMNS if pair[0] == name]
    if required:
        for row in quality.null_counts({name: df}, required).collect():
            if row["violations"]:
                log.warning("check failed: not_null %s.%s: %d", name, row["column_name"], row["violations"])
    return df


def query_layer_views(
    spark: SparkSession,
    feeds_dir: str,
    sql: str = (
        "SELECT line_category, count(*) AS lines, sum(revenue) AS revenue_total "
        "FROM line_revenue GROUP BY line_category"
    ),
) -> DataFrame:
    """Register every staged and intermediate relation as a view and run ad hoc SQL on them."""
    build = _build(spark, feeds_dir)
    for name in RELATION_NAMES:
        build.relation(name).createOrReplaceTempView(name)
    return spark.sql(sql)


# -- fact reports -------------------------------------------------------------


def version_counts(spark, feeds_dir):
    return reports.version_counts(_build(spark, feeds_dir).net_margin_fact)


def version_totals(spark, feeds_dir):
    return reports.version_totals(_build(spark, feeds_dir).net_margin_fact)


def fact_listing(spark, feeds_dir):
    """The sorted fact, from sales dealt out by order number before they are costed.

    So each line is costed once. To sort the finished fact, Spark would build it twice: first to
    see which order numbers there are. Where a lookup is too large to broadcast, it still does.
    """
    feeds = feed_io.read_feeds(spark, feeds_dir)
    by_order = feeds.with_sales(feeds.raw_sales.repartitionByRange("orderNumber"))
    return reports.fact_listing(NetMarginBuild(by_order).net_margin_fact)


def margin_by_supplier_month(spark, feeds_dir):
    return reports.margin_by_supplier_month(_build(spark, feeds_dir).net_margin_fact)


def rebate_by_agreement(spark, feeds_dir):
    return reports.rebate_by_agreement(_build(spark, feeds_dir).net_margin_fact)


def top_products_by_profit(spark, feeds_dir):
    return reports.top_products_by_profit(_build(spark, feeds_dir).net_margin_fact)


def margin_quantiles_approx(spark, feeds_dir):
    return reports.margin_quantiles(_build(spark, feeds_dir).net_margin_fact)


def distinct_orders_approx(spark, feeds_dir):
    return reports.distinct_orders(_build(spark, feeds_dir).net_margin_fact)


# -- checks and audits --------------------------------------------------------


def check_not_null(spark, feeds_dir):
    return quality.build_null_counts(_build(spark, feeds_dir))


def check_accepted_values(spark, feeds_dir):
    return quality.accepted_values(_build(spark, feeds_dir).net_margin_fact, "formula_version")


def check_rebate_exclusive(spark, feeds_dir):
    return quality.rebate_exclusive(_build(spark, feeds_dir).stage_rebate_terms)


def audit_join_fanout(spark, feeds_dir):
    return quality.join_fanout(_build(spark, feeds_dir))


def audit_version_order(spark, feeds_dir):
    return quality.version_order(_build(spark, feeds_dir).rebated)


def audit_fact_arithmetic(spark, feeds_dir):
    """Store the fact and audit it as stored, so the amounts are read and not worked out again."""
    target = shared_path(spark, "audit_fact_arithmetic")
    return quality.fact_arithmetic(publish_fact(spark, feeds_dir, target))


def audit_row_accounting(spark, feeds_dir):
    return quality.row_accounting(_build(spark, feeds_dir))


def rebate_term_conflicts(spark, feeds_dir):
    return quality.rebate_term_conflicts(_build(spark, feeds_dir).stage_rebate_terms)


def orphan_rebate_terms(spark, feeds_dir):
    build = _build(spark, feeds_dir)
    return reports.orphan_rebate_terms(
        build.dedup_rebate_terms, build.stage_rebate_agreements, build.stage_sales
    )


# -- quarantine and lookup-gap reports ---------------------------------------


def supplier_name_suggestions(spark, feeds_dir):
    build = _build(spark, feeds_dir)
    mapping_rows = build.lookup_size("stage_supplier_mapping")
    return reports.supplier_name_suggestions(
        build.orphan_quarantine, build.stage_supplier_mapping, mapping_rows, build.broadcast_rows
    )


def zero_revenue_lines(spark, feeds_dir):
    return reports.zero_revenue_lines(_build(spark, feeds_dir).costed)


def orphan_supplier_report(spark, feeds_dir):
    return reports.orphan_supplier_report(_build(spark, feeds_dir).orphan_quarantine)


def unmapped_warehouse_report(spark, feeds_dir):
    return reports.unmapped_warehouse_report(_build(spark, feeds_dir).costable_sales)


def missing_fee_report(spark, feeds_dir):
    return reports.missing_fee_report(_build(spark, feeds_dir).shipping_costs)


def missing_list_price_report(spark, feeds_dir):
    return reports.missing_list_price_report(_build(spark, feeds_dir).rebate_inputs)


def quarantine_summary(spark, feeds_dir):
    return reports.quarantine_summary(_build(spark, feeds_dir).margin_quarantine)


def top_loss_lines(spark, feeds_dir):
    return reports.top_loss_lines(_build(spark, feeds_dir).costed)


def shipping_cost_by_zone(spark, feeds_dir):
    return reports.shipping_cost_by_zone(_build(spark, feeds_dir).shipping_costs)


def delivery_recovery(spark, feeds_dir):
    return reports.delivery_recovery(_build(spark, feeds_dir).shipping_costs)


def margin_bound_sweep(spark, feeds_dir):
    return reports.margin_bound_sweep(_build(spark, feeds_dir).costed)


def rebate_policy_what_if(spark, feeds_dir):
    build = _build(spark, feeds_dir)
    return reports.rebate_policy_what_if(build.rebate_inputs, build.policy)


def fee_card_gaps(spark, feeds_dir):
    build = _build(spark, feeds_dir)
    return reports.fee_card_gaps(measures.add_postal_zone(build.costable_sales), build.dedup_shipping_fees)


def margin_trend_by_supplier(spark, feeds_dir):
    return reports.margin_trend_by_supplier(margin_by_supplier_month(spark, feeds_dir))


def rebate_accrual_by_agreement_window(spark, feeds_dir):
    build = _build(spark, feeds_dir)
    return reports.rebate_accrual(build.accruing_lines, build.rebate_windows, build.policy)


def order_profit(spark, feeds_dir):
    build = _build(spark, feeds_dir)
    return reports.order_profit(build.costed, build.orphan_quarantine, build.policy)


# -- landed-feed reports ------------------------------------------------------


def sales_feed_profile(spark, feeds_dir):
    return reports.sales_feed_profile(feed_io.read_feed(spark, feeds_dir, "raw_sales"))


def late_landed_lines(spark, feeds_dir):
    return reports.late_landed_lines(feed_io.read_feed(spark, feeds_dir, "raw_sales"))


def duplicate_sales_lines(spark, feeds_dir):
    return reports.duplicate_sales_lines(feed_io.read_feed(spark, feeds_dir, "raw_sales"))


def sales_cast_rejects(spark, feeds_dir):
    return reports.sales_cast_rejects(feed_io.read_feed(spark, feeds_dir, "raw_sales"))


def load_table_feed(spark, feeds_dir):
    """The landed sales table under the feed contract (required columns only)."""
    return feed_io.load_table_feed(spark, feed_io.feed_path(feeds_dir, "raw_sales"))


# -- loads over time ------------------------------------------------------------


def fact_as_of_load(spark, feeds_dir, at: dt.datetime | str = DEFAULT_REPLAY_AT):
    return runs.fact_as_of_load(feed_io.read_feeds(spark, feeds_dir), at)


def fact_restatement_diff(spark, feeds_dir, at: dt.datetime | str = DEFAULT_REPLAY_AT):
    return runs.restatement(feed_io.read_feeds(spark, feeds_dir), at)


def incremental_fact_refresh(
    spark, feeds_dir, first_mark: dt.datetime | str = DEFAULT_REFRESH_MARK, store: str | None = None
):
    """Backfill a new store up to ``first_mark``, then refresh it with everything newer.

    Returns the stored fact after the refresh; a further refresh adds nothing.
    """
    feeds = feed_io.read_feeds(spark, feeds_dir)
    store = store or _run_folder(spark, "incremental_fact_refresh")
    runs.refresh_fact(feeds, store, until=first_mark)
    result = runs.refresh_fact(feeds, store)
    return runs.read_stored_fact(spark, store, result.fact_schema)

