"""The net-margin build: every staged and intermediate relation as a lazy DataFrame.

``NetMarginBuild`` wires the operators into one plan per relation. Nothing
runs until an action; asking for one relation builds only its ancestors, and
Catalyst inlines the chain into a single optimised plan (pruned columns,
pushed filters, broadcast lookups).

Shape of the build::

    sales -> scope -> resolve supplier, warehouse -+- unmapped ---------------> orphan quarantine
                                                   +- costable -> shipping -> measures = "costed"
    costed -+- margin out of bounds ---------------------------------------> margin quarantine
            +- DELIVERY or in bounds ------------------------------ COMMERCIAL_V1 -+
    costed -> as-of list price -> rebate terms -> eligibility -> amount          +-> fact
            +- DELIVERY or financial margin in bounds ------------- FINANCIAL_V1 -+
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginkit.functions.columns import z
from marginkit.operators import measures, rebates, routing, staging
from marginkit.operators.lookups import (
    asof_join,
    band_join,
    broadcast_row_limit,
    collapse_max,
    dictionary_join,
    key_counts,
    sized,
    spread_nulls,
    to_periods,
    values_by_day,
)
from marginkit.policy import COMMERCIAL, DEFAULT_POLICY, FINANCIAL, FORMULA_VERSIONS, Policy
from marginkit.schemas import ENRICHED_COLUMNS, LINE_IDENTITY, MEASURE_COLUMNS
from marginkit.sources.feeds import RawFeeds

IDENTITY = list(LINE_IDENTITY)

# Outcomes of a line beside the two formula versions, named after the tables that take them.
ORPHANS = "orphan_quarantine"
SUSPICIOUS = "margin_quarantine"

# Lookups whose size is checked before the joins that use them.
_LOOKUPS = (
    "stage_supplier_mapping",
    "stage_warehouse_mapping",
    "dedup_shipping_fees",
    "stage_supplier_rates",
    "price_periods",
    "rebate_dictionary",
)

# Staged and intermediate relations a user can ask for by name, in build order.
RELATION_NAMES: tuple[str, ...] = (
    "stage_sales",
    "stage_supplier_mapping",
    "stage_supplier_rates",
    "stage_warehouse_mapping",
    "stage_fee_bands",
    "stage_list_prices",
    "stage_rebate_terms",
    "stage_rebate_agreements",
    "scope_sales",
    "resolve_supplier",
    "resolve_warehouse",
    "costable_sales",
    "orphan_quarantine",
    "postal_zone",
    "dedup_shipping_fees",
    "band_fee_join",
    "flat_rate_join",
    "delivery_charges",
    "shipping_costs",
    "line_revenue",
    "line_cost",
    "line_profit",
    "commercial_margin",
    "margin_quarantine",
    "commercial_rows",
    "dedup_list_prices",
    "price_periods",
    "asof_list_price",
    "dedup_rebate_terms",
    "rebate_dictionary",
    "attach_rebates",
    "rebate_eligibility",
    "rebate_amount",
    "financial_revenue",
    "financial_margin",
    "financial_rows",
    "net_margin_fact",
)


# Name under which the longest price history of a part stands beside the lookup sizes.
LONGEST_HISTORY = "price_periods of one part"
# The list prices that can enter a rebate; they depend on the sales.
REBATE_PRICES = "rebate_prices"
# With more price changes for one part than this, prices are looked up by day.
LONG_HISTORY = 200


def counted(df: DataFrame) -> DataFrame:
    """``df`` with its rows counted as they pass.

    Spark works out the columns before the count once, and compiles the steps before and
    after it apart. Together, the steps of a line would be too long for the JVM to compile.
    """
    return df.observe(f"rows_{uuid.uuid4().hex}", F.count(F.lit(1)).alias("rows"))


def is_further_term() -> Column:
    """A line that is there once more for its second or a later agreement."""
    return F.coalesce(F.col("_term") > 1, F.lit(False))


class NetMarginBuild:
    """All relations of one build over a set of feeds under one policy."""

    def __init__(
        self,
        feeds: RawFeeds,
        policy: Policy = DEFAULT_POLICY,
        broadcast_rows: int | None = None,
        lookup_rows: dict[str, int] | None = None,
        long_history: int = LONG_HISTORY,
    ) -> None:
        self.feeds = feeds
        self.policy = policy
        self.spark: SparkSession = feeds.spark
        self.broadcast_rows = (
            broadcast_rows if broadcast_rows is not None else broadcast_row_limit(self.spark)
        )
        self.long_history = long_history
        self._lookup_rows: dict[str, int] = dict(lookup_rows or {})

    # -- lookup sizing -------------------------------------------------------

    def _lookup(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` (lookup ``name``, or no larger) hinted for broadcast when its checked size allows."""
        return sized(df, self.lookup_size(name), self.broadcast_rows)

    def _line_key(self, name: str, key: Column) -> Column:
        """The lines' key into lookup ``name``, fit for a shuffle when the lookup is not broadcast."""
        if self.lookup_size(name) <= self.broadcast_rows:
            return key
        return spread_nulls(key, ["order_number", "invoice_number", "article_id"])

    def lookup_size(self, name: str) -> int:
        """Row count of one lookup, counted on first use."""
        if name not in self._lookup_rows:
            self._count_lookups([name])
        return self._lookup_rows[name]

    def _count_lookups(self, names: list[str]) -> None:
        """Count lookups in one job; of the prices, also the longest history of a part."""
        # Periods are as many as the price changes that they come from.
        counted = {n: self.dedup_list_prices if n == "price_periods" else getattr(self, n) for n in names}
        for name, (size, longest) in key_counts(counted, {"price_periods": "mspn"}).items():
            self._lookup_rows[name] = size
            if name == "price_periods":
                self._lookup_rows[LONGEST_HISTORY] = longest

    def lookup_rows(self) -> dict[str, int]:
        """Row counts of the lookups sized so far."""
        return dict(self._lookup_rows)

    def size_lookups(self) -> dict[str, int]:
        """Count the lookups not counted yet, all in one job."""
        self._count_lookups([name for name in _LOOKUPS if name not in self._lookup_rows])
        return self.lookup_rows()

    def lookup_relations(self) -> dict[str, DataFrame]:
        """The derived lookup relations, by name."""
        return {name: getattr(self, name) for name in _LOOKUPS}

    def with_sales(self, sales: DataFrame) -> "NetMarginBuild":
        """A build of other sales rows that reuses this build's lookups and their sizes.

        Used for landed batches and replays: the lookups are derived (and
        possibly persisted) once, not once per batch.
        """
        rows = {name: size for name, size in self._lookup_rows.items() if name != REBATE_PRICES}
        other = NetMarginBuild(
            self.feeds.with_sales(sales), self.policy, self.broadcast_rows, rows, self.long_history
        )
        for name in _LOOKUPS:
            if name in self.__dict__:
                other.__dict__[name] = self.__dict__[name]
        return other

    # -- staging -------------------------------------------------------------

    @cached_property
    def stage_sales(self) -> DataFrame:
        return staging.stage_sales(self.feeds.raw_sales)

    @cached_property
    def stage_supplier_mapping(self) -> DataFrame:
        return staging.stage_supplier_mapping(self.feeds.raw_supplier_mapping)

    @cached_property
    def stage_supplier_rates(self) -> DataFrame:
        return staging.stage_supplier_rates(self.feeds.raw_supplier_board)

    @cached_property
    def stage_warehouse_mapping(self) -> DataFrame:
        return staging.stage_warehouse_mapping(self.feeds.warehouse_mapping)

    @cached_property
    def stage_fee_bands(self) -> DataFrame:
        return staging.stage_fee_bands(self.feeds.raw_shipping_fees)

    @cached_property
    def stage_list_prices(self) -> DataFrame:
        return staging.stage_list_prices(self.feeds.raw_list_prices)

    @cached_property
    def stage_rebate_terms(self) -> DataFrame:
        return staging.stage_rebate_terms(self.feeds.raw_rebates_template)

    @cached_property
    def stage_rebate_agreements(self) -> DataFrame:
        return staging.stage_rebate_agreements(self.feeds.raw_rebates_board)

    # -- scope and resolution ------------------------------------------------

    @cached_property
    def scope_sales(self) -> DataFrame:
        return routing.scope_sales(self.stage_sales, self.policy)

    @cached_property
    def resolve_supplier(self) -> DataFrame:
        mapping = self._lookup("stage_supplier_mapping", self.stage_supplier_mapping)
        return routing.resolve_supplier(self.scope_sales, mapping)

    @cached_property
    def resolve_warehouse(self) -> DataFrame:
        mapping = self._lookup("stage_warehouse_mapping", self.stage_warehouse_mapping)
        return routing.resolve_warehouse(self.resolve_supplier, mapping)

    @cached_property
    def costable_sales(self) -> DataFrame:
        return routing.costable_sales(self.resolve_warehouse)

    @cached_property
    def orphan_quarantine(self) -> DataFrame:
        return routing.orphan_quarantine(self.resolve_warehouse)

    @cached_property
    def postal_zone(self) -> DataFrame:
        zoned = measures.add_postal_zone(self.stage_sales)
        return zoned.select("order_number", "invoice_number", "customer_postal_code", "customer_fsa")

    # -- shipping ------------------------------------------------------------

    @cached_property
    def dedup_shipping_fees(self) -> DataFrame:
        keys = ["clean_supplier", "warehouse", "fsa", "rim_min", "rim_max"]
        return collapse_max(self.stage_fee_bands, keys, {"shipping_fee": "shipping_fee"})

    def _fee_matched(self, lines: DataFrame, supplier: Column | None = None) -> DataFrame:
        fees = self._lookup(
            "dedup_shipping_fees",
            self.dedup_shipping_fees.select(
                F.col("clean_supplier").alias("_f_supplier"),
                F.col("warehouse").alias("_f_warehouse"),
                F.col("fsa").alias("_f_fsa"),
                F.col("rim_min").alias("_f_rim_min"),
                F.col("rim_max").alias("_f_rim_max"),
                F.col("shipping_fee").alias("supplier_delivery_fee_per_tyre"),
            ),
        )
        joined = band_join(
            lines,
            fees,
            [
                (F.col("clean_supplier") if supplier is None else supplier, F.col("_f_supplier")),
                (F.col("clean_warehouse"), F.col("_f_warehouse")),
                (F.col("customer_fsa"), F.col("_f_fsa")),
            ],
            z("rim_diameter"),
            F.col("_f_rim_min"),
            F.col("_f_rim_max"),
        )
        return joined.drop("_f_supplier", "_f_warehouse", "_f_fsa", "_f_rim_min", "_f_rim_max")

    def _rate_matched(self, lines: DataFrame, supplier: Column | None = None) -> DataFrame:
        rates = self._lookup(
            "stage_supplier_rates",
            self.stage_supplier_rates.select(
                F.col("clean_supplier").alias("_r_supplier"), "base_shipping_charge_per_tyre"
            ),
        )
        supplier = F.col("clean_supplier") if supplier is None else supplier
        joined = dictionary_join(lines, rates, [(supplier, F.col("_r_supplier"))])
        return joined.drop("_r_supplier")

    @cached_property
    def band_fee_join(self) -> DataFrame:
        matched = self._fee_matched(measures.add_postal_zone(self.costable_sales))
        return matched.select(
            *IDENTITY, "customer_fsa", "rim_diameter", "clean_warehouse",
            "supplier_delivery_fee_per_tyre",
        )

    @cached_property
    def flat_rate_join(self) -> DataFrame:
        return self._rate_matched(self.costable_sales).select(
            *IDENTITY, "base_shipping_charge_per_tyre"
        )

    @cached_property
    def delivery_charges(self) -> DataFrame:
        charges = measures.shipping_cost_columns()
        return self.costable_sales.select(
            *IDENTITY,
            charges["delivery_customer_charge"].alias("delivery_customer_charge"),
            charges["delivery_contribution_total"].alias("delivery_contribution_total"),
        )

    @cached_property
    def shipping_costs(self) -> DataFrame:
        return self._enriched(self.costable_sales)

    def _enriched(self, lines: DataFrame, supplier: Column | None = None) -> DataFrame:
        """Lines with their shipping costs; ``supplier`` may be NULL where none should be looked up."""
        zoned = measures.add_postal_zone(lines)
        priced = self._rate_matched(self._fee_matched(zoned, supplier), supplier)
        return priced.withColumns(measures.shipping_cost_columns()).select(*ENRICHED_COLUMNS)

    # -- commercial measures and routing -------------------------------------

    @cached_property
    def costed(self) -> DataFrame:
        """Enriched lines with revenue, total_cost, net_profit and net_margin_pct."""
        return measures.add_measures(self.shipping_costs)

    @cached_property
    def line_revenue(self) -> DataFrame:
        return self.costed.select(*IDENTITY, "revenue")

    @cached_property
    def line_cost(self) -> DataFrame:
        return self.costed.select(*IDENTITY, "total_cost")

    @cached_property
    def line_profit(self) -> DataFrame:
        return self.costed.select(*IDENTITY, "revenue", "total_cost", "net_profit")

    @cached_property
    def commercial_margin(self) -> DataFrame:
        return self.costed.select(*IDENTITY, *MEASURE_COLUMNS)

    @cached_property
    def margin_quarantine(self) -> DataFrame:
        return routing.margin_quarantine(self.costed, self.policy)

    @cached_property
    def commercial_rows(self) -> DataFrame:
        return routing.commercial_rows(self.costed, self.policy)

    # -- list prices ---------------------------------------------------------

    @cached_property
    def dedup_list_prices(self) -> DataFrame:
        known = self.stage_list_prices.filter(F.col("mspn").isNotNull())
        return collapse_max(known, ["mspn", "effective_from"], {"list_price": "list_price"})

    @cached_property
    def price_periods(self) -> DataFrame:
        return to_periods(self.dedup_list_prices, "mspn", "effective_from", "valid_to").select(
            "mspn", "effective_from", "list_price", "valid_to"
        )

    @cached_property
    def rebate_prices(self) -> DataFrame:
        """The price periods that can enter a rebate of an in-scope line.

        Few lines fall into an agreement that pays a rate. For each part, only the periods
        between the first and the last order of such lines are kept.
        """
        rates = self.rebate_dictionary.filter(
            (F.col("max_rebate_pct") > 0)
            & F.col("rebate_status").isin(list(self.policy.rebate_valid_statuses))
        ).select(F.col("reference_id").alias("_reference_id"), "rebate_start_date", "rebate_end_date")
        lines = self.scope_sales.filter(F.col("mspn").isNotNull()).select(
            "reference_id", "mspn", "order_date", F.col(self.policy.rebate_date_field).alias("_on")
        )
        paid = (F.col("reference_id") == F.col("_reference_id")) & F.col("_on").between(
            F.col("rebate_start_date"), F.col("rebate_end_date")
        )
        ordered = (
            lines.join(self._lookup("rebate_dictionary", rates), paid, "left_semi")
            .groupBy(F.col("mspn").alias("_mspn"))
            .agg(F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
        )
        in_force = (F.col("effective_from") <= F.col("_last")) & (
            F.col("valid_to").isNull() | (F.col("valid_to") > F.col("_first"))
        )
        known = self.price_periods.filter(F.col("list_price").isNotNull())
        return known.join(ordered, (F.col("mspn") == F.col("_mspn")) & in_force, "left_semi")

    def _priced(self, lines: DataFrame, for_rebates: bool = False) -> DataFrame:
        """Lines with the list price of their order date.

        With ``for_rebates``, lines that earn no rate may lack it. When there are too many
        prices to broadcast, only those that rebates need are looked up, so that the lines
        need no shuffle.
        """
        name = "price_periods"
        too_many = self.lookup_size(name) > self.broadcast_rows
        if self._lookup_rows.get(LONGEST_HISTORY, 0) > self.long_history:
            return self._priced_by_day(lines)
        if for_rebates and too_many:
            name = REBATE_PRICES
        periods = self._lookup(
            name,
            getattr(self, name).select(
                F.col("mspn").alias("_p_mspn"),
                F.col("effective_from").alias("_p_from"),
                F.col("valid_to").alias("_p_to"),
                "list_price",
            ),
        )
        joined = asof_join(
            lines,
            periods,
            self._line_key(name, F.col("mspn")),
            F.col("_p_mspn"),
            F.col("order_date"),
            F.col("_p_from"),
            F.col("_p_to"),
        )
        return joined.drop("_p_mspn", "_p_from", "_p_to")

    def _priced_by_day(self, lines: DataFrame) -> DataFrame:
        """The same through one price for each part and order date, for long price histories."""
        days = self.stage_sales.select("mspn", "order_date")
        prices = values_by_day(
            days, self.dedup_list_prices, "mspn", "order_date", "effective_from", "list_price"
        ).select(F.col("mspn").alias("_p_mspn"), F.col("order_date").alias("_p_day"), "list_price")
        part = spread_nulls(F.col("mspn"), ["order_number", "invoice_number", "article_id"])
        pairs = [(part, F.col("_p_mspn")), (F.col("order_date"), F.col("_p_day"))]
        return dictionary_join(lines, prices, pairs).drop("_p_mspn", "_p_day")

    @cached_property
    def asof_list_price(self) -> DataFrame:
        return self._priced(self.shipping_costs).select(
            *IDENTITY, "mspn", "order_date", "list_price"
        )

    # -- rebates -------------------------------------------------------------

    @cached_property
    def dedup_rebate_terms(self) -> DataFrame:
        return rebates.dedup_rebate_terms(self.stage_rebate_terms)

    @cached_property
    def rebate_dictionary(self) -> DataFrame:
        return rebates.rebate_dictionary(self.dedup_rebate_terms, self.stage_rebate_agreements)

    def _with_terms(self, lines: DataFrame, key: Column | None = None, terms: DataFrame | None = None) -> DataFrame:
        """Lines with their reference's agreement rows (``terms``: a part of the dictionary)."""
        key = F.col("reference_id") if key is None else key
        return rebates.attach_rebates(
            lines,
            self._lookup("rebate_dictionary", self.rebate_dictionary if terms is None else terms),
            self._line_key("rebate_dictionary", key),
        )

    @cached_property
    def numbered_terms(self) -> DataFrame:
        """The rebate dictionary, with the agreement rows of each reference numbered from 1."""
        of_reference = Window.partitionBy("reference_id").orderBy("rebate_agreement_number")
        return self.rebate_dictionary.withColumn("_term", F.row_number().over(of_reference))

    @cached_property
    def rebate_windows(self) -> DataFrame:
        """Each agreement window that can earn rebates, once."""
        valid = F.col("rebate_status").isin(list(self.policy.rebate_valid_statuses))
        dated = F.col("rebate_start_date").isNotNull() & F.col("rebate_end_date").isNotNull()
        return (
            self.stage_rebate_agreements.filter(valid & dated)
            .groupBy("agreement_number", "rebate_start_date", "rebate_end_date")
            .agg(F.max("rebate_status").alias("rebate_status"))
        )

    @cached_property
    def accruing_lines(self) -> DataFrame:
        """Invoiced and pending lines, once per agreement window of their reference, with their rebate."""
        lines = self.stage_sales.filter(
            F.col("line_category").isin(list(self.policy.categories))
            & F.col("sales_status").isin(self.policy.invoiced_status, "PENDING")
        )
        terms = rebates.rebate_dictionary(self.dedup_rebate_terms, self.rebate_windows)
        return rebates.add_rebate(self._with_terms(self._priced(lines), terms=terms), self.policy)

    @cached_property
    def attach_rebates(self) -> DataFrame:
        return self._with_terms(self.shipping_costs).select(
            *IDENTITY, "reference_id", *rebates.DICTIONARY_COLUMNS
        )

    @cached_property
    def rebate_inputs(self) -> DataFrame:
        """Each costed line once per matched agreement row, with its as-of list price."""
        return self._with_terms(self._priced(self.costed))

    @cached_property
    def rebated(self) -> DataFrame:
        """Rebate inputs with eligibility, rebate amount and the financial measures."""
        return measures.add_financial_measures(rebates.add_rebate(self.rebate_inputs, self.policy))

    @cached_property
    def rebate_eligibility(self) -> DataFrame:
        return self.rebated.select(
            *IDENTITY,
            "rebate_agreement_number",
            "rebate_status",
            "order_date",
            "rebate_start_date",
            "rebate_end_date",
            "max_rebate_pct",
            "max_rebate_amount",
            "list_price",
            "rebate_eligible",
        )

    @cached_property
    def rebate_amount(self) -> DataFrame:
        return self.rebated.select(
            *IDENTITY, "rebate_agreement_number", "rebate_eligible", "rebate_amount"
        )

    @cached_property
    def financial_revenue(self) -> DataFrame:
        return self.rebated.select(
            *IDENTITY, "rebate_agreement_number", "revenue", "rebate_amount", "financial_revenue"
        )

    @cached_property
    def financial_margin(self) -> DataFrame:
        return self.rebated.select(
            *IDENTITY,
            "rebate_agreement_number",
            "financial_revenue",
            "total_cost",
            "financial_net_profit",
            "financial_net_margin_pct",
        )

    @cached_property
    def financial_rows(self) -> DataFrame:
        return routing.financial_rows(self.rebated, self.policy)

    # -- the fact ------------------------------------------------------------

    @cached_property
    def net_margin_fact(self) -> DataFrame:
        """Both formula versions of every costed line, from a single pass over the lines.

        Lines meet their agreements before they are split into versions, so that each
        goes through the joins once. The result equals ``commercial_rows`` union ``financial_rows``
        as a bag, without reading the sales twice.
        """
        lines = self._priced(self._enriched(counted(self.costable_sales)), for_rebates=True)
        costed = measures.add_measures(counted(self._with_terms(lines, terms=self.numbered_terms)))
        costed = counted(rebates.add_rebate(costed, self.policy))
        versions = F.when(is_further_term(), F.array(F.lit(True))).otherwise(F.array(F.lit(False), F.lit(True)))
        split = costed.withColumn("_is_financial", F.explode(versions))
        measured = counted(routing.add_version_measures(split, F.col("_is_financial")))
        return routing.version_rows(measured, F.col("_is_financial"), self.policy)

    @cached_property
    def net_margin_fact_by_union(self) -> DataFrame:
        """The fact as the plain union of the two versions (two passes over the lines)."""
        return self.commercial_rows.unionByName(self.financial_rows)

    @cached_property
    def outcomes(self) -> DataFrame:
        """All that the build makes of the in-scope lines, from a single pass over the sales.

        A line appears once per ``outcome``: as an orphan, or in both formula versions
        and, if its commercial margin is suspicious, in the margin quarantine. ``relation``
        names the table that takes the row; it is NULL for a version out of bounds.
        """
        supplier = F.when(~routing.is_orphan(), F.col("clean_supplier"))
        lines = self._priced(self._enriched(counted(self.resolve_warehouse), supplier), for_rebates=True)
        reference = F.when(~routing.is_orphan(), F.col("reference_id"))
        costed = measures.add_measures(counted(self._with_terms(lines, reference, self.numbered_terms)))
        costed = costed.withColumn("quarantine_reason", routing.quarantine_reason("net_margin_pct", self.policy))
        costed = counted(rebates.add_rebate(costed, self.policy))
        held = F.col("quarantine_reason").isNotNull() & ~routing.is_delivery()
        versions = [F.lit(COMMERCIAL), F.lit(FINANCIAL)]
        ways = (
            F.when(routing.is_orphan(), F.array(F.lit(ORPHANS)))
            .when(is_further_term(), F.array(F.lit(FINANCIAL)))
            .when(held, F.array(*versions, F.lit(SUSPICIOUS)))
            .otherwise(F.array(*versions))
        )
        split = costed.withColumns({"outcome": F.explode(ways), "commercial_margin_pct": F.col("net_margin_pct")})
        is_financial = F.col("outcome") == FINANCIAL
        measured = routing.add_version_measures(split, is_financial)
        is_version = F.col("outcome").isin(*FORMULA_VERSIONS)
        kept = F.when(routing.within_bounds("net_margin_pct", self.policy), F.lit("net_margin_fact"))
        return measured.withColumns(
            {
                "formula_version": F.when(is_version, F.col("outcome")),
                "quarantine_reason": F.when(F.col("outcome") == SUSPICIOUS, F.col("quarantine_reason")),
                "relation": F.when(is_version, kept).otherwise(F.col("outcome")),
            }
        )

    # -- access by name ------------------------------------------------------

    def relation(self, name: str) -> DataFrame:
        if name not in RELATION_NAMES:
            raise KeyError(f"unknown relation {name!r}; known: {', '.join(RELATION_NAMES)}")
        return getattr(self, name)

    def relations(self) -> dict[str, DataFrame]:
        return {name: self.relation(name) for name in RELATION_NAMES}


def build(feeds: RawFeeds, policy: Policy = DEFAULT_POLICY) -> NetMarginBuild:
    return NetMarginBuild(feeds, policy)
