"""Enrich each contract with its pair, customer and provider statistics in one shuffle.

Contracts are partitioned by customer, and window functions compute the pair and customer statistics.
A single pre-aggregation scan provides the rest:

* each provider's totals and the partitions that will hold its contracts, so the totals are replicated
  only to those partitions;
* the *skewed* customers, which may be too large for one task or have a dense pair. Their contracts are
  split off and processed per pair by :mod:`bidsieve.operators.pair_history`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bidsieve.config import ForestSettings, Settings
from bidsieve.functions.amounts import mean, total
from bidsieve.functions.dates import full_days_between
from bidsieve.functions.rules.competition import high_win_rate
from bidsieve.functions.rules.concentration import captive_provider, market_dominance
from bidsieve.model.forest import in_training_pool
from bidsieve.operators import pair_history
from bidsieve.operators.cutoffs import Cutoffs, explode_by_cutoff
from bidsieve.operators.key_filter import KeyFilter, hash_bucket
from bidsieve.operators.lookup import Transform, build_lookup, build_stored_lookup
from bidsieve.operators.profiles import aggregate_customer_totals, rollup_aggregates
from bidsieve.operators.sizing import get_sort_partition_count
from bidsieve.plans import market
from bidsieve.schema import AMOUNT, CUSTOMER, DATE, METHOD, PAIR, PROVIDER, Scope
from bidsieve.session import HOT_KEY_ROWS, run_concurrently
from bidsieve.sources.scratch import materialize

# Pairs are counted in hash buckets (cells), sized so the mean cell holds this fraction of the skew threshold.
_CELL_FILL = 0.04
_MIN_HASH_SLOTS = 1024

# A provider's partition count is a lower bound on its customer count, but only useful with enough partitions.
_MIN_TASKS = 8


class RelationshipStats(NamedTuple):
    """The enriched contracts, and the forests' training pools with customer and provider means.

    ``provider_unique_customers`` is populated only for potentially captive providers. Without forests,
    all provider statistics are null for providers that cannot trigger any rule.
    """

    rows: DataFrame
    training: DataFrame | None


def compute_relationship_stats(
    contracts: DataFrame,
    method_totals: DataFrame,
    settings: Settings,
    scope: Scope = (),
    cutoffs: Cutoffs = (),
    forests: Sequence[ForestSettings] = (),
) -> RelationshipStats:
    """Eagerly compute relationship statistics for valid contracts, given materialized per-method totals."""
    plan = _RelationshipStatsPlan(
        method_totals, settings, scope, cutoffs, for_model=bool(forests)
    )
    pool_conditions = [
        in_training_pool(forest, F.lit(plan.rows)) for forest in forests if not scope
    ]
    pre_aggregates = plan.tallies(contracts, with_customers=bool(pool_conditions))
    providers, skew_filter = run_concurrently(
        contracts.sparkSession,
        lambda: plan.providers(pre_aggregates),
        lambda: plan.crowded_customers(pre_aggregates),
    )

    captive_filter = KeyFilter(
        providers.filter("_maybe_captive"), [*plan.apart, PROVIDER]
    )
    flagged = captive_filter.marked(contracts, "_maybe_captive")
    subset_condition = reduce(or_, pool_conditions, F.col("_maybe_captive"))
    selected = (
        skew_filter.matching_or(flagged, subset_condition)
        if skew_filter
        else flagged.filter(subset_condition)
    )
    subset = materialize(selected.select(*contracts.columns))

    with_customer_count = plan.clientele_lookup(captive_filter.matching(subset))
    providers = providers.drop("_maybe_captive")
    df = plan.by_customer(
        skew_filter.others(contracts) if skew_filter else contracts,
        with_customer_count(providers),
    )
    training_df = None
    if skew_filter or pool_conditions:
        with_provider = build_stored_lookup(
            providers.drop("_tasks"), [*scope, PROVIDER], "provider_contracts"
        )
        if skew_filter:
            skewed = plan.by_pair(
                skew_filter.matching(subset),
                lambda pairs: with_customer_count(with_provider(pairs)),
            )
            df = df.union(skewed.select(*df.columns))
        if pool_conditions:
            training_df = with_provider(_customer_mean_lookup(pre_aggregates)(subset))
    return RelationshipStats(df.withColumns(market.customer_shares()), training_df)


def _customer_mean_lookup(pre_aggregates: DataFrame) -> Transform:
    means = pre_aggregates.filter(F.col(CUSTOMER).isNotNull()).selectExpr(
        CUSTOMER,
        "cp_contracts AS customer_contracts",
        "IF(cp_min_value = cp_max_value, cp_min_value, cp_total_value / cp_contracts) AS customer_avg_value",
    )
    return build_stored_lookup(means, [CUSTOMER], "customer_contracts")


class _RelationshipStatsPlan:
    """The steps of :func:`compute_relationship_stats`, with partition and hash slot counts sized to the input."""

    def __init__(
        self,
        method_totals: DataFrame,
        settings: Settings,
        scope: Scope,
        cutoffs: Cutoffs,
        for_model: bool,
    ) -> None:
        spark = method_totals.sparkSession
        self.methods = method_totals
        self.settings = settings
        self.for_model = for_model
        self.scope, self.cutoffs = list(scope), cutoffs
        # All cutoff snapshots share the same partitioning, so each contract is shuffled only once.
        self.apart = [] if cutoffs else self.scope

        row_counts = method_totals.groupBy(*(scope if cutoffs else ())).agg(
            F.sum("method_contracts").alias("rows")
        )
        self.rows, num_contracts = row_counts.agg(
            F.zeroifnull(F.sum("rows")), F.zeroifnull(F.max("rows"))
        ).first()
        self.tasks = max(_MIN_TASKS, get_sort_partition_count(spark, self.rows))
        self.task = F.pmod(F.hash(*self.apart, CUSTOMER), F.lit(self.tasks))

        # Limit the cells per slot so that a hot customer, like a dense pair, must overflow at least one cell.
        hot_key_threshold = HOT_KEY_ROWS.of(spark)
        self.cell_rows = min(
            hot_key_threshold, pair_history.get_dense_pair_row_threshold(spark)
        )
        self.cells = hot_key_threshold // max(self.cell_rows, 1)
        self.slots = max(
            _MIN_HASH_SLOTS, int(num_contracts / (hot_key_threshold * _CELL_FILL))
        )

    def tallies(self, contracts: DataFrame, with_customers: bool) -> DataFrame:
        """Materialize totals per provider and 64-partition block, per overflowing cell and optionally per customer."""
        amount = F.col(AMOUNT)
        provider_cols = {
            name: F.col(name) for name in (*self.scope, PROVIDER, AMOUNT)
        } | {
            "_place": F.shiftright(self.task, 6).cast("long"),
            "_bits": F.call_function("shiftleft", F.lit(1).cast("long"), self.task),
        }
        agg_exprs = {
            "cp_contracts": F.count("*"),
            "cp_total_value": total(amount),
            "_bits": F.bit_or("_bits"),
        }
        if self.for_model:
            agg_exprs |= {"cp_min_value": F.min(amount), "cp_max_value": F.max(amount)}
        else:
            contracts = build_stored_lookup(
                self.methods, [*self.scope, METHOD], "method_contracts"
            )(contracts)
            provider_cols["method_contracts"] = F.col("method_contracts")
            agg_exprs["method_contracts"] = F.min("method_contracts")

        cell_id = hash_bucket(
            [*self.apart, CUSTOMER], self.slots
        ) * self.cells + hash_bucket([PROVIDER], self.cells)
        projections = [
            provider_cols,
            {"_place": cell_id, CUSTOMER: F.lit(None).cast("string")},
        ]
        if with_customers:
            projections.append({CUSTOMER: F.col(CUSTOMER), AMOUNT: amount})
        col_names = [*provider_cols, CUSTOMER]
        values = (
            projection.get(name, F.lit(None))
            for projection in projections
            for name in col_names
        )
        stacked = contracts.select(
            F.stack(F.lit(len(projections)), *values).alias(*col_names)
        )
        totals = stacked.groupBy(*self.scope, *PAIR, "_place").agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        is_party = F.col(PROVIDER).isNotNull() | F.col(CUSTOMER).isNotNull()
        return materialize(
            totals.filter(is_party | (F.col("cp_contracts") > self.cell_rows))
        )

    def crowded_customers(self, pre_aggregates: DataFrame) -> KeyFilter | None:
        """Return a filter for customers whose hash slot has an overflowing cell, or None if there are none."""
        hot_cells = pre_aggregates.filter(
            F.col(PROVIDER).isNull() & F.col(CUSTOMER).isNull()
        )
        if not hot_cells.count():
            return None
        return KeyFilter(
            hot_cells,
            [*self.apart, CUSTOMER],
            self.slots,
            F.expr(f"_place DIV {self.cells}"),
        )

    def providers(self, pre_aggregates: DataFrame) -> DataFrame:
        """Materialize provider statistics with partition bitmaps (``_tasks``) and a ``_maybe_captive`` flag."""
        keys = [PROVIDER, *self.scope]
        rules = self.settings.concentration
        partial_totals = pre_aggregates.filter(F.col(PROVIDER).isNotNull())
        market_totals = market.roll_up_market_totals(
            explode_by_cutoff(partial_totals, self.cutoffs), self.scope
        )
        count = F.sum("cp_contracts")
        value = total(F.col("cp_total_value"))
        min_method_contracts = F.min("method_contracts").alias("method_contracts")
        if self.cutoffs:
            snapshots = explode_by_cutoff(
                partial_totals.repartition(self.tasks, PROVIDER), self.cutoffs
            )
            partial_totals = snapshots.groupBy(*keys, "_place").agg(
                count.alias("cp_contracts"),
                value.alias("cp_total_value"),
                F.bit_or("_bits").alias("_bits"),
                min_method_contracts,
            )
        rule_aggs = [
            count.alias("provider_contracts"),
            value.alias("provider_total_value"),
            min_method_contracts,
        ]
        totals = partial_totals.groupBy(*keys).agg(
            *(rollup_aggregates("provider") if self.for_model else rule_aggs),
            F.collect_list(F.struct("_place", "_bits")).alias("_tasks"),
            # A lower bound: partitions hold disjoint sets of customers.
            F.sum(F.bit_count("_bits")).alias("provider_unique_customers"),
        )
        providers = market.with_market_share(totals, market_totals, self.scope)
        if not self.for_model:
            maybe_high_win_rate = high_win_rate(self.settings.competition)
            providers = providers.filter(
                captive_provider(rules) | market_dominance(rules) | maybe_high_win_rate
            )
        drop_cols = (
            "provider_unique_customers",
            "provider_total_value",
            "method_contracts",
        )
        return materialize(
            providers.withColumn("_maybe_captive", captive_provider(rules)).drop(
                *drop_cols
            )
        )

    def clientele_lookup(self, contracts: DataFrame) -> Transform:
        """Build a ``provider_unique_customers`` lookup. Requires all contracts of each provider in the input."""
        keys = [*self.scope, PROVIDER]
        by_provider = explode_by_cutoff(contracts, self.cutoffs).groupBy(*keys)
        customer_count = F.count_distinct(CUSTOMER).alias("provider_unique_customers")
        with_counts = build_lookup(
            by_provider.agg(customer_count, F.count("*").alias("_rows")), keys, "_rows"
        )
        return lambda df: with_counts(df).drop("_rows")

    def by_customer(self, contracts: DataFrame, providers: DataFrame) -> DataFrame:
        """Enrich the contracts of non-skewed customers using window functions and a co-partitioned join."""
        amount = F.col(AMOUNT)
        customer_keys = [CUSTOMER, *self.scope, "_task"]

        def build_pair_aggs(pair_window: WindowSpec) -> dict[str, Column]:
            return {
                "cp_contracts": F.count("*").over(pair_window),
                "cp_total_value": total(amount, pair_window),
                "cp_duration_days": full_days_between(
                    F.min(DATE).over(pair_window), F.max(DATE).over(pair_window)
                ),
            }

        partitioned = contracts.withColumn("_task", self.task).repartitionById(
            self.tasks, "_task"
        )
        history = pair_history.compute_history_with_windows(
            explode_by_cutoff(partitioned, self.cutoffs),
            [*customer_keys, PROVIDER],
            self.settings.splitting,
            build_pair_aggs,
        )
        customer_window = Window.partitionBy(*customer_keys)
        is_first_in_pair = F.col("sequence_no") == 1
        enriched = pair_history.with_days_since_last(history).withColumns(
            {
                "customer_contracts": F.count("*").over(customer_window),
                "customer_total_value": total(
                    F.when(is_first_in_pair, F.col("cp_total_value")), customer_window
                ),
                "customer_avg_value": mean(amount, customer_window),
                "customer_unique_providers": F.count_if(is_first_in_pair).over(
                    customer_window
                ),
            }
        )
        replicated_providers = (
            providers.select("*", F.inline("_tasks"))
            .withColumn("_bit", F.explode(F.lit(list(range(min(self.tasks, 64))))))
            .filter("getbit(_bits, _bit) = 1")
            .select(
                *providers.drop("_tasks").columns,
                F.expr("int(_place * 64 + _bit) AS _task"),
            )
            .repartitionById(self.tasks, "_task")
        )
        joined = enriched.join(
            replicated_providers.hint("shuffle_hash"),
            ["_task", *self.scope, PROVIDER],
            "left",
        )
        return joined.drop("_task", "sequence_no")

    def by_pair(self, contracts: DataFrame, with_provider: Transform) -> DataFrame:
        """Enrich contracts per pair, regardless of skew. Requires all contracts of each customer in the input."""
        exploded = explode_by_cutoff(contracts, self.cutoffs)
        rules = self.settings.splitting
        pairs = market.materialize_pair_totals(exploded, self.scope)
        with_customer, dense_rows = run_concurrently(
            contracts.sparkSession,
            lambda: market.customer_lookup(
                aggregate_customer_totals(pairs, self.scope), self.scope
            ),
            lambda: pair_history.materialize_dense_rows(
                exploded, pairs, rules, self.scope
            ),
        )
        return pair_history.build_pair_history(
            exploded,
            pairs,
            dense_rows,
            rules,
            self.scope,
            describe=lambda df: with_provider(with_customer(df)),
        )
