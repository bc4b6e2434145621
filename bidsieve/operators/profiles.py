"""Aggregate statistics per pair, customer, provider or purchasing method.

All aggregations, including distinct counts, are partially computed before the shuffle, so even a party
with a third of all contracts causes no skew. The ``*_totals`` functions roll up the pair table and
provide what scoring needs. The ``*_profile`` functions add the more expensive statistics, mostly from
the pair-method totals, a materialized table with one row per pair and method.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsieve.config import DEFAULTS, PriceRules
from bidsieve.functions.amounts import mean, sample_stddev, total
from bidsieve.functions.dates import estimate_active_days, full_days_between
from bidsieve.functions.rules.price import upper_fence
from bidsieve.operators.cutoffs import CUTOFF, Cutoffs, explode_by_cutoff
from bidsieve.operators.percentiles import Percentiles, exact_percentiles
from bidsieve.schema import AMOUNT, CUSTOMER, DATE, METHOD, PAIR, PROVIDER, Scope
from bidsieve.session import run_concurrently
from bidsieve.sources.scratch import materialize

QUARTILES = (25, 50, 75)

PROVIDER_FEATURES = (
    "provider_contracts",
    "provider_total_value",
    "provider_avg_value",
    "provider_std_value",
    "provider_median_value",
    "provider_unique_customers",
    "provider_common_method",
)
CUSTOMER_FEATURES = (
    "customer_contracts",
    "customer_total_value",
    "customer_avg_value",
    "customer_median_value",
    "customer_unique_providers",
    "customer_unique_methods",
)
PAIR_FEATURES = (
    "cp_contracts",
    "cp_total_value",
    "cp_avg_value",
    "cp_first_date",
    "cp_last_date",
    "cp_duration_days",
)
METHOD_FEATURES = (
    "method_contracts",
    "method_unique_providers",
    "method_avg_value",
    "method_std_value",
    "method_competition_ratio",
)


def aggregate_pair_totals(contracts: DataFrame, scope: Scope = ()) -> DataFrame:
    """Compute the pair profile plus the columns needed to roll up exact means and detect dense pairs."""
    amount = F.col(AMOUNT)
    first_date = F.min(DATE)
    last_date = F.max(DATE)
    return contracts.groupBy(*scope, *PAIR).agg(
        F.count("*").alias("cp_contracts"),
        total(amount).alias("cp_total_value"),
        mean(amount).alias("cp_avg_value"),
        first_date.alias("cp_first_date"),
        last_date.alias("cp_last_date"),
        full_days_between(first_date, last_date).alias("cp_duration_days"),
        F.min(amount).alias("cp_min_value"),
        F.max(amount).alias("cp_max_value"),
        estimate_active_days(F.col(DATE)).alias("cp_busy_days"),
    )


def pair_profile(contracts: DataFrame, scope: Scope = ()) -> DataFrame:
    """Return the contract count, value and duration of each customer-provider pair."""
    return aggregate_pair_totals(contracts, scope).select(*scope, *PAIR, *PAIR_FEATURES)


def rollup_aggregates(prefix: str) -> list[Column]:
    """Return expressions that roll up :func:`aggregate_pair_totals` into contract count, total and mean."""
    contract_count = F.sum("cp_contracts")
    total_value = total(F.col("cp_total_value"))
    min_value = F.min("cp_min_value")
    avg_value = F.when(min_value == F.max("cp_max_value"), min_value).otherwise(
        total_value / contract_count
    )
    return [
        contract_count.alias(f"{prefix}_contracts"),
        total_value.alias(f"{prefix}_total_value"),
        avg_value.alias(f"{prefix}_avg_value"),
    ]


def aggregate_customer_totals(pair_totals: DataFrame, scope: Scope = ()) -> DataFrame:
    """Roll up :func:`aggregate_pair_totals` into contract count, total, mean and provider count per customer."""
    provider_count = F.count("*").alias("customer_unique_providers")
    return pair_totals.groupBy(*scope, CUSTOMER).agg(
        *rollup_aggregates("customer"), provider_count
    )


def aggregate_provider_totals(pair_totals: DataFrame, scope: Scope = ()) -> DataFrame:
    """Roll up :func:`aggregate_pair_totals` into contract count, total, mean and customer count per provider."""
    customer_count = F.count("*").alias("provider_unique_customers")
    return pair_totals.groupBy(*scope, PROVIDER).agg(
        *rollup_aggregates("provider"), customer_count
    )


def materialize_pair_method_totals(
    contracts: DataFrame, scope: Scope = ()
) -> DataFrame:
    """Materialize :func:`aggregate_pair_totals` per pair and method, including the null method."""
    totals = aggregate_pair_totals(contracts, [*scope, METHOD])
    return materialize(totals.drop("cp_avg_value", "cp_duration_days", "cp_busy_days"))


def _with_median(
    contracts: DataFrame,
    keys: list[str],
    output_column: str,
    build_profile: Callable[[], DataFrame],
) -> DataFrame:
    profile, medians = run_concurrently(
        contracts.sparkSession,
        build_profile,
        lambda: exact_percentiles(contracts, AMOUNT, [50], keys),
    )
    return profile.join(medians, keys).withColumnRenamed("p50", output_column)


def provider_profile(contracts: DataFrame, scope: Scope = ()) -> DataFrame:
    """Return each provider's contract count, value statistics, customer count and most common method."""
    return _with_median(
        contracts,
        [*scope, PROVIDER],
        "provider_median_value",
        lambda: aggregate_provider_stats(
            contracts, materialize_pair_method_totals(contracts, scope), scope
        ),
    ).select(*scope, PROVIDER, *PROVIDER_FEATURES)


def aggregate_provider_stats(
    contracts: DataFrame, pair_method_totals: DataFrame, scope: Scope
) -> DataFrame:
    """Compute :func:`provider_profile` without the median.

    The standard deviation is computed directly from the contracts for precision. Ties for the most
    common method go to the smallest value, and it defaults to 0 if every method is null.
    """
    keys = [*scope, PROVIDER]
    stddevs = contracts.groupBy(*keys).agg(
        sample_stddev(F.col(AMOUNT)).alias("provider_std_value")
    )
    customer_count = F.count_distinct(CUSTOMER).alias("provider_unique_customers")
    totals = pair_method_totals.groupBy(*keys).agg(
        *rollup_aggregates("provider"), customer_count
    )
    method_counts = pair_method_totals.groupBy(*keys, METHOD).agg(
        F.sum("cp_contracts").alias("uses")
    )
    sort_key = F.when(F.col(METHOD).isNotNull(), F.struct(-F.col("uses"), METHOD))
    common_methods = method_counts.groupBy(*keys).agg(
        F.zeroifnull(F.min(sort_key)[METHOD]).alias("provider_common_method")
    )
    return totals.join(stddevs, keys).join(common_methods, keys)


def customer_profile(contracts: DataFrame, scope: Scope = ()) -> DataFrame:
    """Return each customer's contract count, spending statistics, and distinct provider and method counts."""
    return _with_median(
        contracts,
        [*scope, CUSTOMER],
        "customer_median_value",
        lambda: aggregate_customer_stats(
            materialize_pair_method_totals(contracts, scope), scope
        ),
    ).select(*scope, CUSTOMER, *CUSTOMER_FEATURES)


def aggregate_customer_stats(pair_method_totals: DataFrame, scope: Scope) -> DataFrame:
    """Compute :func:`customer_profile` without the median, from :func:`materialize_pair_method_totals`."""
    keys = [*scope, CUSTOMER]
    provider_count = F.count_distinct(PROVIDER).alias("customer_unique_providers")
    totals = pair_method_totals.groupBy(*keys).agg(
        *rollup_aggregates("customer"), provider_count
    )
    # Aggregate separately: two distinct counts in one aggregation would triple the rows before the shuffle.
    method_counts = pair_method_totals.groupBy(*keys).agg(
        F.count_distinct(METHOD).alias("customer_unique_methods")
    )
    return totals.join(method_counts, keys)


def filter_known_method(contracts: DataFrame) -> DataFrame:
    """Drop contracts with a null method, which are excluded from per-method statistics."""
    return contracts.filter(F.col(METHOD).isNotNull())


def method_profile(contracts: DataFrame, scope: Scope = ()) -> DataFrame:
    """Return each method's contract count, provider count, value statistics and providers per contract."""
    return aggregate_method_totals(filter_known_method(contracts), scope)


def aggregate_method_totals(
    contracts: DataFrame, scope: Scope = (), cutoffs: Cutoffs = ()
) -> DataFrame:
    """Compute :func:`method_profile`, including a row for contracts with a null method.

    Providers and amounts go in separate rows to avoid shuffling partial sums with each distinct provider.
    """
    if cutoffs:
        first_cutoffs = contracts.groupBy(METHOD, PROVIDER).agg(
            F.min(CUTOFF).alias(CUTOFF)
        )
        combined = first_cutoffs.unionByName(
            contracts.select(CUTOFF, METHOD, AMOUNT), allowMissingColumns=True
        )
        df = explode_by_cutoff(combined, cutoffs)
        provider_count = F.count(PROVIDER)
    else:
        stack_sql = (
            f"stack(2, {PROVIDER}, NULL, NULL, {AMOUNT}) AS ({PROVIDER}, {AMOUNT})"
        )
        df = contracts.selectExpr(*scope, METHOD, stack_sql)
        provider_count = F.count_distinct(PROVIDER)
    amount = F.col(AMOUNT)
    contract_count = F.count(AMOUNT)
    return df.groupBy(*scope, METHOD).agg(
        contract_count.alias("method_contracts"),
        provider_count.alias("method_unique_providers"),
        mean(amount).alias("method_avg_value"),
        sample_stddev(amount).alias("method_std_value"),
        (provider_count / contract_count).alias("method_competition_ratio"),
    )


def method_benchmarks(
    contracts: DataFrame,
    scope: Scope = (),
    percentile_fn: Percentiles = exact_percentiles,
) -> DataFrame:
    """Return the method profile with the amount quartiles ``p25``, ``p50`` and ``p75``."""
    keys = [*scope, METHOD]
    quartiles = percentile_fn(filter_known_method(contracts), AMOUNT, QUARTILES, keys)
    return method_profile(contracts, scope).join(quartiles.drop("value_count"), keys)


def method_price_stats(
    contracts: DataFrame, rules: PriceRules = DEFAULTS.price, scope: Scope = ()
) -> DataFrame:
    """Return each method's mean, standard deviation, exact quartiles and upper fence for price outliers."""
    return method_benchmarks(contracts, scope).select(
        *scope,
        METHOD,
        F.col("method_avg_value").alias("mean_value"),
        F.col("method_std_value").alias("std_value"),
        "p25",
        "p50",
        "p75",
        (F.col("p75") - F.col("p25")).alias("iqr"),
        upper_fence(rules).alias("upper_fence"),
    )
