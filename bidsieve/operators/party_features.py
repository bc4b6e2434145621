"""Add provider, customer and pair profile features to each contract.

The contracts are shuffled by provider and then by customer, and window functions compute the features
within those partitions. Rows of a hot party or pair are salted instead, and get their features from
:mod:`bidsieve.operators.profiles`, which aggregates groups of any size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bidsieve.functions.amounts import sample_stddev, total
from bidsieve.functions.dates import full_days_between
from bidsieve.operators import profiles
from bidsieve.operators.key_filter import KeyFilter, detect_hot_keys
from bidsieve.operators.lookup import build_lookup
from bidsieve.operators.sizing import get_sort_partition_count
from bidsieve.schema import AMOUNT, CUSTOMER, DATE, METHOD, PAIR, PROVIDER, Scope
from bidsieve.session import HOT_KEY_ROWS, run_concurrently
from bidsieve.sources.scratch import materialize


class _HotProfiles:
    """A possibly empty profile lookup for the hot keys of one entity type, whose columns start with ``prefix``."""

    def __init__(self, profile: DataFrame | None, keys: list[str], prefix: str) -> None:
        self._name, self._lookup = f"_hot_{prefix}", None
        self.is_hot = F.lit(False)
        if profile is not None:
            row_count = F.col(f"{prefix}_contracts")
            features = F.struct(*profile.drop(*keys).columns)
            hot_profiles = profile.filter(
                row_count > HOT_KEY_ROWS.of(profile.sparkSession)
            )
            lookup_table = hot_profiles.select(
                *keys, row_count.alias("_rows"), features.alias(self._name)
            )
            self._lookup = build_lookup(lookup_table, keys, "_rows")
            self.is_hot = F.col(self._name).isNotNull()

    def mark(self, df: DataFrame) -> DataFrame:
        """Join the profile struct column that ``is_hot`` and :meth:`settle` depend on."""
        return self._lookup(df).drop("_rows") if self._lookup else df

    def settle(self, df: DataFrame, features: dict[str, Column]) -> DataFrame:
        """Add ``features`` to the output of :meth:`mark`, using the precomputed profile values for hot keys."""
        if self._lookup:
            profile = F.col(self._name)
            features = {
                name: F.when(self.is_hot, profile[name]).otherwise(expr)
                for name, expr in features.items()
            }
        return df.withColumns(features).drop(self._name)


def with_party_features(contracts: DataFrame, scope: Scope = ()) -> DataFrame:
    """Add provider, customer and pair features to valid contracts."""
    spark = contracts.sparkSession
    row_count, (provider_filter, customer_filter) = detect_hot_keys(
        contracts, [*scope, PROVIDER], [*scope, CUSTOMER]
    )
    hot_rows = _materialize_hot_rows(
        contracts.select(*scope, *PAIR, METHOD, AMOUNT, DATE),
        provider_filter,
        customer_filter,
    )

    def build_hot_profiles(
        hot_filter: KeyFilter | None, profile_fn: Callable, prefix: str, *keys: str
    ) -> _HotProfiles:
        profile = (
            profile_fn(hot_filter.matching(hot_rows), scope) if hot_filter else None
        )
        return _HotProfiles(profile, [*scope, *keys], prefix)

    hot_providers, hot_customers, hot_pairs = run_concurrently(
        spark,
        lambda: build_hot_profiles(
            provider_filter, profiles.provider_profile, "provider", PROVIDER
        ),
        lambda: build_hot_profiles(
            customer_filter, profiles.customer_profile, "customer", CUSTOMER
        ),
        lambda: build_hot_profiles(
            provider_filter and customer_filter, profiles.pair_profile, "cp", *PAIR
        ),
    )
    num_partitions = get_sort_partition_count(spark, row_count)
    row_hash = F.hash(*contracts.columns)
    provider_keys, customer_keys = (
        [party_col, *scope, "_salt"] for party_col in (PROVIDER, CUSTOMER)
    )

    df = hot_providers.mark(contracts).withColumn(
        "_salt", F.when(hot_providers.is_hot, row_hash)
    )
    df = _with_provider_features(
        df.repartition(num_partitions, *provider_keys), provider_keys, hot_providers
    )
    salt = F.when(hot_pairs.is_hot, row_hash).when(
        hot_customers.is_hot, F.hash(PROVIDER)
    )
    df = hot_pairs.mark(hot_customers.mark(df)).withColumn("_salt", salt)
    df = _with_customer_features(
        df.repartition(num_partitions, *customer_keys), customer_keys, hot_customers
    )
    return _with_pair_features(df, [*customer_keys, PROVIDER], hot_pairs).drop(
        "_salt", "_trade_value"
    )


def _materialize_hot_rows(
    contracts: DataFrame,
    provider_filter: KeyFilter | None,
    customer_filter: KeyFilter | None,
) -> DataFrame | None:
    if provider_filter and customer_filter:
        return materialize(
            provider_filter.matching_or(
                customer_filter.marked(contracts, "_buys"), F.col("_buys")
            )
        )
    hot_filter = provider_filter or customer_filter
    return materialize(hot_filter.matching(contracts)) if hot_filter else None


def _with_pair_method_value(
    df: DataFrame, keys: list[str], counterparty_col: str
) -> DataFrame:
    """Add the subtotal of each pair and method to one of its rows, so that sums round as they do in the profiles."""
    window = Window.partitionBy(*keys, METHOD, counterparty_col).orderBy(AMOUNT)
    subtotal = total(
        F.col(AMOUNT),
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )
    return df.withColumn(
        "_trade_value", F.when(F.row_number().over(window) == 1, subtotal)
    )


def _window_totals(prefix: str, window: WindowSpec) -> dict[str, Column]:
    count, min_amount, max_amount = (
        agg_fn(AMOUNT).over(window) for agg_fn in (F.count, F.min, F.max)
    )
    total_value = total(F.col("_trade_value"), window)
    return {
        f"{prefix}_contracts": count,
        f"{prefix}_total_value": total_value,
        f"{prefix}_avg_value": F.when(min_amount == max_amount, min_amount).otherwise(
            total_value / count
        ),
    }


def _with_ranks(df: DataFrame, window: WindowSpec, counterparty_col: str) -> DataFrame:
    """Add the ranks used for distinct counts and medians.

    ``_partner`` is the counterparty's dense rank, and ``_from_middle`` is twice the offset of the
    amount's rank from the median position.
    """
    by_amount = window.orderBy(AMOUNT)
    row_count = F.count("*").over(
        by_amount.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked = df.withColumn(
        "_from_middle", 2 * F.row_number().over(by_amount) - row_count - 1
    )
    return ranked.withColumn(
        "_partner", F.dense_rank().over(window.orderBy(counterparty_col)).cast("long")
    )


def _median(window: WindowSpec) -> Column:
    middle_amount = F.when(F.abs("_from_middle") <= 1, F.col(AMOUNT))
    lower = F.min(middle_amount).over(window)
    upper = F.max(middle_amount).over(window)
    return lower + (upper - lower) * 0.5


def _with_provider_features(
    df: DataFrame, keys: list[str], hot_profiles: _HotProfiles
) -> DataFrame:
    window = Window.partitionBy(*keys)
    df = _with_pair_method_value(df, keys, CUSTOMER)
    with_method_counts = df.withColumn(
        "_uses", F.count("*").over(Window.partitionBy(*keys, METHOD))
    )
    method_sort_key = F.when(
        F.col(METHOD).isNotNull(), F.struct(-F.col("_uses"), METHOD)
    )
    features = _window_totals("provider", window) | {
        "provider_std_value": sample_stddev(F.col(AMOUNT), window),
        "provider_median_value": _median(window),
        "provider_unique_customers": F.max("_partner").over(window),
        "provider_common_method": F.coalesce(
            F.min(method_sort_key).over(window)[METHOD], F.lit(0)
        ),
    }
    enriched = hot_profiles.settle(
        _with_ranks(with_method_counts, window, CUSTOMER), features
    )
    return enriched.drop("_uses", "_partner", "_from_middle", "_trade_value")


def _with_customer_features(
    df: DataFrame, keys: list[str], hot_profiles: _HotProfiles
) -> DataFrame:
    window = Window.partitionBy(*keys)
    df = _with_pair_method_value(df, keys, PROVIDER)
    ranked = df.withColumn("_method", F.dense_rank().over(window.orderBy(METHOD)))
    has_null_method = F.max(F.col(METHOD).isNull().cast("long")).over(window)
    features = _window_totals("customer", window) | {
        "customer_median_value": _median(window),
        "customer_unique_providers": F.max("_partner").over(window),
        "customer_unique_methods": F.max("_method").over(window) - has_null_method,
    }
    enriched = hot_profiles.settle(_with_ranks(ranked, window, PROVIDER), features)
    return enriched.drop("_method", "_partner", "_from_middle")


def _with_pair_features(
    df: DataFrame, keys: list[str], hot_profiles: _HotProfiles
) -> DataFrame:
    window = Window.partitionBy(*keys)
    first = F.min(DATE).over(window)
    last = F.max(DATE).over(window)
    date_features = {
        "cp_first_date": first,
        "cp_last_date": last,
        "cp_duration_days": full_days_between(first, last),
    }
    return hot_profiles.settle(df, _window_totals("cp", window) | date_features)
