"""Sketch-based approximations of the most expensive statistics, for inputs too large to scan repeatedly.

Counts, sums and standard deviations remain exact. Only percentiles and distinct counts are estimated,
each from a bounded-size sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidsieve.config import DEFAULTS, Settings
from bidsieve.functions.amounts import total
from bidsieve.functions.dates import month_index, year_month
from bidsieve.functions.rules import competition, concentration, price
from bidsieve.operators.percentiles import estimated_percentiles
from bidsieve.operators.profiles import QUARTILES, filter_known_method
from bidsieve.plans.market import method_lookup
from bidsieve.schema import AMOUNT, CUSTOMER, DATE, METHOD, PROVIDER

# HyperLogLog with 2**14 buckets: a standard error of 0.8%, and near-exact for small sets.
_HLL_BITS = 14


def price_cutoffs(
    contracts: DataFrame, percents: Sequence[int] = (*range(10, 100, 10), 99)
) -> DataFrame:
    """Return one row per percentile with the estimated contract value as ``cutoff``."""
    estimates = estimated_percentiles(contracts, AMOUNT, percents).filter(
        "value_count > 0"
    )
    stack_args = ", ".join(
        f"{percent}, value_count, p{percent}" for percent in percents
    )
    return estimates.selectExpr(
        f"stack({len(percents)}, {stack_args}) AS (percent, contracts, cutoff)"
    )


def method_price_stats(
    contracts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each method's estimated quartiles and upper fence, and the exact count of contracts above it."""
    known_method_df = filter_known_method(contracts)
    estimates = estimated_percentiles(known_method_df, AMOUNT, QUARTILES, [METHOD])
    fences = estimates.withColumnRenamed("value_count", "method_contracts").withColumn(
        "upper_fence", price.upper_fence(settings.price)
    )
    outlier_count = F.count_if(F.col(AMOUNT) > F.col("upper_fence")).alias(
        "above_fence"
    )
    return (
        method_lookup(fences)(known_method_df)
        .groupBy(*fences.columns)
        .agg(outlier_count)
    )


def _estimate_distinct_count(sketch: Column, row_count: Column) -> Column:
    return F.least(F.hll_sketch_estimate(sketch), row_count)


def method_competition(
    contracts: DataFrame, months: int = 12, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct providers per contract over a trailing window, for each method and month.

    One sketch is built per month and merged across the window, so contracts are not reread for each window.
    """
    date = F.col(DATE)
    monthly = (
        filter_known_method(contracts)
        .groupBy(METHOD, month_index(date).alias("month"))
        .agg(
            year_month(F.min(date)).alias("year_month"),
            F.count("*").alias("rows"),
            F.hll_sketch_agg(PROVIDER, _HLL_BITS).alias("sketch"),
        )
    )
    trailing_window = (
        Window.partitionBy(METHOD).orderBy("month").rangeBetween(1 - months, 0)
    )
    contract_count = F.sum("rows").over(trailing_window)
    provider_count = _estimate_distinct_count(
        F.hll_union_agg("sketch").over(trailing_window), contract_count
    )
    return monthly.select(
        METHOD,
        "year_month",
        contract_count.alias("method_contracts"),
        provider_count.alias("method_unique_providers"),
        (provider_count / contract_count).alias("method_competition_ratio"),
    ).withColumn("thin_method", competition.thin_method(settings.competition))


def partner_counts(contracts: DataFrame) -> DataFrame:
    """Return the contract count and estimated distinct partner count for each customer and provider."""

    def count_partners(
        party_type: str, party_column: str, partner_column: str
    ) -> DataFrame:
        # Hash partner IDs first, because the sketch would skip an empty ID.
        sketch = F.hll_sketch_agg(F.xxhash64(partner_column), _HLL_BITS)
        counts = contracts.groupBy(party_column).agg(
            F.count("*").alias("contracts"),
            _estimate_distinct_count(sketch, F.count("*")).alias("partners"),
        )
        return counts.select(
            F.lit(party_type).alias("party_type"),
            F.col(party_column).cast("string").alias("party_id"),
            "contracts",
            "partners",
        )

    return count_partners("customer", CUSTOMER, PROVIDER).unionByName(
        count_partners("provider", PROVIDER, CUSTOMER)
    )


def dominant_providers(
    contracts: DataFrame, share: float = 0.01, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return providers with at least ``share`` of the total market value, in a single scan.

    Partial aggregation is cheaper here than any sketch, so the shares are exact. The market total
    reuses the shuffle that computes the provider totals.
    """
    provider_totals = contracts.groupBy(PROVIDER).agg(
        total(F.col(AMOUNT)).alias("value")
    )
    market_share = F.least(
        F.col("value") / provider_totals.agg(total(F.col("value"))).scalar(), F.lit(1.0)
    )
    is_dominant = concentration.market_dominance(settings.concentration)
    return (
        provider_totals.select(PROVIDER, market_share.alias("provider_market_share"))
        .filter(F.col("provider_market_share") >= share)
        .withColumn("market_dominance", is_dominant)
    )
