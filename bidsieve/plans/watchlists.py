"""Watchlists of parties, customer-provider pairs and splitting episodes to prioritise for audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidsieve.config import DEFAULTS, Settings
from bidsieve.functions.amounts import total, sum_where
from bidsieve.functions.dates import MICROS_PER_DAY, epoch_day, epoch_micros
from bidsieve.functions.risk import (
    HIGH_FACTOR_THRESHOLD,
    is_red,
    mean_score,
    round_score,
)
from bidsieve.functions.rules import competition, concentration
from bidsieve.operators.numbering import get_top_n, with_shared_rank
from bidsieve.plans.detectors import contract_splitting
from bidsieve.plans.market import PartyTotals
from bidsieve.plans.reports import risk_sort_order
from bidsieve.schema import AMOUNT, CUSTOMER, DATE, GREEN, PAIR, PROVIDER


def pair_concentration(
    contracts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each pair's unrounded ``supplier_concentration``, contract count and total value."""
    score = concentration.verdict(settings.concentration).score.alias(
        "supplier_concentration"
    )
    pairs = PartyTotals.of(contracts).relationships()
    return pairs.select(*PAIR, score, "cp_contracts", "cp_total_value")


def top_concentrated_pairs(
    contracts: DataFrame, limit: int = 10, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top pairs by rounded concentration, breaking ties by highest contract count."""
    score = F.col("supplier_concentration")
    pairs = pair_concentration(contracts, settings)
    rounded = pairs.withColumn("supplier_concentration", round_score(score))
    return get_top_n(
        rounded, [score.desc(), F.desc("cp_contracts"), *PAIR], limit, "pair_rank"
    )


def captive_providers(contracts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return providers with many contracts but few customers, and their top customer by contract count."""
    is_captive = concentration.captive_provider(settings.concentration)
    pairs = PartyTotals.of(contracts).relationships().filter(is_captive)
    top_customers = get_top_n(
        pairs, [F.desc("cp_contracts"), CUSTOMER], 1, "place", [PROVIDER]
    )
    return top_customers.select(
        PROVIDER,
        "provider_contracts",
        "provider_unique_customers",
        "provider_total_value",
        F.col(CUSTOMER).alias("main_customer_bin"),
        "provider_dependency",
        "provider_concentration",
    )


def limited_provider_customers(
    contracts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return customers with many contracts but few providers, and their share of single-source contracts."""
    pairs = contracts.groupBy(*PAIR).agg(
        F.count("*").alias("rows"),
        total(F.col(AMOUNT)).alias("value"),
        F.count_if(competition.single_source(settings.competition)).alias(
            "single_source"
        ),
    )
    top_provider = F.min(F.struct(-F.col("rows"), PROVIDER, "value"))
    customers = pairs.groupBy(CUSTOMER).agg(
        F.sum("rows").alias("customer_contracts"),
        F.count("*").alias("customer_unique_providers"),
        total(F.col("value")).alias("customer_total_value"),
        top_provider[PROVIDER].alias("main_provider_bin"),
        (top_provider["value"] / total(F.col("value"))).alias("value_concentration"),
        (F.sum("single_source") / F.sum("rows")).alias("single_source_share"),
    )
    return customers.filter(competition.limited_providers(settings.competition))


def splitting_episodes(
    contracts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize each pair's contracts flagged for splitting; a gap over ``band_days`` starts a new episode.

    Such a gap cannot occur within a time bucket of ``band_days``, so contracts are pre-aggregated per
    bucket. The gap-detection window then processes at most about a dozen rows per pair per year.
    """
    band_days = settings.splitting.band_days
    flagged = contract_splitting(contracts, settings).filter(
        F.col("contract_splitting") > HIGH_FACTOR_THRESHOLD
    )
    buckets = flagged.groupBy(*PAIR, F.floor(epoch_day(F.col(DATE)) / band_days)).agg(
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.count("*").alias("contracts"),
        total(F.col(AMOUNT)).alias("total_value"),
        F.max(AMOUNT).alias("largest_value"),
        F.max("contract_splitting").alias("max_splitting"),
    )
    pair_window = Window.partitionBy(*PAIR).orderBy("first_date")
    gap_micros = epoch_micros(F.col("first_date")) - epoch_micros(
        F.lag("last_date").over(pair_window)
    )
    return (
        buckets.withColumn("starts_anew", gap_micros > band_days * MICROS_PER_DAY)
        .withColumn("episode", F.count_if("starts_anew").over(pair_window))
        .groupBy(*PAIR, "episode")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("contracts").alias("contracts"),
            total(F.col("total_value")).alias("total_value"),
            F.max("largest_value").alias("largest_value"),
            F.max("max_splitting").alias("max_splitting"),
        )
        .drop("episode")
    )


def provider_risk_ranking(scores: DataFrame) -> DataFrame:
    """Rank all providers by RED contract count, including value at risk and affected customer count."""
    providers = scores.groupBy(PROVIDER).agg(
        F.count("*").alias("contracts"),
        F.count_if(is_red()).alias("red_contracts"),
        sum_where(is_red(), F.col(AMOUNT)).alias("value_at_risk"),
        F.count_distinct(F.when(is_red(), F.col(CUSTOMER))).alias("red_customers"),
        mean_score(F.col("risk_score")).alias("avg_risk_score"),
        F.max("risk_score").alias("max_risk_score"),
    )
    ranked = with_shared_rank(providers, "red_contracts", "risk_rank")
    return ranked.select(PROVIDER, "risk_rank", *providers.columns[1:])


def customer_review_lists(scores: DataFrame, limit: int = 10) -> DataFrame:
    """Return each customer's highest-risk YELLOW or RED contracts, with a per-customer ``risk_rank``."""
    flagged = scores.filter(F.col("risk_level") != GREEN)
    return get_top_n(flagged, risk_sort_order(), limit, "risk_rank", [CUSTOMER])
