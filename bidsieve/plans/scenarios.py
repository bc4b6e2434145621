"""What-if analyses for alternative weights, thresholds, model risk and deduplication.

Contract features do not depend on weights or thresholds. They are computed once, and every
setting is applied map-side, with no join and no additional shuffle of contracts.
"""

from __future__ import annotations

import math
from dataclasses import replace
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsieve.config import DEFAULTS, Settings
from bidsieve.functions.amounts import is_finite, total
from bidsieve.functions.risk import (
    HIGH_FACTOR_THRESHOLD,
    level_counts,
    mean_score,
    risk_level,
    round_score,
    weighted_risk,
)
from bidsieve.functions.rules.price import price_anomaly
from bidsieve.plans import scoring
from bidsieve.plans.quality import deduplicate_contracts
from bidsieve.schema import AMOUNT, LOT, PAID, ROW_ID
from bidsieve.session import run_concurrently
from bidsieve.sources.scratch import materialize

SETTING_ID = "setting_id"
WEIGHT_COLUMNS = (
    "price_weight",
    "concentration_weight",
    "splitting_weight",
    "competition_weight",
)

# Approximate number of settings sent to the tasks per batch. Each extra batch rescans the input.
SETTINGS_PER_PASS = 1000


def cross_join_settings(
    df: DataFrame, settings_df: DataFrame, per_pass: int = SETTINGS_PER_PASS
) -> DataFrame:
    """Return the Cartesian product of the input and a settings table."""
    num_passes = max(1, math.ceil(settings_df.count() / per_pass))
    if num_passes > 1:
        df = materialize(df)

    def cross_join_batch(batch_index: int) -> DataFrame:
        batch = settings_df.filter(
            F.pmod(F.hash(SETTING_ID), F.lit(num_passes)) == batch_index
        )
        settings_array = batch.agg(
            F.collect_list(F.struct(*settings_df.columns))
        ).scalar()
        return df.withColumn("_settings", settings_array).select(
            *df.columns, F.inline("_settings")
        )

    return reduce(DataFrame.unionByName, map(cross_join_batch, range(num_passes)))


def normalise_weights(weight_settings: DataFrame) -> DataFrame:
    """Normalise each setting's weights to sum to 1 and add a ``usable`` flag.

    Usable weights are non-null, finite, non-negative and not all zero. Other settings get null weights.
    """
    weights = [F.col(name) for name in WEIGHT_COLUMNS]
    weight_sum = reduce(add, weights)
    is_usable = reduce(
        and_, (is_finite(weight) & (weight >= 0) for weight in weights), weight_sum > 0
    )
    return weight_settings.select(
        SETTING_ID,
        F.coalesce(is_usable, F.lit(False)).alias("usable"),
        *(
            F.when(is_usable, F.col(name) / weight_sum).alias(name)
            for name in WEIGHT_COLUMNS
        ),
    )


def _apply_usable_weights(factors: DataFrame, weight_settings: DataFrame) -> DataFrame:
    usable_weights = normalise_weights(weight_settings).filter("usable").drop("usable")
    risk = weighted_risk([F.col(name) for name in WEIGHT_COLUMNS])
    return cross_join_settings(factors, usable_weights).withColumn("new_risk", risk)


def reweight(
    factors: DataFrame, weight_settings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute each contract's score and level per usable setting from its unrounded factors."""
    risk = F.col("new_risk")
    return _apply_usable_weights(factors, weight_settings).select(
        SETTING_ID,
        ROW_ID,
        round_score(risk).alias("risk_score"),
        risk_level(risk, settings.levels).alias("risk_level"),
    )


def _level_aggregates() -> list[Column]:
    return [*level_counts(), mean_score(F.col("risk_score")).alias("avg_risk_score")]


def reweighting_summary(reweighted: DataFrame, weight_settings: DataFrame) -> DataFrame:
    """Return each setting's normalised weights and, if usable, its aggregated :func:`reweight` results."""
    metrics = reweighted.groupBy(SETTING_ID).agg(
        F.count("*").alias("total_contracts"), *_level_aggregates()
    )
    count_columns = [name for name in metrics.columns if name.endswith("_contracts")]
    joined = normalise_weights(weight_settings).join(metrics, SETTING_ID, "left")
    return joined.withColumns(
        {name: F.when(F.col("usable"), F.zeroifnull(name)) for name in count_columns}
    )


def weight_scenarios(
    factors: DataFrame, weight_settings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate contract count and value by usable setting, default risk level and new risk level."""
    default_level = risk_level(
        weighted_risk(settings.weights.normalised()), settings.levels
    )
    reweighted = _apply_usable_weights(
        factors.withColumn("default_level", default_level), weight_settings
    )
    new_level = risk_level(F.col("new_risk"), settings.levels).alias("new_level")
    return reweighted.groupBy(SETTING_ID, "default_level", new_level).agg(
        F.count("*").alias("contracts"), total(F.col(AMOUNT)).alias("total_value")
    )


def threshold_scenarios(
    contracts: DataFrame, threshold_settings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate rule-based alerts and risk levels for each setting of the three adjustable thresholds.

    A null or NaN threshold falls back to the value in ``settings``.
    """
    defaults = {
        "concentration_threshold": settings.concentration.count_share,
        "splitting_contracts": settings.splitting.band_contracts,
        "competition_ratio": settings.competition.thin_ratio,
    }
    thresholds = threshold_settings.select(SETTING_ID, *defaults).fillna(defaults)
    scenario_settings = replace(
        settings,
        concentration=replace(
            settings.concentration, count_share=F.col("concentration_threshold")
        ),
        splitting=replace(
            settings.splitting, band_contracts=F.col("splitting_contracts")
        ),
        competition=replace(
            settings.competition, thin_ratio=F.col("competition_ratio")
        ),
    )
    features = cross_join_settings(
        scoring.ScoringFeatures.gather(contracts, settings).rows, thresholds
    )
    scores = scoring.publish(
        scoring.with_rule_factors(features, scenario_settings), settings
    )
    metrics = scores.groupBy(SETTING_ID).agg(
        F.count_if(F.col("supplier_concentration") > HIGH_FACTOR_THRESHOLD).alias(
            "concentration_flagged"
        ),
        F.count_if(F.col("contract_splitting") > HIGH_FACTOR_THRESHOLD).alias(
            "splitting_flagged"
        ),
        F.count_if(F.col("low_competition") > HIGH_FACTOR_THRESHOLD).alias(
            "competition_flagged"
        ),
        *_level_aggregates(),
    )
    count_columns = metrics.drop(SETTING_ID, "avg_risk_score").columns
    return (
        thresholds.select(SETTING_ID)
        .join(metrics, SETTING_ID, "left")
        .fillna(0, count_columns)
    )


def risk_level_bounds(factors: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return scores and levels per ``row_id`` at model risks of 0 and 1, and flag differing levels."""
    weights = settings.weights.normalised()
    min_risk, max_risk = (
        weighted_risk(weights, price_anomaly(F.lit(ml_risk), settings.price))
        for ml_risk in (0.0, 1.0)
    )
    return factors.select(
        ROW_ID,
        round_score(min_risk).alias("min_risk_score"),
        round_score(max_risk).alias("max_risk_score"),
        risk_level(min_risk, settings.levels).alias("min_level"),
        risk_level(max_risk, settings.levels).alias("max_level"),
    ).withColumn("model_decides", F.col("min_level") != F.col("max_level"))


def compute_duplicate_impact(
    contracts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return valid contracts whose rule-based risk level changes when exact duplicates are removed."""
    # These columns are part of the deduplication key, but no rule reads them, so they are not materialized.
    unused_columns = dict.fromkeys((LOT, PAID), F.lit(None))
    deduplicated = materialize(
        deduplicate_contracts(contracts).drop(*unused_columns)
    ).withColumns(unused_columns)

    def score_with_suffix(df: DataFrame, suffix: str) -> DataFrame:
        scores = scoring.score_by_rules(df, settings)
        return scores.selectExpr(
            ROW_ID, f"risk_score AS score_{suffix}", f"risk_level AS level_{suffix}"
        )

    before, after = run_concurrently(
        contracts.sparkSession,
        lambda: score_with_suffix(contracts, "with_repeats"),
        lambda: score_with_suffix(deduplicated, "without_repeats"),
    )
    changed = before.join(after, ROW_ID).filter(
        "level_with_repeats != level_without_repeats"
    )
    return deduplicated.select(ROW_ID, "copies").join(changed, ROW_ID)
