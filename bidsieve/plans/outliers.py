"""Isolation forest outlier detection on valid contracts, with feature attribution and seed stability."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsieve.config import DEFAULTS, Settings
from bidsieve.functions.risk import risk_level, round_score, weighted_risk
from bidsieve.functions.rules.price import price_anomaly
from bidsieve.model.forest import Scorer, fit_forest, load_forest_scorer, with_ml_risk
from bidsieve.model.inputs import (
    FEATURE_COLUMNS,
    compute_scaling_stats,
    robust_scale,
    scaled_features,
    build_scaling_lookup,
)
from bidsieve.operators.lookup import build_lookup
from bidsieve.operators.percentiles import exact_percentiles
from bidsieve.operators.sizing import spread
from bidsieve.plans.market import PartyTotals, benchmark_lookup
from bidsieve.plans.scoring import (
    ScoringFeatures,
    build_model_inputs,
    rule_score_columns,
)
from bidsieve.schema import AMOUNT, GREEN, LOT, RED, ROW_ID, YELLOW
from bidsieve.session import run_concurrently
from bidsieve.sources.scratch import materialize


def build_forest_inputs(
    contracts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the six unscaled model features and the price rule features to the contracts."""
    party_totals, with_benchmarks = run_concurrently(
        contracts.sparkSession,
        lambda: PartyTotals.of(contracts),
        lambda: benchmark_lookup(contracts, settings.price, deciles=True),
    )
    return build_model_inputs(spread(contracts), party_totals, with_benchmarks)


def _materialize_inputs(
    contracts: DataFrame, settings: Settings, *keep_cols: str
) -> DataFrame:
    inputs = build_forest_inputs(contracts, settings)
    return materialize(
        inputs.select(ROW_ID, *keep_cols, *FEATURE_COLUMNS, "market_contracts")
    )


def scaled_model_inputs(
    contracts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the six features per ``row_id``, centred on their medians and divided by their spreads."""
    inputs = _materialize_inputs(contracts, settings)
    with_scaling = build_scaling_lookup(compute_scaling_stats(inputs))
    return (
        with_scaling(inputs)
        .withColumns(scaled_features())
        .select(ROW_ID, *FEATURE_COLUMNS)
    )


def forest_nodes(contracts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit the forest on the contracts and return its nodes, with split thresholds in scaled units."""
    inputs = _materialize_inputs(contracts, settings)
    nodes = fit_forest(inputs, settings.forest)
    feature = F.col("feature")
    threshold = F.col("threshold")
    # Less than half a ULP, so a value equal to the threshold still goes to the left branch.
    margin = F.abs(threshold) * 2.0**-54
    scaled_thresholds = (
        F.when(
            feature == name,
            robust_scale(name, threshold) + margin / F.col(f"{name}_spread"),
        )
        for name in FEATURE_COLUMNS
    )
    with_scaling = build_scaling_lookup(compute_scaling_stats(inputs))
    return (
        with_scaling(nodes)
        .withColumn("threshold", F.coalesce(*scaled_thresholds))
        .select(*nodes.columns)
    )


def _apply_scorer(
    inputs: DataFrame, keep_cols: Sequence[str], scorer: Scorer
) -> DataFrame:
    return inputs.select(*keep_cols, scorer(*FEATURE_COLUMNS).alias("_scores")).select(
        *keep_cols, "_scores.*"
    )


def with_forest_scores(
    inputs: DataFrame,
    keep_cols: Sequence[str] = (ROW_ID,),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit a forest on the output of :func:`build_forest_inputs` and score each row.

    Returns ``keep_cols``, ``mean_path``, ``anomaly_score`` and ``ml_risk``.
    """
    return with_ml_risk(
        _apply_scorer(
            inputs, keep_cols, load_forest_scorer(fit_forest(inputs, settings.forest))
        )
    )


def _filter_above_cutoff(scored: DataFrame, settings: Settings) -> DataFrame:
    materialized = materialize(scored)
    percent = 100 - settings.forest.outlier_percent
    cutoff = exact_percentiles(materialized, "anomaly_score", [percent])
    with_cutoff = build_lookup(
        cutoff.withColumnRenamed(f"p{percent}", "score_cutoff"), (), "value_count"
    )
    return with_cutoff(materialized).filter("anomaly_score > score_cutoff")


def forest_outliers(contracts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the contracts whose anomaly score is strictly above the exact percentile cutoff."""
    inputs = build_forest_inputs(contracts, settings)
    scored = _apply_scorer(
        inputs,
        [ROW_ID, AMOUNT],
        load_forest_scorer(fit_forest(inputs, settings.forest)),
    )
    return _filter_above_cutoff(scored, settings).select(
        ROW_ID, AMOUNT, "anomaly_score", "score_cutoff"
    )


def explain_outliers(contracts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Rank the six features of each :func:`forest_outliers` row by contribution to its anomaly score.

    Uses feature ablation: each feature in turn is replaced by its median over all contracts and the
    outlier is rescored. ``score_drop`` is the decrease in anomaly score, and ``blame_share`` is the
    feature's share of all positive drops. If no single feature lowers the score, the shares are equal.
    Rank 1 is the feature with the largest drop.
    """
    inputs = _materialize_inputs(contracts, settings, LOT, AMOUNT)
    scorer = load_forest_scorer(fit_forest(inputs, settings.forest))
    outliers, with_medians = run_concurrently(
        contracts.sparkSession,
        lambda: _filter_above_cutoff(
            _apply_scorer(inputs, [ROW_ID, LOT, AMOUNT, *FEATURE_COLUMNS], scorer),
            settings,
        ),
        lambda: build_scaling_lookup(compute_scaling_stats(inputs)),
    )

    def ablate_feature(name: str) -> Column:
        ablated_scores = scorer(
            *(
                f"{feature}_median" if feature == name else feature
                for feature in FEATURE_COLUMNS
            )
        )
        return F.struct(
            (F.col("anomaly_score") - ablated_scores["anomaly_score"]).alias(
                "score_drop"
            ),
            F.lit(name).alias("input_name"),
            F.col(name).alias("input_value"),
            F.col(f"{name}_median").alias("typical_value"),
        )

    keep_cols = [ROW_ID, LOT, AMOUNT, "anomaly_score"]
    ablations = F.sort_array(F.array(*map(ablate_feature, FEATURE_COLUMNS)), asc=False)
    return (
        with_medians(outliers)
        .select(*keep_cols, ablations.alias("trials"))
        .withColumn(
            "falls",
            F.expr("aggregate(trials, 0D, (s, t) -> s + greatest(t.score_drop, 0))"),
        )
        .select("*", F.posexplode("trials").alias("place", "trial"))
        .selectExpr(
            *keep_cols,
            "place + 1 AS reason_rank",
            "trial.input_name",
            "trial.input_value",
            "trial.typical_value",
            """CASE WHEN trial.input_value > trial.typical_value THEN 'high'
                    WHEN trial.input_value < trial.typical_value THEN 'low'
                    ELSE 'typical' END AS direction""",
            "trial.score_drop",
            f"coalesce(try_divide(greatest(trial.score_drop, 0), falls), 1 / {len(FEATURE_COLUMNS)}) AS blame_share",
        )
    )


def seed_stability(
    contracts: DataFrame, num_runs: int = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ``row_id``'s risk range and run count per level, across forests with consecutive seeds.

    The rules are evaluated once, and all forests score a row in the same pass.
    """
    forests = [
        replace(settings.forest, seed=settings.forest.seed + run)
        for run in range(num_runs)
    ]
    features = ScoringFeatures.gather(contracts, settings, forests=forests)
    scores = run_concurrently(
        contracts.sparkSession,
        *(partial(features.anomaly_score, forest) for forest in forests),
    )
    score_to_risk_col = {
        f"anomaly_score_{run}": f"ml_risk_{run}" for run in range(num_runs)
    }
    scored = features.ready_for_model(settings).withColumns(
        dict(zip(score_to_risk_col, scores))
    )
    df = with_ml_risk(
        scored.select(ROW_ID, *rule_score_columns(settings), *score_to_risk_col),
        names=score_to_risk_col,
    )

    weights = settings.weights.normalised()
    ml_risks = [F.col(name) for name in score_to_risk_col.values()]
    risks = [
        weighted_risk(weights, price_anomaly(risk, settings.price)) for risk in ml_risks
    ]
    levels = [risk_level(risk, settings.levels) for risk in risks]
    return df.select(
        ROW_ID,
        F.array_min(F.array(*ml_risks)).alias("min_ml_risk"),
        F.array_max(F.array(*ml_risks)).alias("max_ml_risk"),
        round_score(F.array_min(F.array(*risks))).alias("min_risk_score"),
        round_score(F.array_max(F.array(*risks))).alias("max_risk_score"),
        *(
            reduce(add, ((level == name).cast("int") for level in levels)).alias(
                f"{name.lower()}_runs"
            )
            for name in (RED, YELLOW, GREEN)
        ),
    )
