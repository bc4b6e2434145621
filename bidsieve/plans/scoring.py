"""Score contracts on the four risk factors and combine them into a weighted risk score and level.

The scoring functions accept any table with ``row_id`` and the seven typed fields, and filter out
invalid rows before computing statistics. Other columns are dropped. With a ``scope``, each group
is scored independently, all in the same pass.

Statistics come from column-pruned scans that are aggregated before the shuffle. The contracts
themselves are shuffled once; see :mod:`bidsieve.plans.relations`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsieve.config import DEFAULTS, ForestSettings, Settings
from bidsieve.functions.risk import output_score_columns
from bidsieve.functions.rules import (
    FactorResult,
    competition,
    concentration,
    price,
    splitting,
)
from bidsieve.model.forest import (
    fit_forest,
    load_forest_scorer,
    with_anomaly_score_per_scope,
    with_ml_risk,
)
from bidsieve.model.inputs import FEATURE_COLUMNS, with_model_features
from bidsieve.operators.cleaning import clean_contracts
from bidsieve.operators.cutoffs import Cutoffs, explode_by_cutoff
from bidsieve.operators.lookup import Transform, build_stored_lookup
from bidsieve.operators.percentiles import (
    Percentiles,
    exact_percentiles,
    small_group_percentiles,
)
from bidsieve.operators.profiles import aggregate_method_totals
from bidsieve.operators.projection import with_columns_no_pushdown
from bidsieve.plans.market import PartyTotals, price_lookup
from bidsieve.plans.relations import RelationshipStats, compute_relationship_stats
from bidsieve.schema import (
    CONTRACT_COLUMNS,
    METHOD,
    SCORE_COLUMNS,
    Scope,
    require_columns,
)
from bidsieve.session import run_concurrently
from bidsieve.sources.scratch import materialize, working_tables


def score_contracts(
    contracts: DataFrame, settings: Settings = DEFAULTS, scope: Scope = ()
) -> DataFrame:
    """Return valid contracts with five rounded scores and a level, using rules and the isolation forest."""
    factors = risk_factors(contracts, settings, scope)
    return publish(factors, settings).select(*scope, *CONTRACT_COLUMNS, *SCORE_COLUMNS)


def score_by_rules(
    contracts: DataFrame,
    settings: Settings = DEFAULTS,
    scope: Scope = (),
    percentiles: Percentiles = exact_percentiles,
    cutoffs: Cutoffs = (),
) -> DataFrame:
    """Score like :func:`score_contracts` with a model risk of 0, so an auditor can reproduce the result.

    With ``cutoffs`` the scope is ``cutoff``, and a contract is scored at its own cutoff and all later ones.
    """
    factors = rule_factors(contracts, settings, scope, percentiles, cutoffs)
    return publish(factors, settings).select(*scope, *CONTRACT_COLUMNS, *SCORE_COLUMNS)


def publish(factors: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Convert unrounded factors to output scores, as a separate step so stored factors can be reweighted."""
    return factors.withColumns(
        output_score_columns(settings.weights.normalised(), settings.levels)
    )


def rule_factors(
    contracts: DataFrame,
    settings: Settings = DEFAULTS,
    scope: Scope = (),
    percentiles: Percentiles = exact_percentiles,
    cutoffs: Cutoffs = (),
) -> DataFrame:
    """Return valid contracts with their rule features and four unrounded factors, using rules only."""
    features = ScoringFeatures.gather(
        contracts, settings, scope, percentiles, cutoffs=cutoffs
    )
    return with_rule_factors(features.rows, settings)


def risk_factors(
    contracts: DataFrame, settings: Settings = DEFAULTS, scope: Scope = ()
) -> DataFrame:
    """Return valid contracts with ``ml_risk`` and the four unrounded factors.

    The result is backed by a materialized table, so reusing it does not rerun scoring.
    """
    with working_tables(contracts.sparkSession) as keep_only:
        percentiles = small_group_percentiles if scope else exact_percentiles
        features = ScoringFeatures.gather(
            contracts, settings, scope, percentiles, [settings.forest]
        )
        if scope:
            scored = with_anomaly_score_per_scope(
                features.ready_for_model(settings), settings.forest, scope
            )
        else:
            anomaly_score, model_inputs = run_concurrently(
                contracts.sparkSession,
                lambda: features.anomaly_score(settings.forest),
                lambda: features.ready_for_model(settings),
            )
            scored = model_inputs.withColumn("anomaly_score", anomaly_score)
        factors = with_ml_risk(scored.drop(*FEATURE_COLUMNS, "market_contracts"), scope)
        keep_only(factors)
    return with_price_anomaly(factors, F.col("ml_risk"), settings)


def verdicts(settings: Settings) -> dict[str, FactorResult]:
    """Return the results of all sixteen rules, keyed by short factor name."""
    return {
        "price": price.verdict(settings.price),
        "concentration": concentration.verdict(settings.concentration),
        "splitting": splitting.verdict(settings.splitting),
        "competition": competition.evaluate_rules(settings.competition),
    }


def rule_score_columns(settings: Settings) -> dict[str, Column]:
    """Return columns for the three rule-based factors and the price factor's two rule-based components."""
    factor_results = verdicts(settings)
    return {
        "statistical_score": factor_results["price"].score,
        "price_extreme": factor_results["price"].conditions["price_extreme"],
        "supplier_concentration": factor_results["concentration"].score,
        "contract_splitting": factor_results["splitting"].score,
        "low_competition": factor_results["competition"].score,
    }


def with_price_anomaly(df: DataFrame, ml_risk: Column, settings: Settings) -> DataFrame:
    """Add the price factor for the given model risk to a DataFrame with :func:`rule_score_columns`."""
    return df.withColumn("price_anomaly", price.price_anomaly(ml_risk, settings.price))


def with_rule_factors(features: DataFrame, settings: Settings) -> DataFrame:
    """Add the four unrounded factors to :attr:`ScoringFeatures.rows`, using a model risk of 0."""
    return with_price_anomaly(
        with_columns_no_pushdown(features, rule_score_columns(settings)),
        F.lit(0.0),
        settings,
    )


@dataclass(frozen=True)
class ScoringFeatures:
    """Statistics for the valid contracts, with the per-contract rule features in ``rows``.

    ``training`` is a materialized subset containing every row the requested forests may sample.
    """

    scope: Scope
    training: DataFrame | None
    with_benchmarks: Transform
    rows: DataFrame

    @classmethod
    def gather(
        cls,
        contracts: DataFrame,
        settings: Settings = DEFAULTS,
        scope: Scope = (),
        percentiles: Percentiles = exact_percentiles,
        forests: Sequence[ForestSettings] = (),
        cutoffs: Cutoffs = (),
    ) -> ScoringFeatures:
        """Eagerly compute the statistics, including those needed to fit ``forests``; ``rows`` stays lazy."""
        require_columns(contracts.columns, [*CONTRACT_COLUMNS, *scope])
        valid_df = clean_contracts(
            contracts.select(*scope, *CONTRACT_COLUMNS),
            settings.input.pool_unknown_customers,
        )

        def compute_party_stats() -> tuple[RelationshipStats, Transform]:
            method_totals = materialize(
                aggregate_method_totals(valid_df, scope, cutoffs)
            )
            with_method = build_stored_lookup(
                method_totals, [*scope, METHOD], "method_contracts"
            )
            return (
                compute_relationship_stats(
                    valid_df, method_totals, settings, scope, cutoffs, forests
                ),
                with_method,
            )

        def build_price_lookup() -> Transform:
            amounts = explode_by_cutoff(valid_df, cutoffs)
            return price_lookup(
                amounts, settings.price, scope, percentiles, bool(forests)
            )

        (stats, with_method), with_prices = run_concurrently(
            contracts.sparkSession, compute_party_stats, build_price_lookup
        )

        def with_benchmarks(df: DataFrame) -> DataFrame:
            return with_prices(with_method(df))

        return cls(scope, stats.training, with_benchmarks, with_benchmarks(stats.rows))

    def ready_for_model(self, settings: Settings) -> DataFrame:
        """Return the contracts with rule scores and model features, dropping intermediate features."""
        rule_columns = rule_score_columns(settings)
        df = with_model_features(self.rows.withColumns(rule_columns))
        return df.select(
            *self.scope,
            *CONTRACT_COLUMNS,
            *rule_columns,
            *FEATURE_COLUMNS,
            "market_contracts",
        )

    def anomaly_score(self, forest_settings: ForestSettings) -> Column:
        """Fit one of the forests passed to :meth:`gather` and return its anomaly score expression.

        The training pool is selected at scan time, so fitting does not evaluate ``rows``.
        """
        training_features = with_model_features(self.with_benchmarks(self.training))
        return load_forest_scorer(fit_forest(training_features, forest_settings))(
            *FEATURE_COLUMNS
        )["anomaly_score"]


def build_model_inputs(
    contracts: DataFrame, party_totals: PartyTotals, with_benchmarks: Transform
) -> DataFrame:
    """Add the six unscaled model features to valid contracts.

    The forest samples each split threshold uniformly within a feature's range, so centring or scaling
    a feature does not change any tree path. Scoring therefore skips scaling and the scans it requires.
    """
    enriched = party_totals.with_provider(party_totals.with_customer(contracts))
    return with_model_features(with_benchmarks(enriched))
