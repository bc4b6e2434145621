"""Standalone detectors for each risk factor, plus rule hits and coverage across all factors.

A detector takes valid contracts and adds its columns to them. It computes only the statistics that
its own rules need, so it is cheaper than a full scoring run.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsieve.config import DEFAULTS, Settings
from bidsieve.functions.amounts import total, sum_where
from bidsieve.functions.rules import (
    FactorResult,
    competition,
    concentration,
    price,
    splitting,
)
from bidsieve.operators.pair_history import with_pair_history
from bidsieve.operators.profiles import method_benchmarks, method_profile
from bidsieve.plans import market
from bidsieve.plans.outliers import build_forest_inputs, with_forest_scores
from bidsieve.plans.scoring import ScoringFeatures, verdicts, with_price_anomaly
from bidsieve.schema import AMOUNT, CUSTOMER, PAIR, PROVIDER, ROW_ID
from bidsieve.session import run_concurrently


def _with_factor_result(
    features: DataFrame,
    passthrough_columns: list[str],
    result: FactorResult,
    factor: str,
) -> DataFrame:
    result_columns = {**result.flags, factor: result.score}
    return features.withColumns(result_columns).select(
        *passthrough_columns, *result_columns
    )


def price_statistics(contracts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``price_deviation``, ``price_iqr_fence`` and the resulting ``statistical_score``."""
    result = price.verdict(settings.price)
    return market.method_lookup(method_benchmarks(contracts))(contracts).select(
        *contracts.columns,
        price.price_deviation(settings.price).alias("price_deviation"),
        result.flags["price_iqr_fence"].alias("price_iqr_fence"),
        result.score.alias("statistical_score"),
    )


def filter_extreme_prices(
    contracts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return contracts above the market's exact ``price_cutoff``, with the cutoff added as a column."""
    with_cutoff = market.market_lookup(market.price_levels(contracts, settings.price))
    outliers = with_cutoff(contracts).filter(price.price_extreme())
    return outliers.select(*contracts.columns, "price_cutoff")


def price_anomaly(contracts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the price factor and its statistical and model score components per ``row_id``."""
    inputs = build_forest_inputs(contracts, settings).withColumns(
        {
            "statistical_score": price.verdict(settings.price).score,
            "price_extreme": price.price_extreme(),
        }
    )
    passthrough_columns = [ROW_ID, "statistical_score", "price_extreme"]
    scored = with_forest_scores(inputs, passthrough_columns, settings).select(
        *passthrough_columns, "ml_risk"
    )
    return with_price_anomaly(scored, F.col("ml_risk"), settings)


def supplier_concentration(
    contracts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the five concentration flags and the factor score, evaluated once per pair."""
    result = concentration.verdict(settings.concentration)
    factor = "supplier_concentration"
    features = market.PartyTotals.of(contracts).relationships()
    with_pair = market.pair_lookup(
        _with_factor_result(features, [*PAIR, "cp_contracts"], result, factor)
    )
    return with_pair(contracts).select(*contracts.columns, *result.conditions, factor)


def contract_splitting(
    contracts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the four splitting flags and the factor score, which depend only on the pair's own contracts."""
    history = with_pair_history(contracts, settings.splitting)
    result = splitting.verdict(settings.splitting)
    return _with_factor_result(history, contracts.columns, result, "contract_splitting")


def low_competition(contracts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the five competition flags and the factor score."""
    customers = contracts.groupBy(CUSTOMER).agg(
        F.count("*").alias("customer_contracts"),
        F.count_distinct(PROVIDER).alias("customer_unique_providers"),
    )
    # Join only the few customers that trigger the limited-providers rule; it stays unmet for the rest.
    flagged_customers = customers.filter(
        competition.limited_providers(settings.competition)
    )
    providers = contracts.groupBy(PROVIDER).agg(
        F.count("*").alias("provider_contracts")
    )
    with_provider, with_customer, with_method = run_concurrently(
        contracts.sparkSession,
        lambda: market.provider_lookup(providers),
        lambda: market.customer_lookup(flagged_customers),
        lambda: market.method_lookup(method_profile(contracts)),
    )
    features = with_method(with_customer(with_provider(contracts)))
    result = competition.evaluate_rules(settings.competition)
    return _with_factor_result(features, contracts.columns, result, "low_competition")


def _build_rule_bitmask(
    contracts: DataFrame, settings: Settings
) -> tuple[DataFrame, str]:
    """Return the contracts with a ``fired`` bitmask, and a SQL generator that yields each rule and its bit."""
    rules = [
        (name, factor, flag)
        for factor, result in verdicts(settings).items()
        for name, flag in result.flags.items()
    ]
    bits = (flag.cast("int") * (1 << bit) for bit, (_, _, flag) in enumerate(rules))
    rule_structs = ", ".join(
        f"named_struct('rule_name', '{name}', 'factor', '{factor}', 'bit', {1 << bit})"
        for bit, (name, factor, _) in enumerate(rules)
    )
    features = ScoringFeatures.gather(contracts, settings).rows
    return (
        features.withColumn("fired", reduce(add, bits)),
        f"inline(array({rule_structs}))",
    )


def rule_hits(contracts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per contract and triggered rule, even if a stronger rule determined the score."""
    df, explode_rules_sql = _build_rule_bitmask(contracts, settings)
    hits = df.selectExpr(ROW_ID, "fired", explode_rules_sql).filter("fired & bit != 0")
    return hits.select(ROW_ID, "rule_name", "factor")


def rule_coverage(contracts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarize the contracts, providers and value each rule flags, and how often it is the only rule to fire."""
    df, explode_rules_sql = _build_rule_bitmask(contracts, settings)
    bitmask_totals = df.groupBy(PROVIDER, "fired").agg(
        F.count("*").alias("rows"), total(F.col(AMOUNT)).alias("value")
    )
    # A zero-count placeholder row keeps all rules in the result even if the input is empty.
    placeholder = contracts.sparkSession.sql("SELECT 0 AS fired, 0L AS rows")
    by_rule = bitmask_totals.unionByName(
        placeholder, allowMissingColumns=True
    ).selectExpr("*", explode_rules_sql)
    is_hit = F.expr("fired & bit != 0")
    flagged_count = F.sum(F.when(is_hit, F.col("rows")).otherwise(0))
    return by_rule.groupBy("rule_name").agg(
        flagged_count.alias("contracts"),
        F.count_distinct(F.when(is_hit, F.col(PROVIDER))).alias("providers"),
        sum_where(is_hit, F.col("value")).alias("flagged_value"),
        F.expr("sum(IF(fired = bit, rows, 0))").alias("only_rule_contracts"),
        F.try_divide(100 * flagged_count, F.sum("rows")).alias("percent"),
    )
