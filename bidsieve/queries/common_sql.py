"""Shared DuckDB SQL builders. Each step wraps the previous step's SQL as a subquery.

These reference queries follow the definitions as directly as SQL allows, use the default settings
and are not optimised for scale. The ``market`` column groups the rows that are scored together.
"""

from __future__ import annotations


def valid_contracts_sql(typed_query: str) -> str:
    """Build SQL that filters typed contracts to valid rows and fills missing values."""
    return f"""
    SELECT * REPLACE (
        coalesce(lot_id, 'nan') AS lot_id,
        coalesce(customer_bin, 'nan') AS customer_bin,
        CASE WHEN isfinite(paid_sum) THEN paid_sum ELSE 0 END AS paid_sum)
    FROM ({typed_query})
    WHERE provider_bin IS NOT NULL AND accept_date IS NOT NULL
      AND isfinite(contract_sum) AND contract_sum > 0"""


def sample_stddev_sql(over_clause: str = "") -> str:
    """Build SQL for the sample standard deviation of amounts: null for one row, exactly 0 if all equal."""
    return f"""CASE WHEN count(*) {over_clause} < 2 THEN NULL
        WHEN min(contract_sum) {over_clause} = max(contract_sum) {over_clause} THEN 0
        ELSE stddev_samp(contract_sum) {over_clause} END"""


def features_sql(contracts_query: str, market_expr: str = "0") -> str:
    """Build SQL that adds all rule features to valid contracts."""
    return f"""
    WITH contracts AS (SELECT *, {market_expr} AS market FROM ({contracts_query})),
    methods AS (
        SELECT market, order_method_id,
            count(*) AS method_contracts,
            count(DISTINCT provider_bin) AS method_unique_providers,
            {sample_stddev_sql()} AS method_std_value,
            quantile_cont(contract_sum, 0.25) AS p25,
            quantile_cont(contract_sum, 0.5) AS p50,
            quantile_cont(contract_sum, 0.75) AS p75
        FROM contracts GROUP BY ALL)
    SELECT *,
        quantile_cont(contract_sum, 0.99) OVER whole AS price_cutoff,
        count(*) OVER provider AS provider_contracts,
        count(DISTINCT customer_bin) OVER provider AS provider_unique_customers,
        fsum(contract_sum) OVER provider / fsum(contract_sum) OVER whole AS provider_market_share,
        count(*) OVER customer AS customer_contracts,
        count(DISTINCT provider_bin) OVER customer AS customer_unique_providers,
        count(*) OVER pair / count(*) OVER customer AS provider_concentration,
        CASE WHEN count(*) OVER pair = count(*) OVER customer THEN 1
            ELSE fsum(contract_sum) OVER pair / fsum(contract_sum) OVER customer
        END AS value_concentration,
        epoch_us(max(accept_date) OVER pair - min(accept_date) OVER pair) // 86400000000
            AS cp_duration_days,
        row_number() OVER timeline AS sequence_no,
        lag(accept_date) OVER timeline AS prev_date,
        epoch_us(accept_date - lag(accept_date) OVER timeline) // 86400000000 AS days_since_last,
        count(*) OVER onward AS onward_count,
        count(*) OVER band AS band_count,
        CASE WHEN min(contract_sum) OVER band = max(contract_sum) OVER band THEN 0
            ELSE stddev_pop(contract_sum) OVER band / (avg(contract_sum) OVER band + 1e-6)
        END AS band_cv,
        avg((contract_sum % 1000 = 0)::INT) OVER band AS band_round_share
    FROM contracts LEFT JOIN methods USING (market, order_method_id)
    WINDOW whole AS (PARTITION BY market),
        provider AS (PARTITION BY market, provider_bin),
        customer AS (PARTITION BY market, customer_bin),
        pair AS (PARTITION BY market, customer_bin, provider_bin),
        timeline AS (PARTITION BY market, customer_bin, provider_bin ORDER BY accept_date, row_id),
        onward AS (PARTITION BY market, customer_bin, provider_bin ORDER BY accept_date
            RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND UNBOUNDED FOLLOWING),
        band AS (PARTITION BY market, customer_bin, provider_bin ORDER BY accept_date
            RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 30 DAY FOLLOWING)"""


PRICE_RULES = """
    CASE WHEN method_std_value > 0 THEN least(abs(contract_sum - p50) / method_std_value / 3, 1)
        ELSE 0 END AS price_deviation,
    coalesce(contract_sum > p75 + 1.5 * (p75 - p25), false) AS price_iqr_fence,
    coalesce(contract_sum > price_cutoff, false) AS price_extreme,
    greatest(price_deviation, IF(price_iqr_fence, 0.7, 0)) AS statistical_score"""


def rules_sql(
    features_query: str,
    count_share: str = "0.5",
    band_contracts: str = "5",
    thin_ratio: str = "0.2",
) -> str:
    """Build SQL that adds the sixteen rule flags and four unrounded rule-based factors to the features."""
    return f"""
    SELECT *, {PRICE_RULES},
        greatest(0.5 * statistical_score, IF(price_extreme, 0.8, 0)) AS price_anomaly,

        provider_concentration > {count_share} AS count_concentration,
        provider_unique_customers <= 2 AND provider_contracts > 10 AS captive_provider,
        value_concentration > 0.7 AS spend_concentration,
        cp_duration_days >= 366 AND provider_concentration > 0.8 AS long_term_exclusive,
        provider_market_share > 0.2 AS market_dominance,
        greatest(IF(market_dominance, 0.6, 0), IF(long_term_exclusive, 0.9, greatest(
            IF(count_concentration, provider_concentration, 0),
            IF(captive_provider, 0.85, 0),
            IF(spend_concentration, value_concentration, 0)))) AS supplier_concentration,

        band_count >= {band_contracts} AND band_cv < 0.2 AS split_near_equal,
        band_count >= {band_contracts} AND band_cv >= 0.2 AND band_cv < 0.4 AS split_similar,
        band_count >= {band_contracts} AND band_round_share > 0.8 AS split_round_amounts,
        coalesce(days_since_last < 7 AND onward_count > 5, false) AS split_rapid_sequence,
        greatest(
            IF(split_near_equal, least(0.95, band_count / 8), 0),
            IF(split_similar, least(0.7, band_count / 12), 0),
            IF(split_round_amounts, 0.7, 0),
            IF(split_rapid_sequence, 0.6, 0)) AS contract_splitting,

        coalesce(method_unique_providers / method_contracts < {thin_ratio}, false) AS thin_method,
        coalesce(order_method_id IN (6, 7), false) AS single_source,
        customer_unique_providers <= 3 AND customer_contracts > 20 AS limited_providers,
        coalesce(provider_contracts / method_contracts > 0.5, false) AS high_win_rate,
        coalesce(method_unique_providers < 5 AND method_contracts > 50, false) AS closed_market,
        CASE WHEN closed_market THEN 0.9 WHEN limited_providers THEN 0.8 WHEN thin_method THEN 0.7
            WHEN high_win_rate THEN 0.6 WHEN single_source THEN 0.5 ELSE 0
        END::DOUBLE AS low_competition
    FROM ({features_query})"""


def risk_score_sql(price_expr: str = "price_anomaly") -> str:
    """Build SQL for the unrounded risk score using the default weights."""
    return f"""(0.25 * {price_expr} + 0.30 * supplier_concentration
        + 0.20 * contract_splitting + 0.25 * low_competition)"""


def risk_level_sql(score_expr: str) -> str:
    """Build SQL that maps an unrounded risk score to a risk level."""
    return (
        f"IF({score_expr} <= 0.30, 'GREEN', IF({score_expr} <= 0.65, 'YELLOW', 'RED'))"
    )


def round_score_sql(score_expr: str) -> str:
    """Build SQL that rounds a score to three decimal places for output, with ties to even."""
    return f"round_even({score_expr} * 1000, 0) / 1000"


def published_scores_sql(factors_query: str) -> str:
    """Build SQL that converts unrounded factors to rounded scores and a risk level."""
    return f"""
    SELECT * REPLACE (
            {round_score_sql("price_anomaly")} AS price_anomaly,
            {round_score_sql("supplier_concentration")} AS supplier_concentration,
            {round_score_sql("contract_splitting")} AS contract_splitting,
            {round_score_sql("low_competition")} AS low_competition),
        {round_score_sql(risk_score_sql())} AS risk_score,
        {risk_level_sql(risk_score_sql())} AS risk_level
    FROM ({factors_query})"""


def rule_scores_sql(contracts_query: str, market_expr: str = "0") -> str:
    """Build SQL that adds rounded rule-based scores and a risk level to valid contracts."""
    return published_scores_sql(rules_sql(features_sql(contracts_query, market_expr)))


FIELDS = "lot_id, provider_bin, customer_bin, contract_sum, paid_sum, accept_date, order_method_id"
SCORES = """price_anomaly, supplier_concentration, contract_splitting, low_competition,
    risk_score, risk_level"""
LEVEL_COUNTS = """
    count(*) FILTER (risk_level = 'RED') AS red_contracts,
    count(*) FILTER (risk_level = 'YELLOW') AS yellow_contracts,
    count(*) FILTER (risk_level = 'GREEN') AS green_contracts"""

VALID_CONTRACTS = valid_contracts_sql("FROM contract_register")
RULES = rules_sql(features_sql(VALID_CONTRACTS))
RULE_SCORES = published_scores_sql(RULES)
