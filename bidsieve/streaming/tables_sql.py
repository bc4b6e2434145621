"""DuckDB reference queries for the streaming tables' contents after all input has been processed."""

from bidsieve.queries.common_sql import PRICE_RULES, RULES, VALID_CONTRACTS
from bidsieve.queries.profiles_sql import (
    PAIR_PROFILE,
    PAIR_SHARES,
    method_price_stats_sql,
)
from bidsieve.queries.scores_sql import SCORE_UPLOADS_RULES
from bidsieve.queries.validation_sql import CHECK_UPLOAD_FILES
from bidsieve.sources.dataset import HISTORY_END

UPLOAD_OUTCOMES = f"""
SELECT upload_id, status, count(record_no) AS valid_contracts,
    coalesce(records, 0) - count(record_no) AS rejected_records,
    count(*) FILTER (risk_level = 'RED') AS red_contracts,
    fsum(IF(risk_level = 'RED', contract_sum, 0)) AS value_at_risk,
    max(risk_score) AS max_risk_score
FROM ({CHECK_UPLOAD_FILES}) LEFT JOIN ({SCORE_UPLOADS_RULES}) USING (upload_id)
GROUP BY upload_id, status, records"""

CONCENTRATION_WATCHLIST = f"""
SELECT customer_bin, provider_bin, cp_contracts, cp_total_value,
    provider_concentration, value_concentration
FROM ({PAIR_PROFILE}) JOIN ({PAIR_SHARES}) USING (customer_bin, provider_bin)
WHERE provider_concentration > 0.5 OR value_concentration > 0.7"""

METHOD_MONTHS = f"""
SELECT strftime(accept_date, '%Y-%m') AS year_month, order_method_id, count(*) AS contracts,
    fsum(contract_sum) AS total_value, count(DISTINCT provider_bin) AS providers,
    providers / contracts AS competition_ratio,
    count(*) FILTER (date_trunc('month', received_at) > date_trunc('month', accept_date))
        AS late_contracts
FROM ({VALID_CONTRACTS}) WHERE order_method_id IS NOT NULL
GROUP BY year_month, order_method_id"""

SPLITTING_ALERTS = f"""
SELECT row_id, customer_bin, provider_bin, accept_date, contract_splitting
FROM ({RULES}) WHERE contract_splitting > 0.5"""

PRICE_SCREEN = f"""
WITH baseline AS (FROM ({VALID_CONTRACTS}) WHERE received_at < '{HISTORY_END}'),
arrivals AS (
    SELECT *, std_value AS method_std_value,
        (SELECT quantile_cont(contract_sum, 0.99) FROM baseline) AS price_cutoff
    FROM ({VALID_CONTRACTS}) LEFT JOIN ({method_price_stats_sql("FROM baseline")}) USING (order_method_id)
    WHERE received_at >= '{HISTORY_END}')
SELECT row_id, p50 IS NOT NULL AS has_baseline, price_iqr_fence, price_extreme, statistical_score
FROM (SELECT *, {PRICE_RULES} FROM arrivals)"""
