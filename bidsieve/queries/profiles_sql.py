"""The profile and feature queries in DuckDB SQL."""

from bidsieve.queries.common_sql import FIELDS, VALID_CONTRACTS, sample_stddev_sql

ROW_FEATURES = f"""
SELECT row_id, year(accept_date)::INT AS year, month(accept_date)::INT AS month,
    quarter(accept_date)::INT AS quarter, (isodow(accept_date) - 1)::INT AS day_of_week,
    paid_sum / (contract_sum + 1e-6) AS payment_ratio, ln(1 + contract_sum) AS log_sum
FROM ({VALID_CONTRACTS})"""

PRICE_DECILES = f"""
WITH ranked AS (
    SELECT contract_sum AS amount, row_number() OVER ascending - 1 AS place,
        lead(contract_sum, 1, contract_sum) OVER ascending AS next, count(*) OVER () - 1 AS last_place
    FROM ({VALID_CONTRACTS}) WINDOW ascending AS (ORDER BY contract_sum)),
deciles AS (
    SELECT list(DISTINCT amount + (next - amount) * (last_place * tenth % 10 / 10)) AS edges
    FROM ranked JOIN range(11) AS tenths(tenth) ON place = last_place * tenth // 10)
SELECT row_id, contract_sum,
    IF(len(edges) > 1, greatest(len([edge FOR edge IN edges IF edge < contract_sum]) - 1, 0), NULL)::INT
        AS price_category
FROM (SELECT *, (FROM deciles) AS edges FROM ({VALID_CONTRACTS}))"""

PROVIDER_PROFILE = f"""
SELECT provider_bin, count(*) AS provider_contracts, fsum(contract_sum) AS provider_total_value,
    favg(contract_sum) AS provider_avg_value, {sample_stddev_sql()} AS provider_std_value,
    median(contract_sum) AS provider_median_value,
    count(DISTINCT customer_bin) AS provider_unique_customers,
    coalesce(any_value(order_method_id ORDER BY uses DESC, order_method_id), 0)
        AS provider_common_method
FROM (SELECT *, count(*) OVER (PARTITION BY provider_bin, order_method_id) AS uses FROM ({VALID_CONTRACTS}))
GROUP BY provider_bin"""

CUSTOMER_PROFILE = f"""
SELECT customer_bin, count(*) AS customer_contracts, fsum(contract_sum) AS customer_total_value,
    favg(contract_sum) AS customer_avg_value, median(contract_sum) AS customer_median_value,
    count(DISTINCT provider_bin) AS customer_unique_providers,
    count(DISTINCT order_method_id) AS customer_unique_methods
FROM ({VALID_CONTRACTS}) GROUP BY customer_bin"""


def pair_profile_sql(contracts_sql: str) -> str:
    """Build the customer-provider pair profile query over a subquery of valid contracts."""
    return f"""
    SELECT customer_bin, provider_bin, count(*) AS cp_contracts,
        fsum(contract_sum) AS cp_total_value, favg(contract_sum) AS cp_avg_value,
        min(accept_date) AS cp_first_date, max(accept_date) AS cp_last_date,
        epoch_us(max(accept_date) - min(accept_date)) // 86400000000 AS cp_duration_days
    FROM ({contracts_sql}) GROUP BY customer_bin, provider_bin"""


PAIR_PROFILE = pair_profile_sql(VALID_CONTRACTS)

METHOD_PROFILE = f"""
SELECT order_method_id, count(*) AS method_contracts,
    count(DISTINCT provider_bin) AS method_unique_providers, favg(contract_sum) AS method_avg_value,
    {sample_stddev_sql()} AS method_std_value,
    count(DISTINCT provider_bin) / count(*) AS method_competition_ratio
FROM ({VALID_CONTRACTS}) WHERE order_method_id IS NOT NULL GROUP BY order_method_id"""


def method_price_stats_sql(contracts_sql: str) -> str:
    """Build the per-method price statistics query over a subquery of valid contracts."""
    return f"""
    SELECT order_method_id, favg(contract_sum) AS mean_value, {sample_stddev_sql()} AS std_value,
        quantile_cont(contract_sum, 0.25) AS p25, quantile_cont(contract_sum, 0.5) AS p50,
        quantile_cont(contract_sum, 0.75) AS p75, p75 - p25 AS iqr, p75 + 1.5 * iqr AS upper_fence
    FROM ({contracts_sql}) WHERE order_method_id IS NOT NULL GROUP BY order_method_id"""


METHOD_PRICE_STATS = method_price_stats_sql(VALID_CONTRACTS)

MARKET_SHARES = f"""
SELECT provider_bin, fsum(contract_sum) AS provider_total_value,
    provider_total_value / (SELECT fsum(contract_sum) FROM ({VALID_CONTRACTS})) AS provider_market_share,
    provider_total_value / (SELECT fsum(contract_sum) FROM ({VALID_CONTRACTS})) > 0.2 AS market_dominance
FROM ({VALID_CONTRACTS}) GROUP BY provider_bin"""

PAIR_SHARES = f"""
SELECT customer_bin, provider_bin,
    cp_contracts / sum(cp_contracts) OVER customer AS provider_concentration,
    cp_total_value / fsum(cp_total_value) OVER customer AS value_concentration,
    cp_contracts / sum(cp_contracts) OVER (PARTITION BY provider_bin) AS provider_dependency,
    provider_dependency AS customer_loyalty
FROM ({PAIR_PROFILE}) WINDOW customer AS (PARTITION BY customer_bin)"""

PROVIDER_WIN_RATES = f"""
SELECT provider_bin, order_method_id, count(*) AS wins,
    (sum(count(*)) OVER (PARTITION BY provider_bin))::BIGINT AS provider_contracts,
    (sum(count(*)) OVER (PARTITION BY order_method_id))::BIGINT AS method_contracts,
    provider_contracts / method_contracts AS provider_win_rate,
    provider_win_rate > 0.5 AS high_win_rate
FROM ({VALID_CONTRACTS}) GROUP BY provider_bin, order_method_id
QUALIFY order_method_id IS NOT NULL"""

CONTRACT_FEATURES = f"""
SELECT * FROM (SELECT row_id, {FIELDS} FROM ({VALID_CONTRACTS}))
JOIN ({ROW_FEATURES}) USING (row_id)
JOIN (SELECT row_id, price_category FROM ({PRICE_DECILES})) USING (row_id)
JOIN ({PROVIDER_PROFILE}) USING (provider_bin)
JOIN ({CUSTOMER_PROFILE}) USING (customer_bin)
JOIN ({PAIR_PROFILE}) USING (customer_bin, provider_bin)
LEFT JOIN ({METHOD_PROFILE}) USING (order_method_id)
JOIN ({PAIR_SHARES}) USING (customer_bin, provider_bin)
JOIN (SELECT provider_bin, provider_market_share FROM ({MARKET_SHARES})) USING (provider_bin)"""
