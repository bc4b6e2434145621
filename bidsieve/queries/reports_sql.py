"""The report queries over rule-based scores in DuckDB SQL."""

from bidsieve.queries.common_sql import LEVEL_COUNTS, RULE_SCORES

_FACTORS = """(VALUES
    ('price_anomaly', 'Price Anomaly'), ('supplier_concentration', 'Supplier Concentration'),
    ('contract_splitting', 'Contract Splitting'), ('low_competition', 'Low Competition')
) AS factors(factor_column, factor)"""

_FACTOR_SCORES = f"""
UNPIVOT ({RULE_SCORES})
ON price_anomaly, supplier_concentration, contract_splitting, low_competition
INTO NAME factor_column VALUE score"""

_LISTING_COLUMNS = "lot_id, provider_bin, customer_bin, contract_sum, risk_score"
_RANK = "row_number() OVER (ORDER BY risk_score DESC, row_id)"

RISK_SUMMARY_RULES = f"""
SELECT count(*) AS total_contracts, {LEVEL_COUNTS},
    100 * red_contracts / nullif(total_contracts, 0) AS red_percent,
    100 * yellow_contracts / nullif(total_contracts, 0) AS yellow_percent,
    100 * green_contracts / nullif(total_contracts, 0) AS green_percent,
    favg(risk_score) AS avg_risk_score
FROM ({RULE_SCORES})"""

LEVEL_DISTRIBUTION_RULES = f"""
SELECT risk_level, count(row_id) AS contracts,
    (rank() OVER (ORDER BY count(row_id) DESC))::INT AS size_rank
FROM (VALUES ('GREEN'), ('YELLOW'), ('RED')) AS levels(risk_level)
LEFT JOIN ({RULE_SCORES}) USING (risk_level)
GROUP BY risk_level"""

SCORE_HISTOGRAM_RULES = f"""
SELECT bin::INT AS bin, bin / 50 AS lower_edge, (bin + 1) / 50 AS upper_edge,
    count(row_id) AS contracts
FROM range(50) AS bins(bin)
LEFT JOIN ({RULE_SCORES}) ON bin = least(round(risk_score * 1000)::BIGINT // 20, 49)
GROUP BY bins.bin"""

FACTOR_MEANS_RULES = f"""
SELECT factor, favg(score) AS mean_score
FROM {_FACTORS} LEFT JOIN ({_FACTOR_SCORES}) USING (factor_column)
GROUP BY factor"""

FACTOR_PREVALENCE_RULES = f"""
SELECT factor, count(*) FILTER (score > 0.5) AS flagged_contracts,
    100 * flagged_contracts / count(*) AS percent
FROM {_FACTORS} JOIN ({_FACTOR_SCORES}) USING (factor_column)
WHERE risk_level = 'RED'
GROUP BY factor"""

MONTHLY_LEVELS_RULES = f"""
SELECT year_month, green_contracts, yellow_contracts, red_contracts
FROM (
    SELECT strftime(accept_date, '%Y-%m') AS year_month, {LEVEL_COUNTS}
    FROM ({RULE_SCORES}) GROUP BY year_month)"""

VALUE_AT_RISK_RULES = f"""
SELECT coalesce(year, 'all') AS year_label, coalesce(method, 'all') AS method_label,
    count(*) AS contracts, coalesce(fsum(contract_sum), 0) AS total_value,
    count(*) FILTER (risk_level = 'RED') AS red_contracts,
    coalesce(fsum(contract_sum) FILTER (risk_level = 'RED'), 0) AS value_at_risk
FROM (
    SELECT *, year(accept_date)::TEXT AS year, coalesce(order_method_id::TEXT, 'none') AS method
    FROM ({RULE_SCORES}))
GROUP BY ROLLUP (year, method)"""

TOP_RISKS_RULES = f"""
SELECT ({_RANK})::INT AS risk_rank, row_id, {_LISTING_COLUMNS}, risk_level,
    format('Lot {{}}: Risk={{:.3f}} ({{}}) - {{:,}} KZT',
        lot_id, risk_score, risk_level, round_even(contract_sum, 0)::BIGINT) AS line
FROM (FROM ({RULE_SCORES}) ORDER BY risk_score DESC, row_id LIMIT 10)"""

HIGH_RISK_CONTRACTS_RULES = f"""
SELECT row_id, {_RANK} AS risk_rank, {_LISTING_COLUMNS},
    concat_ws(', ',
        IF(price_anomaly > 0.5, 'Price', NULL),
        IF(supplier_concentration > 0.5, 'Concentration', NULL),
        IF(contract_splitting > 0.5, 'Splitting', NULL),
        IF(low_competition > 0.5, 'Competition', NULL)) AS risk_indicators
FROM ({RULE_SCORES}) WHERE risk_level = 'RED'"""
