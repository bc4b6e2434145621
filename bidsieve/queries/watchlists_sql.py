"""The watchlist and network queries in DuckDB SQL."""

from bidsieve.queries.common_sql import RULE_SCORES, RULES, round_score_sql

_PAIRS = f"""
SELECT customer_bin, provider_bin, count(*) AS cp_contracts, fsum(contract_sum) AS cp_total_value,
    count(*) FILTER (single_source) AS single_source_contracts,
    min(COLUMNS(['supplier_concentration', 'provider_concentration', 'value_concentration',
        'provider_contracts', 'provider_unique_customers', 'captive_provider',
        'customer_contracts', 'customer_unique_providers', 'limited_providers']))
FROM ({RULES}) GROUP BY customer_bin, provider_bin"""

TOP_CONCENTRATED_PAIRS = f"""
SELECT (row_number() OVER (ORDER BY score DESC, cp_contracts DESC, customer_bin, provider_bin))::INT
        AS pair_rank,
    customer_bin, provider_bin, score AS supplier_concentration, cp_contracts, cp_total_value
FROM (SELECT *, {round_score_sql("supplier_concentration")} AS score FROM ({_PAIRS}))
QUALIFY pair_rank <= 10"""

CAPTIVE_PROVIDERS = f"""
SELECT provider_bin, provider_contracts, provider_unique_customers,
    fsum(cp_total_value) OVER (PARTITION BY provider_bin) AS provider_total_value,
    customer_bin AS main_customer_bin, cp_contracts / provider_contracts AS provider_dependency,
    provider_concentration
FROM ({_PAIRS}) WHERE captive_provider
QUALIFY row_number() OVER (PARTITION BY provider_bin ORDER BY cp_contracts DESC, customer_bin) = 1"""

LIMITED_PROVIDER_CUSTOMERS = f"""
SELECT customer_bin, customer_contracts, customer_unique_providers,
    fsum(cp_total_value) OVER customer AS customer_total_value,
    provider_bin AS main_provider_bin, value_concentration,
    sum(single_source_contracts) OVER customer / customer_contracts AS single_source_share
FROM ({_PAIRS}) WHERE limited_providers
WINDOW customer AS (PARTITION BY customer_bin)
QUALIFY row_number() OVER (PARTITION BY customer_bin ORDER BY cp_contracts DESC, provider_bin) = 1"""

SPLITTING_EPISODES = f"""
WITH flagged AS (
    SELECT *, coalesce(accept_date > INTERVAL 30 DAY + lag(accept_date)
        OVER (PARTITION BY customer_bin, provider_bin ORDER BY accept_date), true) AS starts_anew
    FROM ({RULES}) WHERE contract_splitting > 0.5),
numbered AS (
    SELECT *, sum(starts_anew::INT)
        OVER (PARTITION BY customer_bin, provider_bin ORDER BY accept_date) AS episode
    FROM flagged)
SELECT customer_bin, provider_bin, min(accept_date) AS first_date, max(accept_date) AS last_date,
    count(*) AS contracts, fsum(contract_sum) AS total_value, max(contract_sum) AS largest_value,
    max(contract_splitting) AS max_splitting
FROM numbered GROUP BY customer_bin, provider_bin, episode"""

PROVIDER_RISK_RANKING = f"""
SELECT provider_bin, rank() OVER (ORDER BY count(*) FILTER (risk_level = 'RED') DESC) AS risk_rank,
    count(*) AS contracts, count(*) FILTER (risk_level = 'RED') AS red_contracts,
    fsum(IF(risk_level = 'RED', contract_sum, 0)) AS value_at_risk,
    count(DISTINCT customer_bin) FILTER (risk_level = 'RED') AS red_customers,
    favg(risk_score) AS avg_risk_score, max(risk_score) AS max_risk_score
FROM ({RULE_SCORES}) GROUP BY provider_bin"""

CUSTOMER_REVIEW_LISTS = f"""
SELECT customer_bin,
    (row_number() OVER (PARTITION BY customer_bin ORDER BY risk_score DESC, row_id))::INT AS risk_rank,
    row_id, lot_id, provider_bin, contract_sum, risk_score, risk_level
FROM ({RULE_SCORES}) WHERE risk_level != 'GREEN'
QUALIFY risk_rank <= 10"""

CONCENTRATION_CLUSTERS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    FROM ({_PAIRS}) WHERE supplier_concentration > 0.5 AND customer_bin != 'nan'),
neighbours AS MATERIALIZED (
    SELECT DISTINCT one.provider_bin AS near, other.provider_bin AS far
    FROM links AS one JOIN links AS other USING (customer_bin)),
reachable(provider_bin, origin) AS (
    SELECT near, near FROM neighbours
    UNION
    SELECT far, origin FROM reachable JOIN neighbours ON near = provider_bin WHERE origin < far)
SELECT customer_bin, provider_bin, cluster_id,
    count(DISTINCT customer_bin) OVER cluster AS cluster_customers,
    count(DISTINCT provider_bin) OVER cluster AS cluster_providers,
    fsum(cp_total_value) OVER cluster AS cluster_value
FROM links
JOIN (SELECT provider_bin, min(origin) AS cluster_id FROM reachable GROUP BY ALL) USING (provider_bin)
WINDOW cluster AS (PARTITION BY cluster_id)"""

RISK_PROPAGATION = f"""
WITH RECURSIVE known AS MATERIALIZED (
    SELECT customer_bin, provider_bin::TEXT AS provider_bin, contract_sum, risk_score
    FROM ({RULE_SCORES}) WHERE customer_bin != 'nan'),
deals(party_type, party_id, partner_type, partner_id, contract_sum, risk_score) AS MATERIALIZED (
    SELECT 'customer', customer_bin, 'provider', provider_bin, contract_sum, risk_score FROM known
    UNION ALL
    SELECT 'provider', provider_bin, 'customer', customer_bin, contract_sum, risk_score FROM known),
spread(step, party_type, party_id, own_risk, network_risk) AS (
    SELECT 0, party_type, party_id, favg(risk_score), favg(risk_score) FROM deals GROUP BY ALL
    UNION ALL
    SELECT step + 1, deals.party_type, deals.party_id, favg(risk_score),
        0.5 * favg(risk_score) + 0.5 * fsum(contract_sum * network_risk) / fsum(contract_sum)
    FROM deals JOIN spread ON partner_type = spread.party_type AND partner_id = spread.party_id
    WHERE step < 10
    GROUP BY ALL)
SELECT party_type, party_id, own_risk, network_risk FROM spread WHERE step = 10"""
