"""DuckDB SQL equivalents of the detector queries."""

from bidsieve.queries.common_sql import RULES, VALID_CONTRACTS

_FLAGS = {
    "price": "price_iqr_fence, price_extreme",
    "concentration": (
        "count_concentration, captive_provider, spend_concentration, long_term_exclusive, "
        "market_dominance"
    ),
    "splitting": "split_near_equal, split_similar, split_round_amounts, split_rapid_sequence",
    "competition": "thin_method, single_source, limited_providers, high_win_rate, closed_market",
}
_RULE_FACTORS = ", ".join(
    f"('{name}', '{factor}')"
    for factor, names in _FLAGS.items()
    for name in names.split(", ")
)
_ALL_RULES = f"(VALUES {_RULE_FACTORS}) AS every_rule(rule_name, factor)"
_HITS = f"""
FROM (UNPIVOT ({RULES}) ON {", ".join(_FLAGS.values())} INTO NAME rule_name VALUE fired)
WHERE fired"""

PRICE_STATISTICAL_SCORE = f"""
SELECT row_id, price_deviation, price_iqr_fence, statistical_score FROM ({RULES})"""

EXTREME_PRICE_CONTRACTS = f"""
SELECT row_id, provider_bin, contract_sum, price_cutoff FROM ({RULES}) WHERE price_extreme"""

SUPPLIER_CONCENTRATION = f"""
SELECT row_id, {_FLAGS["concentration"]}, supplier_concentration FROM ({RULES})"""

CONTRACT_SPLITTING = (
    f"SELECT row_id, {_FLAGS['splitting']}, contract_splitting FROM ({RULES})"
)

LOW_COMPETITION = (
    f"SELECT row_id, {_FLAGS['competition']}, low_competition FROM ({RULES})"
)

PAIR_TIMELINE = f"""
SELECT row_id, sequence_no, prev_date, days_since_last, onward_count FROM ({RULES})"""

PAIR_BAND_STATS = f"SELECT row_id, band_count, band_cv, band_round_share FROM ({RULES})"

RULE_HITS = f"SELECT row_id, rule_name, factor FROM ({_HITS}) JOIN {_ALL_RULES} USING (rule_name)"

RULE_COVERAGE = f"""
SELECT rule_name, count(row_id) AS contracts, count(DISTINCT provider_bin) AS providers,
    coalesce(fsum(contract_sum), 0) AS flagged_value,
    count(*) FILTER (rules_fired = 1) AS only_rule_contracts,
    100 * count(row_id) / nullif((SELECT count(*) FROM ({VALID_CONTRACTS})), 0) AS percent
FROM {_ALL_RULES}
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY row_id) AS rules_fired FROM ({_HITS}))
    USING (rule_name)
GROUP BY rule_name"""
