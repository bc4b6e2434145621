"""The rule-based scoring and what-if queries in DuckDB SQL."""

from bidsieve.queries import common_sql as common
from bidsieve.queries.common_sql import (
    FIELDS,
    RULE_SCORES,
    RULES,
    SCORES,
    VALID_CONTRACTS,
    risk_level_sql,
    risk_score_sql,
    round_score_sql,
)
from bidsieve.queries.validation_sql import READ_UPLOAD_RECORDS, parse_fields_sql

SCORE_CONTRACTS_RULES = f"SELECT row_id, {FIELDS}, {SCORES} FROM ({RULE_SCORES})"

SCORE_YEARS_RULES = f"""
SELECT row_id, market::INT AS year, {SCORES}
FROM ({common.rule_scores_sql(VALID_CONTRACTS, "year(accept_date)")})"""

_CONTRACTS_AS_OF_CUTOFF = f"""
FROM ({VALID_CONTRACTS})
JOIN (SELECT DISTINCT (date_trunc('quarter', received_at) + INTERVAL 3 MONTH)::TIMESTAMP AS cutoff
    FROM ({VALID_CONTRACTS})) ON received_at < cutoff"""

RISK_LEVEL_HISTORY = f"""
SELECT row_id, market AS valid_from, lead(market) OVER (PARTITION BY row_id ORDER BY market) AS valid_to,
    risk_level, risk_score
FROM (FROM ({common.rule_scores_sql(_CONTRACTS_AS_OF_CUTOFF, "cutoff")})
    QUALIFY risk_level IS DISTINCT FROM lag(risk_level) OVER (PARTITION BY row_id ORDER BY market))"""

_CONTRACTS_AS_OF_ARRIVAL = f"""
SELECT known.*, new.row_id AS newest FROM ({VALID_CONTRACTS}) AS known
JOIN ({VALID_CONTRACTS}) AS new ON (known.received_at, known.row_id) <= (new.received_at, new.row_id)
WHERE new.received_at >= '2024-01-01'"""

FACTORS_ON_ARRIVAL = f"""
SELECT row_id, supplier_concentration, contract_splitting, low_competition
FROM ({common.rules_sql(common.features_sql(_CONTRACTS_AS_OF_ARRIVAL, "newest"))}) WHERE row_id = newest"""

_UPLOADED_CONTRACTS = common.valid_contracts_sql(
    parse_fields_sql(f"SELECT *, record_no AS row_id FROM ({READ_UPLOAD_RECORDS})")
)

SCORE_UPLOADS_RULES = f"""
SELECT upload_id, record_no, lot_id, contract_sum, {SCORES}
FROM ({common.rule_scores_sql(_UPLOADED_CONTRACTS, "upload_id")})"""

_AUDITED_CONTRACTS = f"""
SELECT * REPLACE (row_number() OVER (ORDER BY upload_id, record_no) AS row_id) FROM ({_UPLOADED_CONTRACTS})
WHERE customer_bin != 'nan'
  AND upload_id IN (SELECT min(upload_id) FROM contract_uploads GROUP BY csv_text)"""

# Expected scores from auditing the uploads as files, excluding unknown customers and the isolation forest.
AUDIT_RULE_SCORES = f"SELECT upload_id, record_no, {FIELDS}, {SCORES} FROM ({common.rule_scores_sql(_AUDITED_CONTRACTS)})"

_HIGHEST_RISK = risk_score_sql(
    "greatest(0.5 * statistical_score + 0.5, IF(price_extreme, 0.8, 0))"
)

RISK_LEVEL_BOUNDS = f"""
SELECT row_id, {round_score_sql(risk_score_sql())} AS min_risk_score, {round_score_sql(_HIGHEST_RISK)} AS max_risk_score,
    {risk_level_sql(risk_score_sql())} AS min_level, {risk_level_sql(_HIGHEST_RISK)} AS max_level,
    min_level != max_level AS model_decides
FROM ({RULES})"""

_REWEIGHTED_RISK = """(price_anomaly * (price_weight / whole)
    + supplier_concentration * (concentration_weight / whole)
    + contract_splitting * (splitting_weight / whole)
    + low_competition * (competition_weight / whole))"""

WEIGHT_SCENARIOS_RULES = f"""
WITH usable AS (
    SELECT *, price_weight + concentration_weight + splitting_weight + competition_weight AS whole
    FROM weight_settings
    WHERE isfinite(whole) AND whole > 0
      AND least(price_weight, concentration_weight, splitting_weight, competition_weight) >= 0)
SELECT setting_id, {risk_level_sql(risk_score_sql())} AS default_level, {risk_level_sql(_REWEIGHTED_RISK)} AS new_level,
    count(*) AS contracts, fsum(contract_sum) AS total_value
FROM (SELECT *, unnest((SELECT list(usable) FROM usable), recursive := true) FROM ({RULES}))
GROUP BY ALL"""

_RULES_PER_THRESHOLD_SETTING = common.rules_sql(
    f"""SELECT *, unnest((SELECT list(setting) FROM threshold_settings AS setting), recursive := true)
    FROM ({common.features_sql(VALID_CONTRACTS)})""",
    count_share="coalesce(nullif(concentration_threshold, 'NaN'), 0.5)",
    band_contracts="coalesce(splitting_contracts, 5)",
    thin_ratio="coalesce(nullif(competition_ratio, 'NaN'), 0.2)",
)

THRESHOLD_SCENARIOS_RULES = f"""
SELECT setting_id,
    count(*) FILTER (supplier_concentration > 0.5) AS concentration_flagged,
    count(*) FILTER (contract_splitting > 0.5) AS splitting_flagged,
    count(*) FILTER (low_competition > 0.5) AS competition_flagged,
    {common.LEVEL_COUNTS}, favg(risk_score) AS avg_risk_score
FROM threshold_settings LEFT JOIN ({common.published_scores_sql(_RULES_PER_THRESHOLD_SETTING)}) USING (setting_id)
GROUP BY setting_id"""

_DEDUPLICATED_CONTRACTS = f"""
SELECT {FIELDS}, min(row_id) AS row_id, count(*) AS copies FROM ({VALID_CONTRACTS}) GROUP BY {FIELDS}"""

REPEAT_IMPACT_RULES = f"""
SELECT row_id, copies,
    every.risk_score AS score_with_repeats, every.risk_level AS level_with_repeats,
    kept.risk_score AS score_without_repeats, kept.risk_level AS level_without_repeats
FROM ({RULE_SCORES}) AS every JOIN ({common.rule_scores_sql(_DEDUPLICATED_CONTRACTS)}) AS kept USING (row_id)
WHERE every.risk_level != kept.risk_level"""
