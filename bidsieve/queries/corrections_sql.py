"""DuckDB SQL equivalents of the correction queries."""

from bidsieve.queries.common_sql import (
    FIELDS,
    RULE_SCORES,
    rule_scores_sql,
    valid_contracts_sql,
)
from bidsieve.queries.profiles_sql import pair_profile_sql

CORRECTED_REGISTER = f"""
SELECT row_id, {FIELDS}, NULL::BIGINT AS correction_id
FROM contract_register ANTI JOIN contract_corrections USING (row_id)
UNION ALL
SELECT row_id, {FIELDS}, correction_id
FROM contract_corrections
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY issued_at DESC, correction_id DESC) = 1
    AND NOT withdrawn"""

CORRECTED_PAIR_PROFILE = pair_profile_sql(valid_contracts_sql(CORRECTED_REGISTER))

LEVEL_CHANGES = f"""
SELECT row_id,
    CASE WHEN old.row_id IS NULL THEN 'added' WHEN new.row_id IS NULL THEN 'removed'
        WHEN old.risk_level = 'GREEN' OR new.risk_level = 'RED' THEN 'raised' ELSE 'lowered'
    END AS change_kind,
    row_id IN (SELECT row_id FROM contract_corrections) AS corrected,
    old.risk_score AS old_score, old.risk_level AS old_level,
    new.risk_score AS new_score, new.risk_level AS new_level
FROM ({RULE_SCORES}) AS old
FULL JOIN ({rule_scores_sql(valid_contracts_sql(CORRECTED_REGISTER))}) AS new USING (row_id)
WHERE old.risk_level IS DISTINCT FROM new.risk_level"""
