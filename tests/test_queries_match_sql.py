"""Every query that SQL can state gives the rows of its DuckDB statement."""

from __future__ import annotations

import pytest

from bidsieve.queries import (
    corrections,
    corrections_sql,
    detectors,
    detectors_sql,
    forest,
    forest_sql,
    profiles,
    profiles_sql,
    reports,
    reports_sql,
    scores,
    scores_sql,
    validation,
    validation_sql,
    watchlists,
    watchlists_sql,
)
from tests.odd_data import write_edge_case_data
from tests.support import assert_same_rows, run_sql

QUERIES = [
    (validation.clean_register, validation_sql.CLEAN_REGISTER),
    (validation.rejected_rows, validation_sql.REJECTED_ROWS),
    (validation.field_quality, validation_sql.FIELD_QUALITY),
    (validation.dataset_extent, validation_sql.DATASET_EXTENT),
    (validation.repeated_lots, validation_sql.REPEATED_LOTS),
    (validation.check_upload_files, validation_sql.CHECK_UPLOAD_FILES),
    (validation.read_upload_records, validation_sql.READ_UPLOAD_RECORDS),
    (profiles.row_features, profiles_sql.ROW_FEATURES),
    (profiles.price_deciles, profiles_sql.PRICE_DECILES),
    (profiles.contract_features, profiles_sql.CONTRACT_FEATURES),
    (profiles.provider_profile, profiles_sql.PROVIDER_PROFILE),
    (profiles.customer_profile, profiles_sql.CUSTOMER_PROFILE),
    (profiles.pair_profile, profiles_sql.PAIR_PROFILE),
    (profiles.method_profile, profiles_sql.METHOD_PROFILE),
    (profiles.method_price_stats, profiles_sql.METHOD_PRICE_STATS),
    (profiles.market_shares, profiles_sql.MARKET_SHARES),
    (profiles.pair_shares, profiles_sql.PAIR_SHARES),
    (profiles.provider_win_rates, profiles_sql.PROVIDER_WIN_RATES),
    (detectors.price_statistical_score, detectors_sql.PRICE_STATISTICAL_SCORE),
    (detectors.extreme_price_contracts, detectors_sql.EXTREME_PRICE_CONTRACTS),
    (detectors.detect_supplier_concentration, detectors_sql.SUPPLIER_CONCENTRATION),
    (detectors.detect_contract_splitting, detectors_sql.CONTRACT_SPLITTING),
    (detectors.detect_low_competition, detectors_sql.LOW_COMPETITION),
    (detectors.pair_timeline, detectors_sql.PAIR_TIMELINE),
    (detectors.pair_band_stats, detectors_sql.PAIR_BAND_STATS),
    (detectors.rule_hits, detectors_sql.RULE_HITS),
    (detectors.rule_coverage, detectors_sql.RULE_COVERAGE),
    (forest.model_inputs_scaled, forest_sql.MODEL_INPUTS_SCALED),
    (scores.score_contracts_rules, scores_sql.SCORE_CONTRACTS_RULES),
    (scores.score_years_rules, scores_sql.SCORE_YEARS_RULES),
    (scores.risk_level_history_rules, scores_sql.RISK_LEVEL_HISTORY),
    (scores.score_uploads_rules, scores_sql.SCORE_UPLOADS_RULES),
    (scores.risk_level_bounds, scores_sql.RISK_LEVEL_BOUNDS),
    (scores.weight_scenarios_rules, scores_sql.WEIGHT_SCENARIOS_RULES),
    (scores.threshold_scenarios_rules, scores_sql.THRESHOLD_SCENARIOS_RULES),
    (scores.repeat_impact_rules, scores_sql.REPEAT_IMPACT_RULES),
    (reports.risk_summary_rules, reports_sql.RISK_SUMMARY_RULES),
    (reports.level_distribution_rules, reports_sql.LEVEL_DISTRIBUTION_RULES),
    (reports.score_histogram_rules, reports_sql.SCORE_HISTOGRAM_RULES),
    (reports.factor_means_rules, reports_sql.FACTOR_MEANS_RULES),
    (reports.factor_prevalence_rules, reports_sql.FACTOR_PREVALENCE_RULES),
    (reports.monthly_levels_rules, reports_sql.MONTHLY_LEVELS_RULES),
    (reports.value_at_risk_rules, reports_sql.VALUE_AT_RISK_RULES),
    (reports.top_risks_rules, reports_sql.TOP_RISKS_RULES),
    (reports.high_risk_contracts_rules, reports_sql.HIGH_RISK_CONTRACTS_RULES),
    (watchlists.top_concentrated_pairs, watchlists_sql.TOP_CONCENTRATED_PAIRS),
    (watchlists.captive_providers, watchlists_sql.CAPTIVE_PROVIDERS),
    (watchlists.limited_provider_customers, watchlists_sql.LIMITED_PROVIDER_CUSTOMERS),
    (watchlists.splitting_episodes, watchlists_sql.SPLITTING_EPISODES),
    (watchlists.provider_risk_ranking, watchlists_sql.PROVIDER_RISK_RANKING),
    (watchlists.customer_review_lists, watchlists_sql.CUSTOMER_REVIEW_LISTS),
    (watchlists.concentration_clusters, watchlists_sql.CONCENTRATION_CLUSTERS),
    (watchlists.risk_propagation, watchlists_sql.RISK_PROPAGATION),
    (corrections.merge_corrections, corrections_sql.CORRECTED_REGISTER),
    (corrections.refresh_pair_profile, corrections_sql.CORRECTED_PAIR_PROFILE),
    (corrections.rescore_after_corrections, corrections_sql.LEVEL_CHANGES),
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("empty"))
    write_edge_case_data(spark, folder, empty=True)
    return folder


@pytest.mark.parametrize("folder_name", ["data_dir", "odd_dir", "empty_dir"])
def test_queries_give_the_rows_of_their_sql(spark, request, side_by_side, folder_name):
    folder = request.getfixturevalue(folder_name)

    def check(query, sql: str) -> None:
        assert_same_rows(query(spark, folder), run_sql(sql, folder))

    side_by_side(check, {query.__name__: (query, sql) for query, sql in QUERIES})
