"""Test the full risk score's invariants and its consistency with the rule-based score."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from bidsieve.plans import scenarios
from bidsieve.plans.scoring import score_contracts
from bidsieve.queries import scores as score_queries
from bidsieve.queries import scores_sql
from bidsieve.schema import MissingColumnsError
from bidsieve.sources import dataset
from bidsieve.sources.published import read_published
from tests.support import (
    LARGE_INPUT_SPARK_CONF,
    assert_same_rows,
    make_contract,
    run_sql,
    spark_settings,
    table,
)

FOREST_DEPENDENT = ["price_anomaly", "risk_score", "risk_level"]


def test_forest_independent_columns_match_rule_scores(scores, data_dir):
    rule_scores = run_sql(scores_sql.SCORE_CONTRACTS_RULES, data_dir)
    assert scores.columns == rule_scores.column_names
    assert_same_rows(
        scores.drop(*FOREST_DEPENDENT), rule_scores.drop_columns(FOREST_DEPENDENT)
    )


def test_risk_is_within_forest_independent_bounds(spark, scores, data_dir):
    bounds_df = spark.createDataFrame(run_sql(scores_sql.RISK_LEVEL_BOUNDS, data_dir))
    within_bounds_df = scores.join(bounds_df, "row_id").where(
        "risk_score BETWEEN min_risk_score AND max_risk_score AND risk_level IN (min_level, max_level)"
    )
    assert within_bounds_df.count() == scores.count()


def test_scores_are_invariant_to_row_order_plan_time_zone_and_invalid_rows(
    spark, scores, data_dir
):
    shuffled_df = dataset.register(spark, data_dir).repartition(5, "lot_id")
    with spark_settings(
        spark, LARGE_INPUT_SPARK_CONF | {"spark.sql.session.timeZone": "Asia/Almaty"}
    ):
        assert_same_rows(score_contracts(shuffled_df), scores, tolerance=0)


def test_task_retries_do_not_change_scores(contracts, scores):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost, made up for the test")

    flaky_df = contracts.mapInArrow(fail_at_end_of_first_attempt, contracts.schema)
    assert_same_rows(score_contracts(flaky_df), scores, tolerance=0)


def test_ignores_extra_columns_even_with_conflicting_names(scores):
    conflicting_columns = dict.fromkeys(
        ["risk_score", "provider_contracts", "p50", "lot.title"], F.lit(9.0)
    )
    assert_same_rows(score_contracts(scores.withColumns(conflicting_columns)), scores)


def test_returns_empty_result_when_no_rows_are_valid(spark, scores):
    actual_df = score_contracts(table(spark, [make_contract(1, contract_sum=0.0)]))
    assert_same_rows(actual_df, scores.limit(0))


def test_requires_row_id_column(contracts):
    with pytest.raises(MissingColumnsError, match="row_id, paid_sum"):
        score_contracts(contracts.drop("row_id", "paid_sum"))


def test_reweighting_reuses_forest_and_skips_invalid_settings(spark, odd_dir, tmp_path):
    summaries = sorted(
        score_queries.reweight_risk(spark, odd_dir, str(tmp_path)).collect()
    )
    default_summary, no_price_summary, *invalid_summaries = summaries
    published_df = read_published(spark, str(tmp_path))
    scores = score_queries.score_contracts(spark, odd_dir)

    assert (
        published_df.count()
        == 2 * scores.count()
        == 2 * default_summary.total_contracts
    )
    assert_same_rows(
        published_df.where("setting_id = 1").drop("setting_id"),
        scores.select("row_id", "risk_score", "risk_level"),
    )
    assert default_summary.avg_risk_score == pytest.approx(
        scores.agg(F.avg("risk_score")).first()[0]
    )
    level_transitions = (
        run_sql(scores_sql.WEIGHT_SCENARIOS_RULES, odd_dir)
        .to_pandas()
        .query("setting_id == 2")
    )
    for level, count in level_transitions.groupby("new_level").contracts.sum().items():
        assert no_price_summary[f"{level.lower()}_contracts"] == count
    assert no_price_summary[1:6] == (True, 0, 3 / 6, 1 / 6, 2 / 6)
    assert {summary[1:] for summary in invalid_summaries} == {(False, *[None] * 9)}


@pytest.mark.parametrize("count", [0, 25])
def test_batched_cross_join_returns_all_row_setting_combinations(spark, count):
    settings_df = spark.range(count).toDF("setting_id")
    joined_df = scenarios.cross_join_settings(spark.range(3), settings_df, per_pass=10)
    assert sorted(joined_df.collect()) == [
        (row, setting) for row in range(3) for setting in range(count)
    ]
