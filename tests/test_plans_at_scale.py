"""The plans that large, skewed inputs take: same results, and no step that would not scale."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from bidsieve import contract_features, score_contracts
from bidsieve.operators.cleaning import parse_contracts
from bidsieve.queries import (
    detectors,
    detectors_sql,
    profiles,
    profiles_sql,
    reports,
    reports_sql,
    scores,
    scores_sql,
    watchlists,
    watchlists_sql,
)
from bidsieve.schema import FIELDS
from bidsieve.session import DENSE_PAIR_ROWS
from bidsieve.sources.csv_files import read_contracts
from tests.support import (
    LARGE_INPUT_SPARK_CONF,
    assert_same_rows,
    run_sql,
    spark_settings,
)

QUERIES = [
    (profiles.contract_features, profiles_sql.CONTRACT_FEATURES),
    (detectors.pair_timeline, detectors_sql.PAIR_TIMELINE),
    (detectors.detect_low_competition, detectors_sql.LOW_COMPETITION),
    (scores.score_uploads_rules, scores_sql.SCORE_UPLOADS_RULES),
    (scores.threshold_scenarios_rules, scores_sql.THRESHOLD_SCENARIOS_RULES),
    (reports.high_risk_contracts_rules, reports_sql.HIGH_RISK_CONTRACTS_RULES),
    (watchlists.provider_risk_ranking, watchlists_sql.PROVIDER_RISK_RANKING),
    (watchlists.concentration_clusters, watchlists_sql.CONCENTRATION_CLUSTERS),
    (watchlists.risk_propagation, watchlists_sql.RISK_PROPAGATION),
]

UNSCALABLE_PLAN_PATTERNS = {
    "a join without keys": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python called row by row": r"BatchEvalPython",
    "a whole group's values in one buffer": r"\b(percentile|median|mode|collect_set)\(",
    "a window over the whole table": r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )",
}


def get_physical_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_results_and_plans_including_intermediate_tables(
    spark, odd_dir, monkeypatch, side_by_side
):
    plans = []
    write_parquet = DataFrameWriter.parquet

    def record(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        write_parquet(writer, path)

    def check(query, sql: str) -> None:
        result = query(spark, odd_dir)
        plans.append(get_physical_plan(result))
        assert_same_rows(result, run_sql(sql, odd_dir))

    monkeypatch.setattr(DataFrameWriter, "parquet", record)
    with spark_settings(spark, LARGE_INPUT_SPARK_CONF):
        side_by_side(check, {query.__name__: (query, sql) for query, sql in QUERIES})
    for fault, pattern in UNSCALABLE_PLAN_PATTERNS.items():
        assert not re.search(pattern, "\n".join(plans)), fault


def test_scoring_shuffles_the_contracts_once(spark, data_dir):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(scores.score_contracts_rules(spark, data_dir))
    path_of_contracts, _, rest = plan.partition("FileScan")
    assert "lot_id" in rest.splitlines()[0]
    assert path_of_contracts.count("Exchange") == path_of_contracts.count("Sort [") == 1


def test_validation_and_column_choice_reach_the_scan(spark, data_dir):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(profiles.pair_profile(spark, data_dir))
    assert "GreaterThan(contract_sum,0.0)" in plan and "IsNotNull(accept_date)" in plan
    assert "lot_id" not in plan and "paid_sum" not in plan


@pytest.mark.parametrize("id_column", [None, "n"])
def test_the_code_that_parses_csv_cells_is_short_enough_for_the_jvm_to_compile(
    spark, tmp_path, id_column
):
    (tmp_path / "a.csv").write_text(f"{','.join(FIELDS)},n\nL,1,c,5,0,2023-01-01,1,1")
    cells = read_contracts(spark, str(tmp_path), id_column)
    with spark_settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ), redirect_stdout(StringIO()) as code:
        parse_contracts(cells).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code.getvalue()))) <= 8000
    )


@pytest.mark.parametrize(
    ("analysis", "most"), [(contract_features, 8), (score_contracts, 6)]
)
def test_the_register_is_scanned_few_times_even_with_a_dense_pair(
    spark, contracts, any_plan, analysis, most
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with spark_settings(spark, {DENSE_PAIR_ROWS.key: "20"}):
        scored = analysis(contracts.mapInArrow(count_rows, contracts.schema)).collect()
    assert rows_read.value <= most * len(scored)
