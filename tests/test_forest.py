"""Tests for the isolation forest's structure, scores and downstream outputs."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from bidsieve.config import ForestSettings
from bidsieve.jobs.saved_model import SavedModel
from bidsieve.model import trees
from bidsieve.model.forest import NODE_SCHEMA, fit_forest, load_forest_scorer
from bidsieve.model.inputs import FEATURE_COLUMNS
from bidsieve.operators.cleaning import clean_contracts
from bidsieve.plans import outliers
from bidsieve.queries import detectors, detectors_sql, forest, scores_sql
from bidsieve.sources.dataset import received_before, register
from tests.support import (
    assert_same_rows,
    column,
    make_contract,
    generate_random_contracts,
    run_sql,
    table,
)


def to_pandas_by_row_id(df) -> pd.DataFrame:
    arrow_table = df.toArrow() if hasattr(df, "toArrow") else df
    return arrow_table.to_pandas().set_index("row_id").sort_index()


def average_path_length(size: int) -> float:
    if size <= 2:
        return size - 1
    return 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size


def compute_reference_scores(training_rows: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute anomaly scores using a simple recursive isolation forest with an independent RNG."""
    rng = random.Random(7)
    path_lengths = np.zeros(len(rows))

    def split_node(sample: np.ndarray, row_indices: np.ndarray, depth: int) -> None:
        low, high = sample.min(axis=0), sample.max(axis=0)
        if depth == 8 or (low == high).all():
            path_lengths[row_indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(np.flatnonzero(low < high).tolist())
        threshold = min(
            rng.uniform(low[feature], high[feature]),
            np.nextafter(high[feature], -np.inf),
        )
        for compare in (np.less_equal, np.greater):
            sample_mask = compare(sample[:, feature], threshold)
            row_mask = compare(rows[row_indices, feature], threshold)
            split_node(sample[sample_mask], row_indices[row_mask], depth + 1)

    for _ in range(200):
        split_node(
            training_rows[rng.sample(range(len(training_rows)), 256)],
            np.arange(len(rows)),
            0,
        )
    return 2 ** (-path_lengths / 200 / average_path_length(256))


def assert_scores_close(actual: pd.Series, reference_scores: np.ndarray) -> None:
    expected = pd.Series(reference_scores, actual.index)
    assert actual.rank().corr(expected.rank()) >= 0.9
    assert (actual - expected).abs().mean() <= 0.03


@pytest.fixture(scope="module")
def inputs(spark, data_dir) -> pd.DataFrame:
    return to_pandas_by_row_id(forest.model_inputs_scaled(spark, data_dir))


@pytest.fixture(scope="module")
def nodes(spark, data_dir) -> dict:
    rows = forest.isolation_forest_fit(spark, data_dir).collect()
    return {(node.tree_id, node.node_id): node for node in rows}


@pytest.fixture(scope="module")
def scored(spark, data_dir) -> pd.DataFrame:
    return to_pandas_by_row_id(forest.isolation_forest_score(spark, data_dir))


def test_trees_are_well_formed(nodes):
    assert [nodes[tree_id, 0].node_size for tree_id in range(200)] == [256] * 200
    for (tree_id, _), node in nodes.items():
        assert node.node_size > 0 and node.depth <= 8
        if node.feature is None:
            assert (node.threshold, node.left_id, node.right_id) == (None, None, None)
        else:
            left = nodes[tree_id, node.left_id]
            right = nodes[tree_id, node.right_id]
            assert left.node_size + right.node_size == node.node_size
            assert left.depth == right.depth == node.depth + 1


def test_scores_can_be_recomputed_from_nodes_and_scaled_features(nodes, inputs, scored):
    feature_values = {name: inputs[name].to_numpy() for name in FEATURE_COLUMNS}
    path_lengths = np.zeros(len(inputs))

    def traverse(node, row_indices: np.ndarray) -> None:
        if node.feature is None:
            path_lengths[row_indices] += (
                node.depth + average_path_length(node.node_size)
            ) / 200
            return
        left_mask = feature_values[node.feature][row_indices] <= node.threshold
        traverse(nodes[node.tree_id, node.left_id], row_indices[left_mask])
        traverse(nodes[node.tree_id, node.right_id], row_indices[~left_mask])

    for tree_id in range(200):
        traverse(nodes[tree_id, 0], np.arange(len(inputs)))
    score = 2 ** (-path_lengths / average_path_length(256))
    risk = 1 - (score.max() - score) / (score.max() - score.min() + 1e-6)
    np.testing.assert_allclose(
        scored, np.column_stack([path_lengths, score, risk]), atol=1e-12
    )


def test_scores_match_reference_forest(inputs, scored):
    assert_scores_close(
        scored.anomaly_score,
        compute_reference_scores(inputs.to_numpy(), inputs.to_numpy()),
    )


def test_fixed_tree_matches_hand_computed_scores(spark):
    tree = [
        (0, 0, 0, "log_sum", 1.0, 1, 2, 4),
        (0, 1, 1, *[None] * 4, 1),
        (0, 2, 1, *[None] * 4, 3),
    ]
    scorer = load_forest_scorer(table(spark, tree, NODE_SCHEMA))
    scored_df = table(spark, [(1.0,), (1.5,)], "value double").select(
        scorer(*["value"] * 6)
    )
    actual = [tuple(row[0]) for row in scored_df.collect()]
    np.testing.assert_allclose(actual, [(1, 0.68774), (2.20739, 0.43766)], atol=1e-5)


def test_grow_forest_splits_adjacent_doubles_but_not_identical_rows():
    pool = np.array([[1.0], [1.0], [np.nextafter(1.0, 2)]])
    fitted = trees.grow_forest(pool, trees=50, rows_per_tree=256, seed=1)
    assert (fitted.size == [3, 2, 1, 0, 0, 0, 0]).all()


@pytest.mark.parametrize(
    ("rows", "distinct"), [(51_200, 32_412), (10**6, 49_918), (10**12, 51_200)]
)
def test_tree_sample_overlap_matches_independent_sampling(rows, distinct):
    samples = trees.draw_samples(rows, trees=200, rows_per_tree=256, seed=42)
    assert {len(set(sample)) for sample in samples} == {256}
    assert len(np.unique(samples)) == pytest.approx(distinct, rel=0.01)


def test_trees_are_independent_of_task_assignment():
    pool = np.random.default_rng(0).random((3000, 6))
    full, subset = (
        trees.grow_forest(pool, 10, 256, 1, 10**9, tree_slice)
        for tree_slice in (slice(None), slice(4, 7))
    )
    assert all(
        np.array_equal(full_array[4:7], subset_array)
        for full_array, subset_array in zip(full, subset)
    )


def test_sampled_pool_covers_input_range_and_ignores_row_order(spark):
    features_df = spark.range(50_000).selectExpr(
        "id AS row_id",
        "50000 AS market_contracts",
        *(f"double(id) AS {name}" for name in FEATURE_COLUMNS),
    )
    settings = ForestSettings(trees=100, rows_per_tree=32)
    fitted = fit_forest(features_df, settings)
    assert_same_rows(
        fit_forest(features_df.repartition(5, "log_sum"), settings), fitted, tolerance=0
    )
    thresholds = column(fitted.where("node_id = 0"), "threshold", "tree_id")
    assert (
        min(thresholds) < 10_000
        and max(thresholds) > 40_000
        and 20_000 < np.mean(thresholds) < 30_000
    )


@pytest.mark.parametrize("count", [1, 40])
def test_identical_contracts_get_maximum_ml_risk(spark, count):
    rows = [
        make_contract(index, provider_bin=index % 7, contract_sum=0.1)
        for index in range(count)
    ]
    actual = to_pandas_by_row_id(
        outliers.with_forest_scores(outliers.build_forest_inputs(table(spark, rows)))
    )
    np.testing.assert_allclose(actual[["anomaly_score", "ml_risk"]], [[0.5, 1]] * count)


def test_outliers_are_rows_above_90th_percentile(spark, data_dir, scored):
    actual = to_pandas_by_row_id(forest.forest_outliers(spark, data_dir))
    cutoff = scored.anomaly_score.quantile(0.9)
    assert actual.anomaly_score.equals(
        scored.anomaly_score[scored.anomaly_score > cutoff]
    )
    np.testing.assert_allclose(actual.score_cutoff, cutoff)


def test_price_factor_blends_statistical_and_forest_scores(
    spark, data_dir, scored, scores
):
    actual = to_pandas_by_row_id(detectors.detect_price_anomalies(spark, data_dir))
    statistical_scores = to_pandas_by_row_id(
        run_sql(detectors_sql.PRICE_STATISTICAL_SCORE, data_dir)
    ).statistical_score
    extreme_ids = to_pandas_by_row_id(
        run_sql(detectors_sql.EXTREME_PRICE_CONTRACTS, data_dir)
    ).index
    expected = np.maximum(
        statistical_scores / 2 + scored.ml_risk / 2,
        0.8 * actual.index.isin(extreme_ids),
    )
    assert actual.ml_risk.equals(scored.ml_risk)
    np.testing.assert_allclose(actual.price_anomaly, expected)
    np.testing.assert_array_equal(
        to_pandas_by_row_id(scores).price_anomaly, actual.price_anomaly.round(3)
    )


def test_outlier_explanations_identify_injected_anomalous_feature(spark):
    rng = random.Random(4)
    rows = [
        make_contract(
            index,
            provider_bin=index % 9,
            contract_sum=amount,
            paid_sum=amount * rng.random(),
        )
        for index in range(1000)
        for amount in [rng.uniform(900, 1100)]
    ]
    for row in rows[:5]:
        row["paid_sum"] = row["contract_sum"] * rng.uniform(30, 60)
    reasons = to_pandas_by_row_id(outliers.explain_outliers(table(spark, rows)))
    top_reasons = reasons[reasons.reason_rank == 1].loc[range(5)]
    assert set(zip(top_reasons.input_name, top_reasons.direction)) == {
        ("payment_ratio", "high")
    }
    assert (reasons.groupby("row_id").input_name.nunique() == 6).all()
    np.testing.assert_allclose(reasons.groupby("row_id").blame_share.sum(), 1)


def test_published_score_is_within_range_across_five_seeds(spark, data_dir, scores):
    actual = to_pandas_by_row_id(forest.forest_seed_stability(spark, data_dir))
    bounds = to_pandas_by_row_id(run_sql(scores_sql.RISK_LEVEL_BOUNDS, data_dir))
    assert (
        to_pandas_by_row_id(scores)
        .risk_score.between(actual.min_risk_score, actual.max_risk_score)
        .all()
    )
    assert (bounds.min_risk_score <= actual.min_risk_score).all()
    assert (actual.max_risk_score <= bounds.max_risk_score).all()
    assert (actual.red_runs + actual.yellow_runs + actual.green_runs == 5).all()
    assert 0 < (actual.max_ml_risk - actual.min_ml_risk).mean() < 0.15


def test_saved_model_matches_fresh_fit_on_training_data(
    spark, contracts, scored, tmp_path
):
    SavedModel.train(contracts, str(tmp_path))
    rescored = to_pandas_by_row_id(
        SavedModel.load(spark, str(tmp_path)).score(contracts)
    )
    np.testing.assert_allclose(rescored.ml_risk, scored.ml_risk, atol=1e-12)


def test_saved_model_scores_new_contracts_using_only_training_statistics(
    spark, tmp_path
):
    history = generate_random_contracts(400)
    SavedModel.train(table(spark, history), str(tmp_path))
    model = SavedModel.load(spark, str(tmp_path))
    unseen_pair_row = make_contract(
        1, provider_bin=-1, customer_bin="new", order_method_id=None, contract_sum=1e15
    )
    known_pair_row = make_contract(2, customer_bin="hot", contract_sum=1e-9)
    actual = to_pandas_by_row_id(
        model.score(table(spark, [unseen_pair_row, known_pair_row]))
    )

    customer_mean = np.mean(
        [row["contract_sum"] for row in history if row["customer_bin"] == "hot"]
    )
    assert actual.loc[1, list(FEATURE_COLUMNS[2:])].tolist() == [0, 0, 0, 9]
    assert actual.loc[
        2, ["customer_avg_value", "price_category"]
    ].tolist() == pytest.approx([customer_mean, 0])
    assert actual.ml_risk.between(0, 1).all()
    assert (
        model.score(table(spark, [known_pair_row])).first().ml_risk == actual.ml_risk[2]
    )


def test_held_out_arrival_scores_match_reference_forest(spark, data_dir, tmp_path):
    arrivals = to_pandas_by_row_id(
        forest.forest_score_new_arrivals(spark, data_dir, str(tmp_path))
    )
    history = clean_contracts(register(spark, data_dir)).where(received_before())
    training_rows = to_pandas_by_row_id(
        SavedModel.load(spark, str(tmp_path)).score(history)
    )
    assert len(arrivals) and not set(arrivals.index) & set(training_rows.index)
    feature_matrices = (
        pdf[list(FEATURE_COLUMNS)].to_numpy() for pdf in (training_rows, arrivals)
    )
    assert_scores_close(
        arrivals.anomaly_score, compute_reference_scores(*feature_matrices)
    )


def test_empty_history_returns_no_scores(spark, data_dir):
    assert (
        forest.forest_score_new_arrivals(
            spark, data_dir, history_end="1900-01-01"
        ).count()
        == 0
    )
