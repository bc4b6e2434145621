"""Fit and apply the isolation forest on Spark.

Each tree samples independently from all rows. A hash of the row id defines a random order, and
training reads only a prefix of that order, so the forest is deterministic regardless of input order
or task retries. A forest has at most ``2 * trees * rows_per_tree`` nodes. Scoring is a scan in Arrow
batches.

Input DataFrames must have the six features, ``row_id``, and their row count as ``market_contracts``.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from bidsieve.config import ForestSettings
from bidsieve.functions.amounts import EPSILON
from bidsieve.model import trees
from bidsieve.model.inputs import FEATURE_COLUMNS
from bidsieve.operators.lookup import build_lookup
from bidsieve.operators.sizing import get_cpu_bound_partition_count
from bidsieve.schema import ROW_ID, Scope
from bidsieve.session import HOT_KEY_ROWS
from bidsieve.sources.scratch import materialize

# Pickle the trees module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(trees)

# Takes the six feature columns and returns a struct of ``mean_path`` and ``anomaly_score``.
Scorer = Callable[..., Column]

NODE_SCHEMA = (
    "tree_id int, node_id int, depth int, feature string, threshold double, "
    "left_id int, right_id int, node_size int"
)

_TREES_PER_TASK = 50


def _random_sort_key(settings: ForestSettings) -> Column:
    """Hash the seed and row id into a sort key uniformly distributed in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(settings.seed), ROW_ID), 11) / 2**53


def in_training_pool(settings: ForestSettings, row_count: Column) -> Column:
    """Return a predicate selecting enough of the random order for all trees to have disjoint samples.

    The safety margin is ten standard deviations. Fitting fails if the pool is still too small.
    """
    total_samples = settings.trees * settings.rows_per_tree
    return (
        _random_sort_key(settings) * row_count
        < total_samples + 10 * total_samples**0.5 + 100
    )


def fit_forest(features_df: DataFrame, settings: ForestSettings) -> DataFrame:
    """Fit the forest and return one row per node. Values at or below a threshold go to the left child."""
    forest_params = (settings.trees, settings.rows_per_tree, settings.seed)
    row_count = F.col("market_contracts")

    def fit_trees(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("_lot", "ascending"), (ROW_ID, "ascending")])
        points = np.column_stack([pool[name].to_numpy() for name in FEATURE_COLUMNS])
        first_tree = pool["_task"][0].as_py() * _TREES_PER_TASK
        tree_slice = slice(first_tree, first_tree + _TREES_PER_TASK)
        forest = trees.grow_forest(
            points, *forest_params, pool["market_contracts"][0].as_py(), tree_slice
        )
        tree, node = np.array(np.nonzero(forest.size), np.int32)
        feature = forest.feature[tree, node]
        split_columns = {
            "feature": np.array(FEATURE_COLUMNS, object)[feature],
            "threshold": forest.threshold[tree, node],
            "left_id": 2 * node + 1,
            "right_id": 2 * node + 2,
        }
        is_leaf = feature == trees.LEAF
        split_columns = {
            name: pc.if_else(is_leaf, None, pa.array(values))
            for name, values in split_columns.items()
        }
        node_columns = {
            "tree_id": first_tree + tree,
            "node_id": node,
            "depth": trees.node_depth(node),
        }
        return pa.table(
            node_columns | split_columns | {"node_size": forest.size[tree, node]}
        )

    num_tasks = ceil(settings.trees / _TREES_PER_TASK)
    pool = features_df.where(in_training_pool(settings, row_count))
    pool = pool.select(
        ROW_ID, row_count, _random_sort_key(settings).alias("_lot"), *FEATURE_COLUMNS
    )
    replicated_df = pool.withColumn(
        "_task", F.explode(F.lit(list(range(num_tasks))))
    ).repartitionById(num_tasks, "_task")
    return replicated_df.groupBy("_task").applyInArrow(fit_trees, NODE_SCHEMA)


def load_forest_scorer(nodes: DataFrame) -> Scorer:
    """Collect a node table and return a scoring UDF. The forest settings bound the table's size."""
    forest = _nodes_to_forest(nodes)

    @F.pandas_udf("mean_path double, anomaly_score double")
    def score(*features: pd.Series) -> pd.DataFrame:
        path_lengths = trees.mean_path_lengths(forest, np.column_stack(features))
        scores = trees.anomaly_scores(forest, path_lengths)
        return pd.DataFrame({"mean_path": path_lengths, "anomaly_score": scores})

    return score


def _nodes_to_forest(nodes: DataFrame) -> trees.Forest:
    feature_index = F.array_position(F.lit(list(FEATURE_COLUMNS)), F.col("feature")) - 1
    table = nodes.select(
        "tree_id",
        "node_id",
        F.coalesce(feature_index, F.lit(trees.LEAF)),
        F.coalesce("threshold", F.lit(float("inf"))),
        "node_size",
    ).toArrow()
    tree, node, feature, threshold, size = (
        column.to_numpy() for column in table.columns
    )
    forest = trees.allocate_forest(tree.max(initial=0) + 1, int(size.max(initial=1)))
    for array, values in zip(forest, (feature, threshold, size)):
        array[tree, node] = values
    return forest


def with_anomaly_score_per_scope(
    features_df: DataFrame, settings: ForestSettings, scope: Scope
) -> DataFrame:
    """Add ``anomaly_score`` from one forest per scope, for any number of scopes of any size.

    A small file's forest is larger than the file itself, so forests are fitted in the scoring task
    to avoid shuffling them. A large scope is split into chunks, each of which receives a copy of the
    training pool and fits an identical forest.
    """
    forest_params = (settings.trees, settings.rows_per_tree, settings.seed)
    columns = features_df.columns

    def fit_and_score(chunk: pa.Table) -> pa.Table:
        points = np.column_stack([chunk[name].to_numpy() for name in FEATURE_COLUMNS])
        order = np.lexsort([chunk[ROW_ID].to_numpy(), chunk["_lot"].to_numpy()])
        pool_indices = order[chunk["_in_pool"].to_numpy()[order]]
        forest = trees.grow_forest(
            points[pool_indices], *forest_params, chunk["market_contracts"][0].as_py()
        )
        is_assigned = chunk["_chunk"].to_numpy() == chunk["_own_chunk"].to_numpy()
        assigned_rows = (
            chunk.select(columns)
            if is_assigned.all()
            else chunk.select(columns).filter(is_assigned)
        )
        scores = trees.anomaly_scores(
            forest, trees.mean_path_lengths(forest, points[is_assigned])
        )
        return assigned_rows.append_column("anomaly_score", pa.array(scores))

    num_chunks = F.ceil(
        F.col("market_contracts") / (2 * HOT_KEY_ROWS.of(features_df.sparkSession))
    )
    target_chunks = F.when(F.col("_in_pool"), F.sequence(F.lit(0), num_chunks - 1))
    return (
        features_df.withColumn(
            "_in_pool", in_training_pool(settings, F.col("market_contracts"))
        )
        .withColumn("_lot", _random_sort_key(settings))
        .withColumn("_own_chunk", F.pmod(F.xxhash64(ROW_ID), num_chunks))
        .withColumn("_chunk", F.explode(target_chunks.otherwise(F.array("_own_chunk"))))
        .repartition(get_cpu_bound_partition_count(features_df), *scope, "_chunk")
        .groupBy(*scope, "_chunk")
        .applyInArrow(
            fit_and_score,
            StructType([*features_df.schema]).add("anomaly_score", DoubleType()),
        )
    )


def ml_risk(score: Column, min_score: Column, max_score: Column) -> Column:
    """Min-max scale an anomaly score so the maximum is 1 and the minimum is close to 0."""
    return 1 - (max_score - score) / (max_score - min_score + EPSILON)


def with_ml_risk(
    scored_df: DataFrame, scope: Scope = (), names: dict[str, str] | None = None
) -> DataFrame:
    """Add ``ml_risk`` from ``anomaly_score``, or one column per score-to-risk mapping in ``names``.

    Scaling needs the score range first, so the scores are materialized to avoid computing them twice.
    """
    names = names or {"anomaly_score": "ml_risk"}
    materialized_df = materialize(scored_df)
    score_ranges = materialized_df.groupBy(*scope).agg(
        F.count("*").alias("_rows"),
        *(F.min(score).alias(f"_lowest_{score}") for score in names),
        *(F.max(score).alias(f"_highest_{score}") for score in names),
    )
    risk_columns = (
        ml_risk(
            F.col(score), F.col(f"_lowest_{score}"), F.col(f"_highest_{score}")
        ).alias(risk)
        for score, risk in names.items()
    )
    return build_lookup(score_ranges, scope, "_rows")(materialized_df).select(
        *materialized_df.columns, *risk_columns
    )
