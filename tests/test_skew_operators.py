"""Test lookups, key filters, row numbering and connected components for correctness and skew handling."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bidsieve.functions.amounts import total
from bidsieve.operators import key_filter
from bidsieve.operators import lookup as lookups
from bidsieve.operators.components import connected_components
from bidsieve.operators.numbering import get_top_n, with_row_number, with_shared_rank
from tests.support import (
    LARGE_INPUT_SPARK_CONF,
    assert_same_rows,
    column,
    spark_settings,
    table,
)


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows: a third with key 0, a third with a null key, and the rest spread over 100 keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 100 + 1 END AS key"
    return spark.range(9000).selectExpr("id AS row_id", key_expr)


def build_lookup_table(df):
    key_counts_df = df.filter("key != 7").groupBy("key").count()
    return key_counts_df.withColumn(
        "label", F.expr("IF(key % 2 = 0, NULL, string(key))")
    )


@pytest.mark.parametrize("max_hot_keys", [1, 10_000])
def test_lookup_matches_left_join(skewed, any_plan, monkeypatch, max_hot_keys):
    monkeypatch.setattr(lookups, "MAX_HOT_KEYS", max_hot_keys)
    joined_df = lookups.build_lookup(build_lookup_table(skewed), ["key"], "count")(
        skewed
    )
    assert_same_rows(joined_df, skewed.join(build_lookup_table(skewed), "key", "left"))


def test_lookup_balances_hot_and_null_keys_across_partitions_without_aqe(spark, skewed):
    with spark_settings(
        spark, LARGE_INPUT_SPARK_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = lookups.build_lookup(build_lookup_table(skewed), ["key"], "count")(
            skewed
        )
        partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("rows"), F.max("label")
        )
        assert max(row.rows for row in partition_stats_df.collect()) < 1.25 * 9000 / 8


def test_lookup_without_join_keys_adds_constants_or_nulls(spark):
    single_row_df = spark.sql("SELECT 5L AS size, array(0.1D, 2D) AS edges")
    assert lookups.build_lookup(single_row_df, (), "size")(spark.range(1)).first() == (
        0,
        5,
        [0.1, 2.0],
    )
    assert lookups.build_lookup(single_row_df.limit(0), (), "size")(
        spark.range(1)
    ).first() == (0, None, None)


@pytest.mark.parametrize("slots", [4, key_filter.SLOTS])
def test_key_filter_has_no_false_negatives_and_returns_disjoint_key_sets(
    skewed, monkeypatch, slots
):
    monkeypatch.setattr(key_filter, "SLOTS", slots)
    row_filter = key_filter.KeyFilter(skewed.filter("key IN (0, 5)"), ["key"])
    matched_keys, unmatched_keys = (
        column(filter_fn(skewed), "key")
        for filter_fn in (row_filter.matching, row_filter.others)
    )
    assert {0, 5} <= set(matched_keys)
    assert unmatched_keys and not set(matched_keys) & set(unmatched_keys)
    assert len(matched_keys) + len(unmatched_keys) == 9000


def test_row_numbers_match_global_window_across_range_partitions(spark, skewed):
    order_by = [F.desc("key"), "row_id"]
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_row_number(skewed, order_by, "place")
    expected_row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    assert_same_rows(numbered_df, skewed.withColumn("place", expected_row_number))


def test_rank_leaves_gaps_after_ties(spark):
    df = table(spark, enumerate([0, 9, 0, 4, 9, 0]), "row_id int, wins bigint")
    assert column(with_shared_rank(df, "wins", "rank"), "rank") == [4, 1, 4, 3, 1, 4]


def test_top_n_overall_and_per_group(skewed):
    order_by = [F.desc("row_id")]
    assert column(get_top_n(skewed, order_by, 3, "rank"), "row_id", "rank") == [
        8999,
        8998,
        8997,
    ]
    top_per_key_df = get_top_n(skewed, order_by, 2, "rank", ["key"])
    assert column(top_per_key_df.filter("key = 0"), "row_id", "rank") == [8997, 8994]


def test_totals_do_not_depend_on_partitioning(spark):
    amounts_df = spark.range(20_000).selectExpr(
        "id", "round(exp(hash(id) / 2e8 + 12), 2) AS amount"
    )
    totals = {
        amounts_df.repartition(num_partitions, "id")
        .agg(total(F.col("amount")))
        .first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert len(totals) == 1


def test_connected_components_match_reference_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = list(zip(chain, chain[1:])) + [(999, leaf) for leaf in range(400, 700)]
    edges += [(rng.randrange(-400, -1), rng.randrange(-400, -1)) for _ in range(200)]

    component_by_node: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node |= dict.fromkeys(merged, merged)
    expected = {
        node: min(component)
        for node, component in component_by_node.items()
        if len(component) > 1
    }
    assert (
        dict(connected_components(table(spark, edges * 2, "a long, b long")).collect())
        == expected
    )
