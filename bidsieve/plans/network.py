"""Analysis of the bipartite customer-provider graph, where each pair's contracts form one edge.

The placeholder customer for missing ids is excluded because it would connect unrelated
providers.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsieve.config import DEFAULTS, Settings
from bidsieve.functions.amounts import total
from bidsieve.functions.risk import HIGH_FACTOR_THRESHOLD, to_thousandths
from bidsieve.operators.components import connected_components
from bidsieve.operators.lookup import build_lookup
from bidsieve.plans.watchlists import pair_concentration
from bidsieve.schema import AMOUNT, CUSTOMER, PAIR, PROVIDER, UNKNOWN_ID
from bidsieve.session import HOT_KEY_ROWS, run_concurrently
from bidsieve.sources.scratch import materialize

_PARTY_TYPES = {CUSTOMER: "customer", PROVIDER: "provider"}

# Iterations between two checkpoints reuse the edge shuffles.
_CHECKPOINT_INTERVAL = 10


def concentration_clusters(
    contracts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each highly concentrated pair with its cluster, a connected component of such pairs.

    The cluster id is its minimum provider id. Each customer is first merged into its provider with
    the lowest id, so connected components runs on the much smaller graph of providers sharing a customer.
    """
    is_edge = (F.col("supplier_concentration") > HIGH_FACTOR_THRESHOLD) & (
        F.col(CUSTOMER) != UNKNOWN_ID
    )
    edges = materialize(pair_concentration(contracts, settings).filter(is_edge))
    anchors = edges.groupBy(CUSTOMER).agg(
        F.min(PROVIDER).alias("anchor"), F.count("*").alias("links")
    )
    edges_with_anchor = build_lookup(anchors, [CUSTOMER], "links")(edges)
    components = connected_components(edges_with_anchor.select(PROVIDER, "anchor"))

    providers = edges_with_anchor.groupBy(PROVIDER).agg(
        F.count("*").alias("links"),
        F.count_if(F.col(PROVIDER) == F.col("anchor")).alias("customers"),
        total(F.col("cp_total_value")).alias("value"),
    )
    members = materialize(
        providers.join(
            components.withColumnRenamed("node", PROVIDER), PROVIDER, "left"
        ).select(
            *providers.columns, F.coalesce("component", PROVIDER).alias("cluster_id")
        )
    )
    clusters = members.groupBy("cluster_id").agg(
        F.sum("customers").alias("cluster_customers"),
        F.count("*").alias("cluster_providers"),
        total(F.col("value")).alias("cluster_value"),
    )
    enriched_members = build_lookup(clusters, ["cluster_id"], "cluster_providers")(
        members
    )
    return build_lookup(enriched_members, [PROVIDER], "links")(edges).select(
        *PAIR, *clusters.columns
    )


def propagate_risk(
    scores: DataFrame, steps: int = 10, own_weight: float = 0.5
) -> DataFrame:
    """Return each party's mean risk and its ``network_risk`` after iterative propagation.

    Each step gives ``own_weight`` to a party's own risk and the remaining weight to its neighbours'
    risk, weighted by contract value. The graph is bipartite, so customers and providers alternate as
    senders, with each message carrying the values of two consecutive steps.

    A high-degree party's edges are salted across tasks and its values are replicated to each salt.
    The salts are fixed across iterations, so the edge shuffle is reused.
    """
    spark = scores.sparkSession
    edges = _materialize_edges(scores)
    num_salts = F.ceil(F.col("partners") / HOT_KEY_ROWS.of(spark))

    def build_vertex_set(key: str, neighbour_key: str) -> _VertexSet:
        parties = materialize(
            edges.groupBy(key).agg(
                (F.sum("risk") / F.sum("contracts") / 1000).alias("own_risk"),
                F.sum("value").alias("turnover"),
                F.count("*").alias("partners"),
            )
        )
        with_degree = build_lookup(
            parties.filter(num_salts > 1).select(key, "partners"), [key], "partners"
        )
        salt = F.zeroifnull(F.pmod(F.xxhash64(neighbour_key), num_salts)).alias("salt")
        return _VertexSet(key, parties, with_degree(edges).select(*PAIR, "value", salt))

    def blend_risk(weighted_sum_col: str) -> Column:
        risk = F.col("own_risk") * own_weight + F.col(weighted_sum_col) / F.col(
            "turnover"
        ) * (1 - own_weight)
        return F.least(risk, F.lit(1.0))

    def propagate_step(
        state: DataFrame, sender: _VertexSet, receiver: _VertexSet, step: int
    ) -> DataFrame:
        """Return the receivers' risk at this step as ``earlier`` and at the next step as ``later``."""
        risk_cols = ("earlier", "later")
        salt = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt")
        messages = sender.edges.join(
            state.select(sender.key, *risk_cols, salt), [sender.key, "salt"]
        )
        weighted_sums = (
            F.sum(F.col("value") * F.col(name)).alias(name) for name in risk_cols
        )
        totals = (
            messages.groupBy(receiver.key)
            .agg(*weighted_sums)
            .join(receiver.parties, receiver.key)
        )
        return totals.withColumns(
            {
                "earlier": blend_risk("earlier") if step else initial,
                "later": blend_risk("later"),
            }
        )

    def select_output(state: DataFrame, key: str, risk_col: str) -> DataFrame:
        party_exprs = (
            f"'{_PARTY_TYPES[key]}' AS party_type",
            f"string({key}) AS party_id",
        )
        return state.selectExpr(*party_exprs, "own_risk", f"{risk_col} AS network_risk")

    sender, receiver = run_concurrently(
        spark,
        lambda: build_vertex_set(*PAIR),
        lambda: build_vertex_set(*reversed(PAIR)),
    )
    initial = F.least("own_risk", F.lit(1.0))
    state = sender.parties.withColumns({"earlier": initial, "later": initial})
    for step in range(steps):
        state = propagate_step(state, sender, receiver, step)
        sender, receiver = receiver, sender
        if step + 1 == steps or (step + 1) % _CHECKPOINT_INTERVAL == 0:
            state = materialize(state)
    receiver_state = propagate_step(state, sender, receiver, steps)
    return select_output(state, sender.key, "later").union(
        select_output(receiver_state, receiver.key, "earlier")
    )


class _VertexSet(NamedTuple):
    """One side of the graph (customers or providers): its key column, materialized totals and salted edges."""

    key: str
    parties: DataFrame
    edges: DataFrame


def _materialize_edges(scores: DataFrame) -> DataFrame:
    """Materialize each pair's contract count, summed risk in thousandths, and total value."""
    known_customer_scores = scores.filter(F.col(CUSTOMER) != UNKNOWN_ID)
    pairs = known_customer_scores.groupBy(*PAIR).agg(
        F.count("*").alias("contracts"),
        F.sum(to_thousandths(F.col("risk_score"))).alias("risk"),
        total(F.col(AMOUNT)).alias("value"),
    )
    return materialize(pairs)
