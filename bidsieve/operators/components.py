"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. Each step redirects
edges to smaller nodes without increasing the edge count. Long paths halve in length, so the number
of iterations grows with the logarithm of a component's size rather than with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsieve.operators.lookup import build_lookup, build_stored_lookup
from bidsieve.sources.scratch import materialize, working_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` from a two-column edge list, ignoring self-loops.

    The component id is the smallest node in the component.
    """
    endpoints = edges.toDF("one", "other").filter("one != other")
    edges = endpoints.selectExpr(
        "greatest(one, other) AS large", "least(one, other) AS small"
    )
    with working_tables(edges.sparkSession) as keep_only:
        while True:
            edges = materialize(edges.distinct())
            keep_only(edges)
            nodes = materialize(_compute_neighbourhood_stats(edges))
            # A component has converged when its smallest node is the only neighbour of every other node.
            if not nodes.filter("component < node AND degree > 1").count():
                keep_only(nodes)
                return nodes.select("node", "component")
            edges = _small_star(materialize(_large_star(edges, nodes)))


def _compute_neighbourhood_stats(edges: DataFrame) -> DataFrame:
    """Compute each node's degree and the minimum id among the node and its neighbours."""
    endpoints = edges.selectExpr("explode(array(large, small)) AS node", "small")
    return endpoints.groupBy("node").agg(
        F.min("small").alias("component"), F.count("*").alias("degree")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_component = build_stored_lookup(nodes, ["node"], "degree")
    edges_with_component = with_component(edges.selectExpr("small AS node", "large"))
    return edges_with_component.selectExpr("large", "component AS small")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    roots = edges.groupBy("large").agg(
        F.min("small").alias("root"), F.count("*").alias("degree")
    )
    edges_with_root = build_lookup(roots, ["large"], "degree")(edges)
    return edges_with_root.selectExpr(
        "IF(small = root, large, small) AS large", "root AS small"
    )
