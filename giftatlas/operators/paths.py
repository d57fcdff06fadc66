"""Shortest path lengths in sparse, high-diameter graphs, such as a geographic adjacency graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from giftatlas.operators.joins import broadcast_if_small
from giftatlas.sources.readers import union_all
from giftatlas.sources.workspace import materialize, materialize_and_aggregate

CHECKPOINT_INTERVAL = 10


def _expand_frontier(visited: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the neighbours of the ``frontier`` to ``visited``; newly visited nodes become the next frontier."""
    return (
        visited.join(edges, expr("frontier AND node = origin"), "left")
        .selectExpr(
            "stack(2, node, hops, false, neighbour, hops + 1, true) AS (node, hops, frontier)"
        )
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(expr("min(hops) AS hops"), expr("bool_and(frontier) AS frontier"))
    )


def compute_hop_distances(sources: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``node`` and ``hops`` for every node reachable from ``sources`` (one column) via ``pairs`` (two columns).

    Runs a breadth-first search with no depth limit, checkpointing several levels at a time. Only the last two levels
    are carried forward, since no neighbour of the frontier can be in an earlier level.
    """
    symmetric_edges = pairs.toDF("a", "b").selectExpr(
        "stack(2, a, b, b, a) AS (origin, neighbour)"
    )
    edges = broadcast_if_small(materialize(symmetric_edges, "edges"))
    visited = (
        sources.toDF("node")
        .distinct()
        .selectExpr("node", "0 AS hops", "true AS frontier")
    )
    completed_levels = []
    while True:
        for _ in range(CHECKPOINT_INTERVAL):
            visited = _expand_frontier(visited, edges)
        visited, depth = materialize_and_aggregate(
            visited, "band", "max(hops) FILTER (WHERE frontier)"
        )
        if depth is None:
            return union_all([*completed_levels, visited]).select("node", "hops")
        completed_levels.append(visited.filter(col("hops") < depth - 1))
        visited = visited.filter(col("hops") >= depth - 1)
