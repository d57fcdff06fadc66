"""Louvain-style community detection: find groups in a weighted graph with more internal weight than expected by chance.

Based on Blondel, Guillaume, Lambiotte and Lefebvre, "Fast unfolding of communities in large networks" (2008), with
synchronous updates. A node may only move to a higher-volume community, which prevents two nodes from swapping forever.
Edges are rows of ``node``, ``other``, ``weight`` and must be given in both directions.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from giftatlas.operators.joins import skew_safe_join
from giftatlas.operators.skew import materialize_if_large
from giftatlas.sources.workspace import materialize, materialize_and_aggregate, release


class MoveResult(NamedTuple):
    """The result of one local moving iteration.

    ``choices`` holds each node's new community, ``moved`` the number of nodes that moved, and ``inside`` the
    intra-community weight in excess of the null model before the moves.
    """

    choices: DataFrame
    moved: int
    inside: float


def _alone(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` to a singleton ``group`` whose ``volume`` is the node's ``strength`` (weighted degree)."""
    strengths = edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    return strengths.selectExpr("*", "node AS group", "strength AS volume")


def _with_community_volumes(assignments: DataFrame) -> DataFrame:
    volumes = assignments.groupBy("group").agg(F.sum("strength").alias("volume"))
    return materialize(
        skew_safe_join(
            assignments.select("node", "strength", "group"), volumes, "group"
        ),
        "members",
    )


def _find_best_moves(
    edges: DataFrame, members: DataFrame, null_model_scale: float
) -> MoveResult:
    """Assign each node to the eligible ``group`` with the highest modularity gain."""
    targets = members.selectExpr("node AS other", "struct(volume, group) AS target")
    self_links = targets.selectExpr("other AS node", "target", "0 AS weight")
    links = (
        skew_safe_join(edges.filter("node != other"), targets, "other")
        .select(*self_links.columns)
        .union(self_links)
    )
    candidates = skew_safe_join(
        links.groupBy("node", "target").agg(F.sum("weight").alias("pull")),
        members,
        "node",
    )
    gain = f"pull - {null_model_scale}D * strength * (target.volume - if(stays, strength, 0))"
    assignments = (
        candidates.filter("target >= struct(volume, group)")
        .withColumn("stays", expr("target.group = group"))
        .groupBy("node", "strength")
        .agg(
            expr(f"max(struct({gain}, stays, target.group)) AS best"),
            expr(f"sum(if(stays, {gain}, 0)) AS held"),
        )
        .select("node", "strength", "best.stays", "best.group", "held")
    )
    result = MoveResult(
        *materialize_and_aggregate(
            assignments, "choices", "count_if(NOT stays)", "coalesce(sum(held), 0)"
        )
    )
    release(members)
    return result


def _run_local_moving(
    edges: DataFrame, initial: MoveResult, null_model_scale: float
) -> DataFrame:
    """Run local moving until no node moves or modularity stops improving, and return the community assignments."""
    accepted = initial
    candidate = _find_best_moves(
        edges, _with_community_volumes(initial.choices), null_model_scale
    )
    while candidate.moved:
        lookahead = _find_best_moves(
            edges, _with_community_volumes(candidate.choices), null_model_scale
        )
        if lookahead.inside <= candidate.inside:
            break
        if accepted is not initial:
            release(accepted.choices)
        accepted, candidate = candidate, lookahead
    return accepted.choices


def _map_nodes_to_communities(
    df: DataFrame, column: str, assignments: DataFrame
) -> DataFrame:
    """Replace each node id in ``column`` with its community id."""
    joined = skew_safe_join(
        df, assignments.select(col("node").alias(column), "group"), column
    )
    return joined.withColumn(column, col("group")).select(*df.columns)


def communities(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return each ``node`` with its ``community`` and ``hub``, its best first-iteration target (possibly itself).

    Runs local moving on individual nodes, then repeatedly coarsens the graph and merges communities until no merge
    has a modularity gain. A higher ``resolution`` gives smaller communities.
    """
    edges, total_weight = materialize_and_aggregate(
        edges, "edges", "greatest(sum(weight), 1)"
    )
    null_model_scale = resolution / total_weight
    initial = _find_best_moves(edges, _alone(edges), null_model_scale)
    assignments = _run_local_moving(edges, initial, null_model_scale)
    hubs = initial.choices.selectExpr("node", "group AS hub")
    result = assignments.selectExpr("node", "group AS community").join(hubs, "node")
    while True:
        grouped_edges = _map_nodes_to_communities(
            _map_nodes_to_communities(edges, "node", assignments), "other", assignments
        ).groupBy("node", "other")
        previous_edges = edges
        edges = materialize(grouped_edges.agg(F.sum("weight").alias("weight")), "edges")
        release(previous_edges)
        assignments, num_moved, _ = _find_best_moves(
            edges, _alone(edges), null_model_scale
        )
        if not num_moved:
            return result
        result = materialize_if_large(
            _map_nodes_to_communities(result, "community", assignments), "communities"
        )
