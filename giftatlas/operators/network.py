"""Iterative algorithms on the bipartite graph of donors and the committees they support.

Only committee values are kept between iterations. Edges are partitioned by donor once, so an iteration propagates
values to donors and back without shuffling edges: only one row per committee per task is shuffled.
The edges of a hot donor are salted across all tasks instead, and only their partial sums are combined.
"""

import contextlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from giftatlas.operators.joins import salted_join
from giftatlas.operators.skew import SplitWindow, find_hot_keys, is_small
from giftatlas.sources.workspace import materialize, materialize_and_aggregate, release

CHECKPOINT_INTERVAL = 3
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class BipartiteGraph:
    """Donor-committee graph: ``links`` has each donor's ``degree``, and ``committees`` has a count of ``donors``."""

    links: DataFrame
    committees: DataFrame
    per_donor: SplitWindow

    def linked(self, values: DataFrame) -> DataFrame:
        """Join edges to per-committee ``values``, whose size is bounded by the materialized ``committees``."""
        if is_small(self.committees):
            return self.links.join(broadcast(values), "recipient_id")
        return salted_join(self.links, values, ["recipient_id"])

    def iterate(
        self,
        values: DataFrame,
        step: Callable[[DataFrame], DataFrame],
        num_iterations: int,
    ) -> DataFrame:
        """Repeatedly update committee values by applying ``step`` to the joined edges, checkpointing periodically."""
        # With hot donors a step reads its input twice, so each unmaterialized step would double the work.
        interval = (
            CHECKPOINT_INTERVAL
            if is_small(self.committees) and not self.per_donor.hot_keys
            else 1
        )
        checkpoint = values
        for iteration in range(1, num_iterations + 1):
            values = step(self.linked(values))
            if iteration % interval == 0 or iteration == num_iterations:
                values = materialize(values, "committee-values")
                release(checkpoint)
                checkpoint = values
        return values


@contextlib.contextmanager
def open_network(links: DataFrame) -> Iterator[BipartiteGraph]:
    """Yield a cached graph built from distinct ``person_key``, ``recipient_id`` edges.

    Materialize any result before leaving the block. If an executor is lost, the cached edges are recomputed from
    their materialized table.
    """
    edges = materialize(links, "links")
    committees = materialize(
        edges.groupBy("recipient_id").agg(count("*").alias("donors")), "committees"
    )
    donor_window = SplitWindow(
        "person_key", "recipient_id", find_hot_keys(edges, ["person_key"])
    )
    cached_edges = donor_window.with_totals(edges, degree=count("*")).persist()
    try:
        yield BipartiteGraph(cached_edges, committees, donor_window)
    finally:
        cached_edges.unpersist()


def propagate_labels(links: DataFrame, num_iterations: int, start: float) -> DataFrame:
    """Run label propagation and return each committee's ``value``, the mean over its donors.

    Donors whose edges have a ``label`` are clamped to it. Unlabelled donors are initialized to ``start`` and then
    take the mean of their committees.
    """

    def compute_committee_means(
        edges: DataFrame, unlabelled_value: Column
    ) -> DataFrame:
        edge_values = edges.select(
            "recipient_id", "label", coalesce("label", unlabelled_value).alias("value")
        )
        return edge_values.groupBy("recipient_id").agg(
            avg("value").alias("value"),
            count("*").alias("donors"),
            count("label").alias("labelled"),
        )

    with open_network(links) as graph:

        def propagate(edges: DataFrame) -> DataFrame:
            return compute_committee_means(
                graph.per_donor.with_totals(edges, mean=avg("value")), col("mean")
            )

        initial_values = materialize(
            compute_committee_means(graph.links, lit(start)), "committee-values"
        )
        return graph.iterate(initial_values, propagate, num_iterations - 1)


def personalized_pagerank(links: DataFrame, steps: int, damping: float) -> DataFrame:
    """Return ``kind``, ``node_id``, ``score`` after exactly ``steps`` synchronous personalized PageRank iterations.

    An initial score of 1 is split evenly among donors whose edges have ``seed`` set. A committee's score depends only
    on committee scores two iterations earlier, so one pass over the edges advances two consecutive iterations by two.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")

    with open_network(links) as graph:
        num_seeds = graph.links.filter("seed").select("person_key").distinct().count()
        initial_score = when(col("seed"), 1 / max(num_seeds, 1)).otherwise(0.0)
        restart_score = (1 - damping) * initial_score

        def with_inflows(edges: DataFrame) -> DataFrame:
            inflows = {
                f"{step}_inflow": F.sum(col(step) / col("donors"))
                for step in ("earlier", "later")
            }
            return graph.per_donor.with_totals(edges, **inflows)

        def donor_score(step: str) -> Column:
            return restart_score + damping * col(f"{step}_inflow")

        def compute_committee_scores(
            edges: DataFrame, earlier: Column, later: Column
        ) -> DataFrame:
            messages = edges.select(
                "recipient_id", "degree", earlier.alias("earlier"), later.alias("later")
            )
            score_aggs = (
                expr(f"{damping}D * sum({step} / degree) AS {step}")
                for step in ("earlier", "later")
            )
            return messages.groupBy("recipient_id").agg(
                count("*").alias("donors"), *score_aggs
            )

        def update_scores(edges: DataFrame) -> DataFrame:
            return compute_committee_scores(
                with_inflows(edges), donor_score("earlier"), donor_score("later")
            )

        # Initialize committee scores for iterations 0 and 1 if steps is odd, or 1 and 2 if it is even.
        initial_pair = (
            (lit(0.0), initial_score) if steps % 2 else (initial_score, restart_score)
        )
        scores = graph.iterate(
            compute_committee_scores(graph.links, *initial_pair),
            update_scores,
            (steps - 1) // 2,
        )
        scored_edges = with_inflows(graph.linked(scores))
        donors = scored_edges.groupBy("person_key").agg(
            F.max(donor_score("earlier")).alias("score")
        )
        nodes = donors.selectExpr("'donor' AS kind", "person_key AS node_id", "score")
        return materialize(
            nodes.union(scores.selectExpr("'committee'", "recipient_id", "later")),
            "scores",
        )


def _standardize_positions(values: DataFrame) -> DataFrame:
    """Scale ``position`` to mean 0 and variance 1 over all edges, with the largest committee on the positive side."""
    mean, mean_square, anchor = values.selectExpr(
        "try_divide(sum(position * donors), sum(donors))",
        "try_divide(sum(position * position * donors), sum(donors))",
        "max_by(position, struct(donors, recipient_id))",
    ).first()
    variance = (mean_square or 0.0) - (mean or 0.0) ** 2
    if variance <= 0:
        return values.withColumn("position", lit(0.0))
    return values.withColumn(
        "position",
        (col("position") - mean) * (1 if anchor >= mean else -1) / variance**0.5,
    )


def _reciprocal_averaging_step(
    graph: BipartiteGraph, values: DataFrame, prior: float
) -> tuple[DataFrame, DataFrame, float]:
    """Run one reciprocal averaging iteration; return its materialized sums, unit-norm positions and cosine distance.

    The distance is measured against the positions from two iterations ago, so it converges even if the sign alternates.
    """
    edges = graph.per_donor.with_totals(
        graph.linked(values), positions=F.sum("position")
    )
    leave_one_out_mean = try_divide(
        col("positions") - col("position"), col("degree") - 1
    )
    sums, global_mean = materialize_and_aggregate(
        edges.withColumn("others", leave_one_out_mean)
        .groupBy(
            "recipient_id",
            col("position").alias("last"),
            col("last").alias("before_last"),
        )
        .agg(
            count("*").alias("donors"),
            count("others").alias("voices"),
            F.sum("others").alias("pull"),
        ),
        "committee-values",
        "coalesce(try_divide(sum(pull), sum(voices)), 0)",
    )
    position = coalesce(
        (col("pull") - global_mean * col("voices")) / (col("voices") + prior), lit(0.0)
    )
    norm, dot_product = sums.select(
        sqrt(F.sum(position * position)), F.sum(position * col("before_last"))
    ).first()
    if (norm or 0.0) < ROUNDING_TOLERANCE:
        return sums, sums.withColumn("position", lit(0.0)), 0.0
    values = sums.select(
        "recipient_id", "donors", "last", (position / norm).alias("position")
    )
    return sums, values, 1 - dot_product / norm


def compute_principal_axis(links: DataFrame, tolerance: float) -> DataFrame:
    """Return ``kind``, ``node_id``, ``position``, ``links`` for every node on the graph's principal axis.

    Runs correspondence analysis by reciprocal averaging: each committee moves to the mean of the other committees its
    donors support, until the cosine distance between iterates is within ``tolerance``. Means are shrunk toward the
    centre as if each committee had extra neutral donors. Without this regularization, the axis would only separate a
    few isolated nodes from the rest.
    """
    with open_network(links) as graph:
        prior = 2 * (graph.committees.agg(avg("donors")).first()[0] or 1.0)
        values = graph.committees.withColumns(
            {"position": xxhash64("recipient_id") / 2.0**63, "last": lit(0.0)}
        )
        checkpoint, values, cosine_distance = _reciprocal_averaging_step(
            graph, values, prior
        )
        # The random initial vector is not normalized, so exclude it from the convergence check.
        values = values.withColumn("last", lit(0.0))
        while cosine_distance > max(tolerance, ROUNDING_TOLERANCE):
            previous_checkpoint = checkpoint
            checkpoint, values, cosine_distance = _reciprocal_averaging_step(
                graph, values, prior
            )
            release(previous_checkpoint)
        values = _standardize_positions(values)

        donors = (
            graph.linked(values).groupBy("person_key").agg(avg("position"), count("*"))
        )
        nodes = donors.select(lit("donor"), "*").toDF(
            "kind", "node_id", "position", "links"
        )
        return materialize(
            nodes.union(
                values.selectExpr("'committee'", "recipient_id", "position", "donors")
            ),
            "axis",
        )
