"""Connected components for clustering records that are transitively linked by shared values."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from giftatlas.operators.joins import skew_safe_join
from giftatlas.operators.skew import materialize_if_large
from giftatlas.sources.workspace import materialize, release
from giftatlas.tuning import HOT_KEY_ROWS

CHECKPOINT_INTERVAL = 6


def _random_priority_sql(column: str, step: int) -> str:
    """Build SQL for a label's pseudorandom priority. Each seed lasts two steps, which a star graph needs to contract."""
    return f"xxhash64({column}, {step // 2})"


def _contract_edges(edges: DataFrame, step: int) -> tuple[DataFrame, DataFrame]:
    """Run one distributed contraction step and return each node's new label and the remaining edges between labels."""
    min_endpoint_sql = f"least(struct({_random_priority_sql('node', step)}, node AS id), struct({_random_priority_sql('other', step)}, other AS id)) AS first"
    endpoints = edges.selectExpr(
        "explode(array(node, other)) AS node", min_endpoint_sql
    )
    labels = materialize(
        endpoints.groupBy("node").agg(F.min("first")["id"].alias("component")), "names"
    )
    relabelled = skew_safe_join(
        skew_safe_join(edges, labels, "node"), labels.toDF("other", "partner"), "other"
    )
    cross_edges = relabelled.filter("component != partner")
    remaining_edges = cross_edges.selectExpr(
        "least(component, partner) AS node", "greatest(component, partner) AS other"
    )
    return labels, materialize(remaining_edges.distinct(), "edges")


def _finish_in_single_partition(edges: DataFrame) -> DataFrame:
    """Compute the components of a graph that fits in one task, where contraction needs sorts but no shuffles."""
    endpoints = edges.coalesce(1).selectExpr(
        "monotonically_increasing_id() AS edge", "array(node, other) AS nodes"
    )
    endpoints = endpoints.selectExpr("edge", "explode(nodes) AS node").selectExpr(
        "*", "node AS component"
    )
    for start_step in itertools.count(step=CHECKPOINT_INTERVAL):
        checkpoint = endpoints
        endpoints = endpoints.coalesce(1)
        for step in range(start_step, start_step + CHECKPOINT_INTERVAL):
            min_label_sql = f"min_by(component, {_random_priority_sql('component', step)}) OVER (PARTITION BY edge) AS least"
            relabel_sql = f"min_by(least, {_random_priority_sql('least', step)}) OVER (PARTITION BY component) AS component"
            endpoints = endpoints.selectExpr(
                "edge", "node", "component", min_label_sql
            ).selectExpr("edge", "node", relabel_sql)
        unconverged_sql = (
            "component != min(component) OVER (PARTITION BY edge) AS apart"
        )
        endpoints = materialize(endpoints.selectExpr("*", unconverged_sql), "names")
        release(checkpoint)
        if endpoints.filter("apart").isEmpty():
            return endpoints.coalesce(1).select("node", "component").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the two-column ``edges`` with its ``component``, identified by one of its members.

    Uses randomised contraction, based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE
    2020): each node takes the label with the lowest hash among itself and its neighbours, and nodes with the same label
    merge. The graph shrinks by a constant factor per step in expectation, so the number of steps is logarithmic even
    for a long chain, and the total work is linear. Every step is materialized.
    """
    edges = materialize(edges.toDF("node", "other"), "edges")
    label_history = []
    while 2 * edges.count() > HOT_KEY_ROWS.value(edges.sparkSession):
        labels, contracted = _contract_edges(edges, len(label_history))
        release(edges)
        edges = contracted
        label_history = [*label_history, labels]
    components = _finish_in_single_partition(edges)
    release(edges)

    for labels in reversed(label_history):
        resolved = skew_safe_join(
            labels, components.toDF("component", "final"), "component", "left"
        )
        components = materialize_if_large(
            resolved.selectExpr("node", "coalesce(final, component) AS component"),
            "components",
        )
    return components


def cluster_by_shared_value(memberships: DataFrame) -> DataFrame:
    """Cluster nodes that share a value, given rows of ``node`` and ``value``. Isolated nodes are omitted.

    Each value's nodes are linked to its smallest node, so a value shared by ``n`` nodes produces ``n - 1`` edges.
    """
    memberships = materialize(memberships.filter("value IS NOT NULL"), "memberships")
    hubs = memberships.groupBy("value").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    hubs = materialize(hubs.filter("hub != last").drop("last"), "hubs")
    star_edges = skew_safe_join(memberships, hubs, "value").filter("node != hub")
    components = connected_components(star_edges.select("node", "hub").distinct())
    release(memberships, hubs)
    return components


def with_cluster_aggregates(
    nodes: DataFrame, key: str, components: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Add cluster-level aggregates to each row of ``nodes``. A node without a component is a singleton cluster."""
    labelled = nodes.join(components.toDF(key, "component"), key, "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", key)), "members"
    )
    cluster_aggregates = labelled.groupBy("component").agg(*agg_exprs)
    return skew_safe_join(labelled, cluster_aggregates, "component").drop("component")
