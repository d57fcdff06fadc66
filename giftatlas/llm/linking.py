"""Cluster similar items that share a bucket, without enumerating all pairs in each bucket.

The result is equivalent to comparing all pairs in every bucket. Items already in the same component need no
comparison, so buckets are processed in passes. The first pass compares every member with a single pivot, which
resolves a bucket of near duplicates in linear time. Buckets that still span several components get more pivots in each
pass, and only pairs with an item outside the largest component are compared. Once a pivot has been compared with all
its candidates, it is removed from the bucket.
"""

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    min_by,
    monotonically_increasing_id,
)

from giftatlas.operators.components import connected_components
from giftatlas.operators.joins import (
    broadcast_if_small,
    many_to_many_join,
    salted_join,
    skew_safe_join,
)
from giftatlas.operators.skew import coalesce_if_small, is_small
from giftatlas.sources.workspace import materialize, materialize_and_aggregate, release
from giftatlas.tuning import HOT_KEY_ROWS, SHUFFLE_PARTITIONS, SMALL_TABLE_BYTES

Test = Callable[[Column, Column], Column]

PIVOT_GROWTH_FACTOR = 16

# Finish a bucket in the current pass if that takes at most this many pairs per scheduled pivot.
FINAL_PASS_MAX_PAIRS = 512

# Connected components starts from the same node hash, so the star graph around a pivot collapses in one iteration.
NODE_HASH_SQL = "xxhash64(node, 0)"


def assign_node_ids(
    items: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Add a unique ``node`` id and materialize the result, so the ids are stable across reads."""
    return materialize(
        items.withColumn("node", monotonically_increasing_id()), label, compression
    )


def filter_shared_buckets(bucket_keys: DataFrame) -> DataFrame:
    """Keep the (``node``, ``bucket``) rows of buckets with multiple nodes, and add each bucket's initial ``pivot``."""
    shared_buckets = materialize(
        bucket_keys.groupBy("bucket").count().filter("count > 1").select("bucket"),
        "buckets",
    )
    shared_rows = materialize(
        skew_safe_join(bucket_keys, shared_buckets, "bucket", "left_semi"), "members"
    )
    pivots = (
        coalesce_if_small(shared_rows)
        .groupBy("bucket")
        .agg(min_by("node", expr(NODE_HASH_SQL)).alias("pivot"))
    )
    members = materialize(skew_safe_join(shared_rows, pivots, "bucket"), "members")
    release(shared_buckets, shared_rows)
    return members


def add_other_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
    """Prefix all columns except ``join_keys`` with ``other_``, for use as the right side of a self-join."""
    return df.toDF(
        *(name if name in join_keys else f"other_{name}" for name in df.columns)
    )


def _can_broadcast(items: DataFrame) -> bool:
    """Check both file size and raw text size, since near duplicates compress too well to rely on file size alone."""
    if not is_small(items):
        return False
    (text_bytes,) = (
        items.coalesce(1).selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    )
    return text_bytes <= 2 * SMALL_TABLE_BYTES.value(items.sparkSession)


def compute_verified_merges(
    pairs: DataFrame, items: DataFrame, link_condition: Column, broadcast: bool = True
) -> DataFrame:
    """Map each component (as ``node``) connected by a pair satisfying ``link_condition`` to its new ``component``.

    With ``broadcast``, a small ``items`` table is broadcast instead of shuffled, at some cost in driver memory.
    """
    # Pairs are small but expensive to verify, so repartition explicitly to stop Spark from coalescing them by size.
    pairs = pairs.repartition(
        SHUFFLE_PARTITIONS.value(pairs.sparkSession), "node", "other_node"
    )
    pairs = pairs.select(
        "node", "component", "other_node", "other_component"
    ).distinct()
    join = skew_safe_join
    if not (broadcast and _can_broadcast(items)):
        pairs = materialize(pairs, "pairs")
        join = salted_join
    items = items.selectExpr("node", "struct(traits, text) AS item")
    item_pairs = join(
        join(pairs, items, ["node"]), add_other_prefix(items), ["other_node"]
    )
    merges = connected_components(
        item_pairs.filter(link_condition).select("component", "other_component")
    )
    release(pairs)
    return merges


def prepare_next_pass(
    members: DataFrame, components: DataFrame, items: DataFrame, num_pivots: int
) -> tuple[DataFrame, int]:
    """Return the members of buckets that span several components, and the largest such bucket's size (0 if none).

    Each member has its ``traits`` and ``component``, plus the flags ``outside`` (not in its bucket's largest component)
    and ``is_pivot``. About ``num_pivots`` members per bucket become pivots, or all of them if that yields few pairs.
    """
    if members.isEmpty():
        return members, 0
    labelled = (
        coalesce_if_small(members)
        .select("bucket", "node")
        .join(broadcast_if_small(components), "node", "left")
    )
    labelled = labelled.selectExpr(
        "bucket", "node", "coalesce(component, node) AS component"
    )
    agg_exprs = (
        "sum(count) AS size",
        "max_by(component, count) AS largest",
        "sum(count) - max(count) AS outsiders",
    )
    buckets = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(*map(expr, agg_exprs))
    )
    buckets, max_bucket_size = materialize_and_aggregate(
        buckets.filter("outsiders > 0"), "buckets", "coalesce(max(size), 0)"
    )
    if max_bucket_size:
        is_pivot = f"pmod({NODE_HASH_SQL}, size) < {num_pivots} OR outsiders <= {num_pivots * FINAL_PASS_MAX_PAIRS} / size AS is_pivot"
        columns = (
            "bucket",
            "node",
            "component",
            "component != largest AS outside",
            is_pivot,
        )
        members = skew_safe_join(labelled, buckets, "bucket").selectExpr(*columns)
        members = materialize(
            members.join(broadcast_if_small(items.drop("text")), "node"), "members"
        )
    release(buckets)
    return members, max_bucket_size


def generate_pivot_pairs(members: DataFrame, max_bucket_size: int) -> DataFrame:
    """Pair each pivot with the members of other components. The largest component only joins pivots outside it."""
    join_keys = ["bucket", "outside"]
    outside_expr = "explode(if(outside, array(true, false), array(true))) AS outside"
    pivots = add_other_prefix(
        members.filter("is_pivot").selectExpr(
            "bucket", outside_expr, "node", "component", "traits"
        ),
        *join_keys,
    )
    if max_bucket_size**2 > HOT_KEY_ROWS.value(members.sparkSession):
        pairs = many_to_many_join(members, pivots, join_keys)
    else:
        pairs = members.join(broadcast_if_small(pivots), join_keys)
    return pairs.filter(
        "component != other_component AND (NOT is_pivot OR node < other_node)"
    )


def apply_merges(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel components according to ``merges``, where a previously unassigned node is a singleton component."""
    relabelled = skew_safe_join(
        components, merges.toDF("component", "merged"), "component", "left"
    )
    relabelled = relabelled.selectExpr(
        "node", "coalesce(merged, component) AS component"
    )
    merged = materialize(
        relabelled.union(
            merges.join(broadcast_if_small(components), "node", "left_anti")
        ),
        "groups",
    )
    release(components, merges)
    return merged


def find_linked_components(
    members: DataFrame, items: DataFrame, could_link: Test, is_link: Test
) -> DataFrame:
    """Return ``node`` and ``component`` for every node linked to another, directly or transitively.

    ``members`` comes from ``filter_shared_buckets`` and is released by this function. ``items`` holds each member's
    ``node``, compact ``traits`` and ``text``. ``is_link`` is the exact predicate on two structs of traits and text.
    ``could_link`` is a prefilter on the traits alone, which avoids fetching the texts; it must accept every pair that
    ``is_link`` accepts.
    """
    items = materialize(items, "items")
    pending = members.filter("node != pivot")
    initial_pairs = pending.selectExpr(
        "node", "node AS component", "pivot AS other_node", "pivot AS other_component"
    )
    left, right = col("item"), col("other_item")
    link_condition = could_link(left["traits"], right["traits"]) & is_link(left, right)
    prefilter = could_link(col("traits"), col("other_traits"))
    components = compute_verified_merges(initial_pairs, items, link_condition)

    for pass_number in itertools.count(1):
        previous, (members, max_bucket_size) = members, prepare_next_pass(
            pending, components, items, PIVOT_GROWTH_FACTOR**pass_number
        )
        release(previous)
        if not max_bucket_size:
            break
        if not is_small(items):
            previous = items
            items = materialize(
                items.join(broadcast_if_small(members), "node", "left_semi"), "items"
            )
            release(previous)
        components = apply_merges(
            components,
            compute_verified_merges(
                generate_pivot_pairs(members, max_bucket_size).filter(prefilter),
                items,
                link_condition,
            ),
        )
        pending = members.filter("NOT is_pivot")

    release(items)
    return components


def with_canonical_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``leader``, the minimum ``first`` in the node's component, to materialized rows of ``node`` and ``first``."""
    linked = materialize(
        nodes.select("node", "first").join(broadcast_if_small(components), "node"),
        "linked",
    )
    component_min_ids = (
        coalesce_if_small(linked)
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    canonical_ids = materialize(
        skew_safe_join(linked, component_min_ids, "component").select("node", "leader"),
        "leaders",
    )
    release(linked)
    return nodes.join(broadcast_if_small(canonical_ids), "node", "left").withColumn(
        "leader", coalesce("leader", "first")
    )
