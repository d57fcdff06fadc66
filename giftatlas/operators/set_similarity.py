"""Jaccard set similarity join that finds a few matches per set without comparing all pairs sharing a frequent item.

Sets are arrays sorted rarest item first, for prefix filtering. At depth ``d``, a query shares a bucket with the
candidates of compatible size that could have the same first ``d`` common items, and is compared with the smallest of
them. If the bucket overflows and the query still needs matches, both sides extend their prefix by one item. There
are no false negatives: a similar candidate is either compared, or at the depth of its last common item it is
outranked by smaller candidates, which must then also be similar.
"""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from giftatlas.operators.joins import skew_safe_join
from giftatlas.operators.ordered import top_k
from giftatlas.operators.skew import find_hot_keys
from giftatlas.sources.workspace import materialize, release

CANDIDATES_PER_BUCKET = 50


def drop_size_outliers(members: DataFrame, key: str, threshold: float) -> DataFrame:
    """Drop very large sets that no other set is close to in size. Input rows hold a non-null ``key`` and an item.

    Jaccard similarity is bounded by the ratio of the set sizes, so these sets cannot match and need not be collected.
    """
    hot_keys = find_hot_keys(members, [key])
    if not hot_keys:
        return members
    members = materialize(members.distinct(), "members")
    largest_sets = (
        members.groupBy(key).count().orderBy(desc("count")).take(len(hot_keys) + 1)
    )
    sizes = [math.inf, *(size for _, size in largest_sets)]
    gaps = [
        smaller / larger < threshold for larger, smaller in itertools.pairwise(sizes)
    ]
    outlier_keys = [
        row[key]
        for row, adjacent_gaps in zip(largest_sets, itertools.pairwise(gaps))
        if all(adjacent_gaps)
    ]
    return members.filter(~col(key).isin(outlier_keys))


def _size_class_sql(size_expr: str) -> str:
    """Return SQL for a set's size class: sizes below 16 share one class, and each later class is four times as wide.

    The few very large sets therefore share buckets only with each other. Those buckets do not overflow, so their
    prefixes are never extended further.
    """
    return f"greatest(floor(log2({size_expr}) / 2), 1)"


def _extend_prefixes(prefixes: DataFrame, depth: int, threshold: float) -> DataFrame:
    """Explode each prefix into one row per item that could be its next common item with a similar set.

    ``used`` counts the items up to the last common one. A similar set lacks at most ``max_missing`` of the items.
    """
    max_missing = f"size(items) - int(ceil(size(items) * {threshold}))"
    return (
        prefixes.filter("used < size(items)")
        .selectExpr(
            "*",
            f"explode(sequence(used, least({depth} + {max_missing}, size(items) - 1))) AS next",
        )
        .selectExpr(
            "id", "items", "xxhash64(bucket, items[next]) AS bucket", "next + 1 AS used"
        )
    )


def _verify_candidates(
    queries: DataFrame, candidates: DataFrame, depth: int, threshold: float
) -> DataFrame:
    """Return ``id``, ``match``, ``jaccard`` for the query-candidate pairs in each bucket that meet ``threshold``."""

    def jaccard_sql(overlap: str) -> str:
        return f"{overlap} / (size(items) + size(offered) - {overlap})"

    candidates = candidates.selectExpr(
        "bucket", "id AS match", "items AS offered", "size(items) - used AS remaining"
    )
    upper_bound = jaccard_sql(f"({depth} + least(remaining, size(items) - used))")
    exact_jaccard = jaccard_sql("size(array_intersect(items, offered))")
    return (
        skew_safe_join(queries, candidates, "bucket")
        .selectExpr(
            "id",
            "match",
            f"if({upper_bound} >= {threshold}, {exact_jaccard}, 0) AS jaccard",
        )
        .filter(col("jaccard") >= threshold)
    )


def find_similar_sets(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    threshold: float,
    offers_per_bucket: int = CANDIDATES_PER_BUCKET,
) -> DataFrame:
    """Return ``k`` rows of ``id``, ``match``, ``jaccard`` per query, or fewer if not enough reach ``threshold``.

    Both inputs have a unique ``id`` and an ``items`` array. The search ends when no queries are pending;
    ``offers_per_bucket`` only determines how deep it has to go.
    """
    bucket_limit = max(offers_per_bucket, k)
    size_classes = f"sequence({_size_class_sql(f'size(items) * {threshold}')}, {_size_class_sql(f'size(items) / {threshold}')})"
    queries = queries.selectExpr(
        "id", "items", f"explode({size_classes}) AS bucket", "0 AS used"
    )
    candidates = candidates.selectExpr(
        "id", "items", f"{_size_class_sql('size(items)')} AS bucket", "0 AS used"
    )

    matches, to_release = None, []
    for depth in itertools.count():
        to_release += [queries, candidates]
        queries = _extend_prefixes(queries, depth, threshold)
        candidates = _extend_prefixes(candidates, depth, threshold)
        # Keep one row beyond the limit to detect which buckets overflow.
        top_candidates = materialize(
            top_k(candidates, ["bucket"], [F.size("items"), "id"], bucket_limit + 1),
            "offers",
        )
        verified = _verify_candidates(queries, top_candidates, depth + 1, threshold)
        verified = (
            verified if matches is None else verified.union(matches.drop("place"))
        )
        matches = materialize(
            top_k(verified.distinct(), ["id"], [desc("jaccard"), "match"], k), "matches"
        )

        overflow_buckets = top_candidates.filter(col("place") > bucket_limit).select(
            "bucket"
        )
        pending_queries = skew_safe_join(
            queries, overflow_buckets, "bucket", "left_semi"
        )
        queries = materialize(
            pending_queries.join(matches.filter(col("place") == k), "id", "left_anti"),
            "seekers",
        )
        if queries.isEmpty():
            return matches.drop("place")
        remaining_candidates = skew_safe_join(
            candidates, queries.select("bucket").distinct(), "bucket", "left_semi"
        )
        candidates = materialize(remaining_candidates, "offers")
        release(top_candidates, *to_release)
        to_release = [matches]
