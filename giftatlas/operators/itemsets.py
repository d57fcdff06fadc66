"""Frequent itemset mining: find sets of recipients that many donors support together."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, count, sort_array

from giftatlas.operators.joins import skew_safe_join
from giftatlas.sources.workspace import materialize, release
from giftatlas.tuning import SHUFFLE_PARTITIONS


def _extend_itemsets(projected_baskets: DataFrame) -> DataFrame:
    """Emit one row per item in ``rest``, appending it to ``members`` and keeping later items as the new ``rest``."""
    return projected_baskets.selectExpr(
        "*", "posexplode(rest) AS (place, next)"
    ).selectExpr(
        "array_append(members, next) AS members",
        "slice(rest, place + 2, size(rest)) AS rest",
        "donors",
    )


def frequent_sets(support_edges: DataFrame, min_donors: int) -> Iterator[DataFrame]:
    """Yield the itemsets with at least ``min_donors`` donors, one DataFrame per size from 1 up, until none remain.

    ``support_edges`` must be materialized, distinct rows of ``person_key`` and ``recipient_id``. Each result has the
    ``members`` in ascending order and the number of ``donors`` who support all of them.

    Itemsets grow by one member per pass. Each frequent itemset is paired with the suffix (``rest``) of every basket
    that contains it: the recipients after its last member. Identical suffixes are merged with a weight, as in an
    FP-tree, but stored as rows that can be distributed across tasks. Only extensions of frequent itemsets are counted,
    however large a donor's basket is, and a popular recipient or itemset does not cause partition skew.
    """
    num_partitions = SHUFFLE_PARTITIONS.value(support_edges.sparkSession)
    is_frequent = col("donors") >= min_donors
    itemsets = support_edges.groupBy(array("recipient_id").alias("members")).agg(
        count("*").alias("donors")
    )
    itemsets = materialize(itemsets.filter(is_frequent), "frequent-sets")

    # Baskets hold only frequent recipients, so their size is at most the edge count divided by ``min_donors``.
    frequent_edges = skew_safe_join(
        support_edges,
        itemsets.selectExpr("members[0] AS recipient_id"),
        "recipient_id",
        "left_semi",
    )
    baskets = frequent_edges.groupBy("person_key").agg(
        sort_array(collect_list("recipient_id")).alias("rest")
    )
    baskets = baskets.groupBy("rest").agg(count("*").alias("donors"))
    candidates = _extend_itemsets(
        baskets.withColumn("members", array().cast("array<string>"))
    )
    projected_baskets = baskets

    yield itemsets
    while not itemsets.isEmpty():
        extendable = skew_safe_join(
            candidates.filter("size(rest) > 0"), itemsets, "members", "left_semi"
        )
        previous_baskets = projected_baskets
        projected_baskets = materialize(
            extendable.groupBy("members", "rest").agg(F.sum("donors").alias("donors")),
            "baskets",
        )
        release(previous_baskets)
        # These rows are small but explode into many, so stop Spark from coalescing them into few partitions by size.
        candidates = _extend_itemsets(
            projected_baskets.repartition(num_partitions, "members", "rest")
        )
        itemsets = candidates.groupBy("members").agg(F.sum("donors").alias("donors"))
        itemsets = materialize(itemsets.filter(is_frequent), "frequent-sets")
        yield itemsets
