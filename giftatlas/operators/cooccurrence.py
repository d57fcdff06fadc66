"""Co-occurrence counts: the number of donors shared by each pair of recipients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    size,
    sort_array,
    struct,
)

from giftatlas.operators.joins import many_to_many_join, skew_safe_join
from giftatlas.operators.skew import find_hot_keys, is_hot_key
from giftatlas.sources.workspace import materialize

ROWS_PER_STRIPE = 32


def _count_pairs_from_baskets(baskets: DataFrame) -> DataFrame:
    """Return partial counts for the co-occurrence matrix's upper triangle as ``recipient_id``, ``other_id``, ``count``.

    Identical baskets are processed once with a weight. Each basket's part of the matrix is split into row stripes,
    which distributes a large basket across many tasks.
    """
    stripes = (
        baskets.filter("size(recipients) > 1")
        .selectExpr(
            "recipients",
            f"explode(sequence(1, size(recipients) - 1, {ROWS_PER_STRIPE})) AS start",
        )
        .groupBy(expr("slice(recipients, start, size(recipients))").alias("strip"))
        .count()
    )
    return (
        stripes.selectExpr(
            "*",
            f"posexplode(slice(strip, 1, {ROWS_PER_STRIPE})) AS (row, recipient_id)",
        )
        .selectExpr("*", "posexplode(strip) AS (column, other_id)")
        .filter("row < column")
        .select("recipient_id", "other_id", "count")
    )


def _count_pairs_from_links(links: DataFrame) -> DataFrame:
    """Return partial pair counts via a tiled self-join, for donors who may have too many recipients for one array."""
    pairs = many_to_many_join(
        links, links.toDF("person_key", "other_id"), ["person_key"]
    )
    return pairs.filter("recipient_id < other_id").selectExpr(
        "recipient_id", "other_id", "1L AS count"
    )


def count_shared_donors(support_edges: DataFrame, min_shared: int = 1) -> DataFrame:
    """Find all recipient pairs with at least ``min_shared`` donors in common, listed in both directions.

    Returns ``recipient_id``, ``other_id``, the exact ``shared`` count, and the totals ``donors`` and ``other_donors``.
    When ``min_shared > 1``, the donor with the most recipients cannot qualify a pair alone, so they skip pair expansion
    and are added afterwards to the pairs from other donors. A hot donor's recipients are never collected into an array.
    """
    support_edges = support_edges.select("person_key", "recipient_id")
    hot_donors = find_hot_keys(support_edges, ["person_key"])
    hot_links = support_edges.limit(0)
    if hot_donors:
        is_hot = is_hot_key(["person_key"], hot_donors)
        support_edges, hot_links = support_edges.filter(~is_hot), materialize(
            support_edges.filter(is_hot).distinct(), "hot-links"
        )
    baskets = materialize(
        support_edges.groupBy("person_key").agg(
            sort_array(collect_set("recipient_id")).alias("recipients")
        ),
        "baskets",
    )
    is_max_degree = lit(False)
    if min_shared > 1:
        degrees = (
            hot_links.groupBy("person_key")
            .count()
            .union(baskets.select("person_key", size("recipients")))
        )
        max_degree_donor = degrees.agg(
            max_by("person_key", struct("count", "person_key"))
        ).first()[0]
        is_max_degree = col("person_key") == max_degree_donor
    donor_counts = materialize(
        baskets.select("person_key", explode("recipients").alias("recipient_id"))
        .union(hot_links)
        .groupBy("recipient_id")
        .agg(count("*").alias("donors"), count_if(is_max_degree).alias("widest")),
        "recipients",
    )
    partial_counts = _count_pairs_from_baskets(baskets.filter(~is_max_degree))
    if hot_donors:
        partial_counts = partial_counts.union(
            _count_pairs_from_links(hot_links.filter(~is_max_degree))
        )
    # Map-side aggregation bounds the shuffle size by the number of recipient pairs rather than the number of donors.
    upper_triangle = partial_counts.groupBy("recipient_id", "other_id").agg(
        F.sum("count").alias("shared")
    )
    pairs = upper_triangle.selectExpr(
        "stack(2, recipient_id, other_id, other_id, recipient_id) AS (recipient_id, other_id)",
        "shared",
    )
    pairs = skew_safe_join(pairs, donor_counts, "recipient_id")
    pairs = skew_safe_join(
        pairs, donor_counts.toDF("other_id", "other_donors", "other_widest"), "other_id"
    )
    return pairs.selectExpr(
        "recipient_id",
        "other_id",
        "shared + widest * other_widest AS shared",
        "donors",
        "other_donors",
    ).filter(col("shared") >= min_shared)
