"""Recommend new committees to donors using item-based collaborative filtering."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    nth_value,
    row_number,
    sequence,
    size,
    sort_array,
)

from giftatlas.defaults import CURRENT_CYCLE, PREVIOUS_CYCLE
from giftatlas.operators.cooccurrence import count_shared_donors
from giftatlas.operators.gifts import build_support_edges
from giftatlas.operators.joins import broadcast_if_small, skew_safe_join
from giftatlas.operators.ordered import with_global_row_number, top_k
from giftatlas.plans.inputs import read_donor_gifts
from giftatlas.sources.readers import DataLocation, union_all
from giftatlas.sources.workspace import materialize, release

# Added to a committee's donor count to shrink small-sample similarities, so that 2 of 3 donors does not score 67%.
SHRINKAGE = 10

# Subtracted from the shared donor count, since a single co-occurrence is mostly noise.
DISCOUNT_FACTOR = 0.75

# Number of nearest neighbors read per committee in the first pass, and the multiplier for each subsequent pass.
FIRST_DEPTH, DEPTH_GROWTH = 24, 8

# Precision at which scores are compared, so that floating-point summation order does not break ties.
SCORE_PRECISION = 1e-12


def _build_item_similarity_model(links: DataFrame) -> DataFrame:
    """Compute each ``recipient_id``'s similarity (``vote``) to each ``other_id``, ranked highest first as ``depth``."""
    similarities = count_shared_donors(links).selectExpr(
        "*", f"(shared - {DISCOUNT_FACTOR}D) / (donors + {SHRINKAGE}) AS vote"
    )
    neighbor_rank = row_number().over(
        Window.partitionBy("recipient_id").orderBy(desc("vote"), desc("other_donors"))
    )
    return materialize(
        similarities.select(
            "recipient_id", "other_id", "vote", neighbor_rank.alias("depth")
        ),
        "votes",
    )


def _rank_by_popularity(links: DataFrame) -> DataFrame:
    """Return each recipient as ``other_id`` with its share of all donors (``popularity``) and rank (``position``)."""
    total_donors = max(links.select("person_key").distinct().count(), 1)
    ranked = with_global_row_number(
        links.groupBy("recipient_id").count(),
        [desc("count"), "recipient_id"],
        "position",
    )
    return ranked.selectExpr(
        "position", "recipient_id AS other_id", f"count / {total_donors} AS popularity"
    )


def _select_top_k_candidates(
    baskets: DataFrame,
    model: DataFrame,
    popularity_ranks: DataFrame,
    k: int,
    depth: int,
) -> DataFrame:
    """Return the top-``k`` candidates for each basket that can be resolved from the first ``depth`` neighbors.

    Each basket item's ``cutoff`` is an upper bound on its unread similarities. A candidate's score therefore lies
    between its partial score and that score plus the cutoffs of the items that have not yet contributed to it. A
    basket is resolved once the sum of its cutoffs is below its ``k``-th best partial score, since no unseen recipient
    can then reach the top ``k`` (Fagin, Lotem and Naor, PODS 2001).
    """
    cutoffs = model.filter(col("depth") == depth + 1).selectExpr(
        "recipient_id", "vote AS cutoff"
    )
    basket_items = baskets.select("slate", explode("recipients").alias("recipient_id"))
    basket_items = skew_safe_join(basket_items, cutoffs, "recipient_id", "left").fillna(
        0.0, ["cutoff"]
    )
    positions = baskets.select(
        "slate", explode(sequence(lit(1), size("recipients") + k)).alias("position")
    )

    popular_items = skew_safe_join(positions, popularity_ranks, "position").selectExpr(
        "slate", "other_id", "popularity"
    )
    neighbors = skew_safe_join(
        basket_items, model.filter(col("depth") <= depth), "recipient_id"
    )
    neighbors = neighbors.selectExpr("slate", "other_id", "vote", "cutoff AS heard")
    excluded_items = basket_items.selectExpr(
        "slate", "recipient_id AS other_id", "double('-inf') AS vote", "cutoff"
    )
    score_terms = popular_items.unionByName(
        neighbors, allowMissingColumns=True
    ).unionByName(excluded_items, allowMissingColumns=True)
    sum_exprs = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("popularity", "vote", "heard", "cutoff")
    )
    partial_scores = (
        score_terms.groupBy("slate", "other_id")
        .agg(*sum_exprs)
        .withColumn("least", expr("popularity + vote"))
    )

    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    basket_window = (
        Window.partitionBy("slate").orderBy(desc("least")).rowsBetween(*unbounded_frame)
    )
    threshold = (
        coalesce(nth_value("least", k).over(basket_window), lit(0.0))
        - 2 * SCORE_PRECISION
    )
    score_bounds = partial_scores.withColumns(
        {"bar": threshold, "unread": F.sum("cutoff").over(basket_window)}
    )
    candidates = score_bounds.filter(
        "(unread = 0 OR unread < bar) AND least > 0 AND least + unread - heard >= bar"
    )
    return materialize(
        candidates.select("slate", "other_id", "popularity"), "contenders"
    )


def _score_candidates(baskets: DataFrame, links: DataFrame, k: int) -> DataFrame:
    """Return ``slate``, ``recipient_id`` and the exact ``score`` for each basket's top-``k`` candidates."""
    model = _build_item_similarity_model(links)
    popularity_ranks = _rank_by_popularity(links)
    candidate_dfs, unresolved = [], baskets
    while not (candidate_dfs and unresolved.isEmpty()):
        candidate_dfs.append(
            _select_top_k_candidates(
                unresolved,
                model,
                popularity_ranks,
                k,
                FIRST_DEPTH * DEPTH_GROWTH ** len(candidate_dfs),
            )
        )
        unresolved = materialize(
            unresolved.join(
                broadcast_if_small(candidate_dfs[-1]), "slate", "left_anti"
            ),
            "slates",
        )

    candidates = union_all(candidate_dfs).join(broadcast_if_small(baskets), "slate")
    item_pairs = candidates.select(
        "slate", "other_id", "popularity", explode("recipients").alias("recipient_id")
    )
    similarities = skew_safe_join(
        item_pairs, model, ["recipient_id", "other_id"], "left"
    )
    score = expr("max(popularity) + coalesce(sum(vote), 0) AS score")
    return (
        similarities.groupBy("slate", "other_id")
        .agg(score)
        .withColumnRenamed("other_id", "recipient_id")
    )


def recommend(links: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` new recipients per donor as ``person_key``, ``place`` and ``recipient_id``.

    Fits an item-based model on all of ``links``, which should be materialized. Each committee a donor supports scores
    other committees by the share of its donors who also support them. The most popular committees add their share of
    all donors, and enough are included to fill every list. Donors with the same basket of committees (identified by
    ``slate``) get the same recommendations, which are computed once.

    Results match exhaustive scoring, but similarities are read in descending order and only until the rest cannot
    affect the top ``k``. The cost therefore scales with the number of links rather than links times committees.
    """
    recipients = sort_array(collect_list("recipient_id")).alias("recipients")
    donors = materialize(links.groupBy("person_key").agg(recipients), "donors")
    eligible_donors = donors.filter(
        size("recipients") < links.select("recipient_id").distinct().count()
    )
    baskets = (
        eligible_donors.select("recipients")
        .distinct()
        .withColumn("slate", monotonically_increasing_id())
    )
    baskets = materialize(baskets, "slates")
    sort_order = [desc(floor(col("score") / SCORE_PRECISION + 0.5)), "recipient_id"]
    recommendations = materialize(
        top_k(_score_candidates(baskets, links, k), ["slate"], sort_order, k).join(
            baskets, "slate"
        ),
        "lists",
    )
    release(baskets)
    return skew_safe_join(donors, recommendations, "recipients").select(
        "person_key", "place", "recipient_id"
    )


def committee_recommendations(
    spark: SparkSession,
    data: DataLocation,
    *,
    previous_cycle: int = PREVIOUS_CYCLE,
    cycle: int = CURRENT_CYCLE,
    k: int = 5,
) -> DataFrame:
    """Rank new committees for each ``previous_cycle`` donor, with ``hit`` marking those they gave to in ``cycle``."""
    previous_edges, current_edges = (
        build_support_edges(read_donor_gifts(spark, data, [year]))
        for year in (previous_cycle, cycle)
    )
    return (
        recommend(materialize(previous_edges, "links"), k)
        .join(
            current_edges.withColumn("hit", lit(True)),
            ["person_key", "recipient_id"],
            "left",
        )
        .selectExpr("person_key", "place", "recipient_id", "hit IS NOT NULL AS hit")
    )
