"""Lookalike donor search by Jaccard similarity of supported committees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_set,
    monotonically_increasing_id,
    size,
    sort_array,
)

from giftatlas.defaults import CURRENT_CYCLE
from giftatlas.operators.joins import skew_safe_join
from giftatlas.operators.ordered import top_k
from giftatlas.operators.set_similarity import find_similar_sets, drop_size_outliers
from giftatlas.plans.inputs import read_positive_gifts, read_supporters
from giftatlas.sources.readers import DataLocation
from giftatlas.sources.workspace import materialize


def approx_lookalike_donors(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycle: int = CURRENT_CYCLE,
    k: int = 5,
    min_jaccard: float = 0.5,
    min_recipients: int = 3,
) -> DataFrame:
    """For each campaign donor, find up to ``k`` people who give to similar committees but not to the campaign.

    The Jaccard similarities are exact, and a donor gets fewer than ``k`` matches only if no more qualify.
    """
    donor_recipients = read_positive_gifts(spark, data, [cycle]).select(
        "person_key", "recipient_id"
    )
    donor_recipients = drop_size_outliers(donor_recipients, "person_key", min_jaccard)
    recipient_counts = (
        donor_recipients.groupBy("recipient_id")
        .count()
        .orderBy("count", "recipient_id")
    )
    item_ids = materialize(
        recipient_counts.select(
            "recipient_id", monotonically_increasing_id().alias("item")
        ),
        "items",
    )
    donor_sets = materialize(
        skew_safe_join(donor_recipients, item_ids, "recipient_id")
        .groupBy("person_key")
        .agg(sort_array(collect_set("item")).alias("items"))
        .filter(size("items") >= min_recipients)
        .join(read_supporters(spark, data), "person_key", "left")
        .withColumnRenamed("person_key", "id"),
        "people",
    )

    # Many donors have identical recipient sets. They are interchangeable as matches, so keep only k per set.
    candidates = top_k(donor_sets.filter("supporter IS NULL"), ["items"], ["id"], k)
    matches = find_similar_sets(
        donor_sets.filter("supporter"), candidates, k, min_jaccard
    )
    return matches.toDF("supporter_key", "prospect_key", "jaccard")
