"""Donor overlap, campaign affinity and party breakdown per committee."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, expr, lit

from giftatlas.defaults import CURRENT_CYCLE
from giftatlas.functions.gifts import money_sum, share
from giftatlas.operators.cooccurrence import count_shared_donors
from giftatlas.operators.gifts import build_support_edges
from giftatlas.operators.joins import salted_join
from giftatlas.operators.ordered import top_k
from giftatlas.operators.skew import SplitWindow, find_hot_keys, materialize_if_large
from giftatlas.plans.inputs import (
    read_donor_gifts,
    read_enrollments,
    read_positive_gifts,
    read_supporters,
)
from giftatlas.sources.readers import DataLocation
from giftatlas.sources.workspace import materialize_and_aggregate


def committee_donor_overlap(
    spark: SparkSession, data: DataLocation, *, cycle: int = CURRENT_CYCLE, k: int = 10
) -> DataFrame:
    """Return the ``k`` most similar recipients for each recipient, by exact Jaccard similarity of their donor sets.

    Only pairs with at least two shared donors are considered.
    """
    pairs = count_shared_donors(read_positive_gifts(spark, data, [cycle]), min_shared=2)
    scored = pairs.withColumn(
        "jaccard", share("shared", expr("donors + other_donors - shared"))
    )
    most_similar = top_k(scored, ["recipient_id"], [desc("jaccard"), "other_id"], k)
    return most_similar.select("recipient_id", "place", "other_id", "shared", "jaccard")


def campaign_affinity_committees(
    spark: SparkSession, data: DataLocation, *, cycle: int = CURRENT_CYCLE
) -> DataFrame:
    """Compute the share of each recipient's donors who also give to the campaign, and its lift over the overall rate."""
    edges = materialize_if_large(
        build_support_edges(read_donor_gifts(spark, data, [cycle])), "links"
    )
    donor_window = SplitWindow(
        "person_key", "recipient_id", find_hot_keys(edges, ["person_key"])
    )
    edges = salted_join(
        edges, read_supporters(spark, data, "amount > 0"), ["person_key"], "left"
    )
    # Flag one edge per donor so the same pass can also count distinct donors overall.
    counts, overall_rate = materialize_and_aggregate(
        donor_window.with_totals(edges, first_id=F.min("recipient_id"))
        .withColumn("is_first", expr("recipient_id = first_id"))
        .groupBy("recipient_id")
        .agg(
            count("*").alias("donors"),
            count("supporter").alias("supporters"),
            count_if("is_first").alias("first_links"),
            count_if(col("is_first") & col("supporter")).alias(
                "first_links_of_supporters"
            ),
        ),
        "recipients",
        "try_divide(sum(first_links_of_supporters), sum(first_links))",
    )
    rates = counts.select(
        "recipient_id",
        "donors",
        "supporters",
        share("supporters", "donors").alias("rate"),
    )
    return rates.withColumn("lift", share("rate", lit(overall_rate)))


def committee_party_mix(
    spark: SparkSession, data: DataLocation, *, cycle: int = CURRENT_CYCLE
) -> DataFrame:
    """Break down each recipient's donor count and total amount by the donors' party enrollment."""
    gifts = read_positive_gifts(spark, data, [cycle])
    edges = materialize_if_large(
        gifts.groupBy("person_key", "recipient_id").agg(
            F.sum("amount").alias("amount")
        ),
        "links",
    )
    return (
        salted_join(edges, read_enrollments(spark, data), ["person_key"], "left")
        .groupBy(
            "recipient_id", coalesce("enrollment", lit("UNKNOWN")).alias("enrollment")
        )
        .agg(count("*").alias("donors"), money_sum("amount").alias("total"))
        .withColumn(
            "share",
            share("total", F.sum("total").over(Window.partitionBy("recipient_id"))),
        )
    )
