"""Graph analytics jobs on the donor-committee contribution network."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    lit,
    struct,
    try_element_at,
)

from giftatlas.defaults import CURRENT_CYCLE, CYCLES
from giftatlas.operators.communities import communities
from giftatlas.operators.cooccurrence import count_shared_donors
from giftatlas.operators.gifts import build_support_edges
from giftatlas.operators.joins import salted_join, skew_safe_join
from giftatlas.operators.network import (
    personalized_pagerank,
    compute_principal_axis,
    propagate_labels,
)
from giftatlas.operators.skew import materialize_if_large
from giftatlas.plans.inputs import read_donor_gifts, read_enrollments, read_supporters
from giftatlas.sources.readers import DataLocation
from giftatlas.sources.workspace import materialize

# Maps the enrollment codes of the two major parties to the endpoints of the party lean scale.
PARTY_LEANS = {"AMB": 1.0, "VIO": 0.0}


def _read_links_with_donors(
    spark: SparkSession, data: DataLocation, cycle: int, donors_df: DataFrame
) -> DataFrame:
    """Return a cycle's donor-recipient edges, left-joined to ``donors_df`` on ``person_key``."""
    links_df = materialize_if_large(
        build_support_edges(read_donor_gifts(spark, data, [cycle])), "links"
    )
    return salted_join(links_df, donors_df, ["person_key"], "left")


def campaign_proximity_rank(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycle: int = CURRENT_CYCLE,
    steps: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Score every donor and committee with personalized PageRank, seeded with the campaign's own donors."""
    seeds_df = read_supporters(spark, data).withColumnRenamed("supporter", "seed")
    return personalized_pagerank(
        _read_links_with_donors(spark, data, cycle, seeds_df), steps, damping
    )


def party_lean_propagation(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycle: int = CURRENT_CYCLE,
    steps: int = 10,
) -> DataFrame:
    """Estimate each recipient's two-party lean by label propagation from donors with a known enrollment."""
    lean_map = create_map(
        *(lit(value) for item in PARTY_LEANS.items() for value in item)
    )
    labels_df = read_enrollments(spark, data).select(
        "person_key", try_element_at(lean_map, "enrollment").alias("label")
    )
    links_df = _read_links_with_donors(spark, data, cycle, labels_df)
    return propagate_labels(links_df, steps, start=0.5).toDF(
        "recipient_id", "lean", "donors", "known_donors"
    )


def committee_ideal_points(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycles: Sequence[int] = CYCLES,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Estimate a one-dimensional ideal point for every committee and donor from the contribution graph alone.

    Committee positions are standardized to mean 0 and variance 1, weighted by donor count, and oriented so that the
    largest committee is positive. A donor's position is the mean of their committees' positions. ``links`` is the
    number of edges supporting each estimate.
    """
    return compute_principal_axis(
        build_support_edges(read_donor_gifts(spark, data, cycles)), tolerance
    )


def committee_communities(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycles: Sequence[int] = CYCLES,
    resolution: float = 1.0,
) -> DataFrame:
    """Cluster recipients into communities that share more donors than expected for their sizes.

    Communities are the top-level clusters. Each is subdivided into circles: members whose strongest affinity is to the
    same hub committee. A group's ID is that of its member with the most donors. A recipient with no shared donors
    forms a singleton community.
    """
    links_df = materialize(
        build_support_edges(read_donor_gifts(spark, data, cycles)), "links"
    )
    edges_df = count_shared_donors(links_df).selectExpr(
        "recipient_id AS node", "other_id AS other", "shared AS weight"
    )
    members_df = materialize(
        links_df.groupBy("recipient_id")
        .agg(count("*").alias("donors"))
        .join(
            communities(edges_df, resolution).withColumnRenamed("node", "recipient_id"),
            "recipient_id",
            "left",
        )
        .withColumns(
            {
                col_name: coalesce(col_name, "recipient_id")
                for col_name in ("community", "hub")
            }
        ),
        "members",
    )

    largest_member_id = F.min(struct(-col("donors"), "recipient_id"))["recipient_id"]
    result_df = members_df
    for level, group_keys in {
        "community": ["community"],
        "circle": ["community", "hub"],
    }.items():
        groups_df = members_df.groupBy(*group_keys).agg(
            largest_member_id.alias(f"{level}_id"), count("*").alias(f"{level}_size")
        )
        result_df = skew_safe_join(result_df, groups_df, group_keys)
    return result_df.drop("community", "hub")
