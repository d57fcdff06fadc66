"""Frequent itemset mining to find committees that could fundraise jointly."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, explode, product, size

from giftatlas.defaults import CURRENT_CYCLE
from giftatlas.operators.gifts import build_support_edges
from giftatlas.operators.itemsets import frequent_sets
from giftatlas.operators.joins import skew_safe_join
from giftatlas.plans.inputs import read_donor_gifts
from giftatlas.sources.readers import DataLocation, union_all
from giftatlas.sources.workspace import materialize, release


def frequent_committee_slates(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycle: int = CURRENT_CYCLE,
    min_members: int = 3,
    min_donors: int = 5,
    min_share: float = 0.002,
) -> DataFrame:
    """Find slates (frequent itemsets of committees) with many shared donors, as candidates for joint fundraising.

    A slate with at least ``min_members`` members is returned if at least ``min_donors`` donors, and at least
    ``min_share`` of all donors, gave to every member. Its subsets of sufficient size are therefore returned too. ``lift``
    is the ratio of the observed donor count to the count expected if donors chose each member independently.
    """
    edges = materialize(
        build_support_edges(read_donor_gifts(spark, data, [cycle])), "links"
    )
    total_donors = max(edges.select("person_key").distinct().count(), 1)
    itemsets = list(
        frequent_sets(
            edges,
            max(math.ceil(Fraction(str(min_share)) * total_donors), min_donors, 1),
        )
    )
    release(edges)

    item_support = itemsets[0].selectExpr(
        "members[0] AS recipient_id", f"donors / {total_donors} AS share"
    )
    slates = union_all(itemsets).filter(size("members") >= min_members)
    return (
        skew_safe_join(
            slates.withColumn("recipient_id", explode("members")),
            item_support,
            "recipient_id",
        )
        .groupBy(
            array_join("members", ",").alias("slate"),
            size("members").alias("size"),
            "donors",
        )
        .agg((col("donors") / total_donors / product("share")).alias("lift"))
        .withColumnRenamed("size", "members")
    )
