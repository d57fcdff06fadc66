"""Contribution analysis by donor employer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, struct, when

from giftatlas.defaults import CURRENT_CYCLE
from giftatlas.functions.gifts import money_sum
from giftatlas.functions.people import normalize_text
from giftatlas.operators.gifts import deduplicate_gifts
from giftatlas.operators.joins import skew_safe_join
from giftatlas.operators.ordered import top_k
from giftatlas.operators.skew import apply_by_key
from giftatlas.plans.inputs import read_positive_gifts
from giftatlas.sources.readers import DataLocation
from giftatlas.sources.workspace import materialize


def bundled_gifts(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycle: int = CURRENT_CYCLE,
    min_donors: int = 3
) -> DataFrame:
    """Return likely fundraising events and the top donor of each.

    An event is at least ``min_donors`` donors with the same employer giving to the same committee on the same day.
    """
    event_keys = ["recipient_id", "firm", "gift_date"]
    gifts = read_positive_gifts(spark, data, [cycle]).filter(
        "firm IS NOT NULL AND gift_date IS NOT NULL"
    )
    lead_donor = F.min(struct(-col("amount"), "person_key"))["person_key"]

    def aggregate_events(df: DataFrame) -> DataFrame:
        return (
            deduplicate_gifts(df, *event_keys, "person_key", "amount")
            .groupBy(*event_keys, "person_key")
            .agg(F.sum("amount").alias("amount"))
            .groupBy(*event_keys)
            .agg(
                count("*").alias("donors"),
                money_sum("amount").alias("total"),
                lead_donor.alias("lead_donor"),
            )
        )

    return apply_by_key(gifts, event_keys, aggregate_events).filter(
        col("donors") >= min_donors
    )


def top_employers_by_committee(
    spark: SparkSession, data: DataLocation, *, cycle: int = CURRENT_CYCLE, k: int = 10
) -> DataFrame:
    """Return each recipient's top ``k`` employers by employee giving, with the most frequent occupation on those gifts."""
    group_keys = ["recipient_id", "firm"]
    gifts = read_positive_gifts(spark, data, [cycle]).filter("firm IS NOT NULL")
    donor_jobs = gifts.groupBy(
        *group_keys, "person_key", normalize_text("occupation").alias("occupation")
    )
    donor_jobs = materialize(
        donor_jobs.agg(count("*").alias("rows"), F.sum("amount").alias("amount")),
        "jobs",
    )
    totals = donor_jobs.groupBy(*group_keys).agg(money_sum("amount").alias("total"))
    top_employers = materialize(
        top_k(totals, ["recipient_id"], [desc("total"), "firm"], k), "leaders"
    )

    top_employer_jobs = skew_safe_join(donor_jobs, top_employers, group_keys)
    donor_counts = top_employer_jobs.groupBy(*top_employers.columns).agg(
        count_distinct("person_key").alias("donors")
    )
    most_common = F.min(
        when(col("occupation").isNotNull(), struct(-col("rows"), "occupation"))
    )
    occupations = (
        top_employer_jobs.groupBy(*group_keys, "occupation")
        .agg(F.sum("rows").alias("rows"))
        .groupBy(*group_keys)
        .agg(most_common["occupation"].alias("top_occupation"))
    )
    return donor_counts.join(occupations, group_keys).select(
        "recipient_id", "place", "firm", "total", "donors", "top_occupation"
    )
