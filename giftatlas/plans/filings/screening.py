"""Data quality checks that keep implausible contributions out of donor research."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when, year

from giftatlas.defaults import CYCLES
from giftatlas.functions.people import is_zip5, normalize_text
from giftatlas.operators.gifts import to_gifts
from giftatlas.operators.joins import broadcast_if_small, skew_safe_join
from giftatlas.operators.ordered import with_running_total
from giftatlas.operators.skew import materialize_if_large
from giftatlas.sources.readers import DataLocation, read_cycles
from giftatlas.sources.tables import OutputTable, resolve_output_path
from giftatlas.sources.workspace import materialize, release

# Entity types that represent people: individuals and candidates.
PERSON_ENTITY_TYPES = ("IND", "CAN")


def _compute_median_amounts(gifts: DataFrame) -> DataFrame:
    """Compute the lower median of positive amounts per recipient and cycle, sorting only the distinct amounts."""
    group_keys = ["cycle", "recipient_id"]
    amount_counts = (
        gifts.filter("amount > 0 AND recipient_id IS NOT NULL")
        .groupBy(*group_keys, "amount")
        .count()
    )
    amount_counts = materialize_if_large(amount_counts, "amounts")
    group_sizes = amount_counts.groupBy(*group_keys).agg(F.sum("count").alias("gifts"))
    cumulative_counts = with_running_total(
        amount_counts, group_keys, ["amount"], col("count"), "up_to"
    )
    cumulative_counts = skew_safe_join(cumulative_counts, group_sizes, group_keys)
    return (
        cumulative_counts.filter("2 * up_to >= gifts")
        .groupBy(*group_keys)
        .agg(F.min("amount").alias("typical_amount"))
    )


def _get_majority_state_by_zip(gifts: DataFrame) -> DataFrame:
    """Return the state on more than half of each ZIP's rows with a non-null state, omitting ZIPs with no majority."""
    valid_gifts = gifts.filter(
        is_zip5(col("zip5"))
        & (col("zip5") != "00000")
        & normalize_text("state").isNotNull()
    )
    majority_state = when(
        2 * F.max("count") > F.sum("count"), max_by("state", "count")
    ).alias("usual_state")
    return (
        valid_gifts.groupBy("zip5", normalize_text("state").alias("state"))
        .count()
        .groupBy("zip5")
        .agg(majority_state)
        .dropna()
    )


def screen_contributions(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycles: Sequence[int] = CYCLES,
    factor: int = 1000,
    output: str | None = None,
) -> DataFrame:
    """Quarantine contributions that need review, and return them with a flag column per check.

    A contribution is flagged if it exceeds ``factor`` times its recipient's median amount, is dated outside its cycle,
    is not from a person, or has a state other than its ZIP's majority state. Null values never trigger a flag.
    Rows are deduplicated first. Flagged rows overwrite ``<output>/quarantine``; the rest overwrite ``<output>/clean``,
    partitioned by cycle.
    """
    contributions = materialize(
        read_cycles(spark, data, "contributions", cycles).distinct(), "contributions"
    )
    gifts = to_gifts(contributions)
    enriched = skew_safe_join(
        gifts,
        materialize(_compute_median_amounts(gifts), "typical"),
        ["cycle", "recipient_id"],
        "left",
    )
    enriched = skew_safe_join(
        enriched,
        materialize(_get_majority_state_by_zip(gifts), "states"),
        "zip5",
        "left",
    )
    flags = {
        "outsized": col("amount") > factor * col("typical_amount"),
        "off_cycle": ~(col("cycle") - year("gift_date")).isin(0, 1),
        "not_person": ~col("entity_tp").isin(*PERSON_ENTITY_TYPES),
        "wrong_state": normalize_text("state") != col("usual_state"),
    }
    flagged = enriched.withColumns(
        {name: flags[name].eqNullSafe(True) for name in flags}
    ).filter(" OR ".join(flags))

    output_dir = resolve_output_path(spark, output, "screening")
    quarantined = OutputTable(spark, f"{output_dir}/quarantine").replace(
        flagged.select(*contributions.columns, "recipient_id", "typical_amount", *flags)
    )
    clean = contributions.join(
        broadcast_if_small(quarantined), ["cycle", "sub_id"], "left_anti"
    )
    OutputTable(spark, f"{output_dir}/clean", partition_by=["cycle"]).replace(
        clean.select(*contributions.columns)
    )
    release(contributions)
    amount = col("transaction_amt").alias("amount")
    return quarantined.select(
        "cycle", "sub_id", "recipient_id", amount, "typical_amount", *flags
    )
