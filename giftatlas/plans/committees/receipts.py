"""Committee receipt totals, weekly trends and donor concentration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    expr,
    greatest,
    lead,
    lit,
    sequence,
    trunc,
    when,
)

from giftatlas.defaults import CONDUIT_ID, CURRENT_CYCLE, CYCLES
from giftatlas.functions.dates import within_cycles
from giftatlas.functions.gifts import TOTAL_TYPE, money_or_zero, money_sum, share
from giftatlas.operators.gifts import deduplicate_gifts
from giftatlas.operators.joins import skew_safe_join
from giftatlas.operators.ordered import with_running_total
from giftatlas.plans.inputs import read_committee_names, read_donor_gifts, read_gifts
from giftatlas.sources.readers import DataLocation
from giftatlas.sources.workspace import materialize


def committee_receipts(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycles: Sequence[int] = CYCLES,
    small_gift: int = 200
) -> DataFrame:
    """Compute direct, conduit, refund, net and small-gift totals and the donor count per registered committee and cycle."""
    amount = col("amount")
    via_conduit = col("cmte_id") == CONDUIT_ID
    measure_filters = {
        "direct": (amount > 0) & ~via_conduit,
        "via_conduit": (amount > 0) & via_conduit,
        "refunds": amount < 0,
        "net": lit(True),
        "small_gifts": (amount > 0) & (amount <= small_gift),
    }
    sums = (
        F.sum(when(condition, amount)).alias(name)
        for name, condition in measure_filters.items()
    )
    committee_key = ["cycle", "recipient_id"]
    donor_count = count_distinct("person_key").alias("donors")
    receipts = (
        read_gifts(spark, data, cycles).groupBy(*committee_key).agg(*sums, donor_count)
    )
    return (
        read_committee_names(spark, data, cycles)
        .join(receipts, committee_key, "left")
        .withColumns(
            {
                **{name: money_or_zero(name) for name in measure_filters},
                "donors": coalesce("donors", lit(0)),
            }
        )
    )


def committee_rolling_receipts(
    spark: SparkSession, data: DataLocation, *, cycle: int = CURRENT_CYCLE
) -> DataFrame:
    """Compute each recipient's weekly receipts, with rolling four-week and cumulative totals.

    Weeks start on Monday, and gaps between weeks with gifts are zero-filled.
    """
    gifts = (
        read_gifts(spark, data, [cycle])
        .filter("recipient_id IS NOT NULL AND amount IS NOT NULL")
        .filter(within_cycles("gift_date", [cycle]))
    )
    weekly = (
        deduplicate_gifts(
            gifts, "recipient_id", trunc("gift_date", "week").alias("week"), "amount"
        )
        .groupBy("recipient_id", "week")
        .agg(F.sum("amount").alias("amount"))
    )
    # Fill gaps: each week with gifts also generates rows for the empty weeks before the next one.
    fill_until = coalesce(
        date_sub(
            lead("week").over(Window.partitionBy("recipient_id").orderBy("week")), 7
        ),
        "week",
    )
    week_starts = explode(sequence("week", "until", expr("INTERVAL 7 DAYS")))
    week_total = money_or_zero(when(col("week_start") == col("week"), col("amount")))

    def rolling_sum(frame_start: int) -> Column:
        window = (
            Window.partitionBy("recipient_id")
            .orderBy("week_start")
            .rowsBetween(frame_start, 0)
        )
        return F.sum("week_total").over(window).cast(TOTAL_TYPE)

    return (
        weekly.withColumn("until", fill_until)
        .withColumn("week_start", week_starts)
        .select("recipient_id", "week_start", week_total.alias("week_total"))
        .withColumns(
            {
                "last_4_weeks": rolling_sum(-3),
                "cumulative": rolling_sum(Window.unboundedPreceding),
            }
        )
    )


def giving_concentration(
    spark: SparkSession, data: DataLocation, *, cycle: int = CURRENT_CYCLE
) -> DataFrame:
    """Measure donor concentration per recipient: exact median donor total, top-decile share and Gini coefficient.

    Donors with the same total form one histogram bucket spanning ranks ``prev_rank + 1`` to ``max_rank``.
    """
    histogram = materialize(
        read_donor_gifts(spark, data, [cycle])
        .filter("recipient_id IS NOT NULL")
        .groupBy("recipient_id", "person_key")
        .agg(F.sum("amount").alias("value"))
        .filter("value > 0")
        .groupBy("recipient_id", "value")
        .agg(count("*").alias("size"), F.sum("value").alias("amount")),
        "donor-totals",
    )
    ranked = with_running_total(
        histogram, ["recipient_id"], ["value"], col("size"), "up_to"
    )
    donor_counts = histogram.groupBy("recipient_id").agg(F.sum("size").alias("donors"))
    ranked = skew_safe_join(
        ranked, materialize(donor_counts, "donor-counts"), "recipient_id"
    )

    value = col("value")
    max_rank = col("up_to")
    num_donors = col("donors")
    prev_rank = max_rank - col("size")

    def value_at_rank(rank_sql: str) -> Column:
        return F.min(when(max_rank >= expr(rank_sql), value))

    top_decile_count = greatest(
        max_rank - greatest(prev_rank, expr("donors - div(donors + 9, 10)")), lit(0)
    )
    total = F.sum("amount")
    return ranked.groupBy("recipient_id", "donors").agg(
        money_sum("amount").alias("total"),
        share(
            value_at_rank("div(donors + 1, 2)") + value_at_rank("div(donors, 2) + 1"),
            lit(2),
        ).alias("median_total"),
        share(F.sum(value * top_decile_count), total).alias("top_tenth_share"),
        # Within a bucket, the Gini weights 2i - n - 1 average to prev_rank + max_rank - n.
        share(
            F.sum(col("amount") * (prev_rank + max_rank - num_donors)),
            total.cast("double") * num_donors,
        ).alias("gini"),
    )
