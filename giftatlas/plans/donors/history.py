"""Donor giving and employment history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number, trunc, when

from giftatlas.defaults import CURRENT_CYCLE, CYCLES, PREVIOUS_CYCLE
from giftatlas.functions.dates import month_index, quarter_index, within_cycles
from giftatlas.functions.gifts import TOTAL_TYPE, money_or_zero, money_sum, share
from giftatlas.functions.people import normalize_text
from giftatlas.operators.gifts import (
    apply_by_donor,
    deduplicate_gifts,
    find_hot_donors,
    filter_supporting_gifts,
)
from giftatlas.operators.joins import skew_safe_join
from giftatlas.operators.ordered import collapse_runs
from giftatlas.operators.summary import giving_with_top_amounts
from giftatlas.plans.inputs import read_committee_names, read_donor_gifts
from giftatlas.sources.readers import DataLocation


def donor_committee_summary(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycles: Sequence[int] = CYCLES,
    k: int = 3,
) -> DataFrame:
    """Summarize giving per donor, registered committee and cycle, including the ``k`` largest amounts."""
    committee_keys = ["cycle", "recipient_id"]
    summary = giving_with_top_amounts(
        read_donor_gifts(spark, data, cycles), ["person_key", *committee_keys], k
    )
    return skew_safe_join(
        summary, read_committee_names(spark, data, cycles), committee_keys
    ).select(
        "cycle",
        "person_key",
        "recipient_id",
        "cmte_nm",
        "total",
        "largest",
        "number_of_donations",
        "top_amounts",
    )


def donor_cycle_change(
    spark: SparkSession,
    data: DataLocation,
    *,
    previous_cycle: int = PREVIOUS_CYCLE,
    cycle: int = CURRENT_CYCLE,
) -> DataFrame:
    """Compare each donor's totals across two cycles and classify the trend as new, lapsed, up, down or same."""
    cycles = [previous_cycle, cycle]
    amount = coalesce("amount", lit(0))
    totals = (
        read_donor_gifts(spark, data, cycles)
        .groupBy("person_key")
        .agg(
            *(
                money_sum(when(col("cycle") == year, amount)).alias(f"total_{year}")
                for year in cycles
            )
        )
    )
    previous, current = (col(f"total_{year}") for year in cycles)
    trend = (
        when(previous.isNull(), "new")
        .when(current.isNull(), "lapsed")
        .when(current > previous, "up")
        .when(current < previous, "down")
        .otherwise("same")
    )
    return totals.withColumns(
        {
            "change": (money_or_zero(current) - money_or_zero(previous)).cast(
                TOTAL_TYPE
            ),
            "trend": trend,
        }
    )


def recurring_gift_streaks(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycles: Sequence[int] = CYCLES,
    min_months: int = 3,
) -> DataFrame:
    """Return each run of at least ``min_months`` consecutive months in which a donor gave a committee the same amount.

    Gifts are pre-aggregated by month, so even a hot donor's window partition has only one row per month.
    """
    streak_keys = ["person_key", "recipient_id", "amount"]
    # Gaps and islands: month index minus row number is constant within a run of consecutive months.
    run_id = month_index("month") - row_number().over(
        Window.partitionBy(*streak_keys).orderBy("month")
    )

    def find_streaks(gifts: DataFrame) -> DataFrame:
        dated_gifts = filter_supporting_gifts(gifts).filter("gift_date IS NOT NULL")
        return (
            deduplicate_gifts(
                dated_gifts, *streak_keys, trunc("gift_date", "month").alias("month")
            )
            .groupBy(*streak_keys, "month")
            .count()
            .withColumn("run", run_id)
            .groupBy(*streak_keys, "run")
            .agg(
                F.min("month").alias("first_month"),
                F.max("month").alias("last_month"),
                count("*").alias("months"),
                F.sum("count").alias("gifts"),
            )
        )

    return (
        apply_by_donor(read_donor_gifts(spark, data, cycles), find_streaks)
        .filter(col("months") >= min_months)
        .drop("run")
    )


def employment_spells(
    spark: SparkSession, data: DataLocation, *, cycles: Sequence[int] = CYCLES
) -> DataFrame:
    """Return each donor's employment history, with one row per run of consecutive gifts that report the same employer."""
    order_cols = ["gift_date", "cycle", "sub_id"]
    gifts = read_donor_gifts(spark, data, cycles)
    valid_gifts = gifts.filter("gift_date IS NOT NULL AND trim(employer) != ''")
    reports = valid_gifts.select(
        "person_key", *order_cols, normalize_text("employer").alias("employer")
    )
    return collapse_runs(
        reports,
        ["person_key"],
        order_cols,
        "employer",
        "gift_date",
        find_hot_donors(gifts),
    ).selectExpr(
        "person_key",
        "int(run) AS spell",
        "employer",
        "first AS first_seen",
        "last AS last_seen",
        "rows AS row_count",
        "next AS replaced_on",
    )


def _get_donor_quarters_with_cohort(gifts: DataFrame) -> DataFrame:
    """Sum gifts per donor and quarter, and add the donor's first quarter as ``cohort``.

    Aggregating first limits each donor's window partition to one row per quarter.
    """
    return (
        deduplicate_gifts(
            gifts,
            "person_key",
            trunc("gift_date", "quarter").alias("quarter"),
            "amount",
        )
        .groupBy("person_key", "quarter")
        .agg(F.sum("amount").alias("amount"))
        .withColumn("cohort", F.min("quarter").over(Window.partitionBy("person_key")))
    )


def donor_retention_cohorts(
    spark: SparkSession, data: DataLocation, *, cycles: Sequence[int] = CYCLES
) -> DataFrame:
    """Group donors into cohorts by the quarter of their first gift, and compute each cohort's quarterly retention."""
    gifts = read_donor_gifts(spark, data, cycles).filter(
        (col("amount") > 0) & within_cycles("gift_date", cycles)
    )
    quarter_offset = (quarter_index("quarter") - quarter_index("cohort")).alias(
        "quarters_later"
    )
    return (
        apply_by_donor(gifts, _get_donor_quarters_with_cohort)
        .groupBy("cohort", quarter_offset)
        .agg(count("*").alias("donors"), money_sum("amount").alias("total"))
        .withColumn("cohort_size", F.max("donors").over(Window.partitionBy("cohort")))
        .withColumn("retention", share("donors", "cohort_size"))
    )
