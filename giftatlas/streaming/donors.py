"""Streaming jobs that aggregate giving per donor.

State has a fixed size per key. Each micro-batch is aggregated by key, and only the output partitions that contain
those keys are rewritten.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    flatten,
    floor,
    lag,
    sort_array,
    unix_date,
)

from giftatlas.defaults import CURRENT_CYCLE, TOP_GIFTS_COUNT
from giftatlas.functions.gifts import money_sum
from giftatlas.operators.gifts import to_donor_gifts
from giftatlas.operators.skew import find_hot_keys
from giftatlas.operators.summary import giving_with_top_amounts, merge_giving_aggregates
from giftatlas.sources.readers import DataLocation, read_stream
from giftatlas.sources.tables import resolve_output_path
from giftatlas.streaming.runner import (
    deduplicate_stream,
    upsert_aggregate,
    upsert_running_totals,
)


def stream_donor_totals(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycle: int = CURRENT_CYCLE,
    k: int = TOP_GIFTS_COUNT,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each donor's total, gift count, top ``k`` amounts and last gift date.

    Duplicate rows are counted, as in the report.
    """

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        last_gifts = batch.groupBy("person_key").agg(
            F.max("gift_date").alias("last_gift")
        )
        giving = giving_with_top_amounts(
            batch, ["person_key"], k, find_hot_keys(batch, ["person_key"])
        )
        return giving.join(last_gifts, "person_key")

    def merge_totals(summaries: DataFrame) -> DataFrame:
        amounts = sort_array(flatten(collect_list("top_amounts")), asc=False)
        return summaries.groupBy("person_key").agg(
            *merge_giving_aggregates(),
            F.slice(amounts, 1, k).alias("top_amounts"),
            F.max("last_gift").alias("last_gift"),
        )

    gifts = to_donor_gifts(
        read_stream(spark, data, f"contributions_{cycle}", files_per_batch)
    )
    gifts = gifts.select("person_key", "amount", "gift_date")
    folder = resolve_output_path(spark, output, "donor-totals")
    return upsert_running_totals(
        gifts, folder, ["person_key"], aggregate_batch, merge_totals
    )


def _merge_date_intervals(intervals: DataFrame, max_gap: int) -> DataFrame:
    """Merge each donor's date intervals that are at most ``max_gap`` days apart.

    The number of intervals per donor is bounded by the date range.
    """
    donor_window = Window.partitionBy("person_key").orderBy("first_day")
    return (
        intervals.withColumn(
            "opens", datediff("first_day", lag("last_day").over(donor_window)) > max_gap
        )
        .withColumn("burst", count_if("opens").over(donor_window))
        .groupBy("person_key", "burst")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("gifts").alias("gifts"),
            money_sum("total").alias("total"),
        )
        .drop("burst")
    )


def stream_giving_bursts(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycle: int = CURRENT_CYCLE,
    max_gap: int = 7,
    min_gifts: int = 3,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each donor's gifts into bursts of ``min_gifts`` or more, with gaps of at most ``max_gap`` days.

    Gifts in the same bucket of ``max_gap + 1`` days always share a burst, so the table stores one interval per donor
    and bucket. Bursts are built by merging these intervals, so a late filing may extend a burst or merge two.
    """
    gifts = (
        to_donor_gifts(
            read_stream(spark, data, f"contributions_{cycle}", files_per_batch)
        )
        .filter("amount > 0 AND gift_date IS NOT NULL")
        .select("sub_id", "person_key", "gift_date", "amount")
    )
    intervals = (
        deduplicate_stream(gifts, "sub_id")
        .groupBy(
            "person_key", floor(unix_date("gift_date") / (max_gap + 1)).alias("period")
        )
        .agg(
            F.min("gift_date").alias("first_day"),
            F.max("gift_date").alias("last_day"),
            count("*").alias("gifts"),
            money_sum("amount").alias("total"),
        )
    )
    all_intervals = upsert_aggregate(
        intervals,
        resolve_output_path(spark, output, "bursts"),
        ["person_key", "period"],
    )
    return _merge_date_intervals(all_intervals, max_gap).filter(
        col("gifts") >= min_gifts
    )
