"""Refund matching and contribution limit checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from giftatlas.defaults import CURRENT_CYCLE, CYCLES, ELECTION_LIMIT
from giftatlas.functions.gifts import TOTAL_TYPE, money_sum
from giftatlas.operators.gifts import apply_by_donor, deduplicate_gifts
from giftatlas.operators.joins import skew_safe_join
from giftatlas.operators.ordered import with_running_minimum
from giftatlas.operators.skew import materialize_if_large
from giftatlas.plans.inputs import read_donor_gifts, read_gifts, read_positive_gifts
from giftatlas.sources.readers import DataLocation
from giftatlas.sources.workspace import materialize

ACCOUNT_KEY = ["person_key", "recipient_id", "cycle"]


def _find_covering_gift_dates(refund_keys: DataFrame, gifts: DataFrame) -> DataFrame:
    """Add ``gift_date``: the latest date, on or before the refund, with a gift of at least the refunded amount.

    Gifts are pre-aggregated to one row per account and day, so the number of days bounds the join fan-out.
    """
    daily_max = gifts.groupBy(*ACCOUNT_KEY, "gift_date").agg(
        F.max("amount").alias("largest")
    )
    return (
        skew_safe_join(refund_keys, daily_max, ACCOUNT_KEY)
        .filter("gift_date <= refund_date AND largest >= amount")
        .groupBy(*refund_keys.columns)
        .agg(F.max("gift_date").alias("gift_date"))
    )


def _find_first_covering_gifts(refund_keys: DataFrame, gifts: DataFrame) -> DataFrame:
    """Add ``gift``: the gift with the smallest id among those on ``gift_date`` of at least the refunded amount.

    Refund amounts are unioned with the day's distinct gift amounts and sorted descending, so a running minimum gives
    each refund its match.
    """
    day_key = [*ACCOUNT_KEY, "gift_date"]
    amounts = gifts.unionByName(
        refund_keys.select(*day_key, "amount").distinct(), allowMissingColumns=True
    )
    gift_struct = when(col("sub_id").isNotNull(), struct("sub_id", "amount"))
    running_min = with_running_minimum(
        amounts, day_key, [-col("amount"), isnull("sub_id")], gift_struct, "gift"
    )
    return refund_keys.join(
        running_min.filter("sub_id IS NULL").drop("sub_id"), [*day_key, "amount"]
    )


def match_refunds(
    spark: SparkSession, data: DataLocation, *, cycles: Sequence[int] = CYCLES
) -> DataFrame:
    """Match each refund to the gift it most likely reverses: the latest one up to its date that is at least as large.

    The refund and gift must have the same donor, recipient and cycle. Refunds with the same date and amount share one
    lookup, which finds the gift date first and then the gift on that date. This avoids a pairwise join of refunds
    and gifts.
    """
    refunds = deduplicate_gifts(
        read_gifts(spark, data, cycles).filter("amount < 0"),
        "person_key",
        "recipient_id",
        col("gift_date").alias("refund_date"),
        F.abs("amount").alias("amount"),
    )
    refunds = materialize(refunds, "refunds")
    refund_keys = refunds.drop("sub_id").dropna().distinct()

    gifts = read_positive_gifts(spark, data, cycles).filter("gift_date IS NOT NULL")
    gifts = gifts.select(*ACCOUNT_KEY, "gift_date", "amount", "sub_id")
    candidates = skew_safe_join(
        gifts, refunds.select(*ACCOUNT_KEY).distinct(), ACCOUNT_KEY, "left_semi"
    )
    gifts = materialize(
        candidates.groupBy(*ACCOUNT_KEY, "gift_date", "amount").agg(
            F.min("sub_id").alias("sub_id")
        ),
        "gifts",
    )

    keys_with_gift_date = materialize_if_large(
        _find_covering_gift_dates(refund_keys, gifts), "claims"
    )
    matches = materialize(
        _find_first_covering_gifts(keys_with_gift_date, gifts), "matches"
    )
    return skew_safe_join(refunds, matches, refund_keys.columns, "left").selectExpr(
        "cycle",
        "sub_id AS refund_sub_id",
        "person_key",
        "recipient_id",
        "-amount AS refund_amount",
        "gift.sub_id AS gift_sub_id",
        "gift.amount AS gift_amount",
        "datediff(refund_date, gift_date) AS days_apart",
    )


def over_limit_donors(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycle: int = CURRENT_CYCLE,
    limit: int = ELECTION_LIMIT,
) -> DataFrame:
    """Find donors whose running balance for a committee and election exceeded the limit.

    Each row has the first date over the limit, the peak balance and the final total. Gifts are pre-aggregated by day,
    so the running balance has only one row per day even for a hot donor.
    """
    account_key = ["person_key", "recipient_id", "election"]
    gifts = read_donor_gifts(spark, data, [cycle]).withColumnRenamed(
        "transaction_pgi", "election"
    )
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in [*account_key, "gift_date", "amount"]
    )
    running_window = (
        Window.partitionBy(*account_key)
        .orderBy("gift_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def summarize_balances(df: DataFrame) -> DataFrame:
        return (
            deduplicate_gifts(
                df.filter(not_null_filter), *account_key, "gift_date", "amount"
            )
            .groupBy(*account_key, "gift_date")
            .agg(F.sum("amount").alias("amount"))
            .withColumn("balance", F.sum("amount").over(running_window))
            .groupBy(*account_key)
            .agg(
                F.min(when(col("balance") > limit, col("gift_date"))).alias(
                    "first_over"
                ),
                F.max("balance").cast(TOTAL_TYPE).alias("peak"),
                money_sum("amount").alias("final_total"),
            )
        )

    return apply_by_donor(gifts, summarize_balances).filter("first_over IS NOT NULL")
