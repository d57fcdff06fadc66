"""Donor totals adjusted for duplicate, superseded and double-counted gifts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from giftatlas.defaults import CONDUIT_DELAY_DAYS, CYCLES
from giftatlas.functions.gifts import TOTAL_TYPE, money_sum_or_zero
from giftatlas.operators.double_counts import find_double_counts
from giftatlas.operators.filings import summarize_versions
from giftatlas.plans.inputs import read_donor_gifts, read_gifts
from giftatlas.sources.readers import DataLocation, union_all
from giftatlas.sources.workspace import materialize


def net_donor_totals(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycles: Sequence[int] = CYCLES,
    max_days: int = CONDUIT_DELAY_DAYS,
) -> DataFrame:
    """Compute each donor's total per cycle, both as filed and after deduplication.

    ``refiled`` is the amount in exact duplicates and in versions superseded by a later filing. ``double_counted`` is the
    amount in the remaining direct gifts that the conduit had already reported. Both inflate the report's totals.
    """
    transactions = summarize_versions(
        read_gifts(spark, data, cycles),
        "person_key",
        "recipient_id",
        "amount",
        "gift_date",
    )
    latest_gifts = transactions.select("cycle", "cmte_id", "latest.*").filter(
        "person_key IS NOT NULL"
    )
    latest_gifts = materialize(latest_gifts, "current-gifts")

    gifts_by_measure = {
        "filed_total": read_donor_gifts(spark, data, cycles),
        "current_total": latest_gifts,
        "double_counted": find_double_counts(latest_gifts, max_days),
    }
    amounts = union_all(
        df.select("cycle", "person_key", "amount", lit(measure).alias("part"))
        for measure, df in gifts_by_measure.items()
    )
    sums = (
        money_sum_or_zero(when(col("part") == measure, col("amount"))).alias(measure)
        for measure in gifts_by_measure
    )
    return (
        amounts.groupBy("cycle", "person_key")
        .agg(*sums)
        .selectExpr(
            "cycle",
            "person_key",
            "filed_total",
            f"CAST(filed_total - current_total AS {TOTAL_TYPE}) AS refiled",
            "double_counted",
            f"CAST(current_total - double_counted AS {TOTAL_TYPE}) AS net_total",
        )
    )
