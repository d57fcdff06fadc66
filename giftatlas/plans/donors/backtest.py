"""Backtest of prospect rankings against actual campaign donations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, desc, expr, min_by, when

from giftatlas.defaults import CURRENT_CYCLE, CYCLES
from giftatlas.functions.dates import quarter_index, utc_date
from giftatlas.functions.gifts import money_sum_or_zero, share
from giftatlas.operators.gifts import deduplicate_gifts
from giftatlas.operators.ordered import with_global_row_number
from giftatlas.plans.inputs import read_donor_gifts, read_people
from giftatlas.sources.readers import DataLocation
from giftatlas.sources.workspace import materialize, release

NUM_DECILES = 10


def _get_first_gift_quarters(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the quarter of each donor's first campaign gift (``joined``) and their total in that quarter (``raised``)."""
    gifts = read_people(spark, data, "campaign_donations").filter(
        "amount > 0 AND donated_at IS NOT NULL"
    )
    gifts = gifts.select(
        "receipt_id",
        "person_key",
        "amount",
        quarter_index(utc_date("donated_at")).alias("quarter"),
    )
    quarterly_totals = (
        gifts.distinct()
        .groupBy("person_key", "quarter")
        .agg(F.sum("amount").alias("amount"))
    )
    first_quarter_aggs = F.min("quarter").alias("joined"), min_by(
        "amount", "quarter"
    ).alias("raised")
    return quarterly_totals.groupBy("person_key").agg(*first_quarter_aggs)


def _get_quarterly_prospects(
    spark: SparkSession, data: DataLocation, cycles: Sequence[int], quarters: range
) -> DataFrame:
    """Return one row per quarter and prospect: a donor with prior contributions but no prior campaign gift.

    ``given`` is their total before the quarter. ``raised`` is what they gave the campaign during it, or null if nothing.
    """
    gifts = read_donor_gifts(spark, data, cycles).filter(
        "amount > 0 AND gift_date IS NOT NULL"
    )
    gifts = deduplicate_gifts(
        gifts, "person_key", "amount", quarter_index("gift_date").alias("quarter")
    )
    prior_totals = array(
        *(F.sum(when(col("quarter") < quarter, col("amount"))) for quarter in quarters)
    )
    return (
        gifts.groupBy("person_key")
        .agg(prior_totals.alias("so_far"))
        .join(_get_first_gift_quarters(spark, data), "person_key", "left")
        .selectExpr("*", "posexplode(so_far) AS (later, given)")
        .withColumn("quarter", quarters.start + col("later"))
        .filter("given IS NOT NULL AND (joined IS NULL OR joined >= quarter)")
        .selectExpr(
            "quarter",
            "person_key",
            "given",
            "if(joined = quarter, raised, NULL) AS raised",
        )
    )


def prospect_backtest(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycle: int = CURRENT_CYCLE,
    cycles: Sequence[int] = CYCLES,
) -> DataFrame:
    """Rank prospects by their public giving before each quarter of a cycle, and measure conversion per decile.

    Prospects are donors with contributions but no campaign gift before the ``cutoff``, the first day of the quarter.
    They are bucketed into deciles by descending prior total, with ties broken by ``person_key``. ``converted`` counts
    those who gave to the campaign in that quarter. ``lift`` is the decile's conversion rate divided by the quarter's
    overall rate, or null if nobody converted. Gifts are deduplicated, and only dated, positive gifts are included.
    """
    prospects = materialize(
        _get_quarterly_prospects(
            spark, data, cycles, range(4 * (cycle - 1), 4 * (cycle + 1))
        ),
        "prospects",
    )
    ranked = with_global_row_number(
        prospects, ["quarter", desc("given"), "person_key"], "number"
    )
    release(prospects)
    quarter_stats = ranked.groupBy("quarter").agg(
        F.min("number").alias("first"), count("*").alias("everyone")
    )
    decile = expr(f"int({NUM_DECILES} * (number - first) div everyone) + 1 AS decile")
    decile_stats = (
        ranked.join(broadcast(quarter_stats), "quarter")
        .groupBy("quarter", "everyone", decile)
        .agg(
            count("*").alias("prospects"),
            count("raised").alias("converted"),
            money_sum_or_zero("raised").alias("raised"),
        )
    )
    baseline_rate = share(
        F.sum("converted").over(Window.partitionBy("quarter")), "everyone"
    )
    return decile_stats.select(
        expr("make_date(int(quarter div 4), quarter % 4 * 3 + 1, 1) AS cutoff"),
        "decile",
        "prospects",
        "converted",
        "raised",
        share(share("converted", "prospects"), baseline_rate).alias("lift"),
    )
