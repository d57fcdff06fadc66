"""Approximate aggregations using mergeable sketches: a single scan, with a shuffle size independent of the gift count."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    when,
)

from giftatlas.defaults import CYCLES
from giftatlas.operators.gifts import filter_supporting_gifts
from giftatlas.plans.inputs import read_donor_gifts, read_gifts
from giftatlas.sources.readers import DataLocation

QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_donors(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycles: Sequence[int] = CYCLES,
    precision: int = 12,
) -> DataFrame:
    """Estimate each recipient's distinct donor count per cycle and across all cycles, using HyperLogLog.

    A sketch has ``2 ** precision`` registers. Precision 12 gives a standard error of 1.6%; small counts are nearly exact.
    """

    def estimate_distinct(col: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(col, precision))

    person_key = F.col("person_key")
    return (
        read_donor_gifts(spark, data, cycles)
        .filter("recipient_id IS NOT NULL")
        .groupBy("recipient_id")
        .agg(
            count("*").alias("row_count"),
            *(
                estimate_distinct(when(F.col("cycle") == cycle, person_key)).alias(
                    f"donors_{cycle}"
                )
                for cycle in cycles
            ),
            estimate_distinct(person_key).alias("donors_any"),
        )
    )


def approx_gift_quantiles(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycles: Sequence[int] = CYCLES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate gift amount quantiles per recipient and cycle.

    Each estimate is an observed amount whose relative rank is within ``rank_error`` of the requested quantile.
    """
    quantiles = percentile_approx(
        "amount", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        filter_supporting_gifts(read_gifts(spark, data, cycles))
        .groupBy("cycle", "recipient_id")
        .agg(
            count("*").alias("gifts"),
            F.max("amount").alias("largest"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_frequent_employers(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycles: Sequence[int] = CYCLES,
    min_share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Find employers on at least ``min_share`` of a cycle's rows with a non-null ``firm``, using a frequent-items sketch.

    There are no false negatives, and any false positive has a share of at least ``min_share - error``.
    """
    # A sketch with m counters is off by at most 3.5 / m of the rows. Half the error budget is reserved for the threshold.
    num_counters = math.ceil(7 / error)
    max_items = math.ceil(1 / (min_share - error)) + 1
    return (
        read_gifts(spark, data, cycles)
        .filter("firm IS NOT NULL")
        .groupBy("cycle")
        .agg(
            expr(f"approx_top_k(firm, {max_items}, {num_counters})").alias("top"),
            count("*").alias("cycle_rows"),
        )
        .selectExpr("cycle", "inline(top) AS (firm, estimated_rows)", "cycle_rows")
        .filter(
            F.col("estimated_rows") >= (min_share - error / 2) * F.col("cycle_rows")
        )
    )
