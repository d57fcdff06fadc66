"""Skew-safe ranking, running aggregates and run detection within groups of any size.

A plain window sorts each group in a single task, so it is used only for non-skewed groups. A hot group is range
partitioned into slices that are processed in parallel, then combined using one summary row per slice.
"""

import itertools
import operator
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from giftatlas.operators.skew import apply_by_key, materialize_if_large
from giftatlas.sources.workspace import materialize
from giftatlas.tuning import HOT_KEY_ROWS, SHUFFLE_PARTITIONS

SortOrder = Sequence[Column | str]

BOUNDARIES_PER_PARTITION = 4
BOUNDARIES_PER_HOT_KEY = 10


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so a group receives at most ``k`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a global row number from 1 by range partitioning and offsetting each partition by the rows before it."""
    row_id = monotonically_increasing_id()
    sorted_df = df.orderBy(*order_by).withColumns(
        {"_range": spark_partition_id(), "_serial": row_id}
    )
    sorted_df = materialize(sorted_df, "sorted")
    # Collects only one row per shuffle partition.
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(count("*"), F.min("_serial")).collect()
    )
    start_rows = itertools.accumulate(
        (size for _, size, _ in partition_stats), initial=1
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, _, first_row_id), start_row in zip(partition_stats, start_rows):
        offsets[partition_id] = start_row - first_row_id
    return sorted_df.select(
        *df.columns, (col("_serial") + lit(offsets)[col("_range")]).alias(output_col)
    )


def with_range_slices(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add ``_slice``, a range index that is non-decreasing in a group's ascending order and null in unsplit groups.

    The range boundaries are the rows with the smallest hashes. This splits each group in proportion to its size and
    is deterministic across task retries. The number of boundaries is capped based on the shuffle partition count.
    """
    spark = df.sparkSession
    max_boundaries = BOUNDARIES_PER_PARTITION * SHUFFLE_PARTITIONS.value(spark) - 1
    rows_per_boundary = max(HOT_KEY_ROWS.value(spark) // BOUNDARIES_PER_HOT_KEY, 1)

    keyed = df.withColumn("_position", struct(*order_by))
    boundaries = materialize(
        keyed.select(
            *group_cols,
            "_position",
            shiftrightunsigned(xxhash64(*group_cols, "_position"), 1).alias("_draw"),
        )
        .filter(col("_draw") <= (2**63 - 1) // rows_per_boundary)
        .orderBy("_draw")
        .limit(max_boundaries)
        .groupBy(*group_cols)
        .agg(sort_array(collect_list("_position")).alias("_cuts")),
        "cuts",
    )

    # Binary search for the number of boundaries at or before the row, unrolled so that it stays in generated code.
    slice_index = col("_slice")
    keyed = keyed.join(broadcast(boundaries), list(group_cols), "left").withColumn(
        "_slice", when(isnotnull("_cuts"), 0)
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        step = 1 << bit
        reaches_boundary = get("_cuts", slice_index + (step - 1)) <= col("_position")
        keyed = keyed.withColumn(
            "_slice", when(reaches_boundary, slice_index + step).otherwise(slice_index)
        )
    return keyed.select(*df.columns, "_slice")


def _aggregate_slices(
    sliced: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate each slice. There are at most two slices per boundary, so the result is safe to broadcast."""
    return materialize(
        sliced.groupBy(*group_cols, "_slice").agg(*aggregates), "slices"
    ).filter("_slice IS NOT NULL")


def _with_running_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    col_name: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace ``col_name`` with its running ``aggregate``; ``combine`` merges in the result of all preceding slices."""

    def apply_window(
        input_df: DataFrame, partition_cols: Sequence[str] = group_cols
    ) -> DataFrame:
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return input_df.withColumn(col_name, aggregate(col_name).over(running_window))

    def process_hot_groups(hot_df: DataFrame) -> DataFrame:
        sliced = with_range_slices(hot_df, group_cols, order_by)
        slice_key = [*group_cols, "_slice"]
        preceding_window = (
            Window.partitionBy(*group_cols)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        per_slice = _aggregate_slices(
            sliced, group_cols, aggregate(col_name).alias(col_name)
        )
        prefix_aggs = per_slice.select(
            *slice_key, aggregate(col_name).over(preceding_window).alias("_carried")
        )
        result = coalesce(combine(col("_carried"), col(col_name)), col_name, "_carried")
        joined = apply_window(sliced, slice_key).join(
            broadcast(prefix_aggs), slice_key, "left"
        )
        return joined.withColumn(col_name, result).select(*df.columns)

    return apply_by_key(df, group_cols, apply_window, process_hot_groups)


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``value`` per group, in ascending order and including the current row."""
    return _with_running_aggregate(
        df.withColumn(output_col, value),
        group_cols,
        order_by,
        output_col,
        F.sum,
        operator.add,
    )


def with_running_minimum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running minimum of ``value`` per group, in ascending order and including the current row."""
    return _with_running_aggregate(
        df.withColumn(output_col, value), group_cols, order_by, output_col, F.min, least
    )


def with_quantile_buckets(
    df: DataFrame, measures: Mapping[str, Column], num_buckets: int
) -> DataFrame:
    """Add a quantile bucket column for each numeric measure.

    The bucket is ``1 + floor(num_buckets * L / N)``, where ``L`` of the ``N`` rows have a smaller value. The input is
    neither sorted nor joined: a running count over the distinct values finds each bucket's upper bound, and rows are
    compared against those bounds.
    """
    counts = df.withColumns(dict(measures)).unpivot(
        [], list(measures), "measure", "value"
    )
    counts = materialize_if_large(
        counts.groupBy("measure", "value").count(), "value-counts"
    )
    bucket = expr(
        f"div({num_buckets} * (up_to - count), {max(df.count(), 1)}) + 1"
    ).alias("grade")
    upper_bounds = (
        with_running_total(counts, ["measure"], ["value"], col("count"), "up_to")
        .groupBy("measure", bucket)
        .agg(F.max("value").alias("ceiling"))
        .collect()
    )

    def assign_bucket(name: str) -> Column:
        candidates = (
            when(measures[name] <= row.ceiling, row.grade)
            for row in upper_bounds
            if row.measure == name
        )
        return array_min(array(lit(num_buckets), *candidates))

    return df.withColumns({name: assign_bucket(name) for name in measures})


def collapse_runs(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    value_col: str,
    time_col: str,
    hot_keys: Collection[int] | None = None,
) -> DataFrame:
    """Collapse each run of consecutive rows with the same non-null ``value_col`` into one row (gaps and islands).

    Duplicate rows count once. Returns the group columns, ``run`` (from 1), the value, ``first`` and ``last`` (the
    run's range of ``time_col``, which must be non-decreasing in sort order), ``rows``, and ``next`` (the following
    run's ``first``).
    """

    def find_runs(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return (
            input_df.withColumn(
                "_starts", ~col(value_col).eqNullSafe(lag(value_col).over(window))
            )
            .withColumn(
                "run",
                count_if("_starts").over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .groupBy(*partition_cols, "run", value_col)
            .agg(
                F.min(time_col).alias("first"),
                F.max(time_col).alias("last"),
                count("*").alias("rows"),
            )
            .withColumn(
                "next",
                lead("first").over(Window.partitionBy(*partition_cols).orderBy("run")),
            )
        )

    def process_hot_groups(hot_df: DataFrame) -> DataFrame:
        slice_key = [*group_cols, "_slice"]
        sliced = with_range_slices(
            materialize(hot_df.distinct(), "hot-rows"), group_cols, order_by
        )
        partial_runs = materialize(find_runs(sliced, slice_key), "pieces")
        endpoint_aggs = [
            min_by(value_col, "run").alias("_opens"),
            max_by(value_col, "run").alias("_closes"),
        ]
        slice_window = Window.partitionBy(*group_cols).orderBy("_slice")
        continues_run = (
            col("_opens").eqNullSafe(lag("_closes").over(slice_window)).cast("int")
        )
        # For each slice, compute the number of runs that end before it and the start time of the next slice.
        slice_offsets = (
            _aggregate_slices(
                partial_runs,
                group_cols,
                *endpoint_aggs,
                F.max("run").alias("_runs"),
                F.min("first").alias("_begins"),
            )
            .withColumns(
                {
                    "_new_runs": col("_runs") - continues_run,
                    "_following": lead("_begins").over(slice_window),
                }
            )
            .select(
                *slice_key,
                "_following",
                (F.sum("_new_runs").over(slice_window) - col("_runs")).alias("_offset"),
            )
        )
        return (
            partial_runs.join(broadcast(slice_offsets), slice_key, "left")
            .groupBy(
                *group_cols,
                (col("run") + coalesce("_offset", lit(0))).alias("run"),
                value_col,
            )
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("rows").alias("rows"),
                max_by(
                    coalesce("next", "_following"), coalesce("_slice", lit(0))
                ).alias("next"),
            )
        )

    return apply_by_key(
        df,
        group_cols,
        lambda non_hot_df: find_runs(non_hot_df.distinct(), group_cols),
        process_hot_groups,
        hot_keys,
    )
