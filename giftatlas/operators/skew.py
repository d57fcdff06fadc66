"""Handle data skew by detecting hot keys and routing them to a separate plan.

Most donors have only a few rows, so one shuffle by key serves any number of aggregates and windows. A hot key needs
multi-stage aggregation or salting instead. Hot keys are estimated from a sample, which only affects routing: every
row is processed, and the result is the same on either path.
"""

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    isnotnull,
    struct,
    when,
    xxhash64,
)

from giftatlas.sources.workspace import materialize
from giftatlas.tuning import (
    HOT_KEY_ROWS,
    SHUFFLE_PARTITIONS,
    SMALL_TABLE_BYTES,
    TASK_BYTES,
)

Transform = Callable[[DataFrame], DataFrame]

SAMPLED_ROWS_PER_HOT_KEY = 50
MAX_HOT_KEYS = 10_000

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 * 1024 * 1024

# The size Spark reports for a table with no size statistics.
UNKNOWN_BYTES = 2**63 - 1


def _get_size_estimates(df: DataFrame) -> tuple[int, int]:
    """Return the total size of the DataFrame's input files and the optimizer's estimate of its output, in bytes."""
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_bytes = sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return input_bytes, int(plan.stats().sizeInBytes())


def _known_input_bytes(df: DataFrame) -> int:
    """Return the total bytes of the DataFrame's source tables, excluding inputs whose size is unknown to Spark."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    tables = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return sum(
        size
        for table in tables
        if (size := int(table.stats().sizeInBytes())) < UNKNOWN_BYTES
    )


def _has_small_inputs(df: DataFrame) -> bool:
    return _get_size_estimates(df)[0] <= SMALL_TABLE_BYTES.value(df.sparkSession)


def is_small(df: DataFrame) -> bool:
    """Return whether both the estimated size and the total input file size are within ``SMALL_TABLE_BYTES``.

    The estimate alone would accept a narrow projection of a large, well-compressed table.
    """
    return max(_get_size_estimates(df)) <= SMALL_TABLE_BYTES.value(df.sparkSession)


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame that will be read several times, unless its inputs are cheaper to rescan."""
    return df if _has_small_inputs(df) else materialize(df, label)


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a DataFrame small enough to broadcast into one partition, so it can be grouped without a shuffle."""
    return df.coalesce(1) if is_small(df) else df


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work if the input files are too small to give every core a split."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if _get_size_estimates(df)[0] < num_cores * MIN_SPLIT_BYTES
        else df
    )


def find_hot_keys(
    rows: DataFrame,
    key_cols: Sequence[Column | str],
    derive_keys: Transform = lambda rows: rows,
) -> dict[int, float]:
    """Map each hot key's hash to its estimated row count. ``derive_keys`` computes expensive keys on the sample only.

    Only the ``MAX_HOT_KEYS`` most frequent are returned, so no key beyond that cap has more than 0.01% of the rows.
    """
    if _has_small_inputs(rows):
        return {}
    hot_threshold = HOT_KEY_ROWS.value(rows.sparkSession)
    fraction = min(SAMPLED_ROWS_PER_HOT_KEY / hot_threshold, 1.0)
    sample = derive_keys(rows.sample(fraction, seed=0))
    counts = sample.groupBy(xxhash64(*key_cols)).agg(
        (count("*") / fraction).alias("rows")
    )
    return dict(
        counts.filter(col("rows") >= hot_threshold)
        .orderBy(desc("rows"))
        .take(MAX_HOT_KEYS)
    )


def is_hot_key(key_cols: Sequence[str], hot_keys: Collection[int]) -> Column:
    """Return whether a row's key is one found by ``find_hot_keys``. Never null, since null is treated as a key."""
    columns = ", ".join(f"`{name}`" for name in key_cols)
    hashes = ", ".join(f"{key_hash}L" for key_hash in hot_keys)
    return expr(f"xxhash64({columns}) IN ({hashes})")


def _repartition_by_key(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition by ``key_cols``, scaling the partition count with the input so that data per task stays bounded.

    All downstream aggregates and sorts run in one stage and buffer their rows at the same time. Spark sizes tasks by
    shuffle bytes alone, and never creates more of them than the session's shuffle partitions.
    """
    spark = rows.sparkSession
    num_tasks = math.ceil(_known_input_bytes(rows) / TASK_BYTES.value(spark))
    shuffle_partitions = SHUFFLE_PARTITIONS.value(spark)
    if num_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return rows.repartition(*key_cols)
    return rows.repartition(max(num_tasks, shuffle_partitions), *key_cols)


def apply_by_key(
    rows: DataFrame,
    key_cols: Sequence[str],
    transform: Transform,
    hot_transform: Transform | None = None,
    hot_keys: Collection[int] | None = None,
) -> DataFrame:
    """Apply a ``transform`` that handles each key independently, shuffling the rows of non-hot keys only once.

    Rows with hot keys are not repartitioned. They go to ``hot_transform`` if given, or else to ``transform``, which
    must then pre-aggregate them to a bounded number of rows before any step that needs a key's rows co-located.
    """
    hot_keys = find_hot_keys(rows, key_cols) if hot_keys is None else hot_keys
    if not hot_keys:
        return transform(_repartition_by_key(rows, key_cols))
    is_hot = is_hot_key(key_cols, hot_keys)
    return transform(_repartition_by_key(rows.filter(~is_hot), key_cols)).unionByName(
        (hot_transform or transform)(rows.filter(is_hot))
    )


@dataclass(frozen=True)
class SplitWindow:
    """An unbounded window partitioned by ``key`` that salts hot keys across tasks using the ``spread_by`` column.

    If there are hot keys, results include the salt column ``_piece``. Rows that retain this column and their
    partitioning can go through the window again without a shuffle.
    """

    key: str
    spread_by: str
    hot_keys: Collection[int]

    def with_totals(self, rows: DataFrame, /, **aggregates: Column) -> DataFrame:
        """Add the named aggregates, computed over all rows with the same key. Null keys form one group."""
        if not self.hot_keys:
            key_window = Window.partitionBy(self.key)
            return rows.withColumns(
                {name: agg.over(key_window) for name, agg in aggregates.items()}
            )

        if "_piece" not in rows.columns:
            rows = rows.withColumn(
                "_piece",
                when(is_hot_key([self.key], self.hot_keys), xxhash64(self.spread_by)),
            )
        is_salted = isnotnull("_piece")
        salted_window = Window.partitionBy(self.key, "_piece")
        agg_struct = struct(*(agg.alias(name) for name, agg in aggregates.items()))
        # Safe to broadcast: one row per hot key, so at most MAX_HOT_KEYS rows.
        hot_totals = (
            rows.filter(is_salted)
            .groupBy(col(self.key).alias("_key"))
            .agg(agg_struct.alias("_totals"))
        )
        joined = rows.join(
            broadcast(hot_totals), col(self.key).eqNullSafe(col("_key")), "left"
        )
        totals = {
            name: when(is_salted, col("_totals")[name]).otherwise(
                agg.over(salted_window)
            )
            for name, agg in aggregates.items()
        }
        return joined.withColumns(totals).drop("_key", "_totals")
