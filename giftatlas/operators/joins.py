"""Joins that keep partitions balanced when join keys are skewed."""

import collections
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
)

from giftatlas.operators.skew import (
    find_hot_keys,
    coalesce_if_small,
    is_hot_key,
    is_small,
)
from giftatlas.sources.workspace import materialize
from giftatlas.tuning import HOT_KEY_ROWS, SHUFFLE_PARTITIONS

# Salts hash to arbitrary partitions, so several are needed per task to balance the load.
SALTS_PER_TASK = 4


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise let Spark shuffle it as usual."""
    return broadcast(df) if is_small(df) else df


def _salt_count(
    spark: SparkSession, on: Sequence[str], hot_keys: Mapping[int, float]
) -> Column:
    """Return the number of salts for a row's key: 1 unless hot, otherwise scaled to its row count in powers of two."""
    rows_per_task = HOT_KEY_ROWS.value(spark)
    max_tasks = SHUFFLE_PARTITIONS.value(spark)
    keys_by_salt_count = collections.defaultdict(list)
    for key, row_count in hot_keys.items():
        num_tasks = min(2 ** math.ceil(math.log2(row_count / rows_per_task)), max_tasks)
        keys_by_salt_count[SALTS_PER_TASK * num_tasks].append(key)
    return coalesce(
        *(
            when(is_hot_key(on, keys), count)
            for count, keys in keys_by_salt_count.items()
        ),
        lit(1),
    )


def _assign_salt(df: DataFrame, num_salts: Column) -> Column:
    """Derive a deterministic salt from the row's values and partition id, so task retries assign the same salts."""
    hashable_cols = (
        f"`{name}`"
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return pmod(F.hash(*hashable_cols, spark_partition_id()), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts - 1))


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, salting each hot key of ``left`` across many tasks."""
    key_dfs = [df.select(*on) for df in (left, right)]
    if key_dfs[0].dtypes != key_dfs[1].dtypes:
        # Cast to a common type: hot keys are identified by hash, and a value hashes differently as an int and a long.
        widened_keys = {
            name: col(name).cast(dtype)
            for name, dtype in key_dfs[0].union(key_dfs[1]).dtypes
        }
        left, right = left.withColumns(widened_keys), right.withColumns(widened_keys)
    hot_keys = find_hot_keys(left, on)
    if not hot_keys:
        return left.join(right, list(on), how)
    num_salts = _salt_count(left.sparkSession, on, hot_keys)
    salted_left = left.withColumn("_salt", _assign_salt(left, num_salts))
    replicated_right = right.withColumn("_salt", _explode_salts(num_salts))
    return salted_left.join(replicated_right, [*on, "_salt"], how).drop("_salt")


def _compute_salt_grids(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Compute the left (``_down``) and right (``_across``) salt counts for keys with too many pairs for one task."""
    spark = left.sparkSession
    pairs_per_task = HOT_KEY_ROWS.value(spark)
    max_tiles = SALTS_PER_TASK * SHUFFLE_PARTITIONS.value(spark)
    tagged_keys = left.select(*on, lit(1.0).alias("_left")).union(
        right.select(*on, lit(0.0))
    )
    left_count = F.sum("_left")
    right_count = F.sum(1 - col("_left"))
    num_tiles = least(ceil(left_count * right_count / pairs_per_task), lit(max_tiles))
    # Square tiles minimize row replication.
    left_salts = least(
        ceil(sqrt(try_divide(num_tiles * left_count, right_count))), num_tiles
    )
    right_salts = ceil(try_divide(num_tiles, left_salts))
    grid_dims = left_salts.cast("int").alias("_down"), right_salts.cast("int").alias(
        "_across"
    )
    grids = coalesce_if_small(tagged_keys).groupBy(*on).agg(*grid_dims)
    return materialize(grids.filter("_down * _across > 1"), "grids")


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform an inner equi-join that salts both sides, splitting each key's Cartesian product into tiles by size.

    Each input is read twice, so pass DataFrames that are materialized or cheap to recompute.
    """
    grids = _compute_salt_grids(left, right, on)
    if grids.isEmpty():
        return left.join(broadcast_if_small(right), list(on))
    tile_keys = [*on, "_row", "_column"]

    def salt_and_replicate(
        df: DataFrame,
        salt_col: str,
        salt_count_col: str,
        replica_col: str,
        replica_count_col: str,
    ) -> DataFrame:
        return (
            skew_safe_join(df, grids, on, "left")
            .fillna(1, [salt_count_col, replica_count_col])
            .withColumn(salt_col, _assign_salt(df, col(salt_count_col)))
            .select(
                *df.columns,
                salt_col,
                _explode_salts(col(replica_count_col)).alias(replica_col),
            )
            # An explicit partition count stops AQE from coalescing tiles with small inputs but large join output.
            .repartition(SHUFFLE_PARTITIONS.value(df.sparkSession), *tile_keys)
        )

    salted_left = salt_and_replicate(left, "_row", "_down", "_column", "_across")
    salted_right = salt_and_replicate(right, "_column", "_across", "_row", "_down")
    return salted_left.join(salted_right, tile_keys).drop("_row", "_column")


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``left``, using a broadcast join if ``right`` is small and a salted join otherwise."""
    on = [on] if isinstance(on, str) else list(on)
    if is_small(right):
        return left.join(broadcast(right), on, how)
    return salted_join(left, right, on, how)
