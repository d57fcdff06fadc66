"""Helpers for passing input rows through an operator without column name collisions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from giftatlas.operators.joins import skew_safe_join
from giftatlas.operators.ordered import with_running_total
from giftatlas.sources.workspace import materialize, release


def pack_columns(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``extra_cols`` alongside it, avoiding name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in extra_cols.items()),
    )


def unpack_columns(packed_df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Flatten ``row`` in its original column order. ``results`` replace columns of the same name or are appended."""
    structs_df = packed_df.select(
        "row",
        struct(*(value.alias(name) for name, value in results.items())).alias(
            "results"
        ),
    )
    fields = (
        (parent.name, name)
        for parent in structs_df.schema
        for name in parent.dataType.names
    )
    return structs_df.select(
        *{
            name.lower(): structs_df[parent][name].alias(name)
            for parent, name in fields
        }.values()
    )


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash of a large value, for use as a grouping or join key."""
    return struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))


def with_unique_shuffle_keys(
    rows: DataFrame, *extra_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return packed rows with unique shuffle keys (``lot``), and a materialized table of the keys and ``extra_cols``.

    Rows with colliding keys are numbered and rehashed with that number as a salt. Any number of duplicates is therefore
    distributed like other rows, and deterministically across reads. All other rows keep their keys and are not moved.
    """
    keys_df = materialize(rows.select("lot", *extra_cols), "lots")
    while not (
        duplicate_keys_df := materialize(
            keys_df.groupBy("lot").count().filter("count > 1").select("lot"), "shared"
        )
    ).isEmpty():
        tiebreakers = {
            "_hash": xxhash64(col("row").cast("string")),
            "_serial": monotonically_increasing_id(),
        }
        colliding_df = materialize(
            skew_safe_join(rows, duplicate_keys_df, "lot", "left_semi").withColumns(
                tiebreakers
            ),
            "copies",
        )
        salted_df = with_running_total(
            colliding_df, ["lot"], list(tiebreakers), lit(1), "_copy"
        )
        salted_df = materialize(
            salted_df.withColumn("lot", xxhash64("lot", "_copy")), "copies"
        )
        release(colliding_df)
        rows, keys_df = (
            skew_safe_join(df, duplicate_keys_df, "lot", "left_anti").unionByName(
                salted_df.select(*df.columns)
            )
            for df in (rows, keys_df)
        )
        keys_df = materialize(keys_df, "lots")
    return rows, keys_df
