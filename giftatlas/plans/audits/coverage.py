"""Audits of input coverage and join key quality for the report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from giftatlas.defaults import CYCLES, DISTRICT, STATE
from giftatlas.functions.gifts import money_sum_or_zero
from giftatlas.functions.people import (
    campaign_key,
    contact_key,
    contribution_key,
    is_zip5,
    voter_key,
    zip5,
)
from giftatlas.operators.joins import skew_safe_join
from giftatlas.operators.skew import apply_by_key
from giftatlas.plans.inputs import (
    read_committee_names,
    read_gifts,
    materialize_district_zips,
)
from giftatlas.sources.readers import DataLocation, check_schemas, read_table, union_all


def dropped_gift_audit(
    spark: SparkSession,
    data: DataLocation,
    *,
    state: str = STATE,
    district: str = DISTRICT,
    cycles: Sequence[int] = CYCLES,
) -> DataFrame:
    """Count rows and sum amounts per cycle and outcome: kept in the district report, or the first reason for dropping."""
    lookups = {
        "registered": read_committee_names(spark, data, cycles).select(
            "cycle", "recipient_id"
        ),
        "mapped": read_table(spark, data, "zip_areas").selectExpr("zip_code AS zip5"),
        "local": materialize_district_zips(spark, data, state, district).toDF("zip5"),
    }
    gifts = read_gifts(spark, data, cycles).select(
        "cycle", "cmte_id", "recipient_id", "zip5", "person_key", "amount"
    )
    for flag_col, lookup in lookups.items():
        gifts = skew_safe_join(
            gifts, lookup.withColumn(flag_col, lit(True)), lookup.columns, "left"
        )

    outcome = (
        when(isnull("cmte_id"), "no_committee")
        .when(isnull("recipient_id"), "no_memo_recipient")
        .when(isnull("registered"), "unknown_recipient")
        .when(isnull("mapped"), "unknown_zip")
        .when(isnull("local"), "outside_district")
        .when(isnull("person_key"), "unparsed_name")
        .otherwise("kept")
    )
    return gifts.groupBy("cycle", outcome.alias("outcome")).agg(
        count("*").alias("row_count"), money_sum_or_zero("amount").alias("total")
    )


def profile_join_key(
    df: DataFrame, join_key: Column, zip_code: Column, dedup_cols: list[str]
) -> DataFrame:
    """Return one row of join key quality metrics for a source. Rows equal on ``dedup_cols`` count as duplicates."""

    def count_by_key(subset: DataFrame) -> DataFrame:
        return (
            subset.groupBy("_key", "_good_zip", *dedup_cols)
            .count()
            .groupBy("_key")
            .agg(
                F.sum("count").alias("rows"),
                F.sum(col("count") - 1).alias("repeats"),
                F.sum(when(~col("_good_zip"), col("count"))).alias("bad_zips"),
            )
        )

    key_counts = apply_by_key(
        df.withColumns({"_key": join_key, "_good_zip": is_zip5(zip_code)}),
        ["_key"],
        count_by_key,
    )
    return key_counts.selectExpr(
        "sum(rows) AS row_count",
        "sum(repeats) AS repeated_rows",
        "sum(bad_zips) AS bad_zip_rows",
        "sum(rows) FILTER (WHERE _key IS NULL) AS null_key_rows",
        "count(_key) AS distinct_keys",
        "max(rows) FILTER (WHERE _key IS NOT NULL) AS max_rows_per_key",
    ).fillna(0)


def source_key_profile(
    spark: SparkSession, data: DataLocation, *, cycles: Sequence[int] = CYCLES
) -> DataFrame:
    """Profile each source of person records for linkage: duplicates, invalid ZIPs, null keys and max rows per key.

    Schemas are validated first, raising ``SchemaError`` if a declared column is missing or has the wrong type.
    """
    # Per source: the join key, the ZIP expression used in the key, and the id that identifies exact duplicates, if any.
    sources = {
        f"contributions_{cycle}": (contribution_key(), zip5("zip_code"), ["sub_id"])
        for cycle in cycles
    }
    sources["voters"] = (voter_key(), col("rzip5"), None)
    sources["campaign_donations"] = (campaign_key(), col("donor_zip"), ["receipt_id"])
    sources["contacts"] = (contact_key(), col("zip"), None)
    check_schemas(spark, data, sources)

    profiles = []
    for table, (join_key, zip_code, dedup_cols) in sources.items():
        df = read_table(spark, data, table)
        profile = profile_join_key(df, join_key, zip_code, dedup_cols or df.columns)
        profiles.append(profile.select(lit(table).alias("source"), "*"))
    return union_all(profiles)
