"""Voter file deduplication, and donor voting history and residency checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    expr,
    isnull,
    lit,
    ltrim,
    regexp_extract_all,
    sort_array,
    struct,
)

from giftatlas.defaults import CURRENT_CYCLE, STATE
from giftatlas.operators.gifts import with_districts
from giftatlas.operators.joins import skew_safe_join
from giftatlas.operators.skew import apply_by_key
from giftatlas.plans.inputs import read_donor_gifts, read_people, materialize_crosswalk
from giftatlas.sources.readers import DataLocation, read_table

ACTIVE = "ACTIVE"


def current_voter_records(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Deduplicate the voter file to one whole record per voter, with that voter's count of distinct records.

    Prefer active records, then the latest registration date. Break ties by county voter registration number, then by
    the remaining columns.
    """
    voters = read_table(spark, data, "voters")
    priority_cols = ["regdate", "countyvrnumber"]
    other_cols = [
        name for name in voters.columns if name not in ("sboeid", *priority_cols)
    ]
    sort_key = struct(
        col("status").eqNullSafe(ACTIVE).alias("active"), *priority_cols, *other_cols
    )

    def select_current_record(records: DataFrame) -> DataFrame:
        per_voter = records.distinct().groupBy("sboeid")
        return per_voter.agg(
            F.max(sort_key).alias("record"), count("*").alias("records")
        )

    current_records = apply_by_key(voters, ["sboeid"], select_current_record)
    return current_records.select("sboeid", "record.*", "records").select(
        *voters.columns, "records"
    )


def donor_voting_years(
    spark: SparkSession, data: DataLocation, *, cycle: int = CURRENT_CYCLE
) -> DataFrame:
    """Return the years each donor voted, parsed from the free-text histories of voters with the same person key."""
    # The pattern consumes the rest of each semicolon-delimited entry, so only its first year is extracted.
    years = regexp_extract_all(
        "voterhistory", lit("((?:19|20)[0-9][0-9])[^;]*"), 1
    ).cast("array<int>")
    donors = read_donor_gifts(spark, data, [cycle]).select("person_key").distinct()
    return (
        read_people(spark, data, "voters")
        .select("person_key", explode_outer(array_distinct(years)).alias("year"))
        .groupBy("person_key")
        .agg(sort_array(collect_set("year")).alias("voting_years"))
        .join(donors, "person_key")
        .selectExpr(
            "*",
            "bigint(size(voting_years)) AS years_voted",
            "array_max(voting_years) AS last_year",
        )
    )


def district_residency_check(
    spark: SparkSession,
    data: DataLocation,
    *,
    state: str = STATE,
    cycle: int = CURRENT_CYCLE
) -> DataFrame:
    """Count the donors in each district's ZIP codes who are active voters in that district, in another, or in none."""

    def normalize_district_number(col_name: str) -> Column:
        return ltrim(col_name, lit("0"))

    districts = read_table(spark, data, "districts").filter(
        col("state_fips_code") == state
    )
    donors = with_districts(
        read_donor_gifts(spark, data, [cycle]),
        materialize_crosswalk(spark, data, districts),
    )
    donors = skew_safe_join(
        donors.select("geo_id", "person_key").distinct(),
        districts.select(
            "geo_id", normalize_district_number("district_fips_code").alias("seat")
        ),
        "geo_id",
    )
    voters = read_people(spark, data, "voters").filter(
        (col("status") == ACTIVE) & col("cd").isNotNull()
    )
    residency = (
        donors.join(
            voters.select(
                "person_key", normalize_district_number("cd").alias("voter_seat")
            ).distinct(),
            "person_key",
            "left",
        )
        .groupBy("geo_id", "person_key")
        .agg(expr("bool_or(seat = voter_seat) AS here"))
        .groupBy("geo_id")
        .agg(
            count("*").alias("donors"),
            count_if("here").alias("registered_here"),
            count_if(~col("here")).alias("registered_elsewhere"),
            count_if(isnull("here")).alias("unregistered"),
        )
    )
    return districts.select("geo_id").join(residency, "geo_id", "left").fillna(0)
