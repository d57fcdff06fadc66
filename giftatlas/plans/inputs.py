"""Shared input DataFrames used by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from giftatlas.defaults import CYCLES
from giftatlas.functions.people import campaign_key, contact_key, voter_key
from giftatlas.operators.districts import crosswalk, select_district
from giftatlas.operators.gifts import (
    to_donor_gifts,
    to_gifts,
    get_committee_names,
    filter_supporting_gifts,
)
from giftatlas.sources.readers import DataLocation, read_cycles, read_table
from giftatlas.sources.workspace import materialize

PERSON_KEY_BUILDERS = {
    "voters": voter_key,
    "contacts": contact_key,
    "campaign_donations": campaign_key,
}


def read_gifts(
    spark: SparkSession, data: DataLocation, cycles: Sequence[int] = CYCLES
) -> DataFrame:
    """Read all contributions for the given cycles and add the derived gift columns."""
    return to_gifts(read_cycles(spark, data, "contributions", cycles))


def read_donor_gifts(
    spark: SparkSession, data: DataLocation, cycles: Sequence[int] = CYCLES
) -> DataFrame:
    """Read contributions that have a person key and add the derived gift columns."""
    return to_donor_gifts(read_cycles(spark, data, "contributions", cycles))


def read_positive_gifts(
    spark: SparkSession, data: DataLocation, cycles: Sequence[int] = CYCLES
) -> DataFrame:
    """Read gifts with a positive amount, a person key and a recipient, including unregistered recipients."""
    return filter_supporting_gifts(read_donor_gifts(spark, data, cycles))


def read_committee_names(
    spark: SparkSession, data: DataLocation, cycles: Sequence[int] = CYCLES
) -> DataFrame:
    """Return one (``cycle``, ``recipient_id``, ``cmte_nm``) row per registered committee and cycle."""
    return get_committee_names(read_cycles(spark, data, "committees", cycles))


def read_people(spark: SparkSession, data: DataLocation, table: str) -> DataFrame:
    """Read voters, contacts or campaign donations, add ``person_key`` and drop rows where it is null."""
    return (
        read_table(spark, data, table)
        .withColumn("person_key", PERSON_KEY_BUILDERS[table]())
        .filter(col("person_key").isNotNull())
    )


def read_supporters(
    spark: SparkSession, data: DataLocation, condition: str = "true"
) -> DataFrame:
    """Return distinct person keys with a campaign donation matching the SQL ``condition``, flagged as ``supporter``."""
    donations = read_people(spark, data, "campaign_donations").filter(condition)
    return donations.select("person_key").distinct().withColumn("supporter", lit(True))


def read_enrollments(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return one party ``enrollment`` per voter key, taking the maximum for consistency with the report."""
    return (
        read_people(spark, data, "voters")
        .groupBy("person_key")
        .agg(F.max("enrollment").alias("enrollment"))
    )


def materialize_crosswalk(
    spark: SparkSession, data: DataLocation, districts: DataFrame | None = None
) -> DataFrame:
    """Materialize the ``geo_id``/``zip_code`` crosswalk so joins can check its size. Defaults to all districts."""
    districts = read_table(spark, data, "districts") if districts is None else districts
    return materialize(
        crosswalk(districts, read_table(spark, data, "zip_areas")), "crosswalk"
    )


def materialize_district_zips(
    spark: SparkSession, data: DataLocation, state: str, district: str
) -> DataFrame:
    """Materialize a district's distinct ``zip_code`` values so joins can check their size."""
    return materialize(
        find_district_zips(spark, data, state, district), "district-zips"
    )


def find_district_zips(
    spark: SparkSession, data: DataLocation, state: str, district: str
) -> DataFrame:
    """Return the distinct ``zip_code`` values for a district."""
    selected_district = select_district(
        read_table(spark, data, "districts"), state, district
    )
    return (
        crosswalk(selected_district, read_table(spark, data, "zip_areas"))
        .select("zip_code")
        .distinct()
    )
