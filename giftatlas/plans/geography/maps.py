"""Spatial relationships between districts and ZIP areas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, size

from giftatlas.defaults import DISTRICT, STATE
from giftatlas.operators.districts import collect_zips, crosswalk, zip_shapes
from giftatlas.operators.spatial import spatial_self_join
from giftatlas.plans.inputs import find_district_zips
from giftatlas.sources.readers import DataLocation, read_table
from giftatlas.sources.tables import OutputTable, resolve_output_path


def district_zips(
    spark: SparkSession,
    data: DataLocation,
    *,
    state: str = STATE,
    district: str = DISTRICT
) -> DataFrame:
    """Return the ZIP codes whose areas overlap or touch the given district."""
    return find_district_zips(spark, data, state, district)


def district_zip_lists(
    spark: SparkSession, data: DataLocation, *, output: str | None = None
) -> DataFrame:
    """Return each district's list of ZIP codes, and write the underlying crosswalk with one row per district and ZIP."""
    districts = read_table(spark, data, "districts")
    table = OutputTable(spark, resolve_output_path(spark, output, "crosswalk"))
    crosswalk_df = table.replace(
        crosswalk(districts, read_table(spark, data, "zip_areas"))
    )
    zip_list = coalesce("zip_code_list", array())
    return districts.join(collect_zips(crosswalk_df), "geo_id", "left").select(
        "geo_id",
        "state_fips_code",
        "district_fips_code",
        size(zip_list).cast("bigint").alias("zip_count"),
        zip_list.alias("zip_code_list"),
    )


def zip_neighbors(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return one row per unordered pair of ZIP areas that overlap or touch."""
    return spatial_self_join(zip_shapes(read_table(spark, data, "zip_areas"))).toDF(
        "zip_a", "zip_b"
    )
