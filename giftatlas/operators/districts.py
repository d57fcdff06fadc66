"""Map ZIP codes to congressional districts. A ZIP code is assigned in full to every district it intersects."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, sort_array

from giftatlas.operators.spatial import spatial_join


def select_district(
    districts: DataFrame, state_fips: str, district_fips: str
) -> DataFrame:
    """Filter to the district matching both FIPS codes, compared as strings. The result is empty if none matches."""
    return districts.filter(
        (col("state_fips_code") == state_fips)
        & (col("district_fips_code") == district_fips)
    )


def district_shapes(districts: DataFrame) -> DataFrame:
    """Project districts to the ``id`` and ``shape`` columns expected by ``spatial_join``."""
    return districts.selectExpr("geo_id AS id", "district_geom AS shape")


def zip_shapes(zip_areas: DataFrame) -> DataFrame:
    """Project ZIP areas to the ``id`` and ``shape`` columns expected by ``spatial_join``."""
    return zip_areas.selectExpr("zip_code AS id", "zip_code_geom AS shape")


def crosswalk(districts: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Return ``geo_id``, ``zip_code`` for every district and ZIP area that intersect, even at a single point."""
    return spatial_join(district_shapes(districts), zip_shapes(zip_areas)).toDF(
        "geo_id", "zip_code"
    )


def collect_zips(crosswalk_df: DataFrame) -> DataFrame:
    """Aggregate a crosswalk into one ascending ``zip_code_list`` per district. List size is bounded by geography."""
    return crosswalk_df.groupBy("geo_id").agg(
        sort_array(collect_list("zip_code")).alias("zip_code_list")
    )


def explode_zips(zip_lists: DataFrame) -> DataFrame:
    """Explode per-district ZIP lists back into a crosswalk."""
    return zip_lists.select("geo_id", explode("zip_code_list").alias("zip_code"))
