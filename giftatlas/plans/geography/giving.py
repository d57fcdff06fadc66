"""Contribution aggregates by ZIP, state and district."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    when,
)

from giftatlas.defaults import CURRENT_CYCLE, CYCLES, DISTRICT, STATE
from giftatlas.functions.gifts import money_or_zero, money_sum, money_sum_or_zero, share
from giftatlas.functions.people import normalize_text
from giftatlas.operators.districts import district_shapes, zip_shapes
from giftatlas.operators.gifts import filter_supporting_gifts, with_districts
from giftatlas.operators.joins import skew_safe_join
from giftatlas.operators.ordered import top_k
from giftatlas.operators.paths import compute_hop_distances
from giftatlas.operators.skew import materialize_if_large
from giftatlas.operators.spatial import compute_area_shares
from giftatlas.plans.geography.maps import zip_neighbors
from giftatlas.plans.inputs import (
    find_district_zips,
    read_donor_gifts,
    read_gifts,
    materialize_crosswalk,
)
from giftatlas.sources.readers import DataLocation, read_table


def _compute_zip_totals(
    spark: SparkSession, data: DataLocation, cycle: int
) -> DataFrame:
    gifts = read_gifts(spark, data, [cycle])
    return gifts.groupBy(col("zip5").alias("zip_code")).agg(
        money_sum("amount").alias("total")
    )


def geographic_giving_totals(
    spark: SparkSession, data: DataLocation, *, cycles: Sequence[int] = CYCLES
) -> DataFrame:
    """Return the row count, total amount and distinct donor count per ZIP, with state and cycle subtotals.

    A missing state or ZIP becomes an empty string, since null marks a subtotal row.
    """
    geo_cols = [
        coalesce(normalize_text("state"), lit("")).alias("state"),
        coalesce("zip5", lit("")).alias("zip5"),
    ]
    donor_totals = (
        read_gifts(spark, data, cycles)
        .groupBy("cycle", *geo_cols, "person_key")
        .agg(count("*").alias("rows"), F.sum("amount").alias("amount"))
    )
    level = (
        when(col("state").isNull(), "cycle")
        .when(col("zip5").isNull(), "state")
        .otherwise("zip")
    )
    return (
        donor_totals.groupingSets(
            [["cycle", "state", "zip5"], ["cycle", "state"], ["cycle"]],
            "cycle",
            "state",
            "zip5",
        )
        .agg(
            F.sum("rows").alias("row_count"),
            money_sum_or_zero("amount").alias("total"),
            count_distinct("person_key").alias("donors"),
        )
        .select(
            "cycle",
            level.alias("level"),
            "state",
            "zip5",
            "row_count",
            "total",
            "donors",
        )
    )


def district_apportioned_giving(
    spark: SparkSession, data: DataLocation, *, cycle: int = CURRENT_CYCLE
) -> DataFrame:
    """Apportion each ZIP's total by area among the districts it intersects, to avoid double-counting border ZIPs."""
    area_shares = compute_area_shares(
        district_shapes(read_table(spark, data, "districts")),
        zip_shapes(read_table(spark, data, "zip_areas")),
    ).toDF("geo_id", "zip_code", "area_share")
    total = money_or_zero("total")
    return area_shares.join(
        _compute_zip_totals(spark, data, cycle), "zip_code", "left"
    ).select(
        "geo_id",
        "zip_code",
        "area_share",
        total.alias("zip_total"),
        (total * col("area_share")).alias("apportioned"),
    )


def zip_rings_around_district(
    spark: SparkSession,
    data: DataLocation,
    *,
    state: str = STATE,
    district: str = DISTRICT,
    cycle: int = CURRENT_CYCLE
) -> DataFrame:
    """Return each ZIP's total and ``ring``: its hop distance from the district via adjacent ZIPs, or null if unreachable."""
    hop_distances = compute_hop_distances(
        find_district_zips(spark, data, state, district), zip_neighbors(spark, data)
    )
    return (
        read_table(spark, data, "zip_areas")
        .join(hop_distances.toDF("zip_code", "ring"), "zip_code", "left")
        .join(_compute_zip_totals(spark, data, cycle), "zip_code", "left")
        .select("zip_code", "ring", money_or_zero("total").alias("total"))
    )


def _get_top_k_per_group(
    totals: DataFrame, group_keys: list[str], id_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group by ``total``, with each row's ``share`` of the group total."""
    group_totals = totals.groupBy(*group_keys).agg(F.sum("total").alias("group_total"))
    top_rows = top_k(totals, group_keys, [desc("total"), id_col], k).join(
        group_totals, group_keys
    )
    return top_rows.select(
        *group_keys,
        "place",
        id_col,
        "total",
        share("total", "group_total").alias("share")
    )


def top_donors_by_district(
    spark: SparkSession, data: DataLocation, *, cycle: int = CURRENT_CYCLE, k: int = 25
) -> DataFrame:
    """Return the top ``k`` donors per district, with their share of the district's total net of refunds."""
    totals = (
        with_districts(
            read_donor_gifts(spark, data, [cycle]), materialize_crosswalk(spark, data)
        )
        .groupBy("geo_id", "person_key")
        .agg(money_sum("amount").alias("total"))
        .filter("total > 0")
    )
    return _get_top_k_per_group(totals, ["geo_id"], "person_key", k)


def top_committees_by_district(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycles: Sequence[int] = CYCLES,
    k: int = 10
) -> DataFrame:
    """Return the top ``k`` recipients per district and cycle.

    Each ``total`` is also given as a share of the district's total (``district_share``) and of the recipient's
    national total (``recipient_share``).
    """
    # Explode each gift into one row per district of its ZIP, plus a row with a null geo_id for the national total.
    zip_districts = (
        materialize_crosswalk(spark, data)
        .groupBy("zip_code")
        .agg(collect_list("geo_id"))
        .toDF("zip5", "geo_ids")
    )
    gifts = filter_supporting_gifts(read_gifts(spark, data, cycles)).select(
        "cycle", "recipient_id", "zip5", "amount"
    )
    totals = materialize_if_large(
        skew_safe_join(gifts, zip_districts, "zip5", "left")
        .withColumn(
            "geo_id",
            explode(
                array_append(coalesce("geo_ids", array()), lit(None).cast("string"))
            ),
        )
        .groupBy("geo_id", "cycle", "recipient_id")
        .agg(money_sum("amount").alias("total")),
        "district-receipts",
    )
    district_totals = totals.filter("geo_id IS NOT NULL")
    national_totals = totals.filter("geo_id IS NULL").selectExpr(
        "cycle", "recipient_id", "total AS national_total"
    )
    return (
        _get_top_k_per_group(district_totals, ["geo_id", "cycle"], "recipient_id", k)
        .join(national_totals, ["cycle", "recipient_id"])
        .select(
            "geo_id",
            "cycle",
            "place",
            "recipient_id",
            "total",
            col("share").alias("district_share"),
            share("total", "national_total").alias("recipient_share"),
        )
    )
