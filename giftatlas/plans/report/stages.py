"""Intermediate stages of the donor report that are useful as standalone tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from giftatlas.defaults import CONDUIT_ID, CYCLES, DISTRICT, TOP_GIFTS_COUNT, STATE
from giftatlas.functions.gifts import gift_label
from giftatlas.functions.people import first_name, last_name, person_key, zip5
from giftatlas.operators import collapse, gifts, summary
from giftatlas.plans.inputs import (
    read_donor_gifts,
    read_gifts,
    materialize_district_zips,
)
from giftatlas.sources.readers import DataLocation, read_cycles, read_table
from giftatlas.sources.tables import OutputTable, resolve_output_path


def read_national_gifts(
    spark: SparkSession, data: DataLocation, cycles: Sequence[int] = CYCLES
) -> DataFrame:
    """Read the itemised gifts of all donors nationwide, enriched with the recipient's name."""
    return gifts.itemise(
        read_donor_gifts(spark, data, cycles),
        read_cycles(spark, data, "committees", cycles),
    )


def reattribute(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycles: Sequence[int] = CYCLES,
    output: str | None = None,
    conduit_id: str = CONDUIT_ID,
) -> DataFrame:
    """Reattribute conduit rows to their actual recipients and write the contributions partitioned by cycle."""
    reattributed_df = gifts.reattribute(
        read_cycles(spark, data, "contributions", cycles), conduit_id
    )
    return OutputTable(
        spark,
        resolve_output_path(spark, output, "reattributed"),
        partition_by=["cycle"],
    ).replace(reattributed_df)


def district_gifts(
    spark: SparkSession,
    data: DataLocation,
    *,
    state: str = STATE,
    district: str = DISTRICT,
    cycles: Sequence[int] = CYCLES,
) -> DataFrame:
    """Return a district's itemised gifts sorted by donor name, including those with no person key."""
    in_district_df = gifts.filter_by_zips(
        read_gifts(spark, data, cycles),
        materialize_district_zips(spark, data, state, district),
    )
    return gifts.sort_gifts(
        gifts.itemise(in_district_df, read_cycles(spark, data, "committees", cycles))
    )


def cycle_summary(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycles: Sequence[int] = CYCLES,
    k: int = TOP_GIFTS_COUNT,
) -> DataFrame:
    """Aggregate the total, largest gift, gift count, top ``k`` gifts and employment per donor and cycle."""
    committees_df = read_cycles(spark, data, "committees", cycles)
    return summary.cycle_summary(
        read_donor_gifts(spark, data, cycles), committees_df, k
    )


def top_k_gifts(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycles: Sequence[int] = CYCLES,
    k: int = TOP_GIFTS_COUNT,
) -> DataFrame:
    """Return the top ``k`` gifts per donor and cycle as ranked rows with their report labels."""
    label = gift_label(col("amount"), "cmte_nm").alias("label")
    ranked_df = summary.top_k_gifts(read_national_gifts(spark, data, cycles), k)
    return ranked_df.select(
        "cycle",
        "person_key",
        "top_k",
        "sub_id",
        "amount",
        "recipient_id",
        "cmte_nm",
        label,
    )


def donor_name_keys(
    spark: SparkSession, data: DataLocation, *, cycles: Sequence[int] = CYCLES
) -> DataFrame:
    """Map each distinct raw name and ZIP to its parsed fields and the person key used to join the sources."""
    name_counts_df = (
        read_cycles(spark, data, "contributions", cycles)
        .groupBy("name", "zip_code")
        .count()
    )
    key_columns = {
        "zip5": zip5("zip_code"),
        "first_name": first_name("name"),
        "last_name": last_name("name"),
    }
    return name_counts_df.withColumns(key_columns).select(
        "name",
        "zip_code",
        *key_columns,
        person_key(*key_columns).alias("person_key"),
        col("count").alias("row_count"),
    )


def collapse_voters(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Deduplicate the voter file by ZIP and name, keeping each column's maximum and all voting histories."""
    return collapse.collapse_voters(read_table(spark, data, "voters"))


def collapse_contacts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Deduplicate the contact list by ZIP and name, keeping each column's maximum."""
    return collapse.collapse_contacts(read_table(spark, data, "contacts"))


def campaign_totals(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Sum each person's donations to the campaign, net of refunds."""
    return collapse.campaign_totals(read_table(spark, data, "campaign_donations"))
