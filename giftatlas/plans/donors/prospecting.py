"""Donor prospecting: call lists, suggested ask amounts and RFM scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, least, unix_date

from giftatlas.defaults import CURRENT_CYCLE, CYCLE_LIMIT, DISTRICT, STATE
from giftatlas.functions.dates import within_cycles
from giftatlas.functions.gifts import AMOUNT_TYPE, money_sum
from giftatlas.functions.people import campaign_key, contact_key
from giftatlas.operators.collapse import (
    campaign_totals,
    collapse_contacts,
    enrich,
    filter_keys_by_zip,
)
from giftatlas.operators.gifts import apply_by_donor, deduplicate_gifts, filter_by_zips
from giftatlas.operators.ordered import with_global_row_number, with_quantile_buckets
from giftatlas.operators.summary import giving_stats
from giftatlas.plans.inputs import read_donor_gifts, materialize_district_zips
from giftatlas.sources.readers import DataLocation, read_table
from giftatlas.sources.tables import OutputTable, resolve_output_path
from giftatlas.sources.workspace import materialize


def district_prospects(
    spark: SparkSession,
    data: DataLocation,
    *,
    state: str = STATE,
    district: str = DISTRICT,
    cycle: int = CURRENT_CYCLE,
    output: str | None = None,
) -> DataFrame:
    """Build a call list of the district's donors who never gave to the campaign, with phone and email.

    Donors are ranked by descending total. The list is written as CSV with a header, sorted by call order across files.
    """
    zips = materialize_district_zips(spark, data, state, district)
    donors = giving_stats(
        filter_by_zips(read_donor_gifts(spark, data, [cycle]), zips), ["person_key"]
    ).filter("total > 0")
    supporters = campaign_totals(
        filter_keys_by_zip(
            read_table(spark, data, "campaign_donations"), campaign_key(), zips
        )
    )
    contacts = collapse_contacts(
        filter_keys_by_zip(read_table(spark, data, "contacts"), contact_key(), zips)
    )
    prospects = enrich(
        donors.join(supporters, "person_key", "left_anti"), contacts
    ).selectExpr(
        "person_key",
        "total",
        "largest",
        "preferredphone AS phone",
        "preferredemail AS email",
    )
    call_list = with_global_row_number(
        prospects, [desc("total"), "person_key"], "call_order"
    )
    call_list = call_list.select(
        "person_key", "call_order", "total", "largest", "phone", "email"
    ).orderBy("call_order")
    table = OutputTable(
        spark, resolve_output_path(spark, output, "call-list"), file_format="csv"
    )
    return table.replace(call_list).orderBy("call_order")


def campaign_headroom(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycle: int = CURRENT_CYCLE,
    limit: int = CYCLE_LIMIT,
) -> DataFrame:
    """Return campaign donors whose largest gift elsewhere exceeds their campaign total, with a suggested ask.

    The ask is that largest gift, capped at the donor's remaining ``headroom`` under ``limit``.
    """
    campaign_total = col("total_to_candidate")
    supporters = campaign_totals(read_table(spark, data, "campaign_donations")).filter(
        (campaign_total > 0) & (campaign_total < limit)
    )
    gifts = read_donor_gifts(spark, data, [cycle])
    largest_gifts = gifts.groupBy("person_key").agg(
        F.max("amount").alias("largest_elsewhere")
    )
    return (
        supporters.join(largest_gifts, "person_key")
        .filter(campaign_total < col("largest_elsewhere"))
        .withColumn("headroom", (limit - campaign_total).cast(AMOUNT_TYPE))
        .withColumn("suggested_ask", least("headroom", "largest_elsewhere"))
    )


def _compute_rfm_metrics(gifts: DataFrame) -> DataFrame:
    return (
        deduplicate_gifts(gifts, "person_key", "gift_date", "amount")
        .groupBy("person_key")
        .agg(
            F.max("gift_date").alias("last_gift"),
            count("*").alias("gifts"),
            money_sum("amount").alias("total"),
        )
    )


def donor_rfm_scores(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycle: int = CURRENT_CYCLE,
    grades: int = 5,
) -> DataFrame:
    """Score each donor from 1 to ``grades`` on recency, frequency and monetary value (RFM).

    A score is the donor's exact quantile bucket among all donors nationwide. Tied values get the same score.
    """
    gifts = read_donor_gifts(spark, data, [cycle]).filter(
        (col("amount") > 0) & within_cycles("gift_date", [cycle])
    )
    donor_metrics = materialize(apply_by_donor(gifts, _compute_rfm_metrics), "donors")
    metrics_by_score = {
        "recency_score": unix_date("last_gift"),
        "frequency_score": col("gifts"),
        "money_score": col("total"),
    }
    return with_quantile_buckets(donor_metrics, metrics_by_score, grades)
