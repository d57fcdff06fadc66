"""Campaign record keeping: contact list reconciliation and gift itemization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bitwise_not,
    col,
    collect_set,
    count,
    expr,
    get,
    isnull,
    sort_array,
    struct,
    transform,
    trim,
    unix_date,
    when,
)

from giftatlas.defaults import CYCLES, ITEMIZATION_THRESHOLD
from giftatlas.functions.dates import month_index, utc_date
from giftatlas.functions.gifts import TOTAL_TYPE
from giftatlas.operators.joins import skew_safe_join
from giftatlas.operators.ordered import with_running_minimum, with_running_total
from giftatlas.operators.skew import materialize_if_large
from giftatlas.plans.inputs import read_donor_gifts, read_people
from giftatlas.sources.readers import DataLocation
from giftatlas.sources.tables import OutputTable, resolve_output_path
from giftatlas.sources.workspace import materialize

# Number of consecutive months with a gift required to qualify as a monthly donor.
MIN_CONSECUTIVE_MONTHS = 3


def _to_yn_flag(condition: Column) -> Column:
    return when(condition, "Y").otherwise("N")


def _summarize_giving_by_donor(donations: DataFrame) -> DataFrame:
    """Return each donor's gift count, last gift date and whether they were ever a monthly donor.

    The collected set stays small because it holds at most one entry per calendar month.
    """
    gifts = donations.filter("amount > 0").select(
        "person_key", "receipt_id", utc_date("donated_at").alias("day")
    )
    months = sort_array(collect_set(month_index("day"))).alias("months")
    agg_exprs = count("*").alias("gifts"), F.max("day").alias("last_gift"), months
    donors = gifts.distinct().groupBy("person_key").agg(*agg_exprs)
    month_spans = transform(
        "months",
        lambda month, i: get("months", i + MIN_CONSECUTIVE_MONTHS - 1) - month + 1,
    )
    return donors.withColumn(
        "monthly", array_contains(month_spans, MIN_CONSECUTIVE_MONTHS)
    ).drop("months")


def reconcile_contact_list(
    spark: SparkSession, data: DataLocation, *, output: str | None = None
) -> DataFrame:
    """Reconcile each contact's manually maintained donor flags with their gifts, and find donors missing from the list.

    ``action`` is ``keep``, ``update`` or ``add``. The ``update`` and ``add`` rows are written as CSV for the list's
    maintainers to import; the contact list itself is not modified.
    """
    donors = materialize_if_large(
        _summarize_giving_by_donor(read_people(spark, data, "campaign_donations")),
        "givers",
    )
    flags = {
        "donor": _to_yn_flag(col("gifts") > 0),
        "monthlydonor": _to_yn_flag(col("monthly")),
    }
    contacts = read_people(spark, data, "contacts").groupBy("person_key", "vanid")
    contacts = materialize_if_large(
        contacts.agg(*(F.max(flag).alias(f"old_{flag}") for flag in flags)), "contacts"
    )

    unmatched_donors = donors.join(
        contacts.select("person_key").distinct(), "person_key", "left_anti"
    )
    flags_match = expr(
        " AND ".join(f"coalesce(old_{flag}, 'N') = {flag}" for flag in flags)
    )
    flag_cols = (name for flag in flags for name in (f"old_{flag}", flag))
    reconciled = materialize(
        skew_safe_join(contacts, donors, "person_key", "left")
        .unionByName(unmatched_donors, allowMissingColumns=True)
        .fillna(0, ["gifts"])
        .withColumns(flags)
        .withColumn(
            "action",
            when(isnull("vanid"), "add").when(flags_match, "keep").otherwise("update"),
        )
        .select("person_key", "vanid", "action", *flag_cols, "gifts", "last_gift"),
        "reconciled",
    )
    corrections_table = OutputTable(
        spark,
        resolve_output_path(spark, output, "contact-corrections"),
        file_format="csv",
    )
    corrections_table.replace(reconciled.filter("action != 'keep'"))
    return reconciled


def _get_disclosed_gifts(donations: DataFrame, threshold: int) -> DataFrame:
    """Return each donor's gifts from the first one that takes their running ``total_to_date`` above ``threshold``."""
    order_cols = ["donated_at", "receipt_id"]
    gifts = materialize_if_large(
        donations.select("person_key", *order_cols, "amount").dropna().distinct(),
        "gifts",
    )
    gifts = materialize_if_large(
        with_running_total(gifts, ["person_key"], order_cols, col("amount"), "total"),
        "totals",
    )
    gifts = with_running_minimum(
        gifts, ["person_key"], order_cols, threshold - col("total"), "least_room"
    )
    gift_date = utc_date("donated_at").alias("gift_date")
    total = col("total").cast(TOTAL_TYPE).alias("total_to_date")
    return gifts.filter("least_room < 0").select(
        "receipt_id", "person_key", gift_date, "amount", total
    )


def _get_employment_reports(contributions: DataFrame) -> DataFrame:
    """Return the latest employment report per donor and date, as a ``job`` struct that sorts newest first."""
    reports = contributions.withColumns(
        {name: trim(name) for name in ("occupation", "employer")}
    )
    reports = reports.filter(
        "occupation != '' AND employer != '' AND gift_date IS NOT NULL"
    )
    desc_sort_keys = -unix_date("gift_date"), -col("cycle"), bitwise_not("sub_id")
    job = struct(
        *desc_sort_keys, "occupation", "employer", col("gift_date").alias("reported_on")
    )
    return reports.groupBy("person_key", "gift_date").agg(F.min(job).alias("job"))


def itemize_campaign_gifts(
    spark: SparkSession,
    data: DataLocation,
    *,
    threshold: int = ITEMIZATION_THRESHOLD,
    cycles: Sequence[int] = CYCLES,
    output: str | None = None,
) -> DataFrame:
    """Return the campaign gifts that must be disclosed by donor name, and write them as CSV.

    Itemization starts with the gift that takes a donor's running total above ``threshold`` and continues even if refunds
    lower the total again. Each row has the donor's latest publicly filed occupation and employer as of the gift date.
    """
    gifts = materialize(
        _get_disclosed_gifts(read_people(spark, data, "campaign_donations"), threshold),
        "disclosed",
    )
    donors = gifts.select("person_key").distinct()
    reports = _get_employment_reports(
        skew_safe_join(
            read_donor_gifts(spark, data, cycles), donors, "person_key", "left_semi"
        )
    )

    # As-of join: reports have a null receipt_id, so they sort before same-day gifts and each gift gets the latest report.
    timeline = materialize_if_large(
        gifts.unionByName(reports, allowMissingColumns=True), "timeline"
    )
    timeline = with_running_minimum(
        timeline, ["person_key"], ["gift_date", "receipt_id"], col("job"), "job"
    )
    itemized = timeline.filter("receipt_id IS NOT NULL")
    table = OutputTable(
        spark, resolve_output_path(spark, output, "itemized-gifts"), file_format="csv"
    )
    return table.replace(
        itemized.select(
            *gifts.columns, "job.occupation", "job.employer", "job.reported_on"
        )
    )
