"""Individual steps of the donor report, run on the full inputs to trace the lineage of a value."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from giftatlas.defaults import CURRENT_CYCLE, CYCLES, DISTRICT, STATE
from giftatlas.functions import gifts as gift_functions
from giftatlas.functions import people
from giftatlas.operators import collapse, districts, gifts, report, summary
from giftatlas.plans.inputs import (
    PERSON_KEY_BUILDERS,
    read_donor_gifts,
    read_gifts,
    materialize_district_zips,
)
from giftatlas.plans.report import stages
from giftatlas.plans.report.rollup import donor_rollup, read_report_sources
from giftatlas.sources.readers import (
    DataLocation,
    check_schemas,
    read_cycles,
    read_table,
    union_all,
)


def scan_table(
    spark: SparkSession, data: DataLocation, *, table: str = "voters"
) -> DataFrame:
    """Validate an input table against its declared schema, then read it the same way the jobs do."""
    check_schemas(spark, data, [table])
    return read_table(spark, data, table)


def scan_cycles(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read the contributions of all cycles into one DataFrame."""
    return read_cycles(spark, data, "contributions")


def select_district(
    spark: SparkSession,
    data: DataLocation,
    *,
    state: str = STATE,
    district: str = DISTRICT
) -> DataFrame:
    """Return the ID and geometry of one district."""
    district_df = districts.select_district(
        read_table(spark, data, "districts"), state, district
    )
    return district_df.select("geo_id", "district_geom")


def spatial_join(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return every district and ZIP area pair whose geometries intersect."""
    return districts.crosswalk(
        read_table(spark, data, "districts"), read_table(spark, data, "zip_areas")
    )


def collect_zips(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Collect each district's ZIP codes into an array, omitting districts that have none."""
    return districts.collect_zips(spatial_join(spark, data))


def unnest_zips(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Explode the districts' ZIP arrays and count the contribution rows that match each ZIP."""
    zip_counts_df = (
        read_gifts(spark, data)
        .groupBy(col("zip5").alias("zip_code"))
        .agg(count("*").alias("row_count"))
    )
    district_zips_df = districts.explode_zips(collect_zips(spark, data)).join(
        zip_counts_df, "zip_code", "left"
    )
    return district_zips_df.select(
        "geo_id", "zip_code", coalesce("row_count", lit(0)).alias("row_count")
    )


def split_conduit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Label each contribution row that has a filer with its route, ``conduit`` or ``direct``."""
    conduit_df, direct_df = gifts.split_conduit(
        scan_cycles(spark, data).select("cycle", "sub_id", "cmte_id")
    )
    return union_all(
        [
            conduit_df.withColumn("route", lit("conduit")),
            direct_df.withColumn("route", lit("direct")),
        ]
    )


def memo_recipient(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each conduit row's memo and the recipient ID parsed from it."""
    conduit_df, _ = gifts.split_conduit(scan_cycles(spark, data))
    recipient_id = gift_functions.memo_recipient("memo_text").alias("recipient_id")
    return conduit_df.select("cycle", "sub_id", "memo_text", recipient_id)


def union_gifts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Union the reattributed conduit rows with the direct rows, giving the recipient of every row that has a filer."""
    _, direct_df = gifts.split_conduit(scan_cycles(spark, data))
    reattributed_df = memo_recipient(spark, data).drop("memo_text")
    return union_all(
        [
            reattributed_df,
            direct_df.selectExpr("cycle", "sub_id", "cmte_id AS recipient_id"),
        ]
    )


def join_committees(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Join gifts to registered committees, producing one row per gift and registered committee name."""
    joined_df = gifts.with_committee(
        read_gifts(spark, data), read_cycles(spark, data, "committees")
    )
    return joined_df.select("cycle", "sub_id", "recipient_id", "cmte_nm")


def semi_join_zips(
    spark: SparkSession,
    data: DataLocation,
    *,
    state: str = STATE,
    district: str = DISTRICT
) -> DataFrame:
    """Filter contribution rows to the ZIP codes of one district."""
    in_district_df = gifts.filter_by_zips(
        read_gifts(spark, data), materialize_district_zips(spark, data, state, district)
    )
    return in_district_df.select("cycle", "sub_id", "zip_code", "amount")


def _select_derived_column(
    spark: SparkSession, data: DataLocation, source: str, value: Column
) -> DataFrame:
    return scan_cycles(spark, data).select("cycle", "sub_id", source, value)


def first_name(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Parse the first name from each contribution row."""
    return _select_derived_column(
        spark, data, "name", people.first_name("name").alias("first_name")
    )


def last_name(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Parse the last name from each contribution row."""
    return _select_derived_column(
        spark, data, "name", people.last_name("name").alias("last_name")
    )


def zip5(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Extract the five-character ZIP from each contribution row."""
    return _select_derived_column(
        spark, data, "zip_code", people.zip5("zip_code").alias("zip5")
    )


def person_key(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count rows per source and person key."""
    key_dfs = [
        scan_cycles(spark, data).select(lit("contributions"), people.contribution_key())
    ]
    key_dfs += [
        read_table(spark, data, table).select(lit(table), build_key())
        for table, build_key in PERSON_KEY_BUILDERS.items()
    ]
    all_keys_df = union_all(df.toDF("source", "person_key") for df in key_dfs)
    return all_keys_df.groupBy("source", "person_key").agg(
        count("*").alias("row_count")
    )


def project_gifts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return all itemised gifts nationwide, including those with no person key."""
    return gifts.itemise(
        read_gifts(spark, data), read_cycles(spark, data, "committees")
    )


def sort_gifts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return all itemised gifts nationwide, sorted by donor name."""
    return gifts.sort_gifts(project_gifts(spark, data))


def gift_label(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Format each gift as it would appear in a donor's top gift list."""
    label = gift_functions.gift_label(col("amount"), "cmte_nm")
    return project_gifts(spark, data).select("cycle", "sub_id", label.alias("label"))


def employment_label(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Format each contribution row's occupation and employer as they would appear in a donor's employment list."""
    label = gift_functions.employment_label("occupation", "employer")
    return scan_cycles(spark, data).select("cycle", "sub_id", label.alias("label"))


def rank_gifts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Rank gifts by descending amount within each donor and cycle."""
    gifts_df = stages.read_national_gifts(spark, data).select(
        "cycle", "person_key", "sub_id", "amount", "cmte_nm"
    )
    return summary.rank_gifts(gifts_df)


def giving_stats(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Aggregate the total, largest gift and gift count per donor and cycle."""
    return summary.giving_stats(stages.read_national_gifts(spark, data))


def top_gift_list(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Concatenate the top gifts per donor and cycle into one string."""
    return summary.top_gift_lists(stages.read_national_gifts(spark, data))


def join_top_gifts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Join each gift to its donor's top gift list for that cycle."""
    gifts_df = stages.read_national_gifts(spark, data).select(
        "cycle", "person_key", "sub_id", "amount", "cmte_nm"
    )
    return summary.with_top_gifts(gifts_df).drop("cmte_nm")


def _summarize_employment(
    spark: SparkSession, data: DataLocation, distinct_in: tuple[int, ...]
) -> DataFrame:
    committees_df = read_cycles(spark, data, "committees")
    summary_df = summary.cycle_summary(
        read_donor_gifts(spark, data), committees_df, distinct_employment=distinct_in
    )
    return summary_df.select(*summary.DONOR_CYCLE_KEYS, "employment")


def employment_distinct(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Concatenate the distinct employment labels per donor and cycle into one string."""
    return _summarize_employment(spark, data, distinct_in=CYCLES)


def employment_all(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Concatenate the employment labels per donor and cycle into one string, with one entry per gift."""
    return _summarize_employment(spark, data, distinct_in=())


def join_cycles(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Pivot the summaries of all cycles into one row per current-cycle donor."""
    return summary.pivot_cycles(
        stages.cycle_summary(spark, data), CYCLES, CURRENT_CYCLE
    )


def join_enrichments(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Enrich donors from any cycle with their voter ID, contact ID and campaign total, where matched."""
    donors_df = stages.read_national_gifts(spark, data).select("person_key").distinct()
    voters_df = stages.collapse_voters(spark, data)
    contacts_df = stages.collapse_contacts(spark, data)
    enriched_df = collapse.enrich(
        donors_df, voters_df, contacts_df, stages.campaign_totals(spark, data)
    )
    return enriched_df.select("person_key", "sboeid", "vanid", "total_to_candidate")


def sort_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return all donors with their IDs, sorted in report order."""
    return report.sort_report(join_enrichments(spark, data))


def project_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return all report columns for every current-cycle donor, without a district filter."""
    return report.build_donor_report(read_report_sources(spark, data), zips=None)


def write_report(
    spark: SparkSession,
    data: DataLocation,
    *,
    state: str = STATE,
    district: str = DISTRICT,
    output: str | None = None
) -> DataFrame:
    """Write a district's report as spreadsheet-compatible CSV and read it back."""
    return donor_rollup(
        spark, data, state=state, district=district, output=output, file_format="csv"
    )
