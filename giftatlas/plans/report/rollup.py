"""Jobs that build the donor report and write it to an output table."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, dense_rank, lower, sort_array

from giftatlas.defaults import DISTRICT, STATE
from giftatlas.functions.people import zip_from_key, zip5
from giftatlas.operators.districts import crosswalk
from giftatlas.operators.gifts import with_districts, filter_by_zips
from giftatlas.operators.report import (
    DEFAULT_OPTIONS,
    ReportOptions,
    ReportSources,
    build_donor_report,
    sort_report,
)
from giftatlas.operators.skew import materialize_if_large
from giftatlas.plans.inputs import materialize_district_zips
from giftatlas.sources.readers import DataLocation, read_cycles, read_table, union_all
from giftatlas.sources.tables import OutputTable, resolve_output_path
from giftatlas.sources.workspace import materialize, release


def read_report_sources(
    spark: SparkSession, data: DataLocation, options: ReportOptions = DEFAULT_OPTIONS
) -> ReportSources:
    """Read the source tables for the donor report."""
    return ReportSources(
        contributions=read_cycles(spark, data, "contributions", options.cycles),
        committees=read_cycles(spark, data, "committees", options.cycles),
        voters=read_table(spark, data, "voters"),
        contacts=read_table(spark, data, "contacts"),
        campaign_donations=read_table(spark, data, "campaign_donations"),
    )


def deliver(report_df: DataFrame, table: OutputTable) -> DataFrame:
    """Overwrite the table with the sorted report."""
    # Materialize first: a global sort evaluates its input twice, once to sample the range partition boundaries.
    report_df = materialize_if_large(report_df, "report")
    written_df = table.replace(sort_report(report_df))
    release(report_df)
    return written_df


def donor_rollup(
    spark: SparkSession,
    data: DataLocation,
    *,
    state: str = STATE,
    district: str = DISTRICT,
    output: str | None = None,
    file_format: str = "parquet",
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build a district's donor report: one row per current-cycle donor, sorted by campaign total descending.

    Each row contains the donor's per-cycle giving, their voter and contact records, and their total to the campaign.
    The report overwrites the table at ``output``. An unknown district produces an empty report.
    """
    sources = read_report_sources(spark, data, options)
    report_df = build_donor_report(
        sources, materialize_district_zips(spark, data, state, district), options
    )
    table = OutputTable(
        spark,
        resolve_output_path(spark, output, "donor-rollup"),
        file_format=file_format,
    )
    return sort_report(deliver(report_df, table))


def donor_rollup_any_cycle(
    spark: SparkSession,
    data: DataLocation,
    *,
    state: str = STATE,
    district: str = DISTRICT,
    output: str | None = None,
    file_format: str = "parquet",
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build the donor report for donors from any cycle, including lapsed donors."""
    options = dataclasses.replace(options, anchor=None)
    return donor_rollup(
        spark,
        data,
        state=state,
        district=district,
        output=output,
        file_format=file_format,
        options=options,
    )


def _add_zip_case_variants(crosswalk_df: DataFrame) -> DataFrame:
    """Number each ZIP code's distinct per-district sets of case variants, since person keys are case-insensitive."""
    spellings = sort_array(
        collect_set("zip_code").over(Window.partitionBy("geo_id", lower("zip_code")))
    )
    variant = dense_rank().over(
        Window.partitionBy(lower("zip_code")).orderBy("spellings")
    )
    return crosswalk_df.withColumn("spellings", spellings).select(
        "geo_id", "zip_code", variant.alias("variant")
    )


def _build_district_reports(
    sources: ReportSources, crosswalk_df: DataFrame, options: ReportOptions
) -> DataFrame:
    contributions_df = filter_by_zips(
        sources.contributions.withColumn("zip5", zip5("zip_code")), crosswalk_df
    )
    report_df = build_donor_report(
        sources._replace(contributions=contributions_df), None, options
    )
    district_zips_df = crosswalk_df.select(
        "geo_id", lower("zip_code").alias("zip_code")
    ).distinct()
    return with_districts(
        report_df.withColumn("zip5", zip_from_key("person_key")), district_zips_df
    ).select("geo_id", *report_df.columns)


def donor_rollup_all_districts(
    spark: SparkSession,
    data: DataLocation,
    *,
    output: str | None = None,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build the donor reports for all districts in one run and write them as a table partitioned by ``geo_id``.

    A donor's row is independent of the district because the ZIP is part of the person key. Each row is therefore
    computed once and joined to every district its ZIP intersects; only ZIP codes that differ solely by case need an
    extra pass. All reports are committed atomically, so an interrupted run leaves the previous table intact.
    """
    intersections_df = crosswalk(
        read_table(spark, data, "districts"), read_table(spark, data, "zip_areas")
    )
    crosswalk_df = materialize(_add_zip_case_variants(intersections_df), "crosswalk")
    sources = read_report_sources(spark, data, options)
    variants = range(1, (crosswalk_df.agg(F.max("variant")).first()[0] or 1) + 1)
    reports_df = union_all(
        _build_district_reports(
            sources, crosswalk_df.filter(f"variant = {variant}"), options
        )
        for variant in variants
    )
    table = OutputTable(
        spark,
        resolve_output_path(spark, output, "donor-rollups"),
        partition_by=["geo_id"],
    )
    # Rebalance to avoid many small files per district while still splitting large districts across tasks.
    return table.replace(reports_df.hint("rebalance", "geo_id"))
