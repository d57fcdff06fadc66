"""Recurring pipeline that ingests raw filings and republishes the donor report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from giftatlas.defaults import DISTRICT, STATE
from giftatlas.functions.people import voter_key, zip5
from giftatlas.operators.collapse import filter_keys_by_zip
from giftatlas.operators.filings import STATUS_OK, apply_updates, parse_lines
from giftatlas.operators.gifts import filter_by_zips
from giftatlas.operators.report import (
    DEFAULT_OPTIONS,
    ReportOptions,
    build_donor_report,
)
from giftatlas.operators.skew import materialize_if_large
from giftatlas.plans.inputs import materialize_district_zips
from giftatlas.plans.report.rollup import deliver, read_report_sources
from giftatlas.sources.readers import DataLocation, read_table, union_all
from giftatlas.sources.tables import OutputTable, resolve_output_path
from giftatlas.sources.workspace import materialize, release


def _apply_corrections(
    contributions_df: DataFrame,
    lines_df: DataFrame,
    updates_df: DataFrame,
    cycle: int,
    current_cycle: int,
) -> DataFrame:
    """Upsert a cycle's filing lines into its contributions, then apply ``updates_df`` if it is the current cycle."""
    in_cycle = col("cycle") == cycle
    upserts_df = lines_df.filter(in_cycle).withColumns(
        {"update_id": col("line_id"), "is_deleted": lit(False)}
    )
    merged_df = apply_updates(contributions_df.filter(in_cycle), upserts_df)
    return (
        apply_updates(merged_df, updates_df.withColumn("cycle", lit(cycle)))
        if cycle == current_cycle
        else merged_df
    )


def _diff_reports(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two reports by ``person_key``, returning each donor's ``change`` type and new row (old row if removed)."""
    old_df, new_df = (
        df.select("person_key", struct("*").alias(side))
        for side, df in (("old", old_df), ("new", new_df))
    )
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("changed")
    )
    diff_df = old_df.join(new_df, "person_key", "full").select(
        change_type.alias("change"), coalesce("new", "old").alias("row")
    )
    return diff_df.select("change", "row.*").selectExpr(
        "person_key", "* EXCEPT (person_key)"
    )


def republish_report_from_filings(
    spark: SparkSession,
    data: DataLocation,
    *,
    state: str = STATE,
    district: str = DISTRICT,
    output: str | None = None,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load new filing lines, apply corrections, rebuild a district's report, and flag the rows that changed.

    Input tables are not modified. Rejected lines overwrite ``<output>/quarantine``, and added, removed or changed
    rows overwrite ``<output>/changes``. The new report is written last and overwrites ``<output>/report``.
    """
    sources, updates_df = read_report_sources(spark, data, options), read_table(
        spark, data, "contribution_updates"
    )
    lines_df = materialize(
        parse_lines(read_table(spark, data, "filing_lines")), "lines"
    )
    is_valid = col("status") == STATUS_OK
    zips_df = materialize_district_zips(spark, data, state, district)

    # Updates replace entire rows, so only the district's rows need correcting and the large tables are scanned once.
    in_district_df = filter_by_zips(
        sources.contributions.withColumn("zip5", zip5("zip_code")), zips_df
    )
    before_df = materialize(in_district_df.drop("zip5").distinct(), "before")
    current_cycle = max(options.cycles)
    corrected_dfs = (
        _apply_corrections(
            before_df, lines_df.filter(is_valid), updates_df, cycle, current_cycle
        )
        for cycle in options.cycles
    )
    after_df = materialize(union_all(corrected_dfs), "after")
    sources = sources._replace(
        voters=materialize_if_large(
            filter_keys_by_zip(sources.voters, voter_key(), zips_df), "voters"
        )
    )
    report_dfs = (
        build_donor_report(sources._replace(contributions=df), zips_df, options)
        for df in (before_df, after_df)
    )
    diff_df = materialize(_diff_reports(*report_dfs), "compared")

    output_path = resolve_output_path(spark, output, "republished")
    rejected_df = lines_df.filter(~is_valid).select(
        "line_id", "cycle", "status", "line"
    )
    OutputTable(spark, f"{output_path}/quarantine").replace(rejected_df)
    OutputTable(spark, f"{output_path}/changes").replace(
        diff_df.filter("change != 'unchanged'")
    )
    deliver(
        diff_df.filter("change != 'removed'").drop("change"),
        OutputTable(spark, f"{output_path}/report"),
    )
    release(lines_df, before_df, after_df, sources.voters)
    return diff_df
