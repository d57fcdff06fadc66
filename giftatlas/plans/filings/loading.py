"""Ingestion of raw text lines from bulk filing files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, xxhash64

from giftatlas.operators.filings import STATUS_OK, parse_lines
from giftatlas.sources.readers import DataLocation, read_table
from giftatlas.sources.schemas import CONTRIBUTIONS_SCHEMA
from giftatlas.sources.tables import OutputTable, resolve_output_path


def load_filing_lines(
    spark: SparkSession, data: DataLocation, *, output: str | None = None
) -> DataFrame:
    """Load raw contribution lines into a typed table, and quarantine malformed lines with the rejection reason.

    A single pass writes typed rows to ``outcome=accepted`` and rejected lines, with their raw text and status, to
    ``outcome=quarantined``, both partitioned by cycle. Lines already loaded with the same ID, cycle and text are
    skipped, so different batches may reuse line IDs. Returns the current input's lines with their status.
    """
    is_rejected = col("status") != STATUS_OK
    parsed = parse_lines(read_table(spark, data, "filing_lines")).withColumns(
        {
            "line_hash": xxhash64("line"),
            "line": when(is_rejected, col("line")),
            "outcome": when(is_rejected, "quarantined").otherwise("accepted"),
        }
    )
    output_dir = resolve_output_path(spark, output, "filings")
    table = OutputTable(
        spark,
        output_dir,
        key=["line_id", "cycle", "line_hash"],
        partition_by=["outcome", "cycle"],
    )
    table.insert_new(parsed)
    return parsed.select("line_id", "cycle", "status", *CONTRIBUTIONS_SCHEMA.names)
