"""Readers that load input tables as DataFrames with their declared schemas.

Jobs take a ``data`` argument: either a directory containing ``<table>.parquet`` for each table, or ``TableLocations``
for tables stored elsewhere. A location is either a path, read as Parquet unless it ends in ``.csv``, ``.json`` or
``.orc``, or ``table:<name>`` for a table in the session catalog.
"""

import functools
import time
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from giftatlas.defaults import CYCLES
from giftatlas.sources.files import READ_OPTIONS, get_mtime_and_size
from giftatlas.sources.schemas import get_declared_schema, find_schema_mismatches

CATALOG_PREFIX = "table:"
TEXT_FORMATS = ("csv", "json")
NO_DATA_ERROR_CLASSES = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class SchemaError(ValueError):
    """Raised when an input table does not match its declared schema."""


@dataclass(frozen=True)
class TableLocations:
    """Per-table location overrides in ``tables``, with a default ``folder`` for all other tables."""

    folder: str | None = None
    tables: Mapping[str, str] = field(default_factory=dict)


DataLocation = str | TableLocations


def resolve_table_location(data: DataLocation, table: str) -> str:
    """Return the path or catalog reference for a table."""
    locations = data if isinstance(data, TableLocations) else TableLocations(data)
    if table in locations.tables:
        return str(locations.tables[table])
    if not locations.folder:
        raise ValueError(f"no location is given for the table {table}")
    return f"{str(locations.folder).rstrip('/')}/{table}.parquet"


def _infer_format(path: str) -> str:
    extension = path.rstrip("/").rpartition(".")[2]
    return extension if extension in READ_OPTIONS else "parquet"


def _configure_reader(reader, path: str):
    file_format = _infer_format(path)
    return reader.format(file_format).options(**READ_OPTIONS[file_format])


@functools.lru_cache(maxsize=256)
def _read_schema_cached(spark: SparkSession, path: str, stamp: Hashable) -> StructType:
    return _configure_reader(spark.read, path).load(path).schema


def _get_actual_schema(spark: SparkSession, location: str) -> StructType:
    """Return the schema of the stored data. File schemas are cached by modification time and size where available."""
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX)).schema
    return _read_schema_cached(
        spark, location, get_mtime_and_size(spark, location) or time.time()
    )


def _load(reader, location: str, table: str, actual_schema: StructType) -> DataFrame:
    """Load a table's declared columns by name, validating first so that a missing column is not read as all nulls."""
    declared_schema = get_declared_schema(table)
    if mismatches := find_schema_mismatches(table, actual_schema, typed=False):
        raise SchemaError("; ".join(mismatches))
    if location.startswith(CATALOG_PREFIX):
        return (
            reader.table(location.removeprefix(CATALOG_PREFIX))
            .select(*declared_schema.names)
            .to(declared_schema)
        )
    if actual_schema.names == declared_schema.names:
        return reader.schema(declared_schema).load(location)
    declared_fields = {field.name: field for field in declared_schema}
    read_schema = StructType(
        [
            declared_fields.get(name.lower(), StructField(name, StringType()))
            for name in actual_schema.names
        ]
    )
    return reader.schema(read_schema).load(location).select(*declared_schema.names)


def read_table(spark: SparkSession, data: DataLocation, table: str) -> DataFrame:
    """Read exactly the declared columns of a table, with lowercase names. Raise ``SchemaError`` if any is missing."""
    location = resolve_table_location(data, table)
    return _load(
        _configure_reader(spark.read, location),
        location,
        table,
        _get_actual_schema(spark, location),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return functools.reduce(DataFrame.unionByName, dfs)


def read_cycles(
    spark: SparkSession, data: DataLocation, table: str, cycles: Sequence[int] = CYCLES
) -> DataFrame:
    """Read and union the ``<table>_<cycle>`` tables, adding a leading ``cycle`` column."""
    return union_all(
        read_table(spark, data, f"{table}_{cycle}").select(
            lit(cycle).alias("cycle"), "*"
        )
        for cycle in cycles
    )


def read_stream(
    spark: SparkSession,
    data: DataLocation,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a streaming DataFrame of the files that arrive at its location."""
    location = resolve_table_location(data, table)
    reader = _configure_reader(spark.readStream, location)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    try:
        source_schema = _get_actual_schema(spark, location)
    except AnalysisException as error:
        if error.getCondition() not in NO_DATA_ERROR_CLASSES:
            raise
        source_schema = get_declared_schema(table)
    if not location.startswith(CATALOG_PREFIX):
        # The streaming file source rejects a single-file path, but accepts a glob that matches only that file.
        parent, separator, basename = location.rstrip("/").rpartition("/")
        location = f"{parent}{separator}{{{basename}}}"
    return _load(reader, location, table, source_schema)


def check_schemas(
    spark: SparkSession, data: DataLocation, tables: Iterable[str]
) -> None:
    """Raise ``SchemaError`` listing all missing columns and type mismatches. Text formats skip the type check."""
    mismatches = []
    for table in tables:
        location = resolve_table_location(data, table)
        check_types = (
            location.startswith(CATALOG_PREFIX)
            or _infer_format(location) not in TEXT_FORMATS
        )
        mismatches += find_schema_mismatches(
            table, _get_actual_schema(spark, location), check_types
        )
    if mismatches:
        raise SchemaError("; ".join(mismatches))
