"""Helpers for building input tables and comparing results."""

import contextlib
import functools
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame
from pyspark.sql.pandas.types import to_arrow_schema

from giftatlas import plain_sql
from giftatlas.defaults import CYCLES
from giftatlas.sources.schemas import SCHEMAS, get_declared_schema

PER_CYCLE_TABLES = ("contributions", "committees")
TABLE_NAMES = [
    *(f"{table}_{cycle}" for table in PER_CYCLE_TABLES for cycle in CYCLES),
    *(table for table in SCHEMAS if table not in PER_CYCLE_TABLES),
]


class InputTables:
    """A directory of input tables. Use ``sql`` to query them and the shared views in DuckDB."""

    def __init__(self, folder):
        self.path = str(folder)

    @functools.cached_property
    def database(self):
        connection = duckdb.connect()
        for table in TABLE_NAMES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{self.path}/{table}.parquet'"
            )
        for view, query in plain_sql.get_shared_views().items():
            connection.execute(f"CREATE TABLE {view} AS {query}")
        for job, statement in plain_sql.get_job_statements().items():
            connection.execute(
                f"CREATE VIEW {job} AS {plain_sql.build_standalone_query(statement)}"
            )
        return connection

    def sql(self, query):
        return self.database.execute(query).fetchall()


def write_parquet_file(path, table, rows):
    """Write dict rows to a Parquet file using the table's schema. Omitted columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(get_declared_schema(table))),
        path,
    )


def write_tables(folder, **rows):
    """Write all input tables. Tables with no rows provided are written empty."""
    for table in TABLE_NAMES:
        write_parquet_file(folder / f"{table}.parquet", table, rows.get(table, []))
    return InputTables(folder)


def ring(*points):
    return [[float(x), float(y)] for x, y in (*points, points[0])]


def box(west, south, east, north):
    return ring((west, south), (east, south), (east, north), (west, north))


def gift(
    sub_id, name="DOE, JANE", amount=10, zip_code="01001", cmte_id="C1", **columns
):
    """Build a synthetic contribution row."""
    amount = None if amount is None else Decimal(str(amount))
    return dict(
        sub_id=sub_id,
        name=name,
        transaction_amt=amount,
        zip_code=zip_code,
        cmte_id=cmte_id,
        **columns,
    )


def collect_rows(df):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and comparing floats with a relative tolerance."""

    def sort_key(row):
        non_float_values = (value for value in row if type(value) is not float)
        return repr(
            [
                value.normalize() if isinstance(value, Decimal) else value
                for value in non_float_values
            ]
        )

    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected = sorted(
        collect_rows(expected) if isinstance(expected, DataFrame) else expected,
        key=sort_key,
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if type(value) is float else value
            for value in expected_row
        )


def assert_matches_sql(result_df, tables, job):
    cursor = tables.database.execute(plain_sql.get_job_statements()[job])
    assert result_df.columns == [column[0] for column in cursor.description]
    assert_same_rows(result_df, cursor.fetchall())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextlib.contextmanager
def written_plans():
    """Capture the physical plan of every DataFrame written in this context, including intermediate tables."""
    plans = []
    original_getter = ClassicFrame.write.fget

    def record_plan(df):
        plans.append(get_physical_plan(df))
        return original_getter(df)

    with mock.patch.object(ClassicFrame, "write", property(record_plan)):
        yield plans


def stop(*arguments):
    """Raise ``InterruptedError``. Patch this over a function to interrupt a job at that call."""
    raise InterruptedError("stopped on purpose")


def compute_roc_auc(scores, labels):
    """Return the probability that a positive scores above a negative, given pandas Series of scores and labels."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )
