import contextlib
import itertools
import os
import types
from unittest import mock

import pytest

from giftatlas.plans.audits import source_key_profile
from giftatlas.plans.report import donor_rollup
from giftatlas.sources import files
from giftatlas.sources.readers import (
    TableLocations,
    SchemaError,
    check_schemas,
    read_stream,
    read_table,
)
from giftatlas.sources.tables import OutputTable
from giftatlas.sources.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    release,
    get_shared_folder,
)
from tests.helpers import assert_same_rows, stop


def values(spark, rows, columns="key, value"):
    return spark.sql(f"FROM VALUES {rows} AS rows({columns}) SELECT *")


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_read_table_returns_same_rows_for_each_format(
    spark, awkward, tmp_path, file_format
):
    for table in ("contacts", "campaign_donations"):
        source_df = read_table(spark, awkward.path, table)
        path = str(tmp_path / f"{table}.{file_format}")
        source_df.write.format(file_format).options(
            **files.WRITE_OPTIONS[file_format]
        ).save(path)
        locations = TableLocations(tables={table: path})
        check_schemas(spark, locations, [table])
        assert_same_rows(read_table(spark, locations, table), source_df)


def test_catalog_table_uses_declared_column_names_and_order(spark):
    values(
        spark, "('ALPHA', 1, 'C1')", "CMTE_NM, extra, Cmte_Id"
    ).createOrReplaceTempView("register")
    committees_df = read_table(
        spark,
        TableLocations(tables={"committees_2020": "table:register"}),
        "committees_2020",
    )
    assert [row.asDict() for row in committees_df.collect()] == [
        {"cmte_id": "C1", "cmte_nm": "ALPHA"}
    ]


def test_missing_location_error_includes_table_name(spark):
    with pytest.raises(ValueError, match="voters"):
        read_table(spark, TableLocations(), "voters")


def test_profile_reports_missing_columns_and_type_mismatches(spark, awkward, tmp_path):
    path = str(tmp_path / "voters")
    read_table(spark, awkward.path, "voters").selectExpr(
        "* EXCEPT (ward, rzip5)", "1001 AS rzip5"
    ).write.parquet(path)
    with pytest.raises(
        SchemaError,
        match="voters.rzip5 is int, expected string; voters.ward is missing",
    ):
        source_key_profile(spark, TableLocations(awkward.path, {"voters": path}))


def test_csv_reader_resolves_columns_by_name_and_rejects_inconsistent_headers(
    spark, tmp_path
):
    csv_dir = tmp_path / "register.csv"
    csv_dir.mkdir()
    (csv_dir / "first.csv").write_text("CMTE_NM,extra,cmte_id\nALPHA,1,C1\n")
    locations = TableLocations(tables={"committees_2020": str(csv_dir)})
    assert_same_rows(read_table(spark, locations, "committees_2020"), [("C1", "ALPHA")])

    (csv_dir / "second.csv").write_text("cmte_id,extra,cmte_nm\nC2,1,BETA\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_table(spark, locations, "committees_2020").collect()


def test_missing_column_raises_schema_error_in_report_and_stream(
    spark, awkward, tmp_path
):
    path = str(tmp_path / "contributions")
    read_table(spark, awkward.path, "contributions_2020").drop(
        "memo_text"
    ).write.parquet(path)
    locations = TableLocations(awkward.path, {"contributions_2020": path})
    with pytest.raises(SchemaError, match="contributions_2020.memo_text is missing"):
        donor_rollup(spark, locations)
    with pytest.raises(SchemaError, match="memo_text"):
        read_stream(spark, locations, "contributions_2020")


def test_schema_of_file_with_zero_mtime_is_cached_until_file_changes(spark, tmp_path):
    path = tmp_path / "register.csv"
    sc = spark.sparkContext
    locations = TableLocations(tables={"committees_2020": str(path)})

    def write_with_zero_mtime(text):
        path.write_text(text)
        os.utime(path, (0, 0))

    write_with_zero_mtime("cmte_id,cmte_nm\nC1,ALPHA\n")
    read_table(spark, locations, "committees_2020")
    sc.setLocalProperty("spark.jobGroup.id", "second read")
    try:
        read_table(spark, locations, "committees_2020")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert not sc.statusTracker().getJobIdsForGroup("second read")

    write_with_zero_mtime("cmte_id\nC1\n")
    with pytest.raises(SchemaError, match="cmte_nm is missing"):
        read_table(spark, locations, "committees_2020")


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_without_shared_folder_raises_error():
    mock_context = types.SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(types.SimpleNamespace(conf={}, sparkContext=mock_context))


@pytest.mark.parametrize(
    "stopped_at, survivor", [(".json", (1, "old")), ("/current", (2, "later"))]
)
def test_replace_is_atomic_when_interrupted(
    spark, tmp_path, monkeypatch, stopped_at, survivor
):
    table = OutputTable(spark, str(tmp_path))
    table.replace(values(spark, "(1, 'old')"))

    def inject_failure(func):
        return lambda *args: (
            stop if any(str(arg).endswith(stopped_at) for arg in args) else func
        )(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", inject_failure(files.write_text))
        patch.setattr(files, "rename", inject_failure(files.rename))
        table.replace(values(spark, "(2, 'later')"))
    assert_same_rows(table.read(), [survivor])

    table.replace(values(spark, "(3, 'new')"))
    assert_same_rows(spark.read.parquet(table.current), [(3, "new")])


@contextlib.contextmanager
def stopped_after(renames):
    """Allow `renames` directory renames in the block, then interrupt the job on the next one."""
    side_effects = itertools.chain([files.rename] * renames, itertools.repeat(stop))
    with mock.patch.object(
        files, "rename", lambda *args: next(side_effects)(*args)
    ), pytest.raises(InterruptedError):
        yield


def test_opening_table_recovers_publish_interrupted_between_renames(spark, tmp_path):
    OutputTable(spark, str(tmp_path)).replace(values(spark, "(1, 'old')"))
    with stopped_after(renames=1):
        OutputTable(spark, str(tmp_path)).replace(values(spark, "(2, 'new')"))
    assert not (tmp_path / "current").exists()

    OutputTable(spark, str(tmp_path))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/current"), [(2, "new")])


def test_replace_deletes_only_files_written_by_current_application(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "notes.txt").write_text("not part of the table")
    table = OutputTable(spark, str(tmp_path))
    with monkeypatch.context() as previous_app_patch:
        previous_app_patch.setattr("giftatlas.sources.tables._own_writes", {})
        table.replace(values(spark, "(0, 'earlier')"))
    for key in range(1, 4):
        table.replace(values(spark, f"({key}, 'now')"))

    assert_same_rows(spark.read.parquet(f"{tmp_path}/current"), [(3, "now")])
    assert_same_rows(
        spark.read.parquet(*map(str, tmp_path.glob("_*/**/*.parquet"))),
        [(0, "earlier")],
    )
    assert (tmp_path / "notes.txt").exists()


def test_release_deletes_files_only_for_materialized_dataframes(spark, awkward):
    source_df = read_table(spark, awkward.path, "voters")
    materialized_df = materialize(source_df, "voters")
    paths = materialized_df.inputFiles()
    release(source_df, materialized_df.select("sboeid"))
    assert all(files.exists(spark, path) for path in paths + source_df.inputFiles())
    release(materialized_df)
    assert not any(files.exists(spark, path) for path in paths)


def read_current_parquet(spark, table):
    return spark.read.parquet(table.current).select("key", "value")


def test_upsert_updates_deletes_and_reinserts_rows_in_plain_parquet(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path), key=["key"])
    table.upsert(values(spark, "(1, 'a'), (2, 'b'), (3, 'c')"))
    table.upsert(
        values(spark, "(1, 'x'), (2, ''), (3, ''), (9, '')"), stays="value != ''"
    )
    assert_same_rows(read_current_parquet(spark, table), [(1, "x")])

    table.upsert(values(spark, "(2, 'back'), (4, 'd')"))
    table.upsert(values(spark, "(1, 'replayed')"), version=2)
    table.upsert(values(spark, "(1, 'none')").limit(0))
    assert_same_rows(
        read_current_parquet(spark, table), [(1, "x"), (2, "back"), (4, "d")]
    )
    assert_same_rows(table.read(), read_current_parquet(spark, table))
    assert (
        not list(tmp_path.glob("_*/**/*.parquet"))
        and len(list(tmp_path.glob("_versions/*"))) == 1
    )


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path), key=["key"])
    table.upsert(spark.range(1000).selectExpr("int(id) AS key", "'a' AS value"))
    files_before = set(tmp_path.glob("current/*/*.parquet"))
    table.upsert(values(spark, "(7, 'b')"))
    assert (
        len(files_before) == 8
        and len(files_before - set(tmp_path.glob("current/*/*.parquet"))) == 1
    )


@pytest.mark.parametrize("renames", [0, 3, 6])
def test_opening_table_recovers_upsert_interrupted_between_partitions(
    spark, tmp_path, renames
):
    table = OutputTable(spark, str(tmp_path), key=["key"])
    keys_df = spark.range(40).toDF("key")
    table.upsert(keys_df.selectExpr("key", "'old' AS value"))
    with stopped_after(renames):
        table.upsert(
            keys_df.filter("key > 0").selectExpr("key", "'new' AS value"),
            stays="key < 3",
        )
    assert_same_rows(
        read_current_parquet(spark, OutputTable(spark, str(tmp_path))),
        [(0, "old"), (1, "new"), (2, "new")],
    )


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        OutputTable(spark, str(tmp_path / "nothing")).read()
