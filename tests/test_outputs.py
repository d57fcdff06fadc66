"""Test the output that jobs write to disk and how reruns affect it."""

import csv
import functools

import duckdb
import pytest

from giftatlas import cli, plain_sql
from giftatlas.catalog import jobs
from giftatlas.plans import donors, filings, report
from giftatlas.sources.readers import TableLocations
from giftatlas.sources.schemas import CONTRIBUTIONS_SCHEMA
from giftatlas.sources.tables import OutputTable
from giftatlas.tuning import overridden
from tests.awkward_tables import generate_edge_case_rows
from tests.helpers import (
    TABLE_NAMES,
    assert_matches_sql,
    assert_same_rows,
    box,
    gift,
    collect_rows,
    write_parquet_file,
    write_tables,
    written_plans,
)


def test_incremental_load_is_idempotent_and_quarantines_rejected_lines(
    spark, awkward, tmp_path
):
    output = str(tmp_path / "out")
    first_batch = write_tables(
        tmp_path, filing_lines=generate_edge_case_rows()["filing_lines"][:300]
    )
    filings.load_filing_lines(spark, first_batch.path, output=output)
    for _ in range(2):
        assert_matches_sql(
            filings.load_filing_lines(spark, awkward.path, output=output),
            awkward,
            "load_filing_lines",
        )

    rejected_sql = f"""SELECT line_id, cycle, status, line FROM ({plain_sql.get_job_statements()["load_filing_lines"]})
        JOIN filing_lines USING (line_id, cycle) WHERE status <> 'ok'"""
    quarantine_df = OutputTable(spark, output).read().filter("outcome = 'quarantined'")
    assert_same_rows(
        quarantine_df.select("line_id", "cycle", "status", "line"),
        awkward.sql(rejected_sql),
    )
    assert {
        path.name for path in tmp_path.glob("out/current/*/outcome=accepted/*")
    } == {"cycle=2018", "cycle=2020"}


def test_later_batch_can_reuse_line_ids(spark, tmp_path):
    for batch_id, (line, status) in enumerate(
        [("|" * 20 + "7", "ok"), ("cut|line", "field_count")]
    ):
        batch = write_tables(
            tmp_path / str(batch_id),
            filing_lines=[{"line_id": 1, "cycle": 2020, "line": line}],
        )
        loaded_df = filings.load_filing_lines(
            spark, batch.path, output=f"{tmp_path}/out"
        )
        assert_same_rows(loaded_df.select("line_id", "status"), [(1, status)])
    stored_df = spark.read.parquet(f"{tmp_path}/out/current").select(
        "outcome", "sub_id", "line"
    )
    assert_same_rows(
        stored_df, [("accepted", 7, None), ("quarantined", None, "cut|line")]
    )


def test_merge_contribution_updates_is_idempotent(spark, awkward, tmp_path):
    table = OutputTable(spark, str(tmp_path))
    merged_rows = collect_rows(
        filings.merge_contribution_updates(spark, awkward.path, output=table.path)
    )
    locations = TableLocations(awkward.path, {"contributions_2020": table.current})
    filings.merge_contribution_updates(spark, locations, output=table.path)
    assert_same_rows(table.read(), merged_rows)


def test_incremental_refresh_matches_full_recompute_and_is_idempotent(
    spark, awkward, tmp_path
):
    merged_rows = [
        row.asDict()
        for row in filings.merge_contribution_updates(spark, awkward.path).collect()
    ]
    expected = write_tables(tmp_path, contributions_2020=merged_rows).sql(
        "SELECT person_key, sum(amount), max(amount), count(amount) FROM gift_rows WHERE person_key NOTNULL GROUP BY 1"
    )
    initial_updates = generate_edge_case_rows()["contribution_updates"][:100]
    write_parquet_file(
        tmp_path / "early.parquet", "contribution_updates", initial_updates
    )
    initial_locations = TableLocations(
        awkward.path, {"contribution_updates": tmp_path / "early.parquet"}
    )
    refresh = functools.partial(
        filings.refresh_donor_totals, spark, output=str(tmp_path / "out")
    )
    table = OutputTable(spark, str(tmp_path / "out" / "totals"))

    assert not refresh(initial_locations).isEmpty()
    for _ in range(2):
        changed_df = refresh(awkward.path)
        assert_matches_sql(changed_df, awkward, "refresh_donor_totals")
        assert not changed_df.filter("new_gifts IS NULL").isEmpty()
        assert_same_rows(table.read(), expected)
    assert_same_rows(spark.read.parquet(table.current).drop("part"), expected)


def test_screening_splits_contributions_into_clean_and_quarantine_tables(
    spark, awkward, tmp_path
):
    filings.screen_contributions(spark, awkward.path, output=str(tmp_path))
    clean_df = spark.read.parquet(f"{tmp_path}/clean/current/cycle=2020")
    flagged_df = (
        spark.read.parquet(f"{tmp_path}/quarantine/current")
        .filter("cycle = 2020")
        .select(*clean_df.columns)
    )
    assert_same_rows(
        clean_df.union(flagged_df),
        awkward.sql("SELECT DISTINCT * FROM contributions_2020"),
    )


def test_republish_diffs_report_before_and_after_filings_and_updates(
    spark, small, tmp_path
):
    def build_expected_report(build_contributions_sql):
        connection = duckdb.connect()
        for table in TABLE_NAMES:
            query = (
                build_contributions_sql(table[-4:])
                if table.startswith("contributions")
                else f"FROM {table}"
            )
            connection.register(table, small.database.sql(query).to_arrow_table())
        connection.register(
            "home_zips", small.database.sql("FROM home_zips").to_arrow_table()
        )
        report_sql = plain_sql.build_standalone_query(
            "FROM report_rows WHERE number_of_donations_2020 IS NOT NULL"
        )
        district_rows = connection.sql(
            f"FROM ({report_sql}) WHERE person_key[:5] IN (FROM home_zips)"
        )
        return {row[0]: row for row in district_rows.fetchall()}

    def build_merge_sql(cycle):
        columns = ", ".join(CONTRIBUTIONS_SCHEMA.names)
        return f"""SELECT {columns} FROM (
            SELECT *, 0 AS step, 0 AS serial, false AS is_deleted FROM contributions_{cycle}
            UNION ALL SELECT {columns}, 1, line_id, false FROM load_filing_lines WHERE status = 'ok' AND cycle = {cycle}
            UNION ALL SELECT {columns}, 2, update_id, is_deleted FROM contribution_updates WHERE {cycle} = 2020
        ) QUALIFY row_number() OVER (PARTITION BY sub_id ORDER BY step DESC, serial DESC) = 1 AND NOT is_deleted"""

    old = build_expected_report(
        lambda cycle: f"SELECT DISTINCT * FROM contributions_{cycle}"
    )
    new = build_expected_report(build_merge_sql)
    changes = {key: "removed" for key in old} | {key: "added" for key in new}
    changes |= {
        key: "unchanged" if old[key] == new[key] else "changed"
        for key in old.keys() & new.keys()
    }
    assert {"added", "changed", "unchanged"} <= set(changes.values())

    result = report.republish_report_from_filings(
        spark, small.path, output=str(tmp_path)
    )
    assert_same_rows(
        result, [(key, changes[key], *row[1:]) for key, row in (old | new).items()]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report/current"), list(new.values())
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/changes/current"),
        result.filter("change != 'unchanged'"),
    )
    rejected_rows = small.sql(
        "SELECT line_id, status FROM load_filing_lines WHERE status <> 'ok'"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/current").select(
            "line_id", "status"
        ),
        rejected_rows,
    )


def test_all_districts_rollup_matches_zip_codes_case_sensitively(spark, tmp_path):
    zip_geoms = {"K1A 0": [[box(0, 0, 1, 1)]], "k1A 0": [[box(5, 0, 6, 1)]]}
    district_geoms = {"upper": zip_geoms["K1A 0"], "both": [[box(0, 0, 6, 1)]]}
    tables = write_tables(
        tmp_path,
        zip_areas=[
            {"zip_code": code, "zip_code_geom": geom}
            for code, geom in zip_geoms.items()
        ],
        districts=[
            {"geo_id": geo_id, "district_geom": geom}
            for geo_id, geom in district_geoms.items()
        ],
        committees_2020=[{"cmte_id": "C1", "cmte_nm": "ALPHA"}],
        contributions_2020=[
            gift(n, amount=10**n, zip_code=code)
            for n, code in enumerate([*zip_geoms, "k1a 0"])
        ],
    )
    with written_plans() as plans:
        reports_df = report.donor_rollup_all_districts(spark, tables.path)
    assert_same_rows(
        reports_df.select("geo_id", "total_2020"), [("upper", 1), ("both", 11)]
    )
    assert sum("total_to_candidate" in plan for plan in plans) == 1


def test_district_prospects_writes_csv_sorted_by_call_order(spark, awkward, tmp_path):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        prospects_df = donors.district_prospects(
            spark, awkward.path, output=str(tmp_path)
        )
    written_rows = []
    for path in sorted(tmp_path.glob("current/*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == prospects_df.columns
        written_rows += rows
    expected = awkward.sql(
        plain_sql.get_job_statements()["district_prospects"] + " ORDER BY call_order"
    )
    assert written_rows == [
        ["" if value is None else str(value) for value in row] for row in expected
    ]


def test_cli_writes_result_and_forwards_options(spark, awkward, tmp_path):
    cli.main(
        [
            "top_k_gifts",
            "--data",
            awkward.path,
            "--k",
            "1",
            "--cycles",
            "2018",
            "--output",
            str(tmp_path),
        ]
    )
    expected = awkward.sql(
        f"FROM ({plain_sql.get_job_statements()['top_k_gifts']}) WHERE top_k = 1 AND cycle = 2018"
    )
    assert_same_rows(OutputTable(spark, str(tmp_path)).read(), expected)


def test_cli_runs_report_with_source_override(spark, awkward, empty, tmp_path):
    input_args = [
        "--data",
        awkward.path,
        "--source",
        f"voters={empty.path}/voters.parquet",
    ]
    cli.main(
        ["donor_rollup", *input_args, "--district", "01", "--output", str(tmp_path)]
    )
    report_df = OutputTable(spark, str(tmp_path)).read()
    assert_same_rows(
        report_df.selectExpr("min(left(person_key, 5))", "count(voter_key)"),
        [("01002", 0)],
    )


def test_cli_sets_report_cycles_list_length_and_conduit(spark, awkward, tmp_path):
    gifts = [
        gift(1, amount=5),
        gift(
            2, amount=7, cmte_id="C9", memo_text="FOR C1", occupation="A", employer="B"
        ),
    ] * 2
    input_args = ["--data", awkward.path]
    committees = [{"cmte_id": "C1", "cmte_nm": "ALPHA"}]
    for table, rows in {
        "contributions_2022": gifts,
        "committees_2022": committees,
    }.items():
        write_parquet_file(tmp_path / f"{table}.parquet", table, rows)
        input_args += ["--source", f"{table}={tmp_path}/{table}.parquet"]
    options = ["--cycles", "2020", "2022", "--listed-gifts", "1", "--conduit-id", "C9"]
    cli.main(["donor_rollup", *input_args, *options, "--output", f"{tmp_path}/out"])
    report_df = spark.read.parquet(f"{tmp_path}/out/current").select(
        "total_2022", "list_2022", "employment_2022"
    )
    assert_same_rows(report_df, [(24, "$7 ALPHA", " A/B")])


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(jobs()) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    "job",
    [job for job in jobs() if job not in plain_sql.get_job_statements()]
    + ["donor_rollup"],
)
def test_empty_input_returns_empty_result(spark, empty, job):
    assert jobs()[job](spark, empty.path).collect() == []
