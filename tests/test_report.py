"""Test the donor report against hand-calculated results. All people in the test data are fictional."""

from decimal import Decimal

import pytest

from giftatlas.defaults import CONDUIT_ID
from giftatlas.operators.report import ReportOptions
from giftatlas.plans import report
from giftatlas.sources import files
from giftatlas.sources.tables import OutputTable
from tests.helpers import assert_same_rows, box, gift, collect_rows, stop, write_tables

NURSE = {"occupation": "NURSE", "employer": "CLINIC"}


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    def make_records(columns, *rows):
        return [dict(zip(columns.split(), row)) for row in rows]

    committees = make_records(
        "cmte_id cmte_nm", ("C1", "ALPHA"), ("C2", "BETA"), ("C3", None)
    )
    return write_tables(
        tmp_path_factory.mktemp("town"),
        contributions_2020=[
            gift(1, amount=500, zip_code="010011234", **NURSE),
            gift(
                2,
                "DOE, JANE M",
                250.5,
                cmte_id=CONDUIT_ID,
                memo_text="FOR BETA (C2)",
                **NURSE,
            ),
            gift(3, amount=200, cmte_id="C3", occupation="NURSE"),
            gift(
                4,
                "Doe, Jane",
                100,
                memo_text="SEE C2",
                occupation="RETIRED",
                employer="NONE",
            ),
            gift(5, amount=50, cmte_id="C2", **NURSE),
            gift(6, amount=50, **NURSE),
            gift(7, amount=-25, **NURSE),
            gift(8, amount=999, cmte_id=CONDUIT_ID, memo_text="PAC2020 (C1)"),
            gift(9, amount=999, cmte_id=None),
            gift(12, "VAN DYKE, ANN", 40, "01002"),
            gift(13, "VAN HORN, ANN", 30, "01002", "C2"),
            gift(14, "POE, SAM", None, "01002"),
            gift(16, "ACME LLC", 999),
            gift(17, "FAR, LEE", 999, "01003"),
        ],
        contributions_2018=[
            gift(10, amount=20, **NURSE),
            gift(11, amount=10, cmte_id="C2", **NURSE),
            gift(15, "ROE, KIM", 75, "01002"),
        ],
        committees_2018=committees,
        committees_2020=committees,
        districts=make_records(
            "geo_id state_fips_code district_fips_code district_geom",
            ("3607", "36", "07", [[box(0, 0, 10, 10)]]),
            ("0101", "01", "01", [[box(15, 0, 30, 10)]]),
        ),
        zip_areas=make_records(
            "zip_code zip_code_geom",
            ("01001", [[box(0, 0, 10, 10)]]),
            ("01002", [[box(10, 0, 20, 10)]]),
            ("01003", [[box(20, 0, 30, 10)]]),
        ),
        voters=make_records(
            "rzip5 firstname lastname ed status voterhistory",
            ("01001", "JANE", "DOE", "9", "ACTIVE", "GE 2018"),
            ("01001", "JANE", "DOE", "10", "PURGED", "GE 2016"),
            ("01002", "ANN", "VAN DYKE", "1", "ACTIVE", "GE 2018"),
        ),
        campaign_donations=make_records(
            "donor_zip donor_first_name donor_last_name amount",
            ("01001", "Jane", "Doe", 10),
            ("01001", "Jane", "Doe", 15),
            ("01002", "Sam", "Poe", 60),
        ),
        contacts=make_records(
            "zip firstname lastname vanid",
            ("01001-1234", "Jane", "Doe", "1"),
            ("01002", "Sam", "Poe", "2"),
        ),
    )


def test_report_matches_hand_calculated_values(spark, town):
    actual = report.donor_rollup(spark, town.path).toArrow().to_pydict()
    expected = {
        "person_key": ["01002+sam+poe", "01001+jane+doe", "01002+ann+van"],
        "total_2020": [None, Decimal("1125.50"), 70],
        "largest_2020": [None, 500, 40],
        "number_of_donations_2020": [0, 7, 2],
        "list_2020": [
            None,
            "$500 ALPHA,$250.5 BETA,$100 ALPHA,$50 ALPHA",
            "$40 ALPHA,$30 BETA",
        ],
        "employment_2020": [None, " NURSE/CLINIC, RETIRED/NONE", None],
        "total_2018": [None, 30, None],
        "number_of_donations_2018": [None, 2, None],
        "list_2018": [None, "$20 ALPHA,$10 BETA", None],
        "employment_2018": [None, " NURSE/CLINIC, NURSE/CLINIC", None],
        "ed": [None, "9", None],
        "status": [None, "PURGED", None],
        "voterhistory": [None, "GE 2016,GE 2018", None],
        "vanid": ["2", None, None],
        "total_to_candidate": [60, 25, None],
    }
    assert len(actual) == 57
    assert {column: actual[column] for column in expected} == expected


def test_any_cycle_rollup_includes_lapsed_donors_and_applies_list_options(spark, town):
    options = ReportOptions(listed_gifts=1, distinct_employment=(2018, 2020))
    rows = report.donor_rollup_any_cycle(spark, town.path, options=options).collect()
    assert (rows[1].list_2020, rows[1].employment_2018) == (
        "$500 ALPHA",
        " NURSE/CLINIC",
    )
    assert (
        rows[3].person_key,
        rows[3].total_2018,
        rows[3].number_of_donations_2020,
    ) == ("01002+kim+roe", 75, None)


def test_rerun_with_unknown_district_overwrites_report_with_empty_table(
    spark, town, tmp_path
):
    table = OutputTable(spark, str(tmp_path))
    report.donor_rollup(spark, town.path, state="01", district="01", output=table.path)
    assert [row.person_key for row in table.read().collect()] == [
        "01002+sam+poe",
        "01002+ann+van",
        "01003+lee+far",
    ]

    report.donor_rollup(spark, town.path, district="7", output=table.path)
    assert (table.read().count(), len(table.read().columns)) == (0, 57)


def test_all_districts_rollup_recovers_from_interrupted_write_and_partitions_by_district(
    spark, town, tmp_path, monkeypatch
):
    table = OutputTable(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", stop)
        report.donor_rollup_all_districts(spark, town.path, output=table.path)
    assert not table.exists()

    reports_df = report.donor_rollup_all_districts(spark, town.path, output=table.path)
    assert_same_rows(reports_df.groupBy("geo_id").count(), [("3607", 3), ("0101", 3)])
    partition_df = spark.read.parquet(f"{table.current}/geo_id=3607")
    assert_same_rows(partition_df, report.donor_rollup(spark, town.path))


def test_reattribute_partitions_output_by_cycle(spark, town, tmp_path):
    table = OutputTable(spark, str(tmp_path))
    report.reattribute(spark, town.path, output=table.path)
    partition_df = spark.read.parquet(f"{table.current}/cycle=2018")
    assert_same_rows(partition_df.select("sub_id"), [(10,), (11,), (15,)])


def test_district_gifts_are_sorted_by_name_with_nulls_first(spark, awkward):
    names = [
        name
        for (name,) in collect_rows(
            report.district_gifts(spark, awkward.path).select("name")
        )
    ]
    assert names[0] is None
    assert names == sorted(names, key=lambda name: (name is not None, name))
