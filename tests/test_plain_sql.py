"""Test that each job with a reference SQL query returns exactly the same rows as that query."""

import pytest

from giftatlas import plain_sql
from giftatlas.catalog import jobs
from tests.helpers import assert_matches_sql, get_physical_plan, written_plans

JOBS_WITH_SQL = list(plain_sql.get_job_statements())

# Large tables that each job uses in several steps but must scan only once.
SINGLE_SCAN_TABLES = {
    "join_top_gifts": ["contributions_2018", "contributions_2020"],
    "best_voter_links": ["contributions_2020", "voters"],
    "top_employers_by_committee": ["contributions_2020"],
    "refresh_donor_totals": ["contributions_2020"],
    "screen_contributions": ["contributions_2018", "contributions_2020"],
}


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, small, job):
    assert_matches_sql(jobs()[job](spark, small.path), small, job)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, awkward, as_if_large, job
):
    assert awkward.sql(
        plain_sql.get_job_statements()[job]
    ), "the awkward rows must give this job something to find"
    with written_plans() as plans:
        result = jobs()[job](spark, awkward.path)
    plans = "".join([*plans, get_physical_plan(result)])
    for forbidden_operator in ("CartesianProduct", "NestedLoop", "Python"):
        assert forbidden_operator not in plans
    for table in SINGLE_SCAN_TABLES.get(job, ()):
        assert plans.count(f"/{table}.parquet") == 1
    assert_matches_sql(result, awkward, job)
