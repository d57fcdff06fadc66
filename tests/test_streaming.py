"""Test that streaming jobs match the batch result regardless of input batching, ordering or interruptions."""

import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from giftatlas import streaming
from giftatlas.sources import files
from giftatlas.sources.readers import TableLocations
from giftatlas.streaming.ledger import PARQUET_PAGE_ROWS, AppendOnlyStore
from giftatlas.streaming.runner import STATE_STORE_SETTINGS, prune_superseded_rows
from tests.awkward_tables import generate_edge_case_rows
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    gift,
    stop,
    write_parquet_file,
    write_tables,
)

STREAMED_TABLES = {
    "stream_district_gifts": ["contributions_2020"],
    "stream_donor_totals": ["contributions_2020"],
    "stream_giving_bursts": ["contributions_2020"],
    "stream_campaign_daily_receipts": ["campaign_donations"],
    "stream_corrected_receipts": ["contribution_updates"],
    "stream_supporter_gift_alerts": ["campaign_donations", "contributions_2020"],
}
JOBS_WITH_OUTPUT_TABLE = (
    "stream_donor_totals",
    "stream_campaign_daily_receipts",
    "stream_corrected_receipts",
)


class StreamFeeder:
    """Writes the edge-case rows for each of a job's streaming sources as three files, with duplicates spread across them."""

    def __init__(self, spark, job, static_dataset, folder):
        self.spark = spark
        self.job = job
        self.folder = folder
        self.data = TableLocations(
            static_dataset.path,
            {table: str(folder / table) for table in STREAMED_TABLES[job]},
        )

    def deliver(self, *file_indices):
        for table in STREAMED_TABLES[self.job]:
            for index in file_indices:
                write_parquet_file(
                    self.folder / table / f"{index}.parquet",
                    table,
                    generate_edge_case_rows()[table][index::3],
                )

    def run(self):
        return getattr(streaming, self.job)(
            self.spark, self.data, output=str(self.folder / "out"), files_per_batch=1
        )


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_resumes_and_replays_without_data_loss_or_duplicates(
    spark, awkward, tmp_path, job
):
    feeder = StreamFeeder(spark, job, awkward, tmp_path)
    feeder.deliver(2, 0)
    feeder.run()
    # Simulate a failure after the second batch wrote its output but before it was recorded in the commit log.
    for commit_file in ("1", ".1.crc", "1.crc", ".1.crc.crc"):
        (tmp_path / "out" / "checkpoint" / "commits" / commit_file).unlink(
            missing_ok=commit_file != "1"
        )

    feeder.deliver(1)
    assert_matches_sql(feeder.run(), awkward, job)
    assert_matches_sql(feeder.run(), awkward, job)
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)
    if job in JOBS_WITH_OUTPUT_TABLE:
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/out/table/current").drop("part"),
            awkward,
            job,
        )


def test_corrected_receipts_recover_from_failure_between_totals_and_state_writes(
    spark, awkward, tmp_path, monkeypatch
):
    feeder = StreamFeeder(spark, "stream_corrected_receipts", awkward, tmp_path)
    feeder.deliver(0)
    feeder.run()

    feeder.deliver(1, 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(files, "rename", stop)
        feeder.run()
    assert_matches_sql(feeder.run(), awkward, feeder.job)


def test_recipient_without_rows_is_removed_and_not_restored_by_stale_update(
    spark, tmp_path
):
    tables = write_tables(
        tmp_path, contributions_2020=[gift(1, cmte_id="C1"), gift(2, cmte_id="C2")]
    )
    updates = [
        {"sub_id": 1, "update_id": 9, "is_deleted": True},
        gift(1, update_id=8, is_deleted=False),
    ]
    locations = TableLocations(
        tables.path, {"contribution_updates": str(tmp_path / "updates")}
    )
    for index, update in enumerate(updates):
        write_parquet_file(
            tmp_path / "updates" / f"{index}.parquet", "contribution_updates", [update]
        )
        totals_df = streaming.stream_corrected_receipts(
            spark, locations, output=str(tmp_path / "out")
        )
        assert_same_rows(totals_df, [("C2", 1, 10, 0)])


@pytest.mark.parametrize("job", ["stream_donor_totals", "stream_giving_bursts"])
def test_small_batch_rewrites_one_donor_table_partition(spark, awkward, tmp_path, job):
    feeder = StreamFeeder(spark, job, awkward, tmp_path)
    feeder.deliver(0)
    feeder.run()
    late_gift = gift(10**9, transaction_dt=datetime.date(2020, 1, 1))
    write_parquet_file(
        tmp_path / "contributions_2020" / "late.parquet",
        "contributions_2020",
        [late_gift],
    )
    files_before = set(tmp_path.glob("out/table/current/*/*.parquet"))
    feeder.run()
    files_after = set(tmp_path.glob("out/table/current/*/*.parquet"))
    assert (
        len(files_before) == len(files_after) == 8
        and len(files_after - files_before) == 1
    )


@pytest.mark.parametrize("size", [10_000, 100_000])
def test_rows_read_per_correction_batch_are_independent_of_state_size(
    spark, tmp_path, monkeypatch, size
):
    tables = write_tables(
        tmp_path, contributions_2020=[gift(sub_id) for sub_id in range(size)]
    )
    locations = TableLocations(
        tables.path, {"contribution_updates": str(tmp_path / "updates")}
    )
    write_parquet_file(tmp_path / "updates" / "0.parquet", "contribution_updates", [])
    streaming.stream_corrected_receipts(spark, locations, output=str(tmp_path / "out"))

    updates = [
        gift(sub_id, cmte_id="C2", update_id=sub_id, is_deleted=False)
        for sub_id in range(0, size, size // 5000)
    ]
    write_parquet_file(
        tmp_path / "updates" / "1.parquet", "contribution_updates", updates
    )
    progress_reports = []
    original_stop = StreamingQuery.stop
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda query: (
            progress_reports.extend(query.recentProgress),
            original_stop(query),
        ),
    )
    totals_df = streaming.stream_corrected_receipts(
        spark, locations, output=str(tmp_path / "out")
    )
    assert_same_rows(
        totals_df,
        [("C1", size - 5000, 10 * (size - 5000), 0), ("C2", 5000, 50_000, 5000)],
    )
    (progress,) = progress_reports
    (state_operator,) = progress.stateOperators
    assert progress.numInputRows == state_operator.numRowsUpdated == 5000


def test_pruning_keeps_latest_versions_and_deduplicates_hot_key(spark):
    versions_df = spark.range(90_000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, -1, id % 50000) AS row", "id AS version"
    )
    pruned_df = prune_superseded_rows(versions_df, "row", "version")
    assert pruned_df.filter("row = -1").count() == 1
    assert_same_rows(
        *(
            df.groupBy("row").max("version").groupBy().sum()
            for df in (pruned_df, versions_df)
        )
    )


@pytest.mark.parametrize("size", [20_000, 200_000])
def test_store_lookup_scans_at_most_one_page_per_key_regardless_of_size(
    spark, tmp_path, size
):
    store = AppendOnlyStore(spark, str(tmp_path), "id")
    df = spark.range(size).selectExpr("id", "int(id % 4) AS part")
    store.add(df, version=0)
    keys_df = df.filter("id < 20000 AND id % 1499 = 0")
    result_df = store.find(keys_df, before=1)
    assert sorted(result_df.collect()) == keys_df.collect()
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        scan.metrics().apply("numOutputRows").value()
        <= keys_df.count() * PARQUET_PAGE_ROWS
    )
    assert store.find(keys_df, before=0).isEmpty()
