import collections
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from giftatlas.llm import jobs
from giftatlas.llm.sharding import ShardingConfig, fisher_yates
from giftatlas.tuning import SHUFFLE_PARTITIONS, overridden
from tests.helpers import get_physical_plan, written_plans
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_survive,
    assert_no_python_udfs,
    with_clashing_columns,
)


def fisher_yates_shuffle(items, hashes):
    """Reference implementation of the Fisher-Yates shuffle using sequential swaps."""
    items = list(items)
    for step in range(len(items)):
        swap_index = hashes[step] % (step + 1)
        items[step], items[swap_index] = items[swap_index], items[step]
    return items


def build_step_hashes(key, count):
    return transform(sequence(lit(0), count - 1), lambda step: xxhash64(key, step))


def assert_even_and_gapless(rows, num_shards):
    slots_by_shard = collections.defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    shard_sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(shard_sizes) - min(shard_sizes) <= 1


def test_fisher_yates_positions_match_sequential_swaps(spark):
    counts_df = spark.range(3000).selectExpr(
        "id", "if(id = 0, 30000, int(id % 70) + 1) AS count"
    )
    key, count = col("id"), col("count")
    for positions, hashes in counts_df.select(
        fisher_yates(count, key), build_step_hashes(key, count)
    ).collect():
        assert sorted(
            range(len(positions)), key=positions.__getitem__
        ) == fisher_yates_shuffle(range(len(hashes)), hashes)
        assert sorted(positions) == list(range(len(hashes)))


def test_bucket_permutations_are_uniformly_distributed(spark):
    permutation_counts = (
        spark.range(24_000).groupBy(fisher_yates(lit(4), col("id"))).count().collect()
    )
    # Chi-squared test: with 23 degrees of freedom, a statistic of 50 corresponds to p of about 0.001.
    assert (
        len(permutation_counts) == 24
        and sum((count - 1000) ** 2 / 1000 for _, count in permutation_counts) < 50
    )


@pytest.mark.parametrize(
    "limit, buckets", [({"bucket_rows": 100}, 10), ({"bucket_bytes": 4000}, 3)]
)
def test_order_matches_hash_bucketing_then_fisher_yates_per_bucket(
    spark, limit, buckets
):
    documents_df = spark.range(1000).selectExpr("id AS doc_id", "'same' AS text")
    hashed_df = documents_df.select("doc_id", xxhash64(lit(5), "doc_id").alias("lot"))
    bucketed = hashed_df.groupBy(pmod("lot", lit(buckets)).alias("bucket"))
    bucketed = bucketed.agg(
        sort_array(collect_list(struct("lot", "doc_id")))["doc_id"].alias("ids")
    ).sort("bucket")
    ids_and_hashes = bucketed.select(
        "ids", build_step_hashes(struct(lit(5), "bucket"), size("ids"))
    ).collect()

    rows = (
        ShardingConfig(7, seed=5, min_buckets=1, **limit)
        .shuffle(documents_df)
        .collect()
    )
    assert [row.doc_id for row in rows] == [
        doc_id
        for ids, hashes in ids_and_hashes
        for doc_id in fisher_yates_shuffle(ids, hashes)
    ]
    assert rows == sorted(rows, key=lambda row: (row.shard, row.slot))
    assert_even_and_gapless(rows, 7)


def test_writes_all_sample_documents_in_slot_order(
    spark, small, sample_documents, tmp_path
):
    with written_plans() as plans:
        result_df = jobs.shuffled_shards(spark, small.path, output=str(tmp_path))
    assert_no_python_udfs([*plans, get_physical_plan(result_df)])
    rows = result_df.collect()
    encoded = sample_documents.text.map(str.encode)
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in encoded.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert_even_and_gapless(rows, 24)

    for shard in range(24):
        files = sorted(tmp_path.glob(f"current/shard={shard}/*.parquet"))
        written_rows = [
            row
            for file in files
            for row in pq.read_table(file, partitioning=None).to_pylist()
        ]
        assert [row["slot"] for row in written_rows] == list(range(len(written_rows)))
        assert all(
            row["text"] == sample_documents.text[row["doc_id"]] for row in written_rows
        )
    positions = result_df.toPandas()
    assert (
        abs(positions.doc_id.corr(positions.shard)) < 0.1
        and abs(positions.doc_id.corr(positions.slot)) < 0.1
    )


def test_records_pass_through_a_single_exchange(spark, small, as_if_large):
    plan = get_physical_plan(
        ShardingConfig(24).shuffle(
            spark.read.parquet(f"{small.path}/documents.parquet")
        )
    )
    assert plan[: plan.index("documents.parquet")].count("Exchange") == 1


def test_order_depends_on_seed_but_not_on_partitioning(spark):
    documents_df = spark.range(500).selectExpr(
        "id % 400 AS doc_id", "string(id) AS text"
    )
    baseline = ShardingConfig(3).shuffle(documents_df).collect()
    with overridden(spark, {SHUFFLE_PARTITIONS.name: 3}):
        assert (
            ShardingConfig(3).shuffle(documents_df.repartition(5, "text")).collect()
            == baseline
        )
    assert (
        sum(
            row == baseline_row
            for row, baseline_row in zip(
                ShardingConfig(3, seed=1).shuffle(documents_df).collect(), baseline
            )
        )
        < 10
    )


def test_large_table_plans_handle_edge_case_rows_and_many_duplicates(
    spark, as_if_large, tmp_path
):
    input_rows = [
        (None, None),
        (None, "a"),
        (1, ""),
        (2, "é" * 3_000_000),
        (3, "one"),
        (3, "other"),
        *[(4, "copy")] * 200,
    ]
    df = with_clashing_columns(
        spark.createDataFrame(input_rows, DOCUMENTS_SCHEMA)
    ).selectExpr("*", "'x' AS shard", "1 AS task")
    rows = ShardingConfig(5).write(df, str(tmp_path)).collect()
    assert collections.Counter(
        (row.doc_id, row.text) for row in rows
    ) == collections.Counter(input_rows)
    assert_even_and_gapless(rows, 5)
    assert_clashing_columns_survive(rows)
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("current/*/*.parquet")
        )
        < 40
    )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    tokens_df = spark.range(count).selectExpr("id", "array(1, 2) AS ids")
    rows = (
        ShardingConfig(24)
        .write(tokens_df, str(tmp_path), id_column="id", size=4 * size("ids"))
        .collect()
    )
    assert len(rows) == count
    assert_even_and_gapless(rows, 24)
