import collections
import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import desc

from giftatlas.llm import jobs
from giftatlas.llm.mixing import (
    MixConfig,
    assign_blocks_to_shards,
    mix_sources,
    permute,
    compute_shard_ranges,
)
from tests.llm.texts import (
    assert_clashing_columns_survive,
    generate_random_text,
    with_clashing_columns,
    words_of,
)

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_until_no_target_exceeds_cap():
    sizes = {"b": 300, None: 590, "a": 110}
    assert jobs.TIERED_MIX.targets(sizes) == {"a": 220, "b": 600, None: 680}
    assert MixConfig({"a": 1, "b": 3}, scale=0.4).targets(sizes) == {
        "a": 100,
        "b": 300,
        None: 0,
    }
    assert MixConfig({"a": 1}).targets(sizes) == {"a": 220, "b": 0, None: 0}


def test_sample_is_within_half_a_document_of_each_target(
    spark, small, sample_documents
):
    result = (
        jobs.source_mix(spark, small.path)
        .toPandas()
        .set_index("doc_id")
        .join(sample_documents)
    )
    assert len(result) == len(sample_documents)
    assert (result["size"] == result.text.map(words_of).map(len)).all()
    assert (result.taken <= 2 * result["size"]).all()
    for _, source_docs in result.groupby("source"):
        assert set(source_docs.source_size) == {source_docs["size"].sum()}
        assert (
            abs(source_docs.taken.sum() - source_docs.target.max())
            <= source_docs["size"].max() / 2
        )
    assert result.groupby("source").target.max().sum() == pytest.approx(
        1.5 * result["size"].sum()
    )


def test_assigns_each_block_once_to_balanced_shards(spark):
    quotas = np.array([1000, 0, 1, 333])
    assignments = assign_blocks_to_shards(spark, quotas, 13, seed=5).collect()
    assert sorted(row[:2] for row in assignments) == [
        (index, block) for index in range(4) for block in range(quotas[index])
    ]
    assert set(collections.Counter(row.shard for row in assignments).values()) == {
        102,
        103,
    }


def test_shard_counts_have_hypergeometric_mean_and_variance():
    counts = np.array(
        [
            compute_shard_ranges(np.array([300, 700]), 5, 3, seed)[1][0]
            for seed in range(2000)
        ]
    )
    assert counts.mean() == pytest.approx(60, rel=0.01)
    assert counts.var() == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 16, 17, 1000])
def test_permute_is_a_bijection(size):
    assert sorted(
        permute(np.arange(size), np.full(size, size), np.full(size, 7))
    ) == list(range(size))


def test_shards_interleave_sources_and_are_independent_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            generate_random_text(doc_id, rng.randint(1, 9)),
            "hot" if doc_id % 5 else "rare",
        )
        for doc_id in range(3000)
    ]
    documents_df = spark.createDataFrame(rows, SOURCED_DOCUMENTS_SCHEMA)
    config = MixConfig(
        {"hot": 1, "rare": 1}, scale=0.6, block_words=5, shard_blocks=400
    )

    def collect_shards(df):
        mixed_rows = mix_sources(df, config).collect()
        return {
            shard: [row[:3] for row in shard_rows]
            for shard, shard_rows in itertools.groupby(
                mixed_rows, lambda row: row.shard
            )
        }

    shards = collect_shards(documents_df)
    assert shards == collect_shards(documents_df.orderBy(desc("doc_id")).repartition(3))
    assert len(shards) == 5
    for shard in shards.values():
        sources = [source for _, _, source in shard]
        assert sources.count("rare") / len(sources) == pytest.approx(0.5, abs=0.1)
        assert sum(
            previous != current for previous, current in itertools.pairwise(sources)
        ) > 0.35 * len(sources)
    occurrences = collections.Counter(row for shard in shards.values() for row in shard)
    assert {(row[2], occurrences[row]) for row in rows} == {
        ("hot", 0),
        ("hot", 1),
        ("rare", 1),
        ("rare", 2),
    }


def test_edge_case_rows(spark):
    non_empty_rows = [
        (None, "a b", None),
        (1, "c", ""),
        (1, "c", ""),
        (2, generate_random_text(0, 300_000), "long"),
    ]
    df = spark.createDataFrame(
        [*non_empty_rows, (3, None, ""), (4, " ", "blank")], SOURCED_DOCUMENTS_SCHEMA
    )
    config = MixConfig(lambda sources: [1] * len(sources), scale=2)
    rows = mix_sources(with_clashing_columns(df), config).collect()
    assert collections.Counter(row[:3] for row in rows) == collections.Counter(
        2 * non_empty_rows
    )
    assert_clashing_columns_survive(rows)
    assert mix_sources(df.limit(0), config).isEmpty()


def reference_tiered_targets(sizes):
    """Compute the tiered targets by iteratively capping them and redistributing the excess."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            itertools.cycle([5, 2, 1]),
        )
    )
    targets, excess = dict.fromkeys(sizes, Fraction(0)), Fraction(3, 2) * sum(
        sizes.values()
    )
    while excess:
        sources_below_cap = [
            source for source in sizes if targets[source] < 2 * sizes[source]
        ]
        for source in sources_below_cap:
            targets[source] += (
                excess * weights[source] / sum(map(weights.get, sources_below_cap))
            )
        excess = sum(max(targets[source] - 2 * sizes[source], 0) for source in sizes)
        targets = {
            source: min(target, 2 * sizes[source]) for source, target in targets.items()
        }
    return targets


def test_targets_match_iterative_redistribution():
    rng = random.Random(0)
    for _ in range(300):
        sources = rng.sample([None, "", *"abcdeZé"], rng.randint(1, 9))
        sizes = {
            source: rng.choice([0, 1, 10, 1000]) * rng.randint(1, 9)
            for source in sources
        }
        assert jobs.TIERED_MIX.targets(sizes) == reference_tiered_targets(sizes)


def test_job_returns_one_row_per_edge_case_document(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " ",
        *(generate_random_text(length, length) for length in range(1, 9)),
    ]
    input_rows = [
        (doc_id, rng.choice(texts), rng.choice([None, None, "", "a", "b"]))
        for doc_id in range(300)
    ]
    input_rows += [
        (None, "x y", "a"),
        (None, None, "silent"),
        *[input_rows[7]] * 5,
        *[(1000, "a copy", "b")] * 40,
    ]
    spark.createDataFrame(input_rows, SOURCED_DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = jobs.source_mix(spark, str(tmp_path)).collect()
    expected = [(doc_id, len(words_of(text))) for doc_id, text, _ in input_rows]
    assert collections.Counter(row[:2] for row in rows) == collections.Counter(expected)

    sizes = collections.Counter()
    source_by_key = {key: row[2] for key, row in zip(expected, input_rows)}
    for _, text, source in input_rows:
        sizes[source] += len(words_of(text))
    for source, target in reference_tiered_targets(sizes).items():
        source_rows = [row for row in rows if source_by_key[row[:2]] == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (sizes[source], float(target))
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= 4
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)


def test_exceeding_limits_raises_instead_of_overriding_config(spark):
    assert (
        MixConfig({}).block_size(10**6) == 2048
        and MixConfig({}).block_size(10**13) == 20_000
    )
    with pytest.raises(ValueError, match="block_words of at least 20000"):
        MixConfig({}, block_words=2048).block_size(10**13)
    with pytest.raises(ValueError, match="max_sources"):
        mix_sources(
            spark.createDataFrame(
                [(1, "a", "x"), (2, "b", "y")], SOURCED_DOCUMENTS_SCHEMA
            ),
            MixConfig({}, max_sources=1),
        )
