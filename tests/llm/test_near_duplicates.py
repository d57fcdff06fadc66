import collections
import itertools
import random

import numpy as np
import pytest

from giftatlas.llm import jobs
from giftatlas.llm.batches import mix64
from giftatlas.llm.near_duplicates import (
    EMPTY_BIN,
    SimilarityConfig,
    drop_near_duplicates,
    compute_similarity_sketches,
    mark_near_duplicates,
)
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_survive,
    find_connected_components,
    generate_random_text,
    with_clashing_columns,
    replace_words,
    words_of,
)


def brute_force_clusters(texts, shingle_size, threshold_percent):
    def extract_shingles(text):
        words = words_of((text or "").encode().lower().decode())
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    similar_pairs = (
        (left_id, right_id)
        for (left_id, left), (right_id, right) in itertools.combinations(
            shingle_sets.items(), 2
        )
        if left
        and 100 * min(len(left), len(right))
        >= threshold_percent * max(len(left), len(right))
        if (100 + threshold_percent) * len(left & right)
        >= threshold_percent * (len(left) + len(right))
    )
    return {
        doc_id: (len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in find_connected_components(
            shingle_sets, similar_pairs
        ).items()
    }


def verdicts(marked_df):
    return {
        row.doc_id: (row.n_shingles, row.component_id, row.kept)
        for row in marked_df.collect()
    }


def test_sample_matches_brute_force(spark, small, sample_documents):
    assert verdicts(
        jobs.near_duplicate_groups(spark, small.path)
    ) == brute_force_clusters(sample_documents.text, 3, 85)


def test_dense_cluster_near_threshold_matches_brute_force(spark):
    """Most pairs share LSH buckets but fall below the threshold, so only later pivots find the components."""
    rng = random.Random(0)
    base_text = generate_random_text(0, 120)
    texts = [
        replace_words(base_text, rng.sample(range(120), rng.randint(2, 4)))
        for _ in range(150)
    ]
    texts += [
        replace_words(generate_random_text(1, 120), range(0, 6 * step, 6))
        for step in range(20)
    ]
    expected = brute_force_clusters(dict(enumerate(texts)), 5, 80)
    cluster_sizes = collections.Counter(root for _, root, _ in expected.values())
    assert (
        cluster_sizes[150] == 20
        and len(cluster_sizes) > 20
        and sum(size > 1 for size in cluster_sizes.values()) > 3
    )
    assert (
        verdicts(
            mark_near_duplicates(
                spark.createDataFrame(enumerate(texts), DOCUMENTS_SCHEMA)
            )
        )
        == expected
    )


def test_edge_case_rows_and_inclusive_threshold(spark):
    words = generate_random_text(2, 22).split()
    long_text = generate_random_text(3, 200_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        "oNE",
        "one two",
        "one\ttwo",
        "É",
        "é",
        "a a a",
        "a a a a a",
        "a a",
    ]
    texts += [
        " ".join(words),
        " ".join(words[:19]),
        " ".join(words[4:]),
        long_text,
        long_text + " more",
        long_text[:500_000],
    ]
    df = with_clashing_columns(
        spark.createDataFrame(enumerate(texts, -3), DOCUMENTS_SCHEMA)
    )
    marked_df = mark_near_duplicates(df, SimilarityConfig(3, 0.85))
    assert verdicts(marked_df) == brute_force_clusters(
        dict(enumerate(texts, -3)), 3, 85
    )
    assert verdicts(marked_df)[11] == (17, 10, False)
    assert_clashing_columns_survive(marked_df.drop("text").collect())


def test_keeps_one_row_per_cluster_with_large_table_plans(spark, as_if_large):
    text = generate_random_text(4, 100)
    rows = (
        [(5, text)] * 30
        + [(doc_id, text) for doc_id in range(6, 40)]
        + [(None, text), (50, text + " end")]
    )
    rows += [
        (None, generate_random_text(5, 100)),
        (5, generate_random_text(6, 100)),
        (60, None),
    ]
    deduplicated_rows = drop_near_duplicates(
        with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    ).collect()
    assert collections.Counter(
        row[:2] for row in deduplicated_rows
    ) == collections.Counter([(5, text), *rows[-3:]])


def test_empty_table(spark):
    assert mark_near_duplicates(spark.createDataFrame([], DOCUMENTS_SCHEMA)).isEmpty()


@pytest.mark.parametrize("size", [4, 60, 3000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    n_pairs, shift = 100, size // 4
    elements = (
        np.arange(size)
        + np.arange(2 * n_pairs)[:, None] % 2 * shift
        + np.arange(2 * n_pairs)[:, None] // 2 * 10_000
    )
    set_ids = np.repeat(np.arange(2 * n_pairs), size)
    sketches = compute_similarity_sketches(
        mix64(elements.ravel().astype(np.uint64)), set_ids, 2 * n_pairs, 256
    )
    assert (sketches != EMPTY_BIN).all()
    jaccard_estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.6, abs=0.01)
    assert np.abs(jaccard_estimates - 0.6).max() < 0.12
