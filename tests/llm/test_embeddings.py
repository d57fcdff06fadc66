import math

import numpy as np
import pyarrow as pa

from giftatlas.llm import jobs
from giftatlas.llm.embeddings import (
    find_candidate_block_pairs,
    mark_duplicate_embeddings,
)
from tests.llm.texts import (
    assert_clashing_columns_survive,
    find_connected_components,
    with_clashing_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_clusters(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return {
        vec_id: (adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    }


def verdicts(marked_df):
    return {
        row.vec_id: (row.n_links, row.component_id, row.kept)
        for row in marked_df.collect()
    }


def create_embeddings_df(spark, vectors):
    return spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    )


def test_duplicates_and_dense_clusters_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(1200, 24))
    dense_cluster = base[0] + rng.normal(0, 0.1, (600, 24))
    noisy_copies = base[:400] + rng.normal(0, 0.48, (400, 24))
    vectors = rng.permutation(
        np.concatenate([base, dense_cluster, noisy_copies, base[[1] * 100]])
    ).astype(np.float32)
    create_embeddings_df(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert verdicts(
        jobs.embedding_groups(spark, str(tmp_path))
    ) == brute_force_clusters(vectors.astype(float))


def test_small_blocks_find_all_similar_pairs(spark, as_if_large):
    vectors = np.random.default_rng(1).normal(size=(400, 6)) * [4, 3, 2, 2, 1, 1]
    assert verdicts(
        mark_duplicate_embeddings(
            create_embeddings_df(spark, vectors), axes=3, block_rows=16
        )
    ) == brute_force_clusters(vectors)


def test_distant_blocks_are_never_paired(spark):
    points_df = spark.range(1000).selectExpr(
        "div(id, 10) AS block", "array(id / 10D, 0D) AS point"
    )
    pairs = {
        tuple(row) for row in find_candidate_block_pairs(points_df, 100, 0.5).collect()
    }
    assert pairs == {
        (block, neighbor)
        for block in range(100)
        for neighbor in (block, block + 1)
        if neighbor < 100
    }


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    similar_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (None, [1.0, 1.1]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *similar_rows,
        (30, [1.0, 1.0, 0.0]),
        (31, [1.0, 1.0, 0.1]),
        (40, [-1.0, -1.0]),
    ]
    marked_df = mark_duplicate_embeddings(
        with_clashing_columns(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    )
    assert marked_df.count() == len(rows)
    assert verdicts(marked_df) == {
        vec_id: (0, vec_id, True) for vec_id in [*range(12), 40]
    } | {
        20: (3, 20, True),
        21: (3, 20, False),
        None: (3, 20, False),
        30: (1, 30, True),
        31: (1, 30, False),
    }
    assert_clashing_columns_survive(marked_df.collect())


def test_empty_table(spark):
    assert mark_duplicate_embeddings(
        spark.createDataFrame([], EMBEDDINGS_SCHEMA)
    ).isEmpty()


def test_cosine_threshold_is_inclusive(spark):
    # The second vector has norm 10, so its cosine similarity to the first is 0.9. The third is 2e-10 below that.
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [9.0 - 1e-8, -3.0, -3.0, -1.0]),
    ]
    marked_df = mark_duplicate_embeddings(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    )
    assert verdicts(marked_df) == {1: (1, 1, True), 2: (1, 1, False), 3: (0, 3, True)}
