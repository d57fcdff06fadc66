"""Find near-duplicate embeddings with the epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, SIGMOD 2001).

Unit vectors with a cosine similarity of at least ``t`` lie within ``epsilon = sqrt(2 - 2 t)`` of each other, and so do
their projections onto the top principal components. Sorting the vectors by cell in a grid of that width gives a
sequence whose intervals have tight bounding boxes. Two intervals are joined by recursively joining their subintervals,
pruning pairs whose boxes are more than epsilon apart. Spark runs the recursion down to block level, and each task
continues it locally within one pair of blocks.

The join is exact, but pruning depends on the data: vectors that vary along a few axes prune well, while for vectors
spread uniformly over many dimensions no block pairs are pruned and the cost is quadratic.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from giftatlas.llm.batches import matrix_to_list_array
from giftatlas.llm.linking import with_canonical_ids
from giftatlas.llm.rows import fingerprint, pack_columns, unpack_columns
from giftatlas.operators.components import connected_components
from giftatlas.operators.joins import broadcast_if_small, skew_safe_join
from giftatlas.operators.ordered import with_global_row_number
from giftatlas.operators.skew import coalesce_if_small
from giftatlas.sources.workspace import materialize, release
from giftatlas.tuning import SHUFFLE_PARTITIONS

PARTS_PER_INTERVAL = 16
LEAF_ROWS = 512

# Tolerance well above the rounding error of the float32 prefilter and of the bounding-box distances.
ROUNDING_MARGIN = 1e-3


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and a float64 matrix per vector length, scaled by powers of two so squares cannot overflow."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = (
            vectors.take(rows).flatten().to_numpy().astype(float).reshape(-1, length)
        )
        yield rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build_pca_projection(sample: pa.ListArray, axes: int) -> Column:
    """Project the L2-normalized ``vector`` column onto the sample's top principal components.

    PCA is fitted on the sample's most common vector length. Vectors of any other length map to the origin.
    """
    train = _l2_normalize(
        max(
            (matrix for _, matrix in _group_by_dimension(sample)),
            key=len,
            default=np.ones((1, 1)),
        )
    )
    components = np.linalg.svd(train - train.mean(axis=0), full_matrices=False)[2][
        :axes
    ].T

    def project(vectors: pa.Array) -> pa.Array:
        points = np.zeros((len(vectors), components.shape[1]))
        for rows, matrix in _group_by_dimension(vectors):
            if matrix.shape[1] == len(components):
                points[rows] = _l2_normalize(matrix) @ components
        return matrix_to_list_array(points)

    return arrow_udf(project, "array<double>")("vector")


def find_candidate_block_pairs(
    points_df: DataFrame, num_blocks: int, epsilon: float
) -> DataFrame:
    """Find block pairs ``a <= b`` that may contain points within ``epsilon``, given ``block`` and ``point`` columns."""
    bound_aggs = [F.min("low").alias("low"), F.max("high").alias("high")]
    extents_df = points_df.select(
        "block", posexplode("point").alias("axis", "low")
    ).withColumn("high", col("low"))
    extents_df = materialize(
        extents_df.groupBy("block", "axis").agg(*bound_aggs), "extents"
    )

    def axis_gap(left: Column, right: Column) -> Column:
        return greatest(
            left["low"] - right["high"], right["low"] - left["high"], lit(0.0)
        )

    distance = sqrt(
        aggregate(
            zip_with("box_a", "box_b", axis_gap),
            lit(0.0),
            lambda acc, gap: acc + gap * gap,
        )
    )
    pairs_df = points_df.sparkSession.range(1).selectExpr("id AS a", "id AS b")
    for level in reversed(range(int(math.log(num_blocks, PARTS_PER_INTERVAL)) + 1)):
        interval = expr(f"div(block, {PARTS_PER_INTERVAL**level})").alias("interval")
        grouped_extents = coalesce_if_small(extents_df).groupBy(interval, "axis")
        bounding_box = sort_array(collect_list(struct("axis", "low", "high")))
        boxes_df = (
            grouped_extents.agg(*bound_aggs).groupBy("interval").agg(bounding_box)
        )
        children_df = pairs_df
        for side in "ab":
            start = col(side) * PARTS_PER_INTERVAL
            children_df = children_df.withColumn(
                side, explode(sequence(start, start + PARTS_PER_INTERVAL - 1))
            )
            children_df = children_df.join(
                broadcast_if_small(boxes_df.toDF(side, f"box_{side}")), side
            )
        candidates_df = children_df.filter("a <= b").filter(distance <= epsilon)
        parents_df = pairs_df
        pairs_df = materialize(candidates_df.select("a", "b"), "intervals")
        release(parents_df)
    release(extents_df)
    return pairs_df


def _iter_candidate_leaf_pairs(
    points: np.ndarray, left: np.ndarray, right: np.ndarray, epsilon: float
) -> Iterator[tuple]:
    """Bisect two row ranges, yielding leaf pairs that may contain a match whose ``left`` row comes first."""
    if not len(left) or not len(right) or left[0] >= right[-1]:
        return
    gaps = np.maximum(
        points[left].min(0) - points[right].max(0),
        points[right].min(0) - points[left].max(0),
    )
    if np.linalg.norm(gaps.clip(0)) > epsilon:
        return
    if max(len(left), len(right)) <= LEAF_ROWS:
        yield left, right
    elif len(left) >= len(right):
        for half in np.array_split(left, 2):
            yield from _iter_candidate_leaf_pairs(points, half, right, epsilon)
    else:
        for half in np.array_split(right, 2):
            yield from _iter_candidate_leaf_pairs(points, left, half, epsilon)


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each pair of rows in place, using the lowest row index as the root."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _join_blocks(tile: pa.Table, threshold: float, epsilon: float) -> pa.Table:
    """Join two blocks, returning each matched ``node``, its match count (``links``) and local component ``root``."""
    tile = tile.sort_by("node")
    nodes, copies, block_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    points = tile["point"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))

    for rows, matrix in _group_by_dimension(tile["vector"].combine_chunks()):
        norms = np.linalg.norm(matrix, axis=1)
        unit_f32 = _l2_normalize(matrix).astype(np.float32)
        side_indices = (
            np.flatnonzero(block_ids[rows] == tile[side][0].as_py()) for side in "ab"
        )
        for left, right in _iter_candidate_leaf_pairs(
            points[rows], *side_indices, epsilon
        ):
            is_candidate = (
                unit_f32[left] @ unit_f32[right].T >= threshold - ROUNDING_MARGIN
            )
            if is_candidate.any():
                left, right = (
                    left[is_candidate.any(axis=1)],
                    right[is_candidate.any(axis=0)],
                )
                cosines = (
                    matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
                )
                is_match, left, right = (
                    (cosines >= threshold) & (left[:, None] < right),
                    rows[left],
                    rows[right],
                )
                link_counts[left] += is_match @ copies[right]
                link_counts[right] += copies[left] @ is_match
                _union_pairs(
                    roots,
                    *(
                        side_rows[idx]
                        for side_rows, idx in zip((left, right), is_match.nonzero())
                    ),
                )
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def _cluster_embeddings(
    df: DataFrame, threshold: float, axes: int, max_examples: int, block_rows: int
) -> DataFrame:
    """Compute ``n_links`` and ``leader`` per ``content`` hash, given ``id``, ``content`` and a valid ``vector``."""
    aggs = F.min("id").alias("first"), F.count("*").alias("copies")
    distinct_df = materialize(df.groupBy("content", "vector").agg(*aggs), "vectors")
    count = max(distinct_df.count(), 1)
    epsilon = math.sqrt(2 - 2 * threshold) + ROUNDING_MARGIN
    sample = (
        distinct_df.filter(pmod("content.high", lit(count)) < max_examples)
        .select("vector")
        .limit(max_examples)
    )
    pca_df = distinct_df.withColumn(
        "point",
        _build_pca_projection(sample.toArrow()["vector"].combine_chunks(), axes),
    )

    grid_cell = transform("point", lambda coordinate: floor(coordinate / epsilon))
    ordered_df = with_global_row_number(pca_df, [grid_cell, "point", "content"], "node")
    ordered_df = ordered_df.withColumn("block", expr(f"div(node - 1, {block_rows})"))
    release(distinct_df)

    pairs_df = find_candidate_block_pairs(
        ordered_df, math.ceil(count / block_rows), epsilon
    )
    tiles_df = pairs_df.withColumn("block", explode(array_distinct(array("a", "b"))))
    matches_df = materialize(
        ordered_df.select("block", "node", "copies", "point", "vector")
        .join(broadcast_if_small(tiles_df), "block")
        .repartition(SHUFFLE_PARTITIONS.value(df.sparkSession), "a", "b")
        .groupBy("a", "b")
        .applyInArrow(
            lambda tile: _join_blocks(tile, threshold, epsilon),
            "node long, links long, root long",
        ),
        "links",
    )
    components_df = connected_components(
        matches_df.filter("node != root").select("node", "root").distinct()
    )
    degrees_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = (
        with_canonical_ids(ordered_df, components_df)
        .join(degrees_df, "node", "left")
        .fillna(0, ["links"])
    )
    clusters_df = materialize(
        nodes_df.selectExpr("content", "links + copies - 1 AS n_links", "leader"),
        "verdicts",
    )
    release(pairs_df, matches_df, components_df)
    return clusters_df


def mark_duplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    axes: int = 8,
    max_examples: int = 4096,
    block_rows: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (lowest id in the connected component) and ``kept`` (the row has that id).

    Two rows are linked if their cosine similarity, in double precision, is at least ``threshold``. The grid has
    ``axes`` dimensions fitted on at most ``max_examples`` vectors, and a task holds two blocks of ``block_rows`` rows;
    these settings affect only performance. Exact duplicates are collapsed before the join, and matching pairs are
    never materialized outside a task.

    Vectors that are null, empty, all zero, or contain a null or non-finite value are never linked, nor are vectors of
    different lengths. Duplicate rows are linked to each other and get identical results. ``component_id`` is null only
    if every id in the component is null. Empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"threshold must be a cosine, got {threshold}")
    vector = col(vector_column)
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    df = pack_columns(
        embeddings,
        id=col(id_column),
        content=when(is_valid, fingerprint(vector)),
        vector=vector,
    )

    clusters_df = _cluster_embeddings(
        df.filter("content IS NOT NULL").drop("row"),
        threshold,
        axes,
        max_examples,
        block_rows,
    )
    canonical_id = coalesce("leader", "id")
    return unpack_columns(
        skew_safe_join(df.drop("vector"), clusters_df, "content", "left"),
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": canonical_id,
            "kept": canonical_id.eqNullSafe(col("id")),
        },
    )
