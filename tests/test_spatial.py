import itertools
import math
import random

import pytest

from giftatlas.operators.spatial import (
    compute_area_shares,
    spatial_join,
    spatial_self_join,
)
from giftatlas.plans.geography import district_apportioned_giving, district_zip_lists
from giftatlas.sources.tables import OutputTable
from tests.helpers import assert_same_rows, box, ring, collect_rows

SQUARE = [[box(0, 0, 10, 10)]]

# Case name -> (shape, fraction of its area covered by SQUARE). The fraction is None if they do not intersect.
OVERLAP_CASES = {
    "overlap": ([[box(5, 5, 15, 15)]], 0.25),
    "same": (SQUARE, 1.0),
    "shared edge": ([[box(10, 0, 20, 10)]], 0.0),
    "shared corner": ([[box(10, 10, 20, 20)]], 0.0),
    "tip on edge": ([[ring((10, 5), (20, 0), (20, 10))]], 0.0),
    "inside": ([[box(2, 2, 3, 3)]], 1.0),
    "around": ([[box(-5, -5, 15, 15)]], 0.25),
    "ray through a vertex": (
        [[ring((-20, 0), (0, -25), (25, 0), (0, 20))]],
        100 / 1012.5,
    ),
    "crossing": ([[box(4, -5, 6, 15)]], 0.5),
    "square fills the hole": ([[box(-9, -9, 19, 19), box(0, 0, 10, 10)]], 0.0),
    "hole inside the square": ([[box(-5, -5, 15, 15), box(0, 0, 5, 10)]], 50 / 350),
    "second polygon": ([[box(50, 50, 53, 51)], [box(2, 2, 3, 3)]], 0.25),
    "only the boxes overlap": ([[ring((8, 15), (15, 8), (15, 15))]], None),
    "edges in line": ([[box(11, 0, 21, 10)]], None),
    "square lies in the hole": ([[box(-9, -9, 19, 19), box(-1, -1, 11, 11)]], None),
    "null": (None, None),
    "no polygons": ([], None),
    "no rings": ([[]], None),
    "no vertices": ([[[]]], None),
}


def create_shapes_df(spark, shapes_by_id):
    return spark.createDataFrame(
        list(shapes_by_id.items()),
        "id string, shape array<array<array<array<double>>>>",
    ).coalesce(2)


def rescale_and_reorder_rings(shape, scale):
    """Scale the shape's coordinates, reverse each ring and shift its starting vertex."""

    def transform_ring(points):
        points = [[x * scale, y * scale] for x, y in reversed(points)]
        return points[1:] + points[1:2]

    return shape and [
        [transform_ring(points) for points in polygon] for polygon in shape
    ]


@pytest.mark.parametrize("scale", [2.0**-20, 2.0**20])
def test_spatial_join_is_symmetric_and_invariant_to_scale_winding_and_start_vertex(
    spark, scale
):
    shapes_df = create_shapes_df(
        spark,
        {
            name: rescale_and_reorder_rings(shape, scale)
            for name, (shape, _) in OVERLAP_CASES.items()
        },
    )
    result_df = spatial_join(
        shapes_df,
        create_shapes_df(spark, {"square": rescale_and_reorder_rings(SQUARE, scale)}),
    )
    assert_same_rows(
        result_df,
        [
            (name, "square")
            for name, (_, share) in OVERLAP_CASES.items()
            if share is not None
        ],
    )


def test_area_shares_of_known_shapes(spark):
    shapes_df = create_shapes_df(
        spark, {name: shape for name, (shape, _) in OVERLAP_CASES.items()}
    )
    square_df = create_shapes_df(
        spark, {"square": rescale_and_reorder_rings(SQUARE, 1)}
    )
    actual = {
        name: share
        for _, name, share in collect_rows(compute_area_shares(square_df, shapes_df))
    }
    assert actual == pytest.approx(
        {
            name: share
            for name, (_, share) in OVERLAP_CASES.items()
            if share is not None
        },
        abs=1e-9,
    )


def clip_polygon(points, triangle):
    """Clip a polygon to a counterclockwise triangle using the Sutherland-Hodgman algorithm."""
    for (ax, ay), (bx, by) in zip(triangle, triangle[1:] + triangle[:1]):
        sides = [((bx - ax) * (y - ay) - (by - ay) * (x - ax), x, y) for x, y in points]
        points = []
        for (side, x, y), (next_side, next_x, next_y) in zip(
            sides, sides[1:] + sides[:1]
        ):
            if side >= 0:
                points.append((x, y))
            if side * next_side < 0:
                points.append(
                    (
                        x + (next_x - x) * side / (side - next_side),
                        y + (next_y - y) * side / (side - next_side),
                    )
                )
    return points


def area(points):
    return (
        sum(
            x * next_y - next_x * y
            for (x, y), (next_x, next_y) in zip(points, points[1:] + points[:1])
        )
        / 2
    )


def test_random_triangle_overlaps_match_pairwise_clipping(spark):
    rng = random.Random(1)
    triangles = {}
    for i in range(80):
        x, y, radius = (
            rng.uniform(-50, 50),
            rng.uniform(-50, 50),
            rng.choice([1, 10, 60]),
        )
        angles = sorted(rng.uniform(0, math.tau) for _ in range(3))
        triangles[f"{i:02}"] = [
            (x + radius * math.cos(angle), y + radius * math.sin(angle))
            for angle in angles
        ]
    triangles_df = create_shapes_df(
        spark, {name: [[ring(*points)]] for name, points in triangles.items()}
    )
    expected = {
        (a, b): area(intersection) / area(triangles[b])
        for a, b in itertools.product(triangles, repeat=2)
        if (intersection := clip_polygon(triangles[b], triangles[a]))
    }

    assert {
        (a, b): share
        for a, b, share in collect_rows(compute_area_shares(triangles_df, triangles_df))
    } == pytest.approx(expected, abs=1e-6)
    assert_same_rows(
        spatial_self_join(triangles_df), [(a, b) for a, b in expected if a < b]
    )


def test_apportioning_does_not_double_count_zip_codes(spark, small):
    result_pdf = district_apportioned_giving(spark, small.path).toPandas()
    expected_sql = """SELECT geo_id, c.zip5, coalesce(sum(amount), 0) FROM crosswalk c
        LEFT JOIN gift_rows g ON g.zip5 = c.zip5 AND cycle = 2020 GROUP BY geo_id, c.zip5"""
    assert_same_rows(
        list(zip(result_pdf.geo_id, result_pdf.zip_code, result_pdf.zip_total)),
        small.sql(expected_sql),
    )
    assert list(result_pdf.apportioned) == pytest.approx(
        list(result_pdf.zip_total.astype(float) * result_pdf.area_share)
    )
    coverage_by_zip = result_pdf.groupby("zip_code").area_share.sum()
    assert coverage_by_zip.max() == pytest.approx(1) == coverage_by_zip.median()


def test_crosswalk_is_written_to_output_table(spark, awkward, tmp_path):
    district_zip_lists(spark, awkward.path, output=str(tmp_path))
    assert_same_rows(
        OutputTable(spark, str(tmp_path)).read(), awkward.sql("FROM crosswalk")
    )
