"""Spatial joins on planar geometries, which Spark does not provide natively.

Both inputs are DataFrames with ``id`` and ``shape`` columns. A shape is an array of polygons, each an array of closed
rings (exterior first, then holes) of ``[x, y]`` vertices. The joins filter and refine candidates in three steps:

1. Polygons are assigned to grid cells by bounding box and equi-joined on the cell. Indexing polygons rather than
   whole shapes prevents a distant polygon, such as an island, from inflating its shape's bounding box.
2. For each candidate pair ``a`` and ``b`` with overlapping boxes, the edges of ``a`` relevant to ``b`` are exploded.
3. Those edges are tested against the edges of ``b``, and the results are aggregated per pair.

Steps 2 and 3 are pipelined in generated code, so the exploded edges are never materialized or shuffled.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from giftatlas.tuning import SHUFFLE_PARTITIONS, SMALL_TABLE_BYTES

EDGE_FIELDS = ("ring", "step", "x1", "y1", "x2", "y2")
BYTES_PER_EDGE = 64
MAX_TASKS_FOR_SMALL_MAP = 64

# Flattens the edges of all of a polygon's rings into one array.
EDGES_SQL = """flatten(transform(rings, (v, ring) -> transform(slice(v, 2, size(v)), (next, step) ->
    struct(ring AS ring, step AS step, v[step][0] AS x1, v[step][1] AS y1, next[0] AS x2, next[1] AS y2))))"""

BOUNDING_BOX_SQL = """struct(
    array_min(rings[0])[0] AS west, array_min(transform(rings[0], vertex -> vertex[1])) AS south,
    array_max(rings[0])[0] AS east, array_max(transform(rings[0], vertex -> vertex[1])) AS north,
    rings[0][0][0] AS x0, rings[0][0][1] AS y0)"""


def _explode_polygons(shapes: DataFrame) -> DataFrame:
    """Return one row per polygon, with its bounding box and first vertex. Null and empty shapes are dropped.

    Here and below, exploding a single-element array makes Spark evaluate an expression once instead of inlining it
    into every downstream filter.
    """
    polygons = shapes.selectExpr("id", "posexplode(shape) AS (part, rings)").filter(
        "size(get(rings, 0)) > 1"
    )
    return polygons.selectExpr("*", f"inline(array({BOUNDING_BOX_SQL}))")


def _compute_grid_stats(left: DataFrame, right: DataFrame) -> Row:
    """Return the grid ``cell`` size, plus the left side's vertex count (``vertices``) and overall bounding box.

    The cell size is the larger of the two sides' root mean square polygon extents. Polygons on either side therefore
    cover a few cells each on average, regardless of the coordinate unit or size distribution.
    """
    squared_extent = "pow(greatest(east - west, north - south), 2)"
    combined = left.selectExpr(
        "rings", "west", "south", "east", "north", f"{squared_extent} AS left_extent"
    ).unionByName(
        right.selectExpr(f"{squared_extent} AS right_extent"), allowMissingColumns=True
    )
    stats = combined.selectExpr(
        "nullif(sqrt(greatest(avg(left_extent), avg(right_extent))), 0) AS cell",
        "sum(array_size(flatten(rings))) AS vertices",
        "min(west) AS west",
        "min(south) AS south",
        "max(east) AS east",
        "max(north) AS north",
    )
    return stats.fillna(1).first()


def _join_bounding_boxes(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the polygon pairs (``a_*``, ``b_*``) whose bounding boxes intersect.

    To avoid duplicates, a pair is emitted only in the cell containing the southwest corner of the boxes' overlap.
    """
    cell_size, num_vertices, west, south, east, north = _compute_grid_stats(left, right)

    def explode_cells(polygons: DataFrame, side: str) -> DataFrame:
        return polygons.selectExpr(
            *(f"{name} AS {side}_{name}" for name in polygons.columns),
            f"explode(array({EDGES_SQL})) AS {side}_edges",
            f"explode(sequence(floor(west / {cell_size}D), floor(east / {cell_size}D))) AS cell_x",
            f"explode(sequence(floor(south / {cell_size}D), floor(north / {cell_size}D))) AS cell_y",
        )

    spark = left.sparkSession
    right_in_bounds = right.filter(
        f"east >= {west}D AND west <= {east}D AND north >= {south}D AND south <= {north}D"
    )
    if num_vertices * BYTES_PER_EDGE <= SMALL_TABLE_BYTES.value(spark):
        # Edge tests, not data volume, dominate the cost, so repartition the right side regardless of its size.
        repartitioned = right_in_bounds.repartition(
            min(SHUFFLE_PARTITIONS.value(spark), MAX_TASKS_FOR_SMALL_MAP), "id"
        )
        a = broadcast(explode_cells(left, "a"))
        b = explode_cells(repartitioned, "b")
    else:
        a = explode_cells(left, "a").hint("merge")
        b = explode_cells(right_in_bounds, "b")
    return a.join(b, ["cell_x", "cell_y"]).filter(
        f"""a_west <= b_east AND b_west <= a_east AND a_south <= b_north AND b_south <= a_north
        AND cell_x = floor(greatest(a_west, b_west) / {cell_size}D)
        AND cell_y = floor(greatest(a_south, b_south) / {cell_size}D)"""
    )


def _explode_edges(pairs: DataFrame, side: str) -> DataFrame:
    fields = ", ".join(f"{side}_{field}" for field in EDGE_FIELDS)
    return pairs.selectExpr("*", f"inline({side}_edges) AS ({fields})")


def _orientation_sql(edge: str, x: str, y: str) -> str:
    """Build the orientation test: 1 if the point is left of the edge, -1 if right, 0 if collinear.

    It avoids division, so shared vertices give exactly 0.
    """
    return f"signum(({edge}_x2 - {edge}_x1) * ({y} - {edge}_y1) - ({edge}_y2 - {edge}_y1) * ({x} - {edge}_x1))"


def _overlaps_range_sql(edge: str, axis: str, low: str, high: str) -> str:
    """Build a predicate for whether the edge overlaps the range ``[low, high]`` along ``axis``."""
    endpoints = f"{edge}_{axis}1, {edge}_{axis}2"
    return f"greatest({endpoints}) >= {low} AND least({endpoints}) <= {high}"


def _straddles_sql(edge: str, other: str) -> str:
    """Build a predicate for whether ``edge`` crosses or touches the line through ``other``."""
    return f"{_orientation_sql(other, f'{edge}_x1', f'{edge}_y1')} * {_orientation_sql(other, f'{edge}_x2', f'{edge}_y2')} <= 0"


def _crosses_ray_sql(edge: str, polygon: str) -> str:
    """Build a predicate for whether ``edge`` crosses the ray cast east from the first vertex of ``polygon``."""
    x, y = f"{polygon}_x0", f"{polygon}_y0"
    return f"({edge}_y1 > {y}) != ({edge}_y2 > {y}) AND {_orientation_sql(edge, x, y)} = signum({edge}_y2 - {edge}_y1)"


def _find_intersecting_ids(pairs: DataFrame) -> DataFrame:
    """Return the distinct id pairs of intersecting polygons.

    Two polygons intersect if any of their edges do, or if one contains the other. Containment is tested by ray casting:
    a ray from the inner polygon's first vertex crosses the outer polygon's rings an odd number of times. Each ray's
    crossings are counted only on its own polygon's first edge, so one pass over the edge pairs covers all three tests.
    """
    a_first_edge = "a_ring = 0 AND a_step = 0"
    b_first_edge = "b_ring = 0 AND b_step = 0"
    overlaps_b_bbox = f"{_overlaps_range_sql('a', 'x', 'b_west', 'b_east')} AND {_overlaps_range_sql('a', 'y', 'b_south', 'b_north')}"
    edges_intersect = " AND ".join(
        [
            _overlaps_range_sql("a", "x", "least(b_x1, b_x2)", "greatest(b_x1, b_x2)"),
            _overlaps_range_sql("a", "y", "least(b_y1, b_y2)", "greatest(b_y1, b_y2)"),
            _straddles_sql("a", "b"),
            _straddles_sql("b", "a"),
        ]
    )
    a_edges = _explode_edges(pairs, "a").filter(
        f"({overlaps_b_bbox}) OR ({_crosses_ray_sql('a', 'b')}) OR ({a_first_edge})"
    )
    return (
        _explode_edges(a_edges, "b")
        .selectExpr(
            "*",
            f"{edges_intersect} AS touch",
            f"{a_first_edge} AND {_crosses_ray_sql('b', 'a')} AS a_ray",
            f"{b_first_edge} AND {_crosses_ray_sql('a', 'b')} AS b_ray",
        )
        .filter("touch OR a_ray OR b_ray")
        .groupBy("a_id", "a_part", "b_id", "b_part")
        .agg(
            expr(
                "bool_or(touch) OR bit_xor(int(a_ray)) = 1 OR bit_xor(int(b_ray)) = 1"
            ).alias("meet")
        )
        .filter("meet")
        .selectExpr("a_id AS left_id", "b_id AS right_id")
        .distinct()
    )


def spatial_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``left_id`` and ``right_id`` for each pair of intersecting shapes, including boundaries and excluding holes.

    The join is faster with the larger shapes on the left.
    """
    return _find_intersecting_ids(
        _join_bounding_boxes(_explode_polygons(left), _explode_polygons(right))
    )


def spatial_self_join(shapes: DataFrame) -> DataFrame:
    """Return each pair of distinct intersecting shapes once, with ``left_id`` less than ``right_id``."""
    polygons = _explode_polygons(shapes)
    return _find_intersecting_ids(
        _join_bounding_boxes(polygons, polygons).filter("a_id < b_id")
    )


def _explode_polygons_with_area(shapes: DataFrame) -> DataFrame:
    """Return polygons with their ``area`` and per-ring ``signs`` (1 if the interior is left of the ring's edges)."""
    signed_areas = """transform(rings, v -> aggregate(
        transform(slice(v, 2, size(v)), (next, step) -> (v[step][0] - next[0]) * (v[step][1] + next[1] - 2 * south)),
        0D, (area, strip) -> area + strip / 2))"""
    return (
        _explode_polygons(shapes)
        .selectExpr("*", f"{signed_areas} AS ring_areas")
        .selectExpr(
            "* EXCEPT (ring_areas)",
            "transform(ring_areas, (area, ring) -> signum(area) * if(ring = 0, 1, -1)) AS signs",
            "aggregate(ring_areas, 2 * abs(ring_areas[0]), (rest, area) -> rest - abs(area)) AS area",
        )
    )


def _compute_intersection_areas(pairs: DataFrame) -> DataFrame:
    """Compute the exact intersection area of each pair of shapes as a sum over their edge pairs.

    On a vertical line each shape is a set of intervals, and the overlap of two sets is ``-1/2`` times the sum of
    ``s * t * |y - z|`` over their endpoints ``y`` and ``z``, where ``s`` and ``t`` are 1 at a lower endpoint and -1 at
    an upper one. Integrating along x gives the signed area between each pair of edges with overlapping x ranges. No
    polygon clipping is involved, so shared boundaries need no special handling.
    """

    def y_gap_sql(x: str) -> str:
        return " - ".join(
            f"({side}_y1 + try_divide(({x} - {side}_x1) * ({side}_y2 - {side}_y1), {side}_x2 - {side}_x1))"
            for side in "ab"
        )

    mean_gap = "if(gap1 * gap2 >= 0, abs(gap1 + gap2), (gap1 * gap1 + gap2 * gap2) / abs(gap1 - gap2)) / 2"
    a_edges = _explode_edges(pairs, "a").filter(
        _overlaps_range_sql("a", "x", "b_west", "b_east")
    )
    return (
        _explode_edges(a_edges, "b")
        .selectExpr(
            "*",
            "greatest(least(a_x1, a_x2), least(b_x1, b_x2)) AS low",
            "least(greatest(a_x1, a_x2), greatest(b_x1, b_x2)) AS high",
        )
        .filter("low < high")
        .selectExpr(
            "a_id AS left_id",
            "b_id AS right_id",
            "signum(a_x2 - a_x1) * a_signs[a_ring] * signum(b_x2 - b_x1) * b_signs[b_ring] * (high - low) AS width",
            f"{y_gap_sql('low')} AS gap1",
            f"{y_gap_sql('high')} AS gap2",
        )
        .groupBy("left_id", "right_id")
        .agg(expr(f"-sum(width * {mean_gap}) / 2").alias("shared_area"))
    )


def compute_area_shares(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the ``spatial_join`` pairs with ``area_share``, the fraction of the right shape covered by the left."""
    right_polygons = _explode_polygons_with_area(right)
    pairs = _join_bounding_boxes(_explode_polygons_with_area(left), right_polygons)
    right_areas = right_polygons.groupBy(col("id").alias("right_id")).agg(
        F.sum("area").alias("area")
    )
    # Round to nine decimal places to remove floating-point noise, so shapes that only touch get exactly 0.
    area_share = "least(greatest(round(try_divide(shared_area, area), 9), 0D), 1D)"
    return (
        _find_intersecting_ids(pairs)
        .join(_compute_intersection_areas(pairs), ["left_id", "right_id"], "left")
        .join(right_areas, "right_id")
        .selectExpr("left_id", "right_id", f"{area_share} AS area_share")
    )
