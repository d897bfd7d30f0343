"""Clip Voronoi cells to a boundary."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tripmesh.functions import rings
from tripmesh.functions.sql import evaluate_once, extend, literal, summarize
from tripmesh.kernels import arrays
from tripmesh.kernels.clipping import MIN_PIECE_AREA, clip_cell
from tripmesh.operators.box_join import box_join
from tripmesh.operators.grid import EDGE_BOX, explode_ring_edges
from tripmesh.operators.zone_geometry import BOUNDARY_LAYER
from tripmesh.operators.zone_index import ZoneIndex
from tripmesh.schemas import GEOMETRY, with_srid
from tripmesh.session import materialize, get_parallelism, run_concurrently
from tripmesh.voronoi.cells import POINT_TOLERANCE


def clip_cells(diagram: DataFrame, boundary: DataFrame) -> DataFrame:
    """Return the `site_id`, `legs` and clipped `geometry` of every cell that overlaps a single-record boundary layer.

    Most cells touch no boundary edge, and are kept or dropped whole depending on whether their site is inside.
    Shells are oriented counter-clockwise and holes clockwise.
    """
    spark = diagram.sparkSession
    index, edges_by_cell = run_concurrently(
        spark,
        lambda: ZoneIndex.build(boundary),
        lambda: materialize(_find_boundary_edges_by_cell(diagram, boundary)),
    )
    cells = extend(
        index.locate(diagram, "x", "y", literal(BOUNDARY_LAYER), "around"),
        site_inside="size(around) > 0",
    )

    corners = "transform(filter(ridges, r -> r.x1 != r.x2 OR r.y1 != r.y2), r -> named_struct('x', r.x1, 'y', r.y1))"
    interior = extend(
        cells.join(edges_by_cell, "site_id", "left_anti").filter("site_inside"),
        corners=evaluate_once(corners),
    )
    unclipped = interior.filter(
        f"{rings.signed_area('corners')} > {literal(MIN_PIECE_AREA)}"
    ).selectExpr(
        "site_id",
        "legs",
        "array(array(concat(corners, slice(corners, 1, 1)))) AS geometry",
    )
    boundary_cells = cells.join(edges_by_cell, "site_id").repartition(
        get_parallelism(spark), "x", "y"
    )
    clipped = boundary_cells.mapInArrow(
        _clip_batches, f"site_id bigint, legs bigint, geometry {GEOMETRY}"
    )
    return with_srid(unclipped.unionByName(clipped.filter("size(geometry) > 0")))


def measure_cells(cells: DataFrame) -> DataFrame:
    """Compute the area and area centroid of each clipped cell."""
    moments = extend(cells, moments=rings.ring_moments("geometry")).selectExpr(
        "site_id",
        "legs",
        *(
            f"{rings.array_sum(f'moments.{name}')} AS {name}"
            for name in ("area", "x", "y")
        ),
    )
    return moments.selectExpr(
        "site_id", "legs", "area", "x / area AS centroid_x", "y / area AS centroid_y"
    )


def extract_cell_outlines(cells: DataFrame) -> DataFrame:
    """Return one row per point of the exterior ring of each piece of the clipped cells.

    Rings start at their westernmost point, the southernmost on ties, and a cell's pieces are sorted the same way.
    """
    tolerance = literal(POINT_TOLERANCE)
    distinct_points = f"filter(slice(p[0], 2, size(p[0])), (q, i) -> hypot(q.x - p[0][i].x, q.y - p[0][i].y) > {tolerance})"
    with_min_x = "points -> named_struct('points', points, 'west', array_min(points.x))"
    shells = extend(
        cells,
        shells=f"transform(transform(geometry, p -> {distinct_points}), {with_min_x})",
    )
    candidate = (
        f"IF(q.x <= s.west + {tolerance}, named_struct('y', q.y, 'at', at), NULL)"
    )
    start = f"array_min(transform(s.points, (q, at) -> {candidate}))"
    rotated = f"transform(shells, s -> slice(concat(s.points, s.points), {start}.at + 1, size(s.points) + 1))"
    comparator = f"int(signum(IF(abs(a[0].x - b[0].x) > {tolerance}, a[0].x - b[0].x, a[0].y - b[0].y)))"
    pieces = shells.selectExpr(
        "site_id",
        f"posexplode(array_sort({rotated}, (a, b) -> {comparator})) AS (piece_at, ring)",
    )
    points = pieces.selectExpr(
        "site_id", "piece_at + 1 AS piece_no", "posexplode(ring) AS (point_at, point)"
    )
    return points.selectExpr(
        "site_id", "piece_no", "point_at + 1 AS point_no", "point.*"
    )


def _find_boundary_edges_by_cell(diagram: DataFrame, boundary: DataFrame) -> DataFrame:
    """Collect the boundary `edges` that may intersect each cell, oriented with the boundary's interior on their left."""
    edges = explode_ring_edges(
        boundary.selectExpr(f"explode({rings.oriented_rings('geometry')}) AS ring"), []
    )
    candidates = box_join(diagram, _cell_bbox_sql(), edges, EDGE_BOX)

    def outside_ridge_sql(end: int) -> str:
        return f"hypot(x{end} - x, y{end} - y) > hypot(x{end} - r.x, y{end} - r.y) + {literal(POINT_TOLERANCE)}"

    touching = candidates.filter(
        f"NOT exists(ridges, r -> {outside_ridge_sql(1)} AND {outside_ridge_sql(2)})"
    )
    return summarize(
        touching, ["site_id"], edges="collect_list(struct(x1, y1, x2, y2))"
    )


def _cell_bbox_sql() -> list[str]:
    """Return SQL for a cell's bounding box (west, south, east, north), unbounded where a ridge extends to infinity."""
    direction = {"x": "(y - r.y)", "y": "(r.x - x)"}
    bounds = []
    for agg, sign in (("min", "-"), ("max", "+")):
        for axis in "xy":
            outward = f"{sign}{direction[axis]}"
            is_unbounded = f"exists(ridges, r -> r.x2 IS NULL AND {outward} > 0 OR r.x1 IS NULL AND {outward} < 0)"
            finite_bound = (
                f"array_{agg}(ridges.{axis}1) {sign} {literal(POINT_TOLERANCE)}"
            )
            bounds.append(
                f"coalesce(IF({is_unbounded}, NULL, {finite_bound}), double('{sign}inf'))"
            )
    return bounds


def _clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        geometry = pa.array(
            [clip_cell(cell) for cell in batch.to_pylist()], arrays.GEOMETRY_TYPE
        )
        yield batch.select(["site_id", "legs"]).append_column("geometry", geometry)
