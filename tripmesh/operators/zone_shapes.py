"""Validation, reprojection, ring nesting and point counts for source polygon records with raw `rings`.

These layers can be as large as the legs table, so nothing here is broadcast.
"""

from pyspark.sql import DataFrame

from tripmesh.functions import rings
from tripmesh.functions.points import from_web_mercator
from tripmesh.functions.sql import extend, literal, summarize
from tripmesh.operators import od
from tripmesh.operators.grid import cover_with_cells, explode_edge_cells
from tripmesh.operators.lookup import salted_join
from tripmesh.schemas import WEB_MERCATOR, WGS84
from tripmesh.session import materialize, get_parallelism

RECORD_KEY = ("file_name", "record_no")

_RING_FAULT = """CASE
    WHEN rings IS NULL THEN 'null_shape'
    WHEN exists(rings, ring -> size(ring) < 4) THEN 'short_ring'
    WHEN exists(rings, ring -> ring[0] != element_at(ring, -1)) THEN 'open_ring'
    WHEN crosses_itself THEN 'self_crossing'
END"""

# Rings and cells with more edges than this are subdivided before their edges are compared pairwise.
_SMALL_RING_SIZE = 32
# Subdivisions per axis for a dense cell, and the maximum subdivision depth.
_CUTS, _CUT_DEPTH = 8, 6


def is_hole(ring: str) -> str:
    """Return SQL for whether a raw ring is a hole. Shapefiles wind shells clockwise and holes counterclockwise."""
    return f"IF(size({ring}) >= 4, nanvl({rings.signed_area(ring)}, 0) > 0, false)"


def explode_ring_points(records: DataFrame) -> DataFrame:
    """Explode records to one row per ring point. A null shape gives one row, with ring and point number 0."""
    ring_rows = records.selectExpr(
        *RECORD_KEY, "srid", "centroidid", "posexplode_outer(rings) AS (ring_at, ring)"
    )
    point_rows = extend(
        ring_rows, is_hole=f"IF(ring IS NULL, NULL, {is_hole('ring')})"
    ).selectExpr("*", "posexplode(coalesce(ring, array(NULL))) AS (point_at, point)")
    return point_rows.selectExpr(
        *RECORD_KEY,
        "coalesce(ring_at + 1L, 0) AS ring_no",
        "IF(ring_at IS NULL, 0, point_at + 1L) AS point_no",
        "srid",
        "centroidid",
        "is_hole",
        "point.x",
        "point.y",
    )


def with_geometry(records: DataFrame) -> DataFrame:
    """Add `geometry`, nesting each hole under its smallest enclosing shell. An orphan hole becomes its own polygon."""
    area = f"abs({rings.signed_area('ring')})"
    ring_struct = f"named_struct('at', at, 'ring', ring, 'is_hole', {is_hole('ring')}, 'area', {area})"
    edge_midpoint = (
        f"(part.ring[0].{axis} + part.ring[1].{axis}) / 2" for axis in "xy"
    )
    encloses_hole = f"NOT shell.is_hole AND coalesce({rings.point_in_polygon(rings.edges('shell.ring'), *edge_midpoint)}, true)"
    smallest_shell = f"array_min(transform(parts, shell -> IF({encloses_hole}, struct(shell.area, shell.at), NULL)))"
    parent_index = f"IF(part.is_hole, {smallest_shell}.at, NULL)"
    geometry_sql = """transform(
        filter(parts, shell -> parents[shell.at] IS NULL),
        shell -> concat(array(shell.ring), filter(parts, hole -> parents[hole.at] = shell.at).ring))"""
    with_parts = extend(records, parts=f"transform(rings, (ring, at) -> {ring_struct})")
    return extend(
        with_parts, parents=f"transform(parts, part -> {parent_index})"
    ).selectExpr(*records.columns, f"{geometry_sql} AS geometry")


def reproject(records: DataFrame) -> DataFrame:
    """Reproject rings to EPSG:4326, dropping null shapes. `status` is 'kept', 'converted' or 'refused' (null rings)."""
    return extend(
        records.filter("rings IS NOT NULL").withColumnRenamed("srid", "source_srid"),
        status=f"CASE source_srid WHEN {WGS84} THEN 'kept' WHEN {WEB_MERCATOR} THEN 'converted' ELSE 'refused' END",
        n_points="bigint(size(flatten(rings)))",
        rings=rings_to_wgs84_sql("source_srid"),
    )


def rings_to_wgs84_sql(srid: str) -> str:
    """Return SQL for a record's rings in EPSG:4326; null if the source SRID is unsupported."""
    converted = f"transform(rings, ring -> transform(ring, point -> {from_web_mercator('point')}))"
    return (
        f"CASE {srid} WHEN {WGS84} THEN rings WHEN {WEB_MERCATOR} THEN {converted} END"
    )


def with_validation_status(records: DataFrame) -> DataFrame:
    """Add `status`: a record's first ring or id validation error, or 'ok'. The input is read several times."""
    ids = summarize(
        records.filter("centroidid IS NOT NULL"),
        ["file_name", "centroidid"],
        repeated="count(*) > 1",
    )
    id_fault = (
        "CASE WHEN centroidid IS NULL THEN 'no_id' WHEN repeated THEN 'repeated_id' END"
    )
    flagged = salted_join(
        records,
        ids.filter("repeated"),
        ["file_name", "centroidid"],
        "left",
        spread=RECORD_KEY,
    )
    return flagged.join(
        _find_self_intersections(records), list(RECORD_KEY), "left"
    ).selectExpr(
        *records.columns, f"coalesce({_RING_FAULT}, {id_fault}, 'ok') AS status"
    )


def with_ring_fault(records: DataFrame) -> DataFrame:
    """Add `fault`: a record's first ring validation error, or null. The input is read twice."""
    return extend(
        records.join(_find_self_intersections(records), list(RECORD_KEY), "left"),
        fault=_RING_FAULT,
    ).drop("crosses_itself")


def filter_valid_rings(records: DataFrame) -> DataFrame:
    """Return the records whose rings are valid. Ids are not validated."""
    return with_ring_fault(records).filter("fault IS NULL").drop("fault")


def count_leg_ends(lots: DataFrame, legs: DataFrame) -> DataFrame:
    """Count the leg `starts` and `ends` in the interior of each lot. Rings must be closed.

    Each lot is indexed at a grid scale suited to its size. Endpoints are pre-aggregated per distinct point,
    so a hot node becomes one row, and each point is then joined to its cell at every scale in use.
    """
    points_sql = "flatten(rings)"
    # Scales are powers of four, which keeps the number of grids small.
    scale_sql = f"pow(4, floor(log(4, sqrt(size({points_sql})) / greatest({_max_extent_sql(points_sql)}, 1e-7))))"
    shapes = extend(lots, scale=scale_sql)
    scales = [row.scale for row in shapes.select("scale").distinct().collect()]

    count_exprs = {
        "starts": "count_if(endpoint = 'start')",
        "ends": "count_if(endpoint = 'end')",
    }
    nodes = summarize(
        od.leg_ends(legs).filter("x IS NOT NULL AND y IS NOT NULL"),
        ["x", "y"],
        **count_exprs,
    )
    node_cells = extend(
        extend(nodes, scale=f"explode({literal(scales, 'array<double>')})"),
        cell_x="floor(x * scale)",
        cell_y="floor(y * scale)",
    )
    lot_cells = cover_with_cells(shapes, RECORD_KEY, get_parallelism(lots.sparkSession))
    matched = node_cells.join(
        lot_cells.hint("merge"), ["scale", "cell_x", "cell_y"]
    ).filter(rings.point_in_polygon("edges", "x", "y", "crossings"))
    totals = summarize(matched, RECORD_KEY, starts="sum(starts)", ends="sum(ends)")
    return (
        lots.select(*RECORD_KEY, "centroidid")
        .join(totals, list(RECORD_KEY), "left")
        .na.fill(0, list(count_exprs))
    )


def _max_extent_sql(points: str) -> str:
    return f"greatest({', '.join(f'array_max({points}.{axis}) - array_min({points}.{axis})' for axis in 'xy')})"


def _find_self_intersections(records: DataFrame) -> DataFrame:
    """Return the keys of records in which two non-adjacent edges of the same ring intersect."""
    nonzero_edges = f"filter({rings.edges('ring')}, e -> e.x1 != e.x2 OR e.y1 != e.y2)"
    indexed_edges = f"transform({nonzero_edges}, (e, at) -> named_struct('at', at, 'x1', e.x1, 'y1', e.y1, 'x2', e.x2, 'y2', e.y2))"
    ring_rows = extend(
        records.selectExpr(*RECORD_KEY, "posexplode(rings) AS (ring_at, ring)"),
        edges=indexed_edges,
    )
    ring_edges = materialize(
        ring_rows.selectExpr(
            *RECORD_KEY, "ring_at", "size(edges) - 1 AS last_at", "edges"
        )
    )

    perimeter = rings.array_sum(
        "transform(edges, e -> hypot(e.x2 - e.x1, e.y2 - e.y1))"
    )
    large_rings = extend(
        ring_edges.filter(f"last_at >= {_SMALL_RING_SIZE}"),
        scale=f"size(edges) / (4 * {perimeter})",
    )
    cell_edges = summarize(
        explode_edge_cells(
            large_rings.selectExpr(
                *RECORD_KEY, "ring_at", "last_at", "scale", "inline(edges)"
            )
        ),
        [*RECORD_KEY, "ring_at", "last_at", "scale", "cell_x", "cell_y"],
        edges="collect_list(struct(at, x1, y1, x2, y2))",
    )
    cell_edges = cell_edges.selectExpr(
        *RECORD_KEY, "last_at", f"explode({_subdivide_edges_sql()}) AS edges"
    )
    columns = [*RECORD_KEY, "last_at", "edges"]
    edge_groups = (
        ring_edges.filter(f"last_at < {_SMALL_RING_SIZE}")
        .select(*columns)
        .union(cell_edges.select(*columns))
    )

    def straddle_test_sql(edge: str, other: str) -> str:
        orientations = (
            f"signum({rings.side_of_edge(edge, f'{other}.x{end}', f'{other}.y{end}')})"
            for end in "12"
        )
        bbox_checks = (
            f"least({edge}.{axis}1, {edge}.{axis}2) <= greatest({other}.{axis}1, {other}.{axis}2)"
            for axis in "xy"
        )
        return f"{' AND '.join(bbox_checks)} AND {' * '.join(orientations)} <= 0"

    edges_intersect = f"b.at > a.at + 1 AND b.at - a.at < last_at AND {straddle_test_sql('a', 'b')} AND {straddle_test_sql('b', 'a')}"
    intersections = extend(
        extend(edge_groups, a="explode(edges)"), b="explode(edges)"
    ).filter(edges_intersect)
    return intersections.selectExpr(*RECORD_KEY, "true AS crosses_itself").distinct()


def _subdivide_edges_sql() -> str:
    """Return SQL that splits a grid cell's `edges` into lists, such that any two that intersect in it share a list.

    A dense cell is subdivided unless that would double the pairs to compare, as it does for a cluster of long edges.
    """
    bbox_checks = [
        f"abs((e.{axis}1 + e.{axis}2) / 2 - part.{axis}) <= abs(e.{axis}2 - e.{axis}1) / 2 + part.reach"
        for axis in "xy"
    ]
    abs_cross_product = f"abs({rings.side_of_edge('e', 'part.x', 'part.y')})"
    intersects_subcell = f"{' AND '.join(bbox_checks)} AND {abs_cross_product} <= part.reach * (abs(e.x2 - e.x1) + abs(e.y2 - e.y1))"
    subcell_width = f"cell.width / {_CUTS}"
    subcell_centers = f"""transform(sequence(0, {_CUTS**2 - 1}), number -> named_struct(
        'x', cell.x + (number % {_CUTS} - {(_CUTS - 1) / 2}D) * {subcell_width},
        'y', cell.y + (number div {_CUTS} - {(_CUTS - 1) / 2}D) * {subcell_width},
        'reach', 0.501D * {subcell_width} + 1e-14 * (abs(cell.x) + abs(cell.y))))"""
    subcell = f"struct(part.x, part.y, {subcell_width} AS width, filter(cell.edges, e -> {intersects_subcell}) AS edges)"
    subcells = f"transform({subcell_centers}, part -> {subcell})"
    pair_count = rings.array_sum("transform(parts, part -> pow(size(part.edges), 2))")
    subdivided = f"transform(array({subcells}), parts -> IF({pair_count} < 2 * pow(size(cell.edges), 2), parts, array(cell)))[0]"
    initial_cells = "array(struct((cell_x + 0.5D) / scale AS x, (cell_y + 0.5D) / scale AS y, 1 / scale AS width, edges))"
    next_level = f"flatten(transform(cells, cell -> IF(size(cell.edges) > {_SMALL_RING_SIZE}, {subdivided}, array(cell))))"
    multi_edge_cells = f"filter({next_level}, cell -> size(cell.edges) > 1)"
    leaf_cells = f"aggregate(sequence(1, {_CUT_DEPTH}), {initial_cells}, (cells, depth) -> {multi_edge_cells})"
    return f"IF(size(edges) > {_SMALL_RING_SIZE}, {leaf_cells}.edges, array(edges))"
