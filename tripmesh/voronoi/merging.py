"""Merge clipped Voronoi cells into a few contiguous, compact zones of similar demand.

1. Allocate zones to each land mass in proportion to its demand, with at least one each.
2. Recursively bisect each land mass with straight cuts into parts that hold whole numbers of zones.
3. Reassign fragments that a cut disconnected from their zone, e.g. across an inlet, to an adjacent zone.
4. Dissolve the borders between cells of the same zone and polygonize the remaining edges.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tripmesh.functions import rings
from tripmesh.functions.sql import extend, literal, summarize, collect_aggregates
from tripmesh.kernels import arrays
from tripmesh.kernels.clipping import polygonize_edges
from tripmesh.operators.components import connected_components
from tripmesh.operators.grid import explode_ring_edges
from tripmesh.schemas import GEOMETRY, with_srid
from tripmesh.session import materialize, run_concurrently
from tripmesh.voronoi.bisection import bisect_into_zones
from tripmesh.voronoi.sites import with_tile

_PIECES_PER_TILE = 20_000


@dataclass(frozen=True)
class MergedZones:
    """`zones` holds the geometry and metrics of each `centroidid`; `members` maps each cell piece to its zone."""

    zones: DataFrame
    members: DataFrame


def merge_cells(cells: DataFrame, num_zones: int = 16) -> MergedZones:
    """Merge clipped cells into `num_zones` zones: more if there are more land masses, fewer if there are too few cells."""
    pieces = materialize(_explode_cell_pieces(cells))
    borders, stats, top_pieces = run_concurrently(
        cells.sparkSession,
        lambda: materialize(_build_border_edges(pieces)),
        lambda: collect_aggregates(
            pieces,
            legs="sum(legs)",
            pieces="count(*)",
            span="hypot(max(x) - min(x), max(y) - min(y))",
        ),
        pieces.select("legs").orderBy(desc("legs")).limit(num_zones - 1).collect,
    )
    weight = f"least(legs, {literal(_compute_target_zone_demand(stats.legs or 0, [row.legs for row in top_pieces], num_zones))})"

    tiled = with_tile(pieces.drop("shape"), stats.pieces // _PIECES_PER_TILE + 1)
    weighted = materialize(
        tiled.selectExpr(
            "piece", "tile", "x", "y", "area", f"{weight} AS weight", "0L AS part"
        )
    )
    land_masses = materialize(
        _with_connected_component(weighted, borders)
        .drop("part")
        .withColumnRenamed("patch", "part")
    )
    bisected = materialize(bisect_into_zones(land_masses, num_zones, stats.span or 1.0))
    components = materialize(_with_connected_component(bisected, borders))
    piece_zones = materialize(
        components.join(
            _assign_components_to_zones(components, borders), "patch"
        ).select("piece", "centroidid")
    )

    members = pieces.join(piece_zones, "piece").select(
        "site_id", "piece_no", "centroidid", "legs", "area"
    )
    demand = summarize(
        members,
        ["centroidid"],
        cells="count_if(piece_no = 1)",
        legs="sum(legs)",
        area="sum(area)",
    )
    zones = extend(
        demand.join(_dissolve_zones(borders, piece_zones), "centroidid"),
        n_polygons="size(geometry)",
        perimeter=rings.array_sum(
            f"transform(flatten(geometry), ring -> {rings.ring_length('ring')})"
        ),
    )
    return MergedZones(
        with_srid(extend(zones, compactness="4 * pi() * area / pow(perimeter, 2)")),
        members,
    )


def _explode_cell_pieces(cells: DataFrame) -> DataFrame:
    """Explode each cell into one row per polygon, largest first. A cell's legs are assigned to its largest piece."""
    by_area = f"sort_array(transform(geometry, shape -> struct({rings.area('array(shape)')} AS area, shape)), false)"
    exploded = cells.selectExpr(
        "site_id", "legs", f"posexplode({by_area}) AS (at, found)"
    )
    shell = "found.shape[0]"
    return exploded.selectExpr(
        "monotonically_increasing_id() AS piece",
        "site_id",
        "at + 1 AS piece_no",
        "IF(at = 0, legs, 0) AS legs",
        *(
            f"(array_min({shell}.{axis}) + array_max({shell}.{axis})) / 2 AS {axis}"
            for axis in "xy"
        ),
        "found.*",
    )


def _build_border_edges(pieces: DataFrame) -> DataFrame:
    """Return each distinct edge from `p` to `q`, with the pieces on its left (`a`) and right (`b`), or null if none."""
    edges = explode_ring_edges(
        pieces.selectExpr("piece", "explode(shape) AS ring"), ["piece"]
    ).selectExpr(
        "piece",
        "named_struct('x', x1, 'y', y1) AS start",
        "named_struct('x', x2, 'y', y2) AS end",
    )
    return summarize(
        edges,
        ["least(start, end) AS p", "greatest(start, end) AS q"],
        a="max(piece) FILTER (WHERE start < end)",
        b="max(piece) FILTER (WHERE start > end)",
    )


def _join_piece_column(borders: DataFrame, pieces: DataFrame, column: str) -> DataFrame:
    """Left-join a column of `pieces` onto both sides of each border, as `<column>_a` and `<column>_b`."""
    for side in "ab":
        borders = borders.join(
            pieces.selectExpr(f"piece AS {side}", f"{column} AS {column}_{side}"),
            side,
            "left",
        )
    return borders


def _with_connected_component(pieces: DataFrame, borders: DataFrame) -> DataFrame:
    """Add `patch`, the id of each piece's connected component within its `part`."""
    adjacency = _join_piece_column(
        borders, extend(pieces, place="struct(part, tile)"), "place"
    )
    links = adjacency.filter("place_a.part = place_b.part").select(
        "a", "b", "place_a.tile"
    )
    labeled = pieces.join(
        connected_components(links).toDF("piece", "patch"), "piece", "left"
    )
    return extend(labeled, patch="coalesce(patch, piece)")


def _compute_target_zone_demand(
    total_legs: int, top_leg_counts: list[int], num_zones: int
) -> float:
    """Return the target demand per zone, counting each site that exceeds the target as exactly one zone."""
    for site_legs in top_leg_counts:
        if total_legs / num_zones < site_legs < total_legs:
            total_legs = total_legs - site_legs
            num_zones = num_zones - 1
    return total_legs / num_zones


def _assign_components_to_zones(components: DataFrame, borders: DataFrame) -> DataFrame:
    """Assign a `centroidid` to each connected component (`patch`).

    The highest-weight component of a part keeps that part's zone. Each other component takes the zone of the
    already assigned neighbor with which it shares the longest border.
    """
    component_stats = summarize(
        components, ["part", "patch"], weight="sum(weight)", corner="min(struct(x, y))"
    )
    is_heaviest = (
        "row_number() OVER (PARTITION BY part ORDER BY weight DESC, corner) = 1"
    )
    shared_edges = _join_piece_column(borders, components, "patch").filter(
        "patch_a != patch_b"
    )
    directed_edges = shared_edges.selectExpr(
        "p", "q", "stack(2, patch_a, patch_b, patch_b, patch_a) AS (patch, other)"
    )
    assignments, border_lengths = run_concurrently(
        components.sparkSession,
        lambda: materialize(
            component_stats.selectExpr(
                "patch", f"IF({is_heaviest}, part, NULL) AS centroidid"
            )
        ),
        lambda: materialize(
            summarize(
                directed_edges,
                ["patch", "other"],
                length="sum(hypot(q.x - p.x, q.y - p.y))",
            )
        ),
    )
    # Every land mass has an assigned component, so each pass assigns at least one more and the loop terminates.
    while not assignments.filter("centroidid IS NULL").isEmpty():
        assigned = assignments.filter("centroidid IS NOT NULL").toDF("other", "offer")
        neighbor_zones = summarize(
            border_lengths.join(assigned, "other"),
            ["patch"],
            offer="max(struct(length, offer)).offer",
        )
        assignments = materialize(
            assignments.join(neighbor_zones, "patch", "left").selectExpr(
                "patch", "coalesce(centroidid, offer) AS centroidid"
            )
        )
    return assignments


def _dissolve_zones(borders: DataFrame, piece_zones: DataFrame) -> DataFrame:
    """Dissolve the pieces into one geometry per zone. Each task receives only the boundary edges of its zones."""

    def polygonize_zone(edges: pa.Table) -> pa.Table:
        geometry = pa.array([polygonize_edges(edges.to_pylist())], arrays.GEOMETRY_TYPE)
        return pa.table({"centroidid": edges["centroidid"][:1], "geometry": geometry})

    zone_borders = _join_piece_column(borders, piece_zones, "centroidid").filter(
        "NOT centroidid_a <=> centroidid_b"
    )
    edges = zone_borders.selectExpr(
        "stack(2, centroidid_a, p.x, p.y, q.x, q.y, centroidid_b, q.x, q.y, p.x, p.y) AS (centroidid, x1, y1, x2, y2)"
    )
    by_zone = edges.filter("centroidid IS NOT NULL").groupBy("centroidid")
    return by_zone.applyInArrow(
        polygonize_zone, f"centroidid bigint, geometry {GEOMETRY}"
    )
