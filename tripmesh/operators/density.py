"""Spatial density of leg endpoints: count tiles, a demand-balanced grid and hotspots.

A cell at depth (or zoom) d is 2^-d degrees wide. Points are counted once at the finest depth, and
those counts are rolled up to coarser cells.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmesh.functions.points import is_valid_point
from tripmesh.functions.sql import extend, summarize, collect_aggregates
from tripmesh.operators import od
from tripmesh.operators.components import connected_components
from tripmesh.session import materialize

# Hotspots are labelled in tiles of 2^9 by 2^9 cells, which bounds the number of links per task.
_TILE_BITS = 9


def density_tiles(legs: DataFrame, zooms: Sequence[int] = (4, 7, 10)) -> DataFrame:
    """Count leg starts and ends per tile at each zoom level."""
    finest_cells = _count_ends_per_cell(
        legs,
        max(zooms),
        starts="count_if(endpoint = 'start')",
        ends="count_if(endpoint = 'end')",
    )
    tiles = _build_pyramid(finest_cells, zooms, starts="sum(starts)", ends="sum(ends)")
    return tiles.withColumnsRenamed(
        {"depth": "zoom", "cell_x": "tile_x", "cell_y": "tile_y"}
    )


def build_balanced_grid(
    legs: DataFrame, parts: int = 500, max_depth: int = 14
) -> DataFrame:
    """Return the leaves of a quadtree that splits any cell holding over 1/`parts` of all points, down to `max_depth`.

    A child cell exists if and only if its parent is over capacity, so all depths are evaluated in a single pass.
    """
    finest_cells = materialize(_count_ends_per_cell(legs, max_depth, points="count(*)"))
    capacity = (
        collect_aggregates(finest_cells, points="coalesce(sum(points), 0)").points
        // parts
    )
    cells = extend(
        _build_pyramid(finest_cells, range(max_depth + 1), points="sum(points)"),
        overloaded=f"points > {capacity}",
        parent_points="sum(points) OVER (PARTITION BY depth, shiftright(cell_x, 1), shiftright(cell_y, 1))",
    )
    is_leaf = f"(depth = 0 OR parent_points > {capacity}) AND (depth = {max_depth} OR NOT overloaded)"
    return cells.filter(is_leaf).drop("parent_points")


def find_hotspots(legs: DataFrame, depth: int = 9) -> DataFrame:
    """Find regions of cells with at least the mean point count, connected by sides or corners (8-connectivity)."""
    cells = materialize(
        _count_ends_per_cell(
            legs, depth, points="count(*)", sum_x="sum(x)", sum_y="sum(y)"
        )
    )
    rounded_up_mean = "coalesce((sum(points) + count(*) - 1) div count(*), 0)"
    min_points = collect_aggregates(cells, least=rounded_up_mean).least

    # Cells are adjacent if and only if they share a corner, so linking each cell's four corners avoids a self-join.
    x_stride = 256 << depth
    dense_cells = extend(
        cells.filter(f"points >= {min_points}"), node=f"cell_x * {x_stride} + cell_y"
    )
    links = dense_cells.selectExpr(
        "node AS a",
        f"explode(array(node + 1, node + {x_stride}, node + {x_stride + 1})) AS b",
        f"shiftright(cell_x, {_TILE_BITS}) * {max(x_stride >> _TILE_BITS, 2)} + shiftright(cell_y, {_TILE_BITS}) AS tile",
    )
    hotspots = summarize(
        dense_cells.join(connected_components(links), "node"),
        ["component"],
        cell_x="min_by(cell_x, node)",
        cell_y="min_by(cell_y, node)",
        cells="count(*)",
        points="sum(points)",
        centre_x="sum(sum_x) / sum(points)",
        centre_y="sum(sum_y) / sum(points)",
    )
    return hotspots.drop("component")


def _count_ends_per_cell(legs: DataFrame, depth: int, **measures: str) -> DataFrame:
    cell_key = [f"floor({axis} * {1 << depth}) AS cell_{axis}" for axis in "xy"]
    return summarize(
        od.leg_ends(legs).filter(is_valid_point("x", "y")), cell_key, **measures
    )


def _build_pyramid(
    finest_cells: DataFrame, depths: Sequence[int], **measures: str
) -> DataFrame:
    levels = extend(
        finest_cells, depth=f"explode(array({', '.join(map(str, depths))}))"
    )
    cell_key = [
        f"shiftright(cell_{axis}, {max(depths)} - depth) AS cell_{axis}"
        for axis in "xy"
    ]
    return summarize(levels, ["depth", *cell_key], **measures)
