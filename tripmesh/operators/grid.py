"""Split polygons into square grid cells, so that spatial joins can run as equi-joins on the cell.

Each cell stores only the edges that intersect it, plus the crossing parity of the edges further east. That is
enough for a point-in-polygon test anywhere in the cell, regardless of the polygon's vertex count (Nehab and Hoppe,
"Random-access rendering of general vector graphics", 2008). Scales are powers of two, so mapping
a coordinate to its cell has no rounding error.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from tripmesh.functions.rings import BBOX_COLUMNS, bounding_box
from tripmesh.functions.sql import extend, summarize
from tripmesh.session import get_parallelism

EDGE_BOX = ("least(x1, x2)", "least(y1, y2)", "greatest(x1, x2)", "greatest(y1, y2)")
MAX_BROADCAST_BYTES = 256 << 20

# Tolerance in cell widths, well above the rounding error of an interpolated x.
_EPSILON = "1e-6"
_EDGES_PER_TASK = 1_000
_UNBOUNDED_BOX = ("NULL",) * 4


def floor_power_of_two(scale: float) -> float:
    """Round a scale, in cells per degree, down to a power of two."""
    return 2.0 ** math.floor(math.log2(scale))


def collect_layer_stats(zones: DataFrame) -> list[Row]:
    """Collect each layer's edge count, bounds, and total `area` and perimeter (`outline`) of ring bounding boxes."""
    return summarize(
        extend(
            zones.selectExpr("layer", "explode(flatten(geometry)) AS ring"),
            **bounding_box("ring"),
        ),
        ["layer"],
        edges="sum(size(ring))",
        area="sum((max_x - min_x) * (max_y - min_y))",
        outline="sum(2 * (max_x - min_x + max_y - min_y))",
        **{bound: f"{bound[:3]}({bound})" for bound in BBOX_COLUMNS},
    ).collect()


def estimate_task_count(zones: DataFrame, layer_stats: Sequence[Row]) -> int:
    """Estimate a task count from the layers' edge counts. It may be far below the cluster's parallelism."""
    return min(
        get_parallelism(zones.sparkSession),
        sum(stats.edges for stats in layer_stats) // _EDGES_PER_TASK + 1,
    )


def explode_box_cells(df: DataFrame, bbox: Sequence[str], scale: str) -> DataFrame:
    """Explode each row to the cells (`cell_x`, `cell_y`) that intersect its `bbox` (west, south, east, north)."""
    west, south, east, north = (f"floor(({bound}) * {scale})" for bound in bbox)
    with_cell_x = extend(df, cell_x=f"explode(sequence({west}, {east}))")
    return extend(with_cell_x, cell_y=f"explode(sequence({south}, {north}))")


def explode_ring_edges(rings: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode the `ring` column to one row per edge, with `keep_cols`, x1, y1, x2 and y2."""
    vertex_pairs = "arrays_zip(slice(ring, 1, greatest(size(ring) - 1, 0)), slice(ring, 2, size(ring)))"
    return rings.selectExpr(
        *keep_cols, f"inline({vertex_pairs}) AS (_from, _to)"
    ).selectExpr(
        *keep_cols, "_from.x AS x1", "_from.y AS y1", "_to.x AS x2", "_to.y AS y2"
    )


def cover_with_cells(
    shapes: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    spread_by: Sequence[str] | None = None,
    within: Sequence[str] = _UNBOUNDED_BOX,
) -> DataFrame:
    """Return one row per shape and intersecting grid cell.

    Args:
        shapes: Rows with the `keys`, closed `rings`, and a `scale` in cells per degree.
        keys: Columns that identify a shape.
        num_partitions: The number of output partitions.
        spread_by: Keys to partition by, together with the grid row. Defaults to all `keys`.
        within: SQL expressions for the minimum `cell_x` and `cell_y`, then the maximum. Null means unbounded.

    Returns:
        The keys, `scale`, `cell_x`, `cell_y`, and the `edges` and `crossings` that
        `functions.rings.point_in_polygon` needs to test points in that cell.
    """
    shape_cols = [*keys, "scale"]
    west, south, east, north = within
    edges = explode_ring_edges(
        shapes.selectExpr(*shape_cols, "explode(rings) AS ring"), shape_cols
    )
    edge_cells = explode_edge_cells(edges).filter(
        f"coalesce(cell_y >= {south} AND cell_y <= {north}, true)"
    )
    # `opened` counts each edge that crosses the southern border of its grid row, in the first cell it intersects.
    boundary_cells = summarize(
        edge_cells.repartition(num_partitions, *(spread_by or keys), "cell_y"),
        [*shape_cols, "cell_y", "cell_x"],
        edges=f"concat(collect_list(struct(x1, y1, x2, y2)), collect_list({_closing_edge_sql(1)}), collect_list({_closing_edge_sql(2)}))",
        opened="count_if(cell_x = first_x AND cell_y > floor(least(y1, y2) * scale))",
    )
    window = f"OVER (PARTITION BY {', '.join(shape_cols)}, cell_y ORDER BY cell_x)"
    with_parity = extend(
        boundary_cells,
        crossings=f"int(sum(opened) {window} % 2)",
        next_x=f"lead(cell_x) {window}",
    )
    # Scanline fill: after an odd number of crossings, the cells up to the next edge are fully inside the shape.
    start_x = f"greatest(cell_x, {west})"
    end_x = f"least(IF(crossings = 1, next_x - 1, cell_x), {east})"
    filled = extend(
        with_parity,
        filled_x=f"explode(IF({start_x} <= {end_x}, sequence({start_x}, {end_x}), NULL))",
    )
    return filled.selectExpr(
        *shape_cols,
        "filled_x AS cell_x",
        "cell_y",
        "crossings",
        "IF(filled_x = cell_x, edges, array()) AS edges",
    )


def explode_edge_cells(edges: DataFrame) -> DataFrame:
    """Explode each edge to the cells it intersects, which span `first_x` to `last_x` in each grid row."""

    def interpolate_x(grid_y: str, horizontal_fraction: int) -> str:
        fraction = f"IF(y1 = y2, {horizontal_fraction}, least(greatest(({grid_y} / scale - y1) / (y2 - y1), 0), 1))"
        return f"(x1 + (x2 - x1) * {fraction}) * scale"

    with_cell_y = extend(
        edges, cell_y="explode(sequence(floor(y1 * scale), floor(y2 * scale)))"
    )
    span = f"{interpolate_x('cell_y', 0)}, {interpolate_x('(cell_y + 1)', 1)}"
    spans = extend(
        with_cell_y,
        first_x=f"floor(least({span}) - {_EPSILON})",
        last_x=f"floor(greatest({span}) + {_EPSILON})",
    )
    return extend(spans, cell_x="explode(sequence(first_x, last_x))")


def _closing_edge_sql(endpoint: int) -> str:
    """Build SQL for a vertical edge that replaces the rest of a ring where it exits the cell to the east."""
    x, y = f"x{endpoint}", f"y{endpoint}"
    return (
        f"IF(floor({x} * scale) > cell_x AND floor({y} * scale) = cell_y, "
        f"named_struct('x1', {x}, 'y1', {y}, 'x2', {x}, 'y2', (cell_y + 1) / scale), NULL)"
    )
