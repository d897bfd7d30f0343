"""Point-in-polygon matching as an equi-join on grid cells."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tripmesh.functions import rings
from tripmesh.functions.numbers import nan_as_null
from tripmesh.functions.sql import extend, literal, summarize, collect_aggregates
from tripmesh.operators.grid import (
    MAX_BROADCAST_BYTES,
    cover_with_cells,
    collect_layer_stats,
    floor_power_of_two,
    estimate_task_count,
)
from tripmesh.operators.lookup import salted_join
from tripmesh.schemas import require_wgs84
from tripmesh.session import materialize

# Every flow has an endpoint in the city, so point density is highest in and around this layer.
FOCUS_LAYER = "internal"

_CELLS_PER_EDGE = 1
_FOCUS_CELLS_PER_EDGE = 16
_MAX_FOCUS_CELLS = 200_000
_BYTES_PER_CELL = 128
_BYTES_PER_ENTRY = 64


@dataclass(frozen=True)
class Grid:
    """Grid scale (cells per degree) for each layer, plus a finer scale that all layers use within the focus box."""

    scales: dict[str, float]
    focus_scale: float | None = None
    focus: tuple[float | None, ...] = (None,) * 4

    @classmethod
    def choose(cls, layer_stats: Sequence[Row]) -> "Grid":
        """Choose a grid whose cell count for each layer is proportional to that layer's edge count."""
        scales = {
            stats.layer: _choose_layer_scale(stats, _CELLS_PER_EDGE * stats.edges)
            for stats in layer_stats
        }
        for stats in layer_stats:
            if stats.layer == FOCUS_LAYER:
                focus_scale = _choose_layer_scale(
                    stats, min(_FOCUS_CELLS_PER_EDGE * stats.edges, _MAX_FOCUS_CELLS)
                )
                return cls(
                    scales,
                    focus_scale,
                    tuple(stats[bound] for bound in rings.BBOX_COLUMNS),
                )
        return cls(scales)

    def scales_of(self, layer: str) -> str:
        """Return SQL for an array of the one or two scales that a layer uses."""
        return f"array_distinct(array({self._outer_scale(layer)}, {self._inner_scale(layer)}))"

    def scale_at(self, layer: str, x: str, y: str) -> str:
        """Return SQL for a layer's scale at a point."""
        west, south, east, north = map(literal, self.focus)
        in_focus = (
            f"{x} >= {west} AND {x} <= {east} AND {y} >= {south} AND {y} <= {north}"
        )
        return f"IF({in_focus}, {self._inner_scale(layer)}, {self._outer_scale(layer)})"

    def cell_limits(self, layer: str, scale: str) -> list[str]:
        """Return SQL for the cell bounds of the focus box at a layer's finer scale; null at its base scale."""
        return [
            f"IF({scale} > {self._outer_scale(layer)}, floor({literal(bound)} * {scale}), NULL)"
            for bound in self.focus
        ]

    def _outer_scale(self, layer: str) -> str:
        when_clauses = " ".join(
            f"WHEN {literal(name)} THEN {literal(scale)}"
            for name, scale in self.scales.items()
        )
        return f"CASE {layer} {when_clauses} END" if when_clauses else "1D"

    def _inner_scale(self, layer: str) -> str:
        return f"greatest({self._outer_scale(layer)}, {literal(self.focus_scale)})"


@dataclass(frozen=True)
class ZoneIndex:
    """A grid-based spatial index over zone layers, reusable for any number of point lookups.

    Each point falls in one cell, and most cells lie entirely inside a zone and need no edge test. If
    its estimated size is small enough, the index is broadcast, so the points are never shuffled. A larger
    index uses a shuffle join, with hot cells salted across tasks.
    """

    cells: DataFrame
    grid: Grid
    is_broadcast: bool

    @classmethod
    def build(
        cls,
        zones: DataFrame,
        layers: Sequence[str] | None = None,
        attributes: Sequence[str] = ("feature_id", "centroidid"),
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> "ZoneIndex":
        """Build an index from records with `layer` and `geometry` columns.

        Args:
            layers: The layers to index; all by default.
            attributes: The columns returned for each match. Together they must uniquely identify a record.
        """
        require_wgs84(zones)
        layer_stats = collect_layer_stats(
            _filter_layers(zones, layers and [*layers, FOCUS_LAYER])
        )
        grid = Grid.choose(layer_stats)
        shapes = _filter_layers(zones, layers).selectExpr(
            "layer",
            *attributes,
            "flatten(geometry) AS rings",
            f"explode({grid.scales_of('layer')}) AS scale",
        )
        is_small = (
            sum(stats.edges for stats in layer_stats) * _BYTES_PER_ENTRY
            <= max_broadcast_bytes
        )
        zone_cells = cover_with_cells(
            shapes,
            ["layer", *attributes],
            estimate_task_count(zones, layer_stats),
            # Partition a small index by grid row rather than by record, so the group-by on cell reuses that shuffle.
            spread_by=["layer"] if is_small else None,
            within=grid.cell_limits("layer", "scale"),
        )
        zone_struct = f"struct({', '.join(attributes)})"
        cells = summarize(
            zone_cells,
            [
                "layer AS _layer",
                "scale AS _scale",
                "cell_x AS _cell_x",
                "cell_y AS _cell_y",
            ],
            _covering=f"collect_list(IF(size(edges) = 0, {zone_struct}, NULL))",
            _crossing=f"collect_list(IF(size(edges) > 0, struct({zone_struct} AS zone, crossings, edges), NULL))",
        )
        cells = materialize(cells)
        return cls(
            cells, grid, is_small and _estimate_size_bytes(cells) <= max_broadcast_bytes
        )

    def locate(
        self,
        points: DataFrame,
        x: str,
        y: str,
        layer: str,
        output_column: str,
        touching: str | None = None,
    ) -> DataFrame:
        """Add an array of the records whose interior contains each point. Returns exactly one row per input row.

        Points on edges or vertices, in holes or with missing coordinates match nothing. Supports streaming input.

        Args:
            x, y: The coordinate columns.
            layer: A SQL expression for the layer to search, which may vary by row.
            output_column: The name of the new column.
            touching: If given, the name of a second new column with the records whose boundary the point lies on.
        """
        scale = self.grid.scale_at(layer, x, y)
        join_keys = {
            "_layer": layer,
            "_scale": scale,
            "_cell_x": f"floor({nan_as_null(x)} * {scale})",
            "_cell_y": f"floor({nan_as_null(y)} * {scale})",
        }
        is_inside = rings.point_in_polygon("_c.edges", x, y, "_c.crossings")
        containing_zones = (
            f"concat(_covering, filter(_crossing, _c -> {is_inside}).zone)"
        )
        match_exprs = {
            output_column: f"IF(size(_crossing) > 0, {containing_zones}, _covering)"
        }
        if touching:
            match_exprs[touching] = f"filter(_crossing, _c -> {is_inside} IS NULL).zone"
        cells = broadcast(self.cells) if self.is_broadcast else self.cells.hint("merge")
        if self.is_broadcast or points.isStreaming:
            joined = points.join(
                cells,
                F.expr(
                    " AND ".join(f"{key} = {expr}" for key, expr in join_keys.items())
                ),
                "left",
            )
        else:
            joined = salted_join(
                materialize(extend(points, **join_keys)), cells, list(join_keys), "left"
            )
        return joined.selectExpr(
            f"* EXCEPT ({', '.join(self.cells.columns)})",
            *(
                f"coalesce({expr}, array()) AS {name}"
                for name, expr in match_exprs.items()
            ),
        )


def _filter_layers(zones: DataFrame, layers: Sequence[str] | None) -> DataFrame:
    return (
        zones.filter(f"layer IN ({', '.join(map(literal, layers))})")
        if layers
        else zones
    )


def _choose_layer_scale(stats: Row, target_cells: int) -> float:
    """Return the finest scale at which about `target_cells` cells cover a layer and no more lie along its rings."""
    area = max(stats.area, (stats.max_x - stats.min_x) * (stats.max_y - stats.min_y))
    return (
        floor_power_of_two(
            min(math.sqrt(target_cells / area), target_cells / stats.outline)
        )
        if stats.area
        else 1.0
    )


def _estimate_size_bytes(cells: DataFrame) -> int:
    entry_count_sql = (
        "size(_covering) + size(_crossing) + size(flatten(_crossing.edges))"
    )
    return (
        collect_aggregates(
            cells,
            size=f"sum({_BYTES_PER_CELL} + {_BYTES_PER_ENTRY}L * ({entry_count_sql}))",
        ).size
        or 0
    )
