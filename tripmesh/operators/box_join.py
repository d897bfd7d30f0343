"""Spatial join on intersecting bounding boxes, using a grid index to avoid a cross join."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tripmesh.functions.sql import extend, literal, collect_aggregates
from tripmesh.operators.grid import (
    MAX_BROADCAST_BYTES,
    explode_box_cells,
    floor_power_of_two,
)

_BOX_SIDES = ("west", "south", "east", "north")


def box_join(
    probes: DataFrame,
    probe_box: Sequence[str],
    features: DataFrame,
    feature_box: Sequence[str],
    *,
    cells_across: int | None = None,
    feature_bytes: str = "128",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row for each probe and feature whose bounding boxes overlap or touch.

    Boxes are SQL expressions for west, south, east and north. The features are broadcast if their
    estimated size is within `max_broadcast_bytes`; otherwise both sides are shuffled by grid cell.

    Args:
        cells_across: Maximum number of grid cells across the features' extent. It limits how often a large
            probe is replicated and does not affect the result. Defaults to about one cell per feature.
        feature_bytes: A SQL expression for the size of one feature row in bytes.
    """
    features_with_box = extend(
        features, **{f"_{side}": bound for side, bound in zip(_BOX_SIDES, feature_box)}
    )
    span = "greatest(_east - _west, _north - _south)"
    feature_stats = collect_aggregates(
        features_with_box,
        features="count(*)",
        west="min(_west)",
        south="min(_south)",
        east="max(_east)",
        north="max(_north)",
        typical_span=f"sqrt(avg(pow({span}, 2)))",
        size=f"sum({feature_bytes})",
        size_by_area=f"sum(({feature_bytes}) * pow({span}, 2))",
    )
    count, west, south, east, north, rms_span, total_bytes, area_weighted_bytes = (
        value or 0.0 for value in feature_stats
    )
    cell_size = max(
        rms_span / 2,
        max(east - west, north - south) / (cells_across or math.sqrt(count + 1)),
    )
    scale = floor_power_of_two(1 / cell_size) if cell_size else 1.0

    # A box of span s intersects at most (s * scale + 2)^2 <= 2 * (s * scale)^2 + 8 cells.
    can_broadcast = (
        2 * area_weighted_bytes * scale**2 + 8 * total_bytes <= max_broadcast_bytes
    )
    feature_cells = explode_box_cells(
        features_with_box, [f"_{side}" for side in _BOX_SIDES], literal(scale)
    )

    probes_with_box = extend(
        probes,
        **{f"_probe_{side}": bound for side, bound in zip(_BOX_SIDES, probe_box)},
    )
    probes_in_extent = probes_with_box.filter(
        _intersects_probe_sql(*map(literal, (west, south, east, north)))
    )
    clip_limits = zip(
        ("greatest", "greatest", "least", "least"),
        _BOX_SIDES,
        (west, south, east, north),
    )
    clipped_box = [
        f"{clip_fn}(_probe_{side}, {literal(limit)})"
        for clip_fn, side, limit in clip_limits
    ]
    probe_cells = explode_box_cells(probes_in_extent, clipped_box, literal(scale))

    # Two boxes can share many cells. Deduplicate by keeping only the cell at the south-west corner of their overlap.
    match_condition = f"""{_intersects_probe_sql("_west", "_south", "_east", "_north")}
        AND cell_x = floor(greatest(_west, _probe_west) * {literal(scale)})
        AND cell_y = floor(greatest(_south, _probe_south) * {literal(scale)})"""
    candidates = probe_cells.join(
        broadcast(feature_cells) if can_broadcast else feature_cells.hint("merge"),
        ["cell_x", "cell_y"],
    )
    return candidates.filter(match_condition).select(*probes.columns, *features.columns)


def _intersects_probe_sql(west: str, south: str, east: str, north: str) -> str:
    return f"_probe_west <= {east} AND {west} <= _probe_east AND _probe_south <= {north} AND {south} <= _probe_north"
