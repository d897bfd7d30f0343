"""Polygon overlay of zones: overlaps within a layer, coverage of study areas, and crosswalks.

Layers are split into grid cells and each cell is processed independently, which avoids pairwise polygon
comparisons and spreads large polygons across many tasks.
"""

import math

from pyspark.sql import DataFrame, Row

from tripmesh.functions import rings
from tripmesh.functions.sql import extend, literal, summarize
from tripmesh.kernels.faces import cell_faces
from tripmesh.operators.grid import (
    cover_with_cells,
    collect_layer_stats,
    floor_power_of_two,
    estimate_task_count,
)
from tripmesh.operators.zone_geometry import (
    BOUNDARY_LAYER,
    as_zone_layer,
    explode_member_pairs,
)
from tripmesh.operators.zone_index import ZoneIndex
from tripmesh.schemas import START_COLUMNS

# In square degrees. Records whose intersection is no larger than this are treated as touching, not overlapping.
MIN_OVERLAP = 1e-12
# In square degrees. Smaller gaps and overlaps are reported as 0.
MIN_COVERAGE = 1e-10

_EDGES_PER_CELL = 500
_FACE_SCHEMA = "members array<struct<feature_id:bigint,layer:string,centroidid:bigint,area:double>>, area double"


def overlay(zones: DataFrame, layers_apart: bool = False) -> DataFrame:
    """Compute the `area` covered by exactly each set of zone records (`members`, sorted by feature id).

    Args:
        layers_apart: Overlay each layer only with itself.
    """
    layer_stats = collect_layer_stats(zones)
    num_partitions = estimate_task_count(zones, layer_stats)
    shapes = zones.selectExpr(
        f"struct(feature_id, layer, centroidid, {rings.area('geometry')} AS area) AS member",
        "flatten(geometry) AS rings",
        f"{literal(_choose_scale(layer_stats))} AS scale",
    )
    cell_keys = ["cell_x", "cell_y", "sheet"]
    cells = extend(
        cover_with_cells(shapes, ["member"], num_partitions),
        sheet="member.layer" if layers_apart else "''",
    )
    faces = (
        cells.repartition(num_partitions, *cell_keys)
        .groupBy(*cell_keys)
        .applyInArrow(cell_faces, _FACE_SCHEMA)
    )
    return summarize(faces, ["sort_array(members) AS members"], area="sum(area)")


def find_overlaps(zones: DataFrame) -> DataFrame:
    """Find overlapping pairs of records within a layer, with the overlap area and its share of each record."""
    return _compute_overlap_areas(
        explode_member_pairs(overlay(zones, layers_apart=True))
    ).selectExpr(
        "a.feature_id AS feature_a",
        "b.feature_id AS feature_b",
        "a.layer",
        "a.centroidid AS centroidid_a",
        "b.centroidid AS centroidid_b",
        "overlap_area",
        "least(overlap_area / a.area, 1D) AS share_a",
        "least(overlap_area / b.area, 1D) AS share_b",
    )


def measure_coverage(zones: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Measure how much of each study area each layer leaves uncovered, covers once, and covers more than once."""
    layers = [row.layer for row in zones.select("layer").distinct().collect()]
    faces = overlay(
        as_zone_layer(boundaries).unionByName(zones, allowMissingColumns=True)
    )
    by_boundary = extend(
        faces,
        boundary_id=f"explode(filter(members, m -> m.layer = '{BOUNDARY_LAYER}').feature_id)",
    )
    by_layer = extend(by_boundary, layer=f"explode({literal(layers, 'array<string>')})")
    depth_conditions = {
        "boundary_area": ">= 0",
        "gap_area": "= 0",
        "single_area": "= 1",
        "multiple_area": "> 1",
    }
    areas = summarize(
        extend(by_layer, depth="size(filter(members, m -> m.layer = layer))"),
        ["boundary_id", "layer"],
        **{
            name: f"sum(IF(depth {condition}, area, 0))"
            for name, condition in depth_conditions.items()
        },
    )
    return extend(
        areas,
        **{
            name: f"IF({name} < {literal(MIN_COVERAGE)}, 0D, {name})"
            for name in depth_conditions
        },
    )


def area_crosswalk(
    zones: DataFrame, source: str = "analysis", target: str = "internal"
) -> DataFrame:
    """Compute the overlap area of each pair of `source` and `target` records, and its share of the source record."""
    faces = overlay(zones.filter(f"layer IN ({literal(source)}, {literal(target)})"))
    for side, layer in (("a", source), ("b", target)):
        faces = extend(
            faces,
            **{side: f"explode(filter(members, m -> m.layer = {literal(layer)}))"},
        )
    return _compute_overlap_areas(faces).selectExpr(
        f"a.feature_id AS {source}_feature",
        f"b.feature_id AS {target}_feature",
        f"a.centroidid AS {source}_id",
        f"b.centroidid AS {target}_id",
        "overlap_area",
        "least(overlap_area / a.area, 1D) AS area_share",
    )


def crosswalk_with_starts(
    zones: DataFrame,
    legs: DataFrame,
    source: str = "analysis",
    target: str = "internal",
) -> DataFrame:
    """Return `area_crosswalk` plus `starts`, the number of legs that start inside both records."""
    index = ZoneIndex.build(zones, [source, target])
    start_points = summarize(legs, START_COLUMNS, legs="count(*)")
    feature_cols = [f"{source}_feature", f"{target}_feature"]
    for layer, feature_col in zip((source, target), feature_cols):
        located = index.locate(start_points, *START_COLUMNS, literal(layer), "matches")
        start_points = extend(
            located, **{feature_col: "explode(matches.feature_id)"}
        ).drop("matches")
    start_counts = summarize(start_points, feature_cols, starts="sum(legs)")
    return extend(
        area_crosswalk(zones, source, target).join(start_counts, feature_cols, "left"),
        starts="coalesce(starts, 0)",
    )


def area_weights(
    zones: DataFrame, source: str = "analysis", target: str = "internal"
) -> DataFrame:
    """Compute `weight`, the fraction of each `source` zone's area that lies in each `target` zone, by zone id."""
    overlaps = summarize(
        area_crosswalk(zones, source, target).filter(f"{target}_id IS NOT NULL"),
        [f"{source}_id AS source", f"{target}_id AS target"],
        overlap_area="sum(overlap_area)",
    )
    source_areas = summarize(
        zones.filter(f"layer = {literal(source)}"),
        ["centroidid AS source"],
        area=f"sum({rings.area('geometry')})",
    )
    return overlaps.join(source_areas, "source").selectExpr(
        "source", "target", "overlap_area / area AS weight"
    )


def _compute_overlap_areas(paired_faces: DataFrame) -> DataFrame:
    overlaps = summarize(paired_faces, ["a", "b"], overlap_area="sum(area)")
    return overlaps.filter(f"overlap_area > {literal(MIN_OVERLAP)}")


def _choose_scale(layer_stats: list[Row]) -> float:
    """Choose a grid scale fine enough for the densest layer, capped so that cells never outnumber edges."""
    layers = [layer for layer in layer_stats if layer.area]
    if not layers:
        return 1.0
    target_cell_density = (
        max(layer.edges / layer.area for layer in layers) / _EDGES_PER_CELL
    )
    mean_edge_density = sum(layer.edges for layer in layers) / sum(
        layer.area for layer in layers
    )
    return floor_power_of_two(math.sqrt(min(target_cell_density, mean_edge_density)))
