"""Classify leg endpoints that match no zone and find the nearest zone for each."""

from pyspark.sql import DataFrame

from tripmesh.functions.points import is_valid_point
from tripmesh.functions.sql import extend, literal, summarize
from tripmesh.operators import od
from tripmesh.operators.box_join import box_join
from tripmesh.operators.grid import EDGE_BOX, explode_ring_edges
from tripmesh.operators.lookup import salted_join
from tripmesh.operators.zone_index import ZoneIndex
from tripmesh.schemas import require_wgs84
from tripmesh.session import materialize

# Distances within this tolerance, in degrees, are treated as equal.
DISTANCE_TOLERANCE = 1e-12


def find_unmatched_ends(legs: DataFrame, zones: DataFrame) -> DataFrame:
    """Return endpoints in no record of their layer, with x, y and a `reason`: unusable, on_edge, in_hole or outside."""
    require_wgs84(zones)
    # Part 0 is the record's full geometry; the remaining parts are its holes, indexed as separate polygons.
    holes_sql = "transform(flatten(transform(geometry, p -> slice(p, 2, size(p)))), hole -> array(array(hole)))"
    parts = zones.filter(od.IS_FLOW_LAYER).selectExpr(
        "layer",
        "feature_id",
        f"posexplode(concat(array(geometry), {holes_sql})) AS (part_no, geometry)",
    )
    index = ZoneIndex.build(parts, attributes=["feature_id", "part_no"])
    located = index.locate(
        od.leg_ends(legs, "arrival_no", "flow"),
        "x",
        "y",
        "layer",
        "inside",
        touching="touched",
    )
    reason_sql = f"""CASE
        WHEN NOT {is_valid_point("x", "y")} THEN 'unusable'
        WHEN size(touched) > 0 THEN 'on_edge'
        WHEN size(inside) > 0 THEN 'in_hole'
        ELSE 'outside'
    END"""
    return located.filter("NOT array_contains(inside.part_no, 0)").selectExpr(
        "arrival_no", "endpoint", "flow", "layer", f"{reason_sql} AS reason", "x", "y"
    )


def snap_to_nearest_zone(
    endpoints: DataFrame, zones: DataFrame, max_distance: float = 0.005
) -> DataFrame:
    """Add the `centroidid` and `distance_deg` of the nearest zone boundary in each point's layer.

    Both are null if no boundary is within `max_distance` degrees; ties go to the lowest id. Points are
    deduplicated first and compared only against nearby edges.
    """
    point_keys = ["layer", "x", "y"]
    endpoints = materialize(endpoints)
    zone_rings = zones.filter(
        f"{od.IS_FLOW_LAYER} AND centroidid IS NOT NULL"
    ).selectExpr(
        "layer AS zone_layer", "centroidid", "explode(flatten(geometry)) AS ring"
    )
    margin = literal(max_distance + DISTANCE_TOLERANCE)
    buffered_bbox = [
        f"{bound} {sign} {margin}" for bound, sign in zip(EDGE_BOX, "--++")
    ]
    edges = explode_ring_edges(zone_rings, ["zone_layer", "centroidid"])
    candidates = box_join(
        endpoints.select(*point_keys).distinct(),
        ("x", "y", "x", "y"),
        edges,
        buffered_bbox,
        cells_across=1 << 20,
    )

    projection_sql = "try_divide((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1), pow(x2 - x1, 2) + pow(y2 - y1, 2))"
    projected = extend(
        candidates.filter("layer = zone_layer"),
        along=f"least(greatest({projection_sql}, 0), 1)",
    )
    zone_distances = summarize(
        projected,
        [*point_keys, "centroidid"],
        apart="min(hypot(x - x1 - along * (x2 - x1), y - y1 - along * (y2 - y1)))",
    )
    tolerance = literal(DISTANCE_TOLERANCE)
    normalized = extend(zone_distances, apart=f"IF(apart < {tolerance}, 0D, apart)")
    nearest_with_ties = extend(
        normalized, distance_deg="min(apart) OVER (PARTITION BY layer, x, y)"
    ).filter(
        f"distance_deg <= {literal(max_distance)} AND apart <= distance_deg + {tolerance}"
    )
    nearest = summarize(
        nearest_with_ties,
        point_keys,
        centroidid="min(centroidid)",
        distance_deg="min(distance_deg)",
    )
    return salted_join(endpoints, nearest, point_keys, "left")
