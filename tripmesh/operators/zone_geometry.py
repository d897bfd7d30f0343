"""Geometry metrics for individual zones, and adjacency between zones."""

from pyspark.sql import DataFrame

from tripmesh.functions import rings
from tripmesh.functions.sql import extend, summarize
from tripmesh.operators.grid import explode_ring_edges

BOUNDARY_LAYER = "boundary"


def as_zone_layer(boundaries: DataFrame) -> DataFrame:
    """Convert study areas to the zone schema so that they can be indexed and overlaid like zones."""
    return boundaries.selectExpr(
        "boundary_id AS feature_id",
        f"'{BOUNDARY_LAYER}' AS layer",
        "boundary_id AS centroidid",
        "geometry",
    )


def get_city_limits(boundaries: DataFrame) -> DataFrame:
    """Return the study area with the lowest id as a single-record zone layer."""
    return as_zone_layer(boundaries.orderBy("boundary_id").limit(1))


def summarize_zones(zones: DataFrame) -> DataFrame:
    """Compute counts, area, perimeter, centroid and extent per layer and zone id. Records are summed, not dissolved."""
    records = extend(
        zones.filter("centroidid IS NOT NULL AND geometry IS NOT NULL"),
        moments=rings.ring_moments("geometry"),
        points="flatten(flatten(geometry))",
    )
    area = f"sum({rings.array_sum('moments.area')})"
    ring_lengths = f"transform(flatten(geometry), ring -> {rings.ring_length('ring')})"
    return summarize(
        records,
        ["layer", "centroidid"],
        n_records="count(*)",
        n_polygons="sum(size(geometry))",
        n_holes="sum(size(moments) - size(geometry))",
        area=area,
        perimeter=f"sum({rings.array_sum(ring_lengths)})",
        centroid_x=f"try_divide(sum({rings.array_sum('moments.x')}), {area})",
        centroid_y=f"try_divide(sum({rings.array_sum('moments.y')}), {area})",
        **{
            name: f"{name[:3]}({bound})"
            for name, bound in rings.bounding_box("points").items()
        },
    )


def measure_records(records: DataFrame) -> DataFrame:
    """Replace `geometry` with its counts, area and centroid. A null geometry gives zero counts and null metrics."""
    area, moment_x, moment_y = (
        rings.array_sum(f"moments.{name}") for name in ("area", "x", "y")
    )
    return extend(records, moments=rings.ring_moments("geometry")).selectExpr(
        *records.drop("geometry").columns,
        "coalesce(array_size(geometry), 0L) AS n_polygons",
        "coalesce(array_size(moments) - array_size(geometry), 0L) AS n_holes",
        "coalesce(array_size(flatten(flatten(geometry))), 0L) AS n_points",
        f"{area} AS area",
        f"try_divide({moment_x}, {area}) AS centroid_x",
        f"try_divide({moment_y}, {area}) AS centroid_y",
    )


def explode_member_pairs(groups: DataFrame) -> DataFrame:
    """Explode `members`, the records that share an area or border, into one row per unordered pair `a`, `b`."""
    exploded = groups.selectExpr("*", "posexplode(members) AS (position, a)")
    return extend(
        exploded, b="explode(slice(members, position + 2, size(members)))"
    ).drop("members", "position")


def compute_adjacency(zones: DataFrame) -> DataFrame:
    """Return pairs of records that share edges, with the length of their common border.

    Internal and external records are compared together; analysis records are compared only with each other.
    """
    zone_rings = zones.selectExpr(
        "layer = 'analysis' AS is_analysis",
        "struct(feature_id, layer, centroidid) AS record",
        "explode(flatten(geometry)) AS ring",
    )
    endpoints_sql = "named_struct('x', x1, 'y', y1), named_struct('x', x2, 'y', y2)"
    edges = summarize(
        explode_ring_edges(zone_rings, ["is_analysis", "record"]).filter(
            "x1 != x2 OR y1 != y2"
        ),
        [
            "is_analysis",
            f"least({endpoints_sql}) AS p",
            f"greatest({endpoints_sql}) AS q",
        ],
        members="sort_array(collect_set(record))",
    )
    borders = summarize(
        edges.filter("size(members) > 1"),
        ["members"],
        edges="count(*)",
        length="sum(hypot(q.x - p.x, q.y - p.y))",
    )
    fields_by_alias = {
        "feature": "feature_id",
        "layer": "layer",
        "centroidid": "centroidid",
    }
    return summarize(
        explode_member_pairs(borders),
        [
            f"{member}.{field} AS {alias}_{member}"
            for alias, field in fields_by_alias.items()
            for member in "ab"
        ],
        shared_edges="sum(edges)",
        border_length="sum(length)",
    )
