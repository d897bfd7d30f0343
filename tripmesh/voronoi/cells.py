"""Derive ridges, neighbors and closed cell polygons from a Voronoi diagram."""

from pyspark.sql import DataFrame

from tripmesh.functions import rings
from tripmesh.functions.sql import evaluate_once, extend, literal
from tripmesh.schemas import with_srid
from tripmesh.voronoi.sites import compute_site_extent

# Points within this distance, in degrees, are treated as coincident.
POINT_TOLERANCE = 1e-9

_NONDEGENERATE_RIDGES_SQL = f"filter(ridges, r -> coalesce(hypot(r.x2 - r.x1, r.y2 - r.y1) > {literal(POINT_TOLERANCE)}, true))"


def extract_ridges(diagram: DataFrame) -> DataFrame:
    """Return one row per pair of sites whose cells share more than a point."""
    ridges = diagram.selectExpr(
        "site_id AS site_a", f"inline({_NONDEGENERATE_RIDGES_SQL})"
    ).filter("site_a < site_id")
    return ridges.selectExpr(
        "site_a",
        "site_id AS site_b",
        "x1",
        "y1",
        "x2",
        "y2",
        "int(x1 IS NULL) + int(x2 IS NULL) AS infinite_ends",
    )


def find_neighbors(diagram: DataFrame) -> DataFrame:
    """Return each site's neighbors and whether its cell is bounded."""
    neighbors = extend(diagram, ridges=_NONDEGENERATE_RIDGES_SQL).selectExpr(
        "site_id",
        "bigint(size(ridges)) AS n_neighbors",
        "array_join(sort_array(ridges.site_id), ',') AS neighbor_ids",
        "bigint(size(filter(ridges, r -> r.x1 IS NULL OR r.x2 IS NULL))) AS infinite_ridges",
    )
    return extend(neighbors, bounded="n_neighbors > 0 AND infinite_ridges = 0")


def close_cells(diagram: DataFrame, radius: float | None = None) -> DataFrame:
    """Return each cell's `vertices`, sorted by angle around their mean. Returns no rows if all sites are collinear.

    Args:
        radius: Distance from its finite end at which an infinite ridge is truncated; see `compute_site_extent`
            for the default.
    """
    if radius is None:
        radius = compute_site_extent(diagram).collect()[0].radius or 0.0

    def far_point_sql(endpoint: int, sign: str) -> str:
        scale = f"{sign} {literal(radius)} / hypot(r.x - x, r.y - y)"
        return f"named_struct('x', r.x{endpoint} {scale} * (y - r.y), 'y', r.y{endpoint} {scale} * (r.x - x), 'is_far', true)"

    start_point = "named_struct('x', r.x1, 'y', r.y1, 'is_far', false)"
    corners = f"""flatten(transform({_NONDEGENERATE_RIDGES_SQL}, r -> CASE
        WHEN r.x1 IS NULL THEN array({far_point_sql(2, "-")})
        WHEN r.x2 IS NULL THEN array({start_point}, {far_point_sql(1, "+")})
        ELSE array({start_point})
    END))"""
    with_corners = extend(
        diagram.filter("exists(ridges, r -> r.x1 IS NOT NULL)"), corners=corners
    )
    means = {
        f"mean_{axis}": f"try_divide({rings.array_sum(f'corners.{axis}')}, size(corners))"
        for axis in "xy"
    }
    by_angle = "transform(corners, c -> named_struct('angle', atan2(c.y - mean_y, c.x - mean_x), 'corner', c))"
    with_vertices = extend(
        extend(with_corners, **means),
        vertices=evaluate_once(f"sort_array({by_angle}).corner"),
    )
    return with_vertices.select("site_id", "vertices")


def explode_cell_vertices(closed_cells: DataFrame) -> DataFrame:
    """Explode the output of `close_cells` into one row per vertex, numbered from 1."""
    exploded = closed_cells.selectExpr(
        "site_id", "posexplode(vertices) AS (at, vertex)"
    )
    return exploded.selectExpr("site_id", "at + 1 AS vertex_no", "vertex.*")


def build_cell_polygons(closed_cells: DataFrame) -> DataFrame:
    """Convert the output of `close_cells` to polygons with their area and perimeter."""
    ring = "transform(concat(vertices, slice(vertices, 1, 1)), v -> struct(v.x, v.y))"
    polygons = extend(closed_cells, ring=ring).selectExpr(
        "site_id",
        "size(ring) AS n_points",
        f"{rings.signed_area('ring')} AS area",
        f"{rings.ring_length('ring')} AS perimeter",
        "array_contains(vertices.is_far, true) AS was_unbounded",
        "array(array(ring)) AS geometry",
    )
    return with_srid(polygons)
