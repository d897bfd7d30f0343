"""Data previews and feature tables for map rendering."""

from pyspark.sql import DataFrame

from tripmesh.functions.rings import BBOX_COLUMNS, bounding_box
from tripmesh.functions.sql import extend, literal, summarize
from tripmesh.operators import od
from tripmesh.schemas import END_COLUMNS, LEG_COLUMNS, START_COLUMNS, with_srid

# Map layers from bottom to top, with their colours.
LAYER_COLORS = {"internal": "black", "external": "green", "start": "red", "end": "blue"}


def preview_legs(legs: DataFrame, rows: int = 5) -> DataFrame:
    """Return the first `rows` legs of each flow, with a 0-based row label and the flow's row and column counts."""
    # Spark applies a limit on row_number in each input partition, before the shuffle.
    first_legs = extend(
        legs, position="row_number() OVER (PARTITION BY flow ORDER BY arrival_no)"
    ).filter(f"position <= {rows}")
    with_row_counts = od.nan_to_null(first_legs).join(
        summarize(legs, ["flow"], n_rows="count(*)"), "flow"
    )
    return with_row_counts.selectExpr(
        "flow",
        "position - 1L AS row_label",
        *LEG_COLUMNS,
        "n_rows",
        f"{len(LEG_COLUMNS)} AS n_columns",
    )


def build_map_features(legs: DataFrame, zones: DataFrame) -> DataFrame:
    """Union zones and leg endpoints into one table with draw order, colour and bounding box.

    Each endpoint is represented as a single-vertex ring.
    """
    zones_with_vertices = extend(
        zones.filter(f"{od.IS_FLOW_LAYER} AND geometry IS NOT NULL"),
        points="flatten(flatten(geometry))",
    )
    zone_features = extend(
        zones_with_vertices, n_points="bigint(size(points))", **bounding_box("points")
    ).select("layer", "feature_id", "centroidid", "n_points", *BBOX_COLUMNS, "geometry")
    endpoints = od.leg_ends(legs, "arrival_no", "flow").filter(
        "x IS NOT NULL AND y IS NOT NULL"
    )
    point_features = endpoints.selectExpr(
        "endpoint AS layer",
        "arrival_no AS feature_id",
        "flow",
        "1L AS n_points",
        *(f"{bound[-1]} AS {bound}" for bound in BBOX_COLUMNS),
        "array(array(array(struct(x, y)))) AS geometry",
    )
    draw_order = {layer: order for order, layer in enumerate(LAYER_COLORS, start=1)}
    features = zone_features.unionByName(
        point_features, allowMissingColumns=True
    ).selectExpr(
        "layer",
        "feature_id",
        f"int({literal(draw_order)}[layer]) AS draw_order",
        f"{literal(LAYER_COLORS)}[layer] AS color",
        "flow",
        "centroidid",
        "n_points",
        *BBOX_COLUMNS,
        "geometry",
    )
    return with_srid(features)


def features_in_viewport(
    legs: DataFrame,
    zones: DataFrame,
    west: float,
    south: float,
    east: float,
    north: float,
) -> DataFrame:
    """Return the `build_map_features` rows whose bounding box overlaps or touches the viewport.

    The viewport filter is pushed down to the legs scan.
    """

    def intersects_viewport(min_x: str, min_y: str, max_x: str, max_y: str) -> str:
        return (
            f"({max_x} >= {literal(west)} AND {min_x} <= {literal(east)} "
            f"AND {max_y} >= {literal(south)} AND {min_y} <= {literal(north)})"
        )

    return build_map_features(
        legs.filter(
            f"{intersects_viewport(*START_COLUMNS, *START_COLUMNS)} OR {intersects_viewport(*END_COLUMNS, *END_COLUMNS)}"
        ),
        zones,
    ).filter(intersects_viewport(*BBOX_COLUMNS))
