"""Measure the length of each leg's straight-line segment within each zone."""

from pyspark.sql import DataFrame

from tripmesh.functions import rings
from tripmesh.functions.sql import extend, literal, summarize
from tripmesh.operators import od
from tripmesh.operators.box_join import box_join
from tripmesh.operators.lengths import BOTH_ENDS_USABLE
from tripmesh.operators.zone_index import ZoneIndex
from tripmesh.schemas import COORDINATE_COLUMNS, END_COLUMNS, START_COLUMNS
from tripmesh.session import get_parallelism

# A leg must have more than this length, in degrees, inside a zone to count as a visit.
MIN_VISIT_LENGTH = 1e-9

_EDGES_PER_CHUNK = 12
_X, _Y = START_COLUMNS

# Whether the infinite line through the leg intersects the bounding box min_x .. max_y. May give false positives.
_LINE_INTERSECTS_BOX = (
    f"abs(dx * (min_y + max_y - 2 * {_Y}) - dy * (min_x + max_x - 2 * {_X})) "
    "<= abs(dx) * (max_y - min_y + 1e-9) + abs(dy) * (max_x - min_x + 1e-9)"
)


def measure_through_traffic(
    legs: DataFrame, zones: DataFrame, layer: str = "internal"
) -> DataFrame:
    """Compute visiting legs, through legs (neither endpoint inside) and total intersection length per zone record."""
    records = zones.filter(f"layer = {literal(layer)} AND geometry IS NOT NULL")
    routes = summarize(
        legs.filter(BOTH_ENDS_USABLE), COORDINATE_COLUMNS, legs="count(*)"
    )
    # Partition by route now so that the far more numerous crossings can be aggregated without another shuffle.
    hashed = extend(routes, route_hash=f"xxhash64({', '.join(COORDINATE_COLUMNS)})")
    partitioned = hashed.repartition(get_parallelism(legs.sparkSession), "route_hash")
    located = od.locate_legs(partitioned, ZoneIndex.build(records), layer).selectExpr(
        "route_hash",
        *COORDINATE_COLUMNS,
        "legs",
        "concat(origins.feature_id, destinations.feature_id) AS end_zones",
        f"{END_COLUMNS[0]} - {_X} AS dx",
        f"{END_COLUMNS[1]} - {_Y} AS dy",
    )
    visits = _intersection_lengths(
        _join_candidate_records(located.filter("dx != 0 OR dy != 0"), records)
    )
    totals = summarize(
        visits.filter(f"length_deg > {literal(MIN_VISIT_LENGTH)}"),
        ["feature_id"],
        visiting_legs="sum(legs)",
        through_legs="sum(through_legs)",
        length_deg="sum(legs * length_deg)",
    )
    metric_columns = totals.columns[1:]
    return (
        records.select("feature_id", "centroidid")
        .join(totals, "feature_id", "left")
        .na.fill(0, metric_columns)
    )


def _join_candidate_records(routes: DataFrame, records: DataFrame) -> DataFrame:
    """Join routes to the records they may intersect. Rings are split into edge chunks, each with a bounding box."""
    chunk_starts = f"sequence(1, size(ring) - 1, {_EDGES_PER_CHUNK})"
    chunks_sql = f"""flatten(transform({rings.oriented_rings("geometry")}, ring ->
        transform({chunk_starts}, at -> slice(ring, at, {_EDGES_PER_CHUNK + 1}))))"""
    chunk_bbox = ", ".join(
        f"'{name}', {bound}" for name, bound in rings.bounding_box("run").items()
    )
    chunked_records = extend(
        records, **rings.bounding_box("flatten(flatten(geometry))")
    ).selectExpr(
        "feature_id",
        *rings.BBOX_COLUMNS,
        f"transform({chunks_sql}, run -> named_struct({chunk_bbox}, 'edges', {rings.edges('run')})) AS runs",
    )
    route_bbox = [
        f"{func}({start}, {end})"
        for func in ("least", "greatest")
        for start, end in zip(START_COLUMNS, END_COLUMNS)
    ]
    chunk_bytes = 64 * (_EDGES_PER_CHUNK + 1)
    candidates = box_join(
        routes,
        route_bbox,
        chunked_records,
        rings.BBOX_COLUMNS,
        feature_bytes=f"size(runs) * {chunk_bytes}L",
    )
    return candidates.filter(_LINE_INTERSECTS_BOX)


def _intersection_lengths(candidates: DataFrame) -> DataFrame:
    """Compute the length of each route inside each record by summing over the edges that its line crosses.

    With positions along the route clamped to 0..1, every exit adds its position and every entry
    subtracts it. An edge that only touches the line counts half, and overlap with a collinear edge is excluded.
    """
    group_keys = [
        "route_hash",
        *COORDINATE_COLUMNS,
        "dx",
        "dy",
        "feature_id",
        "legs",
        "through_legs",
    ]
    flagged = extend(
        candidates, through_legs="IF(array_contains(end_zones, feature_id), 0, legs)"
    )
    edges = (
        flagged.selectExpr(*group_keys, "inline(runs)")
        .filter(_LINE_INTERSECTS_BOX)
        .selectExpr(*group_keys, "inline(edges)")
    )
    projected = extend(
        edges,
        **{
            f"side{end}": f"dx * (y{end} - {_Y}) - dy * (x{end} - {_X})" for end in "12"
        },
        **{
            f"at{end}": f"(dx * (x{end} - {_X}) + dy * (y{end} - {_Y})) / (dx * dx + dy * dy)"
            for end in "12"
        },
    )

    def clamp(position: str) -> str:
        return f"least(greatest({position}, 0), 1)"

    crossing_position = clamp("at1 + (at2 - at1) * side1 / (side1 - side2)")
    edge_contribution = f"""IF(side1 = side2,
        -abs({clamp("at2")} - {clamp("at1")}),
        (signum(side2) - signum(side1)) * {crossing_position}) / 2"""
    crossed_edges = projected.filter("signum(side1) * signum(side2) <= 0")
    return summarize(
        crossed_edges,
        group_keys,
        length_deg=f"sum({edge_contribution}) * hypot(dx, dy)",
    )
