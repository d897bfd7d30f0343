"""Transform legs into origin-destination (OD) rows and trips.

A leg with m origin matches and n destination matches produces m * n OD rows; an unmatched endpoint counts
as one match with a null id. A trip is an OD row with both zone ids and a parseable start time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tripmesh.functions.numbers import nan_as_null
from tripmesh.functions.sql import evaluate_once, extend, literal, collect_aggregates
from tripmesh.functions.time import PACIFIC_BUCKETING, TimeBucketing
from tripmesh.operators.grid import MAX_BROADCAST_BYTES
from tripmesh.operators.lookup import salted_join
from tripmesh.operators.ordering import Blocks
from tripmesh.operators.zone_index import ZoneIndex
from tripmesh.schemas import (
    COORDINATE_COLUMNS,
    END_COLUMNS,
    FLOWS,
    OD_COLUMNS,
    START_COLUMNS,
)
from tripmesh.session import materialize

ORIGIN_LAYER = "IF(flow = 'ext_int', 'external', 'internal')"
DESTINATION_LAYER = "IF(flow = 'int_ext', 'external', 'internal')"
IS_FLOW_LAYER = "layer IN ('internal', 'external')"
IS_ZONED = "centroidid_o IS NOT NULL AND centroidid_d IS NOT NULL"


def index_flow_zones(zones: DataFrame) -> ZoneIndex:
    """Build a spatial index of the internal and external layers, which the three flows are matched against."""
    return ZoneIndex.build(zones, ["internal", "external"])


def nan_to_null(legs: DataFrame) -> DataFrame:
    """Replace NaN coordinates with null."""
    return extend(legs, **{name: nan_as_null(name) for name in COORDINATE_COLUMNS})


def leg_ends(legs: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot each leg to two rows, with `keep_cols`, `endpoint` ('start' or 'end'), `layer`, `x` and `y`."""
    stack_args = ", ".join(
        f"'{name}', {layer}, {nan_as_null(x)}, {nan_as_null(y)}"
        for name, layer, (x, y) in (
            ("start", ORIGIN_LAYER, START_COLUMNS),
            ("end", DESTINATION_LAYER, END_COLUMNS),
        )
    )
    return legs.selectExpr(
        *keep_cols, f"stack(2, {stack_args}) AS (endpoint, layer, x, y)"
    )


def number_legs(legs: DataFrame, wanted: str | None = None) -> DataFrame:
    """Add or replace `objectid`, a leg's 1-based row number within its flow, ordered by `arrival_no`."""
    return (
        _split_legs_into_blocks(legs)
        .numbered("objectid", len(FLOWS), wanted)
        .drop("group_size")
    )


def number_and_count_legs(legs: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Like `number_legs`, but also return each flow's leg count. Per-flow jobs share a single counting pass."""
    blocks = _split_legs_into_blocks(legs).measured()
    flow_counts = blocks.spans.filter("first_position = 1").select("flow", "group_size")
    return blocks.numbered("objectid", len(FLOWS)).drop("group_size"), dict(
        flow_counts.collect()
    )


def locate_legs(
    legs: DataFrame, index: ZoneIndex, layer: str | None = None
) -> DataFrame:
    """Add the arrays `origins` and `destinations`: the zone records that contain each endpoint.

    Args:
        layer: Match both endpoints against this layer instead of the layers implied by the leg's flow.
    """
    origin_layer, destination_layer = (
        (literal(layer),) * 2 if layer else (ORIGIN_LAYER, DESTINATION_LAYER)
    )
    with_origins = index.locate(
        nan_to_null(legs), *START_COLUMNS, origin_layer, "origins"
    )
    return index.locate(with_origins, *END_COLUMNS, destination_layer, "destinations")


def explode_zone_matches(located_legs: DataFrame) -> DataFrame:
    """Explode located legs to one row per combination of origin and destination match."""
    by_origin = extend(located_legs, centroidid_o="explode_outer(origins.centroidid)")
    return extend(
        by_origin, centroidid_d="explode_outer(destinations.centroidid)"
    ).drop("origins", "destinations")


def assign_zones(
    legs: DataFrame, index: ZoneIndex, layer: str | None = None
) -> DataFrame:
    """Add `centroidid_o` and `centroidid_d` to a batch or streaming DataFrame of legs."""
    return explode_zone_matches(locate_legs(legs, index, layer))


def od_table(legs: DataFrame, index: ZoneIndex) -> DataFrame:
    """Build the OD table: `flow` and the nine OD columns, ordered by `objectid` within each flow."""
    return build_ordered_od_rows(number_legs(legs), index)


def build_ordered_od_rows(numbered_legs: DataFrame, index: ZoneIndex) -> DataFrame:
    """Like `od_table`, but for legs that already have an `objectid` and are sorted by it."""
    od_rows = assign_zones(numbered_legs, index).select("flow", *OD_COLUMNS)
    # A broadcast zone join preserves row order, so only a shuffle join needs another sort.
    return od_rows if index.is_broadcast else od_rows.orderBy("flow", "objectid")


def with_zone_attributes(
    located_legs: DataFrame,
    zone_records: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Like `explode_zone_matches`, but add all columns of the matched `zone_records` as `<name>_o` and `<name>_d`.

    The suffixes stop zone columns, such as OBJECTID, from colliding with leg columns. Unmatched endpoints get nulls.

    Args:
        zone_records: One row per `feature_id`, with arbitrary attribute columns.
    """
    stats = collect_aggregates(
        zone_records,
        size="sum(octet_length(CAST(struct(*) AS string)))",
        rows="count(*)",
    )
    can_broadcast = (stats.size or 0) + 16 * stats.rows * (
        len(zone_records.columns) + 4
    ) <= max_broadcast_bytes
    df = located_legs
    for suffix, matches_col in (("o", "origins"), ("d", "destinations")):
        join_key = f"feature_id_{suffix}"
        attributes = zone_records.toDF(
            *(f"{name}_{suffix}" for name in zone_records.columns)
        )
        df = extend(df, **{join_key: f"explode_outer({matches_col}.feature_id)"}).drop(
            matches_col
        )
        if can_broadcast:
            df = df.join(broadcast(attributes), join_key, "left")
        else:
            df = salted_join(
                materialize(df), attributes, [join_key], "left", spread=["arrival_no"]
            )
    return df


def with_bucket(
    legs: DataFrame, bucketing: TimeBucketing = PACIFIC_BUCKETING
) -> DataFrame:
    """Add `bucket_utc`, the interval in which a leg starts, or null if its start time cannot be parsed."""
    return extend(legs, bucket_utc=evaluate_once(bucketing.start_bucket()))


def filter_timed_legs(
    legs: DataFrame, bucketing: TimeBucketing = PACIFIC_BUCKETING
) -> DataFrame:
    """Keep the legs with a parseable start time and add their `bucket_utc`."""
    return with_bucket(legs, bucketing).filter("bucket_utc IS NOT NULL")


def trips(
    od_rows: DataFrame, bucketing: TimeBucketing = PACIFIC_BUCKETING
) -> DataFrame:
    """Keep the OD rows that qualify as trips, and add `bucket_utc` and a `trips` count of 1.

    The count column lets every demand report accept either these rows or a stored matrix.
    """
    return extend(filter_timed_legs(od_rows.filter(IS_ZONED), bucketing), trips="1L")


def time_buckets(
    legs: DataFrame, bucketing: TimeBucketing = PACIFIC_BUCKETING
) -> DataFrame:
    """Return each leg's parsed start time, its interval, and that interval's local label and UTC offset."""
    parsed = legs.selectExpr(
        "arrival_no", f"{bucketing.parse('start_time')} AS start_utc"
    )
    bucketed = extend(parsed, bucket_utc=bucketing.bucket("start_utc"))
    return extend(
        bucketed,
        dt_15=bucketing.label("bucket_utc"),
        utc_offset_min=bucketing.offset_minutes("bucket_utc"),
    )


def find_multi_zone_legs(legs: DataFrame, index: ZoneIndex) -> DataFrame:
    """Find legs that match several overlapping zone records and are therefore counted more than once in matrices."""

    def format_zone_ids(matches_col: str) -> str:
        return f"array_join(sort_array(array_distinct({matches_col}.centroidid)), ',')"

    located_legs = locate_legs(number_legs(legs), index)
    return located_legs.filter(
        "size(origins) > 1 OR size(destinations) > 1"
    ).selectExpr(
        "flow",
        "objectid",
        "leg_id",
        "bigint(size(origins)) AS origin_matches",
        "bigint(size(destinations)) AS destination_matches",
        f"{format_zone_ids('origins')} AS origin_ids",
        f"{format_zone_ids('destinations')} AS destination_ids",
        "greatest(size(origins), 1L) * greatest(size(destinations), 1L) AS od_rows",
    )


def lookup_rows(
    legs: DataFrame, index: ZoneIndex, row_labels: Sequence[int]
) -> DataFrame:
    """Return all OD rows for the legs at the given 0-based positions in each flow.

    Only blocks that contain a requested position are sorted and matched.
    """
    positions = literal([label + 1 for label in row_labels], "array<bigint>")
    numbered_legs = number_legs(
        legs,
        wanted=f"exists({positions}, p -> first_position <= p AND p <= last_position)",
    )
    od_rows = assign_zones(
        numbered_legs.filter(f"array_contains({positions}, objectid)"), index
    )
    return od_rows.selectExpr("flow", "objectid - 1 AS row_label", *OD_COLUMNS)


def _split_legs_into_blocks(legs: DataFrame) -> Blocks:
    return Blocks.cut(legs.drop("objectid"), ["flow"], ["arrival_no"])
