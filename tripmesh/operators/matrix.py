"""Demand matrices: trip counts per zone pair and interval, in sparse and wide formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmesh.functions.sql import extend, literal, summarize
from tripmesh.functions.time import PACIFIC_BUCKETING, TimeBucketing
from tripmesh.operators import od
from tripmesh.schemas import MATRIX_CELL_KEY, ZONE_PAIR
from tripmesh.session import materialize

# Renders a `to_wide_rows` row as CSV. Zeros are written in runs, so the cost scales with the non-zero cells.
LINE_TEXT = """coalesce(header_text, concat(
    centroidid_o, ',', centroidid_d,
    array_join(transform(filled, (cell, i) ->
        concat(repeat(',0', cell.interval_no - IF(i = 0, 0, filled[i - 1].interval_no) - 1), ',', cell.trips)), ''),
    repeat(',0', width - element_at(filled, -1).interval_no)))"""
LINE_ORDER = (*ZONE_PAIR, "header_no")


def count_trips(
    trips: DataFrame, by: Sequence[str] = ("flow",), **extra_aggs: str
) -> DataFrame:
    """Build the sparse matrix: one cell per zone pair and interval that has trips, plus any extra aggregates."""
    return summarize(trips, [*by, *MATRIX_CELL_KEY], trips="sum(trips)", **extra_aggs)


def pair_totals(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum trips per zone pair over the whole period."""
    return summarize(trips, [*by, *ZONE_PAIR], trips="sum(trips)")


def with_interval_labels(
    cells: DataFrame, bucketing: TimeBucketing = PACIFIC_BUCKETING
) -> DataFrame:
    """Insert the local-time label column `dt_15` after `bucket_utc`."""
    insert_at = cells.columns.index("bucket_utc") + 1
    return cells.selectExpr(
        *cells.columns[:insert_at],
        f"{bucketing.label('bucket_utc')} AS dt_15",
        *cells.columns[insert_at:],
    )


def count_weighted_trips(
    located_legs: DataFrame, bucketing: TimeBucketing = PACIFIC_BUCKETING
) -> DataFrame:
    """Build the sparse matrix with `weighted_trips`, where each of a leg's k trips has weight 1/k."""
    trips_per_leg = "size(array_compact(origins.centroidid)) * bigint(size(array_compact(destinations.centroidid)))"
    trips = od.trips(
        od.explode_zone_matches(extend(located_legs, leg_trips=trips_per_leg)),
        bucketing,
    )
    return count_trips(trips, weighted_trips="sum(1 / leg_trips)")


def matrix_shape(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the row count (`zone_pairs`), column count (`intervals`) and total (`trips`) of each matrix."""
    return summarize(
        cells,
        by,
        zone_pairs="count(DISTINCT centroidid_o, centroidid_d)",
        intervals="count(DISTINCT bucket_utc)",
        trips="coalesce(sum(trips), 0)",
    )


def to_wide_rows(
    cells: DataFrame, bucketing: TimeBucketing = PACIFIC_BUCKETING
) -> DataFrame:
    """Return one sparse row per line of each flow's wide matrix. Sort by `LINE_ORDER` and render with `LINE_TEXT`.

    `cells` is scanned twice, so it should be stored or materialised. No aggregation group is larger than one line.
    """
    intervals = extend(
        cells.select("flow", "bucket_utc").distinct(),
        interval_no="row_number() OVER (PARTITION BY flow ORDER BY bucket_utc)",
        width="int(count(*) OVER (PARTITION BY flow))",
    )
    label = f"named_struct('at', bucket_utc, 'text', {bucketing.label('bucket_utc')})"
    header_rows = summarize(
        intervals, ["flow"], labels=f"sort_array(collect_list({label})).text"
    ).selectExpr(
        "flow",
        """posexplode(array(
            ',' || repeat(',count', size(labels)),
            'dt_15,,' || array_join(labels, ','),
            'CentroidID_O,CentroidID_D' || repeat(',', size(labels)))) AS (header_no, header_text)""",
    )
    data_rows = summarize(
        cells.join(intervals, ["flow", "bucket_utc"]),
        ["flow", *ZONE_PAIR, "width"],
        filled="sort_array(collect_list(struct(interval_no, trips)))",
    )
    return header_rows.unionByName(data_rows, allowMissingColumns=True)


def to_wide_csv_lines(
    cells: DataFrame, bucketing: TimeBucketing = PACIFIC_BUCKETING
) -> DataFrame:
    """Render each flow's wide matrix as numbered CSV lines: three header lines, then one line per zone pair."""
    origins = summarize(
        cells, ["flow", "centroidid_o"], pairs="count(DISTINCT centroidid_d)"
    )
    offsets = extend(
        origins,
        above="3 + sum(pairs) OVER (PARTITION BY flow ORDER BY centroidid_o) - pairs",
    )
    rows = to_wide_rows(cells, bucketing).join(
        offsets, ["flow", "centroidid_o"], "left"
    )
    rows = rows.repartitionByRange("flow", "centroidid_o")
    row_number = "row_number() OVER (PARTITION BY flow, centroidid_o ORDER BY centroidid_d, header_no)"
    return materialize(
        rows.selectExpr(
            "flow",
            f"coalesce(above, 0) + {row_number} AS line_no",
            f"{LINE_TEXT} AS line_text",
        )
    )


def pivot_dated_intervals(
    cells: DataFrame, flow: str, bucketing: TimeBucketing = PACIFIC_BUCKETING
) -> DataFrame:
    """Pivot one flow's matrix to one row per zone pair and one zero-filled column per interval that has trips.

    Columns are named by interval label and ordered by UTC time. `cells` is scanned twice, so it should be stored or
    materialised. Only the labels are collected to the driver, and zeros are filled in after the shuffle.
    """
    cells = cells.filter(f"flow = {literal(flow)}")
    intervals = (
        cells.select("bucket_utc")
        .distinct()
        .selectExpr("bucket_utc", bucketing.label("bucket_utc"))
        .collect()
    )
    schema = ", ".join(
        f"`{name}` bigint"
        for name in (*ZONE_PAIR, *(label for _, label in sorted(intervals)))
    )
    data_rows = to_wide_rows(cells, bucketing).filter("header_no IS NULL")
    return data_rows.selectExpr(
        f"inline(array(from_csv({LINE_TEXT}, '{schema}', map('maxColumns', '{len(intervals) + 3}'))))"
    )


def describe_interval_columns(pivoted: DataFrame) -> DataFrame:
    """Profile each interval column of a `pivot_dated_intervals` result.

    Reports the column's position, label, cell count, zero count, trip total and busiest zone pair.
    """
    labels = pivoted.columns[len(ZONE_PAIR) :]
    counts = (
        f"CAST(array({', '.join(f'`{label}`' for label in labels)}) AS array<bigint>)"
    )
    cells = pivoted.selectExpr(*ZONE_PAIR, f"posexplode({counts}) AS (at, trips)")
    # Most cells are zero, so pre-aggregate those to avoid sorting them.
    nonzero_pair_cols = [f"IF(trips = 0, NULL, {name}) AS {name}" for name in ZONE_PAIR]
    column_stats = summarize(
        summarize(cells, ["at", "trips", *nonzero_pair_cols], cells="count(*)"),
        ["at"],
        zone_pairs="sum(cells)",
        zero_cells="sum(IF(trips = 0, cells, 0))",
        trips="sum(trips)",
        top="min(struct(-trips AS ranking, centroidid_o, centroidid_d))",
    )
    return column_stats.selectExpr(
        "at + 1L AS column_no",
        f"split({literal(','.join(labels))}, ',')[at] AS dt_15",
        "zone_pairs",
        "zero_cells",
        "trips",
        "-top.ranking AS max_trips",
        *(f"top.{name} AS top_{name}" for name in ZONE_PAIR),
    )


def pivot_intervals(
    cells: DataFrame,
    labels: Sequence[str],
    bucketing: TimeBucketing = PACIFIC_BUCKETING,
) -> DataFrame:
    """Pivot to one zero-filled column per given interval label. Intended for inspecting a short period."""
    selected = extend(cells, dt_15=bucketing.label("bucket_utc")).filter(
        f"array_contains({literal(list(labels))}, dt_15)"
    )
    return (
        selected.groupBy("flow", *ZONE_PAIR)
        .pivot("dt_15", list(labels))
        .sum("trips")
        .na.fill(0)
    )


def pivot_days(
    trips: DataFrame, bucketing: TimeBucketing = PACIFIC_BUCKETING
) -> DataFrame:
    """Pivot to one row per flow, local date and zone pair, with a zero-filled column per time of day, e.g. `at_0815`.

    When daylight saving time ends, both occurrences of the repeated hour are summed into the same columns.
    """
    slots = range(24 * 60 // bucketing.minutes)
    slot_names = [
        "at_{:02d}{:02d}".format(*divmod(slot * bucketing.minutes, 60))
        for slot in slots
    ]
    with_local_time = extend(trips, local_time=bucketing.local("bucket_utc"))
    with_slot = extend(
        with_local_time,
        local_date="date(local_time)",
        slot=bucketing.slot("local_time"),
    )
    group_cols = ["flow", "local_date", *ZONE_PAIR]
    pivoted = with_slot.groupBy(*group_cols).pivot("slot", list(slots)).sum("trips")
    return pivoted.selectExpr(
        *group_cols,
        *(f"coalesce(`{slot}`, 0) AS {name}" for slot, name in enumerate(slot_names)),
    )


def rezone(pair_trips: DataFrame, weights: DataFrame) -> DataFrame:
    """Reallocate demand to another zone system, given each `source` zone's `weight` in each `target` zone.

    Origins and destinations are converted one after the other to avoid a cross product of the weights.
    """
    for zone_col in ZONE_PAIR:
        joined = pair_trips.join(
            weights.withColumnRenamed("source", zone_col), zone_col
        )
        pair_trips = pair_totals(
            extend(joined, **{zone_col: "target", "trips": "trips * weight"})
        )
    return pair_trips.filter("trips > 0")
