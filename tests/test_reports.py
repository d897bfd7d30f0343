"""Tests for reports on small, hand-computed cases, including both daylight saving time (DST) transitions."""

import math
from datetime import date, datetime

from tests.builders import make_box, make_leg, make_legs_df, table, make_zones_df
from tests.compare import assert_same_rows
from tripmesh.operators import (
    demand,
    explore,
    lengths,
    matrix,
    quality,
    reconcile,
    zone_geometry,
)

CELLS_SCHEMA = "flow string, centroidid_o bigint, centroidid_d bigint, bucket_utc timestamp_ntz, trips bigint"
SPRING = date(2022, 3, 13)
AUTUMN = date(2022, 11, 6)


def parse_utc(text):
    return datetime.fromisoformat(f"2022-{text}")


def make_cells_by_time(spark, trips_by_time):
    return table(
        spark,
        [
            ("int_int", 1, 2, parse_utc(time), trips)
            for time, trips in trips_by_time.items()
        ],
        CELLS_SCHEMA,
    )


def make_cells_by_pair(spark, trips_by_pair):
    return table(
        spark,
        [
            (*pair, parse_utc("03-09 20:00"), trips)
            for pair, trips in trips_by_pair.items()
        ],
        CELLS_SCHEMA,
    )


def test_peak_hours_span_dst_transitions_but_not_midnight(spark):
    # In local time, 01:45 is 15 minutes before 03:00 in spring and 15 minutes before the second 01:00 in autumn.
    trips = {
        "03-13 09:45": 3,
        "03-13 10:00": 5,
        "11-06 08:45": 4,
        "11-06 09:00": 4,
        "11-07 07:45": 7,
        "11-07 08:00": 6,
    }
    expected = [
        (1, SPRING, 8, parse_utc("03-13 09:15"), 8, 0.4),
        (1, AUTUMN, 15, parse_utc("11-06 08:15"), 8, 0.5),
        (1, date(2022, 11, 7), 6, parse_utc("11-07 08:00"), 6, 0.25),
    ]
    assert_same_rows(demand.find_peak_hours(make_cells_by_time(spark, trips)), expected)


def test_typical_day_merges_repeated_dst_hour_and_counts_days_with_empty_intervals(
    spark,
):
    trips = {"11-06 08:30": 2, "11-06 09:30": 3, "03-13 10:00": 1, "11-07 09:30": 7}
    expected = [
        ("weekend", 6, 5, 2, 2.5),
        ("weekend", 12, 1, 2, 0.5),
        ("weekday", 6, 7, 1, 7.0),
    ]
    assert_same_rows(
        demand.typical_day(make_cells_by_time(spark, trips)),
        [("int_int", 1, 2, *row) for row in expected],
    )


def test_cumulative_net_trip_ends_reset_at_local_midnight(spark):
    cells_df = make_cells_by_time(
        spark, {"11-06 07:00": 1, "11-07 07:45": 2, "11-07 08:00": 4}
    )
    trip_ends_df = demand.count_trip_ends(cells_df).filter("centroidid = 1")
    expected = [(AUTUMN, 1, -1), (AUTUMN, 2, -3), (date(2022, 11, 7), 4, -4)]
    assert_same_rows(
        trip_ends_df.select("local_date", "productions", "net_so_far"), expected
    )


def test_anomaly_baseline_uses_other_days_of_same_day_type(spark):
    trips = {"10-24 19:00": 3, "10-25 19:15": 3, "10-26 19:30": 11, "10-29 19:00": 90}
    anomalies_df = demand.detect_anomalies(make_cells_by_time(spark, trips)).select(
        "local_date", "local_hour", "trips", "expected_trips", "score"
    )
    assert_same_rows(anomalies_df, [(date(2022, 10, 26), 12, 11, 3.0, 4.0)])


def test_dated_pivot_distinguishes_both_occurrences_of_repeated_dst_hour(spark):
    cells_df = make_cells_by_time(spark, {"11-06 08:45": 2, "11-06 09:30": 3}).union(
        table(spark, [("int_int", 0, 9, parse_utc("11-06 09:30"), 3)], CELLS_SCHEMA)
    )
    wide_df = matrix.pivot_dated_intervals(cells_df, "int_int")
    assert wide_df.dtypes[2:] == [
        ("2022-11-06 01:45:00-07:00", "bigint"),
        ("2022-11-06 01:30:00-08:00", "bigint"),
    ]
    assert_same_rows(wide_df, [(1, 2, 2, 3), (0, 9, 0, 3)])
    assert_same_rows(
        matrix.describe_interval_columns(wide_df).drop("dt_15"),
        [(1, 2, 1, 2, 2, 1, 2), (2, 2, 0, 6, 3, 0, 9)],
    )
    assert matrix.describe_interval_columns(
        matrix.pivot_dated_intervals(cells_df, "ext_int")
    ).isEmpty()


def test_imbalance_and_desire_lines(spark):
    cells_df = make_cells_by_pair(
        spark,
        {
            ("int_int", 2, 1): 3,
            ("int_int", 1, 2): 1,
            ("int_int", 1, 1): 9,
            ("ext_int", 7, 1): 2,
        },
    )
    expected = [
        ("internal", 1, 2, "pm", 1, 3, -0.5),
        ("cordon", 1, 7, "pm", 0, 2, -1.0),
    ]
    assert_same_rows(demand.directional_imbalance(cells_df), expected)
    zone_rows = [
        ("internal", 1, [[make_box(0, 0, 2, 2)]]),
        ("internal", 2, [[make_box(2, 0, 6, 2)]]),
        ("external", 7, [[make_box(0, 2, 2, 8)]]),
    ]
    lines_df = demand.desire_lines(
        cells_df, zone_geometry.summarize_zones(make_zones_df(spark, zone_rows)), top=1
    )
    assert_same_rows(
        lines_df,
        [
            ("int_int", 1, 2, 1, 3, 0.75, 4.0, 1.0, 1.0, 1.0),
            ("ext_int", 1, 7, 1, 2, 1.0, 1.0, 5.0, 1.0, 1.0),
        ],
    )


def test_rollup_counts_distinct_legs_and_days(spark):
    rows = [
        ("int_int", 1, destination, parse_utc(time), 1, leg_id)
        for destination, time, leg_id in (
            (2, "11-06 07:00", 5),
            (3, "11-07 07:45", 5),
            (3, "11-07 08:00", None),
        )
    ]
    totals_df = demand.rollup_trips(
        table(spark, rows, f"{CELLS_SCHEMA}, leg_id bigint")
    ).filter("grain IN ('pair', 'all')")
    assert_same_rows(
        totals_df.drop("flow"),
        [
            ("pair", 1, 2, 1, 1, 1),
            ("pair", 1, 3, 2, 1, 2),
            ("all", None, None, 3, 1, 2),
        ],
    )


def test_distance_skim_for_zone_pair(spark):
    legs_df = make_legs_df(
        spark,
        [
            make_leg(arrival_no, (5, 1), (5, 1 + degrees))
            for arrival_no, degrees in enumerate((1, 1, 2, 8))
        ],
    )
    skim_df = lengths.distance_skim(
        legs_df.selectExpr(
            "*", "1L AS centroidid_o", "2L AS centroidid_d", "1L AS trips"
        )
    )
    assert_same_rows(
        skim_df,
        [
            (
                "int_int",
                1,
                2,
                4,
                *(6371 * math.radians(degrees) for degrees in (12, 3, 1.5, 8)),
            )
        ],
    )


def test_matrix_fit_metrics(spark):
    counts = [
        ("expected", 1, 10),
        ("actual", 1, 40),
        ("expected", 2, 8),
        ("expected", 3, 0),
        ("actual", 3, 0),
    ]
    cells_df = table(
        spark,
        [("f", 1, dest, parse_utc("03-09 20:00"), n, side) for side, dest, n in counts],
        f"{CELLS_SCHEMA}, side string",
    )
    assert_same_rows(
        reconcile.matrix_fit_metrics(cells_df, ["flow"]),
        [("f", 3, 18, 40, 2, math.sqrt((900 + 64) / 3), 6.0, 1)],
    )


def test_feed_gaps_ignore_skipped_spring_hour_but_report_empty_autumn_hour(spark):
    times = [
        "03-13 09:59:59",
        "03-13 10:00:00",
        "11-06 08:10:00",
        "11-06 08:14:00",
        "11-06 09:20:00",
    ]
    rows = [
        make_leg(i, (1, 1), (1, 1), f"2022-{time}", "int_int" if i < 2 else "int_ext")
        for i, time in enumerate(times)
    ]
    assert_same_rows(
        quality.find_feed_gaps(make_legs_df(spark, rows)),
        [("int_ext", parse_utc("11-06 08:15"), parse_utc("11-06 09:15"), 4, 2, 1)],
    )


def test_lateness_is_measured_from_running_max_start_time(spark):
    times = ["10:00:00", "09:45:00", "09:44:59", "junk", "10:00:00"]
    legs_df = make_legs_df(
        spark,
        [
            make_leg(i, (1, 1), (1, 1), f"2022-03-13 {time}")
            for i, time in enumerate(times)
        ],
    )
    expected = [
        ("in_order", 2, 0.5, 0.0),
        ("quarter_hour", 1, 0.25, 900.0),
        ("hour", 1, 0.25, 901.0),
    ]
    assert_same_rows(quality.lateness_profile(legs_df).drop("flow"), expected)


def test_keeps_latest_record_per_leg(spark):
    rows = [
        make_leg(1, (1, 1), (None, 2), leg_id=7),
        make_leg(5, (1, 1), (math.nan, 2), leg_id=7),
        make_leg(3, (1, 1), (2, 2), flow="int_ext", leg_id=7),
    ]
    rows += [make_leg(arrival_no, (1, 1), (1, 1), leg_id=None) for arrival_no in (2, 4)]
    latest_df = quality.get_latest_records(make_legs_df(spark, rows)).select(
        "arrival_no", "flow", "copies", "versions"
    )
    assert_same_rows(
        latest_df, [(5, "int_int", 3, 2), (2, "int_int", 1, 1), (4, "int_int", 1, 1)]
    )


def test_adjacency_requires_shared_edge_not_just_shared_vertex(spark):
    zone_rows = [
        ("internal", 1, [[make_box(0, 0, 4, 3), make_box(1, 1, 2, 2)]]),
        ("internal", 2, [[make_box(1, 1, 2, 2)[::-1]]]),
        ("external", 3, [[make_box(4, 0, 5, 3)]]),
        ("external", 4, [[make_box(5, 3, 6, 4)]]),
        ("analysis", 5, [[make_box(0, 0, 4, 3)]]),
    ]
    zones_df = make_zones_df(spark, zone_rows)
    adjacency_df = zone_geometry.compute_adjacency(zones_df).select(
        "centroidid_a", "centroidid_b", "shared_edges", "border_length"
    )
    assert_same_rows(adjacency_df, [(1, 2, 4, 4.0), (1, 3, 1, 3.0)])
    holed_zone_metrics_df = zone_geometry.measure_records(
        zones_df.filter("centroidid = 1").select("geometry")
    )
    assert_same_rows(
        holed_zone_metrics_df, [(1, 1, 10, 11.0, (12 * 2 - 1.5) / 11, 1.5)]
    )


def test_viewport_filters_each_endpoint_independently(spark, town):
    legs_df = make_legs_df(
        spark,
        [
            make_leg(1, (20, 5), (19, 5)),
            make_leg(2, (math.nan, 5), (25, 10)),
            make_leg(3, (0, 5), (40, 5)),
        ],
    )
    features_df = explore.features_in_viewport(
        legs_df, town, 20.0, 0.0, 25.0, 10.0
    ).select("layer", "feature_id")
    assert_same_rows(features_df, [("start", 1), ("end", 2), ("external", 7)])
