"""Tests that sketches and samples stay within their error bounds."""

import math
from collections import Counter

import pytest

from tests.builders import make_leg, make_legs_df
from tests.compare import assert_same_rows, to_sorted_tuples
from tripmesh.operators import od, sketches
from tripmesh.queries import reports, sql
from tripmesh.schemas import END_COLUMNS
from tripmesh.sources.tables import Dataset


def test_approx_distinct_counts_within_tolerance(spark, larger_dir, larger_duck):
    exact_rows = larger_duck.sql(f"""{sql.build_with_clause("validate_legs")}
        SELECT flow, day, count(*), count(DISTINCT leg_id), count(DISTINCT (start_node_lat, start_node_lng)),
               count(DISTINCT (start_node_lat, start_node_lng, end_node_lat, end_node_lng))
        FROM (SELECT *, unnest([local_date::VARCHAR, 'all']) AS day FROM clean_legs JOIN start_times USING (start_time))
        WHERE start_usable AND end_usable GROUP BY ALL""").fetchall()
    rows = reports.approx_distinct_nodes(spark, larger_dir).collect()
    for actual, expected in zip(sorted(rows), sorted(exact_rows), strict=True):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=0.05, abs=2
        )


def test_approx_length_quantiles_within_rank_error(spark, larger_dir, larger_duck):
    exact_lengths = larger_duck.sql(f"""{sql.build_with_clause("trip_rows")}
        SELECT flow, centroidid_o, list(km) FROM trip_rows GROUP BY ALL""")
    rows = sorted(reports.approx_trip_length_quantiles(spark, larger_dir).collect())
    for actual, (*group_key, lengths) in zip(
        rows, sorted(exact_lengths.fetchall()), strict=True
    ):
        assert actual[:3] == (*group_key, len(lengths))
        for quantile, estimate in zip((0.5, 0.85, 0.99), actual[3:]):
            ranks = [
                rank
                for rank, km in enumerate(sorted(lengths), start=1)
                if math.isclose(km, estimate)
            ]
            assert (
                min(abs(rank - quantile * len(lengths)) for rank in ranks)
                <= 0.005 * len(lengths) + 1
            )


def test_approx_busiest_nodes_within_error_bounds(spark, larger_dir, larger_duck):
    endpoints = larger_duck.sql(
        f"{sql.build_with_clause('leg_ends')} SELECT endpoint, x, y FROM leg_ends WHERE usable"
    ).fetchall()
    counts = Counter(endpoints)
    totals = Counter(endpoint[0] for endpoint in endpoints)
    rows = reports.approx_busiest_nodes(spark, larger_dir).collect()
    assert {row[:3] for row in rows} >= {
        node for node, count in counts.items() if count >= 0.005 * totals[node[0]]
    }
    for row in rows:
        assert (
            row.total_legs == totals[row.endpoint]
            and counts[row[:3]] >= 0.004 * row.total_legs
        )
        assert abs(row.estimated_legs - counts[row[:3]]) <= 0.001 * row.total_legs


def test_finds_frequent_nodes_when_cardinality_exceeds_sketch_capacity(spark):
    node_expr = (
        "CASE WHEN id % 200 = 0 THEN 1D WHEN id % 251 = 1 THEN 2D ELSE 3 + id / 1e6 END"
    )
    legs_df = spark.range(200_000).selectExpr(
        "'int_int' AS flow",
        f"{node_expr} AS start_node_lng",
        "1D AS start_node_lat",
        *(f"0D AS {name}" for name in END_COLUMNS),
    )
    (row,) = sketches.find_frequent_nodes(legs_df).collect()
    assert row[:3] == ("start", 1, 1) and abs(row.estimated_legs - 1_000) <= 200


def test_stratified_sample_is_proportional_and_deterministic(
    spark, larger_dir, larger_duck
):
    population = larger_duck.sql(f"""{sql.build_with_clause("start_times")}
        SELECT arrival_no, flow, coalesce(hour(local_time), -1), local_date
        FROM legs LEFT JOIN start_times USING (start_time)""").fetchall()
    sample = to_sorted_tuples(reports.stratified_leg_sample(spark, larger_dir))
    assert {row[:3] for row in sample} <= {row[:3] for row in population} and len(
        set(sample)
    ) == len(sample)
    stratum_sizes = Counter(row[1:3] for row in population)
    quotas = {
        (*key, size / math.ceil(size / 20)): math.ceil(size / 20)
        for key, size in stratum_sizes.items()
    }
    assert Counter(row[1:] for row in sample) == quotas

    date_by_arrival_no = {row[0]: row[3] for row in population}
    for date, leg_count in Counter(date_by_arrival_no.values()).items():
        total_weight = sum(
            row[3] for row in sample if date_by_arrival_no[row[0]] == date
        )
        assert abs(total_weight - leg_count) / len(population) <= 3 / math.sqrt(
            len(sample)
        )

    repartitioned_df = Dataset(spark, larger_dir)["legs"].repartition(5, "leg_id")
    assert_same_rows(sketches.stratified_sample(repartitioned_df), sample)
    assert (
        to_sorted_tuples(sketches.stratified_sample(repartitioned_df, seed=1)) != sample
    )


def test_handles_signed_zeros_null_ids_and_invalid_legs(spark):
    signed_zero_legs = [
        make_leg(1, (0.0, 1), (2, 2), leg_id=None),
        make_leg(2, (-0.0, 1), (2, 2), leg_id=None),
    ]
    legs_df = make_legs_df(
        spark,
        [
            *signed_zero_legs,
            make_leg(3, (0, 0), (math.nan, 2)),
            make_leg(4, (1, 95), (None, None), time="soon"),
        ],
    )
    assert_same_rows(
        sketches.approx_distinct_counts(legs_df),
        [("int_int", day, 2, 0, 1, 1) for day in ("2022-03-09", "all")],
    )
    assert_same_rows(
        sketches.find_frequent_nodes(legs_df),
        [("start", 0.0, 1.0, 2, 2), ("end", 2.0, 2.0, 2, 2)],
    )
    assert_same_rows(
        sketches.stratified_sample(legs_df).select("local_hour", "weight"),
        [(12, 3.0), (-1, 1.0)],
    )


def test_small_group_quantiles_are_not_interpolated(spark, town_index):
    rows = [make_leg(arrival_no, (3, 3), (3, 3)) for arrival_no in range(9)] + [
        make_leg(9, (3, 3), (3, 2)),
        make_leg(10, (3, 3), (0, 0)),
    ]
    trips_df = od.trips(od.assign_zones(make_legs_df(spark, rows), town_index))
    assert_same_rows(
        sketches.approx_length_quantiles(trips_df),
        [("int_int", 1, 10, 0.0, 0.0, 6371 * math.pi / 180)],
    )
