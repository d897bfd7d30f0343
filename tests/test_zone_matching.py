"""Tests for point-in-polygon matching and the OD table."""

import math
import random

import pytest

from tests import brute_force
from tests.builders import make_leg, make_legs_df, star, table, make_zones_df
from tests.compare import assert_same_rows
from tripmesh import schemas
from tripmesh.operators import matrix, od, unmatched
from tripmesh.operators.box_join import box_join
from tripmesh.operators.zone_index import ZoneIndex


def test_only_interior_points_match(spark, town_index):
    cases = [
        ((3, 3), [1]),
        ((0.5, 1), [1]),
        ((7, 2), [4, 12]),
        ((3.5, 6.5), [20]),
        ((6.5, 6.5), [None]),
        *(
            (point, [])
            for point in [(4, 2), (0, 0), (1.5, 1.5), (1, 1.5), (2, 6.5), (25, 5)]
        ),
        *(
            (point, [])
            for point in [
                (None, 1),
                (math.nan, 1),
                (0.5, math.nan),
                (math.inf, 1),
                (-1e300, 1),
            ]
        ),
    ]
    points_df = table(
        spark,
        [(i, *point) for i, (point, _) in enumerate(cases)],
        "at int, x double, y double",
    )
    located_df = town_index.locate(
        points_df, "x", "y", "'internal'", "zones"
    ).selectExpr("at", "sort_array(zones.centroidid)")
    assert_same_rows(
        located_df, [(i, zone_ids) for i, (_, zone_ids) in enumerate(cases)]
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 28])
def test_concave_zones_match_brute_force(spark, max_broadcast_bytes):
    rng = random.Random(2)
    geometries = [[[star(rng)]] for _ in range(12)]
    zones_df = make_zones_df(
        spark, [("internal", None, geometry) for geometry in geometries]
    )
    index = ZoneIndex.build(zones_df, max_broadcast_bytes=max_broadcast_bytes)
    assert index.is_broadcast == bool(max_broadcast_bytes)

    lattice = [(x / 2, y / 2) for x in range(-30, 31) for y in range(-30, 31)]
    located_df = index.locate(
        table(spark, lattice, "x double, y double"), "x", "y", "'internal'", "zones"
    )
    expected = [
        (*point, feature_id)
        for point in lattice
        for feature_id, geometry in enumerate(geometries, start=1)
        if brute_force.is_strictly_inside(geometry[0], point)
    ]
    assert_same_rows(
        located_df.selectExpr("x", "y", "explode(zones.feature_id)"), expected
    )


def test_rejects_unsupported_crs(town):
    with pytest.raises(schemas.SchemaError, match="EPSG:3857"):
        ZoneIndex.build(schemas.with_srid(town, 3857))


@pytest.fixture(scope="module")
def legs(spark):
    return make_legs_df(
        spark,
        [
            make_leg(50, (7, 2), (7, 2)),
            make_leg(10, (3, 3), (7, 2)),
            make_leg(20, (3, 3), (25, 5), flow="int_ext"),
            make_leg(30, (3, 3), (4, 2)),
            make_leg(40, (3, 3), (3, 3), flow="ext_int"),
            make_leg(60, (1.001, 1.5), (math.nan, 1)),
        ],
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 28])
def test_od_table_cross_joins_matches_and_preserves_order(
    legs, town, max_broadcast_bytes
):
    index = ZoneIndex.build(town, max_broadcast_bytes=max_broadcast_bytes)
    rows = (
        od.od_table(legs, index)
        .select("flow", "objectid", *schemas.ZONE_PAIR)
        .collect()
    )
    int_int_rows = [
        (1, 1, 4),
        (1, 1, 12),
        (2, 1, None),
        (3, 4, 4),
        (3, 4, 12),
        (3, 12, 4),
        (3, 12, 12),
        (4, None, None),
    ]
    assert_same_rows(
        rows,
        [
            *(("int_int", *row) for row in int_int_rows),
            ("int_ext", 1, 1, 1),
            ("ext_int", 1, None, 1),
        ],
    )
    assert [row.objectid for row in rows if row.flow == "int_int"] == [
        row[0] for row in int_int_rows
    ]


def test_lookup_returns_all_rows_for_label(legs, town_index):
    result_df = od.lookup_rows(legs, town_index, [2, 2, 99]).select(
        "flow", "row_label", "leg_id"
    )
    assert_same_rows(result_df, [("int_int", 2, 50)] * 4)


def test_pivot_zero_fills_requested_intervals(legs, town_index):
    labels = ["2022-03-09 12:00:00-08:00", "2022-03-09 12:15:00-08:00"]
    pivoted_df = matrix.pivot_intervals(
        matrix.count_trips(od.trips(od.assign_zones(legs, town_index))), labels
    )
    assert pivoted_df.columns[3:] == labels
    assert_same_rows(pivoted_df.filter("flow = 'int_ext'"), [("int_ext", 1, 1, 1, 0)])


def test_unmatched_endpoints_are_classified_and_snapped(legs, town):
    snapped_df = unmatched.snap_to_nearest_zone(
        unmatched.find_unmatched_ends(legs, town), town
    )
    expected = [
        (30, "end", "on_edge", 1, 0.0),
        (40, "start", "outside", None, None),
        (60, "start", "in_hole", 1, 0.001),
        (60, "end", "unusable", None, None),
    ]
    assert_same_rows(
        snapped_df.select(
            "arrival_no", "endpoint", "reason", "centroidid", "distance_deg"
        ),
        expected,
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 28])
def test_box_join_returns_each_intersecting_pair_once(spark, max_broadcast_bytes):
    rng = random.Random(3)

    def make_random_boxes(size_limit):
        corners = [(rng.randrange(-20, 20), rng.randrange(-20, 20)) for _ in range(60)]
        return [
            (i, x, y, x + rng.randrange(size_limit), y + rng.randrange(size_limit))
            for i, (x, y) in enumerate(corners)
        ]

    probes = [*make_random_boxes(30), (60, None, 0, None, 0)]
    features = make_random_boxes(6)
    joined_df = box_join(
        table(spark, probes, "p int, a double, b double, c double, d double"),
        "abcd",
        table(spark, features, "q int, e double, f double, g double, h double"),
        "efgh",
        cells_across=16,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    expected = [
        (p, q)
        for p, a, b, c, d in probes[:-1]
        for q, e, f, g, h in features
        if a <= g and e <= c and b <= h and f <= d
    ]
    assert_same_rows(joined_df.select("p", "q"), expected)
