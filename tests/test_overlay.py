"""Tests for zone intersection areas and route lengths inside zones."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from tests import brute_force
from tests.builders import (
    make_box,
    make_leg,
    make_legs_df,
    geometry_to_coords,
    star,
    read_parquet_rows,
    table,
    make_zones_df,
)
from tests.compare import assert_same_rows
from tripmesh import schemas
from tripmesh.operators import matrix, overlay
from tripmesh.operators.through_traffic import measure_through_traffic
from tripmesh.queries import matrices, sql, zones


@pytest.fixture(scope="module")
def stars():
    rng = random.Random(4)
    shapes = [[[star(rng)]] for _ in range(6)]
    return dict(
        enumerate(
            [
                *shapes,
                shapes[0],
                [
                    [make_box(-9, -9, 9, 9), make_box(-3, -3, 3, 3)],
                    [make_box(-1, -1, 1, 1)],
                ],
            ],
            start=1,
        )
    )


@pytest.fixture(scope="module")
def star_zones(spark, stars):
    return make_zones_df(spark, [("internal", None, shape) for shape in stars.values()])


@pytest.fixture(scope="module")
def records(data_dir):
    rows = (row for row in read_parquet_rows(data_dir, "zones") if row["geometry"])
    return {
        row["feature_id"]: {**row, "geometry": geometry_to_coords(row["geometry"])}
        for row in rows
    }


@pytest.fixture(scope="module")
def crosswalk(spark, data_dir):
    return zones.zone_crosswalk(spark, data_dir).collect()


def bboxes_intersect(geometry_a, geometry_b):
    a, b = (
        [point for ring in brute_force.all_rings(geometry) for point in ring]
        for geometry in (geometry_a, geometry_b)
    )
    return all(min(u) <= max(v) and min(v) <= max(u) for u, v in zip(zip(*a), zip(*b)))


def get_overlap_areas(pairs):
    candidates = (
        (a, b) for a, b in pairs if bboxes_intersect(a["geometry"], b["geometry"])
    )
    areas = (
        (
            a["feature_id"],
            b["feature_id"],
            brute_force.intersection_area(a["geometry"], b["geometry"]),
        )
        for a, b in candidates
    )
    return [row for row in areas if row[2] > 1e-12]


def test_overlaps_of_concave_polygons(stars, star_zones):
    expected = [
        (
            a,
            b,
            overlap_area,
            overlap_area / brute_force.area(stars[a]),
            overlap_area / brute_force.area(stars[b]),
        )
        for a, b in combinations(stars, 2)
        if (overlap_area := brute_force.intersection_area(stars[a], stars[b])) > 1e-9
    ]
    actual_df = overlay.find_overlaps(star_zones).select(
        "feature_a", "feature_b", "overlap_area", "share_a", "share_b"
    )
    assert_same_rows(actual_df, expected)


def test_city_zone_overlaps_match_brute_force(spark, data_dir, records):
    internal_zones = [
        records[feature_id]
        for feature_id in sorted(records)
        if records[feature_id]["layer"] == "internal"
    ]
    actual_df = zones.zone_overlaps(spark, data_dir).filter("layer = 'internal'")
    expected = get_overlap_areas(combinations(internal_zones, 2))
    assert_same_rows(
        actual_df.select("feature_a", "feature_b", "overlap_area"), expected, 1e-7
    )


def test_coverage_measures_gaps_and_overlaps(spark, town):
    boundaries = [
        (1, "with a hole", [[make_box(0, 0, 10, 5), make_box(7, 1, 9, 2)]]),
        (2, "far away", [[make_box(50, 50, 51, 51)]]),
    ]
    expected = [
        (1, "internal", 48.0, 11.0, 30.0, 7.0),
        (1, "external", 48.0, 48.0, 0.0, 0.0),
        *((2, layer, 1.0, 1.0, 0.0, 0.0) for layer in ("internal", "external")),
    ]
    assert_same_rows(
        overlay.measure_coverage(
            town, table(spark, boundaries, schemas.BOUNDARIES_SCHEMA)
        ),
        expected,
    )


def test_coverage_sums_to_boundary_area(spark, data_dir):
    boundaries = read_parquet_rows(data_dir, "boundaries")
    areas = {
        row["boundary_id"]: brute_force.area(geometry_to_coords(row["geometry"]))
        for row in boundaries
    }
    rows = zones.zone_coverage(spark, data_dir).collect()
    assert len(rows) == 3 * len(areas)
    for row in rows:
        assert row.boundary_area == pytest.approx(areas[row.boundary_id], rel=1e-9)
        assert row.gap_area + row.single_area + row.multiple_area == pytest.approx(
            row.boundary_area, abs=2e-10
        )


def test_small_crosswalk_and_rezoning(spark):
    # Analysis zone 7 spans two records, one of them half outside the internal layer; one internal record has no ID.
    extents = [
        ("analysis", 7, 0, 2),
        ("analysis", 7, 3, 5),
        ("internal", 1, 0, 1),
        ("internal", 2, 1, 4),
    ]
    zone_rows = [
        (layer, zone_id, [[make_box(west, 0, east, 1)]])
        for layer, zone_id, west, east in extents
    ]
    zones_df = make_zones_df(
        spark,
        [
            *zone_rows,
            ("internal", None, [[make_box(2, 0, 4, 1)]]),
            ("analysis", 8, None),
        ],
    )
    starts = [
        (0.5, 0.5),
        (0.5, 0.5),
        (1, 0.5),
        (3.5, 0.5),
        (math.nan, 0.5),
        (None, None),
    ]
    legs_df = make_legs_df(
        spark,
        [
            make_leg(arrival_no, start, (0.5, 0.5))
            for arrival_no, start in enumerate(starts)
        ],
    )
    expected = [(1, 3, 7, 1, 2), (1, 4, 7, 2, 0), (2, 4, 7, 2, 1), (2, 5, 7, None, 1)]
    assert_same_rows(
        overlay.crosswalk_with_starts(zones_df, legs_df),
        [(*row[:4], 1.0, 0.5, row[4]) for row in expected],
    )

    od_pairs_df = table(
        spark,
        [(7, 7, 16), (7, 8, 5)],
        "centroidid_o bigint, centroidid_d bigint, trips bigint",
    )
    rezoned_df = matrix.rezone(od_pairs_df, overlay.area_weights(zones_df))
    assert_same_rows(rezoned_df, [(1, 1, 1.0), (1, 2, 2.0), (2, 1, 2.0), (2, 2, 4.0)])


def test_crosswalk_areas_and_start_counts(crosswalk, records, duck):
    internal_zones = [
        record for record in records.values() if record["layer"] == "internal"
    ][::8]
    analysis_zones = [
        record for record in records.values() if record["layer"] == "analysis"
    ]
    sampled_ids = {record["feature_id"] for record in internal_zones}
    actual_areas = [
        (*row[:2], row.overlap_area)
        for row in crosswalk
        if row.internal_feature in sampled_ids
    ]
    assert_same_rows(
        actual_areas,
        get_overlap_areas((a, i) for i in internal_zones for a in analysis_zones),
        1e-7,
    )

    expected_starts = duck.sql(
        f"""{sql.build_with_clause("point_matches")}
        SELECT a.feature_id, i.feature_id, count(*)
        FROM leg_ends JOIN point_matches a USING (x, y) JOIN point_matches i USING (x, y)
        WHERE endpoint = 'start' AND a.layer = 'analysis' AND i.layer = 'internal' GROUP BY ALL"""
    ).fetchall()
    assert_same_rows(
        [(*row[:2], row.starts) for row in crosswalk if row.starts], expected_starts
    )


def test_rezoning_uses_crosswalk_area_weights(
    spark, data_dir, crosswalk, records, duck
):
    areas, expected = Counter(), Counter()
    for record in records.values():
        areas[record["layer"], record["centroidid"]] += brute_force.area(
            record["geometry"]
        )

    def get_weights(zone_id):
        overlaps = (
            row
            for row in crosswalk
            if row.analysis_id == zone_id and row.internal_id is not None
        )
        return [
            (row.internal_id, row.overlap_area / areas["analysis", zone_id])
            for row in overlaps
        ]

    weights_by_zone = {
        zone_id: get_weights(zone_id)
        for zone_id in {row.analysis_id for row in crosswalk}
    }
    for analysis_origin, analysis_destination, _, _, trips in duck.sql(
        sql.build_statement("od_matrix_analysis_zones")
    ).fetchall():
        for origin, origin_weight in weights_by_zone.get(analysis_origin, []):
            for destination, destination_weight in weights_by_zone.get(
                analysis_destination, []
            ):
                expected[origin, destination] += (
                    trips * origin_weight * destination_weight
                )
    assert_same_rows(
        matrices.od_matrix_rezoned(spark, data_dir),
        [(*pair, trips) for pair, trips in expected.items()],
    )


def expected_traffic(geometry, routes):
    rings = brute_force.all_rings(geometry)
    candidates = (
        route
        for route in routes
        if route[0] != route[1] and bboxes_intersect(geometry, [[route]])
    )
    visits = [
        (route, length)
        for route in candidates
        if (length := brute_force.length_inside(rings, *route)) > 1e-9
    ]
    through_count = sum(
        not any(brute_force.is_strictly_inside(rings, endpoint) for endpoint in route)
        for route, _ in visits
    )
    return len(visits), through_count, math.fsum(length for _, length in visits)


def test_through_traffic_along_edges_and_through_vertices(spark, stars, star_zones):
    rng = random.Random(5)
    vertices = [
        point
        for shape in stars.values()
        for ring in brute_force.all_rings(shape)
        for point in ring
    ]
    routes = [tuple(rng.choices(vertices, k=2)) for _ in range(120)] + list(
        zip(vertices, vertices[1:])
    )[::4]
    routes += [((-20, 3), (20, 3))] * 2 + [
        ((-9, -20), (-9, 20)),
        ((5, 5), (5, 5)),
        ((0, 0), (5, 5)),
    ]
    legs_df = make_legs_df(
        spark, [make_leg(arrival_no, *route) for arrival_no, route in enumerate(routes)]
    )
    valid_routes = [route for route in routes if (0, 0) not in route]
    expected = [
        (feature_id, None, *expected_traffic(shape, valid_routes))
        for feature_id, shape in stars.items()
    ]
    assert_same_rows(measure_through_traffic(legs_df, star_zones), expected)


def test_city_through_traffic_matches_brute_force(spark, data_dir, records, duck):
    routes = duck.sql(f"""{sql.build_with_clause("clean_legs")}
        SELECT (start_node_lng, start_node_lat), (end_node_lng, end_node_lat)
        FROM clean_legs WHERE km >= 0""").fetchall()
    rows = sorted(
        zones.zone_through_traffic(spark, data_dir).collect(),
        key=lambda row: row.visiting_legs,
    )
    assert len(rows) == sum(
        record["layer"] == "internal" for record in records.values()
    )
    for row in rows[3:5]:
        assert row[2:] == pytest.approx(
            expected_traffic(records[row.feature_id]["geometry"], routes), rel=1e-9
        )
