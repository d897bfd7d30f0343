"""Tests for Voronoi diagram construction, cell closing and clipping, nearest-site search and zone merging."""

import math
import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.builders import (
    make_box,
    geometry_to_coords,
    star,
    read_parquet_rows,
    table,
    make_zones_df,
)
from tests.compare import assert_same_rows, published
from tripmesh.kernels import delaunay
from tripmesh.kernels.clipping import clip_cell
from tripmesh.operators.zone_geometry import BOUNDARY_LAYER
from tripmesh.queries import sql, zoning
from tripmesh.queries.inputs import Study
from tripmesh.session import materialize
from tripmesh.voronoi import cells, clipping, merging, nearest
from tripmesh.voronoi import diagram as building
from tripmesh.voronoi.diagram import build_diagram

SQUARE_AND_CENTRE = [(0, 0), (2, 0), (2, 2), (0, 2), (1, 1)]
U_SHAPE = [(0, 0), (6, 0), (6, 6), (4, 6), (4, 2), (2, 2), (2, 6), (0, 6), (0, 0)]
LATTICE_SITES = st.lists(
    st.tuples(st.integers(-4, 4), st.integers(-4, 4)),
    min_size=1,
    max_size=25,
    unique=True,
)


def make_sites_df(spark, points):
    rows = [(site_id, *point, 1) for site_id, point in enumerate(points)]
    return table(spark, rows, "site_id bigint, x double, y double, legs bigint")


def build_clipped_cells(spark, points, boundary):
    diagram = build_diagram(make_sites_df(spark, points))
    return clipping.clip_cells(
        diagram, make_zones_df(spark, [(BOUNDARY_LAYER, 1, boundary)])
    )


def make_edge_case_sites():
    """Return random sites plus a dense cluster, a lattice, collinear and cocircular points, and a distant outlier."""
    rng = random.Random(6)
    points = [(rng.uniform(-122, -121), rng.uniform(37, 38)) for _ in range(250)]
    points += [(rng.gauss(-121.5, 1e-4), rng.gauss(37.5, 1e-4)) for _ in range(150)]
    points += [(-121.75 + x / 256, 37.25 + y / 256) for x in range(6) for y in range(6)]
    points += [(-121.3 + step / 100, 36.9 + step / 200) for step in range(15)]
    points += [
        (-121.2 + math.cos(step) / 100, 37.8 + math.sin(step) / 100)
        for step in range(12)
    ]
    return list(
        dict.fromkeys((round(x, 8), round(y, 8)) for x, y in [*points, (10, -60)])
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(LATTICE_SITES)
def test_single_tile_matches_brute_force_on_degenerate_sites(points):
    x, y = np.array(points, float).T
    empty_ridges = pa.array([[]] * len(points), pa.list_(delaunay.RIDGE_TYPE))
    tile = delaunay.compute_tile_cells(
        pa.table(
            {"site_id": np.arange(len(points)), "x": x, "y": y, "ridges": empty_ridges}
        )
    )
    actual = [
        (cell["site_id"], ridge["site_id"], *endpoints)
        for cell in tile.to_pylist()
        for ridge in cell["ridges"]
        for endpoints in [[ridge[name] for name in ("x1", "y1", "x2", "y2")]]
        if cell["site_id"] < ridge["site_id"]
        and (None in endpoints or endpoints[:2] != endpoints[2:])
    ]
    assert sorted(actual) == [
        row[:6] for row in brute_force.voronoi_ridges(dict(enumerate(points)))
    ]


@pytest.mark.parametrize(
    ("points", "sites_per_tile"),
    [
        (make_edge_case_sites(), 120),
        ([(x, x * x) for x in range(-20, 20)], 15),
        ([(x, 2 * x) for x in range(30)], 15),
        ([*((x, 2 * x) for x in range(90)), (7, 0)], 15),
        ([(x, y) for x in range(40) for y in (0, 900)], 10),
        ([(1, 1), (2, 3)], 100),
        ([(1, 1)], 100),
    ],
    ids=[
        "awkward",
        "all on the hull",
        "collinear",
        "one off a line",
        "two rails",
        "two",
        "one",
    ],
)
def test_tiled_diagram_matches_brute_force(spark, points, sites_per_tile):
    ridges_df = cells.extract_ridges(
        build_diagram(make_sites_df(spark, points), sites_per_tile)
    )
    assert_same_rows(
        ridges_df, brute_force.voronoi_ridges(dict(enumerate(points))), rel=0
    )


@pytest.mark.parametrize(
    "points",
    [
        [
            *(
                (i / 2000, road + math.sin(i) / 1e7)
                for road in range(3)
                for i in range(2000)
            ),
            *make_box(-1, -1, 2, 3)[:4],
        ],
        [(math.cos(i / 1000), 2 * math.sin(i / 1000)) for i in range(6000)],
    ],
    ids=["three roads", "all on the hull"],
)
def test_elongated_cells_across_many_tiles_converge_in_few_passes(
    spark, monkeypatch, points
):
    single_tile_ridges = cells.extract_ridges(
        build_diagram(make_sites_df(spark, points), len(points))
    ).collect()
    materialize_calls = []
    monkeypatch.setattr(
        building,
        "materialize",
        lambda df: materialize_calls.append(df) or materialize(df),
    )
    assert_same_rows(
        cells.extract_ridges(build_diagram(make_sites_df(spark, points), 50)),
        single_tile_ridges,
        rel=0,
    )
    assert len(materialize_calls) < 20


def test_closes_unbounded_cells(spark):
    diagram = build_diagram(make_sites_df(spark, SQUARE_AND_CENTRE))
    neighbors_df = cells.find_neighbors(diagram).filter("site_id IN (0, 4)")
    assert_same_rows(
        neighbors_df, [(0, 3, "1,3,4", 2, False), (4, 4, "0,1,2,3", 0, True)]
    )

    closed_df = cells.close_cells(diagram).filter("site_id IN (0, 4)")
    corner_ring = [
        (1.0, -4.0, True),
        (1.0, 0.0, False),
        (0.0, 1.0, False),
        (-4.0, 1.0, True),
    ]
    centre_ring = [
        (1.0, 0.0, False),
        (2.0, 1.0, False),
        (1.0, 2.0, False),
        (0.0, 1.0, False),
    ]
    expected = [
        (site, n, *vertex)
        for site, ring in ((0, corner_ring), (4, centre_ring))
        for n, vertex in enumerate(ring, 1)
    ]
    assert_same_rows(cells.explode_cell_vertices(closed_df), expected)
    assert_same_rows(
        cells.build_cell_polygons(closed_df).drop("geometry"),
        [
            (0, 5, 12.0, 8 + 6 * math.sqrt(2), True),
            (4, 5, 2.0, 4 * math.sqrt(2), False),
        ],
    )


def test_collinear_sites_have_clipped_cells_but_no_vertices(spark):
    points = [(1, 1), (3, 1), (9, 1)]
    assert cells.close_cells(build_diagram(make_sites_df(spark, points))).isEmpty()
    metrics_df = clipping.measure_cells(
        build_clipped_cells(spark, points, [[make_box(0, 0, 6, 2)]])
    )
    assert_same_rows(metrics_df, [(0, 1, 4.0, 1.0, 1.0), (1, 1, 8.0, 4.0, 1.0)])


@settings(max_examples=80, deadline=None, database=None, derandomize=True)
@given(LATTICE_SITES, st.integers(0, 99))
def test_clip_cell_handles_degenerate_boundary_intersections(points, seed):
    holed_boundary = [
        [make_box(-4, -4, 4, 4), make_box(-2, -2, 2, 2)[::-1]],
        [make_box(-1, -1, 0, 0)],
    ]
    ring = star(random.Random(seed), 4)
    boundary = (
        holed_boundary
        if seed % 2
        else [[ring if brute_force.ring_area(ring) > 0 else ring[::-1]]]
    )
    rings = brute_force.all_rings(boundary)
    edges = [
        dict(zip(("x1", "y1", "x2", "y2"), (*p, *q)))
        for ring in rings
        for p, q in pairwise(ring)
    ]
    for x, y in points[:4]:
        other_sites = [other for other in points if other != (x, y)]
        cell = {
            "x": x,
            "y": y,
            "ridges": [{"x": u, "y": v} for u, v in other_sites],
            "edges": edges,
        }
        polygons = clip_cell(
            {**cell, "site_inside": brute_force.is_strictly_inside(rings, (x, y))}
        )
        assert brute_force.area(polygons) == pytest.approx(
            brute_force.cell_area((x, y), other_sites, boundary), abs=1e-9
        )
        assert not any(map(brute_force.crosses_itself, brute_force.all_rings(polygons)))


def test_concave_boundary_splits_cell_into_two_polygons(spark):
    outlines_df = clipping.extract_cell_outlines(
        build_clipped_cells(spark, [(3, 1), (3, 7)], [[U_SHAPE[::-1]]])
    ).filter("site_id = 1")
    expected = [
        (1, piece_no, point_no, float(x), float(y))
        for piece_no, ring in enumerate(
            [make_box(0, 4, 2, 6), make_box(4, 4, 6, 6)], start=1
        )
        for point_no, (x, y) in enumerate(ring, start=1)
    ]
    assert_same_rows(outlines_df, expected)


def test_nearest_site_across_tiles_and_shards(spark):
    rng = random.Random(7)
    sites = make_edge_case_sites()
    tie_points = [
        (-121.75 + x / 512, 37.25 + y / 512) for x in range(10) for y in range(10)
    ]
    points = {
        *tie_points,
        *sites[:50],
        (170, 80),
        *((rng.uniform(-123, -120), rng.uniform(36, 39)) for _ in range(2_000)),
    }
    nearest_df = nearest.find_nearest_site(
        table(spark, points, "x double, y double"), make_sites_df(spark, sites), 30, 100
    )
    distances = {point: np.hypot(*(np.array(sites) - point).T) for point in points}
    expected = [
        (*map(float, point), int(np.argmax(d <= d.min() + 1e-12)))
        for point, d in distances.items()
    ]
    assert_same_rows(nearest_df, expected)


@pytest.fixture(scope="module")
def city_sites(duck):
    return {
        site: (x, y)
        for site, x, y, _ in duck.sql(sql.build_statement("voronoi_sites")).fetchall()
    }


@pytest.fixture(scope="module")
def city_ridges(city_sites):
    return list(brute_force.voronoi_ridges(city_sites))


@pytest.fixture(scope="module")
def city_limits(data_dir):
    return geometry_to_coords(
        min(
            read_parquet_rows(data_dir, "boundaries"),
            key=lambda row: row["boundary_id"],
        )["geometry"]
    )


@pytest.fixture(scope="module")
def city_areas(city_sites, city_ridges, city_limits):
    neighbors = defaultdict(list)
    for a, b, *_ in city_ridges:
        neighbors[a].append(city_sites[b])
        neighbors[b].append(city_sites[a])
    areas = {
        site: brute_force.cell_area(point, neighbors[site], city_limits)
        for site, point in city_sites.items()
    }
    return {site: area for site, area in areas.items() if area > 1e-14}


def test_city_diagram_matches_brute_force(spark, data_dir, city_sites, city_ridges):
    assert_same_rows(zoning.voronoi_ridges(spark, data_dir), city_ridges, rel=0)
    ridges_by_site = {
        site: [ridge for ridge in city_ridges if site in ridge[:2]]
        for site in city_sites
    }
    site_stats = [
        (site, len(ridges), any(ridge[-1] for ridge in ridges))
        for site, ridges in ridges_by_site.items()
    ]
    neighbors_df = zoning.voronoi_neighbors(spark, data_dir)
    assert_same_rows(
        neighbors_df.selectExpr("site_id", "n_neighbors", "NOT bounded"), site_stats
    )

    vertices = defaultdict(list)
    for row in sorted(zoning.voronoi_finite_cells(spark, data_dir).collect()):
        vertices[row.site_id].append((row.x, row.y))
    expected_polygons = [
        (
            site,
            n_ridges + unbounded + 1,
            brute_force.ring_area(vertices[site] + vertices[site][:1]),
            unbounded,
        )
        for site, n_ridges, unbounded in site_stats
    ]
    assert_same_rows(
        zoning.voronoi_cell_polygons(spark, data_dir).drop("perimeter"),
        expected_polygons,
    )
    for site, _, unbounded in site_stats:
        assert unbounded or brute_force.is_strictly_inside(
            [vertices[site] + vertices[site][:1]], city_sites[site]
        )


def test_city_clipped_cells_match_brute_force(spark, data_dir, city_areas, city_limits):
    assert sum(city_areas.values()) == pytest.approx(
        brute_force.area(city_limits), rel=1e-9
    )
    assert_same_rows(
        zoning.voronoi_zoning_job(spark, data_dir).select("site_id", "area"),
        city_areas.items(),
        1e-7,
    )

    exported_rows = zoning.voronoi_shapefile_export(spark, data_dir).collect()
    assert_same_rows(
        [(row.centroidid, row.area) for row in exported_rows], city_areas.items(), 1e-7
    )

    shells = defaultdict(lambda: defaultdict(list))
    for row in sorted(zoning.voronoi_cell_outlines(spark, data_dir).collect()):
        shells[row.site_id][row.piece_no].append((row.x, row.y))
    for row in exported_rows:
        rings = list(shells[row.centroidid].values())
        assert len(rings) == row.n_shells
        assert all(
            ring[0] == ring[-1] and ring[0][0] <= min(ring)[0] + 1e-9 for ring in rings
        )
        assert row.n_holes or sum(map(brute_force.ring_area, rings)) == pytest.approx(
            row.area
        )


def test_centroidal_zones_match_reference_lloyd_iteration(spark, data_dir, duck):
    sorted_sites = sorted(
        duck.sql(sql.build_statement("voronoi_sites")).fetchall(),
        key=lambda site: (-site[3], site[0]),
    )
    points = np.array(sorted_sites)[:, 1:3]
    weights = np.array([site[3] for site in sorted_sites])
    centroids = points[:64].copy()
    for _ in range(10):
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        labels = np.argmax(
            distances <= distances.min(axis=1, keepdims=True) + 1e-12, axis=1
        )
        for i in set(labels):
            centroids[i] = np.average(
                points[labels == i], axis=0, weights=weights[labels == i]
            )
    expected = [
        (i + 1, *centroids[i], int(sum(labels == i)), int(weights[labels == i].sum()))
        for i in range(64)
    ]
    assert_same_rows(zoning.centroidal_zones(spark, data_dir), expected, rel=1e-12)


def test_centroidal_zones_handle_ties_and_fewer_sites_than_zones(spark):
    sites_df = make_sites_df(spark, [(0, 1), (4, 1), (2, 1)])
    assert_same_rows(
        nearest.compute_centroidal_zones(sites_df, 2, iterations=1),
        [(1, 1.0, 1.0, 2, 2), (2, 4.0, 1.0, 1, 1)],
    )
    assert nearest.compute_centroidal_zones(sites_df, 64, iterations=1).count() == 3


def test_merged_zones_stay_contiguous_within_concave_boundary(spark):
    points = [
        (x + 0.5, y + 0.5)
        for x in range(6)
        for y in range(6)
        if y < 2 or x not in (2, 3)
    ]
    clipped_df = materialize(
        build_clipped_cells(spark, points, [[U_SHAPE], [make_box(8, 0, 8.5, 1)]])
    )
    zones_df = merging.merge_cells(clipped_df, 3).zones.select(
        "legs", "area", "n_polygons"
    )
    assert_same_rows(zones_df, [(0, 0.5, 1), (14, 14.0, 1), (14, 14.0, 1)])


def test_merge_writes_zone_layer_and_members(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(zoning, "work_folder", lambda spark, name: str(tmp_path))
    report = zoning.merge_cells_into_zones(spark, data_dir, 5).collect()
    layer_df = published(spark, tmp_path / "zones")
    members_df = published(spark, tmp_path / "members")
    assert layer_df.dtypes == make_zones_df(spark, []).dtypes
    areas = {
        row.centroidid: brute_force.area(geometry_to_coords(row.geometry))
        for row in layer_df.collect()
    }
    assert areas == pytest.approx({zone.centroidid: zone.area for zone in report})
    assert {row.centroidid for row in members_df.collect()} == set(areas)
    assert members_df.select("site_id").distinct().count() == sum(
        zone.cells for zone in report
    )


def test_merged_zones_are_contiguous_balanced_and_complete(spark, larger_dir):
    clipped_df = materialize(Study(spark, larger_dir).cells())
    total_legs, total_area = (
        clipping.measure_cells(clipped_df).selectExpr("sum(legs)", "sum(area)").first()
    )
    merged = merging.merge_cells(clipped_df, 12)
    zones = merged.zones.collect()

    assert sorted(zone.centroidid for zone in zones) == list(range(1, 13))
    assert (sum(zone.legs for zone in zones), sum(zone.cells for zone in zones)) == (
        total_legs,
        clipped_df.count(),
    )
    assert sum(zone.area for zone in zones) == pytest.approx(total_area)
    for zone in zones:
        assert zone.n_polygons == 1
        assert brute_force.area(geometry_to_coords(zone.geometry)) == pytest.approx(
            zone.area
        )
    # Exclude two outliers from the balance check: the low-demand island and a node with more demand than a typical zone.
    trimmed_leg_counts = sorted(zone.legs for zone in zones)[1:-1]
    assert max(trimmed_leg_counts) < 1.5 * min(trimmed_leg_counts)
    assert np.median([zone.compactness for zone in zones]) > 0.3
