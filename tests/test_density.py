"""Tests for connected components and hotspot detection."""

import math
import random
from collections import defaultdict
from itertools import product
from statistics import fmean

from tests.brute_force import flood
from tests.builders import make_leg, make_legs_df, table
from tests.compare import assert_same_rows
from tripmesh.operators import density
from tripmesh.operators.components import connected_components
from tripmesh.queries import reports, sql


def test_connected_components_span_multiple_tiles(spark):
    rng = random.Random(9)
    grid_points = list(product(range(-20, 20), repeat=2))
    node_ids = dict(
        zip(grid_points, rng.sample(range(-5_000, 5_000), len(grid_points)))
    )
    edges = [
        (node_ids[x, y], node_ids[neighbor], x // 3 * 20 + y // 3)
        for x, y in grid_points
        for neighbor in ((x + 1, y), (x, y + 1))
        if neighbor in node_ids and rng.random() < 0.5
    ]
    adjacency = defaultdict(set)
    for a, b, *_ in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    actual = connected_components(
        table(spark, edges, "a bigint, b bigint, tile bigint"), 50
    )
    assert_same_rows(
        actual,
        [
            (node, min(component))
            for component in flood(adjacency, adjacency.get)
            for node in component
        ],
    )


def test_hotspots_match_brute_force(spark, larger_dir, larger_duck):
    points_by_cell = defaultdict(list)
    for x, y in larger_duck.sql(
        f"{sql.build_with_clause('leg_ends')} SELECT x, y FROM leg_ends WHERE usable"
    ).fetchall():
        points_by_cell[math.floor(x * 512), math.floor(y * 512)].append((x, y))
    mean_count = fmean(map(len, points_by_cell.values()))
    dense_cells = [
        cell for cell, points in points_by_cell.items() if len(points) >= mean_count
    ]
    expected = []
    for component in flood(
        dense_cells,
        lambda cell: product(*(range(index - 1, index + 2) for index in cell)),
    ):
        points = [point for cell in component for point in points_by_cell[cell]]
        expected.append(
            (*min(component), len(component), len(points), *map(fmean, zip(*points)))
        )
    assert_same_rows(reports.endpoint_hotspots(spark, larger_dir), expected)


def test_hotspot_connects_diagonal_cells_across_axes(spark):
    diagonal_points = [
        ((step + 0.5) / 512, (-step - 0.5) / 512) for step in range(-3, 3)
    ]
    rows = [
        make_leg(i, point, point)
        for i, point in enumerate(
            [*diagonal_points, (180, 90), (0, 0), (math.nan, 1), (1, 91)]
        )
    ]
    hotspots = density.find_hotspots(
        make_legs_df(spark, [*rows, make_leg(99, (5, 5), (None, None))])
    )
    assert_same_rows(
        hotspots, [(-3, 2, 6, 12, 0.0, 0.0), (180 * 512, 90 * 512, 1, 2, 180.0, 90.0)]
    )
