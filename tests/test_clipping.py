"""Tests for exact clipping of individual Voronoi cells, on a grid where vertices and edges often coincide."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripmesh.kernels.clipping import clip_cell, polygonize_edges

# An L-shaped polygon of area 48, with a hole of area 4.
RINGS = [
    [(0, 0), (8, 0), (8, 4), (4, 4), (4, 8), (0, 8)],
    [(1, 1), (1, 3), (3, 3), (3, 1)],
]
EDGES = [
    {"x1": x1, "y1": y1, "x2": x2, "y2": y2}
    for ring in RINGS
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1])
]


def area(polygons):
    return (
        sum(
            p[0] * q[1] - q[0] * p[1]
            for rings in polygons
            for ring in rings
            for p, q in zip(ring, ring[1:])
        )
        / 2
    )


def cut(site, sites):
    x, y = site
    is_inside = 0 < min(site) < 4 and max(site) < 8 and not (1 < x < 3 and 1 < y < 3)
    other_sites = [dict(zip("xy", other)) for other in sites if other != site]
    return clip_cell(
        {
            "x": x,
            "y": y,
            "ridges": other_sites,
            "edges": EDGES,
            "site_inside": is_inside,
        }
    )


@settings(deadline=None, max_examples=200)
@given(
    st.sets(
        st.tuples(*[st.integers(-4, 20).map(lambda n: n / 2)] * 2),
        min_size=1,
        max_size=12,
    )
)
def test_clipped_cell_areas_sum_to_boundary_area(sites):
    assert sum(area(cut(site, sites)) for site in sites) == pytest.approx(44, abs=1e-9)


def test_cell_touching_concave_vertex_splits_into_two_polygons():
    polygons = cut((5, 5), [(3, 3)])
    assert sorted(sorted(set(shell)) for (shell,) in polygons) == [
        [(0, 8), (4, 4), (4, 8)],
        [(4, 4), (8, 0), (8, 4)],
    ]


def test_polygonize_edges_assigns_hole_to_its_shell():
    ((shell, hole),) = polygonize_edges(reversed(EDGES))
    assert [set(shell), set(hole)] == [*map(set, RINGS)]
