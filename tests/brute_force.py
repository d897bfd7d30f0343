"""Brute-force reference implementations for validating the distributed geometry operators."""

import math
from fractions import Fraction
from itertools import combinations, pairwise


def cross_product(p, q, r):
    return (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])


def exact(point):
    return Fraction(point[0]), Fraction(point[1])


def on_segment(p, q, r):
    return cross_product(p, q, r) == 0 and min(p, q) <= r <= max(p, q)


def all_rings(geometry):
    return [ring for polygon in geometry for ring in polygon]


def is_strictly_inside(rings, point):
    edges = [edge for ring in rings for edge in pairwise(ring)]
    if any(on_segment(p, q, point) for p, q in edges):
        return False
    return (
        sum(
            (p[0] > point[0]) != (q[0] > point[0])
            and (cross_product(p, q, point) > 0) == (p < q)
            for p, q in edges
        )
        % 2
        == 1
    )


def ring_area(ring):
    return sum(cross_product(ring[0], p, q) for p, q in pairwise(ring)) / 2


def area(geometry):
    return sum(
        abs(ring_area(polygon[0])) - sum(abs(ring_area(hole)) for hole in polygon[1:])
        for polygon in geometry
    )


def clip_ring(ring, half_plane):
    """Clip a closed ring to where `half_plane(point) <= 0`. Zero-width connecting edges do not affect the area."""
    clipped = []
    for p, q in pairwise(ring):
        a, b = half_plane(p), half_plane(q)
        if a <= 0:
            clipped.append(p)
        if a * b < 0:
            clipped.append(tuple(u + (v - u) * a / (a - b) for u, v in zip(p, q)))
    return clipped + clipped[:1]


def clipped_area(geometry, half_planes):
    for half_plane in half_planes:
        geometry = [
            [clip_ring(ring, half_plane) for ring in polygon] for polygon in geometry
        ]
    return area(geometry)


def intersection_area(first, second):
    """Compute the intersection area by splitting `first` into signed triangles and clipping `second` to each."""
    total = 0
    for polygon in first:
        for ring_index, ring in enumerate(polygon):
            sign = math.copysign(1, ring_area(ring)) * (-1 if ring_index else 1)
            for p, q in pairwise(ring):
                if orientation := cross_product(ring[0], p, q):
                    sides = pairwise(
                        [ring[0], p, q, ring[0]][:: 1 if orientation > 0 else -1]
                    )
                    overlap_area = clipped_area(
                        second,
                        [lambda r, a=a, b=b: -cross_product(a, b, r) for a, b in sides],
                    )
                    total += sign * math.copysign(1, orientation) * overlap_area
    return total


def cell_area(site, other_sites, boundary):
    def make_half_plane(other):
        return lambda p: sum(
            (o - s) * ((v - s) + (v - o)) for v, s, o in zip(p, site, other)
        )

    return clipped_area(
        boundary,
        map(
            make_half_plane,
            sorted(other_sites, key=lambda other: math.dist(site, other)),
        ),
    )


def length_inside(rings, start, end):
    """Return the segment's length inside the rings by splitting it at the boundary and testing each midpoint."""
    rings, start, end = (
        [list(map(exact, ring)) for ring in rings],
        exact(start),
        exact(end),
    )
    cuts = {Fraction(0), Fraction(1)}
    for p, q in (edge for ring in rings for edge in pairwise(ring)):
        a, b = cross_product(p, q, start), cross_product(p, q, end)
        if (
            a * b < 0
            and cross_product(start, end, p) * cross_product(start, end, q) <= 0
        ):
            cuts.add(a / (a - b))
    midpoints = {
        (a, b): tuple(s + (e - s) * (a + b) / 2 for s, e in zip(start, end))
        for a, b in pairwise(sorted(cuts))
    }
    return math.dist(start, end) * sum(
        b - a
        for (a, b), midpoint in midpoints.items()
        if is_strictly_inside(rings, midpoint)
    )


def crosses_itself(ring):
    edges = [(p, q) for p, q in pairwise(ring) if p != q]
    for (i, (p, q)), (j, (r, s)) in combinations(enumerate(edges), 2):
        touches = any(
            on_segment(*triple)
            for triple in ((p, q, r), (p, q, s), (r, s, p), (r, s, q))
        )
        crosses = (
            cross_product(p, q, r) * cross_product(p, q, s) < 0
            and cross_product(r, s, p) * cross_product(r, s, q) < 0
        )
        if 1 < j - i < len(edges) - 1 and (touches or crosses):
            return True
    return False


def voronoi_ridges(sites):
    """Yield (site_a, site_b, x1, y1, x2, y2, infinite_ends) by clipping each bisector against every other site."""
    scale = max(
        (Fraction(value).denominator for point in sites.values() for value in point),
        default=1,
    )
    points = {
        site: tuple(int(value * scale) for value in exact(point))
        for site, point in sites.items()
    }
    shuffled_points = sorted(points.values(), key=hash)
    for (a, p), (b, q) in combinations(sorted(points.items()), 2):
        normal = (p[1] - q[1], q[0] - p[0])
        low, high = -math.inf, math.inf
        for r in shuffled_points:
            slope = 2 * cross_product(p, q, r)
            limit = (r[0] - p[0]) * (r[0] - q[0]) + (r[1] - p[1]) * (r[1] - q[1])
            if slope > 0:
                high = min(high, Fraction(limit, slope))
            elif slope < 0:
                low = max(low, Fraction(limit, slope))
            if low >= high or (slope == 0 and limit < 0):
                break
        else:
            if (high - low) * math.hypot(*normal) / scale > 1e-9:
                endpoint_coords = [
                    (
                        None
                        if math.isinf(t)
                        else float((Fraction(u + v, 2) + t * n) / scale)
                    )
                    for t in (low, high)
                    for u, v, n in zip(p, q, normal)
                ]
                yield a, b, *endpoint_coords, endpoint_coords.count(None) // 2


def flood(nodes, neighbours):
    """Yield the connected components of a graph using breadth-first search."""
    unvisited = set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited.intersection(neighbours(node))
            unvisited -= discovered
            component += discovered
        yield component
