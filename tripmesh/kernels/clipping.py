"""Clip a single Voronoi cell to a boundary.

Only cells that the boundary crosses are processed here, each with just its nearby edges. Arithmetic is exact, so
vertices on the boundary need no tolerance and adjacent cells share identical points. Points use homogeneous integer
coordinates, so computing an intersection takes only integer products and one GCD reduction.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction

# (x, y, positive denominator), reduced to lowest terms so that equal points compare as equal tuples.
Point = tuple[int, int, int]
Segment = tuple[Point, Point]
Loop = list[Point]
HalfPlane = tuple[int, int, int]
Polygons = list[list[list[tuple[float, float]]]]

# Minimum polygon area in square degrees; smaller slivers are dropped.
MIN_PIECE_AREA = 1e-14

# Unbounded cells are closed by a bounding box far larger than the globe.
_BOUNDING_FRAME = [
    (x * 4096, y * 4096, 1) for x, y in ((-1, -1), (1, -1), (1, 1), (-1, 1))
]


def clip_cell(cell: dict) -> Polygons:
    """Clip the cell of a site (`x`, `y`, `ridges`) to a boundary whose interior lies left of its `edges`.

    If no edge enters the cell, `site_inside` determines whether the whole cell is kept or dropped.
    """
    site = _to_homogeneous_point(cell)
    planes = [
        _bisector_half_plane(site, _to_homogeneous_point(neighbour))
        for neighbour in cell["ridges"]
    ]
    vertices = _BOUNDING_FRAME
    for plane in planes:
        clipped_sides = (_clip_segment(side, [plane]) for side in _loop_edges(vertices))
        vertices = list(
            dict.fromkeys(point for side in clipped_sides if side for point in side)
        )

    outline_points = set(vertices)
    interior_segments = []
    for start, end in filter(
        None, (_clip_segment(_edge_to_segment(edge), planes) for edge in cell["edges"])
    ):
        incident_planes = [
            {
                i
                for i, plane in enumerate(planes)
                if _evaluate_half_plane(plane, point) == 0
            }
            for point in (start, end)
        ]
        outline_points.update(
            point for point, sides in zip((start, end), incident_planes) if sides
        )
        if start != end and not incident_planes[0] & incident_planes[1]:
            interior_segments.append((start, end))
    outline = sorted(outline_points, key=lambda point: _pseudo_angle(site, point))

    loops = list(_trace_loops(interior_segments, _loop_edges(outline)))
    if not any(start in outline_points for start, _ in interior_segments):
        # No segment touches the cell outline, so it is inside the boundary if its outermost inner ring is a hole.
        if (
            _signed_area(max(loops, key=lambda loop: abs(_signed_area(loop)))) < 0
            if loops
            else cell["site_inside"]
        ):
            loops.append(outline)
    return _assemble_polygons(loops)


def polygonize_edges(edges: Iterable[dict]) -> Polygons:
    """Build polygons from unordered directed edges that have the interior on their left."""
    return _assemble_polygons(
        list(_trace_loops([_edge_to_segment(edge) for edge in edges], []))
    )


def _to_homogeneous_point(record: dict, suffix: str = "") -> Point:
    (x, x_denom), (y, y_denom) = (
        record[f"x{suffix}"].as_integer_ratio(),
        record[f"y{suffix}"].as_integer_ratio(),
    )
    return _reduce_by_gcd(x * y_denom, y * x_denom, x_denom * y_denom)


def _reduce_by_gcd(*numbers: int) -> tuple[int, ...]:
    divisor = math.gcd(*numbers)
    return tuple([number // divisor for number in numbers])


def _bisector_half_plane(site: Point, neighbour: Point) -> HalfPlane:
    """Return the half-plane of points at least as close to `site` as to `neighbour`."""
    denom = math.lcm(site[2], neighbour[2])
    sx, sy, x, y = (
        point[axis] * (denom // point[2])
        for point in (site, neighbour)
        for axis in (0, 1)
    )
    return 2 * (x - sx) * denom, 2 * (y - sy) * denom, x * x + y * y - sx * sx - sy * sy


def _edge_to_segment(edge: dict) -> Segment:
    return _to_homogeneous_point(edge, "1"), _to_homogeneous_point(edge, "2")


def _loop_edges(loop: list) -> list[tuple]:
    return list(zip(loop, loop[1:] + loop[:1]))


def _signed_area(loop: Loop) -> Fraction:
    return sum(
        Fraction(p[0] * q[1] - q[0] * p[1], 2 * p[2] * q[2])
        for p, q in _loop_edges(loop)
    )


def _evaluate_half_plane(plane: HalfPlane, point: Point) -> int:
    """Return a value that is negative inside the half-plane a x + b y <= c and zero on its boundary."""
    return plane[0] * point[0] + plane[1] * point[1] - plane[2] * point[2]


def _pseudo_angle(origin: Point, target: Point) -> Fraction:
    """Return a rational pseudo-angle that increases from 0 to 4 over one counter-clockwise turn."""
    dx, dy = (target[axis] * origin[2] - origin[axis] * target[2] for axis in (0, 1))
    l1_norm = abs(dx) + abs(dy)
    return Fraction(l1_norm - dx if dy >= 0 else 3 * l1_norm + dx, l1_norm)


def _clip_segment(segment: Segment, planes: list[HalfPlane]) -> Segment | None:
    """Clip a segment to all half-planes. The result may be a single point, or None if it is fully outside."""
    start, end = segment
    for plane in planes:
        a, b = _evaluate_half_plane(plane, start), _evaluate_half_plane(plane, end)
        if a > 0 and b > 0:
            return None
        if a > 0 or b > 0:
            intersection = _reduce_by_gcd(
                *(abs(a) * q + abs(b) * p for p, q in zip(start, end))
            )
            start, end = (intersection, end) if a > 0 else (start, intersection)
    return start, end


def _trace_loops(required: list[Segment], optional: list[Segment]) -> Iterator[Loop]:
    """Trace the boundary of the face left of each required segment, splitting it into loops where it self-touches."""
    successors = defaultdict(list)
    for start, end in required + optional:
        successors[start].append(end)
    visited = set()
    for previous, current in sorted(required):
        path = {previous: None}
        while (previous, current) not in visited:
            visited.add((previous, current))
            if current in path:
                loop = [path.popitem()[0]]
                while loop[-1] != current:
                    loop.append(path.popitem()[0])
                yield loop[::-1]
            path[current] = None
            previous, current = current, _pick_leftmost_turn(
                previous, current, successors[current]
            )


def _pick_leftmost_turn(
    previous: Point, current: Point, candidates: list[Point]
) -> Point:
    if len(candidates) == 1:
        return candidates[0]
    return max(
        candidates,
        key=lambda point: (
            _pseudo_angle(current, point) - _pseudo_angle(current, previous)
        )
        % 4,
    )


def _contains_hole(shell: Loop, hole: Loop) -> bool:
    shell, hole_edge = (
        [(Fraction(x, denom), Fraction(y, denom)) for x, y, denom in loop]
        for loop in (shell, hole[:2])
    )
    x, y = ((a + b) / 2 for a, b in zip(*hole_edge))
    straddling = ((p, q) for p, q in _loop_edges(shell) if (p[1] > y) != (q[1] > y))
    return (
        sum(
            x < p[0] + (q[0] - p[0]) * (y - p[1]) / (q[1] - p[1]) for p, q in straddling
        )
        % 2
        == 1
    )


def _assemble_polygons(loops: list[Loop]) -> Polygons:
    """Assign each hole (clockwise) to its smallest enclosing shell (counter-clockwise) and round points to floats."""
    loops_by_area = sorted((_signed_area(loop), loop) for loop in loops)
    polygons = [[(area, loop)] for area, loop in loops_by_area if area > 0]
    for area, loop in loops_by_area:
        if area < 0:
            next(
                (
                    polygon
                    for polygon in polygons
                    if _contains_hole(polygon[0][1], loop)
                ),
                [],
            ).append((area, loop))
    valid_polygons = (
        polygon
        for polygon in polygons
        if sum(area for area, _ in polygon) > MIN_PIECE_AREA
    )
    return [
        [_to_closed_ring(loop) for _, loop in polygon] for polygon in valid_polygons
    ]


def _to_closed_ring(loop: Loop) -> list[tuple[float, float]]:
    ring = [
        p
        for p, q in _loop_edges([(x / denom, y / denom) for x, y, denom in loop])
        if p != q
    ]
    return ring + ring[:1]
