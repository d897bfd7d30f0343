"""Planar geometry SQL expressions for rings (arrays of points) and edges (structs of x1, y1, x2, y2)."""

BBOX_COLUMNS = ("min_x", "min_y", "max_x", "max_y")


def bounding_box(points: str) -> dict[str, str]:
    """Return the bounding box expressions for an array of points, keyed by column name."""
    return {
        f"{bound}_{axis}": f"array_{bound}({points}.{axis})"
        for bound in ("min", "max")
        for axis in "xy"
    }


def edges(ring: str) -> str:
    """Return the edges between consecutive points of a ring."""
    return (
        f"transform(slice({ring}, 2, size({ring})), "
        f"(_to, _i) -> named_struct('x1', {ring}[_i].x, 'y1', {ring}[_i].y, 'x2', _to.x, 'y2', _to.y))"
    )


def side_of_line(x1: str, y1: str, x2: str, y2: str, x: str, y: str) -> str:
    """Return the cross product: positive if (x, y) is left of the line from point 1 to 2, negative if right, 0 if on it."""
    return f"(({x2} - {x1}) * ({y} - {y1}) - ({y2} - {y1}) * ({x} - {x1}))"


def side_of_edge(edge: str, x: str, y: str) -> str:
    """Apply `side_of_line` to an edge struct."""
    return side_of_line(f"{edge}.x1", f"{edge}.y1", f"{edge}.x2", f"{edge}.y2", x, y)


def signed_area(ring: str) -> str:
    """Compute the signed area of an implicitly closed ring, positive if it is counter-clockwise.

    Using coordinates relative to the first vertex preserves precision for small rings far from the origin.
    """
    cross_product = side_of_line(
        f"{ring}[0].x", f"{ring}[0].y", "_e.x1", "_e.y1", "_e.x2", "_e.y2"
    )
    return f"(aggregate({edges(ring)}, 0D, (_sum, _e) -> _sum + {cross_product}) / 2)"


def ring_length(ring: str) -> str:
    """Compute the total length of a ring's edges."""
    return f"aggregate({edges(ring)}, 0D, (_sum, _e) -> _sum + hypot(_e.x2 - _e.x1, _e.y2 - _e.y1))"


def ring_moments(geometry: str) -> str:
    """Compute the `area` and first moments `x` and `y` of each ring in a multipolygon, all negated for holes."""
    cross_product = side_of_line(
        "_r[0].x", "_r[0].y", "_e.x1", "_e.y1", "_e.x2", "_e.y2"
    )
    sign = "IF(_k = 0, 1, -1) * signum(_s.area)"
    moments = f"""aggregate(
        {edges("_r")},
        named_struct('area', 0D, 'x', 0D, 'y', 0D),
        (_s, _e) -> named_struct(
            'area', _s.area + {cross_product} / 2,
            'x', _s.x + {cross_product} / 6 * ((_e.x1 - _r[0].x) + (_e.x2 - _r[0].x)),
            'y', _s.y + {cross_product} / 6 * ((_e.y1 - _r[0].y) + (_e.y2 - _r[0].y))),
        _s -> named_struct(
            'area', {sign} * _s.area,
            'x', {sign} * (_s.x + _s.area * _r[0].x),
            'y', {sign} * (_s.y + _s.area * _r[0].y)))"""
    return f"flatten(transform({geometry}, _p -> transform(_p, (_r, _k) -> {moments})))"


def array_sum(values: str) -> str:
    """Sum an array of doubles."""
    return f"aggregate({values}, 0D, (_total, _number) -> _total + _number)"


def area(geometry: str) -> str:
    """Compute the area of a multipolygon as its shells minus its holes, regardless of winding order."""
    ring_areas = (
        f"transform(_p, (_r, _k) -> IF(_k = 0, 1, -1) * abs({signed_area('_r')}))"
    )
    return array_sum(f"flatten(transform({geometry}, _p -> {ring_areas}))")


def oriented_rings(geometry: str) -> str:
    """Return all rings of a multipolygon, each oriented so that the interior is on its left."""
    oriented_ring = f"IF(({signed_area('_r')} > 0) = (_k = 0), _r, reverse(_r))"
    return f"flatten(transform({geometry}, _p -> transform(_p, (_r, _k) -> {oriented_ring})))"


def point_in_polygon(
    edge_list: str, x: str, y: str, initial_crossings: str = "0"
) -> str:
    """Test containment by ray casting: true inside an odd number of rings, false outside, null exactly on an edge.

    `initial_crossings` counts edges that are not in `edge_list` but are known to cross the ray east of the point.
    """
    orientation = side_of_edge("_e", x, y)
    crossing = f"""CASE
        WHEN IF({y} < _e.y1, {y} < _e.y2, {y} > _e.y1 AND {y} > _e.y2) THEN 0
        WHEN {orientation} = 0 THEN IF({x} < least(_e.x1, _e.x2) OR {x} > greatest(_e.x1, _e.x2), 0, NULL)
        WHEN (_e.y1 < {y}) = (_e.y2 < {y}) THEN 0
        ELSE int(({orientation} > 0) = (_e.y1 < _e.y2))
    END"""
    return f"(aggregate({edge_list}, {initial_crossings}, (_n, _e) -> _n + {crossing}) % 2 = 1)"
