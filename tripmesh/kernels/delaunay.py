"""Compute the Voronoi cells of the sites in one tile.

The sites are triangulated by randomized incremental insertion (Bowyer 1981, Watson 1981) in exact integer
arithmetic. Collinear and cocircular sites therefore need no tolerance, and every vertex is correctly rounded, so
neighbouring tiles compute identical coordinates for it.
"""

from bisect import bisect_left
from itertools import chain

import numpy as np
import pyarrow as pa

from tripmesh.kernels.arrays import expand_ranges, to_list_array

RIDGE_TYPE = pa.struct(
    [
        ("site_id", pa.int64()),
        *((name, pa.float64()) for name in ("x", "y", "x1", "y1", "x2", "y2")),
    ]
)

# The vertex at infinity, which closes the triangulation around the convex hull.
_GHOST_VERTEX = -1
# Conservative bounds on the relative and absolute error of a few floating-point operations.
_ROUNDING, _UNDERFLOW = 2e-15, 1e-300

Point = tuple[int, int]


def compute_tile_cells(tile: pa.Table) -> pa.Table:
    """Recompute each site's `ridges` from the tile's sites and their known neighbours.

    Ridges are ordered counter-clockwise around the site. Each holds the neighbour's id and coordinates, and its
    own two endpoints, which are null at infinity.
    """
    known_neighbours = pa.Table.from_struct_array(
        tile["ridges"].combine_chunks().flatten()
    )
    ids, x, y = (
        np.concatenate([tile[name].to_numpy(), known_neighbours[name].to_numpy()])
        for name in ("site_id", "x", "y")
    )
    ids, first_idx, site_idx = np.unique(ids, return_index=True, return_inverse=True)
    x, y = x[first_idx], y[first_idx]
    mesh = _Triangulation(x, y)

    stars = [mesh.star(site) for site in site_idx[: len(tile)].tolist()]
    degrees = np.array([len(star) for star in stars])
    neighbours = np.fromiter(chain.from_iterable(stars), np.int64)
    row, offset = expand_ranges(np.zeros_like(degrees), degrees)
    next_idx, prev_idx = (
        np.arange(len(row)) - offset + (offset + shift) % degrees[row]
        for shift in (1, -1)
    )

    endpoints = np.full((2, len(row)), np.nan)
    if not mesh.in_line:
        is_finite = (neighbours != _GHOST_VERTEX) & (
            neighbours[next_idx] != _GHOST_VERTEX
        )
        endpoints[:, is_finite] = _circumcentres(
            mesh,
            x,
            y,
            np.stack([site_idx[row], neighbours, neighbours[next_idx]])[:, is_finite],
        )
    is_site = neighbours != _GHOST_VERTEX
    columns = (
        ids[neighbours],
        x[neighbours],
        y[neighbours],
        *endpoints[:, prev_idx],
        *endpoints,
    )
    ridges = pa.StructArray.from_arrays(
        [pa.array(column[is_site], from_pandas=True) for column in columns],
        type=RIDGE_TYPE,
    )
    return tile.drop_columns("ridges").append_column(
        "ridges", to_list_array(ridges, np.bincount(row[is_site], minlength=len(tile)))
    )


def find_neighbour_pairs(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the index pairs of all sites that share a ridge, in both directions."""
    stars = _Triangulation(x, y).apex[:_GHOST_VERTEX]
    pairs = [
        (site, neighbour)
        for site, star in enumerate(stars)
        for neighbour in star
        if neighbour != _GHOST_VERTEX
    ]
    return np.array(pairs, np.int64).reshape(-1, 2)


def find_edge_conflicts(x: np.ndarray, y: np.ndarray, sample_size: int) -> np.ndarray:
    """Return (site, edge start, edge end) conflicts with the triangulation of the first `sample_size` sites.

    The vertex at infinity is -1. Each edge is paired with its own endpoints and with the sites in the circumcircle of
    an adjacent triangle. Any two sites that share a ridge are therefore paired with a common edge, since an empty
    circle through them lies within two such circumcircles.
    """
    mesh = _Triangulation(x, y, sample_size)
    conflicts = [
        (site, *edge) for site in range(len(x)) for edge in mesh.edges_near(site)
    ]
    return np.array(conflicts, np.int64).reshape(-1, 3)


def _circumcentres(
    mesh: "_Triangulation", x: np.ndarray, y: np.ndarray, triangles: np.ndarray
) -> np.ndarray:
    """Compute correctly rounded circumcentres, falling back to exact arithmetic only near a rounding boundary."""
    a, b, c = triangles
    bx = x[b] - x[a]
    by = y[b] - y[a]
    cx = x[c] - x[a]
    cy = y[c] - y[a]
    with np.errstate(all="ignore"):
        b2, c2 = bx * bx + by * by, cx * cx + cy * cy
        plus = np.stack([cy * b2, bx * c2, 2 * bx * cy])
        minus = np.stack([by * c2, cx * b2, 2 * by * cx])
        determinants = plus - minus
        errors = _ROUNDING * (np.abs(plus) + np.abs(minus)) + _UNDERFLOW
        offsets = determinants[:2] / determinants[2]
        error_bound = (errors[:2] + np.abs(offsets) * errors[2]) / np.maximum(
            np.abs(determinants[2]) - errors[2], 0
        )
        low, high = (
            np.stack([x[a], y[a]]) + (offsets + sign * error_bound) for sign in (-1, 1)
        )
    for i in np.flatnonzero((low != high).any(axis=0)).tolist():
        low[:, i] = mesh.centre(*triangles[:, i].tolist())
    return low


class _Triangulation:
    """Delaunay triangulation where `apex[a][b]` is the third vertex of the counter-clockwise triangle on edge (a, b).

    Args:
        sample_size: Number of leading sites to triangulate; defaults to all.
    """

    def __init__(
        self, x: np.ndarray, y: np.ndarray, sample_size: int | None = None
    ) -> None:
        ratios = [
            value.as_integer_ratio()
            for value in np.column_stack([x, y]).ravel().tolist()
        ]
        self.unit = max(denominator for _, denominator in ratios)
        scaled = [
            numerator * (self.unit // denominator) for numerator, denominator in ratios
        ]
        self.points = list(zip(scaled[::2], scaled[1::2]))
        self.apex: list[dict[int, int]] = [{} for _ in range(len(x) + 1)]
        self.centres: dict[frozenset[int], tuple[float, float]] = {}

        x, y = x[:sample_size], y[:sample_size]
        self.inserted, self.near = len(x), 0
        order = _insertion_order(x, y)
        non_collinear = (
            c for c in order[2:] if self._turn(order[0], order[1], self.points[c])
        )
        c = next(non_collinear, None)
        self.in_line = c is None
        if self.in_line:
            self.line = np.lexsort((y, x)).tolist()
            self._link_in_line(self.line)
            return
        a, b = (
            order[:2]
            if self._turn(order[0], order[1], self.points[c]) > 0
            else order[1::-1]
        )
        for triangle in (
            (a, b, c),
            (b, a, _GHOST_VERTEX),
            (c, b, _GHOST_VERTEX),
            (a, c, _GHOST_VERTEX),
        ):
            self._add(*triangle)
        start_site = c
        for site in order[2:]:
            if site != c:
                self._insert(site, start_site)
                start_site = site

    def star(self, site: int) -> list[int]:
        """Return the neighbours of a site in counter-clockwise order."""
        next_neighbour = self.apex[site]
        star = list(next_neighbour)
        for i in range(1, len(star)):
            star[i] = next_neighbour[star[i - 1]]
        return star

    def edges_near(self, site: int) -> set[tuple[int, int]]:
        """Return a site's incident edges or, if it is not inserted, the edges of all triangles it conflicts with.

        If all inserted sites are collinear, the strip around each is represented by an edge from the site to itself.
        """
        point = self.points[site]
        if self.in_line:
            insert_idx = bisect_left(self.line, point, key=self.points.__getitem__)
            strips = (
                self.line
                if self._turn(*self.line[:2], point)
                else self.line[max(insert_idx - 1, 0) : insert_idx + 1]
            )
            return {(strip, strip) for strip in strips}
        if site < self.inserted:
            return {
                (min(site, neighbour), max(site, neighbour))
                for neighbour in self.apex[site]
            }
        a, b, c = self._walk(self.near, point)
        self.near, cavity_edges = a, [(a, b), (b, c), (c, a)]
        for a, b in cavity_edges:
            if self._encircles(b, a, opposite := self.apex[b][a], point):
                cavity_edges += [(a, opposite), (opposite, b)]
        return {(min(edge), max(edge)) for edge in cavity_edges}

    def _link_in_line(self, sorted_sites: list[int]) -> None:
        """Link each site to the adjacent sites on the line, since collinear sites form no triangles."""
        for i, site in enumerate(sorted_sites):
            neighbours = sorted_sites[max(i - 1, 0) : i] + sorted_sites[i + 1 : i + 2]
            self.apex[site] = dict(zip(neighbours, reversed(neighbours)))

    def _add(self, a: int, b: int, c: int) -> None:
        self.apex[a][b], self.apex[b][c], self.apex[c][a] = c, a, b

    def _insert(self, site: int, start_site: int) -> None:
        """Remove the triangles whose circumcircle contains the site, then connect it to the cavity boundary."""
        point = self.points[site]
        a, b, c = self._walk(start_site, point)
        cavity_edges = [(a, b), (b, c), (c, a)]
        while cavity_edges:
            a, b = cavity_edges.pop()
            opposite = self.apex[b][a]
            if self._encircles(b, a, opposite, point):
                del self.apex[a][b], self.apex[b][a]
                cavity_edges += [(a, opposite), (opposite, b)]
            else:
                self._add(a, b, site)

    def _walk(self, a: int, point: Point) -> tuple[int, int, int]:
        """Locate a point by walking from site `a` to the triangle that contains it or a hull edge visible from it."""
        b = next(
            neighbour
            for neighbour in self.apex[a]
            if neighbour != _GHOST_VERTEX and self._turn(a, neighbour, point)
        )
        if self._turn(a, b, point) < 0:
            a, b = b, a
        while (c := self.apex[a][b]) != _GHOST_VERTEX:
            if self._turn(c, b, point) > 0:
                a = c
            elif self._turn(a, c, point) > 0:
                b = c
            else:
                break
        return a, b, c

    def _turn(self, a: int, b: int, point: Point) -> int:
        (ax, ay), (bx, by) = self.points[a], self.points[b]
        return (bx - ax) * (point[1] - ay) - (by - ay) * (point[0] - ax)

    def _encircles(self, a: int, b: int, c: int, point: Point) -> bool:
        """Return whether a triangle's circumcircle contains a point.

        For a ghost triangle, the circumcircle is its hull edge plus the outer half-plane.
        """
        if _GHOST_VERTEX in (a, b, c):
            a, b = (
                (a, b)
                if c == _GHOST_VERTEX
                else (b, c) if a == _GHOST_VERTEX else (c, a)
            )
            orientation = self._turn(a, b, point)
            return orientation > 0 or (
                orientation == 0
                and (self.points[a] < point) == (point < self.points[b])
            )
        x, y = point
        (ax, ay), (bx, by), (cx, cy) = self.points[a], self.points[b], self.points[c]
        ax = ax - x
        ay = ay - y
        bx = bx - x
        by = by - y
        cx = cx - x
        cy = cy - y
        return (
            (ax * ax + ay * ay) * (bx * cy - by * cx)
            + (bx * bx + by * by) * (cx * ay - cy * ax)
            + (cx * cx + cy * cy) * (ax * by - ay * bx)
        ) > 0

    def centre(self, a: int, b: int, c: int) -> tuple[float, float]:
        """Return a triangle's circumcentre, which is a vertex of the Voronoi cells of its three sites."""
        cache_key = frozenset((a, b, c))
        if cache_key not in self.centres:
            (ax, ay), (bx, by), (cx, cy) = (
                self.points[a],
                self.points[b],
                self.points[c],
            )
            bx = bx - ax
            by = by - ay
            cx = cx - ax
            cy = cy - ay
            b2 = bx * bx + by * by
            c2 = cx * cx + cy * cy
            divisor = 2 * (bx * cy - by * cx)
            x = ax * divisor + cy * b2 - by * c2
            y = ay * divisor + bx * c2 - cx * b2
            self.centres[cache_key] = x / (divisor * self.unit), y / (
                divisor * self.unit
            )
        return self.centres[cache_key]


def _insertion_order(x: np.ndarray, y: np.ndarray) -> list[int]:
    """Order sites in random rounds of increasing size, each sorted in strips, to keep cavities small and walks short."""
    round_idx = (
        np.log2(np.random.default_rng(0).permutation(len(x)) + 1).astype(int) // 2
    )
    strip = np.argsort(np.lexsort((y, x))) * 2**round_idx // len(x)
    return np.lexsort((x, np.where(strip % 2, -y, y), strip, round_idx)).tolist()
