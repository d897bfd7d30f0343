"""Compute the face areas of a polygon overlay within one grid cell."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmesh.kernels.arrays import expand_ranges, to_list_array

# Edges closer than this, in cell widths, are treated as coincident rather than intersecting.
_COINCIDENCE_TOLERANCE = 1e-14


def cell_faces(cell: pa.Table) -> pa.Table:
    """Return each set of `members` that covers part of a cell, with the `area` covered by exactly that set.

    The cell is split into horizontal bands at every vertex and intersection. The edges divide each band into
    trapezoids, and in an east-to-west sweep each edge toggles its polygon's membership in the covering set.
    """
    scale = cell["scale"][0].as_py()
    edges, edge_members = _normalize_edges(cell, scale)
    y_levels, edge_idx, band_idx, mid_x = _split_into_bands(edges)

    widths = np.append(-np.diff(mid_x.clip(0, 1)) * (np.diff(band_idx) == 0), 0)
    areas = widths * np.diff(y_levels)[band_idx] / scale**2
    band_start = np.searchsorted(band_idx, band_idx)

    # Zobrist hashing: identify a set by the XOR of its members' random keys. The cell's own sides have key 0.
    member_keys = np.append(np.random.default_rng(0).integers(1, 1 << 63, len(cell)), 0)
    prefix_xor = np.bitwise_xor.accumulate(
        np.append(0, member_keys[edge_members[edge_idx]])
    )
    set_hashes = prefix_xor[1:] ^ prefix_xor[band_start]
    covered_idx = np.flatnonzero((areas > 0) & (set_hashes != 0))
    _, first_idx, face_idx = np.unique(
        set_hashes[covered_idx], return_index=True, return_inverse=True
    )

    members = [
        np.flatnonzero(
            np.bincount(edge_members[edge_idx[band_start[i] : i + 1]])[: len(cell)] % 2
        )
        for i in covered_idx[first_idx]
    ]
    flat_members = (
        cell["member"]
        .combine_chunks()
        .take(np.concatenate([np.empty(0, int), *members]))
    )
    face_areas = np.bincount(face_idx, areas[covered_idx]).astype(float)
    return pa.table(
        {
            "members": to_list_array(flat_members, [len(group) for group in members]),
            "area": face_areas,
        }
    )


def _normalize_edges(cell: pa.Table, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Return (x1, y1, x2, y2) edges, with the cell scaled to the unit square, and the member index of each edge."""
    edge_lists = cell["edges"].combine_chunks()
    origin = [cell["cell_x"][0].as_py(), cell["cell_y"][0].as_py()] * 2
    polygon_edges = (
        np.column_stack([field.to_numpy() for field in edge_lists.flatten().flatten()])
        * scale
        - origin
    )
    crossing_members = np.flatnonzero(cell["crossings"].to_numpy())
    east_side, west_side = [1, 0, 1, 1], [0, 0, 0, 1]
    edges = np.vstack(
        [polygon_edges, *[east_side] * (len(crossing_members) + 1), west_side]
    )
    edge_members = np.concatenate(
        [
            pc.list_parent_indices(edge_lists).to_numpy(),
            crossing_members,
            [len(cell)] * 2,
        ]
    )
    non_horizontal = edges[:, 1] != edges[:, 3]
    return edges[non_horizontal], edge_members[non_horizontal]


def _split_into_bands(
    edges: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split the cell into horizontal bands in which no edges intersect.

    Returns the y levels between bands, then edge index, band index and midpoint x, sorted by band and east to west.
    """
    x1, y1, x2, y2 = np.where(
        (edges[:, 1] < edges[:, 3])[:, None], edges, edges[:, [2, 3, 0, 1]]
    ).T
    y_levels = np.unique(np.concatenate([y1, y2]).clip(0, 1))
    while True:
        first_level, last_level = np.searchsorted(
            y_levels, [y1.clip(0, 1), y2.clip(0, 1)]
        )
        edge_idx, band_idx = expand_ranges(first_level, last_level - first_level)
        endpoint_x = x1[edge_idx] + (x2 - x1)[edge_idx] * (
            (y_levels[[band_idx, band_idx + 1]] - y1[edge_idx]) / (y2 - y1)[edge_idx]
        )
        order = np.lexsort((-endpoint_x.sum(axis=0), band_idx))
        edge_idx = edge_idx[order]
        band_idx = band_idx[order]
        endpoint_x = endpoint_x[:, order]

        bottom_gap, top_gap = -np.diff(endpoint_x)
        crossing_idx = np.flatnonzero(
            (np.diff(band_idx) == 0)
            & (np.minimum(bottom_gap, top_gap) < -_COINCIDENCE_TOLERANCE)
            & (bottom_gap * top_gap < 0)
        )
        fraction = bottom_gap[crossing_idx] / (
            bottom_gap[crossing_idx] - top_gap[crossing_idx]
        )
        refined_levels = np.union1d(
            y_levels,
            y_levels[band_idx[crossing_idx]]
            + fraction * np.diff(y_levels)[band_idx[crossing_idx]],
        )
        if len(refined_levels) == len(y_levels):
            return y_levels, edge_idx, band_idx, endpoint_x.mean(axis=0)
        y_levels = refined_levels
