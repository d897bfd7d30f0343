"""Find nearest-neighbour candidates for one batch of points."""

import numpy as np

_MAX_PAIRS_PER_BATCH = 20_000


def find_nearest_boxes(
    points: np.ndarray, boxes: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the boxes that may contain each point's nearest site, or a site within `tolerance` of that distance.

    Returns arrays of point index, box index and minimum distance. Every box (west, south, east, north) must contain
    a site; a single site is a zero-size box. The points are bisected recursively, and each half prunes the boxes
    that are too far from all of its points.
    """
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    stack = (
        [(np.arange(len(points)), np.arange(len(boxes)))]
        if len(points) and len(boxes)
        else []
    )
    while stack:
        group, candidates = stack.pop()
        coords = points[group]
        if len(group) == 1 or len(group) * len(candidates) <= _MAX_PAIRS_PER_BATCH:
            min_dist, max_dist = _distance_bounds(
                coords[:, None], coords[:, None], boxes[candidates]
            )
            point_idx, box_idx = np.nonzero(
                min_dist <= max_dist.min(axis=1, keepdims=True) + tolerance
            )
            matches.append(
                (group[point_idx], candidates[box_idx], min_dist[point_idx, box_idx])
            )
            continue
        for half in np.array_split(
            group[np.argsort(coords[:, np.ptp(coords, axis=0).argmax()])], 2
        ):
            min_dist, max_dist = _distance_bounds(
                points[half].min(axis=0), points[half].max(axis=0), boxes[candidates]
            )
            stack.append((half, candidates[min_dist <= max_dist.min() + tolerance]))
    return tuple(map(np.concatenate, zip(*matches)))


def _distance_bounds(
    low: np.ndarray, high: np.ndarray, boxes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    min_delta = np.maximum(np.maximum(boxes[:, :2] - high, low - boxes[:, 2:]), 0)
    max_delta = np.maximum(boxes[:, 2:] - low, high - boxes[:, :2])
    return np.hypot(min_delta[..., 0], min_delta[..., 1]), np.hypot(
        max_delta[..., 0], max_delta[..., 1]
    )
