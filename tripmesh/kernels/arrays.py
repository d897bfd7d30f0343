"""Helpers for ragged arrays in NumPy and Arrow."""

import numpy as np
import pyarrow as pa

POINT = pa.struct([("x", pa.float64()), ("y", pa.float64())])
RING_TYPE = pa.list_(POINT)
GEOMETRY_TYPE = pa.list_(pa.list_(RING_TYPE))


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges [start, start + count) into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - (np.cumsum(counts) - counts))[range_idx],
    )


def to_list_array(values: pa.Array, counts: np.ndarray | list[int]) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values
    )
