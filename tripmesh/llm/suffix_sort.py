"""Anchor (minimizer) selection and multikey quicksort for suffixes truncated to a fixed length."""

from dataclasses import dataclass

import numpy as np

from tripmesh.llm.texts import UInt64Reader, splitmix64

_ANCHOR_BYTES = 32
_MAX_ANCHOR_POSITIONS = 127
_POSITION_BITS = 17
_WINDOW_SIZE = 1 << (_POSITION_BITS - 1)
# Number of string bytes per sort key. The key's last byte indicates whether more bytes follow.
_KEY_BYTES = 7


@dataclass(frozen=True)
class SuffixRuns:
    """Runs of consecutive suffixes sharing an anchor, with each run's anchor hash, start offset and suffix count."""

    anchors: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> SuffixRuns:
    """Group suffixes into runs by anchor, skipping those with fewer than `length` bytes left in their text.

    A suffix's anchor is its minimizer: the 32-byte substring with the lowest hash among its leading bytes. Suffixes
    with equal prefixes therefore have equal anchors. A few dozen neighbouring suffixes also share an anchor and can be
    shuffled together. Two suffixes in the same run always differ, because the anchor is at a different offset in each.
    """
    anchor_width = min(_ANCHOR_BYTES, length)
    num_positions = min(length - anchor_width + 1, _MAX_ANCHOR_POSITIONS)
    run_chunks = [np.empty((3, 0), np.int64)]
    for window_start in range(0, len(data) - length + 1, _WINDOW_SIZE):
        window = data[window_start : window_start + _WINDOW_SIZE + length - 1]
        hashes = _hash_every_offset(window, anchor_width)
        minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        covered = 1
        while covered < num_positions:
            step = min(covered, num_positions - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step

        anchor_pos = (
            minimizers[: len(window) - length + 1] & ((1 << _POSITION_BITS) - 1)
        ).astype(np.int32)
        text_ends = (
            offsets[
                np.searchsorted(offsets, window_start, "right") : np.searchsorted(
                    offsets, window_start + len(window)
                )
            ]
            - window_start
        )
        for end in text_ends.tolist():
            anchor_pos[max(end - length + 1, 0) : end] = -1
        starts = np.flatnonzero(np.diff(anchor_pos, prepend=-2))
        runs = [
            hashes[anchor_pos[starts]].view(np.int64),
            starts + window_start,
            np.diff(starts, append=len(anchor_pos)),
        ]
        run_chunks.append(np.stack(runs)[:, anchor_pos[starts] >= 0])
    return SuffixRuns(*np.hstack(run_chunks))


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, leading_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort strings by numeric `leading_keys` and then by their bytes (Bentley and Sedgewick, 1997).

    Each pass does a three-way partition of every unsorted range around a pivot, comparing a few bytes at the range's
    current depth. Only the equal partition advances in depth, so common prefixes are never compared again.

    Returns:
        The sort indices, and a mask in sorted order marking each string that differs from the previous one.
    """
    reader = UInt64Reader(data)
    rng = np.random.default_rng(0)
    order = np.argsort(leading_keys, kind="stable")
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = leading_keys[order[1:]] != leading_keys[order[:-1]]

    active_idx = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
    depths = np.zeros(len(active_idx), np.int64)
    while len(active_idx):
        string_idx = order[active_idx]
        range_starts = np.flatnonzero(is_group_start[active_idx])
        range_sizes = np.diff(range_starts, append=len(active_idx))
        remaining = np.minimum(lengths[string_idx] - depths, _KEY_BYTES + 1)
        keys = reader.read(
            starts[string_idx] + depths, np.minimum(remaining, _KEY_BYTES)
        ).byteswap()
        keys |= remaining.view(np.uint64)
        pivots = np.repeat(keys[range_starts + rng.integers(range_sizes)], range_sizes)
        equals_pivot = keys == pivots
        partition_ids = (
            np.repeat(3 * range_starts, range_sizes)
            + equals_pivot
            + 2 * (keys > pivots)
        )

        permutation = np.argsort(partition_ids, kind="stable")
        is_partition_start = np.diff(partition_ids[permutation], prepend=-1) != 0
        order[active_idx], is_group_start[active_idx] = (
            string_idx[permutation],
            is_partition_start,
        )
        is_sorted = (is_partition_start & np.append(is_partition_start[1:], True)) | (
            equals_pivot & (remaining <= _KEY_BYTES)
        )[permutation]
        active_idx = active_idx[~is_sorted]
        depths = (depths + _KEY_BYTES * equals_pivot)[permutation[~is_sorted]]
    return order, is_group_start


def _hash_every_offset(data: np.ndarray, width: int) -> np.ndarray:
    words = UInt64Reader(data).at_every_offset.copy()
    num_hashes = len(data) - width + 1
    hashes = np.zeros(num_hashes, np.uint64)
    for offset in range(0, width, 8):
        hashes ^= hashes >> 29
        hashes += words[offset : offset + num_hashes] << max(offset + 8 - width, 0) * 8
        hashes *= np.uint64(0x9FB21C651E98DF25)
    return splitmix64(hashes)
