"""Shared utilities for batching text, converting it to NumPy arrays and hashing it."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmesh.kernels.arrays import expand_ranges

SLICE_BYTES = 1 << 20

_ROW_OVERHEAD_BYTES = 64
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def release_freed_memory() -> None:
    """Release unused Arrow memory. Python workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_bounded_ranges(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices with about `max_bytes` of text each. Individual texts are never split."""
    release_freed_memory()
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    slice_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(texts)]))


def iter_bounded_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `max_bytes` of `text` each, to bound the size of intermediate arrays."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_bounded_ranges(batch["text"], max_bytes)
    )


def to_utf8_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets. This is the inverse of `to_utf8_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Copy byte spans, which may overlap, into an Arrow binary array."""
    source = data.tobytes()
    return pa.array(
        [
            source[start:end]
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ],
        pa.binary(),
    )


def to_bytes_list(values: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert string or binary values to Python bytes, several times faster than `to_pylist`. Nulls become empty."""
    return (
        values.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def to_str_list(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty, and invalid UTF-8 is replaced with U+FFFD."""
    return [text.decode("utf-8", "replace") for text in to_bytes_list(texts)]


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and their offsets."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), lengths_to_offsets(
        [len(text) for text in texts]
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class UInt64Reader:
    """Reads up to eight bytes at arbitrary offsets of a buffer as unsigned 64-bit integers."""

    def __init__(self, data: np.ndarray):
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self.at_every_offset = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read the first eight bytes of each span as a little-endian integer, zero-padding shorter spans."""
        return self.at_every_offset[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans may be any length."""
    word_counts = np.maximum((lengths + 7) // 8, 1)
    span_idx, word_idx = expand_ranges(np.zeros_like(word_counts), word_counts)
    remaining = lengths[span_idx] - 8 * word_idx
    word_hashes = splitmix64(
        splitmix64(UInt64Reader(data).read(starts[span_idx] + 8 * word_idx, remaining))
        + remaining.astype(np.uint64)
    )
    return np.add.reduceat(word_hashes, lengths_to_offsets(word_counts)[:-1])
