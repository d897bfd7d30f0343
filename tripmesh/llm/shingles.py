"""Convert texts to sets of hashed word shingles."""

import numpy as np
import pyarrow as pa

from tripmesh.kernels.arrays import expand_ranges, to_list_array
from tripmesh.llm.texts import (
    hash_spans,
    splitmix64,
    lengths_to_offsets,
    to_utf8_buffer,
)

_LOWER_CASE_LOOKUP = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def shingle_sets(texts: pa.Array, size: int) -> pa.ListArray:
    """Return the distinct 64-bit hashes of each text's `size`-word shingles, in ascending order.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than `size` words produces
    a single shingle. Null or blank texts produce none.
    """
    data, offsets = to_utf8_buffer(texts)
    in_word = _IS_WORD_BYTE[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_hashes = hash_spans(_LOWER_CASE_LOOKUP[data], starts, ends - starts + 1)

    word_offsets = np.searchsorted(starts, offsets)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    text_idx, first_word = expand_ranges(word_offsets[:-1], shingle_counts)
    hashes = np.zeros(len(first_word), np.uint64)
    num_words = word_counts[text_idx]
    for i in range(size):
        hashes = np.where(
            i < num_words,
            splitmix64(hashes + word_hashes.take(first_word + i, mode="clip")),
            hashes,
        )

    hashes = hashes.view(np.int64)
    for text_hashes in np.split(hashes, lengths_to_offsets(shingle_counts)[1:-1]):
        text_hashes.sort()
    is_distinct = np.ones(len(hashes), bool)
    is_distinct[1:] = (hashes[1:] != hashes[:-1]) | (text_idx[1:] != text_idx[:-1])
    return to_list_array(
        pa.array(hashes[is_distinct]),
        np.bincount(text_idx[is_distinct], minlength=len(texts)),
    )
