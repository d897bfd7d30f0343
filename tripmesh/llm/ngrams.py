"""Hashed character n-gram features for the text classifiers."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tripmesh.llm.texts import to_code_points

_WORD_BOUNDARY = ord(" ")
_WINDOW_SIZE = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharacterNgrams:
    """Extracts character n-grams from the lowercased words of a text, including each word's boundary markers.

    The start and end of the text and all non-letter ASCII characters count as word boundaries.

    Attributes:
        sizes: N-gram lengths in characters, including word boundaries.
        bits: N-grams are hashed into `2 ** bits` buckets.
    """

    sizes: tuple[int, ...]
    bits: int

    def occurrences(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text index and hash bucket of every n-gram, in bounded chunks that are each sorted by text."""
        code_points, offsets = to_code_points([f" {text.lower()} " for text in texts])
        for start in range(0, len(code_points), _WINDOW_SIZE):
            window = code_points[start : start + _WINDOW_SIZE + max(self.sizes) - 1]
            in_word = (window > 127) | (window - np.uint32(ord("a")) < 26)
            window = np.where(in_word, window, np.uint32(_WORD_BOUNDARY))
            text_idx = np.repeat(
                np.arange(len(texts)),
                np.diff(np.clip(offsets, start, start + len(window))),
            )

            hashes = window * _HASH_MULTIPLIER
            has_letter = in_word
            same_word = np.ones(len(window), bool)
            for size in range(1, min(max(self.sizes), len(window)) + 1):
                if size > 1:
                    hashes = (
                        (hashes ^ (hashes >> 15))[:-1] + window[size - 1 :]
                    ) * _HASH_MULTIPLIER
                    has_letter = has_letter[:-1] | in_word[size - 1 :]
                    same_word = (
                        same_word[:-1] & in_word[size - 2 : -1]
                        if size > 2
                        else same_word[:-1]
                    )
                if size in self.sizes:
                    valid_idx = np.flatnonzero((has_letter & same_word)[:_WINDOW_SIZE])
                    yield text_idx[valid_idx], hashes[valid_idx] >> (32 - self.bits)

    def counts(
        self, texts: list[str], bucket_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct (text index, bucket) pairs in ascending order, with the count of each.

        Args:
            bucket_mask: Optional boolean mask selecting the buckets to count.
        """
        pairs = [np.empty(0, np.int64)]
        counts = [np.empty(0, np.int64)]
        for text_idx, buckets in self.occurrences(texts):
            mask = slice(None) if bucket_mask is None else bucket_mask[buckets]
            distinct, chunk_counts = np.unique(
                text_idx[mask] << self.bits | buckets[mask], return_counts=True
            )
            pairs.append(distinct)
            counts.append(chunk_counts)
        distinct, inverse = np.unique(np.concatenate(pairs), return_inverse=True)
        return (
            distinct >> self.bits,
            distinct & ((1 << self.bits) - 1),
            np.bincount(inverse, np.concatenate(counts)),
        )
