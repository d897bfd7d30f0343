"""Byte-level vocabulary loading and text pre-tokenization."""

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex

from tripmesh.llm.texts import (
    iter_bounded_ranges,
    to_binary_array,
    to_str_list,
    to_utf8_buffer,
)

# Matches contractions; words, numbers and punctuation with an optional leading space; and runs of whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def load_ranks(
    filename: str = MULTILINGUAL_RANKS_FILE, directory: str | None = None
) -> dict[bytes, int]:
    """Load a rank file in which each line holds a base64-encoded token and its rank.

    Args:
        directory: Directory containing the file. Defaults to the `TOKENIZER_DIR` environment variable.
    """
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], filename)
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


def validate_byte_coverage(vocabulary: dict[bytes, int] | dict[bytes, float]) -> None:
    """Raise `ValueError` unless the vocabulary has all 256 single-byte tokens needed to encode arbitrary text."""
    if missing := [byte for byte in range(256) if bytes([byte]) not in vocabulary]:
        raise ValueError(
            f"the vocabulary lacks {len(missing)} single bytes, such as {missing[0]:#04x}"
        )


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens for a batch of texts.

    Attributes:
        words: Distinct pre-tokens, as UTF-8 bytes.
        slots: Index into `words` for each pre-token occurrence, in order.
        offsets: Offsets into `slots` marking the text boundaries.
    """

    words: pa.Array
    slots: np.ndarray
    offsets: np.ndarray


def pre_tokenize(texts: pa.Array) -> PreTokens:
    """Split texts into matches of `SPLIT_PATTERN`. Null texts produce no pre-tokens.

    A space adjacent to a visible character always starts a match. Texts are split at those spaces first, so the
    regex only runs once per distinct segment.
    """
    segments, text_offsets = _split_at_spaces(texts)
    findall = regex.compile(SPLIT_PATTERN).findall
    chunks = (
        [*map(findall, to_str_list(segments.dictionary[rows]))]
        for rows in iter_bounded_ranges(segments.dictionary)
    )
    matches = pa.chunked_array(chunks, pa.list_(pa.string())).combine_chunks()
    words = matches.flatten().cast(pa.binary()).dictionary_encode()

    word_ids = pa.ListArray.from_arrays(matches.offsets, words.indices).take(
        segments.indices
    )
    return PreTokens(
        words.dictionary,
        word_ids.flatten().to_numpy(),
        word_ids.offsets.to_numpy()[text_offsets],
    )


def _split_at_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded segments of all texts in order, and the segment offsets of the text boundaries."""
    data, offsets = to_utf8_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    # Exclude each text's first character so that it is not treated as adjacent to the previous text.
    is_visible = (data > ord(" ")) & (data < 0x7F) & ~is_boundary[:-1]
    is_boundary[1:-2] |= (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )
