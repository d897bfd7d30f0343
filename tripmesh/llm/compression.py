"""Compress values before a shuffle, since the default shuffle codec reduces text size by only a third."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard

from tripmesh.llm.texts import iter_bounded_batches, to_bytes_list

_DECOMPRESS_BATCH_BYTES = 8 << 20


def compress(values: Iterable[bytes]) -> pa.Array:
    """Compress each value independently with Zstandard."""
    return pa.array([*map(zstandard.ZstdCompressor().compress, values)], pa.binary())


def decompress(values: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Decompress values produced by `compress`."""
    return [*map(zstandard.ZstdDecompressor().decompress, to_bytes_list(values))]


def compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the `text` column of each batch. Null text is treated as empty."""
    for batch in iter_bounded_batches(batches):
        yield _replace_text_column(batch, compress(to_bytes_list(batch["text"])))


def decompress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress the `text` column produced by `compress_texts` to UTF-8 bytes."""
    for batch in iter_bounded_batches(batches, _DECOMPRESS_BATCH_BYTES):
        yield _replace_text_column(
            batch, pa.array(decompress(batch["text"]), pa.large_binary())
        )


def _replace_text_column(batch: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
    return batch.set_column(batch.column_names.index("text"), "text", texts)
