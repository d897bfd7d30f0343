"""Byte-level BPE that encodes each distinct word in the corpus once.

Documents are partitioned into blocks of bounded size. Each block splits its texts into pre-tokens with positions and
shuffles its distinct words to hash buckets. Each bucket encodes its words once and returns the ids to the requesting
blocks, which reassemble the documents by position. Positions are never shuffled, and words are deduplicated per
block, so frequent words do not create hot keys. All words from one block to one bucket are packed into a single row.

Every block requests the most common words. To keep those buckets bounded too, the blocks of a very large corpus are
sharded into groups of `BLOCKS_PER_SHIFT`, about half a terabyte of text, and each word is encoded once per group.
"""

import heapq
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tripmesh.functions.sql import extend, summarize, collect_aggregates
from tripmesh.kernels.arrays import to_list_array
from tripmesh.llm.compression import compress, compress_texts, decompress
from tripmesh.llm.pretokens import PreTokens, pre_tokenize, validate_byte_coverage
from tripmesh.llm.texts import (
    iter_bounded_ranges,
    to_binary_array,
    to_bytes_list,
    hash_spans,
    lengths_to_offsets,
    to_utf8_buffer,
)
from tripmesh.session import materialize

BLOCK_BYTES = 8 << 20
BLOCKS_PER_SHIFT = 1 << 16

# This byte never occurs in valid UTF-8, so it is a safe word delimiter.
_SEPARATOR = b"\xff"
_ROW_OVERHEAD_BYTES = 64
_DECODE_BATCH_ROWS = 256


def encode_documents(
    docs: DataFrame,
    ranks: dict[bytes, int],
    key: str = "doc_id",
    text: str = "text",
    round_trip: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize documents, returning one row per input row with its `key` and the `token_ids` of its full text.

    Null or empty text yields no ids. Special tokens are treated as ordinary text. Keys are passed through, so they
    may be null or duplicated. Heavily duplicated rows are spread across all blocks to avoid skew.

    Args:
        ranks: Mapping from token bytes to rank, which is also the token id. Every single byte must be a token.
        round_trip: Also add `decoded`, as `decode_documents` would, but without a second Python process per task.
        block_bytes: Target bytes of text that a task holds in memory at a time. Does not affect the result.
    """
    validate_byte_coverage(ranks)
    rows = docs.select(col(key).alias("id"), col(text).alias("text"))
    blocks, block_count = _partition_into_blocks(rows, block_bytes)
    id_field = f"id {rows.dtypes[0][1]}"
    broadcast = docs.sparkSession.sparkContext.broadcast
    broadcast_ranks = broadcast(ranks)
    broadcast_lookup = broadcast(_build_token_lookup(ranks))

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_encode_requests(block, block_count)

    def encode_requests(bucket: pa.Table) -> pa.Table:
        return _encode_bucket(bucket, broadcast_ranks.value)

    def reassemble_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        encoded = _reassemble_documents(block, responses, block_count)
        if round_trip:
            return encoded.append_column(
                "decoded",
                _decode_token_ids(
                    encoded["token_ids"].combine_chunks(), broadcast_lookup.value
                ),
            )
        return encoded

    blocks = blocks.groupBy("block")
    requests = blocks.applyInArrow(
        build_requests, "sender bigint, bucket bigint, words binary"
    )
    buckets = extend(requests, shift=f"sender div {BLOCKS_PER_SHIFT}").groupBy(
        "bucket", "shift"
    )
    responses = buckets.applyInArrow(
        encode_requests, "sender bigint, bucket bigint, sizes binary, ids binary"
    )
    schema = f"{id_field}, token_ids array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    return (
        blocks.cogroup(responses.groupBy("sender"))
        .applyInArrow(reassemble_block, schema)
        .withColumnRenamed("id", key)
    )


def decode_documents(
    encoded: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids to bytes and add them as `decoded`.

    Ids are resolved against a broadcast lookup table, which avoids a shuffle. The result is null if the list is
    null or contains a null or unknown id.
    """
    broadcast_lookup = encoded.sparkSession.sparkContext.broadcast(
        _build_token_lookup(ranks)
    )

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode_token_ids(id_lists, broadcast_lookup.value).combine_chunks()

    return encoded.withColumn("decoded", decode(ids))


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one pre-token to ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties."""
    get_rank, size = ranks.get, len(word)
    if (token_id := get_rank(word)) is not None:
        return [token_id]
    # Parts form a doubly linked list indexed by start offset. A part merged into its predecessor has its end set to 0.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends[:size]) if end]


def _partition_into_blocks(rows: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Assign each row a `block` and compress its `text`, returning the rows and the block count.

    Hash partitioning is deterministic across task retries, but sends duplicate rows to the same block. If one row's
    duplicates would overflow a block, rows are partitioned by position instead and materialized to keep the
    assignment stable.
    """
    hash_expr = "xxhash64(id, text)"
    size_expr = f"sum(coalesce(octet_length(text), 0) + {_ROW_OVERHEAD_BYTES}L)"
    hash_stats = summarize(rows, [hash_expr], size=size_expr, copies="count(*)")
    total_bytes, is_skewed = collect_aggregates(
        hash_stats,
        total="sum(size)",
        crowded=f"bool_or(copies > 1 AND size > {block_bytes})",
    )
    block_count = (total_bytes or 0) // block_bytes + 1
    blocks = extend(
        rows,
        block=f"pmod({'xxhash64(monotonically_increasing_id())' if is_skewed else hash_expr}, {block_count})",
    )
    blocks = blocks.mapInArrow(
        compress_texts, f"id {rows.dtypes[0][1]}, text binary, block bigint"
    )
    return materialize(blocks) if is_skewed else blocks, block_count


def _pre_tokenize_block(
    block: pa.Table, bucket_count: int
) -> tuple[PreTokens, np.ndarray, np.ndarray]:
    """Return a block's pre-tokens, the indices that sort its words by bucket and bytes, and the sorted buckets.

    The sort order is independent of row order, so responses do not need to include words or positions.
    """
    pre_tokens = pre_tokenize(pa.array(decompress(block["text"]), pa.binary()))
    data, offsets = to_utf8_buffer(pre_tokens.words)
    buckets = (hash_spans(data, offsets[:-1], np.diff(offsets)) % bucket_count).astype(
        np.int64
    )
    words = pa.table({"bucket": buckets, "word": pre_tokens.words})
    order = pc.sort_indices(
        words, [("bucket", "ascending"), ("word", "ascending")]
    ).to_numpy()
    return pre_tokens, order, buckets[order]


def _build_encode_requests(block: pa.Table, bucket_count: int) -> pa.Table:
    pre_tokens, order, buckets = _pre_tokenize_block(block, bucket_count)
    words = to_bytes_list(pre_tokens.words.take(order))
    buckets, starts = np.unique(buckets, return_index=True)
    payloads = compress(
        _SEPARATOR.join(words[start:end])
        for start, end in pairwise([*starts, len(words)])
    )
    return pa.table(
        {
            "sender": np.full(len(buckets), block["block"][0].as_py()),
            "bucket": buckets,
            "words": payloads,
        }
    )


def _encode_bucket(requests: pa.Table, ranks: dict[bytes, int]) -> pa.Table:
    requested_words = pc.split_pattern(
        pa.array(decompress(requests["words"]), pa.binary()), _SEPARATOR
    )
    words = requested_words.flatten().dictionary_encode()
    encoded_vocab = pa.array(
        [merge_bytes(word, ranks) for word in to_bytes_list(words.dictionary)],
        pa.list_(pa.int32()),
    )
    encoded_words = encoded_vocab.take(words.indices)
    ids = encoded_words.flatten().to_numpy()
    offsets = encoded_words.offsets.to_numpy()
    offsets_by_request = [
        offsets[first : last + 1]
        for first, last in pairwise(requested_words.offsets.to_numpy())
    ]
    return pa.table(
        {
            "sender": requests["sender"],
            "bucket": requests["bucket"],
            "sizes": compress(
                _pack_byte_planes(np.diff(bounds)) for bounds in offsets_by_request
            ),
            "ids": compress(
                _pack_byte_planes(ids[bounds[0] : bounds[-1]])
                for bounds in offsets_by_request
            ),
        }
    )


def _reassemble_documents(
    block: pa.Table, responses: pa.Table, bucket_count: int
) -> pa.Table:
    pre_tokens, order, _ = _pre_tokenize_block(block, bucket_count)
    responses = responses.sort_by("bucket")
    ids_by_word = to_list_array(
        pa.array(_unpack_byte_planes(responses["ids"])),
        _unpack_byte_planes(responses["sizes"]),
    ).take(np.argsort(order))
    chunks = []
    for row_range in iter_bounded_ranges(block["text"]):
        doc_offsets = pre_tokens.offsets[row_range.start : row_range.stop + 1]
        ids_by_position = ids_by_word.take(
            pre_tokens.slots[doc_offsets[0] : doc_offsets[-1]]
        )
        chunks.append(
            pa.ListArray.from_arrays(
                ids_by_position.offsets.take(doc_offsets - doc_offsets[0]),
                ids_by_position.flatten(),
            )
        )
    return pa.table({"id": block["id"], "token_ids": pa.chunked_array(chunks)})


def _pack_byte_planes(values: np.ndarray) -> bytes:
    """Serialize 32-bit integers with bytes of equal significance grouped together, which compresses far better."""
    return values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack_byte_planes(payloads: pa.ChunkedArray) -> np.ndarray:
    """Decompress and unpack byte-plane payloads into one concatenated integer array."""
    planes = [
        np.frombuffer(payload, np.uint8).reshape(4, -1)
        for payload in decompress(payloads)
    ]
    return np.frombuffer(
        np.hstack([np.empty((4, 0), np.uint8), *planes]).T.tobytes(), "<i4"
    )


def _build_token_lookup(ranks: dict[bytes, int]) -> pa.Array:
    """Build an array of token bytes indexed by id, with a trailing null for out-of-range ids."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)], pa.binary()
    )


def _decode_token_ids(id_lists: pa.Array, token_lookup: pa.Array) -> pa.ChunkedArray:
    batches = (
        id_lists[start : start + _DECODE_BATCH_ROWS]
        for start in range(0, len(id_lists), _DECODE_BATCH_ROWS)
    )
    return pa.chunked_array(
        [_concat_token_bytes(batch, token_lookup) for batch in batches], pa.binary()
    )


def _concat_token_bytes(id_lists: pa.Array, token_lookup: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = token_lookup.take(
        np.where((ids >= 0) & (ids < len(token_lookup)), ids, len(token_lookup) - 1)
    )
    bounds = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    all_known = (
        np.diff(
            lengths_to_offsets(tokens.is_null().to_numpy(zero_copy_only=False))[bounds]
        )
        == 0
    )
    data, offsets = to_utf8_buffer(tokens)
    return pc.if_else(
        pc.and_(id_lists.is_valid(), all_known),
        to_binary_array(data, offsets[bounds]),
        None,
    )
