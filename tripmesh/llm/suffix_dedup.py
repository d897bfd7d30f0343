"""Exact substring deduplication with a distributed suffix array.

Suffixes are truncated to the minimum duplicate length. They are sorted by anchor (a minimizer hash of their leading
bytes), then by their bytes, then by document and offset, so that every duplicate directly follows an earlier
occurrence.

1. A suffix whose anchor is unique in the corpus cannot be a duplicate. Anchors are shuffled first to filter these out.
2. Splitters sampled from the remaining suffixes range-partition them into balanced buckets. Because the sort key
   includes the position, even a passage that makes up much of the corpus is spread over many buckets, avoiding skew.
3. Each bucket is sorted with multikey quicksort, together with the last suffix of the previous bucket, so that
   adjacent suffixes are also compared across bucket boundaries.

Sorting by anchor first lets dozens of overlapping suffixes be shuffled as one run of text, rather than one copy each.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from tripmesh.functions.sql import extend, summarize, collect_aggregates
from tripmesh.kernels.arrays import expand_ranges, to_list_array
from tripmesh.llm.compression import compress_texts, decompress_texts
from tripmesh.llm.findings import deduplicate_by_key
from tripmesh.llm.suffix_sort import find_anchored_runs, multikey_quicksort
from tripmesh.llm.texts import (
    iter_bounded_batches,
    to_binary_array,
    extract_spans,
    splitmix64,
    lengths_to_offsets,
    to_utf8_buffer,
)
from tripmesh.session import materialize, get_parallelism

SUFFIXES_PER_SORT = 500_000
MAX_SPLITTERS = 1 << 14

_SAMPLES_PER_SPLITTER = 16
_SUFFIXES_PER_ANCHOR = 16
_BATCH_BYTES = 6 << 20
_RUN_SPLIT_BATCH_SIZE = 4096
# Sentinel for an anchor that is already known to repeat.
_REPEATED_MARKER = 0
_ANCHORS_SCHEMA = "bucket bigint, anchor array<int>, id array<bigint>, start array<int>, count array<tinyint>"
# A null text marks a run that is already known to be a duplicate.
_RUNS_SCHEMA = (
    "bucket int, anchor bigint, id bigint, start bigint, size bigint, text binary"
)
# A byte span is packed into one bigint: start offset in the high 32 bits, size in the low 32 bits.
_SPANS_SCHEMA = "id bigint, span bigint"
_SPAN_START = "shiftright(span, 32)"
_SPAN_SIZE = f"(span & {(1 << 32) - 1})"


def remove_duplicate_substrings(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_bytes: int = 100,
    suffixes_per_sort: int = SUFFIXES_PER_SORT,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also starts earlier in the corpus.

    Earlier means in a document with a lower key, or at a lower offset in the same document. Matches may overlap, never
    cross documents, and are computed on the original input. Null text is treated as empty. Keys must be integers; rows
    with the same key are deduplicated by keeping the maximum text value, and rows with a null key are dropped.

    Returns:
        One row per document with its key, `n_bytes`, the maximal `removed` spans (`start` and exclusive `end`), and
        the remaining bytes in `kept`. That column is binary because a span may end inside a multi-byte character.
    """
    if min_bytes < 1:
        raise ValueError("a repeat needs at least one byte")
    texts = deduplicate_by_key(docs, key, text)
    candidates = _find_candidate_spans(texts, min_bytes, suffixes_per_sort)
    num_suffixes = (
        collect_aggregates(
            _explode_spans(candidates), n=f"sum({_SPAN_SIZE} - {min_bytes - 1})"
        ).n
        or 0
    )
    num_sort_groups = max(
        num_suffixes // suffixes_per_sort + 1, 2 * get_parallelism(docs.sparkSession)
    )
    splitters = _sample_splitters(
        texts, candidates, num_suffixes, min(num_sort_groups, MAX_SPLITTERS), min_bytes
    )
    splitters_bc = docs.sparkSession.sparkContext.broadcast(splitters)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        boundaries = splitters_bc.value["anchor"].to_numpy(), _build_sort_keys(
            splitters_bc.value, min_bytes
        )
        for batch in iter_bounded_batches(decompress_texts(batches), _BATCH_BYTES):
            yield from _assign_run_buckets(
                _extract_candidate_runs(batch, min_bytes), *boundaries, min_bytes
            )

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        return _find_repeats_in_bucket(bucket, min_bytes)

    boundary_rows = splitters.add_column(
        0, "bucket", pa.array(np.arange(len(splitters)) + 1, pa.int32())
    )
    # Both joins reuse the same shuffle of the texts, as long as the inner join has no extra filter to push down.
    compressed = texts.mapInArrow(compress_texts, "id bigint, text binary").filter(
        "id IS NOT NULL"
    )
    runs = (
        compressed.join(candidates, "id")
        .sortWithinPartitions("id")
        .mapInArrow(assign_buckets, _RUNS_SCHEMA)
    )
    runs = runs.unionByName(
        docs.sparkSession.createDataFrame(pa.table(boundary_rows), _RUNS_SCHEMA)
    )
    # Equal suffixes have equal anchors, so an oversized bucket can be split by anchor and sorted in separate groups.
    partitioned = runs.repartitionById(get_parallelism(docs.sparkSession), "bucket")
    sort_groups = partitioned.groupBy(
        "bucket", expr(f"pmod(anchor, {num_sort_groups // MAX_SPLITTERS + 1})")
    )
    duplicates = summarize(
        sort_groups.applyInArrow(find_duplicates, _SPANS_SCHEMA).repartition("id"),
        ["id"],
        spans="collect_list(span)",
    )

    schema = "id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return (
        compressed.join(duplicates, "id", "left")
        .mapInArrow(_remove_spans, schema)
        .withColumnRenamed("id", key)
    )


def _explode_spans(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("id", "explode(spans) AS span")


def _find_candidate_spans(
    texts: DataFrame, length: int, suffixes_per_sort: int
) -> DataFrame:
    """Return the `spans` of runs whose anchor repeats in the corpus, for each document that has any."""
    total_bytes = collect_aggregates(texts, size="sum(octet_length(text))").size or 0
    num_buckets = max(
        total_bytes // (suffixes_per_sort * _SUFFIXES_PER_ANCHOR) + 1,
        2 * get_parallelism(texts.sparkSession),
    )

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _bucket_anchors(batch, length, num_buckets)
            for batch in iter_bounded_batches(batches, _BATCH_BYTES)
        )

    # Bucket assignment depends on batch contents, so row order must be deterministic across task retries.
    repeated = (
        texts.sortWithinPartitions("id")
        .mapInArrow(extract_anchors, _ANCHORS_SCHEMA)
        .groupBy("bucket")
    )
    repeated = repeated.applyInArrow(
        lambda bucket: _find_repeated_anchors(bucket, length), _SPANS_SCHEMA
    )
    return materialize(
        summarize(repeated.repartition("id"), ["id"], spans="collect_list(span)")
    )


def _bucket_anchors(
    batch: pa.RecordBatch, length: int, num_buckets: int
) -> pa.RecordBatch:
    """Group a batch's anchors into one row per hash bucket.

    Two occurrences prove that an anchor repeats, so any others are marked as repeated and spread over the buckets.
    """
    data, offsets = to_utf8_buffer(batch["text"])
    runs = find_anchored_runs(data, offsets, length)
    row_idx = np.searchsorted(offsets, runs.starts, "right") - 1
    order = np.argsort(runs.anchors)
    is_known_repeat = np.zeros(len(order), bool)
    is_known_repeat[order[2:]] = runs.anchors[order[2:]] == runs.anchors[order[:-2]]

    hashes = splitmix64(
        np.where(is_known_repeat, runs.starts, runs.anchors).view(np.uint64)
    )
    buckets = ((hashes >> 32) % num_buckets).astype(np.int64)
    columns = {
        "anchor": np.where(
            is_known_repeat, np.int32(_REPEATED_MARKER), hashes.astype(np.int32)
        ),
        "id": batch["id"].to_numpy()[row_idx],
        "start": (runs.starts - offsets[row_idx]).astype(np.int32),
        "count": runs.counts.astype(np.int8),
    }
    order = np.argsort(buckets, kind="stable")
    buckets, sizes = np.unique(buckets, return_counts=True)
    return pa.record_batch(
        {"bucket": buckets}
        | {
            name: to_list_array(pa.array(values[order]), sizes)
            for name, values in columns.items()
        }
    )


def _find_repeated_anchors(bucket: pa.Table, length: int) -> pa.Table:
    anchors, ids, starts, counts = (
        pc.list_flatten(bucket[name]).to_numpy() for name in bucket.column_names[1:]
    )
    _, anchor_idx, anchor_counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    is_repeated = (anchor_counts[anchor_idx] > 1) | (anchors == _REPEATED_MARKER)
    return _build_span_table(
        ids[is_repeated],
        starts[is_repeated].astype(np.int64),
        counts[is_repeated] + np.int64(length - 1),
    )


def _sample_splitters(
    texts: DataFrame, candidates: DataFrame, num_suffixes: int, count: int, length: int
) -> pa.RecordBatch:
    """Sample sorted splitters that partition the candidate suffixes into `count` roughly equal ranges.

    If an anchor has multiple splitters, its suffixes are shuffled individually, so all its samples become splitters.
    """
    stride = max(num_suffixes // (count * _SAMPLES_PER_SPLITTER), 1)
    positions = extend(
        _explode_spans(candidates), skip=f"pmod(xxhash64(id, span), {stride})"
    )
    positions = positions.filter(f"skip <= {_SPAN_SIZE} - {length}").selectExpr(
        "id", f"{_SPAN_START} + skip AS start"
    )
    positions = positions.orderBy(xxhash64("id", "start")).limit(
        count * _SAMPLES_PER_SPLITTER
    )
    prefix_expr = f"substring(binary(text), int(start) + 1, {length}) AS text"
    sample = (
        texts.join(broadcast(positions), "id")
        .selectExpr("id", "start", prefix_expr)
        .toArrow()
    )

    ids, starts, strings = (
        sample[name].combine_chunks() for name in sample.column_names
    )
    sample = _build_run_batch(
        find_anchored_runs(*to_utf8_buffer(strings), length).anchors,
        ids,
        starts,
        strings,
    )
    sample, step = sample.take(np.argsort(_build_sort_keys(sample, length))), max(
        -(-len(sample) // count), 1
    )
    is_splitter = np.arange(len(sample)) % step == step - 1
    _, anchor_idx = np.unique(sample["anchor"].to_numpy(), return_inverse=True)
    return sample.filter(
        is_splitter | (np.bincount(anchor_idx, is_splitter)[anchor_idx] > 1)
    )


def _build_run_batch(
    anchors: np.ndarray, ids: np.ndarray, starts: np.ndarray, strings: pa.Array
) -> pa.RecordBatch:
    sizes = pc.binary_length(strings).cast(pa.int64())
    return pa.record_batch(
        {"anchor": anchors, "id": ids, "start": starts, "size": sizes, "text": strings}
    )


def _build_sort_keys(suffixes: pa.RecordBatch, length: int) -> np.ndarray:
    """Encode the global sort key (anchor, text, id, start) of each individual suffix as a byte string."""
    anchor_bytes, id_bytes, start_bytes = (
        (suffixes[name].to_numpy().view(np.uint64) ^ np.uint64(1 << 63))
        .astype(">u8")
        .view(np.uint8)
        .reshape(-1, 8)
        for name in ("anchor", "id", "start")
    )
    keys = np.hstack(
        [
            anchor_bytes,
            to_utf8_buffer(suffixes["text"])[0].reshape(-1, length),
            id_bytes,
            start_bytes,
        ]
    )
    return keys.view(f"S{keys.shape[1]}").ravel()


def _extract_candidate_runs(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Extract the runs within a batch's candidate spans, ordered by document and offset."""
    batch = batch.sort_by("id")
    data, offsets = to_utf8_buffer(batch["text"])
    row_idx, starts, ends = _merge_span_lists(batch["spans"])
    data, span_offsets = to_utf8_buffer(
        extract_spans(data, offsets[row_idx] + starts, ends - starts)
    )
    runs = find_anchored_runs(data, span_offsets, length)
    span_idx = np.searchsorted(span_offsets, runs.starts, "right") - 1
    strings = extract_spans(data, runs.starts, runs.counts + length - 1)
    return _build_run_batch(
        runs.anchors,
        batch["id"].to_numpy()[row_idx[span_idx]],
        starts[span_idx] + runs.starts - span_offsets[span_idx],
        strings,
    )


def _assign_run_buckets(
    runs: pa.RecordBatch,
    splitter_anchors: np.ndarray,
    splitter_keys: np.ndarray,
    length: int,
) -> Iterator[pa.RecordBatch]:
    """Assign runs to buckets. Duplicates within the batch are resolved map-side and shuffled without their text.

    If an anchor has only one splitter, that splitter is treated as sorting after all suffixes with the anchor. Runs
    are therefore exploded into suffixes only for skewed anchors that fill more than one bucket.
    """

    def with_bucket(rows: pa.RecordBatch, buckets: np.ndarray) -> pa.RecordBatch:
        return rows.add_column(0, "bucket", pa.array(buckets, pa.int32()))

    is_duplicate = _flag_duplicate_runs(runs)
    duplicates, runs = _merge_overlapping_runs(runs.filter(is_duplicate)), runs.filter(
        ~is_duplicate
    )
    yield with_bucket(
        duplicates,
        splitmix64(duplicates["id"].to_numpy().view(np.uint64))
        % (len(splitter_keys) + 1),
    )

    first_bucket, last_bucket = (
        np.searchsorted(splitter_anchors, runs["anchor"].to_numpy(), side)
        for side in ("left", "right")
    )
    yield with_bucket(runs, first_bucket).filter(last_bucket - first_bucket < 2)

    skewed_runs = runs.filter(last_bucket - first_bucket >= 2)
    for offset in range(0, len(skewed_runs), _RUN_SPLIT_BATCH_SIZE):
        suffixes = _explode_suffixes(
            skewed_runs[offset : offset + _RUN_SPLIT_BATCH_SIZE], length
        )
        yield with_bucket(
            suffixes, np.searchsorted(splitter_keys, _build_sort_keys(suffixes, length))
        )


def _merge_overlapping_runs(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping runs and set their text to null. Input must be sorted by document and offset."""
    ids, starts, sizes = (runs[name].to_numpy() for name in ("id", "start", "size"))
    ids, doc_idx = np.unique(ids, return_inverse=True)
    doc_idx, starts, ends = _merge_sorted_spans(doc_idx, starts, starts + sizes)
    columns = [
        np.zeros_like(starts),
        ids[doc_idx],
        starts,
        ends - starts,
        pa.nulls(len(starts), pa.binary()),
    ]
    return pa.record_batch(columns, runs.column_names)


def _explode_suffixes(runs: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = to_utf8_buffer(runs["text"])
    run_idx, offset_in_run = expand_ranges(
        np.zeros(len(runs), np.int64), np.diff(offsets) - length + 1
    )
    anchors, ids, starts = (
        runs[name].to_numpy()[run_idx] for name in ("anchor", "id", "start")
    )
    return _build_run_batch(
        anchors,
        ids,
        starts + offset_in_run,
        extract_spans(
            data, offsets[run_idx] + offset_in_run, np.full(len(run_idx), length)
        ),
    )


def _find_repeats_in_bucket(bucket: pa.Table, length: int) -> pa.Table:
    """Return the duplicate spans in a bucket.

    Sorting whole runs finds most duplicates. Remaining runs that share an anchor are then sorted at the suffix level.
    """
    duplicates = bucket.filter(bucket["text"].is_null())
    runs = bucket.filter(bucket["text"].is_valid()).sort_by(
        [("id", "ascending"), ("start", "ascending")]
    )
    is_duplicate_run = _flag_duplicate_runs(runs)
    duplicates, runs = pa.concat_tables(
        [duplicates, runs.filter(is_duplicate_run)]
    ), runs.filter(~is_duplicate_run)
    _, anchor_idx, anchor_counts = np.unique(
        runs["anchor"].to_numpy(), return_inverse=True, return_counts=True
    )
    runs = runs.filter(anchor_counts[anchor_idx] > 1)

    data, offsets = to_utf8_buffer(runs["text"])
    run_idx, offset_in_run = expand_ranges(
        np.zeros(len(runs), np.int64), np.diff(offsets) - length + 1
    )
    is_duplicate = _flag_duplicate_strings(
        data,
        offsets[run_idx] + offset_in_run,
        np.full(len(run_idx), length),
        runs["anchor"].to_numpy()[run_idx],
    )
    run_idx, starts, ends = _merge_sorted_spans(
        run_idx[is_duplicate],
        offset_in_run[is_duplicate],
        offset_in_run[is_duplicate] + length,
    )
    partial_matches = _build_span_table(
        runs["id"].to_numpy()[run_idx],
        runs["start"].to_numpy()[run_idx] + starts,
        ends - starts,
    )
    return pa.concat_tables(
        [
            partial_matches,
            _build_span_table(
                *(duplicates[name].to_numpy() for name in ("id", "start", "size"))
            ),
        ]
    )


def _flag_duplicate_runs(runs: pa.RecordBatch | pa.Table) -> np.ndarray:
    data, offsets = to_utf8_buffer(runs["text"])
    return _flag_duplicate_strings(
        data, offsets[:-1], np.diff(offsets), runs["anchor"].to_numpy()
    )


def _flag_duplicate_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, anchors: np.ndarray
) -> np.ndarray:
    """Return a mask of the strings that duplicate an earlier one. Input must be in corpus order."""
    order, is_group_start = multikey_quicksort(data, starts, lengths, anchors)
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ~is_group_start
    return is_duplicate


def _build_span_table(
    ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    return pa.table({"id": ids, "span": starts << 32 | sizes})


def _merge_span_lists(
    span_lists: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's packed spans and return the row index, start and end of every merged span."""
    spans = span_lists.flatten().to_numpy()
    row_idx = np.repeat(
        np.arange(len(span_lists)),
        pc.list_value_length(span_lists).fill_null(0).to_numpy(),
    )
    starts, sizes = np.divmod(spans[np.lexsort([spans, row_idx])], 1 << 32)
    return _merge_sorted_spans(row_idx, starts, starts + sizes)


def _merge_sorted_spans(
    group_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each group. Input must be sorted by group and start."""
    running_max_end = np.maximum.accumulate(group_idx << 32 | ends)
    is_boundary = np.ones(len(group_idx) + 1, bool)
    is_boundary[1:-1] = (group_idx << 32 | starts)[1:] > running_max_end[:-1]
    return (
        group_idx[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        running_max_end[is_boundary[1:]] % (1 << 32),
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_bounded_batches(decompress_texts(batches)):
        data, offsets = to_utf8_buffer(batch["text"])
        row_idx, starts, ends = _merge_span_lists(batch["spans"])
        boundaries = np.column_stack(
            [offsets[row_idx] + starts, offsets[row_idx] + ends]
        ).ravel()
        keep_mask = np.repeat(
            np.arange(len(boundaries) + 1) % 2 == 0,
            np.diff(boundaries, prepend=0, append=len(data)),
        )
        sizes = np.diff(offsets)
        removed_bytes = np.bincount(row_idx, ends - starts, len(batch)).astype(np.int64)
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_bytes": sizes,
                "removed": to_list_array(
                    spans, np.bincount(row_idx, minlength=len(batch))
                ),
                "kept": to_binary_array(
                    data[keep_mask], lengths_to_offsets(sizes - removed_bytes)
                ),
            }
        )
