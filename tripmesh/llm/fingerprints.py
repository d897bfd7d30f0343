"""Near-duplicate detection using text fingerprints that are robust to small edits.

A fingerprint samples the edit embedding of a whole text. Texts that match on a full band of samples form candidate
pairs, which are verified by exact edit distance (based on Zhang and Zhang, "EmbedJoin", 2017).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, length, lit, sequence, size, substring

from tripmesh.functions.sql import extend, summarize
from tripmesh.llm.edit_embedding import EditEmbedding, edit_distance
from tripmesh.llm.findings import deduplicate_by_key
from tripmesh.llm.texts import iter_bounded_ranges, to_binary_array, to_str_list
from tripmesh.operators.components import connected_components
from tripmesh.operators.lookup import salted_join
from tripmesh.session import materialize

MAX_EDITS = 16

_EMBED_BATCH_BYTES = 6 << 20
_PIVOT_GROWTH_FACTOR = 4


def fingerprint(
    text: Column | str, embedding: EditEmbedding = EditEmbedding()
) -> Column:
    """Compute a deterministic binary fingerprint of the whole text. Null is treated as an empty string."""

    @arrow_udf("binary")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return _to_binary_array(_compute_fingerprints(texts, embedding))

    return fingerprint_udf(text)


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of matching fingerprint samples: 1 for identical texts, about 0.1 for unrelated prose."""
    positions = sequence(lit(1), length(first))
    matching_positions = F.filter(
        positions, lambda pos: substring(first, pos, 1) == substring(second, pos, 1)
    )
    return size(matching_positions) / length(first)


def compare_texts(
    first: Column | str,
    second: Column | str,
    embedding: EditEmbedding = EditEmbedding(),
    max_edits: int = MAX_EDITS,
) -> Column:
    """Compare two text columns, such as two versions of a page. Null is treated as an empty string.

    Returns:
        A struct with the `first` and `second` fingerprints, their similarity (`likeness`), the number of
        `shared_bands`, and the exact edit distance (`edits`). `edits` is null if the texts share no band or the
        distance exceeds `max_edits`.
    """

    @arrow_udf(
        "first binary, second binary, likeness double, shared_bands bigint, edits bigint"
    )
    def compare_udf(first_texts: pa.Array, second_texts: pa.Array) -> pa.Array:
        first_fingerprints = _compute_fingerprints(first_texts, embedding)
        second_fingerprints = _compute_fingerprints(second_texts, embedding)
        matches = (first_fingerprints == second_fingerprints).reshape(
            len(first_texts), embedding.bands, embedding.band_size
        )
        shared_bands = matches.all(axis=2).sum(axis=1)
        edits = [
            (
                _row_edit_distance(first_texts, second_texts, row, max_edits)
                if num_bands
                else None
            )
            for row, num_bands in enumerate(shared_bands)
        ]
        fields = [
            _to_binary_array(first_fingerprints),
            _to_binary_array(second_fingerprints),
            matches.mean(axis=(1, 2)),
            shared_bands,
            pa.array(edits, pa.int64()),
        ]
        return pa.StructArray.from_arrays(
            fields, ["first", "second", "likeness", "shared_bands", "edits"]
        )

    return compare_udf(first, second)


def cluster_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    embedding: EditEmbedding = EditEmbedding(),
    max_edits: int = MAX_EDITS,
) -> DataFrame:
    """Return each document's key, `fingerprint` and `group_id`, the minimum key in its near-duplicate cluster.

    Near duplicates share a band and have an edit distance of at most `max_edits`; clusters are their connected
    components. Each round compares the members of a band bucket with a few pivots and then removes those pivots from
    the bucket, repeating while it contains multiple groups. No candidate is missed, and a large group of duplicates
    costs only a few comparisons per member.

    Null text is treated as an empty string. Keys must be integers. Rows with the same key are deduplicated by keeping
    the maximum text, and rows with a null key are dropped.
    """
    texts = deduplicate_by_key(docs, key, text)
    fingerprints = materialize(
        texts.select("id", fingerprint("text", embedding).alias("fingerprint"))
    )
    band_hash_sql = f"xxhash64(band, substring(fingerprint, band * {embedding.band_size} + 1, {embedding.band_size}))"
    buckets_sql = f"explode(transform(sequence(0, {embedding.bands - 1}), band -> {band_hash_sql})) AS bucket"
    pending = fingerprints.selectExpr("id", buckets_sql)
    groups = fingerprints.selectExpr("id", "id AS group_id")

    pivots_per_bucket = 2
    while not (
        members := _choose_pivots(pending.join(groups, "id"), pivots_per_bucket)
    ).isEmpty():
        pivots = members.filter("is_pivot").selectExpr(
            "bucket", "id AS b", "group_id AS pivot_group"
        )
        pairs = salted_join(members, pivots, ["bucket"]).filter(
            "group_id != pivot_group AND NOT (is_pivot AND id < b)"
        )
        links = _verify_pairs(
            materialize(pairs.selectExpr("id AS a", "b").distinct()), texts, max_edits
        )
        components = connected_components(
            links.union(groups.filter("id != group_id"))
        ).toDF("id", "component")
        groups = materialize(
            fingerprints.join(components, "id", "left").selectExpr(
                "id", "coalesce(component, id) AS group_id"
            )
        )
        pending = members.filter("NOT is_pivot").select("id", "bucket")
        pivots_per_bucket *= _PIVOT_GROWTH_FACTOR
    return fingerprints.join(groups, "id").withColumnRenamed("id", key)


def _choose_pivots(members: DataFrame, num_pivots: int) -> DataFrame:
    """Return the members of buckets that contain multiple groups, with an `is_pivot` flag.

    The largest group needs no pivots because its members are already connected to each other.
    """
    members = materialize(members)
    group_sizes = summarize(members, ["bucket", "group_id"], size="count(*)")
    bucket_stats = summarize(
        group_sizes,
        ["bucket"],
        largest="max(struct(size, group_id)).group_id",
        others="sum(size) - max(size)",
    )
    is_pivot_sql = f"group_id != largest AND pmod(xxhash64(id, {num_pivots}), others) < {num_pivots}"
    return materialize(
        extend(
            salted_join(members, bucket_stats.filter("others > 0"), ["bucket"]),
            is_pivot=is_pivot_sql,
        )
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, max_edits: int) -> DataFrame:
    @arrow_udf("boolean")
    def is_near_duplicate(first_texts: pa.Array, second_texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _row_edit_distance(first_texts, second_texts, row, max_edits)
                is not None
                for row in range(len(first_texts))
            ],
            pa.bool_(),
        )

    with_pivot_text = salted_join(pairs, texts.toDF("b", "other"), ["b"])
    return (
        with_pivot_text.join(texts.toDF("a", "text"), "a")
        .filter(is_near_duplicate("text", "other"))
        .select("a", "b")
    )


def _row_edit_distance(
    first_texts: pa.Array, second_texts: pa.Array, row: int, max_edits: int
) -> int | None:
    return edit_distance(
        *to_str_list(first_texts[row : row + 1]),
        *to_str_list(second_texts[row : row + 1]),
        max_edits,
    )


def _compute_fingerprints(texts: pa.Array, embedding: EditEmbedding) -> np.ndarray:
    """Fingerprint texts in batches of similar length, since the longest text determines a batch's step count."""
    fingerprints = np.empty(
        (len(texts), embedding.bands * embedding.band_size), np.uint8
    )
    length_order = pc.sort_indices(pc.binary_length(texts)).to_numpy()
    texts = texts.take(length_order)
    for batch_range in iter_bounded_ranges(texts, _EMBED_BATCH_BYTES):
        fingerprints[length_order[batch_range]] = embedding.fingerprints(
            to_str_list(texts[batch_range])
        )
    return fingerprints


def _to_binary_array(fingerprints: np.ndarray) -> pa.Array:
    return to_binary_array(
        fingerprints.ravel(), np.arange(len(fingerprints) + 1) * fingerprints.shape[1]
    )
