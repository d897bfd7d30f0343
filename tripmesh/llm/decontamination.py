"""Benchmark contamination detection using a prefix-filtered set join built only from DataFrame functions.

Each benchmark item is split into sliding word windows, each represented as a set of positional word shingles.
Shingles are ordered by corpus frequency. A document that contains a window contains all of its shingles, so the prefix
filter only needs to join on the rarest one. That shingle's offset in the window gives the candidate position in the
document, and candidates within the document bounds are verified word by word.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    regexp_count,
    regexp_extract_all,
    translate,
    xxhash64,
)

from tripmesh.functions.sql import extend, summarize, collect_aggregates
from tripmesh.llm.findings import (
    DOC_JOIN_KEYS,
    MAX_BROADCAST_BYTES,
    join_findings,
    broadcast_if_small,
    build_doc_join_keys,
)
from tripmesh.operators.lookup import salted_join
from tripmesh.session import materialize

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Matches runs of ASCII digits, ASCII letters and non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_SHINGLE_WORDS = 3
_BYTES_PER_WORD = 32


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window_words: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark.

    - `n_words`: word count. A word is a run of ASCII letters (case-insensitive), digits and non-ASCII characters.
    - `n_hit`: number of words covered by at least one matching window.
    - `item_ids`: sorted, distinct keys of the items with a matching window.
    - `contaminated`: whether any window matches.

    Null text has no words. Items without words never match, and items with a null key are matched but omitted from
    `item_ids`. Duplicate items count once. Document keys may be null or duplicated; every row is preserved and
    evaluated on its own text.

    Args:
        window_words: Number of words per window. A shorter item forms a single window.
        max_broadcast_bytes: Maximum measured size of the windows for a broadcast join, which avoids shuffling the
            document words. Larger benchmarks use a salted shuffle join, with the same result.
    """
    items = items.select(col(item_key).alias("item"), _split_words(item_text))
    hits = _find_hits(
        docs.select(*build_doc_join_keys(key, text), _split_words(text)),
        items,
        window_words,
        max_broadcast_bytes,
    )
    with_word_counts = docs.withColumn(
        "n_words",
        coalesce(regexp_count(text, lit(_WORD_PATTERN)), lit(0)).cast("bigint"),
    )
    result_columns = {
        "n_hit": expr("coalesce(n_hit, 0L)"),
        "item_ids": expr("coalesce(item_ids, array())"),
        "contaminated": expr("n_hit IS NOT NULL"),
    }
    item_ids_size_sql = "octet_length(CAST(item_ids AS string)) + 16 * size(item_ids)"
    return join_findings(
        with_word_counts, key, text, hits, item_ids_size_sql, result_columns
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_text: str = "text",
    window_words: int = 10,
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, leaving the schema unchanged."""
    items = items.select(lit(0).alias("item"), _split_words(item_text))
    hits = _find_hits(
        docs.select(*build_doc_join_keys(key, text), _split_words(text)),
        items,
        window_words,
        MAX_BROADCAST_BYTES,
    )
    hits = broadcast_if_small(hits.select(*DOC_JOIN_KEYS))
    return docs.join(
        hits,
        docs[key].eqNullSafe(hits["id"]) & (xxhash64(docs[text]) == hits["text_hash"]),
        "anti",
    )


def _find_hits(
    docs: DataFrame, items: DataFrame, window_words: int, max_broadcast_bytes: int
) -> DataFrame:
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    windows = materialize(_build_windows(items, window_words))
    window_stats = collect_aggregates(
        windows,
        size=f"sum(octet_length(array_join(passage, '')) + size(passage) * {_BYTES_PER_WORD})",
        widths="collect_set(width)",
    )

    def join_benchmark(df: DataFrame, benchmark: DataFrame, on: str) -> DataFrame:
        if (window_stats.size or 0) <= max_broadcast_bytes:
            return df.join(broadcast(benchmark), on)
        return salted_join(df, benchmark, [on], spread=DOC_JOIN_KEYS)

    shingles = _explode_shingles(docs, window_stats.widths or [_SHINGLE_WORDS])
    prefixes = _select_rarest_shingles(windows, shingles, join_benchmark)
    occurrences = materialize(
        _find_occurrences(shingles, prefixes, window_words, join_benchmark)
    )
    return _aggregate_hits_per_document(occurrences, windows)


def _split_words(text: str) -> Column:
    """Tokenize text into `words`, using a generator so the array is evaluated once however often it is referenced."""
    lowercased = translate(text, _UPPER_CASE, _UPPER_CASE.lower())
    return explode(array(regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0))).alias(
        "words"
    )


def _build_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct windows of each `item`, with their words as `passage` and their shingle `width`."""
    starts = items.filter("size(words) > 0").selectExpr(
        "item",
        "words",
        f"explode(sequence(1, greatest(size(words) - {window_words - 1}, 1))) AS start",
    )
    windows = starts.selectExpr(
        "item", f"slice(words, start, {window_words}) AS passage"
    ).distinct()
    return extend(
        windows,
        window="unhex(md5(array_join(passage, ' ')))",
        width=f"least(size(passage), {_SHINGLE_WORDS})",
    )


def _explode_shingles(df: DataFrame, widths: list[int]) -> DataFrame:
    """Explode `words` into one row per zero-based `position` and width, with the `shingle` hash starting there."""
    hash_exprs = [
        f"xxhash64({', '.join(f'get(words, position + {offset})' for offset in range(width))})"
        for width in widths
    ]
    positions = df.filter("size(words) > 0").selectExpr(
        "*", "explode(sequence(0, size(words) - 1)) AS position"
    )
    return extend(
        positions,
        shingle=(
            hash_exprs[0]
            if len(hash_exprs) == 1
            else f"explode(array({', '.join(hash_exprs)}))"
        ),
    )


def _select_rarest_shingles(
    windows: DataFrame, corpus: DataFrame, join_benchmark: Callable[..., DataFrame]
) -> DataFrame:
    """Return the prefix of each distinct window: its rarest `shingle` and that shingle's `offset`.

    Windows containing a shingle that is absent from the corpus cannot match and are dropped.
    """
    distinct_windows = windows.selectExpr(
        "window", "passage AS words", "width"
    ).distinct()
    # xxhash64 ignores the nulls past the end of a window that is shorter than a shingle.
    window_shingles = _explode_shingles(distinct_windows, [_SHINGLE_WORDS]).filter(
        "position + width <= size(words)"
    )
    matched_shingles = join_benchmark(
        corpus.select(*DOC_JOIN_KEYS, "shingle"),
        window_shingles.select("shingle").distinct(),
        "shingle",
    )
    frequencies = summarize(matched_shingles, ["shingle"], frequency="count(*)")
    with_frequencies = salted_join(
        window_shingles, frequencies, ["shingle"], "left", spread=["window"]
    )
    rarest = summarize(
        with_frequencies,
        ["window", "words"],
        first="min(struct(coalesce(frequency, 0) AS n, shingle, position))",
    )
    prefixes = rarest.filter("first.n > 0")
    return materialize(
        prefixes.selectExpr(
            "first.shingle", "first.position AS offset", "window", "words AS passage"
        )
    )


def _find_occurrences(
    corpus: DataFrame,
    prefixes: DataFrame,
    window_words: int,
    join_benchmark: Callable[..., DataFrame],
) -> DataFrame:
    """Return the word `spans` where each `window` occurs in each document."""
    context_words = window_words - 1
    probes = corpus.selectExpr(
        *DOC_JOIN_KEYS,
        "shingle",
        "position",
        "size(words) AS length",
        f"slice(words, greatest(position - {context_words}, 0) + 1, {2 * context_words + 1}) AS nearby",
    )
    candidates = join_benchmark(probes, prefixes, "shingle").filter(
        "position >= offset AND position - offset + size(passage) <= length"
    )
    verified = candidates.filter(
        f"slice(nearby, greatest(least(position, {context_words}) - offset, 0) + 1, size(passage)) = passage"
    )
    span_sql = (
        "struct(position - offset AS start, position - offset + size(passage) AS end)"
    )
    return summarize(
        verified, [*DOC_JOIN_KEYS, "window"], spans=f"collect_set({span_sql})"
    )


def _aggregate_hits_per_document(
    occurrences: DataFrame, windows: DataFrame
) -> DataFrame:
    """Compute `n_hit` and `item_ids` for each document with at least one matching window."""
    matched_items = salted_join(
        occurrences.drop("spans"),
        windows.select("window", "item"),
        ["window"],
        spread=DOC_JOIN_KEYS,
    )
    items_and_spans = matched_items.unionByName(occurrences, allowMissingColumns=True)
    covered_words_sql = """aggregate(
        sort_array(flatten(collect_list(spans))),
        struct(0L AS words, 0 AS end),
        (seen, span) -> struct(seen.words + greatest(span.end - greatest(span.start, seen.end), 0) AS words,
                               greatest(span.end, seen.end) AS end)).words"""
    return summarize(
        items_and_spans,
        DOC_JOIN_KEYS,
        n_hit=covered_words_sql,
        item_ids="sort_array(collect_set(item))",
    )
