"""Helpers for building document join keys and joining per-document findings back to the input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct, xxhash64

from tripmesh.functions.sql import summarize, collect_aggregates
from tripmesh.session import store

MAX_BROADCAST_BYTES = 64 << 20

# Composite document key. The text hash ensures rows with duplicate or null keys are evaluated on their own text.
DOC_JOIN_KEYS = ["id", "text_hash"]

_ROW_OVERHEAD_BYTES = 64


def build_doc_join_keys(key: str, text: str) -> list[Column]:
    """Return the `DOC_JOIN_KEYS` column expressions for a document table."""
    return [col(key).alias("id"), xxhash64(text).alias("text_hash")]


def has_unique_keys(docs: DataFrame, key: str) -> bool:
    """Return whether all keys are non-null and unique."""
    return collect_aggregates(
        docs.select(col(key).alias("id")), unique="count(*) = count(DISTINCT id)"
    ).unique


def deduplicate_by_key(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Return one row per integer key, as `id` and its maximum `text`. Rows with a null key are dropped."""
    texts = docs.select(
        col(key).cast("bigint").alias("id"), col(text).alias("text")
    ).filter("id IS NOT NULL")
    return (
        texts
        if has_unique_keys(texts, "id")
        else store(summarize(texts, ["id"], text="max(text)"))
    )


def broadcast_if_small(rows: DataFrame, size: str = "0") -> DataFrame:
    """Materialize `rows` and add a broadcast hint if their estimated size is at most `MAX_BROADCAST_BYTES`.

    Broadcasting avoids shuffling the text when the rows are joined to the documents. Above the limit, the join
    shuffles both sides.

    Args:
        size: SQL expression for the size in bytes of a row's variable-length data.
    """
    rows = store(rows)
    is_small = (
        collect_aggregates(rows, size=f"sum({size} + {_ROW_OVERHEAD_BYTES}L)").size or 0
    ) <= MAX_BROADCAST_BYTES
    return broadcast(rows) if is_small else rows


def join_findings(
    docs: DataFrame,
    key: str,
    text: str,
    findings: DataFrame,
    size: str,
    result_columns: dict[str, Column],
) -> DataFrame:
    """Left join `findings` to the documents and add `result_columns`.

    The result expressions can reference `text` and the findings columns, which are null for unmatched documents.

    Args:
        findings: At most one row per `DOC_JOIN_KEYS` value.
        size: SQL expression for the size in bytes of a findings row's variable-length data.
    """
    findings = broadcast_if_small(
        findings.withColumnsRenamed({name: f"found_{name}" for name in DOC_JOIN_KEYS}),
        size,
    )
    packed = docs.select(
        struct("*").alias("row"),
        col(text).alias("text"),
        *build_doc_join_keys(key, text),
    )
    return unpack_rows(
        packed.join(
            findings, expr("id <=> found_id AND text_hash = found_text_hash"), "left"
        ),
        result_columns,
    )


def unpack_rows(packed: DataFrame, result_columns: dict[str, Column]) -> DataFrame:
    """Flatten the `row` struct, which shields the caller's columns from name collisions, and add `result_columns`."""
    row = col("row")
    for name, column in result_columns.items():
        row = row.withField(name, column)
    return packed.select(row.alias("row")).select("row.*")
