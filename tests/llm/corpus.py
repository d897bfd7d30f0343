"""Helpers for building small synthetic test corpora."""

import hashlib
import random

from pyspark.sql.functions import lit

from tests.builders import read_parquet_rows, table

# Null, blank, non-alphabetic and duplicate texts, plus one with Unicode edge cases and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 34 !?",
    "x",
    "İstanbul'da ΟΔΟΣ naïve 日本語 🙂🙂 \u00a0\u2028 \x00\x1c end",
    "x",
]

# Column names that the operators use internally, to test for name collisions.
CONFLICTING_COLUMNS = [
    "id",
    "row",
    "label",
    "words",
    "spans",
    "shingle",
    "bucket",
    "block",
    "cell",
    "rank",
    "n",
    "text_hash",
    "a.b",
]


def make_documents_df(spark, rows, num_partitions=3):
    """Build a documents DataFrame from texts (ids start at 0) or (id, text) pairs, adding `CONFLICTING_COLUMNS`."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    docs = table(spark, pairs, "doc_id bigint, text string").repartition(num_partitions)
    return docs.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})


def collect_by_doc_id(df):
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def assert_columns_preserved(rows):
    assert all(row[name] == "theirs" for row in rows for name in CONFLICTING_COLUMNS)


def read_document_texts(folder):
    return {
        row["doc_id"]: row["text"] for row in read_parquet_rows(folder, "documents")
    }


def words(rng: random.Random, count, vocabulary=100_000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def make_random_text(
    rng: random.Random,
    num_words,
    syllables=("ka", "lo", "mi", "ter", "san", "du", "e", "ri", "po", "ven", "u", "ba"),
):
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, items, num_edits, make_item):
    """Return a copy of `items` as a list with random substitutions, insertions and deletions."""
    items = list(items)
    for _ in range(num_edits):
        i = rng.randrange(len(items))
        items[i : i + 1] = rng.choice([[make_item()], [make_item(), items[i]], []])
    return items


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()
