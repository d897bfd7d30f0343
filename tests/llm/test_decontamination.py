import random
import re
from collections import defaultdict

import pytest

from tests.builders import read_parquet_rows, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_doc_id,
    make_documents_df,
    sha256,
    read_document_texts,
    words,
)
from tripmesh.llm import queries
from tripmesh.llm.decontamination import drop_contaminated, find_contamination

ITEMS_SCHEMA = "item_id bigint, text string"


def split(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def make_contamination_oracle(items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for i in range(max(len(split(text)) - 9, 1) if split(text) else 0):
            item_ids_by_ngram[split(text)[i : i + 10]].add(item_id)

    def compute_overlap(text):
        tokens = split(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for i in range(len(tokens) - size + 1):
                if tokens[i : i + size] in item_ids_by_ngram:
                    hit_positions.update(range(i, i + size))
                    matched_ids |= item_ids_by_ngram[tokens[i : i + size]]
        return [
            len(tokens),
            len(hit_positions),
            sorted(matched_ids - {None}),
            bool(hit_positions),
        ]

    return compute_overlap


def test_benchmark_overlap_matches_brute_force(spark, larger_dir, plans):
    result = queries.benchmark_overlap(spark, larger_dir)
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans(result))
    actual = collect_by_doc_id(result)
    oracle = make_contamination_oracle(
        row.values() for row in read_parquet_rows(larger_dir, "benchmark")
    )
    for doc_id, text in read_document_texts(larger_dir).items():
        n_words, n_hit, item_ids, contaminated = oracle(text)
        assert list(actual[doc_id].values()) == [
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            contaminated,
        ]


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_handles_short_items_overlaps_and_edge_case_rows(spark, max_broadcast_bytes):
    rng = random.Random(0)
    items = [
        (item_id, " ".join(words(rng, rng.randint(5, 16), vocabulary=3)))
        for item_id in range(40)
    ]
    items += [
        (50, "ΟΔΟΣ"),
        (51, "οδος"),
        (52, "12,34"),
        (53, None),
        (54, "?!"),
        (None, "X"),
        items[0],
        (55, items[1][1]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "12",
        " ".join(words(rng, 60_000, vocabulary=3)),
        items[2][1].upper(),
        items[3][1][3:],
    ]
    texts += [
        rng.choice(" ,_").join(words(rng, rng.randrange(60), vocabulary=3))
        for _ in range(200)
    ]
    rows = [*enumerate(texts), (9, texts[9]), (9, "clean"), (None, "x")]
    result = find_contamination(
        make_documents_df(spark, rows),
        table(spark, items, ITEMS_SCHEMA),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    actual = result.toArrow().to_pylist()
    oracle = make_contamination_oracle(items)
    assert len(actual) == len(rows)
    assert_columns_preserved(actual)
    for row in actual:
        assert [
            row[name] for name in ("n_words", "n_hit", "item_ids", "contaminated")
        ] == oracle(row["text"])


def test_drop_contaminated_evaluates_rows_independently(spark):
    docs = make_documents_df(
        spark,
        [(1, "Two plus two?"), (1, "two plus"), (None, "two, plus two"), (2, None)],
    )
    clean_df = drop_contaminated(
        docs, table(spark, [(1, "two plus two")], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_doc_id(clean_df).items()
    } == {1: "two plus", 2: None}


def test_empty_tables(spark):
    assert find_contamination(
        make_documents_df(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
    assert (
        collect_by_doc_id(
            find_contamination(
                make_documents_df(spark, ["a"]), table(spark, [], ITEMS_SCHEMA)
            )
        )[0]["n_hit"]
        == 0
    )
