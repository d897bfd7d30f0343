import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.builders import table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    apply_random_edits,
    make_random_text,
)
from tripmesh.llm.edit_embedding import EditEmbedding, edit_distance
from tripmesh.llm.fingerprints import (
    compare_texts,
    fingerprint,
    fingerprint_similarity,
    cluster_near_duplicates,
)


def levenshtein(first, second):
    row = list(range(len(second) + 1))
    for i, char_a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(second):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def add_random_typos(rng, text, num_edits):
    return "".join(
        apply_random_edits(rng, text, num_edits, lambda: rng.choice("xyz🙂"))
    )


@settings(deadline=None, max_examples=500)
@given(st.text("ab🙂", max_size=14), st.text("ab🙂", max_size=14), st.integers(0, 9))
def test_bounded_edit_distance(first, second, limit):
    distance = levenshtein(first, second)
    assert edit_distance(first, second, limit) == (
        distance if distance <= limit else None
    )


def test_fingerprint_is_independent_of_batch():
    rng = random.Random(0)
    texts = [
        "",
        "a",
        *(make_random_text(rng, size) for size in (1, 30, 500, 20_000)),
        "",
    ]
    batch_fingerprints = EditEmbedding().fingerprints(texts)
    assert all(
        (EditEmbedding().fingerprints([text])[0] == row).all()
        for text, row in zip(texts, batch_fingerprints)
    )


def test_similarity_decreases_with_edit_distance():
    rng = random.Random(1)
    texts = [make_random_text(rng, 400) for _ in range(40)]
    variants = [
        [add_random_typos(rng, text, num_edits) for text in texts]
        for num_edits in (0, 2, 10, 60)
    ] + [texts[::-1]]
    similarities = [
        np.mean(
            EditEmbedding().fingerprints(variant) == EditEmbedding().fingerprints(texts)
        )
        for variant in variants
    ]
    assert similarities == sorted(similarities, reverse=True)
    assert similarities[0] == 1 and similarities[1] > 0.9
    # Random walks over unrelated texts advance in lockstep on a shared character, so they match at 1.5x the chance rate.
    char_collision_prob = sum(
        (count / len(texts[0])) ** 2 for count in Counter(texts[0]).values()
    )
    assert similarities[-1] == pytest.approx(1.5 * char_collision_prob, rel=0.25)


def test_compare_texts_returns_similarity_and_edit_distance(spark):
    rng = random.Random(2)
    long_text = make_random_text(rng, 30_000)
    other_text = make_random_text(rng, 30_000)
    pairs = [
        (None, ""),
        (long_text, long_text[:-1]),
        (
            long_text,
            long_text[: len(long_text) // 2] + other_text[: len(long_text) // 2],
        ),
        (long_text, other_text),
        ("", "a"),
    ]
    df = table(
        spark,
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
        "doc_id bigint, a string, b string",
    )
    df = df.select(
        "doc_id", compare_texts("a", "b").alias("pair"), fingerprint("a").alias("alone")
    )
    actual = collect_by_doc_id(
        df.select(
            "*",
            "pair.*",
            fingerprint_similarity(col("pair.first"), col("pair.second")).alias(
                "in_sql"
            ),
        )
    )
    assert all(
        row["alone"] == row["first"] and row["in_sql"] == row["likeness"]
        for row in actual.values()
    )
    assert [actual[doc_id]["likeness"] for doc_id in range(5)] == pytest.approx(
        [1, 1, 0.54, 0.07, 0], abs=0.1
    )
    assert [actual[doc_id]["edits"] for doc_id in range(5)] == [0, 1, None, None, None]


def test_clusters_near_duplicates_without_false_positives(spark):
    rng = random.Random(3)
    texts, expected = [], {}
    for cluster_size in (150, 8, 2, 1, 1):
        original, first_id = make_random_text(rng, 300), len(texts)
        texts += [original] + [
            add_random_typos(rng, original, rng.randrange(4))
            for _ in range(cluster_size - 1)
        ]
        expected |= dict.fromkeys(range(first_id, len(texts)), first_id)
        texts.append(original[:-40] + "#" * 40)
        expected[len(texts) - 1] = len(texts) - 1
    edge_cases = {1000 + i: text for i, text in enumerate(EDGE_CASE_TEXTS)}
    expected |= {
        doc_id: min(
            other_id
            for other_id in edge_cases
            if (edge_cases[other_id] or "") == (text or "")
        )
        for doc_id, text in edge_cases.items()
    }
    actual = collect_by_doc_id(
        cluster_near_duplicates(
            make_documents_df(
                spark,
                [
                    *enumerate(texts),
                    *edge_cases.items(),
                    (0, texts[0]),
                    (None, "no key"),
                ],
            )
        )
    )
    assert {doc_id: row["group_id"] for doc_id, row in actual.items()} == expected


def test_empty_table(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()
