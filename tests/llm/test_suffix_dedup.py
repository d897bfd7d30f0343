import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    apply_random_edits,
    make_random_text,
    sha256,
    read_document_texts,
)
from tripmesh.llm import queries, suffix_dedup
from tripmesh.llm.suffix_dedup import remove_duplicate_substrings
from tripmesh.llm.suffix_sort import multikey_quicksort
from tripmesh.llm.texts import to_utf8_buffer


def brute_force_dedup(texts, min_bytes):
    """Remove repeated substrings by brute force and return each document's size, removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - min_bytes + 1):
            if data[offset : offset + min_bytes] in seen:
                removed_mask[offset : offset + min_bytes] = True
            seen.add(data[offset : offset + min_bytes])
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results[doc_id] = (
            len(data),
            spans,
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        )
    return results


def collect_dedup_results(df):
    return {
        doc_id: (
            row["n_bytes"],
            [[span["start"], span["end"]] for span in row["removed"]],
            row["kept"],
        )
        for doc_id, row in collect_by_doc_id(df).items()
    }


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-1, 1),
            st.lists(st.sampled_from([b"\0", b"\xff", b"abcdefg"])).map(b"".join),
        )
    )
)
def test_multikey_quicksort_is_stable(items):
    data, offsets = to_utf8_buffer(
        pa.array([string for _, string in items], pa.binary())
    )
    order, differs_from_previous = multikey_quicksort(
        data,
        offsets[:-1],
        np.diff(offsets),
        np.array([leading_key for leading_key, _ in items], int),
    )
    assert order.tolist() == sorted(range(len(items)), key=items.__getitem__)
    assert differs_from_previous.tolist() == [
        not i or items[order[i]] != items[order[i - 1]] for i in range(len(items))
    ]


def test_stored_documents_match_brute_force(spark, larger_dir):
    actual = {
        doc_id: tuple(row.values())[1:]
        for doc_id, row in collect_by_doc_id(
            queries.repeated_passages(spark, larger_dir)
        ).items()
    }
    expected = brute_force_dedup(read_document_texts(larger_dir), 100)
    assert actual == {
        doc_id: (size, size - len(remaining), len(spans), sha256(remaining))
        for doc_id, (size, spans, remaining) in expected.items()
    }


@pytest.mark.parametrize(
    ("length", "max_splitters"), [(100, 500), (100, 7), (13, 500), (300, 500)]
)
def test_removes_duplicates_across_bucket_boundaries(
    spark, monkeypatch, length, max_splitters
):
    monkeypatch.setattr(suffix_dedup, "MAX_SPLITTERS", max_splitters)
    rng = random.Random(length)
    passage = make_random_text(rng, 70)
    page = make_random_text(rng, 200)
    long_text = make_random_text(rng, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 3000,
        "ab" * 900,
        "é" * 400,
        "日本語" * 150,
        long_text + long_text[65_000:66_000],
        long_text[-5000:],
        *[page] * 30,
    ]
    texts += [
        f"{make_random_text(rng, 9)}<{passage[: length + rng.randint(-2, 1)]}>{i}"[
            : rng.choice([None, -3])
        ]
        for i in range(60)
    ]
    texts += [
        "".join(apply_random_edits(rng, page, rng.randrange(9), lambda: "ü"))
        for _ in range(60)
    ]
    texts += ["".join(rng.choices(["a" * 45, "b"], k=40)) for _ in range(10)]
    texts = dict(zip(rng.sample(range(-999, 999), len(texts)), texts))
    result = remove_duplicate_substrings(
        make_documents_df(spark, list(texts.items()), 7),
        min_bytes=length,
        suffixes_per_sort=500,
    )
    assert collect_dedup_results(result) == brute_force_dedup(texts, length)


def test_duplicate_and_null_keys(spark):
    text = make_random_text(random.Random(0), 50)
    docs = make_documents_df(
        spark, [(1, text), (1, text), (2, None), (2, text), (None, text)]
    )
    assert collect_dedup_results(
        remove_duplicate_substrings(docs)
    ) == brute_force_dedup({1: text, 2: text}, 100)


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_input_without_duplicate_substrings(spark, texts):
    assert collect_dedup_results(
        remove_duplicate_substrings(make_documents_df(spark, texts))
    ) == brute_force_dedup(dict(enumerate(texts)), 100)
