import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import flood
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_doc_id,
    make_documents_df,
    apply_random_edits,
    read_document_texts,
    words,
)
from tripmesh.llm import findings, queries
from tripmesh.llm.divide_skip import InvertedIndex
from tripmesh.llm.jaccard import drop_near_duplicates, jaccard_join


def make_shingles(text, size):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))}
        if tokens
        else set()
    )


def brute_force_links(texts, size, threshold):
    shingle_sets = {doc_id: make_shingles(text, size) for doc_id, text in texts.items()}
    adjacency = defaultdict(set)
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        if (
            min(len(shingles_a), len(shingles_b)) * denominator
            >= numerator * max(len(shingles_a), len(shingles_b))
            > 0
        ):
            if (overlap := len(shingles_a & shingles_b)) * denominator >= numerator * (
                len(shingles_a) + len(shingles_b) - overlap
            ):
                adjacency[a].add(b)
                adjacency[b].add(a)
    return shingle_sets, adjacency


def brute_force_groups(texts, size, threshold):
    shingle_sets, adjacency = brute_force_links(texts, size, threshold)
    component_ids = {
        doc_id: min(component)
        for component in flood(adjacency, adjacency.get)
        for doc_id in component
    }
    return {
        doc_id: (len(shingle_sets[doc_id]), component_ids.get(doc_id, doc_id))
        for doc_id in texts
    }


def collect_groups(groups_df):
    return {
        doc_id: (row["n_shingles"], row["component_id"])
        for doc_id, row in collect_by_doc_id(groups_df).items()
    }


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 40), min_size=1), min_size=1),
    st.sets(st.integers(-2, 45), min_size=1),
    st.data(),
)
def test_divide_skip_finds_all_sets_with_min_overlap(sets, query, data):
    min_overlap = data.draw(st.integers(1, len(query)))
    candidate_mask = bytearray(
        data.draw(st.lists(st.booleans(), min_size=len(sets), max_size=len(sets)))
    )
    set_ids, elements = np.array(
        [
            (set_id, element)
            for set_id, members in enumerate(sets)
            for element in members
        ]
    ).T
    matches = InvertedIndex(elements, set_ids, len(sets)).search(
        np.array(sorted(query)), min_overlap, candidate_mask
    )
    overlaps = [
        (set_id, len(members & query))
        for set_id, members in enumerate(sets)
        if candidate_mask[set_id]
    ]
    assert list(matches) == [
        (set_id, overlap) for set_id, overlap in overlaps if overlap >= min_overlap
    ]


def test_divide_skip_with_many_short_posting_lists():
    rng = np.random.default_rng(1)
    membership = rng.random((300, 400)) < rng.uniform(0, 1, (300, 1)) ** 2
    set_ids, elements = np.nonzero(membership)
    matches = InvertedIndex(elements, set_ids, 300).search(
        np.arange(400), 250, bytearray([1] * 300)
    )
    assert list(matches) == [
        (set_id, count)
        for set_id, count in enumerate(membership.sum(axis=1))
        if count >= 250
    ]


def test_near_duplicate_groups_match_brute_force(spark, larger_dir):
    expected = brute_force_groups(read_document_texts(larger_dir), 4, 0.85)
    assert collect_groups(queries.near_duplicate_groups(spark, larger_dir)) == expected


@pytest.mark.parametrize(
    ("size", "threshold", "broadcast_bytes"), [(4, 0.85, 1 << 20), (2, 0.6, 0)]
)
def test_groups_near_threshold_match_brute_force(
    spark, monkeypatch, size, threshold, broadcast_bytes
):
    monkeypatch.setattr(findings, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(size)
    common_prefix, chain, word_lists = words(rng, 40), words(rng, 120), []
    for num_copies in (250, 30, 5, 2, 2):
        original = words(rng, rng.randint(60, 140))
        word_lists += [
            apply_random_edits(
                rng,
                original,
                rng.randrange(48 // size**2 + 2),
                lambda: words(rng, 1, 5)[0],
            )
            for _ in range(num_copies)
        ]
    for _ in range(40):
        word_lists += [
            chain := apply_random_edits(rng, chain, 1, lambda: words(rng, 1)[0]),
            common_prefix + words(rng, rng.randrange(30)),
        ]
    word_lists += [words(rng, rng.randrange(1, 12), vocabulary=2) for _ in range(80)]
    texts = (
        [" ".join(word_list) for word_list in word_lists]
        + EDGE_CASE_TEXTS
        + ["A  b", "a\tB", "É", "é"]
    )
    texts = dict(zip(rng.sample(range(-999, 999), len(texts)), texts))

    result = jaccard_join(
        make_documents_df(spark, list(texts.items())),
        "doc_id",
        "text",
        size,
        threshold,
        documents_per_search=16,
    )
    assert collect_groups(result.groups) == brute_force_groups(texts, size, threshold)
    links = result.links.collect()
    assert len(links) < 2 * len(texts)
    for a, b, similarity in links:
        shingles_a = make_shingles(texts[a], size)
        shingles_b = make_shingles(texts[b], size)
        assert (
            similarity
            == len(shingles_a & shingles_b) / len(shingles_a | shingles_b)
            >= threshold
        )


def test_all_links_option_matches_brute_force(spark):
    rng = random.Random(5)
    originals = [words(rng, 90) for _ in range(3)]
    word_lists = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(4), lambda: "edit")
        for _ in range(150)
    ]
    texts = dict(enumerate([*map(" ".join, word_lists), *EDGE_CASE_TEXTS]))
    result = jaccard_join(
        make_documents_df(spark, list(texts.items())),
        all_links=True,
        documents_per_search=16,
    )
    groups, (_, adjacency) = collect_by_doc_id(result.groups), brute_force_links(
        texts, 5, 0.8
    )
    assert {doc_id: row["n_links"] for doc_id, row in groups.items()} == {
        doc_id: len(adjacency[doc_id]) for doc_id in texts
    }
    representative_ids = {row["representative_id"] for row in groups.values()}
    assert sorted(link[:2] for link in result.links.collect()) == sorted(
        (a, b)
        for a in representative_ids
        for b in adjacency[a] & representative_ids
        if a < b
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rng = random.Random(0)
    long_doc = words(rng, 200_000)
    short_doc = words(rng, 20)
    rows = [
        (1, " ".join(long_doc)),
        (2, " ".join(long_doc[9:])),
        (3, None),
        (4, None),
        (5, "a"),
        (5, "b"),
        (5, "b"),
        (6, "B"),
    ]
    rows += [
        (None, "no key"),
        (7, " ".join(short_doc)),
        (8, " ".join(short_doc[:17])),
        (9, " ".join(short_doc[4:])),
    ]
    rows += [(None, "A")]
    deduplicated = (
        drop_near_duplicates(
            make_documents_df(spark, rows), shingle_words=1, threshold=0.85
        )
        .toArrow()
        .to_pylist()
    )
    expected = [row for row in rows if row[0] in (1, 3, 4, 7, 9)] + [
        (5, "a"),
        (5, "b"),
        (None, "no key"),
    ]
    assert Counter((row["doc_id"], row["text"]) for row in deduplicated) == Counter(
        expected
    )
    assert_columns_preserved(deduplicated)


def test_deduplicate_by_key_keeps_max_text(spark):
    rows = [(5, "a"), (5, "b"), (5, None), (6, None), (6, None), (None, "no key")]
    assert dict(
        findings.deduplicate_by_key(
            make_documents_df(spark, rows), "doc_id", "text"
        ).collect()
    ) == {5: "b", 6: None}


def test_empty_table(spark):
    assert jaccard_join(make_documents_df(spark, [])).groups.isEmpty()
