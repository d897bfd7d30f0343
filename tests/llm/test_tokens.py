import math
import random
from collections import Counter

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_doc_id,
    make_documents_df,
    make_random_text,
    sha256,
    read_document_texts,
)
from tripmesh.llm import bpe, queries
from tripmesh.llm.bpe import decode_documents, encode_documents
from tripmesh.llm.pretokens import SPLIT_PATTERN, pre_tokenize
from tripmesh.llm.token_counts import (
    count_tokens,
    build_piece_index,
    compute_word_token_stats,
    zipf_log_probabilities,
)

EDGE_CASE_CHARS = " \n\t\u00a0\u3000\x1f'stlre9٣é日🙂.\u0301"


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | st.text(EDGE_CASE_CHARS)))
def test_pre_tokenize_matches_regex_findall(texts):
    result = pre_tokenize(pa.array(texts, pa.string()))
    flat_tokens = [
        word.decode() for word in result.words.take(result.slots).to_pylist()
    ]
    tokens_per_text = [
        flat_tokens[start:end] for start, end in zip(result.offsets, result.offsets[1:])
    ]
    assert tokens_per_text == [
        regex.findall(SPLIT_PATTERN, text or "") for text in texts
    ]


def test_stored_document_encoding_matches_tiktoken(spark, larger_dir, library):
    actual = collect_by_doc_id(queries.bpe_round_trip(spark, larger_dir))
    for doc_id, text in read_document_texts(larger_dir).items():
        token_ids = library.encode_ordinary(text)
        assert tuple(actual[doc_id].values()) == (
            doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(text),
        )


def test_edge_case_rows_round_trip_across_multiple_blocks(spark, ranks, library):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "ab" * 30_000,
        " " * 5000 + "x",
        make_random_text(rng, 100_000),
    ]
    texts += ["".join(rng.choices(EDGE_CASE_CHARS, k=60)) for _ in range(200)]
    rows = [
        *enumerate(texts),
        (1, "a repeated key"),
        (1, "a repeated key"),
        (None, "no key"),
    ]
    result = decode_documents(
        encode_documents(make_documents_df(spark, rows), ranks, block_bytes=20_000),
        ranks,
    ).collect()
    assert Counter(
        (doc_id, tuple(token_ids), bytes(decoded))
        for doc_id, token_ids, decoded in result
    ) == Counter(
        (doc_id, tuple(library.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_duplicate_rows_are_spread_across_blocks_and_encoded_in_batches(
    spark, monkeypatch, ranks, library
):
    monkeypatch.setattr(bpe, "BLOCKS_PER_SHIFT", 4)
    rng = random.Random(1)
    rows = [(None, make_random_text(rng, 30))] * 400 + [
        (doc_id, make_random_text(rng, 30)) for doc_id in range(600)
    ]
    docs = make_documents_df(spark, rows)
    blocks, num_blocks = bpe._partition_into_blocks(
        docs.selectExpr("doc_id AS id", "text"), 20_000
    )
    assert (
        num_blocks > 8
        and max(size for _, size in blocks.groupBy("block").count().collect())
        < 2 * len(rows) / num_blocks
    )
    result = encode_documents(docs, ranks, block_bytes=20_000).collect()
    assert Counter(
        (doc_id, tuple(token_ids)) for doc_id, token_ids in result
    ) == Counter(
        (doc_id, tuple(library.encode_ordinary(text))) for doc_id, text in rows
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_produces_no_tokens(spark, ranks, texts):
    result = decode_documents(
        encode_documents(make_documents_df(spark, texts), ranks), ranks
    ).collect()
    assert [(token_ids, decoded) for _, token_ids, decoded in result] == [
        ([], b"")
    ] * len(texts)
    counts_df = count_tokens(
        make_documents_df(spark, texts), zipf_log_probabilities(ranks)
    )
    assert [row.n_tokens for row in counts_df.collect()] == [0] * len(texts)


def test_unknown_ids_decode_to_null(spark, ranks):
    token_id_lists = [
        None,
        [None],
        [-1],
        [ranks[b"a"], len(ranks) + 7],
        [ranks[b"a"], ranks[b" the"]],
    ]
    decoded = collect_by_doc_id(
        decode_documents(
            table(
                spark, enumerate(token_id_lists), "doc_id bigint, token_ids array<int>"
            ),
            ranks,
        )
    )
    assert [decoded[doc_id]["decoded"] for doc_id in range(5)] == [
        None,
        None,
        None,
        None,
        b"a the",
    ]


def test_rejects_vocabulary_missing_single_byte_tokens(spark):
    with pytest.raises(ValueError, match="lacks 255 single bytes"):
        encode_documents(make_documents_df(spark, ["a"]), {b"a": 0})


def enumerate_segmentations(word, model):
    """Return the log-probability and token count of every segmentation of a word."""
    if not word:
        return [(0.0, 0)]
    prefix_ends = [end for end in range(1, len(word) + 1) if word[:end] in model]
    return [
        (model[word[:end]] + log_prob, count + 1)
        for end in prefix_ends
        for log_prob, count in enumerate_segmentations(word[end:], model)
    ]


def brute_force_token_counts(text, model):
    totals = [0, 0, 0.0, 0.0]
    for word, frequency in Counter(regex.findall(SPLIT_PATTERN, text or "")).items():
        segmentations = enumerate_segmentations(word.encode(), model)
        likelihood = sum(math.exp(log_prob) for log_prob, _ in segmentations)
        expected_tokens = (
            sum(math.exp(log_prob) * count for log_prob, count in segmentations)
            / likelihood
        )
        totals = [
            total + frequency * value
            for total, value in zip(
                totals,
                (1, max(segmentations)[1], expected_tokens, math.log(likelihood)),
            )
        ]
    return totals


def test_token_counts_match_brute_force(spark, data_dir, ranks):
    model = zipf_log_probabilities(ranks)
    texts = [
        *EDGE_CASE_TEXTS,
        "the theme then there " * 100_000,
        *sorted(read_document_texts(data_dir).values(), key=len)[:40],
    ]
    actual = collect_by_doc_id(count_tokens(make_documents_df(spark, texts), model))
    assert_columns_preserved(actual.values())
    for doc_id, text in enumerate(texts):
        counts = [
            actual[doc_id][column]
            for column in (
                "n_pre_tokens",
                "n_tokens",
                "expected_tokens",
                "log_likelihood",
            )
        ]
        assert counts == pytest.approx(brute_force_token_counts(text, model))


def test_segmentation_ties_resolve_to_fewest_tokens():
    index = build_piece_index({b"a": -1.0, b"b": -1.0, b"ab": -2.0})
    stats = list(compute_word_token_stats([b"a", b"ab", b"ab" * 20_000, b"b"], index))
    assert [
        (n_tokens, round(expected_tokens, 3)) for n_tokens, expected_tokens, _ in stats
    ] == [(1, 1), (1, 1.5), (20_000, 30_000), (1, 1)]


def test_unigram_counts_approximate_bpe_counts(spark, data_dir, library):
    total_tokens = sum(
        row["n_tokens"]
        for row in collect_by_doc_id(queries.token_counts(spark, data_dir)).values()
    )
    assert total_tokens == pytest.approx(
        sum(
            len(library.encode_ordinary(text))
            for text in read_document_texts(data_dir).values()
        ),
        0.05,
    )
