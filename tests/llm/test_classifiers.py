import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.builders import read_parquet_rows, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_doc_id,
    make_documents_df,
    make_random_text,
)
from tripmesh.llm import queries
from tripmesh.llm.language import (
    drop_rejected,
    identify_languages,
    train_language_model,
)
from tripmesh.llm.ngrams import CharacterNgrams
from tripmesh.llm.sampling import sample_per_label
from tripmesh.llm.toxicity import score_toxicity, train_toxicity_model

# Two synthetic languages and a synthetic toxic word.
SYLLABLES_BY_LANGUAGE = {
    "aa": ("ka", "lo", "mi", "ter", "san"),
    "bb": ("zu", "gro", "ül", "wy", "sch"),
}
TOXIC_WORD = "grobnik"


def test_ngram_counts_for_text_longer_than_window():
    text = make_random_text(random.Random(0), 60_000).title().replace("u ", "ü, ")
    padded_words = [f" {word} " for word in text.lower().replace(",", "").split()]
    ngrams = [
        word[i : i + size]
        for word in padded_words
        for size in (2, 4)
        for i in range(len(word) - size + 1)
    ]
    text_indices, _, counts = CharacterNgrams((2, 4), 30).counts(["", text, "?"])
    assert set(text_indices) == {1}
    assert sorted(counts) == sorted(np.unique(ngrams, return_counts=True)[1])


def test_sample_is_bounded_balanced_and_deterministic(spark):
    df = spark.range(30_000).selectExpr(
        "IF(id < 29000, 'big', IF(id < 29990, 'small', 'rare')) AS label", "id"
    )
    samples = [
        sorted(sample_per_label(df.repartition(num_partitions), "id", 300).collect())
        for num_partitions in (1, 5)
    ]
    assert samples[0] == samples[1]
    assert [
        sum(row.label == label for row in samples[0])
        for label in ("big", "small", "rare")
    ] == [100, 100, 10]


def test_language_id_accuracy_on_held_out_set(spark, larger_dir):
    predictions = collect_by_doc_id(queries.languages(spark, larger_dir))
    source_rows = read_parquet_rows(larger_dir, "documents")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    held_out = [
        (predictions[row["doc_id"]], row["lang"])
        for row in source_rows
        if predictions[row["doc_id"]]["held_out"]
    ]
    accuracy = np.mean([row["lang_pred"] == language for row, language in held_out])
    assert accuracy > 0.98
    assert np.mean([row["score"] for row, _ in held_out]) == pytest.approx(
        accuracy, abs=0.03
    )
    assert np.mean([row["rejected"] for row, _ in held_out]) < 0.01


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(1)
    rows = [
        (make_random_text(rng, rng.randint(3, 80), SYLLABLES_BY_LANGUAGE[lang]), lang)
        for lang in SYLLABLES_BY_LANGUAGE
        for _ in range(60)
    ]
    rows += [rows[0]] * 500 + [(None, "cc"), ("123", "cc"), ("unlabelled", None)]
    return train_language_model(table(spark, rows, "text string, lang string"))


def test_language_id_handles_edge_case_texts(spark, language_model):
    rng = random.Random(2)
    mostly_bb_text = f"{make_random_text(rng, 20_000, SYLLABLES_BY_LANGUAGE['aa'])} {make_random_text(rng, 200_000, SYLLABLES_BY_LANGUAGE['bb'])}"
    docs = make_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, mostly_bb_text, "Kalomi terka!", "Это совсем другой язык"],
    )
    predictions = collect_by_doc_id(identify_languages(docs, language_model))
    assert_columns_preserved(predictions.values())
    assert language_model.languages == ("aa", "bb")
    assert [
        (predictions[doc_id]["lang_pred"], predictions[doc_id]["score"])
        for doc_id in range(4)
    ] == [("und", 0)] * 4
    assert [predictions[doc_id]["lang_pred"] for doc_id in (7, 8)] == ["bb", "aa"]
    assert (
        predictions[4]["score"] == predictions[6]["score"]
        and predictions[9]["lang_pred"] in SYLLABLES_BY_LANGUAGE
    )
    assert {doc_id for doc_id, row in predictions.items() if not row["rejected"]} == {
        7,
        8,
    }
    assert set(collect_by_doc_id(drop_rejected(docs, language_model))) == {7, 8}


def test_language_id_handles_unlabelled_and_empty_input(spark, language_model):
    docs = make_documents_df(spark, ["some text"]).withColumn(
        "lang", lit(None).cast("string")
    )
    assert (
        collect_by_doc_id(identify_languages(docs, train_language_model(docs)))[0][
            "lang_pred"
        ]
        == "und"
    )
    assert identify_languages(make_documents_df(spark, []), language_model).isEmpty()


def test_toxicity_error_rates_on_held_out_set(spark, larger_dir):
    sf_dir = larger_dir.replace("sf0.01", "sf0.1")
    predictions = collect_by_doc_id(queries.toxicity_scores(spark, sf_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in predictions.values()
    )
    labelled = [
        (row["toxic"], predictions[row["doc_id"]])
        for row in read_parquet_rows(sf_dir, "labels")
    ]
    positive_rates = [
        np.mean(
            [
                row["predicted"]
                for toxic, row in labelled
                if row["held_out"] and toxic == label
            ]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.9


def test_toxicity_handles_edge_case_rows(spark):
    rng = random.Random(3)
    texts = [
        make_random_text(rng, rng.randint(10, 90))
        + f" {TOXIC_WORD}" * (doc_id % 4 == 0)
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
        (200, 1),
        (999, 1),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        make_random_text(rng, 200_000),
        make_random_text(rng, 20_000) + f" {TOXIC_WORD.upper()}!" * 600,
    ]
    docs = make_documents_df(spark, texts)
    predictions = collect_by_doc_id(
        score_toxicity(
            docs,
            train_toxicity_model(
                docs, table(spark, labels, "doc_id bigint, toxic int")
            ),
        )
    )
    assert_columns_preserved(predictions.values())
    assert all(
        predictions[doc_id]["predicted"] == (TOXIC_WORD in (text or "").lower())
        for doc_id, text in enumerate(texts)
    )
    assert 0 < predictions[200]["score"] == predictions[201]["score"] < 0.5


@pytest.mark.parametrize(
    ("texts", "labels", "predicted"),
    [([], [], []), (["a"], [], [0]), (["a"], [(0, 1)], [1])],
)
def test_toxicity_handles_missing_class(spark, texts, labels, predicted):
    docs = make_documents_df(spark, texts)
    model = train_toxicity_model(docs, table(spark, labels, "doc_id bigint, toxic int"))
    assert [row.predicted for row in score_toxicity(docs, model).collect()] == predicted
