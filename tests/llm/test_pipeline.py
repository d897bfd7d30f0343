import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.builders import table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_columns_preserved,
    collect_by_doc_id,
    make_random_text,
    sha256,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
OTHER_LANGUAGE_SYLLABLES = ("zu", "gro", "ül", "wy", "sch")


def write_tables(spark, folder, document_rows, benchmark_rows):
    docs = table(
        spark,
        [
            (doc_id, text, lang, None, text and len(text) or None)
            for doc_id, text, lang in document_rows
        ],
        DOCUMENTS_SCHEMA,
    )
    docs.withColumns(
        {name: lit("theirs") for name in [*CONFLICTING_COLUMNS, "score"]}
    ).write.parquet(f"{folder}/documents.parquet")
    table(spark, benchmark_rows, "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path, ranks):
    rng = random.Random(0)
    benchmark_text = make_random_text(rng, 30)
    long_text = make_random_text(rng, 150_000)
    clean = [
        (
            (doc_id, make_random_text(rng, 80, OTHER_LANGUAGE_SYLLABLES), "bb")
            if doc_id % 2
            else (doc_id, make_random_text(rng, 80), "aa")
        )
        for doc_id in range(60)
    ]
    # The password is a dummy value for this test.
    clean += [
        (60, make_random_text(rng, 80), None),
        (61, long_text, "aa"),
        (62, f"{benchmark_text[:20]} password=hunter2hunter2 {long_text[:200]}", "aa"),
    ]
    rejected = [
        (70, None, "aa"),
        (71, "", "aa"),
        (72, "1 2 3", "bb"),
        (73, "Это совсем другой язык", None),
    ]
    duplicates = [
        clean[0],
        (80, clean[0][1].upper(), "aa"),
        (81, clean[1][1] + " zu", "bb"),
        (None, *clean[2][1:]),
    ]
    clean += [(None, make_random_text(rng, 80), "aa")]
    contaminated = [(90, f"{make_random_text(rng, 50)} {benchmark_text}", "aa")]
    write_tables(
        spark,
        tmp_path,
        clean + rejected + duplicates + contaminated,
        [(1, benchmark_text), (None, None)],
    )

    result = collect_by_doc_id(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    )
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for stage_df, expected_rows in zip(
        stage_dfs,
        (clean + duplicates + contaminated, clean + contaminated, clean, clean),
    ):
        assert (
            stage_df.dtypes
            == spark.read.parquet(str(tmp_path / "documents.parquet")).dtypes
        )
        assert sorted(
            str(row.doc_id) for row in stage_df.select("doc_id").collect()
        ) == sorted(str(row[0]) for row in expected_rows)

    redacted = collect_by_doc_id(stage_dfs[-1])
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    assert_columns_preserved(redacted.values())
    for doc_id, text, _ in clean:
        text = text.replace("hunter2hunter2", "[REDACTED]")
        assert (
            redacted[doc_id]["text"],
            redacted[doc_id]["n_chars"],
            result[doc_id]["decoded_sha256"],
        ) == (text, len(text), sha256(text))
        assert (
            b"".join(map(tokens_by_rank.get, result[doc_id]["token_ids"]))
            == text.encode()
        )


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_later_stages_keep_null_and_empty_texts(spark, tmp_path, stage):
    write_tables(
        spark,
        tmp_path,
        [(1, None, None), (2, "", None), (3, "", "aa")],
        [(1, "an item")],
    )
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(collect_by_doc_id(stage(spark, docs, str(tmp_path)))) == [1, 2, 3]
