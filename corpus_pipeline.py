"""Corpus preprocessing pipeline from raw documents to token ids. Each stage reads the previous stage's output.

Every stage processes full texts of any length and returns an empty table for empty input. All but the last preserve
their input columns, regardless of name; only `doc_id`, `text` and, for training, `lang` are read.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tripmesh.llm.bpe import encode_documents
from tripmesh.llm.decontamination import drop_contaminated
from tripmesh.llm.jaccard import drop_near_duplicates
from tripmesh.llm.language import drop_rejected, train_language_model
from tripmesh.llm.pretokens import load_ranks
from tripmesh.llm.queries import limit_arrow_batches, read_corpus_table
from tripmesh.llm.secret_scan import redact_secrets
from tripmesh.session import work_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a language classifier trained on the corpus's own labels.

    Texts that are null or contain no letters are dropped. Unlabelled and duplicate documents are classified as usual.
    """
    limit_arrow_batches(spark)
    return drop_rejected(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates (five-word shingles, Jaccard similarity >= 0.8), keeping the lowest id in each group.

    Texts with no words are always kept. Rows with a duplicate or null id are evaluated on their own text.
    """
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Each row is evaluated on its own text, so null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars` from the redacted text. No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and the SHA-256 of the decoded text. Null text is treated as empty."""
    limit_arrow_batches(spark)
    return encode_documents(docs, load_ranks(), round_trip=True).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", remove_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each result is written as Parquet and read back as the next stage's input.

    Args:
        sf_dir: Directory containing `documents.parquet` and `benchmark.parquet`.
        output: New directory for the stage outputs. Defaults to one under `spark.checkpoint.dir`.
    """
    output = output or work_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs
