"""Queries that run the corpus operators with production settings on the tables in a dataset directory.

Large outputs, such as token IDs and rewritten texts, are reported as counts and SHA-256 digests.
"""

from pyspark.sql import DataFrame, SparkSession

from tripmesh.functions.sql import extend
from tripmesh.llm.bpe import encode_documents
from tripmesh.llm.decontamination import find_contamination
from tripmesh.llm.jaccard import jaccard_join
from tripmesh.llm.language import identify_languages, train_language_model
from tripmesh.llm.pretokens import load_ranks
from tripmesh.llm.sharding import HashRing, assign_shards
from tripmesh.llm.suffix_dedup import remove_duplicate_substrings
from tripmesh.llm.token_counts import count_tokens, zipf_log_probabilities
from tripmesh.llm.toxicity import score_toxicity, train_toxicity_model


def limit_arrow_batches(spark: SparkSession, max_bytes: str = "8m") -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default suits narrow rows. With full texts it uses several hundred MB of off-heap executor memory.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, max_bytes)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `documents`, `labels` or `benchmark` from `<data_dir>/<name>.parquet` and apply `limit_arrow_batches`."""
    limit_arrow_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, excluding one third of them (`held_out`) from training."""
    docs_df = extend(read_corpus_table(spark, data_dir), held_out=_in_fold(1, 3))
    model = train_language_model(docs_df.filter("NOT held_out"))
    return identify_languages(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return jaccard_join(
        read_corpus_table(spark, data_dir), shingle_words=4, threshold=0.85
    ).groups


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the multilingual vocabulary, then decode it."""
    return encode_documents(
        read_corpus_table(spark, data_dir), load_ranks(), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document, excluding one fifth of them (`held_out`) from training."""
    docs_df = extend(read_corpus_table(spark, data_dir), held_out=_in_fold(0, 5))
    model = train_toxicity_model(
        docs_df,
        read_corpus_table(spark, data_dir, "labels").filter(f"NOT {_in_fold(0, 5)}"),
    )
    return score_toxicity(docs_df, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of at least 100 bytes, keeping the first occurrence, and summarize each document."""
    return remove_duplicate_substrings(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with ten-word benchmark passages and the benchmark items it matches."""
    overlap_df = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return overlap_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a unigram model over the multilingual vocabulary."""
    counts_df = count_tokens(
        read_corpus_table(spark, data_dir), zipf_log_probabilities(load_ranks())
    )
    return counts_df.select(
        "doc_id", "n_pre_tokens", "n_tokens", "expected_tokens", "log_likelihood"
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 40 shards whose row counts differ by at most one."""
    doc_stats_df = read_corpus_table(spark, data_dir).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 16L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(doc_stats_df, HashRing(40)).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "home_shard",
    )


def _in_fold(fold: int, num_folds: int) -> str:
    return f"(crc32(string(doc_id)) % {num_folds} = {fold})"
