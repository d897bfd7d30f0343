"""Deterministic, size-bounded stratified sampling of labelled rows for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from tripmesh.functions.sql import extend, summarize

MAX_LABELS = 512

# Oversample so that sampling variance rarely leaves a label below its quota.
_OVERSAMPLE_FACTOR = 1.25


def sample_per_label(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` distinct (`label`, `key_col`) pairs, split evenly across labels.

    Rows are selected by a hash of the key, so the result does not depend on row order or partitioning. Only the
    `MAX_LABELS` most frequent labels are sampled, and rows with a null label or key are dropped. The `label_rows`
    column holds the label's row count before sampling.
    """
    df = df.select("label", key_col).dropna()
    counts_df = summarize(df, ["label"], label_rows="count(*)").orderBy(
        desc("label_rows"), "label"
    )
    top_labels = counts_df.limit(min(MAX_LABELS, max_rows)).toArrow()
    quota = max_rows // max(top_labels.num_rows, 1)

    sample_df = extend(
        df, draw=f"shiftrightunsigned(xxhash64({key_col}), 11) / {1 << 53}"
    )
    sample_df = sample_df.join(
        broadcast(df.sparkSession.createDataFrame(top_labels, counts_df.schema)),
        "label",
    )
    sample_df = sample_df.filter(
        f"draw * label_rows < {_OVERSAMPLE_FACTOR * quota}"
    ).distinct()
    ranked_df = extend(
        sample_df,
        place=f"row_number() OVER (PARTITION BY label ORDER BY draw, {key_col})",
    )
    return ranked_df.filter(f"place <= {quota}").drop("draw")
