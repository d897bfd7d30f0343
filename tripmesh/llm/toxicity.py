"""Toxicity classification using logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The scaling follows Wang and Manning, "Baselines and Bigrams" (2012): an n-gram that is discriminative under naive Bayes
needs only a small weight, so regularisation mainly penalises the others. An n-gram's feature value is the square root
of its length-normalised frequency, so long clean texts are not classified as toxic by accumulating chance matches.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, desc

from tripmesh.functions.sql import extend, summarize, collect_aggregates
from tripmesh.kernels.arrays import to_list_array
from tripmesh.llm.ngrams import CharacterNgrams
from tripmesh.llm.sampling import sample_per_label
from tripmesh.llm.texts import iter_bounded_batches, iter_bounded_ranges, to_str_list
from tripmesh.session import materialize

NGRAMS = CharacterNgrams(sizes=(4, 5, 6, 7), bits=24)

# G-test critical value for association between an n-gram and the label at p < 0.001.
_MIN_SIGNIFICANCE = 10.83
# Minimum effect size. Large samples also detect weak associations in common n-grams, which scaling would nearly erase.
_MIN_LOG_RATIO = 1.0
# Frequencies are normalised to this many characters. A tenth of it is added to each text's length for smoothing.
_TYPICAL_TEXT_LENGTH = 1500
# Value of the intercept feature. It is large so that the intercept is barely regularised.
_INTERCEPT_SCALE = 10.0
_NEWTON_STEPS, _CONJUGATE_STEPS = 15, 25


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier.

    Attributes:
        buckets: The n-gram hash buckets selected as features, in ascending order.
        weights: The learned weight of each feature, multiplied by its log-count ratio.
        bias: The log-odds of a text that contains none of the features.
    """

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 16_000,
    max_features: int = 4096,
    regularization: float = 2.0,
) -> ToxicityModel:
    """Train a model with balanced class weights on the full texts of a bounded sample of labelled documents.

    Labels other than 0 and 1 are ignored, as are labels with no matching document or a null text. Examples are
    deduplicated by text and label. If only one class remains, the model always predicts that class; if no examples
    remain, it always predicts non-toxic.

    Args:
        labels: The `key` and `label` of each labelled document.
        max_examples: The maximum sample size, split evenly between the two classes.
        max_features: The maximum number of n-gram features. Those with the highest G statistic are selected.
    """
    valid_labels = labels.select(
        col(label).cast("int").alias("label"), col(key).alias("id")
    ).filter("label IN (0, 1)")
    sampled_labels = broadcast(sample_per_label(valid_labels, "id", max_examples))
    texts = docs.select(col(key).alias("id"), col(text).alias("text"))
    sample = materialize(
        texts.join(sampled_labels, "id").select("label", "text").dropna().distinct()
    )
    num_toxic, num_clean = collect_aggregates(
        sample, toxic="count_if(label = 1)", clean="count_if(label = 0)"
    )
    if not num_toxic or not num_clean:
        return ToxicityModel(
            np.empty(0, np.int64),
            np.empty(0),
            float(np.log((num_toxic + 0.5) / (num_clean + 1))),
        )

    buckets, log_ratios = _select_features(sample, num_toxic, num_clean, max_features)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extract_features = _make_feature_extractor(buckets)
        for batch in iter_bounded_batches(batches):
            row_idx, feature_idx, values = extract_features(to_str_list(batch["text"]))
            sizes = np.bincount(row_idx, minlength=len(batch))
            sparse_features = [
                to_list_array(pa.array(feature_idx, pa.int32()), sizes),
                to_list_array(pa.array(values.astype(np.float32)), sizes),
            ]
            yield pa.record_batch(
                [batch["label"], batch["draw"], *sparse_features],
                ["label", "draw", "columns", "values"],
            )

    schema = "label int, draw bigint, columns array<int>, values array<float>"
    table = (
        extend(sample, draw="xxhash64(label, text)")
        .mapInArrow(featurize, schema)
        .toArrow()
        .sort_by("draw")
    )
    feature_lists = table["columns"].combine_chunks()
    feature_idx = feature_lists.flatten().to_numpy()
    targets = table["label"].to_numpy()
    values = (
        table["values"].combine_chunks().flatten().to_numpy() * log_ratios[feature_idx]
    )
    design_matrix = _SparseDesignMatrix(
        feature_lists.value_parent_indices().to_numpy(),
        feature_idx,
        values,
        len(targets),
        len(buckets),
    )
    sample_weights = len(targets) / 2 / np.where(targets == 1, num_toxic, num_clean)
    weights = _fit_logistic_regression(
        design_matrix, targets, sample_weights, regularization
    )
    return ToxicityModel(
        buckets, weights[:-1] * log_ratios, float(weights[-1] * _INTERCEPT_SCALE)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add a `score` from 0 to 1 for each full text, and `predicted`: 1 if the score is at least `threshold`, else 0.

    Null or empty text is scored using only the model's bias. Rows are scored independently, without a shuffle.
    """

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        extract_features = _make_feature_extractor(model.buckets)
        log_odds = np.full(len(texts), model.bias)
        for row_slice in iter_bounded_ranges(texts):
            row_idx, feature_idx, values = extract_features(
                to_str_list(texts[row_slice])
            )
            log_odds[row_slice] += np.bincount(
                row_idx,
                values * model.weights[feature_idx],
                row_slice.stop - row_slice.start,
            )
        return pa.array(_sigmoid(log_odds))

    score_col = score_udf(text)
    return docs.withColumns(
        {"score": score_col, "predicted": (score_col >= threshold).cast("int")}
    )


def _select_features(
    sample: DataFrame, num_toxic: int, num_clean: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select buckets by G-test and return them with the log-ratios of their toxic to clean document frequencies."""
    partial_counts = sample.mapInArrow(
        _count_texts_per_bucket, "bucket bigint, toxic bigint, clean bigint"
    )
    counts = summarize(
        partial_counts,
        ["bucket"],
        toxic="double(sum(toxic))",
        clean="double(sum(clean))",
    )
    contingency_cells = [
        (observed, f"{class_size} * {proportion}")
        for class_name, class_size in (("toxic", num_toxic), ("clean", num_clean))
        for observed, proportion in (
            (class_name, "share"),
            (f"({class_size} - {class_name})", "(1 - share)"),
        )
    ]
    g_test_terms = " + ".join(
        f"IF({observed} > 0, {observed} * ln({observed} / ({expected})), 0)"
        for observed, expected in contingency_cells
    )
    smoothing = f"1 / {num_toxic + num_clean}"
    bucket_stats = extend(
        extend(counts, share=f"(toxic + clean) / {num_toxic + num_clean}"),
        evidence=f"2 * ({g_test_terms})",
        ratio=f"ln((toxic / {num_toxic} + {smoothing}) / (clean / {num_clean} + {smoothing}))",
    )
    significant_buckets = bucket_stats.filter(
        f"evidence > {_MIN_SIGNIFICANCE} AND abs(ratio) > {_MIN_LOG_RATIO}"
    )
    table = (
        significant_buckets.orderBy(desc("evidence"), "bucket")
        .limit(max_features)
        .toArrow()
        .sort_by("bucket")
    )
    return table["bucket"].to_numpy(), table["ratio"].to_numpy()


def _count_texts_per_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_bounded_batches(batches):
        row_idx, buckets, _ = NGRAMS.counts(to_str_list(batch["text"]))
        keys, counts = np.unique(
            2 * buckets + batch["label"].to_numpy()[row_idx], return_counts=True
        )
        yield pa.record_batch(
            {
                "bucket": keys // 2,
                "toxic": counts * (keys % 2),
                "clean": counts * (1 - keys % 2),
            }
        )


def _make_feature_extractor(
    buckets: np.ndarray,
) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return a function that maps texts to sparse features in COO format: row indices, feature indices and values."""
    bucket_mask = np.zeros(1 << NGRAMS.bits, bool)
    bucket_mask[buckets] = True

    def extract_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row_idx, matched_buckets, counts = NGRAMS.counts(texts, bucket_mask)
        relative_lengths = (
            np.array([len(text) for text in texts]) / _TYPICAL_TEXT_LENGTH + 0.1
        )
        return (
            row_idx,
            np.searchsorted(buckets, matched_buckets),
            np.sqrt(counts / relative_lengths[row_idx]),
        )

    return extract_features


@dataclass(frozen=True)
class _SparseDesignMatrix:
    """A sparse examples-by-features matrix in COO format, with an implicit intercept column at the end."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.rows, self.values * weights[self.columns], self.height)
            + _INTERCEPT_SCALE * weights[-1]
        )

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        sums = np.bincount(self.columns, self.values * errors[self.rows], self.width)
        return np.append(sums, _INTERCEPT_SCALE * errors.sum())


def _fit_logistic_regression(
    design_matrix: _SparseDesignMatrix,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Minimise the L2-regularised weighted log-loss using Newton's method with a conjugate gradient solver."""

    def compute_loss(candidate_weights: np.ndarray) -> float:
        return (
            sample_weights
            @ np.logaddexp(
                0, (1 - 2 * targets) * design_matrix.times(candidate_weights)
            )
            + l2_penalty / 2 * candidate_weights @ candidate_weights
        )

    weights = np.zeros(design_matrix.width + 1)
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(design_matrix.times(weights))
        curvature = sample_weights * probabilities * (1 - probabilities)
        residual = direction = (
            -design_matrix.transposed_times(sample_weights * (probabilities - targets))
            - l2_penalty * weights
        )
        newton_step = np.zeros_like(weights)
        for _ in range(_CONJUGATE_STEPS):
            if (residual_sq_norm := residual @ residual) < 1e-12:
                break
            hessian_product = (
                design_matrix.transposed_times(
                    curvature * design_matrix.times(direction)
                )
                + l2_penalty * direction
            )
            alpha = residual_sq_norm / (direction @ hessian_product)
            newton_step, residual = (
                newton_step + alpha * direction,
                residual - alpha * hessian_product,
            )
            direction = residual + residual @ residual / residual_sq_norm * direction
        weights = min(
            (weights + step_size * newton_step for step_size in (1, 0.5, 0.1, 0)),
            key=compute_loss,
        )
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
