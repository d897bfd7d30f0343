"""Language identification using averaged subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Its softmax has an extra
"unknown" class whose logit is fixed at zero. Embeddings are zero-initialized, so subwords not seen in training shift
the prediction towards that class. Temperature scaling, fitted on a holdout set, calibrates the probabilities that
are used to reject low-confidence predictions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from tripmesh.kernels.arrays import to_list_array
from tripmesh.llm.ngrams import CharacterNgrams
from tripmesh.llm.sampling import sample_per_label
from tripmesh.llm.texts import iter_bounded_batches, iter_bounded_ranges, to_str_list

UNDETERMINED_LANGUAGE = "und"
SUBWORD_NGRAMS = CharacterNgrams(sizes=(2, 3, 4), bits=19)

_PREDICTION_SCHEMA = "lang_pred string, score double"
_HOLDOUT_INTERVAL = 6
_MIN_UPDATES = 4000
_TEMPERATURE_GRID = np.geomspace(0.05, 20, 121)

# A text's subword hash buckets and their relative frequencies.
Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    Attributes:
        languages: Language labels, in the order of the output layer's columns.
        embeddings: Embedding matrix with one row per subword bucket.
        output: Weights of the linear layer that maps an averaged embedding to logits.
        temperature: Divisor applied to the logits to calibrate the probabilities.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float


def train_language_model(
    labelled_df: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_examples: int = 4000,
    dimensions: int = 16,
    epochs: int = 3,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> LanguageModel:
    """Train a model with stochastic gradient descent on a bounded sample of full texts.

    Rows with a null label or no letters are ignored, and duplicate rows count once. If no rows remain, the model has
    no languages. The result does not depend on row order or partitioning.

    Args:
        max_examples: Maximum sample size, split evenly across languages.
    """
    df = labelled_df.select(
        col(label_col).cast("string").alias("label"), col(text_col).alias("text")
    )
    sample_df = sample_per_label(
        df.filter(col("text").rlike(r"\p{L}")), "text", max_examples
    )
    schema = "label string, place int, buckets array<int>, shares array<float>"
    table = (
        sample_df.repartition("place")
        .mapInArrow(_compute_subword_frequencies, schema)
        .toArrow()
    )

    languages, targets = np.unique(
        np.array(table["label"].to_pylist(), object), return_inverse=True
    )
    ranks = table["place"].to_numpy()
    examples = [
        (buckets.values.to_numpy(), freqs.values.to_numpy())
        for buckets, freqs in zip(*table.columns[2:])
    ]
    order = np.lexsort([targets, ranks])
    is_holdout = ranks[order] % _HOLDOUT_INTERVAL == 0
    train_idx = order[~is_holdout]
    holdout_idx = order[is_holdout]

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << SUBWORD_NGRAMS.bits, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, len(languages))).astype(
        np.float32
    )
    num_epochs = max(epochs, -(-_MIN_UPDATES // max(len(train_idx), 1)))
    updates = np.concatenate([rng.permutation(train_idx) for _ in range(num_epochs)])
    for step, row in enumerate(updates):
        _apply_sgd_step(
            embeddings,
            output,
            examples[row],
            targets[row],
            learning_rate * (1 - step / len(updates)),
        )

    logits = np.array(
        [
            examples[row][1] @ embeddings[examples[row][0]] @ output
            for row in holdout_idx
        ]
    )
    temperature = (
        _fit_temperature(logits, targets[holdout_idx]) if len(holdout_idx) else 1.0
    )
    return LanguageModel(tuple(languages), embeddings, output, temperature)


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_confidence: float = 0.5,
) -> DataFrame:
    """Add each full text's most likely language (`lang_pred`), its probability (`score`) and a `rejected` flag.

    A text is rejected unless its score exceeds `min_confidence`. The prediction is `und` with score 0 if the text is
    null or has no letters, or if the model has no languages. Ties resolve to the language that sorts first. Rows are
    scored independently, without a shuffle.
    """
    pred = _build_prediction_column(df.sparkSession, model, text_col)
    return df.withColumns(
        {
            "lang_pred": pred["lang_pred"],
            "score": pred["score"],
            "rejected": pred["score"] <= min_confidence,
        }
    )


def drop_rejected(
    df: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_confidence: float = 0.5,
) -> DataFrame:
    """Filter out the rows that `identify_languages` would reject, leaving the schema unchanged."""
    return df.filter(
        _build_prediction_column(df.sparkSession, model, text_col)["score"]
        > min_confidence
    )


def _build_prediction_column(
    spark: SparkSession, model: LanguageModel, text_col: str
) -> Column:
    # Project the embeddings onto the output layer's column space. Only those dimensions need to be averaged,
    # which saves work when there are few languages.
    basis, output = np.linalg.qr(model.output / model.temperature)
    embeddings_bc = spark.sparkContext.broadcast(model.embeddings @ basis)
    labels = np.array([*model.languages, UNDETERMINED_LANGUAGE], object)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        label_idx = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        for rows in iter_bounded_ranges(texts) if len(labels) > 1 else ():
            label_idx[rows], scores[rows] = _classify(
                to_str_list(texts[rows]), embeddings_bc.value, output
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels[label_idx], pa.string()), scores], ["lang_pred", "score"]
        )

    return predict(text_col)


def _compute_subword_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_bounded_batches(batches):
        text_idx, buckets, counts = SUBWORD_NGRAMS.counts(to_str_list(batch["text"]))
        freqs = counts / np.bincount(text_idx, counts)[text_idx]
        sizes = np.bincount(text_idx, minlength=len(batch))
        features = [
            to_list_array(pa.array(buckets, pa.int32()), sizes),
            to_list_array(pa.array(freqs.astype(np.float32)), sizes),
        ]
        yield pa.record_batch(
            [batch["label"], batch["place"], *features],
            ["label", "place", "buckets", "shares"],
        )


def _apply_sgd_step(
    embeddings: np.ndarray, output: np.ndarray, example: Example, target: int, lr: float
) -> None:
    """Update the weights in place with one gradient step on a single example's cross-entropy loss."""
    buckets, freqs = example
    vectors = embeddings[buckets]
    hidden = freqs @ vectors
    error = _softmax(hidden @ output)[:-1]
    error[target] -= 1
    # Normalize the update so that the change in the averaged embedding does not depend on text length.
    embeddings[buckets] = vectors - np.outer(
        freqs / (freqs @ freqs), lr * (output @ error)
    )
    output -= np.outer(hidden / (1 + hidden @ hidden), lr * error)


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the softmax over the languages plus a trailing "unknown" class."""
    logits = np.concatenate([logits, np.zeros_like(logits[..., :1])], axis=-1)
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Find the temperature that minimizes cross-entropy, using Platt's label smoothing to keep it finite."""
    num_examples, num_languages = logits.shape
    smoothing = 1 / (num_examples + 2)
    soft_targets = np.full((num_examples, num_languages + 1), smoothing / num_languages)
    soft_targets[np.arange(num_examples), targets] = 1 - smoothing
    losses = [
        -(soft_targets * np.log(_softmax(logits / t) + 1e-30)).sum()
        for t in _TEMPERATURE_GRID
    ]
    return float(_TEMPERATURE_GRID[np.argmin(losses)])


def _classify(
    texts: list[str], embeddings: np.ndarray, output: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each text's most likely language (-1 if it has no letters) and its probability."""
    sums = np.zeros((len(texts), embeddings.shape[1]))
    counts = np.zeros(len(texts))
    for text_idx, buckets in SUBWORD_NGRAMS.occurrences(texts):
        starts = np.flatnonzero(np.diff(text_idx, prepend=-1))
        sums[text_idx[starts]] += np.add.reduceat(
            embeddings.take(buckets, axis=0), starts, dtype=np.float64
        )
        counts[text_idx[starts]] += np.diff(starts, append=len(text_idx))
    probs = _softmax(sums / np.maximum(counts, 1)[:, None] @ output)[:, :-1]
    has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
    return np.where(has_letter, probs.argmax(axis=1), -1), np.where(
        has_letter, probs.max(axis=1), 0.0
    )
