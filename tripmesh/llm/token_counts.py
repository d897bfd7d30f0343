"""Token counting under a unigram language model, without materializing the tokens.

The forward pass over a pre-token's segmentations depends only on the bytes read so far. Distinct pre-tokens are
therefore inserted into a trie whose nodes store the forward scores, so a shared prefix is scored once and each
pre-token's terminal node stores its counts.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tripmesh.llm.pretokens import pre_tokenize, validate_byte_coverage
from tripmesh.llm.texts import iter_bounded_ranges, to_bytes_list

_COUNTS = {
    "n_pre_tokens": "bigint",
    "n_tokens": "bigint",
    "expected_tokens": "double",
    "log_likelihood": "double",
}
_MAX_TRIE_TEXT_BYTES = 12 << 20
# Nodes beyond this depth are freed once no candidate piece starts at them, keeping memory low for very long words.
_MAX_SHARED_PREFIX_DEPTH = 256
# Viterbi scores are quantized to multiples of this unit, so ties do not depend on floating-point rounding.
_SCORE_UNIT = 2.0**-32

# Maps every prefix of a piece to (log-probability, quantized score), or to () if the prefix is not itself a piece.
PieceIndex = dict[bytes, tuple]


def zipf_log_probabilities(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Build a unigram model from a ranked vocabulary with no scores, with probability proportional to 1 / (rank + 256).

    The offset prevents single bytes, which have the lowest ranks, from outweighing every longer piece.
    """
    weights = {piece: 1 / (rank + 256) for piece, rank in ranks.items() if piece}
    total = math.fsum(weights.values())
    return {piece: math.log(weight / total) for piece, weight in weights.items()}


def count_tokens(
    docs: DataFrame, log_probabilities: dict[bytes, float], text: str = "text"
) -> DataFrame:
    """Add token count columns computed over each full text, without a shuffle.

    - `n_pre_tokens`: the number of split pattern matches. Tokens never cross pre-token boundaries.
    - `n_tokens`: the token count of the most likely (Viterbi) segmentation, with ties broken by fewest tokens.
    - `expected_tokens`: the probability-weighted mean token count over all segmentations.
    - `log_likelihood`: the log of the total probability of all segmentations.

    All are 0 for null or empty text. Duplicate rows get identical counts.

    Args:
        log_probabilities: The log-probability of each vocabulary piece. Must include every single byte.
    """
    validate_byte_coverage(log_probabilities)
    piece_index_bc = docs.sparkSession.sparkContext.broadcast(
        build_piece_index(log_probabilities)
    )

    @arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in _COUNTS.items()))
    def token_stats_udf(texts: pa.Array) -> pa.Array:
        stats = np.zeros((len(_COUNTS), len(texts)))
        for row_slice in iter_bounded_ranges(texts, _MAX_TRIE_TEXT_BYTES):
            stats[:, row_slice] = _compute_text_token_stats(
                texts[row_slice], piece_index_bc.value
            )
        return pa.StructArray.from_arrays(
            [*stats[:2].astype(np.int64), *stats[2:]], list(_COUNTS)
        )

    stats_col = token_stats_udf(text)
    return docs.withColumns({name: stats_col[name] for name in _COUNTS})


def build_piece_index(log_probabilities: dict[bytes, float]) -> PieceIndex:
    """Build a prefix index for matching vocabulary pieces byte by byte."""
    prefixes = {
        piece[:end]: () for piece in log_probabilities for end in range(1, len(piece))
    }
    return prefixes | {
        piece: (score, round(score / _SCORE_UNIT))
        for piece, score in log_probabilities.items()
    }


def compute_word_token_stats(
    words: Iterable[bytes], piece_index: PieceIndex
) -> Iterator[tuple[int, float, float]]:
    """Insert words into a trie and yield each word's Viterbi token count, expected token count and log-likelihood.

    Words should be sorted. A completed branch is then never revisited, so only the path to the current word is kept
    in memory.
    """
    # Each node stores the Viterbi score and negated token count, the forward score, the expected token count, and
    # the start depths of pieces that are still being matched.
    path, prev_word = [((0, 0), 0.0, 0.0, [0])], b""
    for word in words:
        common_prefix_len = 0
        for byte, prev_byte in zip(word, prev_word[:_MAX_SHARED_PREFIX_DEPTH]):
            if byte != prev_byte:
                break
            common_prefix_len += 1
        del path[common_prefix_len + 1 :]

        for depth in range(common_prefix_len + 1, len(word) + 1):
            best, active_starts = None, []
            for start in path[-1][3]:
                piece_scores = piece_index.get(word[start:depth])
                if piece_scores is None:
                    if start > _MAX_SHARED_PREFIX_DEPTH:
                        path[start] = None
                    continue
                active_starts.append(start)
                if not piece_scores:
                    continue
                (score, neg_token_count), log_prob, prefix_expected_tokens, _ = path[
                    start
                ]
                candidate = (score + piece_scores[1], neg_token_count - 1)
                log_prob = log_prob + piece_scores[0]
                if best is None:
                    best = candidate
                    forward_score = log_prob
                    expected_tokens = prefix_expected_tokens + 1
                    continue
                best = max(best, candidate)
                forward_score = max(forward_score, log_prob) + math.log1p(
                    math.exp(-abs(forward_score - log_prob))
                )
                expected_tokens += (
                    prefix_expected_tokens + 1 - expected_tokens
                ) * math.exp(log_prob - forward_score)
            active_starts.append(depth)
            path.append((best, forward_score, expected_tokens, active_starts))

        prev_word = word
        (_, neg_token_count), forward_score, expected_tokens, _ = path[-1]
        yield -neg_token_count, expected_tokens, forward_score


def _compute_text_token_stats(
    texts: pa.Array, piece_index: PieceIndex
) -> list[np.ndarray]:
    pre_tokens = pre_tokenize(texts)
    order = pc.sort_indices(pre_tokens.words).to_numpy()
    word_stats = np.empty((len(order), 3))
    word_stats[order] = np.fromiter(
        compute_word_token_stats(
            to_bytes_list(pre_tokens.words.take(order)), piece_index
        ),
        (float, 3),
        len(order),
    )
    pre_token_counts = np.diff(pre_tokens.offsets)
    row_idx = np.repeat(np.arange(len(texts)), pre_token_counts)
    return [
        pre_token_counts,
        *(
            np.bincount(row_idx, stat[pre_tokens.slots], len(texts))
            for stat in word_stats.T
        ),
    ]
