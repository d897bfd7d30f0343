"""A randomised embedding of edit distance into Hamming distance (Chakraborty, Goldenberg and Koucký, 2016).

At each step, a walk emits the current character and advances if the random bit for that step and character is set.
All texts use the same bits. After an edit, the offset between two texts' walks follows a random walk until they
realign, and their outputs match from then on. So k edits change about k² steps, regardless of text length.
"""

from dataclasses import dataclass

import numpy as np

from tripmesh.llm.texts import to_code_points, splitmix64

NUM_WALKS = 4

# All characters share one cyclic bit sequence of this length, read at a different offset per walk and character.
_CYCLE_LENGTH = 1 << 16
_TILE_CHARACTERS = 1 << 16
_RECORDS = 96
_WALK_LENGTH_BOUND = 2.0**40


@dataclass(frozen=True)
class EditEmbedding:
    """Random seed and fingerprint layout. A fingerprint has one byte per sampled step for each of four walks.

    Attributes:
        bands_per_walk: Number of bands sampled per walk. Higher values improve near-duplicate recall.
        band_size: Number of samples per band. Higher values reduce band collisions between unrelated texts.
    """

    bands_per_walk: int = 4
    band_size: int = 10
    seed: int = 0

    @property
    def bands(self) -> int:
        """Total number of bands in a fingerprint."""
        return NUM_WALKS * self.bands_per_walk

    def fingerprints(self, texts: list[str]) -> np.ndarray:
        """Return one row of bytes per text. The fraction of equal bytes in two rows estimates that of equal steps."""
        num_samples = self.bands_per_walk * self.band_size
        code_points, offsets = to_code_points(texts)
        result = np.zeros((len(texts), NUM_WALKS, num_samples), np.uint8)
        non_empty = np.flatnonzero(np.diff(offsets))
        step_counts = self._walk(code_points, offsets)
        reservoir_steps = self._records(num_samples)
        for walk in range(NUM_WALKS):
            cumulative_steps = np.cumsum(step_counts[:, walk], dtype=np.int64)
            start_steps = (
                cumulative_steps[offsets[non_empty]]
                - step_counts[offsets[non_empty], walk]
            )
            walk_lengths = cumulative_steps[offsets[non_empty + 1] - 1] - start_steps
            for sample, candidates in enumerate(reservoir_steps[walk]):
                steps = candidates[np.searchsorted(candidates, walk_lengths) - 1]
                sampled_chars = code_points[
                    np.searchsorted(cumulative_steps, start_steps + steps, "right")
                ]
                result[non_empty, walk, sample] = (
                    splitmix64(
                        splitmix64((steps * num_samples + sample).view(np.uint64))
                        + sampled_chars
                    )
                    & 0xFF
                )
        return result.reshape(len(texts), NUM_WALKS * num_samples)

    def _random(self, stream_id: int, values: np.ndarray) -> np.ndarray:
        return splitmix64(
            values.astype(np.uint64)
            + splitmix64(np.array([3 * self.seed + stream_id], np.uint64))
        )

    def _records(self, num_samples: int) -> np.ndarray:
        """Return, for each sample, the steps at which size-one reservoir sampling would replace its element.

        The last such step in a walk is uniformly distributed over the walk, and is shared by walks of similar length.
        """
        draws = (
            (self._random(0, np.arange(_RECORDS * NUM_WALKS * num_samples)) >> 11) + 1
        ) / 2.0**53
        steps = [np.zeros((NUM_WALKS, num_samples))]
        for draw in draws.reshape(_RECORDS, NUM_WALKS, num_samples):
            steps.append(
                np.minimum(np.floor((steps[-1] + 1) / draw), _WALK_LENGTH_BOUND)
            )
        return np.stack(steps, axis=-1).astype(np.int64)

    def _walk(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the number of steps each walk spends on each character, vectorized across all texts."""
        set_bits = np.flatnonzero(
            np.tile(self._random(1, np.arange(_CYCLE_LENGTH)) & 1, 2)
        )
        steps_to_advance = (
            set_bits[np.searchsorted(set_bits, np.arange(_CYCLE_LENGTH))]
            - np.arange(_CYCLE_LENGTH)
            + 1
        ).astype(np.uint16)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        step_counts = np.empty(len(code_points), np.uint32)
        steps = np.zeros(NUM_WALKS * len(lengths), np.uint16)
        tile_start = 0
        while len(active := longest_first[: np.count_nonzero(lengths > tile_start)]):
            tile_height = min(
                max(_TILE_CHARACTERS // len(active), 1), lengths[active[0]] - tile_start
            )
            positions = (
                offsets[active]
                + np.arange(tile_start, tile_start + tile_height)[:, None]
            )
            tile = self._random(2, code_points.take(positions, mode="clip")).view(
                np.uint16
            )
            steps = steps[: NUM_WALKS * len(active)]
            for row in tile:
                steps_to_advance.take(row + steps, None, row, "clip")
                steps += row
            in_bounds = positions < offsets[active + 1]
            step_counts[positions[in_bounds]] = tile.astype(np.uint8).view(np.uint32)[
                in_bounds
            ]
            tile_start += tile_height
        return step_counts.view(np.uint8).reshape(-1, NUM_WALKS)


def edit_distance(first: str, second: str, max_edits: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds `max_edits`, using the diagonal method (Ukkonen, 1985)."""
    target_diagonal = len(second) - len(first)
    furthest = {0: -1}
    for edits in range(max_edits + 1):
        previous = furthest
        remaining_edits = max_edits - edits
        furthest = {}
        for diagonal in range(
            max(-edits, target_diagonal - remaining_edits, -len(first)),
            min(edits, target_diagonal + remaining_edits, len(second)) + 1,
        ):
            pos = max(
                previous.get(diagonal, -2) + 1,
                previous.get(diagonal + 1, -2) + 1,
                previous.get(diagonal - 1, -1),
            )
            pos = min(pos, len(first), len(second) - diagonal)
            furthest[diagonal] = pos + _common_prefix_length(
                first, pos, second, pos + diagonal
            )
        if furthest.get(target_diagonal) == len(first):
            return edits
    return None


def _common_prefix_length(
    first: str, first_start: int, second: str, second_start: int
) -> int:
    matched = 0
    step = 1
    max_length = min(len(first) - first_start, len(second) - second_start)
    while step := min(step, max_length - matched):
        if first.startswith(
            second[second_start + matched : second_start + matched + step],
            first_start + matched,
        ):
            matched, step = matched + step, 2 * step
        else:
            step //= 2
    return matched
