"""T-occurrence search over an inverted index using DivideSkip (Li, Lu and Lu, 2008)."""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

# Cost of a heap merge step relative to a binary search. Determines how many posting lists are treated as long.
_MU = 0.0085


class InvertedIndex:
    """Maps each element to a sorted posting list of the sets that contain it. Set IDs are zero-based."""

    def __init__(self, elements: np.ndarray, set_ids: np.ndarray, set_count: int):
        self.set_count = set_count
        self.elements, list_ids, lengths = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        self.bounds = np.concatenate([[0], np.cumsum(lengths)])
        # Store all posting lists in one sorted array so that many can be probed in a single vectorized call.
        self.entries = np.sort(list_ids * set_count + set_ids)
        self.postings = memoryview(self.entries % set_count)

    def search(
        self, query: np.ndarray, min_overlap: int, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield `(set_id, overlap)` for each candidate set containing at least `min_overlap` query elements.

        Posting lists are split into short and long ones. A set can only reach the threshold if it appears in enough
        short lists, so those are merged first and only the resulting sets are looked up in the long lists.

        Args:
            candidate_mask: 1 for each set to consider. The caller may clear flags between results.
        """
        list_ids = np.searchsorted(self.elements, query)
        list_ids = list_ids[np.searchsorted(self.elements, query, "right") > list_ids]
        if len(list_ids) < min_overlap:
            return
        lengths = self.bounds[list_ids + 1] - self.bounds[list_ids]
        long_count = min(
            int(min_overlap / (_MU * math.log2(lengths.max()) + 1)), min_overlap - 1
        )
        short_lists, long_lists = np.split(
            list_ids[np.argsort(lengths, kind="stable")], [len(list_ids) - long_count]
        )

        for set_id, overlap in self._merge_skip(
            short_lists, min_overlap - long_count, candidate_mask
        ):
            probes = long_lists * self.set_count + set_id
            overlap += np.count_nonzero(
                self.entries.take(np.searchsorted(self.entries, probes), mode="clip")
                == probes
            )
            if overlap >= min_overlap:
                yield set_id, int(overlap)

    def _merge_skip(
        self, list_ids: np.ndarray, min_overlap: int, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield the candidate sets in at least `min_overlap` posting lists, skipping IDs that cannot qualify."""
        postings = self.postings
        heap = [
            (postings[pos], pos, end)
            for pos, end in zip(
                self.bounds[list_ids].tolist(), self.bounds[list_ids + 1].tolist()
            )
        ]
        heapq.heapify(heap)
        while (
            len(heap) >= min_overlap
            and (target_id := candidate_mask.find(1, heap[0][0])) >= 0
        ):
            min_id, popped = heap[0][0], []
            while heap and (heap[0][0] == min_id or heap[0][0] < target_id):
                popped.append(heapq.heappop(heap))
            if min_id == target_id and len(popped) >= min_overlap:
                yield min_id, len(popped)
                target_id += 1
            elif min_id == target_id:
                popped.extend(
                    heapq.heappop(heap) for _ in range(min_overlap - 1 - len(popped))
                )
                target_id = heap[0][0]
            for _, pos, end in popped:
                if (pos := bisect_left(postings, target_id, pos, end)) < end:
                    heapq.heappush(heap, (postings[pos], pos, end))
