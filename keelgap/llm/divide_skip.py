"""T-occurrence search: find the sets in a block that share at least T elements with a query.

DivideSkip (Li, Lu and Lu, 2008) splits the query's posting lists into long and short ones. It
heap-merges the short lists, skipping slots that cannot reach the remaining threshold, then probes
the long lists for each candidate slot using binary search.

Near duplicates make most lists identical or nearly full, so identical lists are deduplicated and
weighted. Each list is stored as the boundaries (*edges*) of its runs of consecutive slots: it
contains a slot if an odd number of its edges are at or below that slot.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np

from keelgap.llm import arrays

# Cost of a probe relative to a merge step, as estimated in the paper.
_PROBE_COST = 0.0085
_PROBE_BATCH_SIZE = 2**18


def merge_skip(
    edge_lists: Sequence[Sequence[int]],
    weights: Sequence[int],
    threshold: int,
    slot: int = 0,
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, weight) for ranges from ``slot`` on whose weight reaches ``threshold``."""
    heap = []
    is_active = [0] * len(edge_lists)
    weight = 0
    to_advance = range(len(edge_lists))
    while True:
        for list_id in to_advance:
            cursor = bisect_right(edge_lists[list_id], slot)
            weight += (cursor % 2 - is_active[list_id]) * weights[list_id]
            is_active[list_id] = cursor % 2
            if cursor < len(edge_lists[list_id]):
                heappush(heap, (edge_lists[list_id][cursor], list_id))
        if not heap:
            return
        if weight >= threshold:
            yield slot, heap[0][0], weight
        to_advance, upper_bound = [], weight
        while heap and (
            not to_advance or upper_bound < threshold or heap[0][0] == slot
        ):
            slot, list_id = heappop(heap)
            to_advance.append(list_id)
            upper_bound += (1 - is_active[list_id]) * weights[list_id]


class InvertedIndex:
    """Maps each element to the slots of the sets containing it, built from concatenated sets."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray) -> None:
        order = np.argsort(elements, kind="stable")
        elements = elements[order]
        slots = arrays.parent_indices(sizes)[order]
        starts = arrays.find_run_starts(elements)
        signatures = np.add.reduceat(arrays.mix64((slots + 1).view(np.uint64)), starts)
        _, distinct, self._list_of = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        self._elements = elements[starts]
        self._lengths = np.diff(starts, append=len(slots))[distinct]

        # Offset each list by its index so it occupies a disjoint range of one sorted array.
        self._stride = len(sizes) + 1
        postings = slots[arrays.concat_ranges(starts[distinct], self._lengths)]
        postings += arrays.parent_indices(self._lengths) * self._stride
        self._edges = np.setxor1d(postings, postings + 1, assume_unique=True)
        offsets = np.searchsorted(
            self._edges, np.arange(len(distinct) + 1) * self._stride
        )
        edges = (self._edges % self._stride).tolist()
        self._lists = [edges[start:end] for start, end in pairwise(offsets.tolist())]

    def search(self, query: np.ndarray, threshold: int, first_slot: int = 0):
        """Return slots from ``first_slot`` on with overlap >= ``threshold``, and their overlaps."""
        positions = np.searchsorted(self._elements, query).clip(
            max=len(self._elements) - 1
        )
        matched = positions[self._elements[positions] == query]
        list_ids, weights = np.unique(self._list_of[matched], return_counts=True)
        longest_first = np.argsort(-self._lengths[list_ids], kind="stable")
        list_ids, weights = list_ids[longest_first], weights[longest_first]

        max_length = self._lengths[list_ids].max(initial=1)
        max_long_weight = min(
            threshold - 1, threshold / (_PROBE_COST * math.log2(max_length) + 1)
        )
        n_long = np.searchsorted(np.cumsum(weights), max_long_weight, side="right")
        merged = merge_skip(
            [self._lists[list_id] for list_id in list_ids[n_long:].tolist()],
            weights[n_long:].tolist(),
            threshold - int(weights[:n_long].sum()),
            first_slot,
        )
        start, end, short_overlaps = np.array(list(merged), np.int64).reshape(-1, 3).T
        slots = arrays.concat_ranges(start, end - start)
        overlaps = np.repeat(short_overlaps, end - start)
        if len(slots):
            overlaps += self._probe(list_ids[:n_long], weights[:n_long], slots)
        return slots[overlaps >= threshold], overlaps[overlaps >= threshold]

    def _probe(
        self, list_ids: np.ndarray, weights: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        """Sum the weights of the given lists that contain each slot, using binary search."""
        overlaps = np.zeros(len(slots), np.int64)
        step = max(1, _PROBE_BATCH_SIZE // len(slots))
        for start in range(0, len(list_ids), step):
            search_keys = list_ids[start : start + step, None] * self._stride + slots
            is_member = np.searchsorted(self._edges, search_keys, side="right") & 1
            overlaps += np.einsum("i,ij->j", weights[start : start + step], is_member)
        return overlaps
