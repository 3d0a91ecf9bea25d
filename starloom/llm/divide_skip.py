"""T-occurrence search over posting lists with DivideSkip (Li, Lu and Lu, 2008).

A posting list's weight is the number of identical lists it represents. Lists are run-length encoded
as ranges of consecutive record ids, so a very dense list is as cheap as a sparse one.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_right

import numpy as np

from starloom.llm.arrays import concat_ranges, run_offsets

# The paper's coefficient for probe cost relative to merge cost. It is low because probes are vectorised.
PROBE_COST = 0.002


class InvertedIndex:
    """Index from each token to the sorted ids of the records containing it. Token and record ids are zero-based.

    All posting lists share one sorted array of run boundaries (edges). A run starts at an even-indexed
    boundary and ends just before the next, so a list contains a record if an odd number of boundaries
    are at or before it.
    """

    def __init__(self, tokens: np.ndarray, records: np.ndarray, n_records: int) -> None:
        self._stride = n_records + 1
        postings = np.sort(tokens * self._stride + records)
        self._runs = run_offsets(postings - np.arange(len(postings)))
        self._edges = np.column_stack(
            (postings[self._runs[:-1]], postings[self._runs[1:] - 1] + 1)
        ).ravel()
        self._edge_records = (self._edges % self._stride).tolist()

    def probe(self, tokens: np.ndarray, records: np.ndarray) -> np.ndarray:
        """Return a boolean membership matrix of tokens (rows) by records (columns), using binary search."""
        return (
            np.searchsorted(
                self._edges, np.add.outer(tokens * self._stride, records), side="right"
            )
            & 1
            == 1
        )

    def first_having(self, tokens: np.ndarray, records: np.ndarray) -> np.ndarray:
        """For each record, return the index of the first token whose posting list contains it, or -1."""
        first_indices = np.full(len(records), -1)
        pending = np.arange(len(records))
        start = 0
        while len(pending) and start < len(tokens):
            hits = self.probe(tokens[start : 4 * start + 4], records[pending])
            is_found = hits.any(axis=0)
            first_indices[pending[is_found]] = start + hits.argmax(axis=0)[is_found]
            pending = pending[~is_found]
            start = start + len(hits)
        return first_indices

    def search(
        self, tokens: np.ndarray, weights: np.ndarray, threshold: int, id_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find records in ``id_range`` whose matching ``tokens`` have a total weight of at least ``threshold``.

        Returns the record ids and their total weights.
        """
        first_runs = (
            np.searchsorted(
                self._edges, tokens * self._stride + id_range.start, side="right"
            )
            // 2
        )
        stop_runs = (
            np.searchsorted(self._edges, tokens * self._stride + id_range.stop) + 1
        ) // 2
        lengths = self._runs[stop_runs] - self._runs[first_runs]
        longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        cum_weights = np.cumsum(weights[longest_first])
        if not id_range or not len(longest_first) or cum_weights[-1] < threshold:
            return np.empty(0, np.int64), np.empty(0, np.int64)

        # The long lists' total weight is below the threshold, so every match must also appear in a short list.
        long_weight_limit = threshold / (PROBE_COST * math.log2(lengths.max()) + 1)
        long, short = np.split(
            longest_first, [np.searchsorted(cum_weights, long_weight_limit)]
        )
        lists = np.column_stack((2 * first_runs, 2 * stop_runs, weights))
        merged = self._merge_skip(
            lists[short].tolist(), threshold - int(weights[long].sum()), id_range
        )
        starts, stops, totals = np.array(merged, np.int64).reshape(-1, 3).T
        records = concat_ranges(starts, stops - starts)
        totals = np.repeat(totals, stops - starts) + self._probed_weights(
            tokens[long], lists[long], records
        )
        return records[totals >= threshold], totals[totals >= threshold]

    def _merge_skip(
        self, lists: list[list[int]], min_weight: int, id_range: range
    ) -> list[tuple[int, int, int]]:
        """Merge posting lists using a heap of run boundaries, skipping records that cannot reach ``min_weight``.

        Each list is given as ``[start, end, weight]``, where ``start`` and ``end`` index the boundary array.
        Returns ``(start, stop, weight)`` for each range of records that reaches ``min_weight``.
        """
        boundaries = self._edge_records
        heap = [
            (max(boundaries[pos], id_range.start), pos, end, weight)
            for pos, end, weight in lists
        ]
        heapq.heapify(heap)
        matches, total = [], 0
        while heap:
            upper_bound, popped = total, []
            while (
                heap
                and (
                    upper_bound := (
                        upper_bound if heap[0][1] & 1 else upper_bound + heap[0][3]
                    )
                )
                < min_weight
            ):
                popped.append(heapq.heappop(heap))
            if not heap or (record := heap[0][0]) >= id_range.stop:
                break
            while heap and heap[0][0] == record:
                popped.append(heapq.heappop(heap))
            for _, pos, end, weight in popped:
                next_pos = bisect_right(boundaries, record, pos, end)
                total += weight * ((next_pos & 1) - (pos & 1))
                if next_pos < end:
                    heapq.heappush(heap, (boundaries[next_pos], next_pos, end, weight))
            if total >= min_weight:
                matches.append((record, min(heap[0][0], id_range.stop), total))
        return matches

    def _probed_weights(
        self, tokens: np.ndarray, lists: np.ndarray, records: np.ndarray
    ) -> np.ndarray:
        """Sum the weights of the posting lists that contain each record.

        Uses binary search to look up either the records or the run boundaries, whichever needs fewer lookups.
        """
        starts, ends, weights = lists.T
        if len(tokens) * len(records) <= (ends - starts).sum():
            return weights @ self.probe(tokens, records)
        indices = np.searchsorted(
            records, self._edges[concat_ranges(starts, ends - starts)] % self._stride
        )
        deltas = np.repeat(weights, ends - starts)
        deltas[1::2] *= -1
        return (
            np.bincount(indices, deltas, len(records) + 1)
            .astype(np.int64)
            .cumsum()[:-1]
        )
