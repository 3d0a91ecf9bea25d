"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starloom.llm.arrays import (
    FILTER_SIZE,
    sizes_to_offsets,
    run_ids,
    concat_ranges,
    mix64,
)

MATCH_SCORE = 2
MISMATCH_PENALTY = 1
GAP_PENALTY = 1


class Sequences(NamedTuple):
    """Sequence ``i`` is ``values[starts[i]:starts[i] + sizes[i]]``."""

    values: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> Sequences:
        """Return the sequences at the given indices."""
        return Sequences(self.values, self.starts[indices], self.sizes[indices])


class Alignments(NamedTuple):
    """The score and passage span of each pair's best alignment."""

    scores: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def compute_score_upper_bounds(items: Sequences, passages: Sequences) -> np.ndarray:
    """Compute an upper bound on the alignment score of each pair.

    The bound is the score of the passage's best span when any word present in the item counts as a
    match. Words are looked up by the low bits of a hash; collisions can only raise the bound.
    """

    def hash_to_slots(sequences: Sequences) -> np.ndarray:
        words = sequences.values[concat_ranges(sequences.starts, sequences.sizes)]
        return (
            words + np.repeat(mix64(np.arange(len(sequences.sizes))), sequences.sizes)
        ) & (FILTER_SIZE - 1)

    in_item = np.zeros(FILTER_SIZE, bool)
    in_item[hash_to_slots(items)] = True
    word_scores = np.where(
        in_item[hash_to_slots(passages)],
        MATCH_SCORE,
        -min(MISMATCH_PENALTY, GAP_PENALTY),
    )
    offsets = sizes_to_offsets(passages.sizes)[:-1]
    non_empty = passages.sizes > 0
    # Shift each passage's prefix sums below all earlier ones so the running minimum resets per passage.
    prefix_sums = np.cumsum(word_scores) - np.repeat(
        offsets * MATCH_SCORE, passages.sizes
    )
    bounds = np.zeros(len(offsets), np.int64)
    bounds[non_empty] = np.maximum.reduceat(
        prefix_sums - np.minimum.accumulate(prefix_sums - word_scores),
        offsets[non_empty],
    )
    return np.maximum(bounds, 0)


def align_locally(items: Sequences, passages: Sequences) -> Alignments:
    """Align each item with its passage, breaking ties by latest start and then earliest end.

    The scoring matrices of all pairs are concatenated horizontally, longest item first, and only the
    current row is kept in memory. Each cell encodes ``score * score_scale + start``, so taking a
    maximum also propagates the alignment's start position.
    """
    order = np.argsort(-items.sizes, kind="stable")
    heights = items.sizes[order]
    widths = passages.sizes[order] + 1
    offsets = sizes_to_offsets(widths)
    pair_ids = run_ids(widths)
    columns = concat_ranges(np.zeros_like(widths), widths)
    words = np.append(0, passages.values)[passages.starts[order][pair_ids] + columns]
    item_starts = items.starts[order][pair_ids]
    score_scale = int(widths.max(initial=1))
    # This bias lets one running maximum apply all gap penalties in a row; its jumps isolate the matrices.
    gap_bias = (
        np.arange(len(pair_ids)) * GAP_PENALTY
        + sizes_to_offsets(heights)[pair_ids] * MATCH_SCORE
    ) * score_scale

    row, column_max = columns, columns.copy()
    for row_index in range(heights.max(initial=0)):
        n_active = np.count_nonzero(heights > row_index)
        active = slice(offsets[n_active])
        is_match = words[active] == items.values[item_starts[active] + row_index]
        diagonal = np.roll(row[active], 1) + np.where(
            is_match, MATCH_SCORE * score_scale, -MISMATCH_PENALTY * score_scale
        )
        diagonal[offsets[:n_active]] = 0
        row = np.maximum(
            np.maximum(diagonal, row[active] - GAP_PENALTY * score_scale),
            columns[active],
        )
        row = np.maximum.accumulate(row + gap_bias[active]) - gap_bias[active]
        np.maximum(column_max[active], row, out=column_max[active])

    pair_max = np.maximum.reduceat(column_max, offsets[:-1])
    max_indices = np.flatnonzero(column_max == pair_max[pair_ids])
    stops = columns[max_indices[np.searchsorted(max_indices, offsets[:-1])]]
    return Alignments(
        *(
            values[np.argsort(order)]
            for values in (pair_max // score_scale, pair_max % score_scale, stops)
        )
    )
