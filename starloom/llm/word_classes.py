"""Exchange clustering of words (Kneser and Ney, 1993), distributed following Uszkoreit and Brants (2008).

The objective is the likelihood of Brown's class bigram model. In each step, tasks evaluate their
words independently and find the class with the largest gain for each. All tasks use the counts from
the start of the step, so only a random subset of the proposed moves is applied.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.arrays import list_values
from starloom.llm.bigrams import select_neighbours, read_contexts
from starloom.llm.corpus import Columns, map_chunks

# Word 0 is the text boundary token and the only member of class 0.
BOUNDARY = 0
MOVING_SHARE = 0.5
MIN_GAIN = 1e-6
# Gains are accumulated in blocks of this many words so that their rows fit in the CPU cache.
WORDS_PER_BLOCK = 512


def run_exchange_clustering(
    contexts: DataFrame, n_words: int, n_classes: int, max_steps: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the words from ``build_contexts``; return their classes and the class bigram count matrix.

    Word ids are below ``n_words``, which bounds a word's neighbours. The best assignment across all steps is returned.
    """
    rng = np.random.default_rng(seed)
    classes = np.append(BOUNDARY, 1 + np.arange(n_words - 1) % (n_classes - 1))
    classes = classes.astype(np.min_scalar_type(2 * n_classes))
    counts = _count_class_bigrams(contexts, classes, n_classes)
    best = (classes, counts)
    neighbours = select_neighbours(contexts, "after", "before")
    for _ in range(max_steps):
        propose = partial(_propose_class_moves, classes=classes, counts=counts)
        moves = (
            map_chunks(neighbours, propose, "word long, target long", "neighbours")
            .toArrow()
            .sort_by("word")
        )
        if not len(moves):
            break
        moves = moves.take(
            rng.permutation(len(moves))[: int(np.ceil(MOVING_SHARE * len(moves)))]
        )
        classes = classes.copy()
        classes[moves["word"].to_numpy()] = moves["target"].to_numpy()
        counts = _count_class_bigrams(contexts, classes, n_classes)
        if log_likelihood(counts) > log_likelihood(best[1]):
            best = classes, counts
    return best


def log_likelihood(counts: np.ndarray) -> float:
    """Return the class-dependent term of the training log-likelihood."""
    return float(_n_log_n(counts).sum() - 2 * _n_log_n(counts.sum(axis=1)).sum())


def compute_exchange_gains(
    counts: np.ndarray,
    source: np.ndarray | int,
    after: np.ndarray,
    before: np.ndarray,
    self_counts: np.ndarray | int,
) -> np.ndarray:
    """Compute the log-likelihood gain of moving a word from its ``source`` class to each class, one row per word.

    ``after`` and ``before`` count the other adjacent words by class; ``self_counts`` counts its bigrams with itself.
    """
    shape = after.shape
    source = np.atleast_1d(source)
    self_counts = np.reshape(self_counts, (-1, 1))
    after, before = np.atleast_2d(after, before)
    counts = counts.astype(np.float64)
    source_idx = (np.arange(len(source)), source)
    diagonal = counts.diagonal()
    totals = counts.sum(axis=1)
    intra_class = after + before + self_counts
    freqs = after.sum(axis=1) + self_counts[:, 0]
    unique_freqs, inverse = np.unique(freqs, return_inverse=True)
    gains = (
        _n_log_n_delta(diagonal, intra_class)
        - (2 * _n_log_n_delta(totals, unique_freqs[:, None]))[inverse]
    )
    baseline = _n_log_n_delta(
        diagonal[source] - intra_class[source_idx], intra_class[source_idx]
    ) - 2 * _n_log_n_delta(totals[source] - freqs, freqs)
    for matrix, side_counts, opposite_counts in (
        (counts.T, after, before),
        (counts, before, after),
    ):
        # The source class's row excludes the word's own bigrams, so it must be computed per word.
        gains += _n_log_n_delta(
            matrix[source] - opposite_counts, side_counts[source_idx][:, None]
        )
        other_class_counts = side_counts.astype(np.int64)
        other_class_counts[source_idx] = 0
        _add_off_diagonal_gains(gains, matrix, other_class_counts)
        baseline += (
            _n_log_n(matrix.T)[source] - _n_log_n(matrix.T[source] - other_class_counts)
        ).sum(axis=1)
    gains -= baseline[:, None]
    gains[source_idx] = 0
    return gains.reshape(shape)


def _add_off_diagonal_gains(
    gains: np.ndarray, matrix: np.ndarray, increments: np.ndarray
) -> None:
    """Accumulate in place the off-diagonal gains from adding a word's ``increments`` to each column of ``matrix``.

    Words with the same increment have the same effect on a row, so each distinct increment is evaluated once.
    """
    row_deltas = []
    for class_id, column in enumerate(np.ascontiguousarray(increments.T)):
        unique_increments, inverse = _unique_with_inverse(column)
        deltas = _n_log_n_delta(matrix[class_id], unique_increments[:, None])
        deltas[:, class_id] = 0
        row_deltas.append((deltas, inverse))
    for start in range(0, len(gains), WORDS_PER_BLOCK):
        block = gains[start : start + WORDS_PER_BLOCK]
        for deltas, inverse in row_deltas:
            block += deltas.take(inverse[start : start + WORDS_PER_BLOCK], axis=0)


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and inverse indices, without sorting."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + increments) - _n_log_n(counts)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _build_class_profiles(
    chunk: pa.RecordBatch, classes: np.ndarray, n_classes: int
) -> tuple[np.ndarray, ...]:
    """Return the word ids with their ``after``, ``before`` and ``self_counts`` for ``compute_exchange_gains``."""
    words, (rows, neighbours, counts) = chunk["word"].to_numpy(), read_contexts(chunk)
    flat_indices = np.multiply(rows, 2 * n_classes, out=rows)
    flat_indices += np.append(classes, classes + n_classes).take(neighbours)
    side_counts = np.bincount(flat_indices, counts, len(words) * 2 * n_classes).reshape(
        -1, 2, n_classes
    )
    self_counts = chunk["twice"].to_numpy()
    side_counts[np.arange(len(words)), :, classes[words]] -= self_counts[:, None]
    return words, side_counts[:, 0], side_counts[:, 1], self_counts


def _count_class_bigrams(
    contexts: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Count class bigrams. Only the ``after`` neighbours are read, since they list each bigram exactly once."""

    def count_chunk_bigrams(chunk: pa.RecordBatch) -> Columns:
        rows, neighbours, counts = read_contexts(chunk)
        flat_indices = (
            classes[chunk["word"].to_numpy()].astype(np.int64) * n_classes
        ).take(rows)
        flat_indices += classes.take(neighbours)
        return {
            "counts": [np.bincount(flat_indices, counts, n_classes**2).astype(np.int64)]
        }

    partial_counts = map_chunks(
        select_neighbours(contexts, "after"),
        count_chunk_bigrams,
        "counts array<long>",
        "neighbours",
    ).toArrow()
    return (
        list_values(partial_counts["counts"])
        .reshape(-1, n_classes, n_classes)
        .sum(axis=0)
    )


def _propose_class_moves(
    chunk: pa.RecordBatch, classes: np.ndarray, counts: np.ndarray
) -> Columns:
    words, *profile = _build_class_profiles(chunk, classes, len(counts))
    gains = compute_exchange_gains(counts, classes[words], *profile)
    gains[:, BOUNDARY] = 0
    should_move = (words != BOUNDARY) & (gains.max(axis=1) > MIN_GAIN)
    return {"word": words[should_move], "target": gains[should_move].argmax(axis=1)}
