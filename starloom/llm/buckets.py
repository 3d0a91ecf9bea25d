"""Partition a corpus's n-grams into buckets that each fit in a task's memory.

A statistics pass sizes the buckets and identifies hot n-grams, which occur in enough documents to
overflow a bucket. This only affects partitioning; results do not depend on which n-grams are flagged.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    to_list_array,
    contains_hashes,
    run_offsets,
    stable_argsort,
)
from starloom.llm.corpus import Columns, map_chunks
from starloom.session import materialize

# Count an n-gram only in chunks where at least this many documents contain it.
# The most frequent n-grams are sent to every task.
MIN_DOCUMENTS_IN_CHUNK = 8
MAX_FREQUENT_NGRAMS = 1 << 17

# Maps texts to the hash and row index of each n-gram, in row order.
NgramReader = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class FrequentNgrams:
    """Sorted n-gram hashes, with the number and minimum id of the documents counted for each."""

    hashes: np.ndarray
    counts: np.ndarray
    first_ids: np.ndarray


@dataclass(frozen=True)
class NgramStats:
    """Corpus n-gram counts. ``sizes`` holds ``n_distinct`` per ``doc_id``; ``total`` includes duplicates."""

    sizes: DataFrame
    total: int
    frequent: FrequentNgrams

    def buckets(self, ngrams_per_bucket: int) -> int:
        """Return the number of buckets the corpus needs, with at least two per shuffle partition."""
        n_partitions = int(
            self.sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return max(2 * n_partitions, math.ceil(self.total / ngrams_per_bucket))


def compute_ngram_stats(documents: DataFrame, read_ngrams: NgramReader) -> NgramStats:
    """Count the n-grams of all documents in one scan, pre-aggregating to one row per chunk."""

    def summarize_chunk(chunk: pa.RecordBatch) -> Columns:
        all_hashes, all_row_indices = read_ngrams(chunk["text"])
        hashes, row_indices = distinct_postings(all_hashes, all_row_indices)
        shared_indices = find_duplicate_hash_indices(hashes)
        shared_indices = shared_indices[np.argsort(hashes[shared_indices])]
        offsets = run_offsets(hashes[shared_indices])
        is_frequent = np.diff(offsets) >= MIN_DOCUMENTS_IN_CHUNK
        columns = {
            "doc_id": chunk["doc_id"],
            "n_distinct": np.bincount(row_indices, minlength=len(chunk)),
            "hash": hashes[shared_indices[offsets[:-1]]][is_frequent],
            "count": np.diff(offsets)[is_frequent],
            "first_id": np.minimum.reduceat(
                chunk["doc_id"].to_numpy()[row_indices[shared_indices]], offsets[:-1]
            )[is_frequent],
        }
        summary_row = {
            name: to_list_array(values, np.array([0, len(values)]))
            for name, values in columns.items()
        }
        return summary_row | {"total": [len(all_hashes)]}

    array_fields = (
        f"{name} array<long>"
        for name in ("doc_id", "n_distinct", "hash", "count", "first_id")
    )
    chunk_stats = materialize(
        map_chunks(documents, summarize_chunk, f"{', '.join(array_fields)}, total long")
    )
    frequent = (
        chunk_stats.select(F.inline(F.arrays_zip("hash", "count", "first_id")))
        .groupBy("hash")
        .agg(F.sum("count").alias("count"), F.min("first_id"))
        .orderBy(F.desc("count"), "hash")
        .limit(MAX_FREQUENT_NGRAMS)
        .toArrow()
    )
    return NgramStats(
        sizes=chunk_stats.select(F.inline(F.arrays_zip("doc_id", "n_distinct"))),
        total=chunk_stats.agg(F.sum("total")).first()[0] or 0,
        frequent=FrequentNgrams(
            *(column.to_numpy() for column in frequent.sort_by("hash").columns)
        ),
    )


def find_duplicate_hash_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of all hashes that occur more than once."""
    sorted_hashes = np.sort(hashes)
    return np.flatnonzero(
        contains_hashes(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]], hashes
        )
    )


def distinct_postings(
    hashes: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (hash, row index) pairs, preserving first-occurrence order."""
    candidates = find_duplicate_hash_indices(hashes)
    candidates = candidates[
        stable_argsort(np.unique(hashes[candidates], return_inverse=True)[1])
    ]
    duplicates = np.delete(
        candidates, run_offsets(hashes[candidates], row_indices[candidates])[:-1]
    )
    return np.delete(hashes, duplicates), np.delete(row_indices, duplicates)


class BucketBatches:
    """A chunk's entries grouped into one row per bucket to avoid shuffling one row per entry.

    Entry order is preserved within a batch, so document ids compress well when their entries are contiguous.
    """

    def __init__(self, buckets: np.ndarray) -> None:
        self.order = stable_argsort(buckets)
        self.offsets = run_offsets(buckets[self.order])
        self.buckets = buckets[self.order[self.offsets[:-1]]]

    def lists(self, values: np.ndarray) -> pa.Array:
        """Group per-entry values into one Arrow list per bucket."""
        return to_list_array(values[self.order], self.offsets)
