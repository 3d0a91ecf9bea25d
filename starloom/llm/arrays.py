"""NumPy helpers for ragged arrays stored as consecutive runs in a flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

FILTER_SIZE = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to signed 64-bit integers with the bijective SplitMix64 mixer."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the total length."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows equal in all columns, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each run, or zero for an empty run."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def find_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys`` using binary search, or -1 if not found."""
    if not len(sorted_keys):
        return np.full(values.shape, -1)
    indices = np.searchsorted(sorted_keys, values, side="right") - 1
    return np.where(sorted_keys[indices] == values, indices, -1)


def contains_hashes(sorted_keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return whether each hash is in ``sorted_keys``. A prefilter on the low bits avoids most binary searches."""
    prefilter = np.zeros(FILTER_SIZE, bool)
    prefilter[sorted_keys & (FILTER_SIZE - 1)] = True
    found = prefilter[hashes & (FILTER_SIZE - 1)]
    found[found] = find_indices(sorted_keys, hashes[found]) >= 0
    return found


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable sort order of 32-bit keys.

    Sorting the keys packed with their indices is much faster than using a stable sort.
    """
    return np.sort(keys << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_sizes(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each Arrow list, or zero for a null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def list_values(
    lists: pa.Array | pa.ChunkedArray, field: str | None = None
) -> np.ndarray:
    """Flatten Arrow lists into a NumPy array, optionally extracting one struct field."""
    values = pc.list_flatten(lists)
    return (pc.struct_field(values, field) if field else values).to_numpy()
