"""Exact bigram counts for a large vocabulary, grouped by word.

Counts are shuffled as packed binary payloads, one per chunk and bucket. They are aggregated by pair
before being repartitioned by word, which limits skew: even the most frequent word sends only one
entry per neighbour to its task.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.arrays import sizes_to_offsets, run_ids, run_offsets, run_sums, mix64
from starloom.llm.buckets import BucketBatches
from starloom.llm.corpus import Columns, map_chunks, map_groups
from starloom.llm.words import string_bytes
from starloom.session import materialize

BIGRAMS_PER_BUCKET = 1 << 20
PACKED_BUCKET_SCHEMA = "bucket int, parcel binary"
# Counts are stored in one byte. The few that reach ``LARGE_COUNT`` are stored in full in an overflow list.
LARGE_COUNT = 255
PACKED_FIELDS = ("neighbours", "counts", "large_counts")
CONTEXT_SCHEMA = ", ".join(
    [
        "word long",
        "twice long",
        *(
            f"{side}_{name} binary"
            for side in ("after", "before")
            for name in PACKED_FIELDS
        ),
    ]
)


def build_contexts(
    texts: DataFrame,
    encode_texts: Callable[[pa.Array], np.ndarray],
    vocab_size: int,
    n_tokens: int,
) -> DataFrame:
    """Return each ``word`` with the packed neighbours ``after`` and ``before`` it and their counts.

    ``twice`` counts a word's bigrams with itself, which also appear on both sides.
    ``encode_texts`` converts texts to a flat array of word ids below ``vocab_size``.
    ``n_tokens`` is only used to size the buckets. See also ``select_neighbours``.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(2 * n_partitions, math.ceil(n_tokens / BIGRAMS_PER_BUCKET))
    stride = 2 * vocab_size

    def bucket_by_pair(chunk: pa.RecordBatch) -> Columns:
        word_ids = encode_texts(chunk["text"]).astype(np.int64)
        pairs, counts = np.unique(
            word_ids[:-1] * stride + word_ids[1:], return_counts=True
        )
        return _pack_bigrams(pairs, counts, mix64(pairs) % n_buckets)

    def bucket_by_word(group: pa.Table) -> Columns:
        pairs, counts = _unpack_bigrams(group)
        left, right = np.divmod(pairs, stride)
        pairs, counts = _sum_pair_counts(
            np.append(pairs, right * stride + vocab_size + left), np.tile(counts, 2)
        )
        return _pack_bigrams(pairs, counts, pairs // stride % n_buckets)

    def build_context_columns(group: pa.Table) -> Columns:
        pairs, counts = _unpack_bigrams(group)
        words, neighbours = np.divmod(pairs, stride)
        offsets = run_offsets(words)
        columns = {
            "word": words[offsets[:-1]],
            "twice": run_sums(counts * (words == neighbours), offsets),
        }
        split_offsets = np.searchsorted(pairs, columns["word"] * stride + vocab_size)
        neighbours = neighbours.astype(np.int32)
        capped_counts = np.minimum(counts, LARGE_COUNT).astype(np.uint8)
        large_indices = np.flatnonzero(capped_counts == LARGE_COUNT)
        for side, starts, stops in (
            ("after", offsets[:-1], split_offsets),
            ("before", split_offsets, offsets[1:]),
        ):
            columns[f"{side}_neighbours"] = _slice_to_bytes(neighbours, starts, stops)
            columns[f"{side}_counts"] = _slice_to_bytes(capped_counts, starts, stops)
            columns[f"{side}_large_counts"] = _slice_to_bytes(
                counts[large_indices], *np.searchsorted(large_indices, (starts, stops))
            )
        return columns

    packed_df = map_groups(
        map_chunks(texts, bucket_by_pair, PACKED_BUCKET_SCHEMA),
        ["bucket"],
        bucket_by_word,
        PACKED_BUCKET_SCHEMA,
    )
    return materialize(
        map_groups(packed_df, ["bucket"], build_context_columns, CONTEXT_SCHEMA)
    )


def select_neighbours(contexts: DataFrame, *sides: str) -> DataFrame:
    """Select each word's neighbours and counts on the given sides ('after', 'before') for ``read_contexts``."""
    concat_exprs = (
        f"concat({', '.join(f'{side}_{name}' for side in sides)}) AS {name}"
        for name in PACKED_FIELDS
    )
    return contexts.selectExpr("word", "twice", *concat_exprs)


def read_contexts(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode the row index, neighbour id and count of each entry.

    The ids of preceding neighbours are offset by the vocabulary size.
    """
    (neighbours, offsets), (capped_counts, _), (large_counts, _) = (
        string_bytes(chunk[name]) for name in PACKED_FIELDS
    )
    neighbours = neighbours.view(np.int32)
    counts = capped_counts.astype(np.float64)
    counts[capped_counts == LARGE_COUNT] = large_counts.view(np.int64)
    return run_ids(np.diff(offsets) // neighbours.itemsize), neighbours, counts


def _slice_to_bytes(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> list[bytes]:
    return [
        values[start:stop].tobytes()
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
    ]


def _sum_pair_counts(
    pairs: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by pair. When both fit in one int64 they are sorted together, which is several times faster."""
    count_bits = int(counts.max(initial=0)).bit_length()
    if int(pairs.max(initial=0)).bit_length() + count_bits < 64:
        packed = pairs << count_bits | counts
        packed.sort()
        pairs = packed >> count_bits
        counts = packed & (1 << count_bits) - 1
    else:
        order = np.argsort(pairs)
        pairs, counts = pairs[order], counts[order]
    offsets = run_offsets(pairs)
    return pairs[offsets[:-1]], np.diff(sizes_to_offsets(counts)[offsets])


def _pack_bigrams(
    pairs: np.ndarray, counts: np.ndarray, buckets: np.ndarray
) -> Columns:
    """Serialize sorted pairs and their counts into one payload per bucket.

    Pairs are delta-encoded and all values are split into byte planes to improve compression.
    Each payload starts with the byte widths of its deltas and counts.
    """
    batches = BucketBatches(buckets)
    pairs = pairs[batches.order]
    starts = batches.offsets[:-1]
    deltas = np.diff(pairs, prepend=0)
    deltas[starts] = pairs[starts]
    plane_groups = _to_byte_planes(deltas), _to_byte_planes(counts[batches.order])
    header = bytes(map(len, plane_groups))
    planes = np.concatenate(plane_groups)
    payloads = [
        header + planes[:, start:stop].copy().tobytes()
        for start, stop in pairwise(batches.offsets)
    ]
    return {"bucket": batches.buckets, "parcel": payloads}


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Split values into one row per byte, least significant first, up to the width of the largest value."""
    n_bytes = math.ceil(int(values.max(initial=1)).bit_length() / 8)
    return values.view(np.uint8).reshape(-1, 8)[:, :n_bytes].T.copy()


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    values = np.zeros(planes.shape[1], np.int64)
    for byte_index, plane in enumerate(planes):
        values.view(np.uint8)[byte_index::8] = plane
    return values


def _unpack_bigrams(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a bucket's payloads into sorted distinct pairs and their total counts."""
    pairs, counts = [], []
    for payload in group["parcel"].to_pylist():
        delta_bytes, count_bytes = payload[:2]
        planes = np.frombuffer(payload, np.uint8, offset=2).reshape(
            delta_bytes + count_bytes, -1
        )
        pairs.append(_from_byte_planes(planes[:delta_bytes]).cumsum())
        counts.append(_from_byte_planes(planes[delta_bytes:]))
    return _sum_pair_counts(np.concatenate(pairs), np.concatenate(counts))
