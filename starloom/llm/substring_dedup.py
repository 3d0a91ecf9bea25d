"""Exact substring deduplication across documents, using super-k-mer partitioning.

A window's minimiser is its lowest-ranked short n-gram, so identical windows have the same
minimiser. Consecutive windows that share a minimiser are shuffled to its bucket as one string
(a super-k-mer), where exact duplicates are found by sorting the windows' raw bytes.

Frequent n-grams rank last. A window containing only frequent n-grams is boilerplate and would
cause bucket skew, so it is partitioned by document id instead. Only its earliest document in
each of those buckets is passed to a second, small cross-bucket comparison.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    to_list_array,
    contains_hashes,
    list_sizes,
    list_values,
    sizes_to_offsets,
    run_ids,
    concat_ranges,
    run_offsets,
    run_sums,
    mix64,
)
from starloom.llm.buckets import (
    BucketBatches,
    find_duplicate_hash_indices,
    compute_ngram_stats,
)
from starloom.llm.corpus import Columns, map_chunks, map_groups, deduplicate_by_key
from starloom.llm.words import TokenizedTexts, string_bytes, strings_from_bytes
from starloom.session import materialize

MINIMISER_WORDS = 3
WINDOWS_PER_BUCKET = 300_000
SIGN_BIT = np.iinfo(np.int64).min


def remove_repeated_passages(documents: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove every word covered by a word window that also occurs in a document with a smaller id.

    Windows are matched against the original input, so the earliest document keeps a passage even if
    it repeats it. Words must match exactly; whitespace between them is ignored. The result has one
    row per document: ``doc_id``, the remaining ``text``, ``n_words`` before removal, ``n_removed``, the
    ``removed`` spans as zero-based word indices (``start`` inclusive, ``stop`` exclusive), and a
    ``document`` struct with all input columns except the text.

    Texts with nothing to remove, including null, empty and short ones, are returned unchanged. Long
    texts are never truncated. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    documents = deduplicate_by_key(documents, "doc_id", ["text"]).selectExpr(
        "CAST(doc_id AS long)",
        "CAST(text AS string)",
        "struct(* EXCEPT (text)) AS document",
    )
    spans = _find_repeated_spans(documents.select("doc_id", "text"), window_words)
    with_spans = documents.join(
        spans.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "stop")).alias("spans")
        ),
        "doc_id",
        "left",
    )
    schema = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: int, stop: int>>"
    return map_chunks(
        with_spans,
        _remove_spans,
        f"{schema}, {documents.select('document').schema.toDDL()}",
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the word spans that also occur in an earlier document. Spans may overlap."""
    minimiser = min(MINIMISER_WORDS, window)
    ngram_stats = compute_ngram_stats(texts, partial(_hash_ngrams, size=minimiser))
    pack = partial(
        _pack_super_kmers,
        window=window,
        minimiser=minimiser,
        frequent=ngram_stats.frequent.hashes,
        n_buckets=ngram_stats.buckets(WINDOWS_PER_BUCKET),
    )
    batches = map_chunks(
        texts,
        pack,
        "bucket long, doc_ids array<long>, starts array<int>, strings binary",
    )
    compare = partial(_compare_windows, window=window)
    spans = materialize(
        map_groups(
            batches,
            ["bucket"],
            compare,
            "doc_id long, start int, stop int, undecided binary",
        )
    )

    unresolved = spans.filter(F.col("undecided").isNotNull())
    # Each bucket emits at most one document per distinct window, however common it is, which limits skew.
    with_first_id = unresolved.selectExpr(
        "*", "min(doc_id) OVER (PARTITION BY undecided) AS first_id"
    )
    duplicates = with_first_id.filter("doc_id > first_id")
    return (
        spans.filter(F.col("undecided").isNull())
        .unionByName(duplicates.drop("first_id"))
        .drop("undecided")
    )


def _hash_ngrams(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.split(texts)
    first_words, rows = words.windows(size)
    return words.ngram_hashes(first_words, size), rows


def _pack_super_kmers(
    chunk: pa.RecordBatch,
    window: int,
    minimiser: int,
    frequent: np.ndarray,
    n_buckets: int,
) -> Columns:
    """Group a chunk's super-k-mers by bucket and compress them. Boilerplate buckets have negative ids."""
    words = TokenizedTexts.split(chunk["text"]).single_spaced()
    hashes = words.ngram_hashes(np.arange(len(words.starts) - minimiser + 1), minimiser)
    ranks = np.where(
        contains_hashes(frequent, hashes), hashes & ~SIGN_BIT, hashes | SIGN_BIT
    )
    first_words, rows = words.windows(window)
    min_ranks = _sliding_minimum(ranks, window - minimiser + 1)[first_words]

    runs = run_offsets(min_ranks, rows)
    last_words = first_words[runs[1:] - 1] + window - 1
    first_words = first_words[runs[:-1]]
    rows = rows[runs[:-1]]
    min_ranks = min_ranks[runs[:-1]]
    doc_ids = chunk["doc_id"].to_numpy()[rows]
    batches = BucketBatches(
        np.where(min_ranks < 0, min_ranks % n_buckets, -1 - mix64(doc_ids) % n_buckets)
    )
    super_kmers = words.passages(first_words[batches.order], last_words[batches.order])
    compress = zstandard.ZstdCompressor().compress
    return {
        "bucket": batches.buckets,
        "doc_ids": batches.lists(doc_ids),
        "starts": batches.lists(first_words - words.offsets[rows]),
        "strings": [
            compress(b"\n".join(super_kmers[start:stop]))
            for start, stop in pairwise(batches.offsets)
        ],
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _compare_windows(batches: pa.Table, window: int) -> Columns:
    """Return one bucket's duplicate spans, plus the windows that still need a cross-bucket comparison."""
    decompress = zstandard.ZstdDecompressor().decompress
    decompressed = pa.array(
        map(decompress, batches["strings"].to_pylist()), pa.large_binary()
    )
    words = TokenizedTexts.split(pc.split_pattern(decompressed, "\n").flatten())
    first_words, rows = words.windows(window)
    is_boilerplate = batches["bucket"][0].as_py() < 0
    if not is_boilerplate:
        # A window with a unique hash cannot be a duplicate, so skip building its string.
        candidates = find_duplicate_hash_indices(
            words.ngram_hashes(first_words, window)
        )
        first_words = first_words[candidates]
        rows = rows[candidates]

    doc_ids = list_values(batches["doc_ids"])[rows]
    starts = list_values(batches["starts"])[rows] + first_words - words.offsets[rows]
    windows = pa.array(
        words.passages(first_words, first_words + window - 1), pa.binary()
    )
    window_ranks = pc.rank(windows, tiebreaker="dense").to_numpy().astype(np.int64)
    min_doc_ids = np.full(len(windows) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, window_ranks, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[window_ranks]

    duplicates = np.flatnonzero(is_duplicate)
    unresolved = np.flatnonzero(~is_duplicate & is_boilerplate)
    runs = run_offsets(
        doc_ids[duplicates], starts[duplicates] - np.arange(len(duplicates))
    )
    first_idx = np.append(duplicates[runs[:-1]], unresolved)
    last_idx = np.append(duplicates[runs[1:] - 1], unresolved)
    return {
        "doc_id": doc_ids[first_idx],
        "start": starts[first_idx],
        "stop": starts[last_idx] + window,
        "undecided": pa.concat_arrays(
            [pa.nulls(len(runs) - 1, pa.binary()), windows.take(unresolved)]
        ),
    }


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    """Merge each document's spans and remove them from its text."""
    words = TokenizedTexts.split(chunk["text"])
    doc_offsets = np.repeat(words.offsets[:-1], list_sizes(chunk["spans"]))
    start_counts, stop_counts = (
        np.bincount(
            doc_offsets + list_values(chunk["spans"], field),
            minlength=len(words.starts) + 1,
        )
        for field in ("start", "stop")
    )
    is_removed = np.cumsum(start_counts - stop_counts)[:-1] > 0
    word_rows = run_ids(words.counts)
    runs = run_offsets(is_removed, word_rows)
    starts = runs[:-1][is_removed[runs[:-1]]]
    stops = runs[1:][is_removed[runs[:-1]]]
    rows = word_rows[starts]
    span_offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))

    byte_starts, byte_stops = _byte_ranges_to_remove(words, starts, stops, rows)
    data, bounds = string_bytes(chunk["text"].fill_null(""))
    data = np.delete(data, concat_ranges(byte_starts, byte_stops - byte_starts))
    remaining = strings_from_bytes(
        data, bounds - sizes_to_offsets(byte_stops - byte_starts)[span_offsets]
    )
    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[rows], stops - words.offsets[rows]], ["start", "stop"]
    )
    return {
        "doc_id": chunk["doc_id"],
        "text": pc.if_else(chunk["text"].is_valid(), remaining, None),
        "n_words": words.counts,
        "n_removed": run_sums(is_removed, words.offsets),
        "removed": to_list_array(spans, span_offsets),
        "document": chunk["document"],
    }


def _byte_ranges_to_remove(
    words: TokenizedTexts, starts: np.ndarray, stops: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's byte range with trailing whitespace, or leading whitespace if it ends a line or the text."""
    starts_text = starts == words.offsets[rows]
    ends_text = stops == words.offsets[rows + 1]
    trim_leading = ~starts_text & (
        ends_text | (words.data[words.stops[stops - 1]] == ord("\n"))
    )
    byte_starts = np.where(trim_leading, words.stops[starts - 1], words.starts[starts])
    byte_stops = np.where(
        trim_leading | ends_text,
        words.stops[stops - 1],
        words.starts.take(stops, mode="clip"),
    )
    # Adjust for the one extra byte per text in the tokenized buffer.
    return byte_starts - rows, byte_stops - rows
