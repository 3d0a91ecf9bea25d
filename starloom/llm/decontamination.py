"""Detect verbatim, edited or reworded benchmark items in training documents using seed-and-extend alignment.

A seed is a short n-gram of a benchmark item. Document passages are joined to items on seeds, and the
candidates are verified with word-level Smith-Waterman alignment. Frequent seeds are not filtered out,
since a widespread leak makes its own seeds frequent. Each document's result is therefore independent
of the rest of the corpus.

Most candidates share only a common phrase with their item. An upper bound on the score, computed in
one pass over their words, prunes them before alignment without introducing false negatives.
"""

from __future__ import annotations

import string
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.alignment import (
    GAP_PENALTY,
    MATCH_SCORE,
    Sequences,
    align_locally,
    compute_score_upper_bounds,
)
from starloom.llm.arrays import (
    to_list_array,
    list_sizes,
    list_values,
    sizes_to_offsets,
    run_ids,
    run_offsets,
)
from starloom.llm.corpus import Columns, select_unique_records, map_chunks
from starloom.llm.words import WHITESPACE, TokenizedTexts
from starloom.session import materialize

SEPARATORS = WHITESPACE + string.punctuation.encode()
OTHER_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]"

# Tasks prefilter with a bitmap of seed hashes (at most 32 MB). The join removes any false positives.
FILTER_BITS_PER_SEED = 256
MAX_FILTER_BITS = 1 << 28

# Approximate words per alignment batch. Passages are batched because a text may match any number of items.
BATCH_WORDS = 1 << 18


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    seed_words: int = 3,
    min_similarity: float = 0.5,
    min_run: int = 13,
    min_words: int = 8,
) -> DataFrame:
    """Flag each document that contains a copy of a ``benchmark`` item (``item_id``, ``text``).

    Word comparison ignores case and punctuation. An alignment scores +2 per matching word and -1 per
    substitution, insertion or deletion. It is a match if it reaches ``min_similarity`` times the item's
    self-alignment score, or the score of ``min_run`` matching words. Below the score of ``min_words``
    matching words the whole item must match, since part of a short item is just a common phrase.
    Every match that preserves ``seed_words`` consecutive words of its item is found.

    Returns ``doc_id``, ``contaminated`` and the number of matched items ``n_items``, plus the best match's
    ``item_id`` (smallest on ties), ``similarity``, ``score``, and zero-based word offsets ``start`` and ``stop``.

    Texts are not truncated. Documents and items that are null or shorter than a seed never match.
    Items with identical words are deduplicated, keeping the smallest id (null if none has one).
    Documents with a null id are dropped, and the rest are deduplicated by id.
    """
    if not 1 <= seed_words <= min_run:
        raise ValueError("A seed needs at least one word, and no more than a run")
    texts = select_unique_records(documents, "text")
    max_score = F.size("words") * MATCH_SCORE
    score_threshold = F.greatest(
        F.ceil(F.round(max_score * min_similarity, 9)), F.lit(min_words * MATCH_SCORE)
    )
    min_score = F.least(max_score, score_threshold, F.lit(min_run * MATCH_SCORE))
    items = materialize(
        _prepare_benchmark_items(benchmark, seed_words).withColumn(
            "min_score", min_score
        )
    )
    passages = _find_candidate_passages(texts, items, seed_words).join(items, "item")
    passages_by_doc = passages.groupBy("doc_id").agg(
        F.collect_list(
            F.struct("item", "item_id", "words", "min_score", "first", "last")
        ).alias("passages")
    )
    schema = "doc_id long, item long, item_id long, similarity double, score long, start long, stop long"
    matches = map_chunks(texts.join(passages_by_doc, "doc_id"), _align_passages, schema)

    match_cols = ("item_id", "similarity", "score", "start", "stop")
    sort_key = F.struct(-F.col("similarity"), "item_id", "item", "start", "stop")
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.size(F.collect_set("item")).alias("n_items"),
        F.min_by(F.struct(*match_cols), sort_key).alias("closest"),
    )
    return (
        texts.select("doc_id")
        .join(matches_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "zeroifnull(n_items) AS n_items",
            "closest.*",
        )
    )


def _split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.split(
        pc.replace_substring_regex(pc.utf8_lower(texts), OTHER_SEPARATORS, " "),
        SEPARATORS,
    )


def _prepare_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Return deduplicated benchmark items with hashed ``words`` and ``seeds``, keyed by ``item``."""

    def hash_items(chunk: pa.RecordBatch) -> Columns:
        words = _split_normalized_words(chunk["text"])
        starts, rows = words.windows(seed_words)
        return {
            "item_id": chunk["item_id"],
            "words": to_list_array(words.hashes(), words.offsets),
            "seeds": to_list_array(
                words.ngram_hashes(starts, seed_words),
                np.searchsorted(rows, range(len(chunk) + 1)),
            ),
        }

    texts = benchmark.selectExpr("CAST(item_id AS long)", "CAST(text AS string)")
    items = map_chunks(
        texts, hash_items, "item_id long, words array<long>, seeds array<long>"
    )
    distinct_items = items.groupBy("words", "seeds").agg(
        F.min("item_id").alias("item_id")
    )
    return distinct_items.withColumn("item", F.xxhash64("words"))


def _find_candidate_passages(
    texts: DataFrame, items: DataFrame, seed_words: int
) -> DataFrame:
    """Group nearby seed hits into passages, with the ``first`` and ``last`` word offset where the item may start."""
    seeds = items.select(
        "item",
        F.size("words").alias("n_words"),
        F.posexplode("seeds").alias("offset", "seed"),
    )
    find_hits = partial(
        _find_seeds, seed_words=seed_words, bitmap=_build_seed_bitmap(seeds)
    )
    hits = materialize(
        map_chunks(texts, find_hits, "doc_id long, position int, seed long")
    )
    item_start = F.col("position") - F.col("offset")
    return (
        hits.join(seeds, "seed")
        .groupBy("doc_id", "item", F.floor(item_start / F.col("n_words")))
        .agg(F.min(item_start).alias("first"), F.max(item_start).alias("last"))
    )


def _build_seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """Build a bitmap of 64-bit blocks, setting the bit indexed by the low bits of each seed hash."""
    n_bits = min(
        1 << max(FILTER_BITS_PER_SEED * seeds.count(), 32).bit_length(), MAX_FILTER_BITS
    )
    nonzero_blocks = (
        seeds.selectExpr(
            f"shiftright(seed & {n_bits - 1}, 6) AS block",
            "shiftleft(1L, int(seed & 63)) AS bits",
        )
        .groupBy("block")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[nonzero_blocks["block"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return bitmap


def _probe_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes whose bit is set in the bitmap."""
    return np.flatnonzero(
        bitmap[(hashes >> 6) & (len(bitmap) - 1)] >> (hashes & 63) & 1
    )


def _find_seeds(chunk: pa.RecordBatch, seed_words: int, bitmap: np.ndarray) -> Columns:
    words = _split_normalized_words(chunk["text"])
    starts, rows = words.windows(seed_words)
    hashes = words.ngram_hashes(starts, seed_words)
    hits = _probe_bitmap(bitmap, hashes)
    rows = rows[hits]
    return {
        "doc_id": chunk["doc_id"].take(rows),
        "position": starts[hits] - words.offsets[rows],
        "seed": hashes[hits],
    }


def _align_passages(chunk: pa.RecordBatch) -> Columns:
    """Align candidate passages and return those that reach their item's ``min_score``.

    Each passage is first extended by the maximum number of insertions a match can contain.
    """
    words = _split_normalized_words(chunk["text"])
    passages = pc.list_flatten(chunk["passages"])
    rows = run_ids(list_sizes(chunk["passages"]))
    sizes = list_sizes(passages.field("words"))
    min_scores = passages.field("min_score").to_numpy()
    max_insertions = (MATCH_SCORE * sizes - min_scores) // GAP_PENALTY
    starts = np.maximum(passages.field("first").to_numpy() - max_insertions, 0)
    stops = np.minimum(
        passages.field("last").to_numpy() + sizes + max_insertions, words.counts[rows]
    )
    items = Sequences(
        list_values(passages.field("words")), sizes_to_offsets(sizes)[:-1], sizes
    )
    windows = Sequences(words.hashes(), words.offsets[rows] + starts, stops - starts)

    alignments = np.zeros((3, len(rows)), np.int64)
    for start, stop in pairwise(
        run_offsets(np.cumsum(sizes + windows.sizes) // BATCH_WORDS)
    ):
        batch = np.arange(start, stop)
        batch = batch[
            compute_score_upper_bounds(items.take(batch), windows.take(batch))
            >= min_scores[batch]
        ]
        alignments[:, batch] = align_locally(items.take(batch), windows.take(batch))
    match_indices = np.flatnonzero(alignments[0] >= min_scores)
    scores, match_starts, match_stops = alignments[:, match_indices]
    return {
        "doc_id": chunk["doc_id"].take(rows[match_indices]),
        "item": passages.field("item").take(match_indices),
        "item_id": passages.field("item_id").take(match_indices),
        "similarity": scores / (MATCH_SCORE * sizes[match_indices]),
        "score": scores,
        "start": starts[match_indices] + match_starts,
        "stop": starts[match_indices] + match_stops,
    }
