"""Perplexity scoring with a class-based bigram language model (Brown et al., 1992).

``P(word | previous word) = P(class | previous class) * P(word | class)``. Transitions use Witten-Bell
smoothing. Emissions use additive smoothing (0.5) and reserve one unseen word per class.

Word counts are stored in a vocabulary table that grows with the corpus, so it is accessed by join.
The exchange algorithm clusters *units*: each word seen at least ``MIN_UNIT_COUNT`` times is its own
unit, with no cap on their number, and rarer words are grouped by suffix. Tasks hold a hash of each
unit, so they can look up the class of any word, including unseen words, without a join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import to_list_array, sizes_to_offsets, find_indices, run_sums
from starloom.llm.bigrams import build_contexts
from starloom.llm.corpus import Columns, select_unique_records, map_chunks
from starloom.llm.word_classes import BOUNDARY, run_exchange_clustering
from starloom.llm.words import TokenizedTexts
from starloom.session import materialize

SMOOTHING_COUNT = 0.5
SUFFIX_LENGTH = 3
MIN_UNIT_COUNT = 20

# Counts for the most frequent words (up to a maximum length) are sent to every task to keep hot keys out of the join.
COMMON_WORDS = 1 << 17
MAX_COMMON_WORD_BYTES = 64


@dataclass(frozen=True)
class WordRanking:
    """Sorted 64-bit word ``hashes`` and their frequency ``ranks``."""

    hashes: np.ndarray
    ranks: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the rank of each word hash, or ``len(self)`` for unknown hashes."""
        indices = find_indices(self.hashes, hashes)
        ranks = np.full(len(hashes), len(self))
        ranks[indices >= 0] = self.ranks[indices[indices >= 0]]
        return ranks


@dataclass(frozen=True)
class UnitVocabulary:
    """Maps words to unit IDs, assigned in order: the boundary, frequent words, suffixes, and one fallback unit."""

    words: WordRanking
    endings: WordRanking

    def __len__(self) -> int:
        return len(self.words) + len(self.endings) + 2

    def of(self, words: pa.Array, hashes: np.ndarray | None = None) -> np.ndarray:
        """Return the unit ID of each word, computing ``hashes`` if not provided."""
        ranks = self.words.of(
            TokenizedTexts.split(words).hashes() if hashes is None else hashes
        )
        rare_indices = np.flatnonzero(ranks == len(self.words))
        suffixes = pc.utf8_slice_codeunits(words.take(rare_indices), -SUFFIX_LENGTH)
        ranks[rare_indices] += self.endings.of(TokenizedTexts.split(suffixes).hashes())
        return 1 + ranks


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model.

    ``vocabulary`` holds every training ``word`` and its ``count``; ``common`` holds the most frequent ones.
    ``classes`` maps units to classes, ``class_bigrams`` holds the transition counts, and ``class_sizes``
    holds the number of distinct tokens per class.
    """

    vocabulary: DataFrame
    common: pa.Table
    units: UnitVocabulary
    classes: np.ndarray
    class_bigrams: np.ndarray
    class_sizes: np.ndarray

    @property
    def n_tokens(self) -> int:
        """Total number of training tokens, including one end-of-text token per text."""
        return int(self.class_bigrams.sum())

    def transitions(self) -> np.ndarray:
        """Return the transition matrix ``P(class | previous class)``, with one row per previous class."""
        unigram_counts = self.class_bigrams.sum(axis=0) + SMOOTHING_COUNT
        n_successors = np.maximum(
            np.count_nonzero(self.class_bigrams, axis=1, keepdims=True), 1
        )
        smoothed = (
            self.class_bigrams + n_successors * unigram_counts / unigram_counts.sum()
        )
        return smoothed / smoothed.sum(axis=1, keepdims=True)

    def emission_totals(self) -> np.ndarray:
        """Return the per-class denominators that normalise smoothed word counts to ``P(word | class)``."""
        return self.class_bigrams.sum(axis=0) + SMOOTHING_COUNT * (self.class_sizes + 1)


def train_class_model(
    documents: DataFrame, n_classes: int = 48, max_steps: int = 12
) -> ClassModel:
    """Count words and bigrams over the full texts and cluster the units into ``n_classes`` classes.

    Tokens are the ASCII-lowercased words plus one end-of-text token per text; a null text has only
    that token. An empty corpus produces a model that still gives every text a finite score.
    """
    if n_classes < 2:
        raise ValueError(
            "The end of a text has a class of its own, so two classes are the fewest"
        )
    texts = select_unique_records(documents, "text")
    vocabulary = materialize(
        _sum_counts(map_chunks(texts, _count_words, "word string, count long"))
    )
    common = _most_frequent(
        vocabulary.filter(F.octet_length("word") <= MAX_COMMON_WORD_BYTES), COMMON_WORDS
    )
    suffix_counts = _sum_counts(
        vocabulary.withColumn("word", F.right("word", F.lit(SUFFIX_LENGTH)))
    )
    units = UnitVocabulary(_rank_words(vocabulary), _rank_words(suffix_counts))

    n_tokens = vocabulary.agg(F.sum("count")).first()[0] or 0
    contexts = build_contexts(
        texts, partial(_encode_unit_stream, units=units), len(units), n_tokens
    )
    classes, class_bigrams = run_exchange_clustering(
        contexts, len(units), n_classes, max_steps
    )
    class_sizes = np.zeros(n_classes, np.int64)
    class_sizes[BOUNDARY] = class_bigrams.any()
    word_classes = map_chunks(
        vocabulary,
        lambda chunk: {"class": classes[units.of(chunk["word"])]},
        "class int",
        "word",
    )
    for class_id, size in word_classes.groupBy("class").count().collect():
        class_sizes[class_id] = size
    return ClassModel(vocabulary, common, units, classes, class_bigrams, class_sizes)


def score_documents(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Compute the log probability and perplexity of each document's full text.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (log10
    probability), per-token ``perplexity``, and ``base_score`` (log10 probability under a unigram
    baseline with additive smoothing of 0.5).

    A null or empty text is scored as a single end-of-text token. Rows with a null ID are dropped,
    and the rest are deduplicated by ID.
    """
    hashes = TokenizedTexts.split(model.common["word"].combine_chunks()).hashes()
    score_chunk = partial(
        _score_without_rare_words,
        common=model.common.append_column("hash", pa.array(hashes)).sort_by("hash"),
        units=model.units,
        classes=model.classes,
        class_terms=np.log10(model.transitions() / model.emission_totals()),
        n_ends=int(model.class_bigrams[:, BOUNDARY].sum()),
    )
    schema = "doc_id long, n_tokens long, n_known long, word_terms double, class_terms double, rare array<string>"
    partial_scores = materialize(
        map_chunks(select_unique_records(documents, "text"), score_chunk, schema)
    )
    corrections = (
        partial_scores.select("doc_id", F.explode("rare").alias("word"))
        .join(model.vocabulary, "word")
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_found"),
            F.sum(F.log10(F.col("count") / SMOOTHING_COUNT + 1)).alias("gain"),
        )
    )
    word_terms = F.col("word_terms") + F.zeroifnull("gain")
    unigram_total = float(
        model.n_tokens + SMOOTHING_COUNT * (model.class_sizes.sum() + 1)
    )
    scored = partial_scores.join(corrections, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("n_found")).alias("n_known"),
        (word_terms - F.col("n_tokens") * F.log10(F.lit(unigram_total))).alias(
            "base_score"
        ),
        (word_terms + F.col("class_terms")).alias("score"),
    )
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(counts.drop("count").columns).agg(
        F.sum("count").alias("count")
    )


def _most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    return counts.orderBy(F.desc("count"), "word").limit(limit).toArrow()


def _rank_words(counts: DataFrame) -> WordRanking:
    """Rank by frequency all words that occur at least ``MIN_UNIT_COUNT`` times."""
    ranked = counts.filter(F.col("count") >= MIN_UNIT_COUNT).orderBy(
        F.desc("count"), "word"
    )
    hashed = map_chunks(
        ranked,
        lambda chunk: {"hash": TokenizedTexts.split(chunk["word"]).hashes()},
        "hash long",
        "word",
    )
    hashes = hashed.toArrow()["hash"].to_numpy()
    order = np.argsort(hashes)
    return WordRanking(hashes[order], order.astype(np.int32))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words, their hashes, each token's index into them, and the per-text offsets."""
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    return *words.distinct_with_hashes(), words.offsets


def _count_words(chunk: pa.RecordBatch) -> Columns:
    distinct, _, indices, _ = _tokenize(chunk["text"])
    return {"word": distinct, "count": np.bincount(indices)}


def _encode_unit_stream(texts: pa.Array, units: UnitVocabulary) -> np.ndarray:
    distinct, hashes, indices, offsets = _tokenize(texts)
    return np.insert(units.of(distinct, hashes)[indices], offsets, BOUNDARY)


def _lookup_common_counts(
    words: pa.Array, hashes: np.ndarray, common: pa.Table
) -> np.ndarray:
    """Look up word counts in ``common`` by hash, returning zero on a miss or hash collision."""
    indices = find_indices(common["hash"].to_numpy(), hashes)
    matches = common.take(pa.array(indices, mask=indices < 0))
    return (
        pc.if_else(pc.equal(matches["word"], words), matches["count"], 0)
        .fill_null(0)
        .to_numpy()
    )


def _score_without_rare_words(
    chunk: pa.RecordBatch,
    common: pa.Table,
    units: UnitVocabulary,
    classes: np.ndarray,
    class_terms: np.ndarray,
    n_ends: int,
) -> Columns:
    """Compute partial scores, treating words not in ``common`` as unseen and returning them for a later join."""
    distinct, hashes, indices, offsets = _tokenize(chunk["text"])
    counts = _lookup_common_counts(distinct, hashes, common)
    class_ids = np.insert(
        classes[units.of(distinct, hashes)][indices], offsets, BOUNDARY
    )
    is_rare = (counts == 0)[indices]
    n_rare = run_sums(is_rare, offsets)
    return {
        "doc_id": chunk["doc_id"],
        "n_tokens": np.diff(offsets) + 1,
        "n_known": np.diff(offsets) - n_rare + (n_ends > 0),
        "word_terms": run_sums(np.log10(counts + SMOOTHING_COUNT)[indices], offsets)
        + np.log10(n_ends + SMOOTHING_COUNT),
        "class_terms": run_sums(
            class_terms[class_ids[:-1], class_ids[1:]],
            offsets + np.arange(len(offsets)),
        ),
        "rare": to_list_array(
            distinct.take(indices[is_rare]), sizes_to_offsets(n_rare)
        ),
    }
