"""Language identification from averaged embeddings of hashed subwords (Joulin et al., 2017).

The model is trained with stochastic gradient descent on a bounded sample of short passages, which
also helps it classify short texts. Passages from held-out documents calibrate two rejection criteria:
low prediction confidence, and low familiarity (the fraction of a text's subwords seen in training).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import sizes_to_offsets, concat_ranges, run_sums
from starloom.llm.corpus import Columns, select_unique_records, map_chunks
from starloom.llm.expressions import (
    deterministic_rand,
    deterministic_randint,
    split_words,
)
from starloom.llm.words import TokenizedTexts, code_points

UNDETERMINED = "und"
MAX_SUBWORD_LENGTH = 4
BUCKET_BITS = 18
SUBWORD_BUCKETS = 1 << BUCKET_BITS
# Knuth's multiplicative hash constant: a prime close to 2 ** 32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(2654435761)
EMBEDDING_DIM = 16
EPOCHS = 4
LEARNING_RATE = 0.5

MAX_LANGUAGES = 1000
MAX_PASSAGES_PER_DOCUMENT = 32
PASSAGE_WORDS = (1, 2, 4, 8, 16, 24)
MAX_PASSAGE_CHARACTERS = 200
CALIBRATION_SHARE = 0.15

# Fraction of calibration passages allowed below the familiarity threshold. The threshold is capped at 0.5.
FALSE_REJECTION_RATE = 0.005
MAX_FAMILIARITY_LIMIT = 0.5


@dataclass(frozen=True)
class Subwords:
    """Character n-gram hash buckets for each distinct word in a batch, with the texts encoded as word indices."""

    buckets: np.ndarray
    bucket_offsets: np.ndarray
    words: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Subwords:
        """Extract hashed subwords after lowercasing each word, removing non-letters and adding boundary markers."""
        words = TokenizedTexts.split(texts)
        vocabulary, indices = words.distinct()
        characters, offsets = code_points(pc.utf8_lower(vocabulary))
        is_letter = np.strings.isalpha(characters.view("<U1"))
        offsets = sizes_to_offsets(is_letter)[offsets]
        # Zeros mark word boundaries. An n-gram is valid if it has no boundary marker in its interior.
        padded = np.insert(characters[is_letter], offsets, 0)
        hashes, is_valid, buckets = (
            padded,
            (padded != 0) | (np.roll(padded, -1) != 0),
            [],
        )
        for length in range(2, MAX_SUBWORD_LENGTH + 1):
            last_chars = np.roll(padded, 1 - length)
            hashes = (hashes * HASH_MULTIPLIER + last_chars + 1) * HASH_MULTIPLIER
            buckets.append(
                np.where(is_valid, hashes >> (32 - BUCKET_BITS), SUBWORD_BUCKETS)
            )
            is_valid = is_valid & (last_chars != 0)
        counts = sum(
            (bucket_ids < SUBWORD_BUCKETS).view(np.uint8) for bucket_ids in buckets
        )
        buckets = np.column_stack(buckets).ravel()
        bucket_offsets = sizes_to_offsets(counts)[offsets + np.arange(len(offsets))]
        return cls(
            buckets[buckets < SUBWORD_BUCKETS].astype(np.intp),
            bucket_offsets,
            indices,
            words.offsets,
        )

    def counts(self) -> np.ndarray:
        """Return each text's subword count, which is zero exactly when the text has no letters."""
        return run_sums(np.diff(self.bucket_offsets)[self.words], self.word_offsets)

    def averages(self, table: np.ndarray) -> np.ndarray:
        """Return the mean subword vector of each text, given a lookup ``table`` with one row per bucket."""
        word_sums = (
            run_sums(column[self.buckets], self.bucket_offsets) for column in table.T
        )
        text_sums = [
            run_sums(column[self.words], self.word_offsets) for column in word_sums
        ]
        return np.column_stack(text_sums) / np.maximum(self.counts(), 1)[:, None]

    def bag(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one text's distinct subword buckets and their relative frequencies."""
        words = self.words[
            self.word_offsets[text_index] : self.word_offsets[text_index + 1]
        ]
        starts = self.bucket_offsets[words]
        text_buckets = self.buckets[
            concat_ranges(starts, self.bucket_offsets[words + 1] - starts)
        ]
        buckets, counts = np.unique(text_buckets, return_counts=True)
        return buckets, (counts / max(len(text_buckets), 1)).astype(np.float32)


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained language identification model.

    Mean pooling discards the amount of evidence (the subword count ``n``), so logits are scaled by
    ``scale * n ** power``.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    seen: np.ndarray
    scale: float = 1.0
    power: float = 0.0
    min_familiarity: float = 0.0

    def logits(self, subwords: Subwords) -> np.ndarray:
        """Return uncalibrated scores with one row per text and one column per language."""
        return subwords.averages(self.embeddings) @ self.output

    def familiarity(self, subwords: Subwords) -> np.ndarray:
        """Return the fraction of each text's subwords that were seen in training."""
        return subwords.averages(self.seen[:, None])[:, 0]


def train_language_classifier(
    documents: DataFrame, max_passages: int = 24_000, seed: int = 0
) -> LanguageClassifier:
    """Train a classifier on the ``text`` and ``lang`` columns of ``documents``.

    Samples at most ``max_passages`` passages of up to 200 characters from random positions in the texts,
    balanced across languages as far as the data allows. Rows with a null language or no letters are
    ignored. A model with no training data predicts ``und`` for every text.
    """
    sample = _sample_passages(
        select_unique_records(documents, "text", "lang"), max_passages, seed
    )
    languages = pc.unique(sample["lang"]).sort()
    labels = pc.index_in(sample["lang"], languages).to_numpy()
    is_holdout = sample["calibrates"].to_numpy()
    is_holdout = is_holdout & np.isin(labels, labels[~is_holdout])
    passages = sample["passage"].combine_chunks()

    train_subwords = Subwords.of(passages.filter(~is_holdout))
    embeddings, output = _train_sgd(
        train_subwords, labels[~is_holdout], max(len(languages), 1), seed
    )
    seen = np.bincount(train_subwords.buckets, minlength=SUBWORD_BUCKETS) > 0
    model = LanguageClassifier(tuple(languages.to_pylist()), embeddings, output, seen)
    return _calibrate(
        model, Subwords.of(passages.filter(is_holdout)), labels[is_holdout]
    )


def identify_languages(
    documents: DataFrame, model: LanguageClassifier, min_score: float = 0.65
) -> DataFrame:
    """Predict each document's language using only its full text.

    Returns ``doc_id``, the most probable language ``lang_pred`` (ties broken alphabetically), its
    calibrated probability ``score``, the ``familiarity`` of the text's subwords, and ``rejected``,
    which is true if the score is below ``min_score`` or familiarity is below the model's threshold.

    A text that is null or has no letters is labelled ``und`` with score 0 and rejected. Rows with a
    null id are dropped, and the rest are deduplicated by id.
    """

    def predict(chunk: pa.RecordBatch) -> Columns:
        subwords = Subwords.of(chunk["text"])
        counts = subwords.counts()
        familiarity = model.familiarity(subwords)
        probabilities = _softmax(
            model.logits(subwords) * model.scale * counts[:, None] ** model.power
        )
        is_determined = (counts > 0) & bool(model.languages)
        scores = np.where(is_determined, probabilities.max(axis=1), 0.0)
        predicted_labels = np.where(
            is_determined, probabilities.argmax(axis=1), len(model.languages)
        )
        return {
            "doc_id": chunk["doc_id"],
            "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(
                predicted_labels
            ),
            "score": scores,
            "familiarity": familiarity,
            "rejected": ~is_determined
            | (scores < min_score)
            | (familiarity < model.min_familiarity),
        }

    schema = "doc_id long, lang_pred string, score double, familiarity double, rejected boolean"
    return map_chunks(select_unique_records(documents, "text"), predict, schema)


def _sample_passages(documents: DataFrame, max_passages: int, seed: int) -> pa.Table:
    labelled = documents.filter(F.col("lang").isNotNull())
    lang_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"A model tells at most {MAX_LANGUAGES} languages apart")
    rates = [
        min(max_passages / len(lang_counts) / count, float(MAX_PASSAGES_PER_DOCUMENT))
        for _, count in lang_counts
    ]
    lang_rates = F.map_from_arrays(
        F.lit([lang for lang, _ in lang_counts]), F.lit(rates)
    ).cast("map<string, double>")
    n_passages = F.floor(
        lang_rates[F.col("lang")] + deterministic_rand("doc_id", F.lit(seed))
    )

    def sample_passage(passage_id):
        hash_keys = ("doc_id", passage_id, F.lit(seed))
        length = F.lit(list(PASSAGE_WORDS))[
            deterministic_randint(len(PASSAGE_WORDS), *hash_keys, F.lit("length"))
        ]
        start = deterministic_randint(
            F.greatest(F.size("words") - length + 1, F.lit(1)),
            *hash_keys,
            F.lit("start"),
        )
        return F.substring(
            F.array_join(F.slice("words", start + 1, length), " "),
            1,
            MAX_PASSAGE_CHARACTERS,
        )

    return (
        labelled.filter(n_passages > 0)
        .withColumn("words", split_words("text"))
        .select(
            "doc_id",
            "lang",
            F.explode(
                F.transform(F.sequence(F.lit(1), n_passages), sample_passage)
            ).alias("passage"),
        )
        .filter(F.col("passage").rlike(r"\p{L}"))
        .withColumn(
            "calibrates",
            deterministic_rand("doc_id", F.lit(seed), F.lit("calibration"))
            < CALIBRATION_SHARE,
        )
        .orderBy(deterministic_rand("doc_id", "passage"), "doc_id", "passage")
        .limit(max_passages)
        .toArrow()
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _train_sgd(
    subwords: Subwords, labels: np.ndarray, n_languages: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise softmax cross-entropy with per-passage SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((SUBWORD_BUCKETS, EMBEDDING_DIM), np.float32)
    output = rng.normal(size=(EMBEDDING_DIM, n_languages)).astype(np.float32)
    bags = [subwords.bag(text_index) for text_index in range(len(labels))]
    order = np.concatenate([rng.permutation(len(labels)) for _ in range(EPOCHS)])
    for text_index, lr in zip(
        order, np.linspace(LEARNING_RATE, 0, len(order), dtype=np.float32), strict=True
    ):
        buckets, frequencies = bags[text_index]
        vectors = embeddings[buckets]
        mean = frequencies @ vectors
        error = _softmax(mean @ output)
        error[labels[text_index]] -= 1
        embeddings[buckets] = vectors - np.outer(frequencies, lr * (output @ error))
        output -= np.outer(mean, lr * error)
    # Only the output layer's column space affects the logits. With few languages, projecting shrinks the embeddings.
    basis, output = np.linalg.qr(output)
    return np.asfortranarray(embeddings @ basis), output


def _calibrate(
    model: LanguageClassifier, subwords: Subwords, labels: np.ndarray
) -> LanguageClassifier:
    """Grid-search logit scaling to maximise held-out likelihood and set the familiarity threshold to a low quantile."""
    if not len(labels):
        return model
    logits = model.logits(subwords)
    counts = subwords.counts()[:, None]

    def log_likelihood(scaling: tuple[float, float]) -> float:
        scale, power = scaling
        return np.log(
            _softmax(logits * scale * counts**power)[np.arange(len(labels)), labels]
            + 1 / len(labels)
        ).sum()

    scale, power = max(
        product(np.geomspace(0.05, 2, 17), np.linspace(0, 0.6, 7)), key=log_likelihood
    )
    min_familiarity = min(
        np.quantile(model.familiarity(subwords), FALSE_REJECTION_RATE),
        MAX_FAMILIARITY_LIMIT,
    )
    return replace(
        model,
        scale=float(scale),
        power=float(power),
        min_familiarity=float(min_familiarity),
    )
