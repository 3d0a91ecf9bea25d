"""Test the class-based language model against plain Python formulas and on held-out text from a synthetic grammar."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import language_model
from starloom.llm.bigrams import build_contexts, select_neighbours, read_contexts
from starloom.llm.language_model import score_documents, train_class_model
from starloom.llm.word_classes import compute_exchange_gains, log_likelihood
from starloom.llm.words import TokenizedTexts
from tests.llm.samples import (
    LONG_DOC_WORD_COUNT,
    ascii_lower,
    collect_by_id,
    make_corpus_df,
    generate_text,
    words,
)

# Each clause consists of one word from each class, in order.
WORD_CLASSES = [
    ["the", "a", "some", "this"],
    ["cat", "dog", "owl", "fox", "eel"],
    ["runs", "sleeps", "eats", "hides"],
]
END_TOKEN = None


def generate_sentence(seed, n_clauses=12):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(word_class) for _ in range(n_clauses) for word_class in WORD_CLASSES
    )


TRAINING_TEXTS = {
    doc_id: f"{generate_sentence(doc_id)} {generate_text(doc_id % 30, 2)}"
    for doc_id in range(80)
} | {80: None, 81: "É É"}


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_model, "COMMON_WORDS", 20)
        return train_class_model(make_corpus_df(spark, TRAINING_TEXTS), n_classes=5)


def test_exchange_gain_equals_log_likelihood_delta():
    rng = np.random.default_rng(1)
    stream = np.pad(rng.integers(0, 9, 400), 1)
    classes = np.array([0, 1, 2, 3, 1, 2, 3, 1, 2])
    bigrams = np.zeros((9, 9))
    np.add.at(bigrams, (stream[:-1], stream[1:]), 1)

    def count_class_bigrams(assignment):
        return np.eye(4)[assignment].T @ bigrams @ np.eye(4)[assignment]

    counts = count_class_bigrams(classes)
    for word in range(9):
        other_memberships = np.eye(4)[classes] * (np.arange(9) != word)[:, None]
        profile = (
            bigrams[word] @ other_memberships,
            bigrams[:, word] @ other_memberships,
            bigrams[word, word],
        )
        expected = [
            log_likelihood(
                count_class_bigrams(np.where(np.arange(9) == word, target, classes))
            )
            for target in range(4)
        ]
        assert compute_exchange_gains(counts, classes[word], *profile) + log_likelihood(
            counts
        ) == pytest.approx(expected)


def test_batched_exchange_gains_match_per_word_gains():
    rng = np.random.default_rng(2)
    counts = rng.integers(20, 90, (4, 4))
    current_classes = rng.integers(0, 4, 30)
    profiles = current_classes, *rng.integers(0, 3, (2, 30, 4)), rng.integers(0, 3, 30)
    per_word_gains = [
        compute_exchange_gains(counts, *profile)
        for profile in zip(*profiles, strict=True)
    ]
    assert compute_exchange_gains(counts, *profiles) == pytest.approx(
        np.array(per_word_gains)
    )


def test_clustering_recovers_word_classes(model):
    assigned_classes = [
        set(model.classes[model.units.of(pa.array(word_class))])
        for word_class in WORD_CLASSES
    ]
    assert [len(classes) for classes in assigned_classes] == [1, 1, 1] and len(
        set.union(*assigned_classes)
    ) == 3


def test_large_vocabulary_with_shared_suffix_is_clustered_by_context(spark):
    nouns, verbs = (
        [f"{prefix}{i}ing" for i in range(2000)] for prefix in ("noun", "verb")
    )
    texts = {
        shift: " ".join(
            f"the {noun} will {verb}"
            for noun, verb in zip(nouns, verbs[shift:] + verbs[:shift], strict=True)
        )
        for shift in range(language_model.MIN_UNIT_COUNT)
    }
    model = train_class_model(make_corpus_df(spark, texts))
    noun_units, verb_units = (
        model.units.of(pa.array(word_class)) for word_class in (nouns, verbs)
    )
    assert len({*noun_units, *verb_units}) == 4000
    assert set(model.classes[noun_units]).isdisjoint(model.classes[verb_units])


def test_probabilities_sum_to_one(model):
    vocabulary = model.vocabulary.toArrow()
    classes = model.classes[model.units.of(vocabulary["word"].combine_chunks())]
    mass = np.bincount(classes, vocabulary["count"].to_numpy() + 0.5, 5) + 0.5
    mass[0] += len(TRAINING_TEXTS) + 0.5
    assert model.transitions() @ (mass / model.emission_totals()) == pytest.approx(
        np.ones(5)
    )


def test_scores_match_formulas_and_favour_grammatical_text(spark, model):
    def tokenize(text):
        return [*words(ascii_lower(text)), END_TOKEN]

    texts = {
        1: generate_sentence("new").upper(),
        2: " ".join(words(generate_sentence("new"))[::-1]),
        3: TRAINING_TEXTS[3],
        4: None,
        5: "",
    }
    texts |= {
        6: "never seen É é",
        7: generate_sentence("long", LONG_DOC_WORD_COUNT // 3),
    }
    counts = Counter(
        token for text in TRAINING_TEXTS.values() for token in tokenize(text)
    )
    distinct_words = sorted(
        {*counts, *(token for text in texts.values() for token in tokenize(text))}
        - {END_TOKEN}
    )
    class_by_token = dict(
        zip(
            distinct_words,
            model.classes[model.units.of(pa.array(distinct_words))].tolist(),
            strict=True,
        )
    ) | {END_TOKEN: 0}
    transition_counts = Counter(
        pair
        for text in TRAINING_TEXTS.values()
        for pair in pairwise([0, *map(class_by_token.get, tokenize(text))])
    )
    class_sizes = Counter(map(class_by_token.get, counts))
    class_totals = Counter(map(class_by_token.get, counts.elements()))
    successor_counts = Counter(prev_class for prev_class, _ in transition_counts)
    n = counts.total()

    def compute_probability(prev_token, token):
        prev_class = class_by_token[prev_token]
        token_class = class_by_token[token]
        weight = max(successor_counts[prev_class], 1)
        transition = (
            transition_counts[prev_class, token_class]
            + weight * (class_totals[token_class] + 0.5) / (n + 2.5)
        ) / (class_totals[prev_class] + weight)
        return (
            transition
            * (counts[token] + 0.5)
            / (class_totals[token_class] + 0.5 * (class_sizes[token_class] + 1))
        )

    actual = collect_by_id(
        score_documents(make_corpus_df(spark, texts), model),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    assert actual.keys() == texts.keys()
    for doc_id, tokens in zip(texts, map(tokenize, texts.values()), strict=True):
        base_score = sum(
            math.log10((counts[token] + 0.5) / (n + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        score = sum(
            math.log10(compute_probability(*bigram))
            for bigram in pairwise([END_TOKEN, *tokens])
        )
        assert actual[doc_id] == pytest.approx(
            (len(tokens), sum(token in counts for token in tokens), base_score, score)
        )
    assert actual[1][3] > actual[1][2] + 10 > actual[2][3] + 20


def test_model_trained_on_empty_corpus_returns_finite_scores(spark):
    model = train_class_model(make_corpus_df(spark, {}))
    (row,) = score_documents(make_corpus_df(spark, {1: "two words"}), model).collect()
    assert (model.n_tokens, row.n_tokens, row.n_known, row.base_score) == pytest.approx(
        (0, 3, 0, 0)
    )
    assert -math.inf < row.score < 0
    assert score_documents(make_corpus_df(spark, {}), model).isEmpty()


@pytest.mark.parametrize("side", ["after", "before"])
def test_each_context_side_lists_every_bigram_once(spark, side):
    stream, n_words = [0, 1, 1, 2, 1, 2, 3, 1, 4], 5
    texts_df = spark.range(1, numPartitions=1).selectExpr("'any' AS text")
    contexts = build_contexts(
        texts_df, lambda _: np.array(stream), n_words, len(stream)
    )
    (batch,) = select_neighbours(contexts, side).toArrow().combine_chunks().to_batches()
    row_indices, neighbours, counts = read_contexts(batch)
    word_ids = batch["word"].to_numpy()[row_indices]
    pairs = (
        zip(word_ids, neighbours, strict=True)
        if side == "after"
        else zip(neighbours - n_words, word_ids, strict=True)
    )
    assert sorted(zip(pairs, counts, strict=True)) == sorted(
        Counter(pairwise(stream)).items()
    )


@pytest.mark.parametrize("n_words", [400, 2**30])
def test_contexts_use_five_bytes_per_entry_and_preserve_large_counts(spark, n_words):
    max_word_id = n_words - 1
    stream = [*range(300), *[1] * 255, *[2] * 256, *[3] * 257, *[max_word_id] * 70_000]
    texts_df = spark.range(2, numPartitions=2).selectExpr("'any' AS text")
    contexts = build_contexts(
        texts_df, lambda _: np.array(stream), n_words, 2 * len(stream)
    )
    (batch,) = (
        select_neighbours(contexts, "after").toArrow().combine_chunks().to_batches()
    )
    row_indices, neighbours, counts = read_contexts(batch)
    word_ids = batch["word"].to_numpy()
    expected = Counter(2 * list(pairwise(stream)))
    assert (
        dict(
            zip(
                zip(word_ids[row_indices], neighbours, strict=True), counts, strict=True
            )
        )
        == expected
    )
    assert sum(
        len(packed)
        for name in ("neighbours", "counts")
        for packed in batch[name].to_pylist()
    ) == 5 * len(row_indices)
    assert batch["twice"].to_pylist() == [expected[word, word] for word in word_ids]


@pytest.mark.parametrize(
    "text", [None, "a b a", "a ab a", "one-long-word two-long-word one-long-word"]
)
def test_hash_collisions_do_not_merge_distinct_words(monkeypatch, text):
    def compute_colliding_hashes(self):
        return np.where(self.stops - self.starts > 8, 0, self.data[self.starts]).astype(
            np.int64
        )

    monkeypatch.setattr(TokenizedTexts, "hashes", compute_colliding_hashes)
    tokenized = TokenizedTexts.split(pa.array([text], pa.string()))
    distinct, hashes, indices = tokenized.distinct_with_hashes()
    assert distinct.take(indices).to_pylist() == (text or "").split()
    assert hashes[indices].tolist() == tokenized.hashes().tolist()
