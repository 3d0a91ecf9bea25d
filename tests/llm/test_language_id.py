"""Tests for language identification on held-out texts in three synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.language_id import (
    Subwords,
    identify_languages,
    train_language_classifier,
)
from tests.llm.samples import (
    SYLLABLES,
    LONG_DOC_WORD_COUNT,
    collect_by_id,
    make_corpus_df,
    make_documents_df,
    generate_text,
)

LANGUAGES = list(SYLLABLES)
TRAINING_ROWS = [
    (
        doc_id,
        generate_text(doc_id, 60, LANGUAGES[doc_id % 3]),
        LANGUAGES[doc_id % 3],
        None,
    )
    for doc_id in range(90)
]
TRAINING_ROWS += [
    (90, None, "aa", None),
    (91, "123", "digits", None),
    (92, generate_text(92, 30), None, None),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_classifier(
        make_documents_df(spark, TRAINING_ROWS), max_passages=2000
    )


def test_subwords_are_letter_ngrams_with_boundary_markers():
    subwords = Subwords.of(pa.array(["Ab", "a-B! 12", None, "x abcd"]))
    assert subwords.counts().tolist() == [6, 6, 0, 3 + 12]
    assert np.array_equal(subwords.bag(0), subwords.bag(1))


def test_predicts_language_of_held_out_texts(spark, model):
    texts = {
        doc_id: generate_text(1000 + doc_id, 3 + doc_id % 40, LANGUAGES[doc_id % 3])
        for doc_id in range(300)
    }
    texts[301] = (
        f"{generate_text('start', 200)} {generate_text('rest', LONG_DOC_WORD_COUNT, 'bb').upper()}"
    )
    predictions = collect_by_id(
        identify_languages(make_corpus_df(spark, texts), model), "lang_pred", "rejected"
    )
    assert predictions == {doc_id: (LANGUAGES[doc_id % 3], False) for doc_id in texts}


def test_texts_without_letters_are_undetermined_and_unknown_scripts_rejected(
    spark, model
):
    texts = {1: "12 + 34 = ?!", 2: None, 3: ""}
    texts |= {4: "этот текст написан другими буквами", 5: "这是另一种文字"}
    predictions = collect_by_id(
        identify_languages(make_corpus_df(spark, texts), model),
        "lang_pred",
        "score",
        "rejected",
    )
    assert [predictions[doc_id] for doc_id in (1, 2, 3)] == [("und", 0.0, True)] * 3
    assert all(
        predictions[doc_id][0] in LANGUAGES and predictions[doc_id][2]
        for doc_id in (4, 5)
    )


def test_ambiguous_text_scores_near_half_and_is_rejected(spark):
    ambiguous_rows = [
        (doc_id, generate_text(doc_id, 60), f"dialect{doc_id % 2}", None)
        for doc_id in range(400)
    ]
    model = train_language_classifier(
        make_documents_df(spark, ambiguous_rows), max_passages=3000
    )
    texts = {doc_id: generate_text(-doc_id, 10) for doc_id in range(1, 50)}
    predictions = collect_by_id(
        identify_languages(make_corpus_df(spark, texts), model), "score", "rejected"
    )
    assert all(
        0.5 <= score < 0.65 and rejected for score, rejected in predictions.values()
    )


def test_training_is_independent_of_row_order(spark, model):
    retrained_model = train_language_classifier(
        make_documents_df(spark, TRAINING_ROWS[::-1] * 2), max_passages=2000
    )
    assert (
        np.array_equal(retrained_model.embeddings, model.embeddings)
        and retrained_model.scale == model.scale
    )


def test_model_trained_on_empty_corpus_predicts_undetermined(spark):
    model = train_language_classifier(make_corpus_df(spark, {}))
    assert collect_by_id(
        identify_languages(make_corpus_df(spark, {1: "a"}), model),
        "lang_pred",
        "rejected",
    ) == {1: ("und", True)}
    assert identify_languages(make_corpus_df(spark, {}), model).isEmpty()
