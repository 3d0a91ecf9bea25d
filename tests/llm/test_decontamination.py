"""Tests for contamination detection on synthetic benchmark items, and for alignment against reference Smith-Waterman."""

import random

import numpy as np
import pytest

from starloom.llm.alignment import Sequences, align_locally, compute_score_upper_bounds
from starloom.llm.arrays import sizes_to_offsets
from starloom.llm.decontamination import detect_contamination
from starloom.operators.frames import create_literal_df
from tests.llm.samples import (
    LONG_DOC_WORD_COUNT,
    collect_by_id,
    make_corpus_df,
    replace_words,
    generate_text,
    words,
)

BENCHMARK_ITEMS = {
    item_id: generate_text(f"item{item_id}", 40) for item_id in range(1, 6)
}


def make_benchmark_df(spark, items):
    return create_literal_df(
        spark,
        [(*item, "extra") for item in items],
        "item_id long, text string, doc_id string",
    )


def textbook_score(item, passage):
    row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        prev_row, row = row, [0]
        for column, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[column] + (2 if item_word == passage_word else -1),
                    prev_row[column + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score = max(best_score, *row)
    return best_score


def make_sequences(token_lists):
    sizes = np.array([len(tokens) for tokens in token_lists])
    return Sequences(
        np.array(sum(token_lists, [])), sizes_to_offsets(sizes)[:-1], sizes
    )


def test_alignments_match_reference_smith_waterman():
    rng = random.Random(1)
    items, passages = (
        [rng.choices(range(4), k=rng.randrange(length_limit)) for _ in range(400)]
        for length_limit in (15, 30)
    )

    alignments = align_locally(make_sequences(items), make_sequences(passages))
    for item, passage, score, start, stop in zip(
        items, passages, *alignments, strict=True
    ):
        assert (
            score
            == textbook_score(item, passage)
            == textbook_score(item, passage[start:stop])
        )
        assert not score or textbook_score(item, passage[start + 1 : stop]) < score


def test_alignment_scores_do_not_exceed_upper_bounds():
    rng = random.Random(2)
    items, passages = (
        [rng.choices(range(20), k=rng.randrange(length_limit)) for _ in range(400)]
        for length_limit in (15, 30)
    )
    assert all(
        compute_score_upper_bounds(make_sequences(items), make_sequences(passages))
        >= list(map(textbook_score, items, passages))
    )
    bounds = compute_score_upper_bounds(
        make_sequences([[1, 2, 3]] * 4),
        make_sequences([[9, 1, 2, 9, 3], [3, 9, 9, 9, 1], [], [9]]),
    )
    assert bounds.tolist() == [5, 2, 0, 0]


def test_flags_verbatim_edited_and_partial_copies_but_not_clean_texts(spark):
    padded_text = " ".join(
        f"{word} indeed" if position % 4 == 3 else word
        for position, word in enumerate(words(BENCHMARK_ITEMS[3]))
    )
    texts = {
        1: f"{generate_text(1, 25)} {BENCHMARK_ITEMS[1]} {generate_text(2, 10)}",
        2: "“" + ", ".join(words(BENCHMARK_ITEMS[1].upper())) + "”",
        3: replace_words(BENCHMARK_ITEMS[2], range(3, 40, 4)),
        4: padded_text,
        5: f"{generate_text(5, LONG_DOC_WORD_COUNT)} {replace_words(BENCHMARK_ITEMS[1], [9])} {BENCHMARK_ITEMS[4]}",
        6: " ".join(words(BENCHMARK_ITEMS[4])[10:23]),
        7: " ".join(words(BENCHMARK_ITEMS[4])[10:17]),
    }
    texts |= {8: generate_text(8, 2000), 9: None, 10: "", 11: "too short"}
    leaked_copies = {
        100 + i: replace_words(BENCHMARK_ITEMS[5], range(i % 7, 40, 7), i)
        for i in range(300)
    }
    items = [
        *BENCHMARK_ITEMS.items(),
        (9, BENCHMARK_ITEMS[1]),
        (1, BENCHMARK_ITEMS[1]),
        (10, None),
        (11, "too short"),
        (None, generate_text("nameless", 20)),
    ]

    result_df = detect_contamination(
        make_corpus_df(
            spark, texts | leaked_copies | {12: generate_text("nameless", 20)}
        ),
        make_benchmark_df(spark, items),
    )
    actual = collect_by_id(
        result_df, "contaminated", "n_items", "item_id", "similarity", "start", "stop"
    )
    assert actual[1] == (True, 1, 1, 1.0, 25, 65)
    assert {doc_id: row[:3] for doc_id, row in actual.items()} == {
        **{
            doc_id: (True, 1, item_id)
            for doc_id, item_id in {1: 1, 2: 1, 3: 2, 4: 3, 6: 4, 12: None}.items()
        },
        5: (True, 2, 4),
        **dict.fromkeys(range(7, 12), (False, 0, None)),
        **dict.fromkeys(leaked_copies, (True, 1, 5)),
    }


def test_detects_verbatim_span_made_of_common_ngrams(spark):
    item = words(BENCHMARK_ITEMS[1])

    def make_trigram_snippet(start, seed):
        return f"{generate_text(seed, 2)} {' '.join(item[start : start + 3])} {generate_text((seed, 'after'), 2)}"

    common_ngram_texts = {
        10 + i: " ".join(make_trigram_snippet(start, (i, start)) for start in range(11))
        for i in range(80)
    }
    rare_ngram_texts = {
        100 + start: make_trigram_snippet(start, start) for start in range(15, 35)
    }
    texts = (
        {
            1: f"{generate_text(1, 9)} {' '.join(item[:13])}",
            2: " ".join(item[:6]),
            3: " ".join(item[4:13]),
        }
        | common_ngram_texts
        | rare_ngram_texts
    )
    result_df = detect_contamination(
        make_corpus_df(spark, texts), make_benchmark_df(spark, BENCHMARK_ITEMS.items())
    )
    assert collect_by_id(
        result_df.filter("contaminated"), "item_id", "start", "stop"
    ) == {1: (1, 9, 22)}


def test_detects_thousands_of_edited_near_duplicates_alongside_verbatim_copy(spark):
    # The synthetic page contains the item with every eighth word replaced; each copy replaces three more words.
    page = f"{generate_text(1, 30)} {replace_words(BENCHMARK_ITEMS[1], range(4, 40, 8))} {generate_text(2, 30)}"
    rng = random.Random(1)
    texts = {0: BENCHMARK_ITEMS[1]} | {
        doc_id: replace_words(page, rng.sample(range(100), 3), doc_id)
        for doc_id in range(1, 3001)
    }
    result_df = detect_contamination(
        make_corpus_df(spark, texts | {-1: generate_text(1, 100)}),
        make_benchmark_df(spark, BENCHMARK_ITEMS.items()),
    )
    actual = collect_by_id(result_df.filter("contaminated"), "item_id")
    assert len(actual) == len(texts)
    assert actual == dict.fromkeys(texts, 1)


def test_single_common_seed_detects_copy_regardless_of_insertions(spark):
    item = words(BENCHMARK_ITEMS[1])
    # Synthetic copies that preserve only the item's first trigram, and clean texts that also contain that trigram.
    copies = {
        1: BENCHMARK_ITEMS[1],
        2: replace_words(BENCHMARK_ITEMS[1], range(3, 40, 3)),
        3: f"{item[0]} {item[1]} {' um '.join(item[2:])}",
    }
    common_ngram_texts = {
        10 + i: f"{generate_text(i, 9)} {' '.join(item[:3])} {generate_text(-i, 9)}"
        for i in range(100)
    }
    result_df = detect_contamination(
        make_corpus_df(spark, copies | common_ngram_texts),
        make_benchmark_df(spark, BENCHMARK_ITEMS.items()),
    )
    expected = {
        doc_id: textbook_score(item, words(text)) for doc_id, text in copies.items()
    }
    assert collect_by_id(result_df.filter("contaminated"), "score") == expected


def test_short_item_requires_full_match(spark):
    texts = {
        1: "Tell me: what is the capital of Veloria?",
        2: "Onsk is the capital of a small province.",
    }
    result_df = detect_contamination(
        make_corpus_df(spark, texts),
        make_benchmark_df(spark, [(1, "What is the capital of Veloria?")]),
    )
    assert collect_by_id(result_df, "contaminated") == {1: True, 2: False}


@pytest.mark.parametrize(
    ("texts", "items"), [({}, BENCHMARK_ITEMS), ({1: BENCHMARK_ITEMS[1]}, {})]
)
def test_empty_corpus_or_benchmark_has_no_contamination(spark, texts, items):
    result_df = detect_contamination(
        make_corpus_df(spark, texts), make_benchmark_df(spark, items.items())
    )
    assert collect_by_id(result_df, "contaminated") == dict.fromkeys(texts, False)
