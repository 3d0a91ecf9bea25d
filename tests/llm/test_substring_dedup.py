"""Test substring deduplication against a brute-force index of all word windows."""

import random
import re

import pytest

from starloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.samples import (
    LONG_DOC_WORD_COUNT,
    collect_by_id,
    make_corpus_df,
    generate_text,
    words,
)


def brute_force(texts, window):
    first_seen, results = {}, {}
    for doc_id in sorted(texts):
        tokens, removed_positions = words(texts[doc_id]), set()
        for start in range(len(tokens) - window + 1):
            if (
                first_seen.setdefault(tuple(tokens[start : start + window]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        results[doc_id] = (
            len(tokens),
            len(removed_positions),
            [word for i, word in enumerate(tokens) if i not in removed_positions],
        )
    return results


def run_substring_dedup(spark, texts, window):
    results = collect_by_id(
        remove_repeated_passages(make_corpus_df(spark, texts), window),
        "n_words",
        "n_removed",
        "text",
    )
    return {
        doc_id: (n_words, n_removed, words(text))
        for doc_id, (n_words, n_removed, text) in results.items()
    }


def test_repeated_boilerplate_and_edge_cases_match_brute_force(spark):
    boilerplate = generate_text("boilerplate", 30)
    long_text = generate_text("long", LONG_DOC_WORD_COUNT)
    texts = {
        doc_id: f"{generate_text(doc_id, doc_id % 20)} {boilerplate}\t{generate_text(-doc_id, 15)}"
        for doc_id in range(60, 0, -1)
    }
    texts |= {
        -5: None,
        100: "",
        101: " \n",
        102: "too short",
        103: "too short",
        104: "again " * 50,
    }
    texts |= {
        105: "again " * 13,
        106: long_text,
        107: long_text[1000:],
        108: long_text.upper(),
        2**62: long_text[:500],
    }
    assert run_substring_dedup(spark, texts, 13) == brute_force(texts, 13)


@pytest.mark.parametrize("window", [1, 7])
def test_small_vocabulary_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    texts = {
        doc_id: " ".join(rng.choices("abé", [6, 3, 1], k=rng.randrange(30)))
        for doc_id in range(150)
    }
    assert run_substring_dedup(spark, texts, window) == brute_force(texts, window)


def test_preserves_whitespace_in_remaining_text(spark):
    texts = {
        1: " a  b\nc ",
        2: "x a b c\ny",
        3: "a b c  z\n",
        4: "w\na b c v",
        5: "a b c",
        6: None,
    }
    assert collect_by_id(
        remove_repeated_passages(make_corpus_df(spark, texts), 3), "text", "removed"
    ) == {
        1: (" a  b\nc ", []),
        2: ("x\ny", [(1, 4)]),
        3: ("z\n", [(0, 3)]),
        4: ("w\nv", [(1, 4)]),
        5: ("", [(0, 3)]),
        6: (None, []),
    }


@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_corpus_without_words_is_unchanged(spark, texts):
    assert run_substring_dedup(spark, texts, 13) == brute_force(texts, 13)


def test_deduplicates_boilerplate_windows_without_join(spark, capsys):
    texts = dict.fromkeys(range(200), generate_text("boilerplate", 30))
    deduped_df = remove_repeated_passages(make_corpus_df(spark, texts))
    deduped_df.explain()
    assert not re.search(r"Join \[undecided", capsys.readouterr().out)
    assert [
        row.doc_id for row in deduped_df.filter("n_removed < n_words").collect()
    ] == [0]
