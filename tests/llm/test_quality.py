"""Test text metrics against plain Python and check quality thresholds per language and source."""

import random
import re
from collections import Counter

from starloom.llm.quality import evaluate_quality, compute_text_metrics
from tests.llm.samples import (
    LONG_DOC_WORD_COUNT,
    collect_by_id,
    make_corpus_df,
    make_documents_df,
    generate_text,
    words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def wrap_words_as_tags(text):
    return " ".join(f"<{word}>" for word in words(text))


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(1)
    pieces = ["a ", "a ", "a ", "b ", "😀 ", "#|", "\n", "\r\n", "\t", " "]
    texts = {
        doc_id: "".join(rng.choices(pieces, k=rng.randrange(60)))
        for doc_id in range(400)
    }
    text_at_threshold = (
        f"{generate_text(1, 5)} {generate_text(2, 40)} {generate_text(1, 5)}"
    )
    texts |= {
        400: None,
        401: "",
        402: " \n \n",
        403: text_at_threshold,
        404: f"{generate_text(3, LONG_DOC_WORD_COUNT)}\n{generate_text(3, 600)}",
    }
    actual = collect_by_id(
        compute_text_metrics(make_corpus_df(spark, texts)), *METRIC_COLUMNS
    )
    assert actual == {doc_id: brute_force(text) for doc_id, text in texts.items()}
    assert actual[403][4:] == (10, False)


def test_quality_thresholds_vary_by_source(spark):
    rows = [(doc_id, generate_text(doc_id, 80), "aa", "news") for doc_id in range(150)]
    rows += [
        (doc_id, wrap_words_as_tags(generate_text(doc_id, 80)), "aa", None)
        for doc_id in range(150, 190)
    ]
    edge_case_rows = [
        (200, wrap_words_as_tags(generate_text(200, 80)), "aa", "news"),
        (201, generate_text(201, 80).upper(), "aa", "tiny source"),
        (202, generate_text(202, 80).upper(), None, None),
        (203, generate_text(203, 80), "rare language", "news"),
        (204, generate_text(204, 80) + "\nmenu" * 6, "aa", "news"),
        (205, None, None, "news"),
    ]
    corpus_df = make_documents_df(
        spark, [*rows, *edge_case_rows, rows[0], (None, "no id", "aa", "news")]
    )
    assert collect_by_id(evaluate_quality(corpus_df), "kept", "failed_rules") == {
        **dict.fromkeys([*range(190), 203], (True, [])),
        200: (False, ["mean_word_length", "symbols_per_word"]),
        201: (False, ["capital_share"]),
        202: (False, ["capital_share"]),
        204: (False, ["duplicate_line_share"]),
        205: (False, []),
    }


def test_small_corpus_uses_only_base_rules(spark):
    assert collect_by_id(
        evaluate_quality(
            make_corpus_df(spark, {1: generate_text(1, 20).upper(), 2: "short"})
        ),
        "kept",
    ) == {1: True, 2: False}
    assert evaluate_quality(make_corpus_df(spark, {})).isEmpty()
