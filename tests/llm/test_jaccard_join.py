"""Tests for the Jaccard similarity join, DivideSkip list merging and connected components against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from starloom.llm import jaccard_join
from starloom.llm.components import connected_components
from starloom.llm.divide_skip import InvertedIndex
from starloom.operators.frames import create_literal_df
from tests.llm.samples import (
    LONG_DOC_WORD_COUNT,
    ascii_lower,
    collect_by_id,
    make_corpus_df,
    replace_words,
    generate_text,
    words,
)


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for left, right in edges:
        min_root, max_root = sorted((roots[left], roots[right]))
        if min_root != max_root:
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def brute_force(texts, size, threshold_pct):
    tokens_by_id = {doc_id: words(ascii_lower(text)) for doc_id, text in texts.items()}
    shingles = {
        doc_id: {
            tuple(tokens[start : start + size])
            for start in range(max(len(tokens) - size + 1, bool(tokens)))
        }
        for doc_id, tokens in tokens_by_id.items()
    }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    roots = find_connected_components(shingles, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return {
        doc_id: (len(shingles[doc_id]), roots[doc_id], degrees[doc_id])
        for doc_id in shingles
    }


def run_jaccard_join(spark, texts, size, threshold_pct):
    classes_df = jaccard_join.similarity_classes(
        make_corpus_df(spark, texts), size, threshold_pct / 100
    )
    return collect_by_id(classes_df, "n_shingles", "component_id", "n_links")


def run_components_only(spark, texts, size, threshold_pct):
    classes_df = jaccard_join.similarity_classes(
        make_corpus_df(spark, texts), size, threshold_pct / 100, count_links=False
    )
    assert "n_links" not in classes_df.columns
    return collect_by_id(classes_df, "n_shingles", "component_id")


def drop_link_counts(classes):
    return {doc_id: row[:2] for doc_id, row in classes.items()}


def test_large_clusters_chains_and_edge_cases_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "DOCUMENTS_PER_BLOCK", 25)
    rng = random.Random(1)
    base_text = generate_text("base", 150)
    long_text = generate_text("long", LONG_DOC_WORD_COUNT)
    texts = {
        i: replace_words(base_text, rng.sample(range(150), i % 4), i % 50)
        for i in range(120)
    }
    texts |= {200 + i: generate_text("copy", 40) for i in range(30)}
    texts |= {
        300 + i: replace_words(generate_text("template", 80), [40], i) for i in range(5)
    }
    texts |= {
        310 + i: replace_words(generate_text("loose template", 40), [20], i)
        for i in range(5)
    }
    texts |= {
        420 - step: " ".join(words(generate_text("chain", 200))[5 * step :][:100])
        for step in range(12)
    }
    texts |= {
        -1: None,
        500: "",
        501: "",
        502: "One Two",
        503: "one\ntwo",
        504: "É",
        505: "é",
        506: "one two one",
    }
    texts |= {
        600: long_text,
        601: replace_words(long_text, range(0, LONG_DOC_WORD_COUNT, 100)),
        602: generate_text("tie", 23),
        603: generate_text("tie", 20),
    }
    actual = run_jaccard_join(spark, texts, 4, 85)
    assert actual == brute_force(texts, 4, 85)
    assert run_components_only(spark, texts, 4, 85) == drop_link_counts(actual)
    assert (actual[603], actual[420][1], actual[304][1:], actual[314][1:]) == (
        (17, 602, 1),
        409,
        (300, 4),
        (314, 0),
    )


def test_dense_overlaps_at_low_threshold_match_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    texts = {
        doc_id: " ".join(rng.choices("abcdefgh", k=rng.randrange(9)))
        for doc_id in range(200)
    }
    assert run_jaccard_join(spark, texts, 2, 40) == brute_force(texts, 2, 40)
    monkeypatch.setattr(jaccard_join, "DOCUMENTS_PER_BLOCK", 3)
    assert run_components_only(spark, texts, 2, 40) == drop_link_counts(
        brute_force(texts, 2, 40)
    )


def test_clusters_many_near_duplicates_with_linear_work(spark, monkeypatch):
    original_search = jaccard_join._search
    search_row_counts = []

    def spy_search(blocks_df, *args):
        search_row_counts.append(blocks_df.count())
        return original_search(blocks_df, *args)

    monkeypatch.setattr(jaccard_join, "DOCUMENTS_PER_BLOCK", 20)
    monkeypatch.setattr(jaccard_join, "_search", spy_search)
    rng = random.Random(5)
    base_text = generate_text("base", 300)
    texts = {
        doc_id: replace_words(base_text, rng.sample(range(300), 2), doc_id)
        for doc_id in range(400)
    }
    assert {root for _, root in run_components_only(spark, texts, 5, 80).values()} == {
        0
    }
    within_block_count, cross_block_count = search_row_counts
    assert (
        within_block_count <= 3 * jaccard_join.SETTLING_DEALS * len(texts)
        and cross_block_count == 0
    )


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "alone"}])
def test_corpus_without_similar_pairs_has_only_singleton_components(spark, texts):
    assert run_jaccard_join(spark, texts, 5, 80) == brute_force(texts, 5, 80)
    assert run_components_only(spark, texts, 5, 80) == drop_link_counts(
        brute_force(texts, 5, 80)
    )


@pytest.mark.parametrize("densities", [(0, 1), (0, 0.15), (0.85, 1.05)])
def test_divide_skip_matches_brute_force(densities):
    rng = np.random.default_rng(3)
    for _ in range(1000):
        membership = rng.random((12, 40)) < rng.uniform(*densities, (12, 1))
        weights, (start, stop) = rng.integers(1, 5, 12), sorted(rng.integers(0, 41, 2))
        threshold, expected_overlaps = (
            rng.integers(1, weights.sum() + 2),
            weights @ membership,
        )
        index = InvertedIndex(*np.nonzero(membership), n_records=40)
        records, overlaps = index.search(
            np.arange(12), weights, threshold, range(start, stop)
        )
        assert records.tolist() == [
            record
            for record in range(start, stop)
            if expected_overlaps[record] >= threshold
        ]
        assert overlaps.tolist() == expected_overlaps[records].tolist()
        first_list_indices = np.where(
            membership.any(axis=0), membership.argmax(axis=0), -1
        )
        assert (
            index.first_having(np.arange(12), np.arange(40)).tolist()
            == first_list_indices.tolist()
        )


def test_connected_components_of_long_path_and_random_edges(spark):
    rng = random.Random(4)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)),
    ]
    expected = {
        node: root
        for node, root in find_connected_components(range(300), edges).items()
        if node != root
    }
    assert (
        collect_by_id(
            connected_components(create_literal_df(spark, edges, "a long, b long")),
            "root",
            key="node",
        )
        == expected
    )
