"""Test licence detection on wording not seen in training. All names and notices are fictional."""

import re

import pytest

from starloom.llm.licences import scan_licences, train_licence_classifier
from tests.llm.samples import (
    LONG_DOC_WORD_COUNT,
    collect_by_id,
    make_corpus_df,
    generate_text,
)

LICENCE_STATEMENTS = {
    "Our tools ship under the Apache License (version 2.0), see the file NOTICE.": "Apache",
    "YOU MAY USE THIS UNDER THE TERMS OF THE MIT LICENSE": "MIT",
    "permission is hereby granted, free of charge, to any person obtaining": "MIT",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Covered by the GNU General Public License, either version 2 or any newer one.": "GPL",
    "The library comes under the GNU Lesser General Public License 2.1.": "LGPL",
    "Server code: the GNU Affero General Public License applies.": "AGPL",
    "Subject to the Mozilla Public License as it stands.": "MPL",
    "Photo by A. Nobody, licensed CC BY 4.0": "CC-BY",
    "Text is available under CC BY-SA 3.0; more terms may apply.": "CC-BY-SA",
    "Shared under CC BY-NC 4.0 by its authors.": "CC-BY-NC",
    "The figures are dedicated to the public domain.": "public-domain",
    "Copyright 2031 Example Ltd. All Rights Reserved.": "proprietary",
    "Licensed under the Frobnicator Community License.": "unknown",
    "Distributed under the terms of the Eclipse Public License.": "unknown",
    "The public library has reserved a room for the general meeting.": "none",
    "Ich fahre mit dem Zug.": "none",
}


@pytest.fixture(scope="module")
def model(spark):
    background_texts = {doc_id: generate_text(doc_id, 50) for doc_id in range(200)} | {
        200: None,
        201: "All rights reserved.",
    }
    return train_licence_classifier(make_corpus_df(spark, background_texts))


def test_classifies_unseen_statements_without_false_positives(spark, model):
    texts = {
        doc_id: f"{generate_text(doc_id, 24)}\n{line}\n{generate_text(-doc_id, 9)}"
        for doc_id, line in enumerate(LICENCE_STATEMENTS)
    }
    actual = collect_by_id(
        scan_licences(make_corpus_df(spark, texts), model), "licence"
    )
    assert {
        line: actual[doc_id] for doc_id, line in enumerate(LICENCE_STATEMENTS)
    } == LICENCE_STATEMENTS


def test_scans_all_paragraphs_and_finds_no_licence_in_edge_cases(spark, model):
    texts = {
        1: "Licensed under a custom license.\nReleased under the MIT License.\n\nReleased under the MIT License.",
        2: generate_text(2, LONG_DOC_WORD_COUNT)
        + " All rights reserved. "
        + generate_text(3, 8),
        3: generate_text(3, 3000).replace("\n", " "),
        4: None,
        5: "",
    }
    scanned_df = scan_licences(make_corpus_df(spark, texts), model)
    assert collect_by_id(scanned_df, "licence", "families", "statements.paragraph") == {
        1: ("MIT", ["MIT", "unknown"], [0, 1, 3]),
        2: ("proprietary", ["proprietary"], [LONG_DOC_WORD_COUNT // 12]),
        **dict.fromkeys([3, 4, 5], ("none", [], [])),
    }


def test_handles_empty_corpus_and_plan_has_no_python_operators(spark, capsys):
    empty_df = make_corpus_df(spark, {})
    model = train_licence_classifier(empty_df, n_examples=1000)
    assert scan_licences(empty_df, model).isEmpty()
    scan_licences(make_corpus_df(spark, {1: "text"}), model).explain()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", capsys.readouterr().out)
