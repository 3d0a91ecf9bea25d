"""Test the pipeline on a synthetic corpus containing a targeted case for each stage."""

import pytest

import corpus_pipeline
from starloom.operators.frames import create_literal_df
from starloom.session import materialize
from tests.llm.samples import (
    LONG_DOC_WORD_COUNT,
    collect_by_id,
    make_documents_df,
    replace_words,
    generate_text,
)

ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 60)
CLEAN_TEXTS = {
    doc_id: generate_text(doc_id, 120, "bb" if doc_id % 2 else "aa")
    for doc_id in range(40)
}
CLEAN_TEXTS |= {
    40: generate_text("long", LONG_DOC_WORD_COUNT),
    42: f"{generate_text(42, 100)}\n{PASSAGE}",
}
DIRTY_TEXTS = {
    50: None,
    52: "",
    54: "1234 5678",
    56: CLEAN_TEXTS[0],
    58: replace_words(CLEAN_TEXTS[2], [60]),
    60: f"{generate_text(60, 96)}\n{PASSAGE}",
    62: PASSAGE,
    64: f"{generate_text(64, 100)} {replace_words(ITEM, [7, 20])}",
}
ROWS = [
    (
        doc_id,
        text,
        None if doc_id == 4 else "bb" if doc_id % 2 else "aa",
        ["web", "web", "books", None][doc_id % 4],
    )
    for doc_id, text in (CLEAN_TEXTS | DIRTY_TEXTS).items()
]
# Documents that each stage is expected to drop or rewrite.
DROPPED_IDS_BY_STAGE = {
    "language_id": [50, 52, 54],
    "near_duplicates": [56, 58],
    "substring_dedup": [62],
    "decontamination": [64],
}
REWRITTEN_TEXTS_BY_STAGE = {"substring_dedup": {60: generate_text(60, 96)}}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_documents_df(spark, ROWS).write.parquet(str(corpus_dir / "documents.parquet"))
    create_literal_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


@pytest.mark.parametrize("name", DROPPED_IDS_BY_STAGE)
def test_filter_stage_changes_only_targeted_documents(spark, folder, name):
    texts = CLEAN_TEXTS | {
        doc_id: DIRTY_TEXTS[doc_id]
        for doc_id in [
            50,
            52,
            *DROPPED_IDS_BY_STAGE[name],
            *REWRITTEN_TEXTS_BY_STAGE.get(name, ()),
        ]
    }
    docs_df = make_documents_df(
        spark,
        [
            *(row for row in ROWS if row[0] in texts),
            ROWS[1],
            (None, CLEAN_TEXTS[3], "bb", "web"),
        ],
    )
    filtered_df = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    )
    expected = {
        doc_id: text
        for doc_id, text in texts.items()
        if doc_id not in DROPPED_IDS_BY_STAGE[name]
    } | REWRITTEN_TEXTS_BY_STAGE.get(name, {})
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_by_id(filtered_df, "text", "n_chars", "n_removed") == {
        doc_id: (text, None if text is None else len(text), "extra")
        for doc_id, text in expected.items()
    }


def test_interleave_sources_assigns_every_document_a_position(spark, folder):
    docs_df = make_documents_df(spark, [*ROWS, ROWS[1], (None, "no id", None, None)])
    stream = collect_by_id(
        corpus_pipeline.interleave_sources(spark, docs_df, folder),
        "doc_id",
        "text",
        "epoch",
        key="position",
    )
    assert sorted(stream) == list(range(len(stream)))
    assert sorted(
        (doc_id, text) for doc_id, text, epoch in stream.values() if epoch == 0
    ) == [row[:2] for row in ROWS]


def test_end_to_end_pipeline_outputs_clean_documents(spark, folder, tmp_path):
    corpus_pipeline.main([folder, str(tmp_path / "stream")], spark)
    output_df = spark.read.parquet(str(tmp_path / "stream"))
    assert (
        collect_by_id(output_df.filter("epoch = 0"), "text")
        == CLEAN_TEXTS | REWRITTEN_TEXTS_BY_STAGE["substring_dedup"]
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, folder, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, materialize(make_documents_df(spark, [])), folder
    ).isEmpty()
