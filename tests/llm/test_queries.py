"""Test the built-in corpus queries on the sample tables, using reference SQL where possible and labels otherwise."""

import zlib

import duckdb
import pyarrow as pa
import pytest

from starloom.llm import crosscheck, queries
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def database(sample_archive):
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark", "labels"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_archive}/{table}.parquet'"
        )
    ids = [
        str(doc_id)
        for (doc_id,) in connection.sql("SELECT doc_id FROM documents").fetchall()
    ]
    connection.register(
        "checksums",
        pa.table(
            {"id": ids, "checksum": [zlib.crc32(doc_id.encode()) for doc_id in ids]}
        ),
    )
    connection.execute(
        "CREATE MACRO crc32(value) AS (SELECT checksum FROM checksums WHERE id = value)"
    )
    return connection


@pytest.fixture
def run(spark, sample_archive, database):
    """Return a function that runs a query, checks it against any reference SQL, and registers its output as ``result``."""

    def run_query(query, statement=None):
        result = query(spark, sample_archive).toArrow()
        expected = database.sql(
            statement or "SELECT doc_id FROM documents"
        ).to_arrow_table()
        assert_same_rows(result.select(expected.column_names), expected)
        database.register("result", result)
        return lambda sql: database.sql(sql).fetchall()[0]

    return run_query


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.substring_dedup, crosscheck.REMOVED_PASSAGES_SQL),
        (queries.jaccard_join, crosscheck.SIMILARITY_CLASSES_SQL),
        (queries.warc_round_trip, crosscheck.ARCHIVED_PAGES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(run, query, statement):
    run(query, statement)


def test_quality_counts_match_sql_and_predictions_match_labels(run):
    fetch_one = run(queries.quality_rules, crosscheck.QUALITY_COUNTS_SQL)
    assert (
        fetch_one(
            "SELECT avg((kept = (quality = 1))::int) FROM result JOIN labels USING (doc_id)"
        )[0]
        > 0.93
    )


def test_unigram_scores_match_sql_and_class_model_scores_higher_on_held_out_texts(run):
    fetch_one = run(queries.language_model_scores, crosscheck.UNIGRAM_SCORES_SQL)
    assert (
        fetch_one(
            "SELECT sum(score - base_score) / sum(n_tokens) FROM result WHERE held_out"
        )[0]
        > 0.2
    )


def test_language_id_is_accurate_on_held_out_texts(run):
    fetch_one = run(
        queries.language_id,
        "SELECT doc_id, crc32(doc_id::varchar) % 4 = 2 AS held_out FROM documents",
    )
    assert (
        fetch_one(
            "SELECT avg((lang = lang_pred)::int) FROM result JOIN documents USING (doc_id) WHERE held_out"
        )[0]
        > 0.97
    )


def test_detects_licences_only_in_documents_with_licence_statements(run):
    has_licence_expr = "regexp_matches(text, 'Licen[sc]e|All rights reserved')"
    select_clause = (
        f"SELECT bool_and((licence NOT IN ('none', 'unknown')) = {has_licence_expr})"
    )
    assert run(queries.licence_scan)(
        f"{select_clause} FROM result JOIN documents USING (doc_id)"
    ) == (True,)


def test_only_documents_containing_benchmark_items_are_contaminated(run):
    contains_item_expr = (
        "EXISTS (FROM benchmark WHERE contains(documents.text, benchmark.text))"
    )
    run(
        queries.benchmark_contamination,
        f"SELECT doc_id, {contains_item_expr} AS contaminated FROM documents",
    )


def test_every_document_has_tokens_and_appears_in_mixture(run):
    assert run(queries.token_counts)(
        "SELECT bool_and(n_tokens >= n_pretokens AND n_tokens > 0) FROM result"
    ) == (True,)
    run(lambda spark, corpus: queries.source_mixture(spark, corpus).filter("epoch = 0"))
