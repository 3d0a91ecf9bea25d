"""Queries that run each operator on a full table in a corpus directory, using production parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.errors import DataQualityError
from starloom.llm.corpus import read_table
from starloom.llm.decontamination import detect_contamination
from starloom.llm.expressions import split_words
from starloom.llm.jaccard_join import similarity_classes
from starloom.llm.language_id import identify_languages, train_language_classifier
from starloom.llm.language_model import score_documents, train_class_model
from starloom.llm.licences import scan_licences, train_licence_classifier
from starloom.llm.mixing import mix_sources
from starloom.llm.quality import evaluate_quality
from starloom.llm.substring_dedup import remove_repeated_passages
from starloom.llm.token_counts import count_tokens
from starloom.llm.warc import (
    index_records,
    parse_page_id,
    read_archives,
    write_archives,
)
from starloom.llm.warc_records import INTACT
from starloom.session import create_scratch_folder

TOKENIZER_FILE = "piece_bpe_32k.model"


def licence_scan(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's licence family and the paragraphs that declare it."""
    documents = read_table(spark, corpus, "documents")
    return scan_licences(documents, train_licence_classifier(documents))


def quality_rules(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's quality metrics and whether it meets the thresholds for its language and source."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(read_table(spark, corpus, "documents"))
    return evaluated.select(
        "doc_id", *metric_columns, "base_failed", "kept", "failed_rules"
    )


def source_mixture(spark: SparkSession, corpus: str) -> DataFrame:
    """Return a training order covering all documents, with small sources upweighted and all evenly interleaved."""
    return mix_sources(read_table(spark, corpus, "documents"))


def substring_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, corpus, "documents").select("doc_id", "text")
    )
    remaining_digest = F.sha2(F.array_join(split_words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", remaining_digest.alias("kept_sha256")
    )


def warc_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read them back and return record metadata."""
    folder = f"{create_scratch_folder(spark, 'warc')}/archives"
    write_archives(read_table(spark, corpus, "pages"), folder)
    records = index_records(read_archives(spark, folder))
    if n_corrupt := records.filter(F.col("status") != INTACT).count():
        raise DataQualityError(
            f"{n_corrupt} records in {folder} could not be read back"
        )
    return records.select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def benchmark_contamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Return whether each document contains a benchmark item, and its closest matching item."""
    return detect_contamination(
        read_table(spark, corpus, "documents"), read_table(spark, corpus, "benchmark")
    )


def token_counts(
    spark: SparkSession, corpus: str, model_file: str | Path | None = None
) -> DataFrame:
    """Count tokens per document, defaulting to the 32,000-piece vocabulary in ``TOKENIZER_DIR``."""
    model_file = model_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(read_table(spark, corpus, "documents"), model_file)


def jaccard_join(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's cluster and match count, at a Jaccard threshold of 0.85 on 4-word shingles."""
    return similarity_classes(
        read_table(spark, corpus, "documents"), shingle_words=4, similarity=0.85
    )


def language_model_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document with a class-based model trained on 80% of the corpus, and with a unigram baseline."""
    documents = read_table(spark, corpus, "documents")
    held_out = _in_fold(1, of=5)
    model = train_class_model(documents.filter(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def language_id(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language with a classifier trained on 75% of the corpus."""
    documents = read_table(spark, corpus, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        documents, train_language_classifier(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "familiarity",
        "rejected",
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
