"""Five-stage pipeline that turns raw documents into an ordered training stream.

Each stage takes the session, the previous stage's output and the corpus directory. All stages
except the last preserve their input columns, whatever any extra columns are named. Every stage
drops rows with a null id, deduplicates by id (keeping the row with the greatest text value),
processes texts without truncation, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import deduplicate_by_key, read_table
from starloom.llm.decontamination import detect_contamination
from starloom.llm.jaccard_join import similarity_classes
from starloom.llm.language_id import identify_languages, train_language_classifier
from starloom.llm.mixing import mix_sources
from starloom.llm.substring_dedup import remove_repeated_passages
from starloom.session import build_session, materialize, materialized, configure_session


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' labels and drop the documents it rejects.

    Null and empty texts are rejected. Unlabeled documents are classified like any other; if no
    document has a label, all are dropped.
    """
    docs = _deduplicate_documents(spark, docs)
    return _exclude_documents(
        docs,
        identify_languages(docs, train_language_classifier(docs)).filter("rejected"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates.

    Documents match at 80% Jaccard similarity over 5-word shingles. Texts with no words are always kept.
    """
    docs = _deduplicate_documents(spark, docs)
    return _exclude_documents(
        docs,
        similarity_classes(docs, count_links=False).filter("doc_id != component_id"),
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words that occur in an earlier document, and update ``n_chars``.

    Documents with every word removed are dropped. Those with none removed, including null and
    empty texts, are unchanged.
    """
    deduped_df = remove_repeated_passages(_deduplicate_documents(spark, docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(
        F.col("document")["n_chars"]
    )
    updated_columns = {"text": F.col("text"), "n_chars": n_chars}
    return deduped_df.select(
        *(
            updated_columns.get(name, F.col("document")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Texts with no words are kept."""
    docs = _deduplicate_documents(spark, docs)
    return _exclude_documents(
        docs,
        detect_contamination(docs, read_table(spark, corpus_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def interleave_sources(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Return one row per ``position`` in the training stream, with the document's columns and ``epoch``.

    Every document appears at least once, small sources are upsampled, and null counts as its own source.
    Input columns named ``position`` or ``epoch`` are replaced.
    """
    docs = _deduplicate_documents(spark, docs).drop("position", "epoch")
    return mix_sources(docs).select("position", "epoch", "doc_id").join(docs, "doc_id")


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_copies),
    ("source_mixing", interleave_sources),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``corpus_dir``.

    Each stage's output is materialized as Parquet in shared scratch storage until the next stage completes.
    """
    docs = read_table(spark, corpus_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in upstream_stages:
            with stack.pop_all():
                docs = stack.enter_context(materialized(stage(spark, docs, corpus_dir)))
        return materialize(final_stage(spark, docs, corpus_dir))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline from the command line and write the stream as Parquet sorted by position."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the training stream")
    args = parser.parse_args(argv)
    run(spark or build_session(), args.corpus).orderBy("position").write.parquet(
        args.output
    )


def _deduplicate_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    configure_session(spark)
    return deduplicate_by_key(
        docs,
        "doc_id",
        [name for name in ("text", "lang", "source") if name in docs.columns],
    )


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop the documents listed in ``excluded_df`` with an anti join.

    The ids are materialized first so that Spark knows their size and, if they are small enough,
    broadcasts them instead of shuffling the texts.
    """
    excluded_ids = materialize(excluded_df.select("doc_id"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


if __name__ == "__main__":
    main()
