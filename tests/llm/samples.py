"""Builders for small test corpora. All texts and languages are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import WORD_PATTERN
from starloom.operators.frames import create_literal_df

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ra", "tu", "ne", "sa", "vo", "li", "pa", "do", "ri"],
    "bb": [
        "str",
        "ung",
        "sch",
        "ek",
        "zw",
        "orf",
        "üb",
        "ig",
        "halt",
        "en",
        "ck",
        "ast",
    ],
    "cc": ["qué", "eau", "ois", "gn", "ell", "ç", "oux", "ien", "é", "ph", "eur", "ai"],
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "words",
        "lines",
        "score",
        "count",
        "position",
        "epoch",
        "bucket",
        "kept",
        "rejected",
        "component_id",
        "node",
    ),
    *(
        "n_words",
        "n_removed",
        "spans",
        "document",
        "row",
        "group",
        "limits",
        "item_id",
        "tokens",
        "digest",
        "a.b",
    ),
)
LONG_DOC_WORD_COUNT = 40_000


def generate_text(seed: object, n_words: int, language: str = "aa") -> str:
    """Generate seeded random text with twelve words per line."""
    rng = random.Random(f"{seed}{language}")
    tokens = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 12]) for start in range(0, n_words, 12)
    )


def words(text: str | None) -> list[str]:
    """Tokenize text with the same word pattern as the operators."""
    return re.findall(WORD_PATTERN, text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters A-Z."""
    return (text or "").encode().lower().decode()


def replace_words(text: str, positions: Iterable[int], suffix: object = "") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    tokens = words(text)
    for position in positions:
        tokens[position] = f"edit{position}x{suffix}"
    return " ".join(tokens)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a two-partition DataFrame of (id, text, language, source) rows, plus columns with conflicting names."""
    df = create_literal_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(
        {"n_chars": F.length("text").cast("long"), **extra_columns}
    ).coalesce(2)


def make_corpus_df(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    """Build a corpus, adding rows that must not affect results: a null id, a duplicate, and a reused id with empty text."""
    rows = [(doc_id, text, None, None) for doc_id, text in texts.items()]
    for doc_id, text in [(doc_id, text) for doc_id, text in texts.items() if text][:1]:
        rows += [
            (None, text, None, None),
            (doc_id, text, None, None),
            (doc_id, "", None, None),
        ]
    return make_documents_df(spark, rows)


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    """Map each id to its column value, or to a tuple for multiple columns. Assert that ids are unique."""
    rows = df.select(key, *columns).collect()
    values_by_id = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id
