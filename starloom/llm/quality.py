"""Quality rules whose limits adapt to each language and source, in built-in functions only.

Mergeable quantile sketches give the quartiles of every signal per language and source. A document
fails a rule if it lies far outside them. Unlike a cut at a percentile, that takes nothing from a
source that has no junk.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import select_unique_records
from starloom.llm.expressions import let, split_words
from starloom.llm.words import WHITESPACE
from starloom.operators.frames import add_optimizer_barrier
from starloom.session import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# The floor that holds for every language and source.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# The sketches' quantiles are off by at most one in so many ranks.
SKETCH_ACCURACY = 2000


@dataclass(frozen=True)
class QualityRule:
    """A signal as SQL over the counts of ``measure_texts``.

    ``least_spread`` stands in for the distance between the quartiles where nearly all documents of a
    group have the same value, so that the slightest deviation does not count as far.
    """

    name: str
    signal: str
    least_spread: float
    low_is_bad: bool = False


RULES = (
    QualityRule(
        "mean_word_length", "try_divide(word_chars, n_words)", 0.4, low_is_bad=True
    ),
    QualityRule("symbols_per_word", "try_divide(n_symbols, n_words)", 0.04),
    QualityRule("capital_share", "try_divide(n_capitals, word_chars)", 0.06),
    QualityRule("duplicate_line_share", "try_divide(n_dup_lines, n_lines)", 0.1),
    QualityRule("repeated_word_share", "try_divide(n_repeat_words, n_words)", 0.05),
)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    spreads: float = 3.0,
    min_group_size: int = 30,
) -> DataFrame:
    """Give every document its counts, ``base_failed``, the verdict ``kept`` and the names of its ``failed_rules``.

    A document fails the base if it has under ten words or over a fifth of them lie in repeated
    windows. It fails a rule if the signal is more than ``spreads`` times the distance between the
    quartiles beyond them; a value exactly at the limit passes. See ``adaptive_limits`` for the groups.

    Texts are measured whole. A null or empty one has all counts zero and fails the base. Rows
    without an id are left out, and rows that share one count once.
    """
    measured = materialize(compute_text_metrics(documents))
    limits = materialize(
        compute_adaptive_limits(measured, rules, spreads, min_group_size)
    )
    limits = limits.select(F.struct("lang", "source").alias("group"), "limits")
    broken = [
        F.when(
            ~F.expr(rule.signal).between(
                *(F.col("limits")[rule.name][end] for end in ("low", "high"))
            ),
            rule.name,
        )
        for rule in rules
    ]
    return (
        measured.withColumn("group", F.struct("lang", "source"))
        .join(limits, "group", "left")
        .withColumn(
            "failed_rules", F.array_compact(F.array(*broken)).cast("array<string>")
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("group", "limits")
    )


def compute_text_metrics(documents: DataFrame) -> DataFrame:
    """Per document its language and source, the counts that the rules build on, and ``base_failed``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(
        F.split(text, "\n"),
        lambda line: F.btrim(line, F.lit(WHITESPACE.decode())) != "",
    )
    parts = select_unique_records(documents, "text", "lang", "source").withColumns(
        {"words": split_words(text), "lines": lines}
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    measured = add_optimizer_barrier(parts, ["words", "lines"]).select(
        "doc_id",
        "lang",
        "source",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return measured.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def compute_adaptive_limits(
    measured: DataFrame,
    rules: Sequence[QualityRule],
    spreads: float,
    min_group_size: int,
) -> DataFrame:
    """Per ``lang`` and ``source``, the ``limits`` of every rule, from all documents that pass the base.

    A null language or source is a group like any other. A group with under ``min_group_size`` such
    documents takes the limits of its language, or else of the corpus; failing that it has none.
    """
    usable = ~F.col("base_failed")

    def fences(rule: QualityRule) -> Column:
        quartiles = F.percentile_approx(
            F.when(usable, F.expr(rule.signal)), [0.25, 0.75], SKETCH_ACCURACY
        )
        margin = spreads * F.greatest(
            quartiles[1] - quartiles[0], F.lit(rule.least_spread)
        )
        low = quartiles[0] - margin if rule.low_is_bad else F.lit(float("-inf"))
        return F.struct(low.alias("low"), (quartiles[1] + margin).alias("high")).alias(
            rule.name
        )

    limits = F.when(F.count_if(usable) >= min_group_size, F.struct(*map(fences, rules)))
    levels = materialize(
        measured.rollup("lang", "source").agg(
            F.grouping_id().alias("level"), limits.alias("limits")
        )
    )
    languages = levels.filter("level = 1").selectExpr(
        "lang AS language", "limits AS language_limits"
    )
    corpus_limits = levels.filter("level = 3").select("limits").scalar()
    return (
        levels.filter("level = 0")
        .join(languages, F.col("lang").eqNullSafe(F.col("language")))
        .select(
            "lang",
            "source",
            F.coalesce("limits", "language_limits", corpus_limits).alias("limits"),
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that the text has twice or more."""

    def covered(windows: Column) -> Column:
        numbered = F.arrays_zip(
            windows.alias("window"),
            F.sequence(F.lit(1), F.size(windows)).alias("start"),
        )
        ordered = F.sort_array(
            numbered.cast("array<struct<window: string, start: int>>")
        )
        has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_repeats, let(let(ordered, _find_repeat_starts), _count_covered_words)
        ).otherwise(0)

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    windows = F.transform(
        starts,
        lambda at: F.concat_ws(
            " ", *(words[at + step] for step in range(REPEAT_WINDOW))
        ),
    )
    return F.when(F.size(words) > REPEAT_WINDOW, let(windows, covered)).otherwise(0)


def _find_repeat_starts(ordered: Column) -> Column:
    def equals_a_neighbour(entry: Column, place: Column) -> Column:
        return entry["window"].isin(
            F.get(ordered, place - 1)["window"], F.get(ordered, place + 1)["window"]
        )

    return F.sort_array(F.filter(ordered, equals_a_neighbour)["start"])


def _count_covered_words(starts: Column) -> Column:
    added = F.transform(
        starts,
        lambda start, place: F.least(
            start - F.get(starts, place - 1), F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(added, F.lit(0), lambda total, count: total + count)
