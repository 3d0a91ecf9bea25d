"""Detect licence statements with a trained paragraph classifier, using only built-in Spark functions.

A multinomial logistic regression over sparse word unigrams and bigrams labels each paragraph with a
licence family, ``unknown`` or ``none``. Positive examples are licence statements augmented with word
dropout and corpus paragraphs as context; the unmodified paragraphs are negatives. Held-out examples
calibrate the probabilities and the confidence threshold. Each prediction is then matched against the
family's templates; a statement that fails either check is labelled ``unknown``.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import select_unique_records
from starloom.llm.expressions import (
    nested_literal,
    deterministic_rand,
    deterministic_randint,
    let,
    split_words,
)
from starloom.llm.licence_templates import (
    NO_LICENCE,
    UNKNOWN,
    labelled_statements,
    templates,
)
from starloom.operators.frames import add_optimizer_barrier
from starloom.session import materialize

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
MAX_BACKGROUND_CHARACTERS = 1000
HELD_OUT_SHARE = 0.2
CHANGED_WORD_SHARE = 0.04
REGULARISATION = 1e-4
TEMPERATURES = (0.4, 0.55, 0.7, 0.85, 1.0, 1.25, 1.6, 2.0)

# Target false positive rate on held-out paragraphs with no known family, and a floor for the confidence threshold.
FALSE_FAMILY_RATE = 0.01
MIN_FAMILY_PROBABILITY = 0.5

# A family is confirmed if the paragraph contains this fraction of a template's bigrams. For fragments,
# such as one line of a wrapped notice, the denominator is the fragment's bigram count (at least eight).
MIN_TEMPLATE_MATCH = 0.7
MIN_FRAGMENT_BIGRAMS = 8


@dataclass(frozen=True)
class LicenceClassifier:
    """Linear classifier with one weight per class and licence n-gram. Its size is independent of the corpus."""

    classes: Sequence[str]
    weights: Mapping[str, Sequence[float]]
    intercepts: Sequence[float]
    temperature: float = 1.0
    min_probability: float = MIN_FAMILY_PROBABILITY

    def logits(self, tokens: Column) -> Column:
        """Return per-class logits. Spark map lookups are linear scans, so weights are hashed into small buckets."""
        buckets: list[dict[str, Sequence[float]]] = [
            {} for _ in range(4 * len(self.weights))
        ]
        for ngram, weights in self.weights.items():
            buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = weights
        table = nested_literal(buckets, "array<map<string, array<double>>>")

        def add_weights(acc: Column, weights: Column) -> Column:
            return F.zip_with(acc, weights, lambda total, weight: total + weight)

        ngram_weights = F.transform(
            _ngrams(tokens),
            lambda ngram: table[(F.crc32(ngram) % len(buckets)).cast("int")][ngram],
        )
        return F.aggregate(
            F.array_compact(ngram_weights),
            nested_literal(self.intercepts, "array<double>"),
            add_weights,
        )

    def prediction(self, logits: Column) -> dict[str, Column]:
        """Return the most probable class and its calibrated probability. Ties go to the first class."""
        top_class = F.element_at(
            F.lit(list(self.classes)),
            F.array_position(logits, F.array_max(logits)).cast("int"),
        )
        return {
            "predicted": top_class,
            "probability": _softmax_probability(
                logits, F.array_max(logits), self.temperature
            ),
        }


def train_licence_classifier(
    documents: DataFrame,
    background_paragraphs: int = 2000,
    n_examples: int = 8000,
    paragraph_break: str = "\n",
) -> LicenceClassifier:
    """Train on ``n_examples`` synthetic examples built from up to ``background_paragraphs`` corpus paragraphs.

    The documents do not need labels. If the corpus is empty, only the built-in statements are used.
    """
    spark = documents.sparkSession
    statements = labelled_statements()
    background = _sample_background(
        select_unique_records(documents, "text"), background_paragraphs, paragraph_break
    )
    examples = materialize(
        _make_examples(spark, list(statements.values()), background, n_examples)
    )
    statement_texts = spark.range(1).select(
        F.explode(nested_literal(sum(statements.values(), []), "array<string>")).alias(
            "text"
        )
    )
    ngrams = statement_texts.select(
        F.explode(_ngrams(_tokenize(F.col("text"))))
    ).distinct()
    vocabulary = sorted(ngram for (ngram,) in ngrams.collect())

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    )
    training = vectorizer.transform(
        examples.filter("NOT held_out").withColumn("ngrams", _ngrams(F.col("tokens")))
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=REGULARISATION, standardization=False, maxIter=60
    )
    lr_model = estimator.fit(training)
    weights = lr_model.coefficientMatrix.toArray().T.round(3).tolist()
    model = LicenceClassifier(
        list(statements),
        dict(zip(vocabulary, weights, strict=True)),
        lr_model.interceptVector.toArray().tolist(),
    )
    return _calibrate(model, examples.filter("held_out"))


def find_licence_statements(
    documents: DataFrame, model: LicenceClassifier, paragraph_break: str = "\n"
) -> DataFrame:
    """Classify every paragraph and return those that contain a licence statement.

    Returns ``doc_id``, the zero-based ``paragraph`` index, the ``predicted`` class and its ``probability``,
    the ``template_match`` score, and ``licence`` (the family if confirmed, otherwise ``unknown``).
    """
    paragraphs = select_unique_records(documents, "text").select(
        "doc_id",
        F.posexplode(F.transform(F.split("text", paragraph_break), _tokenize)).alias(
            "paragraph", "tokens"
        ),
    )
    scored = add_optimizer_barrier(
        paragraphs.withColumn("logits", model.logits(F.col("tokens"))), ["logits"]
    )
    is_confirmed = (F.col("probability") >= model.min_probability) & (
        F.col("template_match") >= MIN_TEMPLATE_MATCH
    )
    return (
        scored.filter(
            F.array_max("logits") > F.col("logits")[model.classes.index(NO_LICENCE)]
        )
        .withColumns(model.prediction(F.col("logits")))
        .withColumn(
            "template_match", _template_match_score(F.col("tokens"), F.col("predicted"))
        )
        .withColumn(
            "licence", F.when(is_confirmed, F.col("predicted")).otherwise(UNKNOWN)
        )
        .drop("tokens", "logits")
    )


def scan_licences(
    documents: DataFrame, model: LicenceClassifier, paragraph_break: str = "\n"
) -> DataFrame:
    """Return each document's ``licence``, its ``probability``, all detected ``families`` and their ``statements``.

    ``licence`` is the most probable confirmed family, with ties going to the earliest paragraph. It is
    ``unknown`` if all statements are unconfirmed, and ``none`` if there are no statements, including for
    null and empty texts. Texts are scanned in full. Rows with a null ID are dropped, and the rest are
    deduplicated by ID.
    """
    details = F.struct(
        "paragraph", "licence", "predicted", "probability", "template_match"
    )
    rank_key = F.struct(F.col("licence") != UNKNOWN, "probability", -F.col("paragraph"))
    detections = (
        find_licence_statements(documents, model, paragraph_break)
        .groupBy("doc_id")
        .agg(
            F.max_by(details, rank_key).alias("best"),
            F.sort_array(F.collect_list(details)).alias("statements"),
        )
    )
    statements = F.coalesce("statements", F.array())
    return (
        select_unique_records(documents)
        .join(detections, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("best.licence", F.lit(NO_LICENCE)).alias("licence"),
            "best.probability",
            F.sort_array(F.array_distinct(statements["licence"])).alias("families"),
            statements.alias("statements"),
        )
    )


def _tokenize(text: Column) -> Column:
    return split_words(F.lower(text), TOKEN_PATTERN)


def _bigrams(tokens: Column) -> Column:
    next_tokens = F.slice(tokens, 2, F.size(tokens))
    return F.transform(
        next_tokens, lambda next_token, i: F.concat_ws(" ", tokens[i], next_token)
    )


def _ngrams(tokens: Column) -> Column:
    return let(tokens, lambda words: F.array_distinct(F.concat(words, _bigrams(words))))


def _softmax_probability(
    logits: Column, class_logit: Column, temperature: float
) -> Column:
    return 1 / F.aggregate(
        logits,
        F.lit(0.0),
        lambda acc, logit: acc + F.exp((logit - class_logit) / temperature),
    )


def _template_match_score(tokens: Column, family: Column) -> Column:
    """Return the paragraph's highest bigram overlap with the family's templates, or null if there are no templates."""

    def overlap_ratio(bigrams: Column, template: Column) -> Column:
        denominator = F.least(
            F.size(template), F.greatest(F.size(bigrams), F.lit(MIN_FRAGMENT_BIGRAMS))
        )
        return F.size(F.array_intersect(bigrams, template)) / denominator

    template_texts = nested_literal(templates(), "map<string, array<string>>")[family]
    candidates = F.transform(
        template_texts, lambda text: F.array_distinct(let(_tokenize(text), _bigrams))
    )
    return let(
        _bigrams(tokens),
        lambda bigrams: F.array_max(
            F.transform(candidates, lambda template: overlap_ratio(bigrams, template))
        ),
    )


def _sample_background(texts: DataFrame, limit: int, paragraph_break: str) -> list[str]:
    """Sample one paragraph each from random documents. They are unlabelled, so drop any with licence keywords."""
    paragraph = let(
        F.split("text", paragraph_break),
        lambda parts: parts[deterministic_randint(F.size(parts), "doc_id", "text")],
    )
    sample = (
        texts.filter(deterministic_rand("doc_id") < 1.5 * limit / max(texts.count(), 1))
        .select("doc_id", F.explode(F.array(paragraph)).alias("paragraph"))
        .filter(F.length("paragraph").between(1, MAX_BACKGROUND_CHARACTERS))
        .filter(
            ~F.col("paragraph").rlike(
                r"(?i)licen[cs]|copyright|rights|permission|redistribut|public domain|CC.BY"
            )
        )
        .orderBy(deterministic_rand("doc_id"))
        .limit(limit)
    )
    return [row.paragraph for row in sample.collect()] or [""]


def _make_examples(
    spark: SparkSession,
    statements: Sequence[Sequence[str]],
    background: Sequence[str],
    n_examples: int,
) -> DataFrame:
    """Generate an even mix of background paragraphs, statements with word dropout, and the two concatenated."""

    def random_choice(choices: Column, salt: str) -> Column:
        return let(
            choices,
            lambda values: values[
                deterministic_randint(F.size(values), "id", F.lit(salt))
            ],
        )

    def apply_dropout(word: Column, index: Column) -> Column:
        return F.when(
            deterministic_rand("id", index) < CHANGED_WORD_SHARE, ""
        ).otherwise(word)

    kind = deterministic_randint(3, "id", F.lit("kind"))
    label = F.when(kind == 0, 0).otherwise(
        deterministic_randint(len(statements), "id", F.lit("label"))
    )
    statement = _tokenize(
        random_choice(
            nested_literal(statements, "array<array<string>>")[label], "statement"
        )
    )
    context = _tokenize(
        random_choice(nested_literal(background, "array<string>"), "background")
    )
    parts = F.array(
        F.when(kind < 2, context),
        F.when(kind > 0, F.transform(statement, apply_dropout)),
    )
    return spark.range(n_examples, numPartitions=1).select(
        label.alias("label"),
        F.flatten(F.array_compact(parts)).alias("tokens"),
        (deterministic_rand("id", F.lit("held out")) < HELD_OUT_SHARE).alias(
            "held_out"
        ),
    )


def _calibrate(model: LicenceClassifier, held_out: DataFrame) -> LicenceClassifier:
    """Select the temperature that minimises log loss, then the threshold for the target false positive rate."""
    scored = materialize(
        held_out.select("label", model.logits(F.col("tokens")).alias("logits"))
    )
    logits = F.col("logits")
    negative_classes = (NO_LICENCE, UNKNOWN)
    log_likelihoods = (
        F.sum(F.log(_softmax_probability(logits, logits[F.col("label")], temperature)))
        for temperature in TEMPERATURES
    )
    model = replace(
        model,
        temperature=max(
            zip(scored.agg(*log_likelihoods).first(), TEMPERATURES, strict=True)
        )[1],
    )

    false_positive_score = F.when(
        F.col("predicted").isin(*negative_classes), 0.0
    ).otherwise(F.col("probability"))
    negatives = scored.filter(
        F.col("label").isin(*map(model.classes.index, negative_classes))
    ).withColumns(model.prediction(logits))
    threshold = negatives.agg(
        F.greatest(
            F.percentile(false_positive_score, 1 - FALSE_FAMILY_RATE),
            F.lit(MIN_FAMILY_PROBABILITY),
        )
    )
    return replace(model, min_probability=threshold.first()[0])
