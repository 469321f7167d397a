"""Detect licenses with a paragraph classifier and confirm its predictions by template matching.

A multinomial logistic regression over unigrams and bigrams assigns each paragraph to a license
family or an unknown class. It is trained on the families' templates, augmented with word dropout
and corpus context, and on a bounded sample of corpus paragraphs. The odds of the unknown class are
calibrated on a holdout set. The weights are fitted with Spark ML, and the scan is a single SQL
expression per document, with no shuffle.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_union,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    exp,
    explode,
    flatten,
    floor,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from feedworks.llm.corpus import sample_by_hash, text_or_empty
from feedworks.llm.expressions import (
    HashBuckets,
    nested_literal,
    let,
    word_ngrams,
    words,
)
from feedworks.llm.license_templates import (
    LICENSE_FAMILIES,
    HARD_NEGATIVES,
    LicenseFamily,
)
from feedworks.runtime import materialize

# Split on newlines that follow a sentence end or precede a blank line; others are just line wraps.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\s{0,2}\n)|(?=[ \t\r]*+\n))\s*+"
_UNKNOWN_CLASS = 0
_EXAMPLES_PER_FAMILY = 300
_WORD_DROPOUT_RATE = 0.1
_MIN_WORDS_FOR_DROPOUT = 14
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class _RegressionParams:
    """Per-class n-gram weights, which are sent to every task, and intercepts.

    Only template n-grams have weights, so the model size is independent of the corpus.
    """

    weights: HashBuckets
    intercepts: list[float]

    def with_column(
        self,
        df: DataFrame,
        name: str,
        body: Callable[[Callable[[Column], Column]], Column],
    ) -> DataFrame:
        """Add ``body(logits)`` as a column; ``logits(tokens)`` returns a paragraph's class scores."""

        def compute_logits(
            get_bucket: Callable[[Column], Column], tokens: Column
        ) -> Column:
            def add_weights(total: Column, ngram: Column) -> Column:
                entries = coalesce(get_bucket(F.hash(ngram)), array())
                return aggregate(
                    entries,
                    total,
                    lambda acc, entry: _add_gram_weight(acc, entry, ngram),
                )

            return aggregate(
                _extract_features(tokens),
                nested_literal(self.intercepts, "array<double>"),
                add_weights,
            )

        return self.weights.with_column(
            df, name, lambda get_bucket: body(partial(compute_logits, get_bucket))
        )


@dataclass(frozen=True)
class LicenseModel:
    """A fitted license classifier.

    Class 0 is unknown, followed by ``families`` in order. ``calibration`` holds the Platt scaling
    slope and intercept.
    """

    families: Mapping[str, LicenseFamily]
    regression: _RegressionParams
    calibration: tuple[float, float]


def fit_license_model(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    max_background_docs: int = 1_500,
) -> LicenseModel:
    """Train and calibrate a classifier for the given license families.

    One paragraph from each of up to ``max_background_docs`` documents serves as a negative example.
    Paragraphs that match a template are excluded from this background sample, which may be empty.
    """
    examples = materialize(
        _build_training_examples(docs, families, max_background_docs).coalesce(1)
    )
    featurized = examples.withColumn("grams", _extract_features(col("tokens")))
    vectorizer = CountVectorizer(inputCol="grams", outputCol="features").fit(
        featurized.where("is_template")
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False
    )
    lr_model = estimator.setMaxIter(60).fit(
        vectorizer.transform(featurized.where("NOT is_aside"))
    )

    ngram_weights = zip(
        vectorizer.vocabulary, lr_model.coefficientMatrix.toArray().T.round(4).tolist()
    )
    weights = docs.sparkSession.range(1).select(
        explode(
            nested_literal(dict(ngram_weights), "map<string, array<double>>")
        ).alias("gram", "weights")
    )
    lookup_table = HashBuckets.of(
        weights, F.hash("gram"), struct("*"), 8 * len(vectorizer.vocabulary)
    )
    regression = _RegressionParams(
        lookup_table, lr_model.interceptVector.toArray().tolist()
    )

    margins = regression.with_column(
        examples.where("is_aside"),
        "margin",
        lambda logits: let(logits(col("tokens")), _log_odds_margin),
    ).select("margin", (col("label") != _UNKNOWN_CLASS).cast("int").alias("label"))
    assembler = VectorAssembler(inputCols=["margin"], outputCol="features")
    calibrator = LogisticRegression(regParam=1e-4).fit(
        assembler.transform(materialize(margins))
    )
    return LicenseModel(
        families, regression, (float(calibrator.coefficients[0]), calibrator.intercept)
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_match: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` column of detected licenses, replacing any existing one.

    The column has one entry per paragraph whose calibrated probability of being a known license is
    at least ``min_probability``. Each entry holds the ``paragraph`` index, the most likely ``family``
    (the first on a tie) and that ``probability``. ``match`` is the highest fraction of bigrams from
    any one of the family's templates found in the paragraph, and the prediction is ``confirmed``
    when it reaches ``min_match``.

    Every paragraph is classified, regardless of text length. Null and empty texts have no licenses.
    All rows are preserved, regardless of id. Empty input produces empty output.
    """
    slope, intercept = model.calibration
    family_names = nested_literal(list(model.families), "array<string>")
    templates = _template_bigrams(docs, model.families)

    def predict(index: Column, tokens: Column, logits: Column) -> Column:
        probability = 1 / (1 + exp(-(slope * _log_odds_margin(logits) + intercept)))
        family_logits = F.slice(logits, 2, len(model.families))
        best_family = array_position(family_logits, array_max(family_logits)).cast(
            "int"
        )

        def build_prediction(overlap: Column) -> Column:
            return struct(
                index.alias("paragraph"),
                element_at(family_names, best_family).alias("family"),
                probability.alias("probability"),
                overlap.alias("match"),
                (overlap >= min_match).alias("confirmed"),
            )

        overlap = _best_template_overlap(tokens, element_at(templates, best_family))
        return when(probability >= min_probability, let(overlap, build_prediction))

    def detect_licenses(logits: Callable[[Column], Column]) -> Column:
        def classify_paragraph(tokens: Column, index: Column) -> Column:
            return let(logits(tokens), lambda scores: predict(index, tokens, scores))

        return F.filter(
            transform(_tokenize_paragraphs(text_or_empty()), classify_paragraph),
            isnotnull,
        )

    return model.regression.with_column(docs, "licenses", detect_licenses)


def _tokenize_paragraphs(text: Column) -> Column:
    return transform(split(text, _PARAGRAPH_BREAK_PATTERN), words)


def _extract_features(tokens: Column) -> Column:
    """Return binary unigram and bigram features, so a notice's weight ignores paragraph length."""
    return array_union(tokens, word_ngrams(tokens, 2))


def _add_gram_weight(total: Column, entry: Column, ngram: Column) -> Column:
    updated_total = zip_with(total, entry["weights"], lambda a, b: a + b)
    return when(entry["gram"] == ngram, updated_total).otherwise(total)


def _log_odds_margin(logits: Column) -> Column:
    """Return the log-odds of the most likely family versus the unknown class."""
    return array_max(F.slice(logits, 2, size(logits))) - logits[_UNKNOWN_CLASS]


def _template_bigrams(docs: DataFrame, families: Mapping[str, LicenseFamily]) -> Column:
    """Return the distinct bigrams of each family's templates as a single literal."""

    def extract_bigrams(template: Column) -> Column:
        return let(
            words(template), lambda tokens: array_distinct(word_ngrams(tokens, 2))
        )

    texts = nested_literal(
        [family.templates() for family in families.values()], "array<array<string>>"
    )
    bigrams = transform(texts, lambda templates: transform(templates, extract_bigrams))
    collected_bigrams = (
        docs.sparkSession.range(1, numPartitions=1).select(bigrams).first()[0]
    )
    return nested_literal(collected_bigrams, "array<array<array<string>>>")


def _best_template_overlap(tokens: Column, templates: Column) -> Column:
    def compute_overlaps(bigrams: Column) -> Column:
        return transform(
            templates, lambda t: size(array_intersect(t, bigrams)) / size(t)
        )

    return array_max(
        let(
            array_intersect(word_ngrams(tokens, 2), flatten(templates)),
            compute_overlaps,
        )
    )


def _sample_background_words(
    docs: DataFrame, families: Mapping[str, LicenseFamily], sample_size: int
) -> DataFrame:
    """Sample and tokenize paragraphs that match no template, numbering them from 0."""
    texts = sample_by_hash(
        docs.select(text_or_empty().alias("text")), "text", sample_size
    )
    paragraphs = split("text", _PARAGRAPH_BREAK_PATTERN)
    tokens = words(paragraphs[pmod(F.hash("text"), size(paragraphs))])
    templates = flatten(_template_bigrams(docs, families))
    negatives = texts.where(
        let(tokens, lambda x: _best_template_overlap(x, templates)) < 0.5
    )
    sorted_negatives = (
        negatives.select(tokens.alias("context"))
        .coalesce(1)
        .sortWithinPartitions("context")
    )
    return materialize(
        sorted_negatives.withColumn("number", monotonically_increasing_id())
    )


def _build_training_examples(
    docs: DataFrame, families: Mapping[str, LicenseFamily], max_background_docs: int
) -> DataFrame:
    """Build examples with ``tokens`` and ``label``; ``is_aside`` marks the calibration holdout."""
    background = _sample_background_words(docs, families, max_background_docs)
    class_templates = [
        family.templates() for family in (HARD_NEGATIVES, *families.values())
    ]
    variants_per_template = ceil(_EXAMPLES_PER_FAMILY / size("templates"))
    variants = (
        docs.sparkSession.range(1, numPartitions=1)
        .select(
            posexplode(nested_literal(class_templates, "array<array<string>>")).alias(
                "label", "templates"
            )
        )
        .withColumn("last", greatest(variants_per_template, lit(4)))
        .select("label", explode("templates").alias("template"), "last")
        .select("label", "template", explode(sequence(lit(0), "last")).alias("variant"))
    )

    def hash_to_uniform(*salt: Column) -> Column:
        return xxhash64("template", "variant", *salt) / 2.0**64 + 0.5

    # Skip dropout for short templates, where a single word may be all that identifies the family.
    is_template = col("variant") == 0
    all_tokens = words(col("template"))
    noisy_tokens = F.filter(
        all_tokens, lambda _, i: hash_to_uniform(i) >= _WORD_DROPOUT_RATE
    )
    notice_tokens = when(
        is_template | (size(all_tokens) < _MIN_WORDS_FOR_DROPOUT), all_tokens
    ).otherwise(noisy_tokens)
    context_index = when(
        col("variant") % 2 == 1, floor(hash_to_uniform() * background.count())
    )
    with_context = variants.withColumn("number", context_index).join(
        background, "number", "left"
    )
    template_examples = with_context.select(
        concat(coalesce("context", array()), notice_tokens).alias("tokens"),
        "label",
        is_template.alias("is_template"),
        (col("variant") % _CALIBRATION_STRIDE == 3).alias("is_aside"),
    )
    is_holdout = col("number") % _CALIBRATION_STRIDE == 3
    return template_examples.union(
        background.select("context", lit(_UNKNOWN_CLASS), lit(False), is_holdout)
    )
