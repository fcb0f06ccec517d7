"""Learn a weighted lexicon from labelled documents and use it to score text toxicity."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    least,
    lit,
    ln,
    split,
    sqrt,
    substring,
    when,
    zeroifnull,
)

from stratafit.functions.randomness import uniform
from stratafit.llm.lexicon import Lexicon, TextNormalizer
from stratafit.llm.tables import workspace
from stratafit.llm.words import make_sliced_udf, hash_words
from stratafit.session import broadcast_object
from stratafit.sources.scratch import Scratch

REJECT_THRESHOLD = 0.3
# Allowlist of common English phrases in which an otherwise offensive word is harmless.
HARMLESS_PHRASES = (
    "clown fish",
    "dumb luck",
    "garbage collection",
    "guinea pig",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)
STEM_LENGTHS = (4, 5, 6)
# Histogram bins per unit of sqrt(density), used to fit the calibration curve.
CALIBRATION_STEPS = 500


@dataclass(frozen=True)
class LexiconTrainingConfig:
    """Configuration for ``fit_lexicon``.

    Attributes:
        max_examples: Maximum number of labelled ids to train on, sampled by hash.
        max_terms: Maximum number of learned terms and, separately, of learned exception phrases.
        min_precision: Minimum fraction of the documents containing a term that must be toxic.
        min_surprise: Minimum log-likelihood ratio of that fraction against the base rate.
        min_excuses: A term and its adjacent word become an exception phrase if they occur
            together in at least this many clean documents and in no toxic ones.
        seed_terms, exceptions: Known weights and harmless phrases, merged with the learned ones.
    """

    max_examples: int = 100_000
    max_terms: int = 20_000
    min_precision: float = 0.5
    min_surprise: float = 8.0
    min_excuses: int = 3
    seed_terms: Mapping[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = HARMLESS_PHRASES


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each full ``text``, without a shuffle.

    The score depends only on the text. Null or empty text scores the same as text with no matching
    terms. Returns one row per input row and replaces any existing ``score`` column.
    """
    return docs.withColumn("score", _score_column(docs.sparkSession, lexicon))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, preserving all columns."""
    return docs.where(_score_column(docs.sparkSession, lexicon) < threshold)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    config: LexiconTrainingConfig = LexiconTrainingConfig(),
) -> Lexicon:
    """Learn terms, exceptions and score calibration from ``(doc_id, toxic)`` labels of 0 or 1.

    Other labels and null ids are ignored, and an id with both labels is treated as toxic. Exact
    duplicates and most near-duplicates count once; otherwise every rare word in a heavily
    duplicated text would look toxic. If either class is missing, only the seed terms are used.
    """
    lexicon = Lexicon(dict(config.seed_terms), config.exceptions)
    with workspace(docs.sparkSession) as scratch:
        examples = _distinct_examples(docs, labels, config.max_examples, scratch)
        if examples.select("toxic").distinct().count() < 2:
            return lexicon
        weights = _learn_terms(examples, config, scratch)
        lexicon = replace(lexicon, weights={**weights, **config.seed_terms})
        learned_exceptions = _learn_exceptions(examples, lexicon, config)
        lexicon = replace(lexicon, exceptions=(*config.exceptions, *learned_exceptions))
        return _calibrate_lexicon(lexicon, examples)


def _score_column(spark: SparkSession, lexicon: Lexicon) -> Column:
    broadcast_model = broadcast_object(spark, (lexicon, TextNormalizer()))

    def score_batch(texts: pa.Array) -> list[float]:
        local_lexicon, normalize = broadcast_model.value
        return [local_lexicon.score(normalize(text)) for text in texts.to_pylist()]

    return make_sliced_udf(score_batch, "double")("text")


def _distinct_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, scratch: Scratch
) -> DataFrame:
    """Return sampled, deduplicated training examples as ``(toxic, folded)``.

    Both broadcast tables contain at most ``max_examples`` ids.
    """
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col("toxic").cast("int")
    ).where(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    sample_key = uniform(0, "examples", "doc_id")
    sampled_labels = (
        valid_labels.where(sample_key * valid_labels.count() < 2 * max_examples)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(sample_key)
        .limit(max_examples)
    )
    normalize_udf = make_sliced_udf(
        _normalize_with_min_hash, "folded string, family long"
    )
    examples = scratch.save(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "toxic", normalize_udf("text").alias("described"))
        .select("doc_id", "toxic", "described.*")
    )
    canonical_docs = examples.groupBy("family", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    canonical_ids = scratch.save(canonical_docs.select("doc_id").distinct())
    return examples.join(broadcast(canonical_ids), "doc_id", "semi").select(
        "toxic", "folded"
    )


def _normalize_with_min_hash(texts: pa.Array) -> list[tuple[str, int]]:
    """Return each normalized text with its shingle MinHash, which near-duplicates usually share."""
    normalized = list(map(TextNormalizer(), texts.to_pylist()))
    words = hash_words(pa.array(normalized, pa.string()))
    min_hashes = [
        int(shingles.min() if len(shingles) else hashes.sum()) >> 1
        for shingles, hashes in zip(
            words.shingles(5).per_text(), words.per_text(), strict=True
        )
    ]
    return list(zip(normalized, min_hashes, strict=True))


def _learn_terms(
    examples: DataFrame, config: LexiconTrainingConfig, scratch: Scratch
) -> dict[str, float]:
    """Learn words and stems, weighted by squared precision. Stems cover unseen word forms."""
    word_counts = scratch.save(
        examples.select(
            "toxic", explode(array_distinct(split("folded", " "))).alias("word")
        )
        .where("word != ''")
        .groupBy("word")
        .agg(F.sum("toxic").alias("n_toxic"), count("*").alias("n"))
    )
    (base_rate,) = word_counts.selectExpr("(sum(n_toxic) + 1) / (sum(n) + 2)").first()
    if base_rate is None:
        return {}
    stems = [
        when(F.length("word") >= length, concat(substring("word", 1, length), lit("*")))
        for length in STEM_LENGTHS
    ]
    n = col("n")
    n_toxic = col("n_toxic")
    n_clean = col("n") - col("n_toxic")
    log_likelihood_ratio = n_toxic * ln(n_toxic / n / base_rate) + zeroifnull(
        n_clean * ln(n_clean / n / (1 - base_rate))
    )
    # Skip stems dominated by a single word: they would only add unrelated words with that prefix.
    is_informative = ~col("term").endswith("*") | (col("n_commonest") < 0.9 * n_toxic)
    terms = (
        word_counts.select(
            "*", explode(array_compact(array("word", *stems))).alias("term")
        )
        .groupBy("term")
        .agg(
            F.sum("n_toxic").alias("n_toxic"),
            F.sum("n").alias("n"),
            F.max("n_toxic").alias("n_commonest"),
        )
        .where(is_informative & (n_toxic >= max(config.min_precision, base_rate) * n))
        .where(log_likelihood_ratio >= config.min_surprise)
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(config.max_terms)
    )
    return dict(terms.select("term", (n_toxic / (n + 2)) ** 2).collect())


def _learn_exceptions(
    examples: DataFrame, lexicon: Lexicon, config: LexiconTrainingConfig
) -> list[str]:
    def extract_phrases(text: str) -> list[str]:
        phrases = set()
        for start, end, _ in lexicon.matches(text):
            next_space = text.find(" ", end + 1)
            with_previous = text[text.rfind(" ", 0, max(start - 1, 0)) + 1 : end]
            with_next = text[start : next_space if next_space >= 0 else None]
            phrases |= {with_previous, with_next} - {text[start:end]}
        return list(phrases)

    phrases_udf = make_sliced_udf(
        lambda texts: [*map(extract_phrases, texts.to_pylist())], "array<string>"
    )
    exceptions = (
        examples.select("toxic", phrases_udf("folded").alias("phrases"))
        .select("toxic", explode("phrases").alias("phrase"))
        .groupBy("phrase")
        .agg(F.sum("toxic").alias("n_toxic"), count("*").alias("n"))
        .where((col("n_toxic") == 0) & (col("n") >= config.min_excuses))
        .orderBy(desc("n"), "phrase")
    )
    return [row.phrase for row in exceptions.take(config.max_terms)]


def _calibrate_lexicon(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Fit the calibration curve to a bounded-size histogram of the examples' term densities."""
    density_udf = make_sliced_udf(
        lambda texts: [*map(lexicon.density, texts.to_pylist())], "double"
    )
    bin_index = F.round(least(sqrt("density"), lit(1.0)) * CALIBRATION_STEPS)
    histogram = (
        examples.select("toxic", density_udf("folded").alias("density"))
        .groupBy(bin_index / CALIBRATION_STEPS)
        .agg(F.sum("toxic"), count("*"))
    )
    intercept, slope = _fit_logistic(*np.array(sorted(histogram.collect()), float).T)
    return replace(lexicon, intercept=intercept, slope=slope) if slope > 0 else lexicon


def _fit_logistic(
    x: np.ndarray, n_toxic: np.ndarray, n: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression with Newton's method and return ``(intercept, slope)``.

    Platt's label smoothing keeps the coefficients finite on separable data.
    """
    n_clean = n - n_toxic
    smoothed_targets = n_toxic * (1 - 1 / (n_toxic.sum() + 2)) + n_clean / (
        n_clean.sum() + 2
    )
    features = np.stack([np.ones_like(x), x])
    coefficients = np.zeros(2)
    for _ in range(50):
        probability = (1 + np.tanh(coefficients @ features / 2)) / 2
        hessian = (
            features * n * probability * (1 - probability)
        ) @ features.T + 1e-9 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, features @ (smoothed_targets - n * probability)
        )
    return float(coefficients[0]), float(coefficients[1])
