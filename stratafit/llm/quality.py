"""Quality filters with adaptive thresholds per language and source.

Typical word lengths and symbol ratios differ between, say, German prose and English forum posts,
so no global threshold works. Each signal is aggregated into a mergeable quantile sketch per
language and source, outlier bounds (Tukey fences) are derived from the quartiles, and documents
are joined with the bounds of their group.

The sketch counts values in buckets of geometrically growing width (Masson, Rim and Lee, "DDSketch",
VLDB 2019). Sketches merge by adding counts, so they are built map-side, do not depend on the
partitioning, and can be persisted and merged with those of later batches.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    collect_list,
    count,
    create_map,
    expr,
    greatest,
    lit,
    ln,
    map_from_entries,
    min_by,
    posexplode,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from stratafit.llm.tables import workspace
from stratafit.llm.words import (
    Tokens,
    make_sliced_udf,
    hash_string_lists,
    hash_words,
    mix64,
)
from stratafit.operators.joins import lookup
from stratafit.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"
WHITESPACE = b" \t\n\v\f\r"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
REPEAT_WIDTH = 3
# Maximum relative error of a quantile. Values below SKETCH_MIN_VALUE are clamped to that minimum.
SKETCH_ACCURACY = 0.01
SKETCH_MIN_VALUE = 1e-6
_SKETCH_GAMMA = (1 + SKETCH_ACCURACY) / (1 - SKETCH_ACCURACY)


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of ``COUNT_COLUMNS``, checked for high outliers, and low ones if ``two_sided``.

    ``least_spread`` is a floor on the interquartile range (IQR). Without it, a group in which most
    documents have no symbols would reject every document that has one.
    """

    name: str
    ratio: str
    least_spread: float
    two_sided: bool = False


@dataclass(frozen=True)
class QualityRules:
    """Configuration for ``evaluate_quality``.

    Attributes:
        min_words, max_repeat_percent: Base rules, applied to every group. Documents that fail
            them are excluded from the sketches.
        reach: IQR multiplier that sets how far the outlier bounds lie beyond the quartiles.
        min_group_size: A (language, source) group with fewer documents falls back to the bounds
            of its language, or to those of the whole corpus if the language is also too small.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    reach: float = 3.0
    min_group_size: int = 100
    signals: tuple[QualitySignal, ...] = (
        QualitySignal(
            "word_length", "word_chars / n_words", least_spread=0.5, two_sided=True
        ),
        QualitySignal("symbols", "n_symbols / n_words", least_spread=0.03),
        QualitySignal(
            "duplicate_lines", "n_dup_lines / greatest(n_lines, 8)", least_spread=0.1
        ),
        QualitySignal("repeated_words", "n_repeat_words / n_words", least_spread=0.1),
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute text statistics and a pass/fail result for each ``(doc_id, text, lang, source)`` row.

    Returns ``doc_id``, the first five ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``outliers``
    (the names of the out-of-bounds signals). Null text has no words and fails the base rules. A
    null language or source forms its own group. Duplicate rows are each counted, bounds are
    inclusive, and other columns are ignored.
    """
    with workspace(docs.sparkSession) as scratch:
        text_stats = materialize(compute_text_stats(docs, rules))
        sketches = scratch.save(build_quantile_sketches(text_stats, rules))
        bounds = materialize(compute_outlier_bounds(sketches, rules))
    return apply_outlier_bounds(text_stats, bounds, rules)


def compute_text_stats(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``(doc_id, lang, source, *COUNT_COLUMNS, base_failed)``. Only this step reads text."""
    counts_udf = make_sliced_udf(
        _compute_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return (
        docs.select("doc_id", "lang", "source", counts_udf("text").alias("counts"))
        .select("doc_id", "lang", "source", "counts.*")
        .withColumn("base_failed", too_short | too_repetitive)
    )


def build_quantile_sketches(
    text_stats: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build sketches as ``(lang, source, signal, bucket, n)`` rows, mergeable by union."""
    stack_args = ", ".join(
        f"'{signal.name}', double({signal.ratio})" for signal in rules.signals
    )
    bucket = ceil(
        ln(greatest("value", lit(SKETCH_MIN_VALUE))) / math.log(_SKETCH_GAMMA)
    )
    return (
        text_stats.where(~col("base_failed"))
        .selectExpr(
            "lang",
            "source",
            f"stack({len(rules.signals)}, {stack_args}) AS (signal, value)",
        )
        .groupBy("lang", "source", "signal", bucket.alias("bucket"))
        .agg(count("*").alias("n"))
    )


def estimate_quantiles(
    sketches: DataFrame, keys: list[str], probabilities: dict[str, float]
) -> DataFrame:
    """Merge sketches by ``keys`` and return each group's ``size`` and named quantiles."""
    window = Window.partitionBy(*keys)
    totals = {
        "size": F.sum("n").over(window),
        "upto": F.sum("n").over(window.orderBy("bucket")),
    }
    bucket_value = 2 * F.pow(lit(_SKETCH_GAMMA), "bucket") / (_SKETCH_GAMMA + 1)
    quantiles = [
        F.min(when(col("upto") >= probability * col("size"), bucket_value)).alias(name)
        for name, probability in probabilities.items()
    ]
    merged = sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))
    return merged.withColumns(totals).groupBy(*keys, "size").agg(*quantiles)


def compute_outlier_bounds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``(lang, source, fences)``; ``fences`` maps each signal to ``(low, high)`` bounds."""
    scopes = array(_group_key("lang", "source"), _group_key("lang"), lit("corpus"))
    scoped = sketches.select("*", posexplode(scopes).alias("breadth", "scope"))
    quartiles = estimate_quantiles(
        scoped, ["scope", "signal"], {"lower": 0.25, "upper": 0.75}
    )

    min_iqr = create_map(
        *(lit(x) for s in rules.signals for x in (s.name, s.least_spread))
    )
    margin = rules.reach * greatest(col("upper") - col("lower"), min_iqr[col("signal")])
    two_sided = col("signal").isin([s.name for s in rules.signals if s.two_sided])
    bounds = struct(
        when(two_sided, col("lower") - margin).otherwise(-math.inf).alias("low"),
        (col("upper") + margin).alias("high"),
    )
    bounds_by_scope = quartiles.groupBy("scope", "size").agg(
        map_from_entries(collect_list(struct("signal", bounds))).alias("fences")
    )

    candidate_scopes = scoped.select("lang", "source", "breadth", "scope").distinct()
    return (
        _join_on_string_key(candidate_scopes, bounds_by_scope, "scope", "inner")
        .where((col("size") >= rules.min_group_size) | (col("scope") == "corpus"))
        .groupBy("lang", "source")
        .agg(min_by("fences", "breadth").alias("fences"))
    )


def apply_outlier_bounds(
    text_stats: DataFrame, bounds: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build the ``evaluate_quality`` result. Groups without bounds use only the base rules."""
    group_key = _group_key("lang", "source").alias("group")
    joined = _join_on_string_key(
        text_stats.select("*", group_key),
        bounds.select(group_key, "fences"),
        "group",
        "left",
    )

    def flag_outlier(signal: QualitySignal) -> Column:
        limits = col("fences")[signal.name]
        return when(~expr(signal.ratio).between(limits.low, limits.high), signal.name)

    flagged_signals = array_compact(array(*map(flag_outlier, rules.signals)))
    outliers = when(col("base_failed"), array()).otherwise(flagged_signals)
    passes_checks = ~col("base_failed") & (size("outliers") == 0)
    return joined.withColumn("outliers", outliers).select(
        "doc_id",
        *COUNT_COLUMNS[:5],
        "base_failed",
        passes_checks.alias("kept"),
        "outliers",
    )


def _group_key(*columns: str) -> Column:
    return to_json(array(*(col(column).cast("string") for column in columns)))


def _join_on_string_key(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    df, lookup_df = (
        side.withColumn("key_hash", xxhash64(key)) for side in (df, lookup_df)
    )
    return lookup(df, {("key_hash", key): lookup_df}, how)


def _compute_counts(texts: pa.Array) -> pa.StructArray:
    texts = texts.fill_null("")
    words = hash_words(texts)
    raw_lines = pc.split_pattern(texts, "\n")
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(raw_lines.flatten())).to_numpy() > 0
    )
    lines = hash_string_lists(raw_lines).where(is_nonblank)
    # In UTF-8 every character has exactly one byte outside the continuation range 0x80 to 0xBF.
    char_start_bytes = [
        b for b in range(256) if b not in WHITESPACE and not 0x80 <= b < 0xC0
    ]
    counts = [
        words.counts,
        _count_bytes(texts, char_start_bytes),
        _count_bytes(texts, list(SYMBOLS)),
        lines.count_where(_find_duplicate_pairs(lines)[1]),
        words.count_where(_repeated_ngram_mask(words)),
        lines.counts,
    ]
    return pa.StructArray.from_arrays(counts, COUNT_COLUMNS)


def _count_bytes(texts: pa.Array, target_bytes: list[int]) -> np.ndarray:
    ignored_bytes = bytes(set(range(256)) - set(target_bytes))
    encoded = texts.cast(pa.binary()).to_pylist()
    return np.array(
        [len(text.translate(None, ignored_bytes)) for text in encoded], np.int64
    )


def _find_duplicate_pairs(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs linking equal tokens within a text; n occurrences give n - 1 pairs."""
    keys = tokens.hashes ^ mix64(tokens.owners.astype(np.uint64))
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[duplicate_positions], order[duplicate_positions + 1]


def _repeated_ngram_mask(words: Tokens) -> np.ndarray:
    repeated_indices = np.concatenate(
        _find_duplicate_pairs(words.shingles(REPEAT_WIDTH))
    )
    starts = words.run_starts(REPEAT_WIDTH)[repeated_indices]
    mask = np.zeros(len(words.hashes), bool)
    mask[starts[:, None] + np.arange(REPEAT_WIDTH)] = True
    return mask
