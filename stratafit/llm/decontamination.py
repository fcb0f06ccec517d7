"""Find the documents that hold a benchmark item, verbatim or nearly so, with built-in functions.

Windows of about each item's size slide over every document, and their SimHash fingerprints are
looked up in a multi-index of the items' fingerprints, which finds all within a Hamming radius. Each
hit aligns the whole item with a passage of exactly its length, and the two are compared exactly.

Window sizes are rounded down to ``simhash.WIDTHS``, so that the work does not grow with the number
of distinct item lengths. An item is fingerprinted at every offset that its window fits, which lets
a document's windows skip words without ever missing a verbatim copy.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from stratafit.llm import simhash
from stratafit.llm.tables import (
    ROW_IDENTITY,
    row_identity,
    filter_by_row_identity,
    workspace,
)
from stratafit.operators.joins import lookup
from stratafit.sources.scratch import Scratch, materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
SHORT_WORD_LENGTH = 3
_DOCUMENT_KEYS = ("doc_id", *ROW_IDENTITY)


@dataclass(frozen=True)
class LeakSearchConfig:
    """The settings of ``find_leaks``.

    Attributes:
        min_similarity: The least share, by weight, of an item's shingles that the passage has too.
            A shingle weighs ``ln(1 + items / items that have it)``, so that a phrase which many
            items share, such as an instruction, proves little.
        radius: The most bits in which fingerprints may differ. The default passes most windows with
            one word in twenty changed. A smaller one is quicker for a large benchmark.
        max_index_rows: About the most index rows that are broadcast at once. A larger index is cut
            into shards, and the documents are read once for each.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 9
    max_index_rows: int = 2_000_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """``(doc_id, item_id, similarity, start_word, n_words)`` of each item's best passage in a text.

    Words are runs of letters and digits, in any case, counted from 0. Of equally good passages the
    first is reported, and of items with the same words the smallest id. Null texts have no words,
    and an item shorter than a shingle matches nothing. Repeated rows are reported once, null ids
    stay null, and other columns are ignored. No text is shuffled but the candidate passages.
    """
    return _find_leak_matches(docs, benchmark, search).drop(*ROW_IDENTITY)


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """The rows in which ``find_leaks`` finds nothing, with all their columns."""
    leaking = (
        _find_leak_matches(docs, benchmark, search).select(*ROW_IDENTITY).distinct()
    )
    return filter_by_row_identity(docs, leaking, "anti")


def _find_leak_matches(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    with workspace(docs.sparkSession) as scratch:
        items = scratch.save(
            benchmark.groupBy(_tokenize_words())
            .agg(F.min("item_id").alias("item_id"))
            .withColumn("n_words", size("words"))
            .where(col("n_words") >= max(search.shingle_words, 2))
            .withColumn("item", monotonically_increasing_id())
        )
        passages = _find_candidate_passages(docs, items, search, scratch)
        return materialize(_verify_candidates(passages, items, search, scratch))


def _tokenize_words() -> Column:
    """Upper case folds more than lower case does, such as ß with SS."""
    return regexp_extract_all(upper("text"), lit(WORD_PATTERN), 0).alias("words")


def _with_word_hashes(texts: DataFrame) -> DataFrame:
    """Add the ``hashes`` of all words but the last.

    A short word is hashed with its successor. Otherwise a few "the" would outvote the rest of a
    window, and unrelated windows would get near fingerprints.
    """

    def feature(word: Column, index: Column) -> Column:
        return xxhash64(
            word, when(length(word) <= SHORT_WORD_LENGTH, get("words", index + 1))
        )

    n_features = greatest(size("words") - 1, lit(0))
    return texts.withColumn(
        "hashes", F.slice(transform("words", feature), 1, n_features)
    )


def _window_starts(step: Column) -> Column:
    last = size("hashes") - col("width")
    return explode(when(last >= 0, sequence(lit(0), last, step)))


def _find_candidate_passages(
    docs: DataFrame, items: DataFrame, search: LeakSearchConfig, scratch: Scratch
) -> DataFrame:
    """The ``words`` from ``start_word`` with which a near fingerprint aligns an ``item``."""
    item_windows = (
        _with_word_hashes(items)
        .select(
            "item",
            "n_words",
            "hashes",
            simhash.select_window_width(size("hashes")).alias("width"),
        )
        .withColumn("start", _window_starts(lit(1)))
    )
    n_by_width = dict(item_windows.groupBy("width").count().collect()) or {1: 0}
    widths = sorted(n_by_width)
    item_prints = scratch.save(simhash.with_fingerprints(item_windows, widths[-1]))

    sizes = ", ".join(f"{width}, {simhash.stride(width)}" for width in widths)
    doc_windows = (
        _with_word_hashes(docs.select("doc_id", *row_identity(), _tokenize_words()))
        .selectExpr("*", f"stack({len(widths)}, {sizes}) AS (width, stride)")
        .withColumn("start", _window_starts(col("stride")))
        .drop("stride")
    )
    probes = simhash.with_fingerprints(doc_windows, widths[-1]).withColumn(
        "key", explode(simhash.probe_keys(search.radius))
    )

    n_index_rows = sum(n_by_width.values()) * (simhash.FINGERPRINT_BITS + search.radius)
    n_shards = max(1, math.ceil(n_index_rows / search.max_index_rows))

    def search_shard(shard: int) -> DataFrame:
        index = item_prints.where(
            pmod(xxhash64("item", "start"), n_shards) == shard
        ).select(
            "item",
            "n_words",
            col("start").alias("offset"),
            col("fingerprint").alias("wanted"),
            explode(simhash.index_keys(search.radius)).alias("key"),
        )
        first = greatest(col("start") - col("offset"), lit(0))
        return scratch.save(
            probes.join(broadcast(index), "key")
            .where(expr("bit_count(fingerprint ^ wanted)") <= search.radius)
            .withColumns(
                {"start_word": first, "words": F.slice("words", first + 1, "n_words")}
            )
            .select(*_DOCUMENT_KEYS, "item", "start_word", "words")
            .distinct()
        )

    passages = reduce(DataFrame.unionByName, map(search_shard, range(n_shards)))
    return passages.distinct() if n_shards > 1 else passages


def _verify_candidates(
    passages: DataFrame, items: DataFrame, search: LeakSearchConfig, scratch: Scratch
) -> DataFrame:
    """Weights are whole numbers, so that their sums do not depend on the order of the rows."""
    width = search.shingle_words
    starts = when(size("words") >= width, sequence(lit(1), size("words") - width + 1))
    shingles = transform(
        starts, lambda start: array_join(F.slice("words", start, width), " ")
    )
    shingle = explode(array_distinct(shingles)).alias("shingle")

    item_shingles = items.select("item", shingle).withColumn(
        "hash", xxhash64("shingle")
    )
    rarity = F.round(1000 * log1p(items.count() / count("*"))).cast("bigint")
    weights = scratch.save(
        item_shingles.groupBy("hash", "shingle").agg(rarity.alias("weight"))
    )
    weighted = scratch.save(
        lookup(item_shingles, {("hash", "shingle"): weights}).drop("hash")
    )
    totals = weighted.groupBy("item").agg(F.sum("weight").alias("total"))
    described = scratch.save(items.drop("words").join(totals, "item"))

    scored = (
        lookup(
            passages.select("*", shingle).drop("words"), {("item", "shingle"): weighted}
        )
        .groupBy(*_DOCUMENT_KEYS, "item", "start_word")
        .agg(F.sum("weight").alias("shared"))
        .groupBy(*_DOCUMENT_KEYS, "item")
        .agg(
            F.max(struct("shared", (-col("start_word")).alias("before"))).alias("best")
        )
    )
    return (
        lookup(scratch.save(scored), {"item": described})
        .selectExpr(
            *_DOCUMENT_KEYS,
            "item_id",
            "best.shared / total AS similarity",
            "-best.before AS start_word",
            "n_words",
        )
        .where(col("similarity") >= search.min_similarity)
    )
