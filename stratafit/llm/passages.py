"""Find and remove passages that are exact or near duplicates of those in earlier documents.

Each text is indexed as compact windows. A window is initially matched only against the first window
with the same signature, so the cost stays linear even for a passage in a third of the corpus. Where
a text's matched windows overlap for enough hash functions, its passages are verified by exact
comparison against those first occurrences.

A passage made of fragments from many earlier texts matches none of those occurrences. Passages that
fail verification are therefore also grouped by content, so no exact duplicate is missed. The
remaining passages may match a later occurrence of their signatures, as variants of a template do.
That occurrence is itself a candidate, so an exact similarity join over all candidates finds it.
Near duplicates are thus detected with the probability described in ``PassageSearchConfig``.
"""

import itertools
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stratafit.llm import compact_windows as windows
from stratafit.llm.passage_join import find_additional_ranges
from stratafit.llm.tables import join_texts, workspace
from stratafit.llm.words import Tokens, make_sliced_udf, hash_words, word_spans
from stratafit.operators.joins import lookup
from stratafit.session import configured
from stratafit.sources.scratch import Scratch, materialize

_HASH_BYTES = 8
_SIDES = {"own": ("doc_id", "start"), "other": ("source_id", "source_start")}
# Let Spark use a shuffled hash join when the smaller side fits, to avoid sorting the larger side.
_HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


@dataclass(frozen=True)
class PassageSearchConfig:
    """Configuration for ``find_repeated_passages``.

    Attributes:
        min_words: Length of the compared passages, and the minimum length reported.
        min_similarity: Minimum Jaccard similarity between two passages' shingle sets.
        n_hashes, min_collisions: Passages are compared if at least ``min_collisions`` of their
            ``n_hashes`` MinHash values agree. The defaults give 99% recall at the similarity
            threshold, and higher recall above it.
        block_size: Number of shingles per block fetched for comparison. Fetching blocks avoids
            replicating an entire long text to every document that quotes it.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    n_hashes: int = 8
    min_collisions: int = 4
    block_size: int = 512

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("shingle_words must lie between 1 and min_words")
        if not 1 <= self.min_collisions <= self.n_hashes:
            raise ValueError("min_collisions must lie between 1 and n_hashes")

    @property
    def span(self) -> int:
        """The number of shingles in ``min_words`` words."""
        return self.min_words - self.shingle_words + 1

    def shingles(self, texts: pa.Array) -> Tokens:
        """Return each text's shingles in order, after lowercasing ASCII letters."""
        return hash_words(pc.ascii_lower(texts)).shingles(self.shingle_words)


def find_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return ``(doc_id, start_word, end_word, source_ids)`` for rows of ``(doc_id, text)``.

    Each output row is a maximal word range (zero-based, end exclusive) that duplicates text from
    documents with smaller ids. Repeats within one document do not count. Null and short texts yield
    no passages, and rows with a null id are skipped. Rows that share an id are deduplicated by
    keeping the lexicographically greatest text. Other columns are ignored.
    """
    with workspace(docs.sparkSession) as scratch:
        return materialize(_find_passages(docs, search, scratch).drop("text_hash"))


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove passages found by ``find_repeated_passages``, keeping each in its first document.

    Returns ``(doc_id, shares_passage, n_words_removed, passages, text)`` for every row, where
    ``shares_passage`` is also true for those first documents. Texts without repeated passages are
    unchanged, as are texts skipped in favor of another text with the same ``doc_id``.
    """
    with workspace(docs.sparkSession) as scratch:
        repeated = scratch.save(_find_passages(docs, search, scratch))
        passage = struct("start_word", "end_word", "source_ids").alias("passage")
        sources = repeated.select(explode("source_ids").alias("doc_id"))
        by_document = materialize(
            repeated.select("doc_id", "text_hash", passage)
            .unionByName(sources, allowMissingColumns=True)
            .groupBy("doc_id")
            .agg(F.max("text_hash"), sort_array(collect_list("passage")))
            .toDF("doc_id", "text_hash", "found")
        )
    passages = when(col("text_hash") == xxhash64("text"), col("found")).otherwise(
        array()
    )
    strip_input = when(size("passages") > 0, struct("text", "passages"))
    n_removed = aggregate(
        "passages", lit(0), lambda acc, x: acc + x.end_word - x.start_word
    )
    return (
        join_texts(docs.select("doc_id", "text"), "doc_id", by_document, "left")
        .withColumn("passages", passages)
        .select(
            "doc_id",
            col("found").isNotNull().alias("shares_passage"),
            n_removed.cast("bigint").alias("n_words_removed"),
            "passages",
            coalesce(
                make_sliced_udf(_strip_passages, "string")(strip_input), "text"
            ).alias("text"),
        )
    )


def _find_passages(
    docs: DataFrame, search: PassageSearchConfig, scratch: Scratch
) -> DataFrame:
    texts = _deduplicate_by_doc_id(docs, scratch)
    index_udf = make_sliced_udf(
        lambda x: windows.index_texts(search.shingles(x), search.span, search.n_hashes),
        windows.TEXT_INDEX_SCHEMA,
    )
    indexed = texts.withColumns(
        {"text_hash": xxhash64("text"), "index": index_udf("text")}
    )
    index = scratch.advance("search", indexed.select("doc_id", "text_hash", "index.*"))
    intra_doc_repeats = scratch.save(index.drop("windows"))
    with configured(docs.sparkSession, _HASH_JOIN_CONF):
        collisions = scratch.advance("search", _find_collisions(index, search, scratch))
    pairs = scratch.advance("search", _find_candidate_pairs(collisions, search))
    blocks = scratch.advance(
        "sources", _build_candidate_blocks(pairs, texts, search, scratch)
    )
    comparisons = scratch.advance(
        "search", _verify_candidate_pairs(pairs, blocks, search, scratch)
    )
    known_ranges = scratch.save(_find_repeated_ranges(comparisons, search, scratch))
    block_ranges = scratch.advance(
        "search", _collect_block_ranges(comparisons, known_ranges, search)
    )
    runs = scratch.advance(
        "sources", _build_candidate_runs(block_ranges, blocks, search)
    )
    with configured(docs.sparkSession, _HASH_JOIN_CONF):
        additional_ranges = find_additional_ranges(
            runs, search.span, search.min_similarity, scratch
        )
    merge_udf = make_sliced_udf(
        lambda rows: [
            _merge_into_word_ranges(**row, search=search) for row in rows.to_pylist()
        ],
        "array<struct<start_word int, end_word int, source_ids array<long>>>",
    )
    return (
        known_ranges.drop("start")
        .union(additional_ranges)
        .groupBy("doc_id")
        .agg(collect_set(struct("first", "end", "source_id")).alias("ranges"))
        .join(intra_doc_repeats, "doc_id")
        .withColumn("passages", merge_udf(struct("ranges", "echoes")))
        .select("doc_id", "text_hash", inline("passages"))
    )


def _deduplicate_by_doc_id(docs: DataFrame, scratch: Scratch) -> DataFrame:
    texts = docs.select("doc_id", "text").where(col("doc_id").isNotNull())
    duplicate_ids = scratch.save(
        texts.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return texts
    unique, duplicates = (
        lookup(texts, {"doc_id": duplicate_ids}, how) for how in ("anti", "semi")
    )
    return unique.union(
        scratch.save(duplicates.groupBy("doc_id").agg(F.max("text").alias("text")))
    )


def _unpack_positions(search: PassageSearchConfig) -> dict[str, Column]:
    """Decode a window's packed ``place`` into its ``left``, ``center`` and ``right`` positions."""
    base = search.span + 1
    center = f"place div {base**2}"
    return {
        "left": expr(f"int({center} - place div {base} % {base})"),
        "center": expr(f"int({center})"),
        "right": expr(f"int({center} + place % {base})"),
    }


def _find_collisions(
    index: DataFrame, search: PassageSearchConfig, scratch: Scratch
) -> DataFrame:
    """Join windows whose signature occurs in multiple texts to its first occurrence."""
    compact_windows = index.select("doc_id", inline("windows"))
    center = _unpack_positions(search)["center"]
    first_occurrences = scratch.advance(
        "sources",
        compact_windows.where("is_first")
        .groupBy("signature")
        .agg(F.min("doc_id"), min_by(center, "doc_id"), count("*") > 1)
        .toDF("signature", "source_id", "source_center", "is_shared")
        .where("is_shared")
        .drop("is_shared"),
    )
    matched = lookup(compact_windows.drop("is_first"), {"signature": first_occurrences})
    is_later = expr("doc_id != source_id") | (center != col("source_center"))
    return matched.where(is_later).drop("signature")


def _find_candidate_pairs(
    collisions: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return aligned runs of passages as ``(doc_id, start, source_id, source_start, n_starts)``."""
    align_udf = make_sliced_udf(
        partial(_build_aligned_runs, search=search),
        "array<struct<start int, source_id long, source_start int, n_starts int>>",
    )
    collision = struct("left", "center", "right", "source_id", "source_center")
    return (
        collisions.withColumns(_unpack_positions(search))
        .groupBy("doc_id")
        .agg(collect_list(collision).alias("collisions"))
        .select("doc_id", align_udf("collisions").alias("runs"))
        .select("doc_id", inline("runs"))
    )


def _build_aligned_runs(
    collisions: pa.ListArray, search: PassageSearchConfig
) -> list[list[tuple]]:
    """Return each text's candidate runs, split at the block boundaries of both sides."""
    runs: list[list[tuple]] = [[] for _ in range(len(collisions))]
    hits = windows.join_intervals(collisions, search.span, search.min_collisions)
    for text_idx, source_id, shift, start, end in hits:
        while start < end:
            block_offset = max(
                start % search.block_size, (start + shift) % search.block_size
            )
            n_starts = min(end - start, search.block_size - block_offset)
            runs[text_idx].append((start, source_id, start + shift, n_starts))
            start += n_starts
    return runs


def _build_candidate_blocks(
    pairs: DataFrame, texts: DataFrame, search: PassageSearchConfig, scratch: Scratch
) -> DataFrame:
    """Return ``(id, hash, block, run)`` for the shingle blocks used by either side of a pair."""
    block_size = search.block_size
    block_keys = ", ".join(
        f"bigint({id_col}), {start_col} div {block_size}"
        for id_col, start_col in _SIDES.values()
    )
    required_blocks = scratch.save(
        pairs.selectExpr(f"stack(2, {block_keys}) AS (doc_id, block)")
        .groupBy("doc_id")
        .agg(collect_set("block").alias("blocks"))
    )
    split_udf = make_sliced_udf(
        partial(_split_into_blocks, search=search),
        "array<struct<block long, run binary>>",
    )
    return (
        join_texts(texts, "doc_id", required_blocks)
        .withColumn("blocks", split_udf(struct("text", "blocks")))
        .selectExpr("bigint(doc_id) AS id", "xxhash64(text) AS hash", "inline(blocks)")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, blocks: DataFrame, search: PassageSearchConfig, scratch: Scratch
) -> DataFrame:
    """Find each pair's ``similar`` ranges and ``unexplained`` passages, relative to ``start``."""
    block_size = search.block_size
    for side, (id_col, start_col) in _SIDES.items():
        first_byte = f"{start_col} % {block_size} * {_HASH_BYTES} + 1"
        run_slice = f"substring(run, {first_byte}, (n_starts + {search.span - 1}) * {_HASH_BYTES})"
        keyed = pairs.selectExpr(
            "*", f"bigint({id_col}) AS id", f"{start_col} div {block_size} AS block"
        )
        joined = lookup(keyed, {("id", "block"): blocks})
        pairs = joined.selectExpr(
            *pairs.columns, f"{run_slice} AS {side}", f"hash AS {side}_hash"
        )
        if side == "own":
            pairs = scratch.advance("search", pairs)
    compare_udf = make_sliced_udf(
        partial(_compare_pair_batch, search=search), windows.COMPARISON_SCHEMA
    )
    other = expr("if(source_id != doc_id AND source_start >= 0, other, null) AS other")
    return pairs.withColumn("verdict", compare_udf(struct("own", other))).selectExpr(
        "doc_id", "own_hash AS text_hash", "start", "n_starts", "source_id", "verdict.*"
    )


def _split_into_blocks(
    rows: pa.StructArray, search: PassageSearchConfig
) -> list[list[tuple[int, bytes]]]:
    """Extract the requested blocks, each with the shingles of all passages that start in it."""
    texts, requested_blocks = rows.flatten()
    block_size = search.block_size
    overlap = search.span - 1
    return [
        [
            (n, hashes[n * block_size : (n + 1) * block_size + overlap].tobytes())
            for n in block_ids
        ]
        for hashes, block_ids in zip(
            search.shingles(texts).per_text(), requested_blocks.to_pylist()
        )
    ]


def _compare_pair_batch(
    pairs: pa.StructArray, search: PassageSearchConfig
) -> pa.StructArray:
    own, other = map(Tokens.from_bytes, pairs.flatten())
    return windows.compare_runs(own, other, search.span, search.min_similarity)


def _find_repeated_ranges(
    comparisons: DataFrame, search: PassageSearchConfig, scratch: Scratch
) -> DataFrame:
    """Union the similar ranges with exact duplicates among the unmatched passages.

    Returns ``(doc_id, start, first, end, source_id)``.
    """
    similar = comparisons.select("*", inline("similar")).selectExpr(
        "doc_id", "start", "start + first AS first", "start + end AS end", "source_id"
    )
    unmatched = comparisons.select("doc_id", "start", inline("unexplained"))
    sources = unmatched.groupBy("content").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    exact_duplicates = (
        lookup(
            unmatched, {"content": scratch.save(sources.where("source_id < last_id"))}
        )
        .where("source_id < doc_id")
        .withColumn("first", expr("start + first"))
        .selectExpr("doc_id", "start", "first", f"first + {search.span}", "source_id")
    )
    return similar.union(exact_duplicates)


def _collect_block_ranges(
    comparisons: DataFrame, known_ranges: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Collect the candidate ranges and known duplicate ranges for each block."""
    end = f"start + n_starts + {search.span - 1}"
    return (
        known_ranges.selectExpr("doc_id", "start", "first", "end", "true AS is_known")
        .union(
            comparisons.selectExpr("doc_id", "start", "start AS first", end, "false")
        )
        .groupBy("doc_id", expr(f"start div {search.block_size}").alias("block"))
        .agg(collect_set(struct("first", "end", "is_known")).alias("extents"))
    )


def _build_candidate_runs(
    block_ranges: DataFrame, blocks: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Merge each block's candidates into maximal runs, as input to ``find_additional_ranges``."""

    def merge_into_runs(rows: list[dict]) -> list[tuple]:
        ranges = [tuple(row.values()) for row in rows]
        return [
            (
                start,
                stop,
                [
                    (first - start, end - start)
                    for first, end, is_known in parts
                    if is_known
                ],
            )
            for start, stop, parts in windows.merge_ranges((*x[:2], x) for x in ranges)
        ]

    merge_udf = make_sliced_udf(
        lambda lists: [*map(merge_into_runs, lists.to_pylist())],
        "array<struct<start int, stop int, known array<struct<first int, end int>>>>",
    )
    unpack_udf = make_sliced_udf(
        lambda runs: Tokens.from_bytes(runs).to_lists(), "array<long>"
    )
    first_byte = f"int(start - block * {search.block_size}) * {_HASH_BYTES} + 1"
    run_slice = expr(f"substring(run, {first_byte}, (stop - start) * {_HASH_BYTES})")
    return (
        block_ranges.withColumn("id", col("doc_id").cast("bigint"))
        .select("doc_id", "id", "block", merge_udf("extents").alias("runs"))
        .join(blocks, ["id", "block"])
        .select("doc_id", "block", "run", inline("runs"))
        .select("doc_id", "start", "known", run_slice.alias("part"))
        .select("doc_id", "start", unpack_udf("part").alias("shingles"), "known")
    )


def _merge_into_word_ranges(
    ranges: list[dict], echoes: list[dict], search: PassageSearchConfig
) -> list[tuple]:
    """Merge a text's shingle ranges and their intra-document repeats into maximal word ranges."""
    shingle_ranges = [tuple(row.values()) for row in ranges]
    shingle_ranges += windows.propagate_ranges_to_repeats(
        sorted(shingle_ranges), [tuple(x.values()) for x in echoes], search.span
    )
    word_ranges = (
        (first, end + search.shingle_words - 1, source)
        for first, end, source in shingle_ranges
    )
    return [
        (first, end, sorted(sources))
        for first, end, sources in windows.merge_ranges(word_ranges)
        if end - first >= search.min_words
    ]


def _strip_passages(rows: pa.StructArray) -> list[str | None]:
    """Remove each passage and its trailing whitespace, or leading whitespace if it ends the text."""

    def strip_text(text: str, passages: list[dict]) -> str:
        encoded = text.encode()
        word_starts = np.append(word_spans(encoded)[0], len(encoded))
        offsets = [
            word_starts[passage[key]]
            for passage in passages
            for key in ("start_word", "end_word")
        ]
        remaining = b"".join(
            encoded[a:b] for a, b in itertools.batched([0, *offsets, len(encoded)], 2)
        )
        return (
            remaining.rstrip() if offsets[-1] == len(encoded) else remaining
        ).decode()

    return [row and strip_text(**row) for row in rows.to_pylist()]
