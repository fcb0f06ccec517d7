"""Group documents by the Jaccard similarity of their word shingle sets, with no false negatives.

``metric_join`` finds the links. Pivots sampled from the whole corpus would not partition it, because
nearly every text shares no shingle with any of them and so lies on every boundary. The initial
pivots therefore come from prefix filtering: each set indexes enough of its rarest shingles that any
similar set must index one of them too, and is assigned to the region of the first set that indexes
the same shingle.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from stratafit.llm.metric_join import MetricJoinConfig, join_regions
from stratafit.llm.tables import (
    ROW_IDENTITY,
    join_texts,
    row_identity,
    filter_by_row_identity,
    workspace,
)
from stratafit.llm.words import Tokens, make_sliced_udf, hash_words
from stratafit.operators.components import component_labels
from stratafit.operators.joins import lookup
from stratafit.sources.scratch import Scratch, materialize

# Fraction of shingles sampled for candidate pruning, as a multiple of the join radius.
SAMPLE_RADIUS_FACTOR = 1.5
_DIGEST_COLUMNS = ("set_hash", "set_check")


def near_duplicate_groups(
    docs: DataFrame,
    config: MetricJoinConfig = MetricJoinConfig(),
    shingle_words: int = 5,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for every ``(doc_id, text)`` row.

    Each text is ASCII-lowercased and reduced to its distinct shingles. A text with fewer than
    ``shingle_words`` words is a single shingle; a null or blank text has no shingles and no links.
    The similarity threshold is inclusive. ``component_id`` is the smallest id in the connected
    component. ``n_links`` is the number of linked rows, or null if ``config.count_links`` is false.
    Each row is a separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    with workspace(docs.sparkSession) as scratch:
        rows = _assign_duplicate_groups(docs, config, shingle_words, scratch)
        return materialize(
            rows.select(
                "doc_id",
                "n_shingles",
                coalesce("first.doc_id", "doc_id").alias("component_id"),
                when(lit(config.count_links), zeroifnull("n_links")).alias("n_links"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    config: MetricJoinConfig = MetricJoinConfig(),
    shingle_words: int = 5,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group, preserving all columns."""
    with workspace(docs.sparkSession) as scratch:
        rows = _assign_duplicate_groups(
            docs, replace(config, count_links=False), shingle_words, scratch
        )
        is_first = expr("row_hash = first.row_hash AND row_id = first.row_id").alias(
            "is_first"
        )
        duplicates = materialize(
            rows.where(col("first").isNotNull())
            .groupBy(*ROW_IDENTITY, is_first)
            .count()
            .where("NOT is_first OR count > 1")
        )
    unique_docs = filter_by_row_identity(docs, duplicates, "anti")
    duplicated_first_rows = duplicates.where("is_first")
    if duplicated_first_rows.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_row_identity(docs, duplicated_first_rows, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Tokens:
    """Return the sorted, distinct shingle hashes of each text."""
    words = hash_words(pc.ascii_lower(texts))
    sets = []
    for shingles, word_hashes in zip(
        words.shingles(shingle_words).per_text(), words.per_text()
    ):
        if 0 < len(word_hashes) < shingle_words:
            shingles = np.array([xxhash.xxh3_64_intdigest(word_hashes)], np.uint64)
        sets.append(np.sort(shingles))
    sorted_shingles = Tokens.from_counts(np.concatenate(sets), [*map(len, sets)])
    is_first = np.ones(len(sorted_shingles.hashes), bool)
    is_first[1:] = (np.diff(sorted_shingles.hashes) != 0) | (
        np.diff(sorted_shingles.owners) != 0
    )
    return sorted_shingles.where(is_first)


def _assign_duplicate_groups(
    docs: DataFrame, config: MetricJoinConfig, shingle_words: int, scratch: Scratch
) -> DataFrame:
    """Return every row with ``n_links`` and its group's ``first`` row, both null for singletons."""
    texts = docs.select("doc_id", *row_identity(), "text")
    profile_udf = make_sliced_udf(
        partial(
            _profile_shingle_sets,
            shingle_words=shingle_words,
            share=SAMPLE_RADIUS_FACTOR * config.radius,
        ),
        "set_hash long, set_check long, n_shingles long, counted array<long>",
    )
    profiles = scratch.save(
        texts.withColumn("profile", profile_udf("text")).select(
            "doc_id", *ROW_IDENTITY, "profile.*"
        )
    )
    first_row = F.min(
        struct(isnull("doc_id").alias("is_last"), "doc_id", *ROW_IDENTITY)
    )
    sets = scratch.save(
        profiles.where("n_shingles > 0")
        .groupBy(*_DIGEST_COLUMNS, "n_shingles")
        .agg(first_row.alias("first"), count("*").alias("n_copies"))
        .withColumn("set_id", monotonically_increasing_id())
    )

    candidates = _with_elements(
        _drop_isolated_sets(sets, profiles, config), texts, shingle_words, scratch
    )
    links = join_regions(
        _build_initial_regions(candidates, config, scratch), config, scratch
    )
    return lookup(
        profiles.drop("counted"),
        {_DIGEST_COLUMNS: _group_linked_sets(sets, links, scratch)},
        "left",
    )


def _profile_shingle_sets(
    texts: pa.Array, shingle_words: int, share: float
) -> pa.StructArray:
    """Return each set's digest, its size, and a hash-based sample of its shingles."""
    sets = shingle_sets(texts, shingle_words)
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, sets.per_text())), "<i8"
    )
    sampled = sets.where(sets.hashes <= share * 2.0**64)
    columns = [digests[::2], digests[1::2], sets.counts, sampled.to_lists()]
    return pa.StructArray.from_arrays(
        columns, [*_DIGEST_COLUMNS, "n_shingles", "counted"]
    )


def _min_overlap(size_col: str, config: MetricJoinConfig) -> Column:
    """Return the minimum number of shingles a set must share with another to link with it."""
    numerator, denominator = config.ratio.as_integer_ratio()
    return expr(f"({size_col} * {numerator}L + {denominator - 1}) div {denominator}")


def _drop_isolated_sets(
    sets: DataFrame, profiles: DataFrame, config: MetricJoinConfig
) -> DataFrame:
    """Drop sets that cannot link because too many of their shingles occur in no other set.

    Counting only sampled shingles gives a lower bound on that number, so the filter may keep an
    isolated set but never drops one that has a link. It prunes most of a corpus.
    """
    unique_counts = (
        profiles.select("set_hash", explode("counted").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_hash").alias("set_hash"), F.max("set_hash").alias("last"))
        .where("set_hash = last")
        .groupBy("set_hash")
        .agg(count("*").alias("n_own"))
    )
    has_hash_collision = count("*").over(Window.partitionBy("set_hash")) > 1
    may_link = col("n_shingles") - zeroifnull("n_own") >= _min_overlap(
        "n_shingles", config
    )
    flagged = sets.join(unique_counts, "set_hash", "left").withColumn(
        "may_link", may_link | has_hash_collision
    )
    return flagged.where("may_link")


def _with_elements(
    sets: DataFrame, texts: DataFrame, shingle_words: int, scratch: Scratch
) -> DataFrame:
    """Return ``(set_id, n_copies, elements)`` by shingling the text of each set's first row."""
    row_keys = scratch.save(
        sets.select("first.row_hash", "first.row_id", "set_id", "n_copies")
    )
    shingle_udf = make_sliced_udf(
        lambda x: shingle_sets(x, shingle_words).to_lists(), "array<long>"
    )
    joined = join_texts(texts, ROW_IDENTITY, row_keys).withColumn(
        "elements", shingle_udf("text")
    )
    joined = scratch.save(joined.select("set_id", "n_copies", "elements"))
    has_duplicate_rows = joined.count() > row_keys.count()
    return (
        scratch.save(joined.dropDuplicates(["set_id"]))
        if has_duplicate_rows
        else joined
    )


def _build_initial_regions(
    sets: DataFrame, config: MetricJoinConfig, scratch: Scratch
) -> DataFrame:
    """Assign sets to regions so that any two linked sets share at least one region.

    Each replica of a set is marked with that set's earlier regions.
    """
    postings = sets.selectExpr(
        "set_id", "size(elements) AS n", "explode(elements) AS shingle"
    )
    shared_shingles = scratch.advance(
        "index", postings.groupBy("shingle").count().where("count > 1")
    )
    frequency_window = Window.partitionBy("set_id").orderBy(desc("count"), "shingle")
    prefix_index = scratch.advance(
        "index",
        lookup(postings, {"shingle": shared_shingles})
        .withColumn("place", row_number().over(frequency_window))
        .where(col("place") >= _min_overlap("n", config))
        .select("set_id", "shingle"),
    )
    pivots = prefix_index.groupBy("shingle").agg(
        F.min("set_id").alias("pivot"), count("*").alias("n")
    )
    set_pivots = lookup(prefix_index, {"shingle": scratch.save(pivots.where("n > 1"))})
    set_pivots = scratch.save(set_pivots.select("set_id", "pivot").distinct())

    # Sets in a cluster share the same few pivots. Merge them to avoid joining the cluster repeatedly.
    pivot_regions = (
        set_pivots.groupBy("set_id")
        .agg(collect_list("pivot").alias("pivots"))
        .selectExpr("explode(pivots) AS pivot", "array_min(pivots) AS region")
        .groupBy("pivot")
        .agg(F.min("region").alias("region"))
    )
    regions = (
        lookup(set_pivots, {"pivot": scratch.save(pivot_regions)})
        .groupBy("set_id")
        .agg(sort_array(collect_set("region")).alias("regions"))
    )
    return (
        sets.join(regions, "set_id")
        .select("*", posexplode("regions").alias("n_earlier", "region"))
        .withColumn("marks", F.slice("regions", 1, "n_earlier"))
    )


def _group_linked_sets(
    sets: DataFrame, links: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return ``(*_DIGEST_COLUMNS, first, n_links)`` for sets with a link or an exact duplicate."""
    labels = component_labels(links.select("set_id", "hub"), scratch).toDF(
        "set_id", "group"
    )
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    labeled = scratch.save(
        sets.join(labels, "set_id", "left")
        .where("n_copies > 1 OR group IS NOT NULL")
        .join(link_counts, "set_id", "left")
        .selectExpr(
            *_DIGEST_COLUMNS,
            "first AS own",
            "coalesce(group, set_id) AS group",
            "zeroifnull(n_links) + n_copies - 1 AS n_links",
        )
    )
    first_rows = scratch.save(labeled.groupBy("group").agg(F.min("own").alias("first")))
    return scratch.save(
        lookup(labeled, {"group": first_rows}).select(
            *_DIGEST_COLUMNS, "first", "n_links"
        )
    )
