"""Exact Jaccard similarity join over all passages in the given runs of shingles.

Uses prefix filtering (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", 2007):
similar sets must share one of their rarest elements, so those serve as join keys. Shingles unique
to one document cannot match and are masked, then identical passages are deduplicated. Large groups
are split into tiles: total work is quadratic in their distinct passages, but bounded per tile.

A *probe* is a passage that searches for an earlier match among the *indexed* passages.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    inline,
    lit,
    posexplode,
    shiftright,
    struct,
    xxhash64,
)

from stratafit.llm.tables import repartition_by_keys
from stratafit.llm.words import Tokens, make_sliced_udf
from stratafit.operators.joins import lookup
from stratafit.sources.scratch import Scratch

# Approximate number of passages on each side (probe and indexed) of a tile.
TILE_SIDE = 512
_BLANK_HASH = 0
# Prevents floating-point error from raising the minimum overlap required by the prefix filter.
_EPSILON = 1e-9
_RUN_KEYS = ["doc_id", "start"]
_PASSAGES_SCHEMA = "array<struct<at int, size int, members binary, keys array<long>>>"
_MATCHES_SCHEMA = "array<struct<content long, first int, end int, source_id long>>"


def find_additional_ranges(
    runs: DataFrame, span: int, min_similarity: float, scratch: Scratch
) -> DataFrame:
    """Return ``(doc_id, first, end, source_id)`` for passages similar to an earlier document's.

    ``runs`` has columns ``(doc_id, start, shingles, known)``, where ``known`` lists the already
    matched ranges, relative to ``start``, that can be skipped. Results are trimmed to shared
    shingles.
    """
    udf_kwargs = {"span": span, "min_similarity": min_similarity}
    shared_runs = scratch.advance("sources", _with_shared_shingles(runs, scratch))

    def extract_passages(df: DataFrame, as_probes: bool) -> DataFrame:
        extract_udf = make_sliced_udf(
            partial(_extract_candidate_passages, as_probes=as_probes, **udf_kwargs),
            _PASSAGES_SCHEMA,
        )
        run = struct("shingles", "shared", "known" if as_probes else "wanted")
        return (
            df.select(*_RUN_KEYS, extract_udf(run).alias("passages"))
            .select(*_RUN_KEYS, inline("passages"))
            .withColumn("content", xxhash64("members", "size"))
        )

    def deduplicate(df: DataFrame, doc_id_agg: str) -> DataFrame:
        by_content = df.groupBy("content", "size", "members", "keys")
        return by_content.agg(expr(f"bigint({doc_id_agg}) AS doc_id"))

    probes = scratch.save(extract_passages(shared_runs, as_probes=True))
    # Materialize the runs to release upstream shuffles before generating the much larger passages.
    probed_runs = scratch.advance(
        "sources", _with_probed_keys(shared_runs, probes, scratch)
    )
    indexed = extract_passages(probed_runs, as_probes=False)
    passages = scratch.advance(
        "sources",
        deduplicate(probes, "max(doc_id)")
        .withColumn("is_probe", lit(True))
        .union(deduplicate(indexed, "min(doc_id)").withColumn("is_probe", lit(False))),
    )
    compare_udf = make_sliced_udf(
        partial(_compare_tiles, **udf_kwargs), _MATCHES_SCHEMA
    )
    tile_matches = _build_tiles(passages, scratch).select(
        compare_udf("tile").alias("matches")
    )
    matches = scratch.save(
        _drop_contained_matches(tile_matches.select(inline("matches")))
    )
    return (
        lookup(
            probes.selectExpr("doc_id", "start + at AS start", "content"),
            {"content": matches},
        )
        .select(*_RUN_KEYS, inline("matches"))
        .where("source_id < doc_id")
        .selectExpr(
            "doc_id", "start + first AS first", "start + end AS end", "source_id"
        )
    )


def _with_shared_shingles(runs: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``shared``: the positions and frequencies of shingles found in multiple documents."""
    occurrences = runs.select(*_RUN_KEYS, posexplode("shingles").alias("at", "shingle"))
    frequencies = scratch.save(
        occurrences.groupBy("shingle")
        .agg(count("*"), F.min("doc_id"), F.max("doc_id"))
        .toDF("shingle", "n", "first_id", "last_id")
        .where("first_id < last_id")
        .drop("last_id")
    )
    occurrence = struct("at", "n", expr("first_id < doc_id AS is_old"))
    shared = lookup(occurrences, {"shingle": frequencies}).groupBy(*_RUN_KEYS)
    return shared.agg(collect_list(occurrence).alias("shared")).join(
        runs.hint("merge"), _RUN_KEYS
    )


def _with_probed_keys(
    runs: DataFrame, probes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Keep runs with a shingle that a later probe uses as a key, adding the keys as ``wanted``."""
    probe_keys = scratch.save(
        probes.select("doc_id", explode("keys").alias("key"))
        .groupBy(expr("key >> 2").alias("stem"))
        .agg(collect_set("key").alias("keys"), F.max("doc_id").alias("last_id"))
    )
    hash_prefixes = runs.selectExpr(*_RUN_KEYS, "explode(shingles) AS stem").withColumn(
        "stem", shiftright("stem", 2)
    )
    matched = (
        lookup(hash_prefixes, {"stem": probe_keys})
        .where("doc_id < last_id")
        .groupBy(*_RUN_KEYS)
    )
    return matched.agg(flatten(collect_list("keys")).alias("wanted")).join(
        runs, _RUN_KEYS
    )


def _build_tiles(passages: DataFrame, scratch: Scratch) -> DataFrame:
    """Group passages into tiles that pair each probe with every indexed passage sharing a key."""
    keyed = passages.withColumn("key", explode("keys")).drop("keys")
    grid_sizes = scratch.save(
        keyed.groupBy("key")
        .agg(
            expr(f"ceil(count_if(is_probe) / {TILE_SIDE}) AS n_rows"),
            expr(f"ceil(count_if(NOT is_probe) / {TILE_SIDE}) AS n_columns"),
            expr("min(doc_id) FILTER (WHERE NOT is_probe) AS first_id"),
            expr("max(doc_id) FILTER (WHERE is_probe) AS last_id"),
        )
        .where("first_id < last_id")
        .select("key", "n_rows", "n_columns")
    )
    row_tiles = "transform(sequence(0, n_columns - 1), n -> pmod(content, n_rows) * n_columns + n)"
    column_tiles = "transform(sequence(0, n_rows - 1), n -> n * n_columns + pmod(content, n_columns))"
    replicated = lookup(keyed, {"key": grid_sizes}).withColumn(
        "number", explode(expr(f"if(is_probe, {row_tiles}, {column_tiles})"))
    )
    tile = collect_list(struct("members", "content", "doc_id", "size", "is_probe"))
    return (
        repartition_by_keys(replicated, "key", "number")
        .groupBy("key", "number")
        .agg(tile.alias("tile"))
    )


def _drop_contained_matches(matches: DataFrame) -> DataFrame:
    """Group matches by content, dropping any contained in one with the same or an earlier source."""
    is_contained = "b != a AND b.source_id <= a.source_id AND b.first <= a.first AND b.end >= a.end"
    return (
        matches.groupBy("content", "first", "end")
        .agg(F.min("source_id").alias("source_id"))
        .groupBy("content")
        .agg(collect_list(struct("first", "end", "source_id")).alias("found"))
        .selectExpr(
            "content",
            f"filter(found, a -> NOT exists(found, b -> {is_contained})) AS matches",
        )
    )


def _extract_candidate_passages(
    runs: pa.StructArray, span: int, min_similarity: float, as_probes: bool
) -> pa.ListArray:
    """Return each run's passages with enough shared shingles to match, as ``_PASSAGES_SCHEMA``.

    The last field of each run prunes candidates without losing matches: a probe must extend beyond
    the ``known`` ranges, and an indexed passage must have one of the ``wanted`` keys.
    """
    shingle_lists, shared, pruning_lists = runs.flatten()
    shingles = _as_tokens(shingle_lists)
    hashes = shingles.hashes
    frequencies = np.zeros(len(hashes), np.int64)
    can_match = np.zeros(len(hashes), bool)
    run_offsets, offsets, shared_counts, seen_earlier = _flatten_struct_lists(
        shared, shingles
    )
    frequencies[run_offsets + offsets], can_match[run_offsets + offsets] = (
        shared_counts,
        seen_earlier if as_probes else True,
    )

    starts = shingles.run_starts(span)
    cum_unmatchable = np.append(0, np.cumsum(~can_match & (shingles.lags() == 0)))
    cum_matchable = np.append(0, np.cumsum(can_match))
    n_unmatchable, n_matchable = (
        cumsum[starts + span] - cumsum[starts]
        for cumsum in (cum_unmatchable, cum_matchable)
    )
    upper_bound = n_matchable / np.maximum(n_matchable + n_unmatchable, 1)
    starts = starts[(n_matchable > 0) & (upper_bound >= min_similarity)]
    if as_probes:
        run_offsets, first, end = _flatten_struct_lists(pruning_lists, shingles)
        known_ends = np.zeros(len(hashes), np.int64)
        positions = np.flatnonzero(can_match)
        np.maximum.at(known_ends, run_offsets + first, run_offsets + end)
        first_pos = positions[cum_matchable[starts]]
        last_pos = positions[cum_matchable[starts + span] - 1]
        starts = starts[np.maximum.accumulate(known_ends)[first_pos] <= last_pos]
    else:
        probe_keys = _as_tokens(pruning_lists)
        starts = starts[_may_match_probe(shingles, starts, span, probe_keys)]

    positions = starts[:, None] + np.arange(span)
    sizes, keys = _prefix_filter_keys(
        hashes, frequencies, positions, min_similarity, as_probes
    )
    if not as_probes:
        keys_by_run = Tokens(
            keys.hashes, keys.bounds[np.searchsorted(starts, shingles.bounds)]
        )
        keys = keys.where(_isin_by_run(keys_by_run, probe_keys))
        starts, sizes, counts = (
            x[keys.counts > 0] for x in (starts, sizes, keys.counts)
        )
        keys = Tokens.from_counts(keys.hashes, counts)
    masked = np.where(frequencies > 0, hashes, _BLANK_HASH)
    members = pa.array(
        [masked[pos : pos + span].tobytes() for pos in starts.tolist()], pa.binary()
    )
    offsets = starts - shingles.bounds[shingles.owners[starts]]
    columns = [
        offsets.astype(np.int32),
        sizes.astype(np.int32),
        members,
        keys.to_lists(),
    ]
    rows = pa.StructArray.from_arrays(columns, ["at", "size", "members", "keys"])
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, shingles.bounds).astype(np.int32), rows
    )


def _may_match_probe(
    shingles: Tokens, starts: np.ndarray, span: int, probe_keys: Tokens
) -> np.ndarray:
    """Cheaply prefilter passages to avoid ranking the shingles of most of them.

    A full passage (one without repeated shingles) must contain the shingle of a probe key.
    """
    full_keys = probe_keys.where(probe_keys.hashes & 1 == 1)
    is_probed = _isin_by_run(
        *(Tokens(x.hashes >> 2, x.bounds) for x in (shingles, full_keys))
    )
    lags = shingles.lags()
    cum_hits = np.append(0, np.cumsum(is_probed | ((lags > 0) & (lags < span))))
    return cum_hits[starts + span] > cum_hits[starts]


def _isin_by_run(tokens: Tokens, test_tokens: Tokens) -> np.ndarray:
    """Return a mask of the tokens that also occur in ``test_tokens`` for the same run."""
    return pc.is_in(tokens.keys, pa.array(test_tokens.keys)).to_numpy(
        zero_copy_only=False
    )


def _as_tokens(lists: pa.ListArray) -> Tokens:
    hashes = lists.flatten().to_numpy().view(np.uint64)
    return Tokens.from_counts(hashes, lists.value_lengths().to_numpy())


def _flatten_struct_lists(lists: pa.ListArray, shingles: Tokens) -> list[np.ndarray]:
    """Flatten per-run struct lists into each struct's run offset, then one array per field."""
    run_offsets = np.repeat(shingles.bounds[:-1], lists.value_lengths().to_numpy())
    return [run_offsets, *map(np.asarray, lists.flatten().flatten())]


def _prefix_filter_keys(
    hashes: np.ndarray,
    frequencies: np.ndarray,
    positions: np.ndarray,
    min_similarity: float,
    as_probes: bool,
) -> tuple[np.ndarray, Tokens]:
    """Return the distinct shingle count and prefix filter keys for each row of ``positions``.

    Keys come from the rarest shingles. Most passages are *full*, meaning they have no repeated
    shingles. Matching a full passage requires a larger overlap and therefore fewer keys, so a key's
    two low bits encode whether the probe and the indexed passage are full.
    """
    span = positions.shape[1]
    _, unique_idx, codes = np.unique(hashes, return_index=True, return_inverse=True)
    freq_order = np.argsort(frequencies[unique_idx], kind="stable")
    ranks = np.sort(np.argsort(freq_order).astype(np.int32)[codes][positions], axis=1)
    hash_prefixes = hashes[unique_idx[freq_order]] >> 2 << 2
    is_shared = frequencies[unique_idx[freq_order]] > 0
    is_first = np.diff(ranks, axis=1, prepend=np.int32(-1)) != 0
    sizes = is_first.sum(axis=1)
    n_remaining = np.cumsum(is_first[:, ::-1], axis=1, dtype=np.int32)[:, ::-1]
    min_overlaps = (
        np.stack([sizes, (sizes + span) / (1 + min_similarity)], axis=1)
        * min_similarity
    )
    in_prefix = n_remaining[:, :, None] >= min_overlaps[:, None, :] - _EPSILON
    rows, columns, other_full = np.nonzero(
        in_prefix & (is_first & is_shared[ranks])[:, :, None]
    )
    own_full = sizes[rows] == span
    flags = 2 * own_full + other_full if as_probes else 2 * other_full + own_full
    keys = hash_prefixes[ranks[rows, columns]] | flags.astype(np.uint64)
    return sizes, Tokens.from_counts(keys, np.bincount(rows, minlength=len(positions)))


def _compare_tiles(
    tiles: pa.ListArray, span: int, min_similarity: float
) -> list[list[tuple]]:
    packed, *fields = tiles.flatten().flatten()
    members = Tokens.from_bytes(packed).hashes.reshape(-1, span)
    content_hashes, doc_ids, sizes, is_probe = map(np.asarray, fields)
    tile_ends = np.cumsum(tiles.value_lengths().to_numpy())
    results = []
    for tile in np.split(np.arange(len(doc_ids)), tile_ends[:-1]):
        tile = tile[np.argsort(doc_ids[tile])]
        probes = tile[is_probe[tile]]
        indexed = tile[~is_probe[tile]]
        probe_columns, probe_matrix, indexed_matrix = _build_incidence_matrices(
            members[probes], members[indexed]
        )
        n_shared = (
            probe_matrix.astype(np.float32) @ indexed_matrix.astype(np.float32).T
        ).astype(np.int32)
        similarities = n_shared / (sizes[probes, None] + sizes[indexed] - n_shared)
        is_match = (similarities >= min_similarity) & (
            doc_ids[indexed] < doc_ids[probes, None]
        )
        rows, columns = np.nonzero(is_match)
        is_shared = indexed_matrix[columns[:, None], probe_columns[rows]]
        first = is_shared.argmax(axis=1)
        end = span - is_shared[:, ::-1].argmax(axis=1)
        _, earliest_idx = np.unique(
            (rows * span + first) * (span + 1) + end, return_index=True
        )
        matches = np.stack(
            [content_hashes[probes[rows]], first, end, doc_ids[indexed[columns]]]
        )
        results.append(list(zip(*matches[:, earliest_idx].tolist(), strict=True)))
    return results


def _build_incidence_matrices(
    own: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each ``own`` shingle's column index and both sides' passage-by-shingle matrices.

    Column 0 is always false and represents shingles that are masked or occur on only one side.
    """
    vocabulary = np.union1d(
        np.intersect1d(own, other), np.array([_BLANK_HASH], np.uint64)
    )
    sides = []
    for members in (own, other):
        columns = (np.searchsorted(vocabulary, members) % len(vocabulary)).astype(
            np.int32
        )
        columns[vocabulary[columns] != members] = 0
        incidence = np.zeros((len(members), len(vocabulary)), bool)
        incidence[np.arange(len(members))[:, None], columns] = columns > 0
        sides.append((columns, incidence))
    return *sides[0], sides[1][1]
