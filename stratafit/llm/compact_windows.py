"""Executor-side compact window indexing, interval join, and exact passage verification.

For each hash function, build the Cartesian tree of a text's shingles: the smallest hash is the
root, and the shingles to its left and right form its subtrees. Every passage that lies within a
node's subtree and contains the node has that node's hash as its min-hash, so one *compact window*
``(left, center, right)`` represents all of them (Feng and Deng, "Allign", SIGMOD 2021). Only about
``2 / span`` of the nodes have a subtree wide enough for a passage of ``span`` shingles.

Positions are zero-based shingle offsets, and ranges are half-open.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stratafit.llm.words import Tokens, mix64, sliding_reduce

TEXT_INDEX_SCHEMA = (
    "windows array<struct<place long, signature long, is_first boolean>>,"
    " echoes array<struct<first int, end int, lag int>>"
)
COMPARISON_SCHEMA = "similar array<struct<first int, end int>>, unexplained array<struct<first int, content long>>"
_POSITION_BITS = np.uint64(2**32 - 1)


def index_texts(shingles: Tokens, span: int, n_hashes: int) -> pa.StructArray:
    """Return each text's compact windows and repeated ranges as ``TEXT_INDEX_SCHEMA``.

    ``echoes`` lists the ranges in which every passage repeats the one ``lag`` shingles earlier.
    These ranges need no windows, which avoids one window per position in a text that repeats a
    single word.

    Windows dominate a search's data volume, so each is packed into one integer, ``place``. In base
    ``span + 1``, its last two digits are the left and right extents of the window's passages
    relative to the center, and the leading digits are the center.
    """
    passages = shingles.shingles(span)
    lags = passages.lags()
    edges = np.flatnonzero(np.diff(lags, prepend=0, append=0) != 0)
    starts, ends = (edge[lags[edges[:-1]] > 0] for edge in (edges[:-1], edges[1:]))
    repeats = _group_by_text(passages, {"first": starts, "end": ends}, lag=lags[starts])
    windows = compact_windows(shingles, span, n_hashes, lags == 0)
    *positions, signatures, is_first = windows.flatten().flatten()
    left, center, right = (np.asarray(column).astype(np.int64) for column in positions)
    digits = (
        center,
        np.minimum(center - left, span - 1),
        np.minimum(right - center, span),
    )
    packed_positions = np.ravel_multi_index(
        digits, (center.max(initial=0) + 1, span + 1, span + 1)
    )
    names = ["place", "signature", "is_first"]
    packed_windows = pa.StructArray.from_arrays(
        [packed_positions, signatures, is_first], names
    )
    windows = pa.ListArray.from_arrays(windows.offsets, packed_windows)
    return pa.StructArray.from_arrays([windows, repeats], ["windows", "echoes"])


def compact_windows(
    shingles: Tokens, span: int, n_hashes: int, mask: np.ndarray
) -> pa.ListArray:
    """Return each text's windows that contain a passage selected by ``mask``.

    Windows are built for every hash function. A ``signature`` identifies a shingle and a hash
    function, and ``is_first`` marks its first window in the text. Hash ties resolve to the leftmost
    position.
    """
    starts = shingles.run_starts(span)
    trees = [
        _find_wide_nodes(shingles, starts, mask, span, seed) for seed in range(n_hashes)
    ]
    columns = [np.concatenate(column) for column in zip(*trees, strict=True)]
    order = np.argsort(columns[2], kind="stable")
    signatures, left, center, right = (column[order] for column in columns)
    is_first = Tokens(signatures, np.searchsorted(center, shingles.bounds)).lags() == 0
    positions = {"left": left, "center": center, "right": right}
    return _group_by_text(
        shingles, positions, signature=signatures.view(np.int64), is_first=is_first
    )


def min_hash_order(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Return unique sort keys that order shingles by their seeded hash, then by position."""
    multiplier = mix64(np.array([seed + 1], np.uint64)) | np.uint64(1)
    keys = hashes * multiplier
    keys &= ~_POSITION_BITS
    keys |= np.arange(len(hashes), dtype=np.uint64)
    return keys


def join_intervals(
    collisions: pa.ListArray, span: int, min_collisions: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Find the passages whose min-hash collides under at least ``min_collisions`` hash functions.

    ``collisions`` lists each text's windows with a previously seen signature, along with the source
    location, as ``(left, center, right, source_id, source_center)``. Yields ``(text_index,
    source_id, shift, start, end)``: passages starting in this range are candidate matches for those
    starting ``shift`` positions later in the source. A single sweep over the interval endpoints
    handles all texts, regardless of their length.
    """
    left, center, right, source_id, source_center = map(
        np.asarray, collisions.flatten().flatten()
    )
    text_index = np.repeat(
        np.arange(len(collisions)), collisions.value_lengths().to_numpy()
    )
    edges = np.stack(
        [np.maximum(left, center - span + 1), np.minimum(center, right - span) + 1]
    )
    points, point_indices = np.unique((text_index << 32) + edges, return_inverse=True)
    starts, ends = point_indices.reshape(edges.shape)
    candidates = np.flatnonzero(_coverage(starts, ends, len(points)) >= min_collisions)
    low = np.searchsorted(candidates, starts)
    high = np.searchsorted(candidates, ends)
    hit = low < high
    alignments = np.stack([text_index, source_id, source_center - center])[:, hit]
    alignments, *runs = _merge_ranges_by_key(
        alignments, candidates[low[hit]], candidates[high[hit] - 1] + 1
    )
    return zip(
        *alignments.tolist(), *(points[np.stack(runs)] % 2**32).tolist(), strict=True
    )


def merge_ranges(
    ranges: Iterable[tuple[int, int, object]],
) -> list[tuple[int, int, set]]:
    """Merge adjacent or overlapping ``(start, end, label)`` ranges and collect their labels."""
    merged: list[tuple[int, int, set]] = []
    for start, end, label in sorted(ranges, key=lambda row: row[0]):
        labels = set()
        if merged and start <= merged[-1][1]:
            start, previous_end, labels = merged.pop()
            end = max(end, previous_end)
        labels.add(label)
        merged.append((start, end, labels))
    return merged


def propagate_ranges_to_repeats(
    ranges: list[tuple], repeats: list[tuple], span: int
) -> list[tuple]:
    """Propagate ``(start, end, label)`` ranges to later repeats of the passages they contain."""
    range_ids = np.full(repeats[-1][1] if repeats else 0, -1)
    for index, (start, end, _) in enumerate(ranges):
        range_ids[start : max(end - span + 1, 0)] = index
    for start, end, lag in repeats:
        inherited = np.resize(range_ids[start - lag : start], end - start)
        range_ids[start:end] = np.maximum(range_ids[start:end], inherited)
    edges = np.flatnonzero(np.diff(range_ids, prepend=-1, append=-1)).tolist()
    return [
        (start, end + span - 1, ranges[range_ids[start]][2])
        for start, end in itertools.pairwise(edges)
        if range_ids[start] >= 0
    ]


def compare_runs(
    query: Tokens, source: Tokens, span: int, min_similarity: float
) -> pa.StructArray:
    """Compare each pair of aligned shingle runs and return the results as ``COMPARISON_SCHEMA``.

    The source run may be shorter than the query run. Similar ranges are trimmed to shared shingles
    to preserve the words around a quotation. A passage not fully contained in a similar range is
    reported as ``unexplained``, since another text may match it in full.
    """
    passages = query.shingles(span)
    is_unmatched = np.ones(len(passages.hashes), bool)
    similar = [[] for _ in query.counts]
    for run in _prefilter_runs(query, source, span, min_similarity):
        pair = (
            side.hashes[side.bounds[run] : side.bounds[run + 1]]
            for side in (query, source)
        )
        similar[run] = _find_similar_ranges(*pair, span, min_similarity)
        for start, end in similar[run]:
            is_unmatched[passages.bounds[run] :][start : max(end - span + 1, 0)] = False
    hashes = passages.hashes[is_unmatched].view(np.int64)
    unmatched = _group_by_text(
        passages, {"first": np.flatnonzero(is_unmatched)}, content=hashes
    )
    ranges = pa.array(
        similar, pa.list_(pa.struct({"first": pa.int32(), "end": pa.int32()}))
    )
    return pa.StructArray.from_arrays([ranges, unmatched], ["similar", "unexplained"])


def window_similarities(query: np.ndarray, source: np.ndarray, span: int) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair of aligned ``span``-shingle windows."""
    n_union = _count_distinct_in_windows(np.stack([query, source], axis=1), span)
    n_total = _count_distinct_in_windows(
        query[:, None], span
    ) + _count_distinct_in_windows(source[:, None], span)
    return (n_total - n_union) / n_union


def _merge_ranges_by_key(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Merge adjacent or overlapping ranges with the same key (one column of ``keys`` per range)."""
    order = np.lexsort([starts, *keys[::-1]])
    keys = keys[:, order]
    starts = starts[order]
    ends = ends[order]
    # Offset each key's ranges past all earlier ones so one running maximum works across all keys.
    offsets = np.cumsum(np.diff(keys, prepend=keys[:, :1]).any(axis=0)) * (
        ends.max(initial=0) + 1
    )
    previous_max_ends = np.append(-1, np.maximum.accumulate(ends + offsets))[:-1]
    group_starts = np.flatnonzero(starts + offsets > previous_max_ends)
    return [
        keys[:, group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    ]


def _prefilter_runs(
    query: Tokens, source: Tokens, span: int, min_similarity: float
) -> np.ndarray:
    """Return the indices of runs with a passage that could reach ``min_similarity``.

    Counting a passage's shingles that occur anywhere in the source run gives an upper bound on its
    similarity. Most candidates share only one short line.
    """
    is_shared = pc.is_in(query.keys, pa.array(source.keys)).to_numpy(
        zero_copy_only=False
    )
    shared, unshared = (
        np.append(0, np.cumsum(mask))
        for mask in (is_shared, ~is_shared & (query.lags() == 0))
    )
    starts = query.run_starts(span)
    n_shared, n_unshared = (
        cumsum[starts + span] - cumsum[starts] for cumsum in (shared, unshared)
    )
    upper_bound = n_shared / np.maximum(n_shared + n_unshared, 1)
    return np.unique(query.owners[starts[upper_bound >= min_similarity]])


def _find_similar_ranges(
    query: np.ndarray, source: np.ndarray, span: int, min_similarity: float
) -> list[tuple[int, int]]:
    if np.array_equal(query, source):
        return [(0, len(query))]
    if len(source) < span:
        return []
    is_similar = (
        window_similarities(query[: len(source)], source, span) >= min_similarity
    )
    ranges = []
    for start, end in np.flatnonzero(np.diff(is_similar, prepend=0, append=0)).reshape(
        -1, 2
    ):
        covered = slice(start, end + span - 1)
        source_hashes = set(source[covered].tolist())
        shared = [
            pos
            for pos, x in enumerate(query[covered].tolist(), start)
            if x in source_hashes
        ]
        ranges.append((shared[0], shared[-1] + 1))
    return ranges


def _group_by_text(
    tokens: Tokens, positions: dict[str, np.ndarray], **extras: np.ndarray
) -> pa.Array:
    """Group rows sorted by text into one list of structs per text, with text-relative positions."""
    text_ids = tokens.owners[next(iter(positions.values()))]
    fields = {
        name: (x - tokens.bounds[text_ids]).astype(np.int32)
        for name, x in positions.items()
    }
    rows = pa.StructArray.from_arrays(
        [*fields.values(), *extras.values()], [*fields, *extras]
    )
    offsets = np.searchsorted(text_ids, np.arange(len(tokens.bounds)))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), rows)


def _find_wide_nodes(
    shingles: Tokens, starts: np.ndarray, mask: np.ndarray, span: int, seed: int
) -> list[np.ndarray]:
    """Return the signature, left, center and right of the wide nodes in each text's Cartesian tree.

    A node is wide if and only if it is the minimum of some ``span`` consecutive shingles. Its
    ancestors are also wide, so the nearest smaller wide nodes on both sides delimit its subtree.
    """
    minima = sliding_reduce(np.minimum, min_hash_order(shingles.hashes, seed), span)[
        starts
    ]
    changes = np.flatnonzero(np.append(len(minima) > 0, minima[1:] != minima[:-1]))
    keys = minima[changes]
    centers = (keys & _POSITION_BITS).astype(np.int64)
    text_ids = shingles.owners[centers]
    prev_pos = np.append(centers, -1)[_previous_smaller(keys)]
    next_pos = np.append(centers[::-1], len(shingles.hashes))[
        _previous_smaller(keys[::-1])
    ][::-1]
    columns = [
        shingles.hashes[centers] + np.uint64(seed),
        np.maximum(prev_pos + 1, shingles.bounds[text_ids]),
        centers,
        np.minimum(next_pos, shingles.bounds[text_ids + 1]),
    ]
    is_selected = np.logical_or.reduceat(mask, changes)
    return [column[is_selected] for column in columns]


def _previous_smaller(keys: np.ndarray) -> np.ndarray:
    """Find the index of each key's previous smaller key by pointer jumping, or -1 if none."""
    previous = np.arange(len(keys)) - 1
    active = np.arange(len(keys))
    is_tied = np.diff(keys & ~_POSITION_BITS, prepend=keys[:1]) == 0
    tie_starts = np.maximum.accumulate(np.where(is_tied, 0, active))
    while len(
        active := active[
            (previous[active] >= 0) & (keys[previous[active]] > keys[active])
        ]
    ):
        previous[active] = previous[tie_starts[previous[active]]]
    return previous


def _coverage(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the intervals covering each position in ``range(size)``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size])


def _count_distinct_in_windows(rows: np.ndarray, span: int) -> np.ndarray:
    """Count distinct values per sliding window of ``span`` rows by counting first occurrences."""
    order = np.argsort(rows, axis=None, kind="stable")
    positions = order // rows.shape[1]
    values = rows.ravel()[order]
    starts = np.maximum(positions - span + 1, 0)
    repeats = np.flatnonzero(values[1:] == values[:-1])
    starts[repeats + 1] = np.maximum(starts[repeats + 1], positions[repeats] + 1)
    return _coverage(starts, positions + 1, len(rows))[: len(rows) - span + 1]
