"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from dataclasses import replace

import pytest

from stratafit.llm import metric_join, plans
from stratafit.llm.metric_join import MetricJoinConfig, join_regions
from stratafit.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from stratafit.session import create_small_df
from stratafit.sources.scratch import Scratch
from tests.comparing import sorted_rows
from tests.llm.corpus import (
    documents,
    replace_words,
    make_text,
    read_sample_rows,
    with_clashing_columns,
    words,
)

TINY_METRIC_JOIN = MetricJoinConfig(n_pivots=4, leaf_size=6, block_sets=8)
MEMBERS_SCHEMA = (
    "region long, set_id long, n_copies long, elements array<long>, marks array<long>"
)


def find_similar_sets(sets: list[set], threshold_pct: int = 80) -> list[list[int]]:
    neighbors = [[] for _ in sets]
    for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= threshold_pct * (
            len(a) + len(b) - overlap
        ):
            neighbors[i].append(j)
            neighbors[j].append(i)
    return neighbors


def brute_force_clusters(docs, threshold_pct: int = 80) -> list[tuple]:
    def hash_shingles(text):
        tokens = (text or "").encode().lower().split()
        return {
            hash(tuple(tokens[n : n + 5]))
            for n in range(max(len(tokens) - 4, 1))
            if tokens
        }

    shingle_sets = [hash_shingles(text) for _, text in docs]
    doc_ids = [doc_id for doc_id, _ in docs]
    neighbors = find_similar_sets(shingle_sets, threshold_pct)
    components, previous = doc_ids, None
    while components != previous:
        previous = components
        components = [
            min(previous[j] for j in [i, *adjacent])
            for i, adjacent in enumerate(neighbors)
        ]
    return sorted(zip(doc_ids, map(len, shingle_sets), components, map(len, neighbors)))


def clustered_texts() -> list[tuple[int, str]]:
    """Generate one large cluster, a long chain, small clusters, exact duplicates and borderline pairs."""
    rng = random.Random(0)
    hot_words = words(120, "hot")
    chain_words = words(400, "road")
    texts = [
        replace_words(hot_words, rng.sample(range(120), n % 6), n % 4)
        for n in range(120)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 6)]
    texts += [words(n, cluster) for cluster in range(12) for n in (104, 84, 83, 68)]
    texts += [words(60, "common") + words(n, ("own", n)) for n in range(40)] + [
        hot_words
    ] * 20
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("percent", [80, 55])
def test_groups_and_link_counts_match_brute_force(spark, percent):
    docs = clustered_texts()
    groups_df = near_duplicate_groups(
        documents(spark, docs), replace(TINY_METRIC_JOIN, threshold=percent / 100)
    )
    assert sorted_rows(groups_df) == brute_force_clusters(docs, percent)


def test_skipping_cluster_core_does_not_split_groups(spark):
    docs = clustered_texts()
    deduplicated_df = drop_near_duplicates(documents(spark, docs), TINY_METRIC_JOIN)
    assert sorted_rows(deduplicated_df) == [
        docs[doc_id] for doc_id in sorted({x[2] for x in brute_force_clusters(docs)})
    ]


def test_link_counting_scales_linearly_for_templated_documents(spark, monkeypatch):
    def spy_ring_tiles(*args, ring_tiles=metric_join._ring_tiles):
        tiles_df = ring_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    tile_row_counts, template = [], words(200, "form")
    monkeypatch.setattr(metric_join, "_ring_tiles", spy_ring_tiles)
    texts = [replace_words(template, [n % 200], n % 500) for n in range(600)]
    texts += [
        replace_words(template, range(10, 10 + 10 * n, 10), "far") for n in (2, 3, 4, 5)
    ]
    docs = list(enumerate(map(" ".join, texts)))
    groups_df = near_duplicate_groups(
        documents(spark, docs), MetricJoinConfig(block_sets=8)
    )
    assert sorted_rows(groups_df) == brute_force_clusters(docs)
    assert 0 < sum(tile_row_counts) < 10 * len(docs)


def test_kernel_shared_by_two_regions_is_counted_once(spark):
    rows = [
        (region, n, 2, [*range(100), 100 + n], marks)
        for region, marks in [(0, []), (1, [0])]
        for n in range(30)
    ]
    rows.append((1, 30, 1, [*range(100)], []))
    with Scratch(spark) as scratch:
        links_df = join_regions(
            create_small_df(spark, rows, MEMBERS_SCHEMA), TINY_METRIC_JOIN, scratch
        )
        link_counts = sorted_rows(links_df.groupBy("set_id").sum("n_links"))
    assert link_counts == [*((n, 59) for n in range(30)), (30, 60)]


def test_recursive_partitioning_bounds_tile_size_and_counts_each_link_once(
    spark, monkeypatch
):
    def join_tile_with_size_check(tile, ratio, join_tile=metric_join._join_tile):
        assert len(tile) <= 5 * 8
        return join_tile(tile, ratio)

    def spy_voronoi_cells(*args, voronoi_cells=metric_join._voronoi_cells):
        split_calls.append(1)
        return voronoi_cells(*args)

    split_calls = []
    monkeypatch.setattr(metric_join, "_join_tile", join_tile_with_size_check)
    monkeypatch.setattr(metric_join, "_voronoi_cells", spy_voronoi_cells)
    starts = [
        1000 * cluster + offset for cluster in range(6) for offset in range(0, 50, 2)
    ]
    sets = [set(range(start, start + 100)) for start in starts]
    members_df = create_small_df(
        spark,
        [(0, n, 1, [*elements], []) for n, elements in enumerate(sets)],
        MEMBERS_SCHEMA,
    )
    with Scratch(spark) as scratch:
        link_counts = sorted_rows(
            join_regions(members_df, TINY_METRIC_JOIN, scratch)
            .groupBy("set_id")
            .sum("n_links")
        )
    assert link_counts == list(enumerate(map(len, find_similar_sets(sets))))
    assert len(split_calls) >= 2


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_rows(spark):
    long_text = make_text(100_000, "long")
    rows = [(1, None), (2, ""), (3, " \n"), (4, "Two  words"), (-4, "two\twords")]
    rows += [(None, "two words"), (5, "É"), (6, "é")]
    rows += [(7, long_text), (7, long_text), (8, f"{long_text} more"), (8, "apart")]
    docs_df = with_clashing_columns(documents(spark, rows))
    expected_empty = [(n, 0, n, 0) for n in (1, 2, 3)]
    expected_short = [(n, 1, -4, 2) for n in (None, -4, 4)] + [
        (n, 1, n, 0) for n in (5, 6, 8)
    ]
    expected = (
        expected_empty
        + expected_short
        + [(7, 99_996, 7, 2), (7, 99_996, 7, 2), (8, 99_997, 7, 2)]
    )
    assert sorted(sorted_rows(near_duplicate_groups(docs_df)), key=str) == sorted(
        expected, key=str
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -4,
        1,
        2,
        3,
        5,
        6,
        7,
        8,
    ]


def test_sample_groups_match_brute_force(spark, data_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(data_dir, "documents")
    ]
    assert sorted_rows(
        plans.near_duplicate_components(spark, data_dir)
    ) == brute_force_clusters(docs)
