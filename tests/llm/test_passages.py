"""Tests for compact windows and repeated passage detection against brute-force references."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stratafit.llm import passage_join, plans
from stratafit.llm.compact_windows import (
    compact_windows,
    compare_runs,
    index_texts,
    join_intervals,
    min_hash_order,
    window_similarities,
)
from stratafit.llm.passages import (
    PassageSearchConfig,
    _unpack_positions,
    remove_repeated_passages,
    find_repeated_passages,
)
from stratafit.llm.words import Tokens, mix64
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


def as_tokens(texts: list[list[int]]) -> Tokens:
    return Tokens.from_counts(
        mix64(np.array(sum(texts, []), np.uint64)), [*map(len, texts)]
    )


def cartesian_tree(keys: list[int], left: int, right: int, span: int):
    if right - left >= span:
        center = min(range(left, right), key=keys.__getitem__)
        yield left, center, right
        yield from cartesian_tree(keys, left, center, span)
        yield from cartesian_tree(keys, center + 1, right, span)


def repeated_words(docs, n_words: int) -> set[tuple[int, int]]:
    """Return (doc_id, position) for each word in an ``n_words``-gram seen in an earlier document."""
    first_doc_ids, repeated = {}, set()
    for doc_id, text in sorted(docs):
        tokens = (text or "").encode().lower().split()
        for start in range(len(tokens) - n_words + 1):
            if (
                first_doc_ids.setdefault(
                    hash(tuple(tokens[start : start + n_words])), doc_id
                )
                < doc_id
            ):
                repeated |= {(doc_id, pos) for pos in range(start, start + n_words)}
    return repeated


def find_similar_positions(texts: list[list], span: int) -> set[tuple[int, int]]:
    """Return (doc_id, position) for each shingle in a passage similar to one in an earlier text.

    Each passage is trimmed to its first and last shared shingle.
    """
    seen_windows, positions = set(), set()
    for doc_id, text in enumerate(texts):
        windows = [
            frozenset(text[pos : pos + span]) for pos in range(len(text) - span + 1)
        ]
        for start, window in enumerate(windows):
            for source_window in seen_windows:
                if (overlap := len(window & source_window)) / (
                    len(window) + len(source_window) - overlap
                ) >= 0.8:
                    shared = [
                        pos
                        for pos in range(start, start + span)
                        if text[pos] in source_window
                    ]
                    positions.update(
                        (doc_id, pos) for pos in range(shared[0], shared[-1] + 1)
                    )
        seen_windows.update(windows)
    return positions


def assert_covers_only_repeats(passages, docs):
    """Assert that passages cover all verbatim repeats and each is at least 90% repeated shingles."""
    spans = [
        {(doc_id, pos) for pos in range(start, end)}
        for doc_id, start, end, *_ in passages
    ]
    assert set().union(*spans) >= repeated_words(docs, 50)
    repeated_positions = repeated_words(docs, 5)
    assert all(len(span & repeated_positions) >= 0.9 * len(span) for span in spans)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 12), max_size=40), min_size=1), st.integers(1, 9)
)
def test_compact_windows_match_cartesian_tree_nodes_of_min_span(texts, span):
    tokens = as_tokens(texts)
    windows = compact_windows(
        tokens, span, 3, np.ones(len(tokens.run_starts(span)), bool)
    )
    for hashes, text_windows in zip(
        tokens.per_text(), windows.to_pylist(), strict=True
    ):
        trees = (
            cartesian_tree(min_hash_order(hashes, n), 0, len(hashes), span)
            for n in range(3)
        )
        nodes = [
            (window["left"], window["center"], window["right"])
            for window in text_windows
        ]
        assert sorted(nodes) == sorted(node for tree in trees for node in tree)


@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=5),
    st.integers(1, 5),
)
def test_window_similarities_match_set_jaccard(pairs, span):
    target, source = np.array(pairs).T
    sets = [
        ({*target[n : n + span]}, {*source[n : n + span]})
        for n in range(len(pairs) - span + 1)
    ]
    expected = [len(a & b) / len(a | b) for a, b in sets]
    assert window_similarities(target, source, span).tolist() == expected


@pytest.mark.parametrize("min_collisions", [1, 3, 99])
def test_interval_join_trims_windows_to_positions_with_min_collisions(min_collisions):
    rng = random.Random(min_collisions)
    span = 4
    texts = []
    expected = []
    for text_id in range(60):
        centers = rng.choices(range(5, 30), k=text_id % 20)
        rows = [(x - rng.randrange(6), x, x + rng.randrange(4, 9)) for x in centers]
        texts.append(
            [(*row, rng.choice([-1, 2**62]), row[1] - rng.randrange(2)) for row in rows]
        )
        starts_per_window = [
            [
                start
                for start in range(left, right - span + 1)
                if start <= center < start + span
            ]
            for left, center, right in rows
        ]
        collision_counts, candidates = Counter(sum(starts_per_window, [])), set()
        for starts, (_, center, _, source_id, source_center) in zip(
            starts_per_window, texts[-1], strict=True
        ):
            if candidate_starts := [
                start for start in starts if collision_counts[start] >= min_collisions
            ]:
                trimmed = range(candidate_starts[0], candidate_starts[-1] + 1)
                candidates |= {
                    (text_id, source_id, source_center - center, pos) for pos in trimmed
                }
        expected += sorted(candidates)
    field_names = ["left", "center", "right", "source_id", "source_center"]
    collisions = pa.array(
        texts, pa.list_(pa.struct(dict.fromkeys(field_names, pa.int64())))
    )
    runs = join_intervals(collisions, span, min_collisions)
    assert [
        (*key, start) for *key, first, end in runs for start in range(first, end)
    ] == expected


@pytest.mark.parametrize("n_shingles", [3, 8, 1000])
def test_compare_runs_reports_all_similar_and_unmatched_passages(n_shingles):
    rng = random.Random(n_shingles)
    span = 10
    hashed_passages = set()
    targets = [
        rng.choices(range(1, n_shingles + 1), k=rng.randrange(span, 40))
        for _ in range(200)
    ]
    sources = [
        [x + (rng.random() < 0.1) for x in target][: rng.randrange(80)]
        for target in targets
    ]
    results = compare_runs(
        as_tokens(targets), as_tokens(sources), span, 0.8
    ).to_pylist()
    for target, source, result in zip(targets, sources, results, strict=True):
        ranges = [set(range(*bounds.values())) for bounds in result["similar"]]
        similar, shared = set(), set()
        for positions in (
            range(start, start + span) for start in range(len(source) - span + 1)
        ):
            target_window, source_window = (
                {side[pos] for pos in positions} for side in (target, source)
            )
            if (
                len(target_window & source_window) / len(target_window | source_window)
                >= 0.8
            ):
                similar.update(positions)
                shared.update(pos for pos in positions if target[pos] in source_window)
        assert shared <= set().union(*ranges) <= similar
        assert [row["first"] for row in result["unexplained"]] == [
            start
            for start in range(len(target) - span + 1)
            if not any({start, start + span - 1} <= covered for covered in ranges)
        ]
        for first, content_hash in map(dict.values, result["unexplained"]):
            hashed_passages.add((content_hash, tuple(target[first : first + span])))
    assert (
        len(hashed_passages)
        == len(dict(hashed_passages))
        == len({passage for _, passage in hashed_passages})
    )


def test_finds_exact_passage_boundaries_despite_edits(spark):
    passage = words(150, "passage")
    variants = [
        passage,
        passage[:50],
        passage[:49],
        replace_words(passage, [25, 75, 125]),
        passage[:40] + ["inserted"] + passage[40:80],
        passage[:40] + passage[41:80],
        replace_words(passage, range(0, 150, 10)),
    ]
    texts = [
        passage,
        *(words(30, ("a", n)) + x + words(9, ("z", n)) for n, x in enumerate(variants)),
    ]
    passages_df = find_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    expected = [(n, 30, 30 + len(variants[n - 1])) for n in (1, 2, 4, 5, 6)]
    assert sorted_rows(passages_df.drop("source_ids")) == expected
    assert all(
        {0} <= set(row.source_ids) <= set(range(row.doc_id))
        for row in passages_df.collect()
    )


def test_duplicate_quotation_match_includes_surrounding_words(spark):
    passage = make_text(60, "passage")
    texts = [
        f"{make_text(9, 'a')} {passage} {make_text(9, 'z')}",
        *[f"they said {passage} today"] * 2,
    ]
    passages_df = find_repeated_passages(documents(spark, enumerate(texts)))
    assert sorted_rows(passages_df.drop("source_ids")) == [(1, 2, 62), (2, 0, 63)]


@pytest.mark.usefixtures("as_if_large")
def test_finds_all_verbatim_repeats_in_composite_and_high_frequency_passages(spark):
    rng = random.Random(0)
    fragments = [make_text(rng.randint(14, 30), n) for n in range(40)] + [
        "la " * 30,
        "do re " * 20,
    ]
    fragment_pairs = [(a, b) for a in fragments for b in fragments[:9]]
    texts = [
        f"{make_text(30, ('a', a))} {a} {b[:28]} {make_text(30, ('z', b))}"
        for a, b in fragment_pairs
    ]
    composites = [
        " ".join(rng.choices(fragments[:9] + fragments[-2:], k=4)) for _ in range(30)
    ]
    for n in range(100, 200):
        texts.append(
            f"{make_text(n % 7, n)} {rng.choice(composites)} {make_text(9, -n)}"
        )
    texts += [f"{make_text(n % 90, n)} {make_text(60, 'hot')}" for n in range(200, 400)]
    texts += [
        "la " * 60,
        f"{make_text(9, 'stuck')} {'la ' * 5000}",
        f"{make_text(60, 'hot')} again " * 3,
    ]
    docs = list(enumerate(texts))
    passages_df = find_repeated_passages(
        documents(spark, docs), PassageSearchConfig(block_size=16)
    )
    assert_covers_only_repeats(passages_df.collect(), docs)


def test_finds_template_variants_regardless_of_order(spark):
    rng = random.Random(0)
    texts = [words(60, "form") for _ in range(250)]
    for text in texts:
        for field in (15, 30, 45):
            text[field] = f"field{field}value{rng.randrange(12)}"
    shingles = [[" ".join(text[pos : pos + 5]) for pos in range(56)] for text in texts]
    expected = find_similar_positions(shingles, 46)
    rows = find_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts)))
    ).collect()
    actual = {
        (doc_id, pos) for doc_id, start, end, _ in rows for pos in range(start, end - 4)
    }
    assert actual <= expected
    assert len(actual) >= 0.99 * len(expected) > 150 * 56


@pytest.mark.usefixtures("as_if_large")
def test_passage_join_is_exact_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(passage_join, "TILE_SIDE", 8)
    rng, span = random.Random(0), 12
    templates = [rng.sample(range(1, 99), 20), rng.choices(range(1, 15), k=20)] * 30
    texts = [
        [rng.randrange(1, 400) if rng.random() < 0.15 else x for x in template]
        for template in templates
    ]
    rows = [
        (n, 0, run, []) for n, run in enumerate(as_tokens(texts).to_lists().to_pylist())
    ]
    known_field_ddl = "known array<struct<first int, end int>>"
    runs_df = create_small_df(
        spark, rows, f"doc_id long, start int, shingles array<long>, {known_field_ddl}"
    )
    with Scratch(spark) as scratch:
        ranges = passage_join.find_additional_ranges(
            runs_df, span, 0.8, scratch
        ).collect()
    actual = {
        (doc_id, pos) for doc_id, first, end, _ in ranges for pos in range(first, end)
    }
    assert actual == find_similar_positions(texts, span)


@pytest.mark.usefixtures("as_if_large")
def test_passage_removal_handles_edge_case_rows(spark):
    passage = make_text(60, "passage")
    long_text = make_text(150_000, "long")
    rows = [
        (-5, passage),
        (None, passage),
        (1, None),
        (2, ""),
        (3, "a"),
        (3, f"b\n{passage}  c"),
    ]
    rows += [(4, passage.upper())] * 2 + [
        (5, f"{long_text} {passage}"),
        (6, f"{make_text(60, 6)} " * 2),
    ]
    result_df = remove_repeated_passages(with_clashing_columns(documents(spark, rows)))
    assert sorted_rows(result_df.drop("passages")) == [
        (None, False, 0, passage),
        (-5, True, 0, passage),
        (1, False, 0, None),
        (2, False, 0, ""),
        (3, True, 0, "a"),
        (3, True, 60, "b\nc"),
        *[(4, True, 60, "")] * 2,
        (5, True, 60, long_text),
        (6, False, 0, rows[-1][1]),
    ]


def test_deduplicates_sample_passages(spark, data_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(data_dir, "documents")
    ]
    result = plans.deduplicated_passages(spark, data_dir).collect()
    assert_covers_only_repeats(
        [(row.doc_id, *passage) for row in result for passage in row.passages], docs
    )
    word_counts = {
        row.doc_id: len((row.text or "").split()) + row.n_words_removed
        for row in result
    }
    assert word_counts == {doc_id: len((text or "").split()) for doc_id, text in docs}


@pytest.mark.parametrize("min_words", [5, 7, 50])
def test_packed_position_preserves_window_passage_range(spark, min_words):
    def get_passage_range(left, center, right, signature, **_):
        return (
            signature,
            center,
            max(left, center - span + 1),
            min(center, right - span),
        )

    config = PassageSearchConfig(min_words)
    tokens = as_tokens([list(range(400))])
    span = config.span
    start_mask = np.ones(400 - config.span + 1, bool)
    (expected,) = compact_windows(tokens, span, 2, start_mask).to_pylist()
    (packed,) = index_texts(tokens, span, 2).field("windows").to_pylist()
    assert {tuple(window) for window in packed} == {("place", "signature", "is_first")}
    packed_df = create_small_df(
        spark, map(dict.values, packed), "place long, signature long, x boolean"
    )
    unpacked = [
        row.asDict()
        for row in packed_df.withColumns(_unpack_positions(config)).collect()
    ]
    assert sorted(get_passage_range(**x) for x in unpacked) == sorted(
        get_passage_range(**x) for x in expected
    )


def test_builds_passages_from_materialized_runs_to_free_join_disk_space(spark):
    def spy_advance(name, table):
        if "members" in table.columns:
            has_join.append("Join" in table._jdf.queryExecution().analyzed().toString())
        return Scratch.advance(scratch, name, table)

    has_join = []
    rows = [(doc_id, 0, list(range(4, 44, 4)), []) for doc_id in (1, 2)]
    known_field_ddl = "known array<struct<first int, end int>>"
    runs_df = create_small_df(
        spark, rows, f"doc_id long, start int, shingles array<long>, {known_field_ddl}"
    )
    with Scratch(spark) as scratch:
        scratch.advance = spy_advance
        assert sorted_rows(
            passage_join.find_additional_ranges(runs_df, 10, 0.8, scratch)
        ) == [(2, 0, 10, 1)]
    assert has_join == [False]
