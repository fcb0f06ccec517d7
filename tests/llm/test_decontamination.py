"""Test SimHash fingerprints, indexing and benchmark leak detection against brute-force results."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import arrays_overlap, col

from stratafit.llm import plans, simhash
from stratafit.llm.decontamination import LeakSearchConfig, drop_leaks, find_leaks
from stratafit.llm.tables import SCHEMAS
from stratafit.session import create_small_df
from stratafit.sources import scratch
from tests.comparing import sorted_rows
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    replace_words,
    make_text,
    with_clashing_columns,
    words,
)


def benchmark(spark, rows):
    return create_small_df(spark, rows, SCHEMAS["benchmark"])


def brute_force_similarities(docs, items) -> dict[tuple, float]:
    """Compare each benchmark item with every document passage of the same length.

    Returns the maximum similarity per ``(doc_id, item_id)``, omitting pairs below 0.8.
    """

    def get_shingles(text):
        tokens = re.findall(r"[^\W_]+", (text or "").upper())
        return [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]

    items = {item_id: get_shingles(text) for item_id, text in items}
    counts = Counter(shingle for item in items.values() for shingle in set(item))

    def sum_idf_weights(shingles):
        return sum(
            round(1000 * math.log1p(len(items) / counts[shingle]))
            for shingle in shingles
        )

    scores = {}
    for doc_id, doc in ((doc_id, get_shingles(text)) for doc_id, text in docs):
        for item_id, item in items.items():
            if not (item_set := set(item)).isdisjoint(doc):
                overlaps = (
                    item_set.intersection(doc[i : i + len(item)])
                    for i in range(len(doc))
                )
                scores[doc_id, item_id] = max(
                    map(sum_idf_weights, overlaps)
                ) / sum_idf_weights(item_set)
    return {
        pair: similarity for pair, similarity in scores.items() if similarity >= 0.8
    }


def collect_similarities(leaks) -> dict[tuple, float]:
    return {(row.doc_id, row.item_id): row.similarity for row in leaks.collect()}


@pytest.mark.parametrize("max_width", [1, 7, 63])
def test_fingerprint_is_bitwise_majority_of_hashes(spark, max_width):
    hashes = [random.Random(seed).getrandbits(64) - 2**63 for seed in range(70)]
    rows = [
        (hashes, w, start)
        for w in simhash.WINDOW_WIDTHS
        if w <= max_width
        for start in (0, 7)
    ]
    windows = create_small_df(spark, rows, "hashes array<long>, width int, start int")
    for width, start, fingerprint in simhash.with_fingerprints(
        windows, max_width
    ).collect():
        for bit in range(64):
            n_ones = sum(value >> bit & 1 for value in hashes[start : start + width])
            assert fingerprint >> bit & 1 == (2 * n_ones > width)


@pytest.mark.parametrize("radius", [0, 3, 9, 12])
def test_fingerprints_within_hamming_radius_share_index_key(spark, radius):
    rng = random.Random(radius)
    spaced_flips = [
        [(i * 64 // radius + shift) % 64 for i in range(radius)] for shift in range(64)
    ]
    pairs = []
    for flipped_bits in [
        *spaced_flips,
        *(rng.sample(range(64), radius) for _ in range(2000)),
    ]:
        value = rng.getrandbits(64)
        pairs.append(
            (value - 2**63, (value ^ sum(1 << bit for bit in flipped_bits)) - 2**63, 63)
        )
    pairs_with_keys = (
        create_small_df(spark, pairs, "fingerprint long, other long, width int")
        .withColumns({"filed": simhash.index_keys(radius), "fingerprint": col("other")})
        .withColumn("probed", simhash.probe_keys(radius))
    )
    assert pairs_with_keys.where(~arrays_overlap("filed", "probed")).isEmpty()


def test_finds_exact_matches_at_any_length_and_offset_without_python_udfs(
    spark, monkeypatch
):
    def check_plan_and_write(table, *args, write=scratch.write_table):
        assert not corpus.uses_python(table)
        return write(table, *args)

    monkeypatch.setattr(scratch, "write_table", check_plan_and_write)
    lengths = [*range(5, 75), 300]
    cases = [(n, offset) for n in lengths for offset in range(9)]
    texts = (
        f"{make_text(offset, 'a')} {make_text(n, n).upper()}! {make_text(offset % 2, 'z')}"
        for n, offset in cases
    )
    items = benchmark(spark, [(n, make_text(n, n)) for n in lengths])
    leaks = find_leaks(
        documents(spark, enumerate(texts)),
        items,
        LeakSearchConfig(max_index_rows=30_000),
    )
    assert sorted_rows(leaks) == [
        (doc, n, 1.0, offset, n) for doc, (n, offset) in enumerate(cases)
    ]


def test_finds_near_duplicates_with_exact_similarity_scores(spark):
    instruction = words(40, "instruction")
    items = [words(40 + n, n) for n in range(30)]
    items += [instruction + words(9, n) for n in range(30, 50)]
    rng, texts = random.Random(0), [instruction + words(9, "new question")]
    for item in items[:30] * 4:
        edited = replace_words(item, rng.sample(range(len(item)), rng.randrange(1, 4)))
        embedded = words(len(texts) % 20, "a") + edited + words(5, "z")
        texts += [embedded, item[3:], item[: len(item) // 2]]
    docs, items = (list(enumerate(map(" ".join, rows))) for rows in (texts, items))
    actual = collect_similarities(
        find_leaks(documents(spark, docs), benchmark(spark, items))
    )
    expected = brute_force_similarities(docs, items)
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.97 * len(expected) > 150
    assert all(doc_id != 0 for doc_id, _ in actual)


@pytest.mark.usefixtures("as_if_large")
def test_drops_edge_case_rows_only_if_contaminated(spark):
    item = make_text(20, "item")
    items = [
        (4, item),
        (2, item),
        (None, make_text(9, "nameless")),
        (5, None),
        (6, ""),
        (7, "w1 w2"),
    ]
    clean = [
        (1, None),
        (2, ""),
        (None, "w1 w2"),
        (3, make_text(30, 3)),
        (3, make_text(30, 3)),
    ]
    contaminated = [(None, make_text(9, "nameless")), (3, item), (3, item)]
    contaminated.append((9, f"{make_text(99_999, 9)} {item}"))
    docs = with_clashing_columns(documents(spark, clean + contaminated))
    items = with_clashing_columns(benchmark(spark, items))
    expected_leaks = [
        (None, None, 1.0, 0, 9),
        (3, 2, 1.0, 0, 20),
        (9, 2, 1.0, 99_999, 20),
    ]
    assert sorted_rows(find_leaks(docs, items)) == expected_leaks
    expected_docs = with_clashing_columns(documents(spark, clean))
    assert sorted_rows(drop_leaks(docs, items)) == sorted_rows(expected_docs)


def test_sample_data_leaks_match_brute_force(spark, data_dir):
    docs, items = (
        [tuple(row.values())[:2] for row in corpus.read_sample_rows(data_dir, name)]
        for name in ("documents", "benchmark")
    )
    assert collect_similarities(
        plans.benchmark_leaks(spark, data_dir)
    ) == brute_force_similarities(docs, items)
