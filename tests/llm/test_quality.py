"""Tests for text statistics, quantile sketches and the outlier bounds derived from them."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from stratafit.llm import plans, quality
from stratafit.llm.quality import QualityRules, evaluate_quality
from stratafit.llm.tables import read_corpus_table
from stratafit.session import create_small_df
from tests.comparing import assert_same_table, sorted_rows
from tests.llm.corpus import make_text, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def make_random_text(word_length: int, seed: int) -> str:
    rng = random.Random(seed)
    lengths = (word_length + rng.randint(-1, 1) for _ in range(60))
    return " ".join("".join(rng.choices("abcdefghé", k=length)) for length in lengths)


def assert_counts_match_sql(result_df, docs_df):
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.toArrow())
        expected = pa.table(connection.sql(plans.TEXT_COUNTS_SQL))
    assert_same_table(result_df.select(*expected.column_names).toArrow(), expected)


def test_sample_text_counts_match_sql(spark, data_dir):
    docs_df = read_corpus_table(spark, data_dir, "documents")
    assert_counts_match_sql(plans.quality_verdicts(spark, data_dir), docs_df)


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_text_counts_match_sql(spark):
    texts = [
        None,
        "",
        " \n \n",
        "a",
        "a a a a",
        "a b c\nx\na b c\n\n\na b c \r\nx",
        "é\xa0😀\v#|<",
    ]
    texts += [
        make_text(200_000, "long") + " " + make_text(9, "long"),
        make_text(49, 0),
        make_text(50, 0),
    ]
    docs_df = create_small_df(
        spark, [(n, text, None, None) for n, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    assert_counts_match_sql(evaluate_quality(with_clashing_columns(docs_df)), docs_df)


@pytest.mark.usefixtures("as_if_large")
def test_detects_outliers_per_group(spark):
    word_lengths = {
        ("en", "web"): 4,
        ("en", "law"): 11,
        ("de", "web"): 11,
        (None, None): 4,
    }
    rows = [
        (0, make_random_text(length, n), *group)
        for group, length in word_lengths.items()
        for n in range(30)
    ]
    test_groups = [("en", "web"), ("en", "law"), (None, None), ("de", "rare")]
    rows += [
        (1 + n, make_random_text(11, 99), *group) for n, group in enumerate(test_groups)
    ]
    rows += [
        (5, make_random_text(4, 99), "de", "rare"),
        (6, make_random_text(4, 9).replace(" ", "# "), "en", "web"),
    ]
    result_df = evaluate_quality(
        create_small_df(spark, rows, DOCUMENTS_SCHEMA), QualityRules(min_group_size=20)
    )
    assert result_df.count() == len(rows)
    assert sorted_rows(result_df.where("NOT kept").select("doc_id", "outliers")) == [
        (1, ["word_length"]),
        (3, ["word_length"]),
        (5, ["word_length"]),
        (6, ["symbols"]),
    ]


def test_merged_batch_sketches_give_accurate_quantiles(spark):
    texts = [make_random_text(2 + n % 17, n) for n in range(200)]
    docs_df = create_small_df(
        spark,
        [(n, text, "en", "web") for n, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    first_sketch_df, second_sketch_df = (
        quality.build_quantile_sketches(
            quality.compute_text_stats(docs_df.where(predicate))
        )
        for predicate in ("doc_id < 60", "doc_id >= 60")
    )
    probabilities = {"low": 0.1, "median": 0.5, "high": 0.99}
    quantiles_df = quality.estimate_quantiles(
        first_sketch_df.union(second_sketch_df), ["signal"], probabilities
    )
    _, n_docs, *quantiles = quantiles_df.where("signal = 'word_length'").first()
    mean_word_lengths = [len(text.replace(" ", "")) / 60 for text in texts]
    expected = np.quantile(
        mean_word_lengths, [*probabilities.values()], method="inverted_cdf"
    )
    assert n_docs == 200
    np.testing.assert_allclose(quantiles, expected, rtol=quality.SKETCH_ACCURACY)
