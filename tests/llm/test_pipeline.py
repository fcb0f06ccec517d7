"""End-to-end pipeline test on synthetic data, and empty-input tests for every plan."""

from pathlib import Path

import pytest

import corpus_pipeline
from stratafit.llm import plans
from stratafit.llm.tables import SCHEMAS
from stratafit.session import create_small_df
from stratafit.sources.tables import table_path
from tests.llm.corpus import make_text

PLANS = [
    plans.page_texts,
    plans.quality_verdicts,
    plans.token_digests,
    plans.secret_findings,
    plans.toxicity_scores,
    plans.benchmark_leaks,
    plans.archived_pages,
    plans.deduplicated_passages,
    plans.near_duplicate_components,
    corpus_pipeline.run,
]


def write_corpus(spark, folder: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        create_small_df(spark, tables.get(name, []), schema).write.parquet(
            table_path(folder, name)
        )
    return str(folder)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"))


@pytest.mark.parametrize("plan", PLANS, ids=lambda plan: plan.__name__)
def test_empty_input_returns_empty_result(spark, empty_corpus, plan):
    assert plan(spark, empty_corpus).collect() == []


def test_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    # The toxic term and the password are fake test data.
    clean_docs = {n: make_text(60, n) for n in range(100)} | {
        100: None,
        101: "",
        None: make_text(9, "no id"),
    }
    toxic_docs = {n: f"zork {make_text(60, n)} z0rk" for n in range(200, 230)}
    benchmark_text = make_text(30, "item")
    dirty_docs = {
        300: f"{clean_docs[0]} more",
        301: f"{make_text(99, 301)} {benchmark_text}",
        302: "my password=hunter2",
    }
    texts = [*(clean_docs | toxic_docs | dirty_docs).items(), (1, clean_docs[1])]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[(doc_id, text, "en", None, None) for doc_id, text in texts],
        labels=[
            (doc_id, None, int(doc_id in toxic_docs))
            for doc_id in clean_docs | toxic_docs
        ],
        benchmark=[(1, benchmark_text)],
    )
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    tokenizer = plans.load_default_tokenizer()
    decoded = {row.doc_id: tokenizer.decode(row.token_ids).decode() for row in rows}
    assert decoded == clean_docs | {100: "", 302: "my password=[REDACTED]"}
    assert [row.round_trip for row in rows] == [True] * len(decoded)
