"""Five-stage pipeline that converts a table of raw documents into tokenized training data.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the labels
and the benchmark. All stages except the last preserve the input columns. Null text is treated as
empty and is never filtered out; see the operators' docstrings for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from stratafit.llm.bpe import round_trip
from stratafit.llm.decontamination import drop_leaks
from stratafit.llm.near_duplicates import drop_near_duplicates
from stratafit.llm.plans import load_default_tokenizer, train_lexicon
from stratafit.llm.secret_scan import redact_secrets
from stratafit.llm.tables import read_corpus_table, workspace
from stratafit.llm.toxicity import drop_toxic
from stratafit.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon trained on the labels."""
    return drop_toxic(docs, train_lexicon(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder without dropping any documents."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``(doc_id, lang, source, token_ids, n_tokens, round_trip)``.

    ``round_trip`` is true if decoding the token ids reproduces the bytes of the original text.
    """
    return round_trip(docs, load_default_tokenizer()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        expr("decoded <=> binary(coalesce(text, '')) AS round_trip"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet on shared storage, so losing an executor only
    recomputes tasks from one stage. Intermediate checkpoints are cleaned up.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filters, (_, last_stage) = STAGES
    with workspace(spark) as scratch:
        for _, stage in filters:
            docs = scratch.advance("documents", stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
