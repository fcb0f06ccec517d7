"""Plans that apply each operator with default settings to a directory of corpus tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from stratafit.llm.bpe import ByteTokenizer, round_trip
from stratafit.llm.decontamination import find_leaks
from stratafit.llm.extraction import extract_main_text
from stratafit.llm.lexicon import Lexicon
from stratafit.llm.near_duplicates import near_duplicate_groups
from stratafit.llm.passages import remove_repeated_passages
from stratafit.llm.quality import evaluate_quality
from stratafit.llm.secret_scan import BASE_KINDS, scan_secrets
from stratafit.llm.tables import read_corpus_table
from stratafit.llm.toxicity import REJECT_THRESHOLD, fit_lexicon, score_toxicity
from stratafit.llm.warc import read_warc, write_warc
from stratafit.sources.scratch import new_scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

TEXT_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS first,
           unnest([words[i] || ' ' || words[i + 1] || ' ' || words[i + 2]
                   FOR i IN range(1, len(words) - 1)]) AS run
    FROM texts
), covered AS (
    SELECT doc_id, unnest(range(first, first + 3)) AS word
    FROM (SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
), counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           (SELECT count(DISTINCT word) FROM covered c WHERE c.doc_id = t.doc_id) AS n_repeat_words
    FROM texts t
)
SELECT doc_id, n_words, word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM counts
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its host's template boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and flag outliers by language and source."""
    return evaluate_quality(_read_documents(spark, data_dir))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded bytes."""
    return round_trip(
        _read_documents(spark, data_dir), load_default_tokenizer(), packed=True
    ).select(
        "doc_id",
        expr("length(token_ids) div 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base kind counts and a checksum.

    The span of an assignment runs from its name to the end of the assigned value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it was held out from lexicon training."""
    docs = _read_documents(spark, data_dir)
    return score_toxicity(docs, train_lexicon(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= REJECT_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    return find_leaks(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files to the shared scratch directory and read the records back."""
    folder = new_scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), folder)
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return read_warc(spark, folder).select(*columns)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_repeated_passages(_read_documents(spark, data_dir))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and the number of documents linked to it."""
    return near_duplicate_groups(_read_documents(spark, data_dir))


def load_default_tokenizer(folder: str | None = None) -> ByteTokenizer:
    """Load the tokenizer from ``RANK_FILE`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    return ByteTokenizer(os.path.join(folder, RANK_FILE))


def train_lexicon(docs: DataFrame, data_dir: str) -> Lexicon:
    """Train a lexicon on the labels in ``data_dir``, holding out a quarter for evaluation."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_lexicon(docs, labels.where(~_is_held_out()))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return expr("crc32(binary(string(doc_id))) % 4 <=> 2")
