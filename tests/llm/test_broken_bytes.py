"""Tests for handling invalid UTF-8. The corrupted text and the password are synthetic."""

from urllib.parse import quote

import pytest
from pyspark.sql.functions import col

from stratafit.llm.bpe import round_trip
from stratafit.llm.extraction import extract_main_text
from stratafit.llm.plans import load_default_tokenizer
from stratafit.llm.warc import read_warc, write_warc
from stratafit.session import create_small_df
from tests.comparing import sorted_rows

INVALID_UTF8 = b"caf\xe9 fool token=letmein \xff"
DECODED_TEXT = INVALID_UTF8.decode(errors="replace")


@pytest.fixture
def docs(spark):
    df = create_small_df(
        spark, [(1, INVALID_UTF8), (2, None), (3, b"")], "doc_id long, text binary"
    )
    return df.withColumn("text", col("text").cast("string")).coalesce(1)


@pytest.fixture
def pages(docs):
    return docs.selectExpr(
        "doc_id AS page_id", "concat('//a', text) AS url", "text AS html"
    )


def test_extraction_replaces_invalid_utf8(pages):
    texts = extract_main_text(pages).select("page_id", "text")
    assert sorted_rows(texts) == [(1, DECODED_TEXT), (2, ""), (3, "")]


def test_warc_round_trip_preserves_payload_bytes(spark, pages, tmp_path):
    write_warc(pages, str(tmp_path))
    payloads = (
        read_warc(spark, str(tmp_path)).where("page_id = 1").select("url", "payload")
    )
    assert sorted_rows(payloads) == [
        (quote(f"//a{DECODED_TEXT}", safe="/="), INVALID_UTF8)
    ]
