"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stratafit.llm.words import make_sliced_udf
from stratafit.session import broadcast_object

# Pre-tokenization regex: splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Split points that no piece or lookahead crosses: where whitespace begins, and where punctuation
# follows a letter or digit. The latter handles scripts written without spaces.
SAFE_BOUNDARY = r"(?<=\P{White_Space})(?=\p{White_Space})|(?<=[\p{L}\p{N}])(?=\p{P})"


class ByteTokenizer:
    """BPE tokenizer loaded from a rank file. Ranks are broadcast, so executors don't need the file.

    Texts longer than ``chunk_chars`` are first split at safe boundaries. This produces the same ids
    as a single call, limits memory use per call, and avoids a stack overflow in tiktoken's regex
    engine on very long runs of whitespace.
    """

    def __init__(self, rank_file: str, chunk_chars: int = 16_384):
        if chunk_chars < 1:
            raise ValueError("chunk_chars must be positive")
        self._rank_lines = Path(rank_file).read_bytes()
        self._chunk_chars = chunk_chars

    def __getstate__(self) -> dict:
        return {"_rank_lines": self._rank_lines, "_chunk_chars": self._chunk_chars}

    def encode(self, text: str) -> np.ndarray:
        """Encode text into token ids, treating special tokens as ordinary text."""
        parts = [
            np.array(self._encode_chunk(chunk), np.int32) for chunk in self.chunks(text)
        ]
        return np.concatenate(parts)

    def decode(self, ids: list[int]) -> bytes:
        """Decode token ids into raw bytes, even if the sequence ends mid-character."""
        return self._encoding.decode_bytes(ids)

    def chunks(self, text: str) -> Iterator[str]:
        """Yield chunks split at the first safe boundary after every ``chunk_chars`` characters."""
        start = 0
        while len(text) - start > self._chunk_chars:
            boundary = regex.search(SAFE_BOUNDARY, text, pos=start + self._chunk_chars)
            if not boundary:
                break
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def _encode_chunk(self, chunk: str) -> list[int]:
        if len(chunk) <= 2 * self._chunk_chars:
            return self._encoding.encode_ordinary(chunk)
        pieces = regex.findall(SPLIT_PATTERN, chunk)
        return [
            token
            for piece in pieces
            for token in self._piece_encoding.encode_ordinary(piece)
        ]

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return self._load(SPLIT_PATTERN)

    @cached_property
    def _piece_encoding(self) -> tiktoken.Encoding:
        return self._load(r"(?s).+")

    def _load(self, pattern: str) -> tiktoken.Encoding:
        lines = (line.split() for line in self._rank_lines.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


def encode_texts(docs: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """Encode each full ``text`` into an ``array<int>`` column ``token_ids``, without a shuffle.

    Null text is treated as empty and yields an empty array. The row count is preserved, and any
    existing ``token_ids`` column is replaced.
    """
    tokenizer_bc = broadcast_object(docs.sparkSession, tokenizer)

    def encode_batch(texts: pa.Array) -> list[np.ndarray]:
        return [tokenizer_bc.value.encode(text or "") for text in texts.to_pylist()]

    return docs.withColumn(
        "token_ids", make_sliced_udf(encode_batch, "array<int>")("text")
    )


def decode_tokens(encoded: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any column of that name.

    A null array yields empty bytes. An array with a null or an out-of-vocabulary id yields null.
    """
    tokenizer_bc = broadcast_object(encoded.sparkSession, tokenizer)

    def decode_row(ids: pa.Array | None) -> bytes | None:
        if ids is None:
            return b""
        try:
            return (
                None
                if ids.null_count
                else tokenizer_bc.value.decode(ids.to_numpy().tolist())
            )
        except (KeyError, OverflowError):
            return None

    decode_udf = make_sliced_udf(
        lambda batch: [decode_row(ids.values) for ids in batch], "binary"
    )
    return encoded.withColumn("decoded", decode_udf("token_ids"))


def round_trip(
    docs: DataFrame, tokenizer: ByteTokenizer, packed: bool = False
) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_tokens`` to use one Python worker per task instead of two.

    If ``packed`` is true, ``token_ids`` is binary: little-endian unsigned 32-bit integers, the
    format that training data loaders memory-map.
    """
    tokenizer_bc = broadcast_object(docs.sparkSession, tokenizer)

    def encode_and_decode(text: str | None) -> tuple:
        ids = tokenizer_bc.value.encode(text or "")
        return (
            ids.astype("<u4").tobytes() if packed else ids
        ), tokenizer_bc.value.decode(ids.tolist())

    round_trip_udf = make_sliced_udf(
        lambda texts: [*map(encode_and_decode, texts.to_pylist())],
        f"ids {'binary' if packed else 'array<int>'}, bytes binary",
    )
    output_columns = {
        "token_ids": col("token_ids.ids"),
        "decoded": col("token_ids.bytes"),
    }
    return docs.withColumn("token_ids", round_trip_udf("text")).withColumns(
        output_columns
    )
