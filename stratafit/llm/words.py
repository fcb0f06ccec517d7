"""Vectorized word tokenization and shingling on executors, using flat arrays of 64-bit hashes.

Words are delimited by ASCII whitespace. A null text has no words.
"""

from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Approximate size limit of the column slice a task processes at once. A single value may exceed it.
SLICE_BYTES = 1 << 19
_BYTE_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def make_sliced_udf(
    func: Callable[[pa.Array], pa.Array | list], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of each batch.

    ``func`` may return an Arrow array or a list. Spark strings can contain arbitrary bytes, so
    invalid UTF-8 is replaced with U+FFFD before ``func`` is called.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in _iter_slices(_as_valid_utf8(batch)):
                result = func(values)
                yield (
                    result
                    if isinstance(result, pa.Array)
                    else pa.array(result, arrow_type)
                )
        # Spark reuses the worker across tasks, so release memory that Arrow's pool would retain.
        pa.default_memory_pool().release_unused()

    # The UDF is deterministic. The flag stops Spark from duplicating it into downstream filters.
    return arrow_udf(apply_in_slices, spark_type).asNondeterministic()


@dataclass(frozen=True)
class Tokens:
    """Token hashes for a batch of texts; text ``i`` spans ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_counts(cls, hashes: np.ndarray, counts: np.ndarray) -> "Tokens":
        """Build from a flat array of hashes and the token count of each text."""
        return cls(hashes, np.concatenate([[0], np.cumsum(counts)]).astype(np.int64))

    @classmethod
    def from_bytes(cls, packed: pa.Array) -> "Tokens":
        """Build from one binary value of packed hashes per text, treating nulls as empty."""
        values = packed.fill_null(b"")
        hashes = np.frombuffer(
            b"".join(values.to_numpy(zero_copy_only=False)), np.uint64
        )
        return cls.from_counts(
            hashes, pc.binary_length(values).to_numpy() // hashes.itemsize
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def keys(self) -> np.ndarray:
        """Token hashes salted by text index, so equal tokens match only within the same text."""
        salts = mix64(np.arange(len(self.counts), dtype=np.uint64))
        return self.hashes ^ np.repeat(salts, self.counts)

    def lags(self) -> np.ndarray:
        """Return each token's distance to its previous occurrence in the same text, or 0 if none.

        Only repeated tokens go through the stable argsort.
        """
        sorted_keys = np.sort(self.keys)
        is_repeated = pc.is_in(
            self.keys, pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
        )
        positions = np.flatnonzero(is_repeated.to_numpy(zero_copy_only=False))
        positions = positions[np.argsort(self.keys[positions], kind="stable")]
        matches = np.flatnonzero(np.diff(self.keys[positions]) == 0)
        lags = np.zeros(len(self.keys), np.int32)
        lags[positions[matches + 1]] = positions[matches + 1] - positions[matches]
        return lags

    def count_where(self, selection: np.ndarray) -> np.ndarray:
        """Count the tokens per text selected by a boolean mask or an index array."""
        if selection.dtype == bool:
            return np.diff(np.searchsorted(np.flatnonzero(selection), self.bounds))
        return np.bincount(self.owners[selection], minlength=len(self.counts))

    def where(self, selection: np.ndarray) -> "Tokens":
        """Filter each text to the selected tokens."""
        return Tokens.from_counts(self.hashes[selection], self.count_where(selection))

    def run_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` tokens that fits within one text."""
        counts = np.maximum(self.counts - width + 1, 0)
        starts = np.repeat(self.bounds[:-1] - (np.cumsum(counts) - counts), counts)
        starts += np.arange(len(starts))
        return starts

    def shingles(self, width: int) -> "Tokens":
        """Hash every shingle of ``width`` tokens, in order. Shorter texts produce no shingles."""
        window_hashes = sliding_reduce(
            lambda left, right: mix64(3 * left + right), self.hashes, width
        )
        counts = np.maximum(self.counts - width + 1, 0)
        return Tokens.from_counts(window_hashes[self.run_starts(width)], counts)

    def per_text(self) -> list[np.ndarray]:
        """Split the hashes into one array per text."""
        return [
            self.hashes[start:end] for start, end in zip(self.bounds, self.bounds[1:])
        ]

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array with one ``array<bigint>`` per text."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.hashes.view(np.int64)
        )


def word_spans(encoded: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) byte offsets of the words in a text."""
    data = np.frombuffer(encoded, np.uint8)
    in_word = np.pad((data != 0x20) & ((data < 0x09) | (data > 0x0D)), 1)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[::2], boundaries[1::2]


def hash_words(texts: pa.Array) -> Tokens:
    """Split each text into words and hash them.

    Words of up to 16 bytes are hashed in NumPy from their length and their first and last eight
    bytes, read as integers. Only longer words are hashed in a Python loop.
    """
    encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
    data = b" ".join([*encoded, b" " * 8])
    starts, ends = word_spans(data)
    sizes = ends - starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = mix64(
        uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)
    over_8_bytes = np.flatnonzero(sizes > 8)
    hashes[over_8_bytes] = (
        mix64(hashes[over_8_bytes]) ^ uint64_view[ends[over_8_bytes] - 8]
    )
    over_16_bytes = over_8_bytes[sizes[over_8_bytes] > 16]
    spans = map(slice, starts[over_16_bytes].tolist(), ends[over_16_bytes].tolist())
    hashes[over_16_bytes] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[span]) for span in spans), np.uint64
    )
    text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    return Tokens(mix64(hashes), np.searchsorted(starts, text_starts))


def hash_string_lists(string_lists: pa.ListArray) -> Tokens:
    """Hash lists of strings, dictionary-encoding them so each distinct string is hashed once."""
    encoded = string_lists.flatten().cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return Tokens.from_counts(
        hashes[encoded.indices.to_numpy()], string_lists.value_lengths().to_numpy()
    )


def sliding_reduce(combine: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each window of ``width`` values by combining two sub-windows that may overlap."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = combine(values[:-step], values[step:])
        window_size = window_size + step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def _as_valid_utf8(values: pa.Array) -> pa.Array:
    with suppress(pa.ArrowInvalid):
        values.validate(full=True)
        return values
    if pa.types.is_struct(values.type):
        fields = [*map(_as_valid_utf8, values.flatten())]
        return pa.StructArray.from_arrays(
            fields, fields=list(values.type), mask=values.is_null()
        )
    texts = values.cast(pa.binary()).to_pylist()
    return pa.array(
        [text and text.decode(errors="replace") for text in texts], values.type
    )


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    if len(values) > 1 and values.nbytes > SLICE_BYTES:
        middle = len(values) // 2
        yield from _iter_slices(values[:middle])
        yield from _iter_slices(values[middle:])
    elif len(values):
        yield values
