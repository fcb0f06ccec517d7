"""SimHash fingerprints and multi-index hashing for word windows, using built-in Spark functions."""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    shiftleft,
    shiftrightunsigned,
    when,
)

FINGERPRINT_BITS = 64
# Supported window widths. All are odd, so the per-bit majority vote cannot tie.
WINDOW_WIDTHS = (1, 3, 5, 7, 11, 15, 19, 23, 29, 35, 41, 47, 55, 63)


def stride(width: int) -> int:
    """Return the offset, in words, between the starts of consecutive windows."""
    return math.ceil(width / 5)


def select_window_width(n_words: Column) -> Column:
    """Return the largest width for which any ``n_words`` passage contains a complete window."""
    candidates = (
        when(n_words >= width + stride(width) - 1, width)
        for width in reversed(WINDOW_WIDTHS)
    )
    return coalesce(*candidates)


def with_fingerprints(windows: DataFrame, max_width: int) -> DataFrame:
    """Replace ``hashes`` with the ``fingerprint`` of the ``width`` hashes starting at ``start``.

    Each SimHash bit is the majority vote of that bit over the window. All 64 bits are counted in
    parallel by a carry-save adder tree: three addends of one weight give a sum of that weight and
    a carry of the next. With 2^k - 1 addends the final carry is the majority. Narrower windows are
    padded with equal numbers of zeros and ones.
    """
    n_addends = max(3, 2 ** max_width.bit_length() - 1)
    by_weight = [
        [
            f"if(width > {index}, coalesce(get(hashes, start + {index}), 0L), {-(index % 2)}L)"
            for index in range(n_addends)
        ]
    ]
    passthrough_dtypes = [
        (name, dtype) for name, dtype in windows.dtypes if name != "hashes"
    ]
    # Spark codegen only gives a projection its own method if it references every input twice. A
    # single method for all layers would be too large to JIT-compile, and many times slower.
    passthrough = [
        (
            f"{name} & {name} AS {name}"
            if dtype.endswith("int")
            else f"nvl({name}, {name}) AS {name}"
        )
        for name, dtype in passthrough_dtypes
    ]
    while any(len(addends) >= 3 for addends in by_weight):
        layer = _build_adder_layer(by_weight)
        by_weight = [
            [f"bits_{w}_{n}" for n in range(len(sums))] for w, sums in enumerate(layer)
        ]
        outputs = zip(itertools.chain(*layer), itertools.chain(*by_weight), strict=True)
        windows = windows.selectExpr(
            *passthrough, *(f"{sql} AS {name}" for sql, name in outputs)
        )
    return windows.select(
        *dict(passthrough_dtypes), col(by_weight[-1][0]).alias("fingerprint")
    )


def probe_keys(radius: int) -> Column:
    """Return the lookup keys for a window's ``fingerprint``, one per bit block."""
    return array(
        *(_key(radius, block, col("fingerprint")) for block in _bit_blocks(radius))
    )


def index_keys(radius: int) -> Column:
    """Return the index keys for a ``fingerprint``: each block and all its single-bit flips.

    There are more than ``radius / 2`` blocks, so two fingerprints within the Hamming radius differ
    by at most one bit in at least one block (Norouzi, Punjani and Fleet, "Fast search in Hamming
    space with multi-index hashing", CVPR 2012).
    """
    return array(
        *(
            _key(radius, block, col("fingerprint")).bitwiseXOR(flip_mask)
            for block in _bit_blocks(radius)
            for flip_mask in (0, *(1 << bit for bit in range(len(block))))
        )
    )


def _build_adder_layer(by_weight: list[list[str]]) -> list[list[str]]:
    """Build one layer of full adders over SQL expressions grouped by bit weight."""
    layer: list[list[str]] = [[] for _ in range(len(by_weight) + 1)]
    for weight, addends in enumerate(by_weight):
        for group in itertools.batched(addends, 3):
            if len(group) < 3:
                layer[weight] += group
            else:
                a, b, c = group
                layer[weight].append(f"{a} ^ {b} ^ {c}")
                layer[weight + 1].append(f"({a} & {b}) | (({a} ^ {b}) & {c})")
    layer = [
        [f"{x} & {x}" if x.isidentifier() else x for x in addends] for addends in layer
    ]
    return [addends for addends in layer if addends]


def _bit_blocks(radius: int) -> list[range]:
    n_blocks = max(2, radius // 2 + 1)
    boundaries = [FINGERPRINT_BITS * index // n_blocks for index in range(n_blocks + 1)]
    return [range(low, high) for low, high in itertools.pairwise(boundaries)]


def _key(radius: int, block: range, fingerprint: Column) -> Column:
    """Build a key from a block's bits, prefixed with the window ``width`` and block index."""
    blocks = _bit_blocks(radius)
    table_id = col("width").cast("bigint") * len(blocks) + blocks.index(block)
    bits = shiftrightunsigned(fingerprint, block.start).bitwiseAND(
        (1 << len(block)) - 1
    )
    return shiftleft(table_id, max(map(len, blocks))) + bits
