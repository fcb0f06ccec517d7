"""Extract the main text of web pages by wrapper induction.

Pages from the same host share a template. Aligning their DOM trees separates the constant nodes
(boilerplate) from the variable slots that hold the content.

Tasks align only *layouts*, which are trees of labels. Spark aggregates slot statistics over all
pages and joins them back, so no task has to hold all the text of a host. These steps operate on
*outlines*, in which each text is replaced by its length and checksum.
"""

import json
from collections.abc import Iterator
from functools import reduce
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from stratafit.llm.dom import Element, parse_page
from stratafit.llm.tables import join_texts, repartition_by_keys, workspace
from stratafit.llm.words import make_sliced_udf
from stratafit.llm.wrappers import (
    TOTAL_COLUMNS,
    TextDigest,
    Slot,
    checksum,
    find_content_blocks,
    match_trees,
)
from stratafit.operators.joins import lookup
from stratafit.sources.scratch import Scratch, materialize

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
N_BUCKETS = 1024
_TREE_SCHEMA = "host string, bucket long, layout string"
_OUTLINE_SCHEMA = (
    "layout string, outline string, totals array<array<long>>, texts array<array<long>>"
)
_PAGE = ("page_hash", "host")
_LAYOUT = ("layout_hash", "host")
_COUNT = ("key", "host")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``(page_id, url, text, n_chars)`` for every ``(page_id, url, html)`` row.

    The text consists of the page's content blocks in order, separated by blank lines. If no stored
    ``wrappers`` are given, they are induced from the input pages. A page without a host, or the only
    page of its host, is extracted using only its own markup. Null or empty HTML yields empty text,
    duplicate rows yield duplicate results, and other columns are ignored.
    """
    with workspace(pages.sparkSession) as scratch:
        outlines = scratch.advance("pages", _build_outlines(pages))
        if wrappers is None:
            layouts = _build_host_layouts(outlines, N_BUCKETS, scratch)
        else:
            layouts = wrappers.where("layout IS NOT NULL").select("host", "layout")
        aligned = scratch.advance(
            "pages", _align_outlines(outlines, layouts, N_BUCKETS, scratch)
        )
        if wrappers is None:
            counts = scratch.save(_counts(aligned, scratch))
        else:
            counts = wrappers.where("key IS NOT NULL").drop("layout")
        content_positions = materialize(_select_content_positions(aligned, counts))
    keyed_pages = pages.select("page_id", "url", "html", *_page_key())
    text = make_sliced_udf(_extract_texts, "string")(struct("html", "places"))
    return (
        join_texts(keyed_pages, _PAGE, content_positions, "left")
        .select("page_id", "url", text.alias("text"))
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def induce_wrappers(pages: DataFrame, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Learn ``(host, layout, key, counts)`` from all pages, deduplicated by content.

    Each host gets one row with its merged layout, plus one row of counts per slot and per text that
    recurs in a slot. Its layouts are merged and aligned in ``n_buckets`` buckets to spread a very
    large host across tasks. Each task streams its trees in sorted order, which makes the result
    independent of the partitioning.
    """
    with workspace(pages.sparkSession) as scratch:
        outlines = scratch.advance("pages", _build_outlines(pages))
        layouts = _build_host_layouts(outlines, n_buckets, scratch)
        aligned = scratch.advance(
            "pages", _align_outlines(outlines, layouts, n_buckets, scratch)
        )
        return materialize(
            layouts.unionByName(_counts(aligned, scratch), allowMissingColumns=True)
        )


def _page_key() -> list[Column]:
    host = coalesce(lower(regexp_extract("url", HOST_PATTERN, 1)), lit(""))
    return [xxhash64(host, "html").alias("page_hash"), host.alias("host")]


def _build_outlines(pages: DataFrame) -> DataFrame:
    """Build one ``_OUTLINE_SCHEMA`` row per distinct page of a host, with arrays in node order."""
    outline = make_sliced_udf(_outline_pages, _OUTLINE_SCHEMA)("html").alias("page")
    outlines = pages.select(*_page_key(), outline).select(*_PAGE, "page.*").distinct()
    return outlines.withColumn("layout_hash", xxhash64("host", "layout"))


def _outline_pages(pages: pa.Array) -> list[tuple]:
    def build_layout(element: Element) -> Slot:
        return Slot(element.label, children=[*map(build_layout, element.children)])

    def serialize_element(element: Element) -> list:
        blocks = [
            (position, len(text), checksum(text)) for position, text in element.blocks
        ]
        totals = (element.n_instances, element.n_link_chars)
        return [element.tag, element.label, element.children, blocks, *totals]

    def build_outline(page: Element) -> tuple:
        slots = list(Slot.of_page(page).walk())
        return (
            build_layout(page).to_json(),
            json.dumps(page, default=serialize_element, separators=(",", ":")),
            [[getattr(slot, column) for column in TOTAL_COLUMNS] for slot in slots],
            [list(slot.texts) for slot in slots],
        )

    return [build_outline(parse_page(html)) for html in pages.to_pylist()]


def _from_outline(fields: list) -> Element:
    tag, label, children, blocks, *totals = fields
    digests = [
        (position, TextDigest(*digest_fields)) for position, *digest_fields in blocks
    ]
    return Element(
        tag, label, frozenset(), [*map(_from_outline, children)], digests, *totals
    )


def _build_host_layouts(
    outlines: DataFrame, n_buckets: int, scratch: Scratch
) -> DataFrame:
    """Merge each host's page layouts, regardless of size or frequency, into ``(host, layout)``.

    A node whose label path occurs in only one page cannot match any other, and that page already
    holds all its counts. It needs no slot, so a merged layout grows only with recurring structure.
    """
    layout_counts = outlines.where("host != ''").groupBy(*_LAYOUT, "layout").count()
    path_hashes_udf = make_sliced_udf(
        lambda trees: [
            [*{*_hash_node_paths(Slot.from_json(x)).values()}]
            for x in trees.to_pylist()
        ],
        "array<long>",
    )
    layout_counts = scratch.save(
        layout_counts.withColumn("paths", path_hashes_udf("layout"))
    )
    paths = layout_counts.select(*_LAYOUT, "count", explode("paths").alias("path"))
    unique_paths = (
        paths.groupBy("host", "path")
        .agg(F.sum("count").alias("n_pages"), F.min("layout_hash").alias("layout_hash"))
        .where("n_pages = 1")
        .groupBy(*_LAYOUT)
        .agg(collect_list("path").alias("lone"))
    )
    pruned = make_sliced_udf(_prune_unique_nodes, "string")(
        struct("layout", "lone")
    ).alias("layout")
    layouts = (
        layout_counts.join(unique_paths, list(_LAYOUT), "left")
        .select("host", pruned)
        .distinct()
    )
    partial_layouts = _merge_layouts_by_bucket(
        layouts, pmod(xxhash64("layout"), n_buckets)
    )
    return scratch.save(
        _merge_layouts_by_bucket(partial_layouts, lit(0)).drop("bucket")
    )


def _hash_node_paths(tree: Slot) -> dict[Slot, int]:
    """Map each node to a checksum of its label path from the root."""
    paths = {tree: checksum(tree.label)}
    for node in tree.walk():
        paths.update(
            (child, checksum(f"{paths[node]} {child.label}")) for child in node.children
        )
    return paths


def _prune_unique_nodes(rows: pa.StructArray) -> list[str]:
    def prune(layout: str, unique_paths: set[int]) -> str:
        paths = _hash_node_paths(tree := Slot.from_json(layout))
        for node in paths:
            node.children = [
                child for child in node.children if paths[child] not in unique_paths
            ]
        return tree.to_json()

    return [prune(row["layout"], set(row["lone"] or ())) for row in rows.to_pylist()]


def _merge_layouts_by_bucket(trees: DataFrame, bucket: Column) -> DataFrame:
    keyed = trees.select("host", bucket.cast("bigint").alias("bucket"), "layout")
    ordered = repartition_by_keys(keyed, "host", "bucket").sortWithinPartitions(
        *keyed.columns
    )
    return ordered.mapInArrow(_merge_groups, _TREE_SCHEMA)


def _merge_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge(group: Iterator[tuple]) -> str:
        return reduce(Slot.absorb, (Slot.from_json(row[2]) for row in group)).to_json()

    merged = ((*key, merge(group)) for key, group in _group_by_bucket(batches))
    for chunk in batched(merged, 256):
        yield pa.record_batch(
            [*zip(*chunk, strict=True)], names=["host", "bucket", "layout"]
        )


def _group_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    return groupby(rows, key=lambda row: row[:2])


def _align_outlines(
    outlines: DataFrame, host_layouts: DataFrame, n_buckets: int, scratch: Scratch
) -> DataFrame:
    """Add ``slots``: the index of each node's match in the host layout, or null if unmatched."""
    bucket = pmod("layout_hash", lit(n_buckets)).alias("bucket")
    page_layouts = scratch.save(
        outlines.select("host", bucket, "layout_hash", "layout").distinct()
    )
    replicated_host_layouts = (
        page_layouts.select("host", "bucket").distinct().join(host_layouts, "host")
    )
    rows = page_layouts.unionByName(replicated_host_layouts, allowMissingColumns=True)
    ordered = repartition_by_keys(rows, "host", "bucket").sortWithinPartitions(
        "host", "bucket", "layout_hash"
    )
    slots = ordered.mapInArrow(
        _align_groups, "layout_hash long, host string, slots array<int>"
    )
    return lookup(outlines.drop("layout"), {_LAYOUT: scratch.save(slots)}, "left")


def _align_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align each group to its host layout, if any, which sorts first because its hash is null."""

    def align(group: Iterator[tuple]) -> Iterator[tuple]:
        host, _, first_hash, first_layout = next(group)
        if first_hash is None:
            host_layout = Slot.from_json(first_layout)
            slot_indices = {
                slot: index for index, slot in enumerate(host_layout.walk())
            }
            for _, _, layout_hash, layout in group:
                matches = dict(match_trees(tree := Slot.from_json(layout), host_layout))
                yield layout_hash, host, [
                    slot_indices.get(matches.get(node)) for node in tree.walk()
                ]

    types = {
        "layout_hash": pa.int64(),
        "host": pa.string(),
        "slots": pa.list_(pa.int32()),
    }
    for chunk in batched(
        (row for _, group in _group_by_bucket(batches) for row in align(group)), 256
    ):
        yield pa.record_batch([*zip(*chunk, strict=True)], schema=pa.schema(types))


def _explode_nodes(aligned: DataFrame) -> DataFrame:
    """Return one row per node that matched a slot, with that slot's ``key``."""
    exploded = posexplode(arrays_zip("slots", "totals", "texts")).alias(
        "node", "fields"
    )
    return (
        aligned.select(*_PAGE, exploded)
        .where("fields.slots IS NOT NULL")
        .selectExpr(*_PAGE, "node", "xxhash64(host, fields.slots) AS key", "fields.*")
    )


def _counts(aligned: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``(host, key, counts)`` with totals per slot and page counts per recurring text."""
    content = aligned.selectExpr(
        "xxhash64(outline) page_hash", "host", "slots", "totals", "texts"
    )
    nodes = _explode_nodes(content.distinct())
    recurring_texts = scratch.save(
        nodes.select("host", "key", explode("texts").alias("text"))
        .groupBy("host", "key", "text")
        .count()
        .where("count > 1")
    )
    sums = [F.sum(col("totals")[i]) for i in range(len(TOTAL_COLUMNS))]
    return (
        nodes.select("host", "key", "totals")
        .unionByName(recurring_texts.drop("text"), allowMissingColumns=True)
        .groupBy("host", "key")
        .agg(array(*sums, zeroifnull(F.sum("count"))).alias("counts"))
        .union(recurring_texts.select("host", xxhash64("key", "text"), array("count")))
    )


def _select_content_positions(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Join counts to pages and return content block positions as ``(page_hash, host, places)``."""
    text_keys_sql = "transform(texts, text -> named_struct('key', xxhash64(key, text), 'text', text))"
    slot_key_sql = "named_struct('key', key, 'text', bigint(null))"
    lookup_keys = _explode_nodes(aligned).selectExpr(
        *_PAGE, "node", f"inline(concat(array({slot_key_sql}), {text_keys_sql}))"
    )
    page_counts = (
        lookup(lookup_keys, {_COUNT: counts})
        .groupBy(*_PAGE)
        .agg(collect_list(struct("node", "text", "counts")).alias("found"))
    )
    positions = make_sliced_udf(_find_content_positions, "array<int>")(
        struct("outline", to_json("found"))
    )
    pages = aligned.select(*_PAGE, "outline").join(
        page_counts.hint("merge"), list(_PAGE), "left"
    )
    return pages.select(*_PAGE, positions.alias("places"))


def _find_content_positions(pages: pa.StructArray) -> list[list[int]]:
    def find_positions(outline: str, counts_json: str | None) -> list[int]:
        page = _from_outline(json.loads(outline))
        slots = list(Slot.of_page(page).walk())
        for row in json.loads(counts_json or "[]"):
            if row.get("text") is not None:
                slots[row["node"]].texts[row["text"]] = row["counts"][0]
            else:
                vars(slots[row["node"]]).update(
                    zip((*TOTAL_COLUMNS, "n_recurring"), row["counts"])
                )
        return [
            position
            for position, _ in find_content_blocks(page, dict(zip(page.walk(), slots)))
        ]

    return [find_positions(*row.values()) for row in pages.to_pylist()]


def _extract_texts(pages: pa.StructArray) -> list[str]:
    def extract_text(html: str | None, places: list[int]) -> str:
        blocks = dict(
            block for element in parse_page(html).walk() for block in element.blocks
        )
        return "\n\n".join(blocks[position] for position in places)

    return [extract_text(**row) for row in pages.to_pylist()]
