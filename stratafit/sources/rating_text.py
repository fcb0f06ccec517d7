"""Readers and parsers for ratings in two text layouts.

``triples``
    Headerless ``user,item,rating`` lines of integers. Extra fields are ignored.

``item_files``
    One file per item. The first digit sequence on line 1 is the item id, and subsequent lines are
    ``user,rating,anything``. Lines with a different field count are not ratings and are skipped.

Parsing tags every line with a ``reason``: ``ok``, ``field_count``, ``not_integer``, ``bad_id``, or
``bad_header`` for an entire file whose header has no valid item id.
"""

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    length,
    lit,
    nullifzero,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from stratafit.errors import InvalidInputError
from stratafit.functions.text import (
    ANY_FIELD,
    INTEGER,
    POSITIVE_INTEGER,
    has_fields,
    integer_field,
    starts_with_fields,
)
from stratafit.operators.joins import lookup
from stratafit.session import get_task_slots, estimated_bytes
from stratafit.sources.filesystem import SharedPath
from stratafit.sources.scratch import Store, materialize
from stratafit.sources.skipped_files import (
    list_files,
    list_skipped,
    read_files,
    read_skipped,
)
from stratafit.sources.tables import write_table
from stratafit.sources.text_files import (
    Paths,
    as_records,
    first_splits_of_large_files,
    least_split,
    read_text,
)

TRIPLES = "triples"
ITEM_FILES = "item_files"
LAYOUTS = ("auto", TRIPLES, ITEM_FILES)
_SOURCE_COLUMNS = ["file_name", "line"]
MIN_BYTES_PER_TASK = 8 * 2**20
# Maximum number of explicit file paths passed to Spark's reader. Above this, Spark lists the directories.
MAX_NAMED_FILES = 10_000
_COMPRESSED_FILE_PATTERN = (
    r"(?i)\.(gz|gzip|bz2|deflate|snappy|lz4|lzo|lzo_deflate|zst|zstd|br|xz)$"
)


def read_ratings(
    spark: SparkSession,
    paths: Paths,
    layout: str = "auto",
    *,
    quarantine: str | None = None,
    strict: bool = False,
    store: Store | None = None,
) -> DataFrame:
    """Read valid ratings as ``(layout, user_id, item_id, rating)``, without deduplicating.

    By default, files are read as triples and directories as item files. All files are read
    regardless of name, except Spark's marker files. Invalid records are never dropped silently:
    they overwrite the table at ``quarantine``, and raise ``InvalidInputError`` if ``strict`` is
    set or no quarantine path is given.

    With a ``store``, the text is parsed only once. Otherwise, evaluating the result rereads it.
    """
    scans = [
        (scan_triples if name == TRIPLES else scan_item_files)(
            spark, layout_paths, store or materialize
        )
        for name, layout_paths in _group_paths_by_layout(spark, paths, layout).items()
    ]
    lines = reduce(DataFrame.unionByName, scans)
    if store:
        source_if_invalid = {
            name: expr(f"if(reason = 'ok', NULL, {name})") for name in _SOURCE_COLUMNS
        }
        lines = store(lines.withColumns(source_if_invalid))
    invalid = rejected_lines(lines)
    if quarantine:
        invalid = write_table(invalid, quarantine)
    if (strict or not quarantine) and (example := invalid.first()):
        raise InvalidInputError(
            f"{example.reason} in {example.file_name}: {example.line!r}"
        )
    return accepted_ratings(lines)


def read_triples(spark: SparkSession, paths: Paths, **options: object) -> DataFrame:
    """Read triples from files or directories. Options are passed to ``read_ratings``."""
    return read_ratings(spark, paths, TRIPLES, **options).drop("layout")


def read_item_files(spark: SparkSession, paths: Paths, **options: object) -> DataFrame:
    """Read directories with one file per item. Options are passed to ``read_ratings``."""
    return read_ratings(spark, paths, ITEM_FILES, **options).drop("layout")


def scan_triples(
    spark: SparkSession, paths: list[str], store: Store = materialize
) -> DataFrame:
    """Read and parse every line of the triples files."""
    return parse_triples(
        _read_all_records(read_text(spark, paths), list_skipped(spark, paths, store))
    )


def scan_item_files(
    spark: SparkSession, paths: list[str], store: Store = materialize
) -> DataFrame:
    """Read and parse every line of the item files without shuffling the lines.

    Small files are assigned to tasks by name, and only large or compressed ones use Spark's reader.
    The task that reads a file's first split propagates the header to the following lines. A popular
    item's file can be far too large for one task, so later splits get the header from a lookup
    table that covers only the files large enough to be split.
    """
    for pattern in paths:
        if not SharedPath(spark, pattern).glob():
            raise InvalidInputError(f"nothing found at {pattern}")
    files = list_files(spark, paths, store)
    records, text_scan = _read_item_records(files, paths)
    lines = _with_headers(records)
    if (
        text_scan is not None
        and not (first_splits := first_splits_of_large_files(text_scan)).isEmpty()
    ):
        headers = _with_headers(as_records(first_splits)).where("is_header")
        headers = store(headers.selectExpr("file_name", "digits AS file_digits"))
        lines, headers = (
            df.withColumn("file", xxhash64("file_name")) for df in (lines, headers)
        )
        lines = lookup(lines, {("file", "file_name"): headers}, "left")
        lines = lines.withColumn("digits", coalesce("digits", "file_digits"))
    empty_file_headers = files.where("size = 0").selectExpr(
        "file_name", "''", "true", "''"
    )
    lines = lines.select("file_name", "line", "is_header", "digits").union(
        empty_file_headers
    )
    return _parse_item_lines(lines.withColumn("item_id", _parse_item_id(col("digits"))))


def parse_triples(lines: DataFrame) -> DataFrame:
    """Parse triples from a batch or streaming DataFrame of ``(file_name, line)`` rows."""
    reason = (
        when(
            starts_with_fields("line", POSITIVE_INTEGER, POSITIVE_INTEGER, INTEGER),
            "ok",
        )
        .when(_field_count() < 3, "field_count")
        .when(starts_with_fields("line", INTEGER, INTEGER, INTEGER), "bad_id")
        .otherwise("not_integer")
    )
    return _select_parsed_columns(
        lines, TRIPLES, reason, integer_field("line", 1), integer_field("line", 2)
    )


def parse_item_texts(files: DataFrame) -> DataFrame:
    """Parse item files stored as one ``(file_name, file_text)`` row per file."""
    line_array = split(regexp_replace("file_text", r"\n\z", ""), "\n")
    lines = (
        files.withColumn(
            "item_id", _parse_item_id(substring_index("file_text", "\n", 1))
        )
        .select(
            "file_name", "item_id", posexplode(line_array).alias("position", "line")
        )
        .withColumn("is_header", col("position") == 0)
    )
    return _parse_item_lines(lines)


def accepted_ratings(parsed: DataFrame) -> DataFrame:
    """Return the valid lines as ``(layout, user_id, item_id, rating)``."""
    return parsed.where("reason = 'ok'").select(
        "layout", "user_id", "item_id", "rating"
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine as ``(layout, file_name, line, reason)``."""
    is_skipped = expr(f"layout = '{ITEM_FILES}' AND reason = 'field_count'")
    rejected = parsed.where((col("reason") != "ok") & ~is_skipped)
    return rejected.select("layout", "file_name", "line", "reason")


def count_reasons(parsed: DataFrame) -> DataFrame:
    """Return line counts as ``(layout, file_name, reason, n_lines)``."""
    return parsed.groupBy("layout", "file_name", "reason").agg(
        count("*").alias("n_lines")
    )


def _group_paths_by_layout(
    spark: SparkSession, paths: Paths, layout: str
) -> dict[str, list[str]]:
    patterns = [paths] if isinstance(paths, str) else list(paths)
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, got {layout!r}")
    if not patterns:
        raise ValueError("no input paths were given")
    if layout != "auto":
        return {layout: patterns}
    paths_by_layout: dict[str, list[str]] = {}
    for pattern in patterns:
        matches = SharedPath(spark, pattern).glob()
        if not matches:
            raise InvalidInputError(f"nothing found at {pattern}")
        for path, is_dir in matches.items():
            paths_by_layout.setdefault(ITEM_FILES if is_dir else TRIPLES, []).append(
                _escape_glob(path)
            )
    return paths_by_layout


def _read_item_records(
    files: DataFrame, paths: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the records of all listed files, plus Spark's scan of any large or compressed ones."""
    spark, files = files.sparkSession, files.where("size > 0")
    is_large = col("size") > least_split(spark)
    is_visible = ~col("is_hidden")
    needs_scan = is_visible & (
        is_large | col("file_name").rlike(_COMPRESSED_FILE_PATTERN)
    )
    scan_paths = [
        _escape_glob(row.file_name)
        for row in files.where(needs_scan).take(MAX_NAMED_FILES + 1)
    ]
    if len(scan_paths) > MAX_NAMED_FILES:
        scan_paths, needs_scan = paths, is_visible
    remaining_files = files.where(~needs_scan)
    n_tasks = _n_tasks(spark, remaining_files.agg(zeroifnull(F.sum("size"))).first()[0])
    records = read_files(remaining_files, n_tasks)
    if not scan_paths:
        return records, None
    text_scan = read_text(spark, scan_paths)
    return records.union(_coalesce_scanned_records(text_scan)), text_scan


def _n_tasks(spark: SparkSession, n_bytes: int) -> int:
    return max(2 * get_task_slots(spark), n_bytes // MIN_BYTES_PER_TASK)


def _coalesce_scanned_records(text_scan: DataFrame) -> DataFrame:
    """Coalesce partitions by size, since Spark packs only a few dozen files per task, however small."""
    return as_records(text_scan).coalesce(
        _n_tasks(text_scan.sparkSession, estimated_bytes(text_scan))
    )


def _read_all_records(text_scan: DataFrame, skipped_files: DataFrame) -> DataFrame:
    records = _coalesce_scanned_records(text_scan)
    has_hidden_files = not skipped_files.where("NOT is_empty").isEmpty()
    return records.union(read_skipped(skipped_files)) if has_hidden_files else records


def _with_headers(records: DataFrame) -> DataFrame:
    """Flag each file's header and forward-fill its ``digits`` through the file's first split."""
    schema = "file_name string, line string, is_header boolean, digits string"
    return records.mapInArrow(_propagate_headers, schema)


def _propagate_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Forward-fill header digits, relying on each split's lines being contiguous and in order."""
    last_file = pa.array([""])
    last_digits = pa.nulls(1, pa.string())
    for batch in filter(len, batches):
        in_first_split = pc.equal(batch["split_start"], 0)
        files = pc.if_else(in_first_split, batch["file_name"], "")
        is_new_file = pc.not_equal(files, pa.concat_arrays([last_file, files[:-1]]))
        is_header = pc.and_(in_first_split, is_new_file)
        # Capture one digit beyond the maximum item id length to detect ids that are too long.
        matches = pc.extract_regex(
            batch["line"].filter(is_header), "^[^0-9]*(?P<x>[0-9]{0,19})"
        )
        header_digits = pa.concat_arrays([last_digits, matches.field("x")])
        digits = header_digits.take(pc.cumulative_sum(is_header.cast(pa.int32())))
        digits = pc.if_else(in_first_split, digits, None)
        columns = [*batch.select(_SOURCE_COLUMNS).columns, is_header, digits]
        yield pa.record_batch(columns, names=[*_SOURCE_COLUMNS, "is_header", "digits"])
        last_file = files[-1:]
        last_digits = header_digits[-1:]


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark treats every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _parse_item_id(header: Column) -> Column:
    digits = regexp_extract(header, "[0-9]+", 0)
    return when(length(digits).between(1, 18), nullifzero(digits.try_cast("bigint")))


def _parse_item_lines(lines: DataFrame) -> DataFrame:
    """Parse the data lines of files with a valid item id, and keep only the header of other files."""
    reason = (
        when(col("is_header"), "bad_header")
        .when(has_fields("line", POSITIVE_INTEGER, INTEGER, ANY_FIELD), "ok")
        .when(_field_count() != 3, "field_count")
        .when(has_fields("line", INTEGER, INTEGER, ANY_FIELD), "bad_id")
        .otherwise("not_integer")
    )
    lines_to_parse = lines.where(col("is_header") == isnull("item_id"))
    return _select_parsed_columns(
        lines_to_parse, ITEM_FILES, reason, col("item_id"), integer_field("line", 1)
    )


def _field_count() -> Column:
    return size(split("line", ","))


def _select_parsed_columns(
    lines: DataFrame, layout: str, reason: Column, item_id: Column, rating: Column
) -> DataFrame:
    """Select the columns shared by both layouts. Numeric values are valid only on ``ok`` lines."""
    return lines.select(
        lit(layout).alias("layout"),
        "file_name",
        "line",
        reason.alias("reason"),
        integer_field("line", 0).alias("user_id"),
        item_id.alias("item_id"),
        rating.cast("double").alias("rating"),
    )
