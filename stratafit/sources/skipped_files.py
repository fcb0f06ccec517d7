"""List and read files that Spark's reader skips: empty files and hidden ones (``_a``, ``.a``).

Listing and reading run on executors via ``pyarrow.fs``, so the file list is never collected to the
driver. This also suits large numbers of small files, which Spark is much slower to list and open.
"""

import codecs
import io
import itertools
import os
import re
from collections.abc import Iterator
from functools import cache, partial, reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stratafit.session import shuffle_partitions, create_small_df
from stratafit.sources.filesystem import SharedPath, task_path
from stratafit.sources.scratch import Store

# File names that Spark treats as hidden, and the subset that are marker files left by writers.
HIDDEN_FILE_PATTERN = re.compile(r"_[^=]*|\..*", re.DOTALL)
MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(started|committed)_\d+|\..*\.crc|\.spark-staging-.*"
)
LINES_PER_BATCH = 10_000
ENTRIES_PER_BATCH = 10_000
_ENTRIES_SCHEMA = "file_name string, is_folder boolean, is_hidden boolean, size bigint"
# Characters that Spark percent-encodes in file paths, and Hadoop's suffix for in-progress uploads.
_URI_ESCAPE_PATTERN = re.compile(r'[][\x00-\x1f\x7f-\x9f\s"#%<>?\\^`{|}]')
_UPLOADING_SUFFIX = "._COPYING_"


def list_skipped(spark: SparkSession, patterns: list[str], store: Store) -> DataFrame:
    """Return ``(file_name, is_empty)`` for empty or hidden files at or under the glob patterns."""
    files_df = list_files(spark, patterns, store, only_skipped=True)
    return files_df.selectExpr("file_name", "size = 0 AS is_empty")


def list_files(
    spark: SparkSession, patterns: list[str], store: Store, only_skipped: bool = False
) -> DataFrame:
    """Return ``(file_name, is_hidden, size)`` for non-marker files at or under the glob patterns.

    Directories are traversed breadth-first, with each level's directories distributed across tasks.
    """
    roots = [
        (path, False)
        for pattern in patterns
        for path in SharedPath(spark, pattern).glob()
    ]
    pending_df = create_small_df(spark, roots, "file_name string, is_hidden boolean")
    levels = []
    while not levels or not pending_df.isEmpty():
        paths_df = pending_df.repartition(shuffle_partitions(spark), "file_name")
        levels.append(
            store(
                paths_df.mapInArrow(
                    partial(_list_paths, only_skipped=only_skipped), _ENTRIES_SCHEMA
                )
            )
        )
        pending_df = levels[-1].where("is_folder").select("file_name", "is_hidden")
    return reduce(DataFrame.union, levels).where("NOT is_folder").drop("is_folder")


def read_skipped(skipped_df: DataFrame) -> DataFrame:
    """Read the non-empty files returned by ``list_skipped`` using ``read_files``."""
    hidden_df = skipped_df.where(~col("is_empty")).withColumn("is_hidden", lit(True))
    return read_files(hidden_df, shuffle_partitions(hidden_df.sparkSession))


def read_files(files_df: DataFrame, num_partitions: int) -> DataFrame:
    """Read the files' lines in the ``read_records`` format. Each file is streamed by one task."""
    paths_df = (
        files_df.select("file_name", "is_hidden")
        .repartition(num_partitions, "file_name")
        .distinct()
    )
    return paths_df.mapInArrow(
        _read_file_batches, "file_name string, split_start bigint, line string"
    )


def _list_paths(
    batches: Iterator[pa.RecordBatch], only_skipped: bool
) -> Iterator[pa.RecordBatch]:
    """List the immediate subdirectories and files of each path."""

    def iter_matching_entries(file_name: str, is_hidden: bool) -> Iterator[tuple]:
        for path, name, is_folder, size in _iter_entries(file_name):
            is_entry_hidden = is_hidden or bool(HIDDEN_FILE_PATTERN.fullmatch(name))
            is_requested = not only_skipped and not name.endswith(_UPLOADING_SUFFIX)
            if (
                is_folder or is_entry_hidden or not size or is_requested
            ) and not MARKER_FILE_PATTERN.fullmatch(name):
                yield path, is_folder, is_entry_hidden, size

    rows = (
        entry
        for batch in batches
        for row in batch.to_pylist()
        for entry in iter_matching_entries(**row)
    )
    for chunk in itertools.batched(rows, ENTRIES_PER_BATCH):
        columns = [*zip(*chunk, strict=True)]
        yield pa.record_batch(
            columns, names=["file_name", "is_folder", "is_hidden", "size"]
        )


def _iter_entries(root: str) -> Iterator[tuple[str, str, bool, int]]:
    """Yield ``(path, name, is_folder, size)`` for a single file or for each entry of a directory.

    Arrow loads a whole directory listing at once, so local mounts are streamed with ``os.scandir``.
    """
    filesystem, path = task_path(root)
    if (root_info := filesystem.get_file_info(path)).is_file:
        yield root, root_info.base_name, False, root_info.size
    elif isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(path) as entries:
            for entry in (
                entry for entry in entries if entry.is_file() or entry.is_dir()
            ):
                size = entry.stat().st_size if entry.is_file() else 0
                yield f"{root}/{entry.name}", entry.name, entry.is_dir(), size
    else:
        for info in filesystem.get_file_info(fs.FileSelector(path)):
            if info.is_file or info.type == fs.FileType.Directory:
                yield f"{root}/{info.base_name}", info.base_name, not info.is_file, info.size or 0


def _read_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    resolve_path = cache(task_path)

    def iter_records(file_name: str, is_hidden: bool) -> Iterator[tuple[str, str]]:
        folder, _, name = file_name.rpartition("/")
        filesystem, path = resolve_path(f"{folder}/")
        if not is_hidden:
            file_name = _URI_ESCAPE_PATTERN.sub(
                lambda match: quote(match[0]), file_name
            )
        with io.BufferedReader(
            filesystem.open_input_stream(f"{path.rstrip('/')}/{name}")
        ) as stream:
            if stream.peek(3).startswith(codecs.BOM_UTF8):
                stream.read(3)
            for line in stream:
                yield file_name, line.removesuffix(b"\n").decode(errors="replace")

    rows = (
        record
        for batch in batches
        for row in batch.to_pylist()
        for record in iter_records(**row)
    )
    for chunk in itertools.batched(rows, LINES_PER_BATCH):
        file_names, lines = zip(*chunk, strict=True)
        columns = [file_names, pa.repeat(0, len(lines)), lines]
        yield pa.record_batch(columns, names=["file_name", "split_start", "line"])
