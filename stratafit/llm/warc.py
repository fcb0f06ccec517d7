"""Read and write web pages as a directory of WARC files, with byte-identical output on any cluster.

Records are sorted by URL and split into shards of equal payload size. Shard boundaries come from
running totals rather than sampling, so they depend only on the data. One task streams each shard
into files that roll over at a compressed size limit.

Files are moved to their final names only when complete, and task retries are idempotent. The
manifest is committed last with a single rename, and readers open only the files it lists. Tasks
use ``pyarrow.fs``, so the directory can be on HDFS, S3, GCS or a shared mount.
"""

import bisect
import gzip
import hashlib
import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnull,
    length,
    lit,
    lpad,
    make_valid_utf8,
    replace,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratafit.errors import InvalidInputError
from stratafit.llm import warc_records as records
from stratafit.llm.tables import workspace
from stratafit.llm.words import SLICE_BYTES, make_sliced_udf
from stratafit.operators.joins import lookup
from stratafit.operators.ordering import with_running_total
from stratafit.session import broadcast_object
from stratafit.sources.filesystem import SharedPath, task_path
from stratafit.sources.scratch import Scratch

MANIFEST = "manifest"
MANIFEST_SCHEMA = "file_name string, n_pages long, n_bytes long, sha256 string"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string,"
    " refers_to long, payload binary, file_name string"
)
# Approximate header size per record. Also makes empty pages count toward the shard size.
HEADER_BYTES = 500
_SHARD_ORDER = ["shard", "sort_key", "content"]


@dataclass(frozen=True)
class WarcLayout:
    """Configuration for ``write_warc``.

    Attributes:
        date: The ``WARC-Date`` of every record.
        max_file_bytes: Maximum file size, exceeded only when a single record does not fit.
        shard_bytes: Target payload size per task. Increased as needed to stay within
            ``max_shards``, which limits the size of the broadcast list of shard boundaries.
        min_revisit_bytes: Smaller payloads are always written in full, never deduplicated.
    """

    prefix: str = "pages"
    date: str = "1970-01-01T00:00:00Z"
    max_file_bytes: int = 1_000_000_000
    shard_bytes: int = 16 << 20
    max_shards: int = 20_000
    min_revisit_bytes: int = 0


def write_warc(
    pages: DataFrame, folder: str, layout: WarcLayout = WarcLayout()
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row and return the manifest.

    Among duplicate payloads, the smallest ``page_id`` gets a response record and the rest get
    revisit records. Null ids sort last, ties are broken by URL, and a duplicate row is a revisit
    of its first occurrence. Null HTML is an empty payload, empty input gives an empty manifest,
    and other columns are ignored. Invalid UTF-8 is preserved in payloads and replaced with U+FFFD
    in URLs.

    Raises ``FileExistsError`` if ``folder`` already has a manifest. A directory left by a failed
    run can be reused.
    """
    spark = pages.sparkSession
    folder = str(SharedPath(spark, folder))
    if SharedPath(spark, f"{folder}/{MANIFEST}").exists():
        raise FileExistsError(f"{folder} already holds an archive")
    staging = f"{folder}/_writing-{uuid.uuid4().hex}"

    payload = coalesce("html", lit("")).cast("binary")
    page_id = col("page_id").cast("bigint")
    url = make_valid_utf8("url")
    keyed_pages = pages.select(
        page_id,
        url,
        _sort_key(url, page_id),
        sha2(payload, 256).alias("content"),
        payload,
    ).toDF("page_id", "url", "sort_key", "content", "payload")
    with workspace(spark) as scratch:
        index = scratch.save(
            keyed_pages.withColumn("size", length("payload")).drop("payload")
        )
        boundaries = _compute_shard_boundaries(index, layout, scratch)
        sorted_pages = (
            _partition_by_shard(keyed_pages, boundaries)
            .join(
                _partition_by_shard(
                    _find_original_records(index, layout, scratch), boundaries
                ),
                _SHARD_ORDER,
                "left",
            )
            .sortWithinPartitions(*_SHARD_ORDER, "url")
        )
        write_partition = partial(
            _write_shards, folder=folder, staging=staging, layout=layout
        )
        SharedPath(spark, staging).make_folder()
        try:
            manifest = scratch.save(
                _map_rows(sorted_pages, write_partition, MANIFEST_SCHEMA)
            )
            manifest.coalesce(1).sortWithinPartitions("file_name").write.json(
                f"{staging}/{MANIFEST}"
            )
            SharedPath(spark, f"{staging}/{MANIFEST}").rename(f"{folder}/{MANIFEST}")
        finally:
            SharedPath(spark, staging).remove()
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed archive's manifest, with one ``MANIFEST_SCHEMA`` row per file."""
    return spark.read.schema(MANIFEST_SCHEMA).json(
        f"{folder}/{MANIFEST}", mode="FAILFAST"
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read one ``RECORD_SCHEMA`` row per archived page. Corrupt or missing records fail the job."""
    manifest = read_manifest(spark, folder)
    files = manifest.repartitionByRange(max(manifest.count(), 1), "file_name")
    read_partition = partial(_read_files, folder=str(SharedPath(spark, folder)))
    return _map_rows(files, read_partition, RECORD_SCHEMA)


def _sort_key(url: Column, page_id: Column) -> Column:
    """Build a binary key that sorts by full URL, then page id. Two NUL bytes terminate the URL."""
    escaped_url = replace(coalesce(url, lit("")), lit("\0"), lit("\0\1"))
    unsigned_id = page_id.bitwiseXOR(lit(-(2**63)))
    return concat_ws("\0\0", escaped_url, lpad(F.hex(unsigned_id), 16, "0")).cast(
        "binary"
    )


def _compute_shard_boundaries(
    index: DataFrame, layout: WarcLayout, scratch: Scratch
) -> list[bytes]:
    """Return the start key of each shard except the first (fewer than ``max_shards`` keys)."""
    sizes = index.select(
        "sort_key", (col("size").cast("bigint") + HEADER_BYTES).alias("size")
    )
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    shard_bytes = max(layout.shard_bytes, math.ceil(total_bytes / layout.max_shards))
    start_keys = (
        with_running_total(
            sizes, "before", "size", ["sort_key", "size"], store=scratch.save
        )
        .groupBy(expr(f"before div {shard_bytes}"))
        .agg(F.min("sort_key").alias("first"))
    )
    return sorted({bytes(row.first) for row in start_keys.collect()})[1:]


def _partition_by_shard(rows: DataFrame, boundaries: list[bytes]) -> DataFrame:
    boundaries_bc = broadcast_object(rows.sparkSession, boundaries)
    shard_udf = make_sliced_udf(
        lambda keys: [
            bisect.bisect_right(boundaries_bc.value, key) for key in keys.to_pylist()
        ],
        "int",
    )
    return rows.withColumn("shard", shard_udf("sort_key")).repartitionById(
        len(boundaries) + 1, "shard"
    )


def _find_original_records(
    index: DataFrame, layout: WarcLayout, scratch: Scratch
) -> DataFrame:
    """Map each record with a duplicate payload to the original record that stores the payload."""
    first_record = F.min(struct(isnull("page_id"), "page_id", "url")).alias("first")
    hashed = index.withColumn("hash", xxhash64("content"))
    duplicate_payloads = scratch.save(
        hashed.where(col("size") >= layout.min_revisit_bytes)
        .groupBy("hash", "content")
        .agg(first_record, count("*").alias("n"))
        .where("n > 1")
    )
    matched = lookup(hashed, {("hash", "content"): duplicate_payloads})
    original = struct("first.page_id", "first.url").alias("original")
    return matched.select("sort_key", "content", original).distinct()


def _map_rows(table: DataFrame, func: Callable, columns: str) -> DataFrame:
    """Stream each partition's rows through a dict generator, emitting bounded-size batches."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            n_bytes += HEADER_BYTES + len(row.get("payload") or b"")
            if n_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return table.mapInArrow(map_partition, columns)


def _write_shards(
    rows: Iterator[dict], folder: str, staging: str, layout: WarcLayout
) -> Iterator[dict]:
    (fs, output_dir), (_, staging_dir) = task_path(folder), task_path(staging)
    for shard, shard_rows in groupby(rows, key=itemgetter("shard")):
        named_members = _with_file_names(
            _members(shard_rows, layout.date), shard, layout
        )
        for file_name, members in groupby(named_members, key=itemgetter(0)):
            temp_path = f"{staging_dir}/{file_name}.{uuid.uuid4().hex}"
            checksum, n_members = hashlib.sha256(), 0
            with fs.open_output_stream(temp_path, None, SLICE_BYTES) as output:
                for _, member in members:
                    output.write(member)
                    checksum.update(member)
                    n_members += 1
                n_bytes = output.tell()
            fs.move(temp_path, f"{output_dir}/{file_name}")
            yield {
                "file_name": file_name,
                "n_pages": n_members - 1,
                "n_bytes": n_bytes,
                "sha256": checksum.hexdigest(),
            }


def _members(rows: Iterator[dict], date: str) -> Iterator[bytes]:
    for (page_id, url, _), identical_rows in groupby(
        rows, itemgetter("page_id", "url", "content")
    ):
        for occurrence, row in enumerate(identical_rows):
            capture = records.Capture(
                page_id, url, records.digest(row["payload"]), occurrence
            )
            original = row["original"] and capture._replace(**row["original"], repeat=0)
            refers_to = original if original != capture else None
            yield records.build_page_record(capture, row["payload"], refers_to, date)


def _with_file_names(
    members: Iterator[bytes], shard: int, layout: WarcLayout
) -> Iterator[tuple[str, bytes]]:
    """Pair each gzip member with its file name, starting every file with a warcinfo record."""
    n_files, remaining_bytes = 0, -1
    for member in members:
        if len(member) > remaining_bytes:
            file_name = f"{layout.prefix}-{shard:05d}-{n_files:05d}.warc.gz"
            info_record = records.build_info_record(file_name, layout.date)
            n_files = n_files + 1
            remaining_bytes = layout.max_file_bytes - len(info_record)
            yield file_name, info_record
        remaining_bytes -= len(member)
        yield file_name, member


def _read_files(entries: Iterator[dict], folder: str) -> Iterator[dict]:
    fs, path = task_path(folder)
    for entry in entries:
        file_name, n_pages = entry["file_name"], 0
        with fs.open_input_stream(f"{path}/{file_name}", None, SLICE_BYTES) as stream:
            for fields, block in records.parse_records(
                gzip.GzipFile(mode="rb", fileobj=stream)
            ):
                if fields["WARC-Type"] != "warcinfo":
                    n_pages += 1
                    yield records.record_to_row(fields, block) | {
                        "file_name": file_name
                    }
        if n_pages != entry["n_pages"]:
            raise InvalidInputError(
                f"{file_name} has {n_pages} pages, not {entry['n_pages']}"
            )
