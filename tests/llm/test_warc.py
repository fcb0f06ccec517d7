"""Tests for WARC round trips, file contents and commit behavior. All pages are synthetic."""

import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from stratafit.llm import plans, warc, warc_records
from stratafit.llm.tables import SCHEMAS
from stratafit.llm.warc import WarcLayout, read_warc, write_warc
from stratafit.session import create_small_df
from tests.comparing import sorted_rows
from tests.llm.corpus import make_text, read_sample_rows, with_clashing_columns

SMALL_LAYOUT = WarcLayout(max_file_bytes=4000, shard_bytes=30_000)
PAGES = [
    (n, f"https://h{n % 7}.example/{n}", make_text(80, n if n % 3 else "hot"))
    for n in range(90)
]


def pages(spark, rows):
    return create_small_df(spark, rows, SCHEMAS["pages"])


def read_warc_files(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def expected_records(rows) -> list[tuple]:
    records, first_page_ids = [], {}
    for page_id, _, page in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (page or "").encode()
        type_and_ref = (
            ("revisit", first_page_ids[payload])
            if payload in first_page_ids
            else ("response", None)
        )
        first_page_ids.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        records.append((page_id, len(payload), digest, *type_and_ref))
    return sorted(records, key=str)


def collect_sorted_records(records_df) -> list[tuple]:
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return sorted(sorted_rows(records_df.select(*columns)), key=str)


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, tmp_path, configure
):
    manifest = sorted_rows(
        write_warc(pages(spark, PAGES), str(tmp_path / "a b"), SMALL_LAYOUT)
    )
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    write_warc(
        pages(spark, PAGES[::-1]).repartition(5), str(tmp_path / "again"), SMALL_LAYOUT
    )
    files = read_warc_files(tmp_path / "a b")
    assert files == read_warc_files(tmp_path / "again")
    assert {"pages-00000-00001.warc.gz", "pages-00002-00000.warc.gz"} < files.keys()
    assert max(map(len, files.values())) <= SMALL_LAYOUT.max_file_bytes
    file_metadata = [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert [(name, *rest) for name, _, *rest in manifest] == file_metadata
    assert {path.name for path in (tmp_path / "a b").iterdir()} == {
        *files,
        warc.MANIFEST,
    }

    text = gzip.decompress(b"".join(files.values())).decode()
    assert re.findall(r"\nWARC-Target-URI: (\S+)", text) == sorted(
        url for _, url, _ in PAGES
    )
    record_ids = re.findall(r"WARC-Record-ID: (\S+)", text)
    response_ids = re.findall(r"response\r\nWARC-Record-ID: (\S+)", text)
    assert len(set(record_ids)) == len(PAGES) + len(files)
    assert len(set(re.findall(r"WARC-Refers-To: (\S+)", text)) & set(response_ids)) == 1
    assert collect_sorted_records(
        read_warc(spark, str(tmp_path / "a b"))
    ) == expected_records(PAGES)


def test_records_are_sorted_by_full_url_then_page_id(spark, tmp_path):
    suffixes = ["", " ", " 0", "\0", "\t", *map(str, range(25))]
    urls = [f"https://a.example/{'p' * 300}{suffix}" for suffix in suffixes]
    rows = [(30 - n, url, make_text(80, n)) for n, url in enumerate(urls * 2)]
    write_warc(pages(spark, rows), str(tmp_path), SMALL_LAYOUT)
    text = gzip.decompress(b"".join(read_warc_files(tmp_path).values())).decode()
    expected_rows = sorted(rows, key=lambda row: (row[1], row[0]))
    assert re.findall(r"Page-ID: (\S+)", text) == [
        str(page_id) for page_id, _, _ in expected_rows
    ]


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_round_trip(spark, tmp_path):
    injection_payload = "é😀\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    rows = [
        (3, None, None),
        (-1, "a", ""),
        (None, "b", ""),
        (None, None, "x"),
        (0, "c", "x"),
    ]
    rows += [(5, "d\r\nPage-ID: 9", injection_payload)] * 3 + [
        (5, "d", "other"),
        (6, "e", make_text(300_000, 0)),
    ]
    write_warc(with_clashing_columns(pages(spark, rows)), str(tmp_path), SMALL_LAYOUT)
    records_df = read_warc(spark, str(tmp_path))
    assert collect_sorted_records(records_df) == expected_records(rows)
    payloads = {
        row.payload for row in records_df.where("record_type = 'response'").collect()
    }
    assert payloads == {(page or "").encode() for *_, page in rows}


def test_small_payloads_are_not_written_as_revisit_records(spark, tmp_path):
    rows = [(1, "a", "abc"), (2, "b", "abc"), (3, "c", "abcd"), (4, "d", "abcd")]
    write_warc(pages(spark, rows), str(tmp_path), WarcLayout(min_revisit_bytes=4))
    references_df = read_warc(spark, str(tmp_path)).select("page_id", "refers_to")
    assert sorted_rows(references_df) == [(1, None), (2, None), (3, None), (4, 3)]


def test_failed_write_is_not_committed_and_can_be_retried(spark, tmp_path, monkeypatch):
    def failing_members(rows, date, original=warc._members):
        for n, member in enumerate(original(rows, date)):
            if n == 20:
                raise OSError("lost on purpose")
            yield member

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost on purpose"
    ):
        patch.setattr(warc, "_members", failing_members)
        write_warc(pages(spark, PAGES), str(tmp_path), SMALL_LAYOUT)
    assert all(map(gzip.decompress, read_warc_files(tmp_path).values()))
    assert not (tmp_path / warc.MANIFEST).exists()
    write_warc(pages(spark, PAGES), str(tmp_path), SMALL_LAYOUT)
    assert collect_sorted_records(read_warc(spark, str(tmp_path))) == expected_records(
        PAGES
    )
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, PAGES), str(tmp_path), SMALL_LAYOUT)


def test_read_fails_on_corrupt_or_missing_records(spark, tmp_path):
    write_warc(pages(spark, [(1, "a", "intact")]), str(tmp_path))
    ((name, data),) = read_warc_files(tmp_path).items()
    # Both files are intentionally corrupted.
    corrupted = gzip.compress(gzip.decompress(data).replace(b"intact", b"broken"))
    for content, message in [
        (corrupted, "damaged"),
        (warc_records.build_info_record(name, ""), "0 pages"),
    ]:
        (tmp_path / name).write_bytes(content)
        with pytest.raises(PythonException, match=message):
            read_warc(spark, str(tmp_path)).collect()


def test_archived_sample_pages_match_expected_records(spark, data_dir):
    rows = [tuple(row.values()) for row in read_sample_rows(data_dir, "pages")]
    assert collect_sorted_records(
        plans.archived_pages(spark, data_dir)
    ) == expected_records(rows)
