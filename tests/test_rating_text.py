"""Tests for reading ratings from text files. The malformed lines are synthetic test data."""

import gzip
from collections import Counter
from urllib.parse import unquote

import pytest

from stratafit.errors import InvalidInputError
from stratafit.session import get_task_slots
from stratafit.sources import rating_text
from stratafit.sources.rating_text import read_item_files, read_ratings, read_triples
from stratafit.sources.scratch import materialize
from stratafit.sources.skipped_files import list_skipped
from tests.comparing import sorted_rows
from tests.odd_tables import ITEM_FILES, TRIPLE_LINES

VALID_TRIPLES = [
    *[(1, 1, 5), (1, 2, 3), (2, 1, 1), (2, 1, 4), (2, 4, 2), (3, 2, 0), (4, 2, 3)],
    *[(5, 4, 4), (5, 4, 4), (6, 1, 2), (6, 2, 1), (6, 3, 2), (7, 3, -2)],
]


def write_files(folder, contents):
    folder.mkdir()
    for name, text in contents.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def read_quarantined_rows(spark, path):
    rows = spark.read.parquet(str(path)).collect()
    return sorted(
        (unquote(row.file_name).split("/")[-1], row.line, row.reason) for row in rows
    )


def test_every_triples_line_is_loaded_or_quarantined(spark, tmp_path):
    folder = write_files(tmp_path / "in", {"ratings.csv": "\n".join(TRIPLE_LINES)})
    assert (
        sorted_rows(read_triples(spark, folder, quarantine=str(tmp_path / "bad")))
        == VALID_TRIPLES
    )
    rejected = read_quarantined_rows(spark, tmp_path / "bad")
    assert [line for _, line, _ in rejected] == sorted(
        TRIPLE_LINES[len(VALID_TRIPLES) :]
    )
    assert Counter((name, reason) for name, _, reason in rejected) == {
        ("ratings.csv", "field_count"): 4,
        ("ratings.csv", "bad_id"): 4,
        ("ratings.csv", "not_integer"): 13,
    }


def test_item_id_is_parsed_from_file_header(spark, tmp_path):
    contents = {
        name.replace("_second.gz", "second.txt"): text
        for name, text in ITEM_FILES.items()
    }
    folder = write_files(tmp_path / "in put", contents)
    ratings_df = read_item_files(spark, folder, quarantine=str(tmp_path / "bad"))
    expected = [
        (1, 1, 5),
        (1, 1, 5),
        (1, 2, 3),
        (2, 1, 4),
        (5, 2, 1),
        (5, 5, 4),
        (7, 1, -1),
    ]
    assert sorted_rows(ratings_df) == expected
    assert read_quarantined_rows(spark, tmp_path / "bad") == [
        ("blank_header.txt", "", "bad_header"),
        ("empty.txt", "", "bad_header"),
        ("long.txt", "0000000000000000006:", "bad_header"),
        ("second.txt", "-4,2,x", "bad_id"),
        ("second.txt", "3,4.5,x", "not_integer"),
        ("second.txt", "guest,5,x", "not_integer"),
        ("untitled.txt", "untitled:", "bad_header"),
        ("zero.txt", "0:", "bad_header"),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_large_item_file_is_read_in_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 500)
    lines = "".join(f"{user},{user % 5},2024-01-01\n" for user in range(1, 201))
    folder = write_files(
        tmp_path / "in", {"hot.txt": f"17:\n{lines}", "cold.txt": "2:\n1,3,x\n"}
    )
    expected = [(1, 2, 3), *((user, 17, user % 5) for user in range(1, 201))]
    assert sorted_rows(read_item_files(spark, folder, strict=True)) == expected


@pytest.mark.usefixtures("as_if_large")
def test_duplicates_of_header_line_are_read_as_data(spark, tmp_path):
    folder = write_files(tmp_path / "in", {"a.txt": "4,5,x\n" * 20, "b.txt": "4,5,x"})
    assert sorted_rows(read_item_files(spark, folder)) == [(4, 4, 5)] * 19


def test_reads_hidden_files_but_skips_marker_files(spark, tmp_path):
    contents = {
        "a.txt": "1:\n1,1,1",
        "_b.txt": "2:\r\n2,2,2\r\n",
        ".c": "3:\n3,x,3",
        "_d": "",
    }
    folder = write_files(
        tmp_path / "in put", contents | {"_SUCCESS": "", ".a.bin.crc": "junk"}
    )
    write_files(tmp_path / "in put" / "_more", {"e.txt": "\ufeff5,5,5\n6,6,6"})
    ratings_df = read_item_files(spark, folder, quarantine=str(tmp_path / "bad"))
    assert sorted_rows(ratings_df) == [(1, 1, 1), (2, 2, 2), (6, 5, 6)]
    rejected = [(".c", "3,x,3", "not_integer"), ("_d", "", "bad_header")]
    assert read_quarantined_rows(spark, tmp_path / "bad") == rejected
    (tmp_path / "_alone.gz").write_bytes(gzip.compress("\ufeff7,8,9\n".encode()))
    assert sorted_rows(read_ratings(spark, str(tmp_path / "_alone.gz"))) == [
        ("triples", 7, 8, 9)
    ]


@pytest.mark.parametrize(
    ("read", "text", "reason"),
    [
        (read_triples, "1,2,3\nuser,item,rating\n", "not_integer"),
        (read_triples, "1,2,3\n\n", "field_count"),
        (read_item_files, "4:\n0,5,x\n", "bad_id"),
        (read_item_files, "", "bad_header"),
    ],
)
def test_strict_read_fails_on_invalid_input(spark, tmp_path, read, text, reason):
    folder = write_files(tmp_path / "in", {"a.txt": text})
    with pytest.raises(InvalidInputError, match=f"{reason} in .*a.txt"):
        read(spark, folder, quarantine=str(tmp_path / "bad"), strict=True)


def test_read_without_quarantine_is_strict(spark, tmp_path):
    with pytest.raises(InvalidInputError):
        read_triples(spark, write_files(tmp_path / "in", {"a.csv": "1,2,3.5\n"}))


def test_layout_is_inferred_per_path(spark, tmp_path):
    folder = write_files(tmp_path / "items", {"a.txt": "9:\n1,2,3\nstray\n"})
    (tmp_path / "triples[1].csv.gz").write_bytes(gzip.compress(b"1,2,3\n"))
    ratings_df = read_ratings(spark, [folder, str(tmp_path / "*.gz")])
    assert sorted_rows(ratings_df) == [("item_files", 1, 9, 2), ("triples", 1, 2, 3)]


def test_unknown_layouts_and_missing_paths_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="layout"):
        read_ratings(spark, str(tmp_path), "json")
    with pytest.raises(InvalidInputError, match="nothing found"):
        read_ratings(spark, str(tmp_path / "missing"))


def test_subdirectories_of_single_root_are_listed_in_parallel(spark, tmp_path):
    for name in [*map(str, range(20)), "_late", "_temporary", "_late/deeper"]:
        write_files(tmp_path / name, {"empty": "", "plain": "1:", "_SUCCESS": ""})
    skipped_df = list_skipped(spark, [str(tmp_path)], materialize)
    hidden_dirs = ["_late", "_late/deeper"]
    expected = [
        (f"file:{tmp_path}/{name}/empty", True) for name in [*range(20), *hidden_dirs]
    ]
    expected += [(f"file:{tmp_path}/{name}/plain", False) for name in hidden_dirs]
    assert sorted_rows(skipped_df) == sorted(expected)
    assert skipped_df.where("is_empty").rdd.glom().filter(len).count() > 3


def test_spark_scans_only_large_and_compressed_item_files(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", 500)
    contents = {
        "large [1].txt": "1:\n" + "2,3,x\n" * 200,
        "small 100% [\u00e9].txt": "\ufeff2:\r\n3,4,x\r\n\n4,y,x",
        "3.txt._COPYING_": "3:\n1,1,x\n",
    }
    folder = write_files(tmp_path / "in put", contents)
    (tmp_path / "in put" / "4.gz").write_bytes(gzip.compress(b"4:\n5,1,x\n"))
    lines_df = rating_text.scan_item_files(spark, [folder, folder])
    scanned_files = {
        unquote(name).partition("in put/")[2] for name in lines_df.inputFiles()
    }
    assert scanned_files - {""} == {"large [1].txt", "4.gz"}
    ratings_df = rating_text.accepted_ratings(lines_df).drop("layout")
    assert sorted_rows(ratings_df) == [(2, 1, 3)] * 200 + [(3, 2, 4), (5, 4, 1)]
    monkeypatch.setattr(rating_text, "MAX_NAMED_FILES", 1)
    full_scan_df = rating_text.scan_item_files(spark, [folder, folder])
    assert Counter(lines_df.collect()) == Counter(full_scan_df.collect())
    with pytest.raises(InvalidInputError, match="nothing found"):
        read_item_files(spark, [folder, str(tmp_path / "missing")])


def test_small_item_files_are_read_in_parallel(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2 * get_task_slots(spark))
    folder = write_files(
        tmp_path / "in", {f"{n}.txt": f"{n}:\n1,2,x" for n in range(1, 200)}
    )
    assert read_item_files(spark, folder).rdd.getNumPartitions() == 2 * get_task_slots(
        spark
    )
