"""Test the file and database source readers."""

import gzip
from pathlib import Path

import pytest

from feedworks import FeedConfig, FileStore
from feedworks.errors import BlankPathError, NoFilesError, UnsupportedSourceTypeError
from feedworks.operators.lines import compute_file_fingerprints
from feedworks.runtime import create_local_df
from feedworks.sources.csv_files import (
    group_by_header,
    read_csv,
    read_numbered_lines,
    scan_lines,
)
from feedworks.sources.readers import read_source
from tests.comparing import assert_rows_equal
from tests.samples import EDGE_CASE_CSV_FILES


@pytest.mark.parametrize(
    ("source_type", "source_path", "error"),
    [
        ("csv", None, BlankPathError),
        ("xml", "  ", BlankPathError),
        ("xml", "/in", UnsupportedSourceTypeError),
        (None, "/in", UnsupportedSourceTypeError),
        ("db", "jdbc:unregistered", UnsupportedSourceTypeError),
        ("csv", "/absent", NoFilesError),
        ("csv", "/", NoFilesError),
        ("parquet", "/in", NoFilesError),
    ],
)
def test_unreadable_source_raises(files, source_type, source_path, error):
    files.write_text("/in/a.csv", "a\n1\n")
    with pytest.raises(error):
        read_source(FeedConfig("acme", None, source_type, source_path), files)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "windows.csv").write_bytes(
        '﻿a,b\r\n1," x, \\"y\\""\r\n\r\n2\r\n'.encode()
    )
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(b'\n \nb,c,a\n"",3,4,surplus\n')
    )
    (tmp_path / "empty.csv").touch()
    (tmp_path / "unfinished.csv._COPYING_").write_text("a\n9\n")
    (tmp_path / "_SUCCESS").write_text("a\n9\n")
    df = read_source(
        FeedConfig("acme", None, " CSV ", f" {tmp_path} "), FileStore(spark)
    )
    assert df.columns == ["a", "b", "c"]
    assert_rows_equal(df, [("1", ' x, "y"', None), ("2", None, None), ("4", None, "3")])


def test_detects_headers_and_numbers_lines_across_file_splits(files, settings):
    settings(
        {"spark.sql.files.maxPartitionBytes": 500, "spark.sql.files.openCostInBytes": 1}
    )
    contents = {
        "/in/a b.csv": [""] * 700 + ["n", *map(str, range(900))],
        "/in/c.csv": ["m", "x"],
        "/in/d.csv": ["n", "y"],
    }
    for path, lines in contents.items():
        files.write_text(path, "\n".join(lines))
    paths = list(contents)

    expected_lines = [
        (path, *line) for path in paths for line in enumerate(contents[path], 1)
    ]
    expected_groups = {
        ("n", 500): ["/in/a b.csv"],
        ("n", 0): ["/in/d.csv"],
        ("m", 0): ["/in/c.csv"],
    }
    assert group_by_header(files, paths) == expected_groups

    lines = read_numbered_lines(files, paths)
    assert_rows_equal(lines, expected_lines)
    settings({"spark.sql.files.maxPartitionBytes": 700})
    assert_rows_equal(lines.select("*"), expected_lines)


def test_header_detection_does_not_read_entire_files(spark, tmp_path):
    # Truncate the gzip files so that any attempt to read one to EOF fails.
    truncated_gzip = gzip.compress(b"n\n" + b"123456789\n" * 300_000)[:-100]
    paths = [f"/{letter}.csv.gz" for letter in "abcdefghijkl"]
    for path in paths:
        Path(f"{tmp_path}{path}").write_bytes(truncated_gzip)
    files = FileStore(spark, str(tmp_path))
    assert group_by_header(files, paths) == {("n", 0): paths}
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(files, paths[:1]).count()


def test_empty_and_blank_files_have_no_header(files):
    files.write_text("/empty.csv", "")
    files.write_text("/blank.csv", "\n  \n")
    for paths in ([], ["/empty.csv"], ["/blank.csv", "/empty.csv"]):
        assert group_by_header(files, paths) == {}


def test_is_empty_checks_content_not_file_size(spark, tmp_path):
    contents = {"a": b"", "b": b"\xef\xbb\xbf", "c.gz": gzip.compress(b""), "d": b"\n"}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    assert list(filter(FileStore(spark, str(tmp_path)).is_empty, contents)) == [
        "a",
        "b",
        "c.gz",
    ]


def test_reads_edge_case_file_names_and_tab_only_records(files):
    for path, content in (EDGE_CASE_CSV_FILES | {"/lost/d.parquet": "v\n5\n"}).items():
        files.write_text(path, content)
    df = read_source(FeedConfig("acme", None, "csv", "/lost"), files)
    assert_rows_equal(df, [(value,) for value in "1\t234v5"])


def test_fingerprint_is_independent_of_split_boundaries(files, settings):
    settings({"spark.sql.files.maxPartitionBytes": 2000})
    lines = list(map(str, range(5000)))
    contents = {
        "/a": "\n".join(lines),
        "/b": "\r\n".join(lines),
        "/c": "\n".join(lines[::-1]),
    }
    for path, content in contents.items():
        files.write_text(path, content)
    fingerprints = dict(
        compute_file_fingerprints(scan_lines(files, list(contents))).collect()
    )
    assert fingerprints["/a"] == fingerprints["/b"] != fingerprints["/c"]


@pytest.mark.parametrize("blank_lines", [400, 499, 500, 501, 700])
def test_read_csv_drops_only_header_from_split_file(files, settings, blank_lines):
    settings({"spark.sql.files.maxPartitionBytes": 500})
    files.write_text(
        "/a.csv", "\n".join([""] * blank_lines + ["n", *map(str, range(900))])
    )
    assert_rows_equal(
        read_csv(files, ["/a.csv"]), [(str(number),) for number in range(900)]
    )


def test_parquet_source_merges_schemas(spark, files):
    for ddl in ("a int", "b int"):
        create_local_df(spark, [(1,)], ddl).write.parquet(
            files.location("/in"), mode="append"
        )
    df = read_source(FeedConfig("acme", None, "parquet", "/in"), files)
    assert_rows_equal(df.select("a", "b"), [(1, None), (None, 1)])


def test_file_store_rejects_path_traversal_and_overwrites(files):
    files.write_text("/a", "first")
    files.write_text("/b", "second")
    with pytest.raises(ValueError, match="leads out"):
        files.write_text("/../escaped", "")
    with pytest.raises(OSError):
        files.move("/b", "/a")
    with pytest.raises(Exception, match="already exists"):
        files.write_text("/a", "third")
    assert Path(files.location("/a")).read_text() == "first"
