"""Values of the file scans and reports, worked out by hand for a few made-up files."""

import datetime

import pytest

from drivefleet.plans import jobs

HEADER = "date,serial_number,model,capacity_bytes,failure"
ROOT = "/landing/region-00/daily"
# file_id, path, member, member_index, body
FILES = [
    (1, "b/good.csv", None, None, f'{HEADER}\r\n2024-01-01, A ,"M ""x"", 1",5,0\r\n\r\n2024-01-01,B,"two\nlines",,1\r\n'),
    (2, "a/ragged.csv", None, None, f"{HEADER}\n2024-01-01,A,M\n2024-01-01,A,M,5,0,7\n"),
    (3, "c/upper.CSV", None, None, ' FAILURE ,Date,serial_number,Model,CAPACITY_BYTES,Smart_9_Raw\n0,2024-01-02,A,M,5," 12"\n'),
    (4, "d/unknown.csv", None, None, f"{HEADER},colour,colour,date\n2024-01-01,A,M,5,0,x,y,z\n"),
    (5, "e/unreadable.csv", None, None, None),
    (6, "f/no_rows.csv", None, None, HEADER + "\n"),
    (7, "g/notes.txt", None, None, "date\n1\n"),
    (8, "z.zip", "again.csv", 1, f'{HEADER}\r\n2024-01-01, A ,"M ""x"", 1",5,0\r\n\r\n2024-01-01,B,"two\nlines",,1\r\n'),
    (9, "z.zip", "day.csv", 0, f"{HEADER}\n2024-01-03,C,M,5,0\n"),
    (10, "z.zip", "__MACOSX/day.csv", 2, f"{HEADER}\n2024-01-03,C,M,5,0\n"),
    (11, "z.zip", "bad.csv", 3, None),
    (12, "z.zip", "inner.zip", 4, None),
]
GOOD = [["2024-01-01", " A ", 'M "x", 1', "5", "0"], ["2024-01-01", "B", "two\nlines", "", "1"]]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("files"))
    at = datetime.datetime(2024, 1, 5)
    rows = [(i, ROOT, path, member, place, at, len(body or ""), body) for i, path, member, place, body in FILES]
    types = "file_id long, root string, path string, member string, member_index int, arrived_at timestamp, byte_size long, body string"
    spark.createDataFrame(rows, types).write.parquet(f"{folder}/snapshot_files.parquet")
    return folder


def fields(file_id, header, *lines):
    names = header.split(",")
    return [(file_id, n, i + 1, names[i] if i < len(names) else None, value)
            for n, line in enumerate(lines, 1) for i, value in enumerate(line)]


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_scan_csv(spark, tables):
    want = fields(1, HEADER, *GOOD) + fields(2, HEADER, ["2024-01-01", "A", "M"], ["2024-01-01", "A", "M", "5", "0", "7"])
    want += fields(3, " FAILURE ,Date,serial_number,Model,CAPACITY_BYTES,Smart_9_Raw", ["0", "2024-01-02", "A", "M", "5", " 12"])
    want += fields(4, HEADER + ",colour,colour,date", ["2024-01-01", "A", "M", "5", "0", "x", "y", "z"])
    assert found(jobs.scan_csv(spark, tables)) == sorted(want, key=repr)


def test_scan_zip(spark, tables):
    want = fields(8, HEADER, *GOOD) + fields(9, HEADER, ["2024-01-03", "C", "M", "5", "0"])
    assert found(jobs.scan_zip(spark, tables)) == sorted(want, key=repr)


def test_reject_bad_files(spark, tables):
    assert sorted(map(tuple, jobs.reject_bad_files(spark, tables).collect())) == [(1, 1), (1, 2), (3, 1), (8, 1), (8, 2), (9, 1)]


def test_align_schema(spark, tables):
    rows = {(r.file_id, r.line_no): r for r in jobs.align_schema(spark, tables).collect()}
    assert sorted(rows) == [(1, 1), (1, 2), (3, 1), (8, 1), (8, 2), (9, 1)]
    names = HEADER.split(",")
    assert [rows[1, 1][c] for c in names] == GOOD[0] and rows[1, 1].smart_9_raw is None
    assert [rows[3, 1][c] for c in [*names, "smart_9_raw"]] == ["2024-01-02", "A", "M", "5", "0", " 12"]


def test_header_layouts(spark, tables):
    assert found(jobs.header_layouts(spark, tables)) == sorted([
        (HEADER, 5, 2, 5), (HEADER + ",colour,colour,date", 1, 4, 8),
        ("failure,date,serial_number,model,capacity_bytes,smart_9_raw", 1, 3, 6)], key=repr)


def test_unknown_columns(spark, tables):
    assert found(jobs.unknown_columns(spark, tables)) == [
        (4, "colour", "repeated", 6), (4, "colour", "unknown", 6), (4, "date", "repeated", 1)]


def test_duplicate_deliveries(spark, tables):
    assert found(jobs.duplicate_deliveries(spark, tables)) == [(1, 2, [1, 8])]
