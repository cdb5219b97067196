"""Archives read in place, entry by entry, give the rows of archives read whole."""

import os
import zipfile

import pytest

from drivefleet.plans.load import load_folders, parse_tree
from drivefleet.plans.session import unique_name
from drivefleet.plans.store import SnapshotStore
from drivefleet.sources.file_tree import list_file_tree
from drivefleet.sources.large_archives import parse_large_archives, split_entry
from tests.test_large_files import FILES, HEADER, contents


@pytest.fixture()
def landing(scratch):
    """Made-up archives for the test: one of good and odd entries, one with a changed byte, one cut short."""
    os.makedirs(f"{scratch}/daily/2024 03")
    with zipfile.ZipFile(f"{scratch}/daily/2024 03/days#1.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in FILES.items():
            archive.writestr(name, text)
        archive.writestr("bytes.csv", HEADER.encode() + b"\n2024-03-01,S,M,1,0,\xff\xfe\n")
        archive.writestr("__MACOSX/plain.csv", FILES["plain.csv"])
        archive.writestr("README.txt", "not a table")
    with zipfile.ZipFile(f"{scratch}/daily/changed.ZIP", "w") as archive:
        archive.writestr("one.csv", FILES["plain.csv"])
        archive.writestr("two.csv", FILES["no end.csv"])
    with open(f"{scratch}/daily/changed.ZIP", "r+b") as file:
        file.seek(400)
        file.write(b"#")
    with open(f"{scratch}/daily/2024 03/days#1.zip", "rb") as whole, open(f"{scratch}/daily/short.zip", "wb") as short:
        short.write(whole.read()[:900])
    return f"{scratch}/daily"


def by_entry(lines):
    return contents(lines.selectExpr("concat_ws('#', path, member) AS path", "* EXCEPT (path)"))


def test_same_rows_as_read_whole(spark, landing):
    status, rows = by_entry(parse_large_archives(spark, [landing], 1))
    expected, expected_rows = by_entry(parse_tree(list_file_tree(spark, [landing]), [landing]))
    assert status == expected
    assert rows == expected_rows
    assert status["changed.ZIP#one.csv"] == status["short.zip"] == "unreadable"
    assert status["changed.ZIP#two.csv"][0] == "loaded"


def test_folders_load_the_same_from_either(spark, landing, scratch):
    held, reports = [], []
    for name, size in (("in place", 1), ("whole", 1 << 30)):
        store = SnapshotStore(spark, unique_name("archives"), f"{scratch}/{name}").open()
        report = load_folders(spark, [landing], store, large_archive=size).report
        reports.append(sorted(map(tuple, report.collect()), key=str))
        held.append(sorted(map(tuple, store.read().select("date", "serial_number", "model", "datacenter").collect()), key=str))
    assert reports[0] == reports[1]
    assert held[0] == held[1] and len(held[0]) > 200


@pytest.mark.parametrize("piece", [1, 7, 64, 1 << 20])
def test_lines_do_not_depend_on_the_pieces(scratch, piece):
    text = "\n\na,b\r\n" + "x" * 200 + "\nlast"
    with zipfile.ZipFile(f"{scratch}/a.zip", "w") as archive:
        archive.writestr("a.csv", text)
    with zipfile.ZipFile(f"{scratch}/a.zip") as archive:
        groups = list(split_entry(archive, 0, piece, block_bytes=50))
    assert [line for _, _, lines in groups for line in lines] == text.encode().split(b"\n")
    assert [at for _, at, _ in groups] == [sum(len(g[2]) for g in groups[:i]) for i in range(len(groups))]
    assert [block for block, _, _ in groups] == sorted(block for block, _, _ in groups)
