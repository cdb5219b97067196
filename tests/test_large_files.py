"""Large files cut into lines by many tasks give the rows of files parsed in one piece."""

import os
import random

import pytest

from drivefleet.plans.load import load_folders, parse_tree
from drivefleet.plans.session import materialize, unique_name
from drivefleet.plans.store import SnapshotStore
from drivefleet.sources.file_tree import list_file_tree
from drivefleet.sources.large_files import parse_large_files
from drivefleet.sources.scan import check_files

HEADER = "date,serial_number,model,capacity_bytes,failure,datacenter"


def day_file(seed: int, lines: int, cells: list[str], end: str = "\n") -> str:
    draw = random.Random(seed)
    rows = [f"2024-03-0{draw.randint(1, 9)},S{seed}-{i},M{i % 3},{i},0,{draw.choice(cells)}" for i in range(lines)]
    return end.join([HEADER, *rows]) + end


LONG = '"' + "\n".join(f'line {i}, ""quoted""' for i in range(60)) + '"'
FILES = {
    "plain.csv": day_file(1, 90, ["a", "", " b "]),
    "CRLF (1).CSV": day_file(2, 60, ["a", '"x\r\ny"', '""', "lone\rcr"], "\r\n"),
    "sub dir/breaks%20.csv": "\n\r\n" + day_file(3, 80, ["a", '"x,\n\n""y"""', LONG]),
    "stray.csv": day_file(4, 50, ["a", '5" disk', '"x\ny"', '"closed" late']),
    "unclosed.csv": day_file(5, 30, ["a", '"x\ny"']) + '2024-03-01,S,M,1,0,"never closed\n2024-03-01,S2,M,1,0,b\n',
    "header only.csv": HEADER + "\n\n",
    "blank.csv": "\n\n",
    "empty.csv": "",
    "unknown.csv": "Date , SERIAL_NUMBER,colour\n1,2,3\n",
    "ragged.csv": day_file(6, 20, ["a", "b,c"]),
    "no end.csv": day_file(7, 40, ["a"]).rstrip("\n"),
}


@pytest.fixture()
def landing(scratch):
    for name, text in FILES.items():
        os.makedirs(os.path.dirname(f"{scratch}/daily/{name}"), exist_ok=True)
        with open(f"{scratch}/daily/{name}", "wb") as file:
            file.write(text.encode())
    with open(f"{scratch}/daily/bytes.csv", "wb") as file:
        file.write(HEADER.encode() + b"\n2024-03-01,S,M,1,0,\xff\xfe\n")
    return f"{scratch}/daily"


@pytest.fixture(params=[150, 1_000, 128 << 20])
def byte_ranges(spark, request):
    """Cut files into ranges of this many bytes."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(request.param))
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def contents(lines):
    lines = materialize(lines, "compared-lines")
    status = {r.path: (r.status, r.rows_read, r.incomplete, r.names) for r in check_files(lines, "path").collect()}
    rows = sorted(((r.path, r.line_no, r.fields, r.ragged, r.date, r.failure) for r in lines.where("line_no > 0").collect()), key=lambda r: r[:2])
    good = {path for path, (state, *_) in status.items() if state in ("loaded", "malformed")}
    return {path: s if path in good else s[0] for path, s in status.items()}, [r[:1] + r[2:] for r in rows if r[0] in good]


def test_same_rows_as_in_one_piece(spark, landing, byte_ranges):
    status, rows = contents(parse_large_files(spark, [landing], 0))
    expected, expected_rows = contents(parse_tree(list_file_tree(spark, [landing]), [landing]))
    assert status == expected
    assert rows == expected_rows


def test_folders_load_whole_and_once(spark, landing, scratch):
    stores = [SnapshotStore(spark, unique_name("large"), f"{scratch}/store{i}").open() for i in (0, 1)]
    missing = f"{scratch}/gone"
    reports = []
    for store, large in zip(stores, (200, 1 << 30)):
        loaded = load_folders(spark, [landing, missing], store, large=large)
        reports.append({r.file: (r.status, r.rows_read, r.duplicate, r.inserted) for r in loaded.report.collect()})
        assert load_folders(spark, [landing], store, large=large).rows.count() == 0
    assert reports[0] == reports[1]
    assert reports[0][missing] == ("unreadable", 0, 0, 0)
    assert reports[0][f"{landing}/blank.csv"][0] == "no_rows"
    columns = ["date", "serial_number", "model", "datacenter"]
    held = [sorted(map(tuple, store.read().select(columns).collect()), key=str) for store in stores]
    assert held[0] == held[1] and len(held[0]) > 200


def test_strict_load_stops_at_a_missing_root(spark, landing, scratch):
    store = SnapshotStore(spark, unique_name("strict"), f"{scratch}/strict").open()
    with pytest.raises(ValueError, match="gone"):
        load_folders(spark, [landing, f"{scratch}/gone"], store, on_unknown="fail")
    assert store.read().count() == 0
