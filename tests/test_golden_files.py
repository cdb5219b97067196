"""A small tree of CSV files and a ZIP archive, loaded from disk, with results worked out by hand."""

import os
import zipfile

import pytest

from drivefleet.operators.rates import failure_rates
from drivefleet.plans.load import load_file_tree
from drivefleet.plans.session import unique_name
from drivefleet.plans.store import SnapshotStore
from drivefleet.sources.file_tree import list_file_tree

# Made-up snapshot files for the test: a narrow early layout, a wider reordered one
# with loose numbers, a later day and a ragged file.
EARLY = """date,serial_number,model,capacity_bytes,failure,smart_1_normalized,smart_1_raw
2013-04-10,A1,ALPHA,4000,0,100,7
2013-04-10,A2,ALPHA,4000,1,,
2013-04-10,B1,BETA,8000,0,99,3
2013-04-10,A1,ALPHA,4000,1,1,1
2013-04-10,C1,GAMMA,,1,,
2013-04-10,C1, GAMMA ,-1,0,,
"""

WIDE = """model,date,serial_number,failure,capacity_bytes,datacenter,pod_slot_num,smart_1_raw,smart_255_raw
ALPHA,2023-07-01,A1,0,4000,"west, 1",07,8,
BETA,2023-07-01,B1,1.0,8e3,east,,4,5
BETA,2023-07-01,B2,0,8000,east,,n/a,
BETA,2023-07-01,A1,0,8000,east,,,
GAMMA,2023-07-01,C1,2,6000,,,,
ALPHA,2013-04-10,A2,0,4000,,,,
"""

LATER = """date,serial_number,model,capacity_bytes,failure
2023-07-01,C1,GAMMA,6000,1
2023-07-02,C1,GAMMA,6000,1
"""

RAGGED = """date,serial_number,model,capacity_bytes,failure
2013-04-11,Z1,ZETA,4000,1
2013-04-11,Z2,ZETA,4000
"""


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


@pytest.fixture()
def tree(scratch):
    root = os.path.join(scratch, "data")
    write(os.path.join(root, "2013", "2013-04-10.csv"), EARLY)
    write(os.path.join(root, "__MACOSX", "x.csv"), RAGGED.replace("ZETA", "MAC"))
    write(os.path.join(root, "2013", "ragged.csv"), RAGGED)
    os.makedirs(os.path.join(root, "2023"), exist_ok=True)
    with zipfile.ZipFile(os.path.join(root, "2023", "q3.ZIP"), "w") as zf:
        zf.writestr("__MACOSX/q3/._2023-07-01.CSV", "junk")
        zf.writestr("q3/2023-07-01.CSV", WIDE)
        zf.writestr("q3/notes.txt", "not data")
    with open(os.path.join(root, "2023", "broken.zip"), "wb") as fh:
        fh.write(b"PK\x03\x04 truncated")
    return root


def new_store(spark, scratch):
    return SnapshotStore(spark, unique_name("golden"), os.path.join(scratch, "store")).create()


def test_golden_load(spark, scratch, tree):
    store = new_store(spark, scratch)
    result = load_file_tree(list_file_tree(spark, [tree]), store, [tree])
    rows = store.read()
    assert rows.count() == 9
    got = [(r.model, r.drive_days, r.failures, r.annual_failure_rate) for r in failure_rates(rows).collect()]
    assert got == [("ALPHA", 3, 1, 12166.666666666668), ("BETA", 4, 1, 9125.0)]
    a1 = rows.where("date = '2023-07-01' AND serial_number = 'A1' AND model = 'ALPHA'").first()
    assert a1.datacenter == "west, 1" and a1.pod_slot_num == "07" and a1.smart_1_raw == 8
    b1 = rows.where("serial_number = 'B1' AND date = '2023-07-01'").first()
    assert b1.failure == 1 and b1.capacity_bytes == 8000 and b1.smart_255_raw == 5
    report = {(r.file.rsplit("/", 1)[-1], r.member): r for r in result.report.collect()}
    early = report[("2013-04-10.csv", None)]
    assert (early.status, early.rows_read, early.incomplete, early.duplicate, early.inserted, early.bad_cells) == \
        ("loaded", 6, 1, 1, 4, 0)
    wide = report[("q3.ZIP", "q3/2023-07-01.CSV")]
    assert (wide.status, wide.rows_read, wide.incomplete, wide.duplicate, wide.inserted, wide.bad_cells) == \
        ("loaded", 6, 0, 1, 5, 1)
    assert report[("ragged.csv", None)].status == "malformed"
    assert report[("broken.zip", None)].status == "unreadable"
    assert not any("MAC" in (r.model or "") for r in rows.select("model").collect())


def test_second_load_adds_nothing_and_later_files_add_new_keys(spark, scratch, tree):
    store = new_store(spark, scratch)
    load_file_tree(list_file_tree(spark, [tree]), store, [tree])
    load_file_tree(list_file_tree(spark, [tree]), store, [tree])
    assert store.read().count() == 9
    store.register_views()
    later = os.path.join(scratch, "later")
    write(os.path.join(later, "2023-07-02.csv"), LATER)
    load_file_tree(list_file_tree(spark, [later]), store, [later])
    assert store.read().count() == 10
    got = {r.model: (r.drive_days, r.failures) for r in store.view("failure_rates").collect()}
    assert got["GAMMA"] == (3, 1)


def test_rebuild_keeps_only_the_files_rows(spark, scratch, tree):
    store = new_store(spark, scratch)
    load_file_tree(list_file_tree(spark, [tree]), store, [tree])
    later = os.path.join(scratch, "later")
    write(os.path.join(later, "2023-07-02.csv"), LATER)
    load_file_tree(list_file_tree(spark, [later]), store, [later], replace=True)
    got = [(r.model, r.drive_days, r.failures, r.annual_failure_rate) for r in failure_rates(store.read()).collect()]
    assert got == [("GAMMA", 2, 2, 36500.0)]


def test_first_root_wins_and_walk_order_puts_subfolder_first(spark, scratch):
    a = os.path.join(scratch, "a")
    b = os.path.join(scratch, "b")
    write(os.path.join(a, "x", "y.csv"), "date,serial_number,model,capacity_bytes,failure\nd,S,M,1,0\n")
    write(os.path.join(a, "x.csv"), "date,serial_number,model,capacity_bytes,failure\nd,S,M,2,0\n")
    write(os.path.join(b, "z.csv"), "date,serial_number,model,capacity_bytes,failure\nd,S,N,3,1\nd,S,M,4,1\n")
    store = new_store(spark, scratch)
    load_file_tree(list_file_tree(spark, [b, a]), store, [b, a])
    got = sorted((r.model, r.capacity_bytes) for r in store.read().collect())
    assert got == [("M", 4), ("N", 3)]
    store2 = SnapshotStore(spark, unique_name("golden"), os.path.join(scratch, "store2")).create()
    load_file_tree(list_file_tree(spark, [a]), store2, [a])
    assert [r.capacity_bytes for r in store2.read().collect()] == [1]


def test_missing_root_is_skipped(spark, scratch, tree):
    missing = os.path.join(scratch, "no-such-root")
    store = new_store(spark, scratch)
    load_file_tree(list_file_tree(spark, [missing, tree]), store, [missing, tree])
    assert store.read().count() == 9
