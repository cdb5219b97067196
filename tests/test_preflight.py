"""What is known before a load writes, and what later deliveries would have changed."""

import pytest

from drivefleet.operators.quality import ignored_corrections
from drivefleet.plans.preflight import load_preflight, require_loadable
from drivefleet.sources.file_tree import FILE_TREE_SCHEMA

HEADER = "date,serial_number,model,capacity_bytes,failure"


def tree(spark, *files):
    rows = [(i, root, path, None, None, None, None, body) for i, (root, path, body) in enumerate(files)]
    return spark.createDataFrame(rows, FILE_TREE_SCHEMA)


def test_preflight_reports_every_root_asked_for(spark):
    files = tree(spark, ("/a", "1.csv", f"{HEADER}\n2024-01-01,s,m,1,0\n"), ("/a", "2.csv", f"{HEADER}\n2024-01-01,s\n"),
                 ("/a", "notes.txt", "x"), ("/b", "1.csv", f"{HEADER},colour,shape\n2024-01-01,s,m,1,0,red,flat\n"),
                 ("/b", "2.csv", None), ("/c", "notes.txt", "x"))
    report = load_preflight(files, ["/a", "/b", "/c", "/absent"])
    assert sorted(map(tuple, report.collect())) == [
        ("/a", True, 2, 1, 0, True), ("/absent", False, 0, 0, 0, False),
        ("/b", True, 2, 2, 1, False), ("/c", True, 0, 0, 0, True)]
    require_loadable(report.where("can_load"))
    with pytest.raises(ValueError, match=r"/absent \(not found\), /b \(unknown columns\)"):
        require_loadable(report)


def test_ignored_corrections_name_each_differing_value(spark):
    cells = ["date", "serial_number", "model", "capacity_bytes", "failure", "vault_id", "smart_9_raw"]
    rows = spark.createDataFrame([
        (1, "2024-01-01", " s", "m", "1.0", "1", "07", "x"),  # vault and failure differ; the counter is no number
        (2, "2024-01-01", "s", "m", "1", "0", "", "-5"),  # a stored NULL differs
        (3, "2024-01-02", "s", "m", "9", "1", "7", "1"),  # not stored
        (4, "2024-01-01", "s", "m", "", "1", "8", "1"),  # incomplete
    ], "row_id long, " + ", ".join(f"{c} string" for c in cells))
    stored = spark.createDataFrame([("2024-01-01", "s", "m", 1, 0, "7", None)],
                                   "date string, serial_number string, model string, capacity_bytes long, failure short, "
                                   "vault_id string, smart_9_raw long")
    found = ignored_corrections(rows, stored, cells).select("row_id", "column_name", "stored_value", "delivered_value")
    assert sorted(map(tuple, found.collect())) == [
        (1, "failure", "0", "1"), (1, "vault_id", "7", "07"), (2, "smart_9_raw", None, "-5")]
