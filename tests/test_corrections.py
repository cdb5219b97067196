"""Corrections of stored values: which line wins, what is logged, and a stop midway."""

import os

import pytest

from drivefleet.functions.cells import month_of
from drivefleet.plans.corrections import apply_corrections
from drivefleet.plans.session import unique_name
from drivefleet.plans.store import SnapshotStore

CELLS = ["date", "serial_number", "model", "capacity_bytes", "failure", "datacenter", "smart_9_raw"]
# Made-up snapshots and later lines for the same and other keys.
STORED = [("2024-01-01", "A", "M", 10, 0, "07", None), ("2024-01-02", "A", "M", 10, 0, None, 5), ("2024-02-01", "B", "M", 10, 0, "x", 1)]
LINES = [(1, "2024-01-01", "A", "M", "11", "0", "7", "3"), (2, "2024-01-01", "A", "M", "12", "0", "", "n/a"),
         (3, "2024-01-02", "A", "M", "10.0", "0", None, " 5 "), (4, "2024-03-01", "C", "M", "1", "0", "x", "1"),
         (5, "2024-01-01", "A", "M", "99", None, "9", "9"), (6, "2024-01-01", "A", "m", "98", "0", "9", "9")]
CHANGES = {("capacity_bytes", "10", "12", 2), ("datacenter", "07", "7", 1), ("smart_9_raw", None, "3", 1)}


@pytest.fixture()
def store(spark, scratch):
    made = SnapshotStore(spark, unique_name("corrections"), os.path.join(scratch, "s")).create()
    types = "date string, serial_number string, model string, capacity_bytes long, failure smallint, datacenter string, smart_9_raw long"
    made.append(spark.createDataFrame(STORED, types).select("*", month_of("date").alias("month")))
    return made


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "row_id long, " + ", ".join(f"{c} string" for c in CELLS))


def content(store):
    return sorted((tuple(r) for r in store.read().select(*CELLS).collect()), key=repr)


def logged(df):
    return sorted(((r.column_name, r.old_value, r.new_value, r.row_id) for r in df.collect()), key=repr)


CORRECTED = sorted([("2024-01-01", "A", "M", 12, 0, "7", 3), *STORED[1:]], key=repr)


def test_last_value_per_column_wins_and_is_logged(store, lines):
    february = {f for f in store.read().inputFiles() if "month=2024-02" in f}
    assert store.corrections() is None
    assert logged(apply_corrections(lines, store, CELLS)) == sorted(CHANGES, key=repr)
    assert content(store) == CORRECTED
    assert february <= set(store.read().inputFiles())
    assert apply_corrections(lines, store, CELLS).count() == 0
    assert content(store) == CORRECTED and logged(store.corrections()) == sorted(CHANGES, key=repr)


@pytest.mark.parametrize("step", ["_note_copies", "_aligned"])
def test_a_stopped_correction_is_finished_by_the_next(store, lines, monkeypatch, step):
    def stop(*_, **__):
        if step == "_aligned":  # the month is gone already
            store.spark.sql(f"ALTER TABLE {store.table} DROP PARTITION (month='2024-01')")
            for path in {os.path.dirname(f.replace("file://", "")) for f in january}:
                os.rename(path, path.replace("month=", "_lost-"))
        raise RuntimeError("stopped")

    january = [f for f in store.read().inputFiles() if "month=2024-01" in f]
    with monkeypatch.context() as patch:
        patch.setattr(store, step, stop)
        with pytest.raises(RuntimeError):
            apply_corrections(lines, store, CELLS)
    apply_corrections(lines, store, CELLS)
    assert content(store) == CORRECTED
    assert logged(store.corrections()) == sorted(CHANGES, key=repr)
