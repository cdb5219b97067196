"""Row preparation over snapshot_rows against plain-Python statements of the rules."""

import os

import pytest

from drivefleet.plans import jobs
from drivefleet.schema import FLEET_INTEGER_COLUMNS, STORE_TYPES
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def rows(request, spark, data_root):
    tables = os.path.join(data_root, request.param)
    return tables, [r.asDict() for r in spark.read.parquet(f"{tables}/snapshot_rows.parquet").collect()]


def small(c):
    return STORE_TYPES[c].simpleString() == "smallint"


def test_coerce_types(spark, rows):
    tables, data = rows
    want = {}
    for r in data:
        vals = {c: brute.whole(brute.clean(r[c]), small(c)) for c in FLEET_INTEGER_COLUMNS}
        bad = sum(1 for c in FLEET_INTEGER_COLUMNS if brute.clean(r[c]) is not None and vals[c] is None)
        want[r["row_id"]] = (vals, bad)
    got = jobs.coerce_types(spark, tables).collect()
    assert len(got) == len(want)
    for g in got:
        vals, bad = want[g.row_id]
        assert {c: g[c] for c in FLEET_INTEGER_COLUMNS} == vals
        assert g.bad_cells == bad


def test_bad_cell_report(spark, rows):
    tables, data = rows
    got = {r.column_name: (r.non_null, r.bad) for r in jobs.bad_cell_report(spark, tables).collect()}
    for c in FLEET_INTEGER_COLUMNS:
        cleaned = [brute.clean(r[c]) for r in data]
        non_null = sum(v is not None for v in cleaned)
        bad = sum(v is not None and brute.whole(v, small(c)) is None for v in cleaned)
        assert got[c] == (non_null, bad), c


def test_merge_appends_first_new_rows_only(spark, rows):
    tables, data = rows
    stored = {(r.date, r.model, r.serial_number)
              for r in spark.read.parquet(f"{tables}/stored_stats.parquet").select("date", "model", "serial_number")
              .collect()}
    first = {}
    for r in sorted(data, key=lambda r: r["row_id"]):
        cells = {c: brute.clean(r[c]) for c in ["date", "serial_number", "model", "capacity_bytes", "failure"]}
        if any(v is None for v in cells.values()):
            continue
        key = (cells["date"], cells["model"], cells["serial_number"])
        first.setdefault(key, r["row_id"])
    want = {k for k in first if k not in stored}
    got = jobs.merge_rows_into_store(spark, tables).collect()
    assert {(r.date, r.model, r.serial_number) for r in got} == want
    assert len(got) == len(want)
