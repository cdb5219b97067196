"""File-tree loads against a plain-Python statement of the rules, on the small tables."""

import os

import pytest

from drivefleet.plans import jobs
from drivefleet.schema import FLEET_COLUMNS
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def expected(spark, tables):
    files = [r.asDict() for r in spark.read.parquet(f"{tables}/snapshot_files.parquet").collect()]
    return brute.load(files)


def test_append_load_matches_rules(spark, tables, expected):
    stored, _ = expected
    got = jobs.append_load(spark, tables).collect()
    cols = FLEET_COLUMNS + ["month"]
    want = sorted(tuple(r[c] for c in cols) for r in stored)
    have = sorted(tuple(r[c] for c in cols) for r in got)
    assert have == want


def test_load_report_matches_rules(spark, tables, expected):
    _, report = expected
    got = {r.file_id: r.asDict() for r in jobs.load_report(spark, tables).collect()}
    assert set(got) == set(report)
    for fid, want in report.items():
        have = got[fid]
        assert {k: have[k] for k in want} == want, fid
        if have["status"] == "loaded":
            assert have["rows_read"] == have["incomplete"] + have["duplicate"] + have["inserted"]


def test_rates_from_files_use_loaded_store(spark, tables, expected):
    stored, _ = expected
    from collections import Counter

    days = Counter(r["model"] for r in stored)
    fails = Counter(r["model"] for r in stored if r["failure"] == 1)
    want = sorted((m, days[m], fails[m]) for m in fails)
    got = [(r.model, r.drive_days, r.failures) for r in jobs.rates_from_files(spark, tables).collect()]
    assert got == want


def test_discover_files_order_and_rank(spark, tables):
    files = [r.asDict() for r in spark.read.parquet(f"{tables}/snapshot_files.parquet").collect()]
    picked = sorted((r for r in files if brute.chosen(r)), key=brute.order_key)
    got = sorted(jobs.discover_files(spark, tables).collect(), key=lambda r: r.load_rank)
    assert [r.load_rank for r in got] == list(range(1, len(picked) + 1))
    assert [r.file_id for r in got] == [r["file_id"] for r in picked]
