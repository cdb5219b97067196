"""The store's table, partitions and views, across appends and a fresh registration."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from drivefleet.functions.cells import month_of
from drivefleet.plans import store as plans_store
from drivefleet.plans.session import unique_name
from drivefleet.plans.store import SnapshotStore, clustered_rows, write_clustered

SCHEMA = "date string, serial_number string, model string, capacity_bytes long, failure smallint, smart_9_raw long"
# Made-up snapshots for the test, one with an unpadded date and a failure flag of 2.
ROWS = [("2024-01-01", "A", "M", 1, 0, 5), ("2024-01-02", "A", "M", 1, 1, 6), ("2024-02-01", "B", "N", 1, 0, None),
        ("2024-1-5", "C", "N", 1, 2, 7)]


def rows(spark, data=ROWS):
    df = spark.createDataFrame(data, SCHEMA)
    return df.select("*", month_of("date").alias("month"))


def test_views_follow_appends_and_survive_reregistration(spark, scratch):
    db = unique_name("store")
    loc = os.path.join(scratch, "s")
    store = SnapshotStore(spark, db, loc).create()
    store.register_views()
    store.append(rows(spark))
    assert [tuple(r) for r in store.view("failure_rates").collect()] == [("M", 2, 1, 18250.0)]
    store.append(rows(spark, [("2024-02-02", "B", "N", 1, 1, None)]))
    assert {r.model: r.failures for r in store.view("failures").collect()} == {"M": 1, "N": 1}
    assert sorted(r.partition for r in spark.sql(f"SHOW PARTITIONS {store.table}").collect()) == \
        ["month=2024-01", "month=2024-02", "month=unknown"]
    # The catalog entry goes away (a new session's empty catalog); the files stay.
    store.drop_views()
    spark.sql(f"DROP TABLE {store.table}")
    reopened = SnapshotStore(spark, db, loc).open()
    assert reopened.read().count() == 5
    assert {r.model: r.drive_days for r in reopened.view("drive_days").collect()} == {"M": 2, "N": 3}
    assert "smart_9_raw" in reopened.columns


def test_compact_keeps_rows_and_other_months(spark, scratch):
    store = SnapshotStore(spark, unique_name("compact"), os.path.join(scratch, "c")).create()
    for r in ROWS:
        store.append(rows(spark, [r]))
    before = sorted(map(tuple, store.read().collect()))
    files_before = len(store.read().inputFiles())
    store.compact(["2024-01"])
    assert sorted(map(tuple, store.read().collect())) == before
    assert len(store.read().inputFiles()) < files_before


def test_compact_takes_crowded_months_and_survives_a_stop(spark, scratch, monkeypatch):
    store = SnapshotStore(spark, unique_name("compact"), os.path.join(scratch, "d")).create()
    january = [r for r in ROWS if r[0].startswith("2024-01")][0]
    for n in range(5):
        store.append(rows(spark, [(january[0], f"s{n}", *january[2:])]))
    before = sorted(map(tuple, store.read().collect()), key=repr)

    aligned = store._aligned

    def stop_midway(_):
        aligned(rows(spark, [(january[0], "s0", *january[2:])])).write.insertInto(store.table, overwrite=True)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store, "_aligned", stop_midway)
        with pytest.raises(RuntimeError):
            store.compact()
    assert store.read().count() == 1
    store.append(rows(spark, [(january[0], "later", *january[2:])]))
    assert store.compact() == ["2024-01"]
    after = sorted(map(tuple, store.read().collect()), key=repr)
    assert [r for r in after if "later" not in r] == before and len(after) == len(before) + 1
    assert store.compact() == []


def test_compaction_bounds_the_rows_that_a_task_sorts(spark, scratch, monkeypatch):
    """Rows that Parquet packs tightly still go to several files, and those count as compact."""
    monkeypatch.setattr(plans_store, "COMPACT_SORT_BYTES", 1 << 20, raising=False)
    store = SnapshotStore(spark, unique_name("compact"), os.path.join(scratch, "e")).create()
    drives = spark.range(40_000).selectExpr("'2024-01-01' AS date", "cast(id AS string) AS serial_number", "'M' AS model",
                                            "1L AS capacity_bytes", "0S AS failure", "5L AS smart_9_raw")
    store.append(drives.select("*", month_of("date").alias("month")))
    store.compact(["2024-01"])
    assert store.read().distinct().count() == store.read().count() == 40_000
    per_file = store.read().groupBy(F.input_file_name()).count().collect()
    assert len(per_file) >= 7 and max(r["count"] for r in per_file) < 12_000
    assert store.compact() == []


def test_month_filter_reads_one_partition(spark, scratch):
    path = os.path.join(scratch, "clustered")
    write_clustered(rows(spark), path)
    df = spark.read.parquet(path).where("month = '2024-02'")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
    assert df.count() == 1


def test_filters_on_a_model_or_a_day_skip_most_files(spark, scratch):
    """Each file's statistics leave out other models, and other days of a large model."""
    path = os.path.join(scratch, "clustered")
    data = spark.range(40_000).selectExpr(
        "concat('2024-01-', lpad(cast(1 + id % 28 AS string), 2, '0')) AS date", "cast(id AS string) AS serial_number",
        "if(id % 5 = 0, concat('N', id % 3), 'M') AS model", "id AS capacity_bytes", "cast(id % 997 = 0 AS smallint) AS failure")
    clustered_rows(data.select("*", month_of("date").alias("month")), 16).write.parquet(path)
    ranges = []
    for file in glob.glob(f"{path}/*.parquet"):
        group = pq.ParquetFile(file).metadata.row_group(0)
        stats = {group.column(i).path_in_schema: group.column(i).statistics for i in range(group.num_columns)}
        ranges.append({c: (stats[c].min, stats[c].max) for c in ("model", "date")})
    holds = {c: sum(r[c][0] <= value <= r[c][1] for r in ranges) for c, value in (("model", "N1"), ("date", "2024-01-09"))}
    assert len(ranges) == 16 and holds["model"] <= 3 and holds["date"] <= 7
