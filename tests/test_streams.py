"""Streams stopped and restarted on one checkpoint give the same rows as one batch run."""

import os

from pyspark.sql import functions as F

from drivefleet.plans.load import load_file_tree, merge_rows
from drivefleet.plans.session import unique_name
from drivefleet.plans.store import SnapshotStore
from drivefleet.sources.file_tree import list_file_tree
from drivefleet.streaming import files
from drivefleet.streaming.files import stream_file_tree
from drivefleet.streaming.rows import (arrival_stream, arrival_volume, first_line_counts, first_line_stream,
                                       merge_row_stream)

CELLS = ["date", "serial_number", "model", "capacity_bytes", "failure", "smart_5_raw"]
SCHEMA = "row_id long, source_file string, received_at timestamp, " + ", ".join(f"{c} string" for c in CELLS)

# Made-up snapshot lines for the test, with padding, repeats, a conflict and an incomplete line.
LINES = [
    (1, "a.csv", "2024-03-01 10:05:00", " 2024-03-01", "S1", "M", "4000", "0", "1"),
    (2, "a.csv", "2024-03-01 10:05:00", "2024-03-01", "S2", "M", "4000", "1", " 07 "),
    (3, "b.csv", "2024-03-01 11:00:00", "2024-03-01", "S1", "M", "4000", "1", "9"),
    (4, "b.csv", "2024-03-01 11:00:00", "2024-03-02", "S1", "M", "", "0", "2"),
    (5, "late/c.csv", "2024-03-20 09:00:00", "2024-02-01", "S3", "M", "4000", "0", "n/a"),
    (6, "late/c.csv", "2024-03-20 09:00:00", "2024-03-02", "S1", "M", "4000", "0", "3"),
    (7, "d.csv", "2024-03-21 09:30:00", "2024-03-02", "S1", "M", "4000", "1", "4"),
    (8, "d.csv", "2024-03-21 09:30:00", "2024-1-5", "S4", "m", "4000", "1.0", "1.5"),
]


def lines_df(spark, rows):
    df = spark.createDataFrame(rows, "row_id long, source_file string, received_at string, "
                               + ", ".join(f"{c} string" for c in CELLS))
    return df.withColumn("received_at", F.to_timestamp("received_at"))


def land(spark, rows, landing, n):
    path = os.path.join(landing, f"{n:03d}")
    lines_df(spark, rows).coalesce(1).write.parquet(path)
    return path


def stream(spark, landing):
    schema = lines_df(spark, LINES[:1]).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(landing))


def two_starts(spark, landing, start):
    land(spark, LINES[:3], landing, 0)
    land(spark, LINES[3:5], landing, 1)
    start().awaitTermination()
    land(spark, LINES[5:], landing, 2)
    start().awaitTermination()


def new_store(spark, scratch, name):
    return SnapshotStore(spark, unique_name(name), os.path.join(scratch, name)).create()


def test_row_stream_equals_one_merge(spark, scratch):
    streamed = new_store(spark, scratch, "streamed")
    landing = os.path.join(scratch, "landing")
    cp = os.path.join(scratch, "cp")
    two_starts(spark, landing, lambda: merge_row_stream(
        stream(spark, landing).select("row_id", *CELLS), streamed, CELLS, cp))
    batch = new_store(spark, scratch, "batch")
    merge_rows(lines_df(spark, LINES).select("row_id", *CELLS), batch, CELLS)
    cols = CELLS + ["month"]
    assert sorted(map(tuple, streamed.read().select(*cols).collect())) == \
        sorted(map(tuple, batch.read().select(*cols).collect()))
    assert streamed.read().count() == 5
    again = merge_rows(lines_df(spark, LINES).select("row_id", *CELLS), batch, CELLS)
    assert again.count() == 0


def test_first_line_counts_survive_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "first")
    two_starts(spark, landing, lambda: first_line_stream(stream(spark, landing), out, os.path.join(scratch, "cp")))
    got = sorted(map(tuple, first_line_counts(spark, out).collect()))
    assert got == [("2024-02-01", "M", 1, 0), ("2024-03-01", "M", 2, 1), ("2024-03-02", "M", 1, 0),
                   ("2024-1-5", "m", 1, 1)]


def test_arrival_volume_counts_each_line_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "hourly")
    two_starts(spark, landing, lambda: arrival_stream(stream(spark, landing), out, os.path.join(scratch, "cp")))
    got = {str(r.window_start): (r.lines, r.files, r.late_lines) for r in arrival_volume(spark, out).collect()}
    assert got == {"2024-03-01 10:00:00": (2, 1, 0), "2024-03-01 11:00:00": (2, 1, 0),
                   "2024-03-20 09:00:00": (2, 1, 2), "2024-03-21 09:00:00": (2, 1, 1)}


def test_file_stream_loads_each_file_once(spark, scratch):
    root = os.path.join(scratch, "daily")
    os.makedirs(root)
    header = "date,serial_number,model,capacity_bytes,failure\n"
    with open(os.path.join(root, "1.csv"), "w") as fh:
        fh.write(header + "2024-03-01,S1,M,1,0\n2024-03-01,S2,M,1,1\n")
    store = new_store(spark, scratch, "files")
    cp = os.path.join(scratch, "cp")
    stream_file_tree(spark, [root], store, cp).awaitTermination()
    with open(os.path.join(root, "2.csv"), "w") as fh:
        fh.write(header + "2024-03-01,S1,M,9,1\n2024-03-02,S1,M,1,0\n")
    stream_file_tree(spark, [root], store, cp).awaitTermination()
    stream_file_tree(spark, [root], store, cp).awaitTermination()
    got = sorted((r.date, r.serial_number, r.capacity_bytes) for r in store.read().collect())
    assert got == [("2024-03-01", "S1", 1), ("2024-03-01", "S2", 1), ("2024-03-02", "S1", 1)]
    batch = new_store(spark, scratch, "files_batch")
    load_file_tree(list_file_tree(spark, [root]), batch, [root])
    assert batch.read().count() == 3


def test_backlog_is_loaded_in_bounded_batches_in_order_of_arrival(spark, scratch):
    """The first of seven deliveries of one snapshot wins, across roots, batches and a restart."""
    roots = [os.path.join(scratch, "in", name) for name in ("daily", "back fill")]
    store = new_store(spark, scratch, "backlog")

    def deliver(n, root):
        os.makedirs(os.path.join(root, "[x] {y}"), exist_ok=True)
        path = os.path.join(root, "[x] {y}", f"{9 - n} (1).csv")
        with open(path, "w") as file:
            file.write(f"date,serial_number,model,capacity_bytes,failure\n2024-03-01,S,M,{n},0\n2024-03-01,T{n},M,{n},0\n")
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))

    def run():
        stream_file_tree(spark, roots, store, os.path.join(scratch, "checkpoint"), max_files=2).awaitTermination()

    for n in (1, 2, 3, 4, 5):
        deliver(n, roots[n % 2])
    run()
    for n in (6, 7):
        deliver(n, roots[n % 2])
    run()
    held = {r.serial_number: r.capacity_bytes for r in store.read().collect()}
    assert held == {"S": 1} | {f"T{n}": n for n in range(1, 8)}
    files_per_batch = [r["count"] for r in spark.table(f"{store.database}.load_report").groupBy("load_id").count().collect()]
    assert len(files_per_batch) == 4 and max(files_per_batch) == 2


def test_small_files_share_a_batch_up_to_its_size(spark, scratch, monkeypatch):
    """1,100 files that landed together are one load; with less room, batches end by size."""
    root = os.path.join(scratch, "daily")
    os.makedirs(root)
    for n in range(1_100):
        with open(os.path.join(root, f"{n}.csv"), "w") as file:
            file.write(f"date,serial_number,model,capacity_bytes,failure\n2024-03-01,S{n:04},M,1,0\n")

    def loads(name):
        store = new_store(spark, scratch, name)
        stream_file_tree(spark, [root], store, os.path.join(scratch, f"{name}_checkpoint")).awaitTermination()
        assert store.read().select("serial_number").distinct().count() == store.read().count() == 1_100
        return spark.table(f"{store.database}.load_report").select("load_id").distinct().count()

    assert loads("one_batch") == 1
    monkeypatch.setattr(files, "BATCH_BYTES", 600 * os.path.getsize(os.path.join(root, "0.csv")))
    assert loads("two_batches") == 2
