"""Snapshot files loaded into the store as they land.

Each root is watched by Spark's binary file source; the stream's checkpoint records
which files were processed, so a restart neither reloads nor skips a file. Every
micro-batch is loaded by the same rules as a batch load (first row per key,
whole-file rejection, only new keys appended), and its load report is appended to
the store's load_report table, once even if the batch is replayed. A file's keys never replace keys stored from an earlier batch, so
files load in arrival order.
"""

from __future__ import annotations

from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from drivefleet.plans.load import load_file_tree
from drivefleet.plans.session import ship_package
from drivefleet.plans.store import SnapshotStore
from drivefleet.sources.file_tree import landed_file_tree


# The fixed schema of Spark's binary file source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


#: CSV files and archives, in any letter case.
LANDED = "*.{[cC][sS][vV],[zZ][iI][pP]}"
#: Bytes of files that one batch takes.
BATCH_BYTES = 1 << 30


def stream_file_tree(spark: SparkSession, roots: list[str], store: SnapshotStore, checkpoint: str,
                     available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Load CSV files and ZIP archives landing under `roots` into `store`.

    A batch takes the files that landed first under any of the roots, up to `BATCH_BYTES` or
    else `max_files` of them, so a long backlog is loaded in pieces and in order. Every batch
    looks up stored keys and runs the whole load, so many small files share one.
    """
    ship_package(spark)
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", LANDED)
    reader = reader.option("maxFilesPerTrigger", max_files) if max_files else reader.option("maxBytesPerTrigger", BATCH_BYTES)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_file_tree(landed_file_tree(batch, roots), store, roots, arrival_first=True, load_id=f"{checkpoint}#{batch_id}")

    writer = reader.load(all_under(roots)).writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def all_under(roots: list[str]) -> str:
    """One path pattern for several folders of one file system."""
    parts = [root.rstrip("/").split("/") for root in dict.fromkeys(roots)]
    if len(parts) == 1:
        return "/".join(parts[0])
    shared = len(commonprefix([part[:-1] for part in parts]))
    return "/".join([*parts[0][:shared], "{" + ",".join("/".join(part[shared:]) for part in parts) + "}"])
