"""ZIP archives of any size, read in place.

An archive's directory lies at its end, so a task that can move within the file lists the
entries without reading them. Each CSV entry is then inflated by a task of its own, a few
megabytes at a time, and written as lines; from there on it is treated like a large loose
file. No value ever holds an archive or an entry, unless the entry has a quote out of place.

Tasks open the archives through Arrow's file systems (local and shared folders, S3, Google
Cloud Storage, Azure, HDFS), since Spark's binary source only reads whole files.
"""

from __future__ import annotations

import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivefleet.plans.session import materialize, ship_package
from drivefleet.sources.file_tree import ZIP_FILES, below, choose_files, file_id
from drivefleet.sources.large_files import parse_split_files

#: Bytes inflated at a time, and the least that one block of lines holds.
PIECE, BLOCK = 4 << 20, 64 << 20
#: Most tasks that read entries in one job.
MAX_TASKS = 10_000
_BROKEN = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError, ValueError)


def open_archive(uri: str) -> zipfile.ZipFile:
    """Open the archive at `uri` for reading in place."""
    system, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return zipfile.ZipFile(system.open_input_file(path))


def _list_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for archives in batches:
        for archive in archives.itertuples(index=False):
            try:
                with open_archive(archive.archive) as opened:
                    entries = [(i, e.filename, e.file_size) for i, e in enumerate(opened.infolist())]
            except zipfile.BadZipFile:
                entries = [(None, None, archive.byte_size)]
            listed = pd.DataFrame(entries, columns=["member_index", "member", "byte_size"]).astype({"member_index": "Int32"})
            yield listed.assign(archive=archive.archive, root=archive.root, path=archive.path, arrived_at=archive.arrived_at)


def list_large_archives(spark: SparkSession, root: str, min_bytes: int) -> DataFrame:
    """The entries of archives of at least `min_bytes` under `root`: the file tree's columns
    without texts, `archive` (its address) and `uri`, which names the entry. A damaged archive
    is one row without a member."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", ZIP_FILES)
    archives = reader.load(root.rstrip("/")).where(F.col("length") >= min_bytes).select(
        F.col("_metadata.file_path").alias("archive"), F.lit(root).alias("root"), below(root.rstrip("/")).alias("path"),
        F.col("modificationTime").alias("arrived_at"), F.col("length").alias("byte_size"))
    entries = archives.mapInPandas(_list_entries, "archive string, root string, path string, arrived_at timestamp, "
                                                  "member string, member_index int, byte_size long")
    return entries.select("*", file_id().alias("file_id"), F.lit(None).cast("string").alias("body"),
                          F.concat_ws("#", "archive", F.col("member_index").cast("string")).alias("uri"))


def split_entry(archive: zipfile.ZipFile, index: int, piece: int = PIECE, block_bytes: int = BLOCK) -> Iterator[tuple[int, int, list]]:
    """The lines of an entry in groups: where their block starts, the first line's number, and
    the lines as bytes. An entry that can't be read to its end closes with a line of None."""
    block = done = at = 0
    parts: list[bytes] = []  # of the line that the last piece left open
    try:
        with archive.open(archive.infolist()[index]) as entry:
            while data := entry.read(piece):
                done += len(data)
                first, *others = data.split(b"\n")
                parts.append(first)
                if others:
                    lines = [b"".join(parts), *others[:-1]]
                    parts = [others[-1]]
                    yield block, at, lines
                    at += len(lines)
                    if done - block >= block_bytes:
                        block = done
        if any(parts):
            yield block, at, [b"".join(parts)]
    except _BROKEN:
        yield block, at, [None]


def _read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entries in batches:
        for entry in entries.to_pylist():
            with open_archive(entry["archive"]) as archive:
                for block, at, lines in split_entry(archive, entry["member_index"]):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([entry["uri"]] * len(lines)), pa.array([block] * len(lines), pa.int64()),
                         pa.array(range(at, at + len(lines)), pa.int64()), pa.array(lines, pa.binary())],
                        names=["uri", "block", "at", "text"])


def read_entry_lines(entries: DataFrame) -> DataFrame:
    """The lines of these entries (archive, member_index, uri), as `large_files.read_lines` gives them."""
    tasks = max(1, min(entries.count(), MAX_TASKS))
    lines = entries.select("archive", "member_index", "uri").repartition(tasks).mapInArrow(
        _read_entries, "uri string, block long, at long, text binary")
    return lines.withColumn("text", F.col("text").cast("string"))


def parse_large_archives(spark: SparkSession, roots: list[str], min_bytes: int) -> DataFrame | None:
    """`parse_lines` of the CSV entries of archives of at least `min_bytes` under `roots`."""
    ship_package(spark)
    parsed = None
    for root in roots:
        files = choose_files(list_large_archives(spark, root, min_bytes), roots).where("chosen OR damaged_archive")
        files = materialize(files.select("uri", "archive", "member_index", "file_id", "root", "path", "member", "load_order"), "large-archives")
        if not files.take(1):
            continue
        # inflated once, however often the lines are read
        lines = materialize(read_entry_lines(files.where("member IS NOT NULL")), "archive-lines")
        damaged = files.where("member IS NULL").select(
            "uri", F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("at"), F.lit(None).cast("string").alias("text"))
        part = parse_split_files(lines.union(damaged), files.drop("archive", "member_index"), lambda uris, lines=lines: _joined(lines, uris))
        parsed = part if parsed is None else parsed.unionByName(part)
    return parsed


def _joined(lines: DataFrame, uris: list[str]) -> DataFrame:
    """The texts (uri, body) of these entries, put together from their lines."""
    ordered = F.array_sort(F.collect_list(F.struct("at", "text")))
    return lines.where(F.col("uri").isin(uris)).groupBy("uri").agg(
        F.array_join(F.transform(ordered, lambda line: line["text"]), "\n").alias("body"))
