"""File trees of daily snapshot files and ZIP archives.

A file tree is a DataFrame with one row per loose file or archive entry:

    file_id BIGINT, root STRING, path STRING, member STRING, member_index INT,
    arrived_at TIMESTAMP, byte_size BIGINT, body STRING

`path` is relative to `root`. A row with NULL `member` is a loose file; rows with a
member are entries of the archive at `path`. A NULL `body` could not be read. Such a
frame comes from `list_file_tree` (real files) or from a table that already holds
file texts, and every later step treats both alike.
"""

from __future__ import annotations

import io
import re
import warnings
import zipfile
import zlib
from urllib.parse import unquote

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE_TREE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("root", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("member_index", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("byte_size", T.LongType()),
    T.StructField("body", T.StringType()),
])

_MACOSX = "__MACOSX"


def default_root_rank(root: Column) -> Column:
    """Landing convention: '.../daily' roots first, then '.../backfill', then others."""
    return (F.when(root.endswith("/daily"), F.lit(0))
            .when(root.endswith("/backfill"), F.lit(1))
            .otherwise(F.lit(2)))


def _root_rank(roots: list[str] | None) -> Column:
    if roots is None:
        return default_root_rank(F.col("root"))
    return F.array_position(F.lit(list(roots)), F.col("root"))


def load_order(root_rank: Column, path: Column, member_index: Column, arrived_at: Column | None = None) -> Column:
    """Sortable load position of a file: root, then a depth-first walk, then entry.

    Paths compare segment by segment, bytewise, so 'a/x.csv' precedes 'a.csv' as in a
    directory walk; entries of one archive follow their order in the archive. With
    `arrived_at`, files are loaded in arrival order first. The separator is replaced
    by U+0000, which sorts below every other character, so comparing the resulting
    text equals comparing the segments one by one.
    """
    return F.struct(
        (arrived_at if arrived_at is not None else F.lit(None).cast("timestamp")).alias("arrived_at"),
        root_rank.alias("root_rank"),
        F.col("root").alias("root"),
        F.replace(path, F.lit("/"), F.lit("\u0000")).alias("walk_key"),
        F.coalesce(member_index, F.lit(-1)).alias("member_index"),
    )


def choose_files(files: DataFrame, roots: list[str] | None = None, arrival_first: bool = False) -> DataFrame:
    """Mark the files and archive entries a load reads, and give each a load order.

    Adds `chosen` (a loose '.csv' file or a '.csv' archive entry outside __MACOSX),
    `damaged_archive` (an archive that could not be opened at all) and `load_order`.
    Roots are ranked by their position in `roots`, or by the landing convention.
    Roots not listed are left out. With `arrival_first`, files load in order of
    `arrived_at`, ties in walk order, as when each file is loaded as it lands.
    """
    segments = F.split(F.col("path"), "/")
    in_macosx_dir = F.array_contains(F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0))), _MACOSX)
    lower_path = F.lower(F.col("path"))
    is_archive_path = lower_path.endswith(".zip")
    loose = F.col("member").isNull() & lower_path.endswith(".csv")
    entry = (F.col("member").isNotNull() & is_archive_path
             & F.lower(F.col("member")).endswith(".csv") & ~F.col("member").startswith(_MACOSX))
    damaged = F.col("member").isNull() & is_archive_path & F.col("body").isNull()
    rank = _root_rank(roots)
    return (files
            .withColumn("root_rank", rank)
            .where(F.col("root_rank").isNotNull() & (F.col("root_rank") > 0 if roots is not None else F.lit(True)))
            .withColumn("chosen", ~in_macosx_dir & (loose | entry))
            .withColumn("damaged_archive", ~in_macosx_dir & damaged)
            .withColumn("load_order", load_order(F.col("root_rank"), F.col("path"), F.col("member_index"),
                                                 F.col("arrived_at") if arrival_first else None)))


def dense_rank_by(df: DataFrame, order: Column, name: str) -> DataFrame:
    """Number the rows 1..n by `order` with a distributed sort (no single-task window).

    The rows are range-partitioned and sorted; each row's position within its
    partition comes from monotonically_increasing_id, and each partition's offset
    from a per-partition count, one row per partition, which is all that is joined
    back. The sorted frame is written once so both uses see the same partitioning.
    """
    from drivefleet.plans.session import materialize

    ordered = df.repartitionByRange(order).sortWithinPartitions(order)
    tagged = materialize(ordered.select("*", F.spark_partition_id().alias("_part"),
                                        F.monotonically_increasing_id().alias("_mid")), "ranked")
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    ranked = tagged.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + local + 1)
    return ranked.drop("_part", "_mid", "_offset")


def discover_files(files: DataFrame, roots: list[str] | None = None) -> DataFrame:
    """The files and entries a load reads, in load order, with a 1-based load_rank."""
    chosen = (choose_files(files, roots)
              .where("chosen")
              .select("file_id", "root", "path", "member", "load_order"))
    ranked = dense_rank_by(chosen, F.col("load_order"), "load_rank")
    return ranked.select("file_id", "root", "path", "member", "load_rank")


def _expand_archives(batches):
    """Open each ZIP archive and emit its entries one at a time (NULL body if unreadable)."""
    columns = ["root", "path", "member", "member_index", "arrived_at", "byte_size", "body"]
    for pdf in batches:
        for root, path, mtime, content in zip(pdf["root"], pdf["path"], pdf["modificationTime"], pdf["content"]):
            for member, index, size, body in _entries(content):
                yield pd.DataFrame([(root, path, member, index, mtime, size, body)], columns=columns)


def _entries(content: bytes):
    """Name, position, size and text of each entry; one nameless entry for a damaged archive."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, OSError, EOFError, ValueError):
        yield None, None, len(content), None
        return
    with archive:
        for index, info in enumerate(archive.infolist()):
            body = None
            if info.filename.lower().endswith(".csv"):
                try:
                    body = archive.read(info).decode("utf-8")
                except (zipfile.BadZipFile, zlib.error, OSError, EOFError, ValueError, RuntimeError):
                    body = None
            yield info.filename, index, info.file_size, body


CSV_FILES, ZIP_FILES = "*.[cC][sS][vV]", "*.[zZ][iI][pP]"


def list_loose_files(spark: SparkSession, root: str) -> DataFrame:
    """The CSV files under `root` without their texts: the file tree's columns and `uri`."""
    base = root.rstrip("/")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", CSV_FILES)
    files = reader.load(base).select(
        F.col("_metadata.file_path").alias("uri"), F.lit(root).alias("root"), below(base).alias("path"), F.lit(None).cast("string").alias("member"),
        F.lit(None).cast("int").alias("member_index"), F.col("modificationTime").alias("arrived_at"), F.col("length").alias("byte_size"))
    return files.withColumn("file_id", file_id())


def whole_texts(spark: SparkSession, uris: list[str]) -> DataFrame:
    """The texts (uri, body) of these files, each in one piece."""
    files = read_binary(spark, [unquote(uri) for uri in uris])
    return files.select(F.col("_metadata.file_path").alias("uri"), F.try_validate_utf8(F.col("content").cast("string")).alias("body"))


def read_binary(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Exactly these files, whatever characters are in their names."""
    return spark.read.format("binaryFile").load([re.sub(r"([*?\[\]{}\\])", r"\\\1", path) for path in paths])


def landed_file_tree(files: DataFrame, roots: list[str]) -> DataFrame:
    """A file tree of the CSV files and archives among `files`, rows of Spark's binary file source.

    A file belongs to the longest of `roots` that holds it; files outside of them are left out.
    """
    places = [F.when(F.contains(F.col("path"), F.lit(f"{_uri_tail(root.rstrip('/'))}/")),
                     F.struct(F.lit(root).alias("root"), below(root.rstrip("/")).alias("path")))
              for root in sorted(roots, key=len, reverse=True)]
    placed = files.select(F.coalesce(*places).alias("place"), "modificationTime", "length", "content").where("place IS NOT NULL")
    placed = placed.select("place.*", "modificationTime", "length", "content")
    csv, archives = (placed.where(F.lower("path").endswith(kind)) for kind in (".csv", ".zip"))
    return _with_ids(_loose(csv).unionByName(_archived(archives)))


def below(base: str) -> Column:
    return F.regexp_replace(F.col("path"), r"^.*?" + re.escape(_uri_tail(base)) + "/", "")


def file_id() -> Column:
    return F.xxhash64("root", "path", F.coalesce(F.col("member"), F.lit("")))


def read_file_tree(reader, root: str, below_bytes: int | None = None, archives_below: int | None = None) -> DataFrame:
    """The CSV files and archive entries under `root` as a file-tree frame.

    With `below_bytes`, loose files of that size and more are left out; with `archives_below`,
    archives are.

    `reader` is a batch or stream reader of Spark's binary file source. Loose files and
    archives are listed by their own patterns, so each file is read once. Archives are
    opened on the executors, one row per entry. Paths are made relative to `root`.
    """
    base = root.rstrip("/")
    reader = reader.option("recursiveFileLookup", "true")
    csv, archives = (reader.option("pathGlobFilter", pattern).load(base) for pattern in (CSV_FILES, ZIP_FILES))
    if below_bytes:
        csv = csv.where(F.col("length") < below_bytes)
    if archives_below:
        archives = archives.where(F.col("length") < archives_below)
    csv, archives = (files.withColumns({"root": F.lit(root), "path": below(base)}) for files in (csv, archives))
    return _with_ids(_loose(csv).unionByName(_archived(archives)))


def _loose(files: DataFrame) -> DataFrame:
    return files.select(
        "root", "path", F.lit(None).cast("string").alias("member"),
        F.lit(None).cast("int").alias("member_index"), F.col("modificationTime").alias("arrived_at"), F.col("length").alias("byte_size"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"))


def _archived(files: DataFrame) -> DataFrame:
    return files.select("root", "path", "modificationTime", "content").mapInPandas(
        _expand_archives,
        "root string, path string, member string, member_index int, arrived_at timestamp, byte_size long, "
        "body string")


def _with_ids(tree: DataFrame) -> DataFrame:
    return tree.select(file_id().alias("file_id"), *[f.name for f in FILE_TREE_SCHEMA.fields[1:]])


def list_file_tree(spark: SparkSession, roots: list[str], below_bytes: int | None = None,
                   archives_below: int | None = None) -> DataFrame:
    """Read the CSV files and ZIP archives under `roots` into a file-tree frame.

    Files are found at any depth and in any letter case of the extension. A root that does
    not exist is skipped with a warning. Spark's listing hides names starting with '_' or
    '.', and a file larger than 2 GiB cannot be read as one value.
    """
    from drivefleet.plans.session import ship_package

    ship_package(spark)
    tree = spark.createDataFrame([], FILE_TREE_SCHEMA)
    for root in roots:
        try:
            tree = tree.unionByName(read_file_tree(spark.read.format("binaryFile"), root, below_bytes, archives_below))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            warnings.warn(f"skipped {root}: no such folder")
    return tree


def folder_exists(spark: SparkSession, root: str) -> bool:
    """Whether Spark finds a folder (or file) of this name."""
    try:
        spark.read.format("binaryFile").option("pathGlobFilter", CSV_FILES).load(root.rstrip("/"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def _uri_tail(path: str) -> str:
    return path.split("://", 1)[-1] if "://" in path else path
