"""Loads into the store: file trees (CSV files and archives) and rows of text cells.

A file-tree load writes the lines of all files once, with their file's number; adds up
the whole-file checks; keeps the first complete line per key (one shuffle on the key);
skips keys the store holds (reading only the months the batch touches); and only then
picks the cells by header name, cleans and converts them, and appends clustered by month
and model. The new rows are written once as Parquet before the append, so the load report
counts them from the same data that is stored rather than seeing them as duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivefleet.functions.cells import clean, month_of
from drivefleet.operators.prepare import coerce_types, dedup_first, drop_incomplete, new_rows, to_store_rows
from drivefleet.plans.session import checkpoint_root, materialize
from drivefleet.plans.store import SnapshotStore
from drivefleet.schema import KEY, MONTH, REQUIRED, STORE_COLUMNS
from drivefleet.sources.file_tree import choose_files, folder_exists, list_file_tree
from drivefleet.sources.large_archives import parse_large_archives
from drivefleet.sources.large_files import parse_large_files
from drivefleet.sources.scan import BAD_HEADER, LOADED, UNREADABLE, check_files, parse_lines, with_cells

FILE_COLUMNS = ["file_id", "root", "path", "member"]
#: Loose files from this size on are parsed by many tasks.
LARGE_FILE = 32 << 20
#: Archives from this size on are opened in place and read entry by entry.
LARGE_ARCHIVE = 512 << 20
REPORT_COLUMNS = ["file_id", "file", "member", "status", "rows_read", "incomplete",
                  "duplicate", "inserted", "bad_cells"]


@dataclass
class LoadResult:
    """What a load wrote: the appended rows (with file_id) and one report row per file."""

    rows: DataFrame
    report: DataFrame


def repartition_files(files: DataFrame) -> DataFrame:
    """Spread file rows over the cluster when the input has fewer partitions than cores.

    A small table of large file texts may arrive as one split; a large one already
    has many splits and is left as it is, so raw data is never shuffled needlessly.
    """
    from drivefleet.plans.session import default_parallelism, partition_count

    want = default_parallelism(files.sparkSession)
    have = partition_count(files)
    if have is None or have >= want:
        return files
    return files.repartition(want, "file_id")


def load_file_tree(files: DataFrame, store: SnapshotStore, roots: list[str] | None = None,
                   replace: bool = False, arrival_first: bool = False, on_unknown: str = "reject",
                   load_id: str | None = None) -> LoadResult:
    """Load the chosen files of a file tree into `store`, first row per key winning.

    With `replace`, the files' rows replace every stored row; otherwise only keys the
    store lacks are appended, so running the same load again adds nothing. The load
    report is appended to the table `load_report` beside the store, once per `load_id`.
    With on_unknown="fail", a header with an unknown or repeated name stops the load
    before anything is stored; otherwise it rejects its own file only.

    The files are read and parsed once, into a staging table with one row per line; the
    file checks, the first row per key and the report read the columns they need from it.
    Cells are picked from their line by header position, and only for lines that are new.
    """
    checkpoint_root(files.sparkSession)
    return load_lines(parse_tree(files, roots, arrival_first), store, replace, on_unknown, load_id)


def parse_tree(files: DataFrame, roots: list[str] | None = None, arrival_first: bool = False) -> DataFrame:
    """The lines of a file tree's chosen files, with the files' load order."""
    tree = choose_files(files, roots, arrival_first).where("chosen OR damaged_archive")
    return parse_lines(repartition_files(tree).select(*FILE_COLUMNS, "load_order", "body"))


def load_folders(spark: SparkSession, roots: list[str], store: SnapshotStore, replace: bool = False,
                 on_unknown: str = "reject", load_id: str | None = None, large: int = LARGE_FILE,
                 large_archive: int = LARGE_ARCHIVE) -> LoadResult:
    """`load_file_tree` of the files under `roots`, of any size.

    Loose files of `large` bytes and more are cut into lines by many tasks. Archives of
    `large_archive` bytes and more are read in pieces, one task per entry. All others are
    parsed one file or entry at a time. A strict load (on_unknown="fail") stops
    if a root is missing, and every load reports a missing root as unreadable.
    """
    checkpoint_root(spark)
    there = [root for root in dict.fromkeys(roots) if folder_exists(spark, root)]
    missing = [root for root in dict.fromkeys(roots) if root not in there]
    if missing and on_unknown == "fail":
        raise ValueError("no such folder: " + ", ".join(missing))
    lines = parse_tree(list_file_tree(spark, there, below_bytes=large, archives_below=large_archive), roots)
    for split in (parse_large_files(spark, there, large), parse_large_archives(spark, there, large_archive)):
        if split is not None:
            lines = lines.unionByName(split)
    return load_lines(lines, store, replace, on_unknown, load_id, missing)


def load_lines(lines: DataFrame, store: SnapshotStore, replace: bool = False, on_unknown: str = "reject",
               load_id: str | None = None, missing: Sequence[str] = ()) -> LoadResult:
    """Load parsed lines, as `load_file_tree` says; `missing` roots only get a report row."""
    staged = materialize(lines, "load-lines")
    file_cols = FILE_COLUMNS
    checked = materialize(check_files(staged, *file_cols), "load-files")
    loaded = checked.where(F.col("status") == LOADED)

    if on_unknown == "fail":
        bad = checked.where(F.col("status") == BAD_HEADER).select("path", "member").limit(5).collect()
        if bad:
            raise ValueError("headers with unknown or repeated columns: " + ", ".join("/".join(filter(None, r)) for r in bad))

    # Store columns named by loaded files' headers: at most one entry per column. The
    # required ones are always there, also when no file loads.
    found = loaded.select(F.explode("names").alias("n")).distinct().collect()
    columns = [c for c in STORE_COLUMNS if c in {r.n for r in found} | set(REQUIRED)]

    lines = drop_incomplete(staged.where("line_no > 0").join(loaded.select("file_row"), "file_row", "left_semi"))
    order = ["load_order", "line_no", "file_id"]
    winners = dedup_first(lines.select(*order, *KEY, "file_row"), order)
    if not replace and store.has_rows():
        months = sorted(r.m for r in lines.select(month_of("date").alias("m")).distinct().collect())
        winners = new_rows(winners, store.keys(months))
    # only now are the fields fetched, for lines that are new
    fresh = staged.select("file_id", "file_row", "line_no", "fields").join(winners.select("file_row", "line_no"), ["file_row", "line_no"])
    fresh = fresh.repartition("file_row", "line_no")  # converting cells is most of the work
    cells = with_cells(fresh.select("file_id", "file_row", "fields"), loaded, columns, clean)
    typed = coerce_types(cells, columns)
    typed = materialize(typed.select("file_id", "file_row", "bad_cells", *columns, month_of("date").alias(MONTH)),
                        "new-rows")

    per_file = typed.groupBy("file_row").agg(F.count(F.lit(1)).alias("inserted"),
                                             F.sum("bad_cells").cast("long").alias("bad_cells"))
    report = (checked.join(per_file, "file_row", "left")
              .select("file_id", F.concat_ws("/", F.regexp_replace("root", "/+$", ""), F.col("path")).alias("file"),
                      "member", "status", *_report_counts()))
    if missing:
        gone = report.sparkSession.createDataFrame([(root,) for root in missing], "file string")
        report = report.unionByName(gone.select(
            F.xxhash64("file").alias("file_id"), "file", F.lit(None).cast("string").alias("member"), F.lit(UNREADABLE).alias("status"),
            *[F.lit(0).cast("long").alias(c) for c in REPORT_COLUMNS[4:]]))

    rows = typed.drop("bad_cells", "file_row")
    if replace:
        store.replace(rows.drop("file_id"))
    else:
        store.append(rows.drop("file_id"))
    # the new rows were written aside, so the report counts them after the append as well
    report = store.append_report(report, load_id)
    return LoadResult(rows=rows, report=report)


def _report_counts() -> list[Column]:
    loaded = F.col("status") == LOADED
    zero = F.lit(0).cast("long")
    inserted = F.coalesce(F.col("inserted"), zero)
    return [
        F.when(loaded, F.col("rows_read")).otherwise(zero).alias("rows_read"),
        F.when(loaded, F.col("incomplete")).otherwise(zero).alias("incomplete"),
        F.when(loaded, F.col("rows_read") - F.col("incomplete") - inserted).otherwise(zero).alias("duplicate"),
        F.when(loaded, inserted).otherwise(zero).alias("inserted"),
        F.when(loaded, F.coalesce(F.col("bad_cells"), zero)).otherwise(zero).alias("bad_cells"),
    ]


def merge_rows(rows: DataFrame, store: SnapshotStore, cells: list[str], order: str = "row_id") -> DataFrame:
    """Insert-or-ignore rows of text cells into `store`; returns the appended rows.

    Cells are cleaned, incomplete rows dropped, the smallest `order` per key wins,
    keys already stored are skipped, integers are converted and the rows appended.
    The appended rows are checkpointed first, so the returned frame is exactly what
    was written. Merging the same rows again appends nothing.
    """
    checkpoint_root(rows.sparkSession)
    prepared = drop_incomplete(rows.select(order, *[clean(c).alias(c) for c in cells]))
    winners = dedup_first(prepared, [order])
    fresh = winners
    if store.has_rows():
        dates = prepared.select("date").distinct()
        months = sorted(r.m for r in dates.select(month_of("date").alias("m")).distinct().collect())
        fresh = new_rows(winners, store.keys(months))
    store.ensure_columns(cells)
    typed = to_store_rows(coerce_types(fresh, cells, bad_cells=None), store.columns)
    typed = materialize(typed, "new-rows")
    store.append(typed)
    return typed
