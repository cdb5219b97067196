"""The snapshot store: a month-partitioned Parquet table and its three views.

The store lives in its own catalog database. Appends go through `insertInto`, so the
catalog learns new month partitions as they are written; a new session re-registers
the table at its location and recovers its partitions with `open`.

Any of the 521 snapshot columns may be stored, but the table only carries the
identity and location columns plus the SMART columns some load has delivered: a
load that brings a new SMART column adds it with ALTER TABLE, and older files read
it as NULL. Writing hundreds of always-NULL columns would cost time on every row.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivefleet.schema import BASE_COLUMNS, KEY, MONTH, STORE_COLUMNS, STORE_TYPES

TABLE = "drive_stats"
VIEWS = ("drive_days", "failures", "failure_rates")
#: Size of the files that compaction aims at.
COMPACT_FILE_BYTES = 128 * 1024 * 1024
#: Memory that the rows of one such file may take while a task sorts them, and about what a cell takes.
COMPACT_SORT_BYTES = 256 * 1024 * 1024
CELL_BYTES = 16

# The three views, over the store table named by {table}.
VIEW_SQL = {
    "drive_days": "SELECT model, count(*) AS drive_days FROM {table} GROUP BY model",
    "failures": "SELECT model, count(*) AS failures FROM {table} WHERE failure = 1 GROUP BY model",
    "failure_rates": (
        "SELECT model, count(*) AS drive_days, count_if(failure = 1) AS failures, "
        "(100D * count_if(failure = 1)) / (count(*) / 365D) AS annual_failure_rate "
        "FROM {table} GROUP BY model HAVING count_if(failure = 1) > 0 ORDER BY model"
    ),
}


class SnapshotStore:
    """A store table `database.drive_stats` at `location`, partitioned by month."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self.table = f"{database}.{TABLE}"

    @property
    def columns(self) -> list[str]:
        """The store columns the table carries now, in table order."""
        return [c for c in self.spark.table(self.table).columns if c != MONTH]

    # -- lifecycle -----------------------------------------------------------------
    def create(self, columns: list[str] | None = None) -> "SnapshotStore":
        """Create the database and the empty partitioned table if they are missing.

        The table starts with the identity and location columns and any of `columns`.
        """
        wanted = set(columns or []) | {c for c, _ in BASE_COLUMNS}
        ordered = [c for c in STORE_COLUMNS if c in wanted]
        cols = ", ".join(f"`{c}` {STORE_TYPES[c].simpleString()}" for c in ordered)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({cols}, `{MONTH}` string) "
            f"USING parquet PARTITIONED BY ({MONTH}) LOCATION '{self.location}/{TABLE}'")
        return self

    def open(self) -> "SnapshotStore":
        """Register a store in this session: table, partitions and views. A new one is empty.

        The columns come from the Parquet footers of the stored files (merged), so
        columns that loads added after the table was first created are kept.
        """
        from pyspark.errors import AnalysisException

        try:
            stored = self.spark.read.option("mergeSchema", "true").parquet(f"{self.location}/{TABLE}").columns
        except AnalysisException:
            stored = []
        self.create([c for c in stored if c in STORE_TYPES])
        if stored:
            self.spark.sql(f"ALTER TABLE {self.table} RECOVER PARTITIONS")
        self.register_views()
        return self

    def register_views(self) -> None:
        """Create drive_days, failures and failure_rates over the table if missing.

        The views are stored as SQL text and read the table when queried, so later
        appends show in them with no refresh step.
        """
        for name in VIEWS:
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.database}.{name} AS "
                           + VIEW_SQL[name].format(table=self.table))

    def drop_views(self) -> None:
        for name in VIEWS:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.database}.{name}")

    def view(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    # -- data ----------------------------------------------------------------------
    def read(self) -> DataFrame:
        """The stored rows as of now.

        The cached file listing is refreshed first, since a streaming micro-batch
        appends through its own session and this session would not see new files.
        """
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def has_rows(self) -> bool:
        """Whether any month partition exists (catalog metadata only, no data read)."""
        return len(self.spark.sql(f"SHOW PARTITIONS {self.table}").take(1)) > 0

    def append_report(self, report: DataFrame, load_id: str | None = None) -> DataFrame:
        """Append one load's report to the table `load_report` beside the store.

        Returns this load's rows, read back from what was written. A load that is
        replayed under the same `load_id` keeps its first report.
        """
        name = f"{self.database}.load_report"
        if load_id and self.spark.catalog.tableExists(name):
            self.spark.catalog.refreshTable(name)
            earlier = self.spark.table(name).where(F.col("load_id") == load_id)
            if earlier.take(1):
                return earlier.drop("load_id")
        load_id = load_id or uuid.uuid4().hex
        tagged = report.withColumn("load_id", F.lit(load_id))
        if self.spark.catalog.tableExists(name):
            tagged.write.insertInto(name)
        else:
            tagged.write.option("path", f"{self.location}/load_report").saveAsTable(name)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name).where(F.col("load_id") == load_id).drop("load_id")

    def keys(self, months: list[str] | None = None) -> DataFrame:
        """Stored keys, read only from the given month partitions when months are known."""
        df = self.read()
        if months is not None:
            df = df.where(F.col(MONTH).isin(months))
        return df.select(*KEY)

    def ensure_columns(self, columns: list[str]) -> None:
        """Add store columns the table lacks (NULL in rows written before)."""
        have = set(self.columns)
        missing = [c for c in STORE_COLUMNS if c in set(columns) and c not in have]
        if missing:
            cols = ", ".join(f"`{c}` {STORE_TYPES[c].simpleString()}" for c in missing)
            self.spark.sql(f"ALTER TABLE {self.table} ADD COLUMNS ({cols})")

    def _aligned(self, rows: DataFrame) -> DataFrame:
        self.ensure_columns([c for c in rows.columns if c in STORE_TYPES])
        cols = [F.col(c).cast(STORE_TYPES[c]).alias(c) if c in rows.columns
                else F.lit(None).cast(STORE_TYPES[c]).alias(c) for c in self.columns]
        return rows.select(*cols, F.col(MONTH))

    def append(self, rows: DataFrame) -> None:
        """Append typed rows (with `month`), clustered for reads by month, model, failure."""
        clustered_rows(self._aligned(rows)).write.insertInto(self.table)

    def crowded_months(self) -> list[str]:
        """Months with more files than compaction would leave for their size."""
        return sorted(r[MONTH] for r in compact_files(self.read(), MONTH).where("files > 2 * wanted + 1").collect())

    def compact(self, months: list[str] | None = None) -> list[str]:
        """Rewrite month partitions as few, clustered files; returns the months rewritten.

        Without `months`, those with many small files are taken and the others left alone.
        The rows are first copied under the checkpoint folder, and the copy is noted beside
        the store until the months are rewritten. If a run stops in between, the next one
        puts back what the copy holds, beside rows appended since.
        """
        unfinished = self._unfinished_copies()
        copies = [self.spark.read.parquet(path) for path in unfinished]
        chosen = set(self.crowded_months() if months is None else months)
        for copy in copies:
            chosen |= {r[MONTH] for r in copy.select(MONTH).distinct().collect()}
        if not chosen:
            return []
        rows = self.read().where(F.col(MONTH).isin(sorted(chosen)))
        for copy in copies:
            rows = copy.unionByName(rows.join(copy.select(*KEY), KEY, "left_anti"), allowMissingColumns=True)
        self._rewrite_months(rows, replaced=unfinished)
        return sorted(chosen)

    def correct(self, corrected: DataFrame, changes: DataFrame) -> None:
        """Put `corrected` rows in place of the stored rows with their keys, and log `changes`.

        Only the months of corrected rows are rewritten, as safely as by `compact`, which
        also finishes a correction that stopped midway.
        """
        months = [r[MONTH] for r in corrected.select(MONTH).distinct().collect()]
        others = self.read().where(F.col(MONTH).isin(months)).join(corrected.select(*KEY), KEY, "left_anti")
        self._rewrite_months(others.unionByName(corrected), changes=changes)

    def corrections(self) -> DataFrame | None:
        """Every change that corrections made to stored values, or None before the first."""
        from pyspark.errors import AnalysisException

        try:
            log = self.spark.read.parquet(f"{self.location}/correction_log")
            done = self.spark.read.parquet(f"{self.location}/compaction_log").select("copy").distinct()
        except AnalysisException:
            return None
        return log.join(done, "copy", "left_semi").drop("copy")

    def _rewrite_months(self, rows: DataFrame, replaced: list[str] | None = None, changes: DataFrame | None = None) -> None:
        """Replace the months of `rows` by these rows, through a copy that outlives a stop.

        Noting the copy settles the rewrite: `changes` logged for a copy that was never
        noted do not count.
        """
        from drivefleet.plans.session import work_location

        path = work_location(self.spark, "compact") + "/data"
        rows.write.parquet(path)
        if changes is not None:
            changes.withColumn("copy", F.lit(path)).write.mode("append").parquet(f"{self.location}/correction_log")
        self._note_copies([path], finished=False)
        copy = self.spark.read.parquet(path)
        wanted = compact_files(copy).first()["wanted"] or 1
        with _overwrite_mode(self.spark, "dynamic"):
            laid_out = clustered_rows(self._aligned(copy), wanted)
            laid_out.write.insertInto(self.table, overwrite=True)
        self._note_copies([path, *(replaced or [])], finished=True)
        self.spark.catalog.refreshTable(self.table)

    def _note_copies(self, paths: list[str], finished: bool) -> None:
        if paths:
            notes = self.spark.range(1).select(F.explode(F.lit(paths)).alias("copy"), F.lit(finished).alias("finished"))
            notes.write.mode("append").parquet(f"{self.location}/compaction_log")

    def _unfinished_copies(self) -> list[str]:
        """Copies of runs that stopped before their months were rewritten."""
        from pyspark.errors import AnalysisException

        try:
            notes = self.spark.read.parquet(f"{self.location}/compaction_log")
        except AnalysisException:  # never compacted
            return []
        return [r["copy"] for r in notes.groupBy("copy").agg(F.bool_or("finished").alias("done")).where("NOT done").collect()]

    def replace(self, rows: DataFrame) -> None:
        """Replace every stored row by `rows` in one overwrite of all partitions."""
        self._note_copies(self._unfinished_copies(), finished=True)
        with _overwrite_mode(self.spark, "static"):
            clustered_rows(self._aligned(rows)).write.insertInto(self.table, overwrite=True)


def compact_files(stored: DataFrame, *by: str) -> DataFrame:
    """How many `files` hold these stored rows, and how many compaction wants (`wanted`), per `by`.

    Parquet may pack rows more than tenfold, so a file also ends where its rows would take
    too much memory to sort.
    """
    sizes = stored.select(*by, "_metadata.file_path", "_metadata.file_size").groupBy(*by, "file_path", "file_size").count()
    in_memory = F.sum("count") * len(stored.columns) * CELL_BYTES
    wanted = F.ceil(F.greatest(F.sum("file_size") / COMPACT_FILE_BYTES, in_memory / COMPACT_SORT_BYTES))
    return sizes.groupBy(*by).agg(F.count(F.lit(1)).alias("files"), wanted.cast("int").alias("wanted"))


@contextmanager
def _overwrite_mode(spark: SparkSession, mode: str):
    """Run a partition overwrite in `mode`, restoring the session's setting after."""
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, "static")
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def clustered_rows(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Lay rows out so filters on month, model, failure and date read less.

    Range partitioning on (month, model, date, serial_number) gives each task a contiguous
    slice of one or two months, and splits a model holding many rows by days; sorting by
    (month, model, failure, date) within each task keeps Parquet's min/max statistics tight,
    so row groups can be skipped: those of other models, and a large model's other days.
    """
    layout = [MONTH, "model", "date", "serial_number"]
    return (rows.repartitionByRange(*([partitions] if partitions else []), *layout)
            .sortWithinPartitions(MONTH, "model", "failure", "date"))


def write_clustered(rows: DataFrame, path: str) -> None:
    """Write typed rows with `month` as Parquet files partitioned by month, clustered."""
    clustered_rows(rows).write.mode("errorifexists").partitionBy(MONTH).parquet(path)
