"""Streams of snapshot lines: merged into the store, counted and monitored.

No watermark is used: a line is accepted however late its date. Instead of keeping
per-key state in the stream, each micro-batch is merged into a table that is itself
the state (the store, or a table of first lines); the merge skips keys already
written, so a batch replayed after a failure changes nothing. Aggregates of the
intake monitor are written per batch id with dynamic partition overwrite, which
makes a replayed batch replace its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from drivefleet.functions.cells import clean, is_iso_date, month_of, whole_number
from drivefleet.operators.prepare import dedup_first, drop_incomplete, new_rows
from drivefleet.plans.load import merge_rows
from drivefleet.plans.store import SnapshotStore
from drivefleet.plans.session import materialize
from drivefleet.schema import KEY, MONTH


def _start(stream: DataFrame, batch_fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def merge_row_stream(stream: DataFrame, store: SnapshotStore, cells: list[str], checkpoint: str,
                     order: str = "row_id", available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of text lines into `store` by the insert-or-ignore rules.

    Lines should arrive in `order`; then the smallest value per key wins across
    batches as it would in one merge of everything.
    """
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_rows(batch.select(order, *cells), store, cells, order)

    return _start(stream, merge_batch, checkpoint, available_now)


def first_line_stream(stream: DataFrame, first_lines: str, checkpoint: str, order: str = "row_id",
                      available_now: bool = True) -> StreamingQuery:
    """Keep the first complete line per key in a month-partitioned table at `first_lines`.

    The table holds the key, the winning line's `order` value and whether its
    failure cell converts to 1; `first_line_counts` aggregates it.
    """
    spark = stream.sparkSession

    def keep_first(batch: DataFrame, batch_id: int) -> None:
        cells = ["date", "serial_number", "model", "capacity_bytes", "failure"]
        lines = drop_incomplete(batch.select(order, *[clean(c).alias(c) for c in cells]))
        winners = dedup_first(lines, [order]).select(
            order, *KEY, (whole_number("failure", T.ShortType()) == 1).alias("failed"))
        months = [r.m for r in lines.select(month_of("date").alias("m")).distinct().collect()]
        stored = _read_if_present(spark, first_lines)
        if stored is not None:
            winners = new_rows(winners, stored.where(F.col(MONTH).isin(months)))
        winners = materialize(winners.withColumn(MONTH, month_of("date")), "first-lines")
        winners.write.mode("append").partitionBy(MONTH).parquet(first_lines)

    return _start(stream, keep_first, checkpoint, available_now)


def first_line_counts(spark: SparkSession, first_lines: str) -> DataFrame:
    """Per (date, model): first lines (drive days) and those reporting a failure."""
    df = spark.read.parquet(first_lines)
    return df.groupBy("date", "model").agg(F.count(F.lit(1)).alias("drive_days"),
                                           F.count_if("failed").alias("failures"))


def arrival_stream(stream: DataFrame, out: str, checkpoint: str, max_lag_days: int = 2,
                   available_now: bool = True) -> StreamingQuery:
    """Per micro-batch, lines and late lines per (hour of received_at, source_file)."""
    def summarise(batch: DataFrame, batch_id: int) -> None:
        d = clean("date")
        late = is_iso_date(d) & (F.datediff(F.to_date(F.col("received_at").cast("timestamp")), F.to_date(d))
                                 > max_lag_days)
        received = F.col("received_at").cast("timestamp")
        hourly = batch.groupBy(F.window(received, "1 hour").start.alias("window_start"), "source_file").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"))
        (hourly.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out))

    return _start(stream, summarise, checkpoint, available_now)


def arrival_volume(spark: SparkSession, out: str) -> DataFrame:
    """Per hour window: lines, distinct source files and late lines received."""
    df = spark.read.parquet(out)
    return df.groupBy("window_start").agg(F.sum("lines").cast("long").alias("lines"),
                                          F.count_distinct("source_file").alias("files"),
                                          F.sum("late_lines").cast("long").alias("late_lines"))


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None before its first write."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None
