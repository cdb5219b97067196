"""Warnings of drives whose error counters rise, as their snapshots arrive."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from drivefleet.functions.cells import is_iso_date
from drivefleet.operators.prepare import clean_cells, coerce_types, drop_incomplete
from drivefleet.plans.session import ship_package
from drivefleet.schema import REQUIRED

COUNTERS = ["smart_5_raw", "smart_187_raw", "smart_197_raw", "smart_198_raw"]
ALERTS = "model string, serial_number string, row_id long, date string, risen string"
# Counters are remembered as text, '' for none, which keeps 64-bit values exact in pandas.
STATE = "date string, " + ", ".join(f"{c} string" for c in COUNTERS) + ", warned boolean"


def first_rise(lines: Iterable[tuple], date: str, counters: list[str]) -> tuple[str, list[str], tuple | None]:
    """Follow one drive's lines (row_id, date, counters) until its counters rise.

    Only lines dated after all earlier ones count. Returns the last counted date and
    counters, and the first warning as (row_id, date, names of the risen counters).
    """
    for row_id, day, *now in sorted(lines):
        if day <= date:
            continue
        risen = [name for name, old, new in zip(COUNTERS, counters, now) if old and new and int(new) > int(old)]
        date, counters = day, now
        if risen:
            return date, counters, (row_id, day, ",".join(risen))
    return date, counters, None


def _watch(drive: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    date, *counters, warned = state.get if state.exists else ("", *[""] * len(COUNTERS), False)
    if warned:
        return
    lines = [line for batch in batches for line in batch[["row_id", "date", *COUNTERS]].itertuples(index=False, name=None)]
    date, counters, alert = first_rise(lines, date, counters)
    state.update((date, *counters, alert is not None))
    if alert:
        yield pd.DataFrame([(*drive, *alert)], columns=["model", "serial_number", "row_id", "date", "risen"])


def drive_alert_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write one warning per drive to `out`, for the first snapshot that shows a counter risen.

    Takes text lines that arrive in row_id order. Lines without a required value or a
    valid date are ignored. Each drive's last counters are kept in the stream's state, and
    `out` lists only files of finished batches, so a restart neither loses nor repeats a
    warning.
    """
    ship_package(stream.sparkSession)
    cells = [*REQUIRED, *COUNTERS]
    lines = coerce_types(drop_incomplete(clean_cells(stream.select("row_id", *cells), cells)), cells, bad_cells=None)
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in COUNTERS]
    drives = lines.where(is_iso_date("date")).select("model", "serial_number", "row_id", "date", *texts).groupBy("model", "serial_number")
    alerts = drives.applyInPandasWithState(_watch, ALERTS, STATE, "append", GroupStateTimeout.NoTimeout)
    writer = alerts.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def drive_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The warnings written so far."""
    return spark.read.schema(ALERTS).parquet(out)
