"""What loads did over time, from the reports they left."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOMES = ["loaded", "unreadable", "bad_header", "malformed", "no_rows"]

LOAD_HISTORY_SQL = """
SELECT load_id, min(reported_at) AS started_at, count(*) AS files,
       count(*) FILTER (WHERE status = 'loaded') AS loaded, count(*) FILTER (WHERE status = 'unreadable') AS unreadable,
       count(*) FILTER (WHERE status = 'bad_header') AS bad_header, count(*) FILTER (WHERE status = 'malformed') AS malformed,
       count(*) FILTER (WHERE status = 'no_rows') AS no_rows, CAST(coalesce(sum(inserted), 0) AS BIGINT) AS rows_inserted
FROM (SELECT * FROM load_reports QUALIFY row_number() OVER (PARTITION BY load_id, file, member ORDER BY report_id) = 1)
GROUP BY load_id
"""


def load_history(reports: DataFrame) -> DataFrame:
    """Per load run: files seen, loaded and rejected by reason, and rows inserted.

    A load that was stopped and replayed reports some files again; the first report of
    each file counts, since the replay finds its rows stored already.
    """
    first = reports.groupBy("load_id", "file", "member").agg(
        F.min_by(F.struct("reported_at", "status", "inserted"), "report_id").alias("report"))
    counts = [F.count_if(F.col("report.status") == status).alias(status) for status in OUTCOMES]
    return first.groupBy("load_id").agg(
        F.min("report.reported_at").alias("started_at"), F.count(F.lit(1)).alias("files"), *counts,
        F.coalesce(F.sum("report.inserted"), F.lit(0)).alias("rows_inserted"))
