"""Drive histories: lifetimes, gaps, moves, silence, survival and warning signs.

A drive is a (model, serial_number) pair compared as exact text, so one serial
under two model names is two drives. Only rows whose date is a valid zero-padded
yyyy-MM-dd date take part. Per-drive windows hold at most one row per day of the
drive's history; per-model windows run over rows already counted per day or per
time, never over raw snapshots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivefleet.functions.cells import is_iso_date
from drivefleet.operators.fleet import latest_day

DRIVE = ["model", "serial_number"]
def _failed():
    return F.col("failure") == 1

DEC = "decimal(38,0)"


def dated(df: DataFrame) -> DataFrame:
    """Rows with a valid date, plus `day` = days since 1970-01-01."""
    return df.where(is_iso_date("date")).withColumn("day", F.unix_date(F.to_date("date")))


def drive_lifetimes(df: DataFrame) -> DataFrame:
    """Per drive: first and last date, rows observed, whether and when it first failed."""
    return dated(df).groupBy(*DRIVE).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days_observed"),
        F.coalesce(F.max(_failed()), F.lit(False)).alias("failed"),
        F.min(F.when(_failed(), F.col("date"))).alias("first_failure_date"))


def drive_times(df: DataFrame) -> DataFrame:
    """Per drive: time t in days in service (both ends included) and whether it failed.

    t runs from the first date to the first failure date, or to the last date when the
    drive did not fail (a censored time).
    """
    life = drive_lifetimes(df)
    end = F.coalesce(F.col("first_failure_date"), F.col("last_date"))
    return life.select(*DRIVE, (F.datediff(F.to_date(end), F.to_date("first_date")) + 1).cast("int").alias("t"),
                       F.col("failed").alias("event"))


def time_counts(df: DataFrame) -> DataFrame:
    """Per (model, t): drives whose time is t (n) and those among them that failed (e)."""
    return drive_times(df).groupBy("model", "t").agg(F.count(F.lit(1)).alias("n"),
                                                     F.count_if("event").alias("e"))


def survival_curve(df: DataFrame) -> DataFrame:
    """Kaplan-Meier survival per model at each time with at least one failure."""
    counts = time_counts(df)
    later = Window.partitionBy("model").orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("at_risk", F.sum("n").over(later)).where(F.col("e") > 0)
    upto = Window.partitionBy("model").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    step = F.lit(1.0) - F.col("e").cast("double") / F.col("at_risk").cast("double")
    return at_risk.select("model", "t", F.col("at_risk").cast("long").alias("at_risk"),
                          F.col("e").cast("long").alias("events"),
                          F.product(step).over(upto).alias("survival"))


def missing_days(df: DataFrame) -> DataFrame:
    """(model, serial_number, date) for each day between a drive's first and last day
    on which it has no row. Consecutive reports are compared with `lag`, and only the
    gaps are expanded into days."""
    days = dated(df).select(*DRIVE, "day").distinct()
    w = Window.partitionBy(*DRIVE).orderBy("day")
    gaps = days.withColumn("_prev", F.lag("day").over(w)).where(F.col("day") - F.col("_prev") > 1)
    missing = gaps.select(*DRIVE, F.explode(F.sequence(F.col("_prev") + 1, F.col("day") - 1)).alias("_d"))
    return missing.select(*DRIVE, F.date_format(F.date_from_unix_date("_d"), "yyyy-MM-dd").alias("date"))


def silent_drives(df: DataFrame) -> DataFrame:
    """Drives that never failed and whose last date is before the latest date L."""
    life = drive_lifetimes(df).where(~F.col("failed"))
    last = latest_day(df)
    return life.where(F.col("last_date") < last).select(
        *DRIVE, "last_date", F.datediff(F.to_date(last), F.to_date("last_date")).cast("int").alias("days_silent"))


def drive_moves(df: DataFrame) -> DataFrame:
    """Consecutive reported rows of a drive whose location (dc/vault/pod/slot) differs."""
    parts = ["datacenter", "vault_id", "pod_id", "pod_slot_num"]
    rows = dated(df)
    for p in parts:
        rows = rows.where(F.col(p).isNotNull())
    rows = rows.select(*DRIVE, "date", "day", F.concat_ws("/", *parts).alias("loc")).distinct()
    w = Window.partitionBy(*DRIVE).orderBy("day", "loc")
    moved = rows.withColumn("from_location", F.lag("loc").over(w))
    return moved.where(F.col("from_location").isNotNull() & (F.col("from_location") != F.col("loc"))).select(
        *DRIVE, "date", "from_location", F.col("loc").alias("to_location"))


def capacity_anomalies(df: DataFrame) -> DataFrame:
    """Drives with a capacity <= 0 on some row or two or more distinct positive capacities."""
    cap = F.col("capacity_bytes")
    agg = df.groupBy(*DRIVE).agg(F.count_if(cap <= 0).alias("nonpositive_rows"),
                                 F.array_sort(F.collect_set(F.when(cap > 0, cap))).alias("capacities"))
    return agg.where((F.col("nonpositive_rows") > 0) | (F.size("capacities") >= 2))


def serial_model_conflicts(df: DataFrame) -> DataFrame:
    """Serials reported under two or more model texts, with those models and the rows."""
    agg = df.groupBy("serial_number").agg(F.array_sort(F.collect_set("model")).alias("models"),
                                          F.count(F.lit(1)).alias("rows"))
    return agg.where(F.size("models") >= 2)


ERROR_COUNTERS = ["smart_5_raw", "smart_187_raw", "smart_197_raw", "smart_198_raw"]


def smart_before_failure(df: DataFrame, gap_days: int = 7) -> DataFrame:
    """Each failure's error counters beside the drive's last row at least `gap_days` earlier.

    An as-of join without pairing rows: failures are shifted back by `gap_days` and
    merged into the drive's rows in date order, and a running `last` over the drive's
    ordinary rows picks the latest one at or before the shifted date. Only failed
    drives' rows are shuffled into the window.
    """
    counters = [c.replace("_raw", "") for c in ERROR_COUNTERS]
    rows = dated(df)
    # Only drives that failed need their history; the rest never reach the window.
    failed_drives = rows.where(_failed()).select(*DRIVE).distinct()
    # One row per drive and day (copies of a key are identical), so repeated
    # deliveries of one key cannot pile up in one window.
    history = rows.join(failed_drives, DRIVE, "left_semi").dropDuplicates([*DRIVE, "day"])
    cand = history.select(*DRIVE, F.col("day").alias("_k"), F.lit(0).alias("_tag"),
                       F.struct(F.col("date").alias("date"), *[F.col(c) for c in ERROR_COUNTERS]).alias("_prior"),
                       F.lit(None).cast("string").alias("failure_date"),
                       F.lit(None).cast(rows.select(F.struct(*[F.col(c) for c in ERROR_COUNTERS])).schema[0].dataType)
                       .alias("_at"))
    fails = rows.where(_failed()).select(
        *DRIVE, (F.col("day") - gap_days).alias("_k"), F.lit(1).alias("_tag"),
        F.lit(None).cast(cand.schema["_prior"].dataType).alias("_prior"),
        F.col("date").alias("failure_date"), F.struct(*[F.col(c) for c in ERROR_COUNTERS]).alias("_at"))
    w = Window.partitionBy(*DRIVE).orderBy("_k", "_tag").rowsBetween(Window.unboundedPreceding, 0)
    merged = cand.unionByName(fails).withColumn("_p", F.last("_prior", ignorenulls=True).over(w))
    out = merged.where(F.col("_tag") == 1).select(
        *DRIVE, "failure_date", F.col("_p.date").alias("prior_date"),
        *[F.col(f"_at.{c}").alias(f"{n}_at_failure") for c, n in zip(ERROR_COUNTERS, counters)],
        *[F.col(f"_p.{c}").alias(f"{n}_prior") for c, n in zip(ERROR_COUNTERS, counters)])
    return out.distinct()


def smart_warning_drives(df: DataFrame) -> DataFrame:
    """Working drives on the latest day whose error sum is positive and above their previous report.

    error_sum adds SMART 5, 187, 197 and 198 (NULL as 0) exactly as DECIMAL(38,0).
    """
    rows = dated(df)
    last = latest_day(df)
    total: Column = F.lit(0).cast(DEC)
    for c in ERROR_COUNTERS:
        total = total + F.coalesce(F.col(c).cast(DEC), F.lit(0).cast(DEC))
    rows = rows.withColumn("error_sum", total.cast(DEC))
    today = rows.where((F.col("date") == last) & (F.col("failure") == 0)).select(*DRIVE, "error_sum").distinct()
    before = rows.where(F.col("date") < last).groupBy(*DRIVE).agg(
        F.max_by("error_sum", "date").alias("previous_sum"), F.max("date").alias("previous_date"))
    joined = today.join(before, DRIVE, "inner")
    return joined.where((F.col("error_sum") > 0) & (F.col("error_sum") > F.col("previous_sum"))).select(
        *DRIVE, "error_sum", F.col("previous_sum").cast(DEC).alias("previous_sum"), "previous_date")


# The same results stated in DuckDB's SQL dialect over a `stored_stats` table, for the tests.
_ISO = "(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)"

DRIVE_LIFETIMES_SQL = f"""
SELECT model, serial_number, min(date) AS first_date, max(date) AS last_date, count(*) AS days_observed,
       coalesce(bool_or(failure = 1), false) AS failed, min(date) FILTER (WHERE failure = 1) AS first_failure_date
FROM stored_stats WHERE {_ISO} GROUP BY model, serial_number
"""

MISSING_DAYS_SQL = f"""
WITH d AS (SELECT DISTINCT model, serial_number, CAST(strptime(date, '%Y-%m-%d') AS DATE) AS day
           FROM stored_stats WHERE {_ISO}),
span AS (SELECT model, serial_number, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1, 2),
allday AS (SELECT model, serial_number, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT a.model, a.serial_number, strftime(a.day, '%Y-%m-%d') AS date
FROM allday a ANTI JOIN d USING (model, serial_number, day)
"""

SERIAL_MODEL_CONFLICTS_SQL = """
SELECT serial_number, list_sort(list(DISTINCT model)) AS models, count(*) AS rows
FROM stored_stats GROUP BY serial_number HAVING count(DISTINCT model) >= 2
"""

CAPACITY_ANOMALIES_SQL = """
SELECT model, serial_number, count(*) FILTER (WHERE capacity_bytes <= 0) AS nonpositive_rows,
       coalesce(list_sort(list(DISTINCT capacity_bytes) FILTER (WHERE capacity_bytes > 0)), []) AS capacities
FROM stored_stats GROUP BY model, serial_number
HAVING count(*) FILTER (WHERE capacity_bytes <= 0) > 0 OR count(DISTINCT capacity_bytes) FILTER (WHERE capacity_bytes > 0) >= 2
"""

SILENT_DRIVES_SQL = f"""
WITH v AS (SELECT * FROM stored_stats WHERE {_ISO}), l AS (SELECT max(date) AS L FROM v)
SELECT model, serial_number, max(date) AS last_date,
       CAST(date_diff('day', CAST(max(date) AS DATE), CAST((SELECT L FROM l) AS DATE)) AS INTEGER) AS days_silent
FROM v GROUP BY model, serial_number
HAVING coalesce(bool_or(failure = 1), false) = false AND max(date) < (SELECT L FROM l)
"""

DRIVE_MOVES_SQL = f"""
WITH r AS (SELECT DISTINCT model, serial_number, date,
                  datacenter || '/' || vault_id || '/' || pod_id || '/' || pod_slot_num AS loc
           FROM stored_stats WHERE {_ISO} AND datacenter IS NOT NULL AND vault_id IS NOT NULL
             AND pod_id IS NOT NULL AND pod_slot_num IS NOT NULL),
l AS (SELECT *, lag(loc) OVER (PARTITION BY model, serial_number ORDER BY date, loc) AS from_location FROM r)
SELECT model, serial_number, date, from_location, loc AS to_location FROM l
WHERE from_location IS NOT NULL AND from_location <> loc
"""

SMART_BEFORE_FAILURE_SQL = f"""
WITH v AS (SELECT *, CAST(strptime(date, '%Y-%m-%d') AS DATE) AS d FROM stored_stats WHERE {_ISO}),
f AS (SELECT DISTINCT model, serial_number, date AS failure_date, d, smart_5_raw, smart_187_raw, smart_197_raw,
             smart_198_raw FROM v WHERE failure = 1),
p AS (SELECT f.model, f.serial_number, f.failure_date, max(v.d) AS pd
      FROM f LEFT JOIN v ON v.model = f.model AND v.serial_number = f.serial_number AND v.d <= f.d - INTERVAL 7 DAY
      GROUP BY 1, 2, 3)
SELECT DISTINCT f.model, f.serial_number, f.failure_date, strftime(p.pd, '%Y-%m-%d') AS prior_date,
       f.smart_5_raw AS smart_5_at_failure, f.smart_187_raw AS smart_187_at_failure,
       f.smart_197_raw AS smart_197_at_failure, f.smart_198_raw AS smart_198_at_failure,
       v.smart_5_raw AS smart_5_prior, v.smart_187_raw AS smart_187_prior, v.smart_197_raw AS smart_197_prior,
       v.smart_198_raw AS smart_198_prior
FROM f JOIN p USING (model, serial_number, failure_date)
LEFT JOIN v ON v.model = f.model AND v.serial_number = f.serial_number AND v.d = p.pd
"""

SMART_WARNING_DRIVES_SQL = f"""
WITH v AS (SELECT *, CAST(coalesce(smart_5_raw, 0) AS DECIMAL(38,0)) + coalesce(smart_187_raw, 0)
                  + coalesce(smart_197_raw, 0) + coalesce(smart_198_raw, 0) AS error_sum
           FROM stored_stats WHERE {_ISO}),
l AS (SELECT max(date) AS L FROM v),
today AS (SELECT DISTINCT model, serial_number, error_sum FROM v WHERE date = (SELECT L FROM l) AND failure = 0),
prev AS (SELECT model, serial_number, arg_max(error_sum, date) AS previous_sum, max(date) AS previous_date
         FROM v WHERE date < (SELECT L FROM l) GROUP BY 1, 2)
SELECT t.model, t.serial_number, CAST(t.error_sum AS DECIMAL(38,0)) AS error_sum,
       CAST(p.previous_sum AS DECIMAL(38,0)) AS previous_sum, p.previous_date
FROM today t JOIN prev p USING (model, serial_number)
WHERE t.error_sum > 0 AND t.error_sum > p.previous_sum
"""
