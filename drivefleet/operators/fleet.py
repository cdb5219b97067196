"""Fleet reports over stored snapshots: per day, per site, per model and top lists.

Each report is one aggregation (with partial aggregation before the shuffle) over
the columns it needs, so Parquet reads only those columns. Capacity sums are exact
DECIMAL(38,0), since a fleet's total bytes can exceed BIGINT.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivefleet.functions.cells import is_iso_date

def _failed():
    return F.col("failure") == 1

DEC = "decimal(38,0)"


def latest_day(df: DataFrame) -> Column:
    """The greatest valid yyyy-MM-dd date of `df`, as a scalar subquery column."""
    return df.where(is_iso_date("date")).agg(F.max("date")).scalar()


def _positive_bytes() -> Column:
    return F.coalesce(F.sum(F.when(F.col("capacity_bytes") > 0, F.col("capacity_bytes").cast(DEC))),
                      F.lit(0).cast(DEC)).cast(DEC)


def daily_failure_counts(df: DataFrame) -> DataFrame:
    """Per date text: drives reporting, failures and distinct models."""
    return df.groupBy("date").agg(F.count(F.lit(1)).alias("drives"), F.count_if(_failed()).alias("failures"),
                                  F.count_distinct("model").alias("models"))


def fleet_size_daily(df: DataFrame) -> DataFrame:
    """Per (date, model): distinct drives, total positive capacity, unreported rows."""
    return df.groupBy("date", "model").agg(
        F.count_distinct("serial_number").alias("drives"), _positive_bytes().alias("total_bytes"),
        F.count_if(F.col("capacity_bytes") <= 0).alias("unreported"))


def fleet_capacity_daily(df: DataFrame) -> DataFrame:
    """Per (date, datacenter): rows, failures and total positive capacity."""
    return df.groupBy("date", "datacenter").agg(
        F.count(F.lit(1)).alias("drives"), F.count_if(_failed()).alias("failures"),
        _positive_bytes().alias("total_bytes"))


def fleet_rollup(df: DataFrame) -> DataFrame:
    """Drives and failures on the latest day by vault, cluster, data centre and in total.

    level 0 is (datacenter, cluster_id, vault_id), 1 (datacenter, cluster_id),
    2 datacenter and 3 the grand total; ungrouped columns are NULL, so a NULL
    location is told apart from a subtotal by its level.
    """
    day = df.where(F.col("date") == latest_day(df))
    agg = day.rollup("datacenter", "cluster_id", "vault_id").agg(
        F.count(F.lit(1)).alias("drives"), F.count_if(_failed()).alias("failures"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3)).cast("int")
    return agg.select(level.alias("level"), "datacenter", "cluster_id", "vault_id", "drives", "failures")


def top_models_by_drive_days(df: DataFrame, k: int = 10) -> DataFrame:
    """The k models with the most rows; ties go to the model first in byte order.

    The per-model counts are reduced to the top k with a distributed top-k before
    they are numbered, so only k rows are ever ranked together.
    """
    days = df.groupBy("model").agg(F.count(F.lit(1)).alias("drive_days"))
    top = days.orderBy(F.col("drive_days").desc(), F.col("model").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("drive_days").desc(), F.col("model").asc())).cast("int")
    return top.select(rank.alias("rank"), "model", "drive_days")


def models_without_failures(df: DataFrame) -> DataFrame:
    """Models that never failed, with their drive days."""
    agg = df.groupBy("model").agg(F.count(F.lit(1)).alias("drive_days"), F.count_if(_failed()).alias("_f"))
    return agg.where(F.col("_f") == 0).select("model", "drive_days")


def drive_counts(df: DataFrame) -> DataFrame:
    """Per model: drive days, distinct drives, drives that failed and failure rows."""
    return df.groupBy("model").agg(
        F.count(F.lit(1)).alias("drive_days"), F.count_distinct("serial_number").alias("drives"),
        F.count_distinct(F.when(_failed(), F.col("serial_number"))).alias("failed_drives"),
        F.count_if(_failed()).alias("failures"))


def distinct_drives_approx(df: DataFrame, log_registers: int = 16) -> DataFrame:
    """Per model: exact drive days and a HyperLogLog estimate of distinct drives.

    The sketch has a fixed size per model (64K registers by default), so it costs the
    same however long the history is and needs no shuffle of serial numbers. Its
    standard error is about 0.4%, which keeps every model of a large fleet within 2%.
    """
    return df.groupBy("model").agg(F.count(F.lit(1)).alias("drive_days"),
                                   F.hll_sketch_estimate(F.hll_sketch_agg("serial_number", log_registers)).alias("drives"))


def temperature_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per model: count and approximate 50th, 90th and 99th percentiles of SMART 194.

    percentile_approx keeps a bounded summary per model (rank error n / accuracy) and
    returns values that occur in the data.
    """
    t = F.col("smart_194_raw")
    agg = df.where(t.isNotNull()).groupBy("model").agg(
        F.count(t).alias("n"), F.percentile_approx(t, [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("model", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def lower_median_by(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact lower median, count, min and max of `value` per group, fully distributed.

    Values are first counted per (group, value); a running count over each group's
    distinct values then finds the smallest v with at least half the values <= v.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy(value)
    ranked = counts.select(
        group, value, F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_c").over(Window.partitionBy(group)).alias("_n"))
    return ranked.groupBy(group).agg(
        F.first("_n").alias("n"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_n"), F.col(value))).alias("median"),
        F.min(value).alias("min"), F.max(value).alias("max"))


def power_on_hours_at_failure(df: DataFrame) -> DataFrame:
    """Per model: failures with SMART 9 reported, lower median, min and max hours."""
    rows = df.where(_failed() & F.col("smart_9_raw").isNotNull())
    med = lower_median_by(rows, "model", "smart_9_raw")
    return med.select("model", F.col("n").alias("failures"), F.col("median").alias("median_hours"),
                      F.col("min").alias("min_hours"), F.col("max").alias("max_hours"))


def smart_attribute_stats(df: DataFrame, attributes: list[str]) -> DataFrame:
    """Per (model, attribute): rows, non-NULL values, min, max and exact mean.

    The attributes are unpivoted with `stack` so one aggregation covers all. The mean
    comes from an exact DECIMAL sum and is rounded to DOUBLE once. Sums beyond the
    doubles' whole numbers are divided as whole quotient plus remainder / count.
    """
    pairs = ", ".join(f"'{a}', {a}" for a in attributes)
    long = df.selectExpr("model", f"stack({len(attributes)}, {pairs}) AS (attribute, value)")
    agg = long.groupBy("model", "attribute").agg(
        F.count(F.lit(1)).alias("rows"), F.count("value").alias("non_null"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.sum(F.col("value").cast(DEC)).alias("_sum"))
    n = F.col("non_null").cast(DEC)
    quotient = F.floor(F.col("_sum") / n).cast("decimal(19,0)")
    remainder = (F.col("_sum") - quotient * n).cast("decimal(20,0)")
    fraction = (remainder / F.col("non_null").cast("decimal(20,0)")).cast("decimal(19,18)")
    exact = F.abs("_sum") < 2**53  # both operands are then exact doubles
    mean = F.when(exact, F.col("_sum").cast("double") / F.col("non_null")).otherwise((quotient + fraction).cast("double"))
    return agg.select("model", "attribute", "rows", "non_null", "min_value", "max_value",
                      F.when(F.col("non_null") > 0, mean).alias("mean_value"))


# The same results stated in DuckDB's SQL dialect over a `stored_stats` table, for the tests.
_ISO = "(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)"
_POSITIVE_BYTES = ("CAST(coalesce(sum(CAST(capacity_bytes AS DECIMAL(38,0))) FILTER (WHERE capacity_bytes > 0), 0) "
                   "AS DECIMAL(38,0))")

DAILY_FAILURE_COUNTS_SQL = """
SELECT date, count(*) AS drives, count(*) FILTER (WHERE failure = 1) AS failures, count(DISTINCT model) AS models
FROM stored_stats GROUP BY date
"""

FLEET_SIZE_DAILY_SQL = f"""
SELECT date, model, count(DISTINCT serial_number) AS drives, {_POSITIVE_BYTES} AS total_bytes,
       count(*) FILTER (WHERE capacity_bytes <= 0) AS unreported
FROM stored_stats GROUP BY date, model
"""

FLEET_CAPACITY_DAILY_SQL = f"""
SELECT date, datacenter, count(*) AS drives, count(*) FILTER (WHERE failure = 1) AS failures,
       {_POSITIVE_BYTES} AS total_bytes
FROM stored_stats GROUP BY date, datacenter
"""

FLEET_ROLLUP_SQL = f"""
WITH day AS (SELECT * FROM stored_stats WHERE date = (SELECT max(date) FROM stored_stats WHERE {_ISO}))
SELECT CAST(CASE grouping(datacenter, cluster_id, vault_id) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END
            AS INTEGER) AS level,
       datacenter, cluster_id, vault_id, count(*) AS drives, count(*) FILTER (WHERE failure = 1) AS failures
FROM day GROUP BY ROLLUP (datacenter, cluster_id, vault_id)
"""

TOP_MODELS_BY_DRIVE_DAYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, model) AS INTEGER) AS rank, model, count(*) AS drive_days
FROM stored_stats GROUP BY model ORDER BY rank LIMIT 10
"""

MODELS_WITHOUT_FAILURES_SQL = """
SELECT model, count(*) AS drive_days FROM stored_stats GROUP BY model
HAVING count(*) FILTER (WHERE failure = 1) = 0
"""

DRIVE_COUNTS_SQL = """
SELECT model, count(*) AS drive_days, count(DISTINCT serial_number) AS drives,
       count(DISTINCT serial_number) FILTER (WHERE failure = 1) AS failed_drives,
       count(*) FILTER (WHERE failure = 1) AS failures
FROM stored_stats GROUP BY model
"""

POWER_ON_HOURS_AT_FAILURE_SQL = """
SELECT model, count(*) AS failures, quantile_disc(smart_9_raw, 0.5) AS median_hours,
       min(smart_9_raw) AS min_hours, max(smart_9_raw) AS max_hours
FROM stored_stats WHERE failure = 1 AND smart_9_raw IS NOT NULL GROUP BY model
"""

SMART_ATTRIBUTE_STATS_SQL = """
WITH long AS (
  SELECT model, attribute, value FROM stored_stats
  UNPIVOT INCLUDE NULLS (value FOR attribute IN (smart_1_raw, smart_1_normalized, smart_5_raw, smart_5_normalized,
      smart_9_raw, smart_12_raw, smart_187_raw, smart_188_raw, smart_193_raw, smart_194_raw, smart_197_raw,
      smart_198_raw, smart_199_raw, smart_241_raw, smart_242_raw)))
SELECT model, attribute, count(*) AS rows, count(value) AS non_null, min(value) AS min_value,
       max(value) AS max_value, CAST(sum(CAST(value AS HUGEINT)) AS DOUBLE) / count(value) AS mean_value
FROM long GROUP BY model, attribute
"""
