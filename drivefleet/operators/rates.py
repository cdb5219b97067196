"""Drive days, failures and annual failure rates.

A drive day is one stored snapshot row; a failure is a row whose failure flag is
exactly 1. The annual failure rate is (100 * failures) / (drive_days / 365), in
floating point and unrounded. Groups without any failure are left out, not shown
as 0%. Every count is one aggregation with partial (map-side) aggregation, so a
model holding a large share of the rows does not load one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivefleet.functions.cells import annual_failure_rate, is_iso_date, month_of

def _failed():
    return F.col("failure") == 1



def failure_rows(df: DataFrame) -> DataFrame:
    """Rows whose failure flag is exactly 1 (2 or any other value is not a failure)."""
    return df.where(_failed())


def drive_days(df: DataFrame) -> DataFrame:
    """model, drive_days: the number of rows per exact model text."""
    return df.groupBy("model").agg(F.count(F.lit(1)).alias("drive_days"))


def failures(df: DataFrame) -> DataFrame:
    """model, failures: failure rows per model; models without any are absent."""
    return failure_rows(df).groupBy("model").agg(F.count(F.lit(1)).alias("failures"))


def join_counts(days: DataFrame, fails: DataFrame) -> DataFrame:
    """Inner join of the per-model counts on exact model text."""
    return days.join(fails, "model", "inner").select("model", "drive_days", "failures")


def order_by_model(df: DataFrame) -> DataFrame:
    """Sort by model ascending, comparing UTF-8 bytes (no locale, no case folding)."""
    return df.orderBy(F.col("model").asc())


def model_positions(df: DataFrame) -> DataFrame:
    """model, drive_days, position: each model's 1-based rank in bytewise order.

    The models are first reduced to one row each, so the ranking window sees one
    row per model however many snapshots there are.
    """
    from pyspark.sql import Window

    days = drive_days(df)
    pos = F.row_number().over(Window.orderBy(F.col("model").asc())).cast("int")
    return days.withColumn("position", pos).orderBy("position")


def rate_columns(days: Column, fails: Column) -> list[Column]:
    return [days.alias("drive_days"), fails.alias("failures"),
            annual_failure_rate(fails, days).alias("annual_failure_rate")]


def rates_by(df: DataFrame, *group: str, keep_zero: bool = False) -> DataFrame:
    """drive_days, failures and annual_failure_rate per group, in one aggregation.

    Groups without a failure are dropped unless `keep_zero`, in which case their
    rate is 0.0.
    """
    agg = df.groupBy(*group).agg(F.count(F.lit(1)).alias("drive_days"),
                                 F.count_if(_failed()).alias("failures"))
    if not keep_zero:
        agg = agg.where(F.col("failures") > 0)
    return agg.select(*group, *rate_columns(F.col("drive_days"), F.col("failures")))


def failure_rates(df: DataFrame) -> DataFrame:
    """The annual failure rate per model, for models with a failure, ordered by model.

    One scan with both counts in one aggregation gives the same rows as joining the
    drive_days and failures counts.
    """
    return order_by_model(rates_by(df, "model"))


def failure_rates_by_month(df: DataFrame) -> DataFrame:
    """Rates per (month, model); month is 'unknown' for a date that is not yyyy-MM-dd."""
    month = F.col("month") if "month" in df.columns else month_of("date")
    return rates_by(df.withColumn("month", month), "month", "model")


def failure_rate_by_vault_month(df: DataFrame) -> DataFrame:
    """Rates per (vault, month), to find racks with cooling or vibration problems."""
    month = F.col("month") if "month" in df.columns else month_of("date")
    return rates_by(df.withColumn("month", month), "vault_id", "month")


def failure_rates_by_datacenter(df: DataFrame) -> DataFrame:
    """Rates per (datacenter, model); a NULL datacenter is a group of its own."""
    return rates_by(df, "datacenter", "model")


def failure_rates_by_capacity(df: DataFrame) -> DataFrame:
    """Rates per reported capacity across models, with the number of models."""
    agg = df.groupBy("capacity_bytes").agg(
        F.count_distinct("model").alias("models"), F.count(F.lit(1)).alias("drive_days"),
        F.count_if(_failed()).alias("failures"))
    return agg.where(F.col("failures") > 0).select(
        "capacity_bytes", "models", *rate_columns(F.col("drive_days"), F.col("failures")))


def afr_by_power_on_years(df: DataFrame) -> DataFrame:
    """Rates per drive age in whole years of power-on hours (SMART 9, 8766 h a year)."""
    aged = df.where(F.col("smart_9_raw") >= 0).withColumn(
        "age_years", F.expr("smart_9_raw div 8766"))
    return rates_by(aged, "age_years")


def counts_by_age(df: DataFrame) -> DataFrame:
    """drive_days and failures per (model, age_years), rows without sound power-on hours left out."""
    aged = df.where(F.col("smart_9_raw") >= 0).withColumn("age_years", F.expr("smart_9_raw div 8766"))
    return aged.groupBy("model", "age_years").agg(
        F.count(F.lit(1)).alias("drive_days"), F.count_if(_failed()).alias("failures"))


def age_adjusted_failures(df: DataFrame) -> DataFrame:
    """Each model's failures against those expected if its drives failed like the fleet's of the same age.

    A ratio above 1 means that the model fails more often than its age explains. It is
    NULL where no drive of the fleet failed at the model's ages.
    """
    counts = counts_by_age(df)
    fleet = counts.groupBy("age_years").agg((F.sum("failures") / F.sum("drive_days")).alias("daily_rate"))
    per_model = counts.join(fleet, "age_years").groupBy("model").agg(
        F.sum("drive_days").alias("drive_days"), F.sum("failures").alias("failures"),
        F.sum(F.col("drive_days") * F.col("daily_rate")).alias("expected_failures"))
    return per_model.withColumn("ratio", F.try_divide(F.col("failures").cast("double"), "expected_failures"))


def drive_age_at_failure_by_model(df: DataFrame) -> DataFrame:
    """Per model with a failure and drive age: its share of the model's failures and of the fleet's rows.

    Failures that lean towards young ages beside the fleet's age mix mean infant
    mortality, towards old ages wear-out. The windows see one row per model and age.
    """
    from pyspark.sql import Window

    counts = counts_by_age(df)
    fleet = counts.groupBy("age_years").agg(F.sum("drive_days").alias("rows"))
    fleet = fleet.select("age_years", (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("fleet_share"))
    all_failures = F.sum("failures").over(Window.partitionBy("model"))
    failed = counts.withColumn("all_failures", all_failures).where("all_failures > 0")
    return failed.join(fleet, "age_years").select(
        "model", "age_years", "drive_days", "failures",
        (F.col("failures") / F.col("all_failures")).alias("failure_share"), "fleet_share")


def afr_by_temperature(df: DataFrame) -> DataFrame:
    """Rates per (model, 5-degree band of SMART 194); the band is its lower bound."""
    banded = df.where(F.col("smart_194_raw").isNotNull()).withColumn(
        "band", F.col("smart_194_raw") - F.pmod("smart_194_raw", F.lit(5)))
    return rates_by(banded, "model", "band")


def failure_rate_window(df: DataFrame, days: int | None) -> DataFrame:
    """Per (model, date): rates over the trailing `days` calendar days, or since the start.

    Rows are first counted per (model, day), so each model's window holds at most one
    row per calendar day, not one per snapshot.
    """
    from pyspark.sql import Window

    daily = (df.where(is_iso_date("date"))
             .groupBy("model", "date")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(_failed()).alias("f"))
             .withColumn("day", F.unix_date(F.to_date("date"))))
    frame = Window.partitionBy("model").orderBy("day")
    frame = frame.rangeBetween(-(days - 1), 0) if days else frame.rangeBetween(Window.unboundedPreceding, 0)
    rolled = daily.select("model", "date", F.sum("n").over(frame).alias("drive_days"),
                          F.sum("f").over(frame).alias("failures"))
    return rolled.select("model", "date", *rate_columns(F.col("drive_days"), F.col("failures")))


def quarterly_failure_rates(df: DataFrame) -> DataFrame:
    """Per (quarter, model): drives on the fleet's last reported day of the quarter, drive days,
    failures and the annual failure rate, for models with a failure in the quarter.

    This is the usual quarterly reliability table of a fleet. Rows whose date is not
    a valid yyyy-MM-dd date are left out; quarters are written like '2024-Q1'.
    """
    rows = df.where(is_iso_date("date")).withColumn(
        "quarter", F.concat(F.substring("date", 1, 4), F.lit("-Q"), F.quarter(F.to_date("date")).cast("string")))
    counts = rows.groupBy("quarter", "model").agg(
        F.count(F.lit(1)).alias("drive_days"), F.count_if(_failed()).alias("failures"))
    last = rows.groupBy("quarter").agg(F.max("date").alias("date"))
    last_day = rows.select("quarter", "model", "date", "serial_number").join(
        last, ["quarter", "date"], "left_semi")
    drives = last_day.groupBy("quarter", "model").agg(F.count_distinct("serial_number").alias("drives"))
    return counts.where(F.col("failures") > 0).join(drives, ["quarter", "model"], "left").select(
        "quarter", "model", F.coalesce("drives", F.lit(0)).alias("drives"),
        *rate_columns(F.col("drive_days"), F.col("failures")))


def rolling_failure_rate(df: DataFrame, days: int = 30) -> DataFrame:
    """Trailing `days`-day annual failure rate per model for each day it has rows."""
    return failure_rate_window(df, days)


def cumulative_failure_rate(df: DataFrame) -> DataFrame:
    """Annual failure rate per model from its first stored day up to each day."""
    return failure_rate_window(df, None)


def smart_failure_lift(df: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """Rates of drive days with a nonzero versus zero error counter, per attribute.

    The attributes are unpivoted with `stack` so one scan and one aggregation serve all.
    """
    attrs = attributes or ["smart_5_raw", "smart_187_raw", "smart_188_raw",
                           "smart_197_raw", "smart_198_raw", "smart_199_raw"]
    pairs = ", ".join(f"'{a}', {a}" for a in attrs)
    long = df.selectExpr("failure", f"stack({len(attrs)}, {pairs}) AS (attribute, value)")
    long = long.where(F.col("value").isNotNull()).withColumn("nonzero", F.col("value") != 0)
    return rates_by(long, "attribute", "nonzero", keep_zero=True)


# The same results stated in DuckDB's SQL dialect over a `stored_stats` table, used by the
# tests to check the DataFrame operators above.
ISO_DATE_SQL = "(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)"
RATE_SQL = "(100.0::DOUBLE * count(*) FILTER (WHERE failure = 1)) / (count(*) / 365.0::DOUBLE)"

FAILURE_RATES_SQL = f"""
SELECT model, count(*) AS drive_days, count(*) FILTER (WHERE failure = 1) AS failures,
       {RATE_SQL} AS annual_failure_rate
FROM stored_stats GROUP BY model HAVING count(*) FILTER (WHERE failure = 1) > 0 ORDER BY model
"""

FAILURE_ROWS_SQL = "SELECT * FROM stored_stats WHERE failure = 1"

DRIVE_DAYS_SQL = "SELECT model, count(*) AS drive_days FROM stored_stats GROUP BY model"

FAILURES_SQL = "SELECT model, count(*) AS failures FROM stored_stats WHERE failure = 1 GROUP BY model"

JOIN_COUNTS_SQL = f"""
SELECT d.model, d.drive_days, f.failures
FROM ({DRIVE_DAYS_SQL}) d JOIN ({FAILURES_SQL}) f ON d.model = f.model
"""

MODEL_POSITIONS_SQL = """
SELECT model, count(*) AS drive_days, CAST(row_number() OVER (ORDER BY model) AS INTEGER) AS position
FROM stored_stats GROUP BY model ORDER BY position
"""

FAILURE_RATES_BY_MONTH_SQL = f"""
SELECT CASE WHEN {ISO_DATE_SQL} THEN substr(date, 1, 7) ELSE 'unknown' END AS month, model,
       count(*) AS drive_days, count(*) FILTER (WHERE failure = 1) AS failures, {RATE_SQL} AS annual_failure_rate
FROM stored_stats GROUP BY 1, 2 HAVING count(*) FILTER (WHERE failure = 1) > 0
"""

FAILURE_RATES_BY_DATACENTER_SQL = f"""
SELECT datacenter, model, count(*) AS drive_days, count(*) FILTER (WHERE failure = 1) AS failures,
       {RATE_SQL} AS annual_failure_rate
FROM stored_stats GROUP BY datacenter, model HAVING count(*) FILTER (WHERE failure = 1) > 0
"""

FAILURE_RATES_BY_CAPACITY_SQL = f"""
SELECT capacity_bytes, count(DISTINCT model) AS models, count(*) AS drive_days,
       count(*) FILTER (WHERE failure = 1) AS failures, {RATE_SQL} AS annual_failure_rate
FROM stored_stats GROUP BY capacity_bytes HAVING count(*) FILTER (WHERE failure = 1) > 0
"""

AFR_BY_POWER_ON_YEARS_SQL = f"""
SELECT CAST(floor(smart_9_raw / 8766) AS BIGINT) AS age_years, count(*) AS drive_days,
       count(*) FILTER (WHERE failure = 1) AS failures, {RATE_SQL} AS annual_failure_rate
FROM stored_stats WHERE smart_9_raw >= 0 GROUP BY 1 HAVING count(*) FILTER (WHERE failure = 1) > 0
"""

AFR_BY_TEMPERATURE_SQL = f"""
SELECT model, CAST(5 * floor(smart_194_raw / 5) AS BIGINT) AS band, count(*) AS drive_days,
       count(*) FILTER (WHERE failure = 1) AS failures, {RATE_SQL} AS annual_failure_rate
FROM stored_stats WHERE smart_194_raw IS NOT NULL GROUP BY 1, 2 HAVING count(*) FILTER (WHERE failure = 1) > 0
"""

_DAILY_SQL = f"""
SELECT model, date, CAST(strptime(date, '%Y-%m-%d') AS DATE) AS d, count(*) AS n,
       count(*) FILTER (WHERE failure = 1) AS f
FROM stored_stats WHERE {ISO_DATE_SQL} GROUP BY model, date
"""

ROLLING_FAILURE_RATE_SQL = f"""
WITH daily AS ({_DAILY_SQL}),
w AS (SELECT a.model, a.date, sum(b.n) AS drive_days, sum(b.f) AS failures
      FROM daily a JOIN daily b ON a.model = b.model AND b.d BETWEEN a.d - INTERVAL 29 DAY AND a.d
      GROUP BY a.model, a.date)
SELECT model, date, CAST(drive_days AS BIGINT) AS drive_days, CAST(failures AS BIGINT) AS failures,
       (100.0::DOUBLE * failures) / (drive_days / 365.0::DOUBLE) AS annual_failure_rate FROM w
"""

CUMULATIVE_FAILURE_RATE_SQL = f"""
WITH daily AS ({_DAILY_SQL}),
w AS (SELECT model, date, sum(n) OVER (PARTITION BY model ORDER BY d) AS drive_days,
             sum(f) OVER (PARTITION BY model ORDER BY d) AS failures FROM daily)
SELECT model, date, CAST(drive_days AS BIGINT) AS drive_days, CAST(failures AS BIGINT) AS failures,
       (100.0::DOUBLE * failures) / (drive_days / 365.0::DOUBLE) AS annual_failure_rate FROM w
"""

FAILURE_RATE_BY_VAULT_MONTH_SQL = f"""
SELECT vault_id, CASE WHEN {ISO_DATE_SQL} THEN substr(date, 1, 7) ELSE 'unknown' END AS month, count(*) AS drive_days,
       count(*) FILTER (WHERE failure = 1) AS failures, {RATE_SQL} AS annual_failure_rate
FROM stored_stats GROUP BY 1, 2 HAVING count(*) FILTER (WHERE failure = 1) > 0
"""

QUARTERLY_FAILURE_RATES_SQL = f"""
WITH v AS (SELECT *, substr(date, 1, 4) || '-Q' || CAST(quarter(CAST(date AS DATE)) AS VARCHAR) AS quarter
           FROM stored_stats WHERE {ISO_DATE_SQL}),
c AS (SELECT quarter, model, count(*) AS drive_days, count(*) FILTER (WHERE failure = 1) AS failures FROM v GROUP BY 1, 2),
l AS (SELECT quarter, max(date) AS last FROM v GROUP BY 1),
d AS (SELECT v.quarter, v.model, count(DISTINCT v.serial_number) AS drives
      FROM v JOIN l ON v.quarter = l.quarter AND v.date = l.last GROUP BY 1, 2)
SELECT c.quarter, c.model, coalesce(d.drives, 0) AS drives, c.drive_days, c.failures,
       (100.0::DOUBLE * c.failures) / (c.drive_days / 365.0::DOUBLE) AS annual_failure_rate
FROM c LEFT JOIN d USING (quarter, model) WHERE c.failures > 0
"""

SMART_FAILURE_LIFT_SQL = """
WITH long AS (
  SELECT failure, a.attribute, a.value FROM stored_stats,
  (VALUES ('smart_5_raw'), ('smart_187_raw'), ('smart_188_raw'), ('smart_197_raw'), ('smart_198_raw'),
          ('smart_199_raw')) AS a0(attribute),
  LATERAL (SELECT a0.attribute AS attribute,
                  CASE a0.attribute WHEN 'smart_5_raw' THEN smart_5_raw WHEN 'smart_187_raw' THEN smart_187_raw
                       WHEN 'smart_188_raw' THEN smart_188_raw WHEN 'smart_197_raw' THEN smart_197_raw
                       WHEN 'smart_198_raw' THEN smart_198_raw ELSE smart_199_raw END AS value) a)
SELECT attribute, value <> 0 AS nonzero, count(*) AS drive_days, count(*) FILTER (WHERE failure = 1) AS failures,
       (100.0::DOUBLE * count(*) FILTER (WHERE failure = 1)) / (count(*) / 365.0::DOUBLE) AS annual_failure_rate
FROM long WHERE value IS NOT NULL GROUP BY 1, 2
"""

_COUNTS_BY_AGE_SQL = """
SELECT model, smart_9_raw // 8766 AS age_years, count(*) AS drive_days, count(*) FILTER (WHERE failure = 1) AS failures
FROM stored_stats WHERE smart_9_raw >= 0 GROUP BY ALL
"""

AGE_ADJUSTED_FAILURES_SQL = f"""
WITH counts AS ({_COUNTS_BY_AGE_SQL}),
fleet AS (SELECT age_years, sum(failures) / sum(drive_days) AS daily_rate FROM counts GROUP BY age_years)
SELECT model, CAST(sum(drive_days) AS BIGINT) AS drive_days, CAST(sum(failures) AS BIGINT) AS failures,
       sum(drive_days * daily_rate) AS expected_failures,
       sum(failures) / nullif(sum(drive_days * daily_rate), 0) AS ratio
FROM counts JOIN fleet USING (age_years) GROUP BY model
"""

DRIVE_AGE_AT_FAILURE_BY_MODEL_SQL = f"""
WITH counts AS ({_COUNTS_BY_AGE_SQL})
SELECT model, age_years, drive_days, failures,
       failures / (SELECT sum(m.failures) FROM counts m WHERE m.model = c.model) AS failure_share,
       (SELECT sum(a.drive_days) FROM counts a WHERE a.age_years = c.age_years)
         / (SELECT sum(drive_days) FROM counts) AS fleet_share
FROM counts c WHERE model IN (SELECT model FROM counts WHERE failures > 0)
"""
