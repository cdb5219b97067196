"""Failure risk scores learned from SMART history with Spark ML.

Each drive day is labelled by whether the drive reports a failure within the
following `horizon_days` days (the failure day included). A logistic regression on
log-scaled error counters, age and temperature is trained on days whose horizon is
fully observed, with failures weighted up to balance the classes, and then scores
every working drive on the latest day. Training and scoring are distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivefleet.functions.cells import is_iso_date

DRIVE = ["model", "serial_number"]
COUNTERS = ["smart_5_raw", "smart_187_raw", "smart_188_raw", "smart_197_raw", "smart_198_raw", "smart_199_raw"]


def risk_features(df: DataFrame) -> DataFrame:
    """Drive days with valid dates, `day`, numeric features and the drive's first failure day."""
    rows = df.where(is_iso_date("date")).withColumn("day", F.unix_date(F.to_date("date")))
    cols = [F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(f"f_{c}")
            for c in COUNTERS]
    cols += [
        (F.coalesce(F.col("smart_9_raw").cast("double"), F.lit(0.0)) / F.lit(8766.0)).alias("f_age_years"),
        F.col("smart_9_raw").isNull().cast("double").alias("f_age_missing"),
        F.coalesce(F.col("smart_194_raw").cast("double"), F.lit(0.0)).alias("f_temperature"),
        F.log1p(F.greatest(F.coalesce(F.col("smart_12_raw").cast("double"), F.lit(0.0)), F.lit(0.0)))
        .alias("f_power_cycles"),
    ]
    # First failure day per drive, joined back (an aggregation, not a window over
    # each drive's rows, so a drive with many repeated rows does not fill one task).
    fail_day = rows.where(F.col("failure") == 1).groupBy(*DRIVE).agg(F.min("day").alias("fail_day"))
    return rows.select(*DRIVE, "date", "day", "failure", *cols).join(fail_day, DRIVE, "left")


def feature_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("f_")]


def label_days(feat: DataFrame, horizon_days: int) -> DataFrame:
    """Add `label`: 1.0 when the drive fails within `horizon_days` days of the row."""
    ahead = F.col("fail_day") - F.col("day")
    return feat.withColumn("label", F.when((ahead >= 0) & (ahead < horizon_days), 1.0).otherwise(0.0))


def train_risk_model(train: DataFrame, features: list[str]):
    """Fit a class-weighted logistic regression on labelled drive days."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    counts = train.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("p")).first()
    n, p = counts["n"], counts["p"] or 0.0
    pos_weight = (n - p) / p if p else 1.0
    weighted = train.withColumn("w", F.when(F.col("label") == 1.0, F.lit(pos_weight)).otherwise(F.lit(1.0)))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="w", maxIter=50, regParam=0.01),
    ])
    return pipeline.fit(weighted)


def failure_risk_scores(df: DataFrame, horizon_days: int = 30, train_days: int | None = None) -> DataFrame:
    """Risk of failing within `horizon_days`, for every working drive on the latest day.

    The model trains on every labelled day, or on the `train_days` days before the
    last fully observed day when given, which bounds the work on a long history.

    Columns: model, serial_number, date, risk_score (probability from the model),
    sorted from the most to the least at risk.
    """
    from pyspark.ml.functions import vector_to_array

    feat = risk_features(df)
    features = feature_names(feat)
    last_day = feat.agg(F.max("day")).scalar()
    labelled = label_days(feat, horizon_days)
    train = labelled.where(F.col("day") <= last_day - horizon_days)
    if train_days is not None:
        train = train.where(F.col("day") > last_day - horizon_days - train_days)
    model = train_risk_model(train, features)
    today = feat.where((F.col("day") == last_day) & (F.col("failure") == 0)).dropDuplicates(DRIVE)
    scored = model.transform(today)
    prob = vector_to_array("probability")[1]
    out = scored.select(*DRIVE, "date", prob.alias("risk_score"))
    return out.orderBy(F.col("risk_score").desc(), *DRIVE)


def failure_forecast_backtest(df: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Score drives as of `horizon_days` before the latest day, beside what then happened.

    One row per drive working on that day. The model sees only rows up to that day: it
    learns from the days whose outcome was known by then. While no failure was known yet,
    the score is the share of error counters above zero.

    Columns: model, serial_number, score (0 to 1), failed (a failure was reported later).
    """
    from pyspark.ml.functions import vector_to_array

    rows = df.where(is_iso_date("date")).withColumn("_day", F.unix_date(F.to_date("date")))
    cut = (rows.agg(F.max("_day")).first()[0] or 0) - horizon_days
    feat = risk_features(rows.where(F.col("_day") <= cut).drop("_day"))
    working = feat.where(F.col("failure") == 0)
    known = label_days(working, horizon_days + 1).where(F.col("day") <= cut - horizon_days)
    today = working.where(F.col("day") == cut).dropDuplicates(DRIVE)
    if known.where("label = 1").take(1) and known.where("label = 0").take(1):
        scored = train_risk_model(known, feature_names(feat)).transform(today)
        score = vector_to_array("probability")[1]
    else:
        scored = today
        score = sum(((F.col(f"f_{c}") > 0).cast("double") for c in COUNTERS), F.lit(0.0)) / len(COUNTERS)
    later = rows.where((F.col("_day") > cut) & (F.col("failure") == 1)).select(*DRIVE, F.lit(True).alias("failed")).distinct()
    return scored.select(*DRIVE, score.alias("score")).join(later, DRIVE, "left").select(
        *DRIVE, "score", F.coalesce("failed", F.lit(False)).alias("failed"))
