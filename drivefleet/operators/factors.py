"""What makes drives fail: age, temperature and capacity, each with the others held equal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivefleet.plans.session import materialize

FACTORS = ["power_on_years", "temperature", "capacity_tb"]
SCHEMA = "factor string, coefficient double, std_error double, odds_ratio double"


def failure_factors(df: DataFrame, max_steps: int = 60) -> DataFrame:
    """Effect of each factor on the log odds that a drive day reports a failure.

    A logistic regression without penalty, fitted by Newton's method: every step is one
    aggregation over the distinct values of the three factors. Rows lacking a factor, or
    with negative hours or no capacity, are left out.

    There are no rows where no single finite best fit exists: without failures, with a
    factor that never varies or follows from the others, or with factors that tell all
    failures apart, since the steps then never become small.
    """
    spark = df.sparkSession
    usable = df.where("smart_9_raw >= 0 AND smart_194_raw IS NOT NULL AND capacity_bytes > 0")
    counts = usable.groupBy("smart_9_raw", "smart_194_raw", "capacity_bytes").agg(
        F.count(F.lit(1)).cast("double").alias("days"), F.count_if(F.col("failure") == 1).cast("double").alias("failures"))
    counts = materialize(counts.select((F.col("smart_9_raw") / 8766).alias("power_on_years"),
                                       F.col("smart_194_raw").cast("double").alias("temperature"),
                                       (F.col("capacity_bytes") / 1e12).alias("capacity_tb"), "days", "failures"), "factors")
    fit = _fit(counts, max_steps)
    return spark.createDataFrame([] if fit is None else fit, SCHEMA)


def _fit(counts: DataFrame, max_steps: int) -> list[tuple] | None:
    total = counts.agg(F.sum("days"), F.sum("failures"), *[F.sum(F.col(c) * F.col("days")) for c in FACTORS]).first()
    days, failures = total[0] or 0.0, total[1] or 0.0
    if not 0 < failures < days:
        return None
    mean = np.array(total[2:]) / days
    squares = counts.agg(*[F.sum((F.col(c) - float(m)) ** 2 * F.col("days")) for c, m in zip(FACTORS, mean)]).first()
    scale = np.sqrt(np.array(squares) / days)
    if (scale <= 1e-12 * np.maximum(1.0, np.abs(mean))).any():
        return None
    scaled = counts.select("days", "failures", F.lit(1.0).alias("x0"),
                           *[((F.col(c) - float(m)) / float(s)).alias(f"x{i}") for i, (c, m, s) in enumerate(zip(FACTORS, mean, scale), 1)])
    weights = np.array([np.log(failures / (days - failures)), 0.0, 0.0, 0.0])
    fit, gradient, curvature = _likelihood(scaled, weights)
    for _ in range(max_steps):
        if np.linalg.cond(curvature) > 1e12:
            return None
        step = np.linalg.solve(curvature, gradient)
        if np.abs(step).max() < 1e-8:
            return _report(weights, np.linalg.inv(curvature), mean, scale)
        for _ in range(30):
            better = _likelihood(scaled, weights + step)
            if better[0] >= fit - 1e-12 * abs(fit):
                break
            step = step / 2
        weights = weights + step
        fit, gradient, curvature = better
    return None


def _likelihood(scaled: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood at `weights`, its gradient and its negated second derivatives."""
    x = [F.col(f"x{i}") for i in range(len(weights))]
    odds = sum((c * float(w) for c, w in zip(x, weights)), F.lit(0.0))
    rows = scaled.withColumn("odds", odds).withColumn("p", 1 / (1 + F.exp(-F.col("odds"))))
    softplus = F.greatest("odds", F.lit(0.0)) + F.log1p(F.exp(-F.abs("odds")))
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
    spread = F.col("days") * F.col("p") * (1 - F.col("p"))
    sums = rows.agg(F.sum(F.col("failures") * F.col("odds") - F.col("days") * softplus),
                    *[F.sum((F.col("failures") - F.col("days") * F.col("p")) * c) for c in x],
                    *[F.sum(spread * x[i] * x[j]) for i, j in pairs]).first()
    curvature = np.zeros((len(x), len(x)))
    for (i, j), value in zip(pairs, sums[1 + len(x):]):
        curvature[i, j] = curvature[j, i] = value
    return sums[0], np.array(sums[1:1 + len(x)]), curvature


def _report(weights: np.ndarray, covariance: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> list[tuple]:
    """Weights and errors of the scaled factors, in the factors' own units."""
    units = np.diag(np.concatenate([[1.0], 1 / scale]))
    units[0, 1:] = -mean / scale
    own = units @ weights
    errors = np.sqrt(np.diag(units @ covariance @ units.T))
    return [(name, float(b), float(e), float(np.exp(b))) for name, b, e in zip(["intercept", *FACTORS], own, errors)]
