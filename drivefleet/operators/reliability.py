"""Statistical reliability models: Poisson confidence intervals and Weibull fits.

Both run on data already reduced by Spark: one row per model for the intervals, and
one row per (model, time in service) for the fits, so the numeric helpers see at
most one value per day of history for a model, however many drives it has.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivefleet.operators.lifetimes import time_counts
from drivefleet.operators.rates import failure_rates
from drivefleet.plans.session import ship_package


def _gamma_p(a: float, x: float) -> float:
    """Regularised lower incomplete gamma P(a, x) (series or continued fraction)."""
    if x <= 0:
        return 0.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        term = 1.0 / a
        total = term
        ap = a
        while abs(term) >= abs(total) * 1e-16:
            ap += 1.0
            term *= x / ap
            total += term
        return min(1.0, total * math.exp(-x + a * math.log(x) - gln))
    # Continued fraction for Q(a, x) (modified Lentz).
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in count(1):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 5e-16:
            break
    return max(0.0, 1.0 - math.exp(-x + a * math.log(x) - gln) * h)


def gamma_quantile(p: float, shape: float) -> float:
    """The p-quantile of a Gamma(shape, 1) distribution, by bisection on P(shape, x)."""
    if shape <= 0:
        return 0.0
    lo, hi = 0.0, max(1.0, shape)
    while _gamma_p(shape, hi) < p:
        hi *= 2.0
    while hi - lo > 1e-15 * max(1.0, hi):
        mid = 0.5 * (lo + hi)
        if _gamma_p(shape, mid) < p:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


@F.pandas_udf(T.DoubleType())
def _gamma_quantile_udf(p: pd.Series, shape: pd.Series) -> pd.Series:
    return pd.Series([gamma_quantile(float(a), float(b)) for a, b in zip(p, shape)])


def failure_rate_confidence(df: DataFrame, level: float = 0.95) -> DataFrame:
    """Annual failure rate per model with an exact Poisson confidence interval.

    With f failures over y = drive_days / 365 drive years the bounds are
    100 * chi2(alpha/2, 2f) / 2 / y and 100 * chi2(1 - alpha/2, 2f + 2) / 2 / y; half a
    chi-square quantile with 2k degrees of freedom is a Gamma(k, 1) quantile.
    """
    ship_package(df.sparkSession)
    alpha = 1.0 - level
    rates = failure_rates(df)
    years = F.col("drive_days").cast("double") / F.lit(365.0)
    f = F.col("failures").cast("double")
    lower = F.lit(100.0) * _gamma_quantile_udf(F.lit(alpha / 2), f) / years
    upper = F.lit(100.0) * _gamma_quantile_udf(F.lit(1 - alpha / 2), f + 1) / years
    return rates.select("model", "drive_days", "failures", "annual_failure_rate",
                        lower.alias("lower"), upper.alias("upper")).orderBy("model")


def weibull_mle(t: np.ndarray, n: np.ndarray, e: np.ndarray) -> tuple[float, float]:
    """Right-censored Weibull MLE from distinct times `t` with drive counts `n` and
    failure counts `e`. The scale is profiled out, leaving one equation in the shape k:
    r/k + sum(e ln t) - r * sum(n t^k ln t) / sum(n t^k) = 0, decreasing in k. Some failure
    must come before the greatest time, else the likelihood grows with k for ever."""
    r = float(e.sum())
    lt = np.log(t.astype(float))
    s_e = float((e * lt).sum())
    top = lt.max()

    def g(k: float) -> float:
        w = n * np.exp(k * (lt - top))
        return r / k + s_e - r * float((w * lt).sum()) / float(w.sum())

    lo, hi = 1e-6, 1.0
    while g(hi) > 0:
        hi *= 2.0
    while hi / lo - 1.0 >= 1e-13:
        mid = math.sqrt(lo * hi)
        if g(mid) > 0:
            lo = mid
        else:
            hi = mid
    k = math.sqrt(lo * hi)
    w = n * np.exp(k * (lt - top))
    lam = math.exp(top + math.log(float(w.sum()) / r) / k)
    return k, lam


def _fit_model(pdf: pd.DataFrame) -> pd.DataFrame:
    t = pdf["t"].to_numpy()
    n = pdf["n"].to_numpy().astype(float)
    e = pdf["e"].to_numpy().astype(float)
    k, lam = weibull_mle(t, n, e)
    return pd.DataFrame({"model": [pdf["model"].iloc[0]], "drives": [int(n.sum())], "events": [int(e.sum())],
                         "shape": [k], "scale": [lam]})


def weibull_fit(df: DataFrame) -> DataFrame:
    """Weibull shape and scale (days) per model with at least 2 failures and 2 distinct times.

    A model whose failures all come at its greatest time has no best fit, and no row.

    Drives are first reduced to counts per (model, time in service), so each model's
    fit reads at most one row per day of the observed span.
    """
    ship_package(df.sparkSession)
    counts = time_counts(df)
    eligible = counts.groupBy("model").agg(F.sum("e").alias("_r"), F.count(F.lit(1)).alias("_times"),
                                            F.min(F.when(F.col("e") > 0, F.col("t"))).alias("_first"), F.max("t").alias("_last")).where(
        (F.col("_r") >= 2) & (F.col("_times") >= 2) & (F.col("_first") < F.col("_last"))).select("model")
    data = counts.join(eligible, "model", "left_semi")
    return data.groupBy("model").applyInPandas(
        _fit_model, "model string, drives long, events long, shape double, scale double")
