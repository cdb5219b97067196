"""Failure factors against a plain fit, and forecasts that must not see the future."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from drivefleet.functions.cells import is_iso_date
from drivefleet.operators.factors import failure_factors
from drivefleet.operators.risk import failure_forecast_backtest
from drivefleet.plans import jobs

SCHEMA = "smart_9_raw long, smart_194_raw long, capacity_bytes long, failure int"


def test_factors_satisfy_the_likelihood_equations(spark):
    draw = np.random.default_rng(5)
    rows = [(int(draw.integers(0, 60000)), int(draw.integers(20, 45)), int(draw.integers(1, 5)) * 4 * 10**12) for _ in range(3000)]
    x = np.array([(1, h / 8766, t, c / 1e12) for h, t, c in rows])
    failed = draw.random(len(rows)) < 1 / (1 + np.exp(-(x @ [-6, 0.3, 0.1, -0.05])))
    odd = [(None, 30, 4, 1), (-1, 30, 4, 1), (5, None, 4, 1), (5, 30, 0, 1)]
    data = [(*r, int(f)) for r, f in zip(rows, failed)] + odd
    found = {r.factor: r for r in failure_factors(spark.createDataFrame(data, SCHEMA)).collect()}
    b = np.array([found[f].coefficient for f in ("intercept", "power_on_years", "temperature", "capacity_tb")])
    p = 1 / (1 + np.exp(-(x @ b)))
    assert np.abs(x.T @ (failed - p)).max() < 1e-4
    errors = np.sqrt(np.diag(np.linalg.inv((x * (p * (1 - p))[:, None]).T @ x)))
    assert [found[f].std_error for f in found] == pytest.approx(errors, rel=1e-5)
    assert found["temperature"].odds_ratio == pytest.approx(np.exp(b[2]))


@pytest.mark.parametrize("data", [
    [],
    [(h, t, c, 0) for h in (1, 9000) for t in (20, 30) for c in (1, 2)],
    [(h, t, 7, h % 2) for h in (1, 9000, 9001) for t in (20, 30)],
    [(h, t, c, int(t > 30)) for h in (1, 9000) for t in (20, 30, 40) for c in (10**12, 2 * 10**12)],
    [(h, t, c, int(t > 30 or (t == 30 and h == 1))) for h in (1, 9000) for t in (20, 30, 40) for c in (10**12, 2 * 10**12)],
], ids=["empty", "no failure", "one capacity", "told apart", "nearly told apart"])
def test_no_factors_without_a_single_best_fit(spark, data):
    assert failure_factors(spark.createDataFrame(data, SCHEMA)).collect() == []


def test_forecast_ignores_later_rows_and_ranks_failing_drives_higher(spark, data_root):
    stats = jobs.stored(spark, f"{data_root}/sf0.1")
    last = stats.where(is_iso_date("date")).agg(F.max("date")).first()[0]
    later = F.col("date") > F.date_format(F.date_sub(F.lit(last), 14), "yyyy-MM-dd")
    changed = stats.withColumns({"smart_5_raw": F.when(later, 999).otherwise(F.col("smart_5_raw")),
                                 "failure": F.when(later, 0).otherwise(F.col("failure"))})
    found = failure_forecast_backtest(stats).toPandas().set_index(["model", "serial_number"]).sort_index()
    blind = failure_forecast_backtest(changed).toPandas().set_index(["model", "serial_number"]).sort_index()
    assert found.index.is_unique and found.score.between(0, 1).all() and not blind.failed.any()
    assert np.allclose(found.score, blind.score, atol=1e-9)
    hit, miss = found.score[found.failed].values[:, None], found.score[~found.failed].values
    assert (hit > miss).mean() + (hit == miss).mean() / 2 > 0.65


def test_forecast_without_known_failures_counts_warnings(spark):
    columns = [*(f"smart_{n}_raw" for n in (5, 187, 188, 197, 198, 199, 9, 12, 194))]
    rows = [(d, "M", s, 0, *[v] * 9) for d in ("2024-01-01", "2024-01-15") for s, v in (("a", 0), ("b", 3), ("c", None))]
    stats = spark.createDataFrame(rows, "date string, model string, serial_number string, failure int, " + ", ".join(f"{c} long" for c in columns))
    scores = {r.serial_number: r.score for r in failure_forecast_backtest(stats).collect()}
    assert scores == {"a": 0.0, "b": 1.0, "c": 0.0}
    assert failure_forecast_backtest(stats.where("false")).count() == 0
