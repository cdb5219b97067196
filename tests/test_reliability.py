"""Survival, Weibull fits, Poisson intervals and risk scores against brute-force versions."""

import math
import random

import numpy as np

from drivefleet.operators import lifetimes, reliability, risk
from drivefleet.operators.reliability import gamma_quantile, weibull_mle

SCHEMA = ("date string, serial_number string, model string, capacity_bytes long, failure smallint, "
          "smart_5_raw long, smart_187_raw long, smart_197_raw long, smart_198_raw long, smart_9_raw long, "
          "smart_194_raw long, smart_12_raw long, smart_188_raw long, smart_199_raw long")


def fleet(spark, n_drives=40, days=40, seed=7):
    """A made-up fleet for the test: drives start on different days, some fail."""
    rng = random.Random(seed)
    rows = []
    truth = []
    for i in range(n_drives):
        start = rng.randrange(0, 10)
        life = rng.randrange(3, days)
        fails = rng.random() < 0.4 and start + life < days
        end = start + life if fails else days - 1 - rng.randrange(0, 3)
        for d in range(start, end + 1):
            date = f"2024-{1 + d // 28:02d}-{1 + d % 28:02d}"
            err = (d - start) if fails and end - d < 5 else 0
            rows.append((date, f"S{i}", "M" if i % 2 else "N", 4000, 1 if (fails and d == end) else 0,
                         err, 0, err, 0, 1000 + d * 24, 30 + i % 7, 3, 0, 0))
        truth.append(("M" if i % 2 else "N", f"S{i}", start, end, fails))
    return spark.createDataFrame(rows, SCHEMA), truth


def day_of(date):
    m, d = int(date[5:7]), int(date[8:10])
    return (m - 1) * 28 + d - 1


def test_survival_matches_brute_force(spark):
    df, _ = fleet(spark)
    rows = lifetimes.drive_lifetimes(df).collect()
    times = {}
    import datetime as dt
    for r in rows:
        end = r.first_failure_date or r.last_date
        t = (dt.date.fromisoformat(end) - dt.date.fromisoformat(r.first_date)).days + 1
        times.setdefault(r.model, []).append((t, r.failed))
    want = []
    for model, ts in times.items():
        s = 1.0
        for t in sorted({t for t, e in ts if e}):
            at_risk = sum(1 for x, _ in ts if x >= t)
            ev = sum(1 for x, e in ts if x == t and e)
            s *= 1 - ev / at_risk
            want.append((model, t, at_risk, ev, s))
    got = [(r.model, r.t, r.at_risk, r.events, r.survival) for r in lifetimes.survival_curve(df).collect()]
    assert sorted(got, key=lambda x: (x[0], x[1])) == sorted(want, key=lambda x: (x[0], x[1]))


def test_weibull_mle_maximises_likelihood():
    rng = np.random.default_rng(3)
    t = np.arange(1, 60)
    n = rng.integers(1, 20, size=t.size).astype(float)
    e = np.minimum(n, rng.integers(0, 3, size=t.size)).astype(float)
    k, lam = weibull_mle(t, n, e)

    def loglik(k, lam):
        return float((e * (math.log(k) - k * math.log(lam) + (k - 1) * np.log(t))).sum() - (n * (t / lam) ** k).sum())

    best = loglik(k, lam)
    for dk in (0.99, 1.01):
        for dl in (0.99, 1.01):
            assert loglik(k * dk, lam * dl) <= best + 1e-9


def test_weibull_fit_per_model(spark):
    df, _ = fleet(spark, n_drives=60)
    got = {r.model: r for r in reliability.weibull_fit(df).collect()}
    assert got and all(r.shape > 0 and r.scale > 0 and r.events >= 2 for r in got.values())


def test_gamma_quantiles_match_known_chi_square_values():
    # chi-square quantiles with 2 degrees of freedom have the closed form -2 ln(1 - p)
    for p in (0.025, 0.5, 0.975):
        assert abs(2 * gamma_quantile(p, 1.0) - (-2 * math.log(1 - p))) < 1e-9
    # a published value: the 0.975 quantile of chi-square with 10 degrees of freedom
    assert abs(2 * gamma_quantile(0.975, 5.0) - 20.483177350807) < 1e-6


def test_confidence_interval_brackets_rate(spark):
    df, _ = fleet(spark, n_drives=60)
    for r in reliability.failure_rate_confidence(df).collect():
        assert r.lower <= r.annual_failure_rate <= r.upper


def test_risk_scores_rank_failing_drives_higher_on_held_out_drives(spark):
    df, truth = fleet(spark, n_drives=120, days=56, seed=11)
    feat = risk.risk_features(df)
    names = risk.feature_names(feat)
    labelled = risk.label_days(feat, 7)
    held_out = labelled.where("abs(hash(serial_number)) % 4 = 0")
    train = labelled.where("abs(hash(serial_number)) % 4 <> 0")
    model = risk.train_risk_model(train, names)
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = model.transform(held_out)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.7
