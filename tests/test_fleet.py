"""Approximate reports stay within their error bounds on the fleet tables."""

import os

import pytest
from pyspark.sql import functions as F

from drivefleet.plans import jobs


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_distinct_drives_within_two_percent(spark, data_root, size):
    tables = os.path.join(data_root, size)
    exact = {r.model: r.d for r in jobs.stored(spark, tables).groupBy("model")
             .agg(F.count_distinct("serial_number").alias("d")).collect()}
    for r in jobs.distinct_drives_approx(spark, tables).collect():
        assert abs(r.drives - exact[r.model]) <= max(2, 0.02 * exact[r.model])


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_temperature_quantiles_are_values_at_about_the_right_rank(spark, data_root, size):
    tables = os.path.join(data_root, size)
    values = {}
    for r in jobs.stored(spark, tables).where("smart_194_raw IS NOT NULL").select("model", "smart_194_raw").collect():
        values.setdefault(r.model, []).append(r.smart_194_raw)
    for r in jobs.temperature_quantiles(spark, tables).collect():
        xs = sorted(values[r.model])
        n = len(xs)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            import math

            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
