"""Load history and rates per vault, age and model family against their SQL statements."""

import math

import duckdb
import pytest

from drivefleet.operators import brands, families, history, rates
from drivefleet.plans import jobs


@pytest.mark.parametrize("job, table, sql", [
    (jobs.load_history, "load_reports", history.LOAD_HISTORY_SQL),
    (jobs.failure_rate_by_vault_month, "stored_stats", rates.FAILURE_RATE_BY_VAULT_MONTH_SQL),
    (jobs.age_adjusted_failures, "stored_stats", rates.AGE_ADJUSTED_FAILURES_SQL),
    (jobs.drive_age_at_failure_by_model, "stored_stats", rates.DRIVE_AGE_AT_FAILURE_BY_MODEL_SQL),
    (jobs.failure_rates_by_model_family, "stored_stats", families.FAILURE_RATES_BY_MODEL_FAMILY_SQL),
    (jobs.brand_comparison, "stored_stats", brands.BRAND_COMPARISON_SQL),
])
def test_matches_sql(spark, data_root, job, table, sql):
    tables = f"{data_root}/sf0.01"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables}/{table}.parquet')")
    found = job(spark, tables)
    want = con.execute(f"SELECT {', '.join(found.columns)} FROM ({sql})").fetchall()
    same = lambda v: round(v, 9) if isinstance(v, float) and math.isfinite(v) else v
    plain = lambda rows: sorted((tuple(str(same(v)) for v in r) for r in rows))
    assert plain(found.collect()) == plain(want)


def test_families_join_names_through_other_names(spark):
    drives = [("1", "D"), ("1", "C"), ("2", "C"), ("2", "B"), ("3", "B"), ("3", "A"), ("4", "E"), (None, "E"), (None, "A")]
    stats = spark.createDataFrame([(s, m, 1) for s, m in drives], "serial_number string, model string, failure int")
    rows = families.failure_rates_by_model_family(stats).orderBy("model").collect()
    assert [(r.model, r.models, r.drive_days) for r in rows] == [("A", ["A", "B", "C", "D"], 7), ("E", ["E"], 2)]


def test_brands_follow_renamed_models_and_need_no_common_age(spark):
    # Made-up drives: "X1" is renamed from "ACME X1"; only ACME and "plain" share an age.
    drives = [("1", "ACME X1", 10, 1), ("1", "X1", 20, 0), ("2", "X1", 30, 0), ("3", "plain", 40, 1), ("4", "plain", 50, 0),
              ("5", "ZED 9", 90000, 0), ("6", "NEW 1", None, 1)]
    stats = spark.createDataFrame(drives, "serial_number string, model string, smart_9_raw long, failure int")
    rows = {(r.brand, r.other_brand): r for r in brands.brand_comparison(stats).collect()}
    assert sorted(rows) == [("ACME", "ZED"), ("ACME", "unknown"), ("ZED", "unknown")]
    assert rows["ACME", "unknown"].rate_ratio == pytest.approx((1 * 2 / 5) / (1 * 3 / 5))
    assert rows["ACME", "ZED"].rate_ratio is None and rows["ZED", "unknown"].upper is None
