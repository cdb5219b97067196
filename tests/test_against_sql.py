"""Each query with an SQL statement of its result gives the same rows as DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from drivefleet.operators import fleet, lifetimes, prepare, quality, rates
from drivefleet.plans import jobs

CASES = {
    "failure_rates": (jobs.failure_rates, rates.FAILURE_RATES_SQL),
    "failure_rows": (jobs.failure_rows, rates.FAILURE_ROWS_SQL),
    "drive_days": (jobs.drive_days, rates.DRIVE_DAYS_SQL),
    "failures": (jobs.failures, rates.FAILURES_SQL),
    "join_counts": (jobs.join_counts, rates.JOIN_COUNTS_SQL),
    "order_by_model": (jobs.order_by_model, rates.MODEL_POSITIONS_SQL),
    "failure_rates_by_month": (jobs.failure_rates_by_month, rates.FAILURE_RATES_BY_MONTH_SQL),
    "failure_rates_by_datacenter": (jobs.failure_rates_by_datacenter, rates.FAILURE_RATES_BY_DATACENTER_SQL),
    "failure_rates_by_capacity": (jobs.failure_rates_by_capacity, rates.FAILURE_RATES_BY_CAPACITY_SQL),
    "afr_by_power_on_years": (jobs.afr_by_power_on_years, rates.AFR_BY_POWER_ON_YEARS_SQL),
    "afr_by_temperature": (jobs.afr_by_temperature, rates.AFR_BY_TEMPERATURE_SQL),
    "rolling_failure_rate": (jobs.rolling_failure_rate, rates.ROLLING_FAILURE_RATE_SQL),
    "quarterly_failure_rates": (jobs.quarterly_failure_rates, rates.QUARTERLY_FAILURE_RATES_SQL),
    "cumulative_failure_rate": (jobs.cumulative_failure_rate, rates.CUMULATIVE_FAILURE_RATE_SQL),
    "smart_failure_lift": (jobs.smart_failure_lift, rates.SMART_FAILURE_LIFT_SQL),
    "daily_failure_counts": (jobs.daily_failure_counts, fleet.DAILY_FAILURE_COUNTS_SQL),
    "fleet_size_daily": (jobs.fleet_size_daily, fleet.FLEET_SIZE_DAILY_SQL),
    "fleet_capacity_daily": (jobs.fleet_capacity_daily, fleet.FLEET_CAPACITY_DAILY_SQL),
    "fleet_rollup": (jobs.fleet_rollup, fleet.FLEET_ROLLUP_SQL),
    "top_models_by_drive_days": (jobs.top_models_by_drive_days, fleet.TOP_MODELS_BY_DRIVE_DAYS_SQL),
    "models_without_failures": (jobs.models_without_failures, fleet.MODELS_WITHOUT_FAILURES_SQL),
    "drive_counts": (jobs.drive_counts, fleet.DRIVE_COUNTS_SQL),
    "power_on_hours_at_failure": (jobs.power_on_hours_at_failure, fleet.POWER_ON_HOURS_AT_FAILURE_SQL),
    "drive_lifetimes": (jobs.drive_lifetimes, lifetimes.DRIVE_LIFETIMES_SQL),
    "missing_days": (jobs.missing_days, lifetimes.MISSING_DAYS_SQL),
    "serial_model_conflicts": (jobs.serial_model_conflicts, lifetimes.SERIAL_MODEL_CONFLICTS_SQL),
    "capacity_anomalies": (jobs.capacity_anomalies, lifetimes.CAPACITY_ANOMALIES_SQL),
    "silent_drives": (jobs.silent_drives, lifetimes.SILENT_DRIVES_SQL),
    "validate_store": (jobs.validate_store, quality.VALIDATE_STORE_SQL),
    "conflicting_duplicates": (jobs.conflicting_duplicates, quality.CONFLICTING_DUPLICATES_SQL),
    "late_arrivals": (jobs.late_arrivals, quality.LATE_ARRIVALS_SQL),
    "clean_cells": (jobs.clean_cells, prepare.CLEAN_CELLS_SQL),
    "drop_incomplete": (jobs.drop_incomplete, prepare.DROP_INCOMPLETE_SQL),
    "dedup_first": (jobs.dedup_first, prepare.DEDUP_FIRST_SQL),
    "new_rows": (jobs.new_rows, prepare.NEW_ROWS_SQL),
    "smart_attribute_stats": (jobs.smart_attribute_stats, fleet.SMART_ATTRIBUTE_STATS_SQL),
    "drive_moves": (jobs.drive_moves, lifetimes.DRIVE_MOVES_SQL),
    "smart_before_failure": (jobs.smart_before_failure, lifetimes.SMART_BEFORE_FAILURE_SQL),
    "smart_warning_drives": (jobs.smart_warning_drives, lifetimes.SMART_WARNING_DRIVES_SQL),
    "model_name_variants": (jobs.model_name_variants, quality.MODEL_NAME_VARIANTS_SQL),
    "date_format_issues": (jobs.date_format_issues, quality.DATE_FORMAT_ISSUES_SQL),
}

TABLES = ["stored_stats", "snapshot_rows", "snapshot_files", "events"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, name, size):
    tables_dir = os.path.join(data_root, size)
    job, sql = CASES[name]
    got = job(spark, tables_dir)
    want = duck(tables_dir, sql)
    if want:
        assert len(got.columns) == len(want[0])
    assert _rows(got.collect()) == _rows(want)
