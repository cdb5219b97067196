"""Ready-to-run jobs over a folder of fleet tables, one function per report or load.

Every job takes a SparkSession and the folder holding the fleet's Parquet tables:

* `stored_stats`: typed snapshots already in the store (one row per key);
* `snapshot_rows`: tokenised lines of newer daily files, cells as text;
* `snapshot_files`: raw files and archive entries as a load finds them.

Jobs that write (loads, merges, exports) put their store in a fresh folder under
the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivefleet.functions.cells import month_of
from drivefleet.operators import brands, factors, families, fleet, history, lifetimes, prepare, quality, rates, reliability
from drivefleet.plans.corrections import apply_corrections as correct_store
from drivefleet.plans.load import load_file_tree, merge_rows, repartition_files
from drivefleet.plans.preflight import load_preflight as preflight
from drivefleet.plans.session import materialize, unique_name, work_location
from drivefleet.plans.store import SnapshotStore, write_clustered as write_clustered_files
from drivefleet.schema import FLEET_COLUMNS, FLEET_INTEGER_COLUMNS, FLEET_SMART, KEY, MONTH, REQUIRED
from drivefleet.sources.file_tree import choose_files, discover_files as discover
from drivefleet.sources.scan import LOADED, check_files, parse_lines, scan_fields, with_cells


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(spark, tables_dir):
    return table(spark, tables_dir, "stored_stats")


def spread(df: DataFrame) -> DataFrame:
    """Give text-heavy input at least one partition per core.

    A small table may be a single Parquet split, which would leave all per-cell text
    work to one task; a large table already has many splits and is left alone.
    """
    from drivefleet.plans.session import default_parallelism, partition_count

    want = default_parallelism(df.sparkSession)
    have = partition_count(df)
    return df if have is None or have >= want else df.repartition(want)


def snapshot_rows(spark, tables_dir):
    return spread(table(spark, tables_dir, "snapshot_rows"))


def snapshot_files(spark, tables_dir):
    return table(spark, tables_dir, "snapshot_files")


STORE_VIEW_COLUMNS = FLEET_COLUMNS + [MONTH]


# -- rates over the store ----------------------------------------------------------

def failure_rates(spark, tables_dir):
    return rates.failure_rates(stored(spark, tables_dir))


def failure_rows(spark, tables_dir):
    return rates.failure_rows(stored(spark, tables_dir))


def drive_days(spark, tables_dir):
    return rates.drive_days(stored(spark, tables_dir))


def failures(spark, tables_dir):
    return rates.failures(stored(spark, tables_dir))


def join_counts(spark, tables_dir):
    df = stored(spark, tables_dir)
    return rates.join_counts(rates.drive_days(df), rates.failures(df))


def order_by_model(spark, tables_dir):
    return rates.model_positions(stored(spark, tables_dir))


def failure_rates_by_month(spark, tables_dir):
    return rates.failure_rates_by_month(stored(spark, tables_dir))


def failure_rate_by_vault_month(spark, tables_dir):
    return rates.failure_rate_by_vault_month(stored(spark, tables_dir))


def load_history(spark, tables_dir):
    return history.load_history(spark.read.parquet(f"{tables_dir}/load_reports.parquet"))


def failure_rates_by_datacenter(spark, tables_dir):
    return rates.failure_rates_by_datacenter(stored(spark, tables_dir))


def failure_rates_by_capacity(spark, tables_dir):
    return rates.failure_rates_by_capacity(stored(spark, tables_dir))


def afr_by_power_on_years(spark, tables_dir):
    return rates.afr_by_power_on_years(stored(spark, tables_dir))


def age_adjusted_failures(spark, tables_dir):
    return rates.age_adjusted_failures(stored(spark, tables_dir))


def drive_age_at_failure_by_model(spark, tables_dir):
    return rates.drive_age_at_failure_by_model(stored(spark, tables_dir))


def failure_rates_by_model_family(spark, tables_dir):
    return families.failure_rates_by_model_family(stored(spark, tables_dir))


def afr_by_temperature(spark, tables_dir):
    return rates.afr_by_temperature(stored(spark, tables_dir))


def quarterly_failure_rates(spark, tables_dir):
    return rates.quarterly_failure_rates(stored(spark, tables_dir))


def rolling_failure_rate(spark, tables_dir):
    return rates.rolling_failure_rate(stored(spark, tables_dir), 30)


def cumulative_failure_rate(spark, tables_dir):
    return rates.cumulative_failure_rate(stored(spark, tables_dir))


def smart_failure_lift(spark, tables_dir):
    return rates.smart_failure_lift(stored(spark, tables_dir))


def failure_rate_confidence(spark, tables_dir):
    return reliability.failure_rate_confidence(stored(spark, tables_dir))


def weibull_fit(spark, tables_dir):
    return reliability.weibull_fit(stored(spark, tables_dir))


# -- fleet ------------------------------------------------------------------------

def daily_failure_counts(spark, tables_dir):
    return fleet.daily_failure_counts(stored(spark, tables_dir))


def fleet_size_daily(spark, tables_dir):
    return fleet.fleet_size_daily(stored(spark, tables_dir))


def fleet_capacity_daily(spark, tables_dir):
    return fleet.fleet_capacity_daily(stored(spark, tables_dir))


def fleet_rollup(spark, tables_dir):
    return fleet.fleet_rollup(stored(spark, tables_dir))


def top_models_by_drive_days(spark, tables_dir):
    return fleet.top_models_by_drive_days(stored(spark, tables_dir), 10)


def models_without_failures(spark, tables_dir):
    return fleet.models_without_failures(stored(spark, tables_dir))


def drive_counts(spark, tables_dir):
    return fleet.drive_counts(stored(spark, tables_dir))


def distinct_drives_approx(spark, tables_dir):
    return fleet.distinct_drives_approx(stored(spark, tables_dir))


def temperature_quantiles(spark, tables_dir):
    return fleet.temperature_quantiles(stored(spark, tables_dir))


def power_on_hours_at_failure(spark, tables_dir):
    return fleet.power_on_hours_at_failure(stored(spark, tables_dir))


def smart_attribute_stats(spark, tables_dir):
    return fleet.smart_attribute_stats(stored(spark, tables_dir), FLEET_SMART)


# -- drive histories --------------------------------------------------------------

def drive_lifetimes(spark, tables_dir):
    return lifetimes.drive_lifetimes(stored(spark, tables_dir))


def survival_curve(spark, tables_dir):
    return lifetimes.survival_curve(stored(spark, tables_dir))


def missing_days(spark, tables_dir):
    return lifetimes.missing_days(stored(spark, tables_dir))


def serial_model_conflicts(spark, tables_dir):
    return lifetimes.serial_model_conflicts(stored(spark, tables_dir))


def capacity_anomalies(spark, tables_dir):
    return lifetimes.capacity_anomalies(stored(spark, tables_dir))


def drive_moves(spark, tables_dir):
    return lifetimes.drive_moves(stored(spark, tables_dir))


def silent_drives(spark, tables_dir):
    return lifetimes.silent_drives(stored(spark, tables_dir))


def smart_before_failure(spark, tables_dir):
    return lifetimes.smart_before_failure(stored(spark, tables_dir))


def smart_warning_drives(spark, tables_dir):
    return lifetimes.smart_warning_drives(stored(spark, tables_dir))


# -- quality ----------------------------------------------------------------------

def validate_store(spark, tables_dir):
    return quality.validate_store(stored(spark, tables_dir))


def conflicting_duplicates(spark, tables_dir):
    return quality.conflicting_duplicates(snapshot_rows(spark, tables_dir), FLEET_COLUMNS)


def bad_cell_report(spark, tables_dir):
    return quality.bad_cell_report(snapshot_rows(spark, tables_dir), FLEET_INTEGER_COLUMNS)


def model_name_variants(spark, tables_dir):
    return quality.model_name_variants(stored(spark, tables_dir), snapshot_rows(spark, tables_dir))


def date_format_issues(spark, tables_dir):
    return quality.date_format_issues(stored(spark, tables_dir), snapshot_rows(spark, tables_dir))


def late_arrivals(spark, tables_dir):
    return quality.late_arrivals(snapshot_rows(spark, tables_dir), 2)


def ignored_corrections(spark, tables_dir):
    return quality.ignored_corrections(snapshot_rows(spark, tables_dir), stored(spark, tables_dir), FLEET_COLUMNS)


# -- row preparation ---------------------------------------------------------------

def clean_cells(spark, tables_dir):
    rows = snapshot_rows(spark, tables_dir).select("row_id", *FLEET_COLUMNS)
    return prepare.clean_cells(rows, FLEET_COLUMNS)


def drop_incomplete(spark, tables_dir):
    rows = snapshot_rows(spark, tables_dir).select("row_id", "date", "serial_number", "model", "capacity_bytes",
                                                   "failure")
    return prepare.drop_incomplete(prepare.clean_cells(rows, rows.columns[1:]))


def coerce_types(spark, tables_dir):
    ints = FLEET_INTEGER_COLUMNS
    rows = snapshot_rows(spark, tables_dir).select("row_id", *ints)
    return prepare.coerce_types(prepare.clean_cells(rows, ints), ints)


def _first_lines(spark, tables_dir):
    rows = snapshot_rows(spark, tables_dir).select("row_id", *FLEET_COLUMNS)
    return prepare.prepare_rows(rows, FLEET_COLUMNS, ["row_id"])


def _first_keys(spark, tables_dir):
    """The winning row_id per key; only the required cells are read."""
    rows = snapshot_rows(spark, tables_dir).select("row_id", *REQUIRED)
    return prepare.prepare_rows(rows, REQUIRED, ["row_id"]).select("row_id", "date", "serial_number", "model")


def dedup_first(spark, tables_dir):
    return _first_keys(spark, tables_dir)


def new_rows(spark, tables_dir):
    fresh = prepare.new_rows(_first_keys(spark, tables_dir), stored(spark, tables_dir))
    return fresh.select("row_id", "date", "serial_number", "model")


# -- files ------------------------------------------------------------------------

def _chosen(spark, tables_dir):
    return repartition_files(choose_files(snapshot_files(spark, tables_dir)).where("chosen"))


def discover_files(spark, tables_dir):
    return discover(snapshot_files(spark, tables_dir))


def scan_csv(spark, tables_dir):
    loose = _chosen(spark, tables_dir).where(F.col("member").isNull())
    return scan_fields(loose)


def scan_zip(spark, tables_dir):
    entries = _chosen(spark, tables_dir).where(F.col("member").isNotNull())
    return scan_fields(entries)


def _loaded_lines(spark, tables_dir):
    """Written lines of all files, and the files that load."""
    lines = materialize(parse_lines(_chosen(spark, tables_dir).select("file_id", "body")), "lines")
    return lines.where("line_no > 0"), check_files(lines).where(F.col("status") == LOADED)


def reject_bad_files(spark, tables_dir):
    lines, loaded = _loaded_lines(spark, tables_dir)
    return lines.join(loaded, "file_row", "left_semi").select("file_id", "line_no")


def align_schema(spark, tables_dir):
    lines, loaded = _loaded_lines(spark, tables_dir)
    return with_cells(lines.select("file_row", "file_id", "line_no", "fields"), loaded, FLEET_COLUMNS).drop("file_row")


def header_layouts(spark, tables_dir):
    return quality.header_layouts(_chosen(spark, tables_dir))


def unknown_columns(spark, tables_dir):
    return quality.unknown_columns(_chosen(spark, tables_dir))


def duplicate_deliveries(spark, tables_dir):
    return quality.duplicate_deliveries(_chosen(spark, tables_dir))


def load_preflight(spark, tables_dir):
    """Check every landing folder in the file tables, and one that no file has landed in."""
    files = snapshot_files(spark, tables_dir).unionByName(table(spark, tables_dir, "wide_files"))
    roots = sorted(r.root for r in files.select("root").distinct().collect())
    return preflight(repartition_files(files), [*roots, "/landing/absent/daily"])


def new_store(spark, name):
    """An empty store in a new database and folder."""
    return SnapshotStore(spark, unique_name(name), work_location(spark, name)).create()


def _load(spark, tables_dir, name):
    store = new_store(spark, name)
    result = load_file_tree(snapshot_files(spark, tables_dir), store)
    store.register_views()
    return store, result


def append_load(spark, tables_dir):
    store, _ = _load(spark, tables_dir, "append_load")
    return store.read().select(*STORE_VIEW_COLUMNS)


def load_report(spark, tables_dir):
    _, result = _load(spark, tables_dir, "load_report")
    return result.report


def rates_from_files(spark, tables_dir):
    store, _ = _load(spark, tables_dir, "rates_from_files")
    return rates.failure_rates(store.read())


def seeded_store(spark, tables_dir, name):
    """A new store holding the rows of stored_stats."""
    store = new_store(spark, name)
    seed = stored(spark, tables_dir)
    store.append(with_month(seed))
    return store


def with_month(df):
    """Stored rows with their partition column."""
    return df.select(*df.columns, month_of("date").alias(MONTH))


def rebuild_load(spark, tables_dir):
    store = seeded_store(spark, tables_dir, "rebuild_load")
    store.register_views()
    store.drop_views()
    load_file_tree(snapshot_files(spark, tables_dir), store, replace=True)
    store.register_views()
    return store.read().select(*STORE_VIEW_COLUMNS)


def merge_rows_into_store(spark, tables_dir):
    store = seeded_store(spark, tables_dir, "merge_rows")
    rows = snapshot_rows(spark, tables_dir).select("row_id", *FLEET_COLUMNS)
    appended = merge_rows(rows, store, FLEET_COLUMNS)
    return appended.select(*STORE_VIEW_COLUMNS)


def deliveries(rows, count):
    """Cut rows into `count` parts in row_id order.

    Rows of one part lie together in a few pieces of the table, so each part is dealt out
    anew; else few tasks would do all the work on its cells.
    """
    cuts = rows.approxQuantile("row_id", [n / count for n in range(1, count)], 0.01)
    part = sum(((F.col("row_id") > cut).cast("int") for cut in cuts), F.lit(0))
    return [rows.where(part == n).repartition("row_id") for n in range(count)]


def compact_store(spark, tables_dir):
    """A store fed by four appends, read back after its crowded months were compacted."""
    store = seeded_store(spark, tables_dir, "compact_store")
    rows = snapshot_rows(spark, tables_dir).select("row_id", *FLEET_COLUMNS)
    for delivery in deliveries(rows, 4):
        merge_rows(delivery, store, FLEET_COLUMNS)
    store.compact()
    return store.read().select(*STORE_VIEW_COLUMNS)


def apply_corrections(spark, tables_dir):
    """The store after the values of later lines were brought in, with the changes per row."""
    store = seeded_store(spark, tables_dir, "apply_corrections")
    rows = snapshot_rows(spark, tables_dir).select("row_id", *FLEET_COLUMNS)
    changes = correct_store(rows, store, FLEET_COLUMNS).groupBy(*KEY).agg(F.count(F.lit(1)).cast("int").alias("corrected"))
    return store.read().join(changes, KEY, "left").select(*FLEET_COLUMNS, F.coalesce("corrected", F.lit(0)).alias("corrected"))


def register_views(spark, tables_dir):
    store = seeded_store(spark, tables_dir, "register_views")
    store.register_views()
    rows = snapshot_rows(spark, tables_dir).select("row_id", *FLEET_COLUMNS)
    merge_rows(rows, store, FLEET_COLUMNS)
    return store.view("failure_rates")


def write_clustered(spark, tables_dir):
    path = work_location(spark, "write_clustered") + "/drive_stats"
    seed = stored(spark, tables_dir)
    write_clustered_files(with_month(seed), path)
    return spark.read.parquet(path).select(*STORE_VIEW_COLUMNS)


def adhoc_sql(spark, tables_dir):
    """The store and its views queried in SQL: failure rate beside mean temperature."""
    store = seeded_store(spark, tables_dir, "adhoc_sql")
    store.register_views()
    return spark.sql(
        f"SELECT r.model, r.drive_days, r.failures, r.annual_failure_rate, t.mean_temperature "
        f"FROM {store.database}.failure_rates r JOIN "
        f"(SELECT model, avg(smart_194_raw) AS mean_temperature FROM {store.table} GROUP BY model) t "
        f"ON r.model = t.model ORDER BY r.model")


def export_rows_to_database(spark, tables_dir, url: str | None = None):
    """Deliver a merge batch to a relational table holding stored_stats; return its content.

    Without a URL the job uses an embedded Derby database inside this process, which
    only works where the executors share the driver's JVM (local mode).
    """
    from drivefleet.plans.export import export_new_rows, read_table, seed_table

    target = "DRIVE_STATS"
    url = url or f"jdbc:derby:memory:{unique_name('fleet')};create=true"
    seed_table(stored(spark, tables_dir).select(*FLEET_COLUMNS), url, target)
    rows = snapshot_rows(spark, tables_dir).select("row_id", *FLEET_COLUMNS)
    batch = prepare.coerce_types(prepare.prepare_rows(rows, FLEET_COLUMNS, ["row_id"]), FLEET_COLUMNS,
                                 bad_cells=None)
    export_new_rows(batch.select(*FLEET_COLUMNS), url, target)
    return read_table(spark, url, target, FLEET_COLUMNS)


def failure_risk_scores(spark, tables_dir):
    from drivefleet.operators.risk import failure_risk_scores as score

    return score(stored(spark, tables_dir))


def failure_forecast_backtest(spark, tables_dir):
    from drivefleet.operators.risk import failure_forecast_backtest as backtest

    return backtest(stored(spark, tables_dir))


def brand_comparison(spark, tables_dir):
    return brands.brand_comparison(stored(spark, tables_dir))


def failure_factors(spark, tables_dir):
    return factors.failure_factors(stored(spark, tables_dir))
