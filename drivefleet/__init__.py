"""Drive-reliability analytics on Spark.

Loads daily drive-health (SMART) snapshots from CSV files and ZIP archives whose
headers change over time into a month-partitioned Parquet store, keeping the first
row per (date, model, serial_number), and computes drive days, failure counts and
annual failure rates per drive model, plus fleet, lifetime and data-quality reports.
"""

from drivefleet.schema import KEY, REQUIRED, STORE_COLUMNS

__all__ = ["KEY", "REQUIRED", "STORE_COLUMNS"]
