"""Column expressions shared by the operators; all run inside Spark's JVM."""

from drivefleet.functions.cells import (
    annual_failure_rate,
    clean,
    day_number,
    is_iso_date,
    month_of,
    whole_number,
)
from drivefleet.functions.csv_text import csv_fields, csv_records, normalize_header_name

__all__ = [
    "annual_failure_rate",
    "clean",
    "csv_fields",
    "csv_records",
    "day_number",
    "is_iso_date",
    "month_of",
    "normalize_header_name",
    "whole_number",
]
