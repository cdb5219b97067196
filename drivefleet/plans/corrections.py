"""Bring values that later deliveries correct into the store, and log what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivefleet.functions.cells import month_of
from drivefleet.operators.prepare import clean_cells, coerce_types, drop_incomplete
from drivefleet.plans.session import materialize
from drivefleet.plans.store import SnapshotStore
from drivefleet.schema import KEY, MONTH


def apply_corrections(rows: DataFrame, store: SnapshotStore, cells: list[str], order: str = "row_id") -> DataFrame:
    """Set stored values to those that complete lines of text `cells` deliver for the same key.

    Per column the line with the greatest `order` among those with a value wins, so a
    missing or unconvertible cell never erases anything. Keys that are not stored are not
    added. Only months with a changed row are rewritten, and the same lines applied again
    change nothing.

    Returns the changes: the key, column_name, old_value, new_value and the line's `order`.
    """
    store.compact([])  # a rewrite that stopped midway comes first
    store.ensure_columns(cells)
    others = [c for c in cells if c not in KEY]
    lines = drop_incomplete(clean_cells(rows.select(order, *cells), cells))
    delivered = coerce_types(lines, cells, bad_cells=None)
    last = [F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(order).alias("line"), F.col(c).alias("value")))).alias(c) for c in others]
    latest = delivered.groupBy(*KEY).agg(*last).select(*KEY, month_of("date").alias(MONTH), F.struct(*others).alias("latest"))
    both = store.read().join(latest, [*KEY, MONTH])
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("old_value"),
                                F.col(f"latest.{c}.value").cast("string").alias("new_value"),
                                F.col(f"latest.{c}.line").alias(order)) for c in others])
    differs = lambda v: v["new_value"].isNotNull() & ~v["new_value"].eqNullSafe(v["old_value"])
    corrected = [F.coalesce(f"latest.{c}.value", c).alias(c) if c in others else F.col(c) for c in [*store.columns, MONTH]]
    changed = both.select(*corrected, F.filter(values, differs).alias("changes")).where(F.size("changes") > 0)
    changed = materialize(changed, "corrections")
    changes = changed.select(*KEY, F.inline("changes"))
    if changed.take(1):
        store.correct(changed.drop("changes"), changes)
    return changes
