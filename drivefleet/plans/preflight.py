"""Look at a file tree before a load writes anything."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivefleet.plans.session import materialize
from drivefleet.schema import STORE_COLUMNS
from drivefleet.sources.file_tree import choose_files
from drivefleet.sources.scan import LOADED, check_files, parse_lines


def load_preflight(files: DataFrame, roots: list[str]) -> DataFrame:
    """One row per root asked for: is it there, and would a strict load take its files?

    `files` counts those a load would read, `rejected` those it would reject for any
    reason, `unknown_column_files` those whose header names a column the store lacks. A
    root that isn't found has its row too, with zero counts.
    """
    chosen = choose_files(files, roots).where("chosen").select("root", "body")
    checked = check_files(materialize(parse_lines(chosen), "preflight-lines"), "root")
    unknown = F.exists("names", lambda name: ~F.array_contains(F.lit(STORE_COLUMNS), name))
    counts = checked.groupBy("root").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("status") != LOADED).alias("rejected"),
        F.count_if(unknown).alias("unknown_column_files"))
    there = files.select("root", F.lit(True).alias("found")).distinct()
    asked = files.sparkSession.createDataFrame([(root,) for root in dict.fromkeys(roots)], "root string")
    report = asked.join(there, "root", "left").join(counts, "root", "left").na.fill(False, ["found"]).na.fill(0)
    return report.select("root", "found", "files", "rejected", "unknown_column_files",
                         (F.col("found") & (F.col("unknown_column_files") == 0)).alias("can_load"))


def require_loadable(preflight: DataFrame) -> None:
    """Raise a ValueError that names the roots which cannot load, if there are any."""
    bad = preflight.where("NOT can_load").select("root", "found").orderBy("root").collect()
    if bad:
        raise ValueError("cannot load " + ", ".join(
            f"{r.root} ({'unknown columns' if r.found else 'not found'})" for r in bad))
