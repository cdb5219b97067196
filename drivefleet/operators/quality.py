"""Data-quality reports on snapshot lines, stored rows and delivered files.

They explain what the load rules will do (which lines conflict, which cells will be
NULL, which files will be rejected) without changing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from drivefleet.functions.cells import clean, is_iso_date, whole_number
from drivefleet.functions.csv_text import csv_header, normalize_header_name
from drivefleet.operators.prepare import clean_cells, coerce_types, drop_incomplete
from drivefleet.schema import KEY, REQUIRED, STORE_COLUMNS, STORE_TYPES


def conflicting_duplicates(rows: DataFrame, cells: list[str], order: str = "row_id") -> DataFrame:
    """Keys on two or more complete lines whose other cells differ (NULLs equal)."""
    others = [c for c in cells if c not in KEY]
    lines = drop_incomplete(clean_cells(rows.select(order, *cells), cells))
    # Lines per distinct variant first (grouping treats NULLs as equal), then per key;
    # both steps aggregate partially before their shuffle.
    per_variant = lines.groupBy(*KEY, *others).agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_first"))
    agg = per_variant.groupBy(*KEY).agg(
        F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("variants"), F.min("_first").alias("first_row_id"))
    return agg.where(F.col("variants") >= 2).select("date", "model", "serial_number", "lines", "variants",
                                                    "first_row_id")


def _to_whole(dtype: DataType):
    return lambda text: whole_number(text, dtype)


def bad_cell_report(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per integer column: non-NULL cleaned cells, those that would be stored as NULL, share.

    One global aggregation computes every count, then `stack` turns it into rows. Cells of
    one type are cleaned and converted as one array, which keeps the generated code small.
    """
    ints = [c for c in columns if c in STORE_TYPES and STORE_TYPES[c].simpleString() != "string"]
    by_type: dict = {}
    for c in ints:
        by_type.setdefault(STORE_TYPES[c], []).append(c)
    texts = rows.select(*[F.transform(F.array(*names), clean).alias(f"text{n}") for n, names in enumerate(by_type.values())])
    cells = texts.select("*", *[F.transform(f"text{n}", _to_whole(dtype)).alias(f"number{n}") for n, dtype in enumerate(by_type)])
    aggs = []
    for n, names in enumerate(by_type.values()):
        for at, c in enumerate(names):
            text, number = F.col(f"text{n}")[at], F.col(f"number{n}")[at]
            aggs += [F.count(text).alias(f"nn{ints.index(c)}"),
                     (F.count(text) - F.count(number)).alias(f"bad{ints.index(c)}")]
    one = cells.agg(*aggs)
    pairs = ", ".join(f"'{c}', nn{i}, bad{i}" for i, c in enumerate(ints))
    long = one.selectExpr(f"stack({len(ints)}, {pairs}) AS (column_name, non_null, bad)")
    share = F.when(F.col("non_null") > 0, F.col("bad").cast("double") / F.col("non_null").cast("double"))
    return long.select("column_name", "non_null", "bad", share.alias("bad_share"))


def model_name_variants(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Model texts whose trimmed, lower-cased form is shared with another exact text."""
    a = stored.groupBy("model").agg(F.count(F.lit(1)).alias("rows"))
    b = rows.select(clean("model").alias("model")).where(F.col("model").isNotNull()).groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"))
    texts = a.unionByName(b).groupBy("model").agg(F.sum("rows").alias("rows"))
    folded = texts.withColumn("folded", F.lower(F.regexp_replace("model", r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")))
    w = Window.partitionBy("folded")
    return folded.withColumn("_k", F.count(F.lit(1)).over(w)).where(F.col("_k") >= 2).select(
        "folded", "model", F.col("rows").cast("long").alias("rows"))


def _probable_day():
    d = F.col("date")
    ymd = F.when(d.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(d, "yyyy-M-d"))
    mdy = F.when(d.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(d, "M/d/yyyy"))
    return F.date_format(F.coalesce(ymd, mdy), "yyyy-MM-dd")


def date_format_issues(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Date texts that are not zero-padded yyyy-MM-dd dates, with counts and a probable day."""
    a = stored.select(F.lit("stored_stats").alias("source"), "date")
    b = rows.select(F.lit("snapshot_rows").alias("source"), clean("date").alias("date"))
    both = a.unionByName(b).where(F.col("date").isNotNull() & ~is_iso_date("date"))
    agg = both.groupBy("source", "date").agg(F.count(F.lit(1)).alias("rows"))
    return agg.select("source", "date", "rows", _probable_day().alias("iso_date"))


def validate_store(df: DataFrame) -> DataFrame:
    """Five checks over stored rows: violations per check and whether it passed."""
    per_key = df.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"))
    dup = per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_key"))
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | F.col(c).isNull()
    checks = df.agg(
        F.count_if(missing).alias("null_required"),
        F.count_if(F.col("failure").isNull() | ~F.col("failure").isin(0, 1)).alias("failure_domain"),
        F.count_if(~is_iso_date("date")).alias("date_format"),
        F.count_if(F.col("capacity_bytes") <= 0).alias("capacity_nonpositive"))
    one = checks.withColumn("duplicate_key", dup.scalar())
    long = one.selectExpr(
        "stack(5, 'duplicate_key', duplicate_key, 'null_required', null_required, 'failure_domain', "
        "failure_domain, 'date_format', date_format, 'capacity_nonpositive', capacity_nonpositive) "
        "AS (check, violations)")
    return long.select("check", F.col("violations").cast("long").alias("violations"),
                       (F.col("violations") == 0).alias("passed"))


def late_arrivals(rows: DataFrame, max_lag_days: int = 2) -> DataFrame:
    """Source files received more than `max_lag_days` days after their last valid date."""
    d = clean("date")
    valid = F.when(is_iso_date(d), d)
    agg = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.min(valid).alias("first_date"), F.max(valid).alias("last_date"),
        F.min(F.col("received_at").cast("timestamp")).alias("received_at"))
    lag = F.datediff(F.to_date("received_at"), F.to_date("last_date")).cast("int")
    return agg.where(F.col("last_date").isNotNull()).select(
        "source_file", "lines", "first_date", "last_date", "received_at", lag.alias("lag_days")).where(
        F.col("lag_days") > max_lag_days)


# -- files ----------------------------------------------------------------------------

def _headers(chosen: DataFrame) -> DataFrame:
    names = F.transform(csv_header("body"), normalize_header_name)
    return chosen.select("file_id", "load_order", names.alias("names")).where("names IS NOT NULL")


def header_layouts(chosen: DataFrame) -> DataFrame:
    """Distinct header layouts (names trimmed, lower-cased, in order), files using each,
    the first file in load order and the number of names."""
    heads = _headers(chosen).withColumn("layout", F.array_join("names", ","))
    return heads.groupBy("layout").agg(
        F.count(F.lit(1)).alias("files"), F.min_by("file_id", "load_order").alias("first_file_id"),
        F.first(F.size("names")).cast("int").alias("columns"))


def unknown_columns(chosen: DataFrame, known: list[str] | None = None) -> DataFrame:
    """Header names that are not store columns ('unknown') or occur twice ('repeated')."""
    known_arr = F.lit(list(known or STORE_COLUMNS))
    names = _headers(chosen).select("file_id", F.posexplode("names").alias("_p", "name"))
    per = names.groupBy("file_id", "name").agg(F.min("_p").alias("_first"), F.count(F.lit(1)).alias("_n"))
    reasons = F.filter(F.array(F.when(~F.array_contains(known_arr, F.col("name")), F.lit("unknown")),
                               F.when(F.col("_n") > 1, F.lit("repeated"))), lambda r: r.isNotNull())
    return per.select("file_id", "name", F.explode(reasons).alias("reason"),
                      (F.col("_first") + 1).cast("int").alias("position"))


def duplicate_deliveries(chosen: DataFrame) -> DataFrame:
    """Groups of files with byte-identical bodies: first file in load order, copies, ids.

    Bodies are grouped by SHA-256 digest and length rather than shuffled whole.
    """
    readable = chosen.where(F.col("body").isNotNull())
    digest = F.sha2(F.col("body"), 256)
    agg = readable.groupBy(digest.alias("_h"), F.length("body").alias("_len")).agg(
        F.min_by("file_id", "load_order").alias("first_file_id"), F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("file_id")).alias("file_ids"))
    return agg.where(F.col("copies") >= 2).select("first_file_id", "copies", "file_ids")


def ignored_corrections(rows: DataFrame, stored: DataFrame, cells: list[str], order: str = "row_id") -> DataFrame:
    """Delivered values that differ from the stored row with the same key, which stays as it is.

    One row per complete line and differing column. A delivered NULL corrects nothing; a
    stored NULL differs from any value. Integers are compared as numbers.
    """
    lines = drop_incomplete(clean_cells(rows.select(order, *cells), cells))
    delivered = coerce_types(lines, cells, bad_cells=None)
    others = [c for c in cells if c not in KEY]
    both = delivered.join(stored.select(*KEY, F.struct(*others).alias("stored")), KEY)
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"stored.{c}").cast("string").alias("stored_value"),
                                F.col(c).cast("string").alias("delivered_value")) for c in others])
    differs = lambda v: v["delivered_value"].isNotNull() & ~v["delivered_value"].eqNullSafe(v["stored_value"])
    return both.select(order, *KEY, F.inline(F.filter(values, differs)))


# The same results stated in DuckDB's SQL dialect, for the tests.
_ISO = "(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)"


def _clean_rows_sql() -> str:
    from drivefleet.operators.prepare import CLEAN_CELLS_SQL

    return CLEAN_CELLS_SQL


def _clean_sql(col: str) -> str:
    from drivefleet.operators.prepare import clean_sql

    return clean_sql(col)


_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


CONFLICTING_DUPLICATES_SQL = f"""
WITH c AS ({_clean_rows_sql()})
SELECT date, model, serial_number, count(*) AS lines,
       count(DISTINCT row(capacity_bytes, failure, datacenter, cluster_id, vault_id, pod_id, pod_slot_num,
             is_legacy_format, smart_1_raw, smart_1_normalized, smart_5_raw, smart_5_normalized, smart_9_raw,
             smart_12_raw, smart_187_raw, smart_188_raw, smart_193_raw, smart_194_raw, smart_197_raw, smart_198_raw,
             smart_199_raw, smart_241_raw, smart_242_raw)) AS variants,
       min(row_id) AS first_row_id
FROM c WHERE date IS NOT NULL AND serial_number IS NOT NULL AND model IS NOT NULL
  AND capacity_bytes IS NOT NULL AND failure IS NOT NULL
GROUP BY date, model, serial_number HAVING variants >= 2
"""

LATE_ARRIVALS_SQL = f"""
WITH c AS (SELECT source_file, received_at, {_clean_sql("date")} AS date FROM snapshot_rows),
v AS (SELECT source_file, received_at, CASE WHEN {_ISO} THEN date END AS vd FROM c),
agg AS (SELECT source_file, count(*) AS lines, min(vd) AS first_date, max(vd) AS last_date,
               min(received_at) AS received_at FROM v GROUP BY source_file)
SELECT source_file, lines, first_date, last_date, received_at,
       CAST(date_diff('day', CAST(last_date AS DATE), CAST(received_at AS DATE)) AS INTEGER) AS lag_days
FROM agg WHERE last_date IS NOT NULL
  AND date_diff('day', CAST(last_date AS DATE), CAST(received_at AS DATE)) > 2
"""

VALIDATE_STORE_SQL = f"""
SELECT "check", violations, violations = 0 AS passed FROM (
SELECT 'duplicate_key' AS "check", (SELECT count(*) - count(DISTINCT (date, model, serial_number)) FROM stored_stats)
       AS violations
UNION ALL SELECT 'null_required', count(*) FILTER (WHERE date IS NULL OR serial_number IS NULL OR model IS NULL
       OR capacity_bytes IS NULL OR failure IS NULL) FROM stored_stats
UNION ALL SELECT 'failure_domain', count(*) FILTER (WHERE failure IS NULL OR failure NOT IN (0, 1)) FROM stored_stats
UNION ALL SELECT 'date_format', count(*) FILTER (WHERE NOT coalesce({_ISO}, false)) FROM stored_stats
UNION ALL SELECT 'capacity_nonpositive', count(*) FILTER (WHERE capacity_bytes <= 0) FROM stored_stats) c
"""

MODEL_NAME_VARIANTS_SQL = f"""
WITH t AS (SELECT model FROM stored_stats UNION ALL
           SELECT {_clean_sql("model")} AS model FROM snapshot_rows),
c AS (SELECT model, count(*) AS rows FROM t WHERE model IS NOT NULL GROUP BY model),
f AS (SELECT lower(regexp_replace(model, '^{_WS}+|{_WS}+$', '', 'g')) AS folded, model, rows FROM c)
SELECT folded, model, rows FROM f WHERE folded IN (SELECT folded FROM f GROUP BY folded HAVING count(*) >= 2)
"""

DATE_FORMAT_ISSUES_SQL = f"""
WITH t AS (SELECT 'stored_stats' AS source, date FROM stored_stats UNION ALL
           SELECT 'snapshot_rows', {_clean_sql("date")} FROM snapshot_rows),
bad AS (SELECT source, date, count(*) AS rows FROM t WHERE date IS NOT NULL AND NOT {_ISO} GROUP BY 1, 2)
SELECT source, date, rows,
       strftime(coalesce(
         CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
              THEN try_strptime(date, '%Y-%m-%d') END,
         CASE WHEN regexp_full_match(date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
              THEN try_strptime(date, '%m/%d/%Y') END), '%Y-%m-%d') AS iso_date
FROM bad
"""
