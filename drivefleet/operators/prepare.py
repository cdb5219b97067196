"""Row preparation: clean, drop incomplete rows, keep the first row per key, convert.

These are the insert-or-ignore rules of the store, as DataFrame operators over rows
of text cells:

* every cell is trimmed of Unicode white space and an empty cell becomes NULL;
* a row lacking any required value is skipped before it can claim a key;
* per key (date, model, serial_number), compared as exact text, the first row in
  load order wins whole, even if a later one is fuller or reports a failure;
* a key the store already holds is skipped, and stored rows never change;
* integer cells accept loose spellings of whole numbers, anything else is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivefleet.functions.cells import clean, month_of, whole_number
from drivefleet.schema import KEY, MONTH, REQUIRED, STORE_TYPES


def clean_cells(df: DataFrame, cells: list[str]) -> DataFrame:
    """Trim each of `cells` at both ends and turn empty values into NULL, in one select."""
    targets = set(cells)
    return df.select(*[clean(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def complete(df: DataFrame) -> Column:
    """True where all required values are present."""
    cond = F.lit(True)
    for c in REQUIRED:
        cond = cond & (F.col(c).isNotNull() if c in df.columns else F.lit(False))
    return cond


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows whose cleaned date, serial_number, model, capacity_bytes and failure are all present.

    Values are not checked here: 'n/a' or a negative capacity still count as present.
    A frame without one of the required columns has no complete row.
    """
    return df.where(complete(df))


def dedup_first(df: DataFrame, order: list[str]) -> DataFrame:
    """The first row per key in the order of the `order` columns, taken whole.

    One aggregation over (date, model, serial_number) keeps the least
    struct(order..., payload...). Partial aggregation runs before the shuffle, so a
    key delivered many times sends at most one row per input partition.
    """
    payload = [c for c in df.columns if c not in KEY and c not in order]
    winner = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_w")
    picked = df.groupBy(*KEY).agg(winner)
    return picked.select(*[F.col(f"_w.{c}").alias(c) for c in order], *KEY,
                         *[F.col(f"_w.{c}").alias(c) for c in payload])


def new_rows(batch: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Batch rows whose key is not stored yet, comparing all three parts as exact text."""
    return batch.join(stored_keys.select(*KEY), KEY, "left_anti")


def _converter(dtype: T.DataType):
    return lambda text: whole_number(text, dtype)


def coerce_types(df: DataFrame, cells: list[str], bad_cells: str | None = "bad_cells") -> DataFrame:
    """Convert the integer columns among `cells` to their store types.

    An unconvertible non-NULL cell becomes NULL and the row stays; `bad_cells` counts
    such cells per row. Cells of one type are converted as one array, so the plan states
    the conversion once per type, not once for each of hundreds of columns.
    """
    places, texts, numbers = {}, [], []
    by_type: dict = {}
    for c in cells:
        if not isinstance(STORE_TYPES[c], T.StringType):
            by_type.setdefault(STORE_TYPES[c], []).append(c)
    for i, (dtype, names) in enumerate(by_type.items()):
        texts.append(F.array(*names).alias(f"_text_{i}"))
        numbers.append(F.transform(f"_text_{i}", _converter(dtype)).alias(f"_int_{i}"))
        places.update({c: F.col(f"_int_{i}")[at] for at, c in enumerate(names)})
    converted = df.select("*", *texts).select("*", *numbers)
    out = [places[c].alias(c) if c in places else F.col(c) for c in df.columns]
    if bad_cells:
        bad = F.lit(0)
        for i in range(len(by_type)):
            bad = bad + F.size(F.array_compact(f"_text_{i}")) - F.size(F.array_compact(f"_int_{i}"))
        out.append(bad.cast("int").alias(bad_cells))
    return converted.select(*out)


def to_store_rows(df: DataFrame, store_columns: list[str]) -> DataFrame:
    """Typed rows padded to `store_columns` (absent columns NULL) plus the month."""
    cols = []
    for c in store_columns:
        cols.append(F.col(c).cast(STORE_TYPES[c]).alias(c) if c in df.columns
                    else F.lit(None).cast(STORE_TYPES[c]).alias(c))
    return df.select(*cols, month_of("date").alias(MONTH))


def prepare_rows(df: DataFrame, cells: list[str], order: list[str]) -> DataFrame:
    """Clean, drop incomplete rows and keep the first row per key (still text)."""
    return dedup_first(drop_incomplete(clean_cells(df, cells)), order)


# The same results stated in DuckDB's SQL dialect over a `snapshot_rows` table (and
# `stored_stats` for new rows), for the tests. White space is the Unicode
# White_Space property, spelled out for DuckDB's regular expressions.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def clean_sql(col: str) -> str:
    """DuckDB expression trimming Unicode white space; empty becomes NULL."""
    return f"nullif(regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g'), '')"


_CELLS = ["date", "serial_number", "model", "capacity_bytes", "failure", "datacenter", "cluster_id", "vault_id",
          "pod_id", "pod_slot_num", "is_legacy_format", "smart_1_raw", "smart_1_normalized", "smart_5_raw",
          "smart_5_normalized", "smart_9_raw", "smart_12_raw", "smart_187_raw", "smart_188_raw", "smart_193_raw",
          "smart_194_raw", "smart_197_raw", "smart_198_raw", "smart_199_raw", "smart_241_raw", "smart_242_raw"]

CLEAN_CELLS_SQL = "SELECT row_id, " + ", ".join(f"{clean_sql(c)} AS {c}" for c in _CELLS) + " FROM snapshot_rows"

DROP_INCOMPLETE_SQL = f"""
SELECT row_id, date, serial_number, model, capacity_bytes, failure FROM ({CLEAN_CELLS_SQL}) c
WHERE date IS NOT NULL AND serial_number IS NOT NULL AND model IS NOT NULL
  AND capacity_bytes IS NOT NULL AND failure IS NOT NULL
"""

DEDUP_FIRST_SQL = f"""
SELECT min(row_id) AS row_id, date, serial_number, model FROM ({DROP_INCOMPLETE_SQL}) c
GROUP BY date, model, serial_number
"""

NEW_ROWS_SQL = f"""
SELECT b.* FROM ({DEDUP_FIRST_SQL}) b ANTI JOIN stored_stats s USING (date, model, serial_number)
"""
