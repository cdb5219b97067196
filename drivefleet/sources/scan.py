"""Parse file texts into lines and check whole files.

A text is split into records and at once turned into one row per record, so no row ever
holds a parsed file. What the whole-file checks need is a flag or a count per line; adding
those up per file gives the file's status, one small row each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivefleet.functions.cells import clean
from drivefleet.functions.csv_text import csv_fields, csv_header, csv_records, normalize_header_name
from drivefleet.schema import REQUIRED, STORE_COLUMNS

# Status of a file in a load, in the order the checks apply.
UNREADABLE, BAD_HEADER, MALFORMED, NO_ROWS, LOADED = "unreadable", "bad_header", "malformed", "no_rows", "loaded"


def cell(fields: Column, position: Column) -> Column:
    """The field at a 1-based header position; NULL at position 0 or past the end of a short line."""
    return F.get(fields, position - 1)


def with_file_facts(files: DataFrame, *facts: Column) -> DataFrame:
    """Add columns computed once per file row, however many lines are later made of it.

    Without the one-element array, Spark would put off computing a plain column until a
    line uses it, and read the whole text again for every line.
    """
    return files.select("*", F.inline(F.array(F.struct(*facts))))


def parse_lines(files: DataFrame, known_columns: list[str] | None = None) -> DataFrame:
    """One row per record of each file: the file's columns but its body, then

    `file_row` (a number per file row), `line_no` (0 for the header, NULL in the only row
    of a file without a record), `fields` (raw values), `readable`, `bad_header` (a name
    unknown to the store or repeated), `names` (the header trimmed and lower-cased, on line
    0 only), `ragged` (its field count differs from the header's) and the cleaned required
    cells. `file_row` is only stable once the result is written.
    """
    known = F.lit(list(known_columns or STORE_COLUMNS))
    keep = [c for c in files.columns if c != "body"]
    headed = with_file_facts(files, F.transform(csv_header("body"), normalize_header_name).alias("names"),
                             F.monotonically_increasing_id().alias("file_row"))
    unknown = F.exists("names", lambda name: ~F.array_contains(known, name))
    repeated = F.size(F.array_distinct("names")) != F.size("names")
    facts = with_file_facts(
        headed, F.col("body").isNotNull().alias("readable"),
        F.coalesce(unknown | repeated, F.lit(False)).alias("bad_header"), F.size("names").alias("_width"),
        *[F.array_position("names", F.lit(c)).cast("int").alias(f"_at_{c}") for c in REQUIRED])
    attributes = [c for c in facts.columns if c != "body"]
    records = facts.select(*attributes, F.posexplode_outer(csv_records("body")).alias("line_no", "_record"))
    lines = records.withColumn("fields", csv_fields("_record"))
    return lines.select(
        *keep, "file_row", F.col("line_no").cast("long").alias("line_no"), "fields", "readable", "bad_header",
        F.when(F.col("line_no") == 0, F.col("names")).alias("names"),
        (F.size("fields") != F.col("_width")).alias("ragged"),
        *[clean(cell(F.col("fields"), F.col(f"_at_{c}"))).alias(c) for c in REQUIRED])


def check_files(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per file of written `parse_lines` rows: the kept columns, `file_row`, `names`,

    `rows_read`, `incomplete` (lines lacking a required value) and `status`: 'unreadable'
    (no text), 'bad_header', 'malformed' (a ragged line), 'no_rows' (no data line) or
    'loaded'. The counts read only the flags and required cells, never the fields.
    """
    data_line = F.col("line_no") > 0
    lacking = F.lit(False)
    for c in REQUIRED:
        lacking = lacking | F.col(c).isNull()
    counts = lines.groupBy("file_row").agg(
        F.count_if(data_line).alias("rows_read"), F.count_if(data_line & lacking).alias("incomplete"),
        F.count_if(data_line & F.col("ragged")).alias("_ragged"))
    status = (F.when(~F.col("readable"), F.lit(UNREADABLE))
              .when(F.col("bad_header"), F.lit(BAD_HEADER))
              .when(F.col("_ragged") > 0, F.lit(MALFORMED))
              .when(F.col("rows_read") == 0, F.lit(NO_ROWS))
              .otherwise(F.lit(LOADED)))
    first = lines.where("line_no IS NULL OR line_no = 0").select(
        *keep, "file_row", "names", "readable", "bad_header")
    return first.join(counts, "file_row").select(
        *keep, "file_row", "names", "rows_read", "incomplete", status.alias("status"))


def with_cells(lines: DataFrame, files: DataFrame, columns: list[str],
               prepare: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """Replace `fields` by one text column per name in `columns`, matched by header name.

    `prepare` is applied to each cell; without it the texts stay as written.

    `files` holds `file_row` and `names`; lines of other files are dropped. Header positions
    are looked up once per file; a column its header lacks is NULL.
    """
    at = F.transform(F.lit(list(columns)), lambda c: F.array_position("names", c).cast("int"))
    placed = lines.join(files.select("file_row", at.alias("_at")), "file_row")
    keep = [c for c in lines.columns if c != "fields" and c not in columns]
    cells = F.transform("_at", lambda position: prepare(cell(F.col("fields"), position)))
    return placed.select(*keep, cells.alias("_cells")).select(
        *keep, *[F.col("_cells")[i].alias(c) for i, c in enumerate(columns)])


def scan_fields(files: DataFrame) -> DataFrame:
    """One row per field of every data line, named by its file's header as written.

    Columns: file_id, line_no, field_no, header_name (NULL past the header's width),
    value (untrimmed).
    """
    headed = with_file_facts(files.select("file_id", "body"), csv_header("body").alias("header"))
    records = headed.select("file_id", "header", F.posexplode(csv_records("body")).alias("line_no", "_record"))
    fields = records.where("line_no > 0").select(
        "file_id", F.col("line_no").cast("long").alias("line_no"), "header",
        F.posexplode(csv_fields("_record")).alias("_pos", "value"))
    return fields.select(
        "file_id", "line_no", (F.col("_pos") + 1).cast("int").alias("field_no"),
        F.when(F.col("_pos") < F.size("header"), F.col("header")[F.col("_pos")]).alias("header_name"),
        "value")
