"""Large CSV files parsed by many tasks.

Spark's text reader cuts a file into byte ranges and lines, but a line break within a
quoted field ends no record. Which ones do follows from the number of quotes before them:
each range adds up its own, sums over the ranges before it say whether it starts within a
quoted field, and sums within the range say so for each line. Only ranges that hold such a
field, or start in one, are sorted for it.

That holds as long as every quote opens, closes or is doubled within a quoted field. A file
with any other quote is read in one piece, by the rules of `functions.csv_text`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivefleet.functions.cells import clean
from drivefleet.functions.csv_text import csv_fields, normalize_header_name
from drivefleet.plans.session import materialize
from drivefleet.schema import REQUIRED, STORE_COLUMNS
from drivefleet.sources.file_tree import CSV_FILES, choose_files, list_loose_files, whole_texts
from drivefleet.sources.scan import cell, parse_lines

_INNER = r'(?:[^"]++|"")*+'
_FIELD = rf'(?>"{_INNER}"|[^,"]*+(?=,|\r?\z))'
_REST = rf'(?:,{_FIELD})*+(?:,"{_INNER})?+\r?\z'
#: A line whose quotes are all in place, if it starts between fields or within a quoted one.
SOUND_OUTSIDE = rf'\A(?:{_FIELD}{_REST}|"{_INNER}\z)'
SOUND_INSIDE = rf'\A{_INNER}(?:\z|"{_REST})'


def quote_count(text: Column) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit('"'), F.lit("")))


def read_lines(spark: SparkSession, root: str, min_bytes: int) -> DataFrame:
    """The lines of large CSV files: uri, block (start of the byte range), at (rises within
    the range, without gaps) and text, with a CR before the line break left in place."""
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", CSV_FILES).option("lineSep", "\n")
    return reader.text(root).where(F.col("_metadata.file_size") >= min_bytes).select(
        F.col("_metadata.file_path").alias("uri"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("text"))


def summarize_blocks(lines: DataFrame) -> DataFrame:
    """One row per byte range (a NULL text stands for content that can't be read): `first_at`, `lines_before` it in the file, whether it `starts_inside`
    a quoted field, whether any field `spans` its lines, and where its first text is."""
    blank = F.col("text").isin("", "\r")
    odd = F.when(F.instr("text", '"') > 0, quote_count(F.col("text")) % 2).otherwise(0)
    sums = lines.groupBy("uri", "block").agg(
        F.min("at").alias("first_at"), F.count(F.lit(1)).alias("n"), F.sum(odd).alias("odd"),
        F.count_if(F.col("text").isNull() | ~F.is_valid_utf8("text")).alias("invalid"), F.min(F.when(~blank, F.col("at"))).alias("text_at"))
    before = Window.partitionBy("uri").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2 == 1
    return sums.select(
        "uri", "block", "first_at", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("lines_before"), inside.alias("starts_inside"),
        (inside | (F.col("odd") > 0)).alias("spans"), F.col("odd"), F.col("invalid"),
        F.when(F.count("text_at").over(before) == 0, F.col("text_at")).alias("header_at"))


def find_records(lines: DataFrame, blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records of the lines (uri, position, record), and the files with a quote out of place.

    `position` rises with the place in the file. A record of several lines is put together
    from them, wherever they were read.
    """
    placed = lines.join(blocks, ["uri", "block"]).withColumn("position", F.col("lines_before") + F.col("at") - F.col("first_at"))
    has_quote = F.instr("text", '"') > 0
    single = placed.where("NOT spans")
    doubtful = single.where(has_quote & ~F.col("text").rlike(SOUND_OUTSIDE)).select("uri")

    odd = quote_count(F.col("text")) % 2
    in_block = Window.partitionBy("uri", "block").orderBy("at")
    inside = (F.col("starts_inside").cast("int") + F.sum(odd).over(in_block) - odd) % 2 == 1
    spanning = placed.where("spans").withColumn("inside", inside)
    begins = F.max(F.when(~F.col("inside"), F.col("position"))).over(in_block)
    spanning = materialize(spanning.select("uri", "block", "position", "text", "inside", begins.alias("begins")), "spanning-lines")
    unsound = F.when(F.col("inside"), ~F.col("text").rlike(SOUND_INSIDE)).otherwise(~F.col("text").rlike(SOUND_OUTSIDE))
    unclosed = blocks.groupBy("uri").agg((F.sum("odd") % 2).alias("open")).where("open = 1").select("uri")
    doubtful = doubtful.union(spanning.where(has_quote & unsound).select("uri")).union(unclosed).distinct()

    # a range that starts within a field goes on with the last record begun before it
    before = Window.partitionBy("uri").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = spanning.groupBy("uri", "block").agg(F.max("begins").alias("last"))
    ends = blocks.where("NOT spans").select("uri", "block", F.lit(None).cast("long").alias("last"))
    carried = carried.union(ends).select("uri", "block", F.max("last").over(before).alias("carried"))
    joined = spanning.join(carried, ["uri", "block"]).withColumn("begins", F.coalesce("begins", "carried"))
    parts = F.transform(F.array_sort(F.collect_list(F.struct("position", "text"))), lambda part: part["text"])
    joined = joined.groupBy("uri", F.col("begins").alias("position")).agg(F.array_join(parts, "\n").alias("text"))
    records = single.select("uri", "position", "text").union(joined)
    record = F.when(F.endswith("text", F.lit("\r")), F.expr("substr(text, 1, length(text) - 1)")).otherwise(F.col("text"))
    return records.select("uri", "position", record.alias("record")).where("record <> ''"), doubtful


def parse_large_files(spark: SparkSession, roots: list[str], min_bytes: int) -> DataFrame:
    """`parse_lines` of the loose CSV files of at least `min_bytes` under `roots`, whose lines
    are shared out among tasks. `line_no` rises with the place in the file, but may skip
    numbers where lines are blank or belong to one record."""
    parsed = None
    for root in roots:
        files = list_loose_files(spark, root).where(F.col("byte_size") >= min_bytes)
        files = choose_files(files.withColumn("body", F.lit(None).cast("string")), roots).where("chosen")
        files = materialize(files.select("uri", "file_id", "root", "path", "member", "load_order"), "large-files")
        if not files.take(1):
            continue
        lines = read_lines(spark, root, min_bytes).join(F.broadcast(files.select("uri")), "uri", "left_semi")
        part = parse_split_files(lines, files, lambda uris: whole_texts(spark, uris))
        parsed = part if parsed is None else parsed.unionByName(part)
    return parsed


def parse_split_files(lines: DataFrame, files: DataFrame, whole: Callable[[list[str]], DataFrame]) -> DataFrame:
    """`parse_lines` of `files` that were cut into `lines` (as by `read_lines`).

    `whole` gives the texts (uri, body) of files with a quote out of place.
    """
    blocks = materialize(summarize_blocks(lines), "file-blocks")
    records, doubtful = find_records(lines, blocks)
    one_piece = [r["uri"] for r in doubtful.toLocalIterator()]

    first = blocks.where("header_at IS NOT NULL").select("uri", "block", F.col("header_at").alias("at"), F.col("lines_before") + F.col("header_at") - F.col("first_at"))
    first = first.toDF("uri", "block", "at", "header_position")
    names = F.transform(csv_fields(F.regexp_replace("text", r"\r\z", "")), normalize_header_name)
    headers = lines.join(F.broadcast(first), ["uri", "block", "at"]).select("uri", "header_position", names.alias("names"))
    unknown = F.exists("names", lambda name: ~F.array_contains(F.lit(STORE_COLUMNS), name))
    repeated = F.size(F.array_distinct("names")) != F.size("names")
    readable = blocks.groupBy("uri").agg((F.sum("invalid") == 0).alias("readable"))
    facts = files.join(readable, "uri", "left").join(headers, "uri", "left").where(~F.col("uri").isin(one_piece)).select(
        *files.columns, F.xxhash64("uri").alias("file_row"), F.coalesce("readable", F.lit(True)).alias("readable"), "header_position",
        F.coalesce(unknown | repeated, F.lit(False)).alias("bad_header"), "names", F.size("names").alias("width"),
        *[F.array_position("names", F.lit(c)).cast("int").alias(f"at_{c}") for c in REQUIRED])
    facts = materialize(facts, "large-file-headers")

    placed = facts.drop("names").join(records, "uri").withColumn("fields", csv_fields("record"))
    is_header = F.col("position") == F.col("header_position")
    keep = ["file_id", "root", "path", "member", "load_order", "file_row"]
    data = placed.where(~is_header & F.col("readable")).select(
        *keep, F.col("position").alias("line_no"), "fields", "readable", "bad_header", F.lit(None).cast("array<string>").alias("names"),
        (F.size("fields") != F.col("width")).alias("ragged"), *[clean(cell(F.col("fields"), F.col(f"at_{c}"))).alias(c) for c in REQUIRED])
    # every file has one row for its header, also if it has none or can't be read
    line_no = F.when(F.col("readable") & F.col("names").isNotNull(), F.lit(0)).cast("long")
    heads = facts.select(*keep, line_no.alias("line_no"), F.col("names").alias("fields"), "readable", "bad_header", "names", F.lit(False).alias("ragged"),
                         *[F.lit(None).cast("string").alias(c) for c in REQUIRED])
    parsed = heads.unionByName(data)
    if one_piece:
        texts = whole(one_piece).join(files, "uri").select("file_id", "root", "path", "member", "load_order", "body")
        parsed = parsed.unionByName(parse_lines(texts))
    return parsed
