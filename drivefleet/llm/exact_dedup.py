"""Exact duplicates by a tree merge of sorted digest runs.

Every input partition makes a few runs of text digests. Rounds of merges then join
FAN_IN runs into one, each keeping the best row per digest, until one run is left.
The answers travel back down the same tree, so no step ever brings more than FAN_IN
rows of one digest together, however many copies a text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivefleet.llm.columns import spare_names
from drivefleet.plans.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Runs merged into one in each round.
FAN_IN = 64
#: Runs that each input partition makes.
RUNS_PER_PARTITION = 16

EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER best AS kept,
       text_sha256
FROM digests
WINDOW best AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id)
"""


def find_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: which document of its group of equal texts stays.

    Texts are equal if they match once ASCII white space is deleted; null counts as
    empty, and all empty texts are one group. The row with the most code points in the
    original text stays, then the one with the smallest doc_id. If a row is repeated
    under the same doc_id, exactly one of the copies has kept = true. Only `doc_id` and
    `text` are read, so other columns may have any name. An empty table gives no rows.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    rows = materialize(_digest_rows(docs), "digest-runs")
    text = ["digest", "n_kept_chars"]  # a longer-than-digest check: equal length as well
    levels = [_merge(rows.withColumn("members", F.lit(1).cast("long")), F.col("run"), text)]
    runs = rows.agg(F.max("run")).first()[0] or 0
    while runs > 0:
        levels.append(_merge(levels[-1], F.shiftright("run", FAN_IN.bit_length() - 1), text))
        runs >>= FAN_IN.bit_length() - 1
    answers = levels.pop()
    while levels:
        answers = _pass_down(answers, levels.pop(), text)
    same_row = Window.partitionBy("run", *text, "doc_id").orderBy(F.desc("n_chars"))
    return (
        rows.join(answers.drop("n_chars"), ["run", *text])
        .withColumn("copy", F.row_number().over(same_row))
        .select(
            "doc_id",
            F.col("best.doc_id").alias("keep_id"),
            F.col("members").alias("group_size"),
            (F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("run") == F.col("best.run")) & (F.col("copy") == 1)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` without the rows that `find_duplicates` drops; same columns."""
    kept = find_duplicates(docs).where("kept").select("doc_id", F.unhex("text_sha256").alias("digest"))
    return take_rows(docs, kept, _digest(_bare(F.col("text"))))


def take_rows(docs: DataFrame, kept: DataFrame, digest: Column) -> DataFrame:
    """The rows of `docs` that `kept` names by doc_id and digest, which `digest` works out
    for `docs`. Ids may be null or stand for several texts. Of rows alike in both, only one
    with the longest text is returned.
    """
    # nulls within structs are equal, so one key serves the join and the window
    row, kept_row, copy = spare_names(docs, "row", "kept_row", "copy")
    named = kept.select(F.struct("doc_id", "digest").alias(kept_row))
    keyed = docs.withColumn(row, F.struct(F.col("doc_id"), digest.alias("digest")))
    once = Window.partitionBy(row).orderBy(F.desc(F.char_length(F.coalesce("text", F.lit("")))))
    return (
        keyed.join(named, F.col(row) == F.col(kept_row))
        .withColumn(copy, F.row_number().over(once))
        .where(F.col(copy) == 1)
        .select(*[docs[c] for c in docs.columns])
    )


def _bare(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _digest_rows(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    bare = _bare(F.col("text"))
    run = F.spark_partition_id() * RUNS_PER_PARTITION + F.pmod(F.xxhash64("doc_id"), F.lit(RUNS_PER_PARTITION)).cast("int")
    return docs.select(
        "doc_id",
        F.char_length(text).alias("n_chars"),
        _digest(bare).alias("digest"),
        F.char_length(bare).alias("n_kept_chars"),
        run.alias("run"),
    )


def _merge(runs: DataFrame, into: Column, text: list[str]) -> DataFrame:
    """Merge runs: per new run and text, the best row and the number of members."""
    if "best" not in runs.columns:
        runs = runs.withColumn("best", F.struct((-F.col("n_chars")).alias("rank"), "doc_id", "run"))
    return runs.groupBy(into.alias("run"), *text).agg(F.min("best").alias("best"), F.sum("members").alias("members"))


def _pass_down(parents: DataFrame, children: DataFrame, text: list[str]) -> DataFrame:
    """The parents' answers for each child run that went into them."""
    up = children.select("run", *text).withColumn("parent", F.shiftright("run", FAN_IN.bit_length() - 1))
    return up.join(parents.withColumnRenamed("run", "parent"), ["parent", *text]).drop("parent")
