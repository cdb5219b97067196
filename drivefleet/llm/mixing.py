"""Mix sources to target weights by distributed prefix sums.

Documents get a hash-random key. Each source is cut into key ranges; word counts are
summed per range, then within ranges, which gives every document its place in its
source's random order without sorting a source in one task. A source is then read from
the start until its budget is spent, several times over if the budget asks for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivefleet.llm.columns import spare_names
from drivefleet.plans.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: A source is read at most this many times.
MAX_EPOCHS = 3
#: Fewest key ranges a source is cut into, and the rows a range should hold.
MIN_RANGES = 256
ROWS_PER_RANGE = 50_000

SOURCE_TARGETS_SQL = r"""
WITH RECURSIVE sizes AS (
    SELECT source, sum(len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')))::DOUBLE AS source_size
    FROM documents GROUP BY source
), weighed AS (
    SELECT source, source_size, 1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 AS weight,
           sum(source_size) OVER () AS total
    FROM sizes
), shares AS (
    SELECT 0 AS step, source, source_size, weight, total, 0.0::DOUBLE AS target, false AS full_up FROM weighed
    UNION ALL
    SELECT step + 1, source, source_size, weight, total,
           CASE WHEN full_up OR share >= 3 * source_size THEN 3 * source_size ELSE share END,
           full_up OR share >= 3 * source_size
    FROM (
        SELECT *, weight * (total - coalesce(sum(CASE WHEN full_up THEN target END) OVER (), 0))
                  / nullif(sum(CASE WHEN full_up THEN 0 ELSE weight END) OVER (), 0) AS share
        FROM shares
    )
    WHERE step < 60
)
SELECT source, source_size::BIGINT AS source_size, target FROM shares WHERE step = 60
"""


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    return sources.select("source", (1 + (place - 1) % 3).cast("double").alias("weight"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take of each source: shares of all words by weight, capped.

    `sizes` has source, source_size and a positive weight. No source is asked for more
    than MAX_EPOCHS times its size; what that frees goes to the others by weight. The
    shares of the sources below their cap are then one common level times the weight.
    The level follows from the sources in the order in which they would fill up.
    """
    cap = MAX_EPOCHS * F.col("source_size")
    order = Window.orderBy(cap / F.col("weight"), F.col("source").isNull(), "source")
    filled = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(filled), F.lit(0))) / F.sum("weight").over(rest)
    return (
        sizes.withColumn("level", level)
        .withColumn("place", F.row_number().over(order))
        .withColumn("first_open", F.min(F.when(F.col("level") * F.col("weight") <= cap, F.struct("place", "level"))).over(everything))
        .withColumn("target", F.least(cap.cast("double"), F.coalesce(F.col("first_open.level") * F.col("weight"), cap.cast("double"))))
        .select("source", "source_size", "target")
    )


def mix(docs: DataFrame, weights=cyclic_weights) -> DataFrame:
    """How many words, and how many whole copies, of each document the mix takes.

    Reads doc_id, source and text; other columns may have any name. The size of a text
    is its number of words; null and blank texts have none and are never taken. Null is
    a source of its own. Repeated rows count once each. Equal keys are ordered by
    doc_id, then size, so a rerun gives the same mix. An empty table gives no rows.

    `weights` maps the distinct sources (column source) to source and weight. A source
    is cut at its exact budget, which may fall inside a document: `taken` has the words
    up to the cut, `copies` the nearest number of whole documents.

    Returns doc_id, size, source_size, target, taken, copies and text_key, a hash of the text.
    """
    words = materialize(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit("mix"), "doc_id").alias("key"),
            _text_key().alias("text_key"),
        ),
        "mix-sizes",
    )
    totals = words.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    ranges = max(MIN_RANGES, (totals.agg(F.max("rows")).first()[0] or 0) // ROWS_PER_RANGE)
    targets = source_targets(_same_source(totals.drop("rows"), weights(totals.select("source"))))
    words = words.withColumn("range", F.pmod(F.floor(F.col("key") / F.lit(2.0**64 / ranges)), F.lit(ranges)).cast("int"))
    before_range = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        words.groupBy("source", "range")
        .agg(F.sum("size").alias("range_size"))
        .select("source", "range", F.coalesce(F.sum("range_size").over(before_range), F.lit(0)).alias("range_start"))
    )
    plan = _same_source(starts, targets)
    in_range = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    placed = words.withColumn("in_range", F.coalesce(F.sum("size").over(in_range), F.lit(0)))
    budget = F.floor(F.col("target") + 0.5).cast("long")
    full = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    left = budget - full * F.col("source_size") - F.col("range_start") - F.col("in_range")
    last = F.greatest(F.lit(0), F.least(F.col("size"), left)).cast("long")
    return (
        _same_source(placed, plan, "range")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (full * F.col("size") + last).alias("taken"),
            F.when(F.col("size") > 0, full + (2 * last >= F.col("size")).cast("long")).otherwise(0).cast("int").alias("copies"),
            "text_key",
        )
    )


def apply_mix(docs: DataFrame) -> DataFrame:
    """`docs` as the mix takes them: each row as often as its `copies` says, same columns.

    Rows may share an id or have none; those that also share a text take turns in getting
    what the mix has for them, so the number of copies is that of the mix.
    """
    row, mixed_row, copies, turn = spare_names(docs, "row", "mixed_row", "copies", "turn")
    # nulls within structs are equal, so one key serves the join and the window
    key = lambda text_key: F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_key.alias("text_key"))
    taken = mix(docs).where("copies > 0").groupBy(key(F.col("text_key")).alias(mixed_row)).agg(F.sort_array(F.collect_list("copies"), asc=False).alias(copies))
    each = Window.partitionBy(row).orderBy(F.col("source"))
    return (
        docs.withColumn(row, key(_text_key()))
        .join(taken, F.col(row) == F.col(mixed_row))
        .withColumn(turn, F.row_number().over(each))
        .withColumn(turn, F.explode(F.sequence(F.lit(1), F.get(copies, F.col(turn) - 1))))
        .select(*[docs[c] for c in docs.columns])
    )


def _text_key():
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _same_source(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join on source, null matching null, and on further columns of both."""
    on = F.col("l.source").eqNullSafe(F.col("r.source"))
    for key in keys:
        on = on & (F.col(f"l.{key}") == F.col(f"r.{key}"))
    return left.alias("l").join(right.alias("r"), on).select("l.*", *[f"r.{c}" for c in right.columns if c not in ("source", *keys)])
