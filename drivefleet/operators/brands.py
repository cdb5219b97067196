"""Failure rates of brands against each other, at equal drive ages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivefleet.operators.families import model_families

HOURS_PER_YEAR = 8766

BRAND_COMPARISON_SQL = """
WITH RECURSIVE names AS (SELECT DISTINCT serial_number, model FROM stored_stats),
links AS (SELECT DISTINCT a.model AS model, b.model AS other FROM names a JOIN names b USING (serial_number)),
reached AS (SELECT model, other FROM links UNION SELECT r.model, l.other FROM reached r JOIN links l ON r.other = l.model),
brands AS (SELECT model, coalesce(split_part(min(other) FILTER (WHERE contains(other, ' ')), ' ', 1), 'unknown') AS brand
           FROM reached GROUP BY model),
counts AS (SELECT brand, smart_9_raw // 8766 AS age, count(*) AS n, count(*) FILTER (WHERE failure = 1) AS f
           FROM stored_stats JOIN brands USING (model) WHERE smart_9_raw >= 0 GROUP BY ALL),
pairs AS (SELECT DISTINCT a.brand, b.brand AS other_brand FROM counts a JOIN counts b ON a.brand < b.brand),
sums AS (SELECT a.brand, b.brand AS other_brand, sum(a.f * b.n / (a.n + b.n)) AS r, sum(b.f * a.n / (a.n + b.n)) AS s,
                sum((a.f + b.f) * a.n * b.n / ((a.n + b.n) * (a.n + b.n))) AS w
         FROM counts a JOIN counts b ON a.age = b.age AND a.brand < b.brand GROUP BY ALL)
SELECT brand, other_brand, CASE WHEN s > 0 THEN r / s END AS rate_ratio,
       CASE WHEN r > 0 AND s > 0 THEN r / s * exp(-1.96 * sqrt(w / (r * s))) END AS lower,
       CASE WHEN r > 0 AND s > 0 THEN r / s * exp(1.96 * sqrt(w / (r * s))) END AS upper
FROM pairs LEFT JOIN sums USING (brand, other_brand)
"""


def model_brands(df: DataFrame) -> DataFrame:
    """model, brand for every model name.

    The brand is the word before the first space of a name. A name without a space takes
    the brand of the other names of its family, the first by bytes; else it is 'unknown'.
    """
    names = df.where("model IS NOT NULL").select("model").distinct().join(model_families(df), "model", "left")
    names = names.withColumn("family", F.coalesce("family", "model"))
    branded = F.min(F.when(F.contains("model", F.lit(" ")), F.col("model")))
    brands = names.groupBy("family").agg(F.coalesce(F.substring_index(branded, " ", 1), F.lit("unknown")).alias("brand"))
    return names.join(brands, "family").select("model", "brand")


def _sum(part: Column) -> Column:
    return F.coalesce(F.sum(part), F.lit(0.0))


def brand_comparison(df: DataFrame) -> DataFrame:
    """How often each brand's drives fail against every other's of the same age in years.

    `rate_ratio` is the Mantel-Haenszel ratio of daily failure rates over the ages, with
    95% limits; limits on both sides of 1 mean that the difference may be chance. It is
    NULL where the brands share no age at which it could be told.
    """
    age = F.floor(F.col("smart_9_raw") / HOURS_PER_YEAR).alias("age")
    counts = df.where("smart_9_raw >= 0").groupBy("model", age).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("failure") == 1).alias("f"))
    counts = counts.join(model_brands(df), "model").groupBy("brand", "age").agg(
        F.sum("n").cast("double").alias("n"), F.sum("f").cast("double").alias("f"))
    # All brands also meet once without an age, so that pairs of no common age are listed too.
    counts = counts.unionByName(counts.select("brand", F.lit(-1).cast("long").alias("age"), F.lit(0.0).alias("n"),
                                              F.lit(0.0).alias("f")).distinct())
    others = counts.select(F.col("brand").alias("other_brand"), "age", F.col("n").alias("m"), F.col("f").alias("g"))
    both = F.nullif(F.col("n") + F.col("m"), F.lit(0.0))
    sums = counts.join(others, "age").where("brand < other_brand").groupBy("brand", "other_brand").agg(
        _sum(F.col("f") * F.col("m") / both).alias("r"), _sum(F.col("g") * F.col("n") / both).alias("s"),
        _sum((F.col("f") + F.col("g")) * F.col("n") * F.col("m") / (both * both)).alias("w"))
    ratio = F.when(F.col("s") > 0, F.col("r") / F.col("s"))
    spread = F.when((F.col("r") > 0) & (F.col("s") > 0), 1.96 * F.sqrt(F.col("w") / (F.col("r") * F.col("s"))))
    return sums.select("brand", "other_brand", ratio.alias("rate_ratio"), (ratio * F.exp(-spread)).alias("lower"),
                       (ratio * F.exp(spread)).alias("upper"))
