"""Drive models under all the names that a vendor gave them.

A serial number reported under two model names shows that the names mean one model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivefleet.operators.rates import rate_columns
from drivefleet.plans.session import materialize

FAILURE_RATES_BY_MODEL_FAMILY_SQL = """
WITH RECURSIVE names AS (SELECT DISTINCT serial_number, model FROM stored_stats),
links AS (SELECT DISTINCT a.model AS model, b.model AS other FROM names a JOIN names b USING (serial_number)),
reached AS (SELECT model, other FROM links UNION SELECT r.model, l.other FROM reached r JOIN links l ON r.other = l.model),
families AS (SELECT model, min(other) AS family FROM reached GROUP BY model)
SELECT family AS model, list_sort(list(DISTINCT model)) AS models, count(*) AS drive_days,
       count(*) FILTER (WHERE failure = 1) AS failures,
       (100.0::DOUBLE * count(*) FILTER (WHERE failure = 1)) / (count(*) / 365.0::DOUBLE) AS annual_failure_rate
FROM stored_stats JOIN families USING (model) GROUP BY family HAVING failures > 0
"""


def model_families(df: DataFrame) -> DataFrame:
    """model, family for every name linked to another; the family is its first name by bytes.

    Each pass hands the first name known so far one link on, until no name changes. A
    pass works on one row per name, not per drive.
    """
    drives = df.where("serial_number IS NOT NULL AND model IS NOT NULL").select("serial_number", "model").distinct()
    first = F.min("model").over(Window.partitionBy("serial_number"))
    renamed = drives.withColumn("other", first).where("model != other").select("model", "other").distinct()
    links = materialize(renamed.union(renamed.select("other", "model")).distinct(), "model-links")
    families = links.groupBy("model").agg(F.least("model", F.min("other")).alias("family"))
    while True:
        families = materialize(families, "model-families")
        near = links.join(families.select(F.col("model").alias("other"), F.col("family").alias("near")), "other")
        near = near.groupBy("model").agg(F.min("near").alias("near"))
        passed_on = families.join(near, "model").select("model", F.least("family", "near").alias("family"), F.col("near") < F.col("family"))
        passed_on = passed_on.toDF("model", "family", "changed")
        if not passed_on.where("changed").take(1):
            return families
        families = passed_on.drop("changed")


def failure_rates_by_model_family(df: DataFrame) -> DataFrame:
    """The annual failure rate per family of model names, for families with a failure."""
    counts = df.groupBy("model").agg(F.count(F.lit(1)).alias("drive_days"), F.count_if(F.col("failure") == 1).alias("failures"))
    named = counts.join(model_families(df), "model", "left").withColumn("family", F.coalesce("family", "model"))
    total = named.groupBy("family").agg(
        F.array_sort(F.collect_list("model")).alias("models"),
        F.sum("drive_days").alias("drive_days"), F.sum("failures").alias("failures"))
    return total.where("failures > 0").select(
        F.col("family").alias("model"), "models", *rate_columns(F.col("drive_days"), F.col("failures")))
