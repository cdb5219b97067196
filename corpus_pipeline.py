"""Turn raw documents into packed training sequences.

STAGES run in order. Each takes (spark, docs, tables_dir) and returns a DataFrame; `run`
writes it as Parquet in the shared checkpoint folder, and the next stage reads it from
there. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drivefleet.llm import exact_dedup, jobs, mixing, packing, simhash, toxicity
from drivefleet.llm.tokens import read_tokenizer
from drivefleet.plans.session import materialize, ship_package


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    labels = jobs.training_labels(jobs.read_table(spark, tables_dir, "labels"))
    return toxicity.drop_toxic(docs, labels)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    ship_package(spark)
    return simhash.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.apply_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    ship_package(spark)
    return packing.pack_texts(docs, read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
