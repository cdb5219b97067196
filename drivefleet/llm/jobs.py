"""Ready-to-run jobs over a folder of tables: one per operator.

Each takes (spark, tables_dir), where tables_dir holds documents, labels, benchmark and pages
as Parquet, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivefleet.llm import digest, exact_dedup, language, main_text, mixing, packing, quality_rules, ranked_search, simhash, token_store, toxicity, url_filter
from drivefleet.llm.tokens import read_tokenizer
from drivefleet.llm.url_filter import Rule
from drivefleet.plans.session import ship_package, work_location

#: Site rules: adverts and link farms under net, with one edition let through.
SITE_RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder, for a job whose tasks may import this package."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(modulus: int):
    """The fold a document is in, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    found = language.identify_languages(docs, docs.where(fold(4) != 2))
    return found.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as packed token ids and read them back."""
    path = work_location(spark, "tokens") + "/ids"
    token_store.write_tokens(read_table(spark, tables_dir, "documents"), path, read_tokenizer())
    return token_store.read_tokens(spark, path)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.find_duplicates(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's address."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of each document, at source weights 1, 2, 3, 1, ..."""
    return mixing.mix(read_table(spark, tables_dir, "documents")).drop("text_key")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned outside the held-out fold."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), training_labels(labels))
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), F.col("is_toxic").cast("int").alias("predicted"))


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels to learn toxicity from; every fifth document is held out."""
    return labels.where(fold(5) != 0).select("doc_id", "toxic")


def digest_robustness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited text and to the next one."""
    return digest.edit_robustness(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in training sequences of four lengths."""
    return packing.pack_texts(read_table(spark, tables_dir, "documents"), read_tokenizer())


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = ranked_search.build_index(read_table(spark, tables_dir, "documents"))
    return ranked_search.search(index, read_table(spark, tables_dir, "benchmark"), k=10)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned outside the held-out fold."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = quality_rules.fit_rules(docs, labels.where(fold(4) != 2).select("doc_id", F.col("quality").alias("label")))
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    return quality_rules.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
