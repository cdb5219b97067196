"""URL filter: rules first, boosted trees on lexical features for the rest.

Rules name a host and a path prefix. URLs that no rule fits are judged by
gradient-boosted trees, trained on labelled URLs, that see only the address itself:
its length, depth, digits, entropy, parameters and how often URLs under its suffix are
blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivefleet.plans.session import materialize

FEATURES = ["url_length", "host_length", "labels", "depth", "digit_ratio", "hyphens", "entropy", "parameters", "suffix_rate", "folder_rate"]
#: Labelled URLs that the trees are fitted on at most.
MAX_TRAINING_URLS = 50_000
#: Suffixes and folders are counted by hash in this many groups, so their rates stay small enough to broadcast.
RATE_GROUPS = 1 << 16


class Rule(NamedTuple):
    """A verdict for a host, its subdomains and the paths that start with `path`."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    trees: GBTClassificationModel | None
    suffixes: DataFrame
    folders: DataFrame
    base_rate: float


URL_RULES_SQL = r"""
WITH parts AS (
    SELECT page_id,
           CASE WHEN contains(url, '://') THEN regexp_extract(substr(url, instr(url, '://') + 3), '^[^/?#]*') ELSE '' END AS raw_host,
           CASE WHEN contains(url, '://') THEN regexp_extract(substr(url, instr(url, '://') + 3), '^[^/?#]*([^?#]*)', 1) ELSE '' END AS path
    FROM pages
), hosts AS (
    SELECT page_id, path, translate(coalesce(raw_host, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host FROM parts
)
SELECT page_id, host, coalesce(path, '') AS path,
       CASE WHEN (host = 'example.net' OR host LIKE '%.example.net') AND path LIKE '/en/%' THEN 'example.net/en/'
            WHEN (host = 'example.com' OR host LIKE '%.example.com') AND path LIKE '/de/%' THEN 'example.com/de/'
            WHEN (host = 'org' OR host LIKE '%.org') AND path LIKE '/fr/%' THEN 'org/fr/'
            WHEN (host = 'net' OR host LIKE '%.net') AND path LIKE '/%' THEN 'net/' END AS rule
FROM hosts
"""


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without `://`."""
    after = F.when(F.locate("://", url) > 0, F.substring_index(F.regexp_replace(url, r"(?s)^.*?://", ""), "#", 1)).otherwise("")
    address = F.substring_index(F.coalesce(after, F.lit("")), "?", 1)
    host = F.translate(F.substring_index(address, "/", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    slash = F.locate("/", address)
    return host, F.when(slash > 0, F.substring(address, slash, F.length(address))).otherwise("")


def match_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of name and verdict, or null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds the features of the address itself; needs url, host and path."""
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    count = lambda part: length - F.length(F.replace(url, F.lit(part), F.lit("")))
    share = lambda c: (length - F.length(F.replace(url, c, F.lit("")))) / length
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda sum_, c: sum_ - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c))))
    return urls.withColumns(
        {
            "url_length": length.cast("double"),
            "host_length": F.length("host").cast("double"),
            "labels": F.size(F.split("host", r"\.")).cast("double"),
            "depth": F.size(F.split("path", "/")).cast("double"),
            "digit_ratio": F.when(length > 0, F.length(F.regexp_replace(url, "[^0-9]+", "")) / length).otherwise(0.0),
            "hyphens": count("-").cast("double"),
            "entropy": F.when(length > 0, entropy).otherwise(0.0),
            "parameters": count("=").cast("double"),
        }
    )


def _rate_groups(urls: DataFrame) -> DataFrame:
    """Adds the groups that a URL's suffix and first folder are counted in."""
    group = lambda name: F.pmod(F.xxhash64(name), F.lit(RATE_GROUPS)).cast("int")
    folder = F.substring_index(F.substring_index("path", "/", 2), "/", -1)
    return urls.withColumns({"suffix": group(F.substring_index("host", ".", -1)), "folder": group(folder)})


def fit_url_model(labelled: DataFrame, max_urls: int = MAX_TRAINING_URLS) -> UrlModel:
    """Fit the trees on labelled URLs: columns url, host, path, label (1 blocks).

    How often a suffix or folder is blocked is counted over all rows. The trees see at most
    `max_urls` different URLs, chosen by hash. If only one label occurs, there is nothing to
    separate: the model then always gives that label, and allows everything when there is no
    labelled URL at all.
    """
    counts = _rate_groups(labelled).groupBy("suffix", "folder").agg(F.sum("label").alias("blocked"), F.count("*").alias("seen"))
    counts = materialize(counts, "url-rates")
    rate = float(counts.agg(F.coalesce(F.sum("blocked") / F.sum("seen"), F.lit(0.0))).first()[0])
    smooth = lambda key: counts.groupBy(key).agg(((F.sum("blocked") + 5 * rate) / (F.sum("seen") + 5)).alias(f"{key}_rate"))
    model = UrlModel(None, smooth("suffix"), smooth("folder"), rate)
    if rate in (0.0, 1.0):
        return model
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=12, maxDepth=4, stepSize=0.3, seed=7)
    distinct = labelled.select("url", "host", "path", "label").dropDuplicates(["url", "label"])
    rows = distinct.orderBy(F.xxhash64("url"), "url", "label").limit(max_urls)
    rows = materialize(_vectors(rows, model).select("features", "label"), "url-training")
    return model._replace(trees=trees.fit(rows))


def judge_urls(pages: DataFrame, rules: list[Rule], model: UrlModel | None = None) -> DataFrame:
    """Verdict per page: that of the longest fitting rule, else that of the trees.

    Without a `model`, the URLs that a rule fits are the labelled ones to train on. A
    null or malformed URL has an empty host and path, fits no rule and is judged by its
    features alone. Repeated URLs are judged alike. An empty table gives no rows.

    Returns page_id, host, path, rule, verdict and block_score, the trees' own estimate.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("fit", match_rule(rules, F.col("host"), F.col("path")))
    if model is None:
        model = fit_url_model(urls.where("fit IS NOT NULL").withColumn("label", (F.col("fit.verdict") == "block").cast("double")))
    if model.trees is None:
        scored = urls.withColumn("block_score", F.lit(model.base_rate))
    else:
        scored = model.trees.transform(_vectors(urls, model)).withColumn("block_score", vector_to_array("probability")[1])
    verdict = F.coalesce("fit.verdict", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", F.col("fit.name").alias("rule"), verdict.alias("verdict"), "block_score")


def _vectors(urls: DataFrame, model: UrlModel) -> DataFrame:
    rows = _rate_groups(lexical_features(urls))
    joined = rows.join(F.broadcast(model.suffixes), "suffix", "left").join(F.broadcast(model.folders), "folder", "left")
    rates = {f"{key}_rate": F.coalesce(f"{key}_rate", F.lit(model.base_rate)) for key in ("suffix", "folder")}
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(joined.withColumns(rates))
