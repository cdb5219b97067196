"""Quality scores from a sparse ensemble of readable rules.

Shallow trees are grown on statistics of labelled texts. Every path from a tree's root is
a rule, such as "many signs and few sentence ends". A logistic regression with a lasso
penalty keeps the few rules that matter and weighs them, and what is left becomes a plain
column expression over the statistics.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator
from functools import cache, reduce
from operator import add, and_, eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivefleet.plans.session import materialize

#: Labelled documents of either label that the rules are fitted on at most, drawn by hash.
TRAINING_DOCS = 10_000
TREES, DEPTH = 30, 3
#: Characters of a text that are read at a time.
PIECE = 1 << 20
WHITE_SPACE = re.compile(r"\s")
#: Strength of the lasso penalty: more drops more rules.
PENALTY = 0.001


class Condition(NamedTuple):
    """A statistic at most, or else above, a limit."""

    statistic: str
    at_most: bool
    limit: float

    def holds(self) -> Column:
        return F.col(self.statistic) <= self.limit if self.at_most else F.col(self.statistic) > self.limit


Rule = tuple[Condition, ...]


class RuleEnsemble(NamedTuple):
    """Weighted rules; their sum, on the logit scale, says how likely label 1 is."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The chance of label 1, from columns named like the statistics."""
        met = [F.when(reduce(and_, (c.holds() for c in rule)), weight).otherwise(0.0) for rule, weight in self.weights.items()]
        return 1 / (1 + F.exp(-reduce(add, met, F.lit(self.intercept))))

    def describe(self) -> list[str]:
        """The rules in words, the weightiest first."""
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return [f"{weight:+.2f} if " + " and ".join(f"{c.statistic} {'<=' if c.at_most else '>'} {c.limit:.4g}" for c in rule) for rule, weight in ranked]


STATISTICS = [
    "words", "word_length", "words_in_line", "capitals", "digits", "signs", "commas", "sentence_ends", "repeated_words", "alternating_words", "short_words",
]
SPACE, LINE_END, CAPITAL, LETTER, DIGIT, COMMA, END, MARK, SIGN = range(9)


@cache
def character_kinds() -> np.ndarray:
    """Kind of each character below U+3000; those beyond count as letters."""

    def kind(c: str) -> int:
        if c.isspace():
            return LINE_END if c == "\n" else SPACE
        if c.isalpha() or unicodedata.combining(c):
            return CAPITAL if c.isupper() else LETTER
        return DIGIT if c.isnumeric() else COMMA if c == "," else END if c in ".!?" else MARK if c in ";:'’-" else SIGN

    return np.array([kind(chr(c)) for c in range(0x3000)] + [LETTER], np.uint8)


def measure(text: str) -> list[float]:
    """The STATISTICS of a whole text; an empty one has zeros throughout.

    Long texts are read in pieces that end at white space.
    """
    kinds, ends, short, same, alternating = np.zeros(9), 0, 0, 0, 0
    words, before, start = 0, [], 0
    while start < len(text):
        cut = WHITE_SPACE.search(text, start + PIECE) if start + PIECE < len(text) else None
        piece = text[start : cut.end() if cut else len(text)]
        start += len(piece)
        found = before + piece.split()
        words += len(found) - len(before)
        same += sum(map(eq, found[max(len(before), 1) :], found[max(len(before), 1) - 1 :]))
        alternating += sum(map(eq, found[2:], found))
        before = found[-2:]
        kind = character_kinds()[np.minimum(np.frombuffer(piece.encode("utf-32-le"), np.uint32), 0x3000)]
        kinds += np.bincount(kind, minlength=9)
        gaps = np.flatnonzero(np.concatenate([[True], kind <= LINE_END, [True]]))
        lengths = np.diff(gaps) - 1
        short += np.count_nonzero((lengths > 0) & (lengths < 4))
        ends += np.count_nonzero(kind[gaps[1:][lengths > 0] - 2] == END)
    n, chars = max(words, 1), max(len(text), 1)
    per_word = [kinds[COMMA], ends, same, alternating, short]
    return [np.log1p(words), len(text) / n, words / (kinds[LINE_END] + 1), *(kinds[[CAPITAL, DIGIT, SIGN]] / chars), *(x / n for x in per_word)]


def with_statistics(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns of `docs` and the statistics of its texts."""

    def add_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([measure(text.as_py() or "") for text in batch.column(0)]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *map(pa.array, rows.T.copy())], [*columns, *STATISTICS])

    kept = docs.select("text", *columns)
    schema = ", ".join([*(f"{c} {kind}" for c, kind in kept.dtypes[1:]), *(f"{s} double" for s in STATISTICS)])
    return kept.mapInArrow(add_statistics, schema)


def fit_rules(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> RuleEnsemble:
    """Learn rules from `labels` (doc_id, label 0 or 1) and the texts of `docs` (doc_id, text).

    Labels with a null are left out. At most `max_docs` documents of either label are used;
    they count as much as all of their label. If only one label occurs there is nothing to
    tell apart, and every text gets that label's score; without labels every score is 0.5.
    """
    labels = labels.dropna(subset=["doc_id", "label"]).select("doc_id", F.col("label").cast("double").alias("label"))
    totals = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if len(totals) < 2:
        return RuleEnsemble({0.0: -5.0, 1.0: 5.0}[min(totals)] if totals else 0.0, {})
    drawn = [labels.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs) for label in (0, 1)]
    chosen = drawn[0].union(drawn[1]).select(F.col("doc_id").alias("chosen_id"), "label")
    # at most twice max_docs ids go to where the texts are; no text is shuffled for it
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id"))
    weight = F.when(F.col("label") == 1, max(1.0, totals[1.0] / max_docs)).otherwise(max(1.0, totals[0.0] / max_docs))
    rows = materialize(with_statistics(texts.withColumn("share", weight), "label", "share"), "quality-training")

    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows)
    forest = RandomForestClassifier(labelCol="label", weightCol="share", numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, seed=11).fit(vectors)
    rules = sorted(paths(forest, STATISTICS))
    if not rules:
        return RuleEnsemble(math.log(totals[1.0] / totals[0.0]), {})
    met = rows.select("label", "share", *(reduce(and_, (c.holds() for c in rule)).cast("double").alias(f"rule_{i}") for i, rule in enumerate(rules)))
    vectors = VectorAssembler(inputCols=[f"rule_{i}" for i in range(len(rules))], outputCol="features").transform(met).select("label", "share", "features")
    lasso = LogisticRegression(labelCol="label", weightCol="share", elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=50).fit(vectors)
    return RuleEnsemble(lasso.intercept, {rule: float(w) for rule, w in zip(rules, lasso.coefficients) if abs(w) > 1e-6})


def paths(forest: RandomForestClassificationModel, statistics: list[str]) -> set[Rule]:
    """The conditions on the way to each node of the trees, without redundant ones."""
    found = set()
    for tree in forest.trees:
        ways = [(tree._call_java("rootNode"), {})]
        while ways:
            node, limits = ways.pop()
            if limits:
                found.add(tuple(sorted(Condition(*place, limit) for place, limit in limits.items())))
            if node.subtreeDepth() == 0:
                continue
            statistic, limit = statistics[node.split().featureIndex()], node.split().threshold()
            # a later limit on the same side of the same statistic is always the tighter one
            ways.append((node.leftChild(), limits | {(statistic, True): limit}))
            ways.append((node.rightChild(), limits | {(statistic, False): limit}))
    return found


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """doc_id and score (0 to 1) of each row of `docs`, from its whole text alone.

    Null and empty texts get the score of a text whose statistics are all zero. Repeated
    rows are scored alike. Other columns of `docs` are not read.
    """
    return with_statistics(docs, "doc_id").select("doc_id", model.score().alias("score"))
