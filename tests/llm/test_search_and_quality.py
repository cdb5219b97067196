import math
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from drivefleet.llm import jobs, quality_rules, ranked_search


def plain_search(docs, items, k):
    """Every document scored for every item, one by one."""
    terms = lambda text: re.findall(ranked_search.TERM, re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counted = [(doc_id, c) for doc_id, c in counted if c]
    n_docs, words = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    asked = {}
    for item_id, text in items:
        asked.setdefault(item_id, set()).update(terms(text))
    found = set()
    for item_id, wanted in asked.items():
        scored = []
        for doc_id, c in counted:
            norm = 10 + 90 * c.total() * n_docs // words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in wanted if c[t])
            scored += [(-score, doc_id is not None, doc_id or 0, doc_id)] if score > 0 else []
        found |= {(item_id, rank, row[3], -row[0]) for rank, row in enumerate(sorted(scored, key=lambda r: r[:3])[:k], 1)}
    return found


@pytest.mark.parametrize("k", [1, 3, 100])
def test_search_agrees_with_scoring_every_document(spark, odd_docs, k):
    docs = odd_docs.union(odd_docs.limit(4).withColumn("doc_id", F.lit(None).cast("long")))
    items = [(1, "A b, x!"), (1, "upper"), (2, None), (3, ""), (None, "lorem c"), (4, "漢字 ñ isn't"), (5, "twelve UPPER lorem amet case x one"), (6, "absent")]
    asked = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, term string")
    found = ranked_search.search(ranked_search.build_index(docs), asked, k)
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plain_search(rows, items, k)))


def test_search_over_many_segments_and_passes(spark, small_tables, monkeypatch):
    tables = duckdb.connect()
    for name in ("documents", "benchmark"):
        tables.sql(f"CREATE VIEW {name} AS FROM '{small_tables}/{name}.parquet'")
    expected = sorted(tables.sql(ranked_search.RANKED_SEARCH_SQL).fetchall())
    assert sorted(map(tuple, jobs.ranked_documents(spark, small_tables).collect())) == expected
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", 300)
    index = ranked_search.build_index(jobs.read_table(spark, small_tables, "documents"), segment_words=20_000)
    assert index.where("term IS NULL").count() > 3
    assert sorted(map(tuple, ranked_search.search(index, jobs.read_table(spark, small_tables, "benchmark")).collect())) == expected


def test_blocks_that_cannot_matter_are_skipped(monkeypatch):
    """In small blocks, the best documents of a made-up segment are those of a full scan."""
    monkeypatch.setattr(ranked_search, "BLOCK", 4)
    monkeypatch.setattr(ranked_search, "BLOCKS_AT_ONCE", 2)
    rng = np.random.default_rng(5)
    builder, held = ranked_search.SegmentBuilder(), []
    for i in range(400):
        held.append(rng.zipf(1.4, rng.integers(1, 60)) % 50)
        builder.add(i, " ".join(f"t{t}" for t in held[-1]).encode())
    n_terms = sum(map(len, held))
    segment = ranked_search.Segment(pa.Table.from_batches(builder.rows(0)), 400, n_terms)
    decoded = []
    decode = ranked_search.Postings.decode
    monkeypatch.setattr(ranked_search.Postings, "decode", lambda self, blocks: decoded.append(len(blocks)) or decode(self, blocks))
    for _ in range(50):
        weights = {f"t{t}": int(w) for t, w in zip(rng.integers(0, 50, 8), rng.integers(1, 7000, 8))}
        norm = lambda words: 10 + 90 * len(words) * 400 // n_terms
        score = lambda words: sum(w * (10**9 * n // (1000 * n + 8 * norm(words))) for t, w in weights.items() if (n := int((words == int(t[1:])).sum())))
        expected = sorted(((-score(words), i) for i, words in enumerate(held) if score(words)))[:5]
        docs, scores = segment.best(weights, 5)
        assert [(-s, segment.doc_ids[d]) for d, s in zip(docs, scores.tolist())] == expected
    assert sum(decoded) < 50 * 8 * segment.n_blocks / 2


def test_segments_split_long_texts_between_words(monkeypatch):
    monkeypatch.setattr(ranked_search, "PIECE", 3)
    segment = ranked_search.SegmentBuilder()
    segment.add(1, "Ab cde, fghijkl ab?  x".encode())
    assert segment.lengths == [5] and list(segment.vocabulary) == [b"ab", b"cde", b"fghijkl", b"x"]
    assert segment.frequencies[0].tolist() == [2, 1, 1, 1]


def test_search_in_nothing(spark, odd_docs, no_docs):
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(ranked_search.build_index(no_docs), asked).count() == 0
    assert ranked_search.search(ranked_search.build_index(odd_docs), asked.limit(0)).count() == 0


def test_statistics_of_a_text(monkeypatch):
    text = "Go GO go, go go.\nto be to be? 42 ** !"
    expected = {
        "words": math.log1p(12), "word_length": 37 / 12, "words_in_line": 6, "capitals": 3 / 37, "digits": 2 / 37, "signs": 2 / 37,
        "commas": 1 / 12, "sentence_ends": 3 / 12, "repeated_words": 0, "alternating_words": 1 / 12, "short_words": 12 / 12,
    }
    for piece in (1 << 20, 4):
        monkeypatch.setattr(quality_rules, "PIECE", piece)
        assert dict(zip(quality_rules.STATISTICS, quality_rules.measure(text))) == pytest.approx(expected)
        assert quality_rules.measure("a a a b a b")[8:10] == pytest.approx([2 / 6, 3 / 6])
    assert quality_rules.measure("") == [0] * 11


def test_quality_of_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    scored = jobs.document_quality(spark, f"{data_root}/sf0.01").join(labels, "doc_id").where("held_out")
    right = scored.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right"))
    assert all(r["right"] > 0.9 for r in right.collect())


def test_rules_score_odd_documents(spark, odd_docs, no_docs):
    labels = odd_docs.select("doc_id", (F.length("text") > 20).cast("int").alias("label"))
    model = quality_rules.fit_rules(odd_docs, labels)
    scores = quality_rules.score_quality(odd_docs, model).collect()
    assert len(scores) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in scores)
    assert quality_rules.score_quality(no_docs, model).count() == 0
    only_one = quality_rules.fit_rules(odd_docs, labels.where("label = 1"))
    assert {r["score"] > 0.9 for r in quality_rules.score_quality(odd_docs, only_one).collect()} == {True}
    assert quality_rules.fit_rules(odd_docs, labels.limit(0)).weights == {}


def test_rules_are_the_ways_through_the_trees():
    low, high = quality_rules.Condition("signs", True, 0.1), quality_rules.Condition("words", False, 3.0)
    ensemble = quality_rules.RuleEnsemble(0.5, {(low,): 1.0, (low, high): -2.0})
    assert ensemble.describe() == ["-2.00 if signs <= 0.1 and words > 3", "+1.00 if signs <= 0.1"]
