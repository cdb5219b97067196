"""Source mixing and URL verdicts against SQL and plain rules."""

import re

import duckdb
import pytest

from drivefleet.llm import jobs, mixing, url_filter
from drivefleet.llm.url_filter import Rule


def connect(tables, *names):
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return con


def test_mix_meets_the_targets(spark, small_tables):
    want = {s: (size, target) for s, size, target in connect(small_tables, "documents").execute(mixing.SOURCE_TARGETS_SQL).fetchall()}
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    rows = mixing.mix(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == docs.count()
    for source, (size, target) in want.items():
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(target)
        assert sum(r.taken for r in own) == round(target)
        assert all(r.taken <= 3 * r.size for r in own)
    again = {r.doc_id: r.taken for r in mixing.mix(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.taken for r in rows}


def test_capped_sources_hand_on_their_share(spark):
    sizes = spark.createDataFrame([("a", 10, 1.0), ("b", 10, 8.0), ("c", 980, 1.0), (None, 0, 2.0)], "source string, source_size long, weight double")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 30, "b": 30, "c": 940, None: 0})


def test_mix_of_odd_rows(odd_docs, no_docs):
    rows = mixing.mix(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    sizes = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in odd_docs.collect()}
    assert all(r["size"] == sizes[r.doc_id] and 0 <= r.taken <= 3 * r["size"] for r in rows)
    assert mixing.mix(no_docs).count() == 0
    mixed = mixing.apply_mix(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() > 0


def test_url_rules_match_sql(spark, small_tables):
    want = sorted(connect(small_tables, "pages").execute(url_filter.URL_RULES_SQL).fetchall(), key=repr)
    rows = jobs.url_verdicts(spark, small_tables).collect()
    assert sorted(((r.page_id, r.host, r.path, r.rule) for r in rows), key=repr) == want
    verdicts = {rule.host + rule.path: rule.verdict for rule in jobs.SITE_RULES}
    assert all(r.verdict == verdicts[r.rule] if r.rule else r.verdict in ("allow", "block") for r in rows)


def test_odd_urls(spark):
    urls = [None, "", "no scheme/x", "http://A.Net", "http://a.net/", "HTTP://x?u=http://b.net/", "s://h#f://n.net/", "s://ÄB.example.com/de/?q", "s://example.net/en/a?b", "s://badexample.net/en/a"]
    pages = spark.createDataFrame([(i, u, "clash", i) for i, u in enumerate(urls * 2)], "page_id long, url string, rule string, host int")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, jobs.SITE_RULES).collect()}
    found = [(rows[i].host, rows[i].path, rows[i].rule) for i in range(len(urls))]
    assert found == [
        ("", "", None), ("", "", None), ("", "", None), ("a.net", "", None), ("a.net", "/", "net/"), ("x", "", None), ("h", "", None),
        ("Äb.example.com", "/de/", "example.com/de/"), ("example.net", "/en/a", "example.net/en/"), ("badexample.net", "/en/a", "net/"),
    ]
    assert url_filter.judge_urls(pages.limit(0), jobs.SITE_RULES).count() == 0


def test_trees_learn_labelled_urls(spark):
    """Made-up addresses: blocked ones are long and full of digits."""
    urls = [(i, f"http://site{i % 7}.com/" + (f"{i * 7919}{i * 104729}/{i}?a={i}&b=1" if i % 2 else "news/story"), float(i % 2)) for i in range(400)]
    table = spark.createDataFrame(urls, "page_id long, url string, label double")
    host, path = url_filter.split_url(table.url)
    table = table.withColumns({"host": host, "path": path})
    model = url_filter.fit_url_model(table.where("page_id < 200"))
    rows = url_filter.judge_urls(table.where("page_id >= 200"), [Rule("allow", "none.example", "/")], model).collect()
    assert sum((r.verdict == "block") == bool(r.page_id % 2) for r in rows) >= 190
