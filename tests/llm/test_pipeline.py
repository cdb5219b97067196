"""The corpus pipeline, stage by stage."""

import corpus_pipeline
from drivefleet.llm import mixing
from drivefleet.plans.session import materialize


def test_stages_keep_their_promises(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, texts = docs.columns, {(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, materialize(stage(spark, docs, tables), name)
        assert docs.count() > 0
        if name != "packing":
            assert docs.columns == columns
            assert {(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()} <= texts
    assert {r.doc_id for r in docs.select("doc_id").collect()} == {r.doc_id for r in before.select("doc_id").collect()}


def test_stages_take_odd_rows_and_any_column_names(spark, small_tables):
    """Made-up documents with null and shared ids, repeated rows and columns named like those
    that stages add."""
    texts = [None, "", "one text", "one  text", "another text", "x " * 300, "y " * 300 + "z", "a b c d e", "漢字 ñ"]
    rows = [(i % 4 or None, t, "en", f"s{i % 2}" if i % 3 else None, 1, 1, 2, 3, 4, 5, 6, 7, 8) for i, t in enumerate(texts * 2)]
    names = "toxicity int, is_toxic int, _copy int, row int, copies int, turn int, c0 int, _row int"
    table = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars int, {names}")
    for docs in (table, table.limit(0)):
        columns, given = docs.columns, {r.text for r in docs.collect()}
        for name, stage in corpus_pipeline.STAGES:
            before, docs = docs, materialize(stage(spark, docs, small_tables), name)
            if name in ("toxicity", "exact_dedup"):
                kept = {(r.text or "").replace(" ", "") for r in docs.collect()}
                assert kept == {(t or "").replace(" ", "") for t in given}
            if name == "exact_dedup":
                assert docs.count() == len(kept)
            if name != "packing":
                assert docs.columns == columns
        if given:
            assert sum(r.n_tokens for r in docs.collect()) >= before.count() > 0


def test_mix_of_shared_ids_takes_what_it_says(spark):
    rows = [(i % 3 or None, f"{'w ' * (i % 5 + 1)}{i % 7}", "ab"[i % 4 == 0]) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = sum(r.copies for r in mixing.mix(docs).collect())
    assert mixing.apply_mix(docs).count() == planned > 0
