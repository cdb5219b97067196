"""Token stores and packing: exact round trips."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from drivefleet.llm import packing, token_store, tokens


@pytest.fixture(scope="module")
def definition():
    return tokens.read_tokenizer()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=900))
def test_packed_ids_round_trip(ids):
    ids = np.array(ids, np.uint32)
    packed = token_store.PackedIds(token_store.pack_ids(ids))
    assert np.array_equal(packed.read(), ids)
    assert np.array_equal(packed.read(1, 2), ids[256:512])


@settings(max_examples=150, deadline=None)
@given(st.text(st.characters(exclude_categories=("Cs",)), max_size=60) | st.text("aB'stlé,. \n\x1c\xa0|<>9", max_size=40))
def test_word_by_word_gives_the_same_ids(text):
    encoder = tokens.word_encoder(tokens.read_tokenizer())
    want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == want


def test_token_store(spark, odd_docs, no_docs, scratch, definition, monkeypatch):
    monkeypatch.setattr(token_store, "SEGMENT_IDS", 10)
    token_store.write_tokens(odd_docs, f"{scratch}/ids", definition)
    found = token_store.read_tokens(spark, f"{scratch}/ids").orderBy("doc_id", "start").collect()
    tokenizer, start = Tokenizer.from_str(definition), 0
    docs = sorted(odd_docs.collect(), key=lambda r: (r.doc_id, r.text or ""))
    assert len(found) == len(docs)
    for r, doc in zip(found, docs):
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, r.n_tokens) == (doc.doc_id, start, len(ids))
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_store.write_tokens(no_docs, f"{scratch}/none", definition)
    assert token_store.read_tokens(spark, f"{scratch}/none").count() == 0


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=200))
def test_best_fit(lengths):
    lengths = np.array(lengths, np.int64)
    bins, starts, final = packing.best_fit(lengths, (16, 32, 64))
    for b, capacity in enumerate(final):
        order = np.flatnonzero(bins == b)[np.argsort(starts[bins == b])]
        assert np.array_equal(starts[order], np.cumsum(lengths[order]) - lengths[order])  # no gap, no overlap
        used = lengths[order].sum()
        assert capacity == min(c for c in (16, 32, 64) if c >= used)


def test_packing_places_every_token(odd_docs, no_docs, definition):
    counts = {(r.doc_id, r.n_tokens) for r in tokens.count_tokens(odd_docs, definition).collect()}
    rows = packing.pack_texts(odd_docs, definition).collect()
    repeats = {r.doc_id: r["count"] for r in odd_docs.groupBy("doc_id").count().collect()}
    for doc_id, n in counts:
        assert sum(r.n_tokens for r in rows if r.doc_id == doc_id) == (n + 1) * repeats[doc_id]
    places = sorted((r.sequence_id, r.sequence_start, r.n_tokens, r.sequence_length) for r in rows)
    for (a, start, n, _), (b, after, _, _) in zip(places, places[1:]):
        assert a != b or start + n == after
    assert all(start + n <= length for _, start, n, length in places)
    assert packing.pack_texts(no_docs, definition).count() == 0
