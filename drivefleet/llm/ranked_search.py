"""Ranked lexical search with Block-Max MaxScore over an inverted index.

The index is cut into segments of bounded size. A segment numbers its documents by
length and keeps, for each term, the documents that hold it in blocks of BLOCK
documents, with the highest frequency of each block beside them. As the documents of a
block are about equally long, that gives a close bound on what the term can add there.

A search ranks each segment on its own. Terms whose bounds together stay below the
lowest score that still counts can't bring up a document alone; only the other terms'
lists are read in full. Of the weak terms, a block is decoded only if its bound may
still lift a document that is left. The best documents of all segments are then merged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivefleet.plans.session import materialize

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

#: Documents in a block, and words after which a segment is closed.
BLOCK, SEGMENT_WORDS = 128, 4_000_000
#: Bytes of a text that are split into words at a time.
PIECE = 1 << 20
#: Blocks that are ranked before the lowest counting score is set anew.
BLOCKS_AT_ONCE = 16
#: Terms of the items that are searched for in one pass over the index.
TERMS_AT_ONCE = 200_000

INDEX_SCHEMA = (
    "segment long, term string, n_docs long, n_terms long, doc_ids array<long>, lengths array<long>, "
    "blocks binary, counts binary, tops binary, places binary, frequencies binary"
)

RANKED_SEARCH_SQL = r"""
WITH found AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                          '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), lengths AS (
    SELECT doc_id, count(*) AS n FROM found GROUP BY doc_id
), corpus AS (
    SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM lengths
), postings AS (
    SELECT term, doc_id, count(*) AS tf FROM found WHERE term IN (SELECT term FROM asked) GROUP BY term, doc_id
), weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w FROM postings, corpus GROUP BY term, docs
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (100 - 90 + (90 * n * docs) // words))))::BIGINT AS score
    FROM asked JOIN postings USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER best AS rank, doc_id, score
FROM scores WHERE score > 0
WINDOW best AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY rank <= 10
"""


def build_index(docs: DataFrame, segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """Index the whole texts of `docs` (doc_id, text) by their terms.

    Documents without a term, null and empty texts among them, can't be found and are left
    out. Null ids and rows that share an id are documents of their own. Other columns of
    `docs` are not read.

    Each segment has one row without a term, which lists its documents by length, and one
    row per term. The table needs nothing that is known of the corpus as a whole, so rows
    for further documents may be added to it under new segment numbers.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        segment = SegmentBuilder()
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                segment.add(doc_id.as_py(), text.as_py())
                if segment.n_terms >= segment_words:
                    yield from segment.rows(next(numbers))
                    segment = SegmentBuilder()
        yield from segment.rows(next(numbers))

    texts = docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return materialize(texts.mapInArrow(index, INDEX_SCHEMA), "search-index")


class SegmentBuilder:
    """Collects documents and writes their postings as rows of the index."""

    def __init__(self):
        self.vocabulary: dict[bytes, int] = defaultdict(count().__next__)
        self.doc_ids, self.lengths = [], []
        self.terms, self.frequencies = [], []
        self.n_terms = 0

    def add(self, doc_id: int | None, text: bytes) -> None:
        text, start, found = text.translate(FOLD), 0, []
        while start < len(text):
            end = text.find(b" ", start + PIECE) if start + PIECE < len(text) else -1
            words = text[start : end if end > 0 else len(text)].split()
            found.append(np.fromiter(map(self.vocabulary.__getitem__, words), np.int64, len(words)))
            start = end if end > 0 else len(text)
        if n := sum(map(len, found)):
            terms, frequencies = np.unique(np.concatenate(found), return_counts=True)
            self.terms.append(terms)
            self.frequencies.append(frequencies)
            self.doc_ids.append(doc_id)
            self.lengths.append(n)
            self.n_terms += n

    def rows(self, number: int) -> Iterator[pa.RecordBatch]:
        if not self.doc_ids:
            return
        lengths = np.array(self.lengths)
        by_length = np.argsort(lengths, kind="stable")
        place = np.argsort(by_length)
        ids = pa.array(self.doc_ids, pa.int64()).take(pa.array(by_length))
        listed = {"segment": [number], "n_docs": [len(lengths)], "n_terms": [self.n_terms], "doc_ids": [ids], "lengths": [lengths[by_length]]}
        yield _index_rows(listed, 1)

        doc = np.repeat(place, [len(t) for t in self.terms])
        key = np.concatenate(self.terms) * len(lengths) + doc
        order = np.argsort(key)
        term, doc = np.divmod(key[order], len(lengths))
        frequency = np.concatenate(self.frequencies)[order]
        names = np.array([*self.vocabulary, None], object)[:-1]
        # most terms are rare everywhere, so their frequencies take a byte each
        often = np.zeros(len(names), bool)
        often[term[frequency > 255]] = True
        for chosen, width in ((~often[term], np.uint8), (often[term], np.uint32)):
            if chosen.any():
                yield from _posting_rows(number, names, term[chosen], doc[chosen], frequency[chosen].astype(width))


def _posting_rows(number: int, names: np.ndarray, term: np.ndarray, doc: np.ndarray, frequency: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per term of postings in order of term and document."""
    block = doc // BLOCK
    new_term = np.flatnonzero(np.diff(term, prepend=-1))
    new_block = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
    term_ends, block_ends = np.append(new_term[1:], len(term)), np.append(new_block[1:], len(term))
    blocks_before = np.searchsorted(new_block, np.append(new_term, len(term)))
    columns = {
        "segment": np.full(len(new_term), number),
        "term": pa.array(names[term[new_term]], pa.binary()).cast(pa.string()),
        "n_docs": term_ends - new_term,
        "blocks": _cut(block[new_block].astype(np.uint16), blocks_before),
        "counts": _cut((block_ends - new_block).astype(np.uint8), blocks_before),
        "tops": _cut(np.maximum.reduceat(frequency, new_block).astype(np.uint32), blocks_before),
        "places": _cut((doc % BLOCK).astype(np.uint8), np.append(new_term, len(term))),
        "frequencies": _cut(frequency, np.append(new_term, len(term))),
    }
    rows = _index_rows(columns, len(new_term))
    for start in range(0, len(new_term), 10_000):
        yield rows.slice(start, 10_000)


def _cut(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The values between each two ends as one binary value."""
    offsets = (ends * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _index_rows(columns: dict, n: int) -> pa.RecordBatch:
    lists, binary = pa.list_(pa.int64()), pa.binary()
    kinds = {"segment": pa.int64(), "term": pa.string(), "n_docs": pa.int64(), "n_terms": pa.int64(), "doc_ids": lists, "lengths": lists}
    kinds |= dict.fromkeys(("blocks", "counts", "tops", "places", "frequencies"), binary)
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c := columns.get(name), pa.Array) else pa.nulls(n, kind) if c is None else pa.array(c, kind) for name, kind in kinds.items()],
        list(kinds),
    )


class Postings:
    """One term's list in a segment, decoded block by block."""

    def __init__(self, row: dict, segment: Segment):
        self.segment = segment
        self.blocks = np.frombuffer(row["blocks"], np.uint16).astype(np.int64)
        self.counts = np.frombuffer(row["counts"], np.uint8).astype(np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        self.places = np.frombuffer(row["places"], np.uint8)
        self.frequencies = np.frombuffer(row["frequencies"], np.uint8 if len(row["frequencies"]) == len(self.places) else np.uint32)
        self.slots = np.full(segment.n_blocks, -1)
        self.slots[self.blocks] = np.arange(len(self.blocks))
        #: The most that one occurrence of the term in an item can add in each block, by weight.
        self.bounds = np.zeros(segment.n_blocks, np.int64)
        self.bounds[self.blocks] = saturation(np.frombuffer(row["tops"], np.uint32).astype(np.int64), segment.norms[self.blocks * BLOCK])

    def decode(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of these blocks that hold the term, and what it adds to each by weight."""
        slots = self.slots[blocks]
        slots = slots[slots >= 0]
        counts = self.counts[slots]
        at = np.arange(counts.sum()) + np.repeat(self.starts[slots] - np.cumsum(counts) + counts, counts)
        docs = np.repeat(self.blocks[slots] * BLOCK, counts) + self.places[at]
        return docs, saturation(self.frequencies[at].astype(np.int64), self.segment.norms[docs])


def saturation(frequency: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term adds to a document by weight: it grows ever slower with the frequency
    and is less in documents longer than usual."""
    return (1_000_000_000 * frequency) // (1000 * frequency + 8 * norm)


class Segment:
    """The part of a segment's index that a search needs."""

    def __init__(self, table: pa.Table, n_docs: int, n_terms: int):
        rows = table.to_pylist()
        listed = next(r for r in rows if r["term"] is None)
        self.doc_ids = listed["doc_ids"]
        self.norms = 10 + (90 * np.array(listed["lengths"]) * n_docs) // n_terms
        self.n_blocks = -(-len(self.norms) // BLOCK)
        known = np.array([i is not None for i in self.doc_ids])
        by_id = np.lexsort((np.array([i or 0 for i in self.doc_ids]), known))
        self.place_by_id = np.argsort(by_id)
        self.postings = {r["term"]: Postings(r, self) for r in rows if r["term"] is not None}

    def best(self, weights: dict[str, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents for weighted terms and their scores, best first."""
        lists = [(w, self.postings[t]) for t, w in weights.items() if w > 0 and t in self.postings]
        top, scores = np.zeros(0, np.int64), np.zeros(len(self.norms), np.int64)
        if not lists:
            return top, top
        lists.sort(key=lambda pair: pair[0] * pair[1].bounds.max())
        bounds = np.stack([w * p.bounds for w, p in lists])
        anywhere = np.cumsum(bounds.max(axis=1))
        in_block = np.cumsum(bounds, axis=0)  # what a list and all weaker ones can add
        lowest = 1
        promising = np.argsort(-in_block[-1], kind="stable")
        for start in range(0, self.n_blocks, BLOCKS_AT_ONCE):
            blocks = promising[start : start + BLOCKS_AT_ONCE]
            blocks = blocks[in_block[-1, blocks] >= lowest]
            essential = int(np.searchsorted(anywhere, lowest))
            if not len(blocks) or essential == len(lists):
                break
            held = []
            for weight, postings in lists[essential:]:
                docs, added = postings.decode(blocks)
                scores[docs] += weight * added
                held.append(docs)
            left = np.unique(np.concatenate(held))
            for i in range(essential - 1, -1, -1):
                left = left[scores[left] + in_block[i, left // BLOCK] >= lowest]
                if not len(left):
                    break
                weight, postings = lists[i]
                docs, added = postings.decode(np.unique(left // BLOCK))
                scores[docs] += weight * added
            top = np.concatenate([top, left[scores[left] >= lowest]])
            top = top[np.lexsort((self.place_by_id[top], -scores[top]))][:k]
            if len(top) == k:
                lowest = int(scores[top[-1]])
        return top, scores[top]


def search(index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-scoring documents of an index for each item (item_id, text).

    An item asks for each of its terms once; rows that share an item_id, null included,
    are one item. A score adds up, over the terms that a document holds, the term's weight
    (rare terms weigh more) times its saturated frequency. Equal scores are ordered by
    doc_id, null first. Items without any term in the index, null and empty texts among
    them, find nothing, and neither does a search in an empty index. All columns but the
    named ones may have any name.

    Returns item_id, rank (from 1), doc_id and score.
    """
    terms = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM), F.lit(0))
    asked = materialize(items.select(F.col("item_id").cast("long"), F.explode(terms).alias("term")).distinct(), "search-terms")
    corpus = index.where("term IS NULL").agg(F.sum("n_docs"), F.sum("n_terms")).first()
    passes = -(-asked.count() // TERMS_AT_ONCE)
    found = [_search_segments(index, part, *corpus, k) for part in _parts(asked, passes)] if corpus[0] else []
    if not found:
        return index.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _parts(asked: DataFrame, n: int) -> list[DataFrame]:
    """The items' terms in parts of about TERMS_AT_ONCE, each item whole in one of them."""
    return [asked.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == i) for i in range(n)]


def _search_segments(index: DataFrame, asked: DataFrame, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """Each segment's best documents for the items of one pass."""
    spark = index.sparkSession
    terms = asked.select(F.col("term").alias("asked")).distinct()
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.sum("n_docs") + 1))).cast("long")
    weights = index.select("term", "n_docs").join(F.broadcast(terms), F.col("term") == F.col("asked")).groupBy("term").agg(weight.alias("weight"))
    items: dict[int | None, dict[str, int]] = defaultdict(dict)
    for row in asked.join(weights, "term").select("item_id", "term", "weight").toLocalIterator():
        items[row["item_id"]][row["term"]] = row["weight"]
    shared = spark.sparkContext.broadcast(dict(items))

    def rank(table: pa.Table) -> pa.Table:
        segment, columns = Segment(table, n_docs, n_terms), ([], [], [])
        for item_id, weights in shared.value.items():
            docs, scores = segment.best(weights, k)
            columns[0].extend([item_id] * len(docs))
            columns[1].extend(segment.doc_ids[d] for d in docs)
            columns[2].extend(scores.tolist())
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    # the row without a term lists the segment's documents and is always needed
    needed = terms.union(spark.createDataFrame([(None,)], "asked string"))
    postings = index.join(F.broadcast(needed), F.col("term").eqNullSafe(F.col("asked")), "left_semi")
    return postings.groupBy("segment").applyInArrow(rank, "item_id long, doc_id long, score long")
