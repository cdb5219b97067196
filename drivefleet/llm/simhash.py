"""Near duplicates by SimHash: every pair of fingerprints within a few bits is found.

Fingerprints are compared in tiles by exclusive-or and bit count. Two fingerprints that
differ in r bits agree on at least two of r + 2 bit blocks, so each one is dealt to one
tile per pair of blocks. Population counts of near fingerprints differ by r at most:
tiles are also split by population count, and only neighbours meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from drivefleet.llm.exact_dedup import take_rows
from drivefleet.plans.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
TILE = 512
#: Shingle hashes whose bits are counted at a time.
CHUNK = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a UTF-8 text; 0 if it has no word.

    A-Z are lower-cased and words split at ASCII white space. A bit is 1 if it is set in
    over half of the hashes of the word shingles, repeats included.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    else:
        shingles = [b" ".join(words)]
    hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        counts += np.unpackbits(hashes[at : at + CHUNK], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, digests: bool = False) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit integer) of every whole text; with
    `digests` also its SHA-256, as digest."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_buffer().to_pybytes(), shingle_words) for t in batch.column(1)], np.uint64)
            columns = [batch.column(0), pa.array(prints.view(np.int64)), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "fingerprint", "digest"][: len(columns)])

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text, *([_digest().alias("digest")] if digests else []))
    return texts.mapInArrow(hash_texts, "doc_id long, fingerprint long" + ", digest binary" * digests)


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links that join the distinct fingerprints within `max_distance` bits.

    `prints` has one row per fingerprint, with node, an id for it. Not every near pair
    has a link of its own, but the links connect all that near pairs connect; there is
    at most one per fingerprint and tile. Returns node and other, other < node.
    """
    blocks = max_distance + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    bits = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(blocks)]
    masks = [_signed(bits[i] | bits[j]) for i, j in combinations(range(blocks), 2)]
    tile = F.explode(F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)]))
    level = F.floor(F.bit_count("fingerprint") / (max_distance + 1)).cast("int")
    dealt = (
        prints.select("node", "fingerprint", tile.alias("tile"), level.alias("own_level"))
        .select("node", "fingerprint", F.col("tile.table").alias("table"), F.col("tile.key").alias("key"), F.explode(F.array("own_level", F.col("own_level") + 1)).alias("level"))
        .repartition("table", "key", "level")
        .sortWithinPartitions("table", "key", "level")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held is not None else rows
            new = _starts(held)
            if len(new) > 1:
                yield from _links(held.slice(0, new[-1]), max_distance)
                held = held.slice(new[-1])
        if held is not None and held.num_rows:
            yield from _links(held, max_distance)

    return dealt.select("table", "key", "level", "node", "fingerprint").mapInArrow(compare, "node long, other long").distinct()


def connect(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns node and root.

    Alternates two steps until nothing changes: every node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows.
    """
    links, before = materialize(links, "links"), None
    while True:
        both = links.union(links.select("other", "node"))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        larger = larger.where("node <> other").distinct()
        least = larger.groupBy("node").agg(F.min("other").alias("least"))
        smaller = larger.join(least, "node")
        moved = smaller.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        links = materialize(moved.union(least.select("node", F.col("least").alias("other"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select("node", F.col("other").alias("root"))
        before = now


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The group of near copies each document is in.

    Two documents are linked if their fingerprints differ in at most `max_distance`
    bits; groups are what links connect. Texts without a word (null, empty, blank) all
    have fingerprint 0 and are linked like any other. Repeated rows give one row each.
    Reads doc_id and text only. An empty table gives no rows.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id of
    the group; null if no document of the group has an id.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    groups = materialize(least.join(_roots(prints, max_distance), "fingerprint"), "near-groups")
    named = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return prints.join(groups.drop("doc_id").join(named, "root"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """`docs` with only the first document of each group of near copies; same columns.

    Documents without an id come last. Ids may stand for several texts.
    """
    prints = materialize(fingerprints(docs, digests=True), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest")).alias("first")
    firsts = prints.groupBy("fingerprint").agg(first)
    kept = firsts.join(_roots(prints, MAX_DISTANCE), "fingerprint").groupBy("root").agg(F.min("first").alias("first"))
    return take_rows(docs, kept.select("first.doc_id", "first.digest"), _digest())


def _roots(prints: DataFrame, max_distance: int) -> DataFrame:
    """Each distinct fingerprint and the least one of its group, root."""
    distinct = prints.select("fingerprint").distinct()
    roots = connect(near_links(distinct.withColumn("node", F.col("fingerprint")), max_distance))
    return distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select("fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def _digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _starts(rows: pa.Table) -> np.ndarray:
    """Where each tile of sorted rows begins."""
    columns = [rows.column(c).to_numpy() for c in ("table", "key", "level")]
    new = np.ones(rows.num_rows, bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _links(rows: pa.Table, radius: int) -> Iterator[pa.RecordBatch]:
    """Compare the rows of whole tiles; one link per row that is not alone."""
    starts = _starts(rows)
    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, rows.num_rows)))
    node, prints = rows.column("node").to_numpy(), rows.column("fingerprint").to_numpy().view(np.uint64)
    ones = np.bitwise_count(prints)
    order = np.lexsort((node, ones, group))
    group, node, prints, ones = group[order], node[order], prints[order], ones[order]
    label = np.arange(len(node))
    for a in range(0, len(node), TILE):
        left = slice(a, a + TILE)
        for b in range(a, len(node), TILE):
            right = slice(b, b + TILE)
            if group[b] > group[left][-1] or (group[b] == group[left][-1] and int(ones[b]) - int(ones[left][-1]) > radius):
                break
            near = np.bitwise_count(prints[left, None] ^ prints[None, right]) <= radius
            near &= (group[left, None] == group[None, right]) & (label[left, None] != label[None, right])
            x, y = np.nonzero(near)
            _join(label, x + a, y + b)
    first = np.full(len(node), np.iinfo(np.int64).max)
    np.minimum.at(first, label, node)
    least = first[label]
    linked = node > least
    yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(least[linked])], ["node", "other"])


def _join(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Give linked rows the same label: the least one that the links connect."""
    while len(x):
        a, b = label[x], label[y]
        apart = a != b
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = label[label]
            if np.array_equal(up, label):
                break
            label[:] = up
