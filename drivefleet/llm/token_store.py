"""Token ids in compact files: patched frame-of-reference blocks.

Ids are cut into blocks. A block stores its minimum and, for each id, the difference to
it in a fixed number of bits that is wide enough for most of the block; the few wider
differences are kept in an exception list. An index of block starts lets a reader
unpack one block without the others.

A store is a Parquet dataset whose rows are segments of whole documents: Spark's writer
commits them, so lost executors leave no half-written files and any file system will do.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivefleet.llm.tokens import word_encoder

BLOCK = 256
#: Share of a block's differences that its bit width must hold.
PACKED_SHARE = 0.9
#: A segment is closed once it holds this many ids.
SEGMENT_IDS = 1 << 18
HEADER = struct.Struct("<4sIII")
MAGIC = b"PFR1"

SEGMENTS = "shard int, segment int, n_ids long, doc_ids array<bigint>, doc_sizes array<int>, ids binary"


def pack_ids(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids; `unpack_ids` gives them back exactly."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    if not n:
        return HEADER.pack(MAGIC, 0, 0, 0)
    padded = np.full(blocks * BLOCK, ids[-1], np.uint32)
    padded[:n] = ids
    table = padded.reshape(blocks, BLOCK)
    least = table.min(axis=1)
    above = table - least[:, None]
    if above.max() < 1 << 16:
        above = above.astype(np.uint16)  # half the work below
    rank = int(PACKED_SHARE * (BLOCK - 1))
    typical = np.partition(above, rank, axis=1)[:, rank]
    width = np.frexp(typical.astype(np.float64))[1].astype(np.uint8)
    starts = np.concatenate([[0], np.cumsum(width.astype(np.int64) * (BLOCK // 8))])
    packed = np.empty(starts[-1], np.uint8)
    for w in np.unique(width):
        rows = np.flatnonzero(width == w)
        values = above[rows]
        planes = np.stack([np.packbits((values & values.dtype.type(1 << bit)) != 0, axis=1) for bit in range(w)] or [values[:, :0]], axis=1)
        packed[starts[rows][:, None] + np.arange(int(w) * (BLOCK // 8))] = planes.reshape(len(rows), -1)
    wide = above > ((1 << width.astype(np.uint64)) - 1)[:, None].astype(above.dtype)
    block, place = np.nonzero(wide)
    parts = [
        HEADER.pack(MAGIC, n, blocks, len(block)),
        least.astype("<u4"), width, starts[:-1].astype("<u8"), wide.sum(axis=1).astype("<u2"),
        packed, place.astype(np.uint8), above[block, place].astype("<u4"),
    ]
    return b"".join(p if isinstance(p, bytes) else p.tobytes() for p in parts)


class PackedIds:
    """Reads ids packed by `pack_ids`, all at once or a block at a time."""

    def __init__(self, data: bytes):
        magic, self.n, self.blocks, wide = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a block of packed ids")
        at = HEADER.size

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, kind, count, at)
            at += found.nbytes
            return found

        self.least, self.width = take("<u4", self.blocks), take("u1", self.blocks)
        self.starts, counts = take("<u8", self.blocks).astype(np.int64), take("<u2", self.blocks)
        self.packed = take("u1", int(self.width.astype(np.int64).sum()) * (BLOCK // 8))
        self.place, self.value = take("u1", wide), take("<u4", wide)
        self.wide_ends = np.cumsum(counts, dtype=np.int64)
        self.wide_counts = counts

    def read(self, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids of blocks `first` to `last` (exclusive; all by default)."""
        last = self.blocks if last is None else min(last, self.blocks)
        if first >= last:
            return np.empty(0, np.uint32)
        above = np.zeros((last - first, BLOCK), np.uint32)
        width, starts = self.width[first:last], self.starts[first:last]
        for w in np.unique(width):
            rows = np.flatnonzero(width == w)
            planes = self.packed[starts[rows][:, None] + np.arange(int(w) * (BLOCK // 8))].reshape(len(rows), int(w), BLOCK // 8)
            kind = np.uint16 if w <= 16 else np.uint32
            values = np.zeros((len(rows), BLOCK), kind)
            for bit in range(w):
                values |= np.unpackbits(planes[:, bit], axis=1).astype(kind) << kind(bit)
            above[rows] = values
        wide = slice(int(self.wide_ends[first] - self.wide_counts[first]), int(self.wide_ends[last - 1]))
        block = np.repeat(np.arange(last - first), self.wide_counts[first:last])
        above[block, self.place[wide]] = self.value[wide]
        ids = (above + self.least[first:last, None]).ravel()
        return ids[: self.n - first * BLOCK]


def unpack_ids(data: bytes) -> np.ndarray:
    return PackedIds(data).read()


class _Segment(NamedTuple):
    doc_ids: list
    sizes: list[int]
    ids: list[bytes]


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int = 2) -> None:
    """Encode every whole text and write the ids to `path` in ascending doc_id order.

    Each document ends with `end_id`; null texts count as empty and give just that id.
    Repeated doc_ids stay separate documents, ordered by text; a null doc_id comes
    first. Reads doc_id and text only. An empty table gives an empty store.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, number = word_encoder(shared.value), TaskContext.get().partitionId(), 0
        segment, held = _Segment([], [], []), 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_buffer().to_pybytes()) + end
                segment.doc_ids.append(doc_id)
                segment.sizes.append(len(ids) // 4)
                segment.ids.append(ids)
                held += len(ids) // 4
                if held >= SEGMENT_IDS:
                    yield _segment_row(shard, number, segment)
                    segment, held, number = _Segment([], [], []), 0, number + 1
        if segment.sizes:
            yield _segment_row(shard, number, segment)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SEGMENTS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a store: doc_id, start, n_tokens, ids_crc32.

    `start` counts the ids of all documents before it; `ids_crc32` is the CRC-32 of the
    document's ids, end id included, as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(path)
    shards = segments.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("ids").over(before(Window.orderBy("shard"))), F.lit(0)).alias("shard_start"))
    in_shard = F.coalesce(F.sum("n_ids").over(before(Window.partitionBy("shard").orderBy("segment"))), F.lit(0))
    starts = segments.select("shard", "segment", in_shard.alias("in_shard")).join(shards, "shard")
    starts = starts.select("shard", "segment", (F.col("shard_start") + F.col("in_shard")).alias("segment_start"))
    docs = segments.select("shard", "segment", "doc_ids", "doc_sizes", "ids").mapInArrow(
        _document_rows, "shard int, segment int, doc_id long, in_segment long, n_tokens long, ids_crc32 long"
    )
    return docs.join(starts, ["shard", "segment"]).select(
        "doc_id", (F.col("segment_start") + F.col("in_segment")).alias("start"), "n_tokens", "ids_crc32"
    )


def _segment_row(shard: int, number: int, segment: _Segment) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(segment.ids), "<u4")
    columns = [
        pa.array([shard], pa.int32()), pa.array([number], pa.int32()), pa.array([len(ids)], pa.int64()),
        pa.array([segment.doc_ids], pa.list_(pa.int64())), pa.array([segment.sizes], pa.list_(pa.int32())),
        pa.array([pack_ids(ids)], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["shard", "segment", "n_ids", "doc_ids", "doc_sizes", "ids"])


def _document_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["shard", "segment", "doc_id", "in_segment", "n_tokens", "ids_crc32"]
    for batch in batches:
        for i in range(batch.num_rows):
            shard, number, doc_ids, sizes, packed = (batch.column(c)[i].as_py() for c in range(5))
            ids = memoryview(unpack_ids(packed).astype("<u4").tobytes())
            ends = np.cumsum(sizes, dtype=np.int64)
            starts = ends - sizes
            checks = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
            n = len(sizes)
            columns = [pa.array([shard] * n, pa.int32()), pa.array([number] * n, pa.int32()), pa.array(doc_ids, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(starts), pa.array(sizes, pa.int64()), pa.array(checks, pa.int64())], names)
