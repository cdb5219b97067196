"""Fingerprints that tell how alike two texts are: quartile bucket digests.

Every run of three bytes is hashed into a bucket. The digest says for each bucket in
which quartile its count lies, and how long the text is, so texts that share most of
their triplets have nearly the same digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 256
#: Bytes whose triplets are hashed at a time.
CHUNK = 1 << 20
#: Penalty for a bucket whose quartile differs by 0 to 3.
STEPS = np.array([0, 1, 2, 6])
#: Penalties from which two digests count as entirely different: as many as unrelated
#: buckets would bring on average.
WORST = 416
FACTORS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))

EDITED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def digest(text: bytes) -> np.ndarray:
    """Length code and the quartile (0 to 3) of every bucket, as small integers.

    Texts under three bytes have no triplet: all their buckets are 0.
    """
    counts = np.zeros(BUCKETS, np.int64)
    data = np.frombuffer(text, np.uint8)
    for at in range(0, max(len(data) - 2, 0), CHUNK):
        part = data[at : at + CHUNK + 2].astype(np.uint32)
        mixed = part[:-2] * FACTORS[0] + part[1:-1] * FACTORS[1] + part[2:] * FACTORS[2]
        counts += np.bincount(mixed >> np.uint32(24), minlength=BUCKETS)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    length = min(255, round(8 * np.log2(1 + len(text))))
    return np.append(length, (counts[:, None] > quartiles).sum(axis=1)).astype(np.uint8)


def to_text(found: np.ndarray) -> str:
    """A digest as hex: two digits of length, then four buckets in two digits."""
    codes = found[1:].reshape(-1, 4)
    return bytes([found[0]]).hex() + (codes[:, 0] << 6 | codes[:, 1] << 4 | codes[:, 2] << 2 | codes[:, 3]).astype(np.uint8).tobytes().hex()


def from_text(text: str) -> np.ndarray:
    data = np.frombuffer(bytes.fromhex(text), np.uint8)
    return np.append(data[0], (data[1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3).ravel()).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal digests, down to 0 where the difference reaches its bound."""
    apart = np.abs(a.astype(np.int64) - b)
    return 1 - min(WORST, int(STEPS[apart[1:]].sum()) + int(apart[0])) / WORST


def edit_robustness(docs: DataFrame) -> DataFrame:
    """How well digests see through an edit, for every document.

    The edit replaces the last third of a text (rounded down, in code points) with as
    much of the beginning of the next document, or all of it if that is shorter. Next
    means next in descending doc_id; the last document is followed by the first. A
    single document follows itself. Null texts count as empty and a null doc_id as the
    smallest; rows that repeat a doc_id follow each other by text. Reads doc_id and text
    only. An empty table gives no rows.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next, the likeness to the edited text and to the next document.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("doc_id").cast("double"), F.lit(float(-(2**63)))).alias("place"),
    )
    return _with_next_document(texts).mapInArrow(_edit, EDITED)


def _with_next_document(texts: DataFrame) -> DataFrame:
    """Deal texts to partitions by descending doc_id, each followed by its successor.

    Places, which are rounded ids, only say where to cut; equal ones stay together.

    The first document of every partition is also sent to the partition before it, so
    that neighbours meet without a sort of everything in one task.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = texts.approxQuantile("place", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []
    splits = [-float("inf"), *sorted(set(cuts or [])), float("inf")]
    if len(splits) > 2:
        texts = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(texts)
    else:
        texts = texts.withColumn("range", F.lit(0.0))
    texts = texts.withColumn("part", (len(splits) - 2 - F.col("range")).cast("int"))
    # one row per partition, so these lists are no longer than the list of cuts
    heads = sorted((r["part"], r["head"]) for r in texts.groupBy("part").agg(F.max("doc_id").alias("head")).collect())
    before = [(heads[i - 1][0], head) for i, (_, head) in enumerate(heads)]
    guests = texts.sparkSession.createDataFrame(before, "guest_part int, head long")
    dealt = texts.join(F.broadcast(guests), F.col("doc_id").eqNullSafe(F.col("head")) & F.col("guest_part").isNotNull(), "left")
    copies = F.array(F.struct("part", F.lit(False).alias("guest")), F.struct(F.col("guest_part").alias("part"), F.lit(True).alias("guest")))
    return (
        dealt.select("doc_id", "text", F.explode(F.filter(copies, lambda c: c.part.isNotNull())).alias("copy"))
        .select("doc_id", "text", "copy.part", "copy.guest")
        .repartitionById(len(splits) - 1, F.col("part"))
        .sortWithinPartitions("guest", F.desc_nulls_last("doc_id"), "text")
        .select("doc_id", "text", "guest")
    )


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last = None
    for batch in batches:
        rows = []
        for doc_id, text, guest in zip(batch.column(0), batch.column(1), batch.column(2)):
            doc = (doc_id.as_py(), text := text.as_py(), digest(text.encode()))
            if last is not None:
                rows.append(_compare(*last, *doc[1:]))
            last = doc
            if guest.as_py():
                last = None
                break
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()))],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )
        if last is None and rows:
            for _ in batches:  # copies of a repeated first document
                pass


def _compare(doc_id: int, text: str, own: np.ndarray, following: str, next_own: np.ndarray) -> tuple:
    cut = len(text) // 3
    edited = (text[: len(text) - cut] + following[:cut]).encode()
    changed = digest(edited)
    return doc_id, len(text), hashlib.sha256(edited).hexdigest(), to_text(own), to_text(changed), likeness(own, changed), likeness(own, next_own)
