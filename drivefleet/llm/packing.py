"""Pack documents into training sequences of several permitted lengths.

Pieces are placed by best fit, longest first: into the open sequence that they fill most
closely. If none has room, a new one is opened in the length that costs least for what it
can hold, given the pieces still to come. In the end every sequence shrinks to the
shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivefleet.plans.session import materialize

CAPACITIES = (1024, 2048, 4096, 8192)
#: Pieces that are packed together.
PIECES_PER_GROUP = 4096
#: Sequence length at which attention costs as much as everything else.
ATTENTION_LENGTH = 32_768

PACKED = "doc_id long, piece int, piece_start long, n_tokens int, sequence_id long, sequence_length int, sequence_start int"


def training_cost(length: int) -> float:
    """Relative cost of one training sequence: linear, plus attention's square."""
    return length * (1 + length / ATTENTION_LENGTH)


def best_fit(lengths: np.ndarray, capacities: Sequence[int] = CAPACITIES, cost: Callable[[int], float] = training_cost) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place pieces (1 to max(capacities) tokens each) in bins.

    Returns each piece's bin and start within it, and each bin's final capacity.
    """
    capacities = sorted(capacities)
    order = np.argsort(-lengths, kind="stable")
    ranked = lengths[order]
    # tokens in the pieces from a given rank on, and the first rank of pieces up to a length
    rest = np.append(np.cumsum(ranked[::-1])[::-1], 0).tolist()
    first = np.searchsorted(-ranked, -np.arange(capacities[-1] + 1)).tolist()
    bins, starts = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacities[-1] + 1)]
    opened: list[int] = []
    used: list[int] = []
    rooms = 0  # bit r is set if a bin has exactly r tokens of room
    for rank, (piece, length) in enumerate(zip(order.tolist(), ranked.tolist())):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            price = lambda c: cost(c) / (length + min(c - length, rest[max(rank + 1, first[c - length])]))
            room = min((c for c in capacities if c >= length), key=price)
            chosen = len(opened)
            opened.append(room)
            used.append(0)
        bins[piece], starts[piece] = chosen, used[chosen]
        used[chosen] += length
        if room > length:
            by_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    final = np.asarray(capacities)[np.searchsorted(capacities, used)] if used else np.empty(0, np.int64)
    return bins, starts, final


def pack_documents(lengths: DataFrame, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """Pack documents, given doc_id and n_tokens, into sequences.

    Documents longer than the longest sequence are cut into pieces of that length and a
    rest; nothing is dropped. Null or zero lengths hold no token and give no row. A
    repeated doc_id is packed as often as it occurs. Pieces meet in groups of bounded
    size, drawn by row, so no source, length or shared id can crowd one task. `lengths`
    should be a stored table, whose rows keep their order when a task runs again.

    Returns one row per piece: doc_id, piece (from 0), piece_start and n_tokens within
    the document, sequence_id, sequence_length, sequence_start (the offset in it).
    """
    longest = max(capacities)
    cuts = F.sequence(F.lit(0), F.floor((F.col("n_tokens") - 1) / longest).cast("int"))
    pieces = lengths.where("n_tokens > 0").select(F.col("doc_id").cast("long").alias("doc_id"), "n_tokens", F.monotonically_increasing_id().alias("row")).select("*", F.explode(cuts).alias("piece"))
    start = F.col("piece").cast("long") * longest
    pieces = pieces.select("doc_id", "row", "piece", start.alias("piece_start"), F.least(F.col("n_tokens") - start, F.lit(longest)).cast("int").alias("n_tokens"))
    groups = -(-pieces.count() // PIECES_PER_GROUP) or 1
    group = F.pmod(F.xxhash64("row", "piece", F.lit("pack")), F.lit(groups))
    capacities = tuple(capacities)

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_tokens", "doc_id", "piece"], ignore_index=True)
        bins, starts, final = best_fit(rows["n_tokens"].to_numpy(np.int64), capacities)
        return rows.assign(sequence_id=key[0] * (PIECES_PER_GROUP * 64) + bins, sequence_length=final[bins], sequence_start=starts).drop(columns="group")

    return pieces.withColumn("group", group).drop("row").groupBy("group").applyInPandas(pack, PACKED)


def pack_texts(docs: DataFrame, definition: str, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """Count the tokens of every whole text, one end token included, and pack them."""
    from drivefleet.llm.tokens import count_tokens

    counted = count_tokens(docs, definition).withColumn("n_tokens", F.col("n_tokens") + 1)
    return pack_documents(materialize(counted, "token-counts"), capacities)
