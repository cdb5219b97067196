"""Which beginnings conversations share, and what sharing them saves.

Conversations are sorted by their turns and cut into shards. The turns of a shard form a
trie, written down as balanced parentheses: one opens where a beginning first occurs and
closes after the last conversation that has it. All numbers of a beginning then follow
from its pair of parentheses, by ranks and cumulative sums between the two.

Only the beginnings of a shard's first and last conversation may go on in other shards.
They make up the shard's spine. Spines are merged in the order in which their beginnings
open, so that sums over that order, too, give what lies between opening and closing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivefleet.plans.session import materialize

#: Turns after which a shard is closed.
SHARD_TURNS = 500_000
#: Parentheses in a block whose least excess is kept.
WIDTH = 64
#: A turn in a path: MD5 of role and text, then the text's length, both in hex digits.
DIGEST, STEP = 32, 40
#: Conversation ids that are joined into one text before hashing.
IDS_AT_ONCE = 2_000

NODE_SCHEMA = (
    "shard long, node long, parent long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved long, ends_sha256 string, key string, parent_key string, n_chars long, opens_late boolean, ends_late boolean, ends array<string>"
)


class Parentheses:
    """Balanced parentheses with the least excess of blocks, of pairs of blocks, and so on."""

    def __init__(self, opens: np.ndarray):
        self.excess = np.cumsum(np.where(opens, 1, -1))
        never = len(opens) + 1
        lows = np.append(self.excess, np.full(-len(opens) % WIDTH, never)).reshape(-1, WIDTH).min(axis=1)
        self.levels = []
        while not self.levels or len(lows) > 1:
            lows = np.append(lows, np.full(2 + len(lows) % 2, never))  # there is always a next block
            self.levels.append(lows)
            lows = lows[:-2].reshape(-1, 2).min(axis=1)
        self.levels.append(np.append(lows, [never, never]))

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """Where the parentheses that open at these places close: the first place after
        them with less excess."""
        target, found = self.excess[at], np.full(len(at), -1)
        block, level = at // WIDTH, np.zeros(len(at), np.int64)
        far = self._scan(np.arange(len(at)), at + 1, block, target, found)
        block += 1
        searching = far
        for height, lows in enumerate(self.levels):
            pairs = []
            while len(searching):
                level[searching] = height
                searching = searching[lows[block[searching]] >= target[searching]]
                block[searching] += 1
                # a block that begins a pair is asked together with the other one
                begins = block[searching] % 2 == 0
                pairs.append(searching[begins])
                searching = searching[~begins]
            searching = np.concatenate(pairs) if pairs else searching
            block[searching] //= 2
        for height in range(len(self.levels) - 1, 0, -1):
            down = far[level[far] == height]
            block[down] *= 2
            block[down] += self.levels[height - 1][block[down]] >= target[down]
            level[down] -= 1
        self._scan(far, block[far] * WIDTH, block[far], target, found)
        return found

    def _scan(self, left: np.ndarray, place: np.ndarray, block: np.ndarray, target: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Look from `place` to the end of `block` for less excess than the target; returns
        what is not found there."""
        missing = []
        while len(left):
            inside = (place // WIDTH == block) & (place < len(self.excess))
            missing.append(left[~inside])
            left, place, block = left[inside], place[inside], block[inside]
            hit = self.excess[place] < target[left]
            found[left[hit]] = place[hit]
            left, place, block = left[~hit], place[~hit] + 1, block[~hit]
        return np.concatenate(missing) if missing else left


def shared_beginnings(turns: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every distinct beginning of the conversations in `turns`, from the empty one on.

    `turns` has conv_id, position, role and text, one row per turn; a row without a
    position says that there is a conversation, if only an empty one. Turns are equal if
    role and text are; null counts as empty. Turns of one position have some fixed order,
    and a repeated row is a turn of its own. Rows without a conv_id belong to no
    conversation and are left out. Other columns may have any name. Without conversations
    there is no beginning, not even the empty one.

    A conversation takes 40 bytes a turn in one task, however long its texts are.

    Returns per beginning: conv_id, the smallest of the conversations that have it; depth,
    its number of turns; parent_conv_id, the conv_id of the beginning without its last
    turn; n_convs, the conversations that have it; n_children, the beginnings with one turn
    more; n_leaves, those after it that nothing follows, itself perhaps included;
    saved_chars, what storing shared turns once saves in it and all that follow; and
    ends_sha256, the SHA-256 of the ids, in order and joined by commas, of the
    conversations that end with it.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    step = F.concat(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(F.char_length(text)), STEP - DIGEST, "0"))
    placed = F.when(F.col("position").isNotNull(), F.struct("position", role.alias("role"), F.xxhash64(text).alias("by_text"), step.alias("step")))
    steps = F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["step"])
    paths = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), placed.alias("turn")).groupBy("conv_id").agg(F.array_join(steps, "").alias("path"))
    in_order = materialize(paths, "trie-paths").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = materialize(in_order.select("conv_id", "path").mapInArrow(lambda batches: build_shards(batches, shard_turns), NODE_SCHEMA), "trie-shards")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256"]
    spine = nodes.where("key IS NOT NULL")
    merged = materialize(merge_spines(spine), "trie-spine")
    above = merged.select(F.col("key").alias("above"), F.col("conv_id").alias("above_conv_id"))
    parents = spine.select("shard", F.col("node").alias("parent"), F.col("key").alias("above")).join(above, "above")
    inner = nodes.where("key IS NULL")
    below_spine = inner.where("parent_conv_id IS NULL").drop("parent_conv_id").join(parents, ["shard", "parent"]).withColumnRenamed("above_conv_id", "parent_conv_id")
    top = merged.join(above, F.col("parent_key") == F.col("above"), "left").withColumnRenamed("above_conv_id", "parent_conv_id")
    top = top.join(hash_ends(spine), "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    parts = [part.select(columns) for part in (inner.where("parent_conv_id IS NOT NULL"), below_spine, top)]
    return parts[0].union(parts[1]).union(parts[2]).withColumnRenamed("saved", "saved_chars")


def build_shards(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted conversations (conv_id, path) into shards and describe their beginnings."""
    numbers = count(TaskContext.get().partitionId() << 32)
    ids, paths, size = [], [], 0
    for batch in batches:
        for conv_id, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids.append(conv_id)
            paths.append(path)
            size += 1 + len(path) // STEP
            if size >= shard_turns:
                yield from describe_shard(next(numbers), ids, paths)
                ids, paths, size = [], [], 0
    if ids:
        yield from describe_shard(next(numbers), ids, paths)


def describe_shard(number: int, ids: list[int], paths: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of NODE_SCHEMA for the beginnings of sorted conversations.

    Rows of the spine have a key. Their numbers of leaves, children and saved characters
    leave out what lies at or below further rows of the spine.
    """
    n = len(ids)
    depths = np.array([len(p) // STEP for p in paths])
    steps = np.frombuffer("".join(paths).encode(), f"S{STEP}")
    at = np.cumsum(depths) - depths
    shared = _shared_steps(steps, at, depths)
    opened = depths - shared
    opened[0] += 1  # the empty beginning
    closed = np.append(depths[:-1] - shared[1:], depths[-1] + 1)
    bits = np.repeat(np.tile([True, False], n), np.stack([opened, closed], axis=1).ravel())
    opens = np.flatnonzero(bits)
    closes = Parentheses(bits).find_close(opens)

    # beginnings are numbered as they open; those from `node` up to `until` start with it
    nodes = np.arange(len(opens))
    first = np.repeat(np.arange(n), opened)
    depth = nodes - np.repeat(np.cumsum(opened) - opened, opened) + np.where(first > 0, shared[first] + 1, 0)
    until = np.cumsum(bits)[closes]
    by_depth = np.sort(depth * len(nodes) + nodes)
    parent = by_depth[np.searchsorted(by_depth, (depth - 1) * len(nodes) + nodes) - 1] % len(nodes)
    parent[0] = -1
    ends_at = np.bincount(np.cumsum(opened) - 1, minlength=len(nodes))
    below = lambda values: (total := np.append(0, np.cumsum(values)))[until] - total[nodes]
    n_convs = below(ends_at)
    ids = np.array(ids)
    smallest = np.minimum.reduceat(np.append(ids, ids[-1]), np.stack([first, first + n_convs], axis=1).ravel())[::2]
    last_step = steps[np.maximum(at[first] + depth - 1, 0)] if len(steps) else np.full(len(nodes), b"0" * STEP)
    n_chars = np.frombuffer(bytes.fromhex("".join(s[DIGEST:].decode() for s in last_step.tolist())), ">u4").astype(np.int64)
    n_chars[0] = 0

    left, right = nodes <= depths[0], closes >= len(bits) - depths[-1] - 1
    spine = left | right
    leaves = ~np.append(bits[1:], False)[opens]  # opened and closed at once
    n_leaves, saved = below(leaves & ~spine), below(np.where(spine, 0, (n_convs - 1) * n_chars))
    n_children = np.bincount(parent[1:], minlength=len(nodes))
    lower = np.flatnonzero(spine)[1:]
    for values, of_lower in ((n_leaves, n_leaves[lower]), (saved, saved[lower]), (n_children, 1)):
        np.subtract.at(values, parent[lower], of_lower)

    keys = np.full(len(nodes), None, object)
    keys[left] = _keys(paths[0])
    keys[right] = _keys(paths[-1])
    ends = [",".join(map(str, ids[f : f + e].tolist())) if e and not s else "" for f, e, s in zip(first.tolist(), ends_at.tolist(), spine.tolist())]
    pieces = [
        [",".join(map(str, ids[i : min(i + IDS_AT_ONCE, f + e)].tolist())) for i in range(f, f + e, IDS_AT_ONCE)] if s else None
        for f, e, s in zip(first.tolist(), ends_at.tolist(), spine.tolist())
    ]
    above = np.where(nodes > 0, parent, 0)
    columns = [
        np.full(len(nodes), number), nodes, parent, depth, smallest, pa.array(smallest[above], mask=spine[above] | spine), n_convs, n_children, n_leaves,
        saved, [hashlib.sha256(e.encode()).hexdigest() for e in ends], keys, np.where(spine & (nodes > 0), keys[above], None), n_chars, ~left, right, pieces,
    ]
    kinds = dict(part.split(" ") for part in NODE_SCHEMA.split(", "))
    arrow = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "array<string>": pa.list_(pa.string())}
    rows = pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, arrow[kind]) for c, kind in zip(columns, kinds.values())], list(kinds))
    for start in range(0, len(nodes), 10_000):
        yield rows.slice(start, 10_000)


def _shared_steps(steps: np.ndarray, at: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """How many steps each path has in common with the one before it."""
    most = np.append(0, np.minimum(depths[1:], depths[:-1]))
    path = np.repeat(np.arange(len(depths)), most)
    step = np.arange(len(path)) - np.repeat(np.cumsum(most) - most, most)
    differ = np.flatnonzero(steps[at[path] + step] != steps[at[path - 1] + step])[::-1]
    most[path[differ]] = step[differ]  # the first difference is written last
    return most


def _keys(path: str) -> list[str]:
    """A digest for each beginning of a path."""
    digest = hashlib.md5()
    keys = [digest.hexdigest()]
    for start in range(0, len(path), STEP):
        digest.update(path[start : start + DIGEST].encode())
        keys.append(digest.hexdigest())
    return keys


def merge_spines(spine: DataFrame) -> DataFrame:
    """One row for each beginning of the shards' spines, with its numbers for all shards.

    A beginning opens on the path of some shard's first or last conversation and is last
    seen on another. What the paths in between open lies within it. Only two rows per
    shard are put in order as a whole.
    """
    one = (
        spine.groupBy("key")
        .agg(
            F.min(F.struct("shard", "opens_late", "depth")).alias("opens"),
            F.max(F.struct("shard", "ends_late")).alias("ends"),
            F.first("parent_key").alias("parent_key"),
            F.first("n_chars").alias("n_chars"),
            F.min("conv_id").alias("conv_id"),
            *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")),
        )
        .select("*", "opens.depth", F.struct("opens.shard", F.col("opens.opens_late").alias("late")).alias("path"))
    )
    children = one.where("parent_key IS NOT NULL").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))
    one = one.join(children, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    one = one.withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).withColumn("saved", F.col("saved") + (F.col("n_convs") - 1) * F.col("n_chars"))

    both = F.explode(F.array(F.lit(False), F.lit(True)))
    empty = spine.select("shard", both.alias("late")).distinct().select(F.struct("shard", "late").alias("path"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved"))
    so_far = Window.orderBy("path")
    paths = one.select("path", "n_leaves", "saved").union(empty).groupBy("path").agg(F.sum("n_leaves").alias("leaves"), F.sum("saved").alias("chars"))
    paths = paths.select("path", *(F.sum(c).over(so_far).alias(f"{c}_after") for c in ("leaves", "chars")), *((F.sum(c).over(so_far) - F.col(c)).alias(f"{c}_before") for c in ("leaves", "chars")))
    on_path = Window.partitionBy("path").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    one = one.withColumn("leaves_above", F.coalesce(F.sum("n_leaves").over(on_path), F.lit(0))).withColumn("chars_above", F.coalesce(F.sum("saved").over(on_path), F.lit(0)))
    one = one.join(paths.select("path", "leaves_before", "chars_before"), "path")
    last = paths.select(F.col("path").alias("last_path"), "leaves_after", "chars_after")
    return one.join(last, F.struct(F.col("ends.shard").alias("shard"), F.col("ends.ends_late").alias("late")) == F.col("last_path")).select(
        "key", "parent_key", "conv_id", "depth", "n_convs", "n_children",
        (F.col("leaves_after") - F.col("leaves_before") - F.col("leaves_above")).alias("n_leaves"),
        (F.col("chars_after") - F.col("chars_before") - F.col("chars_above")).alias("saved"),
    )


def hash_ends(spine: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each beginning of the spines.

    The ids of one beginning are hashed one after the other, as SHA-256 asks for, but are
    never held together, however many there are.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda: pa.RecordBatch.from_pydict({"key": [current], "ends_sha256": [sha.hexdigest()]})
        current, sha = None, None
        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                if key == current:
                    sha.update(b",")
                else:
                    if current is not None:
                        yield row()
                    current, sha = key, hashlib.sha256()
                sha.update(ids.as_py().encode())
        if current is not None:
            yield row()

    pieces = spine.select("key", "shard", F.posexplode("ends").alias("piece", "ids"))
    in_order = pieces.repartition("key").sortWithinPartitions("key", "shard", "piece")
    return in_order.select("key", "ids").mapInArrow(digest, "key string, ends_sha256 string")
