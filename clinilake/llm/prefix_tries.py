"""The tree of everything that conversations have in common from their start.

Conversations that begin with the same turns share a path from the root. Each node of the tree
says how many conversations pass it, how it branches, and how many bytes of text need not be
read again if what is known at a node is kept for all that pass it.

Conversations are dealt in the order of their turns, so each task gets the conversations between
two others. It packs their tree as a double array: the children of a node stand at its BASE plus the
number of their turn, where CHECK names the node. All conversations then step through the arrays
together. Only nodes on the way to the first or last conversation of a task can also be found by
other tasks. Their sums are added up afterwards, less what two neighbours have both counted.

A turn is known by a 64-bit hash of its role and text and by its length; a wrong match would need
two such turns after the same beginning. Null lists are empty, and null turns, roles and texts are
empty texts. A conversation without turns only passes the root. Rows without an id take no part.
A repeated id counts once for each row, and extra columns are ignored. Many equal conversations are
spread over tasks like others, but the digest of their ids is made by one task, a block at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinilake.llm.stored import stored
from clinilake.operators.joins import broadcast_if_small

#: Turns for which one task packs a tree, on average.
TURNS_PER_TASK = 500_000

FREE, TOP = -1, -2

NODE = "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
FOUND = f"{NODE}, ends_sha256 string, task int, ids string, first array<long>, last array<long>"
RESULT = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NO_ENDS = hashlib.sha256(b"").hexdigest()


def ordered_turns(turn: str = "turn", role: str = "role", text: str = "text") -> Column:
    """An aggregate: the turns of a conversation as a list of ``role, text``, by number, those without one first."""
    entry = F.struct(F.col(turn).isNotNull().alias("numbered"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    return F.transform(F.array_sort(F.collect_list(entry)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


class DoubleArray:
    """A tree whose nodes are slots; the child of slot s by turn t is slot ``base[s] + t`` if ``check`` there is s."""

    def __init__(self):
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, FREE)
        self.check[0] = TOP
        self.free = 1  # all slots before are taken

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, FREE))

    def _free_slots(self, count: int) -> np.ndarray:
        width = 2 * count + 64
        while True:
            self._reserve(self.free + width)
            found = np.flatnonzero(self.check[self.free : self.free + width] == FREE)
            if len(found) >= max(1, count):
                self.free += int(found[0])
                return found[:count] - found[0] + self.free
            width *= 2

    def _place(self, parent: int, turns: np.ndarray) -> None:
        """Find the first base at which the slots of all children are free."""
        apart, at = turns - turns[0], self.free
        width = max(1, 65_536 // len(turns))
        while True:
            self._reserve(at + width + int(apart[-1]))
            fits = (self.check[np.arange(at, at + width)[:, None] + apart] == FREE).all(1)
            if fits.any():
                break
            at += width
        slots = at + int(fits.argmax()) + apart
        self.base[parent], self.check[slots] = slots[0] - turns[0], parent

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Give children to nodes that have none; those of one node stand together, by ascending turn."""
        first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        counts = np.diff(np.append(first, len(parents)))
        for i in np.flatnonzero(counts > 1):
            self._place(parents[first[i]], turns[first[i] : first[i] + counts[i]])
        single = first[counts == 1]
        slots = self._free_slots(len(single))
        self.base[parents[single]], self.check[slots] = slots - turns[single], parents[single]

    def step(self, slots: np.ndarray, turns: np.ndarray) -> np.ndarray:
        reached = self.base[slots] + turns
        if (self.check[reached] != slots).any():
            raise LookupError("a conversation leaves the tree")
        return reached


def _path_keys(turns: np.ndarray) -> list[bytes]:
    """A name for each beginning of some turns, from none to all of them."""
    digest, keys = hashlib.blake2b(digest_size=16), []
    keys.append(digest.digest())
    for i in range(0, len(turns), 2):
        digest.update(turns[i : i + 2].tobytes())
        keys.append(digest.digest())
    return keys


def _packed(convs: np.ndarray, turns: np.ndarray, bounds: np.ndarray, task: int) -> pa.RecordBatch:
    """The nodes of sorted conversations; those that other tasks may find too have a key."""
    lengths, hashes, sizes = np.diff(bounds) // 2, turns[::2], turns[1::2]
    numbers = np.unique(hashes, return_inverse=True)[1]
    tree, at, rows = DoubleArray(), np.zeros(len(convs), np.int64), np.arange(len(convs))
    levels = [(np.zeros(1, np.int64), np.array([len(convs)]), convs.min(keepdims=True), np.zeros(1, np.int64))]
    while len(rows := rows[lengths[rows] >= len(levels)]):
        where = bounds[rows] // 2 + len(levels) - 1
        parents, taken = at[rows], numbers[where]
        new = np.flatnonzero(np.append(True, (parents[1:] != parents[:-1]) | (taken[1:] != taken[:-1])))
        tree.add(parents[new], taken[new])
        at[rows] = tree.step(parents, taken)
        levels.append((at[rows[new]], np.diff(np.append(new, len(rows))), np.minimum.reduceat(convs[rows], new), sizes[where[new]]))

    slots, members, low, size = (np.concatenate(x) for x in zip(*levels))
    depth = np.repeat(np.arange(len(levels)), [len(level[0]) for level in levels])
    parent = tree.check[slots]
    children = np.bincount(parent[1:], minlength=len(tree.check))
    smallest = np.zeros(len(tree.check), np.int64)
    smallest[slots] = low
    leaves, saved = np.zeros((2, len(tree.check)), np.int64)
    leaves[slots], saved[slots] = children[slots] == 0, (members - 1) * size
    for own, *_ in levels[:0:-1]:
        np.add.at(leaves, tree.check[own], leaves[own])
        np.add.at(saved, tree.check[own], saved[own])

    keys = np.full(len(tree.check), None, object)
    edges = [turns[bounds[i] : bounds[i + 1]] for i in (0, len(convs) - 1)]
    for row, edge in zip((0, len(convs) - 1), edges):
        path = _path_keys(edge)
        slot = at[row]
        for key in reversed(path):
            keys[slot] = key
            slot = tree.check[slot]
    ends = np.full(len(tree.check), None, object)
    starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    names = list(map(str, convs.tolist()))
    for slot, a, b in zip(at[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(names)]):
        ends[slot] = ",".join(names[a:b])

    shared = np.array([k is not None for k in keys[slots]])
    above = np.where(parent == TOP, None, keys[parent])
    known = np.array([k is not None for k in above]) | (parent == TOP)
    texts = ends[slots]
    columns = [
        pa.array(keys[slots], pa.binary()),
        pa.array(above, pa.binary()),
        pa.array(low),
        pa.array(depth),
        pa.array(smallest[parent], mask=known),
        pa.array(members),
        pa.array(children[slots]),
        pa.array(leaves[slots]),
        pa.array(saved[slots]),
        pa.array([None if s else hashlib.sha256(t.encode()).hexdigest() if t else NO_ENDS for t, s in zip(texts, shared)], pa.string()),
        pa.array(np.full(len(slots), task, np.int32)),
        pa.array(np.where(shared, texts, None), pa.string()),
        *(pa.array([edge.tolist(), *[None] * (len(slots) - 1)], pa.list_(pa.int64())) for edge in edges),  # with the root
    ]
    return pa.record_batch(columns, names=[c.split()[0] for c in FOUND.split(", ")])


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [b for b in batches if b.num_rows]
    if not rows:
        return
    lists = pa.concat_arrays([b.column("turns") for b in rows])
    bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    convs = np.concatenate([b.column("conv_id").to_numpy() for b in rows])
    found = _packed(convs, lists.flatten().to_numpy(), bounds, TaskContext.get().partitionId())
    for start in range(0, found.num_rows, 10_000):
        yield found.slice(start, 10_000)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Turns with which both begin."""
    size = min(len(a), len(b))
    differ = np.flatnonzero(a[:size] != b[:size])
    return int(differ[0] if len(differ) else size) // 2


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to take off the nodes between one task's last conversation and the next one's first.

    A node that both have is one child of its parent, and of the conversations that pass it, one still has to
    read its text. The last conversation of a task is no leaf of its own if the next goes on from it or equals it.
    """
    for batch in batches:
        for row in batch.to_pylist():
            last, after = np.array(row["last"], np.int64), np.array(row["after"], np.int64)
            both, keys = _common(last, after), _path_keys(last)
            counts = np.zeros((len(SUMS), len(keys)), np.int64)
            counts[1, :both] = -1
            counts[2] = -int(2 * both == len(last))
            counts[3, : both + 1] = np.append(0, last[1 : 2 * both : 2])[::-1].cumsum()[::-1]
            yield pa.record_batch([pa.array(keys, pa.binary()), *map(pa.array, counts)], names=["key", *SUMS])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of all ids of a node, from blocks that are sorted by node and task."""
    key, digest = None, None
    for batch in batches:
        for own, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if own == key:
                digest.update(b"," + ids.encode())
                continue
            if key is not None:
                yield pa.record_batch({"key": pa.array([key], pa.binary()), "ends_sha256": [digest.hexdigest()]})
            key, digest = own, hashlib.sha256(ids.encode())
    if key is not None:
        yield pa.record_batch({"key": pa.array([key], pa.binary()), "ends_sha256": [digest.hexdigest()]})


def prefix_nodes(conversations: DataFrame, turns_per_task: int = TURNS_PER_TASK) -> DataFrame:
    """A row for each different beginning of the conversations ``conv_id, turns``, a list of ``role, text``.

    ``conv_id`` is the smallest id that passes the node and ``parent_conv_id`` that of its parent; ``n_convs`` pass it,
    ``saved_tokens`` are the bytes of text in its subtree that all but the first conversation find already read, and
    ``ends_sha256`` is a digest of the ids that end there.
    """
    spark = conversations.sparkSession
    turn = lambda t: F.array(F.xxhash64(F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))), F.coalesce(F.octet_length(t["text"]), F.lit(0)).cast("long"))
    turns = F.flatten(F.transform(F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType)), turn))
    hashed = stored(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long"), turns.alias("turns")))
    total = hashed.agg(F.sum(F.size("turns") / 2 + 1)).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(total // turns_per_task))
    dealt = hashed.repartitionByRange(tasks, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    found = stored(dealt.mapInArrow(_trees, FOUND))

    edges = found.filter("first is not null").select("task", "last", F.lead("first").over(Window.orderBy("task")).alias("after"))  # one row a task
    twice = edges.filter("after is not null").mapInArrow(_counted_twice, "key binary, " + ", ".join(f"{c} long" for c in SUMS))
    parts = found.filter("key is not null")
    merged = parts.unionByName(twice, allowMissingColumns=True).groupBy("key")
    merged = merged.agg(F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *(F.sum(c).alias(c) for c in SUMS))
    ends = parts.filter("ids is not null").select("key", "task", "ids").repartition("key").sortWithinPartitions("key", "task").mapInArrow(_digests, "key binary, ends_sha256 string")
    merged = stored(merged.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))))

    names = [c.split()[0] for c in RESULT.split(", ")]
    own = found.filter("key is null")
    parents = broadcast_if_small(merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")))
    below = own.filter("parent_key is not null").drop("parent_conv_id").select("parent_key", *(c for c in names if c != "parent_conv_id"))
    below = below.union(merged.filter("depth > 0").select(*below.columns)).join(parents, "parent_key").select(*names)
    root = merged.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(*names)
    return own.filter("parent_key is null").select(*names).union(below).union(root)
