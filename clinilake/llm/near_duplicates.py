"""Near-duplicate documents by weighted MinHash signatures of their word shingles.

A document is the multiset of its windows of five words. Two documents are near
duplicates if their multisets overlap by 0.8 or more: the smaller count of each
shingle over the larger, summed up. A class joins documents that such links connect.

Signatures follow BagMinHash. A shingle's weight is cut into levels, which double
in size. Each level of each shingle is a Poisson process: a stream of points in
time, and each point falls on one register of the signature. A point counts if
its height is below the shingle's weight. A register keeps its earliest point, and
a process ends once it is later than all registers. Two signatures then agree in a
register with exactly the probability of the weighted overlap.

Documents that agree in a band of registers share a bucket. Each document first meets the
one that most candidates share, which puts nearly all copies into the class of their
original. Where the documents of a bucket are still in several classes, every two of
different classes are then compared, so no link between classes is missed. Large buckets
are compared in tiles of a bounded size. A comparison looks at a sketch: one byte of each
register, and how many shingles fall into each of some bins. The shingles themselves are
compared only if enough registers agree and the bins allow an overlap of 0.8.

Texts of one to four words are one shingle. Equal texts are always in one class,
except null texts, which are alone in theirs. Texts without a word are only
duplicates of equal texts. Repeated rows are equal texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.llm.graphs import components
from clinilake.llm.stored import stored
from clinilake.llm.text import TextSlice, mix, range_hashes, slices
from clinilake.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8

#: With four registers a band, documents with an overlap of 0.8 share one of 24 bands in all but 3 cases in a million.
BANDS = 24
BAND_REGISTERS = 4

#: Registers of 96 in which two documents agree at least to have their shingles counted; at an overlap of 0.8, they agree in 77 on average, and in fewer than 56 in one case of a million.
AGREEING = 56

#: Bins of a sketch, and the largest count that one keeps.
BINS = 256
MOST = 65535

#: Documents of a bucket that are compared with each other in one go; larger buckets are cut into parts of this size.
TILE_MEMBERS = 2000

#: Nodes that are broadcast at most, as 8-byte hashes.
BROADCAST_NODES = 2_000_000

GOLDEN = np.uint64(0x9E3779B97F4A7C15)

PAIR = "a long, b long, component long, other long"


def shingles(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of every shingle."""
    first, hashes = texts.windows(SHINGLE_WORDS)
    counts = np.diff(texts.word_bounds)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole = range_hashes(texts.words, texts.word_bounds[short], texts.word_bounds[short + 1])
    return np.concatenate([texts.text_of_word[first], short]), np.concatenate([hashes, whole])


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def signatures(owner: np.ndarray, hashes: np.ndarray, n: int, registers: int = BANDS * BAND_REGISTERS) -> np.ndarray:
    """A row of ``registers`` values for each of ``n`` bags; equal values are the same point of the same process."""
    order = np.lexsort((hashes, owner)) if len(owner) < 64 else np.argsort(mix(hashes + owner.astype(np.uint64) * GOLDEN))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    weights = np.diff(np.append(at, len(hashes)))
    owner, seeds = owner[at], hashes[at]
    processes = [(owner, mix(seeds), np.zeros(len(at)), np.ones(len(at)), weights)]
    low = 1
    while (deep := np.flatnonzero(weights > low)).size:  # levels [1, 2), [2, 4), [4, 8) ...
        size = np.full(len(deep), float(low))
        processes.append((owner[deep], mix(seeds[deep] + np.uint64(low * int(GOLDEN) % (1 << 64))), size, size, weights[deep]))
        low *= 2
    owner, seeds, base, width, weights = (np.concatenate(x) for x in zip(*processes))
    earliest = np.full(n * registers, np.inf)
    time = np.zeros(len(owner))
    while len(owner):
        seeds = seeds + GOLDEN
        draw = mix(seeds)
        time = time - np.log(_uniform(draw)) / width
        place = mix(draw)
        height = base + np.floor(_uniform(mix(place)) * width) if len(base) and base.max() > 0 else base
        counts = height < weights
        np.minimum.at(earliest, (owner * registers + (place % np.uint64(registers)).astype(np.int64))[counts], time[counts])
        alive = time <= earliest.reshape(n, registers).max(1)[owner]
        owner, seeds, base, width, weights, time = (x[alive] for x in (owner, seeds, base, width, weights, time))
    return earliest.view(np.uint64).reshape(n, registers)


def band_keys(found: np.ndarray) -> np.ndarray:
    """A hash for each band of each signature."""
    bands = found.reshape(len(found), BANDS, BAND_REGISTERS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for i in range(BAND_REGISTERS):
        keys = mix(keys * GOLDEN + bands[:, :, i])
    return keys.view(np.int64)


def sketches_of(found: np.ndarray, owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A row of bytes for each signature: one of each register, then two for the shingles in each bin."""
    bins = np.bincount(owner * BINS + (hashes % np.uint64(BINS)).astype(np.int64), minlength=len(found) * BINS)
    return np.hstack([mix(found).astype(np.uint8), np.minimum(bins, MOST).astype(np.uint16).reshape(-1, BINS).view(np.uint8)])


def may_be_near(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether the bags of two sketches can overlap by 0.8, for each row.

    Two bags share at most the smaller count of each bin, so this bound rules out no near duplicate.
    It says nothing where both counts of a bin are cut off.
    """
    registers = BANDS * BAND_REGISTERS
    near = (x[:, :registers] == y[:, :registers]).sum(1) >= AGREEING
    at = np.flatnonzero(near)
    x, y = (sketch[at][:, registers:].view(np.uint16) for sketch in (x, y))
    least = np.minimum(x, y)
    shared = least.sum(1, dtype=np.int64)
    total = x.sum(1, dtype=np.int64) + y.sum(1, dtype=np.int64) - shared
    near[at] = (shared >= SIMILARITY * total) | (least == MOST).any(1)
    return near


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch):
            worded = np.diff(texts.word_bounds) > 0
            keys = band_keys(signatures(*shingles(texts), len(texts)))
            bounds = np.concatenate([[0], np.cumsum(np.where(worded, BANDS, 0))])
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(keys[worded].ravel()))
            yield pa.record_batch([part.column("doc_id"), part.column("node"), lists], names=["doc_id", "node", "bands"])


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch):
            owner, hashes = shingles(texts)
            order = np.argsort(owner, kind="stable")
            bounds = np.searchsorted(owner[order], np.arange(len(texts) + 1))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes[order].view(np.int64)))
            sketches = sketches_of(signatures(owner, hashes, len(texts)), owner, hashes)
            sketches = pa.array([row.tobytes() for row in sketches], pa.binary())
            yield pa.record_batch([part.column("node"), sketches, lists], names=["node", "sketch", "shingles"])


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """The weighted overlap of two bags of hashes."""
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(at[: len(a)], minlength=len(values)), np.bincount(at[len(a) :], minlength=len(values))
    return np.minimum(x, y).sum() / max(1, np.maximum(x, y).sum())


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bags = []
        for name in ("left", "right"):
            lists = batch.column(name)
            bags.append((lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])))
        (x, i), (y, j) = bags
        near = [overlap(x[i[k] : i[k + 1]], y[j[k] : j[k + 1]]) >= SIMILARITY for k in range(batch.num_rows)]
        yield batch.select(["component", "other"]).filter(pa.array(near, pa.bool_()))


def _bytes(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(len(sketches), BANDS * BAND_REGISTERS + 2 * BINS)


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = may_be_near(_bytes(batch.column("left")), _bytes(batch.column("right")))
        yield batch.select(["a", "b", "component", "other"]).filter(pa.array(near, pa.bool_()))


def _candidates(met: DataFrame, sketches: DataFrame) -> DataFrame:
    """Those pairs ``a, b`` whose sketches allow an overlap of 0.8."""
    left, right = sketches.toDF("a", "left"), sketches.toDF("b", "right")
    return met.join(left, "a").join(right, "b").select("a", "b", "component", "other", "left", "right").mapInArrow(_alike, PAIR)


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of different components whose sketches allow an overlap of 0.8, from rows that are sorted by tile."""
    waiting = None
    for batch in chain(batches, [None]):
        rows = waiting if batch is None else pa.concat_batches([waiting, batch]) if waiting else batch
        if rows is None:
            return
        tile, node, component = (rows.column(name).to_numpy() for name in ("tile", "node", "component"))
        ready = len(tile) if batch is None else int(np.searchsorted(tile, tile[-1])) if len(tile) else 0
        waiting = rows.slice(ready)  # the last tile may go on in the next batch
        sketch = _bytes(rows.column("sketch").slice(0, ready))
        first, apart = np.arange(ready), 1
        while len(first := first[first + apart < ready]) and len(first := first[tile[first] == tile[first + apart]]):
            a = first[component[first] != component[first + apart]]
            a = a[may_be_near(sketch[a], sketch[a + apart])]
            b = a + apart
            if len(a):
                yield pa.record_batch([pa.array(x) for x in (node[a], node[b], component[a], component[b])], names=["a", "b", "component", "other"])
            apart += 1


def _all_candidates(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """All pairs of different components that share a bucket and whose sketches allow an overlap of 0.8.

    A bucket of n parts is n * (n + 1) / 2 tiles, one for every two parts.
    """
    parts = members.groupBy("bucket").agg(F.ceil(F.count("*") / TILE_MEMBERS).cast("int").alias("parts"))
    placed = members.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.select("node", "component", F.xxhash64("bucket", F.least("part", "with"), F.greatest("part", "with")).alias("tile"))
    tiles = placed.join(sketches, "node").select("tile", "node", "component", "sketch").repartition("tile").sortWithinPartitions("tile")
    return tiles.mapInArrow(_compare_tiles, PAIR).dropDuplicates(["a", "b"])


def _links(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The components of those pairs ``a, b`` whose texts are near duplicates."""
    left = bags.toDF("a", "left").join(pairs.select("a"), "a", "left_semi")
    right = bags.toDF("b", "right").join(pairs.select("b"), "b", "left_semi")
    return pairs.join(left, "a").join(right, "b").select("component", "other", "left", "right").mapInArrow(_near, "component long, other long")


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The component of each node once the links between components are followed."""
    joined = components(links.toDF("a", "b")).toDF("component", "joined")
    return stored(labels.join(joined, "component", "left").select("node", F.coalesce("joined", "component").alias("component")))


def _texts_of(nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node, text`` of the wanted nodes. Copies go before the join, so that each task sends one of a text at most."""
    texts = nodes.filter("node is not null").groupBy("node").agg(F.first("text").alias("text"))
    return texts.join(wanted.select("node"), "node", "left_semi")


def _texts_of_few(nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """The same for wanted nodes that can be broadcast: no other text leaves its task."""
    rows = nodes.filter("node is not null").join(F.broadcast(wanted.select("node")), "node", "left_semi")
    return rows.groupBy("node").agg(F.first("text").alias("text"))


def _components(docs: DataFrame) -> DataFrame:
    """``doc_id``, the hash of the text as ``node`` and its ``component`` for every row of ``doc_id, text``; null texts have neither."""
    # equal texts are one node; 64-bit hashes of ten billion texts have about three collisions
    nodes = docs.select("doc_id", "text", F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("node"))
    signed = stored(nodes.mapInArrow(_band_rows, "doc_id long, node long, bands array<long>"))
    rows = signed.select("node", F.explode("bands").alias("bucket"))
    shared = stored(rows.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high").select("bucket"))
    members = stored(rows.join(shared, "bucket").distinct())
    # the original of many copies stands in more and larger buckets than they do
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    largest = F.max(F.struct("size", "bucket"))["bucket"].alias("bucket")
    mates = stored(members.join(sizes, "bucket").groupBy("node").agg(F.sum("size").alias("mates"), largest))
    texts = (_texts_of_few if mates.count() <= BROADCAST_NODES else _texts_of)(nodes, mates)
    prepared = stored(texts.mapInArrow(_shingle_rows, "node long, sketch binary, shingles array<long>"))
    sketches, bags = prepared.select("node", "sketch"), prepared.select("node", "shingles")

    original = F.max(F.struct("mates", "node"))["node"].alias("b")
    originals = members.join(mates.select("node", "mates"), "node").groupBy("bucket").agg(original)
    met = mates.join(originals, "bucket").filter("node <> b").select(F.col("node").alias("a"), "b", F.col("node").alias("component"), F.col("b").alias("other"))
    labels = _merged(mates.select("node", F.col("node").alias("component")), _links(stored(_candidates(met, sketches)), bags))

    labelled = members.join(labels, "node")
    undecided = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    undecided = stored(labelled.join(undecided.select("bucket"), "bucket"))
    labels = _merged(labels, _links(stored(_all_candidates(undecided, sketches)), bags))

    known = signed.select("doc_id", "node").join(labels, "node", "left")
    return stored(known.select("doc_id", "node", F.coalesce("component", "node").alias("component")))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id`` for every row of ``doc_id, text``; a class is named by its smallest doc_id."""
    known = _components(docs).select("doc_id", "component")
    names = known.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return known.join(names, "component", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class, with its columns as they came: that with the smallest doc_id, or one without an id if no other is there.

    Different texts stay even if they share a doc_id or have none. Rows without a text are no duplicates, and all stay.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node")).alias("first")
    kept = _components(docs).filter("component is not null").groupBy("component").agg(first)
    kept = stored(kept.select(F.xxhash64("first.doc_id", "first.node").alias("key")))
    # repeated rows are dropped before the join, so that no task gets all of them
    rows = docs.filter("text is not null").select(F.xxhash64("doc_id", F.xxhash64("text")).alias("key"), F.struct("*").alias("row"))
    rows = rows.groupBy("key").agg(F.first("row").alias("row")).join(kept, "key", "left_semi")
    return rows.select("row.*").union(docs.filter("text is null"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document of the corpus."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
