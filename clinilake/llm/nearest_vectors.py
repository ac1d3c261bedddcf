"""Approximate search for the vectors with the largest inner product, along shifted Hilbert curves.

Each of several orderings turns all vectors to new axes, shifts them, and lines them
up along a Hilbert curve through the first few axes, so that near vectors are often
near in line. A query meets the window of vectors around its own place in each
ordering. The best of all windows are merged and ranked by their exact products.

An ordering is cut into blocks of similar size, of which a window takes a fixed
share. So the recall doesn't change with the number of vectors, and neither does
the memory for a block; the comparisons per query grow with the vectors. On
vectors without clusters, recall needs windows that add up to about the whole table.

Products of vectors of any length become distances on a sphere by one more axis,
which fills each vector up to the length of the longest. Vectors that are null, zero
or of another dimension than most take no part, and neither do those that hold null
or non-finite values. Rows with the same id and product count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.llm.text import mix
from clinilake.sources.tables import read_table

ORDERINGS = 12
AXES = 6
BITS = 4

#: Share of an ordering that a query meets, the rows that a window has at least, and how finely orderings are cut.
WINDOW_SHARE = 0.1
WINDOW_ROWS = 1_000
LEAST_BLOCKS = 32
BLOCK_ROWS = 8_000

NEAREST = 20


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place of each row of cell numbers on the Hilbert curve through the grid."""
    x = [c.copy() for c in cells.T.astype(np.uint64)]
    for level in range(bits - 1, 0, -1):  # undo the curve's turns from the coarsest level down
        bit, below = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for i in range(len(x)):
            flip = (x[i] & bit) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(flip, below, swap)
            x[i] ^= swap if i else np.uint64(0)
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint64(level)) & np.uint64(1), np.uint64((1 << level) - 1), np.uint64(0))
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << np.uint64(1)) | (((axis ^ turn) >> np.uint64(level)) & np.uint64(1))
    return key


def ordering_keys(points: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """A key for each point of the unit sphere and each ordering; ids part what falls into one cell."""
    size, dimension = 1 << BITS, points.shape[1]
    keys = np.empty((len(points), ORDERINGS), np.int64)
    for i in range(ORDERINGS):
        random = np.random.Generator(np.random.PCG64(i))
        axes = np.linalg.qr(random.normal(size=(dimension, dimension)))[0][:, :AXES]
        place = (points @ axes) * np.sqrt(dimension) / 6 + 0.5 + random.uniform(-0.5, 0.5, axes.shape[1]) / size * 2
        cells = np.clip(place * size, 0, size - 1).astype(np.int64)
        low = mix(ids.astype(np.uint64) + np.uint64(i)) >> np.uint64(64 - 32)
        keys[:, i] = ((hilbert_keys(cells) << np.uint64(32)) | low).view(np.int64)
    return keys


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector, norm`` of the vectors that take part."""
    whole = F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    found = vectors.filter(whole).select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).withColumn("norm", norm).filter("vec_id is not null and norm > 0")
    common = found.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.filter(F.size("vector") == (common.n if common else 0))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _with_keys(longest: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, norms = batch.column("vec_id").to_numpy(), batch.column("norm").to_numpy()
            vectors = _matrix(batch.column("vector"))
            rest = np.sqrt(np.maximum(0, 1 - (norms / longest) ** 2))
            columns = [batch.column("vec_id"), batch.column("vector")]
            for points in (np.column_stack([vectors / longest, rest]), np.column_stack([vectors / norms[:, None], np.zeros(len(ids))])):
                keys = ordering_keys(points, ids)
                columns.append(pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, ORDERINGS), pa.int32()), pa.array(keys.ravel())))
            yield pa.record_batch(columns, names=["vec_id", "vector", "keys", "query_keys"])

    return run


def _search(nearest: int):
    """For rows sorted by block, candidates before queries: each query's best candidates of the block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, merged = None, [], None
        for batch in batches:
            places = batch.column("place").to_numpy()
            asking = batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(places) != 0) | (np.diff(asking.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(places)]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                own, vectors = part.column("vec_id").to_numpy(), _matrix(part.column("vector"))
                if places[a] != block:
                    block, parts, merged = places[a], [], None
                if not asking[a]:
                    parts.append((own, vectors))
                elif parts:
                    if merged is None:
                        ids, rows = map(np.concatenate, zip(*parts))
                        order = np.argsort(ids, kind="stable")
                        merged = ids[order], rows[order]
                    yield from _best(own, vectors, *merged, nearest)

    return run


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, nearest: int) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(queries), 256):
        asked, some = query_ids[start : start + 256], queries[start : start + 256]
        products = np.round(some @ rows.T, 12)  # equal vectors tie, and the smaller id comes first
        products[asked[:, None] == ids] = -np.inf
        top = np.argsort(-products, axis=1, kind="stable")[:, :nearest]
        valid = np.take_along_axis(products, top, 1) > -np.inf
        exact = (some[:, None, :] * rows[top]).sum(-1)
        yield pa.record_batch({"query_id": np.repeat(asked, valid.sum(1)), "vec_id": ids[top][valid], "score": exact[valid]})


def nearest_vectors(vectors: DataFrame, is_query: str, nearest: int = NEAREST) -> DataFrame:
    """``query_id, rank, vec_id, score``: what is found nearest to each row that fits the SQL condition ``is_query``."""
    usable = usable_vectors(vectors)
    longest = usable.agg(F.max("norm")).first()[0] or 1.0
    keyed = usable.mapInArrow(_with_keys(longest), "vec_id long, vector array<double>, keys array<long>, query_keys array<long>").checkpoint()
    n = keyed.count()
    blocks = max(LEAST_BLOCKS, n // BLOCK_ROWS)
    shares = [i / blocks for i in range(1, blocks)]
    # the bounds of the blocks: a few numbers for each ordering, whatever the number of vectors
    lines = keyed.select(F.posexplode("keys").alias("ordering", "key")).groupBy("ordering").agg(F.percentile_approx("key", shares, 100 * blocks).alias("bounds"))
    bounds = {r.ordering: r.bounds for r in lines.collect()}

    def blocks_of(keys: str) -> F.Column:
        """The block of each ordering that a row's keys fall into."""
        cuts = F.array(*(F.array(*(F.lit(int(x)) for x in bounds[i])) for i in range(ORDERINGS)))
        return F.transform(F.arrays_zip(F.col(keys).alias("key"), cuts.alias("cuts")), lambda z: F.size(F.filter(z["cuts"], lambda c: c < z["key"])))

    if not bounds:
        return keyed.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    share = min(1.0, max(WINDOW_SHARE, WINDOW_ROWS / n))
    window = blocks if share == 1 else max(3, round(share * blocks))
    stands = keyed.select("vec_id", "vector", F.posexplode(blocks_of("keys")).alias("ordering", "block"), F.lit(False).alias("asks"))
    asks = keyed.filter(is_query).select("vec_id", "vector", F.posexplode(blocks_of("query_keys")).alias("ordering", "own"))
    first = F.least(F.greatest(F.col("own") - window // 2, F.lit(0)), F.lit(blocks - window))  # whole windows at the ends too
    asks = asks.select("vec_id", "vector", "ordering", F.explode(F.sequence(first, first + window - 1)).alias("block"), F.lit(True).alias("asks"))
    both = stands.union(asks).select((F.col("ordering") * blocks + F.col("block")).alias("place"), "asks", "vec_id", "vector")
    found = both.repartition("place").sortWithinPartitions("place", "asks").mapInArrow(_search(nearest), "query_id long, vec_id long, score double")
    merged = found.groupBy("query_id").agg(F.collect_set(F.struct((-F.col("score")).alias("order"), "vec_id", "score")).alias("found"))
    ranked = merged.select("query_id", F.posexplode(F.slice(F.array_sort("found"), 1, nearest)).alias("place", "hit"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth one, among all."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")
