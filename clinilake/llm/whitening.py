"""Whitening of embeddings along the main axes of their distribution.

Entries are put on a grid of 64 steps a unit, so that equal vectors are found and sums are
exact. The axes are fitted to each distinct vector once, in three steps:

1. Each partition keeps the eigenvalues and axes of its scatter current by centred rank-one
   updates. An update solves the secular equation between the old eigenvalues, and leaves
   out axes that it doesn't touch and all but one of those with equal eigenvalues. A batch
   of rows is first turned into as many rows as a vector has entries, with the same scatter.
2. The spectra of the partitions are combined in rounds, one axis at a time, again by
   rank-one updates. No task gets more than a few of them.
3. All distinct vectors are measured once more in the axes found (Rayleigh-Ritz). What
   they still share between axes is small, and turning it away gives full precision.

Rows take no part if their vector is null, empty, of another length than most, or holds null
or non-finite entries. Repeated rows and rows without an id get their own results. Axes along
which nothing varies can't be whitened and are left out, so equal vectors alone give no row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.llm.stored import stored
from clinilake.sources.tables import read_table

COMPONENTS = 16

STEPS = 64
ORIGIN = 1_000_000

#: Spectra that one task combines.
COMBINED = 16

#: Share of the largest eigenvalue below which a difference counts as none.
DEFLATED = 1e-14
#: Share of the largest variance below which an axis counts as flat.
FLAT = 1e-12

SPECTRUM = "n long, total array<long>, values array<double>, axes array<double>"
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each root of 1 + sum(weights / (poles - x)), its distances to all poles, as ``poles - x``.

    The poles ascend, and a root lies between each and the next, the last one beyond all. Each root is
    measured from its nearer pole, so that even a tiny distance keeps its digits.
    """
    k = len(poles)
    above = np.append(poles[1:], poles[-1] + weights.sum())
    gap = above - poles
    middle = 1 + (weights / (poles - (poles + gap / 2)[:, None])).sum(1)
    near_next = (middle < 0) & (np.arange(k) < k - 1)
    base = np.where(near_next, above, poles)
    apart = poles - base[:, None]
    low, high = np.where(near_next, -gap / 2, 0.0), np.where(near_next, 0.0, gap / 2)
    high[-1] = gap[-1]
    other = np.where(near_next, -gap, gap)
    below = np.arange(k) <= np.arange(k)[:, None]
    x = (low + high) / 2
    for _ in range(60):
        terms = weights / (apart - x[:, None])
        value = 1 + terms.sum(1)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        slopes = terms / (apart - x[:, None])
        left = np.where(below, slopes, 0).sum(1)
        right = slopes.sum(1) - left
        # a curve with the two nearest poles, and the value and slopes of the true one
        first, second = np.where(near_next, other, 0.0) - x, np.where(near_next, 0.0, other) - x
        a = (first + second) * value - first * second * (left + right)
        b = first * second * value
        c = value - first * left - second * right
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            step[-1] = first[-1] + first[-1] ** 2 * left[-1] / c[-1]  # there is no pole beyond the last root
        new = x + step
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        settled = np.abs(new - x) <= 1e-14 * np.abs(new)
        x = new
        if settled.all():
            break
    return apart - x[:, None]


def updated(values: np.ndarray, axes: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending eigenvalues and axes of a matrix once the product of ``vector`` with itself is added."""
    share = vector @ axes
    size = share @ share
    if not size > 0:
        return values, axes
    none = DEFLATED * max(values[-1], size)
    cuts = np.flatnonzero(np.diff(values) > none) + 1
    bounds = np.concatenate([[0], cuts, [len(values)]])
    for a, b in zip(bounds[:-1][np.diff(bounds) > 1], bounds[1:][np.diff(bounds) > 1]):
        part = share[a:b].copy()  # axes with equal eigenvalues are turned until one of them has all of the share
        length = np.linalg.norm(part)
        mirror = part.copy()
        mirror[-1] += np.copysign(length, part[-1])
        if (square := mirror @ mirror) > 0:
            axes[:, a:b] -= np.outer(axes[:, a:b] @ mirror, 2 / square * mirror)
            share[a:b] = 0
            share[b - 1] = -np.copysign(length, part[-1])
    touched = np.abs(share) * np.sqrt(size) > none
    if not touched.any():
        return values, axes
    poles, own = values[touched], share[touched]
    apart = secular_roots(poles, own * own)
    between = poles - poles[:, None]
    np.fill_diagonal(between, 1)
    # the shares for which the roots found are exact; with them, the new axes are at right angles
    logs = np.log(np.abs(apart)).sum(0) - np.log(np.abs(between)).sum(0)
    turn = np.copysign(np.exp(logs / 2), own) / apart
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    values = values.copy()
    values[touched] = poles - np.diagonal(apart)
    axes[:, touched] = axes[:, touched] @ turn.T
    order = np.argsort(values, kind="stable")
    return values[order], axes[:, order]


class Spectrum:
    """How vectors on the grid scatter around their mean: their number, exact sum, eigenvalues and axes."""

    def __init__(self, n: int, total: np.ndarray, values: np.ndarray, axes: np.ndarray):
        self.n, self.total, self.values, self.axes = n, total, values, axes

    @classmethod
    def empty(cls, dimension: int) -> Spectrum:
        return cls(0, np.zeros(dimension, np.int64), np.zeros(dimension), np.eye(dimension))

    def take(self, n: int, total: np.ndarray, directions: np.ndarray) -> None:
        """Add ``n`` vectors whose scatter around their own mean is that of the rows ``directions``."""
        if self.n:
            shift = total / n - self.total / self.n
            directions = np.vstack([directions, np.sqrt(self.n * n / (self.n + n)) * shift])
        for vector in directions:
            self.values, self.axes = updated(self.values, self.axes, vector)
        self.n, self.total = self.n + n, self.total + total

    def add_rows(self, rows: np.ndarray) -> None:
        total = rows.sum(0)
        self.take(len(rows), total, np.linalg.qr(centred(rows, len(rows), total), "r"))

    def add(self, other: Spectrum) -> None:
        self.take(other.n, other.total, (other.axes * np.sqrt(np.maximum(other.values, 0))).T)

    def row(self) -> pa.RecordBatch:
        cells = {"n": self.n, "total": self.total, "values": self.values, "axes": self.axes.ravel()}
        return pa.record_batch({name: pa.array([cell]) for name, cell in cells.items()})


def centred(rows: np.ndarray, n: int, total: np.ndarray) -> np.ndarray:
    """Rows less the mean total / n; the difference is taken between integers, so no digits are lost."""
    return (n * rows - total) / n


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _spectra(dimension: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(dimension)
        for batch in batches:
            if batch.num_rows:
                found.add_rows(_matrix(batch.column("x")))
        if found.n:
            yield found.row()

    return run


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = None
    for batch in batches:
        for row in batch.to_pylist():
            total = np.array(row["total"], np.int64)
            own = Spectrum(row["n"], total, np.array(row["values"]), np.array(row["axes"]).reshape(len(total), -1))
            if found is None:
                found = own
            else:
                found.add(own)
    if found:
        yield found.row()


def spectrum_of(distinct: DataFrame, dimension: int) -> Spectrum | None:
    """The spectrum of all vectors ``x``; the driver gets one row."""
    spectra = stored(distinct.select("x").mapInArrow(_spectra(dimension), SPECTRUM))
    left = spectra.count()
    while left > 1:
        left = -(-left // COMBINED)
        spectra = spectra.repartition(left).mapInArrow(_combined, SPECTRUM)
    row = spectra.first()
    return Spectrum(row.n, np.array(row.total, np.int64), np.array(row["values"]), np.array(row.axes).reshape(dimension, -1)) if row else None


def products(distinct: DataFrame, n: int, total: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The mean product of every two columns, for all centred vectors ``x`` along some axes and a last column of ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = axes.shape[1] + 1
        found = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                along = np.column_stack([centred(_matrix(batch.column("x")), n, total) @ axes, np.ones(batch.num_rows)])
                found += along.T @ along
        yield pa.record_batch({"cell": np.arange(found.size), "value": found.ravel()})

    cells = distinct.select("x").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    found = np.zeros((axes.shape[1] + 1) ** 2)
    found[[r.cell for r in cells]] = [r.value for r in cells]
    return found.reshape(axes.shape[1] + 1, -1) / n


def covariance(distinct: DataFrame, n: int, total: np.ndarray, axes: np.ndarray) -> np.ndarray:
    found = products(distinct, n, total, axes)
    return found[:-1, :-1] - np.outer(found[:-1, -1], found[:-1, -1])


@dataclass(frozen=True)
class Whitening:
    """The mean of ``n`` vectors as a sum, their main axes, and what is known of them."""

    n: int
    total: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(distinct: DataFrame, dimension: int, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of distinct vectors ``x``, or None if they don't vary."""
    found = spectrum_of(distinct, dimension)
    if found is None:
        return None
    basis = np.linalg.qr(found.axes[:, ::-1])[0]
    shared = covariance(distinct, found.n, found.total, basis)
    variances, turn = np.linalg.eigh((shared + shared.T) / 2)
    kept = np.flatnonzero(variances > FLAT * max(variances[-1], 0))[::-1][:components]
    if not len(kept):
        return None
    axes = basis @ turn[:, kept]
    axes *= np.sign(axes[np.abs(axes).argmax(0), np.arange(len(kept))])
    left = covariance(distinct, found.n, found.total, axes / np.sqrt(variances[kept])) - np.eye(len(kept))
    return Whitening(found.n, found.total, axes, variances[kept], variances[kept] / np.trace(shared), float(np.abs(left).max()))


def grid_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """``vec_id, x`` of the rows that take part, and the length of their vectors."""
    whole = F.col("embedding").isNotNull() & ~F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = vectors.filter(whole & (F.size("embedding") > 0)).select("vec_id", "embedding")
    common = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = common.length if common else 0
    step = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long") + ORIGIN)
    return usable.filter(F.size("embedding") == length).select("vec_id", step.alias("x")), length


def deviations(rows: np.ndarray, n: int, total: np.ndarray) -> pa.Array:
    """The squared distance of each row to the mean, times n * n; null if that is too large for a long."""
    apart = n * rows - total
    if float(np.abs(apart).max(initial=0)) ** 2 * apart.shape[1] < 2**62:
        return pa.array((apart * apart).sum(1))
    exact = [sum(int(v) ** 2 for v in row) for row in apart]
    return pa.array([v if v < 2**63 else None for v in exact], pa.int64())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector along each main axis, with unit variance and no correlation over the distinct vectors."""
    grid, dimension = grid_vectors(vectors)
    fitted = fit_whitening(stored(grid.select("x").distinct()), dimension, components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    scaled, k = fitted.axes / np.sqrt(fitted.variances), len(fitted.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column("x"))
            each = np.repeat(np.arange(len(rows)), k)
            yield pa.record_batch(
                {
                    "vec_id": batch.column("vec_id").take(pa.array(each)),
                    "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows)),
                    "n": np.full(len(each), fitted.n),
                    "deviation": deviations(rows, fitted.n, fitted.total).take(pa.array(each)),
                    "whitened": (centred(rows, fitted.n, fitted.total) @ scaled).ravel(),
                    "explained": np.tile(fitted.explained, len(rows)),
                    "identity_error": np.full(len(each), fitted.identity_error),
                }
            )

    return grid.mapInArrow(run, WHITENED)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their sixteen main axes."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
