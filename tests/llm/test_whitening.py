"""Whitening against a plain eigendecomposition of all distinct vectors."""

from __future__ import annotations

import numpy as np
import pytest

from clinilake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, component string"


def test_rank_one_updates_keep_the_decomposition():
    random = np.random.default_rng(5)
    for dimension in (1, 2, 7, 40):
        matrix, values, axes = np.zeros((dimension, dimension)), np.zeros(dimension), np.eye(dimension)
        for i in range(3 * dimension):
            vector = random.normal(size=dimension) * 10.0 ** random.integers(-6, 6)
            vector[random.random(dimension) < 0.3] = 0  # axes that an update doesn't touch
            if i % 5 == 4:
                vector = axes[:, -1] * 3.0
            matrix += np.outer(vector, vector)
            values, axes = whitening.updated(values, axes, vector)
            size = max(1e-300, np.abs(matrix).max())
            assert np.allclose(axes.T @ axes, np.eye(dimension), atol=1e-10)
            assert np.allclose(axes * values @ axes.T / size, matrix / size, atol=1e-10)
            assert (np.diff(values) >= 0).all()


def plain(rows: list[tuple], components: int) -> dict:
    """Variances, axes and centred vectors by a full decomposition in one process."""
    grid = {i: np.floor(np.array(v, np.float64) * 64).astype(np.int64) + 1_000_000 for i, v, *_ in rows}
    distinct = np.unique(np.stack(list(grid.values())), axis=0)
    n, total = len(distinct), distinct.sum(0)
    apart = (n * distinct - total) / n
    variances, axes = np.linalg.eigh(apart.T @ apart / n)
    found = {}
    for i, x in grid.items():
        for c in range(min(components, len(total))):
            variance = variances[-1 - c]
            away = n * x - total
            found[i, c + 1] = (n, int((away * away).sum()), abs(away / n @ axes[:, -1 - c] / np.sqrt(variance)), variance / variances.sum())
    return found


@pytest.mark.parametrize("dimension", [3, 24])
def test_equals_a_plain_decomposition(spark, dimension):
    random = np.random.default_rng(1)
    mixed = random.normal(size=(700, dimension)) @ np.diag(np.linspace(0.2, 5, dimension)) @ random.normal(size=(dimension, dimension))
    whole = [(i, [float(np.float32(c)) for c in row], "clash", None) for i, row in enumerate(mixed)]
    whole += [(1000 + i, whole[3][1], None, None) for i in range(300)]  # many copies count once
    odd = [(2000, None, None, None), (2001, [None] * dimension, None, None), (2002, [], None, None), (2003, [1.0], None, None)]
    odd += [(2004 + i, [bad] * dimension, None, None) for i, bad in enumerate((float("nan"), float("inf"), float("-inf")))]
    vectors = spark.createDataFrame(whole + odd, SCHEMA).repartition(40)  # more spectra than one task combines
    expected, rows = plain(whole, 16), whitening.whiten(vectors).collect()
    assert len(rows) == len(expected)
    signs = {}
    for r in rows:
        n, deviation, size, explained = expected[r.vec_id, r.component]
        assert (r.n, r.deviation) == (n, deviation)
        assert abs(r.whitened) == pytest.approx(size, abs=1e-8) and r.explained == pytest.approx(explained, rel=1e-9)
        assert r.identity_error < 1e-9
        signs[r.vec_id, r.component] = r.whitened
    columns = np.array([[signs[i, c + 1] for c in range(min(16, dimension))] for i in range(700)])
    assert np.allclose(np.cov(columns.T, bias=True), np.eye(columns.shape[1]), atol=1e-9)  # one sign for all rows


def test_repeated_rows_and_missing_ids(spark):
    rows = [(None, [0.0, 1.0]), (None, [0.0, 1.0]), (5, [0.0, 1.0]), (6, [2.0, 1.0])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    # only the first entry varies, so there is one axis
    assert sorted((r.vec_id or 0, r.component, r.n, r.deviation, round(abs(r.whitened), 9)) for r in found) == [(0, 1, 2, 128**2, 1.0)] * 2 + [(5, 1, 2, 128**2, 1.0), (6, 1, 2, 128**2, 1.0)]


def test_nothing_varies(spark):
    for rows in ([], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect() == []


def test_deviations_beyond_a_long_are_null():
    rows = np.array([[2**40, 0], [3, 4]])
    assert whitening.deviations(rows, 1, np.zeros(2, np.int64)).to_pylist() == [None, 25]
