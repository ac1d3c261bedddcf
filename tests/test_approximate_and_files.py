"""Reports without reference SQL, checked against exact versions and the files."""

from __future__ import annotations

import hashlib
from pathlib import Path

import pandas as pd

from clinilake.plans import diagnoses, genomics, labs


def _rank_ok(values: list[float], chosen: float, p: float, tol: float = 0.01) -> bool:
    """Some position of ``chosen`` in the sorted values lies within tol*n of p*n."""
    s = sorted(values)
    n = len(s)
    first = next(i for i, v in enumerate(s) if v >= chosen)
    last = max(i for i, v in enumerate(s) if v <= chosen)
    return s[first] == chosen and (first - tol * n - 1 <= p * n <= last + tol * n + 1)


def test_approx_patients_within_five_percent(spark, sf001):
    exact = {r.chapter: r.patient_count for r in diagnoses.distinct_patients_per_chapter(spark, sf001).collect()}
    approx = {r.chapter: r.patients_approx for r in diagnoses.approx_patients_per_chapter(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (1 if n < 20 else 0.05 * n)


def test_approx_lab_median_rank(spark, sf001):
    values = labs.lab_readings(spark, sf001).select("test", "value").toPandas()
    for r in labs.lab_test_statistics_approx(spark, sf001).collect():
        v = values[(values.test == r.test_name) & values.value.notna()].value.tolist()
        assert r.value_count == len(v)
        if v:
            assert abs(r.mean - sum(v) / len(v)) < 1e-9 * max(1.0, abs(r.mean))
            assert _rank_ok(v, r.median_approx, 0.5)
        else:
            assert r.median_approx is None


def test_approx_hotspots_rank(spark, sf001):
    kept = genomics.kept_variants(spark, sf001).select("gene", "allele_frequency").toPandas()
    exact = {r.gene: r for r in genomics.variant_hotspots(spark, sf001).collect()}
    approx = genomics.variant_hotspots_approx(spark, sf001).collect()
    assert {r.gene for r in approx} == set(exact)
    for r in approx:
        v = kept[kept.gene == r.gene].allele_frequency.tolist()
        assert r.variant_count == exact[r.gene].variant_count == len(v)
        assert _rank_ok(v, r.allele_frequency_25th_approx, 0.25) and _rank_ok(v, r.allele_frequency_75th_approx, 0.75)
