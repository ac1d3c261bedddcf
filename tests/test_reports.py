"""Lab, variant, diagnosis and anomaly rules on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from clinilake.operators.genomics import allele_quantiles, filter_variants, top_genes
from clinilake.operators.labs import (
    attach_ranges,
    readings,
    statistics_from_frequencies,
    per_test_statistics,
    trends,
    value_frequencies,
)

LABS = "result_id bigint, patient_ref string, test_name string, test_value string, collection_date string, received_at timestamp_ntz"
RANGES = "test_name string, unit string, normal_low double, normal_high double, critical_low double, critical_high double"
VARIANTS = "variant_id bigint, patient_ref string, gene string, clinical_significance string, read_depth string, allele_frequency string"


def ranges(spark):
    return spark.createDataFrame([("hba1c", "%", 4.0, 5.6, 3.0, 14.0)], RANGES)


def labs(spark, rows):
    import datetime as dt

    base = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, p, t, v, d, base + dt.timedelta(hours=i)) for i, (p, t, v, d) in enumerate(rows)], LABS)


def test_range_flags_on_bounds(spark):
    df = labs(spark, [("P", "hba1c", "5.6", None), ("P", "hba1c", "5.7", None), ("P", " HbA1c", "pending", None), ("P", "ferritin", "900", None)])
    flags = [r.f for r in attach_ranges(readings(df), ranges(spark)).select((F.coalesce((F.col("value") > F.col("normal_high")) | (F.col("value") < F.col("normal_low")), F.lit(False))).alias("f")).orderBy("result_id").collect()]
    assert flags == [False, True, False, False]


def test_statistics_sample_std_and_median(spark):
    df = labs(spark, [("P", "hba1c", v, None) for v in ("1", "2", "3", "10", None)])
    s = per_test_statistics(attach_ranges(readings(df), ranges(spark))).first()
    assert s.mean == 4.0 and s.median == 2.5 and abs(s["std"] - 4.0825) < 1e-4 and s.abnormal_count == 4


def test_frequency_statistics_equal_direct_statistics(spark):
    values = ["1", "2", "2", "3", "10", "7.5", None, "x", "4.1"]
    df = labs(spark, [("P", t, v, None) for t in ("hba1c", "ferritin") for v in values] + [("P", "empty", None, None)])
    f = attach_ranges(readings(df), ranges(spark))
    direct = {r.test_name: r for r in per_test_statistics(f).collect()}
    via = {r.test_name: r for r in statistics_from_frequencies(value_frequencies(f)).collect()}
    assert direct.keys() == via.keys()
    for k in direct:
        for c in ("mean", "median", "std"):
            assert direct[k][c] == pytest.approx(via[k][c]) if direct[k][c] is not None else via[k][c] is None
        assert direct[k].abnormal_count == via[k].abnormal_count


def test_trends(spark):
    df = labs(
        spark,
        [
            ("A", "hba1c", "6", "2024-01-01"), ("A", "hba1c", "9", "2024-02-01"), ("A", "hba1c", "6", "2024-03-01"),
            ("B", "hba1c", "6", "2024-01-01"), ("B", "hba1c", None, "2024-02-01"),
            ("C", "hba1c", "6", "2024-01-01"),
            ("D", "hba1c", "5", None), ("D", "hba1c", "8", "2024-01-01"),
        ],
    )
    got = {r.patient_id: r.trend for r in trends(readings(df)).collect()}
    assert got == {"A": "stable", "B": "stable", "D": "improving"}


VAR_ROWS = [
    (1, "P1", "G1", "Pathogenic", "10", "0.5"),
    (2, "P1", "G1", "Pathogenic", "11", "0.2"),
    (3, "P1", "G1", "likely_pathogenic", "50", "0.5"),
    (4, "P2", "G2", " PATHOGENIC ", "11", "1.5"),
    (5, "P3", "G2", "likely pathogenic", "12.0", ".25"),
    (6, "P4", "G3", "Pathogenic", "NaN", "0.9"),
]


def test_quantiles_interpolate(spark):
    df = spark.createDataFrame([("G", float(v)) for v in (1, 2, 3, 10)], "gene string, allele_frequency double")
    q = allele_quantiles(df).first()
    assert (q.allele_frequency_25th, q.allele_frequency_75th) == (1.75, 4.75)


def test_top_genes_break_ties_by_name(spark):
    df = spark.createDataFrame([(g,) for g in "bbaacdd"], "gene string")
    assert [(r.rank, r.gene) for r in top_genes(df, 2).collect()] == [(1, "a"), (2, "b")]
