"""Streams over arriving files: cross-file copies, restarts, replayed batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clinilake.operators.labs import attach_ranges, per_test_statistics, readings
from clinilake.streaming.labs import (
    LAB_SCHEMA,
    VARIANT_SCHEMA,
    LabStatisticsStore,
    critical_alert_stream,
    filter_variant_stream,
    lab_statistics_stream,
    refine_lab_stream,
    run_available,
)
from clinilake.streaming.master import PatientMasterStore, merge_registry

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)

# Made-up lab rows for the test: ids, values and dates are invented.
BATCH_1 = [
    (1, "P1", "HbA1c", "6.5", "%", "2024-01-01", None, None, T0, None),
    (2, "P1", " hba1c ", "15.5", "%", "2024-01-02", None, None, T0 + dt.timedelta(hours=1), None),
    (3, None, "creatinine", "pending", "mg/dL", None, None, None, T0 + dt.timedelta(hours=2), "note"),
]
BATCH_2 = [
    BATCH_1[1],  # a copy that arrives again in a later file
    (2, "P1", " hba1c ", "16.0", "%", "2024-01-02", None, None, T0 + dt.timedelta(days=3), "corrected"),
    (4, "P2", "hba1c", "2.0", "%", "2023-01-01", None, None, T0 + dt.timedelta(days=300), None),  # a late row
]
RANGES = [("hba1c", "%", 4.0, 5.6, 3.0, 14.0), ("creatinine", "mg/dL", 0.6, 1.2, 0.2, 12.0)]


def _drop(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(folder)


def _ranges(spark):
    return spark.createDataFrame(RANGES, "test_name string, unit string, normal_low double, normal_high double, critical_low double, critical_high double")


def test_refine_stream_survives_restart_without_repeats(spark, tmp_path):
    src, sink, ckpt = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ckpt")
    source = f"{src}/*/*.parquet"
    _drop(spark, BATCH_1, LAB_SCHEMA, f"{src}/b1")
    run_available(refine_lab_stream(spark, source, sink, ckpt))
    assert spark.read.parquet(sink).count() == 3
    _drop(spark, BATCH_2, LAB_SCHEMA, f"{src}/b2")
    run_available(refine_lab_stream(spark, source, sink, ckpt))
    run_available(refine_lab_stream(spark, source, sink, ckpt))
    out = spark.read.parquet(sink)
    assert out.count() == 5
    assert out.filter(F.col("patient_id") == "unknown").count() == 1
    assert {r.test_name for r in out.collect()} == {"HbA1c", " hba1c ", "creatinine", "hba1c"}


def test_alert_stream_one_alert_per_distinct_reading(spark, tmp_path):
    src, sink, ckpt = tmp_path / "in", str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    source = f"{src}/*/*.parquet"
    _drop(spark, BATCH_1, LAB_SCHEMA, f"{src}/b1")
    run_available(critical_alert_stream(spark, source, _ranges(spark), sink, ckpt))
    _drop(spark, BATCH_2, LAB_SCHEMA, f"{src}/b2")
    run_available(critical_alert_stream(spark, source, _ranges(spark), sink, ckpt))
    rows = sorted((r.result_id, r.reason) for r in spark.read.parquet(sink).collect())
    assert rows == [
        (2, "hba1c value 15.5 outside critical limits"),
        (2, "hba1c value 16.0 outside critical limits"),
        (4, "hba1c value 2.0 outside critical limits"),
    ]


def test_statistics_stream_equals_batch_statistics(spark, tmp_path):
    src, store_root, ckpt = tmp_path / "in", str(tmp_path / "store"), str(tmp_path / "ckpt")
    source = f"{src}/*/*.parquet"
    for i, batch in enumerate((BATCH_1, BATCH_2)):
        _drop(spark, batch, LAB_SCHEMA, f"{src}/b{i}")
        run_available(lab_statistics_stream(spark, source, _ranges(spark), store_root, ckpt))
    run_available(lab_statistics_stream(spark, source, _ranges(spark), store_root, ckpt))
    streamed = {r.test_name: r.asDict() for r in LabStatisticsStore(spark, store_root).statistics().collect()}
    everything = spark.createDataFrame(BATCH_1 + BATCH_2, LAB_SCHEMA).fillna("unknown").dropDuplicates()
    batch = {r.test_name: r.asDict() for r in per_test_statistics(attach_ranges(readings(everything), _ranges(spark))).collect()}
    assert streamed.keys() == batch.keys()
    for k, row in batch.items():
        for c, v in row.items():
            assert (streamed[k][c] is None and v is None) or abs(streamed[k][c] - v) < 1e-9 if isinstance(v, float) else streamed[k][c] == v


def test_variant_stream(spark, tmp_path):
    src, sink, ckpt = tmp_path / "in", str(tmp_path / "kept"), str(tmp_path / "ckpt")
    # Made-up variant calls for the test.
    rows = [
        (1, "P1", "G1", "1", 10, "A", "C", " PATHOGENIC ", "20", "0.5"),
        (2, "P2", "G1", "1", 11, "A", "C", "benign", "20", "0.5"),
        (3, "P3", None, "1", 12, "A", "C", "Likely Pathogenic", "11", "0.21"),
    ]
    _drop(spark, rows, VARIANT_SCHEMA, f"{src}/b1")
    _drop(spark, rows[:1], VARIANT_SCHEMA, f"{src}/b2")
    run_available(filter_variant_stream(spark, f"{src}/*/*.parquet", sink, ckpt))
    out = spark.read.parquet(sink)
    assert sorted((r.variant_id, r.gene, r.clinical_significance) for r in out.collect()) == [
        (1, "G1", "Pathogenic"),
        (3, "unknown", "Likely Pathogenic"),
    ]


ALPHA = "patient_id string, first_name string, last_name string, sex string, date_of_birth string"
BETA = "patientID string, name struct<given:string,family:string>, gender string, birthdate string"


def test_master_merge_is_order_free_and_replay_safe(spark, tmp_path):
    # Made-up registry rows for the test.
    a1 = spark.createDataFrame([("P1", "Zed", "A", "M", "2000-01-01"), (None, "X", "Y", "F", None)], ALPHA)
    a2 = spark.createDataFrame([("P1", "Amy", "B", "F", "1999-01-01")], ALPHA)
    b1 = spark.createDataFrame([("P1", ("Aaa", "C"), "female", "1/1/1990"), ("P2", None, "male", "1/2/1990")], BETA)
    results = []
    for order in ([("a1", a1, "site_alpha_patients"), ("b1", b1, "site_beta_patients"), ("a2", a2, "site_alpha_patients")],
                  [("b1", b1, "site_beta_patients"), ("a2", a2, "site_alpha_patients"), ("a1", a1, "site_alpha_patients")]):
        store = PatientMasterStore(spark, str(tmp_path / f"m{len(results)}"))
        for batch_id, df, dataset in order:
            assert merge_registry(store, dataset, df, batch_id)
        assert not merge_registry(store, order[0][2], order[0][1], order[0][0])
        results.append(sorted(store.current().collect()))
    assert results[0] == results[1]
    rows = {r.patient_id: r for r in results[0]}
    assert rows["P1"].first_name == "Amy" and rows["P1"].site == "alpha"
    assert rows["P2"].site == "beta" and rows["P2"].first_name == "unknown"
    assert "unknown" in rows
