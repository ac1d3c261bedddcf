"""Physical plans: no Python evaluation, broadcast lookups, pruned scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clinilake.plans import diagnoses, genomics, labs, patients


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [genomics.high_risk_patients, labs.lab_statistics, labs.lab_trends, diagnoses.diagnosis_frequency,
     patients.unify_patients, patients.patient_wide_join, genomics.variant_hotspots, labs.anomaly_critical_lab],
    ids=lambda f: f.__name__,
)
def test_no_python_in_report_plans(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_lookups_are_broadcast(spark, sf0001):
    assert "BroadcastExchange" in plan_text(labs.lab_range_flags(spark, sf0001))
    assert "BroadcastExchange" in plan_text(diagnoses.diagnosis_frequency_exact(spark, sf0001))


def test_scans_read_only_needed_columns(spark, sf0001):
    df = genomics.high_risk_patients(spark, sf0001)
    explained = df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "result_comment" not in explained and "received_at" not in explained


def test_partition_filter_reaches_the_scan(spark, sf0001):
    df = labs.lab_results_partitioned(spark, sf0001).filter(F.col("test_name") == "hba1c")
    explained = df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PartitionFilters: [isnotnull(test_name" in explained and "hba1c" in explained
