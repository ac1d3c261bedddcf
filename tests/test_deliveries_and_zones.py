"""Registries delivered again under the same name, and reports stored in the lake's zones."""

from __future__ import annotations

from pyspark.sql import functions as F

from clinilake.functions import expressions
from clinilake.plans.genomics import cohort_summary, high_risk_patients
from clinilake.plans.patients import patient_summary, unify_patients
from clinilake.plans.streams import upsert_patient_master
from clinilake.plans.workspace import lake_tables
from clinilake.sources.tables import read_table
from clinilake.sources.versions import VersionedTables
from tests.conftest import normalized_rows


def test_a_changed_registry_is_merged_again(spark, sf0001, tmp_path):
    tables = str(tmp_path / "exports")
    alpha = read_table(spark, sf0001, "site_alpha_patients").filter("patient_id is not null").orderBy("patient_id").limit(20)
    read_table(spark, sf0001, "site_beta_patients").write.parquet(f"{tables}/site_beta_patients.parquet")
    alpha.limit(10).write.parquet(f"{tables}/site_alpha_patients.parquet")
    before = upsert_patient_master(spark, tables).count()
    alpha.write.mode("overwrite").parquet(f"{tables}/site_alpha_patients.parquet")
    after = upsert_patient_master(spark, tables)
    master = unify_patients(spark, tables)
    assert after.count() >= before
    assert normalized_rows(after.select(master.columns).collect()) == normalized_rows(master.collect())


def test_reports_are_stored_in_their_zone(spark, sf0001):
    before = patient_summary(spark, sf0001)
    for _ in range(2):
        found = normalized_rows(patient_summary(spark, sf0001).collect())
        assert "/consumption/patient_summary" in lake_tables(spark, sf0001).path("consumption/patient_summary")
        assert found == normalized_rows(lake_tables(spark, sf0001).read("consumption/patient_summary").collect())
    assert found == normalized_rows(before.collect())  # a result from before the reruns is still whole


def test_a_chart_replaces_no_report(spark, sf0001):
    high_risk_patients(spark, sf0001)
    path = lake_tables(spark, sf0001).path("consumption/high_risk_patients")
    cohort_summary(spark, sf0001).collect()
    assert lake_tables(spark, sf0001).path("consumption/high_risk_patients") == path


def test_versions_switch_together_and_go_later(spark, tmp_path):
    ours, theirs = (VersionedTables(spark, str(tmp_path / "lake")) for _ in range(2))
    old = ours.write("a/x", spark.range(2))
    folder = theirs.new_folder()
    for name in ("x", "y"):
        spark.range(5).write.parquet(f"{folder}/{name}")
    assert ours.read("a/x").count() == 2 and ours.read("a/y") is None
    theirs.commit({"a/x": f"{folder}/x", "a/y": f"{folder}/y"}, batch="one")
    assert ours.read("a/x").count() == 5 and ours.read("a/y").count() == 5 and old.count() == 2
    assert ours.state()["batches"] == ["one"] and len(theirs.replaced_elsewhere()) == 1
    assert theirs.drop_replaced() == []  # it only removes what it has written itself
    assert len(ours.drop_replaced()) == 1 and ours.read("a/x").count() == 5 and theirs.replaced_elsewhere() == []


def test_dates_end_where_the_text_ends(spark):
    texts = spark.createDataFrame([("2023-01-01",), ("2023-01-01\n",)], "d string")
    assert [r.m for r in texts.select(F.col("d").rlike(expressions.ISO_DATE).alias("m")).collect()] == [True, False]
