"""The cleaned views of the input tables that reports start from.

Deduplication is the costliest step of cleaning, a shuffle of whole
rows, so each view takes ``dedup``: reports whose result cannot change
with repeated rows (distinct ids, existence, distinct counts) skip it.
Where a table promises that rows equal in a few columns are copies, the
deduplication groups on those columns only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinilake.operators.cleaning import clean, drop_duplicate_rows
from clinilake.operators.labs import attach_ranges, readings
from clinilake.operators.patients import conform_patients, site_of, unify_patients
from clinilake.sources.tables import RAW_TABLE_IDENTITY, read_table

REGISTRIES = ("site_alpha_patients", "site_beta_patients")


def cleaned(spark: SparkSession, tables_dir: str, name: str, dedup: bool = True) -> DataFrame:
    return clean(read_table(spark, tables_dir, name), RAW_TABLE_IDENTITY.get(name), dedup)


def conformed_registries(spark: SparkSession, tables_dir: str, dedup: bool = True) -> DataFrame:
    parts = [conform_patients(cleaned(spark, tables_dir, r, dedup), site_of(r)) for r in REGISTRIES]
    return parts[0].unionByName(parts[1])


def master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The patient master; repeated rows cannot change a per-id minimum."""
    return unify_patients(conformed_registries(spark, tables_dir, dedup=False))


def lab_readings(spark: SparkSession, tables_dir: str, dedup: bool = True, tests: tuple[str, ...] | None = None) -> DataFrame:
    """Typed lab readings, of some tests only if given; copies are removed after that filter."""
    rows = readings(cleaned(spark, tables_dir, "site_gamma_lab_results", dedup=False))
    if tests is not None:
        rows = rows.filter(rows["test"].isin(list(tests)))
    return drop_duplicate_rows(rows, RAW_TABLE_IDENTITY["site_gamma_lab_results"]) if dedup else rows


def ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lab_test_ranges")


def flagged_readings(spark: SparkSession, tables_dir: str, dedup: bool = True) -> DataFrame:
    return attach_ranges(lab_readings(spark, tables_dir, dedup), ranges(spark, tables_dir))


def event_table(spark: SparkSession, tables_dir: str, name: str, dedup: bool = True) -> DataFrame:
    """A cleaned event table keyed by ``patient_id``."""
    df = cleaned(spark, tables_dir, name, dedup)
    return df.withColumnRenamed("patient_ref", "patient_id") if "patient_ref" in df.columns else df

