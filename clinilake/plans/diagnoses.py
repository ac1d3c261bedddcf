"""Diagnosis chapter jobs under the three lookup layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.operators.diagnoses import (
    approx_patients_per_chapter as approx_counts,
    chapters_by_code,
    chapters_by_prefix,
    chapters_by_range,
    chapters_fallback,
    patients_per_chapter,
    ranked,
    top_chapters,
)
from clinilake.plans.inputs import cleaned
from clinilake.plans.workspace import published
from clinilake.sources.tables import read_table

DIAGNOSES = "diagnoses_icd10"


def _diagnoses(spark: SparkSession, tables_dir: str, dedup: bool = False) -> DataFrame:
    return cleaned(spark, tables_dir, DIAGNOSES, dedup).select("patient_id", "icd10_code")


def _by_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chapters_by_range(_diagnoses(spark, tables_dir), read_table(spark, tables_dir, "icd10_chapters"))


def diagnosis_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 15 chapters by distinct patients, codes placed by code range."""
    return published(top_chapters(patients_per_chapter(_by_range(spark, tables_dir))), tables_dir, "consumption", "diagnosis_frequency")


def diagnosis_frequency_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 15 chapters, codes placed by the first matching ordered prefix."""
    d = chapters_by_prefix(_diagnoses(spark, tables_dir), read_table(spark, tables_dir, "icd10_prefixes"))
    return top_chapters(patients_per_chapter(d))


def diagnosis_frequency_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 15 chapters, codes placed by exact lookup; unmatched codes left out."""
    d = chapters_by_code(_diagnoses(spark, tables_dir), read_table(spark, tables_dir, "icd10_code_chapters"))
    return top_chapters(patients_per_chapter(d))


def diagnosis_frequency_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chapter report when the lookup layout is not recognised."""
    return top_chapters(patients_per_chapter(chapters_fallback(_diagnoses(spark, tables_dir))))


def distinct_patients_per_chapter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct patients for every chapter found by code range."""
    return patients_per_chapter(_by_range(spark, tables_dir))


def approx_patients_per_chapter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct patients per chapter, for very large tables."""
    return approx_counts(_by_range(spark, tables_dir))


def chapter_code_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct cleaned code with its range chapter and cleaned row count."""
    rows = cleaned(spark, tables_dir, DIAGNOSES).groupBy("icd10_code").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    mapped = chapters_by_range(rows, read_table(spark, tables_dir, "icd10_chapters"))
    return mapped.select("icd10_code", "chapter", "row_count")


def diagnosis_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data: ranked top chapters, largest first."""
    return ranked(top_chapters(patients_per_chapter(_by_range(spark, tables_dir))))
