"""Access to the input tables of a lake run, one Parquet file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw tables of the clinical lake and the column that identifies a row's
# copies: rows equal in these columns are equal in every column.
RAW_TABLE_IDENTITY = {
    "site_alpha_patients": None,
    "site_beta_patients": None,
    "site_gamma_lab_results": ("result_id", "received_at"),
    "genomics_variants": ("variant_id",),
    "diagnoses_icd10": ("diagnosis_id",),
    "medications_log": ("medication_id",),
}

RAW_TABLES = tuple(RAW_TABLE_IDENTITY)
EVENT_TABLES = ("site_gamma_lab_results", "genomics_variants", "diagnoses_icd10", "medications_log")
LOOKUP_TABLES = ("lab_test_ranges", "icd10_chapters", "icd10_prefixes", "icd10_code_chapters")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily scan one input table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
