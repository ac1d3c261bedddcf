"""Readers for the lake's inputs and zones."""

from clinilake.sources.files import (
    CSV_NA_TOKENS,
    DatasetCatalog,
    list_top_level_files,
    load_datasets,
    scan_csv,
    scan_json,
    scan_keyed_json,
    scan_parquet,
    scan_partitioned,
)
from clinilake.sources.tables import read_table

__all__ = [
    "CSV_NA_TOKENS",
    "DatasetCatalog",
    "list_top_level_files",
    "load_datasets",
    "read_table",
    "scan_csv",
    "scan_json",
    "scan_keyed_json",
    "scan_parquet",
    "scan_partitioned",
]
