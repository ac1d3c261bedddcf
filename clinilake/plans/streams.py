"""Incremental jobs over an input folder: file streams and master merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.plans.labs import read_partitioned_labs
from clinilake.plans.workspace import run_root
from clinilake.sources.tables import read_table, table_path
from clinilake.sources.versions import VersionedTables
from clinilake.streaming.labs import (
    LabStatisticsStore,
    critical_alert_stream,
    filter_variant_stream,
    lab_statistics_stream,
    refine_lab_stream,
    run_available,
)
from clinilake.streaming.merged import delivered_records, merge_lab_stream, current_lab_results, registry_history
from clinilake.streaming.master import PatientMasterStore, merge_registry

LABS = "site_gamma_lab_results"


def _source(tables_dir: str, name: str) -> str:
    """The table's files as a stream source: ``<name>.parquet`` and later arrivals."""
    return table_path(tables_dir, name).replace(".parquet", "*.parquet")


def stream_refine_lab_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine arriving lab files into the partitioned refined lab folder."""
    root = run_root(spark, tables_dir, "stream_refine_lab_results")
    sink = f"{root}/refined/lab_results"
    run_available(refine_lab_stream(spark, _source(tables_dir, LABS), sink, f"{root}/checkpoints/refine_labs"))
    return read_partitioned_labs(spark, sink)


def stream_critical_lab_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per distinct reading beyond its critical limits, as files arrive."""
    root = run_root(spark, tables_dir, "stream_critical_lab_alerts")
    sink = f"{root}/consumption/critical_lab_alerts"
    ranges = read_table(spark, tables_dir, "lab_test_ranges")
    run_available(critical_alert_stream(spark, _source(tables_dir, LABS), ranges, sink, f"{root}/checkpoints/alerts"))
    return spark.read.parquet(sink)


def stream_filter_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter arriving variant files into the refined genomics_filtered table."""
    root = run_root(spark, tables_dir, "stream_filter_variants")
    sink = f"{root}/refined/genomics_filtered"
    run_available(filter_variant_stream(spark, _source(tables_dir, "genomics_variants"), sink, f"{root}/checkpoints/variants"))
    return spark.read.parquet(sink)


def stream_lab_test_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-test lab statistics kept current while lab files arrive."""
    root = run_root(spark, tables_dir, "stream_lab_test_statistics")
    ranges = read_table(spark, tables_dir, "lab_test_ranges")
    run_available(
        lab_statistics_stream(spark, _source(tables_dir, LABS), ranges, f"{root}/store", f"{root}/checkpoints/statistics")
    )
    return LabStatisticsStore(spark, f"{root}/store").statistics()


def delivery_id(dataset: str, rows: DataFrame) -> str:
    """A name for the files that a registry is read from; changed or further files give another."""
    version = F.xxhash64("_metadata.file_path", "_metadata.file_size", F.col("_metadata.file_modification_time").cast("string"))
    total = rows.select(version.alias("v")).distinct().agg(F.sum(F.col("v").cast("decimal(38,0)"))).first()[0]
    return f"{dataset}:{total}"


def upsert_patient_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each registry, as an arriving batch, into the stored master."""
    root = run_root(spark, tables_dir, "upsert_patient_master")
    store = PatientMasterStore(spark, f"{root}/master")
    for dataset in ("site_alpha_patients", "site_beta_patients"):
        rows = read_table(spark, tables_dir, dataset)
        merge_registry(store, dataset, rows, delivery_id(dataset, rows))
    return store.current()


def upsert_lab_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge arriving lab files into a table with the latest version of each result."""
    root = run_root(spark, tables_dir, "upsert_lab_results")
    store = VersionedTables(spark, f"{root}/store")
    run_available(merge_lab_stream(spark, _source(tables_dir, LABS), store, f"{root}/checkpoints/labs"))
    return current_lab_results(store).result()


def patient_master_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the dated registry deliveries into the master's history."""
    deliveries = read_table(spark, tables_dir, "registry_deliveries")
    history = registry_history(VersionedTables(spark, f"{run_root(spark, tables_dir, 'patient_master_history')}/store"))
    history.merge(delivery_id("registry_deliveries", deliveries), delivered_records(deliveries))
    return history.result()
