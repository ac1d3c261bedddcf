"""Jobs over the events of patients: one history each, and rows that can't be trusted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.functions import normalize_label, parse_event_date, parse_timestamp, to_number
from clinilake.operators.cleaning import FILL_VALUE
from clinilake.operators.joins import broadcast_if_small
from clinilake.operators.ranks import ROWS_PER_TASK, running_totals
from clinilake.plans.inputs import cleaned, conformed_registries
from clinilake.plans.workspace import lake_tables, shared_root

# Event type, and the columns that hold the event's time, code and value.
TIMELINE = {
    "site_gamma_lab_results": ("lab", "collection_date", "test_name", "test_value"),
    "diagnoses_icd10": ("diagnosis", "diagnosed_on", "icd10_code", "diagnosis_type"),
    "medications_log": ("medication", "start_date", "drug_name", "dose"),
}

# The columns that must hold a code, a date and numbers.
CHECKED = {
    "site_gamma_lab_results": ("test_name", "collection_date", ("test_value",)),
    "genomics_variants": ("gene", None, ("read_depth", "allele_frequency")),
    "diagnoses_icd10": ("icd10_code", "diagnosed_on", ()),
    "medications_log": ("drug_name", "start_date", ()),
}


def _patient(df: DataFrame) -> Column:
    return F.col("patient_ref" if "patient_ref" in df.columns else "patient_id")


def _time(df: DataFrame, column: str) -> Column:
    """Lab times may have a time of day; other events have a date."""
    return parse_timestamp(column) if column == "collection_date" else parse_event_date(column).cast("timestamp_ntz")


def _received(df: DataFrame) -> Column:
    return (F.col("received_at") if "received_at" in df.columns else F.lit(None)).cast("timestamp_ntz").alias("received_at")


def number_events(events: DataFrame, rows_per_task: int = ROWS_PER_TASK, identity: tuple[str, ...] | None = None) -> DataFrame:
    """Add ``event_no``: each patient's events from 1 without gaps, by time with missing ones last.

    With ``identity``, events that are equal in these columns are copies and count once.
    """
    order = [F.col("event_time").asc_nulls_last(), F.col("event_type"), F.col("event_id"), F.col("received_at")]
    return running_totals(events, "patient_id", order, "event_no", rows_per_task=rows_per_task, identity=identity)


def patient_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's lab, diagnosis and medication events in order of time.

    Every cleaned row is one event, so the history grows with the events and not with their product.
    """
    shared_root(spark)
    parts = []
    for table, (kind, time, code, value) in TIMELINE.items():
        df = cleaned(spark, tables_dir, table, dedup=False)
        parts.append(df.select(_patient(df).alias("patient_id"), _time(df, time).alias("event_time"), F.lit(kind).alias("event_type"), F.col(df.columns[0]).alias("event_id"), F.col(code).alias("code"), F.col(value).alias("value"), _received(df)))
    numbered = number_events(reduce(DataFrame.unionByName, parts), identity=("event_type", "event_id", "received_at"))
    return numbered.select("patient_id", "event_no", "event_time", "event_type", "event_id", "code", "value")


def with_problems(events: DataFrame, registered: DataFrame, code: str, date: str | None, numbers: tuple[str, ...], seen: DataFrame | None = None) -> DataFrame:
    """Add ``problems``: what is wrong with each event row, of ``code``, ``date``, ``patient`` and ``value``.

    ``registered`` holds the known ``patient_id``. Events are matched with the ids that are missing there. Those
    are few, so events are not shuffled by patient, and one with very many events doesn't fill a task. ``seen``
    may name a cheaper table with the same patients to find them in.
    """
    seen = events if seen is None else seen
    ids = seen.select(_patient(seen).alias("__id")).distinct()
    missing = ids.join(registered, F.col("__id") == F.col("patient_id"), "left_anti").withColumn("__missing", F.lit(True)).checkpoint()
    joined = events.join(broadcast_if_small(missing), _patient(events) == F.col("__id"), "left")
    checks = {
        "code": normalize_label(code).isin("", FILL_VALUE) | F.col(code).isNull(),
        "date": _time(events, date).isNull() if date else F.lit(False),
        "patient": F.col("__missing").isNotNull() | _patient(events).isNull() | (_patient(events) == FILL_VALUE),
        "value": reduce(Column.__or__, (to_number(c).isNull() for c in numbers), F.lit(False)),
    }
    found = F.filter(F.array(*(F.when(bad, F.lit(name)) for name, bad in checks.items())), lambda p: p.isNotNull())
    return joined.withColumn("problems", found).drop("__id", "__missing")


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Part the event tables into validated and quarantined rows, and list the latter with their problems.

    Each cleaned table is written in one pass, to ``validated`` and ``quarantine`` tables with all of its columns.
    """
    shared_root(spark)
    registered = conformed_registries(spark, tables_dir, dedup=False).select("patient_id").distinct()
    store = lake_tables(spark, tables_dir)
    folder, tables, listed = store.new_folder(), {}, []
    for table, checks in CHECKED.items():
        checked = with_problems(cleaned(spark, tables_dir, table), registered, *checks, seen=cleaned(spark, tables_dir, table, dedup=False))
        checked.withColumn("quarantined", F.size("problems") > 0).write.partitionBy("quarantined").parquet(f"{folder}/{table}")
        read = spark.read.schema(checked.schema).option("recursiveFileLookup", True)
        for zone, flag in (("validated", "false"), ("quarantine", "true")):
            path = f"{folder}/{table}/quarantined={flag}"
            if not store.exists(path):
                spark.createDataFrame([], checked.schema).write.parquet(path)
            tables[f"{zone}/{table}"] = path
        bad = read.parquet(tables[f"quarantine/{table}"])
        listed.append(bad.select(F.lit(table).alias("dataset"), F.col(bad.columns[0]).alias("record_id"), _received(bad), "problems"))
    store.commit(tables)
    return reduce(DataFrame.unionByName, listed)
