"""Jobs over the medication log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.functions import normalize_label, parse_event_date
from clinilake.operators.cleaning import FILL_VALUE
from clinilake.operators.periods import day_number, day_of, shared_periods, unbroken
from clinilake.sources.tables import read_table

MEDICATIONS = "medications_log"


def courses(log: DataFrame) -> DataFrame:
    """``patient_id, drug, first, last`` of the rows that name a patient and a real first day, with days as numbers.

    A course without a real end goes on, and one that ends before it starts is left out.
    """
    start, end = parse_event_date("start_date"), parse_event_date("end_date")
    known = log.filter(F.col("patient_id") != FILL_VALUE)
    days = known.select("patient_id", normalize_label("drug_name").alias("drug"), F.unix_date(start).alias("first"), day_number(end).alias("last"))
    return days.filter("first <= last")


def drugs_taken_together(log: DataFrame) -> DataFrame:
    """Each unbroken run of days on which a patient takes two drugs; ``to_day`` is null if it has no end."""
    both = shared_periods(unbroken(courses(log), "patient_id", "drug"), "patient_id", "drug")
    return both.select("patient_id", "drug_a", "drug_b", day_of(F.col("first")).alias("from_day"), day_of(F.col("last")).alias("to_day"))


def concurrent_medications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a patient takes two drugs at once, to screen for interactions."""
    return drugs_taken_together(read_table(spark, tables_dir, MEDICATIONS))
