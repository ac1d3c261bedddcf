"""Patient master jobs: unification, demographics and event fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.operators import anomalies
from clinilake.operators.distributions import histogram
from clinilake.operators.joins import event_counts, orphan_counts, wide_join
from clinilake.operators.patients import with_age
from clinilake.plans.inputs import cleaned, conformed_registries, event_table, master
from clinilake.plans.workspace import published, shared_root
from clinilake.sources.tables import EVENT_TABLES

# Suffixes given to colliding event columns in the wide table.
EVENT_SUFFIXES = (
    ("site_gamma_lab_results", "_lab"),
    ("genomics_variants", "_geno"),
    ("diagnoses_icd10", "_diag"),
    ("medications_log", "_med"),
)


def conform_patient_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both cleaned registries in the six-column layout, stacked."""
    return conformed_registries(spark, tables_dir, dedup=True)


def unify_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One master row per patient id; alpha beats beta, then the smallest row."""
    return published(master(spark, tables_dir), tables_dir, "refined", "patients")


def site_overlap_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids present in both registries, compared as exact text."""
    a = cleaned(spark, tables_dir, "site_alpha_patients", dedup=False).select(F.col("patient_id").cast("string"))
    b = cleaned(spark, tables_dir, "site_beta_patients", dedup=False).select(F.col("patientid").cast("string").alias("patient_id"))
    return a.intersect(b)


def patient_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each master patient's birth date as stored and age in years."""
    return with_age(master(spark, tables_dir)).select("patient_id", "birth_date", "age")


def age_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, minimum and maximum of known ages, implausible ones included."""
    return with_age(master(spark, tables_dir)).agg(
        F.avg("age").cast("double").alias("age_mean"),
        F.min("age").cast("double").alias("age_min"),
        F.max("age").cast("double").alias("age_max"),
    )


def age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty-bin distribution of known ages."""
    return histogram(with_age(master(spark, tables_dir)), "age", count_name="patient_count")


def gender_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master patients per gender value as stored."""
    return master(spark, tables_dir).groupBy("gender").agg(F.count(F.lit(1)).cast("long").alias("patient_count"))


def site_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master patients per registry site."""
    return master(spark, tables_dir).groupBy("site").agg(F.count(F.lit(1)).cast("long").alias("patient_count"))


def summarize_patients(m: DataFrame) -> DataFrame:
    """Age statistics, gender split and site distribution as one long table."""
    aged = with_age(m)
    ages = aged.agg(F.avg("age").alias("age_mean"), F.min("age").alias("age_min"), F.max("age").alias("age_max")).select(
        F.explode(
            F.array(
                *[F.struct(F.lit(k).alias("summary_type"), F.lit("age").alias("category"), F.col(k).cast("double").alias("value")) for k in ("age_mean", "age_min", "age_max")]
            )
        ).alias("e")
    ).select("e.*")
    genders = m.groupBy(F.col("gender").alias("category")).agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("gender_split").alias("summary_type"), "category", "value"
    )
    sites = m.groupBy(F.col("site").alias("category")).agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("site_distribution").alias("summary_type"), "category", "value"
    )
    return ages.unionByName(genders).unionByName(sites)


def patient_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demographic summary of the master: ages, genders and sites."""
    return published(summarize_patients(master(spark, tables_dir)), tables_dir, "consumption", "patient_summary")


def anomaly_invalid_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master patients whose age is missing, negative or above 120."""
    return anomalies.invalid_age(with_age(master(spark, tables_dir)))


def _events(spark: SparkSession, tables_dir: str, dedup: bool = True) -> list[tuple[DataFrame, str]]:
    return [(event_table(spark, tables_dir, t, dedup), s) for t, s in EVENT_SUFFIXES]


def patient_wide_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every master patient joined to all of its cleaned events."""
    shared_root(spark)
    sized = [df for df, _ in _events(spark, tables_dir, dedup=False)]
    return published(wide_join(master(spark, tables_dir), _events(spark, tables_dir), sized=sized), tables_dir, "refined", "final_dataset")


def patient_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per master patient, its event rows per table and wide-table rows."""
    names = ("labs", "variants", "diagnoses", "medications")
    events = [(df, n) for (df, _), n in zip(_events(spark, tables_dir), names)]
    return event_counts(master(spark, tables_dir), events)


def orphan_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event table, rows and ids that no master patient matches."""
    m = master(spark, tables_dir)
    parts = [
        orphan_counts(m, event_table(spark, tables_dir, t)).select(F.lit(t).alias("dataset"), "*") for t in EVENT_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reregistered_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids registered more than once with different details, per registry.

    After cleaning, an id with several distinct rows in one registry is a
    re-registration (another surname, birth date or spelling). The master
    keeps one of them by precedence; this report lists the conflicts so
    they can be reviewed. One row per (site, id) with ``versions`` the
    number of distinct cleaned rows.
    """
    stacked = conformed_registries(spark, tables_dir, dedup=True)
    return (
        stacked.groupBy("site", "patient_id")
        .agg(F.count(F.lit(1)).cast("long").alias("versions"))
        .filter(F.col("versions") > 1)
    )
