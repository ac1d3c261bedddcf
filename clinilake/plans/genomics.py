"""Variant jobs: the reliability filter, labels, hotspots and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.operators import anomalies
from clinilake.operators.cleaning import FILL_VALUE, drop_duplicate_rows
from clinilake.operators.diagnoses import chapters_by_range
from clinilake.operators.genomics import (
    allele_quantiles,
    filter_variants as keep_reliable,
    gene_counts,
    hotspots,
    significance_labels as label_table,
    top_genes,
)
from clinilake.plans.inputs import cleaned, event_table, master
from clinilake.plans.labs import LABS, hba1c_ids
from clinilake.plans.workspace import published
from clinilake.sources.tables import RAW_TABLE_IDENTITY, read_table

VARIANTS = "genomics_variants"
RISK_REASON = "HbA1c above 7.0 and pathogenic/likely pathogenic genomics variant"


def kept_variants(spark: SparkSession, tables_dir: str, dedup: bool = True) -> DataFrame:
    """Reliable variants; copies are removed after the filter, which leaves few rows to shuffle."""
    kept = keep_reliable(cleaned(spark, tables_dir, VARIANTS, dedup=False))
    return drop_duplicate_rows(kept, RAW_TABLE_IDENTITY[VARIANTS]) if dedup else kept


def filter_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reliable pathogenic or likely pathogenic calls with typed measures."""
    return published(kept_variants(spark, tables_dir), tables_dir, "refined", "genomics_filtered")


def filtered_variant_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patients with at least one kept variant."""
    return kept_variants(spark, tables_dir, dedup=False).select("patient_id").distinct()


def significance_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw significance text with its label and acceptance."""
    return label_table(read_table(spark, tables_dir, VARIANTS))


def top_variant_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five genes with most kept variant rows."""
    return top_genes(kept_variants(spark, tables_dir))


def variant_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allele-frequency statistics of the five top genes."""
    return published(hotspots(kept_variants(spark, tables_dir)), tables_dir, "consumption", "variant_hotspots")


def variant_hotspots_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-five gene statistics with approximate quartiles."""
    return hotspots(kept_variants(spark, tables_dir), approximate=True)


def gene_allele_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and quartiles of allele frequency for every kept gene."""
    return allele_quantiles(kept_variants(spark, tables_dir))


def variant_scatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart points: frequency against depth per kept variant and label."""
    return kept_variants(spark, tables_dir).select("variant_id", "allele_frequency", "read_depth", "clinical_significance")


def anomaly_genomics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept variants with an impossible allele frequency or read depth."""
    return anomalies.impossible_variants(kept_variants(spark, tables_dir, dedup=False), RAW_TABLE_IDENTITY[VARIANTS])


def anomaly_genomics_unfiltered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned variant with an impossible frequency or depth."""
    return anomalies.impossible_variants(event_table(spark, tables_dir, VARIANTS, dedup=False), RAW_TABLE_IDENTITY[VARIANTS])


def risk_cohort(labs: DataFrame, kept: DataFrame) -> DataFrame:
    """Ids with an hba1c above 7.0 and a kept variant (a semi-join plan)."""
    variant_ids = kept.select("patient_id").distinct()
    return hba1c_ids(labs).intersect(variant_ids)


def risk_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk_cohort(cleaned(spark, tables_dir, LABS, dedup=False), kept_variants(spark, tables_dir, dedup=False))


def high_risk_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients with an HbA1c above 7.0 and a reliable pathogenic variant."""
    found = risk_patients(spark, tables_dir).select("patient_id", F.lit(RISK_REASON).alias("risk_reason"))
    return published(found, tables_dir, "consumption", "high_risk_patients")


def cohort_counts(cohort: DataFrame, m: DataFrame) -> DataFrame:
    """``High Risk`` and ``Other Patients`` (master count minus cohort)."""
    high = cohort.agg(F.count(F.lit(1)).cast("long").alias("n")).select("n").scalar()
    total = m.agg(F.count(F.lit(1)).cast("long").alias("n"))
    return total.select(
        F.explode(
            F.array(
                F.struct(F.lit("High Risk").alias("cohort"), high.alias("patient_count")),
                F.struct(F.lit("Other Patients").alias("cohort"), (F.col("n") - high).alias("patient_count")),
            )
        ).alias("e")
    ).select("e.cohort", F.col("e.patient_count").cast("long").alias("patient_count"))


def cohort_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-risk count against all other master patients."""
    return cohort_counts(risk_patients(spark, tables_dir), master(spark, tables_dir))




def associations(population: DataFrame, carriers: DataFrame, diagnosed: DataFrame) -> DataFrame:
    """Each gene with each chapter: how many patients have either and both, and the odds ratio.

    ``carriers`` (``patient_id, gene``) and ``diagnosed`` (``patient_id, chapter``) may repeat rows; patients outside
    ``population`` (``patient_id``) don't count. The ratio is null where nobody has only the gene or only the chapter.
    """
    population = population.distinct()
    carriers = carriers.distinct().join(population, "patient_id", "left_semi")
    diagnosed = diagnosed.distinct().join(population, "patient_id", "left_semi")
    both = carriers.join(diagnosed, "patient_id").groupBy("gene", "chapter").agg(F.count(F.lit(1)).alias("both"))
    genes = carriers.groupBy("gene").agg(F.count(F.lit(1)).alias("carriers"))
    # the few chapters are one value, which every gene is listed with
    chapters = diagnosed.groupBy("chapter").agg(F.count(F.lit(1)).alias("diagnosed")).agg(F.collect_list(F.struct("chapter", "diagnosed")).alias("all"))
    pairs = genes.select("gene", "carriers", F.inline(chapters.select("all").scalar()))
    found = pairs.join(both, ["gene", "chapter"], "left").fillna(0, ["both"])
    everyone = population.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    number = {c: F.col(c).cast("double") for c in ("carriers", "diagnosed", "both")}
    neither = everyone - number["carriers"] - number["diagnosed"] + number["both"]
    apart = (number["carriers"] - number["both"]) * (number["diagnosed"] - number["both"])
    return found.select("gene", "chapter", "carriers", "diagnosed", "both", F.when(apart > 0, number["both"] * neither / apart).alias("odds_ratio"))


def gene_diagnosis_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which genes' reliable pathogenic variants go along with which diagnosis chapters, over all sequenced patients."""
    known = lambda column: F.col(column) != FILL_VALUE
    population = read_table(spark, tables_dir, VARIANTS).select(F.col("patient_ref").alias("patient_id")).filter(known("patient_id"))
    carriers = kept_variants(spark, tables_dir, dedup=False).filter(known("gene")).select("patient_id", "gene")
    diagnoses = cleaned(spark, tables_dir, "diagnoses_icd10", dedup=False).select("patient_id", "icd10_code")
    diagnosed = chapters_by_range(diagnoses, read_table(spark, tables_dir, "icd10_chapters")).filter(known("chapter"))
    return associations(population, carriers, diagnosed.select("patient_id", "chapter"))
