"""Variant calls: typed measures, the reliability filter, hotspot statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinilake.functions import title_case, to_number

MIN_READ_DEPTH = 10
MIN_ALLELE_FREQUENCY = 0.2
TOP_GENES = 5


def refine_variants(cleaned: DataFrame) -> DataFrame:
    """``patient_ref`` as ``patient_id``, measures as doubles, significance title-cased."""
    df = cleaned.withColumnRenamed("patient_ref", "patient_id")
    return df.withColumns(
        {
            "read_depth": to_number("read_depth"),
            "allele_frequency": to_number("allele_frequency"),
            "clinical_significance": title_case("clinical_significance"),
        }
    )


def filter_variants(cleaned: DataFrame, min_depth: float = MIN_READ_DEPTH, min_frequency: float = MIN_ALLELE_FREQUENCY) -> DataFrame:
    """Refine cleaned variants and keep the reliable pathogenic calls.

    A narrow filter: no shuffle, and the column order of the input stays.
    """
    refined = refine_variants(cleaned)
    return refined.filter(
        (F.col("read_depth") > min_depth)
        & (F.col("allele_frequency") > min_frequency)
        & F.col("clinical_significance").isin("Pathogenic", "Likely Pathogenic")
    )


def significance_labels(raw: DataFrame) -> DataFrame:
    """Each distinct significance text, its label, acceptance and row count."""
    counts = raw.groupBy(F.col("clinical_significance").alias("raw_significance")).agg(
        F.count(F.lit(1)).cast("long").alias("row_count")
    )
    label = F.coalesce(title_case("raw_significance"), F.lit("Unknown"))
    return counts.select(
        "raw_significance",
        label.alias("label"),
        label.isin("Pathogenic", "Likely Pathogenic").alias("accepted"),
        "row_count",
    )


def gene_counts(kept: DataFrame) -> DataFrame:
    return kept.groupBy("gene").agg(F.count(F.lit(1)).cast("long").alias("variant_count"))


def top_genes(kept: DataFrame, k: int = TOP_GENES) -> DataFrame:
    """The ``k`` genes with most rows, ties by gene ascending, ranked 1..k."""
    top = gene_counts(kept).orderBy(F.desc("variant_count"), F.asc("gene")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("variant_count"), F.asc("gene")))
    return top.select(rank.cast("int").alias("rank"), "gene", "variant_count")


def allele_quantiles(kept: DataFrame) -> DataFrame:
    """Count, mean and interpolated 25th/75th percentiles of frequency per gene.

    Percentiles interpolate at p*(n-1). The exact percentile keeps each
    gene's distinct frequencies with their counts, combined map-side, so
    a gene holding a large share of the rows stays bounded by its distinct
    values.
    """
    q = F.percentile("allele_frequency", [0.25, 0.75])
    return kept.groupBy("gene").agg(
        F.count(F.lit(1)).cast("long").alias("variant_count"),
        F.avg("allele_frequency").alias("mean_allele_frequency"),
        q.alias("q"),
    ).select(
        "gene",
        "variant_count",
        "mean_allele_frequency",
        F.col("q")[0].alias("allele_frequency_25th"),
        F.col("q")[1].alias("allele_frequency_75th"),
    )


def approx_allele_quantiles(kept: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and mean, bounded-memory approximate quartiles per gene."""
    q = F.percentile_approx("allele_frequency", [0.25, 0.75], accuracy)
    return kept.groupBy("gene").agg(
        F.count(F.lit(1)).cast("long").alias("variant_count"),
        F.avg("allele_frequency").alias("mean_allele_frequency"),
        q.alias("q"),
    ).select(
        "gene",
        "variant_count",
        "mean_allele_frequency",
        F.col("q")[0].alias("allele_frequency_25th_approx"),
        F.col("q")[1].alias("allele_frequency_75th_approx"),
    )


def hotspots(kept: DataFrame, k: int = TOP_GENES, approximate: bool = False) -> DataFrame:
    """Quantile statistics for the top ``k`` genes only.

    The top genes (``k`` rows) are chosen first and semi-joined, so the
    percentile buffers are built for those genes alone.
    """
    top = top_genes(kept, k).select("gene")
    chosen = kept.join(F.broadcast(top), "gene", "left_semi")
    return approx_allele_quantiles(chosen) if approximate else allele_quantiles(chosen)
