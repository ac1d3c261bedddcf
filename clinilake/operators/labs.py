"""Lab results: typed values, range flags, per-test statistics and trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinilake.functions import normalize_label, parse_timestamp, to_number
from clinilake.operators.joins import broadcast_if_small

TREND_TESTS = ("hba1c", "creatinine")
TREND_MIN_ROWS = 2
RANGE_COLUMNS = ("normal_low", "normal_high", "critical_low", "critical_high")


def refine_labs(cleaned: DataFrame) -> DataFrame:
    """Refined lab layout: ``patient_ref`` as ``patient_id``; value and bounds as doubles.

    ``test_name`` stays as received; other columns are unchanged.
    """
    df = cleaned.withColumnRenamed("patient_ref", "patient_id")
    for c in ("test_value", "reference_range_low", "reference_range_high"):
        if c in df.columns:
            df = df.withColumn(c, to_number(c))
    return df


def readings(cleaned: DataFrame, patient_col: str = "patient_ref") -> DataFrame:
    """Analysis view of cleaned labs: normalised test, numeric value, date.

    Columns: ``test`` (lower-cased, trimmed name), ``value`` (double or
    NULL), ``taken_at`` (parsed collection date or NULL) and the
    identifying columns of the row.
    """
    cols = [
        normalize_label("test_name").alias("test"),
        to_number("test_value").alias("value"),
        parse_timestamp("collection_date").alias("taken_at"),
        F.col(patient_col).alias("patient_id"),
    ]
    extra = [c for c in ("result_id", "received_at") if c in cleaned.columns]
    return cleaned.select(*cols, *extra)


def attach_ranges(readings_df: DataFrame, ranges: DataFrame, test_col: str = "test") -> DataFrame:
    """Left-join each reading to its test's bounds (a checked broadcast)."""
    lookup = ranges.select(
        F.col("test_name").alias(test_col), *[F.col(c).cast("double").alias(c) for c in RANGE_COLUMNS]
    )
    return readings_df.join(broadcast_if_small(lookup), test_col, "left")


def outside_normal(value: str = "value") -> F.Column:
    """True below ``normal_low`` or above ``normal_high``; never NULL."""
    v = F.col(value)
    return F.coalesce((v < F.col("normal_low")) | (v > F.col("normal_high")), F.lit(False))


def outside_critical(value: str = "value") -> F.Column:
    v = F.col(value)
    return F.coalesce((v < F.col("critical_low")) | (v > F.col("critical_high")), F.lit(False))


def per_test_statistics(flagged: DataFrame, test_col: str = "test") -> DataFrame:
    """Mean, exact median, sample standard deviation and abnormal count per test.

    One aggregation. The exact median buffers each test's distinct values
    with their counts (combined map-side), so its memory follows the
    number of distinct values in a test, not its rows.
    """
    return flagged.groupBy(test_col).agg(
        F.avg("value").alias("mean"),
        F.median("value").alias("median"),
        F.stddev_samp("value").alias("std"),
        F.count_if(outside_normal()).cast("long").alias("abnormal_count"),
    ).withColumnRenamed(test_col, "test_name")


def approx_test_statistics(readings_df: DataFrame, accuracy: int = 10_000, test_col: str = "test") -> DataFrame:
    """Exact count and mean with a bounded-memory approximate median per test."""
    return readings_df.groupBy(test_col).agg(
        F.count("value").cast("long").alias("value_count"),
        F.avg("value").alias("mean"),
        F.percentile_approx("value", 0.5, accuracy).alias("median_approx"),
    ).withColumnRenamed(test_col, "test_name")


def trends(readings_df: DataFrame, tests: Sequence[str] = TREND_TESTS, min_rows: int = TREND_MIN_ROWS) -> DataFrame:
    """First-to-last value trend per (test, patient) with at least ``min_rows`` rows.

    Rows are ordered by date (NULL dates last), then ``received_at``, then
    ``result_id``. The first and last rows are a ``min`` and ``max`` over
    an ordering struct, so the aggregation is combined map-side: a
    patient holding a large share of all rows does not land in one task.
    """
    key = F.struct(
        F.col("taken_at").isNull().alias("k0"),
        F.col("taken_at").alias("k1"),
        F.col("received_at").alias("k2"),
        F.col("result_id").alias("k3"),
        F.col("value").alias("v"),
    )
    agg = (
        readings_df.filter(F.col("test").isin(list(tests)))
        .groupBy("test", "patient_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("first"), F.max(key).alias("last"))
        .filter(F.col("n") >= min_rows)
    )
    first, last = F.col("first.v"), F.col("last.v")
    trend = F.when(last > first, "worsening").when(last < first, "improving").otherwise("stable")
    return agg.select(
        F.col("test").alias("test_name"),
        "patient_id",
        first.alias("first_value"),
        last.alias("last_value"),
        trend.alias("trend"),
    )


def lab_statistics_report(stats: DataFrame, trend_rows: DataFrame) -> DataFrame:
    """Per-test statistics and per-patient trends stacked in one table."""
    a = stats.withColumn("metric_type", F.lit("lab_statistics"))
    b = trend_rows.withColumn("metric_type", F.lit("patient_trend"))
    cols = [
        ("test_name", "string"),
        ("mean", "double"),
        ("median", "double"),
        ("std", "double"),
        ("abnormal_count", "bigint"),
        ("metric_type", "string"),
        ("patient_id", "string"),
        ("first_value", "double"),
        ("last_value", "double"),
        ("trend", "string"),
    ]
    return a.unionByName(b, allowMissingColumns=True).select(*[F.col(c).cast(t).alias(c) for c, t in cols])


def value_frequencies(flagged: DataFrame, test_col: str = "test") -> DataFrame:
    """(test, value, n, abnormal): rows per distinct value of each test.

    The compact form of a lab feed that statistics can be updated from:
    adding two frequency tables is the frequency table of both feeds.
    """
    return flagged.groupBy(F.col(test_col).alias("test_name"), "value").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count_if(outside_normal()).cast("long").alias("abnormal"),
    )


def add_frequencies(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).groupBy("test_name", "value").agg(
        F.sum("n").cast("long").alias("n"), F.sum("abnormal").cast("long").alias("abnormal")
    )


def statistics_from_frequencies(freq: DataFrame) -> DataFrame:
    """Mean, exact median, sample std and abnormal count from value frequencies.

    The median is the mean of the values at ranks floor((N-1)/2) and
    ceil((N-1)/2), found from running counts over each test's distinct
    values; the standard deviation is taken around the mean in a second
    pass to avoid cancellation.
    """
    from pyspark.sql import Window

    abnormal = freq.groupBy("test_name").agg(F.sum("abnormal").cast("long").alias("abnormal_count"))
    vals = freq.filter(F.col("value").isNotNull())
    moments = vals.groupBy("test_name").agg(
        F.sum("n").alias("total"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean")
    )
    spread = vals.join(moments, "test_name").groupBy("test_name", "total", "mean").agg(
        F.sum(F.col("n") * (F.col("value") - F.col("mean")) ** 2).alias("ss")
    )
    w = Window.partitionBy("test_name").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked_vals = vals.join(moments.select("test_name", "total"), "test_name").withColumn("cum", F.sum("n").over(w))
    k_lo = F.floor((F.col("total") - 1) / 2)
    k_hi = F.ceil((F.col("total") - 1) / 2)
    prev = F.col("cum") - F.col("n")
    med = ranked_vals.groupBy("test_name").agg(
        F.max(F.when((prev <= k_lo) & (k_lo < F.col("cum")), F.col("value"))).alias("lo_v"),
        F.max(F.when((prev <= k_hi) & (k_hi < F.col("cum")), F.col("value"))).alias("hi_v"),
    )
    stats = spread.join(med, "test_name").select(
        "test_name",
        "mean",
        ((F.col("lo_v") + F.col("hi_v")) / 2).alias("median"),
        F.when(F.col("total") > 1, F.sqrt(F.col("ss") / (F.col("total") - 1))).alias("std"),
    )
    return abnormal.join(stats, "test_name", "left").select("test_name", "mean", "median", "std", "abnormal_count")
