"""Lab jobs: range flags, statistics, trends, value maps and the refined table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinilake.functions import normalize_label, parse_timestamp, to_number
from clinilake.operators import anomalies
from clinilake.operators.cleaning import FILL_VALUE
from clinilake.operators.distributions import histogram, month_drift
from clinilake.operators.joins import broadcast_if_small
from clinilake.operators.labs import (
    TREND_TESTS,
    approx_test_statistics,
    attach_ranges,
    lab_statistics_report,
    outside_critical,
    outside_normal,
    refine_labs,
    per_test_statistics,
    trends,
)
from clinilake.operators.ranks import exact_quantiles
from clinilake.plans.inputs import cleaned, flagged_readings, lab_readings, ranges
from clinilake.plans.workspace import lake_tables, published, shared_root
from clinilake.sources.files import scan_partitioned
from clinilake.sources.tables import RAW_TABLE_IDENTITY, read_table

LABS = "site_gamma_lab_results"
HBA1C_THRESHOLD = 7.0
HISTOGRAM_TESTS = ("hba1c", "creatinine")


def lab_range_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned reading with its normal range and an outside-range flag."""
    f = flagged_readings(spark, tables_dir)
    return f.select(
        "result_id",
        "received_at",
        F.col("test").alias("test_name"),
        F.col("value").alias("test_value"),
        "normal_low",
        "normal_high",
        outside_normal().alias("outside_reference_range"),
    )


def lab_test_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, exact median, sample std and abnormal count per test."""
    return per_test_statistics(flagged_readings(spark, tables_dir))


def lab_test_statistics_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count and mean with an approximate median per test."""
    return approx_test_statistics(lab_readings(spark, tables_dir))


def lab_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-to-last trend per patient for hba1c and creatinine."""
    return trends(lab_readings(spark, tables_dir, tests=TREND_TESTS))


def lab_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-test statistics and per-patient trends in one report.

    Both parts read the same cleaned readings; the lake job cuts the
    lineage there so the deduplication runs once.
    """
    f = flagged_readings(spark, tables_dir)
    report = lab_statistics_report(per_test_statistics(f), trends(f.select("test", "value", "taken_at", "patient_id", "result_id", "received_at")))
    return published(report, tables_dir, "consumption", "lab_statistics")


def charted_values(rows: DataFrame, lab_ranges: DataFrame) -> DataFrame:
    """Twenty-bin distributions of the charted tests' readings, with their normal bounds."""
    charted = F.col("test").isin(list(HISTOGRAM_TESTS))
    h = histogram(rows.filter(charted), "value", groups=("test",), count_name="reading_count")
    bounds = lab_ranges.select(F.col("test_name").alias("test"), "normal_low", "normal_high").filter(charted)
    return h.join(broadcast_if_small(bounds), "test", "left").select(
        F.col("test").alias("test_name"), "bin", "bin_low", "bin_high", "reading_count",
        F.col("normal_low").cast("double"), F.col("normal_high").cast("double"),
    )


def lab_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty-bin value distributions of hba1c and creatinine with normal bounds."""
    return charted_values(lab_readings(spark, tables_dir, tests=HISTOGRAM_TESTS), ranges(spark, tables_dir))


def hba1c_ids(labs: DataFrame, threshold: float = HBA1C_THRESHOLD, patient: str = "patient_ref") -> DataFrame:
    """Distinct ids with at least one hba1c value above ``threshold``."""
    hit = (normalize_label("test_name") == "hba1c") & (to_number("test_value") > threshold)
    return labs.filter(hit).select(F.col(patient).alias("patient_id")).distinct()


def hba1c_above_threshold_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patients with an HbA1c reading above 7.0."""
    return hba1c_ids(cleaned(spark, tables_dir, LABS, dedup=False))


def parsed_lab_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw value text, the number it stands for, and its rows."""
    counts = read_table(spark, tables_dir, LABS).groupBy(F.col("test_value").alias("raw_value")).agg(
        F.count(F.lit(1)).cast("long").alias("row_count")
    )
    return counts.select("raw_value", to_number("raw_value").alias("parsed_value"), "row_count")


def parsed_collection_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw collection date text, the time it stands for, and its rows."""
    counts = read_table(spark, tables_dir, LABS).groupBy(F.col("collection_date").alias("raw_date")).agg(
        F.count(F.lit(1)).cast("long").alias("row_count")
    )
    return counts.select("raw_date", parse_timestamp("raw_date").alias("parsed_date"), "row_count")


def normalized_test_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw test name, its normalised name, whether it has a range."""
    counts = read_table(spark, tables_dir, LABS).groupBy(F.col("test_name").alias("raw_name")).agg(
        F.count(F.lit(1)).cast("long").alias("row_count")
    )
    named = counts.withColumn("test_name", F.coalesce(normalize_label("raw_name"), F.lit("unknown")))
    listed = ranges(spark, tables_dir).select("test_name", F.lit(True).alias("listed")).distinct()
    return named.join(broadcast_if_small(listed), "test_name", "left").select(
        "raw_name", "test_name", F.coalesce("listed", F.lit(False)).alias("listed"), "row_count"
    )


def anomaly_critical_lab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned reading beyond its test's critical limits."""
    f = attach_ranges(lab_readings(spark, tables_dir, dedup=False), ranges(spark, tables_dir))
    return anomalies.critical_labs(f, RAW_TABLE_IDENTITY[LABS])


def refined_labs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refined lab table: cleaned rows with typed value and bounds."""
    return refine_labs(cleaned(spark, tables_dir, LABS))


# Rows per written file at most in the partitioned lab folder.
ROWS_PER_FILE = 1_000_000


def write_partitioned_labs(refined: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write the labs to ``path``, partitioned by the test name as received.

    Rows are dealt by test, and adaptive execution splits tests that are too large for a task, so a test
    that holds a large share of the feed is written by many tasks, and a small one gives one file.
    Without test names, the folder isn't partitioned. Rows already there are replaced.
    """
    writer = refined.hint("rebalance", "test_name") if "test_name" in refined.columns else refined
    writer = writer.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
    (writer.partitionBy("test_name") if "test_name" in refined.columns else writer).parquet(path)


REFINED_LAB_COLUMNS = (
    "result_id", "patient_id", "test_name", "test_value", "unit", "collection_date",
    "reference_range_low", "reference_range_high", "received_at", "result_comment",
)


def read_partitioned_labs(spark: SparkSession, path: str) -> DataFrame:
    """Read the refined lab folder with ``test_name`` restored as text."""
    df = scan_partitioned(spark, path)
    return df.select(*[c for c in REFINED_LAB_COLUMNS if c in df.columns])


def lab_results_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the refined lab table partitioned by test name, and read it back."""
    store = lake_tables(spark, tables_dir)
    store.write("refined/lab_results", refined_labs(spark, tables_dir), write_partitioned_labs)
    return read_partitioned_labs(spark, store.path("refined/lab_results"))


def scan_partitioned_lab_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the partitioned refined lab folder back, partition values as text."""
    return lab_results_partitioned(spark, tables_dir)


LATE_AFTER_DAYS = 30


def lab_arrival_delays(spark: SparkSession, tables_dir: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per test, how long results take to arrive after collection.

    Over cleaned readings with a parsable collection date: ``readings``,
    ``late_readings`` (received more than ``late_after_days`` days after
    collection), ``max_delay_days`` and the exact median delay in days.
    The figures size the lateness a streaming consumer must tolerate.
    """
    r = cleaned(spark, tables_dir, LABS).select(
        normalize_label("test_name").alias("test_name"),
        parse_timestamp("collection_date").alias("taken_at"),
        "received_at",
    ).filter(F.col("taken_at").isNotNull())
    # Both times are zone-free, so the difference needs no time zone.
    delay = F.timestamp_diff("MICROSECOND", F.col("taken_at"), F.col("received_at")) / 86_400_000_000
    shared_root(spark)
    r = r.select("test_name", delay.alias("delay_days")).checkpoint()
    counts = r.groupBy("test_name").agg(
        F.count(F.lit(1)).cast("long").alias("readings"),
        F.count_if(F.col("delay_days") > late_after_days).cast("long").alias("late_readings"),
        F.max("delay_days").alias("max_delay_days"),
    )
    return counts.join(exact_quantiles(r, "test_name", "delay_days", {"median_delay_days": 0.5}), "test_name")


# Interquartile ranges beyond the quartiles at which a reading becomes an outlier, and the rounding allowed at the fence.
FENCE_WIDTH = 1.5
FENCE_SLACK = 1e-9


def outliers(rows: DataFrame, group: str, value: str, width: float = FENCE_WIDTH) -> DataFrame:
    """The rows beyond their group's quartiles by ``width`` interquartile ranges, with both fences."""
    quartiles = exact_quantiles(rows, group, value, {"q1": 0.25, "q3": 0.75})
    reach = width * (F.col("q3") - F.col("q1"))
    fences = quartiles.select(group, (F.col("q1") - reach).alias("lower_fence"), (F.col("q3") + reach).alias("upper_fence"))
    v, low, high = F.col(value), F.col("lower_fence"), F.col("upper_fence")
    slack = lambda fence: FENCE_SLACK * F.greatest(F.lit(1.0), F.abs(fence))
    return rows.join(broadcast_if_small(fences), group).filter((v < low - slack(low)) | (v > high + slack(high)))


def lab_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings far from the quartiles of their test, also of tests without critical limits."""
    shared_root(spark)
    rows = lab_readings(spark, tables_dir).filter("value is not null").filter(F.col("test") != FILL_VALUE)
    found = outliers(rows.checkpoint(), "test", "value")
    return found.select("result_id", "received_at", "patient_id", F.col("test").alias("test_name"), F.col("value").alias("test_value"), "lower_fence", "upper_fence")


ALERT_DAYS = 30


def rolling_alerts(alerts: DataFrame, days: int = ALERT_DAYS) -> DataFrame:
    """Alerts of each patient, test and day, and those of the ``days`` calendar days that end with it.

    Alerts are counted by day first, so the moving frame holds days and not readings.
    """
    daily = alerts.groupBy("patient_id", "test_name", "collection_day").agg(F.count(F.lit(1)).alias("alerts"))
    frame = Window.partitionBy("patient_id", "test_name").orderBy(F.unix_date("collection_day")).rangeBetween(1 - days, 0)
    return daily.withColumn(f"alerts_{days}d", F.sum("alerts").over(frame))


def critical_lab_alerts_by_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with critical readings, and how many there were in the 30 days up to each, to find patients who stay critical."""
    rows = attach_ranges(lab_readings(spark, tables_dir, dedup=False), ranges(spark, tables_dir))
    critical = rows.filter(outside_critical() & F.col("taken_at").isNotNull()).dropDuplicates(list(RAW_TABLE_IDENTITY[LABS]))
    return rolling_alerts(critical.select("patient_id", F.col("test").alias("test_name"), F.to_date("taken_at").alias("collection_day")))


def latest_readings(rows: DataFrame) -> DataFrame:
    """Of each result the reading received last; what a correction replaced no longer counts."""
    kept = F.struct("test", "value", "taken_at")
    return rows.groupBy("result_id").agg(F.max_by(kept, "received_at").alias("latest")).select("result_id", "latest.*")


def lab_feed_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per test and month, how unlike the year before its values are, as after a unit mix-up or with a drifting instrument."""
    shared_root(spark)
    rows = latest_readings(lab_readings(spark, tables_dir, dedup=False)).filter("value is not null and taken_at is not null").filter(F.col("test") != FILL_VALUE)
    month = F.year("taken_at") * 12 + F.month("taken_at") - 1
    found = month_drift(rows.select(F.col("test").alias("test_name"), month.alias("month"), "value"), "test_name")
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return found.withColumn("month", first_day)
