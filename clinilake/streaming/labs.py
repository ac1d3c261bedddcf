"""Structured Streaming jobs over arriving lab and variant files.

Each job reads Parquet files with a declared schema, removes rows
repeated across files with streaming deduplication on the columns that
identify a row's copies, and writes with a checkpoint, so a stopped
query resumes after its last committed input and neither loses nor
repeats rows. ``run_available`` processes what has arrived and stops.

Deduplication keeps one key per distinct row in the state store (no
watermark, so a late copy is still recognised and a late row is still
written); for very large feeds use the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clinilake.operators.anomalies import critical_lab_reason
from clinilake.operators.cleaning import fill_unknown, flatten_structs
from clinilake.operators.genomics import filter_variants
from clinilake.operators.joins import broadcast_if_small
from clinilake.operators.labs import (
    add_frequencies,
    attach_ranges,
    readings,
    refine_labs,
    statistics_from_frequencies,
    value_frequencies,
)

LAB_SCHEMA = T.StructType(
    [
        T.StructField("result_id", T.LongType()),
        T.StructField("patient_ref", T.StringType()),
        T.StructField("test_name", T.StringType()),
        T.StructField("test_value", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("collection_date", T.StringType()),
        T.StructField("reference_range_low", T.StringType()),
        T.StructField("reference_range_high", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("result_comment", T.StringType()),
    ]
)
LAB_IDENTITY = ("result_id", "received_at")

VARIANT_SCHEMA = T.StructType(
    [
        T.StructField("variant_id", T.LongType()),
        T.StructField("patient_ref", T.StringType()),
        T.StructField("gene", T.StringType()),
        T.StructField("chromosome", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("ref_allele", T.StringType()),
        T.StructField("alt_allele", T.StringType()),
        T.StructField("clinical_significance", T.StringType()),
        T.StructField("read_depth", T.StringType()),
        T.StructField("allele_frequency", T.StringType()),
    ]
)
VARIANT_IDENTITY = ("variant_id",)


def read_file_stream(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of Parquet files arriving at ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def cleaned_stream(stream: DataFrame, identity: tuple[str, ...]) -> DataFrame:
    """Names normalised, NULL text ``unknown``, copies across the stream dropped."""
    return filled_stream(stream).dropDuplicates(list(identity))


def filled_stream(stream: DataFrame) -> DataFrame:
    """Cleaned rows with their copies; jobs that keep few rows drop copies after their filter, so that less state is kept."""
    return fill_unknown(flatten_structs(stream))


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def refine_lab_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append refined labs, partitioned by test name, to the ``sink`` folder."""
    refined = refine_labs(cleaned_stream(read_file_stream(spark, source, LAB_SCHEMA, max_files_per_trigger), LAB_IDENTITY))
    return (
        refined.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .partitionBy("test_name")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def critical_alert_stream(
    spark: SparkSession, source: str, ranges: DataFrame, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append one alert per distinct reading beyond its critical limits."""
    rows = readings(filled_stream(read_file_stream(spark, source, LAB_SCHEMA, max_files_per_trigger)))
    flagged = attach_ranges(rows, ranges)
    v = F.col("value")
    alerts = flagged.filter((v < F.col("critical_low")) | (v > F.col("critical_high"))).dropDuplicates(list(LAB_IDENTITY)).select(
        "result_id",
        "received_at",
        "patient_id",
        F.lit("critical_lab_value").alias("anomaly_type"),
        critical_lab_reason().alias("reason"),
    )
    return (
        alerts.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def filter_variant_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append reliable pathogenic variants to the refined ``sink`` table."""
    kept = filter_variants(filled_stream(read_file_stream(spark, source, VARIANT_SCHEMA, max_files_per_trigger))).dropDuplicates(list(VARIANT_IDENTITY))
    return (
        kept.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


class LabStatisticsStore:
    """Per-test lab statistics kept current from a stream of lab files.

    Layout under ``root``: ``freq/<batch>`` holds value frequencies after
    each merged micro-batch, ``commits/<batch>`` marks a finished merge,
    and ``stats`` holds the statistics of the latest merge. A replayed
    micro-batch finds its commit marker and changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(self._conf)

    def _committed(self) -> list[int]:
        p = self._path(f"{self.root}/commits")
        if not self._fs.exists(p):
            return []
        return sorted(int(st.getPath().getName()) for st in self._fs.listStatus(p))

    def frequencies(self) -> DataFrame | None:
        done = self._committed()
        if not done:
            return None
        return self.spark.read.parquet(f"{self.root}/freq/{done[-1]}")

    def merge(self, batch: DataFrame, batch_id: int, ranges: DataFrame) -> None:
        if batch_id in self._committed():
            return
        fresh = value_frequencies(attach_ranges(readings(batch), ranges))
        current = self.frequencies()
        merged = fresh if current is None else add_frequencies(current, fresh)
        merged.write.mode("overwrite").parquet(f"{self.root}/freq/{batch_id}")
        statistics_from_frequencies(self.spark.read.parquet(f"{self.root}/freq/{batch_id}")).write.mode("overwrite").parquet(
            f"{self.root}/stats"
        )
        self._fs.create(self._path(f"{self.root}/commits/{batch_id}"), True).close()

    def statistics(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/stats")


def lab_statistics_stream(
    spark: SparkSession,
    source: str,
    ranges: DataFrame,
    store_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Update stored per-test statistics from each micro-batch of new distinct rows."""
    store = LabStatisticsStore(spark, store_root)
    lookup = broadcast_if_small(ranges)
    unique = cleaned_stream(read_file_stream(spark, source, LAB_SCHEMA, max_files_per_trigger), LAB_IDENTITY)
    return (
        unique.writeStream.foreachBatch(lambda df, batch_id: store.merge(df, batch_id, lookup))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
