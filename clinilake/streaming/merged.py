"""Tables kept current batch by batch, whatever the order in which batches arrive.

The rows that have arrived are kept once each, in hash buckets of a key, beside the table derived
from them. A merge reads and rewrites only the buckets that its batch touches, and commits both
tables and the batch's name together. So a replayed batch changes nothing, and a merge that was
stopped leaves no trace and is simply repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinilake.operators.cleaning import FILL_VALUE, clean
from clinilake.operators.labs import refine_labs
from clinilake.operators.patients import MASTER_COLUMNS, site_rank
from clinilake.sources.versions import VersionedTables
from clinilake.streaming.labs import LAB_SCHEMA, read_file_stream

BUCKETS = 64

Step = Callable[[DataFrame], DataFrame]


class MergedTable:
    """``result`` is derived from all rows that were merged; ``reduce_rows`` says which of them to keep."""

    def __init__(self, store: VersionedTables, key: str, reduce_rows: Step, derive: Step, buckets: int = BUCKETS):
        self.store, self.key, self.reduce_rows, self.derive, self.buckets = store, key, reduce_rows, derive, buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _read(self, part: str, only: set[int] | None = None) -> DataFrame | None:
        tables = self.store.state()["tables"]
        paths = [path for name, path in tables.items() if name.startswith(f"{part}/") and (only is None or int(name.rsplit("/", 1)[1]) in only)]
        return self.store.spark.read.parquet(*paths) if paths else None

    def _save(self, rows: DataFrame, folder: str) -> DataFrame:
        # adaptive execution splits buckets that are too large for a task
        rows.withColumn("__bucket", self._bucket()).hint("rebalance", "__bucket").write.partitionBy("__bucket").parquet(folder)
        return self.store.spark.read.schema(rows.schema).option("recursiveFileLookup", True).parquet(folder)

    def merge(self, batch: str, rows: DataFrame) -> bool:
        """Merge a batch of rows; False if a batch of this name was merged before."""
        if batch in self.store.state()["batches"]:
            return False
        touched = {r[0] for r in rows.select(self._bucket()).distinct().collect()}  # at most as many as there are buckets
        before = self._read("rows", touched)
        folder = self.store.new_folder()
        kept = self._save(self.reduce_rows(before.unionByName(rows) if before is not None else rows), f"{folder}/rows")
        self._save(self.derive(kept), f"{folder}/result")
        self.store.commit({f"{part}/{b}": f"{folder}/{part}/__bucket={b}" for part in ("rows", "result") for b in touched}, batch)
        return True

    def result(self) -> DataFrame | None:
        """The table after all batches so far, or None before the first."""
        return self._read("result")


LAB_VERSION = ("result_id", "received_at")


def latest_results(versions: DataFrame) -> DataFrame:
    """The version of each lab result that was received last, as a whole row, and how many ``versions`` there are."""
    latest = F.max(F.struct("received_at", *(c for c in versions.columns if c != "received_at"))).alias("latest")
    found = versions.groupBy("result_id").agg(latest, F.count(F.lit(1)).alias("versions"))
    return found.select(*(F.col(f"latest.{c}").alias(c) for c in versions.columns), "versions")


def current_lab_results(store: VersionedTables) -> MergedTable:
    """One row for each lab result. Older versions are kept beside it, so a late one is known for what it is."""
    return MergedTable(store, "result_id", lambda rows: rows.dropDuplicates(list(LAB_VERSION)), latest_results)


def merge_lab_stream(spark: SparkSession, source: str, store: VersionedTables, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge arriving lab files into the current results; a stopped stream goes on with the next batch."""
    table = current_lab_results(store)

    def merge(batch: DataFrame, number: int) -> None:
        table.merge(str(number), refine_labs(clean(batch, LAB_VERSION)))

    stream = read_file_stream(spark, source, LAB_SCHEMA, max_files_per_trigger)
    return stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


RECORD = (*MASTER_COLUMNS, "site")


def first_deliveries(records: DataFrame) -> DataFrame:
    """Each distinct registry record with the batch that brought it first."""
    return records.groupBy(*RECORD).agg(F.min("delivered_at").alias("delivered_at"))


def master_history(records: DataFrame) -> DataFrame:
    """For each patient and batch with new records: their number, the master row after it and the batch that last changed that row.

    The master row is the smallest record so far, by site first. Records are reduced to one for each
    batch before they are put in order, so a patient with very many records is no burden.
    """
    details = RECORD[1:-1]
    best = F.min(F.struct(site_rank().alias("rank"), *details, "site")).alias("own")
    batches = records.groupBy("patient_id", "delivered_at").agg(F.count(F.lit(1)).alias("new_records"), best)
    order = Window.partitionBy("patient_id").orderBy("delivered_at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = batches.withColumn("master", F.min("own").over(so_far))
    changed = F.when(~F.col("master").eqNullSafe(F.lag("master").over(order)), F.col("delivered_at"))
    merged = merged.withColumn("changed_at", changed).withColumn("last_changed_at", F.max("changed_at").over(so_far))
    return merged.select("patient_id", "delivered_at", "new_records", *(F.col(f"master.{c}").alias(c) for c in (*details, "site")), "last_changed_at")


def registry_history(store: VersionedTables) -> MergedTable:
    """The history of the patient master over dated registry deliveries."""
    return MergedTable(store, "patient_id", first_deliveries, master_history)


def delivered_records(deliveries: DataFrame) -> DataFrame:
    """Registry deliveries as distinct records, missing text filled."""
    filled = {c: F.coalesce(F.col(c).cast("string"), F.lit(FILL_VALUE)) for c in RECORD}
    return deliveries.select(*(c.alias(n) for n, c in filled.items()), "delivered_at").distinct()
