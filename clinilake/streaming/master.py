"""Replay-safe merging of registry batches into the stored patient master.

The master keeps, per patient id, the smallest row by (site precedence,
first_name, last_name, gender, birth_date). That choice is associative,
commutative and idempotent, so merging batches in any order and any
number of times gives the unification of all their rows.

The master is stored in hash buckets of ``patient_id``. A merge reads and
rewrites only the buckets its batch touches: ``versions/<n>/__bucket=<b>``
holds bucket b as of merge n, and ``commits/<n>`` names the batch merged
at step n and the buckets it wrote. The current master is, per bucket,
the latest version that wrote it. A batch whose id is already committed
is skipped; a merge stopped before its commit marker is simply redone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.operators.cleaning import clean
from clinilake.operators.patients import MASTER_COLUMNS, conform_patients, site_of, unify_patients

MASTER_BUCKETS = 64
MASTER_SCHEMA = ", ".join(f"{c} string" for c in (*MASTER_COLUMNS, "site"))


class PatientMasterStore:
    def __init__(self, spark: SparkSession, root: str, buckets: int = MASTER_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _commits(self) -> list[tuple[int, str, list[int]]]:
        p = self._path(f"{self.root}/commits")
        if not self._fs.exists(p):
            return []
        out = []
        for st in self._fs.listStatus(p):
            stream = self._fs.open(st.getPath())
            try:
                batch, _, buckets = stream.readUTF().partition("\t")
            finally:
                stream.close()
            written = [int(b) for b in buckets.split(",") if b]
            out.append((int(st.getPath().getName()), batch, written))
        return sorted(out)

    def merged_batches(self) -> set[str]:
        return {b for _, b, _ in self._commits()}

    def _bucket_paths(self, only: set[int] | None = None) -> list[str]:
        latest: dict[int, int] = {}
        for step, _, written in self._commits():
            for b in written:
                latest[b] = step
        return [
            f"{self.root}/versions/{step}/__bucket={b}"
            for b, step in sorted(latest.items())
            if only is None or b in only
        ]

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], MASTER_SCHEMA)
        return self.spark.read.schema(MASTER_SCHEMA).parquet(*paths)

    def current(self) -> DataFrame | None:
        """The stored master, or None before the first merge."""
        if not self._commits():
            return None
        return self._read(self._bucket_paths())

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("patient_id"), F.lit(self.buckets)).cast("int")

    def merge(self, batch_id: str, rows: DataFrame, site: str) -> bool:
        """Merge one raw registry batch; returns False when it was already merged."""
        commits = self._commits()
        if batch_id in {b for _, b, _ in commits}:
            return False
        step = (commits[-1][0] + 1) if commits else 1
        incoming = conform_patients(clean(rows, dedup=False), site).withColumn("__bucket", self._bucket())
        # One small integer per touched bucket, at most ``buckets`` values.
        touched = sorted(r[0] for r in incoming.select("__bucket").distinct().collect())
        base = self._read(self._bucket_paths(set(touched))).withColumn("__bucket", self._bucket())
        merged = unify_patients(base.unionByName(incoming).drop("__bucket")).withColumn("__bucket", self._bucket())
        merged.repartition("__bucket").write.mode("overwrite").partitionBy("__bucket").parquet(f"{self.root}/versions/{step}")
        # Every touched bucket holds at least the batch's own rows.
        out = self._fs.create(self._path(f"{self.root}/commits/{step}"), True)
        try:
            out.writeUTF(batch_id + "\t" + ",".join(str(b) for b in touched))
        finally:
            out.close()
        return True


def merge_registry(store: PatientMasterStore, dataset: str, rows: DataFrame, batch_id: str | None = None) -> bool:
    """Merge a registry batch, its site taken from the dataset name."""
    return store.merge(batch_id or dataset, rows, site_of(dataset))
