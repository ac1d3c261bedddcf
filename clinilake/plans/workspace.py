"""Where jobs write: a shared folder named by the cluster.

Zones, stream checkpoints and lineage cuts live below the folder that
``spark.checkpoint.dir`` names, so every executor sees them and a lost
executor loses nothing. Only on a single-machine (``local``) master
with no folder configured is a private scratch folder created and
registered as the checkpoint directory.
"""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from clinilake.sources.versions import VersionedTables

_LOCAL_ROOTS: dict[int, str] = {}

# Version of the layout of job folders (stream checkpoints, stores). A
# change of layout gets a new version, so state written by an older
# layout in a long-lived shared folder is never misread.
LAYOUT_VERSION = "v3"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's outputs."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="clinilake-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return sc._jsc.sc().getCheckpointDir().get().rstrip("/")


def lake_tables(spark: SparkSession, input_dir: str) -> VersionedTables:
    """The refined and consumption tables made from one input folder, named ``zone/table``."""
    return VersionedTables(spark, run_root(spark, input_dir, "lake"))


def published(df: DataFrame, tables_dir: str, zone: str, name: str) -> DataFrame:
    """Replace a table of the lake of ``tables_dir`` and read it back; results read from older versions stay whole."""
    return lake_tables(df.sparkSession, tables_dir).write(f"{zone}/{name}", df)


def run_root(spark: SparkSession, input_dir: str, job: str) -> str:
    """A stable folder for one job over one input folder.

    Rerunning the job over the same input reuses the folder, so writes
    replace earlier output instead of adding to it.
    """
    slug = re.sub(r"[^A-Za-z0-9]+", "-", input_dir.rstrip("/").rsplit("/", 1)[-1]).strip("-") or "input"
    digest = hashlib.sha1(input_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{shared_root(spark)}/clinilake/{LAYOUT_VERSION}/{slug}-{digest}/{job}"
