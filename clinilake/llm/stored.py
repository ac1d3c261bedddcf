"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from clinilake.plans.workspace import shared_root


def stored(table: DataFrame) -> DataFrame:
    """Write a table to a new shared folder and read it back.

    Like a checkpoint, this cuts lineage and outlives lost executors. The files are
    compressed, and as Spark knows their size, it broadcasts those below its limit
    instead of shuffling the table that they are joined with.
    """
    spark = table.sparkSession
    path = f"{shared_root(spark)}/clinilake/tables/{uuid4()}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
