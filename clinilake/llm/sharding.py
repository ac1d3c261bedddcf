"""Placement of documents in shards by a tree of weighted hash draws.

Shards stand in racks and racks in regions. A document draws a number for each
region, weighted by the shards in it, and goes to the one with the best draw;
then it does the same among that region's racks, and that rack's shards. A draw
depends on the document's id and the place alone. If a place gains weight,
documents move into it and between its own shards, and all others stay. A new
shard that opens a region of its own therefore only takes documents in. Other
numbers of shards, to which this doesn't apply, are refused.

A null id counts as one id. Repeated rows share a shard, and each has its own slot.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinilake.sources.tables import read_table

SHARDS = 24
RACK_SHARDS = 4
REGION_RACKS = 2

#: Distinct documents that are numbered in one group, about.
GROUP_ROWS = 5_000


def _levels(shards: int) -> list[dict[str, dict[str, int]]]:
    """For regions, racks and shards: the places below each place, and how many shards each has."""
    levels: list[dict[str, dict[str, int]]] = [defaultdict(lambda: defaultdict(int)) for _ in range(3)]
    for shard in range(shards):
        rack = shard // RACK_SHARDS
        path = ["", f"region {rack // REGION_RACKS}", f"rack {rack}", str(shard)]
        for level, above, below in zip(levels, path, path[1:]):
            level[above][below] += 1
    return levels


def shard_of(doc_id: Column, shards: int) -> Column:
    """The shard from 0 to ``shards`` - 1 that a document belongs to."""
    place = F.lit("")
    for level in _levels(shards):
        below = F.create_map(*(x for above, places in level.items() for x in (F.lit(above), F.array(*(F.struct(F.lit(p).alias("place"), F.lit(float(w)).alias("weight")) for p, w in places.items())))))

        def draw(x: Column) -> Column:
            uniform = (F.pmod(F.xxhash64(doc_id, x["place"]), F.lit(1 << 52)) + F.lit(0.5)) / float(1 << 52)
            return F.struct((-F.log(uniform) / x["weight"]).alias("draw"), x["place"].alias("place"))

        place = F.array_min(F.transform(F.element_at(below, place), draw))["place"]
    return place.cast("int")


def place_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Each document's shard, its slot there, and its shard if there were one more.

    Slots are numbered within small groups of equal-looking hashes; the sizes of
    the groups before them then shift the numbers. Repeated rows are numbered
    together, so that no group grows with them. ``shards`` must fill whole regions.
    """
    if shards < 1 or shards % (RACK_SHARDS * REGION_RACKS):
        raise ValueError(f"{shards} shards don't fill regions of {RACK_SHARDS * REGION_RACKS}, so one more would take more than new documents")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    distinct = sized.groupBy("doc_id", "size", "text_crc32").agg(F.count("*").alias("rows")).checkpoint()
    groups = max(1, distinct.count() // (shards * GROUP_ROWS))
    placed = distinct.withColumn("shard", shard_of(F.col("doc_id"), shards)).withColumn("group", F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(groups)))
    before = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "group").agg(F.sum("rows").alias("n")).select("shard", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "group").orderBy("doc_id", "size", "text_crc32").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("start") + F.coalesce(F.sum("rows").over(inside), F.lit(0))
    numbered = placed.join(starts, ["shard", "group"]).withColumn("first", first)
    slots = F.explode(F.sequence(F.col("first"), F.col("first") + F.col("rows") - 1))
    return numbered.withColumn("grown_shard", shard_of(F.col("doc_id"), shards + 1)).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", slots.alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document of the corpus."""
    return place_documents(read_table(spark, tables_dir, "documents"))
