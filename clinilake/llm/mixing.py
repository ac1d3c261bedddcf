"""Mixing sources to target weights by pivotal rounding in a distributed reduction tree.

Each document is to be taken a fractional number of times, its source's target
over its source's size. The whole part is certain. The fraction is rounded so
that the words taken from a source hardly change: two documents with open
fractions meet, and one hands words to the other until one of them is taken
fully or not at all. A draw decides which way the words go, weighted so that
every document keeps its expected share.

A source's documents are dealt into blocks that each leave one open document.
These meet in blocks of the next level, up to a single block for the source, so
no task ever holds more than a block. The words taken from a source differ from
its target by no more than half of its last open document, which is rounded to
the nearer side.

Draws depend on document ids and sizes alone, so reruns agree. A null text has
size 0 and adds nothing; a null source is a source of its own. Repeated rows are
documents of their own and are spread over blocks like any others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinilake.sources.tables import read_table

#: Relative weights of the sources, dealt out in their order again and again.
WEIGHTS = (3, 1, 2)

#: The size of the mix over the size of the corpus, and how often a source may be used.
TOTAL_SHARE = 1.5
MOST_USES = 2

#: Documents that meet in a block, about.
BLOCK = 96

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most_uses: float = MOST_USES) -> DataFrame:
    """Add ``target`` to one row per source with ``source`` and ``source_size``.

    Sources reach their limit in the order of limit over weight. What the limited
    ones leave is shared by weight among the rest.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onwards = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    total = total_share * F.sum("source_size").over(everything)
    return (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1))
        .withColumn("most", most_uses * F.col("source_size").cast("double"))
        .withColumn("left", total - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("limited", F.col("most") * F.sum("weight").over(onwards) <= F.col("weight") * F.col("left"))
        .withColumn("free", total - F.sum(F.when(F.col("limited"), F.col("most")).otherwise(0.0)).over(everything))
        .withColumn("free_weight", F.sum(F.when(~F.col("limited"), F.col("weight"))).over(everything))
        .withColumn("target", F.when(F.col("limited"), F.col("most")).otherwise(F.col("free") * F.col("weight") / F.col("free_weight")))
        .drop("weight", "most", "left", "limited", "free", "free_weight")
    )


def _draw(*of: Column) -> Column:
    """A number from 0 up to 1 that follows from the values given."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 48)) / float(1 << 48)


def _meet(state: Column, new: Column) -> Column:
    """The open document of ``state`` and a new one exchange words until one is settled."""
    old = state["open"]

    def settle(x: Column) -> Column:
        rising = x["draw"] * (x["up"] + x["down"]) < x["down"]  # words go from the new to the old document
        moved = F.when(rising, x["up"]).otherwise(-x["down"])
        old_done = F.when(rising, old["size"] - old["open_words"] <= new["open_words"]).otherwise(old["open_words"] <= new["size"] - new["open_words"])
        done, stays = F.when(old_done, old).otherwise(new), F.when(old_done, new).otherwise(old)
        words = F.when(old_done, new["open_words"] - moved).otherwise(old["open_words"] + moved)
        return F.struct(
            stays.withField("open_words", words).alias("open"),
            F.concat(state["settled"], F.array(done.withField("open_words", F.when(rising == old_done, done["size"].cast("double")).otherwise(0.0)))).alias("settled"),
        )

    up = F.least(old["size"] - old["open_words"], new["open_words"])
    down = F.least(old["open_words"], new["size"] - new["open_words"])
    draw = _draw(F.lit("meet"), old["doc_id"], old["copy"], new["doc_id"], new["copy"], new["size"])
    return F.transform(F.array(F.struct(up.alias("up"), down.alias("down"), draw.alias("draw"))), settle)[0]


def _reduce(units: DataFrame) -> DataFrame:
    """Let the documents of each block meet, the largest first: an open one and the settled ones for each."""
    unit = F.struct((-F.col("size")).alias("order"), "doc_id", "copy", "size", "open_words", "leaf")
    blocks = units.groupBy("source", "block").agg(F.array_sort(F.collect_list(unit)).alias("units"))
    first = F.col("units")[0]
    start = F.struct(first.alias("open"), F.slice("units", 1, 0).alias("settled"))
    return blocks.select("source", F.aggregate(F.slice("units", 2, F.greatest(F.size("units") - 1, F.lit(0))), start, _meet).alias("found"))


def round_fractions(units: DataFrame, largest_source: int) -> DataFrame:
    """Settle every row of ``source, doc_id, copy, size, open_words, leaf``: ``open_words`` becomes 0 or ``size``."""
    columns = ["source", "doc_id", "copy", "size", "open_words"]
    settled, block = [], F.col("leaf")
    for _ in range(1 + math.ceil(math.log(max(1, largest_source / BLOCK), BLOCK))):
        reduced = _reduce(units.withColumn("block", block)).checkpoint()
        settled.append(reduced.select("source", F.explode("found.settled").alias("u")).select("source", *(f"u.{c}" for c in columns[1:])))
        units = reduced.select("source", "found.open.*")
        block = F.floor(F.col("leaf") / BLOCK)
        units = units.withColumn("leaf", block)
        block = F.col("leaf")
    rest = F.when(2 * F.col("open_words") > F.col("size"), F.col("size").cast("double")).otherwise(0.0)
    out = units.withColumn("open_words", rest).select(columns)
    for part in settled:
        out = out.union(part)
    return out


def plan_mix(docs: DataFrame) -> DataFrame:
    """One row per document: ``source, doc_id, size, source_size, target, copies``."""
    sized = docs.select("source", "doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    rows = sized.groupBy("source", "doc_id", "size").agg(F.count("*").alias("rows")).checkpoint()
    sources = rows.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.sum("rows").alias("source_rows"))
    sources = source_targets(sources).checkpoint()
    largest = sources.agg(F.max("source_rows")).first()[0] or 0
    named = sources.withColumnRenamed("source", "name")
    uses = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(MOST_USES)))).otherwise(0.0)
    planned = (
        rows.join(named, rows["source"].eqNullSafe(named["name"]))
        .select("*", F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("copy"), F.floor(uses).alias("whole"))
        .withColumn("open_words", (uses - F.col("whole")) * F.col("size"))
        .withColumn("leaf", F.pmod(F.xxhash64("doc_id", "size", "copy"), F.ceil(F.col("source_rows") / BLOCK)))
    )
    is_open = F.col("open_words") > 0
    rounded = round_fractions(planned.filter(is_open).select("source", "doc_id", "copy", "size", "open_words", "leaf"), largest)
    certain = planned.filter(~is_open).select("source", "doc_id", "copy", "size", "open_words")
    both = rounded.union(certain)
    return both.join(named, both["source"].eqNullSafe(named["name"])).select(
        "source", "doc_id", "size", "source_size", "target", (F.floor(uses) + F.when(F.col("open_words") > 0, 1).otherwise(0)).alias("copies")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The rows of the mix, with their columns as they came: each document as often as the plan takes it."""
    key = F.xxhash64("source", "doc_id", "size")
    chosen = plan_mix(docs).groupBy(key.alias("key")).agg(F.min("copies").alias("least"), F.sum("copies").alias("all"), F.count("*").alias("rows"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("source", "doc_id", size).alias("key"))
    number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    extra = (number <= F.col("all") - F.col("least") * F.col("rows")).cast("int")
    copies = rows.join(chosen, "key").withColumn("copies", (F.col("least") + extra).cast("int"))
    return copies.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document of the corpus."""
    plan = plan_mix(read_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
