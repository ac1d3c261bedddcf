"""Joins of the patient master with its event tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups at or below this many rows are broadcast; larger ones are joined
# with a shuffle. The check counts the lookup, which is cheap for tables
# meant to be lookups and guards against one that has grown.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small enough."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def left_join_suffix(left: DataFrame, right: DataFrame, key: str, suffix: str) -> DataFrame:
    """Left equi-join; a right column gets ``suffix`` only if its name collides.

    Written as an inner join plus the unmatched left rows, so that a key
    holding a large share of the right side can be split by adaptive
    skew handling (a plain left outer join can split only its left side).
    Unmatched rows are found against the right side's distinct keys,
    which are aggregated map-side.
    """
    taken = set(left.columns)
    renamed = right.select(
        *[F.col(f"`{c}`").alias(c if c == key or c not in taken else f"{c}{suffix}") for c in right.columns]
    )
    matched = left.join(renamed, key, "inner")
    unmatched = left.join(renamed.select(key).distinct(), key, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        *left.columns, *[c for c in renamed.columns if c != key]
    )


# Wide-table rows one task should produce at most for a single patient;
# patients above it are split over several salt buckets.
WIDE_ROWS_PER_TASK = 250_000


def _hot_keys(tables: Sequence[DataFrame], key: str, rows_per_task: int) -> DataFrame:
    """Keys with more than ``rows_per_task`` wide rows, and into how many parts to cut their rows of each table.

    The parts form a grid, so a key can be split whichever of its tables are large. Small tables are
    divided first, each by an equal share of what is still needed, because a table can't have more parts
    than rows. Counts are combined map-side, and keys absent from the master only cost a few unused parts.
    """
    counts = reduce(DataFrame.unionByName, (df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).withColumn("__t", F.lit(i)) for i, df in enumerate(tables)))
    sizes = [F.coalesce(F.max(F.when(F.col("__t") == i, F.col("__n"))), F.lit(1)).alias(f"__n{i}") for i in range(len(tables))]
    hot = counts.groupBy(key).agg(F.product("__n").alias("__wide"), *sizes).filter(F.col("__wide") > rows_per_task)
    hot = hot.withColumn("__sorted", F.array_sort(F.array(*(F.struct(F.col(f"__n{i}").alias("n"), F.lit(i).alias("t")) for i in range(len(tables))))))
    hot = hot.withColumn("__needed", F.ceil(F.col("__wide") / F.lit(rows_per_task)).cast("double"))
    for i in range(len(tables)):
        share = F.ceil(F.pow("__needed", F.lit(1 / (len(tables) - i))) - 1e-9)
        hot = hot.withColumn(f"__s{i}", F.least(F.col("__sorted")[i]["n"], share).cast("int"))
        hot = hot.withColumn("__needed", F.ceil(F.col("__needed") / F.col(f"__s{i}")).cast("double"))
    parts = F.array_sort(F.array(*(F.struct(F.col("__sorted")[i]["t"].alias("t"), F.col(f"__s{i}").alias("parts")) for i in range(len(tables)))))
    return hot.select(key, F.transform(parts, lambda p: p["parts"]).alias("__parts"))


def wide_join(
    master: DataFrame,
    events: Sequence[tuple[DataFrame, str]],
    key: str = "patient_id",
    rows_per_task: int = WIDE_ROWS_PER_TASK,
    sized: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Every master row combined with every row of each event table.

    The same rows as a chain of left joins (a table with no match gives
    one all-NULL slot; events with no master row are dropped; colliding
    right-side names get the table's suffix), computed skew-safely:

    * all joins are on one key, so they share one partitioning;
    * a patient whose output exceeds ``rows_per_task`` rows is split over
      a grid: the rows of each event table are dealt to parts by a hash,
      and a cell joins one part of every table. So whichever tables are
      large, no task builds more than about ``rows_per_task`` rows of one
      patient, and a row is copied only to the cells of its own part.

    Patients to split are found by counting first. ``sized`` may name
    cheaper tables to count, with the same rows or copies of them too.

    The output is the largest table of the lake; write it, never cache it.
    """
    prepared = []
    taken = set(master.columns)
    for df, suffix in events:
        renamed = df.select(
            *[F.col(f"`{c}`").alias(c if c == key or c not in taken else f"{c}{suffix}") for c in df.columns]
        )
        taken |= set(renamed.columns)
        prepared.append(renamed)

    # each of these keys stands for many rows of output, so their list stays short
    hot = F.broadcast(_hot_keys(sized or prepared, key, rows_per_task).checkpoint())
    cells = F.aggregate("__parts", F.lit(1), lambda product, parts: product * parts)

    def dealt(df: DataFrame, table: int) -> DataFrame:
        """A row for each cell of the grid that needs it: those of the row's own part."""
        parts = F.coalesce(F.col("__parts")[table], F.lit(1))
        stride = F.coalesce(F.aggregate(F.slice("__parts", 1, table), F.lit(1), lambda product, p: product * p), F.lit(1)) if table else F.lit(1)
        own = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), parts.cast("long"))
        every = F.filter(F.sequence(F.lit(0), F.coalesce(cells, F.lit(1)) - 1), lambda cell: F.floor(cell / stride) % parts == own)
        return df.join(hot, key, "left").withColumn("__salt", F.explode(every)).drop("__parts").withColumn("__found", F.lit(True))

    out = master.join(hot, key, "left").withColumn("__salt", F.explode(F.sequence(F.lit(0), F.coalesce(cells, F.lit(1)) - 1)))
    for i, df in enumerate(prepared):
        # a broadcast would leave all cells of a patient in the task that has the master row
        out = out.join(dealt(df, i).hint("merge"), [key, "__salt"], "left")
        # a table cut into parts has rows, so a cell without any adds nothing
        out = out.filter(F.col("__found").isNotNull() | (F.coalesce(F.col("__parts")[i], F.lit(1)) == 1)).drop("__found")
    cols = list(master.columns) + [c for df in prepared for c in df.columns if c != key]
    return out.select(*cols)


def event_counts(master: DataFrame, events: Sequence[tuple[DataFrame, str]], key: str = "patient_id") -> DataFrame:
    """Per master row, its matching rows in each event table and their product.

    Event tables are counted per id first (a map-side combined
    aggregation), so a patient with a huge share of events costs one row
    per task before the join.
    """
    out = master.select(key)
    product = F.lit(1).cast("long")
    for df, name in events:
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
        out = out.join(counts, key, "left")
        product = product * F.greatest(F.lit(1).cast("long"), F.coalesce(F.col(name), F.lit(0)).cast("long"))
    names = [name for _, name in events]
    return out.select(
        key, *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names], product.alias("wide_rows")
    )


def orphan_counts(master: DataFrame, event: DataFrame, key: str = "patient_id") -> DataFrame:
    """One row: event rows and distinct ids whose id is not in the master."""
    per_id = event.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    orphans = per_id.join(master.select(key), key, "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.lit(1)).cast("long").alias("orphan_patients"),
    )
