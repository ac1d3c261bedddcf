"""Row numbers, running totals and exact quantiles of groups of any size.

A window puts a whole group into one task. Here, a group above ``rows_per_task`` is cut
along its order into slices, each slice is totalled by itself, and the totals of the slices
before it are added. So a group with a third of all rows is shared by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinilake.operators.joins import broadcast_if_small

#: Rows of one group that a single task may order.
ROWS_PER_TASK = 2_000_000


def running_totals(rows: DataFrame, key: str, order: Sequence[Column], name: str, amount: Column | None = None, rows_per_task: int = ROWS_PER_TASK, identity: Sequence[str] | None = None) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same ``key`` up to this one, or their number.

    ``order`` must tell all rows of a group apart, or ties are broken at random. Null keys are one group.
    With ``identity``, of the rows of a group that are equal in these columns one is kept first. Small groups
    need no shuffle of their own for that, because all copies of a row are where its group is.
    """
    amount = F.lit(1).cast("long") if amount is None else amount
    up_to = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def once(some: DataFrame) -> DataFrame:
        return some.dropDuplicates([key, *identity]) if identity else some

    def numbered(groups: DataFrame) -> DataFrame:
        groups = once(groups.repartition(key)) if identity else groups
        return groups.withColumn(name, F.sum(amount).over(up_to.partitionBy(key).orderBy(*order)))

    # every large group stands for many rows, so their list stays short
    large = rows.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("__rows")).filter(F.col("__rows") > rows_per_task).checkpoint()
    tasks = large.agg(F.sum(F.ceil(F.col("__rows") / rows_per_task))).first()[0]
    if not tasks:
        return numbered(rows)
    same = F.col(key).eqNullSafe(F.col("__key"))
    large = F.broadcast(large.select("__key"))
    small = numbered(rows.join(large, same, "left_anti"))
    # the checkpoint keeps each row in its slice
    cut = once(rows.join(large, same, "left_semi")).repartitionByRange(int(tasks), key, *order).withColumn("__slice", F.spark_partition_id()).checkpoint()
    own = cut.withColumn(name, F.sum(amount).over(up_to.partitionBy(key, "__slice").orderBy(*order)))
    before = Window.partitionBy("__key").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.groupBy(F.col(key).alias("__key"), F.col("__slice").alias("__at")).agg(F.sum(amount).alias("__sum"))
    totals = F.broadcast(totals.select("__key", "__at", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__before")))
    own = own.join(totals, same & (F.col("__slice") == F.col("__at"))).withColumn(name, F.col(name) + F.col("__before"))
    return small.unionByName(own.select(*small.columns))


def exact_quantiles(rows: DataFrame, group: str, value: str, quantiles: dict[str, float], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``group`` and a column for each quantile of its values, interpolated linearly; nulls don't count.

    Equal values are counted before they are ordered. No task holds all values of a large group.
    """
    counts = rows.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("__n")).checkpoint()
    totals = counts.groupBy(group).agg(F.sum("__n").alias("__total"))
    ranked = running_totals(counts, group, [F.col(value)], "__to", F.col("__n"), rows_per_task).join(broadcast_if_small(totals), group)

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("__to") - F.col("__n") <= rank) & (rank < F.col("__to")), F.col(value)))

    places = {name: q * (F.col("__total") - 1) for name, q in quantiles.items()}
    found = ranked.groupBy(group, "__total").agg(*(f(at(bound(p)), name) for name, p in places.items() for f, bound in ((_low, F.floor), (_high, F.ceil))))
    between = {name: F.col(f"{name}__low") + (F.col(f"{name}__high") - F.col(f"{name}__low")) * (p - F.floor(p)) for name, p in places.items()}
    return found.select(group, *(c.alias(name) for name, c in between.items()))


def _low(column: Column, name: str) -> Column:
    return column.alias(f"{name}__low")


def _high(column: Column, name: str) -> Column:
    return column.alias(f"{name}__high")
