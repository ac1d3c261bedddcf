"""Periods of days: unbroken runs, and the days that two of them share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The last day, as a day number, of a period without an end.
ENDLESS = 2**31 - 2


def day_number(day: Column) -> Column:
    """Days since 1970; a missing day is never reached."""
    return F.coalesce(F.unix_date(day), F.lit(ENDLESS))


def day_of(number: Column) -> Column:
    """The date of a day number, or null for one that is never reached."""
    return F.when(number < ENDLESS, F.date_from_unix_date(number))


def unbroken(periods: DataFrame, *keys: str) -> DataFrame:
    """The unbroken runs of days, ``first`` to ``last``, that the periods of each key cover together.

    Periods that start on the same day are merged before they are shuffled, so a key never has more rows in
    a task than there are days, however often it occurs.
    """
    by_start = periods.groupBy(*keys, "first").agg(F.max("last").alias("last"))
    ordered = Window.partitionBy(*keys).orderBy("first")
    reached = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    # the first period of a key has none before it
    starts = F.coalesce(F.col("first").cast("long") > reached.cast("long") + 1, F.lit(True))
    runs = by_start.withColumn("__starts", starts.cast("int"))
    runs = runs.withColumn("__run", F.sum("__starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*keys, "__run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("__run")


def shared_periods(runs: DataFrame, key: str, item: str) -> DataFrame:
    """Where runs of two different items of one key overlap: ``key, item_a, item_b, first, last``, the smaller item first.

    ``runs`` are unbroken for each item, so what two of them share is unbroken too, and no run is found in parts.
    """
    a = runs.select(key, F.col(item).alias(f"{item}_a"), F.col("first").alias("__first_a"), F.col("last").alias("__last_a"))
    b = runs.select(key, F.col(item).alias(f"{item}_b"), F.col("first").alias("__first_b"), F.col("last").alias("__last_b"))
    first, last = F.greatest("__first_a", "__first_b"), F.least("__last_a", "__last_b")
    both = a.join(b, key).filter((F.col(f"{item}_a") < F.col(f"{item}_b")) & (first <= last))
    return both.select(key, f"{item}_a", f"{item}_b", first.alias("first"), last.alias("last"))
