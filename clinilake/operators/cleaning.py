"""Cleaning: normalised names, flattened structs, filled text, deduplication.

``clean`` is the standard treatment of every raw dataset: column names
are stripped, lower-cased and have spaces replaced by ``_``; struct
columns become ``parent_field`` columns appended at the end; NULL text
becomes ``unknown``; rows then equal in every column are kept once.
Cell values are never trimmed or recased.

Deduplication is a hash aggregation, so copies are combined map-side
before the shuffle; a group of copies holding a large share of the rows
costs no more than one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILL_VALUE = "unknown"


def normalize_name(name: str) -> str:
    """`` Test Name `` -> ``test_name``; camel case is not split."""
    return name.strip().lower().replace(" ", "_")


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _flat_columns(df: DataFrame) -> list[tuple[Column, str, str]]:
    """(column, normalised name, source name) after flattening structs."""
    plain: list[tuple[Column, str, str]] = []
    nested: list[tuple[Column, str, str]] = []

    def walk(col: Column, dtype: T.StructType, name: str, source: str) -> None:
        for f in dtype.fields:
            child = col.getField(f.name)
            child_name = f"{name}_{normalize_name(f.name)}"
            child_source = f"{source}.{f.name}"
            if isinstance(f.dataType, T.StructType):
                walk(child, f.dataType, child_name, child_source)
            else:
                nested.append((child, child_name, child_source))

    for f in df.schema.fields:
        name = normalize_name(f.name)
        if isinstance(f.dataType, T.StructType):
            walk(F.col(_q(f.name)), f.dataType, name, f.name)
        else:
            plain.append((F.col(_q(f.name)), name, f.name))
    cols = plain + nested
    seen: set[str] = set()
    for _, name, _ in cols:
        if name in seen:
            raise ValueError(f"two columns normalise to {name!r}")
        seen.add(name)
    return cols


def normalized_column_map(df: DataFrame) -> list[tuple[str, str]]:
    """(source column, normalised column) pairs, structs listed by field."""
    return [(source, name) for _, name, source in _flat_columns(df)]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalise top-level column names only."""
    names = [normalize_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalisation: {names}")
    return df.toDF(*names)


def flatten_structs(df: DataFrame, normalize: bool = True) -> DataFrame:
    """Replace struct columns by their fields, appended after the other columns.

    A field is named ``parent_field`` at every depth; a NULL struct gives
    NULL fields. Arrays and maps pass through. With ``normalize=False``
    the top-level names keep their case and only new names are built.
    """
    cols = _flat_columns(df)
    if normalize:
        return df.select(*[c.alias(n) for c, n, _ in cols])
    out = []
    for c, n, source in cols:
        out.append(c.alias(source if "." not in source else n))
    return df.select(*out)


def fill_unknown(df: DataFrame, value: str = FILL_VALUE) -> DataFrame:
    """Write ``value`` into every NULL text cell; other types keep NULL."""
    return df.fillna(value)


def null_cells(df: DataFrame) -> Column:
    """Number of NULL (or NaN) cells in a row, over all columns."""
    terms = []
    for f in df.schema.fields:
        c = F.col(_q(f.name))
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        terms.append(missing.cast("long"))
    return F.aggregate(F.array(*terms), F.lit(0).cast("long"), lambda acc, x: acc + x) if terms else F.lit(0).cast("long")


def _dedup_keys(df: DataFrame, identity: Sequence[str] | None) -> list[str]:
    if identity:
        return list(identity)
    return list(df.columns)


def drop_duplicate_rows(df: DataFrame, identity: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per group of rows equal in every column.

    ``identity`` names columns that already identify a row's copies (rows
    equal there are equal everywhere); grouping on them alone gives the
    same rows and hashes far less data.
    """
    if identity:
        return df.dropDuplicates(list(identity))
    return df.dropDuplicates()


def clean(df: DataFrame, identity: Sequence[str] | None = None, dedup: bool = True) -> DataFrame:
    """The standard cleaning of a raw dataset (see module docstring).

    ``dedup=False`` skips the deduplication shuffle for callers whose
    result cannot change with repeated rows (distinct ids, existence).
    With ``identity``, copies go first, so that no filled cell is sorted
    or shuffled.
    """
    flat = flatten_structs(df)
    if dedup and identity:
        return fill_unknown(drop_duplicate_rows(flat, identity))
    return drop_duplicate_rows(fill_unknown(flat)) if dedup else fill_unknown(flat)


def quality_counts(df: DataFrame, identity: Sequence[str] | None = None) -> DataFrame:
    """One row: rows_in, rows_out, nulls_handled, duplicates_removed, encoding_fixed.

    Nulls are counted after flattening and before filling, repeats
    included. One aggregation gives all counts: rows are grouped on the
    filled columns (or on ``identity``), carrying their row and null
    counts, then summed.
    """
    flat = flatten_structs(df)
    flagged = fill_unknown(flat.withColumn("__nulls", null_cells(flat)))
    keys = _dedup_keys(flat, identity)
    grouped = flagged.groupBy(*[F.col(_q(k)) for k in keys]).agg(
        F.count(F.lit(1)).alias("__n"), F.sum("__nulls").alias("__nulls")
    )
    return grouped.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows_in"),
        F.count(F.lit(1)).cast("long").alias("rows_out"),
        F.coalesce(F.sum("__nulls"), F.lit(0)).cast("long").alias("nulls_handled"),
    ).select(
        "rows_in",
        "rows_out",
        "nulls_handled",
        (F.col("rows_in") - F.col("rows_out")).alias("duplicates_removed"),
        F.lit(0).cast("long").alias("encoding_fixed"),
    )


def null_counts_by_column(df: DataFrame) -> DataFrame:
    """(column_name, null_cells) per column after flattening; one scan."""
    flat = flatten_structs(df)
    fields = flat.schema.fields
    aggs = []
    for f in fields:
        c = F.col(_q(f.name))
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).cast("long").alias(f.name))
    wide = flat.agg(*aggs)
    return wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(_q(f.name)).alias("null_cells")) for f in fields])
        ).alias("e")
    ).select("e.column_name", "e.null_cells")


def quality_counts_from(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """The counts of ``quality_counts`` when the cleaned table already exists.

    Rows in and nulls come from one shuffle-free aggregation of the raw
    table; rows out is the cleaned table's row count. This avoids running
    the deduplication a second time just to count its output.
    """
    flat = flatten_structs(raw)
    raw_counts = flat.agg(
        F.count(F.lit(1)).cast("long").alias("rows_in"),
        F.coalesce(F.sum(null_cells(flat)), F.lit(0)).cast("long").alias("nulls_handled"),
    )
    rows_out = cleaned.agg(F.count(F.lit(1)).cast("long").alias("n")).select("n").scalar()
    return raw_counts.select(
        "rows_in",
        rows_out.alias("rows_out"),
        "nulls_handled",
        (F.col("rows_in") - rows_out).alias("duplicates_removed"),
        F.lit(0).cast("long").alias("encoding_fixed"),
    )
