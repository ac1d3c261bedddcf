"""Patient registries: harmonised layout, site tags and the patient master."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinilake.functions import age_years
from clinilake.operators.cleaning import FILL_VALUE

# Registry column aliases and the master column each one maps to.
PATIENT_ALIASES = {
    "sex": "gender",
    "date_of_birth": "birth_date",
    "birthdate": "birth_date",
    "patientid": "patient_id",
    "name_given": "first_name",
    "name_family": "last_name",
}

MASTER_COLUMNS = ("patient_id", "first_name", "last_name", "gender", "birth_date")

# Sites in order of precedence when one id is registered at several.
SITE_PRECEDENCE = ("alpha", "beta")


def rename_aliases(df: DataFrame, aliases: Mapping[str, str] = PATIENT_ALIASES) -> DataFrame:
    """Rename alias columns to their targets.

    When an alias and its target are both present, the target's value
    wins and the alias fills its gaps, so no two columns share a name.
    """
    cols = list(df.columns)
    out = {c: F.col(f"`{c}`") for c in cols}
    order = list(cols)
    for alias, target in aliases.items():
        if alias not in out:
            continue
        alias_col = out.pop(alias)
        idx = order.index(alias)
        if target in out:
            out[target] = F.coalesce(out[target], alias_col)
            order.pop(idx)
        else:
            out[target] = alias_col
            order[idx] = target
    return df.select(*[out[c].alias(c) for c in order])


def site_of(dataset: str) -> str:
    """``alpha`` or ``beta`` from a registry's dataset name, else ``unknown``."""
    if "alpha" in dataset:
        return "alpha"
    if "beta" in dataset:
        return "beta"
    return "unknown"


def conform_patients(cleaned: DataFrame, site: str, aliases: Mapping[str, str] = PATIENT_ALIASES) -> DataFrame:
    """Bring one cleaned registry to the six master columns, all text.

    Absent columns become ``unknown``, extra columns are dropped and
    ``site`` is set from the registry, replacing any existing value.
    """
    renamed = rename_aliases(cleaned, aliases)
    cols = []
    for c in MASTER_COLUMNS:
        if c in renamed.columns:
            cols.append(F.coalesce(F.col(c).cast("string"), F.lit(FILL_VALUE)).alias(c))
        else:
            cols.append(F.lit(FILL_VALUE).alias(c))
    return renamed.select(*cols, F.lit(site).alias("site"))


def site_rank() -> F.Column:
    """The precedence of a row's site; unlisted sites come last."""
    rank = F.lit(len(SITE_PRECEDENCE))
    for i, s in reversed(list(enumerate(SITE_PRECEDENCE))):
        rank = F.when(F.col("site") == s, F.lit(i)).otherwise(rank)
    return rank


def unify_patients(stacked: DataFrame) -> DataFrame:
    """One master row per ``patient_id`` from stacked, conformed registries.

    The surviving row is the smallest by (site precedence, first_name,
    last_name, gender, birth_date) in code-point order; fields are never
    merged across rows. The choice is a ``min`` aggregate over a struct,
    so it is combined map-side: an id holding many rows (such as all
    ``unknown`` ids) never gathers them in one task.
    """
    best = F.min(
        F.struct(
            site_rank().alias("r"),
            *[F.col(c) for c in MASTER_COLUMNS[1:]],
            F.col("site"),
        )
    ).alias("m")
    return stacked.groupBy("patient_id").agg(best).select(
        "patient_id", *[F.col(f"m.{c}").alias(c) for c in MASTER_COLUMNS[1:]], F.col("m.site").alias("site")
    )


def with_age(master: DataFrame, reference_year: int | None = None) -> DataFrame:
    """Add ``age``: reference year minus birth year, NULL when unparsable."""
    age = age_years("birth_date") if reference_year is None else age_years("birth_date", reference_year)
    return master.withColumn("age", age)
