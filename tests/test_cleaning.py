"""Cleaning: names, struct flattening, filling, deduplication and counts."""

from __future__ import annotations

import pytest

from clinilake.operators.cleaning import (
    clean,
    flatten_structs,
    normalize_columns,
    normalized_column_map,
    null_counts_by_column,
    quality_counts,
)


def test_normalize_columns(spark):
    df = spark.createDataFrame([(1, 2)], "` Test Name ` int, patientID int")
    assert normalize_columns(df).columns == ["test_name", "patientid"]


def test_colliding_names_are_rejected(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, a_b int")
    with pytest.raises(ValueError):
        normalize_columns(df)


def test_flatten_structs_appends_fields_last(spark):
    df = spark.createDataFrame(
        [("p1", ("A", "B"), "F"), ("p2", None, "M")], "patientID string, name struct<Given:string,family:string>, gender string"
    )
    flat = flatten_structs(df)
    assert flat.columns == ["patientid", "gender", "name_given", "name_family"]
    rows = sorted(flat.collect())
    assert rows[0]["name_given"] == "A" and rows[1]["name_given"] is None
    assert normalized_column_map(df) == [
        ("patientID", "patientid"), ("gender", "gender"), ("name.Given", "name_given"), ("name.family", "name_family")
    ]


def test_deep_structs_use_underscores(spark):
    df = spark.createDataFrame([(("x", ("y",)),)], "a struct<b:string,c:struct<d:string>>")
    assert flatten_structs(df).columns == ["a_b", "a_c_d"]


def test_clean_counts_match_hand_computed(spark):
    # Rows (1, null), (1, null), (1, 'unknown'): 3 in, 1 out, 2 nulls, 2 duplicates.
    df = spark.createDataFrame([(1, None), (1, None), (1, "unknown")], "id int, v string")
    assert clean(df).count() == 1
    m = quality_counts(df).first().asDict()
    assert m == {"rows_in": 3, "rows_out": 1, "nulls_handled": 2, "duplicates_removed": 2, "encoding_fixed": 0}


def test_values_are_not_trimmed_or_recased(spark):
    df = spark.createDataFrame([(" Ann ",), ("ann",), ("ANN",)], "n string")
    assert sorted(r.n for r in clean(df).collect()) == [" Ann ", "ANN", "ann"]


def test_null_counts_split_structs_and_sum_to_metrics(spark):
    df = spark.createDataFrame(
        [("p1", None, None), (None, ("A", None), "x"), (None, ("A", None), "x")],
        "id string, name struct<given:string,family:string>, g string",
    )
    counts = {r.column_name: r.null_cells for r in null_counts_by_column(df).collect()}
    assert counts == {"id": 2, "g": 1, "name_given": 1, "name_family": 3}
    assert sum(counts.values()) == quality_counts(df).first()["nulls_handled"]


def test_identity_dedup_equals_full_row_dedup(spark):
    rows = [(1, "a"), (1, "a"), (2, None), (2, None), (3, "c")]
    df = spark.createDataFrame(rows, "k int, v string")
    assert sorted(clean(df, identity=("k",)).collect()) == sorted(clean(df).collect())


def test_counts_from_written_clean_table_match(spark):
    from clinilake.operators.cleaning import quality_counts_from

    df = spark.createDataFrame([(1, None), (1, None), (1, "unknown"), (2, "x")], "id int, v string")
    assert quality_counts_from(df, clean(df)).first().asDict() == quality_counts(df).first().asDict()


def test_copies_known_by_their_id_go_before_cells_are_filled(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a")], "id long, note string")
    found = clean(df, ("id",))
    assert sorted(map(tuple, found.collect())) == [(1, "unknown"), (2, "a")]
    plan = found._jdf.queryExecution().analyzed().toString()
    assert plan.index("unknown") < plan.index("Deduplicate")
