"""Patient master, wide join (against a plain left-join chain) and fan-out counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from clinilake.operators import joins
from clinilake.operators.joins import event_counts, left_join_suffix, orphan_counts, wide_join
from clinilake.operators.patients import conform_patients, rename_aliases, unify_patients
from clinilake.operators.cleaning import clean

ALPHA = "patient_id string, first_name string, last_name string, sex string, date_of_birth string"
BETA = "patientID string, name struct<given:string,family:string>, gender string, birthdate string"


def master_of(spark, alpha_rows, beta_rows):
    a = conform_patients(clean(spark.createDataFrame(alpha_rows, ALPHA)), "alpha")
    b = conform_patients(clean(spark.createDataFrame(beta_rows, BETA)), "beta")
    return unify_patients(a.unionByName(b))


def test_alpha_beats_beta_and_smallest_row_wins(spark):
    m = master_of(
        spark,
        [("P1", "Zoe", "B", "F", "2000-01-01"), ("P1", "Ann", "Z", "F", "2000-01-01"), ("P2", "Al", "C", "M", None)],
        [("P1", ("Aaa", "A"), "female", "1/1/2000"), ("P3", None, None, "x")],
    )
    rows = {r.patient_id: r.asDict() for r in m.collect()}
    assert rows["P1"] == {"patient_id": "P1", "first_name": "Ann", "last_name": "Z", "gender": "F", "birth_date": "2000-01-01", "site": "alpha"}
    assert rows["P2"]["birth_date"] == "unknown"
    assert rows["P3"] == {"patient_id": "P3", "first_name": "unknown", "last_name": "unknown", "gender": "unknown", "birth_date": "x", "site": "beta"}


def test_null_ids_become_one_unknown_patient(spark):
    m = master_of(spark, [(None, "A", "B", "F", None), (None, "C", "D", "M", None)], [])
    assert [r.patient_id for r in m.collect()] == ["unknown"]


def test_alias_beside_target_is_coalesced(spark):
    df = spark.createDataFrame([("F", None), (None, "M")], "gender string, sex string")
    assert [r.gender for r in rename_aliases(df).collect()] == ["F", "M"]
    assert rename_aliases(df).columns == ["gender"]


def _plain_chain(master, events, key="patient_id"):
    out = master
    for df, suffix in events:
        taken = set(out.columns)
        renamed = df.select(*[F.col(c).alias(c if c == key or c not in taken else c + suffix) for c in df.columns])
        out = out.join(renamed, key, "left")
    return out


def _events(spark):
    labs = spark.createDataFrame([("P1", 1), ("P1", 2), ("P9", 3)] + [("HOT", i) for i in range(40)], "patient_id string, lab int")
    variants = spark.createDataFrame([("P1", "a"), ("P1", "b"), ("P1", "c")] + [("HOT", str(i)) for i in range(5)], "patient_id string, gene string")
    diagnoses = spark.createDataFrame([("P2", "E11")], "patient_id string, code string")
    meds = spark.createDataFrame([("P1", "x"), ("P1", "y"), ("HOT", "z"), ("HOT", "w")], "patient_id string, lab string")
    return [(labs, "_lab"), (variants, "_geno"), (diagnoses, "_diag"), (meds, "_med")]


def test_wide_join_equals_left_join_chain_even_when_salted(spark):
    master = spark.createDataFrame([("P1", "a"), ("P2", "b"), ("P3", "c"), ("HOT", "d")], "patient_id string, lab string")
    events = _events(spark)
    expected = sorted(_plain_chain(master, events).collect())
    for rows_per_task in (1_000_000, 7, 1):
        got = wide_join(master, events, rows_per_task=rows_per_task)
        assert got.columns == list(_plain_chain(master, events).columns)
        assert sorted(got.collect()) == expected
    # 2 labs x 3 variants x 1 x 2 medications for P1; the orphan P9 is dropped.
    counts = {r.patient_id: r.n for r in wide_join(master, events).groupBy("patient_id").agg(F.count("*").alias("n")).collect()}
    assert counts == {"P1": 12, "P2": 1, "P3": 1, "HOT": 400}


def test_event_counts_product_equals_wide_rows(spark):
    master = spark.createDataFrame([("P1",), ("P2",), ("P3",), ("HOT",)], "patient_id string")
    events = _events(spark)
    c = event_counts(master, [(df, n) for (df, _), n in zip(events, ("l", "v", "d", "m"))])
    assert c.agg(F.sum("wide_rows")).first()[0] == wide_join(master, events).count()


def test_left_join_suffix_only_on_collision(spark):
    left = spark.createDataFrame([("P1", 1)], "patient_id string, v int")
    right = spark.createDataFrame([("P1", 2, 3)], "patient_id string, v int, w int")
    out = left_join_suffix(left, right, "patient_id", "_r")
    assert out.columns == ["patient_id", "v", "v_r", "w"]


def test_orphan_counts(spark):
    master = spark.createDataFrame([("P1",), ("unknown",)], "patient_id string")
    ev = spark.createDataFrame([("P1",), ("p1",), ("p1",), ("P1 ",), ("unknown",)], "patient_id string")
    assert orphan_counts(master, ev).first().asDict() == {"orphan_rows": 3, "orphan_patients": 2}


def test_a_hot_patient_is_split_over_several_tables(spark):
    """Made-up events: one lab, and many variants and medications of one patient."""
    master = spark.createDataFrame([("hot", "x"), ("cold", "y"), ("none", "z")], "patient_id string, name string")
    sizes = {"lab": 1, "variant": 300, "medication": 200}
    tables = [spark.createDataFrame([("hot", i) for i in range(n)] + [("cold", 1), ("orphan", 2)], f"patient_id string, {name} long") for name, n in sizes.items()]
    parts = {r.patient_id: r["__parts"] for r in joins._hot_keys(tables, "patient_id", 1000).collect()}
    assert list(parts) == ["hot"] and parts["hot"][0] == 1 and min(parts["hot"][1:]) > 1 and parts["hot"][1] * parts["hot"][2] >= 60
    found = joins.wide_join(master, [(t, "") for t in tables], rows_per_task=1000)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) == 300 * 200 + 2
    assert ("none", "z", None, None, None) in rows and ("cold", "y", 1, 1, 1) in rows



def test_the_wide_join_counts_each_patient_once(spark):
    """The list of patients to split is made once, and event rows are joined without a second copy of their keys."""
    master = spark.createDataFrame([("P1", "a"), ("HOT", "d")], "patient_id string, name string")
    plan = wide_join(master, _events(spark), rows_per_task=7)._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" not in plan and plan.count("Join") == 9


def test_copies_may_be_counted_to_find_patients_to_split(spark):
    master = spark.createDataFrame([("P1", "a"), ("P3", "c"), ("HOT", "d")], "patient_id string, name string")
    events = _events(spark)
    twice = [df.union(df) for df, _ in events]
    assert sorted(wide_join(master, events, rows_per_task=7, sized=twice).collect(), key=str) == sorted(_plain_chain(master, events).collect(), key=str)
