"""Timelines, quantiles, validation and merged tables, on made-up rows and against SQL over the test tables."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinilake.operators.ranks import exact_quantiles
from clinilake.plans import events, labs, streams
from clinilake.plans.reference_sql import LAB_OUTLIERS_SQL, LATEST_LAB_RESULTS_SQL
from clinilake.plans.workspace import lake_tables
from clinilake.sources.versions import VersionedTables
from clinilake.streaming.merged import current_lab_results, registry_history
from tests.conftest import assert_same_rows, normalized_rows

@pytest.mark.parametrize("rows_per_task", [30, 10**6])
def test_events_of_a_hot_patient_are_numbered_without_gaps(spark, rows_per_task):
    pick = random.Random(1)
    rows = [("hot" if i % 3 else f"p{i % 7}", pick.choice([None, datetime(2024, 1, pick.randint(1, 5))]), pick.choice("ab"), i, None) for i in range(600)]
    rows += [(None, datetime(2024, 1, 1), "a", i, None) for i in range(50)]
    table = spark.createDataFrame(rows, "patient_id string, event_time timestamp_ntz, event_type string, event_id long, received_at timestamp_ntz")
    expected, last = {}, {}
    for r in sorted(rows, key=lambda r: (str(r[0]), r[1] is None, r[1] or 0, r[2], r[3])):
        last[r[0]] = expected[r[0], r[3]] = last.get(r[0], 0) + 1
    assert {(r.patient_id, r.event_id): r.event_no for r in events.number_events(table, rows_per_task).collect()} == expected


@pytest.mark.parametrize("rows_per_task", [30, 10**6])
def test_copies_of_events_are_numbered_once_in_one_shuffle(spark, rows_per_task):
    """Made-up events of two patients, each given three times."""
    rows = [("hot" if i % 5 else "cold", datetime(2024, 1, 1 + i % 9), "lab", i, None) for i in range(100)]
    table = spark.createDataFrame(rows * 3, "patient_id string, event_time timestamp_ntz, event_type string, event_id long, received_at timestamp_ntz")
    found = events.number_events(table, rows_per_task, identity=("event_type", "event_id", "received_at"))
    numbers = {p: sorted(r.event_no for r in found.collect() if r.patient_id == p) for p in ("hot", "cold")}
    assert numbers == {"hot": list(range(1, 81)), "cold": list(range(1, 21))}
    if rows_per_task > len(rows) * 3:
        assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("hashpartitioning") == 1


@pytest.mark.parametrize("rows_per_task", [25, 10**6])
def test_exact_quantiles(spark, rows_per_task):
    random_values = np.random.default_rng(3)
    values = {"hot": random_values.normal(size=400).tolist() + [0.5] * 200, "one": [7.0], "two": [1.0, 2.0], "none": [None]}
    rows = [(g, v) for g, own in values.items() for v in own]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "g", "v", {"low": 0.25, "mid": 0.5}, rows_per_task).collect()
    assert {r.g: (pytest.approx(r.low), pytest.approx(r.mid)) for r in found} == {g: tuple(np.quantile(v, [0.25, 0.5])) for g, v in values.items() if v != [None]}


def test_lab_outliers_match_reference(spark, sf0001):
    assert_same_rows(labs.lab_outliers(spark, sf0001).select("result_id", "received_at", "test_value"), sf0001, LAB_OUTLIERS_SQL)


def test_alerts_are_counted_over_calendar_days(spark):
    pick, first = random.Random(5), date(2024, 1, 1)
    rows = [(pick.choice("ab"), "k", first + timedelta(pick.randrange(120))) for _ in range(300)]
    found = labs.rolling_alerts(spark.createDataFrame(rows, "patient_id string, test_name string, collection_day date")).collect()
    assert len(found) == len(set(rows))
    for r in found:
        own = [day for patient, _, day in rows if patient == r.patient_id]
        assert r.alerts == own.count(r.collection_day)
        assert r.alerts_30d == sum(r.collection_day - timedelta(29) <= day <= r.collection_day for day in own)


def test_timeline_has_every_cleaned_event_once(spark, odd_dir):
    found = events.patient_timeline(spark, odd_dir)
    rows = found.groupBy("patient_id").agg(F.count("*").alias("n"), F.max("event_no").alias("last"), F.countDistinct("event_no").alias("numbers")).collect()
    assert all(r.n == r.last == r.numbers for r in rows)
    cleaned = [events.cleaned(spark, odd_dir, t).count() for t in events.TIMELINE]
    assert sum(r.n for r in rows) == sum(cleaned)


def test_problems_of_events(spark):
    registered = spark.createDataFrame([("P1",), ("unknown",)], "patient_id string")
    schema = "result_id long, patient_ref string, test_name string, test_value string, collection_date string"
    rows = [(1, "P1", "tsh", "1.5", "2024-02-29"), (2, "P2", " UNKNOWN ", "NaN", "2023-02-29"), (3, "unknown", "\t", " 1e3 ", "1/2/2024"), (4, "P1", "tsh", "<1", "2024-01-01 10:00:00")]
    found = events.with_problems(spark.createDataFrame(rows, schema), registered, *events.CHECKED["site_gamma_lab_results"])
    assert {r.result_id: r.problems for r in found.collect()} == {1: [], 2: ["code", "date", "patient", "value"], 3: ["code", "patient"], 4: ["value"]}


def test_events_are_not_shuffled_by_patient_to_validate_them(spark):
    """Made-up lab rows, nearly all of one patient."""
    rows = spark.createDataFrame([(i, "P1" if i else "P2", "tsh", "1", "2024-01-01") for i in range(50)], "result_id long, patient_ref string, test_name string, test_value string, collection_date string")
    registered = spark.createDataFrame([("P1",)], "patient_id string")
    found = events.with_problems(rows, registered, *events.CHECKED["site_gamma_lab_results"])
    assert [r.result_id for r in found.filter("size(problems) > 0").collect()] == [0]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_validated_and_quarantined_rows_are_all_rows(spark, sf0001):
    listed = events.validate_events(spark, sf0001).groupBy("dataset").count().collect()
    store = lake_tables(spark, sf0001)
    for dataset, bad in listed:
        good, quarantined = store.read(f"validated/{dataset}"), store.read(f"quarantine/{dataset}")
        assert quarantined.count() == bad and good.filter("size(problems) > 0").count() == 0
        whole = events.cleaned(spark, sf0001, dataset)
        assert normalized_rows(good.union(quarantined).select(whole.columns).collect()) == normalized_rows(whole.collect())


def test_latest_results_whatever_the_order(spark, tmp_path):
    at = [datetime(2024, 1, i) for i in (1, 2, 3)]
    versions = [(1, at[0], 1.0), (1, at[2], None), (1, at[1], 2.0), (2, at[0], 5.0), (2, at[0], 5.0)]
    expected = [(1, at[2], None, 3), (2, at[0], 5.0, 1)]
    for n, order in enumerate([versions, versions[::-1], versions[2:] + versions[:2]]):
        table = current_lab_results(VersionedTables(spark, str(tmp_path / str(n))))
        for i in range(0, len(order), 2):
            batch = spark.createDataFrame(order[i : i + 2], "result_id long, received_at timestamp_ntz, test_value double")
            assert table.merge(f"batch {i}", batch) and not table.merge(f"batch {i}", batch)
        assert table.merge("the same rows again", batch)
        assert normalized_rows(table.result().collect()) == normalized_rows(expected)


def test_upserted_results_match_reference(spark, sf0001):
    found = streams.upsert_lab_results(spark, sf0001)
    assert found.columns == [*labs.REFINED_LAB_COLUMNS, "versions"]
    assert_same_rows(found.select("result_id", "received_at", "versions", "test_name"), sf0001, LATEST_LAB_RESULTS_SQL)


def test_master_history(spark, tmp_path):
    """Made-up deliveries: a better record, a worse one, a repeated one and a late batch."""
    d = [datetime(2024, m, 1) for m in (1, 2, 3, 4)]
    schema = "patient_id string, first_name string, last_name string, gender string, birth_date string, site string, delivered_at timestamp_ntz"
    record = lambda name, site, when: ("P", name, "L", "F", "1980", site, when)
    rows = [record("Bea", "beta", d[0]), record("Cid", "alpha", d[1]), record("Cid", "alpha", d[2]), record("Dan", "alpha", d[2]), record("Ann", "alpha", d[3])]
    expected = [("P", d[0], 1, "Bea", d[0]), ("P", d[1], 1, "Cid", d[1]), ("P", d[2], 1, "Cid", d[1]), ("P", d[3], 1, "Ann", d[3])]
    for n, order in enumerate([(0, 1, 2, 3, 4), (4, 2, 3, 0, 1)]):
        table = registry_history(VersionedTables(spark, str(tmp_path / str(n))))
        for i in order:
            table.merge(str(i), spark.createDataFrame([rows[i]], schema))
        found = table.result().select("patient_id", "delivered_at", "new_records", "first_name", "last_changed_at")
        assert normalized_rows(found.collect()) == normalized_rows(expected)
