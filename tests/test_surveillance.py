"""Drugs taken together, drifting lab values and gene associations against plain Python, on made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest
from clinilake.plans.genomics import associations, gene_diagnosis_associations
from clinilake.plans.labs import lab_feed_drift, latest_readings
from clinilake.plans.medications import concurrent_medications, drugs_taken_together
from tests.conftest import normalized_rows


def test_drugs_taken_together(spark):
    pick, first, horizon = random.Random(2), date(2024, 1, 1), 90
    rows, taken = [], {}
    for i in range(160):
        patient, drug, start = pick.choice(["p", "p", "q", None, "unknown"]), pick.choice("abc"), pick.randrange(70)
        end = start + pick.randrange(-1, 4) if i % 40 else None
        text = "ongoing" if end is None else str(first + timedelta(end))
        rows += [(patient, pick.choice([drug, f" {drug.upper()}\t"]), str(first + timedelta(start)), text)] * pick.choice([1, 2])
        if patient in ("p", "q"):
            taken.setdefault((patient, drug), set()).update(range(start, horizon if end is None else end + 1))
    rows += [("p", "d", "2024-02-30", "2024-03-01"), ("p", "d", None, "ongoing")]
    expected = []
    for (patient, a), (other, b) in combinations(sorted(taken), 2):
        days = sorted(taken[patient, a] & taken[other, b]) if patient == other else []
        for start in (d for d in days if d - 1 not in days):
            end = next(d for d in range(start, horizon + 1) if d + 1 not in days)
            expected.append((patient, a, b, first + timedelta(start), None if end == horizon - 1 else first + timedelta(end)))
    log = spark.createDataFrame(rows, "patient_id string, drug_name string, start_date string, end_date string")
    assert len(expected) > 10
    assert normalized_rows(drugs_taken_together(log).collect()) == normalized_rows(expected)


def test_only_the_latest_version_of_a_result_counts(spark):
    at = [datetime(2024, 1, d) for d in (1, 2)]
    rows = [(1, at[0], "k", 4.0, at[0]), (1, at[1], "k", None, at[0]), (2, at[0], "k", 5.0, None), (2, at[0], "k", 5.0, None)]
    found = latest_readings(spark.createDataFrame(rows, "result_id long, received_at timestamp_ntz, test string, value double, taken_at timestamp_ntz"))
    assert normalized_rows(found.collect()) == normalized_rows([(1, "k", None, at[0]), (2, "k", 5.0, None)])


def test_associations_count_each_patient_once(spark):
    pick = random.Random(6)
    people = [f"p{i}" for i in range(60)]
    carriers = [(p, g) for p in people for g in "GH" if pick.random() < 0.4] + [("p1", "RARE"), ("outside", "G")]
    diagnosed = [(p, c) for p in people for c in "xyz" if pick.random() < 0.3] + [("outside", "x"), ("outside", "only outside")]
    expected = []
    for gene in {g for p, g in carriers}:
        for chapter in "xyz":
            own, ill = {p for p, g in carriers if g == gene} - {"outside"}, {p for p, c in diagnosed if c == chapter} - {"outside"}
            both, apart = len(own & ill), len(own - ill) * len(ill - own)
            expected.append((gene, chapter, len(own), len(ill), both, both * (60 - len(own | ill)) / apart if apart else None))
    table = lambda rows, schema: spark.createDataFrame(rows + rows[:9], schema)
    found = associations(table([(p,) for p in people], "patient_id string"), table(carriers, "patient_id string, gene string"), table(diagnosed, "patient_id string, chapter string"))
    assert normalized_rows(found.collect()) == normalized_rows(expected)


@pytest.mark.parametrize("job, key", [(concurrent_medications, 4), (lab_feed_drift, 2), (gene_diagnosis_associations, 2)])
def test_jobs_on_odd_tables(spark, odd_dir, job, key):
    found = job(spark, odd_dir).collect()
    assert found and max(Counter(tuple(r)[:key] for r in found).values()) == 1
