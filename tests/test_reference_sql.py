"""Each report at sf0.01 equals its reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from clinilake.plans import  patients
from clinilake.plans import reference_sql as sql
from tests.conftest import assert_same_rows


def test_wide_join_rows_per_patient_on_odd_rows(spark, odd_dir):
    from pyspark.sql import functions as F

    wide = patients.patient_wide_join(spark, odd_dir).groupBy("patient_id").agg(F.count(F.lit(1)).cast("long").alias("n"))
    reference = f"SELECT patient_id, CAST(count(*) AS BIGINT) AS n FROM ({sql.PATIENT_WIDE_JOIN_SQL}) GROUP BY patient_id"
    assert_same_rows(wide, odd_dir, reference)
