"""Sources, the raw archive, manifests and the lake job on the smallest scale."""

from __future__ import annotations

import hashlib
import json
from pathlib import Path

import pytest
from clinilake.sources.files import load_datasets, scan_csv, scan_json, scan_keyed_json, scan_partitioned


def test_csv_tokens_quotes_and_line_breaks(spark, tmp_path):
    p = tmp_path / "labs.csv"
    p.write_text('id,comment,value\n1,"a, ""quoted""\nline",NA\n2, kept ,#N/A\n3,,pending\n')
    rows = scan_csv(spark, str(p), schema="id bigint, comment string, value string").orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, 'a, "quoted"\nline', None), (2, " kept ", None), (3, None, "pending")]


@pytest.mark.parametrize(
    "odd,end,in_parts",
    [
        ('"a, ""quoted"" word"', "\n", True),
        ('"a, ""quoted"" word"', "\r\n", True),
        ("5\" tube", "\n", False),
        ('"two\nlines"', "\n", False),
        ('"two\n\n""quoted"", lines"', "\r\n", False),
        ("carriage\rreturn", "\n", False),
        ("last\r", "\n", False),
        ("last\n   ", "\n", False),
    ],
)
def test_large_csv_files_are_read_in_parts_unless_records_span_lines(spark, tmp_path, odd, end, in_parts):
    p = tmp_path / "labs.csv"
    lines = ["id,comment", *(f'{i},"comment, {i}"' for i in range(500)), f"500,{odd}", *(f"{i},{i}" for i in range(501, 900))]
    p.write_bytes((end.join(lines) + end).encode())
    split_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        whole = scan_csv(spark, str(p), schema="id string, comment string")
        large = scan_csv(spark, str(p), schema="id string, comment string", whole_file_bytes=2000)
        assert whole.rdd.getNumPartitions() == 1
        assert (large.rdd.getNumPartitions() > 1) == in_parts
        assert large.collect() == whole.collect() and whole.count() >= 900
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)


def test_json_array_document(spark, tmp_path):
    p = tmp_path / "beta.json"
    p.write_text('[\n {"id": "P1", "name": {"given": "Ã…sa", "family": null}},\n {"id": null, "name": null}\n]\n')
    rows = scan_json(spark, str(p)).collect()
    assert len(rows) == 2 and rows[0]["name"]["given"] == "Ã…sa"


def test_keyed_json(spark, tmp_path):
    p = tmp_path / "ranges.json"
    p.write_text(json.dumps({"hba1c": {"unit": "%", "normal_low": 4, "normal_high": 5.6}, "tsh": {"unit": "mIU/L", "normal_low": 0.4, "normal_high": 4.0}}))
    df = scan_keyed_json(spark, str(p), "unit string, normal_low double, normal_high double")
    assert sorted(tuple(r) for r in df.collect()) == [("hba1c", "%", 4.0, 5.6), ("tsh", "mIU/L", 0.4, 4.0)]


def test_partition_values_stay_text(spark, tmp_path):
    out = str(tmp_path / "labs")
    spark.createDataFrame([("001", 1.0), (" hba1c ", 2.0), ("2024-01-01", 3.0)], "test_name string, v double").write.partitionBy("test_name").parquet(out)
    df = scan_partitioned(spark, out)
    assert dict(df.dtypes)["test_name"] == "string"
    assert sorted(r.test_name for r in df.collect()) == [" hba1c ", "001", "2024-01-01"]


def test_catalog_reports_bad_and_clashing_files(spark, tmp_path):
    (tmp_path / "good.csv").write_text("a,b\n1,2\n")
    (tmp_path / "broken.parquet").write_text("not parquet")
    (tmp_path / "twin.csv").write_text("a\n1\n")
    (tmp_path / "twin.json").write_text('[{"a": 1}]')
    (tmp_path / "notes.txt").write_text("skip me")
    rows = {r.file_name: r for r in load_datasets(spark, str(tmp_path)).report(spark).collect()}
    assert set(rows) == {"good.csv", "broken.parquet", "twin.csv", "twin.json"}
    assert rows["good.csv"].row_count == 1 and rows["good.csv"].error is None
    assert rows["broken.parquet"].error and rows["broken.parquet"].row_count is None
    assert rows["twin.csv"].error and rows["twin.json"].error


def test_partitioned_lab_write_splits_large_tests(spark, tmp_path):
    from clinilake.plans.labs import read_partitioned_labs, write_partitioned_labs

    rows = [(i, "P1", "hba1c" if i % 10 else " HbA1c ", float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "result_id bigint, patient_id string, test_name string, test_value double")
    out = str(tmp_path / "labs")
    for _ in range(2):
        write_partitioned_labs(df, out, rows_per_file=50)
    back = read_partitioned_labs(spark, out)
    assert sorted(back.collect()) == sorted(df.select(*back.columns).collect())
    files = list((tmp_path / "labs" / "test_name=hba1c").glob("*.parquet"))
    assert len(files) >= 4
