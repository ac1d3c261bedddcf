"""Parsing rules on hand-written values, including dirty ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinilake.functions import age_years, format_double, normalize_label, parse_event_date, parse_timestamp, title_case, to_number


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("12.5", 12.5),
        (" 7.1 ", 7.1),
        ("\t3 ", 3.0),
        (".25", 0.25),
        ("1.2E1", 12.0),
        ("-4", -4.0),
        ("+2.", 2.0),
        ("NaN", None),
        ("Infinity", None),
        ("1e400", None),
        ("pending", None),
        ("5d", None),
        ("5f", None),
        ("0x1p3", None),
        ("<0.1", None),
        (">500", None),
        ("45%", None),
        ("N/A", None),
        ("", None),
        ("   ", None),
        (None, None),
    ],
)
def test_to_number(spark, text, expected):
    assert one(spark, to_number, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2023-02-28", dt.datetime(2023, 2, 28)),
        ("2023-02-30", None),
        ("2021-13-01", None),
        ("2020-01-01 10:11:12", dt.datetime(2020, 1, 1, 10, 11, 12)),
        ("2020-01-01 24:00:00", None),
        ("2020-01-01 10:11:60", None),
        ("6/7/2020", dt.datetime(2020, 6, 7)),
        ("12/31/2020", dt.datetime(2020, 12, 31)),
        ("31.12.2020", None),
        ("unknown", None),
        ("2023-2-5", None),
        (None, None),
    ],
)
def test_parse_timestamp(spark, text, expected):
    assert one(spark, parse_timestamp, text) == expected


def test_event_dates_take_two_layouts(spark):
    assert one(spark, parse_event_date, "2024-03-01") == dt.date(2024, 3, 1)
    assert one(spark, parse_event_date, "3/1/2024") == dt.date(2024, 3, 1)
    assert one(spark, parse_event_date, "2024-03-01 10:00:00") is None
    assert one(spark, parse_event_date, "ongoing") is None


@pytest.mark.parametrize(
    "text,age",
    [("2000-12-31", 26), ("1905-06-15", 121), ("1906-01-01", 120), ("2026-05-05", 0), ("2027-01-01", -1), ("unknown", None), ("1980-13-45", None), ("6/15/1990", 36)],
)
def test_age_years(spark, text, age):
    assert one(spark, age_years, text) == age


@pytest.mark.parametrize(
    "text,label",
    [
        (" PATHOGENIC ", "Pathogenic"),
        ("likely pathogenic", "Likely Pathogenic"),
        ("likely_pathogenic", "Likely_Pathogenic"),
        ("VUS", "Vus"),
        ("Pathogenic/Likely Pathogenic", "Pathogenic/Likely Pathogenic"),
        ("o'neil 1st", "O'Neil 1St"),
        ("", ""),
        (None, None),
    ],
)
def test_title_case(spark, text, label):
    assert one(spark, title_case, text) == label


def test_normalize_label_strips_tabs_and_no_break_spaces(spark):
    assert one(spark, normalize_label, "\t HbA1c  ") == "hba1c"
    assert one(spark, normalize_label, "Glucose Fasting") == "glucose fasting"


@pytest.mark.parametrize("value,text", [(15.0, "15.0"), (14.25, "14.25"), (1e7, "1.0E7"), (5e-4, "5.0E-4")])
def test_format_double(spark, value, text):
    assert one(spark, format_double, value, "double") == text
