"""Property checks of the parsing rules against plain-Python versions."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinilake.functions import normalize_label, title_case, to_number

WS = " \t\n\r\x0b\x0c\x85\xa0                　"
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_number(s):
    if s is None:
        return None
    t = s.strip(WS)
    if not DECIMAL.fullmatch(t):
        return None
    v = float(t)
    return None if math.isinf(v) or math.isnan(v) else v


def py_title(s):
    if s is None:
        return None
    runs = re.findall(r"[^\W\d_]+|(?:[\W\d_])+", s.strip(WS))
    return "".join(r[:1].upper() + r[1:].lower() if r[:1].isalpha() else r for r in runs)


texts = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t\xa0]{0,2}[+-]?[0-9]{0,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,3})?[ \t]{0,2}\Z"),
    st.sampled_from(["NaN", "inf", "5d", "0x1p3", "<0.1", "45%", "", " ", "1e400", ".", "-.5", "1.2.3"]),
)
words = st.one_of(st.none(), st.text(alphabet="abcXYZ _-/'1éÜ\t", max_size=16))

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=30))
def test_to_number_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = [r.n for r in df.select("i", to_number("s").alias("n")).orderBy("i").collect()]
    assert got == [py_number(v) for v in values]


@SETTINGS
@given(st.lists(words, min_size=1, max_size=30))
def test_title_case_and_labels_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", title_case("s").alias("t"), normalize_label("s").alias("n")).orderBy("i").collect()
    assert [r.t for r in rows] == [py_title(v) for v in values]
    assert [r.n for r in rows] == [None if v is None else v.strip(WS).lower() for v in values]
