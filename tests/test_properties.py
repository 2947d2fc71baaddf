"""Column rules against plain-Python versions of the same rules, on generated text."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.functions.dates import iso_date_key
from reelhouse.functions.ids import line_id
from reelhouse.functions.numbers import parse_exact, parse_number
from reelhouse.functions.tokens import split_tokens

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
MDY = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})")


def py_tokens(cell):
    if cell is None:
        return None
    return [t.lstrip(" ") for t in cell.split("|") if t.lstrip(" ") != ""]


def py_number(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if DECIMAL.fullmatch(t) else None


def py_key(text):
    m = MDY.fullmatch(text) if text is not None else None
    if not m:
        return None
    month, day, yy = m.groups()
    century = "20" if int(yy) < 25 else "19"
    return f"{century}{yy}-{month.zfill(2)}-{day.zfill(2)}"


def py_line_id(line):
    field = re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", line).split(",")[0]
    if field and re.fullmatch(r"[0-9]+", field) and int(field) < 2 ** 63:
        return int(field)
    return None


# Made-up cell text mixing the characters the rules care about.
cells = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab |Dr a\t")), max_size=12))
numbers = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("0123456789.eE+- xN")), max_size=10),
                    st.sampled_from(["NaN", "inf", "1.5e3", " 7.5 ", "8.45e+07", "-0", ".5", "5."]))
dates = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("0123456789/-")), max_size=9),
                  st.sampled_from(["6/9/15", "13/45/99", "1/1/25", "12/31/24", "2015-06-09", "6/9/2015"]))
lines = st.text(alphabet=st.sampled_from(list("0123456789, x+-.\r٣")), max_size=24)


@settings(max_examples=5, deadline=None)
@given(st.lists(cells, min_size=1, max_size=60))
def test_tokens_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, c string")
    got = {r.i: r.t for r in df.select("i", split_tokens("c").alias("t")).collect()}
    assert got == {i: py_tokens(v) for i, v in enumerate(values)}


@settings(max_examples=5, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=60))
@example(["0E40", "5e-11", "25e-11", "-25e-11", "1e-99999999999", "-0e99", "1e-400"])
def test_numbers_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, c string")
    x = parse_number("c")
    # Larger amounts raise an error in the exact form.
    rows = df.select("i", x.alias("x"), parse_exact(F.when(F.abs(x) < 1e27, F.col("c"))).alias("d")).collect()
    for r in rows:
        expected = py_number(values[r.i])
        assert r.x == expected
        if expected is not None and abs(expected) < 1e27:
            assert r.d == Decimal(values[r.i].strip(" ")).quantize(Decimal("1e-10"), ROUND_HALF_UP)


@settings(max_examples=5, deadline=None)
@given(st.lists(dates, min_size=1, max_size=60))
def test_release_keys_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, c string")
    got = {r.i: r.k for r in df.select("i", iso_date_key(F.col("c")).alias("k")).collect()}
    assert got == {i: py_key(v) for i, v in enumerate(values)}


@settings(max_examples=5, deadline=None)
@given(st.lists(lines, min_size=1, max_size=60))
def test_line_ids_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, c string")
    got = {r.i: r.p for r in df.select("i", line_id(F.col("c")).alias("p")).collect()}
    assert got == {i: py_line_id(v) for i, v in enumerate(values)}
