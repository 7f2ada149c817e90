"""Reading rules on random texts, against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import ROUND_HALF_UP, Context, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cuenca.functions import decimal_comma_to_float, digits_to_int, lenient_int, parse_date_fallback, round_half_up_int
from cuenca.plans.aviation import hour_of_day

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
texts = st.lists(
    st.one_of(
        st.text(alphabet="0123456789+-.,e ", max_size=14),
        st.from_regex(r"\A ?[+-]?[0-9]{0,12}(\.[0-9]{0,4})? ?\Z"),
        st.none(),
    ),
    min_size=1,
    max_size=60,
)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def spark_values(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def ref_lenient_int(v):
    if v is None:
        return None
    t = v.strip(" ")
    if re.fullmatch(r"[+-]?\.[0-9]*", t):
        return 0
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", t)
    if not m:
        return None
    n = int(m.group(1))
    return n if INT_MIN <= n <= INT_MAX else None


def ref_digits_to_int(v):
    digits = re.sub(r"[^0-9]", "", v or "")
    if not digits:
        return 0
    n = int(digits)
    return n if n <= INT_MAX else 0


def ref_round(v):
    if v is None:
        return None
    t = v.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    x = float(t)
    if math.isinf(x) or math.isnan(x):
        return None
    n = int(Decimal(x).quantize(Decimal(1), rounding=ROUND_HALF_UP, context=Context(prec=400)))
    return n if INT_MIN <= n <= INT_MAX else None


def ref_decimal_comma(v):
    if v is None:
        return None
    t = v.strip(" ").replace(",", ".")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    return float(t)


@SETTINGS
@given(values=texts)
def test_lenient_int_rule(spark, values):
    assert spark_values(spark, values, lenient_int) == [ref_lenient_int(v) for v in values]


@SETTINGS
@given(values=texts)
def test_digits_to_int_rule(spark, values):
    assert spark_values(spark, values, digits_to_int) == [ref_digits_to_int(v) for v in values]


@SETTINGS
@given(values=texts)
def test_round_half_up_rule(spark, values):
    assert spark_values(spark, values, round_half_up_int) == [ref_round(v) for v in values]


@SETTINGS
@given(values=texts)
def test_decimal_comma_rule(spark, values):
    got = spark_values(spark, values, decimal_comma_to_float)
    want = [ref_decimal_comma(v) for v in values]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert (g is None and w is None) or (g is not None and w is not None and math.isclose(g, w, rel_tol=1e-6))


def ref_date(v):
    if v is None:
        return None
    t = v.strip(" ")
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
    if m:
        try:
            return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
        except ValueError:
            pass
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", t[:10])
    if m:
        try:
            return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        except ValueError:
            return None
    return None


date_texts = st.lists(
    st.one_of(
        st.builds(
            lambda d, m, y, pad: f"{d:0{pad}d}/{m:0{pad}d}/{y:04d}",
            st.integers(0, 35), st.integers(0, 14), st.integers(1, 2100), st.sampled_from([1, 2]),
        ),
        st.builds(
            lambda y, m, d, tail: f"{y:04d}-{m:02d}-{d:02d}{tail}",
            st.integers(1, 2100), st.integers(0, 14), st.integers(0, 35), st.sampled_from(["", " 00:00:00", "T10", "x"]),
        ),
        st.text(alphabet="0123456789/- :", max_size=12),
        st.none(),
    ),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(values=date_texts)
def test_date_rule(spark, values):
    assert spark_values(spark, values, parse_date_fallback) == [ref_date(v) for v in values]


def ref_hour(v):
    if v is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2}):[0-5][0-9]", v.strip(" "))
    if not m:
        return None
    h = int(m.group(1))
    return h if 0 <= h <= 23 else None


time_texts = st.lists(
    st.one_of(
        st.builds(lambda h, m, pad: f"{h:0{pad}d}:{m:02d}", st.integers(0, 30), st.integers(0, 70), st.sampled_from([1, 2])),
        st.text(alphabet="0123456789: ", max_size=7),
        st.none(),
    ),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(values=time_texts)
def test_hour_of_day_rule(spark, values):
    assert spark_values(spark, values, hour_of_day) == [ref_hour(v) for v in values]
