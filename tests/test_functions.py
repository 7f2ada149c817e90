"""Column expressions on literal edge cases, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cuenca.functions import (
    concat_key,
    decimal_comma_to_float,
    digits_to_int,
    is_placeholder,
    label_codes,
    lenient_int,
    micros_to_decimal,
    orient_route,
    parse_date_fallback,
    round_half_up_int,
)


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.unset("spark.sql.ansi.enabled")


def apply(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_digits_to_int(spark, ansi):
    values = [" 42 ", "1.234", "12.0", "-5", "", "99999999999", None, "s/d"]
    assert apply(spark, values, digits_to_int) == [42, 1234, 120, 5, 0, 0, 0, 0]


def test_decimal_comma_to_float(spark, ansi):
    values = ["12,5", "7", "1.234,5", "", None, " 115,5 ", "abc"]
    assert apply(spark, values, decimal_comma_to_float) == [12.5, 7.0, None, None, None, 115.5, None]


def test_parse_date_fallback(spark, ansi):
    values = [
        "05/03/2021", "5/3/2021", "2021-03-05", "2021-03-05 10:00:00", "31/02/2021", "2021",
        "00/00/0000", "sin fecha", "", None, " 1/1/2022 ",
    ]
    d = dt.date(2021, 3, 5)
    assert apply(spark, values, parse_date_fallback) == [d, d, d, d, None, None, None, None, None, None, dt.date(2022, 1, 1)]


def test_round_half_up_int(spark, ansi):
    values = ["4.5", "3.5", "3.49", "none", "NaN", "", None, "4.97", "Infinity", "2.5"]
    assert apply(spark, values, round_half_up_int) == [5, 4, 3, None, None, None, None, 5, None, 3]


def test_lenient_int(spark, ansi):
    values = ["13.0", "13.9", "-13.9", ".5", "+7", "1e3", "1,5", "99999999999", " 12 ", "", None, "$95", "20XX"]
    assert apply(spark, values, lenient_int) == [13, 13, -13, 0, 7, None, None, None, 12, None, None, None, None]


def test_placeholders_are_case_sensitive(spark):
    values = [" 0 ", "N/A", "NULL", " ", None, "n/a", "AIR 1"]
    assert apply(spark, values, is_placeholder) == [True, True, True, True, True, False, False]


def test_label_codes_and_keys(spark):
    assert apply(spark, ["0", "3", "6", "1", None], label_codes) == [
        "Unknown", "Add product(s) to cart", "Completed purchase", None, None,
    ]
    df = spark.createDataFrame([("007", 12), ("008", None)], "a string, b long")
    assert [r[0] for r in df.select(concat_key(F.col("a"), F.col("b"))).collect()] == ["007-12", None]


def test_micros_to_decimal_is_exact(spark):
    df = spark.createDataFrame([(123456789,), (1,), (None,)], "v long")
    got = [r[0] for r in df.select(micros_to_decimal(F.col("v"))).collect()]
    assert [str(x) if x is not None else None for x in got] == ["123.456789", "0.000001", None]


def test_orient_route(spark):
    # Made-up movements between two codes.
    df = spark.createDataFrame(
        [("Despegue", "AEP", "COR"), ("Aterrizaje", "AEP", "COR"), (None, "AEP", "COR")], "k string, h string, o string"
    )
    dep, arr = orient_route(F.col("k"), F.col("h"), F.col("o"))
    assert [tuple(r) for r in df.select(dep, arr).collect()] == [("AEP", "COR"), ("COR", "AEP"), ("COR", "AEP")]
