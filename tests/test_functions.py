"""Column conversions, scores and the customer split."""

from __future__ import annotations

import hashlib
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from cobuy.functions.scoring import (
    binary_sparse_cosine,
    cosine_from_counts,
    cosine_of_arrays,
    percent_rounded_up,
)
from cobuy.functions.text import conversion_valid, hhmm_to_hour, is_blank, text_to_double, text_to_int, text_to_long


def _convert(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    out = df.select("value", fn("value").alias("out"), conversion_valid("value", fn("value")).alias("valid"))
    return {row["value"]: (row["out"], row["valid"]) for row in out.collect()}


def test_text_to_long(spark):
    got = _convert(
        spark,
        text_to_long,
        ["010", "+7", " 12 ", "12\t", "-3", None, "", "   ", "abc", "12.0", "9223372036854775808", "SKU-12", "1 2"],
    )
    assert got["010"] == (10, True)
    assert got["+7"] == (7, True)
    assert got[" 12 "] == (12, True)
    assert got["12\t"] == (12, True)
    assert got["-3"] == (-3, True)
    assert got[None] == (None, True)
    for bad in ["", "   ", "abc", "12.0", "9223372036854775808", "SKU-12", "1 2"]:
        assert got[bad] == (None, False), bad


def test_text_to_int(spark):
    got = _convert(spark, text_to_int, ["42", "-1", "+42", " 42", "2147483648", "42.0", "agotado", ""])
    assert got["42"] == (42, True)
    assert got["-1"] == (-1, True)
    assert got["+42"] == (42, True)
    assert got[" 42"] == (42, True)
    for bad in ["2147483648", "42.0", "agotado", ""]:
        assert got[bad] == (None, False), bad


def test_text_to_double(spark):
    values = ["1e3", " 1.5 ", "1.5d", "NaN", "inf", "-Infinity", ".5", "5.", "12.50", "1250",
              "abc", "12,50", "12.50€", "consultar", ""]
    got = _convert(spark, text_to_double, values)
    assert got["1e3"] == (1000.0, True)
    assert got[" 1.5 "] == (1.5, True)
    assert got["1.5d"] == (1.5, True)
    assert got["NaN"][0] != got["NaN"][0]
    assert got["inf"] == (float("inf"), True)
    assert got["-Infinity"] == (float("-inf"), True)
    assert got[".5"] == (0.5, True)
    assert got["5."] == (5.0, True)
    assert got["12.50"] == (12.5, True)
    assert got["1250"] == (1250.0, True)
    for bad in ["abc", "12,50", "12.50€", "consultar", ""]:
        assert got[bad] == (None, False), bad


def test_hhmm_to_hour(spark):
    got = _convert(spark, hhmm_to_hour, ["59", "930", "0930", " 930", "5", "2359", "2400", "12345", "-930", "-5",
                                          None, "abc", "n/d", ""])
    expected = {"59": 0, "930": 9, "0930": 9, " 930": 9, "5": 0, "2359": 23, "2400": 24, "12345": 12,
                "-930": -9, "-5": 0}
    for text, hour in expected.items():
        assert got[text] == (hour, True), text
    assert got[None] == (None, True)
    for bad in ["abc", "n/d", ""]:
        assert got[bad] == (None, False)


def test_is_blank(spark):
    df = spark.createDataFrame([(None,), ("",), (" \t\n",), ("n/a",), (" 7 ",)], "t string")
    got = [row[0] for row in df.select(is_blank("t")).collect()]
    assert got == [True, True, True, False, False]


def test_cosine_of_arrays(spark):
    rows = [([1.0, 0.0], [0.0, 1.0]), ([3.0, 4.0], [4.0, 3.0]), ([1.0, 0.0], [-1.0, 0.0]),
            ([0.0, 0.0], [1.0, 2.0]), ([1.0, 1.0, 1.0], [1.0, 1.0, 1.0])]
    df = spark.createDataFrame(rows, "a array<double>, b array<double>")
    got = [row[0] for row in df.select(cosine_of_arrays("a", "b")).collect()]
    assert got[0] == 0.0
    assert got[1] == pytest.approx(0.96, abs=1e-15)
    assert got[2] == -1.0
    assert got[3] == 0.0
    assert got[4] == pytest.approx(1.0, abs=1e-15)


def test_cosine_of_arrays_rejects_unequal_lengths(spark):
    df = spark.createDataFrame([([1.0], [1.0, 2.0])], "a array<double>, b array<double>")
    with pytest.raises(PySparkException):
        df.select(cosine_of_arrays("a", "b")).collect()


def test_cosine_from_counts_is_not_clamped(spark):
    df = spark.createDataFrame([(3, 3, 3), (2, 3, 3), (1, 3, 2)], "s long, a long, b long")
    got = [row[0] for row in df.select(cosine_from_counts("s", "a", "b")).collect()]
    assert got[0] == 1.0000000000000002
    assert got[1] == 0.6666666666666667
    assert got[2] == 0.40824829046386296


def test_binary_sparse_cosine_matches_counts(spark):
    df = spark.createDataFrame([([0, 1, 3], [0, 1, 2])], "a array<bigint>, b array<bigint>")
    assert df.select(binary_sparse_cosine("a", "b")).first()[0] == 0.6666666666666667


def test_percent_rounded_up(spark):
    df = spark.createDataFrame([(7, 100), (7, 200), (7, 250), (1, 3), (0, 0), (4, 3)], "h long, e long")
    got = [row[0] for row in df.select(percent_rounded_up("h", "e")).collect()]
    assert got == [Decimal("7.01"), Decimal("3.51"), Decimal("2.81"), Decimal("33.34"), None, Decimal("133.34")]
