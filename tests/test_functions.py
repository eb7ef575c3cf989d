"""Parsing and normalisation rules on hand-picked texts, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caselake.functions import binary_label, fill_category, normalize_text, parse_age, parse_decimal, parse_timestamp

AGES = [
    ("34", 34), (" 34 ", 34), ("+7", 7), ("007", 7), ("34.", 34), ("34.7", 34), ("120.9", 120),
    ("-0.5", 0), (".5", 0), (".", 0), ("1e2", None), ("1_0", None), ("", None), ("abc", None),
    ("3,5", None), ("-", None), ("99999999999", None), ("-1", -1), ("\t45\t", 45), (None, None),
]

DATES = [
    ("2020-07-01", dt.datetime(2020, 7, 1)),
    ("2020-07-01 00:00:00", dt.datetime(2020, 7, 1)),
    ("2020-7-1 0:00:00", dt.datetime(2020, 7, 1)),
    ("2020-07-01T10:11:12.000", dt.datetime(2020, 7, 1, 10, 11, 12)),
    ("2020-07", dt.datetime(2020, 7, 1)),
    (" 2020-07-01 ", dt.datetime(2020, 7, 1)),
    ("2020", dt.datetime(2020, 1, 1)),
    ("2020-07-01T23:00:00-05:00", dt.datetime(2020, 7, 2, 4)),
    ("2020-07-01T10:11Z", dt.datetime(2020, 7, 1, 10, 11)),
    ("2020-07-01T10:11+01:00", dt.datetime(2020, 7, 1, 9, 11)),
    ("2020-07-01 10:11:12+0100", dt.datetime(2020, 7, 1, 9, 11, 12)),
    ("2020-07-01 10:11", dt.datetime(2020, 7, 1, 10, 11)),
    ("2020-07-01T24:00:00", None),
    ("", None), ("  ", None), ("1/7/2020 0:00:00", None), ("2020-02-30", None), ("0000-00-00", None),
    ("sin fecha", None), ("N/A", None), ("10:00:00", None), ("20200-01-01", None), (None, None),
]


def _eval(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


def test_parse_age(spark):
    got = _eval(spark, [a for a, _ in AGES], parse_age)
    assert got == [e for _, e in AGES]


def test_parse_timestamp(spark):
    got = _eval(spark, [d for d, _ in DATES], parse_timestamp)
    assert got == [e for _, e in DATES]


def test_parse_decimal(spark):
    got = _eval(spark, ["45.5", " 33", "desconocido", "", None, "-2", ".5", "1e3"], parse_decimal)
    assert got == [45.5, 33.0, None, None, None, -2.0, 0.5, None]


def test_normalize_and_fill(spark):
    texts = [None, "", "   ", "\tleve", " bogotá ", "Leve "]
    assert _eval(spark, texts, normalize_text) == [None, "", "", "\tLEVE", "BOGOTÁ", "LEVE"]
    assert _eval(spark, texts, fill_category) == ["SIN INFORMACIÓN", "", "", "\tLEVE", "BOGOTÁ", "LEVE"]
    filled = _eval(spark, texts, lambda c: fill_category(c, blank_as_null=True))
    assert filled[:3] == ["SIN INFORMACIÓN"] * 3


@pytest.mark.parametrize("text,label", [("Recuperado", 1), ("recuperado", 0), ("Recuperado ", 0),
                                        ("Fallecido", 0), (None, 0)])
def test_binary_label(spark, text, label):
    assert _eval(spark, [text], binary_label) == [label]


def test_dates_do_not_depend_on_text_length(spark):
    # Texts made up for the test: a bare trailing point is not a fraction, however long the text.
    texts = ["2020-01-01 00:00:5.", "2020-01-01 00:00:05.", "2020-01-01 00:00:05"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from caselake.functions import parse_timestamp
    assert [r[0] is None for r in df.select(parse_timestamp("t")).collect()] == [True, True, False]
