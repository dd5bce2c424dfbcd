"""Doubles rendered as text match the shortest round-trip form."""

import math

from pyspark.sql import functions as F

from lakelens.functions.text import float_text


def test_float_text_matches_repr(spark):
    values = [0.0, -0.0, 1.0, 40.758535, -74.00012, 0.5, 1e7, 12345678.9, 1e15, 9.99e15, 1e16,
              1.5e16, 1e22, 0.001, 0.0001, 0.00012345, 1e-5, 1.5e-5, -2.5e-7, 123.456e10,
              float("nan"), float("inf"), float("-inf"), 1e300, -1.25e-300, 0.1, 2.0 / 3.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(float_text(F.col("x"))).collect()]
    for v, text in zip(values, got):
        want = "nan" if math.isnan(v) else repr(v)
        assert text == want, (v, text)


def test_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.select(float_text(F.col("x"))).first()[0] is None
