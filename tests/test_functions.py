"""Column helpers on their edge values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import blank_minus, blank_plus, cents, ratio, revenue_band, revenue_band_sort
from ledgerline.functions import risk_band, risk_band_sort, whole_int


def _one(spark, expr, schema, value):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).collect()[0].x


@pytest.mark.parametrize("p, band, sort", [
    (0.0, "Low (0–30%)", 1), (0.3, "Low (0–30%)", 1), (0.300001, "Medium (30–70%)", 2),
    (0.7, "Medium (30–70%)", 2), (0.700001, "High (70–100%)", 3), (1.0, "High (70–100%)", 3),
    (1.000001, None, None), (-0.01, None, None), (None, None, None),
])
def test_risk_bands_are_right_closed(spark, p, band, sort):
    assert _one(spark, risk_band("v"), "v double", p) == band
    assert _one(spark, risk_band_sort("v"), "v double", p) == sort


@pytest.mark.parametrize("r, band, sort", [
    ("999.99", "<1K", 1), ("1000.00", "1K–5K", 2), ("4999.99", "1K–5K", 2), ("5000.00", "5K–10K", 3),
    ("10000.00", "10K–50K", 4), ("50000.00", "50K–200K", 5), ("200000.00", "200K+", 6),
    ("-5.00", "<1K", 1), (None, "200K+", 6),
])
def test_revenue_bands_have_strict_upper_edges(spark, r, band, sort):
    value = None if r is None else Decimal(r)
    assert _one(spark, revenue_band("v"), "v decimal(38,2)", value) == band
    assert _one(spark, revenue_band_sort("v"), "v decimal(38,2)", value) == sort


@pytest.mark.parametrize("a, b, minus, plus", [
    (5, 3, 2, 8), (None, 3, -3, 3), (5, None, 5, 5), (None, None, None, None),
])
def test_blank_arithmetic(spark, a, b, minus, plus):
    df = spark.createDataFrame([(a, b)], "a int, b int")
    row = df.select(blank_minus("a", "b").alias("m"), blank_plus("a", "b").alias("p")).collect()[0]
    assert (row.m, row.p) == (minus, plus)


@pytest.mark.parametrize("a, b, want", [(1, 4, 0.25), (1, 0, None), (None, 4, None), (1, None, None)])
def test_ratio_is_null_on_zero_or_missing(spark, a, b, want):
    df = spark.createDataFrame([(a, b)], "a int, b int")
    assert df.select(ratio("a", "b").alias("r")).collect()[0].r == want


@pytest.mark.parametrize("v, want", [
    (20240131.0, 20240131), (20240131.5, None), (None, None), (3.0, 3), (1e12, None), (-2.0, -2),
])
def test_whole_float_keys(spark, v, want):
    assert _one(spark, whole_int("v"), "v double", v) == want


@pytest.mark.parametrize("v, want", [
    (2.675, "2.68"), (-2.675, "-2.68"), (1.005, "1.01"), (123.454999, "123.45"), (0.0, "0.00"),
])
def test_cents_round_half_up(spark, v, want):
    assert _one(spark, cents("v"), "v double", v) == Decimal(want)


def test_cents_keeps_null(spark):
    assert _one(spark, cents(F.col("v")), "v double", None) is None
