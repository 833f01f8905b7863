"""Boundary cases of the column functions, with ANSI mode on and off.

The names, teams and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.types import BooleanType, DateType, IntegerType, StringType, StructField, StructType

from crease.functions import columns as C
from crease.operators.matches import with_date_parts


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def one_column(spark, dtype, values):
    return spark.createDataFrame([(v,) for v in values], StructType([StructField("x", dtype, True)]))


def apply(df, expr):
    return [r[0] for r in df.select(expr.alias("y")).collect()]


def test_margin_category_boundaries(ansi):
    df = one_column(ansi, IntegerType(), [50, 51, 99, 100, 101, None])
    assert apply(df, C.margin_category("x")) == ["low", "medium", "medium", "low", "high", "low"]


def test_clean_name(ansi):
    df = one_column(ansi, StringType(), ["Zoë D.-Ray", " a  b ", None, "O'Neil"])
    assert apply(df, C.clean_name("x")) == ["zo dray", " a  b ", None, "oneil"]


def test_batting_style_is_case_sensitive(ansi):
    df = one_column(ansi, StringType(), ["left-hand bat", "Left-hand bat", "unknown"])
    assert apply(df, C.batting_style("x")) == ["Left-Handed", "Right-Handed", "Right-Handed"]


def test_years_since(ansi):
    df = one_column(ansi, IntegerType(), [2016, None])
    assert apply(df, C.years_since("x", "2025-01-01")) == [9, None]


def test_is_international(ansi):
    df = one_column(ansi, StringType(), ["India", None, "india", "Australia"])
    assert apply(df, C.is_international("x")) == [0, 0, 1, 1]


def test_age_group(ansi):
    df = one_column(ansi, IntegerType(), [24, 25, 30, 31, None])
    assert apply(df, C.age_group("x")) == ["Young", "Prime", "Prime", "Veteran", "Veteran"]


def test_win_flag(ansi):
    df = one_column(ansi, BooleanType(), [True, False, None])
    assert apply(df, C.win_flag("x")) == ["Won", "Lost", "Lost"]


def test_mom_win_combo(ansi):
    schema = StructType([StructField("a", BooleanType(), True), StructField("w", BooleanType(), True)])
    values = [(True, True), (True, False), (True, None), (False, True), (None, False)]
    df = ansi.createDataFrame(values, schema)
    assert apply(df, C.mom_win_combo("a", "w")) == ["MoM & Won", "MoM & Lost", "Not MoM", "Not MoM", "Not MoM"]


def test_handedness(ansi):
    schema = StructType([StructField("h", StringType(), True), StructField("s", StringType(), True)])
    values = [
        ("Right-hand bat", "Slow right-arm"),
        ("Right-hand bat", "Right-arm fast"),
        ("Left-hand bat", "Left-arm fast"),
        (None, None),
    ]
    df = ansi.createDataFrame(values, schema)
    assert apply(df, C.handedness("h", "s")) == ["Right-Right", "Right-None", "Left-Left", "Left-None"]


def test_date_parts_of_leap_day(ansi):
    schema = StructType([StructField("match_date", DateType())])
    df = ansi.createDataFrame([(dt.date(2016, 2, 29),), (None,)], schema)
    got = [tuple(r) for r in with_date_parts(df).select("year", "month", "day").collect()]
    assert got == [(2016, 2, 29), (None, None, None)]


def test_percent_half_up_is_exact(ansi):
    schema = StructType([StructField("w", IntegerType()), StructField("n", IntegerType())])
    df = ansi.createDataFrame([(23, 4000), (1, 8), (1, 3), (0, 5), (2, 0)], schema)
    assert apply(df, C.percent_half_up("w", "n")) == [0.58, 12.5, 33.33, 0.0, None]


def test_high_impact_never_null(ansi):
    schema = StructType([StructField("r", IntegerType()), StructField("e", IntegerType()), StructField("w", BooleanType())])
    df = ansi.createDataFrame([(None, 1, None), (6, 0, None), (6, 1, None), (None, None, True)], schema)
    assert apply(df, C.high_impact("r", "e", "w")) == [False, False, True, True]
