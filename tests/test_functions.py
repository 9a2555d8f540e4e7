"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

import csv
import random

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salescast.functions import (
    canonical_period,
    csv_fields,
    csv_unquote,
    growth_pct,
    is_usable_period,
    leading_integer,
    period_month_start,
    title_case,
)


def test_leading_integer(spark):
    cases = {
        "12,345": 12345,
        " 12 ": 12,
        "12.7": 12,
        "5 units": 5,
        "+7": 7,
        "-5": -5,
        "0": 0,
        "007": 7,
        "abc": None,
        "n/a": None,
        "--": None,
        "": None,
        "99999999999999999999": None,
        "1e3": 1,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "u string")
    got = {r.u: r.v for r in df.select("u", leading_integer(F.col("u")).alias("v")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_periods_and_months(spark):
    cases = [
        ("2021-03", "2021-03", True, dt.date(2021, 3, 1)),
        ("2021/03", "2021-03", True, dt.date(2021, 3, 1)),
        ("2021-03-15", "2021-03-15", True, dt.date(2021, 3, 1)),
        ("2021-03-01 00:00:00", "2021-03-01 00:00:00", True, dt.date(2021, 3, 1)),
        ("2021/3/5", "2021-3-5", True, None),
        ("2021-13", "2021-13", True, None),
        ("202103", "202103", False, None),
        ("Mar-21", "Mar-21", False, None),
        ("March 2021", "March 2021", True, None),
        (None, None, False, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "p string")
    p = canonical_period(F.col("p"))
    out = df.select("p", p.alias("c"), is_usable_period(p).alias("ok"), period_month_start(p).alias("m")).collect()
    got = [(r.p, r.c, bool(r.ok), r.m) for r in out]
    assert got == cases


def test_growth_pct_rounds_halves_away_from_zero(spark):
    cases = [
        (20201, 20000, 1.01),
        (3, 2, 50.0),
        (1, 3, -66.67),
        (201, 200, 0.5),
        (199, 200, -0.5),
        (2, 1, 100.0),
        (1, 8, -87.5),
        (5, 5, 0.0),
        # previous values above a million: the quotient must not round up
        (3_000_001, 2_000_000, 50.0),
        (4_000_001, 2_000_001, 100.0),
        (2_000_101, 2_000_001, 0.0),  # exact quotient 0.99999975
        (123_456_789_012, 98_765_432_109, 25.0),
    ]
    df = spark.createDataFrame([(c, p) for c, p, _ in cases], "c long, p long")
    got = [r.g for r in df.select(growth_pct(F.col("c"), F.col("p")).alias("g")).collect()]
    assert got == [g for _, _, g in cases]


def test_growth_pct_without_previous_is_null(spark):
    df = spark.createDataFrame([(3, None), (3, 0)], "c long, p long")
    assert [r.g for r in df.select(growth_pct(F.col("c"), F.col("p")).alias("g")).collect()] == [None, None]


def test_title_case(spark):
    cases = {
        "UNITS_SOLD": "Units_Sold",
        "year_month": "Year_Month",
        "make": "Make",
        "Body_Type": "Body_Type",
        "abc1def": "Abc1Def",
        "dealer code": "Dealer Code",
        "": "",
    }
    df = spark.createDataFrame([(k,) for k in cases], "h string")
    assert {r.h: r.t for r in df.select("h", title_case(F.col("h")).alias("t")).collect()} == cases


@pytest.mark.parametrize("delimiter", [",", ";", "|"])
def test_stray_quotes_split_like_the_csv_module(spark, delimiter):
    rng = random.Random(6)
    lines = ["".join(rng.choice(['"', '"', delimiter, delimiter, "a", " ", "é"]) for _ in range(rng.randint(0, 14))) for _ in range(900)]
    table = spark.createDataFrame([(x,) for x in lines if x], "line string")
    got = table.select("line", F.transform(csv_fields(F.col("line"), delimiter), csv_unquote).alias("f")).collect()
    for row in got:
        assert row.f == next(csv.reader([row.line], delimiter=delimiter)), row.line


def test_csv_fields(spark):
    cases = [
        ("a,b,c", ",", ["a", "b", "c"]),
        ('a,"1,234",c', ",", ["a", "1,234", "c"]),
        ('"x ""y""",z', ",", ['x "y"', "z"]),
        ("a,,", ",", ["a", "", ""]),
        ("a;b;c,d", ";", ["a", "b", "c,d"]),
        ("", ",", [""]),
    ]
    df = spark.createDataFrame([(c[0], c[1]) for c in cases], "line string, d string")
    rows = []
    for line, delim, _ in cases:
        one = df.where(F.col("line") == line).select(
            F.transform(csv_fields(F.col("line"), delim), csv_unquote).alias("f")
        )
        rows.append(one.first().f)
    assert rows == [c[2] for c in cases]
