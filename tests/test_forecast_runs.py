"""Forecast runs over successive deliveries, against fits of everything."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from salescast.operators import forecast as M
from salescast.plans.series_prep import splits_of

SCHEMA = "MakeID long, Make string, Body_Type string, Year_Month date, Units_Sold long"


def month(n: int) -> dt.date:
    return dt.date(2018 + n // 12, 1 + n % 12, 1)


def units(make: str, n: int) -> int:
    """Sales made up for the test: a trend with a season, or always the same."""
    return 50 if make == "Flat" else 100 + 3 * n + 40 * (n % 12 == 11) + len(make)


def sales(makes: dict[str, int]) -> list[tuple]:
    return [(i, make, "SUV", month(n), units(make, n)) for i, make in enumerate(sorted(makes), 1) for n in range(makes[make])]


def by_series(df):
    return {r.Make: r for r in df.collect()}


def test_few_series_share_few_fit_tasks(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, 500)
    try:
        fitted = M.fit_series_models(splits_of(spark.createDataFrame(sales({"Flat": 20}), SCHEMA)))
        assert fitted.rdd.getNumPartitions() == 3 * spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set(key, before)
