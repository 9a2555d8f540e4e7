"""Approximate sizing queries stay within their promised error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from salescast.operators import clean as C
from salescast.plans import cleaning, series_prep


def test_month_count_sketch(spark, mid_dir):
    approx = {(r.Make, r.Body_Type): (r.rows, r.months_approx)
              for r in series_prep.approx_series_month_counts(spark, mid_dir).collect()}
    exact = {
        (r.Make, r.Body_Type): (r.rows, r.months)
        for r in C.dated(cleaning.clean_sales_table(spark, mid_dir))
        .groupBy("Make", "Body_Type")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("Year_Month").alias("months"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for key, (rows, months) in exact.items():
        got_rows, estimate = approx[key]
        assert got_rows == rows
        if months <= 100:
            assert estimate == months
        else:
            assert abs(estimate - months) <= 0.05 * months


def test_quantiles_are_observed_values_near_their_rank(spark, mid_dir):
    panel = C.monthly_panel(cleaning.clean_sales_table(spark, mid_dir)).toPandas()
    result = series_prep.approx_units_quantiles_by_body_type(spark, mid_dir).collect()
    assert {r.Body_Type for r in result} == set(panel.Body_Type)
    for r in result:
        values = sorted(panel[panel.Body_Type == r.Body_Type].Units_Sold)
        assert r.rows == len(values)
        slack = max(1, 0.01 * len(values))
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
