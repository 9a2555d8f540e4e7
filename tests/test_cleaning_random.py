"""Cleaning of random dirty rows equals the reference SQL.  Every value below
is made up for the test; the palettes hold the kinds of dirt feeds send."""

from __future__ import annotations

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salescast.operators import clean as C
from salescast.plans.cleaning import CLEAN_SALES_SQL, REJECTED_SALES_ROWS_SQL
from tests.conftest import normalise_rows

MAKES = [None, "", "  ", "A", " A", "A ", "a", "Zeta", "测试", " 测试 ", "Émile", "B　"]
BODIES = [None, "", "SUV", "SUV ", "suv", "Sedan"]
PERIODS = [
    None, "2021-03", "2021/03", "2021-03-15", "2021-3-5", "2021/3/5", "2021-13", "2021-00",
    "202103", "Mar-21", "2021-03-01 00:00:00", "2020-12", "2020/12", "2021-03 ",
]
UNITS = [None, "", "0", "-5", "12", " 12 ", "12.7", "1,234", "5 units", "abc", "+7", "99999999999999999999", "3", "n/a"]
LOOKUP = [("A", "Alpha"), (" A", "Beta"), ("测试", "Ceshi"), ("Zeta", None), (None, "X"), ("Émile", "Emile")]

row = st.tuples(st.sampled_from(MAKES), st.sampled_from(BODIES), st.sampled_from(PERIODS), st.sampled_from(UNITS))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=60), st.lists(st.sampled_from(LOOKUP), max_size=6))
def test_random_rows_clean_like_sql(spark, rows, lookup):
    raw_pd = pd.DataFrame(
        [(i, *r) for i, r in enumerate(rows)], columns=["record_id", "Make", "Body_Type", "Year_Month", "Units_Sold"]
    ).astype(object)
    lookup_pd = pd.DataFrame(lookup, columns=["Make", "Make_English"]).astype(object)
    raw = spark.createDataFrame(raw_pd.where(raw_pd.notna(), None), "record_id long, Make string, Body_Type string, Year_Month string, Units_Sold string")
    translations = spark.createDataFrame(
        lookup_pd.where(lookup_pd.notna(), None) if len(lookup_pd) else [], "Make string, Make_English string"
    )
    con = duckdb.connect()
    con.register("raw_sales", raw_pd)
    con.register("make_translations", lookup_pd)
    expected_clean = con.sql(CLEAN_SALES_SQL).fetchall()
    expected_reasons = con.sql(REJECTED_SALES_ROWS_SQL).fetchall()
    assert normalise_rows([tuple(r) for r in C.clean_sales(raw, translations).collect()]) == normalise_rows(expected_clean)
    assert normalise_rows([tuple(r) for r in C.rejection_counts(raw).collect()]) == normalise_rows(expected_reasons)
