"""The clean table at past times and after deliveries were taken back."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from salescast.operators import clean as C
from salescast.operators.history import figure_history
from salescast.plans.history import store_sales, withdraw
from salescast.sources.stages import load_stage
from salescast.sources.tables import read_make_translations, read_raw_sales
from tests.conftest import normalise_rows

COLUMNS = ("Make", "Body_Type", "Year_Month", "Units_Sold")


def rows(df):
    return normalise_rows(map(tuple, df.collect()))


def test_history_gives_the_table_of_any_time(spark, small_dir):
    raw, translations = read_raw_sales(spark, small_dir), read_make_translations(spark, small_dir)
    history = figure_history(raw, translations).persist()
    for time in ("2014-05-06", "2020-01-01 12:00", "2030-01-01"):
        held = history.where(f"valid_from <= '{time}' and (valid_to is null or valid_to > '{time}')")
        assert rows(held.select(*COLUMNS)) == rows(C.clean_sales(raw.where(f"Loaded_At <= '{time}'"), translations).select(*COLUMNS))
    history.unpersist()


def test_withdrawn_deliveries_leave_the_stored_table(spark, small_dir):
    raw, translations = read_raw_sales(spark, small_dir), read_make_translations(spark, small_dir)
    folder = os.path.join(tempfile.mkdtemp(prefix="withdraw-"), "sales")
    store_sales(raw, translations, folder)
    assert rows(load_stage(spark, folder + "/clean_sales")) == rows(C.clean_sales(raw, translations))
    faulty = F.year("Loaded_At").isin(2013, 2018, 2019)
    wanted = rows(C.clean_sales(raw.where(~faulty), translations))
    for _ in range(2):
        changed = withdraw(raw, translations, faulty, folder).collect()
        assert changed and all(r.units_after is None or r.units_after < r.units_before for r in changed)
        assert rows(load_stage(spark, folder + "/clean_sales")) == wanted
