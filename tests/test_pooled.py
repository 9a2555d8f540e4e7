"""The forecast model over all series; all sales are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from salescast.operators.pooled import pooled_forecast

SCHEMA = "Make string, Body_Type string, Year_Month date, Units_Sold long"
CUT_OFF = dt.date(2025, 1, 1)


def sales(levels: dict[tuple[str, str], int], years: range) -> list[tuple]:
    """December sells three times as much as other months."""
    return [(*series, dt.date(y, m, 1), n * (3 if m == 12 else 1)) for series, n in levels.items() for y in years for m in range(1, 13)]


def forecast(spark, rows: list[tuple]) -> dict:
    path = os.path.join(tempfile.mkdtemp(prefix="pooled-"), "model")
    found = pooled_forecast(spark.createDataFrame(rows, SCHEMA), CUT_OFF, path).collect()
    assert len(found) == sum(r[2] is not None and r[2] >= CUT_OFF for r in rows)
    out: dict = {}
    for r in found:
        assert math.isfinite(r.Predicted_Units_Sold) and r.Predicted_Units_Sold > 0
        key = (r.Make, r.Body_Type, r.Year_Month.month)
        assert out.setdefault(key, (r.train_months, r.Predicted_Units_Sold)) == (r.train_months, r.Predicted_Units_Sold)
    return out


KNOWN = {("Big", "SUV"): 1000, ("Big", "Van"): 200, ("Small", "SUV"): 50, ("Small", "Van"): 10}


def test_levels_seasons_and_new_series(spark):
    rows = sales(KNOWN, range(2019, 2026)) + [("Big", "SUV", None, 7), ("Big", "SUV", CUT_OFF, 5)]
    rows += [(*new, CUT_OFF, 1) for new in (("New", "SUV"), ("New", "Van"), ("Big", "Bus"), ("Small", "Bus"))]
    got = forecast(spark, rows)
    for series, units in KNOWN.items():
        months, predicted = got[*series, 1]
        assert months == 72 and predicted == pytest.approx(units, rel=0.25)
        assert got[*series, 12][1] / predicted == pytest.approx(3, rel=0.15)
    assert got["New", "SUV", 1][0] == 0
    # what a new series has in common with others places it
    assert got["New", "SUV", 1][1] > 2 * got["New", "Van", 1][1]
    assert got["Big", "Bus", 1][1] > 5 * got["Small", "Bus", 1][1]


def test_later_units_change_nothing(spark):
    rows = sales(KNOWN, range(2023, 2026))
    other = [(*r[:3], 10**9) if r[2] >= CUT_OFF else r for r in rows]
    before, after = forecast(spark, rows), forecast(spark, other)
    assert {k: p for k, (_, p) in after.items()} == pytest.approx({k: p for k, (_, p) in before.items()})


def test_one_training_row(spark):
    got = forecast(spark, [("A", "SUV", dt.date(2024, 5, 1), 8), ("B", "Van", CUT_OFF, 1)])
    assert got["B", "Van", 1] == (0, pytest.approx(8))


def test_no_training_rows(spark):
    with pytest.raises(ValueError, match="no training rows"):
        forecast(spark, [("A", "SUV", CUT_OFF, 8), ("A", "SUV", None, 8)])
