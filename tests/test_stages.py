"""Saved stages: replaced by each run, read back with their types."""

from __future__ import annotations

import datetime
import logging
import os
import tempfile

import pytest
from pyspark.errors import PySparkException

from salescast.plans.loading import clean_csv_folder
from salescast.sources.stages import load_stage, replace_stage
from tests.conftest import normalise_rows

SCHEMA = "Make string, Year_Month date, Units_Sold long, share double"
# text made up to upset a CSV file
ODD = ["plain", ' led by "quotes" ', 'a,"b"', "two\nlines", "cr\r\nlf\r", "\\", '\\"', "", None, "汽车, é", '"', ";", "#x", "null", "\ttab"]


@pytest.mark.parametrize("as_csv", [False, True])
def test_stage_is_replaced_and_read_back(spark, as_csv):
    path = os.path.join(tempfile.mkdtemp(prefix="stage-"), "table")
    with pytest.raises(FileNotFoundError):
        load_stage(spark, path)
    first = spark.createDataFrame([("old", None, 1, 0.1)], SCHEMA)
    replace_stage(first, path, as_csv=as_csv)
    rows = [(text, datetime.date(2021, 1 + i % 12, 1) if i % 3 else None, 2**62 + i, i / 7) for i, text in enumerate(ODD)]
    new = spark.createDataFrame(rows, SCHEMA).repartition(3)
    replace_stage(new, path, order_by=("Make",), as_csv=as_csv)
    got = load_stage(spark, path)
    assert got.schema == new.schema
    assert normalise_rows(map(tuple, got.collect())) == normalise_rows(rows)

    # a run that fails leaves the last result in force
    broken = new.selectExpr("Make", "Year_Month", "cast(raise_error('stop') as long) as Units_Sold", "share")
    with pytest.raises(PySparkException):
        replace_stage(broken, path, as_csv=as_csv)
    assert load_stage(spark, path).count() == len(rows)
    replace_stage(new.where("false"), path, as_csv=as_csv)
    assert load_stage(spark, path).collect() == []


def test_folder_is_cleaned_again(spark, caplog):
    """Deliveries made up for the test: mixed encodings, delimiters, headers and line ends."""
    folder = tempfile.mkdtemp(prefix="deliveries-")
    out = os.path.join(tempfile.mkdtemp(prefix="clean-"), "sales")
    files = {
        "a.csv": 'Make,Body_Type,Year_Month,Units_Sold\nAlpha,SUV,2021-01,"1,234"\nBe"ta,Sedan,2021-02,5\n'.encode(),
        "b 2.csv": "units_sold;MAKE;year_month;body_type;Region\r\n7;Émile;2021-01;SUV;N\r\n8;Émile;2021-13;SUV;N\r\n".encode("latin-1"),
        "no month.csv": b"Make,Body_Type,Units_Sold\nAlpha,SUV,3\n",
        "long.csv": b"Make,Body_Type,Year_Month,Units_Sold\nAlpha,SUV,2021-03,3,4\n",
    }
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as file:
            file.write(data)
    names = spark.createDataFrame([("Alpha", "Alpha, Inc.")], "Make string, Make_English string")
    wanted = [
        (1, "Alpha, Inc.", "SUV", datetime.date(2021, 1, 1), 1234),
        (2, 'Be"ta', "Sedan", datetime.date(2021, 2, 1), 5),
        (3, "Émile", "SUV", datetime.date(2021, 1, 1), 7),
        (3, "Émile", "SUV", None, 8),
    ]
    with caplog.at_level(logging.WARNING):
        for _ in range(2):
            clean_csv_folder(spark, folder, names, out)
            assert normalise_rows(map(tuple, load_stage(spark, out).collect())) == normalise_rows(wanted)
    assert "no month.csv: missing_column" in caplog.text
    assert "long.csv: too_many_fields" in caplog.text

    # a file taken out of the folder leaves the result as well
    os.rename(os.path.join(folder, "b 2.csv"), os.path.join(tempfile.mkdtemp(), "b 2.csv"))
    clean_csv_folder(spark, folder, names, out)
    assert load_stage(spark, out).count() == 2
