"""CSV files in and out: encoding and delimiter fallbacks, header case,
missing-value tokens, and a sorted export read back.  The files are made up
for the test."""

from __future__ import annotations

import os
import tempfile

import pytest

from salescast.sources.csv_files import read_csv, require_columns, write_csv


def write_file(folder, name, text, encoding):
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(text.encode(encoding))
    return path


def test_utf8_comma_file(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = write_file(folder, "a.csv", 'make,body_type,YEAR_MONTH,units_sold\n汽车,SUV,2021-01,"1,234"\nB,,N/A,NULL\n', "utf-8")
    df = read_csv(spark, path)
    assert df.columns == ["Make", "Body_Type", "Year_Month", "Units_Sold"]
    assert [tuple(r) for r in df.collect()] == [("汽车", "SUV", "2021-01", "1,234"), ("B", None, None, None)]


def test_latin1_semicolon_file(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = write_file(folder, "b.csv", "Make;Body_Type;Year_Month;Units_Sold\nÉlan;Sedan;2021/02;12,5\n", "latin-1")
    df = read_csv(spark, path)
    assert [tuple(r) for r in df.collect()] == [("Élan", "Sedan", "2021/02", "12,5")]


def test_files_with_their_own_headers(spark):
    folder = tempfile.mkdtemp(prefix="csv files-")
    write_file(folder, "a.csv", "Make,Body_Type,Units_Sold\nA,SUV,7\nB,SUV\n", "utf-8")
    write_file(folder, "b.csv", "units_sold;region;make\n8;north;C\n", "utf-8")
    got = read_csv(spark, folder).select("Make", "Body_Type", "Units_Sold", "Region").collect()
    assert {tuple(r) for r in got} == {("A", "SUV", "7", None), ("B", "SUV", None, None), ("C", None, "8", "north")}


def test_lines_with_surplus_fields_name_their_file(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    write_file(folder, "good.csv", "Make,Units_Sold\nA,7\n", "utf-8")
    write_file(folder, "long.csv", "Make,Units_Sold\nA,1,234\n", "utf-8")
    with pytest.raises(ValueError, match="long.csv") as error:
        read_csv(spark, folder)
    assert "good.csv" not in str(error.value)


def test_missing_file_and_missing_column(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with pytest.raises(Exception):
        read_csv(spark, os.path.join(folder, "absent.csv")).collect()
    path = write_file(folder, "c.csv", "Make,Units_Sold\nA,1\n", "utf-8")
    with pytest.raises(KeyError, match="Year_Month"):
        require_columns(read_csv(spark, path), ("Make", "Year_Month"))


def test_sorted_export_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    rows = [(f"m{i % 7}", f"b{i % 3}", f"2020-{i % 12 + 1:02d}", str(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "Make string, Body_Type string, Year_Month string, Units_Sold string")
    out = os.path.join(folder, "export")
    write_csv(df.repartition(5), out, order_by=("Make", "Body_Type", "Year_Month"))
    back = read_csv(spark, out)
    got = [tuple(r) for r in back.collect()]
    assert sorted(got) == sorted(rows)
    assert [g[:3] for g in got] == sorted(g[:3] for g in got)
    with pytest.raises(Exception):
        write_csv(df, out)
