"""Loading CSV files delivered as lines, against Python's csv module.

The small files below are made up for the test (dirty on purpose)."""

from __future__ import annotations

import csv

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salescast.functions.text import NULL_TOKENS
from salescast.sources import csv_lines as L
from salescast.sources.tables import read_raw_csv_lines

FILES = {
    "a.csv": ["Make,Body_Type,Year_Month,Units_Sold,Region".encode(), 'Alpha,SUV,2021-01,"1,234",North'.encode(),
              "Beta,Sedan,2021/02,,South".encode(), "Gamma,MPV".encode(), "N/A,SUV,2021-03,5,".encode()],
    "b.csv": ["make;body_type;year_month;units_sold".encode(), "Émile;SUV;2021-01;7".encode("latin-1"),
              'Zeta;"Hatch;back";2021-02; 9 '.encode("latin-1")],
    "c.csv": ["MAKE,BODY_TYPE,UNITS_SOLD".encode(), "Alpha,SUV,3".encode()],
    "d.csv": ["Region,Make,Body_Type,Units_Sold,Year_Month".encode(), "W,Alpha,SUV,3,2021-01,extra".encode()],
    "e.csv": ['"year_month",Make,Body_Type,Units_Sold'.encode(), '2021-05,"Quote ""Q""",SUV,NULL'.encode()],
}


def python_title(name):
    out, prev = [], False
    for ch in name:
        out.append(ch.lower() if prev else ch.upper())
        prev = ch.isalpha()
    return "".join(out)


def python_parse(files):
    dialects, rows = {}, []
    for name, lines in files.items():
        try:
            texts = [b.decode("utf-8") for b in lines]
            encoding = "UTF-8"
        except UnicodeDecodeError:
            texts = [b.decode("latin-1") for b in lines]
            encoding = "ISO-8859-1"
        delim = ";" if ";" in texts[0] and "," not in texts[0] else ","
        header = [python_title(h) for h in next(csv.reader([texts[0]], delimiter=delim))]
        data = [next(csv.reader([t], delimiter=delim)) if t else [""] for t in texts[1:]]
        if not all(c in header for c in L.REQUIRED_COLUMNS):
            status = "missing_column"
        elif any(len(f) > len(header) for f in data):
            status = "too_many_fields"
        else:
            status = "ok"
        dialects[name] = (encoding, delim, header, len(data), status)
        if status == "ok":
            for no, fields in enumerate(data, start=2):
                values = []
                for col in L.REQUIRED_COLUMNS:
                    i = header.index(col)
                    v = fields[i] if i < len(fields) else None
                    values.append(None if v is None or v == "" or v in NULL_TOKENS else v)
                rows.append((name, no, *values))
    return dialects, sorted(rows, key=repr)


def lines_frame(spark, files):
    rows = [(name, no, bytearray(b)) for name, ls in files.items() for no, b in enumerate(ls, start=1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line binary")


def check(lines, expected_dialects, expected_rows):
    got = {r.file_name: (r.encoding, r.delimiter, list(r.header), r.data_lines, r.status)
           for r in L.file_dialects(lines).collect()}
    assert got == expected_dialects
    assert sorted((tuple(r) for r in L.load_csv_lines(lines).collect()), key=repr) == expected_rows


def test_built_files(spark):
    dialects, rows = python_parse(FILES)
    assert dialects["c.csv"][4] == "missing_column" and dialects["d.csv"][4] == "too_many_fields"
    check(lines_frame(spark, FILES), dialects, rows)


def test_delivered_lines(spark, small_dir):
    lines = read_raw_csv_lines(spark, small_dir)
    files = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        files.setdefault(r.file_name, []).append(bytes(r.line))
    dialects, rows = python_parse(files)
    check(lines, dialects, rows)


@pytest.mark.parametrize("name", ["a.csv", "e.csv"])
def test_quoted_values(spark, name):
    _, rows = python_parse({name: FILES[name]})
    got = sorted((tuple(r) for r in L.load_csv_lines(lines_frame(spark, {name: FILES[name]})).collect()), key=repr)
    assert got == rows


def test_clean_sales_from_csv_equals_sql_on_parsed_rows(spark, small_dir):
    import os

    import duckdb
    import pandas as pd

    from salescast.plans.cleaning import CLEAN_SALES_SQL
    from salescast.plans.loading import clean_sales_from_csv
    from tests.conftest import normalise_rows

    lines = read_raw_csv_lines(spark, small_dir)
    files = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        files.setdefault(r.file_name, []).append(bytes(r.line))
    _, rows = python_parse(files)
    parsed = pd.DataFrame(rows, columns=["file_name", "line_no", *L.REQUIRED_COLUMNS])
    con = duckdb.connect()
    con.register("raw_sales", parsed)
    con.execute(
        f"CREATE VIEW make_translations AS SELECT * FROM read_parquet('{os.path.join(small_dir, 'make_translations.parquet')}')"
    )
    expected = con.sql(CLEAN_SALES_SQL).fetchall()
    got = [tuple(r) for r in clean_sales_from_csv(spark, small_dir).collect()]
    assert normalise_rows(got) == normalise_rows(expected)


FIELD = st.sampled_from(["", "A", "a b", " x ", "1,234", "q\"uote", "\"", "semi;colon", "both,;\"", "NA", "Émile", "汽车"])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(FIELD, min_size=4, max_size=4), min_size=1, max_size=25), st.sampled_from([",", ";"]))
def test_random_quoted_fields_parse_like_csv_module(spark, rows, delimiter):
    import io

    header = ["Make", "Body_Type", "Year_Month", "Units_Sold"]
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=delimiter, lineterminator="\n")
    writer.writerow(header)
    writer.writerows(rows)
    lines = [line.encode("utf-8") for line in buffer.getvalue().split("\n")[:-1]]
    files = {"random.csv": lines}
    dialects, expected = python_parse(files)
    check(lines_frame(spark, files), dialects, expected)
