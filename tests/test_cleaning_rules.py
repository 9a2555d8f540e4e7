"""Cleaning rules on raw rows built here; every row is made up for the test."""

from __future__ import annotations

import datetime as dt

from salescast.operators import clean as C
from salescast.operators import dimension as D
from salescast.operators import series as S

RAW_SCHEMA = "record_id long, Make string, Body_Type string, Year_Month string, Units_Sold string"


def raw(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], RAW_SCHEMA)


def lookup(spark, rows):
    return spark.createDataFrame(rows, "Make string, Make_English string")


def test_dedup_keeps_most_units_per_period_spelling(spark):
    df = raw(
        spark,
        [
            ("A", "SUV", "2021-03", "10"),
            ("A", "SUV", "2021/03", "30"),  # same canonical period: collapses
            ("A", "SUV", "2021-03-15", "20"),  # another spelling of the month: stays
            (" A ", "SUV", "2021-03", "25"),  # trimmed make joins the first key
            ("A", "SUV ", "2021-04", "1,000"),
        ],
    )
    out = C.clean_sales(df, lookup(spark, [("A", "Alpha")])).collect()
    got = sorted((r.Make, r.Body_Type, r.Year_Month, r.Units_Sold) for r in out)
    assert got == [
        ("Alpha", "SUV", dt.date(2021, 3, 1), 20),
        ("Alpha", "SUV", dt.date(2021, 3, 1), 30),
        ("Alpha", "SUV", dt.date(2021, 4, 1), 1000),
    ]


def test_rejection_reasons_and_null_months(spark):
    df = raw(
        spark,
        [
            (None, "SUV", "2021-03", "5"),  # incomplete
            ("  ", "SUV", "2021-03", "5"),  # incomplete
            ("B", "", "2021-03", "5"),  # incomplete
            ("B", "SUV", "2021-03", None),  # incomplete
            ("B", "SUV", "2021-03", "0"),  # not positive
            ("B", "SUV", "2021-03", "-3"),  # not positive
            ("B", "SUV", "2021-03", "abc"),  # not positive
            ("B", "SUV", "2021-03", "7"),  # kept
            ("B", "SUV", "2021-03", "7"),  # duplicate
            ("B", "SUV", "202103", "7"),  # bad period
            ("B", "SUV", None, "7"),  # bad period
            ("B", "SUV", "2021-13", "9"),  # kept with a null month
        ],
    )
    counts = {r.reason: r.rows for r in C.rejection_counts(df).collect()}
    assert counts == {"incomplete": 4, "not_positive": 3, "duplicate": 1, "bad_period": 2}
    quarantined = C.rejected_rows(df).groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in quarantined} == counts
    clean = C.clean_sales(df, lookup(spark, [])).collect()
    assert sorted((r.Year_Month is None, r.Units_Sold) for r in clean) == [(False, 7), (True, 9)]


def test_dimension_numbers_all_names_null_first_binary_order(spark):
    df = raw(
        spark,
        [
            (None, "SUV", "2021-03", "5"),
            ("   ", "SUV", "2021-03", "5"),
            ("smart", "SUV", "2021-03", "5"),
            ("Zotye", "SUV", "2021-03", "5"),
            ("测试", "SUV", "2021-03", "x"),  # rejected later, still numbered
            ("Ébène", "SUV", "2021-03", "5"),
        ],
    )
    translations = lookup(spark, [("测试", "Ceshi"), ("测试", "Alpha"), (" Zotye", None)])
    dim = [(r.MakeID, r.Make_Normalised) for r in D.make_dimension(df, translations).orderBy("MakeID").collect()]
    assert dim == [(1, None), (2, ""), (3, "Alpha"), (4, "Zotye"), (5, "smart"), (6, "Ébène")]
    unused = {r.Make_Normalised for r in C.unused_dimension_ids(
        D.make_dimension(df, translations), C.clean_sales(df, translations)).collect()}
    assert unused == {None, "", "Alpha"}


def test_dense_ids_across_many_partitions(spark):
    names = spark.createDataFrame([(f"n{i:04d}",) for i in range(500)] + [(None,)], "Name string")
    ids = D.dense_ids(names.repartition(7), "Name", "Id").orderBy("Id").collect()
    assert [r.Id for r in ids] == list(range(1, 502))
    assert ids[0].Name is None and [r.Name for r in ids[1:]] == sorted(f"n{i:04d}" for i in range(500))


def test_split_sizes(spark):
    rows = [("A", "SUV", f"{2000 + m // 12}-{m % 12 + 1:02d}", "5") for m in range(16)]
    rows += [("B", "SUV", f"{2000 + m // 12}-{m % 12 + 1:02d}", "5") for m in range(80)]
    rows += [("B", "SUV", "2000-01-15", "9")]  # a second row in B's first month: same split
    rows += [("C", "SUV", f"{2000 + m // 12}-{m % 12 + 1:02d}", "5") for m in range(15)]
    split = S.chronological_split(C.clean_sales(raw(spark, rows), lookup(spark, [])))
    counts = {(r.Make, r.Split): r["count"] for r in split.groupBy("Make", "Split").count().collect()}
    assert counts == {
        ("A", "Train"): 12, ("A", "Validation"): 2, ("A", "Test"): 2,
        ("B", "Train"): 65, ("B", "Validation"): 8, ("B", "Test"): 8,
    }


def test_dense_ids_do_not_depend_on_the_plan(spark):
    names = [None, "", "a", "É", "汽车", *(f"{chr(97 + i % 26)}{i:05d}" for i in range(50_000))]
    table = spark.createDataFrame([(n,) for n in names], "Name string").repartition(7)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {r.Name: r.Id for r in D.dense_ids(table, "Name", "Id").collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    ordered = sorted(names, key=lambda n: (n is not None, (n or "").encode()))
    assert got == {n: i for i, n in enumerate(ordered, 1)}


def test_exact_duplicates_both_paths(spark):
    from salescast.operators.profile import exact_duplicates

    rows = [(1, "A", None), (1, "A", None), (2, "B", "x"), (2, "B", "x"), (2, "B", "x"), (3, "C", "y"), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "id long, make string, note string")
    expected = [(1, "A", None, 2), (2, "B", "x", 3), (None, None, None, 2)]
    for limit in (10, 1):  # broadcast path, and the full-content path when repeats exceed the bound
        got = sorted((tuple(r) for r in exact_duplicates(df, max_repeated=limit).collect()), key=repr)
        assert got == sorted(expected, key=repr)
