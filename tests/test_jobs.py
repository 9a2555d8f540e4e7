"""Jobs that write: cleaning outputs, CSV load, and the end-to-end forecast
job with its resume."""

from __future__ import annotations

import os
import tempfile

from salescast.operators import clean as C
from salescast.plans import cleaning
from salescast.plans.forecast_job import run_forecast_job
from salescast.plans.loading import write_csv_load
from salescast.sources.tables import read_make_translations, read_raw_csv_lines, read_raw_sales


def test_write_clean_sales(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="clean-"), "out")
    raw = read_raw_sales(spark, small_dir)
    paths = cleaning.write_clean_sales(raw, read_make_translations(spark, small_dir), out)
    clean = spark.read.parquet(paths["clean_sales"])
    assert clean.count() == cleaning.clean_sales_table(spark, small_dir).count()
    exported = spark.read.option("header", True).csv(paths["clean_sales_csv"]).collect()
    keys = [(r.Make, r.Body_Type, r.Year_Month or "") for r in exported]
    assert len(exported) == clean.count()
    assert keys == sorted(keys, key=lambda k: (k[0], k[1], k[2]))
    quarantine = spark.read.parquet(paths["rejected_rows"])
    by_reason = {r.reason: r["count"] for r in quarantine.groupBy("reason").count().collect()}
    assert by_reason == {r.reason: r.rows for r in C.rejection_counts(raw).collect()}
    # every raw row is either quarantined or the kept row of its key
    assert quarantine.count() + clean.count() == raw.count()


def test_csv_load_job(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="load-"), "out")
    paths = write_csv_load(read_raw_csv_lines(spark, small_dir), out)
    report = spark.read.parquet(paths["file_dialects"])
    loaded = spark.read.parquet(paths["raw_sales"])
    ok_lines = report.where("status = 'ok'").groupBy().sum("data_lines").first()[0]
    assert loaded.count() == ok_lines


def test_forecast_job_runs_and_resumes(spark, mid_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="job-"), "out")
    lines = read_raw_csv_lines(spark, mid_dir)
    translations = read_make_translations(spark, mid_dir)
    scores = run_forecast_job(spark, lines, translations, out, chunks=3)
    first = sorted(tuple(r) for r in scores.collect())
    assert first and all(0 <= r[2] <= r[3] + 1e-9 for r in first)
    attempts = sorted(
        os.path.join(d, a) for d in sorted(os.listdir(os.path.join(out, "fit"))) for a in os.listdir(os.path.join(out, "fit", d))
    )
    again = sorted(tuple(r) for r in run_forecast_job(spark, lines, translations, out, chunks=3).collect())
    assert again == first
    attempts_after = sorted(
        os.path.join(d, a) for d in sorted(os.listdir(os.path.join(out, "fit"))) for a in os.listdir(os.path.join(out, "fit", d))
    )
    assert attempts_after == attempts
    for stage in ("load", "clean", "features", "series_summary", "forecasts", "reports"):
        assert len(os.listdir(os.path.join(out, stage))) == 1


def test_forecast_job_from_csv_files(spark, mid_dir):
    from salescast.plans.forecast_job import run_forecast_job_from_files
    from salescast.plans.modelling import forecast_scores
    from salescast.sources.csv_files import write_csv

    folder = tempfile.mkdtemp(prefix="files-")
    raw_csv = os.path.join(folder, "raw_sales_csv")
    lookup_csv = os.path.join(folder, "translations_csv")
    # CSV deliveries written from the tables, headers in lower case
    raw = read_raw_sales(spark, mid_dir).select("Make", "Body_Type", "Year_Month", "Units_Sold")
    write_csv(raw.toDF("make", "body_type", "year_month", "units_sold"), raw_csv)
    write_csv(read_make_translations(spark, mid_dir), lookup_csv)
    scores = run_forecast_job_from_files(spark, raw_csv, lookup_csv, os.path.join(folder, "out"), chunks=2)
    got = {(r.Make, r.Body_Type): (r.N, round(r.MAE, 6)) for r in scores.collect()}
    expected = {(r.Make, r.Body_Type): (r.N, round(r.MAE, 6)) for r in forecast_scores(spark, mid_dir).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == expected[k][0] for k in got)
