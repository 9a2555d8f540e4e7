"""Continuous and incremental upkeep equal batch cleaning, across restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from salescast.operators import clean as C
from salescast.operators import insights as I
from salescast.plans.upkeep import streaming_clean_sales
from salescast.sources.tables import MAKE_TRANSLATIONS, RAW_SALES, read_make_translations, read_raw_sales, table_path
from salescast.streaming.clean_stream import STATE_PARTITIONS, read_sink, run_clean_stream
from salescast.streaming.incremental import clean_from_ledger, load_days, merge_daily_batches, merged_days
from tests.conftest import normalise_rows


def rows(df):
    return normalise_rows([tuple(r) for r in df.collect()])


def test_stream_restarts_and_equals_batch(spark, small_dir):
    raw = read_raw_sales(spark, small_dir)
    translations = read_make_translations(spark, small_dir)
    work = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(work, "deliveries")
    cut = raw.select(F.percentile_approx(F.unix_micros("Loaded_At"), 0.5)).first()[0]
    # deliveries arrive as files in load order: the first half, then the rest
    raw.where(F.unix_micros("Loaded_At") <= cut).repartition(3).write.parquet(os.path.join(source, "part1"))
    first = run_clean_stream(spark, os.path.join(source, "part1"), translations, os.path.join(work, "job1"), 1)
    assert len(first.records()) >= 2
    early = raw.where(F.unix_micros("Loaded_At") <= cut)
    assert rows(read_sink(first, "clean_sales")) == rows(C.clean_sales(early, translations))

    # restart on a folder that gains the later deliveries
    folder = os.path.join(work, "all")
    raw.where(F.unix_micros("Loaded_At") <= cut).repartition(2).write.parquet(folder + "/a")
    job = os.path.join(work, "job2")
    run_clean_stream(spark, folder + "/a", translations, job)
    raw.where(F.unix_micros("Loaded_At") > cut).write.mode("append").parquet(folder + "/a")
    ledger = run_clean_stream(spark, folder + "/a", translations, job)
    assert len(ledger.records()) == 2
    clean = C.clean_sales(raw, translations)
    assert rows(read_sink(ledger, "clean_sales")) == rows(clean)
    assert rows(read_sink(ledger, "make_monthly_totals")) == rows(I.monthly_totals(clean, "Make"))
    assert rows(read_sink(ledger, "top_makes")) == rows(I.top_totals(clean, "Make", 10))
    # a third run without new files changes nothing
    again = run_clean_stream(spark, folder + "/a", translations, job)
    assert len(again.records()) == 2


def test_stream_tasks_do_not_follow_the_shuffle_partitions(spark, small_dir):
    work, key = tempfile.mkdtemp(prefix="stream-"), "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, 150)
    try:
        ledger = run_clean_stream(spark, table_path(small_dir, RAW_SALES), read_make_translations(spark, small_dir), work)
        assert spark.conf.get(key) == "150"
    finally:
        spark.conf.set(key, before)
    states = [name for name in os.listdir(os.path.join(work, "checkpoint", "state", "0")) if name.isdigit()]
    assert len(states) == STATE_PARTITIONS
    # what is derived from the state is planned adaptively
    assert len(read_sink(ledger, "clean_sales").inputFiles()) < 10


def test_stream_reads_replaced_tables(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="replaced-")
    raw, lookup = (pq.read_table(table_path(small_dir, name)) for name in (RAW_SALES, MAKE_TRANSLATIONS))
    for sales, names in ((raw[: len(raw) // 2], lookup), (raw, lookup), (raw, lookup[: len(lookup) // 2])):
        pq.write_table(sales, table_path(folder, RAW_SALES))
        pq.write_table(names, table_path(folder, MAKE_TRANSLATIONS))
        wanted = C.clean_sales(read_raw_sales(spark, folder), read_make_translations(spark, folder))
        assert rows(streaming_clean_sales(spark, folder)) == rows(wanted)


def test_incremental_merge_resumes_and_equals_batch(spark, small_dir):
    raw = read_raw_sales(spark, small_dir)
    translations = read_make_translations(spark, small_dir)
    state = tempfile.mkdtemp(prefix="merge-")
    days = load_days(raw)
    half = sorted(days)[len(days) // 2]
    early = raw.where(F.to_date(F.col("Loaded_At")) <= F.lit(half))
    first = merge_daily_batches(early, translations, state)
    assert rows(clean_from_ledger(first, translations)) == rows(C.clean_sales(early, translations))
    ledger = merge_daily_batches(raw, translations, state)
    assert {day: [n, checksum] for day, (n, checksum, _) in merged_days(ledger).items()} == days
    assert {by for day, (*_, by) in merged_days(ledger).items() if day <= half} == {0}
    assert rows(clean_from_ledger(ledger, translations)) == rows(C.clean_sales(raw, translations))
    # running again commits nothing new
    assert len(merge_daily_batches(raw, translations, state).records()) == len(ledger.records()) == 2


def test_rows_that_arrive_later_for_a_merged_day_are_merged(spark):
    columns = "Make string, Body_Type string, Year_Month string, Units_Sold string, Loaded_At string"
    sent = [("A", "SUV", "2020-01", "5", "2020-02-01 08:00:00"), ("C", "SUV", "2020-01", "1", None)]
    late = [("B", "SUV", "2020-01", "7", "2020-02-01 20:00:00"), ("A", "SUV", "2020-01", "9", None)]
    translations = spark.createDataFrame([], "Make string, Make_English string")
    state = tempfile.mkdtemp(prefix="merge-")
    for delivered in (sent, sent + late):
        raw = spark.createDataFrame(delivered, columns).withColumn("Loaded_At", F.col("Loaded_At").cast("timestamp"))
        ledger = merge_daily_batches(raw, translations, state)
        assert rows(clean_from_ledger(ledger, translations)) == rows(C.clean_sales(raw, translations))
    assert {day: content[0] for day, content in merged_days(ledger).items()} == {"2020-02-01": 2, "none": 2}


def test_corrected_figures_and_translations_take_effect(spark):
    columns = "Make string, Body_Type string, Year_Month string, Units_Sold string, Loaded_At string"
    state = tempfile.mkdtemp(prefix="merge-")
    old = [("B", "SUV", "2020-01", "10", "2020-02-01 08:00:00"), ("C", "SUV", "2020-01", "1", "2020-02-02 08:00:00")]
    corrected = [("B", "SUV", "2020-01", "7", "2020-02-01 08:00:00"), old[1]]
    steps = [(old, []), (corrected, []), (corrected, [("C", "A")]), (corrected, [("C", "Z"), ("B", "Y")]), (old[1:], []), ([], [])]
    for step, (delivered, names) in enumerate(steps, 1):
        raw = spark.createDataFrame(delivered, columns).withColumn("Loaded_At", F.col("Loaded_At").cast("timestamp"))
        translations = spark.createDataFrame(names, "Make string, Make_English string")
        ledger = merge_daily_batches(raw, translations, state)
        assert rows(clean_from_ledger(ledger, translations)) == rows(C.clean_sales(raw, translations))
        assert len(ledger.records()) == step
