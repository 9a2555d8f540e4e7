"""Continuous and incremental upkeep of clean sales over the delivered tables.

Each function runs its job to completion and returns the resulting table; the
results equal the batch cleaning and reports over the whole raw table.  A job
keeps its state under the session's shared checkpoint folder, in a folder of its
own for each input, so a later run continues from there and the three streamed
tables share one stream.  A stream knows its files by path and translates only
when rows arrive, so it starts afresh when the single file it reads is replaced or
the translations change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.plans.cleaning import CLEAN_SALES_SQL
from salescast.plans.reporting import MAKE_MONTHLY_TOTALS_SQL, TOP_MAKES_REPORT_SQL
from salescast.sources.storage import file_version, job_dir, table_fingerprint
from salescast.sources.tables import RAW_SALES, read_make_translations, read_raw_sales, table_path
from salescast.streaming.clean_stream import read_sink, run_clean_stream
from salescast.streaming.incremental import clean_from_ledger, merge_daily_batches

# The continuous and incremental results must equal the batch ones.
STREAMING_CLEAN_SALES_SQL = CLEAN_SALES_SQL
STREAMING_MAKE_MONTHLY_TOTALS_SQL = MAKE_MONTHLY_TOTALS_SQL
STREAMING_TOP_MAKES_SQL = TOP_MAKES_REPORT_SQL
INCREMENTAL_CLEAN_MERGE_SQL = CLEAN_SALES_SQL


def _stream(spark: SparkSession, base_dir: str):
    raw_path = table_path(base_dir, RAW_SALES)
    translations = read_make_translations(spark, base_dir)
    versions = file_version(spark, raw_path), str(table_fingerprint(translations))
    return run_clean_stream(spark, raw_path, translations, job_dir(spark, "clean-stream", base_dir, *versions))


def streaming_clean_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean sales kept by the stream over the raw deliveries."""
    return read_sink(_stream(spark, base_dir), "clean_sales")


def streaming_make_monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Make-month totals kept by the stream."""
    return read_sink(_stream(spark, base_dir), "make_monthly_totals")


def streaming_top_makes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best-selling makes kept by the stream."""
    return read_sink(_stream(spark, base_dir), "top_makes")


def incremental_clean_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean sales kept by merging load days into stored state."""
    translations = read_make_translations(spark, base_dir)
    ledger = merge_daily_batches(
        read_raw_sales(spark, base_dir),
        translations,
        job_dir(spark, "clean-merge", base_dir),
    )
    return clean_from_ledger(ledger, translations)
