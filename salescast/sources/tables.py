"""Readers for the delivered tables.

The delivered tables live as Parquet under one base directory, one
``<name>.parquet`` per table.  Readers only declare the scan; Catalyst prunes
columns and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_SALES = "raw_sales"
RAW_CSV_LINES = "raw_csv_lines"
MAKE_TRANSLATIONS = "make_translations"

# The four raw columns cleaning works on; other raw columns ride along.
RAW_VALUE_COLUMNS = ("Make", "Body_Type", "Year_Month", "Units_Sold")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one delivered table; a missing table fails with its path named."""
    return spark.read.parquet(table_path(base_dir, name))


def read_raw_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RAW_SALES)


def read_make_translations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, MAKE_TRANSLATIONS)


def read_raw_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RAW_CSV_LINES)
