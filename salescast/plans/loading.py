"""Loading delivered CSV files (as a table of raw lines) into raw sales rows.

``load_raw_csv_files`` stores the rows of the ``raw_csv_lines`` table and
``csv_file_dialects`` describes its files; ``clean_sales_from_csv`` applies the
cleaning rules to the loaded rows, and ``clean_csv_folder`` does both for a folder
of CSV files, again and again into the same place.  ``write_csv_load`` is the job that stores the parsed
rows, a verified copy and the per-file report, and names rejected files.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators import clean as C
from salescast.plans.cleaning import write_clean_sales
from salescast.sources import csv_lines as L
from salescast.sources.csv_files import write_csv
from salescast.sources.stages import replace_stage
from salescast.sources.storage import materialize, save_table, scratch_dir, table_fingerprint
from salescast.sources.tables import read_make_translations, read_raw_csv_lines

log = logging.getLogger(__name__)


def load_raw_csv_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the accepted delivered CSV files, values as text, stored with a
    verified copy; rejected files are named in the log."""
    paths = write_csv_load(read_raw_csv_lines(spark, base_dir), scratch_dir(spark, "csv-load"))
    return spark.read.parquet(paths["raw_sales"])


def csv_file_dialects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered CSV file: encoding, delimiter, header, data lines, status."""
    return L.file_dialects(read_raw_csv_lines(spark, base_dir))


def clean_sales_from_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean sales of the loaded CSV rows, stored with their make dimension.

    The rows are parsed once and stored, so every cleaning step reads them
    instead of parsing again."""
    raw = materialize(L.load_csv_lines(read_raw_csv_lines(spark, base_dir)), spark, "csv-rows")
    folder, lookup = scratch_dir(spark, "csv-clean-sales"), read_make_translations(spark, base_dir)
    paths = write_clean_sales(raw, lookup, folder, export=False, quarantine=False)
    return spark.read.parquet(paths["clean_sales"]).select(*C.CLEAN_COLUMNS)


def clean_csv_folder(spark: SparkSession, folder: str, translations: DataFrame, out: str) -> None:
    """Clean all CSV files in ``folder`` and save the result as the CSV stage ``out``.

    A later run replaces what this one saved; ``load_stage`` reads it back with its
    month as a date.  Rejected files are named in the log."""
    loaded = write_csv_load(L.folder_lines(spark, folder), scratch_dir(spark, "csv-load"))
    raw = spark.read.parquet(loaded["raw_sales"])
    paths = write_clean_sales(raw, translations, scratch_dir(spark, "csv-clean-sales"), export=False, quarantine=False)
    clean = spark.read.parquet(paths["clean_sales"]).select(*C.CLEAN_COLUMNS)
    replace_stage(clean, out, order_by=("Make", "Body_Type", "Year_Month"), as_csv=True)


def write_csv_load(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Load CSV files from their lines and store under ``out_dir``:

    * ``file_dialects``: the per-file report (encoding, delimiter, header,
      data lines, status);
    * ``raw_sales``: parsed rows of accepted files (Parquet);
    * ``raw_sales_copy``: a CSV copy, read back and verified against the
      Parquet rows by count and content checksum.

    Rejected files are logged by name (and listed in the report).  Fails
    clearly when no file can be loaded.
    """
    spark = lines.sparkSession
    paths = {n: posixpath.join(out_dir, n) for n in ("file_dialects", "raw_sales", "raw_sales_copy")}
    save_table(L.file_dialects(lines), paths["file_dialects"])
    dialects = spark.read.parquet(paths["file_dialects"])
    rejected = L.rejected_files(dialects)
    for row in rejected.orderBy("file_name").toLocalIterator():
        log.warning("rejected CSV file %s: %s", row.file_name, row.status)
    if dialects.where(F.col("status") == "ok").limit(1).count() == 0:
        raise ValueError("no raw CSV file can be loaded: every file lacks a column or has over-long lines")
    save_table(L.load_csv_lines(lines), paths["raw_sales"])
    parsed = spark.read.parquet(paths["raw_sales"])
    write_verified_copy(parsed, paths["raw_sales_copy"])
    return paths


def write_verified_copy(stored: DataFrame, path: str) -> None:
    """Write a stored table as CSV and check that it reads back the same, by
    count and content checksum."""
    write_csv(stored, path)
    copy = (
        stored.sparkSession.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(stored.schema)
        .csv(path)
    )
    if table_fingerprint(copy) != table_fingerprint(stored):
        raise ValueError(f"the CSV copy at {path} does not match the stored rows")
