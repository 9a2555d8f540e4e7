"""Saved stages of a job: every run replaces the one before, and readers get the types back.

A stage is a folder with a ledger.  A run writes its rows to a folder of their own
and then commits them in one step, so readers see the earlier result or the new one,
never a mixture, and a run that stops half-way changes nothing.  Earlier results
stay on disk until someone removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salescast.sources.csv_files import write_csv
from salescast.sources.storage import save_table
from salescast.streaming.versioned import Ledger


def replace_stage(df: DataFrame, path: str, order_by: tuple[str, ...] = (), as_csv: bool = False) -> None:
    """Make ``df`` the stage at ``path``, in place of what an earlier run saved there.

    Rows are stored as Parquet or, ``as_csv``, as CSV parts with a header; both may
    be sorted over all parts."""
    ledger = Ledger(df.sparkSession, path)
    latest = ledger.latest()
    sequence = latest["sequence"] + 1 if latest else 0
    data = ledger.new_data_path("csv" if as_csv else "parquet", sequence)
    if as_csv:
        # text of every type as a cast gives it, for the same cast to read it back
        write_csv(df.select(*(F.col(f"`{c}`").cast("string").alias(c) for c in df.columns)), data, order_by)
    else:
        save_table(df.orderBy(*order_by) if order_by else df, data)
    ledger.commit(sequence, {"data": data, "csv": as_csv, "schema": df.schema.jsonValue()})


def load_stage(spark: SparkSession, path: str) -> DataFrame:
    """The rows last saved at ``path``, with the columns and types they had."""
    latest = Ledger(spark, path).latest()
    if latest is None:
        raise FileNotFoundError(f"no stage was saved at {path}")
    if not latest["csv"]:
        return spark.read.parquet(latest["data"])
    schema = StructType.fromJson(latest["schema"])
    # a missing value is written as an empty field, an empty text in quotes
    rows = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("nullValue", "\0")
        .option("emptyValue", "")
        .csv(latest["data"])
    )
    return rows.select(*(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema))
