"""CSV files in and out.

``read_csv`` reads comma- or semicolon-separated text with a header, in UTF-8
or, when the bytes are not valid UTF-8, ISO-8859-1.  The encoding is probed once
per call, delimiter and columns for each header.  ``write_csv`` writes a new folder of CSV parts
with a header, optionally globally sorted.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salescast.functions.text import NULL_TOKENS


def python_title(name: str) -> str:
    """Title-case a header name: a letter at the start or after a non-letter
    is upper case, other letters lower (``year_month`` -> ``Year_Month``)."""
    out = []
    prev_letter = False
    for ch in name:
        out.append(ch.lower() if prev_letter else ch.upper())
        prev_letter = ch.isalpha()
    return "".join(out)


def require_columns(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Fail early, naming the absent columns, when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"input lacks required column(s): {', '.join(missing)}")
    return df


def detect_encoding(spark: SparkSession, path: str) -> str:
    """'UTF-8' unless some line is not valid UTF-8, then 'ISO-8859-1'.

    ``spark.read.text`` keeps each line's bytes as they are; the probe is a
    distributed filter on their validity that stops at the first hit.
    """
    lines = spark.read.text(path)
    bad = lines.where(~F.is_valid_utf8(F.col("value"))).limit(1).count()
    return "ISO-8859-1" if bad else "UTF-8"


def headers(spark: SparkSession, path: str, encoding: str) -> dict[str, list[str]]:
    """The header lines found under ``path``, each with the files that start with it.

    One row for each file is collected, as many as a listing of the folder holds."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("at"),
        F.decode(F.col("value").cast("binary"), encoding).alias("line"),
    )
    found: dict[str, list[str]] = {}
    for row in lines.groupBy("file").agg(F.min_by("line", "at").alias("line")).orderBy("file").collect():
        found.setdefault(row.line.removeprefix("\ufeff").rstrip("\r"), []).append(unquote(row.file))
    return found


def header_delimiter(header: str) -> str:
    """';' when the header has a ';' and no ',' outside quotes, else ','."""
    unquoted = "".join(part for i, part in enumerate(header.split('"')) if i % 2 == 0)
    return ";" if ";" in header and "," not in unquoted else ","


def read_csv(spark: SparkSession, path: str, null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Read CSV text with a header into a DataFrame with title-cased columns.

    Every column is read as text (types are decided by the cleaning rules, not by
    inference).  Files may differ in delimiter, columns and their order: each is
    read by its own header, and columns that it lacks are null.  Short lines end
    in nulls; lines with more fields than the header fail, naming their files.
    Empty fields and ``null_tokens`` give null.  A missing path fails with Spark's
    path-not-found error.
    """
    encoding = detect_encoding(spark, path)
    tables, long = [], []
    for header, files in headers(spark, path, encoding).items():
        delimiter = header_delimiter(header)
        names = [python_title(name) for name in next(csv.reader([header], delimiter=delimiter))]
        schema = StructType([StructField(name, StringType()) for name in [*names, "_surplus"]])
        rows = (
            spark.read.schema(schema)
            .option("header", True)
            .option("sep", delimiter)
            .option("encoding", encoding)
            .option("quote", '"')
            .option("escape", '"')
            .csv(files)
        )
        over = rows.where(F.col("_surplus").isNotNull()).select(F.col("_metadata.file_path").alias("file")).distinct()
        long += [unquote(row.file) for row in over.collect()]
        columns = [F.col(f"`{name}`") for name in names]
        tables.append(rows.select(*(F.when(~c.isin(*null_tokens), c).alias(n) for c, n in zip(columns, names))))
    if long:
        raise ValueError(f"lines with more fields than the header in {', '.join(sorted(long))}")
    if not tables:
        raise ValueError(f"no header in {path}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def write_csv(df: DataFrame, path: str, order_by: tuple[str, ...] = ()) -> None:
    """Write CSV parts to the new folder ``path`` (header, double-quote
    escaping, whitespace kept); an existing path is an error.  With ``order_by`` the parts are globally sorted: part
    files in name order hold ascending ranges."""
    out = df.orderBy(*order_by) if order_by else df
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
