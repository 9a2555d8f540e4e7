"""Raw sales CSV files delivered as a table of lines.

Each row of the input is one line of one uploaded file: ``file_name``,
``line_no`` (1-based; line 1 is the header) and ``line`` (the raw bytes).
Per file:

* encoding: UTF-8 when every line decodes as UTF-8, else ISO-8859-1;
* delimiter: ';' when the header has a ';' and no ',', else ',';
* header: fields split with double-quote quoting, each title-cased
  (``UNITS_SOLD`` -> ``Units_Sold``);
* status: ``missing_column`` when the header lacks Make, Body_Type,
  Year_Month or Units_Sold; else ``too_many_fields`` when a data line has
  more fields than the header; else ``ok``.

Accepted files yield one row per data line with the four sales columns as
text (untrimmed; empty fields and the usual missing-value tokens give null;
a short line gets nulls; extra columns are dropped).

Everything is JVM-side.  Per-file facts are aggregates over lines (partially
aggregated, so one enormous file costs no more than many small ones) joined
back by file name; adaptive execution broadcasts the per-file table when it
is small and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions import csv_fields, csv_unquote, null_if_token, title_case
from salescast.sources.storage import materialize

REQUIRED_COLUMNS = ("Make", "Body_Type", "Year_Month", "Units_Sold")


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files in ``folder`` as ``file_name``, ``line_no`` and ``line``.

    Lines end in LF or CRLF; their other bytes are unchanged.  They are stored once,
    so that every later step reads the same table.  A large file is read in
    blocks by several tasks: ``line_no`` is 1 for its header and tells the other
    lines apart, without counting them."""
    at = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    value = F.col("value").cast("binary")
    line = F.when(F.endswith(value, F.lit(b"\r")), F.substr(value, F.lit(1), F.octet_length(value) - 1)).otherwise(value)
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("file_name"), at.alias("at"), line.alias("line")
    )
    lines = materialize(lines, spark, "csv-lines")
    first = lines.groupBy("file_name").agg(F.min("at").alias("first"))
    number = F.when(F.col("at") == F.col("first"), 1).otherwise(F.col("at.col2") + 2)
    return lines.join(first, "file_name").select("file_name", number.alias("line_no"), "line")


def _decode(line: Column, utf8: Column) -> Column:
    return F.when(utf8, F.decode(line, "UTF-8")).otherwise(F.decode(line, "ISO-8859-1"))


def _split(text: Column, delimiter: Column) -> Column:
    return F.when(delimiter == ";", csv_fields(text, ";")).otherwise(csv_fields(text, ","))


def file_facts(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name``, ``encoding``, ``delimiter``,
    ``header`` (title-cased names), ``data_lines`` and the 1-based position of
    each required column in the header (0 when absent)."""
    per_file = lines.groupBy("file_name").agg(
        F.bool_and(F.is_valid_utf8("line")).alias("_utf8"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("_header_bytes"),
        F.count_if(F.col("line_no") != 1).alias("data_lines"),
    )
    header_text = _decode(F.col("_header_bytes"), F.col("_utf8"))
    delimiter = F.when(header_text.contains(";") & ~header_text.contains(","), F.lit(";")).otherwise(F.lit(","))
    facts = (
        per_file.withColumn("encoding", F.when(F.col("_utf8"), F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1")))
        .withColumn("delimiter", delimiter)
        .withColumn(
            "header",
            F.when(
                F.col("_header_bytes").isNotNull(),
                F.transform(_split(header_text, F.col("delimiter")), lambda f: title_case(csv_unquote(f))),
            ),
        )
    )
    for name in REQUIRED_COLUMNS:
        facts = facts.withColumn(f"_pos_{name}", F.coalesce(F.array_position("header", name), F.lit(0)))
    return facts.drop("_header_bytes")


def parsed_lines(lines: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Every data line decoded and split by its file's dialect, with the
    file's facts attached and ``_n_fields``, the line's field count."""
    facts = facts if facts is not None else file_facts(lines)
    data = lines.where(F.col("line_no") != 1).join(facts, "file_name")
    text = _decode(F.col("line"), F.col("_utf8"))
    return data.withColumn("_fields", _split(text, F.col("delimiter"))).withColumn(
        "_n_fields", F.size("_fields")
    )


def _status(facts: DataFrame, parsed: DataFrame) -> DataFrame:
    """File facts with ``status`` from the header and the widest data line."""
    widest = parsed.groupBy("file_name").agg(F.max("_n_fields").alias("_widest"))
    has_all = F.lit(True)
    for name in REQUIRED_COLUMNS:
        has_all = has_all & (F.col(f"_pos_{name}") > 0)
    status = (
        F.when(F.col("header").isNull() | ~has_all, F.lit("missing_column"))
        .when(F.coalesce(F.col("_widest"), F.lit(0)) > F.size("header"), F.lit("too_many_fields"))
        .otherwise(F.lit("ok"))
    )
    return facts.join(widest, "file_name", "left").withColumn("status", status)


def file_dialects(lines: DataFrame) -> DataFrame:
    """Per file: ``file_name, encoding, delimiter, header, data_lines, status``."""
    facts = file_facts(lines)
    return _status(facts, parsed_lines(lines, facts)).select(
        "file_name", "encoding", "delimiter", "header", "data_lines", "status"
    )


def load_csv_lines(lines: DataFrame) -> DataFrame:
    """Rows of accepted files: ``file_name, line_no, Make, Body_Type,
    Year_Month, Units_Sold`` as text."""
    facts = file_facts(lines)
    parsed = parsed_lines(lines, facts)
    accepted = _status(facts, parsed).where(F.col("status") == "ok").select("file_name")
    values = [_field(name).alias(name) for name in REQUIRED_COLUMNS]
    return parsed.join(accepted, "file_name", "left_semi").select("file_name", "line_no", *values)


def _field(name: str) -> Column:
    """The line's value of column ``name`` (null when the header lacks it or
    the line is short), unquoted, with missing-value tokens as null."""
    pos = F.col(f"_pos_{name}").cast("int")
    return F.when(pos > 0, null_if_token(csv_unquote(F.try_element_at("_fields", pos))))


def rejected_files(dialects: DataFrame) -> DataFrame:
    """Files that cannot be loaded, with the reason."""
    return dialects.where(F.col("status") != "ok").select("file_name", "status")
