"""Cleaning jobs over the delivered tables.

Each ``(spark, base_dir)`` function reads ``raw_sales`` and
``make_translations`` from ``base_dir`` and returns a lazy DataFrame.
``write_clean_sales`` is the job that stores the make dimension, the clean
table, its sorted CSV export and the quarantine of rejected rows.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare each job with its statement.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators import clean as C
from salescast.operators import dimension as D
from salescast.sources.csv_files import write_csv
from salescast.sources.storage import materialize, save_table, scratch_dir
from salescast.sources.tables import read_make_translations, read_raw_sales

# --------------------------------------------------------------------------
# Reference SQL (DuckDB).  CLEAN_SALES_CTE defines lookup, dim and clean.
# --------------------------------------------------------------------------

CLEAN_SALES_CTE = r"""
lookup AS (
  SELECT trim(Make, ' ') AS k, min(Make_English) AS t
  FROM make_translations WHERE Make IS NOT NULL GROUP BY 1
),
named AS (
  SELECT r.*, trim(r.Make, ' ') AS tm, coalesce(l.t, trim(r.Make, ' ')) AS nm
  FROM raw_sales r LEFT JOIN lookup l ON trim(r.Make, ' ') = l.k
),
dim AS (
  SELECT CAST(row_number() OVER (ORDER BY nm NULLS FIRST) AS BIGINT) AS MakeID, nm AS Make_Normalised
  FROM (SELECT DISTINCT nm FROM named)
),
parsed AS (
  SELECT *, trim(Body_Type, ' ') AS tb,
    CASE WHEN length(Year_Month) >= 7 AND substr(Year_Month, 5, 1) IN ('-', '/')
         THEN replace(Year_Month, '/', '-') ELSE Year_Month END AS p,
    TRY_CAST(NULLIF(regexp_extract(replace(Units_Sold, ',', ''), '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS u
  FROM named
),
staged AS (
  SELECT *,
    CASE WHEN coalesce(tm, '') = '' OR coalesce(tb, '') = '' OR Units_Sold IS NULL THEN 'incomplete'
         WHEN u IS NULL OR u <= 0 THEN 'not_positive' END AS stage
  FROM parsed
),
kept AS (
  SELECT tm, tb, p, max(u) AS u FROM staged WHERE stage IS NULL
  GROUP BY tm, tb, p HAVING p IS NOT NULL AND length(p) >= 7
),
clean AS (
  SELECT d.MakeID, coalesce(l.t, k.tm) AS Make, k.tb AS Body_Type,
    CASE WHEN regexp_full_match(substr(k.p, 1, 7), '[0-9]{4}-(0[1-9]|1[0-2])')
         THEN make_date(CAST(substr(k.p, 1, 4) AS BIGINT), CAST(substr(k.p, 6, 2) AS BIGINT), 1) END AS Year_Month,
    k.u AS Units_Sold
  FROM kept k LEFT JOIN lookup l ON k.tm = l.k LEFT JOIN dim d ON d.Make_Normalised = coalesce(l.t, k.tm)
)
"""

CLEAN_SALES_SQL = f"WITH {CLEAN_SALES_CTE} SELECT * FROM clean"

MAKE_DIMENSION_SQL = f"WITH {CLEAN_SALES_CTE} SELECT MakeID, Make_Normalised FROM dim"

TRANSLATE_MAKES_SQL = f"WITH {CLEAN_SALES_CTE} SELECT record_id, Make, nm AS Make_Normalised FROM named"

UNMATCHED_MAKES_SQL = r"""
SELECT trim(Make, ' ') AS Make, count(*) AS raw_rows
FROM raw_sales
WHERE Make IS NOT NULL AND trim(Make, ' ') <> ''
  AND trim(Make, ' ') NOT IN (SELECT trim(Make, ' ') FROM make_translations WHERE Make IS NOT NULL)
GROUP BY 1
"""

LOOKUP_KEY_CONFLICTS_SQL = r"""
SELECT trim(Make, ' ') AS Make, count(*) AS entries,
       count(DISTINCT Make_English) AS translations, min(Make_English) AS chosen
FROM make_translations WHERE Make IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

REJECTED_SALES_ROWS_SQL = f"""
WITH {CLEAN_SALES_CTE},
per_key AS (SELECT tm, tb, p, stage, count(*) AS n FROM staged GROUP BY ALL),
reasons AS (
  SELECT stage AS reason, n AS rows FROM per_key WHERE stage IS NOT NULL
  UNION ALL SELECT 'duplicate', n - 1 FROM per_key WHERE stage IS NULL
  UNION ALL SELECT 'bad_period', 1 FROM per_key WHERE stage IS NULL AND (p IS NULL OR length(p) < 7)
)
SELECT reason, CAST(sum(rows) AS BIGINT) AS rows FROM reasons GROUP BY 1 HAVING sum(rows) > 0
"""

DUPLICATE_SERIES_MONTHS_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT Make, Body_Type, Year_Month, count(*) AS rows, CAST(sum(Units_Sold) AS BIGINT) AS units
FROM clean WHERE Year_Month IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

INVALID_PERIOD_ROWS_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT Make, Body_Type, count(*) AS rows, CAST(sum(Units_Sold) AS BIGINT) AS units
FROM clean WHERE Year_Month IS NULL GROUP BY 1, 2
"""

UNUSED_DIMENSION_IDS_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT MakeID, Make_Normalised FROM dim
WHERE MakeID NOT IN (SELECT MakeID FROM clean WHERE MakeID IS NOT NULL)
"""

MAKE_BODY_MONTHLY_PANEL_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT MakeID, Make, Body_Type, Year_Month, CAST(sum(Units_Sold) AS BIGINT) AS Units_Sold, count(*) AS rows
FROM clean WHERE Year_Month IS NOT NULL GROUP BY 1, 2, 3, 4
"""


# --------------------------------------------------------------------------
# Jobs over a base directory of delivered tables.
# --------------------------------------------------------------------------


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_raw_sales(spark, base_dir), read_make_translations(spark, base_dir)


def clean_sales_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean sales of the delivered raw table (lazy): translated makes, dimension ids, parsed units and months, one row per kept dedup key."""
    raw, lookup = _inputs(spark, base_dir)
    return C.clean_sales(raw, lookup)


def make_dimension_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every normalised make name of raw sales, null and blank included, with dense ids in binary order, null first; stored."""
    return materialize(D.make_dimension(*_inputs(spark, base_dir)), spark, "make-dimension")


def translated_makes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw row with its English make name, falling back to the trimmed original."""
    raw, lookup = _inputs(spark, base_dir)
    return D.translate_makes(raw, lookup)


def unmatched_make_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed raw make names that the translation lookup does not cover, with their raw row counts."""
    raw, lookup = _inputs(spark, base_dir)
    return D.unmatched_makes(raw, lookup)


def lookup_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Translation keys held by several lookup rows, and the translation cleaning uses for each."""
    return D.lookup_key_conflicts(read_make_translations(spark, base_dir))


def rejected_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many raw rows each cleaning rule rejects, each row under its first reason.

    The rows are stored in full in a quarantine table, from which they are counted."""
    rejected = materialize(C.rejected_rows(read_raw_sales(spark, base_dir)), spark, "rejected-rows")
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def repeated_series_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated series-months that keep several clean rows, to review before modelling."""
    return C.duplicate_series_months(clean_sales_table(spark, base_dir))


def unreadable_month_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series, clean rows that kept an unreadable month (counted in reports, not modelled)."""
    return C.invalid_period_rows(clean_sales_table(spark, base_dir))


def unused_make_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Make dimension entries that no clean row uses."""
    raw, lookup = _inputs(spark, base_dir)
    dim = D.make_dimension(raw, lookup)
    return C.unused_dimension_ids(dim, C.clean_sales(raw, lookup, dim))


def make_body_monthly_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and clean-row counts per make, body type and month: the series panel."""
    return C.monthly_panel(clean_sales_table(spark, base_dir))


def write_clean_sales(
    raw: DataFrame, translations: DataFrame, out_dir: str, export: bool = True, quarantine: bool = True
) -> dict[str, str]:
    """Store the cleaning results under ``out_dir``:

    * ``make_dimension``: the make dimension (Parquet),
    * ``clean_sales``: the clean table (Parquet),
    * ``clean_sales_csv``, with ``export``: a CSV export with a header, sorted by
      Make, Body_Type, Year_Month,
    * ``rejected_rows``, with ``quarantine``: every rejected raw row with its
      reason (Parquet).

    The dimension is written first and read back, so the clean table joins
    the stored ids instead of recomputing them.  Returns the paths.
    """
    spark = raw.sparkSession
    names = ["make_dimension", "clean_sales", *["clean_sales_csv"] * export, *["rejected_rows"] * quarantine]
    paths = {name: posixpath.join(out_dir, name) for name in names}
    save_table(D.make_dimension(raw, translations), paths["make_dimension"])
    dimension = spark.read.parquet(paths["make_dimension"])
    save_table(C.clean_sales(raw, translations, dimension), paths["clean_sales"])
    if export:
        clean = spark.read.parquet(paths["clean_sales"])
        write_csv(clean, paths["clean_sales_csv"], order_by=("Make", "Body_Type", "Year_Month"))
    if quarantine:
        save_table(C.rejected_rows(raw), paths["rejected_rows"])
    return paths


def stored_clean_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean sales, stored with their make dimension and a sorted CSV export."""
    paths = write_clean_sales(*_inputs(spark, base_dir), scratch_dir(spark, "clean-sales"), quarantine=False)
    return spark.read.parquet(paths["clean_sales"]).select(*C.CLEAN_COLUMNS)


__all__ = [name for name in dir() if name.endswith("_SQL")] + [
    "clean_sales_table",
    "lookup_conflicts",
    "make_body_monthly_panel",
    "make_dimension_table",
    "rejected_row_counts",
    "repeated_series_months",
    "stored_clean_sales",
    "translated_makes",
    "unmatched_make_names",
    "unreadable_month_rows",
    "unused_make_ids",
    "write_clean_sales",
]
