"""Series preparation jobs: eligibility, summaries, splits and features.

Each ``(spark, base_dir)`` function returns a lazy DataFrame over the clean
sales of the delivered tables.  ``write_feature_table`` and
``write_series_summary`` store results.  ``*_SQL`` constants state the same
results in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from salescast.operators import clean as C
from salescast.operators import features as FE
from salescast.operators import series as S
from salescast.plans.cleaning import CLEAN_SALES_CTE, clean_sales_table
from salescast.sources.csv_files import write_csv
from salescast.sources.storage import materialize, save_table, scratch_dir

SPLIT_COLUMNS = ("MakeID", "Make", "Body_Type", "Year_Month", "Units_Sold", "Split")
FEATURE_COLUMNS = (*C.CLEAN_COLUMNS, *FE.TIME_FEATURES)

SERIES_CTE = f"""{CLEAN_SALES_CTE},
dated AS (SELECT * FROM clean WHERE Year_Month IS NOT NULL),
months AS (SELECT Make, Body_Type, count(DISTINCT Year_Month) AS n FROM dated GROUP BY 1, 2),
ranked AS (
  SELECT d.*, m.n,
         dense_rank() OVER (PARTITION BY d.Make, d.Body_Type ORDER BY d.Year_Month) AS r,
         min(d.Year_Month) OVER (PARTITION BY d.Make, d.Body_Type) AS origin
  FROM dated d JOIN months m ON d.Make = m.Make AND d.Body_Type = m.Body_Type
  WHERE m.n >= 16
),
split AS (
  SELECT *, CASE WHEN r <= (8 * n) // 10 THEN 'Train'
                 WHEN r <= (9 * n) // 10 THEN 'Validation' ELSE 'Test' END AS Split,
         year(Year_Month) AS Year, month(Year_Month) AS Month,
         12 * (year(Year_Month) - year(origin)) + (month(Year_Month) - month(origin)) AS Month_Since_Start
  FROM ranked
)
"""

ELIGIBLE_SERIES_SQL = f"WITH {SERIES_CTE} SELECT MakeID, Make, Body_Type, Year_Month, Units_Sold FROM split"

CHRONOLOGICAL_SPLIT_SQL = f"WITH {SERIES_CTE} SELECT MakeID, Make, Body_Type, Year_Month, Units_Sold, Split FROM split"

TIME_FEATURES_PER_SERIES_SQL = f"""
WITH {SERIES_CTE}
SELECT MakeID, Make, Body_Type, Year_Month, Units_Sold, Year, Month, Month_Since_Start FROM split
"""

FEATURE_VECTORS_SQL = f"""
WITH {SERIES_CTE}
SELECT Make, Body_Type, Year_Month, Units_Sold, Split,
       [1.0::DOUBLE, 1.0::DOUBLE, Year::DOUBLE, Month::DOUBLE, Month_Since_Start::DOUBLE] AS features
FROM split
"""

SERIES_SUMMARY_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT Make, Body_Type, count(DISTINCT Year_Month) AS Months, count(*) AS Rows
FROM clean GROUP BY 1, 2 HAVING count(DISTINCT Year_Month) >= 16
ORDER BY Months DESC, Rows DESC, Make, Body_Type
"""

SERIES_SUMMARY_TOP20_SQL = f"SELECT * FROM ({SERIES_SUMMARY_SQL}) ORDER BY Months DESC, Rows DESC, Make, Body_Type LIMIT 20"

SERIES_ORIGIN_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT Make, Body_Type, min(Year_Month) AS first_month FROM clean WHERE Year_Month IS NOT NULL GROUP BY 1, 2
"""

SERIES_GAP_REPORT_SQL = f"""
WITH {CLEAN_SALES_CTE},
g AS (
  SELECT Make, Body_Type, min(Year_Month) AS first_month, max(Year_Month) AS last_month,
         count(DISTINCT Year_Month) AS months
  FROM clean WHERE Year_Month IS NOT NULL GROUP BY 1, 2
)
SELECT *, 12 * (year(last_month) - year(first_month)) + month(last_month) - month(first_month) + 1 AS span_months,
       12 * (year(last_month) - year(first_month)) + month(last_month) - month(first_month) + 1 - months AS missing_months
FROM g
"""

FEATURE_TABLE_SQL = f"""
WITH {CLEAN_SALES_CTE},
o AS (SELECT min(Year_Month) AS origin FROM clean)
SELECT c.MakeID, c.Make, c.Body_Type, c.Year_Month, c.Units_Sold,
       year(c.Year_Month) AS Year, month(c.Year_Month) AS Month,
       12 * (year(c.Year_Month) - year(o.origin)) + (month(c.Year_Month) - month(o.origin)) AS Month_Since_Start
FROM clean c, o
"""

SPLIT_BANDS_SQL = f"""
WITH {SERIES_CTE}
SELECT Make, Body_Type, Split, min(Year_Month) AS first_month, max(Year_Month) AS last_month,
       min(Units_Sold) - 1 AS band_low, max(Units_Sold) + 1 AS band_high
FROM split GROUP BY 1, 2, 3
"""


def splits_of(clean: DataFrame, partitions: int | None = None) -> DataFrame:
    """Chronological split with per-series time features, the modelling input."""
    return FE.time_features(S.chronological_split(clean, partitions=partitions))


def eligible_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows of series with at least 16 distinct months."""
    return S.eligible_series(clean_sales_table(spark, base_dir))


def series_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months and rows per eligible series, stored and returned longest histories first."""
    return S.longest_first(materialize(S.series_summary(clean_sales_table(spark, base_dir)), spark, "series-summary"))


def series_summary_top20(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty eligible series with the longest histories."""
    return series_summary(spark, base_dir).limit(20)


def series_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    """First readable month of each series."""
    return S.series_origin(clean_sales_table(spark, base_dir))


def series_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed month range of each series and the months missing inside it."""
    return S.series_gap_report(clean_sales_table(spark, base_dir))


def chronological_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of eligible series labelled Train, Validation or Test by month rank."""
    return S.chronological_split(clean_sales_table(spark, base_dir)).select(*SPLIT_COLUMNS)


def time_features_per_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligible rows with year, month and months since the series start."""
    return FE.time_features(S.eligible_series(clean_sales_table(spark, base_dir))).select(*FEATURE_COLUMNS)


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows with calendar features from the earliest month of the whole
    table, stored with a sorted CSV copy."""
    folder = scratch_dir(spark, "features")
    path = posixpath.join(folder, "features")
    write_feature_table(clean_sales_table(spark, base_dir), path, posixpath.join(folder, "features_csv"))
    return spark.read.parquet(path)


def feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model input vector of every modelled row."""
    vectors = FE.feature_vectors(splits_of(clean_sales_table(spark, base_dir)))
    return vectors.select("Make", "Body_Type", "Year_Month", "Units_Sold", "Split", "features")


def split_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month range and value band per series and split, drawn behind charts."""
    return S.split_bands(S.chronological_split(clean_sales_table(spark, base_dir)))


def approx_series_month_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and sketched distinct months per series, to size modelling at scale."""
    return S.approx_series_month_counts(clean_sales_table(spark, base_dir))


def approx_units_quantiles_by_body_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of monthly panel units per body type."""
    panel = C.monthly_panel(clean_sales_table(spark, base_dir))
    return S.approx_quantiles(panel, "Body_Type", "Units_Sold")


def write_feature_table(clean: DataFrame, path: str, csv_path: str) -> None:
    """Store the global-origin feature table as Parquet and as a CSV copy
    sorted by Make, Body_Type, Year_Month."""
    features = FE.time_features_global(clean).select(*FEATURE_COLUMNS)
    save_table(features, path)
    stored = clean.sparkSession.read.parquet(path)
    write_csv(stored, csv_path, order_by=("Make", "Body_Type", "Year_Month"))


def write_series_summary(clean: DataFrame, path: str) -> None:
    """Store the series summary in its order: parts in name order hold ascending ranges."""
    save_table(S.series_summary(clean), path)

