"""Reports over clean sales and profiles of the raw table.

Each ``(spark, base_dir)`` function returns a lazy DataFrame; ``write_reports``
stores the three main reports.  ``*_SQL`` constants state the same results in
DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from salescast.operators import insights as I
from salescast.operators import profile as PR
from salescast.plans.cleaning import CLEAN_SALES_CTE, clean_sales_table
from salescast.sources.storage import save_table
from salescast.sources.tables import read_raw_sales

# Integer growth rounding, halves away from zero (see functions.numbers.growth_pct).
_GROWTH = (
    "sign(monthly_units - prev_units) * "
    "((20000 * abs(monthly_units - prev_units) + prev_units) // (2 * prev_units)) / 100.0"
)

TOP_MAKES_REPORT_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT Make, CAST(sum(Units_Sold) AS BIGINT) AS Total_Sales FROM clean
GROUP BY Make ORDER BY Total_Sales DESC, Make LIMIT 10
"""

MONTHLY_TREND_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT strftime(Year_Month, '%Y-%m') AS YearMonth, CAST(sum(Units_Sold) AS BIGINT) AS Total_Units
FROM clean GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

MONTHLY_TREND_FIRST12_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT strftime(Year_Month, '%Y-%m') AS YearMonth, CAST(sum(Units_Sold) AS BIGINT) AS Total_Units
FROM clean GROUP BY 1 ORDER BY 1 NULLS FIRST LIMIT 12
"""

MONTHLY_TREND_LAST12_SQL = f"""
WITH {CLEAN_SALES_CTE},
trend AS (
  SELECT strftime(Year_Month, '%Y-%m') AS YearMonth, CAST(sum(Units_Sold) AS BIGINT) AS Total_Units
  FROM clean GROUP BY 1
)
SELECT * FROM (SELECT * FROM trend ORDER BY YearMonth DESC NULLS LAST LIMIT 12)
ORDER BY YearMonth NULLS FIRST
"""

MAKE_MONTHLY_TOTALS_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT Make, strftime(Year_Month, '%Y-%m') AS ym, CAST(sum(Units_Sold) AS BIGINT) AS monthly_units
FROM clean GROUP BY 1, 2
"""

YEARLY_MARKET_SHARE_SQL = f"""
WITH {CLEAN_SALES_CTE},
yearly AS (
  SELECT year(Year_Month) AS Year, Make, CAST(sum(Units_Sold) AS BIGINT) AS units
  FROM clean WHERE Year_Month IS NOT NULL GROUP BY 1, 2
)
SELECT Year, Make, units, units / (SELECT sum(units) FROM yearly t WHERE t.Year = y.Year) AS share,
       1 + (SELECT count(*) FROM yearly t WHERE t.Year = y.Year AND t.units > y.units) AS place
FROM yearly y
"""

IMPLAUSIBLE_UNIT_ROWS_SQL = f"""
WITH {CLEAN_SALES_CTE},
typical AS (SELECT Make, Body_Type, median(Units_Sold) AS typical_units FROM clean GROUP BY 1, 2)
SELECT Make, Body_Type, Year_Month, Units_Sold, typical_units, Units_Sold / typical_units AS ratio
FROM clean JOIN typical USING (Make, Body_Type) WHERE Units_Sold >= 20 * typical_units
"""

BODY_TYPE_MONTHLY_TOTALS_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT Body_Type, strftime(Year_Month, '%Y-%m') AS ym, CAST(sum(Units_Sold) AS BIGINT) AS monthly_units
FROM clean GROUP BY 1, 2
"""

MAKE_MONTHLY_GROWTH_SQL = f"""
WITH {CLEAN_SALES_CTE},
monthly AS (
  SELECT Make, strftime(Year_Month, '%Y-%m') AS ym, CAST(sum(Units_Sold) AS BIGINT) AS monthly_units
  FROM clean GROUP BY 1, 2
),
lagged AS (
  SELECT *, lag(monthly_units) OVER (PARTITION BY Make ORDER BY ym NULLS FIRST) AS prev_units,
         row_number() OVER (PARTITION BY Make ORDER BY ym NULLS FIRST) AS rn
  FROM monthly
)
SELECT Make, ym, monthly_units, prev_units, CAST({_GROWTH} AS DOUBLE) AS growth_pct
FROM lagged WHERE rn > 1
"""

MAKE_GROWTH_TOP10_SQL = f"""
SELECT * FROM ({MAKE_MONTHLY_GROWTH_SQL})
ORDER BY growth_pct DESC NULLS LAST, Make, ym LIMIT 10
"""

RAW_SHAPE_SQL = """
SELECT count(*) AS rows, CAST((SELECT count(*) FROM (DESCRIBE raw_sales)) AS BIGINT) AS columns FROM raw_sales
"""

RAW_NULL_COUNTS_SQL = """
SELECT "column", null_count FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE record_id IS NULL) AS record_id,
                  count(*) FILTER (WHERE Make IS NULL) AS Make,
                  count(*) FILTER (WHERE Model IS NULL) AS Model,
                  count(*) FILTER (WHERE Body_Type IS NULL) AS Body_Type,
                  count(*) FILTER (WHERE Year_Month IS NULL) AS Year_Month,
                  count(*) FILTER (WHERE Units_Sold IS NULL) AS Units_Sold,
                  count(*) FILTER (WHERE Region IS NULL) AS Region,
                  count(*) FILTER (WHERE Source_File IS NULL) AS Source_File,
                  count(*) FILTER (WHERE Loaded_At IS NULL) AS Loaded_At,
                  count(*) FILTER (WHERE Remarks IS NULL) AS Remarks
           FROM raw_sales)
  ON COLUMNS(*) INTO NAME "column" VALUE null_count)
ORDER BY null_count DESC, "column" LIMIT 10
"""

RAW_EXACT_DUPLICATES_SQL = """
SELECT *, count(*) AS copies FROM raw_sales GROUP BY ALL HAVING count(*) >= 2
"""


def top_makes_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten makes with the most clean units (ties by name)."""
    return I.top_totals(clean_sales_table(spark, base_dir), "Make", 10)


def overall_monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total clean units per month, null month first."""
    return I.monthly_trend(clean_sales_table(spark, base_dir))


def monthly_trend_first12(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earliest twelve months of the trend."""
    return I.trend_head(I.monthly_trend(clean_sales_table(spark, base_dir)), 12)


def monthly_trend_last12(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest twelve months of the trend, ascending."""
    return I.trend_tail(I.monthly_trend(clean_sales_table(spark, base_dir)), 12)


def make_monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per make and month across body types."""
    return I.monthly_totals(clean_sales_table(spark, base_dir), "Make")


def body_type_monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per body type and month across makes."""
    return I.monthly_totals(clean_sales_table(spark, base_dir), "Body_Type")


def make_monthly_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each make's growth against its previous observed month."""
    return I.period_growth(I.monthly_totals(clean_sales_table(spark, base_dir), "Make"), "Make")


def make_growth_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten make-months with the fastest growth."""
    return I.top_growth(make_monthly_growth(spark, base_dir), "Make", 10)


def yearly_market_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each make's share of a calendar year's units and its place among the makes."""
    return I.yearly_shares(clean_sales_table(spark, base_dir))


def implausible_unit_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows at least 20 times above their series' median, likely errors that cleaning kept."""
    return I.implausible_units(clean_sales_table(spark, base_dir))


def raw_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column count of the raw table."""
    return PR.table_shape(read_raw_sales(spark, base_dir))


def raw_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten raw columns with the most missing values."""
    return PR.null_counts(read_raw_sales(spark, base_dir), 10)


def raw_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows delivered more than once with identical content, with their copy counts."""
    return PR.exact_duplicates(read_raw_sales(spark, base_dir))


def write_reports(clean: DataFrame, out_dir: str) -> dict[str, str]:
    """Store the top-makes, monthly-trend (whole, first and last 12 months)
    and growth (whole and top 10) reports of a clean table under ``out_dir``."""
    monthly = I.monthly_totals(clean, "Make")
    growth = I.period_growth(monthly, "Make")
    trend = I.monthly_trend(clean)
    reports = {
        "top_makes": I.top_totals(clean, "Make", 10),
        "monthly_trend": trend,
        "monthly_trend_first12": I.trend_head(trend, 12),
        "monthly_trend_last12": I.trend_tail(trend, 12),
        "make_monthly_growth": growth,
        "make_growth_top10": I.top_growth(growth, "Make", 10),
    }
    paths = {}
    for name, df in reports.items():
        paths[name] = posixpath.join(out_dir, name)
        save_table(df.coalesce(1) if name != "make_monthly_growth" else df, paths[name])
    return paths
