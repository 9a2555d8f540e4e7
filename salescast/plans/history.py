"""The clean sales table over time: what it showed when, and taking deliveries back."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators import clean as C
from salescast.operators import dimension as D
from salescast.operators import history as H
from salescast.plans.cleaning import CLEAN_SALES_CTE
from salescast.sources.stages import load_stage, replace_stage
from salescast.sources.storage import materialize, scratch_dir
from salescast.sources.tables import read_make_translations, read_raw_sales

# Deliveries known to be faulty: everything loaded in March 2024 (UTC).
FAULTY = tuple(dt.datetime(2024, month, 1, tzinfo=dt.timezone.utc) for month in (3, 4))

_DESCRIBED = """tm AS Source_Make, coalesce(t, tm) AS Make, tb AS Body_Type, p AS Period,
  CASE WHEN regexp_full_match(substr(p, 1, 7), '[0-9]{4}-(0[1-9]|1[0-2])')
       THEN make_date(CAST(substr(p, 1, 4) AS BIGINT), CAST(substr(p, 6, 2) AS BIGINT), 1) END AS Year_Month"""

CLEAN_SALES_HISTORY_SQL = f"""
WITH {CLEAN_SALES_CTE},
usable AS (SELECT * FROM staged WHERE stage IS NULL AND length(p) >= 7),
shown AS (
  SELECT DISTINCT tm, tb, p, u, min(Loaded_At) OVER (PARTITION BY tm, tb, p, u) AS valid_from FROM usable r
  WHERE NOT EXISTS (SELECT 1 FROM usable e WHERE e.tm = r.tm AND e.tb = r.tb AND e.p = r.p
                    AND e.u > r.u AND e.Loaded_At <= r.Loaded_At)
)
SELECT {_DESCRIBED}, u AS Units_Sold, valid_from,
  lead(valid_from) OVER (PARTITION BY tm, tb, p ORDER BY valid_from) AS valid_to
FROM shown LEFT JOIN lookup ON tm = k
"""

WITHDRAW_DELIVERIES_SQL = f"""
WITH {CLEAN_SALES_CTE},
figures AS (
  SELECT tm, tb, p, max(u) AS units_before,
    max(u) FILTER (WHERE NOT (Loaded_At >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
                              AND Loaded_At < TIMESTAMPTZ '2024-04-01 00:00:00+00')) AS units_after
  FROM staged WHERE stage IS NULL AND length(p) >= 7 GROUP BY 1, 2, 3
)
SELECT {_DESCRIBED}, units_before, units_after
FROM figures LEFT JOIN lookup ON tm = k WHERE units_after IS NULL OR units_after < units_before
"""


def clean_sales_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every figure the clean table has shown and the time it held, stored as a table.

    Of all rows, those with valid_from up to a time and valid_to after it or missing
    are the clean table of that time."""
    return materialize(H.figure_history(read_raw_sales(spark, base_dir), read_make_translations(spark, base_dir)), spark, "sales-history")


def store_sales(raw: DataFrame, translations: DataFrame, folder: str) -> None:
    """Save the clean table of ``raw`` with its keys and make dimension as stages under ``folder``."""
    replace_stage(C.deduplicated(raw), posixpath.join(folder, "keys"))
    _finish(raw, translations, folder)


def _finish(raw: DataFrame, translations: DataFrame, folder: str) -> None:
    spark, (keys, dimension, clean) = raw.sparkSession, (posixpath.join(folder, n) for n in ("keys", "make_dimension", "clean_sales"))
    replace_stage(D.make_dimension(raw, translations), dimension)
    replace_stage(C.clean_from_deduplicated(load_stage(spark, keys), translations, load_stage(spark, dimension)), clean)


def withdraw(raw: DataFrame, translations: DataFrame, withdrawn: Column, folder: str) -> DataFrame:
    """Take the rows of ``raw`` that ``withdrawn`` marks out of the stages under ``folder``.

    Returns the keys whose figure fell or went.  Only these are cleaned again; the
    others keep their stored figures, and makes are numbered over the names left."""
    spark, keys = raw.sparkSession, posixpath.join(folder, "keys")
    changed = materialize(H.withdrawn_figures(raw, withdrawn), spark, "withdrawn-figures")
    stored = load_stage(spark, keys).join(changed, list(C.DEDUP_KEYS), "left")
    left = F.when(F.col("units_before").isNull(), F.col("Units_Sold")).otherwise(F.col("units_after"))
    replace_stage(stored.select(*C.DEDUP_KEYS, left.alias("Units_Sold")).where("Units_Sold is not null"), keys)
    _finish(raw.where(~F.coalesce(withdrawn, F.lit(False))), translations, folder)
    return H.described(changed, translations, "units_before", "units_after")


def withdraw_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys of the stored clean table whose figure changes when the faulty deliveries are taken back."""
    raw, translations = read_raw_sales(spark, base_dir), read_make_translations(spark, base_dir)
    folder, (start, end) = scratch_dir(spark, "stored-sales"), FAULTY
    store_sales(raw, translations, folder)
    return withdraw(raw, translations, (F.col("Loaded_At") >= F.lit(start)) & (F.col("Loaded_At") < F.lit(end)), folder)
