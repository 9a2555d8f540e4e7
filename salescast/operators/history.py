"""Which figures the clean sales table has shown over time, and what single deliveries did to it.

Cleaning keeps the largest units per key (trimmed make, trimmed body type, period), so
a key's figure only ever grows as rows arrive, and taking rows back can only lower it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions import is_usable_period, period_month_start
from salescast.operators.clean import DEDUP_KEYS, with_parsed_fields
from salescast.operators.dimension import normalise_names


def usable_rows(raw: DataFrame) -> DataFrame:
    """The parsed raw rows that can enter the clean table."""
    return with_parsed_fields(raw).where(F.col("_stage").isNull() & is_usable_period(F.col("_period")))


def described(keys: DataFrame, translations: DataFrame, *columns: Column | str) -> DataFrame:
    """Keys with their source make, translated make, body type, period and month."""
    return normalise_names(keys, translations, "_make", "Make").select(
        F.col("_make").alias("Source_Make"),
        "Make",
        F.col("_body").alias("Body_Type"),
        F.col("_period").alias("Period"),
        period_month_start(F.col("_period")).alias("Year_Month"),
        *columns,
    )


def figure_history(raw: DataFrame, translations: DataFrame) -> DataFrame:
    """Every figure that each key has shown, with the load time from which and until which it held.

    Rows are reduced to the first load of each distinct figure before any window, so
    a key sent over and over costs no more than one sent once.  Rows without a load
    time count as there from the start."""
    figures = usable_rows(raw).groupBy(*DEDUP_KEYS, "_units").agg(
        F.when(F.count_if(F.col("Loaded_At").isNull()) == 0, F.min("Loaded_At")).alias("valid_from")
    )
    loads = Window.partitionBy(*DEDUP_KEYS).orderBy(F.asc_nulls_first("valid_from"), F.desc("_units"))
    before = F.max("_units").over(loads.rowsBetween(Window.unboundedPreceding, -1))
    shown = figures.withColumn("_before", before).where("_before is null or _units > _before")
    shown = shown.withColumn("valid_to", F.lead("valid_from").over(loads))
    return described(shown, translations, F.col("_units").alias("Units_Sold"), "valid_from", "valid_to")


def withdrawn_figures(raw: DataFrame, withdrawn: Column) -> DataFrame:
    """Keys whose figure falls or goes without the rows that ``withdrawn`` marks.

    Only keys of withdrawn rows are cleaned again: they are few beside the table, and
    both figures of a key come from one aggregate over its rows."""
    rows = usable_rows(raw.withColumn("_withdrawn", F.coalesce(withdrawn, F.lit(False))))
    touched = rows.where("_withdrawn").select(*DEDUP_KEYS).distinct()
    figures = rows.join(touched, list(DEDUP_KEYS), "left_semi").groupBy(*DEDUP_KEYS).agg(
        F.max("_units").alias("units_before"), F.max(F.when(~F.col("_withdrawn"), F.col("_units"))).alias("units_after")
    )
    return figures.where("units_after is null or units_after < units_before")
