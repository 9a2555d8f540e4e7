"""One forecast model over all series.

Makes and body types with a short history, or none, get no model of their own.  Here the
logarithm of units is a general level plus effects of the body type, the make, the two
together and the calendar month, each learned from what the ones before it leave open.
An effect seen in few rows is held back towards zero: the forecast of a new series rests
on what its make and body type have in common with others, that of a long one on its own
level.  Sums per series and calendar month are all that the fit needs, so it reads the
sales once.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators.series import SERIES_KEYS
from salescast.sources.storage import materialize, save_table

EFFECTS = {"body_type": ("Body_Type",), "make": ("Make",), "series": SERIES_KEYS, "season": ("season",)}
PRIOR_ROWS = 1.0  # an effect seen in so many recent rows is taken at half its size
HALF_LIFE = 12.0  # months after which a row counts half


def _with_season(rows: DataFrame) -> DataFrame:
    return rows.withColumn("season", F.month("Year_Month"))


def fit_pooled(training: DataFrame, path: str) -> None:
    """Learn from all rows of ``training`` (series, Year_Month, Units_Sold) and store the model at ``path``.

    The model is a table of the general level and one of each kind of effect.  Units
    must be positive and months known.  Fails clearly without rows."""
    spark = training.sparkSession
    last = training.agg(F.max("Year_Month")).first()[0]
    if last is None:
        raise ValueError("no training rows to learn a pooled forecast from")
    weight = F.pow(F.lit(0.5), F.months_between(F.lit(last), "Year_Month") / HALF_LIFE)
    sums = _with_season(training).groupBy(*SERIES_KEYS, "season").agg(F.sum(weight).alias("rows"), F.sum(weight * F.ln("Units_Sold")).alias("open"))
    sums = materialize(sums, spark, "pooled-sums")

    save_table(sums.agg((F.sum("open") / F.sum("rows")).alias("level")), posixpath.join(path, "level"))
    level = spark.read.parquet(posixpath.join(path, "level")).first()[0]
    sums = sums.withColumn("open", F.col("open") - F.col("rows") * level)
    for name, keys in EFFECTS.items():
        effect = F.sum("open") / (F.sum("rows") + PRIOR_ROWS)
        save_table(sums.groupBy(*keys).agg(effect.alias("effect")), posixpath.join(path, name))
        sums = sums.join(spark.read.parquet(posixpath.join(path, name)), list(keys))
        sums = sums.withColumn("open", F.col("open") - F.col("rows") * F.col("effect")).drop("effect")


def predict_pooled(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` (series, Year_Month and other columns) with Predicted_Units_Sold by the model at ``path``.

    Effects that the model does not know count as zero; predictions are positive."""
    spark: SparkSession = rows.sparkSession
    level = spark.read.parquet(posixpath.join(path, "level")).first()[0]
    found = _with_season(rows).withColumn("log_units", F.lit(level))
    for name, keys in EFFECTS.items():
        found = found.join(spark.read.parquet(posixpath.join(path, name)), list(keys), "left")
        found = found.withColumn("log_units", F.col("log_units") + F.coalesce("effect", F.lit(0.0))).drop("effect")
    return found.select(*rows.columns, F.exp("log_units").alias("Predicted_Units_Sold"))


def pooled_forecast(clean: DataFrame, cut_off: dt.date, path: str) -> DataFrame:
    """Forecast the rows of ``clean`` from ``cut_off`` on with one model of all earlier rows, stored at ``path``.

    ``train_months`` is the number of months the series had before, 0 for a new one."""
    rows = clean.where("Year_Month is not null").select(*SERIES_KEYS, "Year_Month", "Units_Sold")
    known, later = rows.where(F.col("Year_Month") < F.lit(cut_off)), rows.where(F.col("Year_Month") >= F.lit(cut_off))
    fit_pooled(known, path)
    months = known.groupBy(*SERIES_KEYS).agg(F.countDistinct("Year_Month").alias("train_months"))
    later = later.join(months, list(SERIES_KEYS), "left").fillna(0, ["train_months"])
    return predict_pooled(later, path)
