"""Per-series forecasting on Spark: fit, select, predict, report.

The unit of parallelism is the series.  Modelled rows are hash-partitioned
by series key into an explicit number of partitions (adaptive execution
would otherwise merge this small but CPU-heavy shuffle into a handful of
tasks); each partition, sorted by series, streams through ``mapInPandas``,
which fits a batch of series per NumPy kernel call and crosses to Python
through Arrow once.  Everything downstream --
grid tables, best settings, fit status, scores -- is plain Spark over the
kernel's output.

A series must fit in one Python worker; after cleaning a series holds at
most a few rows per month, so that is a few hundred rows at any input size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.operators import boosting, series_fit
from salescast.operators.series import SERIES_KEYS

# Ship the kernel by value, so Python workers need not have this package
# installed or on their path.
cloudpickle.register_pickle_by_value(boosting)
cloudpickle.register_pickle_by_value(series_fit)

# Boosting settings tried per series: (trees, learning rate, depth), in order.
GRID = ((100, 0.1, 2), (200, 0.05, 3), (300, 0.05, 4), (400, 0.03, 3))

PREDICTION_COLUMNS = (
    "MakeID",
    "Make",
    "Body_Type",
    "Year_Month",
    "Units_Sold",
    "Year",
    "Month",
    "Month_Since_Start",
    "Split",
    "Predicted_Units_Sold",
)


def _fit_schema(keys: tuple[str, ...]) -> T.StructType:
    fields = [T.StructField(k, T.StringType()) for k in keys]
    fields += [
        T.StructField("kind", T.StringType()),
        T.StructField("MakeID", T.LongType()),
        T.StructField("Year_Month", T.DateType()),
        T.StructField("Units_Sold", T.LongType()),
        T.StructField("Year", T.LongType()),
        T.StructField("Month", T.LongType()),
        T.StructField("Month_Since_Start", T.LongType()),
        T.StructField("Split", T.StringType()),
        T.StructField("Predicted_Units_Sold", T.DoubleType()),
        T.StructField("setting", T.LongType()),
        T.StructField("n_estimators", T.LongType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("max_depth", T.LongType()),
        T.StructField("validation_mae", T.DoubleType()),
        T.StructField("fitted", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("chosen", T.BooleanType()),
        T.StructField("base_value", T.DoubleType()),
        T.StructField("tree_count", T.LongType()),
        T.StructField("node_feature", T.ArrayType(T.LongType())),
        T.StructField("node_threshold", T.ArrayType(T.DoubleType())),
        T.StructField("node_value", T.ArrayType(T.DoubleType())),
    ]
    return T.StructType(fields)


def fit_partitions(spark: SparkSession) -> int:
    """Partitions for the per-series fit: three per core, as series hash unevenly.

    More would leave few series in each, and the kernel takes nearly as long for
    a few as for a full batch.  Cleaned series are small, so their number does not
    follow the shuffle partitions, which are set for large tables."""
    return 3 * spark.sparkContext.defaultParallelism


# Series fitted together by one kernel call (bounds worker memory).
SERIES_PER_BATCH = 64


def fit_series_models(
    modelled: DataFrame,
    grid: tuple = GRID,
    keys: tuple[str, ...] = SERIES_KEYS,
    series_per_batch: int = SERIES_PER_BATCH,
) -> DataFrame:
    """Run the grid fit for every series of ``modelled`` (rows of the
    chronological split with time features).  Returns the combined
    ``kind='row'`` / ``kind='setting'`` output of ``series_fit``.

    Rows are hash-partitioned by series (a no-op when ``modelled`` already
    is, as the modelling input is) and sorted by series within partitions;
    ``mapInPandas`` then streams each partition through the batched kernel,
    ``series_per_batch`` complete series at a time.
    """
    spark = modelled.sparkSession
    cols = [*keys, "MakeID", "Year_Month", "Units_Sold", *series_fit.FEATURES, "Split"]
    grid, keys = tuple(grid), tuple(keys)

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from series_fit.fit_partition(batches, grid, keys, series_per_batch)

    return (
        modelled.select(*cols)
        .repartition(fit_partitions(spark), *keys)
        .sortWithinPartitions(*keys)
        .mapInPandas(fn, _fit_schema(keys))
    )


def predictions(fitted: DataFrame) -> DataFrame:
    """Predicted rows: every modelled row of every series that got a model."""
    return fitted.where(F.col("kind") == "row").select(*PREDICTION_COLUMNS)


def grid_evaluation(fitted: DataFrame, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Validation MAE of each fitted setting of each series."""
    return fitted.where((F.col("kind") == "setting") & F.col("fitted")).select(
        *keys, "setting", "n_estimators", "learning_rate", "max_depth", "validation_mae"
    )


def best_settings(grid_eval: DataFrame, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """The lowest-MAE setting of each series; the lower index wins ties."""
    best = grid_eval.groupBy(*keys).agg(
        F.min(
            F.struct("validation_mae", "setting", "n_estimators", "learning_rate", "max_depth")
        ).alias("_b")
    )
    return best.select(
        *keys,
        F.col("_b.setting").alias("setting"),
        F.col("_b.n_estimators").alias("n_estimators"),
        F.col("_b.learning_rate").alias("learning_rate"),
        F.col("_b.max_depth").alias("max_depth"),
        F.col("_b.validation_mae").alias("validation_mae"),
    )


def fit_status(fitted: DataFrame, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Per series: settings tried and fitted, 'ok' or 'failed', first error."""
    settings = fitted.where(F.col("kind") == "setting")
    failures = F.array_sort(
        F.collect_list(F.when(F.col("error").isNotNull(), F.struct("setting", "error")))
    )
    return settings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("settings_tried"),
        F.count_if(F.col("fitted")).cast("long").alias("settings_fitted"),
        F.when(F.count_if(F.col("fitted")) > 0, F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        F.try_element_at(failures, F.lit(1))["error"].alias("error"),
    )


def model_table(fitted: DataFrame, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """The winning model of each series: setting, parameters, base value and
    trees (heap-ordered node arrays), ready to store and to score with."""
    return fitted.where(F.col("chosen")).select(
        *keys,
        "setting",
        "n_estimators",
        "learning_rate",
        "max_depth",
        "validation_mae",
        "base_value",
        "tree_count",
        "node_feature",
        "node_threshold",
        "node_value",
    )


def stump_backtest(
    modelled: DataFrame, rounds: int = 3, learning_rate: float = 0.1, keys: tuple[str, ...] = SERIES_KEYS
) -> DataFrame:
    """Depth-one boosting per series (a fully determined small model), with
    every row's final value as ``Predicted_Units_Sold``."""
    spark = modelled.sparkSession
    schema = T.StructType(
        [T.StructField(k, T.StringType()) for k in keys]
        + [
            T.StructField("Year_Month", T.DateType()),
            T.StructField("Units_Sold", T.LongType()),
            T.StructField("Split", T.StringType()),
            T.StructField("Predicted_Units_Sold", T.DoubleType()),
        ]
    )
    keys = tuple(keys)

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        return series_fit.stump_frame(pdf, rounds, learning_rate, keys)

    cols = [*keys, "Year_Month", "Units_Sold", *series_fit.FEATURES, "Split"]
    return (
        modelled.select(*cols)
        .repartition(fit_partitions(spark), *keys)
        .groupBy(*keys)
        .applyInPandas(fn, schema)
    )


def predict_with_models(
    modelled: DataFrame,
    models: DataFrame,
    keys: tuple[str, ...] = SERIES_KEYS,
    columns: tuple[str, ...] = (*SERIES_KEYS, "Year_Month", "Units_Sold", "Split"),
) -> DataFrame:
    """Score rows (with time features) with the stored winning models; returns
    ``columns`` of the rows and ``Predicted_Units_Sold``.

    Rows and models meet per series through ``cogroup``, so each model's tree
    arrays travel once per series rather than once per row.  Series without
    a stored model produce no rows.
    """
    keys, columns = tuple(keys), tuple(columns)
    schema = T.StructType([modelled.schema[c] for c in columns]).add("Predicted_Units_Sold", T.DoubleType())

    def fn(rows: pd.DataFrame, model_rows: pd.DataFrame) -> pd.DataFrame:
        return series_fit.predict_frame(rows, model_rows, columns)

    cols = dict.fromkeys([*keys, *columns, *series_fit.FEATURES])
    return modelled.select(*cols).groupBy(*keys).cogroup(models.groupBy(*keys)).applyInPandas(fn, schema)


def require_predictions(pred: DataFrame) -> DataFrame:
    """Fail clearly when no series got a prediction."""
    if pred.limit(1).count() == 0:
        raise ValueError("no predictions were generated: no series has a fitted model")
    return pred
