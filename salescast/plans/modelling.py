"""Forecasting jobs over the delivered tables: backtest, grid, scores, charts.

Each ``(spark, base_dir)`` function builds clean sales, the chronological
split with per-series time features, and (where needed) the per-series grid
fit, then returns a lazy DataFrame.  ``write_forecasts`` is the writer that
fits once and stores predictions, models, scores and chart data.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators import evaluate as E
from salescast.operators import forecast as M
from salescast.operators import series as S
from salescast.plans.cleaning import clean_sales_table
from salescast.plans.series_prep import SERIES_CTE, splits_of
from salescast.sources.csv_files import write_csv
from salescast.sources.storage import materialize, save_table, scratch_dir

log = logging.getLogger(__name__)

STAND_IN_SCORES_SQL = f"""
WITH {SERIES_CTE},
pred AS (
  SELECT *, avg(CASE WHEN Split = 'Train' THEN Units_Sold::DOUBLE END)
              OVER (PARTITION BY Make, Body_Type) AS Predicted_Units_Sold
  FROM split
)
SELECT Make, Body_Type, avg(abs(Predicted_Units_Sold - Units_Sold)) AS MAE,
       sqrt(avg((Predicted_Units_Sold - Units_Sold) * (Predicted_Units_Sold - Units_Sold))) AS RMSE,
       count(*) AS N
FROM pred WHERE Split IN ('Validation', 'Test') GROUP BY 1, 2
"""

STAND_IN_BEST_SERIES_SQL = f"SELECT * FROM ({STAND_IN_SCORES_SQL}) ORDER BY MAE, Make, Body_Type LIMIT 10"


def modelled_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of eligible series with Split and per-series time features,
    hash-partitioned by series for the per-series fit."""
    return splits_of(clean_sales_table(spark, base_dir), M.fit_partitions(spark))


def fitted_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-series grid fit output (prediction rows and setting rows)."""
    return M.fit_series_models(modelled_rows(spark, base_dir))


def stand_in_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of the Train-mean baseline forecast, an exact check of scoring."""
    return E.score_series(E.stand_in_predictions(modelled_rows(spark, base_dir)))


def stand_in_best_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten series the baseline forecasts best."""
    return E.best_series(stand_in_scores(spark, base_dir), 10)


def stump_boosting_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three rounds of depth-one boosting per series, a fully determined small model."""
    return M.stump_backtest(modelled_rows(spark, base_dir), rounds=3, learning_rate=0.1)


def backtest_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every modelled row predicted by its series' winning boosted-tree setting.

    The fit is stored once; the predictions are then stored sorted by series and
    month.  Fails clearly when no series gets a prediction."""
    found = materialize(M.predictions(fitted_grid(spark, base_dir)), spark, "fitted")
    return materialize(M.require_predictions(found).orderBy("Make", "Body_Type", "Year_Month"), spark, "predictions")


def model_grid_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation MAE of each grid setting of each series."""
    return M.grid_evaluation(fitted_grid(spark, base_dir))


def best_setting_per_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The winning grid setting of each series."""
    return M.best_settings(M.grid_evaluation(fitted_grid(spark, base_dir)))


def fit_status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series, settings tried and fitted, status and first error."""
    return M.fit_status(fitted_grid(spark, base_dir))


def series_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored winning model (trees) of each series."""
    return M.model_table(fitted_grid(spark, base_dir))


def forecast_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """MAE, RMSE and N per series over Validation and Test rows, stored from the
    lowest MAE up."""
    return materialize(E.best_series(E.score_series(backtest_predictions(spark, base_dir)), None), spark, "scores")


def test_only_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores over Test rows only, free of the rows that chose the setting."""
    return E.score_series(backtest_predictions(spark, base_dir), splits=("Test",))


def best_series_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best-forecast series by MAE."""
    return E.best_series(forecast_scores(spark, base_dir), 10)


def chart_data_best5(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual and predicted units of the five best series, with title and file-safe name.

    The data of each chart and the bands drawn behind them are stored as well."""
    pred = backtest_predictions(spark, base_dir)
    scores = materialize(E.score_series(pred), spark, "scores")
    data, folder = materialize(E.chart_data(pred, scores, 5), spark, "charts"), scratch_dir(spark, "chart-files")
    save_table(data, posixpath.join(folder, "chart_data"), partition_by=("slug",))
    best = E.best_series(scores, 5).select(*S.SERIES_KEYS)
    save_table(S.split_bands(S.select_series(pred, best, at_most=5)), posixpath.join(folder, "chart_bands"))
    return data


def model_vs_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series, the boosted model's holdout MAE next to the Train-mean
    baseline's on the same rows, and whether the model beats it."""
    return E.against_baseline(backtest_predictions(spark, base_dir))


def forecast_interval_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series, the share of Test rows within its largest Validation error of the forecast."""
    return E.interval_coverage(backtest_predictions(spark, base_dir))


def rescored_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the winning model of every series, read the stored models back
    and predict every modelled row from them: the predictions a later scoring
    run gets from the model table, equal to the backtest predictions."""
    modelled = modelled_rows(spark, base_dir)
    models = materialize(M.model_table(M.fit_series_models(modelled)), spark, "series-models")
    return M.predict_with_models(modelled, models)


def report_failures(status: DataFrame) -> int:
    """Log every series whose grid had failed settings; returns their number."""
    failed, n = status.where(F.col("error").isNotNull()).orderBy("Make", "Body_Type"), 0
    for n, row in enumerate(failed.toLocalIterator(), 1):
        log.warning("failed fits for %s/%s (%s): %s", row.Make, row.Body_Type, row.status, row.error)
    return n


def write_forecast_outputs(fitted: DataFrame, out_dir: str) -> dict[str, str]:
    """Store, from a stored grid-fit output, under ``out_dir``: predictions
    (Parquet and a CSV sorted by Make, Body_Type, Year_Month), the winning
    models, grid errors, fit status, the scoring summary (sorted by MAE, then
    key) and, for the five best series, chart data (one folder per
    chart) and split bands.  Fails clearly when no series got a prediction."""
    spark = fitted.sparkSession
    paths = {
        name: posixpath.join(out_dir, name)
        for name in (
            "predictions",
            "predictions_csv",
            "series_models",
            "grid_evaluation",
            "fit_status",
            "scores",
            "chart_data",
            "chart_bands",
        )
    }
    order = ("Make", "Body_Type", "Year_Month")
    pred = M.require_predictions(M.predictions(fitted))
    save_table(pred.orderBy(*order), paths["predictions"])
    pred = spark.read.parquet(paths["predictions"])
    write_csv(pred, paths["predictions_csv"], order_by=order)
    save_table(M.model_table(fitted), paths["series_models"])
    save_table(M.grid_evaluation(fitted), paths["grid_evaluation"])
    save_table(M.fit_status(fitted), paths["fit_status"])
    report_failures(spark.read.parquet(paths["fit_status"]))
    save_table(E.best_series(E.score_series(pred), None), paths["scores"])
    scores = spark.read.parquet(paths["scores"])
    save_table(E.chart_data(pred, scores, 5), paths["chart_data"], partition_by=("slug",))
    best5 = E.best_series(scores, 5).select(*S.SERIES_KEYS)
    save_table(S.split_bands(S.select_series(pred, best5, at_most=5)), paths["chart_bands"])
    return paths
