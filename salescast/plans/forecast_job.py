"""The end-to-end forecasting job: CSV deliveries to scores, charts and reports.

Stages, each stored under ``out_dir`` and skipped on a re-run when its
output is already complete (``_SUCCESS`` present):

1. ``load``: parse the delivered CSV lines (rejected files are named);
2. ``clean``: make dimension, clean sales, CSV export, quarantine;
3. ``features`` / ``series_summary``: global-origin features, eligible series;
4. ``fit``: the per-series grid fit, in chunks of series (by key hash); a
   chunk is written to a fresh attempt folder and counts once it completed,
   so a stopped run resumes without refitting chunks already written;
5. ``forecasts``: predictions, models, grid errors, fit status, scores,
   chart data and bands;
6. ``reports``: top makes, monthly trend, growth.

Returns the scoring summary.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from salescast.operators import forecast as M
from salescast.operators import series as S
from salescast.plans.cleaning import write_clean_sales
from salescast.plans.loading import write_csv_load, write_verified_copy
from salescast.plans.modelling import write_forecast_outputs
from salescast.plans.reporting import write_reports
from salescast.plans.series_prep import splits_of, write_feature_table, write_series_summary
from salescast.sources.csv_files import read_csv, require_columns
from salescast.sources.csv_lines import REQUIRED_COLUMNS
from salescast.sources.storage import job_dir, list_dir, path_exists, save_table, table_fingerprint
from salescast.sources.tables import RAW_CSV_LINES, read_make_translations, read_raw_csv_lines

# Series-hash chunks of the fit; each is one resumable unit of work.
FIT_CHUNKS = 8


def _complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, posixpath.join(path, "_SUCCESS"))


def _read_input(reader, what: str) -> DataFrame:
    try:
        df = reader()
        df.schema  # resolves the path now
        return df
    except AnalysisException as exc:
        raise FileNotFoundError(f"input {what} is missing or unreadable: {exc}") from exc


def fit_in_chunks(modelled: DataFrame, fit_dir: str, chunks: int = FIT_CHUNKS, grid: tuple = M.GRID) -> DataFrame:
    """Fit the grid chunk by chunk under ``fit_dir`` and return all fits.

    A chunk holds the series whose key hash falls in it; completed chunks
    (any attempt with ``_SUCCESS``) are never fitted again.
    """
    spark = modelled.sparkSession
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in S.SERIES_KEYS]), F.lit(chunks))
    done_paths = []
    for chunk in range(chunks):
        chunk_dir = posixpath.join(fit_dir, f"chunk={chunk:04d}")
        finished = [
            posixpath.join(chunk_dir, a) for a in list_dir(spark, chunk_dir) if _complete(spark, posixpath.join(chunk_dir, a))
        ]
        if finished:
            done_paths.append(finished[0])
            continue
        attempt = posixpath.join(chunk_dir, f"attempt-{uuid.uuid4().hex[:8]}")
        M.fit_series_models(modelled.where(bucket == chunk), grid).write.mode("errorifexists").parquet(attempt)
        done_paths.append(attempt)
    return spark.read.parquet(*done_paths)


def stage(spark: SparkSession, root: str, name: str, marker: str, run) -> str:
    """Run one job stage once: return the folder of its completed attempt
    (the one whose ``marker`` table has ``_SUCCESS``), or run ``run(folder)``
    in a fresh attempt folder."""
    stage_dir = posixpath.join(root, name)
    for attempt in list_dir(spark, stage_dir):
        folder = posixpath.join(stage_dir, attempt)
        if _complete(spark, posixpath.join(folder, marker)):
            return folder
    folder = posixpath.join(stage_dir, f"attempt-{uuid.uuid4().hex[:8]}")
    run(folder)
    return folder


def run_forecast_job(
    spark: SparkSession, lines: DataFrame, translations: DataFrame, out_dir: str, chunks: int = FIT_CHUNKS
) -> DataFrame:
    """Run every stage from raw CSV lines to reports under ``out_dir`` and
    return the stored scoring summary."""
    load = stage(spark, out_dir, "load", "raw_sales_copy", lambda d: write_csv_load(lines, d))
    raw = spark.read.parquet(posixpath.join(load, "raw_sales"))
    return run_forecast_stages(spark, raw, translations, out_dir, chunks)


def run_forecast_job_from_files(
    spark: SparkSession, raw_csv_path: str, translations_csv_path: str, out_dir: str, chunks: int = FIT_CHUNKS
) -> DataFrame:
    """The same job for raw sales and translations delivered as CSV files on
    disk: each is read with encoding and delimiter probes and title-cased
    headers; the raw rows are stored (with a verified CSV backup) before
    cleaning."""
    raw_in = require_columns(read_csv(spark, raw_csv_path), REQUIRED_COLUMNS)
    translations = require_columns(read_csv(spark, translations_csv_path), ("Make", "Make_English"))

    def load(folder: str) -> None:
        save_table(raw_in, posixpath.join(folder, "raw_sales"))
        stored = spark.read.parquet(posixpath.join(folder, "raw_sales"))
        write_verified_copy(stored, posixpath.join(folder, "raw_sales_copy"))

    loaded = stage(spark, out_dir, "load", "raw_sales_copy", load)
    raw = spark.read.parquet(posixpath.join(loaded, "raw_sales"))
    return run_forecast_stages(spark, raw, translations, out_dir, chunks)


def run_forecast_stages(
    spark: SparkSession, raw: DataFrame, translations: DataFrame, out_dir: str, chunks: int = FIT_CHUNKS
) -> DataFrame:
    """Every stage after loading: clean, features, summary, fit, forecasts,
    reports.  Returns the stored scoring summary."""
    cleaned = stage(spark, out_dir, "clean", "rejected_rows", lambda d: write_clean_sales(raw, translations, d))
    clean = spark.read.parquet(posixpath.join(cleaned, "clean_sales"))

    stage(
        spark,
        out_dir,
        "features",
        "features_csv",
        lambda d: write_feature_table(clean, posixpath.join(d, "features"), posixpath.join(d, "features_csv")),
    )
    summary = stage(
        spark, out_dir, "series_summary", "series_summary",
        lambda d: write_series_summary(clean, posixpath.join(d, "series_summary")),
    )
    if spark.read.parquet(posixpath.join(summary, "series_summary")).limit(1).count() == 0:
        raise ValueError(f"no series has at least {S.MIN_PERIODS} months of clean sales; nothing to model")

    modelled = splits_of(clean, M.fit_partitions(spark))
    fitted = fit_in_chunks(modelled, posixpath.join(out_dir, "fit"), chunks)

    forecasts = stage(spark, out_dir, "forecasts", "chart_bands", lambda d: write_forecast_outputs(fitted, d))
    stage(spark, out_dir, "reports", "make_growth_top10", lambda d: write_reports(clean, d))
    return spark.read.parquet(posixpath.join(forecasts, "scores"))


def forecast_job_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole job on the delivered ``raw_csv_lines`` and
    ``make_translations`` tables; returns the scoring summary.

    Its folder under the session's checkpoint folder follows from the content of
    the tables: a run on the same rows resumes, changed input starts anew."""
    lines = _read_input(lambda: read_raw_csv_lines(spark, base_dir), RAW_CSV_LINES)
    translations = _read_input(lambda: read_make_translations(spark, base_dir), "make_translations")
    content = [str(table_fingerprint(table)) for table in (lines, translations)]
    return run_forecast_job(spark, lines, translations, job_dir(spark, "forecast-job", base_dir, *content))
