"""Series of monthly sales: eligibility, chronological splits and summaries.

A series is one (Make, Body_Type) pair of clean sales.  Only rows with a
readable month take part; several rows may share a month (different period
spellings, or makes merged by translation), so months are counted distinct
and ranked densely.

Scale: after cleaning, a series holds at most one row per period spelling
and month, so windows partitioned by series are small however large the raw
input; one shuffle on the series key serves the rank, the month count and the
series origin together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions import month_index
from salescast.operators.clean import dated

SERIES_KEYS = ("Make", "Body_Type")
MIN_PERIODS = 16


def with_month_rank(
    clean: DataFrame, keys: tuple[str, ...] = SERIES_KEYS, partitions: int | None = None
) -> DataFrame:
    """Dated clean rows with ``_r`` (dense rank of the month in its series),
    ``_n`` (distinct months of the series) and ``_origin`` (its first month).

    With ``partitions``, rows are hash-partitioned by series into exactly that
    many partitions first; the windows (and a later per-series step on the
    same keys) reuse that partitioning, and adaptive execution will not merge
    it into fewer tasks -- wanted when each series is expensive downstream.
    """
    ordered = Window.partitionBy(*keys).orderBy("Year_Month")
    whole = Window.partitionBy(*keys)
    rows = dated(clean)
    if partitions:
        rows = rows.repartition(partitions, *keys)
    return (
        rows.withColumn("_r", F.dense_rank().over(ordered))
        .withColumn("_n", F.max("_r").over(whole))
        .withColumn("_origin", F.min("Year_Month").over(whole))
    )


def eligible_series(
    clean: DataFrame, keys: tuple[str, ...] = SERIES_KEYS, min_periods: int = MIN_PERIODS
) -> DataFrame:
    """Every dated clean row of series with at least ``min_periods`` distinct
    months (consecutive or not), columns unchanged."""
    return with_month_rank(clean, keys).where(F.col("_n") >= min_periods).select(*clean.columns)


def split_label(rank: F.Column, months: F.Column, train: int = 8, validation: int = 9) -> F.Column:
    """'Train' for the first floor(8n/10) months, 'Validation' up to
    floor(9n/10), 'Test' after (fractions in tenths, exact integer maths)."""
    return (
        F.when(rank <= F.floor(months * train / 10), F.lit("Train"))
        .when(rank <= F.floor(months * validation / 10), F.lit("Validation"))
        .otherwise(F.lit("Test"))
    )


def chronological_split(
    clean: DataFrame,
    keys: tuple[str, ...] = SERIES_KEYS,
    min_periods: int = MIN_PERIODS,
    partitions: int | None = None,
) -> DataFrame:
    """Rows of eligible series labelled ``Split`` by their month's position;
    rows of one month share a split.  Keeps ``_origin`` for time features."""
    ranked = with_month_rank(clean, keys, partitions).where(F.col("_n") >= min_periods)
    return ranked.withColumn("Split", split_label(F.col("_r"), F.col("_n"))).drop("_r", "_n")


def series_summary(
    clean: DataFrame, keys: tuple[str, ...] = SERIES_KEYS, min_periods: int = MIN_PERIODS
) -> DataFrame:
    """``Months`` (distinct readable months) and ``Rows`` (clean rows, null
    months included) per series with at least ``min_periods`` months,
    longest histories first."""
    counts = clean.groupBy(*keys).agg(F.count_distinct("Year_Month").alias("Months"), F.count(F.lit(1)).alias("Rows"))
    return longest_first(counts.where(F.col("Months") >= min_periods), keys)


def longest_first(summary: DataFrame, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """A series summary by falling months and rows, then key."""
    return summary.orderBy(F.col("Months").desc(), F.col("Rows").desc(), *[F.col(k).asc() for k in keys])


def series_origin(clean: DataFrame, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """First readable month of each series."""
    return dated(clean).groupBy(*keys).agg(F.min("Year_Month").alias("first_month"))


def series_gap_report(clean: DataFrame, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Observed month range of each series and the months inside it without sales."""
    return (
        dated(clean)
        .groupBy(*keys)
        .agg(
            F.min("Year_Month").alias("first_month"),
            F.max("Year_Month").alias("last_month"),
            F.count_distinct("Year_Month").alias("months"),
        )
        .withColumn(
            "span_months",
            month_index(F.col("last_month")) - month_index(F.col("first_month")) + F.lit(1),
        )
        .withColumn("missing_months", F.col("span_months") - F.col("months"))
    )


def approx_series_month_counts(clean: DataFrame, keys: tuple[str, ...] = SERIES_KEYS, lg_k: int = 14) -> DataFrame:
    """Exact ``rows`` and estimated distinct months (``months_approx``) per series.

    Uses mergeable HLL sketches (lg_k=14: about 0.8% standard error, and exact
    coupon counting while a series holds few months), so the estimate is
    partially aggregated map-side and never needs a per-series set of months.
    """
    return (
        dated(clean)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.unix_date("Year_Month"), lg_k)).alias("months_approx"),
        )
    )


def approx_quantiles(
    df: DataFrame, key: str, value: str, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Exact ``rows`` and approximate quantiles ``p50``, ``p90``, ``p99`` of
    ``value`` per ``key``: each an observed value whose rank is within
    ``rows / accuracy`` of the exact rank (Greenwald-Khanna summaries, merged
    across partitions)."""
    names = [f"p{round(q * 100):d}" for q in quantiles]
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(value, list(quantiles), accuracy).alias("_q"),
    )
    return agg.select(key, "rows", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)])


def split_bands(splits: DataFrame, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Per series and split: first and last month, lowest units minus 1 and
    highest units plus 1 -- the band drawn behind a forecast chart."""
    return splits.groupBy(*keys, "Split").agg(
        F.min("Year_Month").alias("first_month"),
        F.max("Year_Month").alias("last_month"),
        (F.min("Units_Sold") - 1).cast("long").alias("band_low"),
        (F.max("Units_Sold") + 1).cast("long").alias("band_high"),
    )


def select_series(
    df: DataFrame, chosen: DataFrame, keys: tuple[str, ...] = SERIES_KEYS, at_most: int | None = None
) -> DataFrame:
    """Rows of ``df`` that belong to the series listed in ``chosen``.  When
    ``chosen`` is known to hold at most ``at_most`` rows (a top-k), it is
    broadcast; otherwise adaptive execution picks the join."""
    wanted = chosen.select(*keys).distinct()
    if at_most is not None:
        wanted = F.broadcast(wanted)
    return df.join(wanted, list(keys), "left_semi")


def filter_splits(df: DataFrame, splits: tuple[str, ...] = ("Validation", "Test")) -> DataFrame:
    """Rows whose ``Split`` is one of ``splits``."""
    return df.where(F.col("Split").isin(*splits))


def union_splits(*frames: DataFrame) -> DataFrame:
    """Stack split frames by column name, keeping duplicates."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
