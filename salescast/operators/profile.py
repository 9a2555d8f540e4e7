"""Profiling of a raw table before cleaning: shape, missing values, copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.operators.joins import MAX_BROADCAST_ROWS, bounded_rows


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``rows`` (repeats counted) and ``columns`` as stored."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns)).cast("long").alias("columns")
    )


def null_counts(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` columns with the most nulls (``column``, ``null_count``),
    ties broken by column name.  One scan computes every count; the result is
    unpivoted to one row per column."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.unpivot([], list(df.columns), "column", "null_count")
    return long.select("column", F.col("null_count").cast("long")).orderBy(
        F.col("null_count").desc(), F.col("column").asc()
    ).limit(k)


def exact_duplicates(df: DataFrame, max_repeated: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Groups of rows equal in every column (null equal to null) that occur
    two or more times: the row's values and ``copies``.

    Wide rows are not shuffled whole when copies are few: a first aggregate
    counts rows per 64-bit content hash (a few bytes per row, partially
    aggregated); when at most ``max_repeated`` hashes repeat, they are
    broadcast and only the rows carrying them are grouped on their full
    content, which settles hash collisions exactly.  When copies are many,
    one full-content aggregate (with map-side combining) is cheaper than a
    shuffle join, and is used instead.
    """
    cols = df.columns

    def full(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)

    hashed = df.withColumn("_h", F.xxhash64(*[F.col(c) for c in cols]))
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_h")
    if bounded_rows(repeated, max_repeated) is None:
        return full(df)
    return full(hashed.join(F.broadcast(repeated), "_h", "left_semi").select(*cols))


def preview(df: DataFrame, n: int = 5, order_by: tuple[str, ...] = ()) -> DataFrame:
    """The first ``n`` rows, repeatable when an order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
