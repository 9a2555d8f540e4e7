"""Calendar features and model input vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.operators.series import SERIES_KEYS

TIME_FEATURES = ("Year", "Month", "Month_Since_Start")


def _add_calendar(df: DataFrame, origin: F.Column) -> DataFrame:
    return (
        df.withColumn("Year", F.year("Year_Month").cast("long"))
        .withColumn("Month", F.month("Year_Month").cast("long"))
        .withColumn(
            "Month_Since_Start",
            (F.col("Year") - F.year(origin)) * 12 + (F.col("Month") - F.month(origin)),
        )
    )


def time_features(df: DataFrame, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Add ``Year``, ``Month`` and ``Month_Since_Start``: calendar months since
    the first month of the row's series (gaps count).  Reuses an ``_origin``
    column when the split step already computed it on the same window."""
    if "_origin" in df.columns:
        origin = F.col("_origin")
        out = _add_calendar(df, origin)
    else:
        out = _add_calendar(
            df.withColumn("_origin", F.min("Year_Month").over(Window.partitionBy(*keys))), F.col("_origin")
        )
    return out.drop("_origin")


def time_features_global(df: DataFrame) -> DataFrame:
    """The same features measured from the earliest readable month of the
    whole table.  The origin is a scalar subquery: one aggregate, broadcast
    as a single value, with no single-partition window over the facts.
    All three are null for rows without a readable month."""
    origin = df.agg(F.min("Year_Month")).scalar()
    return _add_calendar(df, origin)


def _indicator(column: str):
    """Element function: 1.0 where the vocabulary entry equals the row's value."""
    return lambda v: F.when(v == F.col(column), F.lit(1.0)).otherwise(F.lit(0.0))


def feature_vectors(
    splits: DataFrame,
    keys: tuple[str, ...] = SERIES_KEYS,
    categorical: tuple[str, ...] = SERIES_KEYS,
) -> DataFrame:
    """``features``: one-hot indicators of ``categorical`` followed by the
    three time features, as doubles.

    Each indicator block covers the values seen in the series' Train rows,
    sorted; a value not seen in training gets all zeros.  Inside a series the
    key columns are constant, so the blocks reduce to ``[1.0, 1.0]``.
    """
    train_only = Window.partitionBy(*keys)
    vocab_cols = []
    out = splits
    for c in categorical:
        vocab = f"_vocab_{c}"
        out = out.withColumn(
            vocab,
            F.array_sort(F.collect_set(F.when(F.col("Split") == "Train", F.col(c))).over(train_only)),
        )
        vocab_cols.append(F.transform(F.col(vocab), _indicator(c)))
    numeric = F.array(*[F.col(c).cast("double") for c in TIME_FEATURES])
    return out.withColumn("features", F.concat(*vocab_cols, numeric)).drop(*[f"_vocab_{c}" for c in categorical])
