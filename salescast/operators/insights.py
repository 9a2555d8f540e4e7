"""Sales reports over clean sales: top makes, monthly trend and growth.

All reports aggregate first (hash aggregates with partial aggregation), so
the only rows that reach a sort or a window are one per make and month.
Top-k reports end in ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k followed by a k-row merge (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions import growth_pct, month_label
from salescast.operators.clean import dated


def top_totals(clean: DataFrame, key: str = "Make", k: int = 10) -> DataFrame:
    """The ``k`` keys with the largest total units (null months included);
    ties go to the smaller key."""
    return (
        clean.groupBy(key)
        .agg(F.sum("Units_Sold").cast("long").alias("Total_Sales"))
        .orderBy(F.col("Total_Sales").desc(), F.col(key).asc_nulls_first())
        .limit(k)
    )


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Total units per ``yyyy-MM`` month (null month included), ascending with null first."""
    return (
        clean.groupBy(month_label(F.col("Year_Month")).alias("YearMonth"))
        .agg(F.sum("Units_Sold").cast("long").alias("Total_Units"))
        .orderBy(F.col("YearMonth").asc_nulls_first())
    )


def trend_head(trend: DataFrame, n: int = 12) -> DataFrame:
    """The earliest ``n`` months of a trend, ascending (a null month sorts first)."""
    return trend.orderBy(F.col("YearMonth").asc_nulls_first()).limit(n)


def trend_tail(trend: DataFrame, n: int = 12) -> DataFrame:
    """The latest ``n`` months of a trend, returned in ascending order."""
    return (
        trend.orderBy(F.col("YearMonth").desc_nulls_last())
        .limit(n)
        .orderBy(F.col("YearMonth").asc_nulls_first())
    )


def monthly_totals(clean: DataFrame, key: str = "Make") -> DataFrame:
    """Units per ``key`` and ``yyyy-MM`` month (``ym``, null for unreadable months)."""
    return clean.groupBy(key, month_label(F.col("Year_Month")).alias("ym")).agg(
        F.sum("Units_Sold").cast("long").alias("monthly_units")
    )


def period_growth(monthly: DataFrame, key: str = "Make") -> DataFrame:
    """Growth of each key's month against its previous observed month.

    Months are ordered with the null month first, so it serves as the
    previous row of the first dated month; each key's first row is dropped.
    The window is partitioned by key over already-aggregated months, so no
    partition holds more than one key's months.
    """
    w = Window.partitionBy(key).orderBy(F.col("ym").asc_nulls_first())
    return (
        monthly.withColumn("prev_units", F.lag("monthly_units").over(w))
        .withColumn("_first", F.row_number().over(w) == 1)
        .where(~F.col("_first"))
        .select(
            key,
            "ym",
            "monthly_units",
            "prev_units",
            growth_pct(F.col("monthly_units"), F.col("prev_units")).alias("growth_pct"),
        )
    )


def top_growth(growth: DataFrame, key: str = "Make", k: int = 10) -> DataFrame:
    """The ``k`` key-months with the highest growth; a key may repeat."""
    return growth.orderBy(
        F.col("growth_pct").desc_nulls_last(), F.col(key).asc_nulls_first(), F.col("ym").asc_nulls_first()
    ).limit(k)


def yearly_shares(clean: DataFrame, key: str = "Make") -> DataFrame:
    """Units of each key and calendar year, their share of the year's total, and the
    key's place in it (equal units share a place).  Rows without a month are left out."""
    year = Window.partitionBy("Year")
    units = dated(clean).groupBy(F.year("Year_Month").cast("long").alias("Year"), key).agg(
        F.sum("Units_Sold").cast("long").alias("units")
    )
    return units.withColumn("share", F.col("units") / F.sum("units").over(year)).withColumn(
        "place", F.rank().over(year.orderBy(F.col("units").desc())).cast("long")
    )


def implausible_units(clean: DataFrame, keys: tuple[str, ...] = ("Make", "Body_Type"), times: int = 20) -> DataFrame:
    """Clean rows with at least ``times`` the median units of their series, and that ratio.

    The median is exact; it counts every row of the series, those without a month
    too.  After cleaning, a series is small enough for one window."""
    typical = F.median("Units_Sold").over(Window.partitionBy(*keys))
    rows = clean.select(*keys, "Year_Month", "Units_Sold", typical.alias("typical_units"))
    return rows.where(F.col("Units_Sold") >= times * F.col("typical_units")).withColumn(
        "ratio", F.col("Units_Sold") / F.col("typical_units")
    )
