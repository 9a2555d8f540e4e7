"""Cleaning of raw monthly sales into the clean sales table.

Rules, in order:

1. Make and Body_Type are trimmed of U+0020 (case kept); rows where either
   is null or empty, or where Units_Sold is null, are *incomplete*.
2. Units are parsed leniently (``leading_integer``); rows whose units are not
   a positive 64-bit integer are *not_positive*.
3. The period is canonicalised (``canonical_period``) and rows are
   deduplicated per (trimmed Make, trimmed Body_Type, canonical period),
   keeping one row with the most units; the others are *duplicate*.
4. Survivors whose canonical period is null or shorter than 7 characters
   are *bad_period*.
5. The make is normalised through the translation lookup, ``MakeID`` comes
   from the make dimension, and the month is the first day of the period's
   ``yyyy-MM`` month (null when that is not a real month).

Scale: deduplication keeps only the maximum per key, so it runs as a hash
aggregate with map-side partial aggregation -- a make that holds a third of
all rows is reduced on the map side before anything is shuffled.
Translation and ids are joined after deduplication, on far fewer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.functions import (
    canonical_period,
    is_usable_period,
    leading_integer,
    period_month_start,
    trim_spaces,
)
from salescast.operators.dimension import make_dimension, normalise_names

DEDUP_KEYS = ("_make", "_body", "_period")
CLEAN_COLUMNS = ("MakeID", "Make", "Body_Type", "Year_Month", "Units_Sold")


def with_parsed_fields(raw: DataFrame) -> DataFrame:
    """Add the parsed cleaning fields to every raw row: ``_make``, ``_body``,
    ``_period``, ``_units`` and ``_stage`` (the early rejection reason,
    null when the row goes on to deduplication)."""
    parsed = (
        raw.withColumn("_make", trim_spaces("Make"))
        .withColumn("_body", trim_spaces("Body_Type"))
        .withColumn("_period", canonical_period(F.col("Year_Month")))
        .withColumn("_units", leading_integer(F.col("Units_Sold")))
    )
    incomplete = (
        F.col("_make").isNull()
        | (F.col("_make") == "")
        | F.col("_body").isNull()
        | (F.col("_body") == "")
        | F.col("Units_Sold").isNull()
    )
    not_positive = F.col("_units").isNull() | (F.col("_units") <= 0)
    return parsed.withColumn(
        "_stage",
        F.when(incomplete, F.lit("incomplete")).when(not_positive, F.lit("not_positive")),
    )


def deduplicated(raw: DataFrame) -> DataFrame:
    """One row per dedup key with a usable period: ``_make``, ``_body``,
    ``_period`` and ``Units_Sold`` (the largest units of the key)."""
    parsed = with_parsed_fields(raw.select("Make", "Body_Type", "Year_Month", "Units_Sold"))
    return (
        parsed.where(F.col("_stage").isNull() & is_usable_period(F.col("_period")))
        .groupBy(*DEDUP_KEYS)
        .agg(F.max("_units").alias("Units_Sold"))
    )


def clean_from_deduplicated(
    kept: DataFrame, translations: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Turn deduplicated keys into clean sales rows: translate, attach
    ``MakeID``, parse the month."""
    named = normalise_names(kept, translations, "_make", "Make")
    dim = dimension.select(F.col("MakeID"), F.col("Make_Normalised").alias("_dim_name"))
    return named.join(dim, named["Make"] == dim["_dim_name"], "left").select(
        F.col("MakeID"),
        F.col("Make"),
        F.col("_body").alias("Body_Type"),
        period_month_start(F.col("_period")).alias("Year_Month"),
        F.col("Units_Sold"),
    )


def key_table(raw: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per dedup key of *every* raw row: ``_make``, ``_body``, ``_period`` and
    ``Units_Sold``, the largest valid units (null when the key has none).

    Keys of rejected rows are kept, so the table also holds every trimmed
    make name; it is the state that continuous and incremental cleaning keep,
    and both the make dimension and the kept rows derive from it.  Columns named
    in ``by`` divide the keys further.
    """
    parsed = with_parsed_fields(raw.select("Make", "Body_Type", "Year_Month", "Units_Sold", *by))
    return parsed.groupBy(*DEDUP_KEYS, *by).agg(
        F.max(F.when(F.col("_stage").isNull(), F.col("_units"))).alias("Units_Sold")
    )


def kept_keys(keys: DataFrame) -> DataFrame:
    """Keys that survive cleaning: valid units and a usable period."""
    return keys.where(
        F.col("Units_Sold").isNotNull()
        & is_usable_period(F.col("_period"))
        & (F.col("_make") != "")
        & (F.col("_body") != "")
    )


def clean_from_keys(keys: DataFrame, translations: DataFrame, dimension: DataFrame | None = None) -> DataFrame:
    """Clean sales from a key table (see ``key_table``); the dimension
    defaults to the one numbering every name in it."""
    if dimension is None:
        names = keys.select(F.col("_make").alias("Make")).distinct()
        dimension = make_dimension(names, translations)
    return clean_from_deduplicated(kept_keys(keys), translations, dimension)


def clean_sales(raw: DataFrame, translations: DataFrame, dimension: DataFrame | None = None) -> DataFrame:
    """The clean sales table: ``MakeID, Make, Body_Type, Year_Month, Units_Sold``.

    ``dimension`` defaults to the make dimension of ``raw``; pass a stored
    one to reuse it.  Rows that keep an unreadable month stay, with a null
    ``Year_Month`` (reports count them; modelling leaves them out).
    """
    dim = dimension if dimension is not None else make_dimension(raw, translations)
    return clean_from_deduplicated(deduplicated(raw), translations, dim)


def rejection_counts(raw: DataFrame) -> DataFrame:
    """``reason, rows``: how many raw rows each cleaning rule rejects, each row
    counted under the first rule that rejects it.

    One pass: rows are counted per (dedup key, early reason) with map-side
    partial aggregation; every survivor key then contributes ``rows - 1``
    duplicates and, when its period is unusable, one bad_period row.
    """
    parsed = with_parsed_fields(raw.select("Make", "Body_Type", "Year_Month", "Units_Sold"))
    per_key = parsed.groupBy(*DEDUP_KEYS, "_stage").agg(F.count(F.lit(1)).alias("_n"))
    survivor = F.col("_stage").isNull()
    pairs = F.array(
        F.struct(F.coalesce(F.col("_stage"), F.lit("duplicate")).alias("reason"),
                 F.when(survivor, F.col("_n") - 1).otherwise(F.col("_n")).alias("rows")),
        F.struct(F.lit("bad_period").alias("reason"),
                 F.when(survivor & ~is_usable_period(F.col("_period")), F.lit(1)).otherwise(F.lit(0))
                 .cast("long").alias("rows")),
    )
    return (
        per_key.select(F.inline(pairs))
        .groupBy("reason")
        .agg(F.sum("rows").cast("long").alias("rows"))
        .where(F.col("rows") > 0)
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Every rejected raw row with all its columns and its ``reason``.

    Survivors of the early rules are tagged with a row id; the kept row of
    each key is found with a partial ``max(struct(units, id))`` aggregate
    (skew-proof), and every other survivor of the key is a duplicate.
    """
    cols = raw.columns
    parsed = with_parsed_fields(raw.withColumn("_row", F.monotonically_increasing_id()))
    early = parsed.where(F.col("_stage").isNotNull()).select(*cols, F.col("_stage").alias("reason"))
    survivors = parsed.where(F.col("_stage").isNull())
    winners = survivors.groupBy(*DEDUP_KEYS).agg(
        F.max(F.struct("_units", "_row"))["_row"].alias("_kept_row")
    ).withColumnsRenamed({k: f"{k}_w" for k in DEDUP_KEYS})
    cond = [survivors[k].eqNullSafe(winners[f"{k}_w"]) for k in DEDUP_KEYS]
    late = survivors.join(winners, cond, "inner").select(
        *cols,
        F.when(F.col("_row") != F.col("_kept_row"), F.lit("duplicate"))
        .when(~is_usable_period(F.col("_period")), F.lit("bad_period"))
        .alias("reason"),
    ).where(F.col("reason").isNotNull())
    return early.unionByName(late)


def dated(clean: DataFrame) -> DataFrame:
    """Clean rows with a readable month, the input of every series operator."""
    return clean.where(F.col("Year_Month").isNotNull())


def duplicate_series_months(clean: DataFrame) -> DataFrame:
    """Dated (Make, Body_Type, Year_Month) keys that hold two or more clean rows."""
    return (
        dated(clean)
        .groupBy("Make", "Body_Type", "Year_Month")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("Units_Sold").cast("long").alias("units"))
        .where(F.col("rows") >= 2)
    )


def invalid_period_rows(clean: DataFrame) -> DataFrame:
    """Per series, the clean rows that kept an unreadable (null) month."""
    return (
        clean.where(F.col("Year_Month").isNull())
        .groupBy("Make", "Body_Type")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("Units_Sold").cast("long").alias("units"))
    )


def unused_dimension_ids(dimension: DataFrame, clean: DataFrame) -> DataFrame:
    """Dimension entries whose ``MakeID`` no clean row uses."""
    used = clean.select("MakeID").where(F.col("MakeID").isNotNull()).distinct()
    return dimension.join(used, "MakeID", "left_anti").select("MakeID", "Make_Normalised")


def monthly_panel(clean: DataFrame) -> DataFrame:
    """Units and clean-row count per (MakeID, Make, Body_Type, month); gaps
    are not filled and rows without a readable month are left out."""
    return (
        dated(clean)
        .groupBy("MakeID", "Make", "Body_Type", "Year_Month")
        .agg(F.sum("Units_Sold").cast("long").alias("Units_Sold"), F.count(F.lit(1)).alias("rows"))
    )
