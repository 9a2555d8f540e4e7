"""Make-name translation and the make dimension.

A make name is normalised by looking up its space-trimmed spelling in the
translation table; unknown names keep their trimmed spelling.  The make
dimension numbers every normalised name seen in raw sales, null and ''
included, 1..n in binary (code point) order with null first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions import trim_spaces
from salescast.operators.joins import broadcast_if_small


def translation_lookup(translations: DataFrame) -> DataFrame:
    """One row per trimmed translation key: ``_key`` and its ``_translation``.

    Keys are trimmed of U+0020; rows with a null key are ignored.  A key held
    by several rows maps to its smallest non-null translation, so the lookup
    never multiplies the rows it is joined to.
    """
    return (
        translations.select(trim_spaces("Make").alias("_key"), F.col("Make_English"))
        .where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.min("Make_English").alias("_translation"))
    )


def normalise_names(df: DataFrame, translations: DataFrame, key_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the translation of the already-trimmed ``key_col``,
    else ``key_col`` itself.  The lookup is broadcast after a size check, so
    the rows of ``df`` are never shuffled for it."""
    lookup = broadcast_if_small(translation_lookup(translations))
    return (
        df.join(lookup, df[key_col] == lookup["_key"], "left")
        .withColumn(out_col, F.coalesce(F.col("_translation"), F.col(key_col)))
        .drop("_key", "_translation")
    )


def dense_ids(df: DataFrame, col: str, id_col: str) -> DataFrame:
    """Number the distinct text values of ``col`` 1..n in binary order, null first.

    Values are numbered within their first two bytes, which keep the order, and
    a table of at most 65,794 prefix counts supplies the offsets.  No step
    depends on how rows are partitioned.  ``df`` must already hold each value once.
    """
    prefixed = df.select(col).withColumn("_prefix", F.substring(F.col(col).cast("binary"), 1, 2))
    order = F.col("_prefix").asc_nulls_first()
    counts = prefixed.groupBy("_prefix").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(F.col("_prefix").alias("_start"), F.coalesce(before, F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_prefix").orderBy(F.col(col).asc_nulls_first()))
    return (
        prefixed.withColumn("_place", place)
        .join(F.broadcast(offsets), F.col("_prefix").eqNullSafe(F.col("_start")))
        .select((F.col("_offset") + F.col("_place")).cast("long").alias(id_col), F.col(col))
    )


def make_dimension(raw: DataFrame, translations: DataFrame) -> DataFrame:
    """``MakeID``, ``Make_Normalised`` for every normalised make of ``raw``,
    before any filtering.  Distinct trimmed names are reduced map-side first,
    so only the (small) set of names is shuffled and translated."""
    names = raw.select(trim_spaces("Make").alias("_trimmed")).distinct()
    normalised = normalise_names(names, translations, "_trimmed", "Make_Normalised")
    return dense_ids(normalised.select("Make_Normalised").distinct(), "Make_Normalised", "MakeID")


def translate_makes(raw: DataFrame, translations: DataFrame) -> DataFrame:
    """Every raw row with its ``record_id``, raw ``Make`` and ``Make_Normalised``."""
    trimmed = raw.select("record_id", "Make", trim_spaces("Make").alias("_trimmed"))
    return normalise_names(trimmed, translations, "_trimmed", "Make_Normalised").select(
        "record_id", "Make", "Make_Normalised"
    )


def unmatched_makes(raw: DataFrame, translations: DataFrame) -> DataFrame:
    """Trimmed, non-empty raw make names that no trimmed lookup key matches,
    with the number of raw rows carrying each."""
    counts = (
        raw.select(trim_spaces("Make").alias("Make"))
        .where(F.col("Make").isNotNull() & (F.col("Make") != ""))
        .groupBy("Make")
        .agg(F.count(F.lit(1)).alias("raw_rows"))
    )
    keys = broadcast_if_small(translation_lookup(translations).select("_key"))
    return counts.join(keys, counts["Make"] == keys["_key"], "left_anti")


def lookup_key_conflicts(translations: DataFrame) -> DataFrame:
    """Trimmed translation keys held by two or more rows, how many distinct
    translations they carry and the one that cleaning uses (the smallest)."""
    return (
        translations.select(trim_spaces("Make").alias("Make"), "Make_English")
        .where(F.col("Make").isNotNull())
        .groupBy("Make")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_distinct("Make_English").alias("translations"),
            F.min("Make_English").alias("chosen"),
        )
        .where(F.col("entries") >= 2)
    )
