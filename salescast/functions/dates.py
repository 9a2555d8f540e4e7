"""Month handling: period canonicalisation, month parsing and month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A readable month is four digits, a dash and a month number 01-12.
_MONTH_TEXT = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def canonical_period(period: Column) -> Column:
    """Canonical period text used as the deduplication key.

    When the text has at least 7 characters and its fifth is ``-`` or ``/``,
    every ``/`` becomes ``-`` (``2021/03`` -> ``2021-03``); any other text,
    null included, is kept as it is.
    """
    slashed = (F.length(period) >= 7) & F.substring(period, 5, 1).isin("-", "/")
    return F.when(slashed, F.replace(period, F.lit("/"), F.lit("-"))).otherwise(period)


def is_usable_period(canonical: Column) -> Column:
    """A canonical period survives cleaning when it is non-null with 7+ characters."""
    return canonical.isNotNull() & (F.length(canonical) >= 7)


def period_month_start(canonical: Column) -> Column:
    """First day of the ``yyyy-MM`` month in the first 7 characters, or null
    when those characters are not a real month (``2021-13``, ``2021-3-5``)."""
    head = F.substring(canonical, 1, 7)
    return F.when(
        head.rlike(_MONTH_TEXT),
        F.make_date(
            F.substring(head, 1, 4).cast("int"),
            F.substring(head, 6, 2).cast("int"),
            F.lit(1),
        ),
    )


def month_label(month: Column) -> Column:
    """``yyyy-MM`` text of a date; null stays null."""
    return F.date_format(month, "yyyy-MM")


def month_index(month: Column) -> Column:
    """Months since year 0 as a long, so differences count calendar months."""
    return F.year(month).cast("long") * 12 + F.month(month).cast("long")


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
