"""Numeric column expressions: lenient unit parsing and rounded growth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def leading_integer(text: Column) -> Column:
    """Parse a sales figure the way a lenient text-to-integer cast does.

    Thousands commas are removed first; then the optionally signed run of
    digits at the start (after whitespace) is read as a 64-bit integer:
    ``'12,345'`` -> 12345, ``' 12 '`` -> 12, ``'12.7'`` -> 12, ``'5 units'`` -> 5.
    Text without leading digits, or digits that overflow 64 bits, gives null.
    Uses ``try_cast`` so ANSI mode never raises on dirty input.
    """
    digits = F.regexp_extract(F.replace(text, F.lit(","), F.lit("")), r"^\s*([+-]?[0-9]+)", 1)
    return F.when(digits == F.lit(""), F.lit(None).cast("long")).otherwise(digits.try_cast("long"))


def growth_pct(current: Column, previous: Column) -> Column:
    """Percent change from ``previous`` to ``current``, rounded to two places,
    halves away from zero, computed exactly in integers:

        sign(d) * floor((20000*|d| + p) / (2p)) / 100   with d = current - previous, p = previous

    Floating ``round(100*d/p, 2)`` is not portable between engines; this is.
    Decimal(38,0) intermediates keep very large monthly totals from overflowing.
    A non-positive or missing previous value gives null.
    """
    d = (current - previous).cast("decimal(38,0)")
    p = previous.cast("decimal(38,0)")
    numerator = F.lit(20000).cast("decimal(38,0)") * F.abs(d) + p
    denominator = F.lit(2).cast("decimal(38,0)") * p
    # Exact floor division: the remainder is removed first, so the decimal
    # quotient is a whole number and no rounding of the division can creep in.
    steps = (numerator - F.pmod(numerator, denominator)) / denominator
    return F.when(
        previous.isNotNull() & (previous > 0),
        F.signum(d.cast("double")) * steps.cast("double") / F.lit(100.0),
    )
