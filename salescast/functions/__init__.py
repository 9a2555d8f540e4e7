"""Column expressions shared by the operators (all JVM-side built-ins)."""

from salescast.functions.dates import (
    canonical_period,
    is_usable_period,
    month_index,
    month_label,
    period_month_start,
    utc_day,
)
from salescast.functions.numbers import growth_pct, leading_integer
from salescast.functions.text import (
    NULL_TOKENS,
    csv_fields,
    csv_unquote,
    null_if_token,
    title_case,
    trim_spaces,
)

__all__ = [
    "NULL_TOKENS",
    "canonical_period",
    "csv_fields",
    "csv_unquote",
    "growth_pct",
    "is_usable_period",
    "leading_integer",
    "month_index",
    "month_label",
    "null_if_token",
    "period_month_start",
    "title_case",
    "trim_spaces",
    "utc_day",
]
