"""Text column expressions used by cleaning and CSV loading.

Every function returns a JVM-side ``Column`` so the work stays inside
whole-stage code generation; none of them needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that a delivered CSV uses for "no value"; they load as null.
NULL_TOKENS = ("NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")


def trim_spaces(col: Column | str) -> Column:
    """Remove U+0020 spaces at both ends and nothing else (tabs, U+3000 stay)."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def title_case(col: Column | str) -> Column:
    """Title-case a short name: a letter at the start or after a non-letter is
    upper case, every other letter lower case (``UNITS_SOLD`` -> ``Units_Sold``).

    Spark's ``initcap`` only starts words after spaces, so the rule is spelled
    out with a higher-order function over character positions.  Meant for
    header names, not for bulk data.
    """
    s = F.col(col) if isinstance(col, str) else col
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))),
                lambda i: F.when(
                    (i == 1) | ~s.substr(i - 1, F.lit(1)).rlike(r"^\p{L}$"),
                    F.upper(s.substr(i, F.lit(1))),
                ).otherwise(F.lower(s.substr(i, F.lit(1)))),
            ),
            "",
        )
    )


def csv_fields(line: Column, delimiter: str) -> Column:
    """Split one CSV line into its raw fields, read from left to right.

    A field that starts with a double quote goes on to its closing quote, whatever
    delimiters lie between, or to the end of the line if there is none.  Quotes
    elsewhere are ordinary characters.  Trailing empty fields are kept.  Fields
    still carry their quotes; see ``csv_unquote``.
    """
    mark = delimiter_pattern(delimiter)
    field = rf'{QUOTED}(?:"[^{mark}]*+|\z)|[^{mark}]*+'
    return F.regexp_extract_all(F.concat(F.lit(delimiter), line), F.lit(f"{mark}({field})"), F.lit(1))


# An opening quote and the text after it, up to the first quote that is not doubled.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+'


def delimiter_pattern(delimiter: str) -> str:
    """Regular expression that matches the delimiter literally."""
    return "\\" + delimiter if delimiter in r".^$|?*+()[]{}\\" else delimiter


def csv_unquote(field: Column) -> Column:
    """Strip the quotes of a quoted field and turn each doubled quote in it into one.

    Text between the closing quote and the delimiter is kept as it is."""
    inner = F.regexp_extract(field, f"^{QUOTED}", 0)
    rest = field.substr(F.length(inner) + 2, F.length(field))
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(inner.substr(F.lit(2), F.length(inner)), F.lit('""'), F.lit('"')), rest),
    ).otherwise(field)


def null_if_token(value: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null for an empty field or one of the missing-value tokens, else the text."""
    return F.when((value == F.lit("")) | value.isin(*tokens), F.lit(None).cast("string")).otherwise(value)
