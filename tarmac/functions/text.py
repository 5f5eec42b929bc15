"""Column expressions for reading raw text: blanks, numbers, timestamps, payloads.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation. Values are never cast leniently: a pattern decides whether a
text is a number or a timestamp, and only then is it cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac import settings

# Working precision for parsed numbers: 10 integer and 10 fraction digits.
DECIMAL_10 = "decimal(20,10)"
# Fares for comparisons: 26 integer digits, with room for a sum and a difference.
WIDE_DECIMAL_10 = "decimal(36,10)"
# For values judged against small bounds: 30 fraction digits, and a numeric text
# that doesn't fit has 9 or more integer digits.
FINE_DECIMAL = "decimal(38,30)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_trim(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 only; a no-break space stays."""
    return F.trim(col(c), F.lit(" "))


def is_blank(c: str | Column) -> Column:
    """NULL or nothing but ASCII spaces. Never NULL itself."""
    return F.coalesce(ascii_trim(c) == F.lit(""), F.lit(True))


def is_numeric(c: str | Column) -> Column:
    """The untrimmed text wholly matches the plain-decimal pattern; NULL is not numeric."""
    return F.coalesce(col(c).rlike(settings.NUMERIC_PATTERN), F.lit(False))


def parse_decimal(c: str | Column, decimal_type: str = DECIMAL_10) -> Column:
    """The numeric text as a decimal rounded half away from zero to its scale.

    NULL when the text is not numeric or does not fit the type.
    """
    return F.when(is_numeric(c), col(c).try_cast(decimal_type))


def is_negative(c: str | Column) -> Column:
    """A numeric text below zero, however large or small: a minus sign and a digit other than 0."""
    return is_numeric(c) & col(c).rlike("^-.*[1-9]")


def parse_timestamp(c: str | Column) -> Column:
    """Zoneless timestamp of a `YYYY-MM-DD HH:MM:SS` text naming a real instant, else NULL.

    The layout guard rejects a `T` separator and other layouts; the cast then
    rejects impossible days and hour 24. No time zone shift applies.
    """
    guarded = F.coalesce(col(c).rlike(settings.DATETIME_PATTERN), F.lit(False))
    return F.when(guarded, col(c).try_cast("timestamp_ntz"))


def whole_smallint(c: str | Column) -> Column:
    """A numeric text as a small integer when it is a whole number in range, else NULL."""
    whole = F.coalesce(col(c).rlike(r"^[+-]?[0-9]+([.]0+)?\z"), F.lit(False))
    return F.when(whole, F.regexp_extract(col(c), "^[+-]?[0-9]+", 0).try_cast("smallint"))


def json_payload(pairs: list[tuple[str, str]]) -> Column:
    """JSON object text of raw values, keeping NULLs as JSON null.

    `pairs` lists (key, column) in output order.
    """
    return F.to_json(
        F.struct(*[F.col(c).alias(k) for k, c in pairs]),
        {"ignoreNullFields": "false"},
    )


def labelled(label: str, c: str | Column) -> Column:
    """`label=<raw>`; NULL when the raw value is NULL."""
    return F.concat(F.lit(label + "="), col(c))
