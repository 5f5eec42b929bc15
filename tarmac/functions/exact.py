"""Exact decimal rounding of a quotient, half away from zero.

Spark divides decimals to a limited result scale (at least 6 digits) and then
`round` rounds again, so rounding `a / b` can be off by one unit when the
quotient sits just below a half. Here numerator and denominator are whole
numbers and the rounded quotient is an integer division,

    units = floor((2·|n|·10^p + d) / (2·d)),   result = sign(n) · units · 10^-p,

whose floor is made exact by one integer correction. Every operand is a
`decimal(38,0)`, so no comparison rescales implicitly.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

INT = "decimal(38,0)"


def as_int(c: Column) -> Column:
    """An integer-valued number as `decimal(38,0)` (exact for values that are whole)."""
    return c.cast(INT)


def exact_floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for whole a >= 0 and b > 0, exactly.

    Spark's decimal quotient is rounded at its result scale, so its floor can
    be one too high when a / b sits just below a whole number; one
    multiplication detects and corrects that.
    """
    c = as_int(F.floor(a / b))
    return F.when(c * b > a, c - F.lit(1).cast(INT)).otherwise(c)


def round_quotient(num: Column, den: Column, precision: int, places: int) -> Column:
    """round(num / den, places) as decimal(precision, places), half away from zero.

    `num` and `den` must be whole numbers (any numeric type). NULL when `den` is
    NULL or not positive, or when the result does not fit the type.
    """
    n = as_int(num)
    d = as_int(den)
    two = F.lit(2).cast(INT)
    a = two * F.abs(n) * F.lit(10**places).cast(INT) + d
    units = exact_floor_div(a, two * d)
    unit = F.lit(Decimal(1).scaleb(-places)).cast(f"decimal({places + 1},{places})")
    signed = F.when(n < 0, -units).otherwise(units)
    return F.when(d > 0, (signed * unit).try_cast(f"decimal({precision},{places})"))
