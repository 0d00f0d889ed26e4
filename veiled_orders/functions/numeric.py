"""Exact decimal arithmetic for shares and means.

Spark's ``avg`` over a decimal rounds the mean to (scale + 4) places before any later ``round``,
so a true mean of 0.00499975 would come out as 0.01 after rounding to 2 places. Means here are
computed from an exact integer total and a count, and rounded half away from zero once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from veiled_orders.functions._col import ColumnOrName, as_col

_INT38 = "decimal(38,0)"


def freight_pct(freight: ColumnOrName, price: ColumnOrName) -> Column:
    """``freight / price * 100`` rounded half away from zero to 1 place, as a double.

    NULL when either is NULL or the price is 0; not capped at 100. The quotient is a
    decimal with 15 places, far finer than any rounding boundary of two cent amounts.
    """
    return F.round(F.try_divide(as_col(freight) * F.lit(100), as_col(price)), 1).cast("double")


def freight_pct_exact(freight: ColumnOrName, price: ColumnOrName) -> Column:
    """``freight / price * 100`` as an unrounded decimal(38,15); NULL as in :func:`freight_pct`."""
    return F.try_divide(as_col(freight) * F.lit(100), as_col(price)).cast("decimal(38,15)")


def unscaled(c: ColumnOrName, scale: int) -> Column:
    """The value times 10^scale as an exact integer decimal (for ints use scale 0)."""
    return (as_col(c).cast(f"decimal(38,{scale})") * F.lit(10**scale)).cast(_INT38)


def rounded_quotient(
    total_unscaled: Column, count: Column, places: int, input_scale: int = 0, precision: int = 10
) -> Column:
    """Round ``total / count`` half away from zero to ``places``.

    ``total_unscaled`` is an exact integer sum of values scaled by 10^input_scale. The result is
    ``decimal(precision, places)``, NULL when ``count`` is 0 or NULL. Only integer arithmetic is
    used: q = (2|N| + D) div (2D) with N the total in units of 10^-places.
    """
    total = total_unscaled.cast(_INT38)
    n = count.cast(_INT38)
    if places >= input_scale:
        num = total * F.lit(10 ** (places - input_scale))
        den = n
    else:
        num = total
        den = n * F.lit(10 ** (input_scale - places))
    x = (F.abs(num) * F.lit(2) + den).cast(_INT38)
    y = (den * F.lit(2)).cast(_INT38)
    q = F.try_divide(x - F.try_mod(x, y), y).cast(_INT38)
    signed = F.when(num < 0, -q).otherwise(q)
    value = (signed.cast(f"decimal(38,{places})") / F.lit(10**places)).cast(f"decimal({precision},{places})")
    return F.when(n > 0, value)


def rounded_mean(c: ColumnOrName, places: int, input_scale: int = 0, precision: int = 10) -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded half away from zero to ``places``.

    ``input_scale`` is the number of decimal places of the input (0 for integers, 2 for money).
    NULL when there is no non-NULL value.
    """
    col = as_col(c)
    return rounded_quotient(F.sum(unscaled(col, input_scale)), F.count(col), places, input_scale, precision)
