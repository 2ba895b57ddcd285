"""Numeric coercions between vendor doubles and stored six-decimal values.

Stored measures are ``decimal(18,6)``. Spark's decimal cast rounds half away
from zero, which is the rounding the stored tables use, so every stored value
goes through :func:`dec6` last. ``try_cast`` turns NaN, infinities and values
beyond the type's range into NULL instead of failing under ANSI mode.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.schemas import DEC_SQL


def dec6(c: Column) -> Column:
    """Round to six decimals, half away from zero; NULL for NaN or overflow."""
    return c.try_cast(DEC_SQL)


def to_price(c: Column) -> Column:
    """A vendor price (double) as a stored price: NaN and NULL give NULL."""
    return dec6(c)


def to_volume(c: Column) -> Column:
    """A vendor volume (double) as a whole share count, truncated toward zero."""
    return c.try_cast("bigint")


def exact_mean(window_sum: Column, n: int) -> Column:
    """``window_sum / n`` without rounding, for the lengths the signals use.

    The sum of six-decimal values times the terminating decimal ``1/n`` (0.05,
    0.02, 0.005, ...) is exact, so means stay exact until they are stored.
    """
    inverse = Decimal(1) / Decimal(n)
    if inverse * n != 1:
        raise ValueError(f"1/{n} has no finite decimal form; use a rounding mean")
    return window_sum * F.lit(inverse)
