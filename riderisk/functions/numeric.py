"""Numeric helpers that behave the same on every engine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as double, 0.0 when the denominator is 0 (never NaN, never an error)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def round_half_up_cents(x: Column) -> Column:
    """Round a dollar amount to cents, ties away from zero for positives: floor(x*100 + 0.5)/100."""
    return F.floor(x * F.lit(100.0) + F.lit(0.5)).cast("double") / F.lit(100.0)


def clip(x: Column, lo: float, hi: float) -> Column:
    """Clip into [lo, hi], keeping null as null (``least``/``greatest`` alone would skip nulls)."""
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(x, F.lit(float(lo))), F.lit(float(hi))))


def min_max_scaled(x: Column, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo), 0.0 when the range is empty; null x stays null."""
    return F.when(x.isNull(), F.lit(None).cast("double")).when(
        hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))
