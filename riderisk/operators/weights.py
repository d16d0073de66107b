"""Aggregates over rides, or over cells that each stand for many equal rides.

All rides of one pricing cell (start station, hour, weekday, rider type) have the same factors
and premium. Reports therefore read one row per cell, whose column ``rides`` holds the number of
rides; a table without that column has one ride per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ride_count(df: DataFrame, where: Column | None = None) -> Column:
    """Aggregate: the number of rides, or of those for which ``where`` holds."""
    rides = F.col("rides") if "rides" in df.columns else F.lit(1)
    return F.coalesce(F.sum(rides if where is None else F.when(where, rides)), F.lit(0)).cast("bigint")


def ride_mean(df: DataFrame, value: Column | str) -> Column:
    """Aggregate: the mean of ``value`` over the rides that have one."""
    value = F.col(value) if isinstance(value, str) else value
    if "rides" not in df.columns:
        return F.avg(value)
    return F.try_divide(F.sum(value * F.col("rides")), F.sum(F.when(value.isNotNull(), F.col("rides"))).cast("double"))
