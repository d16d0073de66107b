"""Gaussian kernel density curves per group, computed as a Spark job.

Per group with n >= 2 values and sample standard deviation s > 0:

    h = s * n^(-1/5)
    x_1..x_1000 evenly spaced from min - (max - min)/2 to max + (max - min)/2
    density(x) = sum_i exp(-((x - v_i) / h)^2 / 2) / (n * h * sqrt(2 pi))

Values are first reduced to (group, value, count), so repeated values are evaluated
once. Each distinct value is then paired only with the curve points within 40
bandwidths of it: beyond that the kernel term is below the smallest double and
evaluates to exactly 0, so skipping those points does not change any result.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.operators.weights import ride_count
from riderisk.session import materialize

# Number of points of each density curve.
CURVE_POINTS = 1000
# Kernel terms farther than this many bandwidths underflow to exactly 0.0 in doubles.
CUTOFF_BANDWIDTHS = 40.0


def kde_by_group(df: DataFrame, group: str, value: str, groups: list[str],
                 points: int = CURVE_POINTS, bin_width: float | None = None) -> DataFrame:
    """Density curves of ``value`` for each listed ``group`` value.

    With ``bin_width`` the values are rounded to bins of that width before the kernel
    sum (an approximation); n, s, h and the x points still come from the exact values.
    """
    vals = df.where(F.col(group).isin(groups) & F.col(value).isNotNull())
    # One pass over the rows: (group, value, count), stored because the statistics, the
    # kernel sums and the binning all read it.
    freq = materialize(vals.groupBy(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v"))
                       .agg(ride_count(df).alias("_c")))
    stats = weighted_stats(freq, "_g", "_v", "_c")
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0)).select(
        "_g", "_n", (F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))).alias("_h"),
        (F.col("_min") - F.lit(0.5) * (F.col("_max") - F.col("_min"))).alias("_lo"),
        (F.col("_max") + F.lit(0.5) * (F.col("_max") - F.col("_min"))).alias("_hi"))
    stats = stats.withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1)))

    if bin_width:
        freq = (freq.withColumn("_v", F.round(F.col("_v") / F.lit(float(bin_width)))
                                * F.lit(float(bin_width)))
                .groupBy("_g", "_v").agg(F.sum("_c").alias("_c")))

    # stats has one row per listed group: a fixed, tiny table.
    with_stats = freq.join(F.broadcast(stats), "_g", "inner")
    reach = F.lit(CUTOFF_BANDWIDTHS) * F.col("_h")
    first = F.greatest(F.lit(1), F.floor((F.col("_v") - reach - F.col("_lo")) / F.col("_step")).cast("int"))
    last = F.least(F.lit(points), F.ceil((F.col("_v") + reach - F.col("_lo")) / F.col("_step")).cast("int") + 2)
    spread = (with_stats.where(first <= last)
              .select("_g", "_v", "_c", "_h", "_lo", "_hi", "_step",
                      F.explode(F.sequence(first, last)).alias("point")))
    x = _x_at(F.col("point"), points)
    z = (x - F.col("_v")) / F.col("_h")
    sums = spread.groupBy("_g", "point").agg(
        F.sum(F.col("_c") * F.exp(F.lit(-0.5) * z * z)).alias("_sum"))

    curve = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    out = curve.join(sums, ["_g", "point"], "left")
    norm = F.col("_n").cast("double") * F.col("_h") * F.lit(math.sqrt(2.0 * math.pi))
    return out.select(F.col("_g").alias(group), "point", _x_at(F.col("point"), points).alias("x"),
                      (F.coalesce(F.col("_sum"), F.lit(0.0)) / norm).alias("density"))


def weighted_stats(freq: DataFrame, group: str, value: str, count: str) -> DataFrame:
    """Per group from (value, count) rows: n, sample standard deviation, min and max.

    The deviation is computed in two passes over the small count table (mean first, then
    the sum of squared deviations), which keeps it accurate for values far from zero.
    """
    base = freq.groupBy(group).agg(
        F.sum(count).alias("_n"), (F.sum(F.col(count) * F.col(value)) / F.sum(count)).alias("_mean"),
        F.min(value).alias("_min"), F.max(value).alias("_max"))
    # base has one row per group.
    spread = freq.join(F.broadcast(base.select(group, "_mean")), group).groupBy(group).agg(
        F.sum(F.col(count) * (F.col(value) - F.col("_mean")) * (F.col(value) - F.col("_mean")))
        .alias("_ss"))
    return base.join(spread, group).select(
        group, "_n", "_min", "_max",
        F.when(F.col("_n") > 1, F.sqrt(F.col("_ss") / (F.col("_n") - 1).cast("double"))).alias("_s"))


def _x_at(point, points: int):
    return F.when(point == points, F.col("_hi")).otherwise(
        F.col("_lo") + (point - 1).cast("double") * F.col("_step"))
