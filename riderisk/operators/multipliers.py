"""Time-of-week and rider-type multipliers of the premium.

* temporal: bicycle crashes per (hour, ISO weekday) cell divided by the mean over all
  168 cells (empty cells included), so the multipliers average 1; an empty cell has
  multiplier 0; with no bicycle crash at all every multiplier is 1.0.
* rider: a rider type's exact median ride duration over the overall median.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from riderisk.operators.joins import with_scalars
from riderisk.operators.quantiles import MIDPOINT, quantiles_from_counts


def week_cells(spark: SparkSession) -> DataFrame:
    """All 168 (hour 0-23, dow 1-7) cells; a fixed-size table."""
    cell = F.col("id")
    return spark.range(0, 24 * 7).select((cell / 7).cast("int").alias("hour"),
                                         (cell % 7 + 1).cast("int").alias("dow"))


def crash_week_counts(bike: DataFrame) -> DataFrame:
    """Bicycle crashes per (hour, dow) present; null hours or weekdays drop."""
    return (bike.where(F.col("hour").isNotNull() & F.col("weekday").isNotNull())
            .groupBy("hour", F.col("weekday").alias("dow"))
            .agg(F.count(F.lit(1)).alias("accident_count")))


def temporal_multiplier_grid(bike: DataFrame) -> DataFrame:
    """All 168 cells with their crash count and temporal multiplier."""
    cells = week_cells(bike.sparkSession)
    counts = crash_week_counts(bike)
    grid = (cells.join(F.broadcast(counts), ["hour", "dow"], "left")
            .select("hour", "dow", F.coalesce(F.col("accident_count"), F.lit(0))
                    .cast("bigint").alias("accident_count")))
    # The grid has exactly 168 rows, so a whole-table window here is one tiny task.
    mean = F.avg("accident_count").over(Window.partitionBy())
    mult = F.when(mean == 0, F.lit(1.0)).otherwise(F.col("accident_count").cast("double") / mean)
    return grid.select("hour", "dow", "accident_count", mult.alias("temporal_multiplier"))


def duration_counts(rides: DataFrame) -> DataFrame:
    """Rides per (rider type, duration); durations are whole seconds, so this table is small."""
    return (rides.where(F.col("duration_min").isNotNull())
            .groupBy("member_casual", "duration_min").agg(F.count(F.lit(1)).alias("rides")))


def median_trip_durations(rides: DataFrame) -> DataFrame:
    """Exact median duration per rider type (null its own group) and one total row."""
    return median_durations_from_counts(duration_counts(rides))


def median_durations_from_counts(counts: DataFrame) -> DataFrame:
    """Medians from (member_casual, duration_min, rides) counts.

    Each count is filed under its rider type and under the total, so both medians come
    from one pass of the exact-quantile operator.
    """
    tagged = (counts.select(F.explode(F.array(
                  F.struct(F.col("member_casual").alias("mc"), F.lit(False).alias("tot")),
                  F.struct(F.lit(None).cast("string").alias("mc"), F.lit(True).alias("tot"))))
                  .alias("_g"), "duration_min", "rides")
              .groupBy(F.col("_g.mc").alias("member_casual"), F.col("_g.tot").alias("is_total"),
                       "duration_min")
              .agg(F.sum("rides").alias("rides")))
    return quantiles_from_counts(tagged, ["member_casual", "is_total"], "duration_min", "rides",
                                 {"median_minutes": 0.5}, MIDPOINT, count_name="rides").select(
        "member_casual", "is_total", "rides", "median_minutes")


def rider_multipliers(medians: DataFrame) -> DataFrame:
    """Per rider type: median over the total median; null when either is null or the total is 0."""
    total = medians.where(F.col("is_total")).select(F.col("median_minutes").alias("_total"))
    per_type = medians.where(~F.col("is_total"))
    mult = F.when(F.col("_total") != 0, F.col("median_minutes") / F.col("_total"))
    return (with_scalars(per_type, total)
            .select("member_casual", "median_minutes", mult.alias("rider_multiplier")))
