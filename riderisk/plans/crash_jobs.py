"""Collision jobs: parsing, cleaning, bicycle selection, profiles, the time grid.

Each job takes a Spark session and a folder holding ``crashes.parquet`` and
``crash_vehicles.parquet`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riderisk.operators import crashes as C
from riderisk.operators import reports as RP
from riderisk.operators import spatial as S
from riderisk.plans import pipeline as PL
from riderisk.sources.tables import read_crashes, read_vehicles


def crash_time_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Date, hour of day and ISO weekday of every collision."""
    return C.crash_time_parts(read_crashes(spark, folder))


def crash_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """One wall-clock timestamp per collision from the date and unpadded time text."""
    return C.crash_timestamps(read_crashes(spark, folder))


def crashes_in_year(spark: SparkSession, folder: str) -> DataFrame:
    """Collisions of the default calendar year."""
    return C.crashes_in_year(read_crashes(spark, folder))


def crashes_in_box(spark: SparkSession, folder: str) -> DataFrame:
    """Collisions inside the city bounding box."""
    return C.crashes_in_box(read_crashes(spark, folder))


def bike_collision_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Collisions with at least one bicycle-like vehicle record."""
    return C.bike_collision_ids(read_vehicles(spark, folder))


def crash_bike_vehicle_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every collision with its bicycle-vehicle flag."""
    return C.flag_bike_vehicles(read_crashes(spark, folder).select("collision_id"),
                                read_vehicles(spark, folder))


def clean_crash_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean collisions (year, box, parsed time, bicycle flags): the preprocessing output."""
    return PL.clean_crashes(spark, folder)


def bike_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Clean collisions involving a bicycle by the five-test rule."""
    return PL.bike_crashes(spark, folder).select(
        "collision_id", "crash_date", "hour", "weekday", "cyclists_injured", "cyclists_killed")


def crash_scoring_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Clean collisions with the two-test bicycle flag and cyclist casualties."""
    return C.crash_scoring_inputs(PL.clean_crashes(spark, folder))


def crash_cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept and removed by the year, box and bicycle steps."""
    crashes, vehicles = read_crashes(spark, folder), read_vehicles(spark, folder)
    flagged = C.flag_bike_vehicles(C.with_crash_time(crashes), vehicles)
    return RP.step_funnel(flagged, C.crash_cleaning_steps(crashes, vehicles))


def casualty_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Bicycle crashes and the cyclists injured and killed in them."""
    return RP.casualty_totals(PL.bike_crashes(spark, folder))


def crash_borough_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Bicycle crashes per borough (null borough as UNKNOWN)."""
    return RP.crash_borough_profile(PL.bike_crashes(spark, folder))


def crash_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Bicycle crashes per hour of day; crashes without an hour drop."""
    return RP.crash_hour_profile(PL.bike_crashes(spark, folder))


def crash_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Bicycle crashes per ISO weekday, with the weekday's short name."""
    return RP.crash_weekday_profile(PL.bike_crashes(spark, folder))


def crash_mercator_points(spark: SparkSession, folder: str) -> DataFrame:
    """Located clean collisions in web-Mercator metres."""
    return S.mercator_points(PL.clean_crashes(spark, folder), "collision_id")


def crash_hotspot_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Clean collisions per 250-unit web-Mercator cell."""
    return S.hotspot_grid(S.mercator_points(PL.clean_crashes(spark, folder), "collision_id"))


def temporal_multiplier_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Bicycle crashes and the premium time multiplier for all 168 hour-weekday cells."""
    return PL.temporal_grid(spark, folder)


def temporal_week_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The time multiplier as 24 hour rows by Monday..Sunday columns."""
    return RP.week_matrix(PL.temporal_grid(spark, folder), "hour", "dow", "temporal_multiplier")


def crash_week_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bicycle crashes per (hour, dow) cell, all 168 cells."""
    return PL.temporal_grid(spark, folder).select("hour", "dow", "accident_count")



def preprocess_crash_files(spark: SparkSession, crash_csv: str, vehicle_csv: str, out: str,
                           year: int = C.DEFAULT_YEAR) -> DataFrame:
    """Clean the collision exports and save three tables under ``out``.

    ``crashes_clean``: collisions of ``year`` inside the box with parsed time and bicycle
    flags; ``crashes_bike``: the clean rows that pass the five-test bicycle rule;
    ``cleaning_funnel``: rows kept and removed per step. Returns the clean table.
    """
    from riderisk.sources.csvfiles import read_crash_csv, read_vehicle_csv
    base = out.rstrip("/")
    crashes, vehicles = read_crash_csv(spark, crash_csv), read_vehicle_csv(spark, vehicle_csv)
    clean = PL.save_table(C.clean_crashes(crashes, vehicles, year), f"{base}/crashes_clean")
    PL.save_table(C.bike_crashes(clean), f"{base}/crashes_bike")
    flagged = C.flag_bike_vehicles(C.with_crash_time(crashes), vehicles)
    PL.save_table(RP.step_funnel(flagged, C.crash_cleaning_steps(crashes, vehicles, year)),
                  f"{base}/cleaning_funnel")
    return clean
