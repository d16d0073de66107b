"""Ride parsing, durations, the three ride populations and per-ride features.

The populations differ on purpose:

* exploration: plausible duration (1-180 min) and all four coordinates present;
* destination: both station ids present, no time test;
* pricing: a located start at a station kept by the catalog, no duration filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riderisk.functions import duration_minutes, haversine_km, iso_weekday, parse_wallclock

# Plausible ride length in minutes, both ends inclusive.
PLAUSIBLE_MINUTES = (1.0, 180.0)
# Rush hours: 07:00-09:59 and 17:00-19:59.
RUSH_HOURS = [7, 8, 9, 17, 18, 19]


def parse_trip_times(trips: DataFrame) -> DataFrame:
    """Replace the start and end text by zone-less timestamps and add ``duration_min``; parsed ones stay."""
    text = [c for c in ("started_at", "ended_at") if dict(trips.dtypes)[c] == "string"]
    return (trips
            .withColumns({c: parse_wallclock(c) for c in text})
            .withColumn("duration_min", duration_minutes(F.col("started_at"), F.col("ended_at"))))


def trip_durations(trips: DataFrame) -> DataFrame:
    """Ride id, parsed start and end, and duration in minutes of every ride."""
    return parse_trip_times(trips).select("ride_id", "started_at", "ended_at", "duration_min")


def plausible(lo: float = PLAUSIBLE_MINUTES[0], hi: float = PLAUSIBLE_MINUTES[1]) -> Column:
    """True for a duration between ``lo`` and ``hi`` minutes inclusive."""
    return F.coalesce(F.col("duration_min").between(F.lit(lo), F.lit(hi)), F.lit(False))


def all_coordinates() -> Column:
    """True when all four ride coordinates are present."""
    return (F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull()
            & F.col("end_lat").isNotNull() & F.col("end_lng").isNotNull())


def located_start() -> Column:
    """True when the start station id and both start coordinates are present."""
    return (F.col("start_station_id").isNotNull() & F.col("start_lat").isNotNull()
            & F.col("start_lng").isNotNull())


def plausible_trips(trips: DataFrame, lo: float = PLAUSIBLE_MINUTES[0],
                    hi: float = PLAUSIBLE_MINUTES[1]) -> DataFrame:
    """Rides lasting ``lo`` to ``hi`` minutes inclusive; null durations drop; repeats stay."""
    return parse_trip_times(trips).where(plausible(lo, hi))


def exploration_trips(trips: DataFrame) -> DataFrame:
    """Exploration population: plausible duration and all four coordinates (zeros count as present)."""
    return parse_trip_times(trips).where(plausible() & all_coordinates())


def destination_trips(trips: DataFrame) -> DataFrame:
    """Destination population: both station ids present."""
    return (trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
            .select("ride_id", "start_station_id", "end_station_id"))


def pricing_trips(trips: DataFrame, station_ids: DataFrame) -> DataFrame:
    """Pricing population: located start whose id is a kept catalog ``station_id``.

    ``station_ids`` is the catalog's id column; it has one row per station and is
    joined with a broadcast when its size allows (see ``joins.semi_join_small``).
    """
    from riderisk.operators.joins import semi_join_small
    located = trips.where(located_start())
    ids = station_ids.select(F.col("station_id").alias("start_station_id"))
    return semi_join_small(located, ids, "start_station_id")


def add_time_keys(trips: DataFrame, ts: str = "started_at") -> DataFrame:
    """Hour of day and ISO day of week of a parsed start time (null when it is null)."""
    return (trips.withColumn("hour_of_day", F.hour(ts))
            .withColumn("day_of_week", iso_weekday(ts)))


def trip_features(trips: DataFrame) -> DataFrame:
    """Calendar and rush-hour features of every ride, and the rider type as 0/1."""
    parsed = parse_trip_times(trips)
    hour = F.hour("started_at")
    return parsed.select(
        "ride_id",
        hour.alias("hour_of_day"),
        iso_weekday("started_at").alias("day_of_week"),
        F.month("started_at").alias("month"),
        F.when(hour.isNotNull(), hour.isin(RUSH_HOURS).cast("int")).alias("is_rush_hour"),
        F.when(F.col("member_casual").isNotNull(),
               (F.col("member_casual") == "casual").cast("int")).alias("user_type_encoded"))


def trip_distances(trips: DataFrame) -> DataFrame:
    """Great-circle distance from the start to the end point of every ride."""
    return trips.select("ride_id", haversine_km("start_lat", "start_lng", "end_lat", "end_lng")
                        .alias("distance_km"))


def trip_rows_per_file(trips: DataFrame) -> DataFrame:
    """Ride records per archive and CSV member (the input audit)."""
    return trips.groupBy("source_archive", "source_member").agg(F.count(F.lit(1)).alias("rows"))


def first_member_only(trips: DataFrame) -> DataFrame:
    """Rows of the first CSV member of each archive (member name ending in ``_1.csv``)."""
    return trips.where(F.col("source_member").endswith("_1.csv"))


def archive_month(col: str = "source_archive") -> Column:
    """Month number encoded in an archive name such as ``202507-tripdata.zip``."""
    return F.regexp_extract(F.col(col), r"^[0-9]{4}([0-9]{2})", 1).try_cast("int")


def landed_trips(trips: DataFrame) -> DataFrame:
    """Typed trip table: parsed times plus ``start_year``/``start_month`` partition columns."""
    parsed = (trips
              .withColumn("started_at", parse_wallclock("started_at"))
              .withColumn("ended_at", parse_wallclock("ended_at")))
    return (parsed.withColumn("start_year", F.year("started_at"))
            .withColumn("start_month", F.month("started_at")))
