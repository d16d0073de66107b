"""Ride jobs: parsing, populations, features, exploration reports, the input audit.

Each job takes a Spark session and a folder holding ``trips.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.operators import reports as RP
from riderisk.operators import trips as T
from riderisk.sources.tables import read_trips

LANDED_COLUMNS = [
    "ride_id", "rideable_type", "started_at", "ended_at", "start_station_name",
    "start_station_id", "end_station_name", "end_station_id", "start_lat", "start_lng",
    "end_lat", "end_lng", "member_casual", "source_archive", "source_member", "start_year",
    "start_month",
]


def trip_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed start and end times and the duration in minutes of every ride."""
    return T.trip_durations(read_trips(spark, folder))


def plausible_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Rides lasting one to 180 minutes."""
    return T.plausible_trips(read_trips(spark, folder)).select("ride_id", "duration_min")


def exploration_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The exploration population: plausible duration and all four coordinates."""
    return T.exploration_trips(read_trips(spark, folder)).select(
        "ride_id", "start_station_name", "member_casual", "started_at", "duration_min",
        "start_lat", "start_lng")


def destination_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The destination population: both station ids present."""
    return T.destination_trips(read_trips(spark, folder))


def trip_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar, rush-hour and rider-type features of every ride."""
    return T.trip_features(read_trips(spark, folder))


def trip_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle start-to-end distance of every ride."""
    return T.trip_distances(read_trips(spark, folder))


def trip_rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Ride records per archive and CSV member."""
    return T.trip_rows_per_file(read_trips(spark, folder))


def landed_trip_table(spark: SparkSession, folder: str) -> DataFrame:
    """The typed trip table with start year and month, from an exported trips table."""
    return T.landed_trips(read_trips(spark, folder)).select(*LANDED_COLUMNS)


def first_member_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rides of the first CSV member of each monthly archive only."""
    return T.first_member_only(T.landed_trips(read_trips(spark, folder))).select(
        "ride_id", "started_at", "ended_at", "start_station_id", "end_station_id",
        "member_casual", "source_archive", "source_member")


def trip_cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Ride records kept and removed by the duration and coordinate steps."""
    parsed = T.parse_trip_times(read_trips(spark, folder))
    return RP.step_funnel(parsed, [("read", F.lit(True)), ("duration", T.plausible()),
                                   ("coordinates", T.all_coordinates())])


def _exploration(spark: SparkSession, folder: str) -> DataFrame:
    return T.exploration_trips(read_trips(spark, folder))


def rider_share(spark: SparkSession, folder: str) -> DataFrame:
    """Exploration rides and their share per rider type."""
    return RP.rider_share(_exploration(spark, folder))


def trip_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each rider type's exploration rides in each hour (all 24 hours listed)."""
    rides = _exploration(spark, folder).withColumn("hour", F.hour("started_at"))
    return RP.rider_time_profile(rides, "hour", list(range(24)))


def trip_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each rider type's exploration rides on each ISO weekday."""
    rides = _exploration(spark, folder).withColumn("weekday", F.weekday("started_at") + 1)
    return RP.rider_time_profile(rides, "weekday", list(range(1, 8)))


def trip_month_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each rider type's exploration rides in each month."""
    rides = _exploration(spark, folder).withColumn("month", F.month("started_at"))
    return RP.rider_time_profile(rides, "month", list(range(1, 13)))


def station_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per start-station name: rides, casual rate and median location of exploration rides."""
    return RP.station_activity(_exploration(spark, folder))


def top_start_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty busiest start-station names among exploration rides."""
    return RP.top_start_stations(_exploration(spark, folder), 20)


def station_volume_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Map rows sizing each start station by exploration ride volume."""
    return RP.station_volume_layer(RP.station_activity(_exploration(spark, folder)))


def ingest_trip_archives(spark: SparkSession, pattern: str, out: str,
                         first_only: bool = False) -> DataFrame:
    """Land every ride record of every archive member matching ``pattern`` into ``out``.

    The typed table is written partitioned by start year and month (an overwrite, so a
    rerun after a stop lands each member exactly once) and returned from storage. With
    ``first_only`` only the first CSV member of each archive is read.
    """
    from riderisk.plans.pipeline import save_table
    from riderisk.sources.archives import read_trip_archives
    typed = T.landed_trips(read_trip_archives(spark, pattern, first_only)).select(*LANDED_COLUMNS)
    return save_table(typed, out, partition_by=["start_year", "start_month"]).select(*LANDED_COLUMNS)
