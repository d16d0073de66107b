"""Station jobs: the catalog, radius pairs, exposure, local and blended risk, reports.

Each job takes a Spark session and a folder holding ``trips.parquet``,
``crashes.parquet`` and ``crash_vehicles.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.operators import reports as RP
from riderisk.operators import risk as R
from riderisk.operators import spatial as S
from riderisk.operators import stations as ST
from riderisk.operators import trips as T
from riderisk.plans import pipeline as PL
from riderisk.session import scratch_path
from riderisk.sources.tables import read_trips


def stations_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Per start-station id: chosen name, exact median start location and ride count."""
    return PL.stations_by_id(spark, folder)


def station_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Every start-station id mapped to the id kept after merging equal names."""
    return ST.station_aliases(PL.stash(PL.stations_by_id(spark, folder)))


def station_catalog(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The deduplicated station table (one station per name), saved with its alias table.

    Both tables are written under ``out`` (a fresh folder under the shared checkpoint
    root by default); the stations are returned as read back from storage.
    """
    out = out or scratch_path(spark, "stations")
    by_id = PL.stash(PL.stations_by_id(spark, folder))
    PL.save_table(ST.station_aliases(by_id), f"{out.rstrip('/')}/station_aliases")
    return PL.save_table(ST.station_catalog(by_id), f"{out.rstrip('/')}/stations")


def pricing_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Rides that are priced: a located start at a kept catalog station."""
    trips = read_trips(spark, folder)
    catalog = PL.station_catalog_from(trips)
    return T.parse_trip_times(T.pricing_trips(trips, catalog)).select(
        "ride_id", "start_station_id", "member_casual", "started_at")


def pricing_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Ride records kept and removed by the located-start and known-station steps."""
    trips = read_trips(spark, folder)
    ids = PL.station_catalog_from(trips).select(
        F.col("station_id").alias("start_station_id"), F.lit(True).alias("_known"))
    from riderisk.operators.joins import join_small
    flagged = join_small(trips, ids, "start_station_id", "left")
    return RP.step_funnel(flagged, [("read", F.lit(True)), ("located", T.located_start()),
                                    ("known_station", F.coalesce(F.col("_known"), F.lit(False)))])


def _points_and_crashes(spark: SparkSession, folder: str):
    trips = read_trips(spark, folder)
    catalog = PL.station_catalog_from(trips)
    return ST.station_points(catalog), PL.clean_crashes(spark, folder)


def crash_station_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every (station, clean collision) within 250 web-Mercator units, strictly."""
    points, clean = _points_and_crashes(spark, folder)
    return S.mercator_radius_pairs(points, clean.select("collision_id", "latitude", "longitude"))


def crash_station_pairs_ground(spark: SparkSession, folder: str) -> DataFrame:
    """Every (station, clean collision) within 250 ground metres by great-circle distance."""
    points, clean = _points_and_crashes(spark, folder)
    return S.ground_radius_pairs(points, clean.select("collision_id", "latitude", "longitude"))


def station_crash_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per station point: nearby crash counts, injuries and severity ratios."""
    return PL.station_scores(spark, folder).exposure


def local_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per station point: the floored, weighted min-max score of nearby crash measures."""
    return PL.station_scores(spark, folder).local


def trip_end_local_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Rides between known stations with their end station's local risk."""
    trips = read_trips(spark, folder)
    scores = PL.score_stations(trips, PL.clean_crashes(spark, folder))
    return R.trip_end_local_risk(T.destination_trips(trips), scores.local)


def destination_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: mean local risk where its rides end (own score without rides) and the blend."""
    return PL.station_scores(spark, folder).destination


def station_risk_scores(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The fourteen-column station risk table, saved to ``out`` and returned from storage."""
    out = out or scratch_path(spark, "station-risk")
    return PL.save_table(PL.station_scores(spark, folder).station_risk, out)


def _risk(spark: SparkSession, folder: str) -> DataFrame:
    return PL.station_scores(spark, folder).station_risk


def destination_lift(spark: SparkSession, folder: str) -> DataFrame:
    """How far blending moved station scores: mean, extremes and counts beyond 0.05."""
    return RP.destination_lift(_risk(spark, folder))


def top_risk_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The ten stations with the highest blended risk, with their crash measures."""
    return RP.top_risk_stations(_risk(spark, folder), 10)


def station_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, range and exact quartiles of local and blended scores."""
    return RP.station_risk_summary(_risk(spark, folder))


def station_risk_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty equal-width bins of blended station scores with station counts."""
    return RP.histogram(_risk(spark, folder), "risk_score", 30, "stations")


def risk_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """P25/P75 of local and blended scores and how many stations lie strictly above P75."""
    return RP.risk_thresholds(_risk(spark, folder))


def station_risk_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Low / medium / high tier and colour of every station at the blended-score quartiles."""
    return RP.station_risk_tiers(_risk(spark, folder)).select("station_id", "risk_score", "tier", "color")


def station_risk_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Map-layer rows per located station: tier, colour, marker radius and tooltip measures."""
    return RP.station_risk_layer(_risk(spark, folder))


def station_risk_scores_ground(spark: SparkSession, folder: str) -> DataFrame:
    """The station risk table with crashes counted within 250 ground metres (great circle)."""
    return PL.score_stations(read_trips(spark, folder), PL.clean_crashes(spark, folder),
                             metric="ground").station_risk


def corridor_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Bicycle crashes along the straight line of every ridden station pair, for each direction."""
    trips = read_trips(spark, folder)
    catalog = PL.station_catalog_from(trips)
    bike = S.mercator_points(PL.bike_crashes(spark, folder), "collision_id")
    return R.corridor_risk(R.ride_pairs(T.destination_trips(trips)), ST.station_points(catalog), bike)
