"""Keeping saved collision tables and station scores up to date as late collision reports arrive.

Crash measures of a station are sums over collisions. A refresh therefore measures only the late
reports and the saved rows that they replace, and adds the difference to the saved sums; neither the
rides nor the whole crash history is joined again. A refresh writes a new folder and leaves the one
it reads as it was, so a stopped run is repeated and readers never see half of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.operators import crashes as C
from riderisk.operators import risk as R
from riderisk.operators import spatial as S
from riderisk.operators import stations as ST
from riderisk.operators.joins import join_small
from riderisk.plans import pipeline as PL
from riderisk.session import scratch_path
from riderisk.sources.tables import read_late_crashes, read_trips, read_vehicles


def save_station_model(scores: PL.StationScores, clean: DataFrame, out: str) -> None:
    """Save the clean and bicycle crashes, stations, rides per station pair and station scores under ``out``."""
    PL.save_table(clean, f"{out}/crashes_clean")
    PL.save_table(C.bike_crashes(clean), f"{out}/crashes_bike")
    PL.save_table(scores.catalog, f"{out}/stations")
    PL.save_table(scores.ride_pairs, f"{out}/ride_pairs")
    PL.save_table(scores.station_risk, f"{out}/station_risk")


def refresh_late_crashes(spark: SparkSession, saved: str, late: DataFrame, vehicles: DataFrame, out: str,
                         year: int = C.DEFAULT_YEAR, radius: float = S.DEFAULT_RADIUS, floor: float = R.RISK_FLOOR,
                         local_weight: float = R.LOCAL_WEIGHT) -> DataFrame:
    """Write to ``out`` the tables of ``saved`` with the ``late`` reports taken in; returns the station scores.

    A late report replaces the saved collision with its id, even if it then fails the year or box
    test. Giving the same reports again changes nothing. The options must be those of ``saved``.
    """
    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{saved}/{name}")

    clean = read("crashes_clean")
    # Both sides of the difference have at most one row per late report.
    late = PL.stash(C.one_report_each(late))
    added = PL.stash(C.clean_crashes(late, vehicles, year))
    replaced = PL.stash(join_small(clean, late.select("collision_id"), "collision_id", "left_semi"))
    after = PL.save_table(C.without_reports(clean, late).unionByName(added), f"{out}/crashes_clean")
    PL.save_table(C.bike_crashes(after), f"{out}/crashes_bike")

    catalog, pairs, before = (read(name) for name in ("stations", "ride_pairs", "station_risk"))
    points = ST.station_points(catalog)

    def measures(crashes: DataFrame, sign: int) -> DataFrame:
        counts = PL.crash_measures(points, C.crash_scoring_inputs(crashes), radius)
        return counts.select("station_id", *((F.lit(sign) * F.col(c)).alias(c) for c in R.EXPOSURE_COUNTS))

    counts = (before.select("station_id", *R.EXPOSURE_COUNTS).union(measures(added, 1)).union(measures(replaced, -1))
              .groupBy("station_id").agg(*(F.sum(c).alias(c) for c in R.EXPOSURE_COUNTS)))
    exposure = PL.stash(R.exposure_of_counts(points, counts))
    scores = R.destination_risk(R.local_risk_scores(exposure, floor=floor), pairs, local_weight)
    PL.save_table(catalog, f"{out}/stations")
    PL.save_table(pairs, f"{out}/ride_pairs")
    return PL.save_table(R.station_risk_table(catalog, exposure, scores), f"{out}/station_risk")


def score_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Crash count and blended score of every station before and after a refresh."""
    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select("station_id", F.col("accident_count").alias(f"accident_count_{name}"),
                            F.col("risk_score").alias(f"risk_score_{name}"))

    return side(before, "before").join(side(after, "after"), "station_id").select(
        "station_id", "accident_count_before", "accident_count_after", "risk_score_before", "risk_score_after",
        (F.col("risk_score_after") - F.col("risk_score_before")).alias("score_change"))


def late_crash_refresh(spark: SparkSession, folder: str, saved: str | None = None, out: str | None = None) -> DataFrame:
    """What late collision reports change in the station scores, one row per station.

    Without ``saved`` the station model is first built from ``folder`` and saved. The refreshed tables
    go to ``out``.
    """
    if saved is None:
        saved = scratch_path(spark, "station-model")
        clean = PL.clean_crashes(spark, folder)
        save_station_model(PL.score_stations(read_trips(spark, folder), clean), clean, saved)
    after = refresh_late_crashes(spark, saved, read_late_crashes(spark, folder), read_vehicles(spark, folder),
                                 out or scratch_path(spark, "station-model"))
    return score_changes(spark.read.parquet(f"{saved}/station_risk"), after)
