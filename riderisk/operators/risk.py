"""Station risk: nearby-crash exposure, local score, destination blend.

local_risk   = max(floor, 0.4 mm(bike crashes) + 0.4 mm(cyclist casualties) + 0.2 mm(all crashes))
risk_score   = w * local + (1 - w) * mean local risk of the end stations of outgoing rides

mm is min-max scaling over all scored stations (0 for a constant column). The
min and max are a one-row aggregate whose values are attached as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.functions import haversine_km, mercator_x, mercator_y, min_max_scaled, ratio_or_zero
from riderisk.operators.joins import join_small, with_scalars
from riderisk.operators.spatial import DEFAULT_RADIUS, corridor_counts
from riderisk.session import materialize

# Weights of the three scaled measures in the local score, and its floor.
LOCAL_WEIGHTS = {"bike_accident_count": 0.4, "cyclist_injuries": 0.4, "accident_count": 0.2}
RISK_FLOOR = 0.10
# Weight of the station's own local score in the blended score.
LOCAL_WEIGHT = 0.70

EXPOSURE_COUNTS = ["accident_count", "bike_accident_count", "cyclist_injuries", "total_injuries"]


def station_exposure(stations: DataFrame, pairs: DataFrame, scoring: DataFrame) -> DataFrame:
    """Per station: crash counts and injuries of its radius pairs, zero without pairs, and ratios.

    ``stations``: one row per scored station (station_id); ``pairs``: (station_id,
    collision_id), optionally already carrying the scoring columns; ``scoring``:
    crash_scoring_inputs, joined only when the pairs lack its columns. The pairs are
    aggregated per station first, then left-joined, so stations without crashes stay.
    """
    return exposure_of_counts(stations, exposure_counts(pairs, scoring))


def exposure_counts(pairs: DataFrame, scoring: DataFrame) -> DataFrame:
    """The four crash measures of each station that has radius pairs; they add up over sets of crashes."""
    needed = ["is_bike", "cyclist_injuries", "persons_injured"]
    if all(c in pairs.columns for c in needed):
        per_pair = pairs
    else:
        per_pair = pairs.join(scoring.select("collision_id", *needed), "collision_id", "inner")
    return per_pair.groupBy("station_id").agg(
        F.count("collision_id").alias("accident_count"),
        F.count_if(F.col("is_bike")).alias("bike_accident_count"),
        F.sum("cyclist_injuries").alias("cyclist_injuries"),
        F.sum(F.coalesce(F.col("persons_injured"), F.lit(0))).alias("total_injuries"))


def exposure_of_counts(stations: DataFrame, counts: DataFrame) -> DataFrame:
    """Every station with its four crash measures, zero where ``counts`` has none, and their ratios."""
    joined = stations.select("station_id").join(counts, "station_id", "left")
    filled = joined.select("station_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                           for c in EXPOSURE_COUNTS])
    return filled.select(
        "station_id", *EXPOSURE_COUNTS,
        ratio_or_zero(F.col("cyclist_injuries"), F.col("bike_accident_count")).alias("bike_severity"),
        ratio_or_zero(F.col("total_injuries"), F.col("accident_count")).alias("severity_score"),
        ratio_or_zero(F.col("bike_accident_count"), F.col("accident_count")).alias("bike_accident_rate"))


def local_risk_scores(exposure: DataFrame, weights: dict[str, float] | None = None,
                      floor: float = RISK_FLOOR) -> DataFrame:
    """Min-max scale each measure over all stations, weight them and apply the floor."""
    weights = weights or LOCAL_WEIGHTS
    bounds = exposure.agg(*[F.min(c).cast("double").alias(f"_min_{c}") for c in weights],
                          *[F.max(c).cast("double").alias(f"_max_{c}") for c in weights])
    with_bounds = with_scalars(exposure, bounds)
    score = None
    for c, w in weights.items():
        term = F.lit(float(w)) * min_max_scaled(F.col(c).cast("double"), F.col(f"_min_{c}"),
                                                F.col(f"_max_{c}"))
        score = term if score is None else score + term
    return with_bounds.select("station_id", F.greatest(F.lit(float(floor)), score)
                              .alias("local_risk_score"))


def trip_end_local_risk(destination_trips: DataFrame, local: DataFrame) -> DataFrame:
    """Rides between two known stations with the local risk of their end station."""
    ends = local.select(F.col("station_id").alias("end_station_id"),
                        F.col("local_risk_score").alias("end_local_risk"))
    return join_small(destination_trips, ends, "end_station_id", "inner").select(
        "ride_id", "start_station_id", "end_station_id", "end_local_risk")


def ride_pairs(destination_trips: DataFrame) -> DataFrame:
    """Rides per start and end station: all that the destination scores need to know of them."""
    return destination_trips.groupBy("start_station_id", "end_station_id").agg(F.count(F.lit(1)).alias("rides"))


def destination_risk(local: DataFrame, pairs: DataFrame, local_weight: float = LOCAL_WEIGHT) -> DataFrame:
    """Mean end-station local risk per start station (own local risk without rides), then the blend.

    ``pairs`` are the ``ride_pairs``, so new crashes change the scores without another pass over the rides.
    """
    ends = local.select(F.col("station_id").alias("end_station_id"), F.col("local_risk_score").alias("end_local_risk"))
    per_start = join_small(pairs, ends, "end_station_id").groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.sum("rides").alias("matched_trips"),
        (F.sum(F.col("rides") * F.col("end_local_risk")) / F.sum("rides")).alias("_mean_end"))
    joined = local.join(per_start, "station_id", "left")
    matched = F.coalesce(F.col("matched_trips"), F.lit(0)).cast("bigint")
    dest = F.when(matched > 0, F.col("_mean_end")).otherwise(F.col("local_risk_score"))
    return joined.select(
        "station_id", "local_risk_score", matched.alias("matched_trips"),
        dest.alias("destination_risk_score")).withColumn(
        "risk_score", blend(F.col("local_risk_score"), F.col("destination_risk_score"), local_weight))


def blend(local, destination, local_weight: float = LOCAL_WEIGHT):
    """``w * local + (1 - w) * destination``, with ``1 - w`` computed in doubles."""
    return F.lit(float(local_weight)) * local + F.lit(1.0 - float(local_weight)) * destination


STATION_RISK_COLUMNS = [
    "station_id", "name", "latitude", "longitude", "accident_count", "bike_accident_count",
    "cyclist_injuries", "total_injuries", "bike_severity", "severity_score", "bike_accident_rate",
    "local_risk_score", "destination_risk_score", "risk_score",
]


def station_risk_table(catalog: DataFrame, exposure: DataFrame, dest: DataFrame) -> DataFrame:
    """The fourteen-column station risk table: catalog, exposure, local and blended scores.

    A catalog station without usable coordinates has no score and is left out.
    """
    return (catalog.join(exposure, "station_id")
            .join(dest.select("station_id", "local_risk_score", "destination_risk_score", "risk_score"), "station_id")
            .select(*STATION_RISK_COLUMNS))


def corridor_risk(pairs: DataFrame, stations: DataFrame, bike_points: DataFrame,
                  radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Rides, nearby bicycle crashes and length of every ridden pair of different located stations.

    ``pairs`` are ``ride_pairs``, ``bike_points`` bicycle crashes in map units. A crash counts if it lies
    within ``radius`` map units of the straight line between the stations. Both directions share one
    line, so its crashes are counted once.
    """
    def end(name: str, x: str) -> DataFrame:
        return stations.select(F.col("station_id").alias(name), F.col("latitude").alias(f"{x}_lat"),
                               F.col("longitude").alias(f"{x}_lng"))

    a, b = F.least("start_station_id", "end_station_id"), F.greatest("start_station_id", "end_station_id")
    ridden = pairs.where("start_station_id <> end_station_id").withColumns({"a": a, "b": b})
    lines = join_small(join_small(ridden.select("a", "b").distinct(), end("a", "a"), "a"), end("b", "b"), "b")
    lines = materialize(lines.select(
        "a", "b", haversine_km("a_lat", "a_lng", "b_lat", "b_lng").alias("length_km"), mercator_x("a_lng").alias("ax"),
        mercator_y("a_lat").alias("ay"), mercator_x("b_lng").alias("bx"), mercator_y("b_lat").alias("by")))
    counts = corridor_counts(lines.drop("length_km"), bike_points, radius)
    crashes = F.coalesce("points", F.lit(0)).cast("bigint")
    found = lines.select("a", "b", "length_km").join(counts, ["a", "b"], "left").withColumn("corridor_bike_crashes", crashes)
    return ridden.join(found, ["a", "b"]).select(
        "start_station_id", "end_station_id", F.col("rides").alias("trips"), "corridor_bike_crashes", "length_km",
        F.try_divide(F.col("corridor_bike_crashes").cast("double"), F.col("length_km")).alias("crashes_per_km"))
