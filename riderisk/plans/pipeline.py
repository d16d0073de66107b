"""Shared stages of the ride-risk pipeline, each a function of a folder of raw tables.

Small fitted tables (station catalog, local scores, station risk, time grid, rider
multipliers, raw-risk bounds) are materialized in the shared checkpoint folder:
they feed several branches of a plan and the broadcast size checks, and storing
them cuts lineage so a lost executor recomputes from the stored table rather
than from the raw scans.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.operators import crashes as C
from riderisk.operators import multipliers as M
from riderisk.operators import pricing as P
from riderisk.operators import risk as R
from riderisk.operators import spatial as S
from riderisk.operators import stations as ST
from riderisk.operators import trips as T
from riderisk.session import materialize
from riderisk.sources.tables import read_crashes, read_trips, read_vehicles


def stash(df: DataFrame) -> DataFrame:
    """Materialize a small intermediate table in the shared checkpoint folder."""
    return materialize(df)


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite a Parquet table and return it read back from storage."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


# ---- crashes -----------------------------------------------------------------------------------

def clean_crashes(spark: SparkSession, folder: str, year: int | None = C.DEFAULT_YEAR) -> DataFrame:
    """Clean collisions of ``folder`` (one year or all, inside the city box, with bicycle flags)."""
    return C.clean_crashes(read_crashes(spark, folder), read_vehicles(spark, folder), year)


def bike_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Clean collisions of ``folder`` that pass the five-test bicycle rule."""
    return C.bike_crashes(clean_crashes(spark, folder))


def temporal_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The 168-cell time-of-week grid of ``folder``'s bicycle crashes."""
    return M.temporal_multiplier_grid(bike_crashes(spark, folder))


# ---- stations ----------------------------------------------------------------------------------

def stations_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Per start-station id of ``folder``'s rides: name, median location, ride count."""
    return ST.stations_by_id(read_trips(spark, folder))


def station_catalog_from(trips: DataFrame) -> DataFrame:
    """The stored station catalog (one station per name) built from ``trips``."""
    return stash(ST.station_catalog(ST.stations_by_id(trips)))


def station_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The stored station catalog of ``folder``'s rides."""
    return station_catalog_from(read_trips(spark, folder))


def scoring_points(clean: DataFrame) -> DataFrame:
    """Crash scoring inputs with the location, one row per clean collision."""
    return C.crash_scoring_inputs(clean)


class StationScores:
    """Station tables of a set of rides and clean crashes; each is built and stored when first asked for.

    ``metric`` chooses the radius test: ``"mercator"`` map units or ``"ground"`` great-circle metres.
    """

    def __init__(self, trips: DataFrame, clean: DataFrame, radius: float = S.DEFAULT_RADIUS,
                 metric: str = "mercator", floor: float = R.RISK_FLOOR, local_weight: float = R.LOCAL_WEIGHT):
        if metric not in ("mercator", "ground"):
            raise ValueError(f"unknown metric {metric!r}; use 'mercator' or 'ground'")
        self.trips, self.clean, self.radius, self.metric = trips, clean, radius, metric
        self.floor, self.local_weight = floor, local_weight

    def variant(self, clean: DataFrame | None = None, radius: float | None = None) -> StationScores:
        """Scores of the same rides with other crashes or another radius; ride tables are built once."""
        other = StationScores(self.trips, self.clean if clean is None else clean, radius or self.radius, self.metric,
                              self.floor, self.local_weight)
        other.catalog, other.ride_pairs = self.catalog, self.ride_pairs
        return other

    @cached_property
    def catalog(self) -> DataFrame:
        """One station per name."""
        return station_catalog_from(self.trips)

    @cached_property
    def exposure(self) -> DataFrame:
        """Crash measures near each located station."""
        points, scoring = ST.station_points(self.catalog), scoring_points(self.clean)
        return stash(R.exposure_of_counts(points, crash_measures(points, scoring, self.radius, self.metric)))

    @cached_property
    def local(self) -> DataFrame:
        """Local score of each located station."""
        return R.local_risk_scores(self.exposure, floor=self.floor)

    @cached_property
    def ride_pairs(self) -> DataFrame:
        """Rides per start and end station."""
        return stash(R.ride_pairs(T.destination_trips(self.trips)))

    @cached_property
    def destination(self) -> DataFrame:
        """Destination and blended score of each located station."""
        return stash(R.destination_risk(self.local, self.ride_pairs, self.local_weight))

    @cached_property
    def station_risk(self) -> DataFrame:
        """The fourteen-column station risk table."""
        return stash(R.station_risk_table(self.catalog, self.exposure, self.destination))


def crash_measures(points: DataFrame, scoring: DataFrame, radius: float = S.DEFAULT_RADIUS,
                   metric: str = "mercator") -> DataFrame:
    """The four crash measures of each station near a crash of ``scoring``."""
    if metric == "ground":
        pairs = S.ground_radius_pairs(points, scoring, radius)
    else:
        pairs = S.mercator_radius_pairs(points, scoring, radius, carry=["is_bike", "cyclist_injuries", "persons_injured"])
    return R.exposure_counts(pairs, scoring)


def score_stations(trips: DataFrame, clean: DataFrame, **options) -> StationScores:
    """Station tables of rides and clean crashes; ``options`` are those of ``StationScores``."""
    return StationScores(trips, clean, **options)


def station_scores(spark: SparkSession, folder: str) -> StationScores:
    """Station tables of ``folder``."""
    return score_stations(read_trips(spark, folder), clean_crashes(spark, folder))


# ---- pricing -----------------------------------------------------------------------------------

@dataclass
class PricingFactors:
    station_risk: DataFrame
    grid: DataFrame
    rider: DataFrame
    bounds: DataFrame


def pricing_population(trips: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pricing rides with parsed times and durations."""
    return T.parse_trip_times(T.pricing_trips(trips, catalog.select("station_id")))


def fit_factors(trips: DataFrame, clean: DataFrame, scores: StationScores | None = None) -> PricingFactors:
    """Fit the four pricing tables on ``trips`` (and the given clean crashes)."""
    return fit_model(trips, clean, scores)[0]


def fit_model(trips: DataFrame, clean: DataFrame,
              scores: StationScores | None = None) -> tuple[PricingFactors, DataFrame]:
    """The four pricing tables, and the rides per pricing cell with their raw risk.

    The rides are read once for both ride-level fits: one aggregation with two grouping
    sets yields the (rider type, duration) counts behind the medians and the ride counts
    per pricing cell behind the raw-risk bounds.
    """
    scores = scores or score_stations(trips, clean)
    grid = stash(M.temporal_multiplier_grid(C.bike_crashes(clean)))
    rides = T.add_time_keys(pricing_population(trips, scores.catalog))
    both = stash(rides.groupingSets(
        [["member_casual", "duration_min"], P.PRICING_CELL],
        "member_casual", "duration_min", *P.PRICING_CELL[:3]).agg(
        F.count(F.lit(1)).alias("rides"), F.grouping("duration_min").alias("_cells")))
    durations = both.where(F.col("_cells") == 0).select("member_casual", "duration_min", "rides")
    cells = both.where(F.col("_cells") == 1).select(*P.PRICING_CELL, "rides")
    medians = stash(M.median_durations_from_counts(durations))
    rider = stash(M.rider_multipliers(medians))
    cells = stash(P.raw_risk(cells, scores.station_risk, grid, rider))
    return PricingFactors(scores.station_risk, grid, rider, stash(P.raw_risk_bounds(cells))), cells


def save_factors(factors: PricingFactors, folder: str) -> PricingFactors:
    """Write the fitted tables under ``folder`` and return them read back."""
    base = folder.rstrip("/")
    return PricingFactors(save_table(factors.station_risk, f"{base}/station_risk"),
                          save_table(factors.grid, f"{base}/temporal_grid"),
                          save_table(factors.rider, f"{base}/rider_multipliers"),
                          save_table(factors.bounds, f"{base}/raw_risk_bounds"))


def load_factors(spark: SparkSession, folder: str) -> PricingFactors:
    """Read the four fitted tables written by ``save_factors``."""
    base = folder.rstrip("/")
    read = spark.read.parquet
    return PricingFactors(read(f"{base}/station_risk"), read(f"{base}/temporal_grid"),
                          read(f"{base}/rider_multipliers"), read(f"{base}/raw_risk_bounds"))


def apply_factors(rides: DataFrame, factors: PricingFactors, strict_rider: bool = False) -> DataFrame:
    """Price parsed pricing rides with fixed factor tables and bounds (full priced columns)."""
    return P.price_rides(rides, factors.station_risk, factors.grid, factors.rider,
                         factors.bounds, strict_rider)


@dataclass
class PricedModel:
    trips: DataFrame
    scores: StationScores
    factors: PricingFactors
    #: One row per pricing cell: its factors, premium and number of ``rides``.
    cells: DataFrame

    @cached_property
    def rides(self) -> DataFrame:
        """Pricing rides with parsed times."""
        return pricing_population(self.trips, self.scores.catalog)

    @cached_property
    def priced(self) -> DataFrame:
        """Every pricing ride with its factors, scores and premium."""
        return apply_factors(self.rides, self.factors)


def priced_model(spark: SparkSession, folder: str) -> PricedModel:
    """The model fitted on the whole trips table."""
    trips = read_trips(spark, folder)
    clean = clean_crashes(spark, folder)
    scores = score_stations(trips, clean)
    factors, cells = fit_model(trips, clean, scores)
    return PricedModel(trips, scores, factors, P.score_and_price(cells, factors.bounds))


def priced_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every pricing ride of ``folder`` with its factors, scores and premium."""
    return priced_model(spark, folder).priced


def archive_months(trips: DataFrame) -> int:
    """How many monthly archives the rides came from."""
    return trips.agg(F.count_distinct("source_archive")).first()[0]



__all__ = [
    "PricedModel", "PricingFactors", "StationScores", "apply_factors", "bike_crashes",
    "clean_crashes", "fit_factors", "load_factors", "priced_model", "priced_trips",
    "pricing_population", "save_factors", "save_table", "score_stations", "station_catalog",
    "station_scores", "stations_by_id", "stash", "temporal_grid",
]
