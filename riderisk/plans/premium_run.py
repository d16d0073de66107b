"""From raw ride archives and collision exports to saved priced rides, in restartable stages.

Each stage reads the tables that earlier ones saved in one folder and saves its own, so any stage
can run again alone: after a failure, or with other options.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.operators import crashes as C
from riderisk.operators import multipliers as M
from riderisk.operators import pricing as P
from riderisk.operators import risk as R
from riderisk.operators import spatial as S
from riderisk.operators import trips as T
from riderisk.plans import pipeline as PL
from riderisk.plans.trip_jobs import ingest_trip_archives
from riderisk.sources.csvfiles import read_crash_csv, read_vehicle_csv


@dataclass
class PremiumRun:
    """One folder of saved tables, the raw files behind them and the options of the model."""

    spark: SparkSession
    out: str
    archives: str | None = None
    crash_csv: str | None = None
    vehicle_csv: str | None = None
    year: int = C.DEFAULT_YEAR
    radius: float = S.DEFAULT_RADIUS
    risk_floor: float = R.RISK_FLOOR
    local_weight: float = R.LOCAL_WEIGHT
    base_premium: float = P.BASE_PREMIUM
    risk_range: float = P.RISK_RANGE

    def read(self, name: str) -> DataFrame:
        """A table that a stage saved."""
        return self.spark.read.parquet(f"{self.out}/{name}")

    def save(self, table: DataFrame, name: str) -> DataFrame:
        """Save the table of a stage and return it from storage."""
        return PL.save_table(table, f"{self.out}/{name}")

    def raw(self, option: str) -> str:
        """Path of a raw input, which only the first two stages need."""
        path = getattr(self, option)
        if not path:
            raise ValueError(f"this stage reads raw files: give {option}")
        return path

    def land_trips(self) -> None:
        """Every ride of every archive member as one typed table."""
        ingest_trip_archives(self.spark, self.raw("archives"), f"{self.out}/landed_trips")

    def clean_crashes(self) -> None:
        """Collisions of the year inside the city box with a known time, and those that involve a bicycle."""
        crashes = read_crash_csv(self.spark, self.raw("crash_csv"))
        vehicles = read_vehicle_csv(self.spark, self.raw("vehicle_csv"))
        clean = self.save(C.clean_crashes(crashes, vehicles, self.year, require_time=True), "clean_crashes")
        self.save(C.bike_crashes(clean), "bike_crashes")

    def build_stations(self) -> None:
        """One station per name, from the starts of the rides."""
        self.save(PL.station_catalog_from(self.read("landed_trips")), "stations")

    def score_stations(self) -> None:
        """Risk scores of the saved stations from nearby crashes and from where rides end."""
        scores = PL.StationScores(self.read("landed_trips"), self.read("clean_crashes"), self.radius,
                                  floor=self.risk_floor, local_weight=self.local_weight)
        scores.catalog = self.read("stations")
        self.save(scores.station_risk, "station_risk")

    def fit_time_grid(self) -> None:
        """The time-of-week multipliers from the bicycle crashes."""
        self.save(M.temporal_multiplier_grid(self.read("bike_crashes")), "time_grid")

    def fit_riders(self) -> None:
        """The rider-type multipliers from the durations of the rides to price."""
        rides = PL.pricing_population(self.read("landed_trips"), self.read("stations"))
        self.save(M.rider_multipliers(PL.stash(M.median_trip_durations(rides))), "rider_multipliers")

    def price_trips(self) -> None:
        """Every eligible ride with its factors, score and premium."""
        tables = [self.read(name) for name in ("station_risk", "time_grid", "rider_multipliers")]
        rides = PL.pricing_population(self.read("landed_trips"), self.read("stations"))
        bounds = PL.stash(P.raw_risk_bounds(P.raw_risk(P.pricing_cells(rides), *tables)))
        priced = P.score_and_price(P.raw_risk(rides, *tables), bounds, self.base_premium, self.risk_range)
        self.save(priced.select(*P.PRICED_COLUMNS), "priced_trips")


#: The stages in their order.
STAGES = {
    "trips": PremiumRun.land_trips,
    "crashes": PremiumRun.clean_crashes,
    "stations": PremiumRun.build_stations,
    "station_risk": PremiumRun.score_stations,
    "time_grid": PremiumRun.fit_time_grid,
    "riders": PremiumRun.fit_riders,
    "prices": PremiumRun.price_trips,
}
#: Each saved table with the column whose sum, next to the row count, tells runs apart.
CONTROLS = {
    "landed_trips": "start_lat", "clean_crashes": "persons_injured", "bike_crashes": "cyclists_injured",
    "stations": "latitude", "station_risk": "risk_score", "time_grid": "accident_count",
    "rider_multipliers": "rider_multiplier", "priced_trips": "premium_usd",
}


def run_stages(run: PremiumRun, stages: Iterable[str] = tuple(STAGES)) -> DataFrame:
    """Run the named stages in their order; returns ``control_totals`` of all saved tables."""
    chosen = set(stages)
    if unknown := chosen - set(STAGES):
        raise ValueError(f"unknown stages {sorted(unknown)}; there are {list(STAGES)}")
    for name, stage in STAGES.items():
        if name in chosen:
            stage(run)
    return control_totals(run)


def control_totals(run: PremiumRun) -> DataFrame:
    """Row count and control total (nulls as 0) of each saved table, to compare runs."""
    totals = None
    for name, column in CONTROLS.items():
        row = run.read(name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                                 F.coalesce(F.sum(F.col(column).cast("double")), F.lit(0.0)).alias("control_total"))
        totals = row if totals is None else totals.union(row)
    return totals
