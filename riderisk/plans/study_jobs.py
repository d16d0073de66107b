"""Jobs that put the risk model to the test: past against later crashes, parameters, hours of risk.

Each job takes a Spark session and a folder holding ``trips.parquet``, ``crashes.parquet`` and
``crash_vehicles.parquet``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.operators import crashes as C
from riderisk.operators import spatial as S
from riderisk.operators import stations as ST
from riderisk.operators import studies as SD
from riderisk.operators import trips as T
from riderisk.plans import pipeline as PL
from riderisk.sources.tables import read_trips


def station_risk_backtest(spark: SparkSession, folder: str, score_years: tuple[int, ...] = (2023, 2024)) -> DataFrame:
    """Whether the stations scored high on one year's crashes see more bicycle crashes in the next."""
    first = PL.score_stations(read_trips(spark, folder), PL.clean_crashes(spark, folder, score_years[0]))
    years = {y: first.variant(clean=PL.clean_crashes(spark, folder, y)) for y in {*score_years, *(y + 1 for y in score_years)}}
    found = [SD.tier_backtest(years[y].station_risk, years[y + 1].exposure).select(F.lit(y).alias("score_year"), "*")
             for y in score_years]
    return reduce(DataFrame.unionByName, found)


def riding_hour_crash_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Bicycle crashes per hour ridden in each hour of the week, to tell risky hours from busy ones."""
    return SD.riding_hour_rates(T.plausible_trips(read_trips(spark, folder)), PL.temporal_grid(spark, folder))


def model_parameter_sensitivity(spark: SparkSession, folder: str, radii: tuple[int, ...] = (125, 250, 500),
                                floors: tuple[int, ...] = (0, 10, 20), weights: tuple[int, ...] = (50, 70, 100),
                                base: tuple[int, int, int] = (250, 10, 70),
                                assumptions: dict[str, float] | None = None) -> DataFrame:
    """Scores, premiums and the business case for each crash radius, risk floor and local weight.

    Floors and weights are percentages. ``base`` is the combination that scores are compared with.
    """
    if base[0] not in radii or base[1] not in floors or base[2] not in weights:
        raise ValueError(f"{base} is not one of the combinations")
    m = PL.priced_model(spark, folder)
    exposures = {r: m.scores.variant(radius=r).exposure for r in radii}
    variants = PL.stash(SD.score_variants(exposures, m.scores.ride_pairs, list(floors), list(weights)))
    return SD.parameter_sensitivity(variants, m.cells, PL.archive_months(m.trips), base, assumptions)


def station_hour_pricing(spark: SparkSession, folder: str) -> DataFrame:
    """Mean premium per station and hour with citywide hours of risk, and with the station's own.

    The station's hours come from bicycle crashes of all years.
    """
    m = PL.priced_model(spark, folder)
    bike = PL.stash(C.bike_crashes(PL.clean_crashes(spark, folder, None)).where("hour is not null")
                    .select("collision_id", "latitude", "longitude", "hour"))
    pairs = S.mercator_radius_pairs(ST.station_points(m.scores.catalog), bike, carry=["hour"])
    return SD.station_hour_prices(m.cells, bike, pairs)
