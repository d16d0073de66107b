"""Pricing jobs: multipliers, factor attachment, premiums and the reports on them.

Each job takes a Spark session and a folder holding ``trips.parquet``,
``crashes.parquet`` and ``crash_vehicles.parquet``. The factor tables are fitted on
the same rides they price, except in ``quote_with_saved_factors``, which fits on the
first half of the year and quotes the second half from stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.operators import density as D
from riderisk.operators import multipliers as M
from riderisk.operators import pricing as P
from riderisk.operators import reports as RP
from riderisk.operators import trips as T
from riderisk.plans import pipeline as PL
from riderisk.session import scratch_path
from riderisk.sources.tables import read_trips


def median_trip_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median ride duration per rider type and overall, on the pricing rides."""
    trips = read_trips(spark, folder)
    rides = PL.pricing_population(trips, PL.station_catalog_from(trips))
    return M.median_trip_durations(rides)


def rider_multipliers(spark: SparkSession, folder: str) -> DataFrame:
    """Per rider type, the median duration over the overall median."""
    return M.rider_multipliers(median_trip_durations(spark, folder))


def trips_with_station_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Priced rides with their start station's blended risk, bicycle severity and crash rate."""
    trips = read_trips(spark, folder)
    scores = PL.score_stations(trips, PL.clean_crashes(spark, folder))
    rides = PL.pricing_population(trips, scores.catalog)
    return P.attach_station_risk(rides, scores.station_risk).select(
        "ride_id", "start_station_id", "start_station_risk_score", "start_bike_severity",
        "start_bike_accident_rate")


def trips_with_multipliers(spark: SparkSession, folder: str) -> DataFrame:
    """Priced rides with their time-of-week and rider-type multipliers."""
    m = PL.priced_model(spark, folder)
    timed = T.add_time_keys(m.rides)
    with_time = P.attach_temporal(timed, m.factors.grid)
    return P.attach_rider(with_time, m.factors.rider).select(
        "ride_id", "member_casual", "hour_of_day", "day_of_week", "temporal_multiplier",
        "rider_multiplier")


def trip_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ride risk (product of the three factors) and its min-max score over priced rides."""
    return PL.priced_trips(spark, folder).select("ride_id", "trip_risk_raw", "trip_risk_score")


def trip_pricing(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Price every pricing ride: three factors, raw and normalised risk, premium.

    The four fitted tables go to ``out/factors`` and the priced rides to
    ``out/priced_trips`` (``out`` defaults to a fresh folder under the shared
    checkpoint root); the priced rides are returned from storage.
    """
    m = PL.priced_model(spark, folder)
    base = (out or scratch_path(spark, "pricing")).rstrip("/")
    PL.save_factors(m.factors, f"{base}/factors")
    return PL.save_table(m.priced.select(*P.PRICED_COLUMNS), f"{base}/priced_trips")


def _priced(spark: SparkSession, folder: str) -> DataFrame:
    """Priced cells: reports weight them by their rides, so no single ride is priced again."""
    return PL.priced_model(spark, folder).cells


def premium_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Mean premium and ride count per hour of day and weekday."""
    return RP.premium_grid(_priced(spark, folder))


def factor_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour and weekday: mean station risk, both multipliers, premium and ride count."""
    return RP.factor_decomposition(_priced(spark, folder))


def daypart_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Early hours (0-9) against the rest of the day: unweighted means of the cell means."""
    return RP.daypart_comparison(RP.factor_decomposition(_priced(spark, folder)))


def premium_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, nulls, mean, sample deviation, nearest-rank quartiles and range of premiums."""
    return RP.describe_nearest(_priced(spark, folder), "premium_usd")


def trip_score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and deviation of ride scores, and the range of both multipliers."""
    return RP.trip_score_summary(_priced(spark, folder))


def premium_week_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Mean premium as hour rows by Monday..Sunday columns."""
    return RP.week_matrix(RP.premium_grid(_priced(spark, folder)), "hour_of_day", "day_of_week",
                          "avg_premium")


def factor_week_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Each factor's mean as hour rows by Monday..Sunday columns, one block per factor."""
    return RP.factor_week_matrix(RP.factor_decomposition(_priced(spark, folder))).select(
        "measure", "hour", *RP.DAY_COLUMNS)


def tier_premium_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rides, mean premium and mean ride score per start-station tier and rider type."""
    m = PL.priced_model(spark, folder)
    tiers = PL.stash(RP.station_risk_tiers(m.scores.station_risk).select("station_id", "tier"))
    return RP.tier_premium_summary(m.cells, tiers)


def portfolio_economics(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly insurance business case from the priced rides."""
    m = PL.priced_model(spark, folder)
    return RP.portfolio_economics(m.cells, PL.archive_months(m.trips))


def adverse_selection_stress(spark: SparkSession, folder: str) -> DataFrame:
    """The business case if cover is bought evenly, and if it is bought for the riskiest rides first."""
    m = PL.priced_model(spark, folder)
    return RP.adverse_selection_stress(m.cells, PL.archive_months(m.trips))


def premium_price_list(spark: SparkSession, folder: str, model: str | None = None, out: str | None = None) -> DataFrame:
    """The premium of every station, hour, weekday and rider type, for an app that quotes at ride start.

    Reads the factor tables that ``trip_pricing`` saved under ``model``/factors; without ``model`` the
    job runs first. The list is written in the order of its key, so its files can be read by range.
    """
    if model is None:
        model = scratch_path(spark, "pricing")
        trip_pricing(spark, folder, model)
    saved = PL.load_factors(spark, f"{model.rstrip('/')}/factors")
    listed = P.price_list(saved.station_risk, saved.grid, saved.rider, saved.bounds)
    ordered = RP.ordered_report(listed, ["station_id", "day_of_week", "hour_of_day", "member_casual"])
    return PL.save_table(ordered, out or scratch_path(spark, "price-list"))


def premium_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty equal-width bins of per-ride premiums with ride counts."""
    return RP.histogram(_priced(spark, folder), "premium_usd", 30, "trips")


def trip_score_quartiles_by_rider(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles of the ride score per rider type."""
    return RP.quartiles_by(_priced(spark, folder), ["member_casual"], "trip_risk_score")


RIDER_GROUPS = ["casual", "member"]


def duration_density_by_rider(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian density curves of ride durations up to an hour, per rider type."""
    rides = _duration_values(spark, folder)
    return D.kde_by_group(rides, "member_casual", "duration_min", RIDER_GROUPS)


def binned_duration_density(spark: SparkSession, folder: str) -> DataFrame:
    """Cheaper duration curves from durations binned to 0.1 minute (same points and x)."""
    rides = _duration_values(spark, folder)
    return D.kde_by_group(rides, "member_casual", "duration_min", RIDER_GROUPS, bin_width=0.1)


def _duration_values(spark: SparkSession, folder: str) -> DataFrame:
    trips = read_trips(spark, folder)
    rides = PL.pricing_population(trips, PL.station_catalog_from(trips))
    return rides.where(F.col("duration_min").between(0.0, 60.0))


def premium_density_by_rider(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian density curves of premiums per rider type."""
    return D.kde_by_group(_priced(spark, folder), "member_casual", "premium_usd", RIDER_GROUPS)


def trip_score_density_by_rider(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian density curves of ride scores per rider type."""
    return D.kde_by_group(_priced(spark, folder), "member_casual", "trip_risk_score", RIDER_GROUPS)


# Archive months used to fit, and to quote, in the saved-factor job.
FIT_MONTHS = list(range(1, 7))
QUOTE_MONTHS = list(range(7, 13))


def quote_with_saved_factors(spark: SparkSession, folder: str, factors_dir: str | None = None,
                             out: str | None = None) -> DataFrame:
    """Fit on the first six monthly archives, save the factors, quote the last six from storage.

    The quote step reads the stored station, time-grid, rider and bound tables, fails on
    a rider type without a stored multiplier, and writes the quoted rides.
    """
    trips = read_trips(spark, folder)
    month = T.archive_month()
    fit_trips = trips.where(month.isin(FIT_MONTHS))
    quote_trips = trips.where(month.isin(QUOTE_MONTHS))
    clean = PL.clean_crashes(spark, folder)
    base = (factors_dir or scratch_path(spark, "factors")).rstrip("/")
    PL.save_factors(PL.fit_factors(fit_trips, clean), base)
    saved = PL.load_factors(spark, base)
    rides = T.parse_trip_times(T.pricing_trips(quote_trips, saved.station_risk.select("station_id")))
    quoted = PL.apply_factors(rides, saved, strict_rider=True).select(*P.PRICED_COLUMNS)
    return PL.save_table(quoted, out or scratch_path(spark, "quotes"))


def station_premium_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Per start station: priced rides, casual share, premiums and tier, to watch where cover sells."""
    m = PL.priced_model(spark, folder)
    tiers = PL.stash(RP.station_risk_tiers(m.scores.station_risk))
    return RP.station_premium_monitor(m.cells, tiers)


def monthly_business_case(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio economics per monthly archive, each annualised from its own month."""
    return RP.monthly_business_case(PL.priced_trips(spark, folder))
