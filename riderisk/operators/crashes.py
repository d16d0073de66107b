"""Collision cleaning: time parsing, year and box filters, bicycle involvement.

Two bicycle rules exist on purpose. The wide five-test rule selects the crashes
that feed the time-of-week grid; the narrow two-test rule marks crashes during
station scoring, where every nearby crash counts and the flag only weights it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riderisk.functions import date_at_clock, clock_hour, iso_weekday, parse_us_date
from riderisk.operators.joins import join_small

# Calendar year kept by the cleaning step.
DEFAULT_YEAR = 2025
# City bounding box, inclusive: latitude and longitude ranges in degrees.
BOX_LAT = (40.4, 40.95)
BOX_LON = (-74.3, -73.6)

# Vehicle-record pattern, matched anywhere in the lower-cased vehicle type.
RX_VEHICLE = "bicycle|bike"
# Wide crash-code pattern (time-of-week rule), matched in upper-cased codes.
RX_WIDE = "BIKE|BICYCLE|CYCLIST|E-BIK"
# Narrow crash-code pattern (station-scoring rule), matched in upper-cased code 1.
RX_NARROW = "BIKE|BICYCLE|CYCLIST"

CLEAN_COLUMNS = [
    "collision_id", "crash_date", "crash_dt", "hour", "weekday", "borough", "latitude",
    "longitude", "persons_injured", "persons_killed", "cyclists_injured", "cyclists_killed",
    "vehicle_type_1", "vehicle_type_2", "contributing_factor_1", "has_bike_vehicle",
    "is_bike_crash",
]


def with_crash_time(crashes: DataFrame) -> DataFrame:
    """Replace the date text by a ``date`` and add ``crash_dt``, ``hour`` and ISO ``weekday``.

    ``crash_dt`` is the date at the clock time (00:00 when the time is null, null when
    the time is malformed or the date does not parse); ``hour`` follows the time text
    alone; ``weekday`` follows the date alone.
    """
    date = parse_us_date("crash_date")
    return (crashes
            .withColumn("crash_date", date)
            .withColumn("crash_dt", date_at_clock(F.col("crash_date"), F.col("crash_time")))
            .withColumn("hour", clock_hour("crash_time"))
            .withColumn("weekday", iso_weekday("crash_date")))


def crash_time_parts(crashes: DataFrame) -> DataFrame:
    """Per collision: parsed date, hour of day and ISO weekday."""
    return with_crash_time(crashes).select("collision_id", "crash_date", "hour", "weekday")


def crash_timestamps(crashes: DataFrame) -> DataFrame:
    """Per collision: parsed date and the wall-clock timestamp of date plus time."""
    return with_crash_time(crashes).select("collision_id", "crash_date", "crash_dt")


def in_year(date_col: Column, year: int = DEFAULT_YEAR) -> Column:
    """True when a parsed date lies in the calendar year (a half-open range, so it prunes)."""
    return ((date_col >= F.make_date(F.lit(year), F.lit(1), F.lit(1)))
            & (date_col < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))))


def in_box(lat: Column, lon: Column, box_lat=BOX_LAT, box_lon=BOX_LON) -> Column:
    """True for non-null coordinates inside the inclusive box; null coordinates give false."""
    return F.coalesce(lat.between(F.lit(float(box_lat[0])), F.lit(float(box_lat[1])))
                      & lon.between(F.lit(float(box_lon[0])), F.lit(float(box_lon[1]))),
                      F.lit(False))


def crashes_in_year(crashes: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Collisions whose parsed date lies in ``year`` (unparseable dates drop)."""
    dated = crashes.select("collision_id", parse_us_date("crash_date").alias("crash_date"))
    return dated.where(in_year(F.col("crash_date"), year))


def crashes_in_box(crashes: DataFrame, box_lat=BOX_LAT, box_lon=BOX_LON) -> DataFrame:
    """Collisions with non-null coordinates inside the inclusive city box."""
    return (crashes.select("collision_id", "latitude", "longitude")
            .where(in_box(F.col("latitude"), F.col("longitude"), box_lat, box_lon)))


def bike_collision_ids(vehicles: DataFrame) -> DataFrame:
    """Distinct collision ids with a bicycle-like vehicle record (ids need not exist in crashes)."""
    return (vehicles
            .where(F.lower(F.col("vehicle_type")).rlike(RX_VEHICLE))
            .select("collision_id")
            .distinct())


def flag_bike_vehicles(crashes: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add ``has_bike_vehicle`` without changing the collision rows.

    The vehicle side is reduced to distinct ids before the join, so the left join can
    never multiply a collision; unknown collision ids simply find no partner.
    """
    ids = bike_collision_ids(vehicles).withColumn("_bike_vehicle", F.lit(True))
    return (crashes.join(ids, "collision_id", "left")
            .withColumn("has_bike_vehicle", F.coalesce(F.col("_bike_vehicle"), F.lit(False)))
            .drop("_bike_vehicle"))


def _matches(text: str, pattern: str) -> Column:
    return F.coalesce(F.upper(F.col(text)).rlike(pattern), F.lit(False))


def wide_bike_test(has_flag: bool = True) -> Column:
    """Five tests: vehicle flag, wide pattern on code 1 or 2, any cyclist injured or killed."""
    test = (_matches("vehicle_type_1", RX_WIDE) | _matches("vehicle_type_2", RX_WIDE)
            | (F.coalesce(F.col("cyclists_injured"), F.lit(0)) > 0)
            | (F.coalesce(F.col("cyclists_killed"), F.lit(0)) > 0))
    if has_flag:
        test = F.coalesce(F.col("has_bike_vehicle"), F.lit(False)) | test
    return test


def narrow_bike_test(has_flag: bool = True) -> Column:
    """Two tests: vehicle flag (when present) or the narrow pattern on code 1 only."""
    test = _matches("vehicle_type_1", RX_NARROW)
    if has_flag:
        test = F.coalesce(F.col("has_bike_vehicle"), F.lit(False)) | test
    return test


def clean_crashes(crashes: DataFrame, vehicles: DataFrame, year: int | None = DEFAULT_YEAR,
                  box_lat=BOX_LAT, box_lon=BOX_LON, require_time: bool = False) -> DataFrame:
    """Collisions of one year (``None``: of any) inside the box, with parsed time, vehicle flag and wide bike flag.

    Filters run before the vehicle join so the join only sees kept collisions. A row
    with a malformed time stays (its ``crash_dt`` and ``hour`` are null) unless
    ``require_time`` is set.
    """
    timed = with_crash_time(crashes)
    dated = F.col("crash_date").isNotNull() if year is None else in_year(F.col("crash_date"), year)
    kept = timed.where(dated
                       & in_box(F.col("latitude"), F.col("longitude"), box_lat, box_lon))
    if require_time:
        kept = kept.where(F.col("crash_dt").isNotNull())
    flagged = flag_bike_vehicles(kept, vehicles)
    return flagged.withColumn("is_bike_crash", wide_bike_test()).select(*CLEAN_COLUMNS)


def one_report_each(reports: DataFrame) -> DataFrame:
    """One row per collision: equal rows once, of different ones the largest by its columns in order."""
    rest = [c for c in reports.columns if c != "collision_id"]
    return (reports.groupBy("collision_id").agg(F.max(F.struct(*rest)).alias("_latest"))
            .select(*(F.col("_latest")[c].alias(c) if c in rest else F.col(c) for c in reports.columns)))


def without_reports(crashes: DataFrame, late: DataFrame) -> DataFrame:
    """``crashes`` without the collisions that ``late`` reports again."""
    return join_small(crashes, late.select("collision_id").distinct(), "collision_id", "left_anti")


def with_late_reports(crashes: DataFrame, late: DataFrame) -> DataFrame:
    """Both sets of raw collision rows; a late report replaces the row with its ``collision_id``."""
    return without_reports(crashes, late).unionByName(one_report_each(late))


def bike_crashes(clean: DataFrame) -> DataFrame:
    """Clean collisions that pass the wide five-test bicycle rule."""
    if "is_bike_crash" in clean.columns:
        return clean.where(F.col("is_bike_crash"))
    return clean.where(wide_bike_test("has_bike_vehicle" in clean.columns))


def crash_scoring_inputs(clean: DataFrame) -> DataFrame:
    """Station-scoring inputs: narrow bike flag and cyclist casualties (nulls as 0)."""
    return clean.select(
        "collision_id", "latitude", "longitude",
        narrow_bike_test("has_bike_vehicle" in clean.columns).alias("is_bike"),
        (F.coalesce(F.col("cyclists_injured"), F.lit(0))
         + F.coalesce(F.col("cyclists_killed"), F.lit(0))).cast("bigint").alias("cyclist_injuries"),
        "persons_injured")


def crash_cleaning_steps(crashes: DataFrame, vehicles: DataFrame, year: int = DEFAULT_YEAR,
                         box_lat=BOX_LAT, box_lon=BOX_LON) -> list[tuple[str, Column]]:
    """Cumulative predicates of the cleaning funnel over ``flag_bike_vehicles(with_crash_time(..))``."""
    year_ok = in_year(F.col("crash_date"), year)
    box_ok = in_box(F.col("latitude"), F.col("longitude"), box_lat, box_lon)
    return [("read", F.lit(True)), ("year", year_ok), ("box", box_ok), ("bike", wide_bike_test())]
