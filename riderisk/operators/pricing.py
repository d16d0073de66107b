"""Per-ride pricing, split into a fit (four small tables) and an apply step.

fit:   station risk, the 168-cell time grid, rider multipliers, and the min/max of
       the raw risk over the rides the model is fitted to;
apply: broadcast joins of those tables onto rides plus column arithmetic, so ride
       rows are never shuffled for a join and new rides can be quoted without a refit.

trip_risk_raw   = station risk * temporal multiplier * rider multiplier
trip_risk_score = (raw - min) / (max - min), 0 when max = min
premium_usd     = floor((base + range * score) * 100 + 0.5) / 100 clipped to [base, base + range]
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.functions import clip, min_max_scaled, round_half_up_cents
from riderisk.operators.joins import MAX_BROADCAST_ROWS, join_small, with_scalars
from riderisk.operators.trips import add_time_keys

# Premium parameters in dollars: the base premium and the range added at score 1.
BASE_PREMIUM = 0.50
RISK_RANGE = 1.50

# Join key standing for a null rider type (a control character no exported text holds).
_NULL_RIDER = "\u0000"

PRICED_COLUMNS = [
    "ride_id", "start_station_id", "member_casual", "hour_of_day", "day_of_week",
    "start_station_risk_score", "temporal_multiplier", "rider_multiplier", "trip_risk_raw",
    "trip_risk_score", "premium_usd",
]


def attach_station_risk(rides: DataFrame, station_risk: DataFrame,
                        max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Start station's blended risk, bicycle severity and bicycle-crash rate (inner join)."""
    dim = station_risk.select(
        F.col("station_id").alias("start_station_id"),
        F.col("risk_score").alias("start_station_risk_score"),
        F.col("bike_severity").alias("start_bike_severity"),
        F.col("bike_accident_rate").alias("start_bike_accident_rate"))
    return join_small(rides, dim, "start_station_id", "inner", max_rows)


def attach_temporal(rides: DataFrame, grid: DataFrame) -> DataFrame:
    """Multiplier of the ride's (hour, weekday) cell; 1.0 when the start time is unknown.

    The grid has at most 168 rows, a fixed bound, so it is always broadcast.
    """
    g = grid.select(F.col("hour").alias("_h"), F.col("dow").alias("_d"),
                    F.col("temporal_multiplier").alias("_tm"))
    joined = rides.join(F.broadcast(g), (rides["hour_of_day"] == g["_h"])
                        & (rides["day_of_week"] == g["_d"]), "left")
    return joined.withColumn(
        "temporal_multiplier",
        F.when(F.col("hour_of_day").isNull() | F.col("day_of_week").isNull(), F.lit(1.0))
        .otherwise(F.col("_tm"))).drop("_h", "_d", "_tm")


def attach_rider(rides: DataFrame, rider: DataFrame, strict: bool = False,
                 max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Rider-type multiplier, matching a null rider type to the null group.

    The join key maps null to a marker that no rider type text holds, so the lookup is
    an equi-join (broadcast after its size check, salted beyond it: a handful of rider
    types share all rides). With ``strict`` a rider type that has no fitted multiplier
    fails the job.
    """
    def key(col):
        return F.coalesce(F.col(col), F.lit(_NULL_RIDER))

    r = rider.select(key("member_casual").alias("_mck"), F.col("rider_multiplier").alias("_rm"),
                     F.lit(True).alias("_seen"))
    joined = join_small(rides.withColumn("_mck", key("member_casual")), r, "_mck", "left", max_rows)
    mult = F.col("_rm")
    if strict:
        mult = F.when(F.col("_seen").isNull(), F.raise_error(F.concat(
            F.lit("no fitted rider multiplier for rider type "),
            F.coalesce(F.col("member_casual"), F.lit("NULL"))))).otherwise(F.col("_rm"))
    return joined.withColumn("rider_multiplier", mult.cast("double")).drop("_mck", "_rm", "_seen")


def raw_risk(rides: DataFrame, station_risk: DataFrame, grid: DataFrame, rider: DataFrame,
             strict_rider: bool = False) -> DataFrame:
    """Rides or pricing cells with the three factors and their product.

    ``rides`` carry ``hour_of_day`` and ``day_of_week``, or a parsed ``started_at``.
    """
    timed = rides if "hour_of_day" in rides.columns else add_time_keys(rides)
    with_station = attach_station_risk(timed, station_risk)
    with_time = attach_temporal(with_station, grid)
    with_rider = attach_rider(with_time, rider, strict_rider)
    return with_rider.withColumn(
        "trip_risk_raw", F.col("start_station_risk_score") * F.col("temporal_multiplier")
        * F.col("rider_multiplier"))


PRICING_CELL = ["start_station_id", "hour_of_day", "day_of_week", "member_casual"]


def pricing_cells(rides: DataFrame) -> DataFrame:
    """Rides per pricing cell (start station, hour, weekday, rider type): every ride in a
    cell has the same three factors, so cell-level raw risks have the rides' min and max."""
    return add_time_keys(rides).groupBy(*PRICING_CELL).agg(F.count(F.lit(1)).alias("rides"))


def price_list(station_risk: DataFrame, grid: DataFrame, rider: DataFrame, bounds: DataFrame,
               base: float = BASE_PREMIUM, risk_range: float = RISK_RANGE) -> DataFrame:
    """Raw risk and premium of every station, hour, weekday and rider type of the saved model.

    No ride is read: the 168 hours of the week are laid out for each station and rider type.
    """
    week = (station_risk.withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
            .withColumn("day_of_week", F.explode(F.sequence(F.lit(1), F.lit(7)))))
    # The saved table has a row per rider type, a handful.
    types = F.array(*(F.struct(F.lit(r["member_casual"]).cast("string").alias("member_casual"),
                               F.lit(r["rider_multiplier"]).cast("double").alias("rider_multiplier"))
                      for r in rider.select("member_casual", "rider_multiplier").collect()))
    types = types.cast("array<struct<member_casual:string,rider_multiplier:double>>")
    listed = attach_temporal(week, grid).withColumn("_type", F.explode(types))
    raw = listed.select("station_id", "hour_of_day", "day_of_week", "_type.member_casual",
                        (F.col("risk_score") * F.col("temporal_multiplier") * F.col("_type.rider_multiplier"))
                        .alias("trip_risk_raw"))
    return score_and_price(raw, bounds, base, risk_range).drop("trip_risk_score")


def raw_risk_bounds(raw: DataFrame) -> DataFrame:
    """One row: min and max of the raw risk over the given rides."""
    return raw.agg(F.min("trip_risk_raw").alias("raw_min"), F.max("trip_risk_raw").alias("raw_max"))


def score_and_price(raw: DataFrame, bounds: DataFrame, base: float = BASE_PREMIUM,
                    risk_range: float = RISK_RANGE) -> DataFrame:
    """Normalise the raw risk with fixed bounds and price it; the score is not clipped."""
    scored = with_scalars(raw, bounds).withColumn(
        "trip_risk_score", min_max_scaled(F.col("trip_risk_raw"), F.col("raw_min"), F.col("raw_max")))
    premium = clip(round_half_up_cents(F.lit(float(base)) + F.lit(float(risk_range))
                                       * F.col("trip_risk_score")), base, base + risk_range)
    return scored.withColumn("premium_usd", premium).drop("raw_min", "raw_max")


def price_rides(rides: DataFrame, station_risk: DataFrame, grid: DataFrame, rider: DataFrame,
                bounds: DataFrame | None = None, strict_rider: bool = False) -> DataFrame:
    """Price rides; without ``bounds`` they are fitted over these rides (two passes over them)."""
    raw = raw_risk(rides, station_risk, grid, rider, strict_rider)
    if bounds is None:
        bounds = raw_risk_bounds(raw)
    return score_and_price(raw, bounds)
