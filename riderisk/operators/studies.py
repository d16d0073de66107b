"""Studies of the risk model: back-tests, parameters, and hours of risk seen in other ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from riderisk.functions import min_max_scaled
from riderisk.operators.joins import join_small, with_scalars
from riderisk.operators.pricing import BASE_PREMIUM, RISK_RANGE
from riderisk.operators.reports import business_case, station_risk_tiers
from riderisk.operators.risk import blend, destination_risk, local_risk_scores
from riderisk.operators.weights import ride_count, ride_mean

HOUR_MICROS = 3_600_000_000
#: How many citywide crashes are mixed into each station's own hours.
PRIOR_CRASHES = 20.0
VARIANT = ["radius", "floor_pct", "local_weight_pct"]


def tier_backtest(station_risk: DataFrame, later: DataFrame) -> DataFrame:
    """Per risk tier: its stations, and the bicycle crashes near them in a ``later`` exposure table.

    A crash near several stations counts for each. Without any later crash the shares are null.
    Scores are compared at 12 decimals, so that stations with equal scores share a tier.
    """
    tiers = station_risk_tiers(station_risk.withColumn("risk_score", F.round("risk_score", 12))).select("station_id", "tier")
    sums = (tiers.join(later.select("station_id", "bike_accident_count"), "station_id").groupBy("tier")
            .agg(F.count(F.lit(1)).alias("stations"), F.sum("bike_accident_count").alias("later_bike_crashes")))
    # Three rows at most, one per tier.
    total = F.sum("later_bike_crashes").over(Window.partitionBy())
    crashes = F.col("later_bike_crashes").cast("double")
    return sums.select("tier", "stations", "later_bike_crashes", F.try_divide(crashes, total.cast("double")).alias("later_share"),
                       (crashes / F.col("stations")).alias("crashes_per_station"))


def ridden_hours(rides: DataFrame) -> DataFrame:
    """Hours ridden per hour of day and ISO weekday; a ride is split at every full hour it passes.

    ``rides`` hold parsed ``started_at`` <= ``ended_at``. Pieces are whole microseconds, so they add up
    to the rides' total time. Only 168 sums leave each task.
    """
    second = (F.date_part(F.lit("SECOND"), "started_at") * 1_000_000).cast("long")
    begin = F.minute("started_at").cast("long") * F.lit(60_000_000) + second
    end = F.col("begin") + F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at"))
    spans = (rides.select("started_at", "ended_at", begin.alias("begin")).withColumn("end", end)
             .withColumn("step", F.explode(F.sequence(F.lit(0), F.floor(F.col("end") / HOUR_MICROS).cast("int")))))
    piece = F.least("end", (F.col("step") + 1) * F.lit(HOUR_MICROS)) - F.greatest("begin", F.col("step") * F.lit(HOUR_MICROS))
    hours = F.hour("started_at") + F.col("step")
    day = (F.weekday("started_at") + F.floor(hours / 24)) % 7 + 1
    return (spans.groupBy((hours % 24).cast("int").alias("hour"), day.cast("int").alias("dow"))
            .agg((F.sum(piece) / F.lit(float(HOUR_MICROS))).alias("ride_hours")))


def riding_hour_rates(rides: DataFrame, grid: DataFrame) -> DataFrame:
    """The 168-cell crash ``grid`` with the hours ridden and the crash rate per hour ridden.

    ``rate_multiplier`` compares a cell's rate with that of the whole week; it is null where nobody
    rides, and everywhere if there are no rides or no crashes.
    """
    # Both sides have 168 rows at most.
    cells = grid.join(F.broadcast(ridden_hours(rides)), ["hour", "dow"], "left").fillna(0.0, ["ride_hours"])
    week = Window.partitionBy()
    crashes = F.col("accident_count").cast("double")
    rate = F.try_divide(F.sum(crashes).over(week), F.sum("ride_hours").over(week))
    return cells.select("hour", "dow", "ride_hours", "accident_count", "temporal_multiplier",
                        F.try_divide(F.try_divide(crashes, F.col("ride_hours")), rate).alias("rate_multiplier"))


def score_variants(exposures: dict[int, DataFrame], pairs: DataFrame, floors: list[int], weights: list[int]) -> DataFrame:
    """``risk_score`` of every station for each radius (the keys of ``exposures``), floor and local weight.

    Floors and weights are percentages; ``pairs`` are the ``ride_pairs``, so no ride is read again.
    """
    found = None
    for radius, exposure in exposures.items():
        for floor in floors:
            scores = destination_risk(local_risk_scores(exposure, floor=floor / 100), pairs).select(
                F.lit(radius).alias("radius"), F.lit(floor).alias("floor_pct"), "station_id", "local_risk_score",
                "destination_risk_score")
            found = scores if found is None else found.unionByName(scores)
    blended = F.explode(F.array(*(
        F.struct(F.lit(w).alias("local_weight_pct"),
                 blend(F.col("local_risk_score"), F.col("destination_risk_score"), w / 100).alias("risk_score"))
        for w in weights)))
    return found.withColumn("_v", blended).select("radius", "floor_pct", "_v.local_weight_pct", "station_id", "_v.risk_score")


def parameter_sensitivity(variants: DataFrame, cells: DataFrame, months: int, base: tuple[int, int, int],
                          assumptions: dict[str, float] | None = None) -> DataFrame:
    """How far each variant moves station scores from ``base``, and the business case it leads to.

    A station's score is a factor of all its rides' risk, so the sum, least and greatest of the other
    factors per station are enough to price every variant; cells are read once. Premiums aren't
    rounded to cents.
    """
    factor = F.col("temporal_multiplier") * F.col("rider_multiplier")
    loads = cells.groupBy(F.col("start_station_id").alias("station_id")).agg(
        ride_count(cells).alias("rides"), ride_count(cells, F.col("member_casual") == "casual").alias("casual"),
        ride_count(cells, F.col("member_casual") == "member").alias("member"),
        F.sum(F.when(factor.isNotNull(), F.col("rides"))).alias("valued"), F.sum(factor * F.col("rides")).alias("load"),
        F.min(factor).alias("least"), F.max(factor).alias("most"))
    usual = variants.where(" and ".join(f"{c} = {v}" for c, v in zip(VARIANT, base))).select(
        "station_id", F.col("risk_score").alias("usual"))
    risk = F.col("risk_score")
    sums = join_small(join_small(variants, usual, "station_id"), loads, "station_id", "left").groupBy(*VARIANT).agg(
        F.round(F.avg(F.abs(risk - F.col("usual"))), 9).alias("mean_score_shift"),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(n) for c, n in
          (("rides", "priced_trips"), ("casual", "casual_trips"), ("member", "member_trips"))),
        F.try_divide(F.sum(risk * F.col("load")), F.sum("valued").cast("double")).alias("mean_raw"),
        F.min(risk * F.col("least")).alias("low"), F.max(risk * F.col("most")).alias("high"))
    premium = F.lit(BASE_PREMIUM) + F.lit(RISK_RANGE) * min_max_scaled(F.col("mean_raw"), F.col("low"), F.col("high"))
    inputs = sums.withColumn("mean_premium", premium).withColumn("months", F.lit(months).cast("bigint"))
    return business_case(inputs, assumptions).select(*VARIANT, "mean_score_shift", "mean_premium", "gwp", "net", "loss_ratio")


def station_hours(pairs: DataFrame) -> DataFrame:
    """Crashes near each station: their number, and ``by_hour``, one count for each hour of day."""
    return pairs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("crashes"), F.array(*(F.count_if(F.col("hour") == h) for h in range(24))).alias("by_hour"))


def station_hour_prices(cells: DataFrame, bike: DataFrame, pairs: DataFrame) -> DataFrame:
    """Mean premium per station and hour, with the citywide hours and with the station's own hours of risk.

    ``bike``: bicycle crashes with their ``hour``; ``pairs``: the same near each station. A station's own
    share of crashes in an hour is mixed with ``PRIOR_CRASHES`` of the citywide profile and divided by it:
    1 means that the station is like the city. Premiums aren't rounded to cents.
    """
    counts = {r["hour"]: r["count"] for r in bike.groupBy("hour").count().collect()}
    total = sum(counts.values())
    shares = F.array(*(F.lit(counts.get(h, 0) / total if total else 0.0) for h in range(24)))
    hours = station_hours(pairs).withColumnRenamed("station_id", "start_station_id")
    share, own = F.get(shares, F.col("hour_of_day")), F.get("by_hour", F.col("hour_of_day"))
    mixed = (own + PRIOR_CRASHES * share) / (F.col("crashes") + PRIOR_CRASHES)
    factor = F.coalesce(F.try_divide(mixed, share), F.lit(1.0))
    joint = (join_small(cells, hours, "start_station_id", "left").withColumn("station_factor", factor)
             .withColumn("joint_raw", F.col("trip_risk_raw") * F.col("station_factor")))
    bounds = joint.agg(F.min("joint_raw").alias("low"), F.max("joint_raw").alias("high"))
    scored = with_scalars(joint, bounds)

    def premium(score):
        return F.lit(BASE_PREMIUM) + F.lit(RISK_RANGE) * score

    return scored.groupBy("start_station_id", "hour_of_day").agg(
        ride_count(scored).alias("trips"), F.max("station_factor").alias("station_factor"),
        ride_mean(scored, premium(F.col("trip_risk_score"))).alias("avg_premium"),
        ride_mean(scored, premium(min_max_scaled(F.col("joint_raw"), F.col("low"), F.col("high")))).alias("avg_joint_premium"))
