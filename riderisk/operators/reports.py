"""Report tables: funnels, profiles, top-k, tiers, summaries, histograms, matrices, portfolio.

These reduce large inputs with one aggregate pass (partial aggregation map-side)
and only then reshape the small result, so no report moves ride rows twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riderisk.operators.joins import with_scalars
from riderisk.session import materialize
from riderisk.operators.quantiles import (LINEAR, NEAREST, exact_medians, grouped_quantiles,
                                          quantiles_from_counts, stacked)
from riderisk.operators.weights import ride_count, ride_mean

# Risk-tier colours for the map layer: low, medium, high.
TIER_COLORS = {"low": "#2ecc71", "medium": "#f39c12", "high": "#e74c3c"}
# Weekday column names of the hour-by-weekday matrices, Monday first.
DAY_COLUMNS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]
# Weekday labels of the crash profile, Monday first.
DAY_LABELS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


# ---- funnels -----------------------------------------------------------------------------------

def step_funnel(df: DataFrame, steps: list[tuple[str, Column]]) -> DataFrame:
    """Rows kept and removed at each cumulative step, in one aggregate pass.

    Step i keeps rows passing the predicates of steps 1..i (a null predicate fails).
    ``share_removed`` is relative to the previous step (0 for the first step, null
    when the previous step kept nothing).
    """
    cum = F.lit(True)
    aggs = []
    for i, (_, pred) in enumerate(steps):
        cum = cum & F.coalesce(pred, F.lit(False))
        aggs.append(F.count_if(cum).alias(f"_k{i}"))
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(i + 1).alias("step_no"), F.lit(name).alias("step"),
                        F.col(f"_k{i}").alias("rows_kept"),
                        F.col(f"_k{max(i - 1, 0)}").alias("_prev"))
               for i, (name, _) in enumerate(steps)]
    rows = row.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")
    first = F.col("step_no") == 1
    removed = F.when(first, F.lit(0)).otherwise(F.col("_prev") - F.col("rows_kept"))
    share = F.when(first, F.lit(0.0)).otherwise(
        F.try_divide(removed.cast("double"), F.col("_prev").cast("double")))
    return rows.select(F.col("step_no").cast("int").alias("step_no"), "step",
                       F.col("rows_kept").cast("bigint").alias("rows_kept"),
                       removed.cast("bigint").alias("rows_removed"),
                       share.alias("share_removed"))


# ---- simple profiles ---------------------------------------------------------------------------

def ordered_report(df: DataFrame, keys: list[str], n: int | None = None) -> DataFrame:
    """Rows in ascending key order (nulls first), optionally only the first ``n`` as a preview."""
    ordered = df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    return ordered.limit(n) if n is not None else ordered


def count_by(df: DataFrame, cols: list[Column | str], name: str) -> DataFrame:
    """Rows per group, as column ``name``."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def crash_borough_profile(bike: DataFrame) -> DataFrame:
    """Bicycle crashes per borough (null borough as UNKNOWN)."""
    return count_by(bike, [F.coalesce(F.col("borough"), F.lit("UNKNOWN")).alias("borough")], "crashes")


def crash_hour_profile(bike: DataFrame) -> DataFrame:
    """Bicycle crashes per non-null hour."""
    return count_by(bike.where(F.col("hour").isNotNull()), ["hour"], "crashes")


def crash_weekday_profile(bike: DataFrame) -> DataFrame:
    """Bicycle crashes per ISO weekday with its short name."""
    labels = F.array(*[F.lit(d) for d in DAY_LABELS])
    counts = count_by(bike.where(F.col("weekday").isNotNull()), ["weekday"], "crashes")
    return counts.select("weekday", F.element_at(labels, F.col("weekday")).alias("day_name"), "crashes")


def casualty_totals(bike: DataFrame) -> DataFrame:
    """Bicycle crashes and cyclists injured and killed (nulls as 0)."""
    return bike.agg(
        F.count(F.lit(1)).alias("bike_crashes"),
        F.sum(F.coalesce(F.col("cyclists_injured"), F.lit(0))).cast("bigint").alias("cyclists_injured"),
        F.sum(F.coalesce(F.col("cyclists_killed"), F.lit(0))).cast("bigint").alias("cyclists_killed"))


def rider_share(rides: DataFrame) -> DataFrame:
    """Rides and share per rider type (null its own group)."""
    counts = count_by(rides, ["member_casual"], "rides")
    total = counts.agg(F.sum("rides").alias("_total"))
    return with_scalars(counts, total).select("member_casual", "rides",
                                              (F.col("rides") / F.col("_total")).alias("share"))


def rider_time_profile(rides: DataFrame, part: str, values: list[int]) -> DataFrame:
    """Rides per (rider type present, time part value) with zero fill and per-type shares.

    The counts are reduced first; the zero fill crosses the few rider types with a
    fixed list of hours, weekdays or months.
    """
    counts = count_by(rides, ["member_casual", part], "rides")
    axis = F.array(*[F.lit(int(v)) for v in values])
    cells = (counts.select(F.col("member_casual").alias("_mc")).distinct()
             .select("_mc", F.explode(axis).alias(f"_{part}")))
    cond = F.col("_mc").eqNullSafe(F.col("member_casual")) & (F.col(f"_{part}") == F.col(part))
    joined = cells.join(counts, cond, "left").select(
        F.col("_mc").alias("member_casual"), F.col(f"_{part}").alias(part),
        F.coalesce(F.col("rides"), F.lit(0)).alias("rides"))
    per_type = F.sum("rides").over(Window.partitionBy("member_casual"))
    return joined.select("member_casual", part, F.col("rides").cast("bigint").alias("rides"),
                         (F.col("rides") / per_type).alias("share"))


def top_start_stations(rides: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest start-station names (null is a group), ties by name with null last."""
    counts = count_by(rides, ["start_station_name"], "rides")
    order = [F.col("rides").desc(), F.col("start_station_name").asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "start_station_name", "rides")


def station_activity(rides: DataFrame) -> DataFrame:
    """Per start-station name: rides, casual rate, exact median start location; null rows drop.

    The per-name aggregate also estimates each name's distinct coordinates, which sizes
    the exact-median pass without another read of the rides.
    """
    base = materialize(rides.groupBy("start_station_name").agg(
        F.count(F.lit(1)).alias("rides"),
        F.avg(F.when(F.col("member_casual").isNotNull(),
                     (F.col("member_casual") == "casual").cast("double"))).alias("casual_rate"),
        F.greatest(F.approx_count_distinct("start_lat"), F.approx_count_distinct("start_lng"))
        .alias("_distinct")))
    widest = base.agg(F.max("_distinct")).first()[0] or 0
    named = rides.where(F.col("start_station_name").isNotNull())
    med = exact_medians(named, ["start_station_name"], {"latitude": "start_lat", "longitude": "start_lng"},
                        widest_group=int(widest))
    joined = base.where(F.col("start_station_name").isNotNull()).join(med, "start_station_name", "left")
    return joined.select("start_station_name", "rides", "casual_rate", "latitude",
                         "longitude").dropna()


def station_volume_layer(activity: DataFrame) -> DataFrame:
    """Map rows sizing each start station by ride volume: radius 3 + 12 * rides / max."""
    top = activity.agg(F.max("rides").alias("_top"))
    return with_scalars(activity, top).select(
        "start_station_name", "latitude", "longitude", "rides", "casual_rate",
        (F.lit(3.0) + F.lit(12.0) * F.col("rides") / F.col("_top")).alias("radius"))


# ---- station score reports ---------------------------------------------------------------------

def _quartile_row(df: DataFrame, col: str, probs: dict[str, float]) -> DataFrame:
    """One row of exact linear percentiles of a column over the whole table."""
    return grouped_quantiles(df, [], col, probs, LINEAR)


SCORE_COLUMNS = {"local_risk_score": "local_risk_score", "risk_score": "risk_score"}


def _score_quantiles(station_risk: DataFrame, probs: dict[str, float]) -> DataFrame:
    """Exact linear percentiles of the local and blended scores, one row per score name."""
    values = stacked(station_risk, [], SCORE_COLUMNS)
    return grouped_quantiles(values, ["_measure"], "_value", probs, LINEAR).withColumnRenamed(
        "_measure", "score")


def risk_thresholds(station_risk: DataFrame) -> DataFrame:
    """P25/P75 of local and blended station scores and the count strictly above P75."""
    q = _score_quantiles(station_risk, {"p25": 0.25, "p75": 0.75})
    values = stacked(station_risk, [], SCORE_COLUMNS).withColumnRenamed("_measure", "score")
    # q has one row per score name (two rows), so it is broadcast.
    above = values.join(F.broadcast(q), "score", "inner").groupBy("score", "p25", "p75").agg(
        F.count(F.lit(1)).alias("stations"), F.count_if(F.col("_value") > F.col("p75")).alias("above_p75"))
    return above.select("score", "stations", "p25", "p75", "above_p75",
                        (F.col("above_p75") / F.col("stations")).alias("share_above"))


def station_risk_tiers(station_risk: DataFrame, low: float | None = None,
                       high: float | None = None) -> DataFrame:
    """Low / medium / high tier of the blended score (a score equal to the high cut is high).

    The cuts are the blended-score P25 and P75 unless fixed ``low`` and ``high`` are given
    (for example 0.33 and 0.66).
    """
    if low is not None and high is not None:
        q = station_risk.sparkSession.createDataFrame([(float(low), float(high))], "_p25 double, _p75 double")
    else:
        q = _quartile_row(station_risk, "risk_score", {"_p25": 0.25, "_p75": 0.75})
    tier = (F.when(F.col("risk_score") < F.col("_p25"), F.lit("low"))
            .when(F.col("risk_score") < F.col("_p75"), F.lit("medium")).otherwise(F.lit("high")))
    color = F.create_map(*[F.lit(x) for kv in TIER_COLORS.items() for x in kv])
    tiered = with_scalars(station_risk, q).withColumn("tier", tier)
    return tiered.withColumn("color", color[F.col("tier")]).drop("_p25", "_p75")


def station_risk_layer(station_risk: DataFrame) -> DataFrame:
    """Map rows per located station: tier, colour, radius 6 + 10 * score, tooltip measures."""
    tiered = station_risk_tiers(station_risk)
    return tiered.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "station_id", "name", "latitude", "longitude", "risk_score", "local_risk_score",
        "destination_risk_score", "accident_count", "bike_accident_count", "bike_severity",
        "bike_accident_rate", "tier", "color",
        (F.lit(6.0) + F.lit(10.0) * F.col("risk_score")).alias("radius"))


def top_risk_stations(station_risk: DataFrame, k: int = 10) -> DataFrame:
    """The k highest blended scores, ties by station id, ranked from 1."""
    order = [F.col("risk_score").desc(), F.col("station_id").asc()]
    top = station_risk.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "station_id", "name", "risk_score", "accident_count", "bike_accident_count",
                      "cyclist_injuries", "bike_severity")


def destination_lift(station_risk: DataFrame) -> DataFrame:
    """Blended minus local score: mean, max, min and counts above 0.05 / below -0.05."""
    lift = F.col("risk_score") - F.col("local_risk_score")
    return station_risk.agg(F.avg(lift).alias("mean_lift"), F.max(lift).alias("max_lift"),
                            F.min(lift).alias("min_lift"), F.count_if(lift > 0.05).alias("raised"),
                            F.count_if(lift < -0.05).alias("lowered"))


def station_risk_summary(station_risk: DataFrame) -> DataFrame:
    """Descriptive statistics of local and blended scores, one row per score."""
    values = stacked(station_risk, [], SCORE_COLUMNS).withColumnRenamed("_measure", "score")
    stats = values.groupBy("score").agg(
        F.count("_value").alias("count"), F.avg("_value").alias("mean"),
        F.stddev_samp("_value").alias("std"), F.min("_value").alias("min"), F.max("_value").alias("max"))
    q = _score_quantiles(station_risk, {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return stats.join(F.broadcast(q), "score", "left").select(
        "score", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


# ---- distribution tables -----------------------------------------------------------------------

def histogram(df: DataFrame, col: str, bins: int = 30, count_name: str = "count") -> DataFrame:
    """Equal-width bins from min to max (the last bin closed); a constant column widens by 0.5.

    The rows are read once into a stored (value, count) table; the range and the bin
    counts come from that table. Every bin is listed.
    """
    spark = df.sparkSession
    counts = materialize(df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v"))
                         .agg(ride_count(df).alias("_c")))
    rng = counts.agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0"))
    rng = rng.select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    rng = rng.select("_lo", "_hi", ((F.col("_hi") - F.col("_lo")) / F.lit(float(bins))).alias("_w"))
    binned = with_scalars(counts, rng).select(
        "_v", "_lo", "_w", "_c", F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("int").alias("_b"))
    # The quotient can fall on the wrong side of an edge by rounding, so the edges themselves decide.
    below = (F.col("_v") < F.col("_lo") + F.col("_b") * F.col("_w")).cast("int")
    above = (F.col("_v") >= F.col("_lo") + (F.col("_b") + 1) * F.col("_w")).cast("int")
    binned = binned.select(
        F.greatest(F.lit(1), F.least(F.lit(bins), F.col("_b") + 1 - below + above)).alias("bin"), "_c")
    per_bin = binned.groupBy("bin").agg(F.sum("_c").alias("_n"))
    axis = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = with_scalars(axis, rng).select(
        "bin", (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"))
    # per_bin has at most ``bins`` rows.
    return (edges.join(F.broadcast(per_bin), "bin", "left")
            .select("bin", "lower", "upper", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
                    .alias(count_name)))


def describe_nearest(df: DataFrame, col: str) -> DataFrame:
    """Count, nulls, mean, sample std, min, nearest-rank quartiles and max of one column.

    One pass over the rows gives a stored (value, count) table; premiums take few
    distinct values (whole cents), so everything else reads that small table.
    """
    from riderisk.operators.density import weighted_stats
    counts = materialize(df.groupBy(F.col(col).alias("_v")).agg(ride_count(df).alias("_c"))
                         .withColumn("_k", F.lit(0)))
    values = counts.where(F.col("_v").isNotNull())
    nulls = counts.agg(F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_c"))), F.lit(0))
                       .cast("bigint").alias("null_count"))
    stats = weighted_stats(values, "_k", "_v", "_c").join(
        values.groupBy("_k").agg((F.sum(F.col("_c") * F.col("_v")) / F.sum("_c")).alias("mean")), "_k")
    stats = stats.select(F.col("_n").cast("bigint").alias("count"), "mean", F.col("_s").alias("std"),
                         F.col("_min").alias("min"), F.col("_max").alias("max"))
    q = quantiles_from_counts(values, [], "_v", "_c", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, NEAREST)
    row = with_scalars(with_scalars(nulls, stats), q)
    return row.select(F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"), "null_count",
                      "mean", "std", "min", "p25", "p50", "p75", "max")


def quartiles_by(df: DataFrame, keys: list[str], col: str, count_name: str = "rides") -> DataFrame:
    """Exact linear quartiles per group from one counting pass (ride scores repeat per pricing cell)."""
    counts = df.groupBy(*keys, col).agg(ride_count(df).alias("_rows"))
    return quantiles_from_counts(counts, keys, col, "_rows", {"p25": 0.25, "p50": 0.5, "p75": 0.75},
                                 LINEAR, count_name)


def week_matrix(grid: DataFrame, hour: str, dow: str, value: str,
                extra_keys: list[str] | None = None) -> DataFrame:
    """Hours as rows and Monday..Sunday as columns; missing cells stay null."""
    keys = (extra_keys or []) + [F.col(hour).alias("hour")]
    cells = [F.max(F.when(F.col(dow) == d, F.col(value))).cast("double").alias(name)
             for d, name in enumerate(DAY_COLUMNS, start=1)]
    return grid.where(F.col(hour).isNotNull()).groupBy(*keys).agg(*cells)


# ---- pricing reports ---------------------------------------------------------------------------

def premium_grid(priced: DataFrame) -> DataFrame:
    """Mean premium and rides per (hour, weekday), null keys their own group."""
    return priced.groupBy("hour_of_day", "day_of_week").agg(
        ride_mean(priced, "premium_usd").alias("avg_premium"), ride_count(priced).alias("trips"))


def factor_decomposition(priced: DataFrame) -> DataFrame:
    """Mean of each premium factor and of the premium, with rides, per (hour, weekday)."""
    return priced.groupBy("hour_of_day", "day_of_week").agg(
        ride_mean(priced, "start_station_risk_score").alias("avg_station_risk"),
        ride_mean(priced, "temporal_multiplier").alias("avg_temporal"),
        ride_mean(priced, "rider_multiplier").alias("avg_rider"),
        ride_mean(priced, "premium_usd").alias("avg_premium"),
        ride_count(priced).alias("trip_count"))


FACTOR_MEASURES = ["avg_station_risk", "avg_temporal", "avg_rider", "avg_premium"]


def daypart_comparison(factors: DataFrame, split_hour: int = 10) -> DataFrame:
    """Early hours (before ``split_hour``) against the rest: unweighted means of the cell means."""
    part = F.when(F.col("hour_of_day") < split_hour, F.lit("early")).otherwise(F.lit("rest"))
    return (factors.where(F.col("hour_of_day").isNotNull()).groupBy(part.alias("daypart"))
            .agg(*[F.avg(m).alias(m) for m in FACTOR_MEASURES],
                 F.sum("trip_count").cast("bigint").alias("trip_count")))


def factor_week_matrix(factors: DataFrame) -> DataFrame:
    """One hour-by-weekday block per factor mean."""
    stacked = factors.select(
        "hour_of_day", "day_of_week",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"))
                            for m in FACTOR_MEASURES])).alias("_m")).select(
        "hour_of_day", "day_of_week", "_m.measure", "_m.value")
    return week_matrix(stacked, "hour_of_day", "day_of_week", "value", ["measure"])


def trip_score_summary(priced: DataFrame) -> DataFrame:
    """Mean and sample deviation of ride scores; range of both multipliers."""
    mean = with_scalars(priced, priced.agg(ride_mean(priced, "trip_risk_score").alias("_mean")))
    apart = F.col("trip_risk_score") - F.col("_mean")
    scored = ride_count(priced, F.col("trip_risk_score").isNotNull())
    return mean.agg(F.first("_mean").alias("score_mean"),
                      F.when(scored > 1, F.sqrt(ride_mean(priced, apart * apart) * scored / (scored - 1))).alias("score_std"),
                      F.min("temporal_multiplier").alias("temporal_min"),
                      F.max("temporal_multiplier").alias("temporal_max"),
                      F.min("rider_multiplier").alias("rider_min"),
                      F.max("rider_multiplier").alias("rider_max"))


def tier_premium_summary(priced: DataFrame, tiers: DataFrame) -> DataFrame:
    """Premium and volume per (start-station tier, rider type); tiers are a station-sized dimension."""
    from riderisk.operators.joins import join_small
    t = tiers.select(F.col("station_id").alias("start_station_id"), "tier")
    joined = join_small(priced, t, "start_station_id", "left")
    counts = joined.groupBy("tier", "member_casual").agg(
        ride_count(priced).alias("trips"), ride_mean(priced, "premium_usd").alias("avg_premium"),
        ride_mean(priced, "trip_risk_score").alias("avg_trip_risk_score"))
    total = counts.agg(F.sum("trips").alias("_total"))
    return with_scalars(counts, total).select(
        "tier", "member_casual", "trips", "avg_premium", "avg_trip_risk_score",
        (F.col("trips") / F.col("_total")).alias("share_of_trips"))


# Business-case assumptions: citywide bicycle crashes a year, share of them on shared
# bikes, share that become claims, payout per claim, partner revenue share, variable
# admin share, fixed admin cost a year, and opt-in rates by rider type.
PORTFOLIO_DEFAULTS = {
    "city_bike_crashes": 6700.0,
    "trip_share": 0.10,
    "claim_rate": 0.50,
    "payout": 5000.0,
    "revenue_share": 0.20,
    "variable_admin": 0.10,
    "fixed_admin": 200000.0,
    "opt_in_casual": 0.30,
    "opt_in_member": 0.10,
}


def portfolio_inputs(priced: DataFrame, months: int, by: list[str] | None = None) -> DataFrame:
    """Volumes from priced rides: trips by rider type, mean premium, and the months they cover.

    One row, or one row per ``by`` group.
    """
    return priced.groupBy(*(by or [])).agg(
        ride_count(priced).alias("priced_trips"),
        ride_count(priced, F.col("member_casual") == "casual").alias("casual_trips"),
        ride_count(priced, F.col("member_casual") == "member").alias("member_trips"),
        ride_mean(priced, "premium_usd").alias("mean_premium"),
        F.lit(months).cast("bigint").alias("months"))


def business_case(inputs: DataFrame, assumptions: dict[str, float] | None = None,
                  rides_per_year: float = 1.0) -> DataFrame:
    """Yearly written premium, claims, costs, ratios and net contribution from the volume row.

    The yearly losses are spread over ``priced_trips`` times ``rides_per_year``: 1 if the rides
    stand for a year, 12 if they are those of one month.

    Ratios over an empty ride set (no rides, no months, no premium) are null, not an error.
    """
    a = dict(PORTFOLIO_DEFAULTS, **(assumptions or {}))
    L = F.lit

    def div(num, den):
        return F.try_divide(num.cast("double"), den.cast("double"))

    out = (inputs
           .withColumn("total_losses", L(yearly_losses(a)))
           .withColumn("expected_loss_per_trip", div(F.col("total_losses"), F.col("priced_trips") * L(rides_per_year)))
           .withColumn("implied_loss_ratio", div(F.col("expected_loss_per_trip"), F.col("mean_premium")))
           .withColumn("casual_share", div(F.col("casual_trips"), F.col("priced_trips")))
           .withColumn("annual_insured", div((F.col("casual_trips") * L(a["opt_in_casual"])
                                              + F.col("member_trips") * L(a["opt_in_member"])) * L(12.0),
                                             F.col("months")))
           .withColumn("gwp", F.col("annual_insured") * F.col("mean_premium"))
           .withColumn("claims", F.col("annual_insured") * F.col("expected_loss_per_trip")))
    return with_costs(out, a).withColumn("margin", div(F.col("net"), F.col("gwp"))).drop("months")


def with_costs(volumes: DataFrame, assumptions: dict[str, float] | None = None) -> DataFrame:
    """Add costs, net contribution and ratios to rows with written premium ``gwp`` and ``claims``."""
    a = dict(PORTFOLIO_DEFAULTS, **(assumptions or {}))
    return (volumes
            .withColumn("expenses", F.col("gwp") * F.lit(a["variable_admin"]) + F.lit(a["fixed_admin"]))
            .withColumn("partner_fee", F.col("gwp") * F.lit(a["revenue_share"]))
            .withColumn("net", F.col("gwp") - F.col("claims") - F.col("expenses") - F.col("partner_fee"))
            .withColumn("loss_ratio", F.try_divide(F.col("claims"), F.col("gwp")))
            .withColumn("combined_ratio", F.try_divide(F.col("claims") + F.col("expenses"), F.col("gwp"))))


def yearly_losses(assumptions: dict[str, float] | None = None) -> float:
    """Expected claims of a year over all rides, insured or not."""
    a = dict(PORTFOLIO_DEFAULTS, **(assumptions or {}))
    return a["city_bike_crashes"] * a["trip_share"] * a["claim_rate"] * a["payout"]


def portfolio_economics(priced: DataFrame, months: int, assumptions: dict[str, float] | None = None) -> DataFrame:
    """One-row business case from priced rides (annual losses over the priced, part-year rides)."""
    return business_case(portfolio_inputs(priced, months), assumptions)


def adverse_selection_stress(priced: DataFrame, months: int, assumptions: dict[str, float] | None = None,
                             slices: int = 1000) -> DataFrame:
    """The business case if cover is bought evenly, and if it is bought for the riskiest rides first.

    Losses fall on rides in proportion to their raw risk. ``even`` insures every ride of a rider type
    with its opt-in rate as weight. ``riskiest`` insures whole rides from the highest raw risk down
    until as many are insured; rides tied at the cut share what is left. Sums over ``slices`` of the
    risk range show where the cut lies, so that only rides of one slice and type are put in order
    together. Rides without a raw risk are left out.
    """
    a = dict(PORTFOLIO_DEFAULTS, **(assumptions or {}))
    rate = (F.when(F.col("member_casual") == "casual", F.lit(a["opt_in_casual"]))
            .when(F.col("member_casual") == "member", F.lit(a["opt_in_member"])).otherwise(F.lit(0.0)))
    levels = materialize(priced.where(F.col("trip_risk_raw").isNotNull())
                         .groupBy("member_casual", "trip_risk_raw", "trip_risk_score", "premium_usd")
                         .agg(ride_count(priced).alias("rides"))
                         .withColumn("slice", F.floor(F.col("trip_risk_score") * slices)))
    above = Window.partitionBy("member_casual").orderBy(F.desc("slice"))
    slice_sums = materialize(levels.groupBy("member_casual", "slice").agg(F.sum("rides").alias("n")).select(
        F.coalesce("member_casual", F.lit("")).alias("_type"), F.col("slice").alias("_slice"),
        (F.sum("n").over(above) - F.col("n")).alias("riskier"),
        F.sum("n").over(Window.partitionBy("member_casual")).alias("of_type")))
    # At most ``slices`` rows per rider type.
    placed = levels.join(F.broadcast(slice_sums), (F.coalesce("member_casual", F.lit("")) == F.col("_type"))
                         & (F.col("slice") == F.col("_slice")))
    within = Window.partitionBy("member_casual", "slice").orderBy(F.desc("trip_risk_raw"))
    placed = placed.withColumn("riskier", F.col("riskier") + F.sum("rides").over(within) - F.col("rides"))
    cut = F.greatest(F.lit(0.0), F.least(F.col("rides").cast("double"), rate * F.col("of_type") - F.col("riskier")))
    weighted = placed.withColumn("insured", F.explode(F.array(
        F.struct(F.lit("even").alias("scenario"), (rate * F.col("rides")).alias("weight")),
        F.struct(F.lit("riskiest").alias("scenario"), cut.alias("weight")))))
    total = levels.agg(F.sum(F.col("trip_risk_raw") * F.col("rides")).alias("_total"))
    loss = F.when(F.col("_total") != 0, F.lit(yearly_losses(a)) * F.col("trip_risk_raw") / F.col("_total")).otherwise(0.0)
    weight, year = F.col("insured.weight"), F.lit(12.0 / months if months else None).cast("double")
    sums = with_scalars(weighted, total).groupBy("insured.scenario").agg(
        (F.sum(weight) * year).alias("insured_trips"), (F.sum(weight * F.col("premium_usd")) * year).alias("gwp"),
        (F.sum(weight * loss) * year).alias("claims"))
    return with_costs(sums, a)


def station_premium_monitor(priced: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per start station: priced rides, casual share, mean and total premium, mean ride score.

    The per-station sums are partial aggregates (the busiest station costs one row per
    task); the station-sized tier table is joined afterwards.
    """
    from riderisk.operators.joins import join_small
    per_station = priced.groupBy(F.col("start_station_id").alias("station_id")).agg(
        ride_count(priced).alias("priced_trips"),
        ride_mean(priced, F.when(F.col("member_casual").isNotNull(),
                                 (F.col("member_casual") == "casual").cast("double"))).alias("casual_share"),
        ride_mean(priced, "premium_usd").alias("avg_premium"),
        (F.sum(F.col("premium_usd") * F.col("rides")) if "rides" in priced.columns else F.sum("premium_usd"))
        .alias("total_premium"),
        ride_mean(priced, "trip_risk_score").alias("avg_trip_risk_score"))
    joined = join_small(per_station, tiers.select("station_id", "risk_score", "tier"), "station_id", "left")
    return joined.select("station_id", "tier", "risk_score", "priced_trips", "casual_share",
                         "avg_premium", "total_premium", "avg_trip_risk_score")


def monthly_business_case(priced: DataFrame, assumptions: dict[str, float] | None = None) -> DataFrame:
    """The business case of each monthly archive on its own, annualised from one month."""
    inputs = portfolio_inputs(priced, 1, by=["source_archive"])
    return business_case(inputs, assumptions, rides_per_year=12.0)
