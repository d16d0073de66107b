"""Invariants of the jobs on the sf0.01 tables, and independence from input file layout."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riderisk.plans import JOBS
from tests.compare import normalise


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_row_counts_are_preserved(spark, folder):
    crashes = spark.read.parquet(f"{folder}/crashes.parquet").count()
    trips = spark.read.parquet(f"{folder}/trips.parquet").count()
    assert JOBS["crash_bike_vehicle_flags"](spark, folder).count() == crashes
    assert JOBS["crash_time_parts"](spark, folder).count() == crashes
    assert JOBS["trip_durations"](spark, folder).count() == trips
    assert _total(JOBS["trip_rows_per_file"](spark, folder), "rows") == trips


def test_grid_laws(spark, folder):
    grid = JOBS["temporal_multiplier_grid"](spark, folder)
    r = grid.agg(F.count("*"), F.avg("temporal_multiplier"), F.sum("accident_count")).first()
    assert r[0] == 168 and r[1] == pytest.approx(1.0)
    assert grid.where((F.col("accident_count") == 0) & (F.col("temporal_multiplier") != 0)).count() == 0
    bike = JOBS["bike_crashes"](spark, folder)
    assert r[2] == bike.where(F.col("hour").isNotNull() & F.col("weekday").isNotNull()).count()
    assert _total(JOBS["crash_borough_profile"](spark, folder), "crashes") == bike.count()


def test_station_score_ranges(spark, folder):
    risk = JOBS["station_risk_scores"](spark, folder)
    for col in ("local_risk_score", "destination_risk_score", "risk_score"):
        lo, hi = risk.agg(F.min(col), F.max(col)).first()
        assert lo >= 0.10 - 1e-12 and hi <= 1.0 + 1e-12
    assert _total(JOBS["station_risk_histogram"](spark, folder), "stations") == risk.count()
    ids = risk.groupBy("station_id").count().where(F.col("count") > 1).count()
    assert ids == 0


def test_premium_laws(spark, folder):
    priced = JOBS["trip_pricing"](spark, folder)
    r = priced.agg(F.min("premium_usd"), F.max("premium_usd"), F.min("trip_risk_score"),
                   F.max("trip_risk_score")).first()
    assert r[0] >= 0.5 and r[1] <= 2.0 and r[2] >= 0.0 and r[3] <= 1.0
    # Premium never falls as raw risk rises.
    ordered = priced.select("trip_risk_raw", "premium_usd").distinct().orderBy("trip_risk_raw").collect()
    premiums = [p for _, p in ordered]
    assert premiums == sorted(premiums)
    assert _total(JOBS["premium_histogram"](spark, folder), "trips") == priced.count()
    assert JOBS["pricing_trips"](spark, folder).count() == priced.count()


def test_shares_sum_to_one(spark, folder):
    assert _total(JOBS["rider_share"](spark, folder), "share") == pytest.approx(1.0)
    for name in ("trip_hour_profile", "trip_weekday_profile", "trip_month_profile"):
        sums = JOBS[name](spark, folder).groupBy("member_casual").agg(F.sum("share").alias("s")).collect()
        assert all(r.s == pytest.approx(1.0) for r in sums)


def test_funnels_only_shrink(spark, folder):
    for name in ("crash_cleaning_funnel", "trip_cleaning_funnel", "pricing_funnel"):
        kept = [r.rows_kept for r in JOBS[name](spark, folder).orderBy("step_no").collect()]
        assert kept == sorted(kept, reverse=True)


def test_results_do_not_depend_on_file_layout(spark, folder):
    split = tempfile.mkdtemp(prefix="riderisk-split-")
    for name in ("trips", "crashes", "crash_vehicles"):
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        df.repartition(7).write.parquet(os.path.join(split, f"{name}.parquet"))
    # Sums of doubles depend on the order rows meet, so values agree to 9 significant digits.
    for job in ("station_catalog", "trip_pricing", "median_trip_durations", "crash_station_pairs"):
        a = normalise(JOBS[job](spark, folder).collect())
        b = normalise(JOBS[job](spark, split).collect())
        assert a == b, job


def test_rides_cost_what_the_price_list_says(spark, folder, tmp_path):
    priced = JOBS["trip_pricing"](spark, folder, str(tmp_path)).where("hour_of_day is not null")
    listed = JOBS["premium_price_list"](spark, folder, str(tmp_path), f"{tmp_path}/list")
    cell = ["start_station_id", "hour_of_day", "day_of_week", F.coalesce("member_casual", F.lit("")).alias("rider"), "premium_usd"]
    prices = listed.withColumnRenamed("station_id", "start_station_id").select(*cell)
    assert priced.select(*cell).join(prices, prices.columns, "left_anti").count() == 0
    assert listed.groupBy("station_id", "member_casual").count().where("count <> 168").count() == 0
    # The files hold the list in the order of its key.
    keys = [tuple(r) for r in spark.read.parquet(f"{tmp_path}/list").select(
        F.input_file_name(), "station_id", "day_of_week", "hour_of_day", F.coalesce("member_casual", F.lit(""))).collect()]
    assert sorted(keys) == sorted(keys, key=lambda k: k[1:])


def test_risky_buyers_cost_no_less(spark, folder):
    even, risky = JOBS["adverse_selection_stress"](spark, folder).orderBy("scenario").collect()
    assert (even.scenario, risky.scenario) == ("even", "riskiest")
    assert risky.insured_trips == pytest.approx(even.insured_trips) and risky.claims >= even.claims
