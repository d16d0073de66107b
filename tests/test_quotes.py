"""Quoting with stored factor tables: same prices on the fitted rides, strict rider types."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from riderisk.operators import pricing as P
from riderisk.operators import trips as T
from riderisk.plans import JOBS
from riderisk.plans import pipeline as PL
from riderisk.sources.tables import read_trips


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    trips = read_trips(spark, folder)
    saved = PL.save_factors(PL.fit_factors(trips, PL.clean_crashes(spark, folder)),
                            tempfile.mkdtemp(prefix="riderisk-factors-"))
    return folder, trips, PL.load_factors(spark, saved.station_risk.inputFiles()[0].rsplit("/", 2)[0])


def test_saved_factors_reproduce_pricing(spark, fitted):
    folder, trips, factors = fitted
    rides = T.parse_trip_times(T.pricing_trips(trips, factors.station_risk.select("station_id")))
    quoted = PL.apply_factors(rides, factors).select(*P.PRICED_COLUMNS)
    want = JOBS["trip_pricing"](spark, folder)
    assert quoted.exceptAll(want).count() == 0 and want.exceptAll(quoted).count() == 0


def test_unknown_rider_type_fails(spark, fitted):
    _, trips, factors = fitted
    rides = T.parse_trip_times(T.pricing_trips(trips, factors.station_risk.select("station_id")))
    odd = rides.limit(5).withColumn("member_casual", F.lit("day_pass"))
    with pytest.raises(Exception, match="no fitted rider multiplier"):
        PL.apply_factors(odd, factors, strict_rider=True).collect()


def test_scores_outside_bounds_are_not_clipped(spark, fitted):
    _, trips, factors = fitted
    bounds = factors.bounds.select((F.col("raw_min") * 2).alias("raw_min"), (F.col("raw_max") / 4).alias("raw_max"))
    rides = T.parse_trip_times(T.pricing_trips(trips, factors.station_risk.select("station_id")))
    shifted = PL.PricingFactors(factors.station_risk, factors.grid, factors.rider, bounds)
    out = PL.apply_factors(rides, shifted).agg(F.max("trip_risk_score"), F.min("premium_usd"),
                                               F.max("premium_usd")).first()
    assert out[0] > 1.0 and out[1] >= 0.5 and out[2] <= 2.0


def test_quote_job_on_second_half(spark, data_dir):
    out = JOBS["quote_with_saved_factors"](spark, f"{data_dir}/sf0.001")
    assert out.columns == P.PRICED_COLUMNS and out.count() > 0
    assert out.where((F.col("premium_usd") < 0.5) | (F.col("premium_usd") > 2.0)).count() == 0
