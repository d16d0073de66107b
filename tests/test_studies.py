"""Studies of the risk model: parameters against a full rebuild, and laws that hold on any data."""

from __future__ import annotations

import math

import pytest

from riderisk.operators.studies import ridden_hours
from riderisk.operators.trips import parse_trip_times
from riderisk.plans import JOBS
from riderisk.plans import pipeline as PL
from riderisk.sources.tables import read_trips


def test_every_variant_equals_a_model_built_for_it(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = {tuple(r)[:3]: r for r in JOBS["model_parameter_sensitivity"](spark, folder).collect()}
    assert len(rows) == 27
    usual = JOBS["portfolio_economics"](spark, folder).first()
    assert rows[250, 10, 70].mean_score_shift == 0 and abs(rows[250, 10, 70].mean_premium - usual.mean_premium) < 0.005
    assert all(math.isclose(r.gwp / r.mean_premium, usual.annual_insured) for r in rows.values())

    trips, clean = read_trips(spark, folder), PL.clean_crashes(spark, folder)
    scores = PL.score_stations(trips, clean, radius=500, floor=0.2, local_weight=0.5)
    before = {r.station_id: r.risk_score for r in PL.score_stations(trips, clean).station_risk.collect()}
    after = {r.station_id: r.risk_score for r in scores.station_risk.collect()}
    shift = sum(abs(after[s] - before[s]) for s in before) / len(before)
    cells = PL.fit_model(trips, clean, scores)[1].where("trip_risk_raw is not null").collect()
    low, high = min(r.trip_risk_raw for r in cells), max(r.trip_risk_raw for r in cells)
    mean = sum(r.rides * (r.trip_risk_raw - low) / (high - low) for r in cells) / sum(r.rides for r in cells)
    found = rows[500, 20, 50]
    assert found.mean_score_shift == pytest.approx(shift, abs=1e-8)
    assert found.mean_premium == pytest.approx(0.5 + 1.5 * mean, abs=1e-9)


def test_unknown_base_is_refused(spark, data_dir):
    with pytest.raises(ValueError):
        JOBS["model_parameter_sensitivity"](spark, f"{data_dir}/sf0.001", radii=(100,))


def test_rides_are_split_at_full_hours(spark):
    rides = spark.createDataFrame([("2025-01-05 23:30:00", "2025-01-06 01:15:00.500"), ("2025-01-06 00:00:00", "2025-01-06 01:00:00"),
                                   ("2025-01-07 10:54:00", "2025-01-07 11:06:00")],
                                  "started_at string, ended_at string")
    got = {(r.hour, r.dow): r.ride_hours for r in ridden_hours(parse_trip_times(rides)).collect() if r.ride_hours}
    assert got == {(23, 7): 0.5, (0, 1): 2.0, (10, 2): 0.1, (11, 2): 0.1, (1, 1): pytest.approx(0.25 + 0.5 / 3600)}
