"""A few hand-made rows taken from raw text to premiums, with values worked out by hand.

All rows are made up for the test. Three stations: Alder (ids 10.10 and its alias
10.11), Birch (20) and Cedar (JC3); eight collisions around Alder and Birch, some
outside the year, the box or without coordinates.
"""

from __future__ import annotations

import pytest

from riderisk.operators import reports as RP
from riderisk.plans import JOBS
from tests.tables import write_tables

CRASHES = [
    dict(collision_id=1, crash_date="01/03/2025", crash_time="16:05", latitude=40.75, longitude=-73.9900,
         persons_injured=1, cyclists_injured=1, cyclists_killed=0, vehicle_type_1="Bike"),
    dict(collision_id=2, crash_date="01/03/2025", crash_time="16:40", latitude=40.75, longitude=-73.9885,
         persons_injured=2, cyclists_injured=0, cyclists_killed=0, vehicle_type_1="Sedan",
         vehicle_type_2="E-Bik"),
    dict(collision_id=3, crash_date="01/06/2025", crash_time="8:01", latitude=40.75, longitude=-73.9860,
         persons_injured=0, cyclists_injured=0, cyclists_killed=1, vehicle_type_1="Taxi"),
    dict(collision_id=4, crash_date="01/05/2025", crash_time=None, latitude=40.75, longitude=-73.9925,
         persons_injured=1, cyclists_injured=1, cyclists_killed=0, vehicle_type_1="Sedan"),
    dict(collision_id=5, crash_date="01/07/2025", crash_time="12:00", latitude=40.75, longitude=-73.9910),
    dict(collision_id=6, crash_date="12/31/2024", crash_time="23:59", latitude=40.75, longitude=-73.9900,
         persons_injured=1, cyclists_injured=1, cyclists_killed=0, vehicle_type_1="Bike"),
    dict(collision_id=7, crash_date="01/08/2025", crash_time="9:00", latitude=0.0, longitude=0.0,
         persons_injured=1, cyclists_injured=1, cyclists_killed=0, vehicle_type_1="Bike"),
    dict(collision_id=8, crash_date="01/08/2025", crash_time="9:00",
         persons_injured=1, cyclists_injured=1, cyclists_killed=0, vehicle_type_1="Bike"),
]
VEHICLES = [dict(vehicle_id=1, collision_id=3, vehicle_type="Bicycle"),
            dict(vehicle_id=2, collision_id=3, vehicle_type="E-Bike"),
            dict(vehicle_id=3, collision_id=5, vehicle_type=None),
            dict(vehicle_id=4, collision_id=99, vehicle_type="Bike")]


def _trip(ride_id, start, end, sid, sname, slat, slng, eid, elat, elng, rider):
    return dict(ride_id=ride_id, rideable_type="classic_bike", started_at=start, ended_at=end,
                start_station_id=sid, start_station_name=sname, start_lat=slat, start_lng=slng,
                end_station_id=eid, end_lat=elat, end_lng=elng, member_casual=rider,
                source_archive="202501-tripdata.zip", source_member="202501-tripdata_1.csv")


TRIPS = [
    _trip("t1", "2025-01-03 16:10:00", "2025-01-03 16:20:00", "10.10", "Alder", 40.75, -73.990, "20", 40.75, -73.987, "member"),
    _trip("t2", "2025-01-03 16:20:00", "2025-01-03 16:40:00", "10.10", "Alder", 40.75, -73.990, "JC3", 40.70, -73.950, "casual"),
    _trip("t3", "2025-01-06 08:00:00", "2025-01-06 08:06:00", "20", "Birch", 40.75, -73.987, "10.10", 40.75, -73.990, "member"),
    _trip("t4", "2025-01-06 08:30:00", "2025-01-06 09:00:00", "JC3", "Cedar", 40.70, -73.950, None, None, None, "casual"),
    _trip("t5", "2025-01-07 03:00:00.900", "2025-01-07 03:01:00.100", "JC3", "Cedar", 40.70, -73.950, "77", 40.71, -73.950, "member"),
    _trip("t6", "2025-01-07 10:00:00", "2025-01-07 10:08:00", "10.11", "Alder", 40.75, -73.990, "20", 40.75, -73.987, "member"),
]


@pytest.fixture(scope="module")
def folder(spark):
    return write_tables(spark, {"trips": TRIPS, "crashes": CRASHES, "crash_vehicles": VEHICLES})


def _rows(df, key):
    return {r[key]: r for r in df.collect()}


def test_cleaning_and_bike_rules(spark, folder):
    clean = JOBS["clean_crashes"](spark, folder)
    assert sorted(r.collision_id for r in clean.collect()) == [1, 2, 3, 4, 5]
    assert sorted(r.collision_id for r in JOBS["bike_crashes"](spark, folder).collect()) == [1, 2, 3, 4]
    scoring = _rows(JOBS["crash_scoring_inputs"](spark, folder), "collision_id")
    assert sorted(k for k, r in scoring.items() if r.is_bike) == [1, 3]


def test_radius_pairs(spark, folder):
    pairs = JOBS["crash_station_pairs"](spark, folder).collect()
    got = sorted((r.station_id, r.collision_id) for r in pairs)
    assert got == [("10.10", 1), ("10.10", 2), ("10.10", 5), ("20", 2), ("20", 3)]
    ground = {(r.station_id, r.collision_id) for r in JOBS["crash_station_pairs_ground"](spark, folder).collect()}
    assert ("10.10", 4) in ground


def test_time_grid(spark, folder):
    grid = {(r.hour, r.dow): r.temporal_multiplier for r in JOBS["temporal_multiplier_grid"](spark, folder).collect()}
    assert len(grid) == 168
    assert grid[(16, 5)] == pytest.approx(84.0)
    assert grid[(8, 1)] == pytest.approx(42.0) and grid[(0, 7)] == pytest.approx(42.0)
    assert sum(1 for v in grid.values() if v == 0) == 165
    assert sum(grid.values()) / 168 == pytest.approx(1.0)


def test_populations_and_multipliers(spark, folder):
    explo = sorted(r.ride_id for r in JOBS["exploration_trips"](spark, folder).collect())
    assert explo == ["t1", "t2", "t3", "t6"]
    priced = sorted(r.ride_id for r in JOBS["pricing_trips"](spark, folder).collect())
    assert priced == ["t1", "t2", "t3", "t4", "t5"]
    med = {(r.member_casual, r.is_total): r.median_minutes
           for r in JOBS["median_trip_durations"](spark, folder).collect()}
    assert med[(None, True)] == pytest.approx(10.0)
    mult = {r.member_casual: r.rider_multiplier for r in JOBS["rider_multipliers"](spark, folder).collect()}
    assert mult == {"member": pytest.approx(0.6), "casual": pytest.approx(2.5)}


def test_station_scores(spark, folder):
    risk = _rows(JOBS["station_risk_scores"](spark, folder), "station_id")
    assert set(risk) == {"10.10", "20", "JC3"}
    expected = {"10.10": (3, 1, 1, 3, 1.0, 0.516667, 0.855),
                "20": (2, 1, 1, 2, 0.933333, 1.0, 0.953333),
                "JC3": (0, 0, 0, 0, 0.1, 0.1, 0.1)}
    for sid, (acc, bike, cyc, tot, local, dest, blended) in expected.items():
        r = risk[sid]
        assert (r.accident_count, r.bike_accident_count, r.cyclist_injuries, r.total_injuries) == (acc, bike, cyc, tot)
        assert r.local_risk_score == pytest.approx(local, abs=1e-6)
        assert r.destination_risk_score == pytest.approx(dest, abs=1e-6)
        assert r.risk_score == pytest.approx(blended, abs=1e-6)


def test_premiums(spark, folder):
    priced = _rows(JOBS["trip_pricing"](spark, folder), "ride_id")
    expected = {"t1": (43.092, 0.24, 0.86), "t2": (179.55, 1.0, 2.00), "t3": (24.024, 0.133801, 0.70),
                "t4": (10.5, 0.058480, 0.59), "t5": (0.0, 0.0, 0.50)}
    assert set(priced) == set(expected)
    for rid, (raw, score, premium) in expected.items():
        assert priced[rid].trip_risk_raw == pytest.approx(raw, abs=1e-3)
        assert priced[rid].trip_risk_score == pytest.approx(score, abs=1e-6)
        assert priced[rid].premium_usd == pytest.approx(premium, abs=1e-9)


def test_business_case_formulas(spark):
    # 9.3 million rides, 16.3% casual, mean premium 0.71, twelve months of archives.
    inputs = spark.createDataFrame(
        [(9_300_000, 1_515_900, 7_784_100, 0.71, 12)],
        "priced_trips long, casual_trips long, member_trips long, mean_premium double, months long")
    r = RP.business_case(inputs).first()
    assert r.annual_insured == pytest.approx(1_233_180)
    assert r.gwp == pytest.approx(875_557.80)
    assert r.loss_ratio == pytest.approx(0.2537, abs=5e-5)
    assert r.combined_ratio == pytest.approx(0.5821, abs=5e-5)
    assert r.net == pytest.approx(190_785.46, abs=0.01)
    assert r.margin == pytest.approx(0.2179, abs=5e-5)


def test_ground_metric_adds_the_far_crash(spark, folder):
    from riderisk.plans import pipeline as PL
    from riderisk.sources.tables import read_trips
    scores = PL.score_stations(read_trips(spark, folder), PL.clean_crashes(spark, folder), metric="ground")
    exposure = {r.station_id: r.accident_count for r in scores.exposure.collect()}
    assert exposure["10.10"] == 4


def test_fixed_tier_thresholds(spark, folder):
    tiers = {r.station_id: r.tier for r in
             RP.station_risk_tiers(JOBS["station_risk_scores"](spark, folder), 0.33, 0.66).collect()}
    assert tiers == {"10.10": "high", "20": "high", "JC3": "low"}


def test_business_case_of_no_rides_is_null_not_an_error(spark):
    inputs = spark.createDataFrame([(0, 0, 0, None, 0)], "priced_trips long, casual_trips long, "
                                   "member_trips long, mean_premium double, months long")
    r = RP.business_case(inputs).first()
    assert r.expected_loss_per_trip is None and r.loss_ratio is None and r.annual_insured is None
