"""Grid radius joins equal brute-force comparisons of all pairs, and plan as hash joins."""

from __future__ import annotations

import math
import random

import pytest

from riderisk.functions.geo import EARTH_RADIUS_KM, MERCATOR_RADIUS_M
from riderisk.operators.spatial import ground_radius_pairs, hotspot_grid, mercator_points, mercator_radius_pairs


def _merc(lat, lon):
    return (MERCATOR_RADIUS_M * math.radians(lon),
            MERCATOR_RADIUS_M * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2)))


def _hav_m(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lon2) - math.radians(lon1)) / 2) ** 2)
    return 1000 * 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(a, 1.0)))


def _points(base_lat):
    rng = random.Random(11)
    stations = [(f"s{i}", base_lat + rng.uniform(-0.02, 0.02), -73.95 + rng.uniform(-0.02, 0.02))
                for i in range(40)]
    stations += [("zero", 0.0, 0.0), ("null", None, -73.9)]
    crashes = []
    for i in range(400):
        s = stations[rng.randrange(40)]
        crashes.append((i, s[1] + rng.uniform(-0.004, 0.004), s[2] + rng.uniform(-0.006, 0.006)))
    crashes += [(9000, None, None), (9001, 0.0, 0.0)]
    return stations, crashes


@pytest.mark.parametrize("base_lat", [40.73, 62.0])
def test_mercator_pairs_equal_brute_force(spark, base_lat):
    stations, crashes = _points(base_lat)
    s = spark.createDataFrame(stations, "station_id string, latitude double, longitude double")
    c = spark.createDataFrame(crashes, "collision_id long, latitude double, longitude double")
    got = {(r.station_id, r.collision_id) for r in mercator_radius_pairs(s, c, 250.0).collect()}
    want = set()
    for sid, slat, slon in stations:
        for cid, clat, clon in crashes:
            if None in (slat, slon, clat, clon) or 0.0 in (slat, slon, clat, clon):
                continue
            (sx, sy), (cx, cy) = _merc(slat, slon), _merc(clat, clon)
            if (cx - sx) ** 2 + (cy - sy) ** 2 < 250.0 ** 2:
                want.add((sid, cid))
    assert got == want and want


@pytest.mark.parametrize("base_lat", [40.73, 62.0])
def test_ground_pairs_equal_brute_force(spark, base_lat):
    stations, crashes = _points(base_lat)
    s = spark.createDataFrame(stations, "station_id string, latitude double, longitude double")
    c = spark.createDataFrame(crashes, "collision_id long, latitude double, longitude double")
    got = {(r.station_id, r.collision_id) for r in ground_radius_pairs(s, c, 250.0).collect()}
    want = set()
    for sid, slat, slon in stations:
        for cid, clat, clon in crashes:
            if None in (slat, slon, clat, clon) or 0.0 in (slat, slon, clat, clon):
                continue
            if _hav_m(slat, slon, clat, clon) < 250.0:
                want.add((sid, cid))
    assert got == want and want


def test_pairs_plan_is_a_hash_join(spark):
    stations, crashes = _points(40.73)
    s = spark.createDataFrame(stations, "station_id string, latitude double, longitude double")
    c = spark.createDataFrame(crashes, "collision_id long, latitude double, longitude double")
    plan = mercator_radius_pairs(s, c)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_hotspot_counts_sum_to_points(spark):
    _, crashes = _points(40.73)
    c = spark.createDataFrame(crashes, "collision_id long, latitude double, longitude double")
    pts = mercator_points(c, "collision_id")
    assert hotspot_grid(pts).groupBy().sum("crashes").first()[0] == pts.count()


def test_salted_cell_join_equals_broadcast(spark):
    stations, crashes = _points(40.73)
    s = spark.createDataFrame(stations, "station_id string, latitude double, longitude double")
    c = spark.createDataFrame(crashes, "collision_id long, latitude double, longitude double")
    broadcast = {tuple(r) for r in mercator_radius_pairs(s, c).collect()}
    salted = {tuple(r) for r in mercator_radius_pairs(s, c, max_broadcast_rows=0).collect()}
    assert salted == broadcast
