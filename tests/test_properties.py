"""Property-based checks of the custom operators on generated inputs."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riderisk.functions.geo import MERCATOR_RADIUS_M
from riderisk.operators.quantiles import LINEAR, MIDPOINT, NEAREST, grouped_quantiles
from riderisk.operators.spatial import mercator_radius_pairs

_SETTINGS = settings(max_examples=12, deadline=None,
                     suppress_health_check=[HealthCheck.function_scoped_fixture])

rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]),
                          st.one_of(st.none(), st.integers(-5, 5).map(float),
                                    st.floats(-1e3, 1e3, allow_nan=False))),
                min_size=1, max_size=60)


def _reference(values, p, method):
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    if method == NEAREST:
        return v[math.floor(pos + 0.5)]
    if method == MIDPOINT:
        return (v[lo] + v[hi]) / 2.0
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


@_SETTINGS
@given(data=rows, method=st.sampled_from([LINEAR, MIDPOINT, NEAREST]), spread=st.booleans())
def test_quantiles_match_sorting(spark, data, method, spread):
    df = spark.createDataFrame(data, "k string, v double")
    probs = {"q1": 0.1, "q2": 0.5, "q3": 0.9}
    got = {r.k: r for r in grouped_quantiles(df, ["k"], "v", probs, method, "n",
                                             max_group_values=0 if spread else 10_000).collect()}
    groups = {}
    for k, v in data:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, vals in groups.items():
        for name, p in probs.items():
            assert math.isclose(getattr(got[k], name), _reference(vals, p, method),
                                rel_tol=1e-12, abs_tol=1e-9)


def _merc(lat, lon):
    return (MERCATOR_RADIUS_M * math.radians(lon),
            MERCATOR_RADIUS_M * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2)))


offsets = st.lists(st.tuples(st.floats(-0.004, 0.004), st.floats(-0.004, 0.004)), min_size=1, max_size=40)


@_SETTINGS
@given(station_offsets=offsets, crash_offsets=offsets)
def test_radius_join_matches_all_pairs(spark, station_offsets, crash_offsets):
    stations = [(f"s{i}", 40.7 + a, -74.0 + b) for i, (a, b) in enumerate(station_offsets)]
    crashes = [(i, 40.7 + a, -74.0 + b) for i, (a, b) in enumerate(crash_offsets)]
    s = spark.createDataFrame(stations, "station_id string, latitude double, longitude double")
    c = spark.createDataFrame(crashes, "collision_id long, latitude double, longitude double")
    got = {(r.station_id, r.collision_id) for r in mercator_radius_pairs(s, c, 250.0).collect()}
    want = set()
    for sid, slat, slon in stations:
        sx, sy = _merc(slat, slon)
        for cid, clat, clon in crashes:
            cx, cy = _merc(clat, clon)
            if (cx - sx) * (cx - sx) + (cy - sy) * (cy - sy) < 250.0 * 250.0:
                want.add((sid, cid))
    assert got == want
