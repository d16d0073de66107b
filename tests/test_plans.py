"""Physical plans stay JVM-side, prune columns, and never shuffle ride rows for a join."""

from __future__ import annotations

import pytest

from riderisk.operators import pricing as P
from riderisk.plans import JOBS
from riderisk.plans import pipeline as PL


def _plan(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + "\n" + qe.optimizedPlan().toString()


@pytest.fixture(scope="module")
def priced(spark, data_dir):
    return PL.priced_trips(spark, f"{data_dir}/sf0.001").select(*P.PRICED_COLUMNS)


def test_pricing_apply_is_one_pruned_scan_with_broadcasts(priced):
    plan = priced._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    for unused in ("rideable_type", "end_station_name", "end_lat", "source_member"):
        assert unused not in scan
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("name", ["trip_pricing", "station_risk_scores", "crash_station_pairs",
                                  "premium_grid", "median_trip_durations"])
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(JOBS[name](spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert node not in plan, node


@pytest.mark.parametrize("name", ["crash_station_pairs", "crash_station_pairs_ground",
                                  "trip_pricing", "station_risk_histogram"])
def test_no_cross_products(spark, data_dir, name):
    plan = _plan(JOBS[name](spark, f"{data_dir}/sf0.001"))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_box_filter_reaches_the_crash_scan(spark, data_dir):
    plan = JOBS["crash_mercator_points"](spark, f"{data_dir}/sf0.001")._jdf.queryExecution() \
        .executedPlan().toString()
    scan = [line for line in plan.splitlines() if "crashes.parquet" in line or "FileScan" in line][0]
    assert "PushedFilters" in scan and "latitude" in scan
