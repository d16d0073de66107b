"""The command line and the tables that jobs write."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from riderisk.plans import JOBS
from riderisk.plans.station_jobs import station_catalog


def test_cli_lists_and_runs(data_dir):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    listed = subprocess.run([sys.executable, "-m", "riderisk", "list"], capture_output=True,
                            text=True, env=env, timeout=600, check=True).stdout.split()
    assert "trip_pricing" in listed and "station_catalog" in listed
    out = os.path.join(tempfile.mkdtemp(prefix="riderisk-cli-"), "grid")
    subprocess.run([sys.executable, "-m", "riderisk", "run", "temporal_multiplier_grid",
                    f"{data_dir}/sf0.001", "--out", out, "--master", "local[2]"],
                   env=env, timeout=900, check=True, capture_output=True)
    assert any(f.endswith(".parquet") for f in os.listdir(out))


def test_station_catalog_writes_stations_and_aliases(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="riderisk-catalog-")
    stations = station_catalog(spark, folder, out)
    aliases = spark.read.parquet(f"{out}/station_aliases")
    assert stations.count() == spark.read.parquet(f"{out}/stations").count()
    want = JOBS["station_aliases"](spark, folder)
    assert aliases.exceptAll(want).count() == 0 and want.exceptAll(aliases).count() == 0
    # Every kept id is a catalog station; every catalog station is kept exactly once.
    kept = {r.kept_id for r in aliases.where("is_kept").collect()}
    assert kept == {r.station_id for r in stations.collect()}


def test_trip_pricing_saves_fitted_tables(spark, data_dir):
    from riderisk.plans.pricing_jobs import trip_pricing
    out = tempfile.mkdtemp(prefix="riderisk-pricing-")
    priced = trip_pricing(spark, f"{data_dir}/sf0.001", out)
    for name, rows in (("station_risk", None), ("temporal_grid", 168), ("raw_risk_bounds", 1)):
        table = spark.read.parquet(f"{out}/factors/{name}")
        assert rows is None or table.count() == rows
    assert spark.read.parquet(f"{out}/factors/rider_multipliers").count() >= 1
    assert spark.read.parquet(f"{out}/priced_trips").count() == priced.count() > 0


def test_crash_preprocess_saves_three_tables(spark):
    from riderisk.plans.crash_jobs import preprocess_crash_files
    base = tempfile.mkdtemp(prefix="riderisk-crashcsv-")
    os.makedirs(f"{base}/crashes"), os.makedirs(f"{base}/vehicles")
    # Made-up collision export rows: one bicycle crash, one car crash, one outside the year.
    with open(f"{base}/crashes/part.csv", "w") as fh:
        fh.write("CRASH DATE,CRASH TIME,LATITUDE,LONGITUDE,NUMBER OF CYCLIST INJURED,"
                 "VEHICLE TYPE CODE 1,COLLISION_ID\n"
                 "03/04/2025,7:30,40.70,-73.95,1,Sedan,1\n"
                 "03/05/2025,18:00,40.71,-73.96,0,Taxi,2\n"
                 "03/05/2024,18:00,40.71,-73.96,0,Bike,3\n")
    with open(f"{base}/vehicles/part.csv", "w") as fh:
        fh.write("UNIQUE_ID,COLLISION_ID,VEHICLE_TYPE\n10,2,E-Bike\n11,9,Bike\n")
    clean = preprocess_crash_files(spark, f"{base}/crashes", f"{base}/vehicles", f"{base}/out")
    assert sorted(r.collision_id for r in clean.collect()) == [1, 2]
    bike = spark.read.parquet(f"{base}/out/crashes_bike")
    assert sorted(r.collision_id for r in bike.collect()) == [1, 2]
    funnel = {r.step: r.rows_kept for r in spark.read.parquet(f"{base}/out/cleaning_funnel").collect()}
    assert funnel == {"read": 3, "year": 2, "box": 2, "bike": 2}
