"""Raw archives and exports to priced rides: same prices as from tables, and stages that run alone."""

from __future__ import annotations

import zipfile

import duckdb
import pytest
from pyspark.sql import functions as F

from riderisk.plans import JOBS
from riderisk.plans.premium_run import PremiumRun, run_stages
from riderisk.sources.archives import CSV_TRIP_COLUMNS
from riderisk.sources.csvfiles import CRASH_HEADERS, VEHICLE_HEADERS
from tests.compare import normalise


@pytest.fixture(scope="module")
def run(spark, data_dir, tmp_path_factory):
    """A finished run over the small tables, written as one archive and two exports, and a folder of the tables.

    Collisions with a malformed time are left out of both, since the run drops them.
    """
    base, folder = tmp_path_factory.mktemp("raw"), f"{data_dir}/sf0.001"
    sql = duckdb.connect()
    known = "crash_time IS NULL OR regexp_full_match(crash_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')"
    sql.execute(f"COPY (SELECT * FROM '{folder}/crashes.parquet' WHERE {known}) TO '{base}/crashes.parquet'")
    for name in ("trips", "crash_vehicles"):
        sql.execute(f"COPY (SELECT * FROM '{folder}/{name}.parquet') TO '{base}/{name}.parquet'")

    def export(table: str, columns: dict[str, str]) -> str:
        chosen = ", ".join(f'{name} AS "{header}"' for header, name in columns.items())
        sql.execute(f"COPY (SELECT {chosen} FROM '{base}/{table}.parquet') TO '{base}/{table}.csv' (HEADER)")
        return f"{base}/{table}.csv"

    with zipfile.ZipFile(f"{base}/202501-tripdata.zip", "w") as archive:
        archive.write(export("trips", {c: c for c in CSV_TRIP_COLUMNS}), "202501-tripdata_1.csv")
    made = PremiumRun(spark, f"{base}/out", f"{base}/*.zip", export("crashes", CRASH_HEADERS), export("crash_vehicles", VEHICLE_HEADERS))
    return made, run_stages(made).collect(), str(base)


def test_prices_equal_those_from_tables(spark, run):
    made, totals, folder = run
    counts = {r["table_name"]: r["row_count"] for r in totals}
    assert len(counts) == 8 and counts["time_grid"] == 168
    assert counts["landed_trips"] == spark.read.parquet(f"{folder}/trips.parquet").count()
    assert normalise(made.read("priced_trips").collect()) == normalise(JOBS["trip_pricing"](spark, folder).collect())


def test_a_stage_runs_alone_from_saved_tables(spark, run):
    made, totals, _ = run
    later = PremiumRun(spark, made.out, base_premium=1.0, risk_range=2.0)
    again = run_stages(later, ["prices"]).collect()
    assert [r for r in again if r["table_name"] != "priced_trips"] == [r for r in totals if r["table_name"] != "priced_trips"]
    assert later.read("priced_trips").agg(F.min("premium_usd"), F.max("premium_usd")).first() == (1.0, 3.0)


def test_missing_inputs_stop_the_run(spark, run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_stages(PremiumRun(spark, str(tmp_path), archives=f"{tmp_path}/*.zip"), ["trips"])
    with pytest.raises(ValueError, match="crash_csv"):
        run_stages(PremiumRun(spark, str(tmp_path)), ["crashes"])
    with pytest.raises(ValueError, match="unknown stages"):
        run_stages(run[0], ["priced"])
