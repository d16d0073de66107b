"""Cases worked out by hand: histogram edges, tables of several files, text kept at ingest, equal months."""

import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from riderisk.functions.timeparse import clock_hour, parse_wallclock
from riderisk.operators.reports import histogram, monthly_business_case
from riderisk.plans import crash_jobs
from riderisk.sources.archives import CSV_TRIP_COLUMNS, read_trip_archives
from riderisk.sources.csvfiles import read_crash_csv
from riderisk.streaming.crash_counts import streaming_crash_week_counts
from riderisk.streaming.quotes import ride_quote_stream


def test_every_price_lies_between_its_printed_edges(spark):
    prices = [c / 100 for c in range(50, 201)]
    rows = histogram(spark.createDataFrame([(p,) for p in prices], "v double"), "v", 30, "n").orderBy("bin").collect()
    for r in rows:
        assert r["n"] == sum(r["lower"] <= p and (p < r["upper"] or r["bin"] == 30) for p in prices)
    assert sum(r["n"] for r in rows) == len(prices)


def test_streams_read_tables_of_several_files(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="riderisk-files-")
    for name in ("trips", "crashes", "crash_vehicles"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(7).write.parquet(f"{folder}/{name}.parquet")
    counted = streaming_crash_week_counts(spark, folder).agg(F.sum("accident_count")).first()[0]
    assert counted == crash_jobs.temporal_multiplier_grid(spark, folder).agg(F.sum("accident_count")).first()[0] > 0
    assert ride_quote_stream(spark, folder).count() == ride_quote_stream(spark, f"{data_dir}/sf0.001").count() > 0


def test_ingest_keeps_text_that_looks_like_null(spark):
    # The rides are made up for this test.
    folder = tempfile.mkdtemp(prefix="riderisk zip ")
    values = {"ride_id": "A1", "start_station_id": "NA", "start_station_name": "N/A", "end_station_name": "null"}
    line = ",".join(values.get(c, "") for c in CSV_TRIP_COLUMNS)
    with zipfile.ZipFile(os.path.join(folder, "202501-tripdata.zip"), "w") as z:
        z.writestr("202501-tripdata_1.csv", ",".join(CSV_TRIP_COLUMNS) + "\n" + line + "\n")
    row = read_trip_archives(spark, f"{folder}/*.zip").first()
    assert (row["start_station_id"], row["start_station_name"], row["end_station_name"]) == ("NA", "N/A", "null")
    assert row["end_station_id"] is None


def test_collision_text_keeps_quoted_line_breaks(spark):
    # The collision is made up for this test.
    path = os.path.join(tempfile.mkdtemp(prefix="riderisk-csv-"), "c.csv")
    with open(path, "w") as f:
        f.write('COLLISION_ID,VEHICLE TYPE CODE 1,VEHICLE TYPE CODE 2\n7,"Box\nTruck",Bike\n')
    rows = read_crash_csv(spark, path).collect()
    assert [(r["collision_id"], r["vehicle_type_1"], r["vehicle_type_2"]) for r in rows] == [(7, "Box\nTruck", "Bike")]


def test_text_after_a_time_makes_it_malformed(spark):
    row = spark.createDataFrame([("2025-01-02 03:04:05\n", "8:05\n")], "a string, b string").select(
        parse_wallclock("a"), clock_hour("b")).first()
    assert tuple(row) == (None, None)


def test_equal_months_have_the_loss_ratio_of_their_year(spark):
    rides = [(f"2025{m:02d}-tripdata.zip", "casual" if i % 2 else "member", 0.8) for m in range(1, 13) for i in range(4)]
    priced = spark.createDataFrame(rides, "source_archive string, member_casual string, premium_usd double")
    yearly = 6700 * 0.1 * 0.5 * 5000 / len(rides) / 0.8
    assert all(abs(r["loss_ratio"] / yearly - 1) < 1e-9 for r in monthly_business_case(priced).collect())
