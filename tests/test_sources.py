"""File sources: header-named CSV and monthly ZIP archives of CSV members."""

from __future__ import annotations

import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from riderisk.sources.archives import read_trip_archives
from riderisk.sources.csvfiles import read_crash_csv


def test_crash_csv_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="riderisk-csv-")
    # Made-up export: extra columns, shuffled order, a bad number and an empty time.
    text = ("EXTRA,COLLISION_ID,LATITUDE,CRASH DATE,CRASH TIME,NUMBER OF CYCLIST INJURED,LONGITUDE\n"
            'x,1,40.7,01/02/2025,8:05,1,-73.9\n'
            'y,2,not-a-number,01/03/2025,"",two,-73.8\n')
    with open(os.path.join(folder, "crashes.csv"), "w") as fh:
        fh.write(text)
    rows = {r.collision_id: r for r in read_crash_csv(spark, folder).collect()}
    assert rows[1].latitude == 40.7 and rows[1].cyclists_injured == 1 and rows[1].crash_time == "8:05"
    assert rows[2].latitude is None and rows[2].cyclists_injured is None and rows[2].crash_time == ""
    assert rows[1].borough is None and rows[1].vehicle_type_1 is None


def _archive(path, members):
    with zipfile.ZipFile(path, "w") as zf:
        for name, body in members.items():
            zf.writestr(name, body)


def test_archives_every_member_and_first_only(spark):
    folder = tempfile.mkdtemp(prefix="riderisk-zip-")
    header = "ride_id,started_at,ended_at,start_lat,member_casual,unused\n"
    _archive(os.path.join(folder, "202501-tripdata.zip"), {
        "202501-tripdata_1.csv": header + "A,2025-01-01 10:00:00,2025-01-01 10:05:00,40.7,member,x\n",
        "202501-tripdata_2.csv": header + 'B,2025-01-02 10:00:00,,bad,"",y\nB,2025-01-02 10:00:00,,bad,,y\n',
        "__MACOSX/._202501-tripdata_1.csv": "junk"})
    _archive(os.path.join(folder, "202502-tripdata.zip"), {
        "202502-tripdata_1.csv": header + "C,2025-02-01 09:00:00,2025-02-01 09:30:00,40.8,casual,z\n"})
    rows = read_trip_archives(spark, f"{folder}/*.zip").collect()
    assert sorted(r.ride_id for r in rows) == ["A", "B", "B", "C"]
    b = [r for r in rows if r.ride_id == "B"]
    assert {r.member_casual for r in b} == {"", None}
    assert all(r.start_lat is None and r.ended_at is None for r in b)
    assert {r.source_member for r in rows} == {"202501-tripdata_1.csv", "202501-tripdata_2.csv",
                                               "202502-tripdata_1.csv"}
    first = read_trip_archives(spark, f"{folder}/*.zip", first_only=True).collect()
    assert sorted(r.ride_id for r in first) == ["A", "C"]


def test_archives_fail_without_match(spark):
    folder = tempfile.mkdtemp(prefix="riderisk-zip-")
    with pytest.raises(FileNotFoundError):
        read_trip_archives(spark, f"{folder}/*.zip")


def test_extracted_trip_csv(spark):
    from riderisk.sources.csvfiles import read_trip_csv
    folder = tempfile.mkdtemp(prefix="riderisk-tripcsv-")
    # Made-up rides in two extracted members, columns in another order.
    with open(os.path.join(folder, "202503-tripdata_1.csv"), "w") as fh:
        fh.write("member_casual,ride_id,start_lat,started_at\nmember,A,40.7,2025-03-01 08:00:00\n")
    with open(os.path.join(folder, "202503-tripdata_2.csv"), "w") as fh:
        fh.write('member_casual,ride_id,start_lat,started_at\n"",B,x,2025-03-02 09:00:00\n')
    rows = {r.ride_id: r for r in read_trip_csv(spark, folder, "202503-tripdata.zip").collect()}
    assert rows["A"].start_lat == 40.7 and rows["A"].source_member == "202503-tripdata_1.csv"
    assert rows["B"].start_lat is None and rows["B"].member_casual == ""
    assert {r.source_archive for r in rows.values()} == {"202503-tripdata.zip"}


def test_every_member_has_a_task_of_its_own(spark):
    folder = tempfile.mkdtemp(prefix="riderisk-zip-")
    for month in range(1, 9):
        _archive(os.path.join(folder, f"2025{month:02}-tripdata.zip"),
                 {f"2025{month:02}-tripdata_{i}.csv": f"ride_id\nr{month}{i}\n" for i in (1, 2)})
    tasks = read_trip_archives(spark, f"{folder}/*.zip").select(F.spark_partition_id()).distinct().count()
    assert tasks == 16
