"""Streams restart from their checkpoint without loss or double output."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from riderisk.plans import JOBS
from riderisk.plans import pipeline as PL
from riderisk.sources.tables import read_trips
from riderisk.streaming.crash_counts import crash_stream, read_week_counts, start_week_counts
from riderisk.streaming.quotes import start_quotes, trip_stream
from riderisk.sources.tables import read_vehicles


def _split_copy(spark, src_folder, name, parts):
    """Copy a table into a new landing folder as ``parts`` files (returned in arrival order)."""
    df = spark.read.parquet(f"{src_folder}/{name}.parquet")
    pieces = df.randomSplit([1.0] * parts, seed=3)
    staged = tempfile.mkdtemp(prefix="riderisk-stage-")
    files = []
    for i, piece in enumerate(pieces):
        out = f"{staged}/{i}"
        piece.coalesce(1).write.parquet(out)
        files += [os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")]
    return files


def test_crash_counts_survive_restart(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    files = _split_copy(spark, folder, "crashes", 3)
    landing, work = tempfile.mkdtemp(prefix="riderisk-land-"), tempfile.mkdtemp(prefix="riderisk-work-")
    vehicles = read_vehicles(spark, folder)
    os.link(files[0], f"{landing}/part0.parquet")
    start_week_counts(crash_stream(spark, landing), vehicles, f"{work}/out", f"{work}/ckpt").awaitTermination()
    for i, f in enumerate(files[1:], start=1):
        os.link(f, f"{landing}/part{i}.parquet")
    # A new query on the same checkpoint: only the new files are read.
    start_week_counts(crash_stream(spark, landing), vehicles, f"{work}/out", f"{work}/ckpt").awaitTermination()
    got = read_week_counts(spark, f"{work}/out")
    want = JOBS["temporal_multiplier_grid"](spark, folder).select("hour", "dow", "accident_count")
    assert got.count() == 168
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_quotes_survive_restart(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    trips = read_trips(spark, folder)
    factors = PL.save_factors(PL.fit_factors(trips, PL.clean_crashes(spark, folder)),
                              tempfile.mkdtemp(prefix="riderisk-factors-"))
    files = _split_copy(spark, folder, "trips", 3)
    landing, work = tempfile.mkdtemp(prefix="riderisk-land-"), tempfile.mkdtemp(prefix="riderisk-work-")
    os.link(files[0], f"{landing}/part0.parquet")
    start_quotes(trip_stream(spark, landing), factors, f"{work}/out", f"{work}/ckpt").awaitTermination()
    for i, f in enumerate(files[1:], start=1):
        os.link(f, f"{landing}/part{i}.parquet")
    start_quotes(trip_stream(spark, landing), factors, f"{work}/out", f"{work}/ckpt").awaitTermination()
    got = spark.read.parquet(f"{work}/out")
    want = JOBS["trip_pricing"](spark, folder)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # Repeated ride records are quoted once per record.
    assert got.groupBy("ride_id").count().where(F.col("count") > 1).count() == \
        want.groupBy("ride_id").count().where(F.col("count") > 1).count()
