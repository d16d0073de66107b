"""Quote rides as they arrive, with fitted factor tables held fixed.

The factor tables (station risk, time grid, rider multipliers, raw-risk bounds) are
fitted in batch and stored; the ride stream is joined to them as static
dimensions (broadcast when their size is proven small), so every quote equals the
batch price of the same ride. Quotes are appended to a Parquet table by the file
sink, whose commit log together with the checkpoint gives exactly-once output
across a stop and restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riderisk.operators import pricing as P
from riderisk.operators import trips as T
from riderisk.plans import pipeline as PL
from riderisk.session import scratch_path
from riderisk.sources.tables import TRIP_COLUMNS, read_trips


def trip_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Ride files in ``folder`` whose names match ``pattern``, as a stream with the declared schema."""
    schema = ", ".join(f"{k} {v}" for k, v in TRIP_COLUMNS.items())
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def quote_stream(rides: DataFrame, factors: PL.PricingFactors) -> DataFrame:
    """Priced columns for every streamed ride with a located start at a known station."""
    eligible = T.pricing_trips(rides, factors.station_risk.select("station_id"))
    return PL.apply_factors(T.parse_trip_times(eligible), factors).select(*P.PRICED_COLUMNS)


def start_quotes(rides: DataFrame, factors: PL.PricingFactors, out: str, checkpoint: str,
                 available_now: bool = True):
    """Start the quoting query: append priced rides to ``out`` with its checkpoint."""
    writer = (quote_stream(rides, factors).writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out)


def ride_quote_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Fit on the whole trips table, then quote ``folder/trips.parquet`` read as a stream."""
    base = (work_dir or scratch_path(spark, "quote-stream")).rstrip("/")
    trips = read_trips(spark, folder)
    fitted = PL.fit_factors(trips, PL.clean_crashes(spark, folder))
    saved = PL.save_factors(fitted, f"{base}/factors")
    query = start_quotes(trip_stream(spark, f"{folder.rstrip('/')}/[t]rips.parquet"), saved,
                         f"{base}/quotes", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/quotes")
