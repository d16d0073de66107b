"""Bicycle-crash counts per (hour, weekday) maintained as collision records arrive.

Collision files are read as a stream and cleaned exactly as in batch; the vehicle
table is a fixed dimension (stream-static left join on distinct collision ids).
The running counts live in Spark's state store under the checkpoint folder, so a
stopped query restarts where it left off: files already processed are recorded in
the source log and are never counted twice. Each micro-batch writes the complete,
at most 168-row, count table to a folder of its own, and readers take the newest.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.operators import crashes as C
from riderisk.operators import multipliers as M
from riderisk.session import scratch_path
from riderisk.sources.tables import CRASH_COLUMNS, read_vehicles


def crash_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Collision files in ``folder`` whose names match ``pattern``, as a stream with the declared schema."""
    schema = ", ".join(f"{k} {v}" for k, v in CRASH_COLUMNS.items())
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_week_counts(crashes: DataFrame, vehicles: DataFrame, out: str, checkpoint: str):
    """Start the counting query; returns the StreamingQuery (trigger: all available data)."""
    bike = C.bike_crashes(C.clean_crashes(crashes, vehicles))
    counts = M.crash_week_counts(bike)

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return (counts.writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(write_snapshot)
            .trigger(availableNow=True)
            .start())


def read_week_counts(spark: SparkSession, out: str) -> DataFrame:
    """All 168 cells from the latest snapshot, 0 where no crash was counted."""
    cells = M.week_cells(spark)
    try:
        snapshots = spark.read.parquet(out)
        newest = snapshots.agg(F.max("batch")).first()[0]
        counts = snapshots.where(F.col("batch") == newest).drop("batch")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        counts = spark.createDataFrame([], "hour int, dow int, accident_count bigint")
    return (cells.join(F.broadcast(counts), ["hour", "dow"], "left")
            .select("hour", "dow", F.coalesce(F.col("accident_count"), F.lit(0))
                    .cast("bigint").alias("accident_count")))


def streaming_crash_week_counts(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Run the counting stream over ``folder/crashes.parquet`` to completion and return the grid."""
    base = (work_dir or scratch_path(spark, "crash-stream")).rstrip("/")
    stream = crash_stream(spark, f"{folder.rstrip('/')}/[c]rashes.parquet")
    query = start_week_counts(stream, read_vehicles(spark, folder), f"{base}/counts",
                              f"{base}/checkpoint")
    query.awaitTermination()
    return read_week_counts(spark, f"{base}/counts")
