"""Typed access to the three raw tables stored as Parquet.

Columns are selected by name and cast to the declared types, so a wider file or a
file with a different physical column order reads the same way. Only the columns a
job touches reach the scan (``ReadSchema``), because every operator selects early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared raw schemas: column name -> Spark SQL type. Text stays text; parsing is job work.
TRIP_COLUMNS = {
    "ride_id": "string",
    "rideable_type": "string",
    "started_at": "string",
    "ended_at": "string",
    "start_station_name": "string",
    "start_station_id": "string",
    "end_station_name": "string",
    "end_station_id": "string",
    "start_lat": "double",
    "start_lng": "double",
    "end_lat": "double",
    "end_lng": "double",
    "member_casual": "string",
    "source_archive": "string",
    "source_member": "string",
}

CRASH_COLUMNS = {
    "collision_id": "bigint",
    "crash_date": "string",
    "crash_time": "string",
    "borough": "string",
    "latitude": "double",
    "longitude": "double",
    "persons_injured": "bigint",
    "persons_killed": "bigint",
    "cyclists_injured": "bigint",
    "cyclists_killed": "bigint",
    "vehicle_type_1": "string",
    "vehicle_type_2": "string",
    "contributing_factor_1": "string",
}

VEHICLE_COLUMNS = {
    "vehicle_id": "bigint",
    "collision_id": "bigint",
    "vehicle_type": "string",
}

SCHEMAS = {"trips": TRIP_COLUMNS, "crashes": CRASH_COLUMNS, "crash_vehicles": VEHICLE_COLUMNS,
           "late_crashes": CRASH_COLUMNS}


def conform(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select the declared columns by name and cast them; an unparseable value becomes null."""
    present = set(df.columns)
    exprs = []
    for name, dtype in columns.items():
        if name in present:
            exprs.append(F.col(name).try_cast(dtype).alias(name)
                         if dict(df.dtypes)[name] != dtype else F.col(name))
        else:
            exprs.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*exprs)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the tables of ``SCHEMAS`` from ``folder/name.parquet``."""
    return conform(spark.read.parquet(table_path(folder, name)), SCHEMAS[name])


def read_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The ride table of ``folder`` with its declared column types."""
    return read_table(spark, folder, "trips")


def read_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """The collision table of ``folder`` with its declared column types."""
    return read_table(spark, folder, "crashes")


def read_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """The vehicle table of ``folder`` with its declared column types."""
    return read_table(spark, folder, "crash_vehicles")


def read_late_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Collisions reported after the export behind ``crashes`` was closed."""
    return read_table(spark, folder, "late_crashes")
