"""Collision and vehicle CSV exports, read by header name.

Every column is read as text and selected by its header, so a wider export or a
different column order reads the same way; numbers are then cast with ``try_cast``
so an unparseable value becomes null instead of failing the read. An empty field
stays null and a quoted empty string stays an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.sources.tables import CRASH_COLUMNS, VEHICLE_COLUMNS

# Null marker for the CSV reader: a control character that exported text never holds,
# so an unquoted empty field reads as null and a quoted empty string stays "".
NULL_MARKER = "\u0000"

# Header of each collision-export column we use, and its column name here.
CRASH_HEADERS = {
    "COLLISION_ID": "collision_id",
    "CRASH DATE": "crash_date",
    "CRASH TIME": "crash_time",
    "BOROUGH": "borough",
    "LATITUDE": "latitude",
    "LONGITUDE": "longitude",
    "NUMBER OF PERSONS INJURED": "persons_injured",
    "NUMBER OF PERSONS KILLED": "persons_killed",
    "NUMBER OF CYCLIST INJURED": "cyclists_injured",
    "NUMBER OF CYCLIST KILLED": "cyclists_killed",
    "VEHICLE TYPE CODE 1": "vehicle_type_1",
    "VEHICLE TYPE CODE 2": "vehicle_type_2",
    "CONTRIBUTING FACTOR VEHICLE 1": "contributing_factor_1",
}

# Header of each vehicle-export column we use, and its column name here.
VEHICLE_HEADERS = {
    "UNIQUE_ID": "vehicle_id",
    "COLLISION_ID": "collision_id",
    "VEHICLE_TYPE": "vehicle_type",
}


def read_header_csv(spark: SparkSession, path: str, headers: dict[str, str],
                    types: dict[str, str], multi_line: bool = False) -> DataFrame:
    """Read a headered CSV as text, pick columns by header name and cast them.

    Files are split across tasks; ``multi_line`` allows quoted line breaks but reads
    each file in one task, so it is off unless an export needs it.
    """
    raw = (spark.read.option("header", "true").option("inferSchema", "false")
           .option("nullValue", NULL_MARKER).option("emptyValue", "")
           .option("mode", "PERMISSIVE").option("multiLine", str(multi_line).lower()).option("escape", '"')
           .csv(path))
    present = set(raw.columns)
    cols = []
    for header, name in headers.items():
        dtype = types[name]
        if header in present:
            col = F.col(f"`{header}`")
            cols.append((col if dtype == "string" else F.trim(col).try_cast(dtype)).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return raw.select(*cols).select(*types.keys())


def read_crash_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Collision export CSV files at ``path``, columns picked by header name.

    Free text may hold quoted line breaks, so one task reads each file; keep a large export as
    several files, or switch ``multi_line`` off for one without line breaks.
    """
    return read_header_csv(spark, path, CRASH_HEADERS, CRASH_COLUMNS, multi_line)


def read_vehicle_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Vehicle export CSV files at ``path``, read like collision exports."""
    return read_header_csv(spark, path, VEHICLE_HEADERS, VEHICLE_COLUMNS, multi_line)


def read_trip_csv(spark: SparkSession, path: str, archive: str | None = None,
                  multi_line: bool = False) -> DataFrame:
    """Ride CSV files already extracted from their archives, read by header name.

    ``source_member`` is each row's file name (from the file metadata column) and
    ``source_archive`` the given archive name, if any. Values are typed as in the
    archive ingest: numbers with ``try_cast``, everything else as text.
    """
    from riderisk.sources.tables import TRIP_COLUMNS
    raw = (spark.read.option("header", "true").option("inferSchema", "false")
           .option("nullValue", NULL_MARKER).option("emptyValue", "")
           .option("mode", "PERMISSIVE").option("multiLine", str(multi_line).lower())
           .option("escape", '"').csv(path))
    present = set(raw.columns)
    cols = []
    for name, dtype in TRIP_COLUMNS.items():
        if name == "source_member":
            cols.append(F.col("_metadata.file_name").alias(name))
        elif name == "source_archive":
            cols.append(F.lit(archive).cast("string").alias(name))
        elif name in present:
            col = F.col(f"`{name}`")
            cols.append((col if dtype == "string" else F.trim(col).try_cast(dtype)).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return raw.select(*cols)
