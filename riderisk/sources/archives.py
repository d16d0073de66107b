"""Distributed ingest of monthly ride archives (ZIP files holding CSV members).

Only file paths travel through Spark: a listing task per archive reads the ZIP
directory, then every CSV member becomes its own task that streams the member out
of the archive as Arrow record batches. No archive is ever loaded whole into
memory, the Spark driver never touches the data, and parallelism is one task per member.
Paths must be on storage every executor can read (HDFS, S3, a shared file system).

Columns are picked by header name as text; typing (``try_cast``) and time parsing
happen in Spark afterwards. An empty field is null, a quoted empty string stays
an empty string.
"""

from __future__ import annotations

import posixpath
import sys

from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.sources.tables import TRIP_COLUMNS

# Columns stored in the archive CSVs (the two source columns come from file names).
CSV_TRIP_COLUMNS = [c for c in TRIP_COLUMNS if c not in ("source_archive", "source_member")]

# Ship this module's task functions by value, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MEMBER_SCHEMA = "archive_path string, member string"
_TEXT_SCHEMA = ", ".join(f"{c} string" for c in CSV_TRIP_COLUMNS) + \
    ", source_archive string, source_member string"


def _open(path: str):
    import pyarrow.fs as pafs
    from urllib.parse import quote
    uri = quote(path.replace("s3a://", "s3://", 1), safe=":/")
    fs, inner = pafs.FileSystem.from_uri(uri)
    return fs.open_input_file(inner)


def _list_members(batches):
    import zipfile
    import pandas as pd
    for pdf in batches:
        rows = []
        for path in pdf["archive_path"]:
            with _open(path) as handle, zipfile.ZipFile(handle) as zf:
                for info in zf.infolist():
                    name = info.filename
                    base = posixpath.basename(name)
                    if (not info.is_dir() and base.lower().endswith(".csv")
                            and not base.startswith(".") and "__MACOSX" not in name):
                        rows.append((path, name))
        yield pd.DataFrame(rows, columns=["archive_path", "member"])


def _stream_members(batches):
    import zipfile
    import pyarrow as pa
    import pyarrow.csv as pacsv
    names = CSV_TRIP_COLUMNS
    convert = pacsv.ConvertOptions(
        column_types={c: pa.string() for c in names}, include_columns=names,
        include_missing_columns=True, null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False)
    for batch in batches:
        for path, member in zip(batch.column("archive_path").to_pylist(),
                                batch.column("member").to_pylist()):
            archive = posixpath.basename(path)
            source = posixpath.basename(member)
            with _open(path) as handle, zipfile.ZipFile(handle) as zf, zf.open(member) as raw:
                reader = pacsv.open_csv(raw, read_options=pacsv.ReadOptions(block_size=16 << 20),
                                        parse_options=pacsv.ParseOptions(newlines_in_values=True),
                                        convert_options=convert)
                for rb in reader:
                    n = rb.num_rows
                    arrays = [rb.column(c).cast(pa.string()) for c in names]
                    arrays += [pa.array([archive] * n, pa.string()), pa.array([source] * n, pa.string())]
                    yield pa.RecordBatch.from_arrays(arrays, names + ["source_archive", "source_member"])


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Paths of the archives matching a glob; fails when nothing matches."""
    try:
        paths = spark.read.format("binaryFile").load(pattern).select(F.col("path").alias("archive_path"))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no ride archive matches {pattern}") from err
    if paths.isEmpty():
        raise FileNotFoundError(f"no ride archive matches {pattern}")
    return paths


def archive_members(spark: SparkSession, pattern: str, first_only: bool = False) -> DataFrame:
    """(archive_path, member) for every CSV member; ``first_only`` keeps each archive's first."""
    archives = list_archives(spark, pattern)
    members = archives.repartition(max(1, archives.count()), "archive_path").mapInPandas(
        _list_members, _MEMBER_SCHEMA)
    if first_only:
        members = members.where(F.regexp_extract("member", r"_([0-9]+)\.csv$", 1) == "1")
    return members


def read_trip_archives(spark: SparkSession, pattern: str, first_only: bool = False) -> DataFrame:
    """Every ride record of every CSV member of the matching archives, as typed columns."""
    members = archive_members(spark, pattern, first_only)
    n = members.count()
    # Ranges give each member a task of its own; hashes would put several in one.
    spread = members.repartitionByRange(max(1, n), "archive_path", "member")
    text = spread.mapInArrow(_stream_members, _TEXT_SCHEMA)
    return text.select(*[F.col(c).try_cast(t).alias(c) if t != "string" else F.col(c)
                         for c, t in TRIP_COLUMNS.items()])
