"""Helpers that write small test tables in the raw layout the jobs read."""

from __future__ import annotations

import os
import tempfile

from riderisk.sources.tables import SCHEMAS



def write_tables(spark, tables: dict[str, list[dict]]) -> str:
    """Write each table (a list of dicts; missing keys are null) as ``name.parquet`` in a new folder."""
    folder = tempfile.mkdtemp(prefix="riderisk-tables-")
    for name, rows in tables.items():
        cols = SCHEMAS[name]
        schema = ", ".join(f"{c} {t}" for c, t in cols.items())
        data = [tuple(r.get(c) for c in cols) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
