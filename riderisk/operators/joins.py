"""Joins of the large ride and crash tables against small dimension tables.

A dimension (stations, fitted factor tables) is broadcast only after its row count
is checked against a bound. Past the bound the join is a salted shuffle join: each
large-side row gets a salt from a hash of the row, the dimension is replicated once
per salt, and the join key includes the salt, so one key holding a large share of
all rows (the busiest start station) is spread over ``SALT_BUCKETS`` tasks. Callers
pass materialized dimensions, so the count is a cheap read of a small stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension row count that is broadcast. Dimension rows here are narrow
# (an id and a few doubles), so this stays far below executor memory.
MAX_BROADCAST_ROWS = 2_000_000
# Number of salt values of the shuffle fallback (copies of each dimension row).
SALT_BUCKETS = 32


def fits_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``small`` has at most ``max_rows`` rows (a counted, proven bound)."""
    return small.count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = MAX_BROADCAST_ROWS, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Join a large table to a dimension on equal key columns (``on``: a name or list of names).

    Broadcast when the dimension's row count is within ``max_rows``; otherwise a salted
    shuffle join. Supported kinds: inner, left, left_semi, left_anti.
    """
    if fits_broadcast(small, max_rows):
        return big.join(F.broadcast(small), on, how)
    return salted_join(big, small, on, how, salt_buckets)


def salted_join(big: DataFrame, small: DataFrame, on, how: str = "inner",
                salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Equi-join with the large side spread over ``salt_buckets`` salts per key.

    The salt is a hash of the whole large-side row, so it is the same when a task is
    recomputed; every salt value exists on the replicated side, so each large row meets
    its key's dimension row exactly once and inner, left, semi and anti joins keep
    their meaning.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"salted join does not support {how!r}")
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(salt_buckets)))
    copies = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_big.join(copies, keys + ["_salt"], how).drop("_salt")


def semi_join_small(big: DataFrame, keys: DataFrame, on, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Keep rows of ``big`` whose key occurs in ``keys`` (never multiplies rows)."""
    return join_small(big, keys, on, "left_semi", max_rows)


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the fields of a one-row aggregate (bounds, totals, quantiles) as literal columns.

    The aggregate is computed once and only its few values come back to the Spark driver, so
    no join is planned; an empty aggregate gives nulls.
    """
    row = one_row.first()
    return df.select("*", *[F.lit(row[f.name] if row is not None else None).cast(f.dataType)
                            .alias(f.name) for f in one_row.schema.fields])
