"""Dimension joins give the same rows broadcast or salted, with a hot key present."""

from __future__ import annotations

import pytest

from riderisk.operators.joins import join_small, salted_join


@pytest.fixture(scope="module")
def frames(spark):
    # One hot key with a third of the rows, a key missing from the dimension, a null key.
    rows = [("hot", i) for i in range(300)] + [(f"k{i % 20}", i) for i in range(600)] + \
           [("missing", 1), (None, 2), ("hot", 0)]
    big = spark.createDataFrame(rows, "key string, v long")
    small = spark.createDataFrame([("hot", 1.5)] + [(f"k{i}", float(i)) for i in range(20)],
                                  "key string, w double")
    return big, small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_equals_plain(frames, how):
    big, small = frames
    plain = big.join(small, "key", how)
    salted = salted_join(big, small, "key", how, salt_buckets=7)
    forced = join_small(big, small, "key", how, max_rows=0, salt_buckets=5)
    for other in (salted, forced):
        assert sorted(map(tuple, other.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_hot_key_spreads_over_salts(frames):
    from pyspark.sql import functions as F
    big, _ = frames
    salts = big.where(F.col("key") == "hot").select(F.pmod(F.xxhash64(*big.columns), F.lit(8)).alias("s"))
    assert salts.distinct().count() == 8
