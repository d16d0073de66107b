"""The distributed exact-quantile operator equals a direct computation on the same values."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from riderisk.operators.quantiles import LINEAR, MIDPOINT, NEAREST, grouped_quantiles


def _reference(values, p, method):
    v = sorted(values)
    n = len(v)
    pos = p * (n - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    if method == NEAREST:
        return v[math.floor(pos + 0.5)]
    if method == MIDPOINT:
        return (v[lo] + v[hi]) / 2.0
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    # One hot group with a third of the rows, spread over every range partition.
    for _ in range(3000):
        rows.append(("hot", round(rng.gauss(40.7, 0.01), 6)))
    for g in range(60):
        for _ in range(rng.randint(1, 40)):
            rows.append((f"g{g}", float(rng.randint(0, 20))))
    rows += [(None, 1.0), (None, 3.0), ("nulls", None), ("even", 1.0), ("even", 2.0)]
    rows += [("ties", 5.0)] * 7
    return rows


@pytest.mark.parametrize("method", [LINEAR, MIDPOINT, NEAREST])
def test_grouped_quantiles_match(spark, skewed, method):
    df = spark.createDataFrame(skewed, "k string, v double")
    probs = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    got = {r.k: r for r in grouped_quantiles(df, ["k"], "v", probs, method, "n",
                                             max_group_values=0).collect()}
    groups = {}
    for k, v in skewed:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, vals in groups.items():
        assert got[k].n == len(vals)
        for name, p in probs.items():
            assert getattr(got[k], name) == pytest.approx(_reference(vals, p, method), abs=1e-12)


def test_hot_group_spans_partitions(spark, skewed):
    from pyspark.sql import functions as F
    df = spark.createDataFrame(skewed, "k string, v double")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.groupBy("k", "v").count().repartitionByRange(parts, "k", "v")
              .withColumn("pid", F.spark_partition_id()))
    assert ranged.where(F.col("k") == "hot").select("pid").distinct().count() > 1


def test_whole_table_median(spark):
    vals = [float(x) for x in np.random.default_rng(3).integers(0, 1000, 501)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = grouped_quantiles(df, [], "v", {"m": 0.5}, MIDPOINT).first().m
    assert got == float(np.median(vals))


@pytest.mark.parametrize("method", [LINEAR, MIDPOINT, NEAREST])
def test_bounded_and_distributed_paths_agree(spark, skewed, method):
    df = spark.createDataFrame(skewed, "k string, v double")
    probs = {"p25": 0.25, "p50": 0.5, "p90": 0.9}
    small = {r.k: tuple(r) for r in grouped_quantiles(df, ["k"], "v", probs, method, "n").collect()}
    spread = {r.k: tuple(r) for r in grouped_quantiles(df, ["k"], "v", probs, method, "n",
                                                       max_group_values=0).collect()}
    assert small == spread
