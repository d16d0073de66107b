"""Exact grouped quantiles that never hold one whole group in one task.

Spark's ``percentile``/``median`` keep every distinct value of a group in one
aggregation buffer, which fails when one group (the busiest station, a rider type)
holds a large share of all rows. Here the work is spread instead:

1. pre-aggregate to (group, value, count): hot groups with repeated values shrink,
   and the shuffle is keyed by the value too, so it is not skewed by the group;
2. range-partition on (group, value): a hot group is split over many partitions,
   each holding a contiguous slice of its sorted values;
3. running counts inside each (partition, group) slice, then the slice totals - a
   table of at most (groups + partitions) rows - give every slice its offset;
4. only the few ranks each quantile needs are looked up, by joining the tagged
   values with a small (partition, group, rank) target table.

The tagged table is checkpointed to the shared checkpoint folder so the partition
numbers stay fixed between the two places that read them.

When the largest group has at most ``MAX_GROUP_VALUES`` distinct values (estimated
per group with HyperLogLog, not assumed), steps 2-4 collapse into one window over each
group's (value, count) rows: a task then holds about that many small rows, and the
window spills to disk if the estimate runs low. Both
paths use the same rank formulas, so they return identical values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riderisk.session import checkpoint_root, materialize

LINEAR = "linear"      # v[lo] + (p(n-1) - lo) * (v[hi] - v[lo])
MIDPOINT = "midpoint"  # (v[lo] + v[hi]) / 2; the median as the mean of the two middle values
NEAREST = "nearest"    # v[floor(p(n-1) + 0.5)]

# Largest number of distinct values per group handled by a single window task.
MAX_GROUP_VALUES = 200_000


def _rank_bounds(p: float, n: Column, method: str) -> tuple[Column, Column]:
    pos = F.lit(float(p)) * (n - 1).cast("double")
    if method == NEAREST:
        r = F.floor(pos + F.lit(0.5)).cast("long")
        return r, r
    return F.floor(pos).cast("long"), F.ceil(pos).cast("long")


def grouped_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                      method: str = LINEAR, count_name: str | None = None,
                      max_group_values: int = MAX_GROUP_VALUES,
                      widest_group: int | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys`` (nulls in keys form groups).

    Returns one row per group with at least one non-null value: the keys, an optional
    count of non-null values, and one column per entry of ``probs``. ``widest_group``
    is a caller's estimate of the most distinct values in one group (from an aggregate
    it computes anyway); without it the estimate is made here.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = list(keys)
    whole = not keys
    if whole:
        df = df.withColumn("_all", F.lit(0))
        keys = ["_all"]
    freq = (df.where(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt")))
    widest = widest_group
    if widest is None:
        # Distinct values per group, estimated from map-side HyperLogLog sketches (about 5%
        # error), so the check costs no shuffle of the values themselves.
        widest = (df.where(F.col(value).isNotNull()).groupBy(*keys)
                  .agg(F.approx_count_distinct(value).alias("_d"))
                  .agg(F.max("_d")).first()[0] or 0)
    return _quantiles_of_counts(freq, keys, value, probs, method, count_name, whole,
                                widest <= max_group_values)


def quantiles_from_counts(counts: DataFrame, keys: list[str], value: str, count_col: str,
                          probs: dict[str, float], method: str = LINEAR,
                          count_name: str | None = None,
                          max_group_values: int = MAX_GROUP_VALUES) -> DataFrame:
    """Exact quantiles from pre-counted values: one row per (keys, value) with its count.

    Useful when the counts come out of an aggregation the caller runs anyway. The count
    table is stored once, since it is read for the group-size check and for the result.
    """
    freq = materialize(counts.where(F.col(value).isNotNull() & (F.col(count_col) > 0))
                       .select(*keys, value, F.col(count_col).cast("long").alias("_cnt")))
    whole = not keys
    if whole:
        freq = freq.withColumn("_all", F.lit(0))
        keys = ["_all"]
    widest = freq.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    return _quantiles_of_counts(freq, keys, value, probs, method, count_name, whole,
                                widest <= max_group_values)


def _quantiles_of_counts(freq: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                         method: str, count_name: str | None, whole: bool,
                         bounded: bool) -> DataFrame:
    if bounded:
        return _bounded_groups(freq, keys, value, probs, method, count_name, whole)
    spark = freq.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = freq.repartitionByRange(parts, *[F.col(k).asc_nulls_first() for k in keys],
                                     F.col(value).asc())
    slice_w = (Window.partitionBy("_pid", *keys).orderBy(value)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tagged = (ranged.withColumn("_pid", F.spark_partition_id())
              .withColumn("_cum", F.sum("_cnt").over(slice_w)))
    tagged = materialize(tagged)

    key_w = Window.partitionBy(*keys)
    slices = (tagged.groupBy("_pid", *keys).agg(F.sum("_cnt").alias("_pcnt"))
              .withColumn("_off", F.coalesce(F.sum("_pcnt").over(
                  key_w.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("_n", F.sum("_pcnt").over(key_w)))

    tags = []
    wanted = []
    for i, p in enumerate(probs.values()):
        lo, hi = _rank_bounds(p, F.col("_n"), method)
        for side, rank in (("lo", lo), ("hi", hi)):
            tag = f"_q{i}_{side}"
            tags.append(tag)
            wanted.append(F.struct(F.lit(tag).alias("_tag"), rank.alias("_rank")))
    targets = (slices.select(F.col("_pid").alias("_tpid"), *[F.col(k).alias(f"_k{j}") for j, k in enumerate(keys)],
                             "_off", "_pcnt", F.explode(F.array(*wanted)).alias("_t"))
               .where((F.col("_t._rank") >= F.col("_off"))
                      & (F.col("_t._rank") < F.col("_off") + F.col("_pcnt")))
               .select("_tpid", *[f"_k{j}" for j in range(len(keys))], F.col("_t._tag").alias("_tag"),
                       (F.col("_t._rank") - F.col("_off")).alias("_local")))

    cond = reduce(lambda a, b: a & b,
                  [F.col("_pid") == F.col("_tpid")]
                  + [F.col(k).eqNullSafe(F.col(f"_k{j}")) for j, k in enumerate(keys)])
    picked = (tagged.join(targets, cond, "inner")
              .where((F.col("_local") >= F.col("_cum") - F.col("_cnt"))
                     & (F.col("_local") < F.col("_cum")))
              .select(*keys, "_tag", F.col(value).alias("_v")))
    per_key = picked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_tag") == t, F.col("_v"))).alias(t) for t in tags])
    totals = slices.groupBy(*[F.col(k).alias(f"_k{j}") for j, k in enumerate(keys)]).agg(
        F.max("_n").alias("_n"))
    joined = per_key.join(totals, reduce(lambda a, b: a & b, [
        F.col(k).eqNullSafe(F.col(f"_k{j}")) for j, k in enumerate(keys)]), "inner")

    return joined.select(*_outputs(keys, probs, method, count_name, whole))


def _outputs(keys, probs, method, count_name, whole) -> list[Column]:
    out = [] if whole else [F.col(k) for k in keys]
    if count_name:
        out.append(F.col("_n").alias(count_name))
    for i, (name, p) in enumerate(probs.items()):
        lo_v, hi_v = F.col(f"_q{i}_lo"), F.col(f"_q{i}_hi")
        if method == NEAREST:
            q = lo_v
        elif method == MIDPOINT:
            q = (lo_v + hi_v) / F.lit(2.0)
        else:
            pos = F.lit(float(p)) * (F.col("_n") - 1).cast("double")
            q = lo_v + (pos - F.floor(pos)) * (hi_v - lo_v)
        out.append(q.cast("double").alias(name))
    return out


def _bounded_groups(freq: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                    method: str, count_name: str | None, whole: bool) -> DataFrame:
    """Running counts per group with one window (every group has a checked, bounded size)."""
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding,
                                                                   Window.currentRow)
    tagged = (freq.withColumn("_cum", F.sum("_cnt").over(running))
              .withColumn("_n", F.sum("_cnt").over(Window.partitionBy(*keys))))
    start = F.col("_cum") - F.col("_cnt")
    picks = []
    for i, p in enumerate(probs.values()):
        lo, hi = _rank_bounds(p, F.col("_n"), method)
        for side, rank in (("lo", lo), ("hi", hi)):
            hit = (rank >= start) & (rank < F.col("_cum"))
            picks.append(F.max(F.when(hit, F.col(value))).alias(f"_q{i}_{side}"))
    per_key = tagged.groupBy(*keys).agg(F.max("_n").alias("_n"), *picks)
    return per_key.select(*_outputs(keys, probs, method, count_name, whole))


def stacked(df: DataFrame, keys: list[str], values: dict[str, str]) -> DataFrame:
    """One row per (input row, measure): keys, ``_measure`` name and its value ``_value``."""
    pairs = F.array(*[F.struct(F.lit(name).alias("_measure"), F.col(col).cast("double").alias("_value"))
                      for name, col in values.items()])
    return df.select(*keys, F.explode(pairs).alias("_m")).select(*keys, "_m._measure", "_m._value")


def exact_medians(df: DataFrame, keys: list[str], values: dict[str, str],
                  widest_group: int | None = None) -> DataFrame:
    """Exact medians of several columns per group in one distributed pass.

    ``values`` maps an output name to an input column; the columns are stacked so a
    single range partitioning serves all of them, then pivoted back to one row per group.
    """
    med = grouped_quantiles(stacked(df, keys, values), keys + ["_measure"], "_value",
                            {"_median": 0.5}, MIDPOINT, widest_group=widest_group)
    return med.groupBy(*keys).agg(*[F.max(F.when(F.col("_measure") == name, F.col("_median")))
                                    .alias(name) for name in values])


def exact_median(df: DataFrame, keys: list[str], value: str, name: str | None = None,
                 count_name: str | None = None) -> DataFrame:
    """Exact median per group: the middle value, or the mean of the two middle values."""
    return grouped_quantiles(df, keys, value, {name or value: 0.5}, MIDPOINT, count_name)
