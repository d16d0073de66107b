"""Allow and block rules for URLs, applied by a sort-merge range join.

With the host's labels reversed, everything under a host shares a key prefix, so a rule covers an
interval of keys. Rules and pages are sorted together and swept once; a stack holds the rules
whose interval contains the current key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riderisk.llm.scan import groups

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = "(?s)^.*?://([^/?#]*)([^?#]*)"
SWEPT = "slot int, key string, kind int, id long, host string, path string, action string"


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, group), F.lit(""))


def reversed_host(host: Column) -> Column:
    """Labels from the top-level domain down, each followed by a dot; empty for an empty host."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, "\\.")), "."), F.lit(".")))


def url_verdicts(pages: DataFrame, rules: DataFrame, default: str = "allow", samples_per_slot: int = 64) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``action``. A rule fits its host and all subdomains if the
    page's path starts with the rule's; the longest fitting rule decides, and ``default`` applies
    where none fits. A url that is null or holds no ``://`` has an empty host and path. Repeated
    rows are judged alike. Key ranges are cut at keys of a hash-ordered sample, which only sets how
    evenly work spreads; rows that share one key are dealt over all ranges that the key fills, and
    a rule is copied to each range that its interval meets.
    """
    spark = pages.sparkSession
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    host = F.translate(_part(F.col("url"), 1), UPPER, LOWER)
    parsed = pages.select(F.col("page_id").cast("long").alias("id"), host.alias("host"), _part(F.col("url"), 2).alias("path"))
    parsed = parsed.select(reversed_host(F.col("host")).alias("key"), F.lit(1).alias("kind"), "id", "host", "path",
                           F.lit(None).cast("string").alias("action"))
    ruled = rules.select(reversed_host(F.col("host")).alias("key"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("id"),
                         "host", F.coalesce("path", F.lit("")).alias("path"), "action")
    sample = sorted(r["key"] for r in parsed.orderBy(F.xxhash64("id")).limit(slots * samples_per_slot).select("key").collect())
    bounds = np.array([sample[i * len(sample) // slots] for i in range(1, slots)] if sample else [], object)

    def deal(batches):
        for batch in batches:
            keys = np.asarray(batch.column("key").to_pylist(), object)
            rule = np.asarray(batch.column("kind")) == 0
            low = np.searchsorted(bounds, keys, "left")
            high = np.searchsorted(bounds, np.where(rule, keys + "\U0010ffff", keys), "right")
            at = np.repeat(np.arange(len(keys)), np.where(rule, high - low + 1, 1))
            step = np.arange(len(at)) - np.searchsorted(at, at)
            spread = low + np.arange(len(keys)) % (high - low + 1)
            slot = np.where(rule[at], low[at] + step, spread[at]).astype(np.int32)
            rows = batch.take(pa.array(at))
            yield pa.RecordBatch.from_arrays([pa.array(slot), *rows.columns], ["slot", *rows.schema.names])

    def sweep(batches):
        stack: list[tuple[str, str, str, str]] = []
        slot = None
        for batch in batches:
            out = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                now, key, kind, page, host, path, action = row
                if now != slot:
                    slot, stack = now, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if kind == 0:
                    stack.append((key, path, host + path, action))
                    continue
                fits = [(len(name), name, what) for _, start, name, what in stack if path.startswith(start)]
                _, name, what = max(fits, default=(0, None, default))
                out.append((page, host, path, name, what))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), *[pa.string()] * 4])],
                ["page_id", "host", "path", "rule", "verdict"])

    return (parsed.unionByName(ruled).mapInArrow(deal, SWEPT).repartition(slots, "slot")
            .sortWithinPartitions("slot", "key", "kind")
            .mapInArrow(sweep, "page_id long, host string, path string, rule string, verdict string"))
