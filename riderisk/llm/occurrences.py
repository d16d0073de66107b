"""Which runs of a document also occur somewhere else, for any number of documents.

Hashes travel as packed arrays, one row for each slice of text and bucket, rather than one row
for each run. A run with a match in its own slice is settled there, so a passage that a third of
all documents share does not fill one bucket with copies.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.llm.scan import PACKED_BYTES, groups, slices

PACKED = "bucket int, ids binary, counts binary, places binary, hashes binary"
TYPES = [pa.int32(), *[pa.binary()] * 4]
NAMES = ["bucket", "ids", "counts", "places", "hashes"]


def keyed(documents: DataFrame) -> DataFrame:
    """Rows with ``key``, a hash of ``doc_id`` and text, so that repeated ids stay apart."""
    return documents.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")


def _planes(values: np.ndarray) -> bytes:
    """Numbers below 2^32; their high halves are nearly all zero and compress well."""
    return (values & 0xFFFF).astype(np.uint16).tobytes() + (values >> 16).astype(np.uint16).tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    low, high = np.frombuffer(planes, np.uint16).reshape(2, -1).astype(np.int64)
    return low | high << 16


def _entries(keys: np.ndarray, places: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Places by document, for entries whose equal keys stand together."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first].tobytes(), _planes(np.diff(first, append=len(keys))), _planes(places)


def _by_bucket(to: np.ndarray, buckets: int):
    """Each bucket in use with the positions of its entries, in their old order."""
    order = np.argsort(to.astype(np.uint16) if buckets < 1 << 16 else to, kind="stable")
    cuts = np.searchsorted(to[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(cuts)):
        yield int(b), order[cuts[b]:cuts[b + 1]]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], NAMES)


def _others(hashes: np.ndarray, indexed: np.ndarray) -> np.ndarray:
    """For each entry, how many other indexed entries have its hash."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    total = np.add.reduceat(indexed[order].astype(np.int64), first)
    found = np.empty(len(hashes), np.int64)
    found[order] = np.repeat(total, np.diff(first, append=len(hashes)))
    return found - indexed


def elsewhere(texts: DataFrame, runs: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]],
              stride: int = 1, exact: bool = True) -> DataFrame:
    """``key`` and ``places`` of the runs whose hash also occurs at another indexed place.

    ``runs`` gives for a slice of ``texts`` the row, the place (below 2^32) and the 64-bit hash of
    each run, in text order. Places divisible by ``stride`` form the index; every run probes it.
    With ``exact`` false, only 32 bits are compared within a bucket: a filter that loses no match.
    A task holds one bucket; there are as many as the session has shuffle partitions.
    """
    kind = np.dtype(np.uint64 if exact else np.uint32)
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def keyed_runs(part):
        owner, places, hashes = runs(part)
        return np.asarray(part.column("key"))[owner], places, hashes

    def send(batches):
        for whole in slices(batches, limit=PACKED_BYTES):
            keys, places, hashes = map(np.concatenate, zip(*map(keyed_runs, slices([whole]))))
            if not len(hashes):
                continue
            indexed = places % stride == 0
            found = _others(hashes, indexed) > 0
            rows = []
            if found.any():
                rows.append((int(keys[0] % buckets), *_entries(keys[found], places[found]), None))
            # Settled runs leave one entry without a document, for other slices to find.
            known = np.unique(hashes[found & indexed])
            to = ((known >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            rows += [(b, None, None, None, known[at].astype(kind).tobytes()) for b, at in _by_bucket(to, buckets)]
            keys, places, hashes = keys[~found], places[~found], hashes[~found]
            to = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            rows += [(b, *_entries(keys[at], places[at]), hashes[at].astype(kind).tobytes())
                     for b, at in _by_bucket(to, buckets)]
            yield _batch(rows)

    def entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([np.zeros(0, np.int64), *(
            np.repeat(np.frombuffer(i, np.int64), _numbers(n)) for i, n in zip(table["ids"].to_pylist(), table["counts"].to_pylist()))])
        return keys, np.concatenate([np.zeros(0, np.int64), *map(_numbers, table["places"].to_pylist())])

    def look_up(batches):
        for table in groups(batches, ["bucket"]):
            settled = table.filter(pc.is_null(table["hashes"]))
            known = table.filter(pc.and_(pc.is_null(table["ids"]), pc.is_valid(table["hashes"])))
            probes = table.filter(pc.and_(pc.is_valid(table["ids"]), pc.is_valid(table["hashes"])))
            keys, places = entries(probes)
            hashes = np.frombuffer(b"".join(probes["hashes"].to_pylist() + known["hashes"].to_pylist()), kind)
            if len(hashes):
                indexed = np.concatenate([places % stride == 0, np.ones(len(hashes) - len(places), bool)])
                found = _others(hashes, indexed)[:len(places)] > 0
                keys, places = keys[found], places[found]
            more = entries(settled)
            keys, places = np.concatenate([keys, more[0]]), np.concatenate([places, more[1]])
            if len(keys):
                yield _batch([(b, *_entries(keys[at], places[at]), None) for b, at in _by_bucket(keys % buckets, buckets)])

    def gather(batches):
        for table in groups(batches, ["bucket"]):
            keys, places = entries(table)
            order = np.lexsort((places, keys))
            keys, places = keys[order], places[order].astype(np.int32)
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(keys)).astype(np.int32)), pa.array(places))
            yield pa.RecordBatch.from_arrays([pa.array(keys[first]), lists], ["key", "places"])

    def dealt(packed: DataFrame) -> DataFrame:
        return packed.repartition(buckets, "bucket").sortWithinPartitions("bucket")

    return dealt(dealt(texts.mapInArrow(send, PACKED)).mapInArrow(look_up, PACKED)).mapInArrow(
        gather, "key long, places array<int>")
