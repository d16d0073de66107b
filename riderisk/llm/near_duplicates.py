"""Near-duplicate documents by circulant MinHash and exact verification.

One permutation places each shingle on a ring and a second one, read from that place on, gives
all signature coordinates: coordinate i is the smallest value found i steps further. Documents
that agree on a band of coordinates become candidates; links are confirmed on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.llm.components import connected_components
from riderisk.llm.scan import Texts, groups, mix, rolling, slices, within
from riderisk.session import materialize

BANDS, ROWS = 32, 5
RING = 1 << 20
#: Shingles in one block of a candidate group; two blocks are compared at once.
BLOCK = 1 << 19
#: Bytes of text that a task turns into shingles at once.
SLICE = 1 << 20


@cache
def _ring() -> np.ndarray:
    """The second permutation, so that row p holds its values from place p on."""
    values = np.random.Generator(np.random.PCG64(11)).permutation(RING).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([values, values[:BANDS * ROWS]]), BANDS * ROWS)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted; A-Z count as a-z."""
    t = Texts(texts, lower=True)
    t.words()
    hashes = t.word_hashes()
    runs = rolling(hashes, width)
    for a, b in zip(t.bounds[:-1], t.bounds[1:]):
        if b - a >= width:
            yield np.unique(runs[a:b - width + 1])
        else:
            yield rolling(hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One key per band for a set that is not empty."""
    least = None
    places = (mix(shingles, 3) >> np.uint64(44)).astype(np.int64)
    for i in range(0, len(places), 4096):
        part = _ring()[places[i:i + 4096]].min(axis=0)
        least = part if least is None else np.minimum(least, part)
    keys = np.zeros(BANDS, np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        keys = mix(keys + column)
    return mix(keys + np.arange(BANDS, dtype=np.uint64), 5).view(np.int64)


def signatures(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id``, set size, a 128-bit hash of the set and the band keys of each document."""
    def run(batches):
        for part in slices(batches, limit=SLICE):
            rows = []
            for s in shingle_sets(part.column("text"), width):
                totals = [int(mix(s, salt).sum(dtype=np.uint64).astype(np.int64)) for salt in (1, 2)]
                rows.append((len(s), *totals, signature(s) if len(s) else None))
            n, a, b, bands = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what all pairs of these sets with the least similarity would join.

    The most typical set is compared with all others. What it matches is joined already, so only
    the sets that it does not match are compared with all others in turn.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    shingles, place = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(place, kind="stable")
    by_shingle = owner[order]
    ends = np.cumsum(np.bincount(place, minlength=len(shingles)))
    counts = np.diff(ends, prepend=0)
    firsts = np.cumsum(sizes) - sizes
    label = np.arange(len(sets))

    def match(x: int) -> np.ndarray:
        own = place[firsts[x]:firsts[x] + sizes[x]]
        n = counts[own]
        at = np.repeat(ends[own] - np.cumsum(n), n) + np.arange(n.sum())
        common = np.bincount(by_shingle[at], minlength=len(sets))
        return 100 * common >= percent * (sizes + sizes[x] - common)

    hub = int(np.argmax(np.add.reduceat(counts[place], firsts) / sizes))
    matched = match(hub)
    label[matched] = label[matched].min()
    for x in np.flatnonzero(~matched):
        found = np.unique(label[match(x)])
        if len(found) > 1:
            label[np.isin(label, found)] = found[0]
    joined = label != np.arange(len(sets))
    return ids[joined], ids[label[joined]]


def _like_typical(large: DataFrame, percent: int) -> DataFrame:
    """For each member of the large groups, whether its set matches the typical set of its group.

    Each block of a group reads the typical set once, ahead of the sets of its members.
    """
    def compare(batches):
        typical = np.zeros(0, np.uint64)
        for part in slices(batches, "shingles", 4 * SLICE):
            leads = np.asarray(part.column("lead"))
            cuts = np.unique([0, *np.flatnonzero(leads), *(np.flatnonzero(leads) + 1), part.num_rows])
            for run in (part.slice(a, b - a) for a, b in zip(cuts, cuts[1:])):
                sets = run.column("shingles").to_pylist()
                if run.column("lead")[0].as_py():
                    typical = np.frombuffer(sets[0], np.uint64)
                    continue
                sizes = np.array([len(s) // 8 for s in sets])
                found = np.isin(np.frombuffer(b"".join(sets), np.uint64), typical, kind="sort")
                common = np.diff(np.cumsum(found)[np.cumsum(sizes) - 1], prepend=0)
                near = 100 * common >= percent * (sizes + len(typical) - common)
                yield pa.RecordBatch.from_arrays(
                    [*(run.column(c) for c in ("g", "doc_id", "typical")), pa.array(sizes), pa.array(near)],
                    ["g", "doc_id", "typical", "size", "near"])

    columns = ["g", "block", "lead", "doc_id", "typical", "shingles"]
    leads = large.where("doc_id = typical").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = leads.withColumn("lead", F.lit(1)).select(columns).unionByName(large.withColumn("lead", F.lit(0)).select(columns))
    return (rows.repartition("g", "block").sortWithinPartitions("g", "block", F.desc("lead"))
            .mapInArrow(compare, "g long, doc_id long, typical long, size long, near boolean"))


def _verified(members: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between the members of each candidate group, confirmed on full sets.

    ``members`` holds ``node``, its group ``component``, its set size ``n`` and ``common``, how often
    its band keys occur. A group with more than ``BLOCK`` shingles is cut into blocks. All its members
    are first compared with the typical one, which has the most common keys; what matches is joined
    already. Only the rest is compared with every block, so groups of near copies take one pass,
    every pair that could add a link is still compared, and memory stays bounded.
    """
    found = members.groupBy("component").agg(
        F.ceil(F.sum("n") / F.lit(BLOCK)).cast("int").alias("blocks"),
        F.max(F.struct("common", "node"))["node"].alias("typical"))
    members = members.join(found, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("g"), "typical", "blocks",
        F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))

    def load(batches):
        names = ["g", "doc_id", "typical", "blocks", "block"]
        for part in slices(batches, limit=SLICE):
            sets = [s.tobytes() for s in shingle_sets(part.column("text"), width)]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(sets, pa.binary())],
                                             [*names, "shingles"])

    def link(batches):
        for group in groups(batches, ["g", "p", "q"]):
            sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
            ids = np.asarray(group["doc_id"])
            if len(ids) > 1:
                a, b = spanning_links(ids, sets, percent)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    sets = materialize(documents.select(F.col("doc_id").cast("long"), "text").join(members, "doc_id")
                       .select("g", "doc_id", "typical", "blocks", "block", "text")
                       .mapInArrow(load, "g long, doc_id long, typical long, blocks int, block int, shingles binary")
                       .where("length(shingles) > 0"))
    large = sets.where("blocks > 1")
    compared = materialize(_like_typical(large, percent))
    rest = compared.where("not near").select("g", "doc_id", "size")
    parts = rest.groupBy("g").agg(F.ceil(F.sum("size") / F.lit(BLOCK)).cast("int").alias("parts"))
    columns = ["g", "p", "q", "doc_id", "shingles"]
    whole = sets.where("blocks = 1").withColumns({"p": F.lit(0), "q": F.lit(0)}).select(columns)
    unlike = (large.join(rest.drop("size"), ["g", "doc_id"], "left_semi").join(parts, "g")
              .withColumn("p", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
              .withColumn("q", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(columns))
    others = (large.join(parts, "g").withColumn("p", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumn("q", F.col("block")).select(columns))
    pairs = whole.unionByName(unlike).unionByName(others)
    return (pairs.repartition("g", "p", "q").sortWithinPartitions("g", "p", "q").mapInArrow(link, "a long, b long")
            .unionByName(compared.where("near").select(F.col("doc_id").alias("a"), F.col("typical").alias("b"))))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``documents``.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity
    of at least ``percent`` / 100. ``component_id`` is the smallest ``doc_id`` that links reach;
    the document that carries it is kept. A text shorter than a shingle is one shingle; a null or
    empty text has none and stands alone. Equal texts, repeated rows included, share a component.
    A candidate pair at similarity 0.8 is missed with a probability of 3 in a million.
    """
    signed = materialize(signatures(documents, width))
    classes = materialize(signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
                          .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")))
    keys = classes.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("b"), F.count("*").alias("uses")).where("uses > 1")
    near = materialize(keys.join(shared, "key").groupBy("node", "b").agg(F.sum("uses").alias("uses")))
    loose = connected_components(near.select(F.col("node").alias("a"), "b"))
    members = (loose.join(near.groupBy("node").agg(F.sum("uses").alias("common")), "node")
               .join(classes.select("node", "n"), "node"))
    found = connected_components(_verified(materialize(members), documents, width, percent))
    named = classes.join(found, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    return (signed.join(named, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, the one with the smallest id.

    Rows are told apart by a 64-bit hash of id and text, so rows that share an id are judged each by
    its own text, and of rows with equal id and text one stays. A null id comes after all others.
    """
    rows = documents.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), width, percent)
    ids = rows.select("_row", "doc_id").dropDuplicates(["_row"])
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = (found.select(F.col("doc_id").alias("_row"), "component_id").dropDuplicates(["_row"]).join(ids, "_row")
            .groupBy("component_id").agg(best.alias("_row")).select("_row"))
    return rows.dropDuplicates(["_row"]).join(kept, "_row", "left_semi").select(documents.columns)
