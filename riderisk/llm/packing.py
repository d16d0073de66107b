"""Packing documents into fixed-length token sequences as a cutting-stock problem.

Full sequences are cut off long documents first. The remainders are counted by length; a linear
program over cutting patterns, whose columns a knapsack dynamic program prices, says how often
to use each pattern. Ranked remainders then fill the patterns' slots.
"""

from __future__ import annotations

import re
import struct
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riderisk.llm.scan import slices
from riderisk.session import materialize

#: White space by Unicode's definition, as the tokenizer's own split pattern sees it.
_SPACE = "".join(map(chr, [
    0x20, 0x85, 0xA0, 0x1680, *range(0x09, 0x0E), *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_PIECE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_CACHED = 1_000_000
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
#: The character by which byte-level tokenizers name each byte: printable ones themselves, others from 256 on.
_NAMES = [chr(b) if b in _PRINTABLE else chr(256 + _OTHERS.index(b)) for b in range(256)]


class _Ids(dict):
    """Token ids of text pieces, as little-endian bytes; byte-level merges never cross pieces."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        split = self.tokenizer.pre_tokenizer
        self.model = self.tokenizer.model
        self.plain = self.tokenizer.normalizer is None and isinstance(split, ByteLevel) and not split.add_prefix_space

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _CACHED:
            self.clear()
        word = piece[piece[:1] == " ":]
        if self.plain and word.isalpha():
            # The tokenizer never splits a word of letters, so its merges apply at once.
            ids = [t.id for t in self.model.tokenize("".join(map(_NAMES.__getitem__, piece.encode())))]
        elif self.plain and word[:-1].isalpha():
            return self.setdefault(piece, self[piece[:-1]] + self[piece[-1]])
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        found = self[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return found


@lru_cache(maxsize=1)
def _ids(definition: str) -> _Ids:
    return _Ids(definition)


def token_count(text: str, definition: str) -> int:
    """How many ids a text has under the tokenizer of ``definition``, the content of its file."""
    return sum(map(len, map(_ids(definition).__getitem__, _PIECE.findall(text)))) // 4


def token_pieces(documents: DataFrame, tokenizer: str, size: int) -> DataFrame:
    """Each document's ids and a closing 0, cut every ``size`` ids: ``start``, ``length`` and a CRC of the ids."""
    with open(tokenizer, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        ids_of = _ids(definition.value)
        for part in slices(batches):
            rows = []
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                ids = b"".join(map(ids_of.__getitem__, _PIECE.findall(text or ""))) + b"\0\0\0\0"
                total = len(ids) // 4
                rows += [(doc, a, min(size, total - a), zlib.crc32(ids[4 * a:4 * (a + size)]), total)
                         for a in range(0, total, size)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes 1, 2, ... (``values`` by size) that fits: a knapsack program."""
    values = np.where(values > 0, values, -np.inf)
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        gains = best[room - 1::-1][:len(values)] + values[:room]
        size = int(np.argmax(gains))
        if gains[size] > best[room - 1]:
            best[room], last[room] = gains[size], size + 1
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(len(values), np.int64), capacity
    while room > 0:
        if last[room]:
            pattern[last[room] - 1] += 1
        room -= max(1, last[room])
    return best[capacity], pattern


def cutting_patterns(demand: np.ndarray, capacity: int, steps: int = 5000) -> list[tuple[int, np.ndarray]]:
    """How often to use which pattern so that ``demand`` pieces of sizes 1, 2, ... are all placed.

    The linear program starts from patterns of a single size. Each step adds the pattern that the
    current prices value most, until none is worth more than a sequence. Uses are rounded down
    and what is left over is placed largest first, each piece where it fits most tightly.
    """
    sizes = np.flatnonzero(demand)
    if not len(sizes):
        return []
    basis = np.diag(capacity // (sizes + 1)).astype(float)
    # Slightly uneven demand keeps equal counts from stalling the program.
    uneven = demand[sizes] * (1 + 1e-3 * np.random.Generator(np.random.PCG64(3)).random(len(sizes)))
    inverse, uses = np.diag(1 / np.diag(basis)), uneven / np.diag(basis)
    for _ in range(steps):
        prices = np.zeros(capacity)
        prices[sizes] = inverse.sum(axis=0)
        worth, pattern = best_pattern(prices, capacity)
        if worth <= 1 + 1e-7:
            break
        column = inverse @ pattern[sizes]
        ratio = np.where(column > 1e-9, uses / np.where(column > 1e-9, column, 1), np.inf)
        out = int(np.argmin(ratio))
        uses = np.maximum(uses - ratio[out] * column, 0)
        uses[out] = ratio[out]
        basis[:, out] = pattern[sizes]
        row = inverse[out] / column[out]
        inverse -= np.outer(column, row)
        inverse[out] = row
    left, chosen = demand.copy(), []
    for column, times in zip(basis.T.round().astype(np.int64), np.floor(uses + 1e-6).astype(np.int64)):
        times = min([times, *(left[sizes][column > 0] // column[column > 0])])
        if times > 0:
            full = np.zeros(capacity, np.int64)
            full[sizes] = column
            left -= times * full
            chosen.append((int(times), full))
    rooms: list[int] = []
    rest: list[np.ndarray] = []
    for size in np.repeat(np.arange(capacity, 0, -1), left[::-1]):
        fits = [(room, i) for i, room in enumerate(rooms) if room >= size]
        if not fits:
            rooms.append(capacity)
            rest.append(np.zeros(capacity, np.int64))
            fits = [(capacity, len(rooms) - 1)]
        i = min(fits)[1]
        rooms[i] -= int(size)
        rest[i][size - 1] += 1
    return chosen + [(1, pattern) for pattern in rest]


def pack_documents(documents: DataFrame, tokenizer: str, size: int = 1024, step: int = 8,
                   group: int = 50_000) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``size`` ids.

    Columns: ``doc_id``, ``start`` and ``length`` of the piece in its document, ``ids_crc32``,
    ``doc_tokens`` (with the closing 0), ``sequence_id`` and ``offset``. A null text is empty and
    holds the closing 0 alone; repeated rows are packed each on their own; an empty table gives no
    rows. ``tokenizer`` is a definition file that the Spark driver can read. Remainders are counted
    in steps of ``step`` ids, and ranked in groups of about ``group`` so that one very common
    length spreads over many tasks.
    """
    spark = documents.sparkSession
    pieces = materialize(token_pieces(documents, tokenizer, size))
    units = size // step
    pieces = pieces.withColumn("bin", F.ceil(F.col("length") / step).cast("int"))
    demand = np.zeros(units, np.int64)
    for row in pieces.groupBy("bin").count().collect():
        demand[row["bin"] - 1] = row["count"]
    used, slots, base = np.zeros(units, np.int64), [], 0
    for times, pattern in cutting_patterns(demand, units):
        for i in np.flatnonzero(pattern):
            for _ in range(pattern[i]):
                slots.append((int(i) + 1, int(used[i]), int(used[i]) + times, base))
                used[i] += times
        base += times
    if not slots:
        return pieces.drop("bin").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    table = F.broadcast(spark.createDataFrame(slots, "bin int, first long, last long, base long"))
    parts = F.broadcast(spark.createDataFrame(
        [(i + 1, int(n) // group + 1) for i, n in enumerate(demand) if n], "bin int, parts int"))
    order = ("doc_id", "start", "ids_crc32", "length")
    pieces = pieces.join(parts, "bin").withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), "parts")).drop("parts")
    before = (pieces.groupBy("bin", "part").count().withColumn("before", F.sum("count").over(
        Window.partitionBy("bin").orderBy("part")) - F.col("count")).drop("count"))
    ranked = (pieces.withColumn("rank", F.row_number().over(Window.partitionBy("bin", "part").orderBy(*order)) - 1)
              .join(before, ["bin", "part"]).withColumn("rank", F.col("rank") + F.col("before")))
    placed = (ranked.join(table, "bin").where("rank >= first and rank < last")
              .withColumn("sequence_id", F.col("base") + F.col("rank") - F.col("first")))
    behind = Window.partitionBy("sequence_id").orderBy(F.desc("length"), *order).rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(behind), F.lit(0)).cast("long").alias("offset"))
