"""Removal of repeated byte strings with suffix arrays built by induced sorting.

Each window of bytes has an anchor, its byte run with the smallest hash, and equal windows have
equal anchors. Only windows whose anchor occurs elsewhere can repeat. The text around such anchors
is dealt to shards, where a suffix array and its common prefixes show every repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.llm.occurrences import elsewhere, keyed
from riderisk.llm.repeated_passages import cover, spread, with_places
from riderisk.llm.scan import Texts, rolling, slices, within
from riderisk.session import materialize

ANCHOR = 48
SHARD_BYTES = 2 << 20
SMALL_ALPHABET = 1024
ROWS = 4096


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, sigma: int) -> np.ndarray:
    """Order all suffixes but the last from the sorted leftmost-smaller ones in ``seeds``.

    Going up through the symbols places each larger suffix when its successor is known; going down
    does the same for smaller ones. Suffixes of one first symbol are handled together, and runs of
    a symbol take one pass for each repetition.
    """
    waiting: list[list[np.ndarray]] = [[] for _ in range(sigma)]
    cuts = np.searchsorted(text[seeds], np.arange(sigma + 1))
    none = np.zeros(0, np.int64)

    def hand_on(found: np.ndarray, kind: bool) -> None:
        before = found[found > 0] - 1
        before = before[smaller[before] == kind]
        if len(before):
            before = before[np.argsort(text[before], kind="stable")]
            symbols = text[before]
            for part in np.split(before, np.flatnonzero(symbols[1:] != symbols[:-1]) + 1):
                waiting[text[part[0]]].append(part)

    def drain(symbol: int, kind: bool) -> np.ndarray:
        done = [none]
        while waiting[symbol]:
            part = np.concatenate(waiting[symbol])
            waiting[symbol] = []
            done.append(part)
            hand_on(part, kind)
        return np.concatenate(done)

    larger = []
    for symbol in range(sigma):
        larger.append(drain(symbol, False))
        hand_on(seeds[cuts[symbol]:cuts[symbol + 1]], False)
    order = []
    for symbol in range(sigma - 1, -1, -1):
        order += [drain(symbol, True), larger[symbol][::-1]]
        hand_on(larger[symbol][::-1], True)
    return np.concatenate([none, *order])[::-1]


def _by_doubling(names: np.ndarray) -> np.ndarray:
    """Suffix array of a string over many symbols: ranks cover twice the length in each round."""
    n, length, rank = len(names), 1, names
    while True:
        behind = np.zeros(n, np.int64)
        behind[:max(0, n - length)] = rank[length:] + 1
        values, rank = np.unique(rank * (n + 2) + behind, return_inverse=True)
        length *= 2
        if len(values) == n:
            return np.argsort(rank)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (whole numbers from 0) in ascending order.

    A suffix is smaller or larger than its successor. The leftmost smaller ones cut the text into
    substrings; these get names in their order, and the string of names is sorted recursively. All
    other suffixes follow by induction in linear time.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    text = np.append(text.astype(np.int64) + 1, 0)
    last = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    rises = np.append(text[last[:-1] + 1] > text[last[:-1]], True)
    smaller = np.repeat(rises, np.diff(last, prepend=-1))
    seeds = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(seeds) > 1:
        data = (2 * text + smaller).astype(">u4").tobytes()
        ends = np.append(seeds[1:] + 1, len(text))
        parts = [data[4 * a:4 * b] for a, b in zip(seeds.tolist(), ends.tolist())]
        place = {p: i for i, p in enumerate(sorted(set(parts)))}
        names = np.fromiter(map(place.__getitem__, parts), np.int64, len(parts))
        if len(place) == len(parts):
            seeds = seeds[np.argsort(names)]
        else:
            seeds = seeds[suffix_array(names) if len(place) <= SMALL_ALPHABET else _by_doubling(names)]
    return _induce(text, smaller, seeds, int(text.max()) + 1)


def common_prefixes(text: np.ndarray, order: np.ndarray, stop: int = -1) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the suffix before it in ``order`` and the length of their common prefix.

    The symbol ``stop`` matches nothing, so no prefix runs past it into the next part of the text.
    Where the symbols before both suffixes agree, the length is one less than that of the position
    before, so only the other positions are compared.
    """
    n = len(text)
    previous = np.full(n, -1)
    previous[order[1:]] = order[:-1]
    at = np.arange(n)
    fresh = (previous <= 0) | (at == 0) | (text[at - 1] != text[previous - 1]) | (text[at - 1] == stop)
    fresh[1:] |= previous[:-1] < 0
    lengths = np.zeros(n, np.int64)
    open_ = np.flatnonzero(fresh & (previous >= 0))
    step = 0
    while len(open_):
        a, b = open_ + step, previous[open_] + step
        inside = (a < n) & (b < n)
        open_, a, b = open_[inside], a[inside], b[inside]
        a, b = text[a], text[b]
        open_ = open_[(a == b) & (a != stop)]
        step += 1
        lengths[open_] = step
    source = np.maximum.accumulate(np.where(fresh, at, 0))
    return previous, np.maximum(lengths[source] - (at - source), 0)


def repeated_starts(parts: list[bytes], window: int) -> list[np.ndarray]:
    """Offsets in each part where a string of ``window`` bytes starts that also starts elsewhere."""
    sizes = np.array([len(p) + 1 for p in parts])
    text = np.frombuffer(b"\xff".join(parts) + b"\xff", np.uint8)
    order = suffix_array(text)
    previous, lengths = common_prefixes(text, order, stop=0xFF)
    found = np.zeros(len(text), bool)
    long_ = np.flatnonzero(lengths >= window)
    found[long_] = found[previous[long_]] = True
    ends = np.cumsum(sizes)
    starts = ends - sizes
    return [np.flatnonzero(found[a:max(a, b - window)]) for a, b in zip(starts, ends)]


def covering(starts: np.ndarray, window: int) -> np.ndarray:
    """The fewest of the ascending ``starts`` whose windows cover the same bytes as all: in each run of
    consecutive ones the first, every ``window``-th after it and the last."""
    if not len(starts):
        return starts
    first = np.concatenate([[True], np.diff(starts) != 1])
    since = starts - starts[first][np.cumsum(first) - 1]
    return starts[(since % window == 0) | np.append(first[1:], True)]


def _anchors(t: Texts, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows inside documents, the place of each one's anchor, and hashes of all runs."""
    hashes = rolling(t.byte_codes(), ANCHOR)
    starts = np.flatnonzero(within(t.offsets, window, len(t.data)))
    if not len(starts):
        return starts, starts, hashes
    width = window - ANCHOR + 1
    # The place in the low bits makes the leftmost of equal hashes the smallest.
    low = np.uint64(len(hashes)).item().bit_length()
    ranked = (hashes >> np.uint64(low) << np.uint64(low)) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(ranked)] = ranked
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[starts], ahead[starts + width - 1])
    return starts, (least & np.uint64((1 << low) - 1)).astype(np.int64), hashes


def cut_repeated_bytes(documents: DataFrame, window: int = 400) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary) for every document.

    A byte goes if a string of ``window`` bytes that covers it also starts anywhere else, in the
    same document or another; every occurrence goes, and strings are judged on the input. A null
    text counts as empty, and a repeated row as another document. ``n_spans`` counts maximal
    removed runs. All different strings with one anchor
    are sorted in one task.
    """
    texts = keyed(documents)
    shards = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def anchors(part):
        t = Texts(part.column("text"))
        at, hashes = (found := _anchors(t, window))[1], found[2]
        at = np.unique(at)
        owner = np.searchsorted(t.offsets, at, side="right") - 1
        return owner, at - t.offsets[owner], hashes[at]

    def segments(batches):
        for part in slices(batches):
            t = Texts(part.column("text"))
            starts, at, hashes = _anchors(t, window)
            hit = np.zeros(len(t.data) + 1, bool)
            hit[spread(part.column("places"), t.offsets[:-1])] = True
            starts, at = starts[hit[at]], at[hit[at]]
            if not len(starts):
                continue
            first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)]))
            begin, end = starts[first], starts[np.append(first[1:], len(starts)) - 1] + window
            owner = np.searchsorted(t.offsets, begin, side="right") - 1
            data, anchor = t.data.tobytes(), hashes[at[first]]
            yield pa.RecordBatch.from_arrays(
                [pa.array((anchor % np.uint64(shards)).astype(np.int32)), pa.array(anchor.view(np.int64)),
                 pa.array(np.asarray(part.column("key"))[owner]), pa.array((begin - t.offsets[owner]).astype(np.int32)),
                 pa.array([data[a:b] for a, b in zip(begin.tolist(), end.tolist())], pa.binary())],
                ["shard", "anchor", "key", "start", "part"])

    def repeats(batches):
        # Equal strings are sorted once, however many documents share them.
        held: dict[bytes, list[tuple[int, int]]] = {}
        size, last = 0, None

        def flush():
            rows = []
            for (part, owners), found in zip(held.items(), repeated_starts(list(held), window)):
                found = covering(found if len(owners) == 1 else np.arange(len(part) - window + 1), window)
                for key, start in owners if len(found) else ():
                    rows.append((key, (start + found).astype(np.int32)))
                    if len(rows) == ROWS:
                        yield places(rows)
                        rows = []
            yield places(rows)

        def places(rows):
            return pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.int64()),
                                               pa.array([f for _, f in rows], pa.list_(pa.int32()))], ["key", "places"])

        for batch in batches:
            for anchor, key, start, part in zip(*(batch.column(c).to_pylist() for c in ("anchor", "key", "start", "part"))):
                if anchor != last and size > SHARD_BYTES:
                    yield from flush()
                    held, size = {}, 0
                last = anchor
                if part not in held:
                    held[part] = []
                    size += len(part)
                held[part].append((key, start))
        if held:
            yield from flush()

    def cut(batches):
        for part in slices(batches):
            t = Texts(part.column("text"))
            gone = cover(spread(part.column("places"), t.offsets[:-1]), window, len(t.data))
            edge = gone.copy()
            edge[1:] &= ~gone[:-1]
            edge[t.offsets[:-1][t.offsets[:-1] < len(gone)]] |= gone[t.offsets[:-1][t.offsets[:-1] < len(gone)]]
            count = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[t.offsets])
            kept = np.concatenate([[0], np.cumsum(count(~gone))])
            data = t.data[~gone].tobytes()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(t.offsets)), pa.array(count(gone)), pa.array(count(edge)),
                 pa.array([data[a:b] for a, b in zip(kept[:-1].tolist(), kept[1:].tolist())], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    known = materialize(elsewhere(texts, anchors))
    found = (with_places(texts, known, "inner").mapInArrow(segments, "shard int, anchor long, key long, start int, part binary")
             .repartition(shards, "shard").sortWithinPartitions("anchor").mapInArrow(repeats, "key long, places array<int>")
             .groupBy("key").agg(F.flatten(F.collect_list("places")).alias("places")))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return with_places(texts, found, "left").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
