"""Removal of passages that repeat anywhere in a corpus, found by fixed-block anchors.

The non-overlapping blocks of each document form an index, and every rolling run of a block's
length probes it. A repeated window holds at least one whole block of its other occurrence, so
only windows around hits can repeat. Those are compared whole, and overlapping repeated windows
join to maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.llm.occurrences import elsewhere, keyed
from riderisk.llm.scan import Texts, rolling, slices, within
from riderisk.session import materialize


def spread(places: pa.Array, starts: np.ndarray) -> np.ndarray:
    """Row offsets of listed places turned into positions of the whole slice."""
    lengths = np.diff(np.asarray(places.offsets))
    return np.asarray(places.flatten(), np.int64) + np.repeat(starts, lengths)


def cover(starts: np.ndarray, width: int, total: int) -> np.ndarray:
    """Which of ``total`` items lie in a run of ``width`` that begins at one of ``starts``."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + width, total), -1)
    return np.cumsum(change[:-1]) > 0


def with_places(texts: DataFrame, hits: DataFrame, how: str) -> DataFrame:
    """Each text with the places found in it, if any."""
    return texts.join(hits, "key", how).withColumn("places", F.coalesce("places", F.array().cast("array<int>")))


def _runs(part: pa.RecordBatch, width: int) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray]:
    t = Texts(part.column("text"))
    t.words()
    hashes = rolling(t.word_hashes(), width)
    at = np.flatnonzero(within(t.bounds, width, len(t.start)))
    owner = np.searchsorted(t.bounds, at, side="right") - 1
    return t, at, owner, hashes


def remove_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """``documents`` without the words that lie in a repeated run of ``window`` words.

    A word goes if a window that covers it has the same word sequence as a window that starts
    anywhere else, in the same document or another; every occurrence goes. Windows are judged on
    the input. The text around removed words stays as it is. Adds ``n_words`` and ``n_removed``.
    Null and empty texts come back empty with zero counts, and a repeated row counts as another
    document. Windows are compared by 64-bit hashes: among n windows, a window without a twin is
    taken for repeated with probability n / 2^64.
    """
    block = (window + 1) // 2
    texts = keyed(documents)

    def blocks(part):
        t, at, owner, hashes = _runs(part, block)
        return owner, at - t.bounds[owner], hashes[at]

    def windows(part):
        t, at, owner, hashes = _runs(part, window)
        hit = np.zeros(len(t.start) + 1, np.int64)
        hit[spread(part.column("places"), t.bounds[:-1]) + 1] = 1
        hit = np.cumsum(hit)
        near = hit[at + window - block + 1] > hit[at]
        at, owner = at[near], owner[near]
        return owner, at - t.bounds[owner], hashes[at]

    def cut(batches):
        for part in slices(batches):
            t = Texts(part.column("text"))
            t.words()
            gone = cover(spread(part.column("places"), t.bounds[:-1]), window, len(t.start))
            # Each removed word takes the white space behind it along, up to the next word or the text's end.
            last = np.minimum(np.append(t.start[1:], len(t.data)), t.offsets[np.searchsorted(t.bounds, np.arange(len(t.start)), "right")])
            change = np.zeros(len(t.data) + 1, np.int8)
            np.add.at(change, t.start[gone], 1)
            np.add.at(change, last[gone], -1)
            keep = np.cumsum(change[:-1], dtype=np.int8) == 0
            sizes = np.concatenate([[0], np.cumsum(keep)])[t.offsets]
            text = pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(t.data[keep].tobytes()))
            removed = np.concatenate([[0], np.cumsum(gone)])[t.bounds]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), part.column("doc_id"), text.cast(pa.string()), pa.array(np.diff(t.bounds)), pa.array(np.diff(removed))],
                ["key", "doc_id", "text", "n_words", "n_removed"])

    anchored = materialize(elsewhere(texts, blocks, stride=block, exact=False))
    repeated = elsewhere(with_places(texts, anchored, "inner"), windows)
    return with_places(texts, repeated, "left").mapInArrow(
        cut, f"key long, doc_id {documents.schema['doc_id'].dataType.simpleString()}, text string, n_words long, n_removed long")
