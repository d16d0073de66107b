"""Fill-in-the-middle examples: the middle of a text moves behind its suffix.

The texts of a slice form one byte array in fixed blocks. A Fenwick tree over the blocks counts the
units and code points that begin in each. Descending it by powers of two finds the block of a cut,
and a look inside that block finds the exact place, so no text is walked from its start.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riderisk.llm.scan import Texts, slices

BLOCK = 256
#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


class BlockTree:
    """How many units and code points begin before any place of a byte array.

    Row 0 of ``begins`` says at which bytes a unit begins, row 1 the same for code points.
    """

    def __init__(self, begins: np.ndarray):
        blocks = -(-begins.shape[1] // BLOCK)
        self.size = 1 << (blocks - 1).bit_length()
        self.begins = np.zeros((2, blocks * BLOCK), bool)
        self.begins[:, :begins.shape[1]] = begins
        self.counts = np.zeros((2, self.size + 1), np.int64)
        self.counts[:, 1:blocks + 1] = self.begins.reshape(2, blocks, BLOCK).sum(axis=2)
        step = 1
        while step < self.size:
            self.counts[:, 2 * step::2 * step] += self.counts[:, step:-1:2 * step]
            step *= 2

    def find(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each number of units: the byte where the next unit begins, and the code points before it."""
        block, left, points = np.zeros(len(units), np.int64), units.copy(), np.zeros(len(units), np.int64)
        step = self.size
        while step:
            ahead = np.minimum(block + step, self.size)
            fits = (block + step <= self.size) & (self.counts[0, ahead] <= left)
            left -= np.where(fits, self.counts[0, ahead], 0)
            points += np.where(fits, self.counts[1, ahead], 0)
            block += np.where(fits, step, 0)
            step >>= 1
        inside = self.begins.reshape(2, -1, BLOCK)[:, block]
        place = np.argmax(np.cumsum(inside[0], axis=1, dtype=np.int32) == left[:, None] + 1, axis=1)
        points += (inside[1] & (np.arange(BLOCK) < place[:, None])).sum(axis=1)
        return block * BLOCK + place, points


def begins(t: Texts, unit: str) -> np.ndarray:
    """Where units (row 0) and code points (row 1) begin; the end of the last text counts as a beginning."""
    points = np.append((t.data & 0xC0) != 0x80, True)
    if unit == "character":
        return np.stack([points, points])
    t.words()
    words = np.zeros(len(points), bool)
    words[t.start] = True
    words[t.start[t.bounds[:-1][np.diff(t.bounds) > 0]]] = False
    words[t.offsets] = True
    return np.stack([words, points])


def draws(seed: int) -> Column:
    """Four numbers below 2^32 that depend on ``seed`` and ``doc_id`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.transform(F.array(digest), lambda d: F.array(*(
        F.conv(F.substring(d, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))))[0]


def fill_in_middle(documents: DataFrame, unit: str = "character", seed: int = 1, plain: int = 10,
                   suffix_first: int = 20, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """``documents`` with ``text`` rearranged, and ``n``, ``form``, ``prefix_chars`` and ``middle_chars``.

    A text of ``n`` units is cut at two places drawn from its ``doc_id``. ``form`` is ``psm`` (prefix,
    suffix, middle), in ``suffix_first`` of 100 cases ``spm`` (suffix, prefix, middle), or ``plain``:
    unchanged, for ``plain`` of 100 texts, empty texts and texts that hold a mark. Lengths in code
    points are null for plain texts. A unit is a ``character``, or a ``word`` with the white space
    behind it (and before a text's first word). A null text is empty and a null id draws as an empty
    one; equal ids draw alike. Other columns stay; those named like a result are replaced.
    """
    if unit not in ("character", "word"):
        raise ValueError(f"unknown unit {unit!r}; use 'character' or 'word'")
    before_prefix, before_suffix, before_middle = signs = [m.encode() for m in marks]

    def run(batches):
        for part in slices(batches):
            t = Texts(part.column("text"))
            places = begins(t, unit)
            tree = BlockTree(places)
            first = np.concatenate([[0], np.cumsum(places[0])])[t.offsets]
            n = np.diff(first)
            h = np.asarray(part.column("draws").flatten(), np.int64).reshape(-1, 4)
            cuts = np.sort(h[:, :2] % (n + 1)[:, None], axis=1) + first[:-1, None]
            at, points = (x.reshape(-1, 3) for x in tree.find(np.column_stack([first[:-1], cuts]).ravel()))
            chars, data, rows = np.diff(points, axis=1), t.data.tobytes(), []
            for i, (begin, end, drawn) in enumerate(zip(t.offsets[:-1].tolist(), t.offsets[1:].tolist(), h[:, 2:].tolist())):
                text = data[begin:end]
                if not text or drawn[0] % 100 >= 100 - plain or any(s in text for s in signs):
                    rows.append((text, "plain", None, None))
                    continue
                a, b = at[i, 1:].tolist()
                head, tail = before_prefix + data[begin:a], before_suffix + data[b:end]
                form = "spm" if drawn[1] % 100 < suffix_first else "psm"
                rows.append(((tail + head if form == "spm" else head + tail) + before_middle + data[a:b],
                             form, *chars[i].tolist()))
            texts, forms, prefix, middle = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("kept"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()),
                 pa.array(forms), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())],
                ["kept", "text", "n", "form", "prefix_chars", "middle_chars"])

    made = ("text", "n", "form", "prefix_chars", "middle_chars")
    kept = F.struct(F.lit(0).alias("text"), *(c for c in documents.columns if c not in made)).alias("kept")
    rows = documents.select(kept, "text", draws(seed).alias("draws"))
    schema = StructType([rows.schema["kept"]]).add("text", "string").add("n", "long").add("form", "string")
    found = rows.mapInArrow(run, schema.add("prefix_chars", "long").add("middle_chars", "long"))
    return found.select(*(F.col("text") if c == "text" else F.col("kept")[c].alias(c) for c in documents.columns
                          if c not in made[1:]), *made[1:])


def original(text: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text before ``fill_in_middle``, rebuilt from its result."""
    parts = F.split(text, "|".join(map(re.escape, marks)))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text))
