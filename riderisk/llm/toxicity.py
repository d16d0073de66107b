"""Toxicity by compression distance: which dictionary makes a passage shorter?

One zstandard dictionary is trained on ordinary text, one on passages that set toxic text apart.
Short windows of a document are compressed with both. A toxic phrase is a match in one dictionary
and literals under the other, so the bytes saved in the best windows tell toxic documents. A
logistic curve fitted on labelled documents turns the saving into a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.llm.near_duplicates import shingle_sets, signature
from riderisk.llm.scan import slices

WINDOW = 48
BEST = 3


def windows(text: str) -> list[bytes]:
    """Words of a whole text in lower case, joined to windows of about ``WINDOW`` bytes."""
    data = b" " + b" ".join(text.lower().encode("utf-8", "replace").split()) + b" "
    cuts, at = [0], 0
    while len(data) - at > WINDOW:
        at = data.find(b" ", at + WINDOW)
        if at < 0 or at >= len(data) - 1:
            break
        cuts.append(at)
    return [data[a:b + 1] for a, b in zip(cuts, [*cuts[1:], len(data)])]


@lru_cache(maxsize=4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    made = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    how = zstandard.ZstdCompressionParameters(compression_level=7, min_match=5, window_log=16, strategy=zstandard.STRATEGY_LAZY,
                                              write_content_size=False, write_dict_id=False)
    made.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=made, compression_params=how)


def saving(text: str, toxic: bytes, ordinary: bytes) -> float:
    """Mean bytes that the toxic dictionary saves over the ordinary one in the ``BEST`` windows."""
    if not text:
        return 0.0
    a, b = _compressor(toxic).compress, _compressor(ordinary).compress
    found = sorted((len(b(w)) - len(a(w)) for w in windows(text)), reverse=True)[:BEST]
    return sum(found) / BEST


def near_copies(texts: list[str], percent: int = 80) -> Iterator[bool]:
    """Whether each text shares ``percent`` of all distinct words with an earlier text that is no copy itself."""
    known: dict[int, list[np.ndarray]] = {}
    for text in texts:
        found = next(shingle_sets(pa.array([text]), 1))
        keys = signature(found).tolist() if len(found) else []
        alike = {id(k): k for key in keys for k in known.get(key, ())}.values()
        copy = any(100 * (both := len(np.intersect1d(found, k, assume_unique=True))) >= percent * (len(found) + len(k) - both) for k in alike)
        for key in () if copy else keys:
            known.setdefault(key, []).append(found)
        yield copy


def train(texts: list[str], toxic: list[int], size: int = 16 << 10,
          share: float = 0.005) -> tuple[bytes, bytes]:
    """Dictionary contents for toxic and for ordinary text.

    Both share the words most common in ordinary text. The toxic one ends in the word beginnings
    that toxic documents surely hold more than four times as often, by at least ``share`` of them,
    the most telling last. Beginnings also match inflected forms. Near copies count once.
    """
    seen, common = [Counter(), Counter()], Counter()
    counted = [0, 0]
    for text, label, copy in zip(texts, toxic, near_copies(texts)):
        if copy:
            continue
        found = set(text.lower().encode("utf-8", "replace").split())
        counted[label] += 1
        seen[label].update({w[:k] for w in found for k in range(4, 11) if len(w) >= k})
        if not label:
            common.update(found)
    n = [max(1, c) for c in counted]
    gain = {w: (c - 2 * c ** 0.5) / n[1] - 4 * (seen[0][w] + 1) / n[0] for w, c in seen[1].items()}
    telling = b" ".join(sorted((w for w in gain if gain[w] > share), key=lambda w: (gain[w], w)))[-size:]
    base = b" ".join(w for w, _ in reversed(common.most_common(size // 8)))[-size:]
    return base + b" " + telling + b" ", base + b" "


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, with a small ridge."""
    slope = intercept = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * x + intercept, -30, 30)))
        w = p * (1 - p) + 1e-6
        a, b, c = (w * x * x).sum() + 1e-2, (w * x).sum(), w.sum() + 1e-2
        g, h = ((y - p) * x).sum() - 1e-2 * slope, (y - p).sum() - 1e-2 * intercept
        det = a * c - b * b
        slope, intercept = slope + (c * g - b * h) / det, intercept + (a * h - b * g) / det
    return float(slope), float(intercept)


def score_toxicity(documents: DataFrame, labelled: DataFrame, max_labelled: int = 6_000, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` for every row of ``documents``.

    ``labelled`` has ``doc_id`` and ``toxic``. At most ``max_labelled`` rows are used, taken in hash
    order: half train the dictionaries, half calibrate the curve. Only the text enters a score. Null
    and empty texts save nothing and get the score of that; so does every text without toxic labels.
    """
    chosen = (labelled.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(max_labelled))
    known = (documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
             .select("doc_id", "toxic", F.col("text")).orderBy(F.xxhash64("doc_id", F.lit(1)), "text").collect())
    texts, labels = [r["text"] for r in known], [int(r["toxic"]) for r in known]
    half = len(texts) // 2
    toxic, ordinary = train(texts[:half], labels[:half])
    x = np.array([saving(t, toxic, ordinary) for t in texts[half:]])
    slope, intercept = fit_curve(x, np.array(labels[half:], float))

    def run(batches):
        for part in slices(batches):
            gain = np.array([saving(t or "", toxic, ordinary) for t in part.column("text").to_pylist()])
            score = 1 / (1 + np.exp(-np.clip(slope * gain + intercept, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int")
