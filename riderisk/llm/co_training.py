"""Quality classification by co-training on two views of a document.

One classifier sees the words of a text, the other only facts about the document: source,
language, length and layout. In each round, each view labels the unlabelled documents it is surest
about for the other one. Both views, calibrated, then score every document.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.llm.scan import PACKED_BYTES, Texts, slices
from riderisk.session import materialize

WORDS, FACTS = 2048, 40
VIEWS = "doc_id long, words binary, facts binary"
PACKED = "used binary, sizes binary, facts binary, labels binary"
LEVEL_BITS = 13


def views(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Which word buckets each whole text uses, as unit vectors, and facts about the document."""
    t = Texts(part.column("text"))
    t.words()
    n = np.diff(t.bounds)
    used = np.zeros((len(n), WORDS), np.float32)
    used[np.repeat(np.arange(len(n)), n), (t.word_hashes() >> np.uint64(53)).astype(np.int64)] = 1
    used /= np.sqrt(np.maximum(used.sum(axis=1, keepdims=True), 1))
    facts = np.zeros((len(n), FACTS), np.float32)
    size = np.maximum(np.diff(t.offsets), 1)

    def share(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[t.offsets]) / size

    facts[:, 0] = 1
    facts[:, 1] = np.log1p(n) / 10
    facts[:, 2] = size / np.maximum(n, 1) / 20
    facts[:, 3] = share(t.data == 10) * 20
    facts[:, 4] = share((t.data >= 65) & (t.data <= 90))
    facts[:, 5] = share((t.data >= 33) & (t.data <= 47) | (t.data == 124)) * 5
    for name in ("lang", "source"):
        at = [6 + zlib.crc32(f"{name} {v}".encode()) % (FACTS - 6) for v in part.column(name).to_pylist()]
        facts[np.arange(len(n)), at] = 1
    return used, facts


def fit(x: np.ndarray, y: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of a logistic regression, by accelerated gradient steps with a small ridge."""
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 4 / max(1e-6, float((x * x).sum(axis=1).max()))
    for i in range(steps):
        p = 1 / (1 + np.exp(-np.einsum("ij,j->i", x, ahead)))
        new = ahead - rate * (np.einsum("ij,i->j", x, p - y) / len(y) + 1e-5 * ahead)
        w, ahead = new, new + i / (i + 3) * (new - w)
    return w


def scores(x: np.ndarray, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Calibrated log-odds of one view."""
    return np.einsum("ij,j->i", x, model[0]) * model[1][0] + model[1][1]


class Rows:
    """Both views of many documents, with the label that each view was taught (-1 for none)."""

    def __init__(self, used: np.ndarray, sizes: np.ndarray, facts: np.ndarray, labels: np.ndarray):
        self.used, self.sizes, self.facts, self.labels = used, sizes, facts, labels
        self.owner = np.repeat(np.arange(len(sizes)), sizes)
        self.unit = 1 / np.sqrt(np.maximum(sizes, 1))

    @classmethod
    def read(cls, batches):
        for batch in batches:
            for used, sizes, facts, labels in zip(*(c.to_pylist() for c in batch.columns)):
                yield cls(np.frombuffer(used, np.uint16), np.frombuffer(sizes, np.uint16),
                          np.frombuffer(facts, np.float32).reshape(-1, FACTS), np.frombuffer(labels, np.int8).reshape(2, -1))

    def packed(self) -> pa.RecordBatch:
        parts = (self.used.astype(np.uint16), self.sizes.astype(np.uint16), self.facts, self.labels)
        return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in parts], ["used", "sizes", "facts", "labels"])

    def odds(self, weights: list[np.ndarray]) -> list[np.ndarray]:
        words = np.bincount(self.owner, weights[0][self.used], len(self.sizes)) * self.unit
        return [words, np.einsum("ij,j->i", self.facts, weights[1])]

    def teach(self, lessons: list) -> Rows:
        """Labels after ``lessons``: for each round the weights and the least odds that each view passes on."""
        self.labels = np.full((2, len(self.sizes)), -1, np.int8)
        for weights, cuts in lessons:
            for view, odds in enumerate(self.odds(weights)):
                other = self.labels[1 - view]
                new = (other < 0) & (np.abs(odds).astype(np.float32) >= cuts[view])
                other[new] = odds[new] > 0
        return self

    def taught(self) -> Rows:
        some = (self.labels >= 0).any(axis=0)
        return Rows(self.used[some[self.owner]], self.sizes[some], self.facts[some], self.labels[:, some])

    def sums(self, weights: list[np.ndarray]) -> np.ndarray:
        """For each view the number of its rows, their squared lengths and the gradient of their loss."""
        off = [np.where(y >= 0, 1 / (1 + np.exp(-np.clip(o, -30, 30))) - y, 0) for o, y in zip(self.odds(weights), self.labels)]
        own = self.labels >= 0
        return np.concatenate([
            [own[0].sum(), (own[0] & (self.sizes > 0)).sum()], np.bincount(self.used, (off[0] * self.unit)[self.owner], WORDS),
            [own[1].sum(), np.square(self.facts[own[1]], dtype=np.float64).sum()], np.einsum("ij,i->j", self.facts, off[1])])


def pack(documents: DataFrame) -> DataFrame:
    """Both views of all documents, many to a row."""
    def run(batches):
        for part in slices(batches, limit=PACKED_BYTES):
            used, facts = views(part)
            owner, at = np.nonzero(used)
            yield Rows(at, np.bincount(owner, minlength=len(part)), facts, np.full((2, len(part)), -1, np.int8)).packed()

    return documents.mapInArrow(run, PACKED)


def surest(rows: DataFrame, weights: list[np.ndarray], lessons: list, share: float) -> list[float]:
    """The least absolute odds among the ``share`` of all rows that each view is surest about.

    Rows that the other view was taught before don't count. Odds are counted in levels 0.1 % apart,
    and the last level is taken whole.
    """
    def run(batches):
        for part in Rows.read(batches):
            part.teach(lessons)
            for view, odds in enumerate(part.odds(weights)):
                level = np.abs(odds).astype(np.float32).view(np.uint32) >> LEVEL_BITS
                for free in (True, False):
                    found, n = np.unique(level[(part.labels[1 - view] < 0) == free], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(n), view, np.int32)), pa.array(np.full(len(n), free)), pa.array(found.astype(np.int64)),
                         pa.array(n.astype(np.int64))], ["view", "free", "level", "n"])

    counts = (rows.mapInArrow(run, "view int, free boolean, level long, n long").groupBy("view", "free", "level")
              .agg(F.sum("n").alias("n")).collect())
    cuts = []
    for view in (0, 1):
        wanted = int(share * sum(r["n"] for r in counts if r["view"] == view))
        levels = sorted(((r["level"], r["n"]) for r in counts if r["view"] == view and r["free"]), reverse=True)
        reached = np.cumsum([n for _, n in levels])
        last = min(int(np.searchsorted(reached, wanted)), len(levels) - 1)
        cuts.append(float(np.uint32(levels[last][0] << LEVEL_BITS).view(np.float32)) if wanted and levels else np.inf)
    return cuts


def refit(seen: list, y: np.ndarray, weights: list[np.ndarray], taught: DataFrame, steps: int = 20) -> list[np.ndarray]:
    """Both models, moved on by accelerated gradient steps over the labelled and the taught rows.

    Taught rows weigh together at most as much as the labelled ones, however many there are.
    """
    w, ahead = list(weights), list(weights)
    for i in range(steps):
        def run(batches, at=tuple(ahead)):
            total = sum((part.sums(at) for part in Rows.read(batches)), np.zeros(WORDS + FACTS + 4))
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

        total = sum((np.frombuffer(r["sums"]) for r in taught.mapInArrow(run, "sums binary").collect()), np.zeros(WORDS + FACTS + 4))
        for view, (x, own) in enumerate(zip(seen, (total[:WORDS + 2], total[WORDS + 2:]))):
            weight = min(1.0, len(y) / max(own[0], 1))
            n = len(y) + weight * own[0]
            p = 1 / (1 + np.exp(-np.einsum("ij,j->i", x, ahead[view])))
            slope = (np.einsum("ij,i->j", x, p - y) + weight * own[2:]) / n + 1e-5 * ahead[view]
            new = ahead[view] - 4 * n / (np.square(x, dtype=np.float64).sum() + weight * own[1]) * slope
            w[view], ahead[view] = new, new + i / (i + 3) * (new - w[view])
    return w


def co_train(seen: tuple[np.ndarray, np.ndarray], y: np.ndarray, others: DataFrame, rounds: int, share: float) -> list:
    """A calibrated model for each view, from labelled rows and the packed rows of all other documents.

    Every third labelled row only calibrates. In each round, each view passes the ``share`` of
    the other documents it is surest about to the other view's training rows.
    """
    held = np.arange(len(y)) % 3 == 0
    train, known = [x[~held] for x in seen], y[~held].astype(np.float32)
    weights, lessons = [fit(x, known) for x in train], []
    for _ in range(rounds):
        lessons = [*lessons, (weights, surest(others, weights, lessons, share))]

        def teach(batches, lessons=lessons):
            for part in Rows.read(batches):
                yield part.teach(lessons).taught().packed()

        few = others.coalesce(others.sparkSession.sparkContext.defaultParallelism)
        weights = refit(train, known, weights, materialize(few.mapInArrow(teach, PACKED)))
    models = []
    for x, w in zip(seen, weights):
        odds = np.einsum("ij,j->i", x[held], w)
        models.append((w, fit(np.stack([odds, np.ones_like(odds)], axis=1), y[held].astype(np.float32))))
    return models


def score_quality(documents: DataFrame, labelled: DataFrame, max_labelled: int = 3_000,
                  rounds: int = 3, share: float = 0.1, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``content_score``, ``facts_score``, ``score`` (0 to 1) and ``kept`` for every document.

    ``labelled`` has ``doc_id`` and ``quality``. The labels of at most ``max_labelled`` documents
    are used, taken in hash order; all other documents take part as unlabelled ones. Every row is
    scored on its whole text. Null and empty texts are scored by what they lack. Without both labels present
    all scores are 0.5 and all documents are kept.
    """
    known = materialize(labelled.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("y"))
                        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    columns = documents.select(F.col("doc_id").cast("long"), "text", *[F.col(c).cast("string") for c in ("lang", "source")])

    def show(batches):
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array([r.tobytes() for r in v], pa.binary()) for v in views(part))],
                ["doc_id", "words", "facts"])

    sample = columns.join(F.broadcast(known.select("doc_id")), "doc_id").select(columns.columns).mapInArrow(show, VIEWS)
    rows = sample.join(F.broadcast(known), "doc_id").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").toArrow()
    y = np.asarray(rows["y"]).astype(np.int64)
    models = None
    if (y == 0).sum() > 2 and (y == 1).sum() > 2:
        seen = tuple(np.frombuffer(b"".join(rows[c].to_pylist()), np.float32).reshape(len(y), -1)
                     for c in ("words", "facts"))
        others = columns.join(F.broadcast(known.select("doc_id")), "doc_id", "left_anti").select(columns.columns)
        models = co_train(seen, y, materialize(pack(others)), rounds, share)

    def run(batches):
        for part in slices(batches):
            odds = [scores(x, m) for x, m in zip(views(part), models)] if models else [np.zeros(len(part))] * 2
            a, b, both = (1 / (1 + np.exp(-np.clip(o, -30, 30).astype(np.float64))) for o in (*odds, (odds[0] + odds[1]) / 2))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, (a, b, both, both >= threshold))],
                                             ["doc_id", "content_score", "facts_score", "score", "kept"])

    return columns.mapInArrow(run, "doc_id long, content_score double, facts_score double, score double, kept boolean")
