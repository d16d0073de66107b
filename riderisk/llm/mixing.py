"""Mixing documents to target domain weights with soft domain membership.

A classifier fitted on labelled rows gives each document a share in every domain. Projected
gradient descent then finds document rates, none below a floor, whose expected token totals by
domain match the targets in the least-squares sense.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.llm.scan import Texts, slices
from riderisk.session import materialize

BUCKETS = 1 << 15
EVIDENCE_WORDS = 20


def _buckets(part: pa.RecordBatch) -> tuple[Texts, np.ndarray]:
    t = Texts(part.column("text"), lower=True)
    t.words()
    return t, (t.word_hashes() >> np.uint64(49)).astype(np.int64)


def fit_domains(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Domain names and the log-probability of each word bucket in each domain.

    ``labelled`` has ``text`` and ``domain``. Words are counted over all its rows; those without a
    domain are left out.
    """
    rows = labelled.where("domain is not null").select("domain", "text")
    names = sorted(r["domain"] for r in rows.select("domain").distinct().collect())
    place = {n: i for i, n in enumerate(names)}

    def count(batches):
        totals = np.zeros(len(place) * BUCKETS, np.int64)
        for part in slices(batches):
            t, buckets = _buckets(part)
            domains = np.array([place[d] for d in part.column("domain").to_pylist()], np.int64)
            totals += np.bincount(np.repeat(domains, np.diff(t.bounds)) * BUCKETS + buckets, minlength=len(totals))
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], ["cell", "n"])

    counts = np.ones((max(1, len(names)), BUCKETS))
    found = rows.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts.ravel()[np.asarray(found["cell"], np.int64)] += np.asarray(found["n"], np.float64)
    counts = counts.T
    return names, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def memberships(documents: DataFrame, model: np.ndarray) -> DataFrame:
    """``doc_id``, ``tokens`` (words) and ``shares``, the domain posteriors of each whole text.

    The evidence of a long text is scaled to that of ``EVIDENCE_WORDS`` words, so mixed texts keep
    mixed shares. Without words all domains are equally likely.
    """
    weights = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        w = weights.value
        for part in slices(batches):
            t, buckets = _buckets(part)
            n = np.diff(t.bounds)
            sums = np.stack([np.diff(np.concatenate([[0], np.cumsum(w[buckets, k], dtype=np.float64)])[t.bounds])
                             for k in range(w.shape[1])], axis=1)
            sums *= np.minimum(1, EVIDENCE_WORDS / np.maximum(n, 1))[:, None]
            shares = np.exp(sums - sums.max(axis=1, keepdims=True))
            shares /= shares.sum(axis=1, keepdims=True)
            flat = pa.ListArray.from_arrays(np.arange(0, shares.size + 1, w.shape[1], dtype=np.int32), shares.ravel())
            yield pa.RecordBatch.from_arrays([part.column("key"), part.column("doc_id"), pa.array(n), flat],
                                             ["key", "doc_id", "tokens", "shares"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text").mapInArrow(
        run, f"key long, doc_id {kind}, tokens long, shares array<double>")


def _rates(shares: np.ndarray, steps: list[np.ndarray], floor: float) -> np.ndarray:
    """Replay the gradient steps: a rate depends on the document's shares alone."""
    rates = np.full(len(shares), max(1.0, floor))
    for step in steps:
        rates = np.maximum(floor, rates - np.einsum("ij,j->i", shares, step))
    return rates


def _shares(part: pa.RecordBatch, k: int) -> np.ndarray:
    return np.asarray(part.column("shares").flatten()).reshape(-1, k)


def mixing_rates(documents: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None,
                 smoothing: float = 0.7, floor: float = 0.0, steps: int = 40, tolerance: float = 1e-3) -> DataFrame:
    """``key``, ``doc_id``, ``tokens``, ``shares`` and ``rate`` for every row of ``documents``.

    ``targets`` maps domains to weights; domains that it leaves out get 0. Without it, a domain
    weighs its token share to the power ``smoothing``, which lifts rare domains. ``rate`` says how
    often to use a document. With ``floor`` 0 the expected total stays that of the corpus; with a
    higher floor it is the least total at which every domain can meet its target. Null and empty
    texts have no tokens and even shares; repeated rows get equal rates.
    """
    names, model = fit_domains(labelled)
    k = model.shape[1]
    known = materialize(memberships(documents, model))

    def totals(done: list[np.ndarray]) -> np.ndarray:
        def run(batches):
            total = np.zeros(k)
            for part in batches:
                shares = _shares(part, k)
                total += np.einsum("i,i,ij->j", _rates(shares, done, floor), np.asarray(part.column("tokens")), shares)
            yield pa.RecordBatch.from_arrays([pa.array(range(k)), pa.array(total)], ["domain", "total"])

        rows = (known.select("tokens", "shares").mapInArrow(run, "domain long, total double")
                .groupBy("domain").agg(F.sum("total").alias("total")).collect())
        return np.array([dict(map(tuple, rows)).get(i, 0.0) for i in range(k)])

    have = totals([]) / max(1.0, floor)
    done: list[np.ndarray] = []
    if have.sum() > 0:
        weights = np.array([targets.get(n, 0.0) for n in names]) if targets else (have / have.sum()) ** smoothing
        weights = weights / weights.sum()
        aim = weights * (have.sum() if floor <= 0 else floor * (have[weights > 0] / weights[weights > 0]).max())
        now = have * max(1.0, floor)
        while len(done) < steps and np.abs(now - aim).sum() > tolerance * aim.sum():
            done.append((now - aim) / np.maximum(have, 1e-9 * have.sum()))
            now = totals(done)

    def rate(batches):
        for part in batches:
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(_rates(_shares(part, k), done, floor))],
                                             [*part.schema.names, "rate"])

    return known.mapInArrow(rate, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in known.schema) + ", rate double")


def mix_documents(documents: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """``documents`` with rows repeated so that domains near their targets; no document is lost.

    A rate of 1.3 gives one copy, and a second one for 30 % of such documents, chosen by hash.
    """
    rates = mixing_rates(documents, labelled, targets, floor=1.0).groupBy("key").agg(F.max("rate").alias("_rate"))
    chance = F.pmod(F.xxhash64("_key", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    copies = F.greatest(F.lit(1), F.floor(F.coalesce("_rate", F.lit(1.0)) + chance)).cast("int")
    return (documents.withColumn("_key", F.xxhash64("doc_id", "text"))
            .join(rates.withColumnRenamed("key", "_key"), "_key", "left")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).select(documents.columns))
