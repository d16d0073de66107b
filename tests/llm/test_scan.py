"""Memory of tasks that read texts in slices. All texts are made up."""

import tracemalloc

import numpy as np
import pyarrow as pa

from riderisk.llm import scan
from riderisk.llm.repeated_passages import remove_repeats


def test_words_of_many_texts_take_little_memory(monkeypatch):
    monkeypatch.setattr(scan, "_powers", (np.ones(1, np.uint64), np.ones(1, np.uint64)))
    batch = pa.RecordBatch.from_pydict({"text": ["some words of a text " * 100] * 5000})
    words = 0
    tracemalloc.start()
    for part in scan.slices([batch]):
        t = scan.Texts(part.column("text"))
        t.words()
        words += len(t.word_hashes())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words == 5000 * 500
    assert peak < 100 << 20


def test_copies_are_found_in_other_slices(spark):
    r = np.random.default_rng(5)
    texts = [" ".join(map(str, r.integers(0, 10**9, 20_000))) for _ in range(12)]
    passage = " ".join(map(str, range(60)))
    rows = [(i, f"{t} {passage}" if i in (0, 11) else t) for i, t in enumerate(texts)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {r["doc_id"]: r["n_removed"] for r in found} == {i: 60 * (i in (0, 11)) for i in range(12)}
