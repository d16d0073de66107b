"""Text operators against brute force on small tables that hold odd rows. All texts are made up."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from riderisk.llm.components import connected_components
from riderisk.llm.fingerprints import combine, compare_with_edits, fingerprint
from riderisk.llm.mixing import mix_documents, mixing_rates
from riderisk.llm.near_duplicates import drop_near_duplicates, near_duplicates
from riderisk.llm.packing import cutting_patterns, pack_documents
from riderisk.llm.quality_rules import quality_rules
from riderisk.llm.co_training import FACTS, WORDS, Rows, pack, score_quality, surest
from riderisk.llm.repeated_passages import remove_repeats
from riderisk.llm.suffix_arrays import common_prefixes, covering, cut_repeated_bytes, suffix_array
from riderisk.llm.toxicity import near_copies, score_toxicity, train
from riderisk.llm.url_rules import url_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    r = np.random.default_rng(seed)
    return " ".join("".join(r.choice(list("abdegilmnorstu"), r.integers(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    shared = prose(1, 60)
    texts = [prose(2, 90), prose(2, 90), prose(2, 89) + " changed", prose(3, 40) + "\n" + shared, shared + " " + prose(4, 50),
             None, "", " \n\t", "one", "a b a b " * 60, prose(5, 3000), "é ü\u2003x " * 30, prose(6, 34)]
    return [(i, t, ("en", "de", None)[i % 3], "s", 0) for i, t in enumerate(texts)] + [(3, prose(3, 40) + "\n" + shared, "en", "s", 0)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def covered(items: list[list], window: int) -> list[list[bool]]:
    """Brute force: which items lie in a window that starts anywhere else too."""
    seen: dict = {}
    for x in items:
        for i in range(len(x) - window + 1):
            seen[tuple(x[i:i + window])] = seen.get(tuple(x[i:i + window]), 0) + 1
    out = []
    for x in items:
        gone = [False] * len(x)
        for i in range(len(x) - window + 1):
            if seen[tuple(x[i:i + window])] > 1:
                gone[i:i + window] = [True] * window
        out.append(gone)
    return out


def test_quality_rules_count_like_plain_code(spark, documents, empty):
    trusted = spark.createDataFrame([(0,), (4,)], "doc_id long")
    for r in quality_rules(documents, trusted).collect():
        w = WORD.findall(r["text"] or "")
        assert (r["n_words"], r["n_repeat_words"]) == (len(w), sum(covered([w], 8)[0]))
        assert r["base_failed"] == (len(w) < 20 or 100 * r["n_repeat_words"] > 30 * len(w))
    assert quality_rules(empty, trusted).count() == 0


def test_repeated_passages_match_brute_force(documents, empty, rows):
    words = [WORD.findall(t or "") for _, t, *_ in rows]
    want = sorted((i, len(w), [x for x, g in zip(w, gone) if not g]) for (i, *_), w, gone in zip(rows, words, covered(words, 35)))
    got = remove_repeats(documents, 35).collect()
    assert sorted((r["doc_id"], r["n_words"], WORD.findall(r["text"])) for r in got) == want
    assert remove_repeats(empty, 35).count() == 0


def test_repeated_bytes_match_brute_force(documents, empty, rows):
    data = [list((t or "").encode()) for _, t, *_ in rows]
    want = sorted((i, len(b), bytes(x for x, g in zip(b, gone) if not g)) for (i, *_), b, gone in zip(rows, data, covered(data, 100)))
    got = cut_repeated_bytes(documents, 100).collect()
    assert sorted((r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in got) == want
    assert cut_repeated_bytes(empty, 100).count() == 0


def test_suffix_array_sorts_suffixes():
    r = np.random.default_rng(5)
    for size in range(60):
        text = bytes(r.integers(0, 3, size).astype(np.uint8))
        assert list(suffix_array(np.frombuffer(text, np.uint8))) == sorted(range(size), key=lambda i: text[i:])


def test_common_prefixes_end_at_the_stop_symbol():
    text = np.frombuffer(b"abcab|" * 6 + b"xabca|", np.uint8)
    order = suffix_array(text)
    previous, lengths = common_prefixes(text, order, stop=ord("|"))
    for at, (other, n) in enumerate(zip(previous, lengths)):
        expected = 0
        while (other >= 0 and max(at, other) + expected < len(text) and text[at + expected] != ord("|")
               and text[at + expected] == text[other + expected]):
            expected += 1
        assert n == expected


def test_few_windows_cover_what_all_cover():
    for starts in ([], [3], [0, 1, 2, 9], [*range(5, 40), 44, *range(60, 65)]):
        few = covering(np.array(starts, np.int64), 5)
        assert {b for s in starts for b in range(s, s + 5)} == {b for s in few for b in range(s, s + 5)}
        assert len(few) <= len(starts)


def linked(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """Brute force: size of each text's set of three-word shingles and the smallest id that links reach."""
    def shingles(text):
        w = WORD.findall((text or "").lower())
        return {tuple(w[i:i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set())

    sets = {i: shingles(t) for i, t, *_ in rows}
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0]
    before = None
    while label != before:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates_match_brute_force(documents, empty, rows):
    got = near_duplicates(documents, 3, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == linked(rows)
    assert near_duplicates(empty).count() == 0
    assert {r["doc_id"] for r in drop_near_duplicates(documents).collect()} == set(range(13)) - {1, 2}


def test_large_groups_lose_no_link(spark, monkeypatch):
    """Near copies, chains that leave the typical copy, and lookalikes below the limit, in blocks of few texts."""
    monkeypatch.setattr("riderisk.llm.near_duplicates.BLOCK", 1000)
    base = prose(30, 150).split()
    texts = []
    for i in range(40):
        changed = list(base)
        changed[7 * (i % 20)] = f"new{i}"
        texts.append(" ".join(changed))
    for i in range(30):
        texts.append(" ".join([*prose(31, 4 * i).split(), *base[4 * i:]]))
    for i in range(10):
        texts.append(" ".join(base[:100] + prose(40 + i, 50).split()))
    rows = [(i * 7 % 80, t) for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), 3, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == linked(rows)


def test_one_row_of_repeated_and_null_ids_stays(spark):
    text, other = prose(20, 80), prose(21, 80)
    table = spark.createDataFrame([(1, text), (1, text), (None, other), (None, other), (2, prose(22, 80)), (3, prose(23, 80)),
                                   (3, prose(22, 80)), (None, text + " more")], "doc_id long, text string").repartition(3)
    got = [(r["doc_id"], r["text"]) for r in drop_near_duplicates(table).collect()]
    assert sorted(got, key=str) == sorted([(1, text), (None, other), (2, prose(22, 80)), (3, prose(23, 80))], key=str)


def test_corpus_keeps_the_text_of_repeated_rows(spark, tmp_path):
    texts = {i: prose(100 + i, 80) for i in range(6)}
    rows = [(i, t, "en", "s", len(t)) for i, t in texts.items()]
    nameless = (None, prose(200, 80), "en", "s", 0)
    spark.createDataFrame([*rows, rows[0], rows[0], nameless, nameless], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 0) for i in texts], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    tokens: dict = {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        tokens[r["doc_id"]] = tokens.get(r["doc_id"], 0) + r["length"]
    assert set(tokens) == {*texts, None}
    assert min(tokens.values()) > 80


def test_one_of_thousands_of_copies_of_a_good_text_stays(spark, tmp_path):
    r = np.random.default_rng(5)
    vocabulary = prose(50, 400).split()
    texts = [" ".join(r.choice(vocabulary, 120)) for _ in range(301)]
    copies = [texts[300]] * 2000 + [f"{texts[300]} {a} {b}" for a in vocabulary[:50] for b in vocabulary[:40]]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts[:300] + copies)]
    spark.createDataFrame([(i, 1) for i in range(200)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(rows, SCHEMA)
    good = corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path))
    kept = {r["doc_id"] for r in corpus_pipeline.keep_one_of_near_copies(spark, good, str(tmp_path)).collect()}
    assert kept == set(range(301))


def test_components_follow_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 85), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {80: 80, 85: 80, 90: 80}


def test_packing_places_every_token_once(documents, empty, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = Tokenizer.from_file(path).encode
    got = pack_documents(documents, path, 256).collect()
    want = []
    for i, t, *_ in rows:
        ids = np.array(encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        want += [(i, a, zlib.crc32(ids[a:a + 256].tobytes())) for a in range(0, len(ids), 256)]
    assert sorted((r["doc_id"], r["start"], r["ids_crc32"]) for r in got) == sorted(want)
    ends: dict = {}
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 256
    assert pack_documents(empty, path).count() == 0


def test_cutting_patterns_place_all_pieces_tightly():
    demand = np.random.default_rng(1).integers(0, 500, 64)
    chosen = cutting_patterns(demand, 64)
    assert (sum(n * p for n, p in chosen) == demand).all()
    assert all((p * np.arange(1, 65)).sum() <= 64 for _, p in chosen)
    assert sum(n for n, _ in chosen) <= 1.05 * (demand * np.arange(1, 65)).sum() / 64 + 1


def test_mixing_meets_targets(documents, empty):
    labelled = documents.withColumnRenamed("lang", "domain")
    rates = mixing_rates(documents, labelled, {"de": 0.5, "en": 0.5}).collect()
    total = sum(np.array(r["shares"]) * r["tokens"] * r["rate"] for r in rates)
    assert abs(total[0] / total.sum() - 0.5) < 0.01 and min(r["rate"] for r in rates) >= 0
    assert mix_documents(documents, labelled).select("doc_id").distinct().count() == 13
    assert mix_documents(empty, labelled).count() == 0


def test_fingerprints_add_up_and_describe_the_edit(spark, documents, empty):
    pair = spark.createDataFrame([("x\ny", "z", "z\ny\nx")], "a string, b string, c string")
    assert pair.select(combine(fingerprint("a"), fingerprint("b")) == fingerprint("c")).first()[0]
    unique = documents.dropDuplicates(["doc_id"])
    texts = {r["doc_id"]: r["text"] or "" for r in unique.collect()}
    for r in compare_with_edits(unique).collect():
        own, behind = texts[r["doc_id"]], texts[(r["doc_id"] - 1) % 13]
        half = len(own) // 2
        assert r["edited_sha256"] == hashlib.sha256((own[:len(own) - half] + behind[:half]).encode()).hexdigest()
    assert compare_with_edits(empty).count() == 0


def test_longest_rule_decides(spark):
    urls = ["http://A.net/en/x?q", "https://m.example.net/en/1", "x://example.net", "http://b.org/fr/", None, "no url", "http://annet/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow")], "host string, path string, action string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_verdicts(pages, rules).collect()}
    assert got == {0: ("net/", "block"), 1: ("example.net/en/", "allow")} | {i: (None, "allow") for i in range(2, 7)}
    assert url_verdicts(pages.limit(0), rules).count() == 0


def test_classifiers_hold_on_unseen_rows(spark, empty):
    bad = ["nastyword", "vileword", "foulword"]
    docs = [(i, prose(i, 60) + (f" {bad[i % 3]} {bad[(i + 1) % 3]} " if i % 4 == 0 else " ") + prose(i + 999, 60), "en", f"s{i % 2}", 0)
            for i in range(400)]
    table = spark.createDataFrame([*docs, (400, None, None, None, None), (401, "", "en", "s", 0)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0), int(i % 4 != 0)) for i in range(300)], "doc_id long, toxic int, quality int")
    for found, column, positive in ((score_toxicity(table, labels), "score", 0), (score_quality(table, labels), "content_score", None)):
        scores = {r["doc_id"]: r[column] for r in found.collect()}
        assert len(scores) == 402
        toxic, clean = ([scores[i] for i in range(300, 400) if (i % 4 == 0) == t] for t in (True, False))
        wins = np.mean([(a > b) == (positive == 0) for a in toxic for b in clean])
        assert wins > 0.9
    assert score_toxicity(empty, labels).count() == score_quality(empty, labels).count() == 0


def test_all_unlabelled_rows_can_be_taught(spark):
    table = spark.createDataFrame([(i, prose(i, 5 + i % 40), "en", "s", 0) for i in range(4000)], SCHEMA).repartition(3)
    rows = pack(table.drop("n_chars")).cache()
    r = np.random.default_rng(3)
    lessons: list = []
    for taught in (400, 800):
        weights = [r.normal(size=WORDS), r.normal(size=FACTS)]
        lessons = [*lessons, (weights, surest(rows, weights, lessons, 0.1))]
        parts = [part.teach(lessons) for part in Rows.read(rows.toArrow().to_batches())]
        assert sum(len(p.sizes) for p in parts) == 4000
        for view in (0, 1):
            assert taught <= sum((p.labels[view] >= 0).sum() for p in parts) <= 1.1 * taught


def test_texts_with_the_same_first_words_all_count():
    texts = [f"a aa aaa {prose(i, 60)}" + " nastyword" * (i % 2) for i in range(80)]
    assert b"nastyword" in train(texts, [i % 2 for i in range(80)])[0]
    assert list(near_copies([texts[0], texts[1], texts[0] + " more", "", ""])) == [False, False, True, False, False]
