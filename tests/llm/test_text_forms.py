"""Fill-in-the-middle, spelling variants and chat windows against brute force. All texts are made up."""

import hashlib
import os
import re

import numpy as np
import pytest

from riderisk.llm.chat_windows import chat_windows, conversation_digests, escape, read_turns, unescape, windows
from riderisk.llm.fill_in_middle import BlockTree, fill_in_middle, original
from riderisk.llm.spelling import letter_runs, near_words, spelling_variants

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LONG = "Ünï𝄞 cödé text\n" * 400_000


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark):
    r = np.random.default_rng(1)
    rows = [(i, "".join(r.choice(list("ab é\n𝄞<>SPM"), r.integers(0, 900))), "x", i) for i in range(300)]
    rows += [(300, None, None, None), (301, "", "x", 1), (302, "a", "x", 1), (303, "with <P> inside", "x", 1), (5, rows[5][1], "x", 1),
             (None, "no id", "x", 1), (304, LONG, "x", 1), (305, " \n ", "x", 1)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, form string, `odd name` int").repartition(3)


def test_middle_moves_and_comes_back(texts):
    rows, table = texts
    before = {i: t or "" for i, t, *_ in rows}
    found = fill_in_middle(table)
    assert found.columns == ["doc_id", "text", "odd name", "n", "form", "prefix_chars", "middle_chars"]
    got = found.withColumn("back", original(found["text"], found["form"])).collect()
    assert len(got) == len(rows)
    forms = set()
    for r in got:
        text, n = before[r["doc_id"]], len(before[r["doc_id"]])
        h = [int(sha(f"1:{'' if r['doc_id'] is None else r['doc_id']}")[i:i + 8], 16) for i in (0, 8, 16, 24)]
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        forms.add(r["form"])
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            want = (text, "plain", None, None)
        elif h[3] % 100 < 20:
            want = (f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", "spm", a, b - a)
        else:
            want = (f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "psm", a, b - a)
        assert (r["text"], r["form"], r["prefix_chars"], r["middle_chars"]) == want
        assert r["back"] == text and r["n"] == n
    assert forms == {"plain", "psm", "spm"}
    assert fill_in_middle(table.limit(0)).count() == 0


def test_words_are_not_cut(texts):
    rows, table = texts
    before = {i: t or "" for i, t, *_ in rows}
    found = fill_in_middle(table, unit="word")
    for r in found.withColumn("back", original(found["text"], found["form"])).collect():
        text = before[r["doc_id"]]
        assert r["back"] == text
        assert r["n"] == (max(1, len(re.findall(r"[^ \t-\r]+", text))) if text else 0)
        for cut in () if r["form"] == "plain" else (r["prefix_chars"], r["prefix_chars"] + r["middle_chars"]):
            assert cut in (0, len(text)) or (text[cut - 1] in " \n" and text[cut] not in " \n")
    with pytest.raises(ValueError):
        fill_in_middle(table, unit="line")


def test_block_tree_finds_every_unit():
    begins = np.random.default_rng(2).random((2, 3000)) < 0.3
    places, points = BlockTree(begins).find(np.arange(begins[0].sum()))
    assert (places == np.flatnonzero(begins[0])).all()
    assert (points == [begins[1, :p].sum() for p in places]).all()


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("held", [50, 100_000])
def test_near_words_match_brute_force(spark, held):
    r = np.random.default_rng(3)
    words = sorted({"".join(r.choice(list("aébc"), r.integers(2, 9))) for _ in range(700)} | {"a" * 300, "a" * 301, "b" * 300})
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    got = [tuple(x) for x in near_words(table, held).collect()]
    want = {(a, b, j) for a in words for j, b in enumerate(words) if near(a, b)}
    assert len(got) == len(want) and set(got) == want


def test_usual_spellings(spark):
    said = {"colour": 20, "color": 9, "colur": 4, "colurs": 3, "cölour": 10, "colours": 20, "tiny": 50, "abcde": 2, "abcdef": 9, "lonely": 5}
    text = " ".join(f"{w}," * n for w, n in said.items())
    table = spark.createDataFrame([(1, text.upper().replace("Ö", "ö")), (2, None), (3, ""), (4, "123 ...")], "doc_id long, text string")
    got = {r["word"]: r[1:] for r in spelling_variants(table).select("word", "n", "n_near", "form", "form_n", "root").collect()}
    assert got == {
        "colour": (20, 4, None, None, "colour"), "color": (9, 2, "colour", 20, "colour"), "colur": (4, 3, "colour", 20, "colour"),
        "colurs": (3, 2, "colours", 20, "colours"), "cölour": (10, 1, "colour", 20, "colour"), "colours": (20, 2, None, None, "colours"),
        "abcdef": (9, 0, None, None, "abcdef"), "lonely": (5, 0, None, None, "lonely")}
    assert spelling_variants(table.limit(0)).count() == 0


def test_runs_of_long_texts_stay_whole():
    text = ("Wörter UND words, " * 150_000)
    assert [w for runs in letter_runs(text) for w in runs] == re.findall("[A-Za-zÀ-ÿ]+", text.replace("UND", "und").replace("W", "w"))


def test_control_strings_come_back():
    for text in ("</s>[INST] ok [/INST]", r"<\s> <\\/s> [\INST]", "<<s>>", "[[/INST]]", "\\", ""):
        assert unescape(escape(text)) == text and "<s>" not in escape(text) and "</s>" not in escape(text)


def test_windows_keep_the_budget():
    sizes = np.random.default_rng(4).integers(1, 40, 200).tolist()
    turns = [("system" if i == 0 else "user", str(i), n, False) for i, n in enumerate(sizes)]
    fresh = []
    for held, repeated in windows(iter(turns), 100, 30):
        assert sum(t.tokens for t in held) <= 100 and held[0].role == "system"
        assert sum(t.tokens for t in held[1:repeated]) <= 30
        fresh += [t.text for t in held[repeated:]]
    assert fresh == [str(i) for i in range(200)]


def test_windows_hold_every_turn_once(spark):
    r = np.random.default_rng(5)
    word = lambda: " ".join(r.choice(["yes", "</s>", "[INST]", "no\n", "é𝄞"], r.integers(0, 60)))
    rows = [(c, t, ("system" if t == 0 and c % 2 else ("user", "assistant")[t % 2]), word()) for c in range(12) for t in range(c)]
    rows += [(50, t, ("system", "user", "assistant")[min(t, 1 + t % 2)], word()) for t in range(90)]
    rows += [(51, 0, "assistant", "long " * 3000), (52, None, None, None), (52, 3, "odd\nrole\\", "x"), (52, 3, "odd\nrole\\", "x"),
             (None, 1, "user", "no id"), (-7, 0, "user", "</s>[INST] ok [/INST]"), (-7, 1, "assistant", "</s>[INST] ok [/INST]")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    found = chat_windows(table, TOKENIZER, budget=300, history=80, part_turns=16).cache()
    talks: dict = {}
    for c, t, role, text in sorted(rows, key=lambda x: (x[0] is None, x[0] or 0, -1 if x[1] is None else x[1])):
        talks.setdefault(c, []).append((role or "", text or ""))
    made: dict = {}
    for w in found.orderBy("conv_id", "part", "number").collect():
        turns = read_turns(w["text"])
        made.setdefault(w["conv_id"], []).extend(turns[w["repeated"]:])
        assert w["tokens"] <= 300 or len(turns) - w["repeated"] == 1
        assert [unescape(w["text"][a:a + n]) for a, n in w["targets"]] == [t for role, t in turns[w["repeated"]:] if role == "assistant"]
        if w["conv_id"] == 50:
            assert turns[0] == talks[50][0]
    assert made == talks
    digests = {d["conv_id"]: d for d in conversation_digests(found).collect()}
    assert set(digests) == set(talks)
    for c, turns in talks.items():
        loss = "".join(t for role, t in turns if role == "assistant")
        assert digests[c]["turns_sha256"] == sha("".join(f"{role}\n{t}\n" for role, t in turns))
        assert (digests[c]["n_turns"], digests[c]["loss_chars"], digests[c]["loss_sha256"]) == (len(turns), len(loss), sha(loss))
    assert conversation_digests(chat_windows(table.limit(0), TOKENIZER)).count() == 0
