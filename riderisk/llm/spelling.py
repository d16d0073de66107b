"""Spelling variants: words of a corpus that are one letter apart, and the usual spelling of each.

The words form an acceptor, a minimised automaton. Composed with a transducer that makes one edit,
and with the acceptor again, it accepts exactly the pairs one edit apart. One edit leaves a word's
first or second half as it is, so words are dealt out by either half. Each half is an initial state
of its own from which pairs are listed, and no task needs the whole vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.llm.scan import mix, slices
from riderisk.session import materialize

LETTERS = "A-Za-zÀ-ÿ"
_RUN, _GAP = re.compile(f"[{LETTERS}]+"), re.compile(f"[^{LETTERS}]")
PIECE = 1 << 20
HELD_WORDS = 200_000
GROUPED_WORDS = 40_000


def letter_runs(text: str):
    """Lists of the letter runs of a text, one list for about a million characters; A-Z become a-z."""
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + PIECE)
        end = gap.start() if gap else len(text)
        yield _RUN.findall(text[start:end].encode().lower().decode())
        start = end


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts. A word is a run of Latin letters; A-Z count as a-z."""
    def run(batches):
        held: Counter = Counter()
        for part in slices(batches):
            for text in part.column("text").to_pylist():
                for runs in letter_runs(text or ""):
                    held.update(runs)
            if len(held) > HELD_WORDS:
                yield pa.RecordBatch.from_arrays([pa.array(held.keys()), pa.array(held.values(), pa.int64())], ["word", "n"])
                held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

    return documents.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _ranges(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges that begin at ``first``, and the range each belongs to."""
    owner = np.repeat(np.arange(len(first)), count)
    return np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[owner], owner


class Acceptor:
    """The minimal automaton of ascending, distinct strings, given as ``symbols`` and their ``sizes``.

    States that accept the same endings are one. ``before`` counts the endings that sort before an
    edge's, so that a path adds up to the number of its string.
    """

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray):
        starts = np.cumsum(sizes) - sizes
        word, node, level = np.arange(len(sizes)), np.zeros(len(sizes), np.int64), []
        depth = 0
        while len(word):
            going = sizes[word] > depth
            final = np.zeros(node[-1] + 1, bool)
            final[node[~going]] = True
            first = word[np.flatnonzero(np.diff(node, prepend=-1))]
            word, parent = word[going], node[going]
            symbol = symbols[starts[word] + depth]
            new = np.ones(len(word), bool)
            new[1:] = (parent[1:] != parent[:-1]) | (symbol[1:] != symbol[:-1])
            level.append((first, final, parent[new], symbol[new]))
            node = np.cumsum(new) - 1
            depth += 1
        # From the leaves up: a hash of the endings each node accepts, and their number.
        endings, counts = [], []
        below, below_n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for first, final, parent, symbol in reversed(level):
            seen, n = np.where(final, np.uint64(1), np.uint64(2)), final.astype(np.int64)
            np.add.at(seen, parent, mix(below ^ mix(symbol.astype(np.uint64), 1), 2))
            np.add.at(n, parent, below_n)
            below, below_n = mix(seen), n
            endings.append(below)
            counts.append(n)
        sizes_of = [len(e) for e in endings[::-1]]
        base = np.concatenate([[0], np.cumsum(sizes_of)])
        _, example, state = np.unique(np.concatenate(endings[::-1]), return_index=True, return_inverse=True)
        parent = np.concatenate([p + b for (_, _, p, _), b in zip(level, base)])
        symbol = np.concatenate([s for *_, s in level])
        child = np.arange(len(parent)) + 1
        # One node stands for each state; edges are in order of state and symbol.
        chosen = np.zeros(base[-1], bool)
        chosen[example] = True
        edges = np.flatnonzero(chosen[parent])
        edges = edges[np.argsort(state[parent[edges]], kind="stable")]
        self.source, self.symbol, self.to = state[parent[edges]], symbol[edges], state[child[edges]]
        self.final = np.concatenate([f for _, f, _, _ in level])[example]
        self.first = np.searchsorted(self.source, np.arange(len(example) + 1))
        n = np.concatenate(counts[::-1])[child[edges]]
        total = np.cumsum(n) - n
        self.before = total - np.append(total, 0)[self.first[self.source]] + self.final[self.source]
        self.span = int(symbols.max(initial=0)) + 1
        self.keys = self.source * self.span + self.symbol
        #: For each path from the start: its state, length and the first string that begins with it.
        self.paths = state, np.repeat(np.arange(len(level)), sizes_of), np.concatenate([f for f, *_ in level])

    def one_edit(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all pairs of strings one edit apart, the edit behind one of the ``allowed`` paths.

        The edit replaces a symbol by a later one or deletes one; behind it both strings go on alike.
        """
        state, _, start = (x[allowed] for x in self.paths)
        edge, path = _ranges(self.first[state], self.first[state + 1] - self.first[state])
        other, at = _ranges(edge + 1, self.first[state + 1][path] - edge - 1)
        p = np.concatenate([self.to[edge], self.to[edge[at]]])
        q = np.concatenate([state[path], self.to[other]])
        i = np.concatenate([start[path] + self.before[edge], start[path[at]] + self.before[edge[at]]])
        j = np.concatenate([start[path], start[path[at]] + self.before[other]])
        # Equal pairs of states accept equal pairs of endings, so each is followed once.
        pairs, pair = np.unique(p * len(self.final) + q, return_inverse=True)
        found = self._common(pairs // len(self.final), pairs % len(self.final))
        order = np.argsort(found[0], kind="stable")
        ends = np.searchsorted(found[0][order], np.arange(len(pairs) + 1))
        at, owner = _ranges(ends[pair], ends[pair + 1] - ends[pair])
        return i[owner] + found[1][order][at], j[owner] + found[2][order][at]

    def _common(self, p: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Endings that both states of a pair accept: the pair, and the ending's number from either state."""
        pair, i, j = np.arange(len(p)), np.zeros(len(p), np.int64), np.zeros(len(p), np.int64)
        found = []
        while len(pair):
            both = self.final[p] & self.final[q]
            found.append((pair[both], i[both], j[both]))
            edge, at = _ranges(self.first[p], self.first[p + 1] - self.first[p])
            wanted = q[at] * self.span + self.symbol[edge]
            twin = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            same = self.keys[twin] == wanted
            edge, at, twin = edge[same], at[same], twin[same]
            pair, i, j = pair[at], i[at] + self.before[edge], j[at] + self.before[twin]
            p, q = self.to[edge], self.to[twin]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (pair, i, j)


def _near(items: pa.Table) -> pa.RecordBatch:
    """Pairs of near words among rows of whole groups, in the order of ``side``, ``half`` and ``item``."""
    texts = items["item"].to_pylist()
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    sides, halves = np.asarray(items["side"]), items["half"].to_pylist()
    change = np.ones(len(texts), bool)
    change[1:] = (sides[1:] != sides[:-1]) | np.fromiter(map(str.__ne__, halves[1:], halves[:-1]), bool, len(texts) - 1)
    # The group is the first symbol: an initial state for each half.
    symbols = np.insert(letters, np.cumsum(sizes) - sizes, np.cumsum(change) - 1)
    half = np.fromiter(map(len, halves), np.int64, len(texts))
    acceptor = Acceptor(symbols, sizes + 1)
    _, depth, start = acceptor.paths
    a, b = acceptor.one_edit(depth > half[start])
    a, b = np.divmod(np.unique(np.minimum(a, b) * len(texts) + np.maximum(a, b)), len(texts))
    # Each pair counts once: in the group of its shorter word, and by its first half if they share it.
    fits = np.minimum(sizes[a], sizes[b]) // 2 == half[a]
    a, b = a[fits], b[fits]
    ends = np.cumsum(sizes)
    shared = sides[a] == 1
    for back in range(1, int(half.max(initial=0)) + 1):
        short = back > half[a]
        shared &= short | (letters[np.maximum(ends[a] - back, 0)] == letters[np.maximum(ends[b] - back, 0)])
    a, b = a[~shared], b[~shared]
    words, n = items["word"].combine_chunks(), items["n"].combine_chunks()
    both, other = pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))
    return pa.RecordBatch.from_arrays([words.take(both), words.take(other), n.take(other)], ["word", "near", "near_n"])


def near_words(words: DataFrame, held: int = GROUPED_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words that differ by one inserted, deleted or replaced letter.

    ``words`` holds distinct words of two letters or more with their counts ``n``. A task takes whole
    groups of words with equal halves, about ``held`` words at a time.
    """
    def run(batches):
        rest, size = [], 0
        for batch in batches:
            rest.append(batch)
            size += batch.num_rows
            if size > held:
                table = pa.Table.from_batches(rest)
                done = pc.or_(pc.not_equal(table["side"], table["side"][-1]), pc.not_equal(table["half"], table["half"][-1]))
                cut = pc.sum(done).as_py()
                if cut:
                    yield _near(table.slice(0, cut))
                rest, size = table.slice(cut).to_batches(), size - cut
        if size:
            yield _near(pa.Table.from_batches(rest))

    items = words.select("word", "n", F.posexplode(F.array("word", F.reverse("word"))).alias("side", "item"))
    size = F.length("item")
    items = (items.withColumn("_half", F.explode(F.array_distinct(F.array(F.shiftright(size, 1), F.shiftright(size - 1, 1)))))
             .select("side", F.substring("item", F.lit(1), F.col("_half")).alias("half"), "item", "word", "n"))
    return (items.repartition("side", "half").sortWithinPartitions("side", "half", "item")
            .mapInArrow(run, "word string, near string, near_n long"))


def spelling_variants(documents: DataFrame, min_length: int = 5, min_count: int = 3, factor: int = 2) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` for each word of the texts.

    Words have at least ``min_length`` letters (2 or more) and occur ``min_count`` times. ``n_near``
    counts the words one edit apart. ``form`` is the commonest of these, the first in code-point order
    among equals, if it occurs at least ``factor`` times as often; else null. ``root`` follows forms to
    the last one. Null and empty texts have no words; repeated rows count each time.
    """
    words = materialize(word_counts(documents).where((F.length("word") >= min_length) & (F.col("n") >= min_count)))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= factor * F.col("n")
    found = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")))
    # Forms grow more frequent by a factor, so chains are short; each pass doubles how far roots reach.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                     F.col("further").isNotNull().alias("moved")))
        if not roots.where("moved").head(1):
            break
        roots = roots.drop("moved")
    return found.join(roots.drop("moved"), "word", "left").withColumn("root", F.coalesce("root", "word"))
