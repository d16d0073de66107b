"""Quality rules: text statistics and a log-likelihood ratio against trusted text.

Everything here is a DataFrame expression, so the rules run inside the JVM without a shuffle
of texts. The ratio compares two multinomials over hashed word n-grams, one counted on trusted
documents and one on the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "[ \\t-\\r]"
WORD = "[^ \\t-\\r]"
SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 8
BUCKETS = 1 << 14
#: Places that count the samples of texts, to find texts with many copies.
SAMPLE_BUCKETS = 1 << 16


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Words of a text: runs of characters other than the six ASCII white-space characters."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def pairs(items: Column, gap: int) -> Column:
    """Hash each item with the one ``gap`` places on."""
    def zipped(x: Column) -> Column:
        n = F.greatest(F.size(x) - gap, F.lit(0))
        return F.zip_with(F.slice(x, F.lit(1), n), F.slice(x, F.lit(gap + 1), n), lambda a, b: F.xxhash64(a, b))

    return bind(items, zipped)


def _all_differ(items: Column) -> Column:
    return F.size(F.array_distinct(items)) == F.size(items)


def repeated_words(hashes: Column) -> Column:
    """Words covered by eight-word windows that occur at least twice in the text.

    Most texts repeat no four words in a row, and then need no further look.
    """
    return bind(pairs(pairs(hashes, 1), 2), lambda four: F.when(_all_differ(four), 0).otherwise(
        bind(pairs(four, 4), _covered)))


def _covered(windows: Column) -> Column:
    def count(runs: Column) -> Column:
        again = F.filter(runs, lambda x, i: (
            (F.get(runs, i - 1)["h"] == x["h"]) | (F.get(runs, i + 1)["h"] == x["h"])))
        def total(at: Column) -> Column:
            gaps = F.zip_with(F.slice(at, F.lit(2), F.size(at) - 1), F.slice(at, F.lit(1), F.size(at) - 1),
                              lambda b, a: F.least(b - a, F.lit(REPEAT_WINDOW)))
            return F.aggregate(gaps, F.lit(REPEAT_WINDOW), lambda s, x: s + x)
        return bind(F.array_sort(F.transform(again, lambda x: x["i"])), total)

    runs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(_all_differ(windows), 0).otherwise(bind(runs, count))


def text_statistics(text: Column) -> Column:
    """Struct of counts over one text: words, their code points, symbols, repeated lines and words.

    A null text counts as empty. ``n_dup_lines`` counts lines that hold a word and equal an
    earlier line; ``n_repeat_words`` counts words inside eight-word windows found at least twice.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(WORD)))

    def counts(hashes: Column) -> Column:
        return F.struct(
            F.size(hashes).cast("long").alias("n_words"),
            (F.length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(hashes).cast("long").alias("n_repeat_words"),
            hashes.alias("hashes"))

    return bind(F.transform(words(text), lambda w: F.xxhash64(w)), counts)


def ngrams(hashes: Column, order: int) -> Column:
    """Hashes of all runs of ``order`` words."""
    for gap in range(1, order):
        hashes = pairs(hashes, gap)
    return hashes


def samples(hashes: Column) -> Column:
    """Four places for a text, the smallest hashes of its runs of four words; near copies share most of them."""
    least = F.slice(F.sort_array(ngrams(hashes, 4)), 1, 4)
    return F.transform(least, lambda h: F.pmod(F.xxhash64(h), F.lit(SAMPLE_BUCKETS)).cast("int"))


def copy_weights(documents: DataFrame) -> list[float]:
    """Weight of each sample place: 1, or less where far more texts meet than chance explains.

    A place may hold one text and twice the median of the places in use without loss; the texts of a
    fuller one share that weight. So a group of copies counts like a few texts, whatever
    its size, and the table of places has a fixed size.
    """
    hashes = F.transform(words(F.col("text")), lambda w: F.xxhash64(w))
    counts = dict(documents.select(F.explode(samples(hashes)).alias("place")).groupBy("place").count().collect())
    usual = 1 + 2 * sorted(counts.values())[len(counts) // 2] if counts else 1
    return [round(min(1.0, usual / counts.get(i, 1)), 6) for i in range(SAMPLE_BUCKETS)]


def _table(values: list[float]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<double>")


def fit_ratio(documents: DataFrame, trusted: DataFrame, order: int = 1, buckets: int = BUCKETS,
              max_trusted: int = 50_000) -> list[float]:
    """Log-likelihood ratio of each n-gram bucket, trusted text over the whole corpus.

    ``trusted`` names documents by ``doc_id``; at most ``max_trusted`` of them are used, taken in
    hash order, which bounds what is broadcast. The corpus counts cover every document, but a text
    with very many copies counts like a few (``copy_weights``), so that copies can't make it look
    unlike trusted text. Counts are smoothed by one; without trusted text every ratio is 0.
    """
    known = (trusted.where(F.col("doc_id").isNotNull()).select("doc_id").distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted).withColumn("trusted", F.lit(1)))
    weights = _table(copy_weights(documents))

    def weighed(hashes: Column) -> Column:
        # The second most common sample decides: one that comes from a shared passage changes nothing.
        shares = F.sort_array(F.transform(samples(hashes), lambda i: F.get(weights, i)))
        return F.struct(F.coalesce(F.get(shares, F.lit(1)), F.lit(1.0)).alias("weight"), ngrams(hashes, order).alias("grams"))

    hashes = F.transform(words(F.col("text")), lambda w: F.xxhash64(w))
    counts = (documents.select("doc_id", "text").join(F.broadcast(known), "doc_id", "left")
              .select("trusted", bind(hashes, weighed).alias("found"))
              .select("trusted", "found.weight", F.explode("found.grams").alias("gram"))
              .groupBy(F.pmod("gram", F.lit(buckets)).cast("int").alias("bucket"))
              .agg(F.sum("weight").alias("corpus"),
                   F.sum(F.when(F.col("trusted") == 1, F.col("weight"))).alias("target")).na.fill(0.0).collect())
    corpus, target = sum(r["corpus"] for r in counts), sum(r["target"] for r in counts)
    ratio = [0.0] * buckets
    if target:
        for r in counts:
            ratio[r["bucket"]] = round(math.log((r["target"] + 1) / (target + buckets))
                                       - math.log((r["corpus"] + 1) / (corpus + buckets)), 3)
    return ratio


def quality_rules(documents: DataFrame, trusted: DataFrame, order: int = 1, threshold: float = -0.25) -> DataFrame:
    """Every document with its text statistics, ``llr`` and the verdict ``kept``.

    ``base_failed`` is true under 20 words, or if more than 30 % of the words lie in repeated
    eight-word windows. A document is kept if it passes and its mean ratio per n-gram is at least
    ``threshold``. Null and empty texts have no words and fail. Other columns pass through;
    columns named like a result are replaced. Repeated rows are judged alike.
    """
    ratio = _table(fit_ratio(documents, trusted, order))

    def mean(grams: Column) -> Column:
        total = F.aggregate(grams, F.lit(0.0), lambda t, h: t + F.get(ratio, F.pmod(h, F.lit(BUCKETS)).cast("int")))
        return total / F.greatest(F.size(grams), F.lit(1))

    def judge(s: Column) -> Column:
        failed = (s["n_words"] < 20) | (100 * s["n_repeat_words"] > 30 * s["n_words"])
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return F.struct(*(s[n].alias(n) for n in names), failed.alias("base_failed"),
                        bind(ngrams(s["hashes"], order), mean).alias("llr"))

    found = documents.withColumn("_rules", bind(text_statistics(F.col("text")), judge))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "llr")
    return (found.withColumns({n: F.col("_rules")[n] for n in names})
            .withColumn("kept", ~F.col("base_failed") & (F.col("llr") >= threshold)).drop("_rules"))
