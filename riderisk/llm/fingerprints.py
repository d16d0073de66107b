"""Order-independent document fingerprints that can be updated paragraph by paragraph.

A fingerprint is a sum of wide vectors, one hashed from each paragraph. Sums do not depend on
order, and adding or subtracting a paragraph's vector inserts or deletes it. Some lanes are wide
and tell texts apart; the others count hash bits, so the angle between two fingerprints
estimates how many paragraphs the texts share. All of it is DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WIDE, BITS = 4, 32
MODULUS = 1 << 32
PARAGRAPH = "\\n|(?<=[.!?]) "


def paragraphs(text: Column) -> Column:
    """Lines of a text, cut further after a sentence's end."""
    return F.split(F.coalesce(text, F.lit("")), PARAGRAPH)


def _lanes(hashes: Column) -> Column:
    def total(lane) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda s, h: F.pmod(s + lane(h), F.lit(MODULUS)))

    wide = [total(lambda h, i=i: F.xxhash64(h, F.lit(i)).bitwiseAND(F.lit(MODULUS - 1))) for i in range(WIDE)]
    counts = F.transform(F.sequence(F.lit(0), F.lit(2 * BITS - 1)), lambda j: total(
        lambda h: F.call_function("shiftrightunsigned", h, j).bitwiseAND(F.lit(1).cast("long"))))
    return F.concat(F.array(F.size(hashes).cast("long"), *wide), counts)


def fingerprint(text: Column) -> Column:
    """Paragraph count, wide lanes and bit lanes of a text, each a number modulo 2^32."""
    hashed = F.transform(paragraphs(text), lambda p: F.xxhash64(p))
    return F.transform(F.array(hashed), _lanes)[0]


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """The fingerprint of ``a`` with the paragraphs of ``b`` inserted, or deleted with ``sign`` -1."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x + F.lit(sign) * y, F.lit(MODULUS)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common paragraphs, 0 to 1; exactly 1 for equal fingerprints."""
    def signed(v: Column) -> Column:
        return F.transform(F.slice(v, 2 + WIDE, 2 * BITS), lambda x: (2 * x - v[0]).cast("double"))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)

    def angle(pair: Column) -> Column:
        size = F.sqrt(dot(pair[0], pair[0]) * dot(pair[1], pair[1]))
        return F.when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(pair[0], pair[1]) / size))).otherwise(0.0)

    return F.when(a == b, 1.0).otherwise(F.transform(F.array(F.array(signed(a), signed(b))), angle)[0])


def as_text(lanes: Column) -> Column:
    """A fingerprint as hexadecimal numbers."""
    return F.array_join(F.transform(lanes, lambda x: F.hex(x)), ".")


def with_next_document(documents: DataFrame, columns: list[str], rows_per_block: int = 1000) -> DataFrame:
    """``documents`` with ``next_`` copies of ``columns`` from the next row by descending ``doc_id``.

    The last row is followed by the first. Rows are cut into blocks of ids, so no task sorts them
    all; only each block's first row is also looked up by the block before it. Equal ids follow one
    another in the order of their texts. Null ids come last.
    """
    rows = documents.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 62))))
    low, high, n = rows.where("doc_id is not null").agg(F.min("_id"), F.max("_id"), F.count("*")).first()
    width = max(1, (high - low + 1) * rows_per_block // n) if n else 1
    rows = rows.withColumn("_block", F.greatest(F.lit(-1), F.floor((F.col("_id") - F.lit(low or 0)) / F.lit(width))).cast("long"))
    firsts = rows.groupBy("_block").agg(F.max("_id").alias("_id"))
    before = Window.orderBy(F.desc("_block"))
    ends = firsts.select("_id", F.coalesce(F.lag("_block").over(before), F.min("_block").over(Window.partitionBy())).alias("_to"))
    heads = (rows.select("_id", "text", *[F.col(c).alias(f"_head_{c}") for c in columns]).join(F.broadcast(ends), "_id")
             .withColumn("_n", F.row_number().over(Window.partitionBy("_to").orderBy("text"))).where("_n = 1")
             .select(F.col("_to").alias("_block"), *[f"_head_{c}" for c in columns]))
    order = Window.partitionBy("_block").orderBy(F.desc("_id"), "text")
    last = F.lead(F.lit(1)).over(order).isNull()
    led = rows.withColumns({"_last": last} | {f"_next_{c}": F.lead(c).over(order) for c in columns})
    chosen = {f"next_{c}": F.when(F.col("_last"), F.col(f"_head_{c}")).otherwise(F.col(f"_next_{c}")) for c in columns}
    return led.join(heads, "_block", "left").select(*documents.columns, *[v.alias(k) for k, v in chosen.items()])


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited text that ends like the next document begins.

    The last half of the code points gives way to as many from the start of the next text by
    descending ``doc_id``. A null text is empty. Equal texts have equal fingerprints, repeated rows
    included. ``near_edited`` and ``near_next`` compare with the edited and the next text.
    """
    text = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next_document(text.withColumn("lanes", fingerprint(F.col("text"))), ["text", "lanes"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = rows.withColumn("edited", edited).withColumn("edited_lanes", fingerprint(F.col("edited")))
    return rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       as_text(F.col("lanes")).alias("fingerprint"), as_text(F.col("edited_lanes")).alias("edited_fingerprint"),
                       likeness(F.col("lanes"), F.col("edited_lanes")).alias("near_edited"),
                       likeness(F.col("lanes"), F.col("next_lanes")).alias("near_next"))
