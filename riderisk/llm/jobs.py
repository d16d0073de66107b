"""Jobs of this package: functions of a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.llm.co_training import score_quality
from riderisk.llm.fill_in_middle import fill_in_middle, original
from riderisk.llm.fingerprints import compare_with_edits
from riderisk.llm.mixing import mixing_rates
from riderisk.llm.near_duplicates import near_duplicates
from riderisk.llm.packing import pack_documents
from riderisk.llm.quality_rules import quality_rules, words
from riderisk.llm.repeated_passages import remove_repeats
from riderisk.llm.suffix_arrays import cut_repeated_bytes
from riderisk.llm.toxicity import score_toxicity
from riderisk.llm.url_rules import url_verdicts

#: Host, path and action of the rules for pages.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the quality verdict of each document, trusting those labelled good."""
    found = quality_rules(table(spark, folder, "documents"), table(spark, folder, "labels").where("quality = 1"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "llr")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document: three-word shingles, similarity 0.85."""
    return near_duplicates(table(spark, folder, "documents"), width=3, percent=85)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document as part of repeated passages of 35 words, and a digest of the rest."""
    kept = F.array_join(words(F.col("text")), " ")
    return remove_repeats(table(spark, folder, "documents"), window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that rare languages gain weight."""
    documents = table(spark, folder, "documents")
    return mixing_rates(documents, documents.withColumnRenamed("lang", "domain")).drop("key")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens; ``TOKENIZER_DIR`` names the vocabulary folder."""
    return pack_documents(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def scored_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learned without every fourth document by id checksum."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = table(spark, folder, "labels").where(~held_out)
    return score_toxicity(table(spark, folder, "documents"), labels).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block each page, by the longest rule that fits its url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_verdicts(table(spark, folder, "pages"), rules)


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited text, and how alike they are."""
    return compare_with_edits(table(spark, folder, "documents"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from each document as part of repeated 400-byte strings, and a digest of the rest."""
    return cut_repeated_bytes(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document from two classifiers that taught each other."""
    return score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document was cut for fill-in-the-middle training, and digests of the new and the rebuilt text."""
    found = fill_in_middle(table(spark, folder, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                        F.sha2(original(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
