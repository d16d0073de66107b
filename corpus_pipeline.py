"""A training corpus from raw documents: filter, remove copies, mix, and pack into sequences.

``run(spark, folder)`` applies the stages to the table ``documents``. Each stage is written to the
shared checkpoint folder and read again, so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.llm.jobs import table
from riderisk.llm.mixing import mix_documents
from riderisk.llm.near_duplicates import drop_near_duplicates
from riderisk.llm.packing import pack_documents
from riderisk.llm.quality_rules import quality_rules
from riderisk.llm.repeated_passages import remove_repeats
from riderisk.session import scratch_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, with text labelled good as the trusted side."""
    found = quality_rules(docs, table(spark, folder, "labels").where("quality = 1"))
    return found.where("kept").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 words or more that repeat; ``n_chars`` follows the text."""
    rest = remove_repeats(docs).select("key", "text")
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    known = docs.select(F.xxhash64("doc_id", "text").alias("key"), *others)
    return (known.join(rest.dropDuplicates(["key"]), "key").withColumn("n_chars", F.length("text").cast("long"))
            .select(docs.columns))


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, those in rarer languages repeated until the languages near their targets."""
    return mix_documents(docs, docs.withColumnRenamed("lang", "domain"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed corpus of the folder's documents."""
    docs = table(spark, sf_dir, "documents").select(*COLUMNS)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
