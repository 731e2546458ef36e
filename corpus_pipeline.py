"""From raw documents to packed training sequences, one stored stage after another.

Every stage but the last returns the columns of its documents. Decisions are made per
``doc_id``: rows that share one go or stay together, rows without one stay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaphist.llm.decontamination import contaminated
from snaphist.llm.language_id import identify_languages
from snaphist.llm.line_dedup import remove_repeated_chunks
from snaphist.llm.packing import pack_documents
from snaphist.llm.similarity_join import near_duplicates
from snaphist.llm.tables import read_table, stored


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id is not in ``dropped``, which is stored first, so that Spark knows its size."""
    return docs.join(stored(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are in none of the corpus's languages."""
    return without(docs, identify_languages(docs).where("rejected"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of several lines that an earlier document has, and drop documents of which no word is left."""
    cut = remove_repeated_chunks(docs)
    changed = F.col("n_chunks_removed") > 0
    cut = cut.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cut.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every class of near duplicates."""
    return without(docs, near_duplicates(docs).where("class_id <> doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without(docs, contaminated(docs, read_table(spark, folder, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written and read again before the next starts."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
