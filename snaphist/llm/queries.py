"""Named corpus queries: each applies one operator to its whole table in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from snaphist.llm.decontamination import contaminated
from snaphist.llm.language_id import identify_languages
from snaphist.llm.line_dedup import remove_repeated_chunks
from snaphist.llm.packing import pack_documents
from snaphist.llm.quality import judge_quality
from snaphist.llm.repeated_text import remove_repeated_text
from snaphist.llm.similarity_join import near_duplicates
from snaphist.llm.tables import read_table
from snaphist.llm.token_files import read_token_files, token_index, write_token_files
from snaphist.llm.url_filter import JUNK_RULES, SITE_RULES, judge_urls
from snaphist.llm.vector_codes import compress_vectors
from snaphist.llm.warc import payload_index, read_archives, write_archives
from snaphist.session import work_dir


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the rules for its host and path."""
    return judge_urls(read_table(spark, folder, "pages"), SITE_RULES + JUNK_RULES)


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and report each page's payload."""
    path = work_dir(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), path)
    return payload_index(read_archives(spark, path))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep or drop every document by its own measures and those of its source."""
    return judge_quality(read_table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove runs of lines that an earlier document has as well."""
    return remove_repeated_chunks(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark items in documents, exact or nearly so."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingles are alike to at least 0.8."""
    return near_duplicates(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document."""
    return identify_languages(read_table(spark, folder, "documents"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all text that stands in an earlier document in runs of at least 100 bytes."""
    return remove_repeated_text(read_table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of every document to ORC files, read them back, and report each document's place."""
    path = work_dir(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path, end_id=2)
    return token_index(read_token_files(spark, path))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compress every embedding to four bytes, with codebooks fitted on all of them."""
    return compress_vectors(read_table(spark, folder, "embeddings"))
