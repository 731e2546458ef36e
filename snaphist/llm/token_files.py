"""Token ids of a corpus in ORC files, in the order of the document ids.

Each file holds a contiguous range of ids. ORC stores the token ids with integer
run-length encoding in stripes that separate tasks can read, keeps the smallest and
largest document id of every stripe and row group, and a Bloom filter of them, so that
a search for a few documents skips almost everything else.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snaphist.llm.tables import stored

#: Characters of remembered words after which a task forgets them all.
CACHED_CHARS = 8_000_000
#: Bytes of token ids after which a task hands on what it has.
BATCH_BYTES = 16_000_000


class ByteLevelEncoder(dict):
    """Token ids by words, for byte-level tokenizers that join a space to the word behind it.

    A word after a single space or line break gets the same ids in every text, so each
    worker encodes it once, together with the other new words of a text. Texts with white
    space in a row are encoded as a whole, since there the tokenizer's borders depend on
    what follows. Keys are words, with the line break if one comes before them.
    """

    spaces_in_a_row = re.compile(r"\s\s|\s\Z")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins[[i for token, i in vocabulary.items() if token[0] in "ĠĊ"]] = True
        self.marks = {mark: self.whole(mark).tobytes() for mark in ".,"}
        self.chars = 0

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(self, words: list[str]) -> None:
        text = "".join([word if word[0] == "\n" else " " + word for word in words])
        ids = self.whole(text)
        starts = (np.flatnonzero(self.begins[ids]) * 4).tolist()
        data = ids.tobytes()
        self.update(zip(words, [data[i:j] for i, j in zip(starts, [*starts[1:], len(data)])]))
        self.chars += len(text)

    def encode(self, text: str) -> bytes:
        """The ids as unsigned little-endian 32-bit numbers."""
        if self.spaces_in_a_row.search(text):
            return self.whole(text).tobytes()
        if self.chars > CACHED_CHARS:
            self.clear()
            self.chars = 0
        first, *words = text.replace("\n", " \n").split(" ")
        if new := [word for word in set(words) if word not in self]:
            # A mark behind letters is a token of its own.
            marked = [word for word in new if word[-1] in self.marks and word[:-1].strip("\n").isalpha() and max(word) < "ɐ"]
            if other := [word for word in {*new}.difference(marked).union([word[:-1] for word in marked]) if word not in self]:
                self.learn(other)
            self.update([(word, self[word[:-1]] + self.marks[word[-1]]) for word in marked])
        return self.whole(first).tobytes() + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def encoder_of(path: str) -> ByteLevelEncoder:
    """One encoder for all tasks of a worker, with the words that it knows."""
    return ByteLevelEncoder(path)


def write_token_files(
    docs: DataFrame, tokenizer: str, path: str, end_id: int, stripe_bytes: int = 64 << 20, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text, add ``end_id`` and write ORC files ordered by document id.

    Columns: ``doc_id``, ``start`` (ids before it in its file) and ``ids``. A null text is
    empty. Rows with equal ids are kept, next to each other; those without one come first.
    An empty table gives files without rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        end, at = struct.pack("<I", end_id), 0
        for b in batches:
            first, done, size = 0, [], 0
            for i, body in enumerate(b["text"], 1):
                done.append(encoder.encode(body.as_py() or "") + end)
                size += len(done[-1])
                if i == len(b) or size > BATCH_BYTES:
                    lengths = np.array([len(d) // 4 for d in done])
                    ends = np.concatenate([[0], np.cumsum(lengths)])
                    ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(done), "<i4")))
                    yield pa.RecordBatch.from_arrays([b["doc_id"].slice(first, len(done)), pa.array(at + ends[:-1]), ids], names=["doc_id", "start", "ids"])
                    first, done, size, at = i, [], 0, at + int(ends[-1])

    source = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    # Rows of one id may be very many; their texts' hashes let several files share them.
    order = ["doc_id", F.xxhash64("text")]
    in_order = source.repartitionByRange(*order).sortWithinPartitions(*order)
    in_order.mapInArrow(encode, f"doc_id {kind}, start long, ids array<int>").write.options(
        **{"orc.bloom.filter.columns": "doc_id", "orc.create.index": "true", "orc.stripe.size": str(stripe_bytes)}
    ).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of every document.

    A condition on ``doc_id`` reaches the files, where statistics and Bloom filters leave
    out stripes and row groups without a match. The places of the files come from one row
    for each of them, stored first, so that Spark knows how few they are.
    """
    rows = spark.read.orc(path).withColumn("file", F.col("_metadata.file_name"))
    sizes = rows.groupBy("file").agg(F.max(F.col("start") + F.size("ids")).alias("size"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return rows.join(stored(bases, "file-sizes"), "file").select("doc_id", (F.col("base") + F.col("start")).alias("start"), "ids")


def token_index(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the checksum of a document's ids as unsigned little-endian 32-bit numbers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, ends = b["ids"].values.to_numpy().astype("<u4", copy=False), b["ids"].offsets.to_numpy()
            crc = [zlib.crc32(ids[i:j]) for i, j in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["start"], pa.array(np.diff(ends), pa.int64()), pa.array(crc, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(check, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
