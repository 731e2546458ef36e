"""Packing of tokenised documents into training sequences of a fixed length.

Documents differ to the packer only in their length, so the plan is made on the
histogram of lengths, which never has more entries than a sequence has tokens,
however large the corpus is. Spark then numbers the pieces of each length and looks
up their places in the plan.
"""

from __future__ import annotations

import os
import struct
import unicodedata
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snaphist.llm.tables import stored

#: Of tokens, documents and attention cost: tokens decide how many sequences there are.
WEIGHTS = np.array([1, 1e-3, 1e-3])
#: Characters of remembered words after which a task forgets them all.
CACHED_CHARS = 8_000_000


class Limits(NamedTuple):
    """Capacities of one sequence. Attention cost is the sum of squared document lengths."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096


class WordTokenizer(dict):
    """Token ids of texts by way of their words, for byte-level tokenizers that drop case and white space.

    Such a tokenizer gives a word the same ids in any text, so that each task encodes
    a word once. Words of letters skip its slow splitting into words.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.alphabet = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.chars = 0

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and word.islower() and unicodedata.is_normalized("NFC", word):
            coded = word if word.isascii() else self.alphabet.pre_tokenize_str(word)[0][0]
            ids = [t.id for t in self.model.tokenize(coded)]
        elif word[-1:] in (".", ",") and word[:-1].lower().isalpha():
            return self[word[:-1]] + self[word[-1:]]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = data = struct.pack(f"<{len(ids)}I", *ids)
        self.chars += len(word)
        return data

    def encode(self, text: str) -> bytes:
        """The ids as unsigned little-endian 32-bit numbers."""
        if self.chars > CACHED_CHARS:
            self.clear()
            self.chars = 0
        # Capital sigma is the one letter whose lower case depends on its place in the word.
        if "\u03a3" not in text and unicodedata.is_normalized("NFC", text):
            text = text.lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def cut_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise every whole text, add ``end_id``, and cut it into pieces of at most ``size`` tokens."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokenizer(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for b in batches:
            rows, piece, start, length, crc = [], [], [], [], []
            for i, body in enumerate(b["text"]):
                ids = tokens.encode(body.as_py() or "") + end
                for n, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append(i)
                    piece.append(n)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"].take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    source = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def plan_bins(counts: dict[int, int], limits: Limits, choose: str = "dot") -> np.ndarray:
    """Vector best-fit over a histogram of lengths, longest first.

    Bins with equal residual capacities are handled as one group. For each length the
    group that fits best takes as many pieces as it has bins, then the next one.
    ``dot`` picks the residual vector with the smallest weighted dot product with the
    item, ``norm`` the one of which the item leaves the smallest weighted norm; both
    only among groups in which every capacity suffices. Gives rows of (length,
    first rank, first bin, offset): pieces of that length from that rank on go to bins
    from that number on.
    """
    cap = np.array(limits, float)
    rest = np.full((64, 3), -1.0)  # residuals of each group of bins; -1 where a group is empty
    runs: list[list[tuple[int, int]]] = []  # and its bins as (first bin, bins)
    known: dict[tuple[int, ...], int] = {}
    plan, bins = [], 0

    def add(state: tuple[int, ...], first: int, n: int) -> None:
        nonlocal rest
        k = known.setdefault(state, len(runs))
        if k == len(runs):
            runs.append([])
            if k == len(rest):
                rest = np.concatenate([rest, np.full_like(rest, -1)])
        rest[k] = state
        runs[k].append((first, n))

    for length in sorted(counts, reverse=True):
        item = (length, 1, length * length)
        if any(x > c for x, c in zip(item, limits)):
            raise ValueError(f"a piece of {length} tokens exceeds the capacities of a sequence")
        left, rank, share = counts[length], 0, np.array(item) / cap
        while left:
            fits = np.flatnonzero((rest >= item).all(axis=1))
            if len(fits):
                room = rest[fits] / cap
                k = fits[np.argmin((room * share if choose == "dot" else (room - share) ** 2) @ WEIGHTS)]
                state = tuple(int(x) for x in rest[k])
                first, n = runs[k].pop()
                used = min(n, left)
                if used < n:
                    runs[k].append((first + used, n - used))
                elif not runs[k]:
                    rest[k] = -1
            else:
                # As many new bins as the remaining pieces fill when each takes all that fit.
                state, first = tuple(limits), bins
                used = -(-left // min(c // x for c, x in zip(limits, item)))
                bins += used
            plan.append((length, rank, first, limits.tokens - state[0]))
            add(tuple(s - x for s, x in zip(state, item)), first, used)
            left, rank = left - used, rank + used
    return np.array(plan, np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, limits: Limits = Limits(), choose: str = "norm") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces that have a ``length``.

    Pieces of one length are numbered in buckets, so that a length that a third of all
    pieces share is not numbered in one task. An empty table gives an empty result.
    """
    columns = pieces.columns
    n = pieces.count()
    buckets = max(1, n // 100_000)
    spread = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)))
    sizes = spread.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = plan_bins(counts, limits, choose)

    ranked = spread.join(bases, ["length", "_bucket"]).withColumn(
        "_rank", F.col("_base") + F.row_number().over(Window.partitionBy("length", "_bucket").orderBy(*columns)) - 1
    )

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = plan[:, 0] << 40 | plan[:, 1]
        order = np.argsort(at)
        starts = at[order]
        for b in batches:
            key = b["length"].to_numpy(zero_copy_only=False) << 40 | b["_rank"].to_numpy(zero_copy_only=False)
            move = plan[order[np.searchsorted(starts, key, side="right") - 1]]
            sequence = move[:, 2] + (key & ((1 << 40) - 1)) - move[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*(b[c] for c in columns), pa.array(sequence), pa.array(move[:, 3])], names=[*columns, "sequence_id", "offset"]
            )

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*columns, "_rank").mapInArrow(placed, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise and pack all documents: one row for each piece, with its place.

    A null or empty text is the end token alone. Repeated rows are packed as often as
    they occur, also those without a key. An empty table gives an empty result.
    """
    return pack(stored(cut_pieces(docs, tokenizer, limits.tokens, key=key, text=text), "pieces"), limits)
