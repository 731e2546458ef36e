"""Finding passages of evaluation benchmarks in documents.

Every window of a document that is as long as a benchmark item gets a SimHash
fingerprint. Fingerprints are looked up in blocks: two that differ in at most
``RADIUS`` of 64 bits differ in at most ``RADIUS // BLOCKS`` bits in some block, and a
table lists, for each value of each block, all items within that distance. No near
fingerprint is missed, and only listed items are compared. What is found is verified by the exact weighted similarity of
the shingles, where a shingle weighs as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaphist.llm.words import HashSet, Words, shingles_of, split_by_text, text_blocks, words_of

#: Texts with a similarity of 0.8 differ in about 10 of 64 bits, give or take 3.
RADIUS, BLOCKS = 23, 8
#: Windows that are looked up at a time.
WINDOWS = 256
BIT = np.arange(64, dtype=np.uint64)


def bit_sums(shingles: np.ndarray) -> np.ndarray:
    """For each bit, how many of the first n shingles have it set."""
    bits = (shingles[:, None] >> BIT).astype(np.uint8) & 1
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def simhash(sums: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of the windows of ``size`` shingles that begin at ``starts``."""
    ones = 2 * (sums[starts + size] - sums[starts]) > size
    return np.packbits(ones, axis=1, bitorder="little").view(np.uint64)[:, 0]


class Benchmark:
    """Items of one block of a benchmark with more than ``width`` words, grouped by length, with their fingerprint tables."""

    def __init__(self, items: list[tuple[int, str]], width: int):
        words = words_of([text for _, text in items])
        hashes, starts = shingles_of(words, width)
        self.items: dict[int, list[tuple[int, np.ndarray]]] = {}
        for k, (item, _) in enumerate(items):
            part = slice(words.begin[k], words.begin[k + 1])
            own = hashes[part][starts[part]]
            if len(own) > 1:
                self.items.setdefault(len(own), []).append((item, own))
        self.longest = max(self.items, default=0)
        self.all = HashSet(np.concatenate([own for group in self.items.values() for _, own in group] or [np.zeros(0, np.uint64)]))
        self.near = {
            size: BlockIndex(np.array([simhash(bit_sums(own), np.zeros(1, np.int64), size)[0] for _, own in group]))
            for size, group in self.items.items()
        }

    def find(self, shingles: np.ndarray, known: np.ndarray, min_similarity: float) -> list[tuple[int, int, float]]:
        """(item, first shingle, similarity) of the best window for each item in one text.

        ``known`` holds the positions of shingles that occur in the benchmark. A window
        without any has a similarity of 0, so only their surroundings are fingerprinted.
        """
        best: dict[int, tuple[float, int]] = {}
        for near in np.split(known, np.flatnonzero(np.diff(known) > 2 * self.longest) + 1):
            begin = max(int(near[0]) - self.longest, 0)
            part = shingles[begin : int(near[-1]) + self.longest + 1]
            hits = np.zeros(len(part) + 1, np.int64)
            hits[near - begin + 1] = 1
            for item, start, score in self._scan(part, np.cumsum(hits), min_similarity):
                if score >= min_similarity and score > best.get(item, (0.0, 0))[0]:
                    best[item] = score, begin + start
        return [(item, start, score) for item, (score, start) in best.items()]

    def _scan(self, part: np.ndarray, hits: np.ndarray, min_similarity: float) -> Iterator[tuple[int, int, float]]:
        sums = bit_sums(part)
        for size, group in self.items.items():
            width = min(size, len(part))
            starts = np.arange(len(part) - width + 1)
            # The similarity can't exceed the share of shingles that any item has.
            starts = starts[hits[starts + width] - hits[starts] >= min_similarity * size]
            for some in np.split(starts, range(WINDOWS, len(starts), WINDOWS)):
                for w, i in zip(*self.near[size].within_radius(simhash(sums, some, width))):
                    yield group[i][0], int(some[w]), weighted_similarity(part[some[w] : some[w] + width], group[i][1])


class BlockIndex:
    """Fingerprints, listed for each block under every value that differs from theirs in few enough bits."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        blocks, values = prints.view(np.uint8).reshape(-1, BLOCKS), np.arange(256, dtype=np.uint8)
        self.lists = []
        for k in range(BLOCKS):
            value, item = np.nonzero(np.bitwise_count(values[:, None] ^ blocks[None, :, k]) <= RADIUS // BLOCKS)
            self.lists.append((np.searchsorted(value, np.arange(257)), item))

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions (in ``prints``, in the index) of all pairs that differ in at most ``RADIUS`` bits."""
        blocks, pairs = prints.view(np.uint8).reshape(-1, BLOCKS), [np.zeros(0, np.int64)]
        for k, (begin, items) in enumerate(self.lists):
            first, last = begin[blocks[:, k]], begin[blocks[:, k].astype(np.int64) + 1]
            window = np.repeat(np.arange(len(prints)), last - first)
            at = np.arange(len(window)) + np.repeat(last - np.cumsum(last - first), last - first)
            at = items[at]
            close = np.bitwise_count(prints[window] ^ self.prints[at]) <= RADIUS
            pairs.append(window[close] * len(self.prints) + at[close])
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.prints))


class Phrases:
    """Items of at most ``width`` words. They have one shingle, so they are found whole or not at all."""

    def __init__(self, items: list[tuple[int, str]], width: int):
        self.by_length: dict[int, dict[int, list[int]]] = {}
        words = words_of([text for _, text in items])
        sizes = np.diff(words.begin)
        for n in set(sizes[(sizes > 0) & (sizes <= width)].tolist()):
            hashes, _ = shingles_of(words, n)
            for k in np.flatnonzero(sizes == n):
                self.by_length.setdefault(n, {}).setdefault(int(hashes[words.begin[k]]), []).append(items[k][0])
        self.sets = {n: HashSet(np.array(list(known), np.uint64)) for n, known in self.by_length.items()}

    def find(self, words: Words) -> Iterator[tuple[int, int, int, float]]:
        """(text, item, first word, 1.0) of the first place of each item in each text."""
        for n, known in self.by_length.items():
            hashes, starts = shingles_of(words, n)
            hits = self.sets[n].find(hashes)
            for text, near in split_by_text(hits[starts[hits]], words.begin):
                for value, first in zip(*np.unique(hashes[near], return_index=True)):
                    for item in known[int(value)]:
                        yield text, item, int(near[first] - words.begin[text]), 1.0


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of the smaller over the sum of the larger weights of all shingles."""
    keys, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(where[: len(a)], minlength=len(keys)), np.bincount(where[len(a) :], minlength=len(keys))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum()) if len(keys) else 0.0


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    min_similarity: float = 0.8,
    block_items: int = 20_000,
) -> DataFrame:
    """Pairs of document and benchmark item where a passage of the document is the item or nearly so.

    Gives ``doc_id``, ``item_id``, the passage's first shingle (``position``) and its
    ``similarity``, once for each pair. Any number of items is compared in blocks of
    ``block_items``, each in a pass over the documents. Items of at most ``width`` words
    are found only whole. Items without words, null texts and empty tables match nothing;
    repeated items are reported under each of their ids, repeated documents as often
    as they occur. Of windows that are equally similar to an item, the first counts.
    """
    source = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, position long, similarity double"

    def compare(items: list[tuple[int, str]]) -> DataFrame:
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, phrases = Benchmark(items, width), Phrases(items, width)
            for b, texts in text_blocks(batches):
                words = words_of(texts)
                rows = list(phrases.find(words))
                hashes, starts = shingles_of(words, width)
                hashes, begin = hashes[starts], np.concatenate([[0], np.cumsum(starts)])[words.begin]
                hits = known.all.find(hashes)
                for i, near in split_by_text(hits, begin):
                    rows += [(i, *x) for x in known.find(hashes[begin[i] : begin[i + 1]], near - begin[i], min_similarity)]
                if rows:
                    i, item, at, score = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [b["doc_id"].take(pa.array(i, pa.int64())), pa.array(item, pa.int64()), pa.array(at, pa.int64()), pa.array(score)],
                        names=["doc_id", "item_id", "position", "similarity"],
                    )

        return source.mapInArrow(found, schema)

    parts = None
    block: list[tuple[int, str]] = []
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row[0], row[1]))
        if len(block) == block_items:
            parts, block = compare(block) if parts is None else parts.unionAll(compare(block)), []
    if block or parts is None:
        parts = compare(block) if parts is None else parts.unionAll(compare(block))
    return parts
