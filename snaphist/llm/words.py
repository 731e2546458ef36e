"""Words and word shingles of many texts at once, as numpy arrays of hashes.

A word is a run of letters and digits; case does not count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Odd, so that multiplying by it can be undone; all arithmetic is modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(int(BASE), -1, 2**64))
BLOCK_CHARS = 2_000_000


@cache
def _folded() -> np.ndarray:
    """For each code unit below 65536 the lower-case letter or digit, 0 for anything else."""
    return np.array([ord(chr(i).lower()[0]) if chr(i).isalnum() else 0 for i in range(65536)], np.uint32)


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of ``BASE`` and of its inverse."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, UNBASE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def codes_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class Words(NamedTuple):
    hashes: np.ndarray
    #: For each text, where its words begin; one entry more than texts.
    begin: np.ndarray


def words_of(texts: list[str]) -> Words:
    codes = codes_of("\n".join(texts) + "\n")
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    folded = _folded()[np.minimum(codes, 65535)]
    letters = folded != 0
    edges = np.flatnonzero(np.diff(letters, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(len(codes))
    sums = np.cumsum(folded.astype(np.uint64) * up[: len(codes)], dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return Words(mix((sums[ends - 1] - before) * down[starts]), np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)])))


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash at each word of the shingle that starts there, and whether one does.

    A text with fewer words than ``size`` has one shingle of all its words.
    """
    h, n = words.hashes, len(words.hashes)
    length = np.diff(words.begin)
    left = np.repeat(words.begin[1:], length) - np.arange(n)  # words from here to the end of the text
    out = np.zeros(n, np.uint64)
    for k in range(size):
        part = np.zeros(n, np.uint64)
        part[: max(n - k, 0)] = h[k:]
        out = out * BASE + np.where(left > k, part, np.uint64(0))
    short = np.repeat(length, length) < size
    starts = (left >= size) | (short & (left == np.repeat(length, length)))
    return mix(out), starts


def split_by_text(positions: np.ndarray, begin: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Ascending positions by the text that they lie in, for texts that have any."""
    text = np.searchsorted(begin, positions, side="right") - 1
    for part in np.split(np.arange(len(text)), np.flatnonzero(np.diff(text)) + 1) if len(text) else []:
        yield int(text[part[0]]), positions[part]


class HashSet:
    """A set of 64-bit hashes that many values are tested against; most are ruled out by their low bits."""

    def __init__(self, hashes: np.ndarray):
        self.sorted = np.unique(hashes)
        self.mask = np.uint64((1 << max(12, int(len(self.sorted)).bit_length() + 5)) - 1)
        self.low = np.zeros(int(self.mask) + 1, bool)
        self.low[self.sorted & self.mask] = True

    def find(self, x: np.ndarray) -> np.ndarray:
        """The positions in ``x`` whose values are in the set."""
        maybe = np.flatnonzero(self.low[x & self.mask])
        at = np.minimum(np.searchsorted(self.sorted, x[maybe]), len(self.sorted) - 1)
        return maybe[self.sorted[at] == x[maybe]] if len(self.sorted) else maybe[:0]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches with about ``BLOCK_CHARS`` characters of text; one text is never cut."""
    for b in batches:
        at, chars, texts = 0, 0, []
        for i, text in enumerate(b[column]):
            texts.append(text.as_py() or "")
            chars += len(texts[-1])
            if chars >= BLOCK_CHARS:
                yield b.slice(at, i + 1 - at), texts
                at, chars, texts = i + 1, 0, []
        if texts:
            yield b.slice(at), texts


def key_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of consecutive rows with one key, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for b in batches:
        keys = b[key].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)] if len(keys) else [0]
        for s, e in zip(cuts, cuts[1:]):
            if held and held[-1][key][0].as_py() != keys[s]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(b.slice(s, e - s))
    if held:
        yield pa.Table.from_batches(held)
