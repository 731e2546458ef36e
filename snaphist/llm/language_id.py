"""Language identification with character n-gram models.

Each language has an interpolated Kneser-Ney model of characters, trained on a bounded
sample of labelled documents. All languages share one sorted array of n-gram hashes
for each order, with a row of log probabilities, one per language, beside each hash. A
text gets the language with the lowest cross-entropy per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snaphist.llm.words import codes_of, text_blocks

#: Four 16-bit code units fit into 64 bits, so that the hash of an n-gram is exact.
ORDER = 4
UNIT = np.uint64(16)
UNDECIDED = "und"
SPACE = 32


@cache
def _letters() -> np.ndarray:
    """For each character its lower-case letter in 16 bits; a space for anything but letters.

    Letters beyond 16 bits share the codes that are free for private use.
    """
    lower = [ord(chr(i).lower()[0]) if chr(i).isalpha() else SPACE for i in range(0x110000)]
    return np.array([c if c < 65536 else 0xE000 + c % 6400 for c in lower], np.uint16)


def letters_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters with single spaces between words, and where each text begins; each text starts with a space."""
    units = _letters()[codes_of("".join("\n" + t for t in texts))]
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    keep = (units != SPACE) | (np.concatenate([[0], units[:-1]]) != SPACE)
    keep[starts[:-1]] = True
    return units[keep], np.concatenate([[0], np.cumsum(keep)])[starts]


def grams(units: np.ndarray, begin: np.ndarray, order: int) -> np.ndarray:
    """At each position the packed n-gram that ends there; before each text stand spaces."""
    padded = np.concatenate([np.full(order - 1, SPACE, np.uint64), units.astype(np.uint64)])
    place = np.arange(len(units)) - np.repeat(begin[:-1], np.diff(begin))
    out = np.zeros(len(units), np.uint64)
    for k in range(order):
        out = out << UNIT | np.where(place >= order - 1 - k, padded[k : k + len(units)], np.uint64(SPACE))
    return out


class LanguageModel:
    """Log probabilities of the next character for all languages at once."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]], discount: float = 0.75):
        """``counts``: for each language its n-grams of the highest order and how often each occurs."""
        self.languages = sorted(counts)
        n = len(self.languages)
        self.keys: list[np.ndarray] = [np.zeros(0, np.uint64)] * (ORDER + 1)
        seen: list[np.ndarray] = [np.zeros((0, n))] * (ORDER + 1)
        self.keys[ORDER] = np.unique(np.concatenate([k for k, _ in counts.values()]))
        seen[ORDER] = np.zeros((len(self.keys[ORDER]), n))
        for l, name in enumerate(self.languages):
            seen[ORDER][np.searchsorted(self.keys[ORDER], counts[name][0]), l] = counts[name][1]
        for order in range(ORDER - 1, 0, -1):
            # A shorter n-gram counts by the number of different characters in front of it.
            shorter = self.keys[order + 1] & np.uint64((1 << 16 * order) - 1)
            self.keys[order], where = np.unique(shorter, return_inverse=True)
            seen[order] = np.zeros((len(self.keys[order]), n))
            np.add.at(seen[order], where, seen[order + 1] > 0)
        self.log: list[np.ndarray] = [np.zeros((0, n), np.float32)] * (ORDER + 1)
        self.contexts: list[np.ndarray] = [np.zeros(0, np.uint64)] * (ORDER + 1)
        self.backoff: list[np.ndarray] = [np.zeros((0, n), np.float32)] * (ORDER + 1)
        self.floor = 1.0 / (len(self.keys[1]) + 1)
        lower = np.full((1, n), self.floor)
        for order in range(1, ORDER + 1):
            keys, c = self.keys[order], seen[order]
            self.contexts[order], where = np.unique(keys >> UNIT if order > 1 else np.zeros(len(keys), np.uint64), return_inverse=True)
            total, kinds = np.zeros((2, len(self.contexts[order]), n))
            np.add.at(total, where, c)
            np.add.at(kinds, where, c > 0)
            rest = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            below = lower if order == 1 else lower[np.searchsorted(self.keys[order - 1], keys & np.uint64((1 << 16 * (order - 1)) - 1))]
            lower = np.maximum(c - discount, 0) / np.maximum(total, 1)[where] + rest[where] * below
            self.log[order] = np.log(lower).astype(np.float32)
            self.backoff[order] = np.log(rest).astype(np.float32)

    def scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character for each text and language, and the number of characters."""
        units, begin = letters_of(texts)
        out = np.zeros((len(units), len(self.languages)), np.float32)
        gram, left = grams(units, begin, ORDER), np.arange(len(units))
        for order in range(ORDER, 0, -1):
            own = gram[left] & np.uint64((1 << 16 * order) - 1)
            at = np.minimum(np.searchsorted(self.keys[order], own), len(self.keys[order]) - 1)
            known = self.keys[order][at] == own
            out[left[known]] += self.log[order][at[known]]
            left, context = left[~known], own[~known] >> UNIT
            # What follows a known context for the first time is left to the shorter one.
            at = np.minimum(np.searchsorted(self.contexts[order], context), len(self.contexts[order]) - 1)
            has = self.contexts[order][at] == context
            out[left[has]] += self.backoff[order][at[has]]
        out[left] += np.float32(np.log(self.floor))
        size = np.diff(begin)
        return -np.add.reduceat(np.vstack([out, np.zeros((1, out.shape[1]))]), begin[:-1], axis=0) / np.maximum(size, 1)[:, None], size


def sample_per_language(docs: DataFrame, per_language: int) -> DataFrame:
    """At most ``per_language`` rows of each ``lang``, chosen by a hash of ``doc_id``."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = docs.select("lang", "doc_id").withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_language)
    return docs.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")


def train(labelled: DataFrame, per_language: int) -> LanguageModel | None:
    """Count n-grams in Spark and build the models; None without any labelled text."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, texts in text_blocks(batches):
            names = np.array(b["lang"].to_pylist(), object)
            for name in set(names):
                units, begin = letters_of([t for t, own in zip(texts, names) if own == name])
                keys, n = np.unique(grams(units, begin, ORDER), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    rows = sample_per_language(labelled, per_language).mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    names, gram, n = rows["lang"].to_numpy(), rows["gram"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    return LanguageModel({name: (gram[names == name], n[names == name]) for name in set(names)}) if len(names) else None


def identify_languages(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    per_language: int = 1000,
    tolerance: float = 1.5,
) -> DataFrame:
    """The language of every document.

    A fifth of the documents, by a checksum of their key, is held out: labels of the
    others train the models, from at most ``per_language`` documents for each language,
    and as many again set the limit of rejection. ``score`` is the share of the chosen
    language when the likelihoods of a typical word are compared. ``rejected`` is true
    for texts without a letter, and where the cross-entropy exceeds that of every
    labelled document seen in calibration by the factor ``tolerance``: such a text is in
    none of the languages.

    Null texts and texts without a letter are ``und`` with score 0, as is every text if
    there are no labels. Documents with a null key are never learned from. Repeated
    rows are judged one by one; an empty table gives an empty result.
    """
    part = F.pmod(F.crc32(F.col(key).cast("string")), F.lit(5))
    source = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"), part.alias("part"))
    labelled = source.where("text is not null and lang is not null")
    model = train(labelled.where("part in (2, 3, 4)"), per_language)
    names = model.languages if model else []

    def excess(entropy: np.ndarray, best: np.ndarray, size: np.ndarray) -> np.ndarray:
        # Short texts vary more.
        return (entropy - means[best]) * np.sqrt(np.minimum(size, 400))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for b, texts in text_blocks(batches):
            entropy, size = model.scores(texts)
            yield b, entropy, size, entropy.argmin(axis=1)

    def calibrated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, entropy, size, best in scored(batches):
            yield pa.RecordBatch.from_arrays([pa.array(best), pa.array(size), pa.array(entropy.min(axis=1).astype(float))], names=["best", "size", "entropy"])

    means, limit = np.zeros(max(len(names), 1)), np.inf
    if model:
        seen = sample_per_language(labelled.where("part = 1"), per_language).mapInArrow(calibrated, "best long, size long, entropy double").toArrow()
        best, size, entropy = (seen[c].to_numpy() for c in ("best", "size", "entropy"))
        long = size > 100
        if long.any():
            means = np.array([entropy[long & (best == k)].mean() if (long & (best == k)).any() else entropy[long].mean() for k in range(len(names))])
            limit = tolerance * float(excess(entropy, best, size).max())

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not model:
            for b in batches:
                n = b.num_rows
                yield pa.RecordBatch.from_arrays([b["doc_id"], b["part"], pa.array([UNDECIDED] * n), pa.array([0.0] * n), pa.array([True] * n)], names=["doc_id", "part", "lang_pred", "score", "rejected"])
            return
        for b, entropy, size, best in scored(batches):
            blank = size <= 1
            share = 1 / np.exp(np.maximum(-6.0 * (entropy - entropy.min(axis=1, keepdims=True)), -60)).sum(axis=1)
            far = excess(entropy.min(axis=1), best, size) > limit
            yield pa.RecordBatch.from_arrays(
                [
                    b["doc_id"], b["part"],
                    pa.array([UNDECIDED if x else names[k] for x, k in zip(blank, best)], pa.string()),
                    pa.array(np.where(blank, 0.0, share).astype(float)),
                    pa.array(blank | far),
                ],
                names=["doc_id", "part", "lang_pred", "score", "rejected"],
            )

    kind = source.schema["doc_id"].dataType.simpleString()
    result = source.select("doc_id", "text", "part").mapInArrow(judged, f"doc_id {kind}, part long, lang_pred string, score double, rejected boolean")
    return result.select("doc_id", F.coalesce(F.col("part") == 0, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")
