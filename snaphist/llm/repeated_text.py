"""Removing every string of 100 bytes that occurs earlier in the corpus.

Strings are compared where they can meet: each 100-byte string belongs to the smallest
hash of the 32-byte strings in it, and neighbouring strings with the same smallest hash
form one segment of text. Equal strings have equal smallest hashes, so that segments
are grouped by them. A segment that occurs earlier as a whole is recognised by its
hash. Segments that differ are searched for common strings with Burrows-Wheeler
transforms: each shard of segments is sorted once, and the shards' transforms are merged
by refining their interleaving a few bytes at a time, which also yields the intervals of
suffixes that share a prefix.

A line in very many texts gives as many different segments with one smallest hash. Such
a group is split by what surrounds the smallest 32-byte string: each 100-byte string holds
at least half of the rest on one side of it, and equal strings hold the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snaphist.llm.tables import stored
from snaphist.llm.words import key_groups, mix, powers, text_blocks

SEED_BYTES = 32
#: Small enough for a merge of a few shards to stay in the processor's cache.
SHARD_BYTES = 1 << 17
#: Segments with one smallest hash that are compared in one piece.
GROUP_BYTES = 1 << 22
END = 0xFF  # in no UTF-8 text


def window_minima(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[: len(x) - (width - span)], x[width - span :]) if width > span else x


def segments_of(data: bytes, begin: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text, first byte, number of strings, smallest hash, own hash of each segment, and whether a string may occur twice in it."""
    raw = np.frombuffer(data, np.uint8)
    if len(raw) < length:
        return (*(np.zeros(0, np.int64),) * 3, *(np.zeros(0, np.uint64),) * 2, np.zeros(0, bool))
    up, down = powers(len(raw) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[: len(raw)], dtype=np.uint64)])
    seeds = mix((sums[SEED_BYTES:] - sums[:-SEED_BYTES]) * down[: len(raw) - SEED_BYTES + 1])
    least = window_minima(seeds, length - SEED_BYTES + 1)
    text = np.repeat(np.arange(len(begin) - 1), np.diff(begin))[: len(least)]
    valid = np.arange(len(least)) + length <= begin[text + 1]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new & valid)
    count = np.add.reduceat(valid, np.flatnonzero(new))[valid[new]] if len(first) else np.zeros(0, np.int64)
    own = mix((sums[first + count + length - 1] - sums[first]) * down[first] + count.astype(np.uint64))
    # A string can only occur twice in a segment if the smallest hash does.
    reach = length - SEED_BYTES
    edge = np.zeros(reach, np.uint64)
    chosen = np.flatnonzero(~window_minima(~np.concatenate([edge, least, edge]), reach + 1) == seeds)
    pair = np.flatnonzero(seeds[chosen[1:]] == seeds[chosen[:-1]])
    marks = np.zeros(len(first) + 2, np.int64)
    np.add.at(marks, np.searchsorted(first, chosen[pair] - reach), 1)
    np.add.at(marks, np.searchsorted(first, chosen[pair + 1], side="right") + 1, -1)
    # The segment that begins before the marked part may reach into it.
    twice = np.cumsum(marks)[1:-1] + np.cumsum(marks)[:-2] > 0
    return text[first], first - begin[text[first]], count.astype(np.int64), least[first], own, twice


def split_segments(bodies: list[bytes], length: int, step: int) -> tuple[np.ndarray, ...]:
    """Cut segments where the surroundings of their smallest 32-byte string change.

    Each step widens that string by half of what a string of ``length`` bytes has besides, to
    the left if it has so much there, else to the right. After the last step it is the whole
    string. Gives segment, first byte in it, number of strings, hash of the widened string, own
    hash, and whether a string may occur twice.
    """
    raw = np.frombuffer(b"".join(bodies), np.uint8)
    sizes = np.array([len(b) for b in bodies])
    begin = np.cumsum(sizes) - sizes
    up, down = powers(len(raw) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[: len(raw)], dtype=np.uint64)])
    seeds = mix((sums[SEED_BYTES:] - sums[:-SEED_BYTES]) * down[: len(raw) - SEED_BYTES + 1])
    ends = begin + length - SEED_BYTES + 1  # of the first string in each
    least = np.minimum.reduceat(np.append(seeds, seeds[-1]), np.stack([begin, ends], axis=1).ravel())[::2]
    segment = np.repeat(np.arange(len(bodies)), sizes)
    chosen = np.flatnonzero(seeds == least[segment[: len(seeds)]])
    at = np.flatnonzero(np.arange(len(raw)) + length <= (begin + sizes)[segment])
    core, width = chosen[np.searchsorted(chosen, at)], SEED_BYTES
    for _ in range(step):
        more = (length - width + 1) // 2
        core = np.where(core - at >= more, core - more, core)
        width += more
    keys = mix((sums[core + width] - sums[core]) * down[core])
    segment = segment[at]
    new = np.ones(len(at), bool)
    if width < length:
        new[1:] = (keys[1:] != keys[:-1]) | (segment[1:] != segment[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    start = at[first]
    own = mix((sums[start + count + length - 1] - sums[start]) * down[start] + count.astype(np.uint64))
    return segment[first], start - begin[segment[first]], count, keys[first], own, core[first] != core[first + count - 1]


def shard_transform(raw: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of a circular text sorted by their first ``depth`` bytes at least, and the first 8 bytes of each."""
    n = len(raw)
    heads = np.zeros(n, np.uint64)
    for k in range(8):
        heads = heads << np.uint64(8) | np.roll(raw, -k).astype(np.uint64)
    rank, known = heads, 8
    while True:
        order = np.argsort(rank, kind="stable")
        ordered = rank[order]
        dense = np.empty(n, np.uint64)
        dense[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]])).astype(np.uint64)
        if known >= depth or dense[order[-1]] == n - 1:
            return order, heads[order]
        rank = dense << np.uint64(32) | np.roll(dense, -known)
        known *= 2


def strings_before(orders: list[np.ndarray], heads: np.ndarray, by_head: np.ndarray, width: int) -> np.ndarray:
    """For the suffixes of each shard in order, the rank of the ``width`` bytes before each among all shards."""
    ordered = heads[by_head] >> np.uint64(8 * (8 - width))
    ranks = np.empty(len(heads), np.uint32)
    ranks[by_head] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
    out, at = np.empty_like(ranks), 0
    for order in orders:
        n = len(order)
        placed = np.empty(n, np.uint32)
        placed[order] = ranks[at : at + n]
        out[at : at + n] = placed[(order - width) % n]
        at += n
    return out


def stable_order(ranks: np.ndarray) -> np.ndarray:
    """Stable order of 32-bit numbers, by their lower half and then by their upper one: numpy sorts 16 bits in linear time."""
    order = np.argsort(ranks.astype(np.uint16), kind="stable")
    return order[np.argsort((ranks >> np.uint32(16)).astype(np.uint16)[order], kind="stable")]


def merged_intervals(shards: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of all shards in order of their first ``depth`` bytes, and where a new prefix begins.

    A suffix is its place in the shards laid end to end. The interleaving starts shard
    after shard; each round puts it in the order of up to 8 more bytes, by moving every
    entry to the place that the bytes before its suffix give it.
    """
    orders, heads = zip(*(shard_transform(raw, depth) for raw in shards))
    sizes = [len(raw) for raw in shards]
    places = np.concatenate([order + at for order, at in zip(orders, np.cumsum([0, *sizes]))])
    heads = np.concatenate(heads)
    by_head = np.argsort(heads, kind="stable")  # merges the shards, whose heads are sorted
    source = np.repeat(np.arange(len(shards), dtype=np.uint16), sizes)
    starts = np.zeros(len(source), bool)  # of a group with equal prefixes
    starts[0] = True
    before, done = None, 0
    while done < depth and not starts.all():
        width = (depth - done) % 8 or 8
        if before is None or done < 8:
            before = strings_before(orders, heads, by_head, width)
        merged = np.empty_like(before)
        merged[np.argsort(source, kind="stable")] = before
        order = stable_order(merged)
        group = np.cumsum(starts, dtype=np.uint32)[order]
        source, merged = source[order], merged[order]
        starts[1:] = (merged[1:] != merged[:-1]) | (group[1:] != group[:-1])
        done += width
    out = np.empty(len(source), np.int64)
    out[np.argsort(source, kind="stable")] = places
    return out, starts


def repeated_in(texts: list[bytes], docs: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which segment and which string in it also starts in an earlier document or earlier in the same."""
    shards, held, size = [], [], 0
    for text in texts:
        held += [text, bytes([END])]
        size += len(text) + 1
        if size >= SHARD_BYTES:
            shards.append(np.frombuffer(b"".join(held), np.uint8))
            held, size = [], 0
    if held:
        shards.append(np.frombuffer(b"".join(held), np.uint8))
    suffixes, starts = merged_intervals(shards, length)
    sizes = np.array([len(t) + 1 for t in texts])
    begin = np.cumsum(sizes) - sizes
    segment = np.repeat(np.arange(len(texts)), sizes)[suffixes]
    inner = suffixes - begin[segment]
    group = np.cumsum(starts)
    whole = inner + length < sizes[segment]
    segment, inner, group = segment[whole], inner[whole], group[whole]
    order = np.lexsort((at[segment] + inner, docs[segment], group))
    segment, inner, group = segment[order], inner[order], group[order]
    later = np.flatnonzero(group[1:] == group[:-1]) + 1
    return segment[later], inner[later]


def spans_of(covered: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined."""
    out: list[tuple[int, int]] = []
    for s, e in sorted(covered):
        if out and s <= out[-1][1]:
            out[-1] = out[-1][0], max(e, out[-1][1])
        else:
            out.append((s, e))
    return out


def text_segments(source: DataFrame, length: int) -> DataFrame:
    """The segments of all texts that may hold a string twice or share one with another segment."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, texts in text_blocks(batches):
            raw = [t.encode() for t in texts]
            row, at, count, least, own, twice = segments_of(b"".join(raw), np.cumsum([0, *map(len, raw)]), length)
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"].take(pa.array(row)), pa.array(at), pa.array(count), pa.array(least.view(np.int64)), pa.array(own.view(np.int64)), pa.array(twice.astype(np.int32))],
                names=["doc_id", "at", "strings", "least", "own", "twice"],
            )

    found = source.mapInArrow(segments, "doc_id long, at long, strings long, least long, own long, twice int")
    # Most segments share their smallest hash with none and are done with here. A passage
    # in very many documents is one of the many segments of each, so no hash gets a large share of the rows.
    found = found.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("least"))).where("n > 1 or twice = 1").drop("n")
    return stored(found, "segments")


def segments_to_compare(source: DataFrame, found: DataFrame, length: int, group_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Spans of the segments that occur earlier as a whole, and the bodies of those to be compared byte by byte.

    Bodies are compared within one value of ``least``. Different ones of more than ``group_bytes``
    together are split until they are fewer or all the same.
    """

    def firsts_of(segments: DataFrame, *more: str) -> DataFrame:
        return segments.groupBy("least", "own").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "at", "strings", *more)).alias("first"), F.max("twice").alias("twice")
        )

    def copies_of(segments: DataFrame, firsts: DataFrame) -> DataFrame:
        return (
            segments.join(firsts.where("n > 1").select("least", "own", F.struct("first.doc_id", "first.at").alias("first")), ["least", "own"])
            .where("doc_id <> first.doc_id or at <> first.at")
            .select("doc_id", F.col("at").alias("from"), (F.col("at") + F.col("strings") + (length - 1)).alias("to"))
        )

    def mixed(firsts: DataFrame) -> DataFrame:
        """Only different segments with one smallest hash, or one that holds it twice, are compared."""
        groups = firsts.groupBy("least").agg(
            F.count(F.lit(1)).alias("kinds"), F.max("twice").alias("twice"), F.sum(F.col("first.strings") + (length - 1)).alias("size")
        )
        large = (F.col("kinds") > 1) & (F.col("size") > group_bytes)
        return firsts.join(groups.where("kinds > 1 or twice = 1").select("least", large.alias("large")), "least")

    def split(step: int):
        def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                if b.num_rows:
                    bodies = b["body"].to_pylist()
                    row, inner, count, keys, own, twice = split_segments(bodies, length, step)
                    parts = [bodies[r][i : i + c + length - 1] for r, i, c in zip(row.tolist(), inner.tolist(), count.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [b["doc_id"].take(pa.array(row)), pa.array(b["at"].to_numpy()[row] + inner), pa.array(count), pa.array(keys.view(np.int64)), pa.array(own.view(np.int64)), pa.array(twice.astype(np.int32)), pa.array(parts, pa.binary())],
                        names=["doc_id", "at", "strings", "least", "own", "twice", "body"],
                    )

        return pieces

    firsts = firsts_of(found)
    copies = copies_of(found, firsts)
    wanted = mixed(firsts).groupBy("first.doc_id").agg(F.collect_list(F.struct("least", "large", "first.at", "first.strings")).alias("parts"))
    # The texts are joined by their id twice, here and at the end.
    bodies = (
        source.join(wanted, "doc_id")
        .select("doc_id", "text", F.explode("parts").alias("part"))
        .select(
            F.col("part.least").alias("least"), F.col("part.large").alias("large"), "doc_id", F.col("part.at").alias("at"),
            F.expr(f"substring(cast(text as binary), int(part.at) + 1, int(part.strings) + {length - 1})").alias("body"),
        )
    )
    done, step = None, 0
    while True:
        bodies = stored(bodies, "bodies")
        small = bodies.where("not large").drop("large")
        done = small if done is None else done.unionAll(small)
        large = bodies.where("large")
        if large.isEmpty():
            return copies, done
        step += 1
        pieces = stored(large.mapInArrow(split(step), "doc_id long, at long, strings long, least long, own long, twice int, body binary"), "pieces")
        firsts = firsts_of(pieces, "body")
        copies = copies.unionAll(copies_of(pieces, firsts))
        bodies = mixed(firsts).select("least", "large", "first.doc_id", "first.at", "first.body")


def remove_repeated_text(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Per document the bytes covered by strings of ``length`` bytes that also start earlier.

    Earlier is a smaller ``key``, or a smaller position in the same document. Strings are
    judged on the whole input and never cross documents. Gives ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` of what remains,
    and the removed ``spans`` as byte offsets.

    A null text is empty. Keys must differ; rows without a key are left out. An empty
    table gives an empty result.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))

    copies, bodies = segments_to_compare(source, text_segments(source, length), length, group_bytes)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for group in key_groups(batches, "least"):
            held.append(group)
            size += group.nbytes
            if size >= 4 * SHARD_BYTES:
                yield from spans(pa.concat_tables(held))
                held, size = [], 0
        if held:
            yield from spans(pa.concat_tables(held))

    def spans(block: pa.Table) -> Iterator[pa.RecordBatch]:
        docs, at = block["doc_id"].to_numpy(), block["at"].to_numpy()
        segment, inner = repeated_in(block["body"].to_pylist(), docs, at, length)
        if len(segment):
            order = np.lexsort((inner, segment))
            segment, inner = segment[order], inner[order]
            new = np.flatnonzero(np.concatenate([[True], (segment[1:] != segment[:-1]) | (inner[1:] > inner[:-1] + length)]))
            last = np.append(new[1:], len(segment)) - 1
            start = at[segment[new]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[segment[new]]), pa.array(start + inner[new]), pa.array(start + inner[last] + length)], names=["doc_id", "from", "to"]
            )

    partly = bodies.repartition(n, "least").sortWithinPartitions("least").mapInArrow(compared, "doc_id long, from long, to long")
    covered = copies.unionAll(partly)
    by_doc = covered.groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("covered"))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, texts in text_blocks(batches):
            rows = []
            for body, covered in zip(texts, b["covered"].to_pylist()):
                raw = body.encode()
                gone = spans_of([(c["from"], c["to"]) for c in covered or ()])
                cuts = [0, *(x for span in gone for x in span), len(raw)]
                kept = hashlib.sha256()
                for s, e in zip(cuts[::2], cuts[1::2]):
                    kept.update(raw[s:e])
                rows.append((len(raw), sum(e - s for s, e in gone), len(gone), kept.hexdigest(), [{"from": s, "to": e} for s, e in gone]))
            if rows:
                size, removed, count, digest, gone = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [b["doc_id"], pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(count, pa.int64()), pa.array(digest), pa.array(gone, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())])))],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"],
                )

    return source.join(by_doc, "doc_id", "left").mapInArrow(
        judged, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<from: long, to: long>>"
    )
