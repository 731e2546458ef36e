"""Finding near-duplicate documents with a chosen-path similarity join.

Documents are sets of five-word shingles. The join puts them into buckets by tokens
that similar sets are likely to share, splits large buckets again by further shared
tokens, and compares all members of small ones. Its result is a rough grouping that
leaves no similar pair apart; within each group the exact Jaccard similarity of all
pairs is then computed on the whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaphist.llm.components import components
from snaphist.llm.tables import stored
from snaphist.llm.words import key_groups, mix, shingles_of, text_blocks, words_of

#: Tokens of a sketch: the minima of the shingle hashes in so many ranges.
TOKENS = 64
#: Tokens that two sets must share to meet in a bucket at all.
FIRST_STEPS = 3
#: Rough similarity above which two sketches are put into one group. A sketch's error is about 0.05
#: for sets of any size, so that one pair in ten thousand at a similarity of 0.8 falls below.
ROUGH = 0.55
#: A set this close to the leader of its bucket has no partner that isn't near the leader as well.
CLOSE = 0.95


#: For each range the order in which it looks for a full one, itself first. The orders are independent:
#: if empty ranges all took their neighbour's token, one shingle of a short text would fill many of them.
LENDERS = np.array([[i, *np.random.default_rng(i).permutation(np.delete(np.arange(TOKENS), i))] for i in range(TOKENS)])


def sketch(hashes: np.ndarray) -> np.ndarray:
    """16 bits of the smallest hash in each of ``TOKENS`` ranges; an empty range takes that of a full one."""
    part = (hashes >> np.uint64(58)).astype(np.int64)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    if len(first) < TOKENS:
        own = np.full(TOKENS, -1)
        own[part[first]] = first
        lent = own[LENDERS]
        first = lent[np.arange(TOKENS), (lent >= 0).argmax(axis=1)]
    return (mix(hashes[first]) >> np.uint64(48)).astype(np.uint16)


def text_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = words_of(texts)
    hashes, starts = shingles_of(words, width)
    begin = np.concatenate([[0], np.cumsum(starts)])[words.begin]
    hashes = hashes[starts]
    return [np.unique(hashes[s:e]) for s, e in zip(begin, begin[1:])]


def sketched(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, a digest of the whole set and its sketch, for documents with a word."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, texts in text_blocks(batches):
            sets = text_sets(texts, width)
            keep = [i for i, s in enumerate(sets) if len(s)]
            if keep:
                digests = [np.array([mix(sets[i]).sum(), mix(sets[i] ^ np.uint64(len(sets[i]))).sum()]).tobytes() for i in keep]
                yield pa.RecordBatch.from_arrays(
                    [b["doc_id"].take(pa.array(keep, pa.int64())), pa.array(digests, pa.binary()), pa.array([sketch(sets[i]).tobytes() for i in keep], pa.binary())],
                    names=["doc_id", "digest", "sketch"],
                )

    return docs.mapInArrow(rows, "doc_id long, digest binary, sketch binary")


def _sketches(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, TOKENS)


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each member of a bucket the first member of its component."""
    label = np.arange(len(linked))
    while True:
        new = np.minimum(label, np.where(linked, label[None, :], len(linked)).min(axis=1))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def rough_links(sets: DataFrame, runs: int, small: int, max_levels: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all sets with a sketch similarity above ``ROUGH``."""
    spark = sets.sparkSession
    token = lambda at: F.substring("sketch", 2 * at + 1, F.lit(2))
    # The first steps of a path are taken at once: sets that share one common passage seldom share them all.
    paths = sets.select("doc_id", F.explode(F.array(*[
        F.xxhash64(F.lit(r), *[token(F.lit((FIRST_STEPS * r + k) % TOKENS)) for k in range(FIRST_STEPS)]) for r in range(runs)
    ])).alias("path"))
    shared = paths.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("path")
    rows = paths.join(shared, "path").join(sets, "doc_id").select("path", F.col("doc_id").alias("joined"), "doc_id", "sketch")
    links, leaves = [], []
    for level in range(max_levels + 1):
        rows = stored(rows, "paths")
        sizes = (
            rows.groupBy("path", "joined").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "sketch", "joined")).alias("leader"))
            .groupBy("path").agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.min("leader").alias("leader"))
        )
        # Members with one value of ``joined`` are connected by links that are known already,
        # so that only the others of a bucket have to be compared with all its members.
        sizes = sizes.where("n > most")
        light = F.col("n") * (F.col("n") - F.col("most")) <= small * small
        few = sizes if level == max_levels else sizes.where(light)
        leaves.append(rows.join(few.select("path"), "path").select("path", "joined", "doc_id", "sketch"))
        if level == max_levels:
            break
        large = stored(sizes.where(~light).select("path", F.col("leader.doc_id").alias("leader"), F.col("leader.sketch").alias("leader_sketch"), F.col("leader.joined").alias("leader_joined")), "large")
        if large.isEmpty():
            break

        def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                if b.num_rows:
                    alike = (_sketches(b["sketch"]) == _sketches(b["leader_sketch"])).mean(axis=1)
                    joined = pc.if_else(pa.array(alike >= ROUGH), b["leader_joined"], b["joined"])
                    yield pa.RecordBatch.from_arrays(
                        [b["path"], b["doc_id"], b["sketch"], b["leader"], pa.array(alike), joined, pc.equal(b["joined"], b["leader_joined"])],
                        names=["path", "doc_id", "sketch", "leader", "alike", "joined", "known"],
                    )

        near = stored(rows.join(large, "path").mapInArrow(compared, "path long, doc_id long, sketch binary, leader long, alike double, joined long, known boolean"), "near")
        links.append(near.where(~F.col("known") & (F.col("alike") >= ROUGH) & (F.col("doc_id") != F.col("leader"))).select(F.col("leader").alias("a"), F.col("doc_id").alias("b")))
        rest = near.where(F.col("alike") < CLOSE)
        if level == 0:
            # The members of a large group meet in many buckets under several leaders, whose links connect nearly all of it.
            roots = components(links.pop())
            links.append(roots.where("node <> root").select(F.col("root").alias("a"), F.col("node").alias("b")))
            rest = rest.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("joined", F.coalesce("root", "joined"))
        # Each path picks its own tokens to split by.
        split = F.explode(F.array(F.lit(0), F.lit(1)))
        rows = (
            rest
            .withColumn("_at", split)
            .withColumn("_at", F.pmod(F.xxhash64("path", "_at"), F.lit(TOKENS)).cast("int"))
            .select(F.xxhash64("path", "_at", token(F.col("_at"))).alias("path"), "joined", "doc_id", "sketch")
        )

    def brute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in key_groups(batches, "path"):
            ids, marks, joined = bucket["doc_id"].to_numpy(), _sketches(bucket["sketch"]), bucket["joined"].to_numpy()
            _, own, n = np.unique(joined, return_inverse=True, return_counts=True)
            last = own == n.argmax()
            order = np.argsort(last, kind="stable")
            ids, marks, joined = ids[order], marks[order], joined[order]
            for s in range(0, int((~last).sum()), small):
                for t in range(s, len(ids), small):
                    both = np.unique(np.concatenate([np.arange(t, min(t + small, len(ids))), np.arange(s, min(s + small, len(ids)))]))
                    alike = np.zeros((len(both), len(both)), np.uint8)
                    for k in range(TOKENS):
                        alike += marks[both, k][:, None] == marks[both, k][None, :]
                    label = _forest(alike >= ROUGH * TOKENS)
                    far = np.flatnonzero((label != np.arange(len(both))) & (joined[both] != joined[both[label]]))
                    if len(far):
                        yield pa.RecordBatch.from_arrays([pa.array(ids[both[label[far]]]), pa.array(ids[both[far]])], names=["a", "b"])

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = None
    for leaf in leaves:
        found = leaf if found is None else found.unionAll(leaf)
    found = found.repartition(n, "path").sortWithinPartitions("path").mapInArrow(brute, "a long, b long")
    for more in links:
        found = found.unionAll(more)
    return found


def exact_links(members: DataFrame, width: int, min_similarity: float, block: int) -> DataFrame:
    """Compare all texts of each group; ``members`` has ``root``, ``doc_id``, ``copies`` and ``text``.

    Large groups are cut into blocks, and each pair of blocks is a task of its own.
    Gives for every document of a pair of blocks ``n_links``, its similar documents
    there with their copies, and ``first``, the first document of its component there.
    """
    spark = members.sparkSession
    sizes = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    pairs = (
        members.join(sizes, "root")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
            (F.col("own") > F.col("other")).cast("int").alias("side"), (F.col("own") == F.col("other")).alias("same"),
            "doc_id", "copies", "text",
        )
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(batches, "task"):
            ids, copies = group["doc_id"].to_numpy(), group["copies"].to_numpy().astype(np.float64)
            side, same = group["side"].to_numpy(), group["same"][0].as_py()
            sets = [s for at in range(0, len(ids), 64) for s in text_sets(group["text"].slice(at, 64).to_pylist(), width)]
            size = np.array([len(s) for s in sets])
            keys, where, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            # A shingle of one text alone is in no intersection.
            number = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[where]
            owner = np.repeat(np.arange(len(sets)), size)[number >= 0]
            number = number[number >= 0]
            order = np.argsort(number, kind="stable")
            owner, number = owner[order], number[order]
            common = np.zeros((len(ids), len(ids)), np.float32)
            for low in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
                s, e = np.searchsorted(number, [low, low + 4096])
                part = np.zeros((len(ids), 4096), np.float32)
                part[owner[s:e], number[s:e] - low] = 1
                common += part @ part.T
            linked = common >= min_similarity * (size[:, None] + size[None, :] - common) - 1e-6
            np.fill_diagonal(linked, False)
            if not same:
                linked &= side[:, None] != side[None, :]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array((linked @ copies).astype(np.int64)), pa.array(ids[_forest(linked)])], names=["doc_id", "n_links", "first"])

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(n, "task").sortWithinPartitions("task").mapInArrow(compared, "doc_id long, n_links long, first long")


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    min_similarity: float = 0.8,
    recall: float = 0.9999,
    small: int = 512,
    block: int = 512,
) -> DataFrame:
    """The class of every document and its number of similar documents.

    Two documents are similar if the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``min_similarity``; a class is a connected component and is
    named by its smallest ``key``. ``n_links`` counts all similar documents, copies
    included. Runs of the join are repeated until a pair at ``min_similarity`` shares a
    bucket with probability ``recall``.

    Texts shorter than ``width`` words are one shingle. Texts without a word, null ones
    included, are similar to nothing. Rows that repeat a key are taken as copies with
    that key, which is returned once; rows without a key are left out. An empty table
    gives an empty result.
    """
    runs = math.ceil(math.log(1 - recall) / math.log(1 - min_similarity**FIRST_STEPS))
    source = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = stored(sketched(source, width), "sketches")
    copies = sets.groupBy("digest").agg(F.min("doc_id").alias("holder"), F.count(F.lit(1)).alias("copies"), F.first("sketch").alias("sketch"))
    holders = stored(copies, "holders")

    rough = components(rough_links(holders.select(F.col("holder").alias("doc_id"), "sketch"), runs, small, 6))
    members = rough.join(holders.select(F.col("holder").alias("node"), "copies"), "node").select("root", F.col("node").alias("doc_id"), "copies")
    exact = stored(exact_links(members.join(source, "doc_id").dropDuplicates(["doc_id"]), width, min_similarity, block), "links")

    classes = components(exact.where("first <> doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    links = exact.groupBy(F.col("doc_id").alias("holder")).agg(F.sum("n_links").alias("links"))
    by_digest = (
        holders.join(links, "holder", "left")
        .join(classes.withColumnRenamed("node", "holder"), "holder", "left")
        .select("digest", F.coalesce("root", "holder").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    found = sets.select("doc_id", "digest").join(by_digest, "digest").groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    return source.select("doc_id").distinct().join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
