"""Compression of embedding vectors to short codes.

A vector is cut into parts, and each part is replaced by the number of its nearest
entry in a small codebook. All arithmetic is on integers, so that the result does not
depend on how Spark spreads the rows.

Codebooks are fitted on the distinct parts of all vectors with their numbers of
occurrences, in lexicographic order. Such a block of parts is a trie: parts with a common
beginning share the distances that it adds up to for every entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaphist.llm.tables import stored

#: Integer steps per unit of a component.
STEPS = 1024
#: Largest integer component; sums of squared differences over 64 of them fit in a long.
LARGEST = 1 << 27
#: Parts whose last dimensions are handled at once.
BLOCK = 256


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest entry for each of ``parts``, which are distinct and sorted.

    The trie is walked depth first. Every node holds the distances of its common
    beginning to all entries; each child adds its own dimension to them. Where a
    child has a single part below it, its remaining dimensions are added with those of
    its like. The entry with the lower number wins a tie.
    """
    n, size = parts.shape
    span = int(max(parts.max(), entries.max())) - int(min(parts.min(), entries.min()))
    if size * span * span < 1 << 53:  # floating point is exact here, and faster
        parts, entries = parts.astype(float), entries.astype(float)
    best, distance = np.zeros(n, np.int64), np.zeros(n, np.int64)

    def leaves(rows: np.ndarray, depth: int, sums: np.ndarray) -> None:
        for d in range(depth, size):
            sums += (parts[rows, d, None] - entries[:, d]) ** 2
        best[rows] = sums.argmin(axis=1)
        distance[rows] = sums.min(axis=1)

    nodes = [(0, n, 0, np.zeros(len(entries), parts.dtype))]
    while nodes:
        low, high, depth, common = nodes.pop()
        if depth == size:
            leaves(np.arange(low, high), depth, common[None])
            continue
        values = parts[low:high, depth]
        starts = np.concatenate([[0], np.flatnonzero(np.diff(values)) + 1])
        ends = np.append(starts[1:], high - low)
        single = starts[ends - starts == 1]
        for at in range(0, len(single), BLOCK):
            rows = single[at : at + BLOCK]
            leaves(low + rows, depth + 1, common + (values[rows, None] - entries[:, depth]) ** 2)
        for a, b in zip(starts, ends):
            if b - a > 1:
                nodes.append((low + a, low + b, depth + 1, common + (values[a] - entries[:, depth]) ** 2))
    return best, distance


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def _integers(vector: Column) -> Column:
    steps = F.transform(vector, lambda x: F.greatest(F.least(x.cast("double") * STEPS, F.lit(float(LARGEST))), F.lit(float(-LARGEST))))
    return F.transform(steps, lambda x: F.floor(x).cast("int"))


def fit_codebooks(vectors: DataFrame, n_parts: int, n_entries: int, rounds: int) -> np.ndarray:
    """Codebooks as an array (part, entry, dimension), fitted on all ``vectors`` (``vec_id``, ``vector``).

    They start as the parts of the vectors with the smallest ids. The driver holds the
    codebooks and, after each round, one row of sums per entry.
    """
    first = [r.vector for r in vectors.orderBy("vec_id", "vector").limit(n_entries).collect()]
    size = len(first[0]) // n_parts
    books = np.array(first, np.int64).reshape(len(first), n_parts, size).transpose(1, 0, 2)

    cut = F.array(*[F.slice("vector", 1 + p * size, size) for p in range(n_parts)])
    counts = vectors.select(F.posexplode(cut).alias("part", "vector")).groupBy("part", "vector").agg(F.count(F.lit(1)).alias("n"))
    parts = stored(counts.repartitionByRange("part", "vector").sortWithinPartitions("part", "vector"), "vector-parts")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for b in batches:
            numbers, weights, values = b["part"].to_numpy(), b["n"].to_numpy(), _matrix(b["vector"])
            for p in np.unique(numbers):
                own = numbers == p
                best, _ = nearest_entries(values[own], books[p])
                np.add.at(total[p], best, values[own] * weights[own, None])
                np.add.at(seen[p], best, weights[own])
        part, entry = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(seen[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))],
            names=["part", "entry", "n", "sums"],
        )

    for _ in range(rounds):
        each = parts.mapInArrow(sums, "part long, entry long, n long, sums array<long>")
        added = [F.sum(F.col("sums")[d]) for d in range(size)]
        new = books.copy()
        for part, entry, n, *total in each.groupBy("part", "entry").agg(F.sum("n"), *added).collect():
            new[part, entry] = [t // n for t in total]
        books = new
    return books


def compress_vectors(
    table: DataFrame, n_parts: int = 4, n_entries: int = 256, rounds: int = 4, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` for every usable vector.

    ``code`` has two hexadecimal digits per part, ``error`` is the squared distance to
    what the code stands for, and ``label_error`` its sum over all vectors of a label, where
    null is a label. Vectors that are null or empty, hold a null, NaN or infinite component, or
    can't be cut into equal parts are left out, as are those of another length than
    the first. Components beyond 131072 count as that. Repeated rows are coded each. An
    empty table gives an empty result.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = table.where(usable & (F.size(vector) > 0) & (F.size(vector) % n_parts == 0))
    kept = kept.select(F.col(key).alias("vec_id"), F.col(label).alias("label"), _integers(F.col(vector)).alias("vector"))
    kinds = {f.name: f.dataType.simpleString() for f in kept.schema}
    first = kept.orderBy("vec_id", "vector").select(F.size("vector")).first()
    if first is None:
        columns = f"vec_id {kinds['vec_id']}, code string, error long, label_error long, codebooks_sha256 string"
        return table.sparkSession.createDataFrame([], columns)
    kept = kept.where(F.size("vector") == first[0])
    books = fit_codebooks(kept.select("vec_id", "vector"), n_parts, n_entries, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            codes, error = np.zeros((len(b), n_parts), np.uint8), np.zeros(len(b), np.int64)
            for p, values in enumerate(np.split(_matrix(b["vector"]), n_parts, axis=1) if len(b) else []):
                distinct, places = np.unique(values, axis=0, return_inverse=True)
                best, distance = nearest_entries(distinct, books[p])
                codes[:, p] = best[places.ravel()]
                error += distance[places.ravel()]
            text = pa.array([row.tobytes().hex() for row in codes], pa.string())
            yield pa.RecordBatch.from_arrays([b["vec_id"], b["label"], text, pa.array(error)], names=["vec_id", "label", "code", "error"])

    coded = stored(kept.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_of")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
