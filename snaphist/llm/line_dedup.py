"""Removal of multi-line passages that several documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaphist.llm.arrays import has_word, let, n_windows


def line_chunks(text: Column, min_lines: int, long_chars: int) -> Column:
    """Chunks of ``min_lines`` lines that begin where a rolling hash says so, and every line of ``long_chars`` characters.

    The rolling hash covers the hashes of ``min_lines`` lines. A chunk begins where it is no larger
    than one line before or one line after, so that text put in front of a passage moves no
    border within it, and at most one line lies between chunks. Where the lines of a chunk have
    ``long_chars`` characters together, it always begins. A line that has so many by itself has borders
    on both sides and is in no other chunk. Lines without words don't count; those that follow a
    chunk belong to it.

    Gives an array of the first line (``from``), the line after the last (``to``), both with one
    more line taken in (``left``, ``right``), the hashes of those lines (``before``, ``after``), and
    the hashes of the chunk's lines as ``k0``, ``k1`` and so on, 0 where there is none.
    """

    def chunks(lines: Column) -> Column:
        marked = F.transform(lines, lambda line, i: F.when(has_word(line), F.struct(i.alias("at"), F.xxhash64(line).alias("hash"), F.length(line).alias("size"))))
        return let(F.filter(marked, lambda line: line.isNotNull()), lambda worded: let(rolling(worded), lambda hashes: found(lines, worded, hashes)))

    def rolling(worded: Column) -> Column:
        starts = F.slice(worded, F.lit(1), n_windows(F.size(worded), min_lines))
        return F.transform(starts, lambda _, i: F.xxhash64(*[F.get(worded, i + k)["hash"] for k in range(min_lines)]))

    def found(lines: Column, worded: Column, hashes: Column) -> Column:
        begin = lambda i: F.coalesce(F.get(worded, i)["at"], F.size(lines))

        def chunk(i: Column, width: int) -> Column:
            keys = [(F.get(worded, i + k)["hash"] if k < width else F.lit(0).cast("long")).alias(f"k{k}") for k in range(min_lines)]
            return F.struct(
                begin(i).alias("from"), begin(i + width).alias("to"), F.get(worded, i - 1)["at"].alias("left"), begin(i + width + 1).alias("right"),
                F.get(worded, i - 1)["hash"].alias("before"), F.get(worded, i + width)["hash"].alias("after"), *keys,
            )

        def begins(own: Column, i: Column) -> Column:
            sizes = [F.get(worded, i + k)["size"] for k in range(min_lines)]
            least = F.coalesce(own <= F.get(hashes, i - 1), F.lit(True)) | F.coalesce(own <= F.get(hashes, i + 1), F.lit(True))
            return (F.array_max(F.array(*sizes)) < long_chars) & (least | (sum(sizes) >= long_chars))

        several = F.transform(hashes, lambda own, i: F.when(begins(own, i), chunk(i, min_lines)))
        single = F.transform(worded, lambda line, i: F.when(line["size"] >= long_chars, chunk(i, 1)))
        return F.filter(F.concat(several, single), lambda c: c.isNotNull())

    return let(F.split(text, "\n"), chunks)


def remove_repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text", min_lines: int = 2, long_chars: int = 250) -> DataFrame:
    """Remove passages of several lines, or of one long line, that stand earlier in the corpus.

    Texts are cut into chunks where their content says so (see ``line_chunks``), and every chunk is
    looked up in the whole corpus. A repeated chunk goes, with the line before and after it if its
    first occurrence has the same there. Every passage of more than ``min_lines`` lines with words, or of
    ``long_chars`` characters in whole lines, holds a chunk; shorter ones may.

    The first occurrence stays: that in the document with the smallest ``key``, and
    there the first. Lines count as equal only if they are so byte for byte. Returns all columns
    of the input, with the shortened text and, for documents with a repeated passage, the number of
    lines as ``n_chunks`` and of removed ones as ``n_chunks_removed`` (replaced if the input has them).

    Null texts stay null and empty ones empty. Rows that share a key are taken as one
    document. Rows without a key are returned unchanged. An empty table gives an empty result.
    """
    keys = [f"k{k}" for k in range(min_lines)]
    # Rows that share a key are told apart by their text.
    rows = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).alias("doc"), F.xxhash64(text).alias("part"), F.col(text).alias("text"))
    chunks = rows.select("doc", "part", F.explode(line_chunks(F.col("text"), min_lines, long_chars)).alias("chunk")).select("doc", "part", "chunk.*")
    repeated = (
        chunks.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "part", "from", "to", "right", "before", "after")).alias("first"))
        .where("n > 1")
        .drop("n")
    )
    # Grouping by the text itself compares bytes: a hash that two different lines have is not used.
    lines = rows.select(F.explode(F.split("text", "\n")).alias("line")).select(F.xxhash64("line").alias("hash"), "line").distinct()
    unsure = lines.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    for k in keys:
        repeated = repeated.join(unsure, F.col(k) == F.col("hash"), "left_anti")
    for side in ("before", "after"):
        known = unsure.select(F.col("hash").alias("unsure"))
        repeated = repeated.join(known, F.col(f"first.{side}") == F.col("unsure"), "left").withColumn(side + "_known", F.col("unsure").isNull()).drop("unsure")
    elsewhere = (F.col("doc") != F.col("first.doc")) | (F.col("part") != F.col("first.part"))
    to_left = F.col("before_known") & (F.col("before") == F.col("first.before")) & (elsewhere | (F.col("left") >= F.col("first.to")))
    to_right = F.col("after_known") & (F.col("after") == F.col("first.after")) & (elsewhere | (F.col("from") >= F.col("first.right")))
    marks = (
        chunks.join(repeated, keys)
        .where(elsewhere | (F.col("from") >= F.col("first.to")))
        .select("doc", "part", F.when(to_left, F.col("left")).otherwise(F.col("from")).alias("from"), F.when(to_right, F.col("right")).otherwise(F.col("to")).alias("to"))
        .groupBy("doc", "part")
        .agg(F.collect_list(F.struct("from", "to")).alias("runs"))
    )

    def cut(lines: Column) -> Column:
        gone = F.flatten(F.transform("runs", lambda r: F.sequence(r["from"], r["to"] - 1)))
        stays = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return let(stays, lambda at: F.struct(
            F.array_join(F.transform(at, lambda i: F.get(lines, i)), "\n").alias("text"), F.size(lines).alias("n"), (F.size(lines) - F.size(at)).alias("removed")
        ))

    # As one column, the input's columns clash with none of those above.
    other = [c for c in docs.columns if c not in ("n_chunks", "n_chunks_removed")]
    whole = F.col("row")[text]
    return (
        docs.select(F.struct(*other).alias("row"))
        .join(marks, (F.col("row")[key] == F.col("doc")) & (F.xxhash64(whole) == F.col("part")), "left")
        .select("row", F.when(F.col("doc").isNotNull(), let(F.split(whole, "\n"), cut)).alias("result"))
        .select(
            *[(F.coalesce("result.text", whole) if c == text else F.col("row")[c]).alias(c) for c in other],
            F.coalesce("result.n", F.lit(0)).alias("n_chunks"),
            F.coalesce("result.removed", F.lit(0)).alias("n_chunks_removed"),
        )
    )
