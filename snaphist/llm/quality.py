"""Quality rules that judge documents by their own measures and by their host's record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaphist.llm.arrays import SPACES, has_word, let, n_windows, words
from snaphist.llm.tables import stored

SYMBOLS = "#*$%&|<>"


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a 3-word window that the text has twice or more.

    Windows are compared by a 64-bit hash. Sorting (hash, position) pairs puts equal
    windows side by side, so the work stays near linear in very long texts.
    """

    def covered(positions: Column) -> Column:
        # Each repeated window adds the words up to the next repeated window, three at most.
        following = F.slice(positions, F.lit(2), F.size(positions))
        return F.aggregate(
            F.zip_with(positions, following, lambda a, b: F.least(b - a, F.lit(3))), F.lit(0).cast("long"), lambda s, x: s + x
        )

    def repeats(windows: Column) -> Column:
        nexts = F.slice(windows, F.lit(2), F.size(windows))
        pairs = F.zip_with(
            F.slice(windows, F.lit(1), n_windows(F.size(windows), 2)),
            nexts,
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")),
        )
        return let(F.array_sort(F.array_distinct(F.flatten(pairs))), covered)

    def windows(w: Column) -> Column:
        n = n_windows(F.size(w), 3)
        third = lambda ab, c: F.xxhash64(ab, c)
        first = F.zip_with(F.slice(w, F.lit(1), n), F.slice(w, F.lit(2), n), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        hashes = F.zip_with(first, F.slice(w, F.lit(3), n), third)
        return F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    return F.coalesce(let(let(tokens, windows), repeats), F.lit(0).cast("long"))


def measures(docs: DataFrame, text: str = "text") -> dict[str, Column]:
    """Counts over a whole text; a null text has no words."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), has_word)
    both = let(words(body), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("r")))
    return {
        "both": both,
        "word_chars": F.length(F.translate(body, SPACES, "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def judge_quality(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
    min_words: int = 50,
    max_repeated: int = 50,
    max_symbols: int = 10,
    max_dup_lines: int = 3,
    strict_rate: float = 0.1,
) -> DataFrame:
    """Measures, base rules and final verdict of every document.

    A document fails the base rules with fewer than ``min_words`` words or more than
    ``max_repeated`` percent of them in repeated windows; it is dropped. Two softer
    rules, more than ``max_symbols`` symbols per 100 words and more than
    ``max_dup_lines`` repeated lines, count with the host's record: a host's share of
    documents that fail any rule is shrunk towards the mean of all hosts by a beta
    prior fitted to the hosts' shares. Above ``strict_rate`` one soft failure drops a
    document, elsewhere only both do. A document that fails no rule is always kept.

    Null texts have no words and fail; documents with a null host share one host;
    repeated rows count and are returned as often as they occur; an empty table gives
    an empty result.
    """
    m = measures(docs, text)
    measured = docs.select(
        F.col(key).alias("doc_id"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), *[c.alias(k) for k, c in m.items()]
    )
    failures = measured.select(
        "doc_id", "host",
        F.col("both.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", F.col("both.r").alias("n_repeat_words"),
    ).withColumns(
        {
            "base_failed": (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words")),
            "soft_failures": (100 * F.col("n_symbols") > max_symbols * F.col("n_words")).cast("int") + (F.col("n_dup_lines") > max_dup_lines).cast("int"),
        }
    )
    judged = stored(failures, "quality")

    failed = (F.col("base_failed") | (F.col("soft_failures") > 0)).cast("double")
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(failed).alias("failed"))
    # Method of moments: the spread of the hosts' shares beyond sampling noise gives the prior's weight.
    share = F.col("failed") / F.col("n")
    prior = hosts.agg(
        F.avg(share).alias("mean"), F.coalesce(F.var_samp(share), F.lit(0.0)).alias("spread"), F.avg(1 / F.col("n")).alias("noise")
    ).select(
        "mean",
        F.greatest(F.lit(1.0), F.least(F.lit(1000.0), F.try_divide(
            F.col("mean") * (1 - F.col("mean")) - F.col("spread"),
            F.greatest(F.col("spread") - F.col("mean") * (1 - F.col("mean")) * F.col("noise"), F.lit(1e-9)),
        ))).alias("weight"),
    )
    verdicts = hosts.join(F.broadcast(prior)).select(
        "host", ((F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))).alias("host_rate")
    )
    limit = F.when(F.col("host_rate") > strict_rate, 1).otherwise(2)
    return judged.join(verdicts, "host").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("soft_failures") < limit)).alias("kept"),
        "host", "host_rate",
    )
