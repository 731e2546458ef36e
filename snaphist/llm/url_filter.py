"""URL filtering with one bit-parallel automaton for all glob rules.

Rules are globs over the canonical form ``.<host><path>`` of a URL: ``*`` matches
any bytes but ``/``, ``**`` any bytes, ``?`` one byte but ``/``. Every position of
every rule is one bit of a row of 64-bit words (Shift-And), so that one shift and two
masks per input byte advance all rules at once, for a whole batch of URLs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``name`` is what the result reports; null for rules that only set the verdict."""

    glob: str
    verdict: str
    name: str | None = None


def site_rule(verdict: str, site: str) -> Rule:
    """A rule ``host/path``: that host and its subdomains, paths that start with the path."""
    return Rule(f"*.{site}**", verdict, site)


SITE_RULES = [
    site_rule("block", "net/"),
    site_rule("allow", "example.net/en/"),
    site_rule("block", "example.com/de/"),
    site_rule("allow", "org/fr/"),
]
#: Hosts and paths that hold advertising or spam; they apply where no site rule does.
JUNK_RULES = [
    Rule("*spam*/**", "block"),
    Rule("*spam*", "block"),
    Rule("*.cheap-*", "block"),
    Rule("*.cheap-*/**", "block"),
    Rule("*casino*/**", "block"),
    Rule("*casino*", "block"),
    Rule("*.ads.*/**", "block"),
    Rule("*/ads/**", "block"),
]


class Automaton:
    """Shift-And masks of a rule list, packed into as many 64-bit words as they need."""

    def __init__(self, rules: list[Rule]):
        states: list[tuple[int | None, str]] = []  # (byte to read to move on, self-loop)
        self.first, self.last = [], []
        for rule in rules:
            raw, loop = rule.glob.encode(), ""
            self.first.append(len(states))
            i = 0
            while i < len(raw):
                if raw[i : i + 2] == b"**":
                    loop, i = "any", i + 2
                elif raw[i : i + 1] == b"*":
                    loop, i = loop or "name", i + 1
                else:
                    states.append((-1 if raw[i : i + 1] == b"?" else raw[i], loop))
                    loop, i = "", i + 1
            self.last.append(len(states))
            states.append((None, loop))
        words = len(states) // 64 + 1
        self.step = np.zeros((256, words), np.uint64)
        self.stay = np.zeros((256, words), np.uint64)
        slash = ord("/")
        for k, (byte, loop) in enumerate(states):
            word, bit = k // 64, np.uint64(1 << (k % 64))
            if byte == -1:
                self.step[:, word] |= bit
                self.step[slash, word] &= ~bit
            elif byte is not None:
                self.step[byte, word] |= bit
            if loop:
                self.stay[:, word] |= bit
                if loop == "name":
                    self.stay[slash, word] &= ~bit
        self.start = np.zeros(words, np.uint64)
        for k in self.first:
            self.start[k // 64] |= np.uint64(1 << (k % 64))

    def matches(self, urls: list[bytes]) -> np.ndarray:
        """A boolean for each URL and rule."""
        sizes = np.array([len(u) for u in urls], np.int64)
        order = np.argsort(-sizes, kind="stable")  # the URLs still being read stay in front
        sizes, data = sizes[order], np.frombuffer(b"".join(urls[i] for i in order), np.uint8)
        begin = np.cumsum(sizes) - sizes
        state = np.tile(self.start, (len(urls), 1))
        active = len(urls)
        for k in range(int(sizes[0]) if len(urls) else 0):
            while sizes[active - 1] <= k:
                active -= 1
            now, byte = state[:active], data[begin[:active] + k]
            moved = now & self.step[byte]
            shifted = moved << np.uint64(1)
            shifted[:, 1:] |= moved[:, :-1] >> np.uint64(63)
            state[:active] = shifted | (now & self.stay[byte])
        found = np.empty((len(urls), len(self.last)), bool)
        for r, k in enumerate(self.last):
            found[order, r] = (state[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1) != 0
        return found


def judge_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """Host, path, deciding rule and verdict of every URL.

    Of the named rules that match, the one with the longest name decides (ties: the
    first listed). Without one, a matching unnamed rule decides, ``block`` before
    ``allow``; without any, the verdict is ``allow``. A null URL or one without
    ``://`` has an empty host and path. Repeated rows are judged one by one; an empty
    table gives an empty result. Other columns are not read.
    """
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    parts = pages.select(
        F.col(key).alias("page_id"),
        F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    named = [r.name for r in rules]
    rank = sorted((i for i, n in enumerate(named) if n), key=lambda i: -len(named[i]))
    rank += sorted((i for i, n in enumerate(named) if not n), key=lambda i: rules[i].verdict != "block")

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(rules)
        for b in batches:
            urls = [b"." + (h + p).encode("utf-8", "replace") for h, p in zip(b["host"].to_pylist(), b["path"].to_pylist())]
            found = automaton.matches(urls)[:, rank]
            which = np.where(found.any(axis=1), found.argmax(axis=1), -1)
            hits = [rules[rank[i]] if i >= 0 else None for i in which]
            yield pa.RecordBatch.from_arrays(
                [
                    *b.columns,
                    pa.array([h.name if h else None for h in hits], pa.string()),
                    pa.array([h.verdict if h else "allow" for h in hits], pa.string()),
                ],
                names=[*b.schema.names, "rule", "verdict"],
            )

    kind = parts.schema["page_id"].dataType.simpleString()
    return parts.mapInArrow(judged, f"page_id {kind}, host string, path string, rule string, verdict string")
