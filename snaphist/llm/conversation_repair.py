"""Repair of chat transcripts with the cheapest edits that restore their order of speakers.

A sound conversation is empty, or has an optional system turn and then turns of user and
assistant in alternation, ending with the assistant. Spark orders and judges the turns; the
edits come from a search over the lattice of turns and last speakers. Long conversations are
planned in segments, so that no task holds more than a few bytes per turn of one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snaphist.llm.arrays import SPACES, has_word
from snaphist.llm.tables import stored

#: Turns planned at once.
SEGMENT = 256
#: Who may be made to speak after whom; before the first turn the last speaker is ''.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Marks a turn that has to go, and the end of a conversation.
GONE, END = "-", "$"


@lru_cache(maxsize=None)
def row_edits(code: str) -> list[tuple[str, str, str, int]]:
    """Edits of a turn as (speaker before, speaker after, initial, cost).

    ``code`` is the initial of its role, in upper case if the text is truncated.
    """
    if code == END:
        return [("", END, "", 0), ("a", END, "", 0)]
    edits = [(last, last, "D", DELETE) for last in NEXT]
    if code != GONE:
        role, more = code.lower(), TRUNCATED * code.isupper()
        edits += [(last, role, "K", more) for last in NEXT if role == NEXT[last] or (role == "s" and not last)]
        edits += [(last, NEXT[last], "R", REROLE + more) for last in NEXT]
    return edits


@lru_cache(maxsize=50_000)
def cheapest_edits(codes: str, start: str, end: str) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits of ``codes`` that lead from speaker ``start`` to ``end``.

    Insertions stand before the turn that they precede. One search starts at each end of
    the lattice. Both go on until no path of the least known cost can be missing; of the
    paths through a place that both have reached, the first in the order of ASCII wins.
    """
    n = len(codes)
    found = [{(0, start): (0, "")}, {(n, end): (0, "")}]
    # Free steps lead to more turns, so that among equal costs fewer turns come first.
    heaps, done = [[(0, 0, start)], [(0, 0, end)]], [set(), set()]
    best = float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        back = heaps[1][0] < heaps[0][0]
        _, turns, last = heappop(heaps[back])
        at = n - turns if back else turns
        if (at, last) in done[back]:
            continue
        done[back].add((at, last))
        cost, audit = found[back][at, last]
        if back:
            steps = [(at, a, "I", INSERT) for a, b in NEXT.items() if b == last and at < n]
            steps += [(at - 1, a, name, price) for a, b, name, price in (row_edits(codes[at - 1]) if at else []) if b == last]
        else:
            steps = [(at, NEXT[last], "I", INSERT)] if at < n else []
            steps += [(at + 1, b, name, price) for a, b, name, price in (row_edits(codes[at]) if at < n else []) if a == last]
        for to, who, name, price in steps:
            label = (cost + price, name + audit if back else audit + name)
            if label < found[back].get((to, who), (float("inf"),)):
                found[back][to, who] = label
                heappush(heaps[back], (label[0], n - to if back else to, who))
                if (to, who) in found[not back]:
                    best = min(best, label[0] + found[not back][to, who][0])
    ways = [(cost + found[1][place][0], audit + found[1][place][1]) for place, (cost, audit) in found[0].items() if place in found[1]]
    return min(ways, default=None)


def plan_edits(segments: list[str]) -> list[tuple[str, int]]:
    """Initials and cost of the cheapest edits for each of the consecutive segments of a conversation."""
    segments = [*segments[:-1], segments[-1] + END]
    # Per speaker so far: cost, and rank of the initials so far, which decides ties.
    reached, steps = {"": (0, 0)}, []
    for n, codes in enumerate(segments, 1):
        ways = {}
        for last, (cost, rank) in reached.items():
            for who in NEXT if n < len(segments) else [END]:
                edits = cheapest_edits(codes, last, who)
                if edits:
                    way = (cost + edits[0], rank, edits[1], last, edits[0])
                    ways[who] = min(way, ways.get(who, way))
        order = sorted(way[1:3] for way in ways.values())
        reached = {who: (way[0], order.index(way[1:3])) for who, way in ways.items()}
        steps.append({who: way[2:] for who, way in ways.items()})
    who, plan = END, []
    for step in reversed(steps):
        audit, who, cost = step[who]
        plan.append((audit, cost))
    return plan[::-1]


def _plans(kind: str, segments: DataFrame) -> DataFrame:
    """Edits per segment; ``segments`` are in order within each conversation."""

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def planned(ids: list, codes: list[str]) -> pa.RecordBatch:
            edits = plan_edits(codes)
            columns = [pa.array(ids, key), pa.array(range(len(ids)), pa.int64()), pa.array([a for a, _ in edits]), pa.array([c for _, c in edits], pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["conv_id", "segment", "edits", "cost"])

        ids, codes, done, key = [], [], [], None
        for b in batches:
            key = b["conv_id"].type
            for conv, own in zip(b["conv_id"].to_pylist(), b["codes"].to_pylist()):
                if ids and conv != ids[-1]:
                    done.append(planned(ids, codes))
                    ids, codes = [], []
                ids.append(conv)
                codes.append(own)
            yield from pa.Table.from_batches(done).combine_chunks().to_batches() if done else []
            done = []
        if ids:
            yield planned(ids, codes)

    return segments.mapInArrow(plan, f"conv_id {kind}, segment long, edits string, cost long")


def _repaired(kind: str, lines: DataFrame) -> DataFrame:
    """Applies edits to turns; the edits of a segment come right before its turns."""

    class Conversation:
        def __init__(self, conv):
            self.conv, self.digest, self.last, self.cost = conv, hashlib.sha256(), "", 0
            self.audit, self.edits = [], iter("")

        def say(self, role: str, text: str) -> None:
            self.digest.update(f"{chr(10) if self.last else ''}{role}:{text}".encode())
            self.last = role[0]

        def turn(self, role: str | None, text: str | None) -> None:
            """Apply the edits up to that of this turn, or all that are left without one."""
            for edit in self.edits:
                if edit in "IR":
                    self.say(ROLES[NEXT[self.last]], text if edit == "R" else "")
                elif edit == "K":
                    self.say(role, text)
                if edit != "I":
                    break

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(done: list[Conversation]) -> pa.RecordBatch:
            for c in done:
                c.turn(None, None)
            columns = [[c.conv for c in done], [c.cost for c in done], ["".join(c.audit) for c in done], [c.digest.hexdigest() for c in done]]
            types = [key, pa.int64(), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["conv_id", "cost", "audit", "repaired_sha256"])

        now, done, key = None, [], None
        for b in batches:
            key = b["conv_id"].type
            for conv, edits, cost, role, text in zip(*(b[c].to_pylist() for c in ["conv_id", "edits", "cost", "role", "text"])):
                if now is None or conv != now.conv:
                    done += [now] if now else []
                    now = Conversation(conv)
                if edits is None:
                    now.turn(role, text)
                else:
                    now.audit.append(edits)
                    now.cost += cost
                    now.edits = iter(edits)
            yield result(done)
            done = []
        if now:
            yield result([now])

    return lines.mapInArrow(repair, f"conv_id {kind}, cost long, audit string, repaired_sha256 string")


def judge_turns(turns: DataFrame) -> DataFrame:
    """Adds each turn's place in its conversation, its first fault and what it says of the order."""
    whole = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    # The first window spreads conversations; the second finds them in place.
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    first = F.left("role", F.lit(1))
    placed = whole.withColumn("initial", F.when(first.isin("s", "u", "a"), first).otherwise("x")).select(
        "*",
        (F.row_number().over(order) - 1).alias("place"),
        F.concat(F.lag("initial").over(order), "initial").alias("pair"),
        F.coalesce(F.col("turn") != F.lag("turn").over(order), F.col("turn").isNotNull()).alias("new_turn"),
    )
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = F.when(~has_word(F.col("text")), "blank").when(F.col("seen"), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return placed.withColumn("seen", seen).withColumn("fault", fault).drop("seen")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): its faults and its repair.

    Turns are taken in the order of ``turn``, nulls first, then role and text. A turn's first
    fault counts: ``blank``, ``duplicate`` (role and text were there before) or ``truncated``
    (no end of a sentence). ``gaps`` are missing turn numbers, ``illegal`` neighbours with roles
    that may not follow each other. ``audit`` has the initial of each edit in order: Keep, Rerole,
    Delete, or Insert of an empty turn; ``cost`` is what they cost together and
    ``repaired_sha256`` the checksum of the repaired conversation's lines ``role:text``. A null
    role or text counts as a space. Rows without a ``conv_id`` form one conversation. An empty
    table gives an empty result.
    """
    judged = stored(judge_turns(turns).withColumn("segment", F.floor(F.col("place") / SEGMENT)), "turns")
    kind = judged.schema["conv_id"].dataType.simpleString()
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    codes = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", symbol.alias("code")))), lambda t: t["code"]), "")
    segments = judged.groupBy("conv_id", "segment").agg(codes.alias("codes"))
    plans = _plans(kind, segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment"))

    # A checksum needs all lines in order, so one task reads a conversation, but holds a line at a time.
    lines = judged.select("conv_id", "segment", "place", "role", "text").unionByName(plans.withColumn("place", F.lit(-1)), allowMissingColumns=True)
    repaired = _repaired(kind, lines.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "place"))

    faults = judged.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(F.col("new_turn")), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
    )
    return faults.join(repaired, F.col("_conv").eqNullSafe(F.col("conv_id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"
    )
