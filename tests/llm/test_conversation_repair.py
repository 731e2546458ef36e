"""Repair of conversations against all possible edits, on turns made up here."""

import hashlib
import itertools
import random
import re

import pytest

from snaphist.llm import conversation_repair
from snaphist.llm.conversation_repair import plan_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, place string"
SPACE = " \t\n\x0b\f\r"


def faults_of(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.rstrip(SPACE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def cheapest(rows, faults):
    """Extends sequences of edits turn by turn; of those that end with the same speaker only the best can win."""
    best = {"": (0, "", [])}
    sound = lambda last, role: re.fullmatch("s?(ua)*u?", {"": "", "s": "s", "u": "u", "a": "ua"}[last] + role[:1]) and role[:1]

    def better(table, roles, way):
        if roles not in table or way[:2] < table[roles][:2]:
            table[roles] = way

    def inserted(table):
        for _ in range(3):
            for roles, (cost, audit, lines) in list(table.items()):
                for role in ("user", "assistant"):
                    if sound(roles, role):
                        better(table, role[0], (cost + 3, audit + "I", [*lines, role + ":"]))
        return table

    for (_, role, text), fault in zip(rows, faults):
        new = {}
        for roles, (cost, audit, lines) in inserted(best).items():
            better(new, roles, (cost + 4, audit + "D", lines))
            if fault in (None, "truncated"):
                for name, to, price in (("K", role, 0), ("R", "user", 3), ("R", "assistant", 3)):
                    if sound(roles, to):
                        better(new, to[0], (cost + price + 3 * (fault == "truncated"), audit + name, [*lines, f"{to}:{text}"]))
        best = new
    return min(way for roles, way in inserted(best).items() if roles in ("", "a"))


def expected(rows):
    rows = sorted(((t, r or " ", x or (" " if x is None else "")) for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    faults = faults_of(rows)
    turns = {t for t, _, _ in rows if t is not None}
    cost, audit, lines = cheapest(rows, faults)
    pairs = [a[1][:1] + b[1][:1] for a, b in itertools.pairwise(rows)]
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("segment", [3, 256])
def test_repairs_are_the_cheapest_and_first(spark, monkeypatch, segment):
    monkeypatch.setattr(conversation_repair, "SEGMENT", segment)
    rng, conversations = random.Random(segment), {}
    for conv in [None, *range(400)]:
        texts = ["Yes.", "No", "", " \n", "Why?\n", "So " + str(rng.random()) + "!", None, "é…"]
        roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
        rows = [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 12))]
        conversations[conv] = rows
    table = spark.createDataFrame([(c, *r, "other", "columns") for c, rows in conversations.items() for r in rows], SCHEMA)
    found = {r[0]: tuple(r)[1:] for r in repair_conversations(table).collect()}
    assert found == {c: expected(rows) for c, rows in conversations.items()}


def test_segments_give_the_plan_of_the_whole():
    rng = random.Random(4)
    for _ in range(300):
        codes = "".join(rng.choice("suauaUA-x") for _ in range(rng.randint(2, 40)))
        cuts = [codes[i : i + 4] for i in range(0, len(codes), 4)]
        whole, parts = plan_edits([codes]), plan_edits(cuts)
        assert whole == [("".join(a for a, _ in parts), sum(c for _, c in parts))]


def test_long_conversations_and_empty_tables(spark):
    # The turns are made up: a single conversation of alternating speakers that ends with the user.
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", "", "") for i in range(3001)]
    (found,) = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (found.cost, found.gaps) == (3, 0) and found.audit == "I" + "K" * 3001 or found.audit == "K" * 3001 + "I"
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
