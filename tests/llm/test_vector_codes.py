"""Vector codes against a plain calculation, on vectors made up here."""

import hashlib
import math
import random

import numpy as np
import pytest

from snaphist.llm.vector_codes import compress_vectors, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, code string, vector string"


def plain(rows, entries, rounds=4):
    """Codes and errors by comparing every part with every entry, in Python's own integers."""
    good = sorted((i, v, label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v, _ in good}
    size = len(next(iter(whole.values()))) // 4
    parts = {i: [v[p * size : (p + 1) * size] for p in range(4)] for i, v in whole.items()}
    books = [[parts[i][p] for i in sorted(parts)[:entries]] for p in range(4)]
    near = lambda p, x: min((sum((a - b) ** 2 for a, b in zip(x, e)), n) for n, e in enumerate(books[p]))
    for _ in range(rounds):
        groups = [{} for _ in range(4)]
        for own in parts.values():
            for p, x in enumerate(own):
                groups[p].setdefault(near(p, x)[1], []).append(x)
        for p in range(4):
            for n, members in groups[p].items():
                books[p][n] = [sum(column) // len(members) for column in zip(*members)]
    found = {i: [near(p, x) for p, x in enumerate(own)] for i, own in parts.items()}
    errors = {i: sum(d for d, _ in f) for i, f in found.items()}
    labels = {i: label for i, _, label in good}
    total = lambda i: sum(errors[j] for j in errors if labels[j] == labels[i])
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: ("".join(f"{n:02x}" for _, n in f), errors[i], total(i), digest) for i, f in found.items()}


@pytest.mark.parametrize("scale,entries", [(0.01, 16), (1.0, 256), (1e6, 8)])
def test_codes_equal_a_plain_calculation(spark, scale, entries):
    rng = random.Random(5)
    rows = [(i, [rng.randint(-9, 9) * scale / 7 for _ in range(12)], rng.choice([1, 2, None])) for i in range(300)]
    rows += [(300 + i, rows[7][1], None) for i in range(50)]
    rows += [(-1, None, 1), (-2, [None] + [0.5] * 11, 1), (-3, [float("nan")] * 12, 1), (-4, [0.1] * 11 + [float("-inf")], 2), (-5, [], 2)]
    if scale > 1:
        rows = [(i, v and [x and max(min(x, 131072.0), -131072.0) for x in v], label) for i, v, label in rows]
    table = spark.createDataFrame([(*r, "other", "columns") for r in rows], SCHEMA).repartition(5)
    assert {r[0]: tuple(r)[1:] for r in compress_vectors(table, n_entries=entries).collect()} == plain(rows, entries)


def test_trie_finds_the_nearest_entry():
    rng = np.random.default_rng(1)
    for high in (2, 5, 1 << 27):
        parts, entries = np.unique(rng.integers(-high, high, (700, 5)), axis=0), rng.integers(-high, high, (40, 5))
        distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
        best, distance = nearest_entries(parts, entries)
        assert (best == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_tables_without_usable_vectors(spark):
    for rows in [], [(1, None, 1, "", ""), (None, [None], None, None, None)]:
        assert compress_vectors(spark.createDataFrame(rows, SCHEMA)).count() == 0
