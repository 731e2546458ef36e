"""The one-job replay and ingest equal a plain poll-by-poll fold on small tables."""

import math

import pytest

import brute
from snaphist.plans import queries as q


def keyed(df):
    out = {}
    for r in df.collect():
        d = r.asDict()
        for c in ("latitude", "longitude"):
            if d[c] is not None and math.isnan(d[c]):
                d[c] = None
        k = (d["feed_id"], d["started_at"], d["latitude"], d["longitude"])
        assert k not in out, f"repeated key {k}"
        out[k] = d
    return out


def same(got, want):
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        for c in ("observed_at", "ended_at", "status", "section", "event", "weather", "sector", "maintenance_work"):
            assert g[c] == w[c], (k, c, g[c], w[c])


def test_usable_polls_match(spark, data_dir):
    path = str(data_dir / "odd")
    want = {(f, p) for f, p, _ in brute.usable_snapshots(path)}
    got = {(r["feed_id"], r["polled_at"]) for r in q.usable_polls(spark, path).filter("usable").collect()}
    assert got == want
