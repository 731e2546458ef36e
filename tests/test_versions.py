"""Incident versions, transitions, corrected incidents, clearance curves and map differences against plain Python."""

import datetime as dt
from collections import defaultdict
from itertools import groupby

import pytest
from brute import fold, usable_snapshots
from rows import history, history_row

from snaphist.operators.corrections import merge_corrected_incidents
from snaphist.plans import queries as q


def runs(folder, values):
    """{key: [[first poll, end, values]]} by going through the polls one at a time."""
    found, current = defaultdict(list), {}
    for feed, group in groupby(sorted(usable_snapshots(folder), key=lambda s: s[:2]), key=lambda s: s[0]):
        current = {}
        for _, polled, records in group:
            listed = {}
            for r in records:
                listed.setdefault((feed, r["started_at"], r["latitude"], r["longitude"]), values(r))
            for key in [k for k in current if listed.get(k) != current[k][2]]:
                current.pop(key)[1] = polled
            for key, value in listed.items():
                if key not in current:
                    current[key] = [polled, None, value]
                    found[key].append(current[key])
    return found


def test_rows_of_a_corrected_incident_become_one(spark):
    """Chains of four rows, of two rows that meet in one poll, and rows that must stay apart; all made up."""
    at = lambda h: f"2024-01-01 {h:02}:00:00"
    row = lambda observed, ended, lat, section="A - b", started=at(0), feed=1: history_row(feed, observed, started, ended, lat, 1.0, "x", section)
    rows = [
        row(at(1), at(3), 4.0), row(at(3), at(5), 3.0, " a - B "), row(at(5), at(7), 2.0), row(at(7), None, 1.0),
        row(at(2), at(4), 9.0), row(at(4), at(6), 8.0), row(at(4), at(8), 7.0), row(at(1), at(9), 6.0),
        row(at(3), at(4), 5.0, started=None), row(at(4), at(5), 5.5, started=None), row(at(3), at(4), 4.5, "other"), row(at(3), at(4), 4.0, feed=2),
        row(None, at(20), None),
    ]
    found = sorted((r.n_rows, r.latitude or 0, r.first_observed_at and r.first_observed_at.hour, r.ended_at and r.ended_at.hour) for r in merge_corrected_incidents(history(spark, rows)).collect())
    assert found == sorted([(4, 1.0, 1, None), (3, 7.0, 2, 8), (1, 6.0, 1, 9), (1, 5.0, 3, 4), (1, 5.5, 4, 5), (1, 4.5, 3, 4), (1, 4.0, 3, 4), (1, 0, None, 20)])


def live_rows(spark, folder):
    start = [r.asDict() for r in q.archive_history(spark, folder).collect()]
    return list(fold(start, usable_snapshots(folder)).values())
