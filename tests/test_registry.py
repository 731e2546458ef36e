"""Lasting ids against plain Python, in one run and in several."""

import pytest
from brute import usable_snapshots

from snaphist.plans import jobs
from snaphist.plans import queries as q
from snaphist.schema import KEY_COLUMNS


def plain_ids(spark, folder):
    """{key: (id, poll_id)} by going through the history, then the polls as they landed."""
    last = lambda v: (v is None, v)
    order = lambda r: tuple(last(r[c]) for c in ("started_at", "section", "latitude", "longitude"))
    arrivals = [(None, sorted((r.asDict() for r in q.archive_history(spark, folder).collect()), key=order))]
    landed = {}
    for r in spark.read.parquet(f"{folder}/polls.parquet").select("feed_id", "polled_at", "landed_at", "poll_id").collect():
        landed[r.feed_id, r.polled_at] = min(landed.get((r.feed_id, r.polled_at), (r.landed_at, r.poll_id)), (r.landed_at, r.poll_id))
    for feed, polled, records in sorted(usable_snapshots(folder), key=lambda s: landed[s[:2]]):
        first = {}
        for r in records:
            first.setdefault(tuple(r[c] for c in KEY_COLUMNS[1:]), r | {"feed_id": feed})
        arrivals.append((landed[feed, polled][1], sorted(first.values(), key=order)))
    ids, highest = {}, {}
    for poll, rows in arrivals:
        for r in rows:
            key = tuple(r[c] for c in KEY_COLUMNS)
            if key not in ids:
                highest[key[0]] = highest.get(key[0], 0) + 1
                ids[key] = (highest[key[0]], poll)
    return ids


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_ids_follow_the_order_of_arrival(spark, data_dir, name):
    folder = str(data_dir / name)
    found = {tuple(r)[:4]: (r.id, r.poll_id) for r in q.stable_incident_ids(spark, folder).collect()}
    assert found == plain_ids(spark, folder)


def test_ids_stay_when_more_polls_land(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.001")
    history, polls = q.archive_history(spark, folder), q.table(spark, folder, "polls")
    middle = sorted(r.landed_at for r in polls.select("landed_at").collect())[polls.count() // 2]
    registries = []
    for part in (polls.filter(polls.landed_at <= middle), polls, polls):
        rows = jobs.register_ids_job(history, jobs.land_polls(part), scratch + "/ids").collect()
        registries.append({tuple(r) for r in rows})
        assert len(rows) == len(registries[-1])
    assert registries[0] < registries[1] == registries[2]
    assert {r[:4]: r[4:] for r in registries[2]} == plain_ids(spark, folder)
