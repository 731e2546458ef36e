"""Ingest from files on disk: poll files that are empty, cut off or repeated, and legacy CSV files."""

import os

import pytest

from snaphist.plans import jobs
from snaphist.plans import queries as q
from snaphist.plans.store import read_latest
from snaphist.schema import LEGACY_CSV_HEADER
from snaphist.sources.archive import import_archive, quarantined_archive_rows, read_legacy_folder
from snaphist.sources.polls import poll_file_name
from snaphist.sources.sinks import write_history_csv


def put(root, name, text):
    os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
    with open(f"{root}/{name}", "w", newline="") as file:
        file.write(text)


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b.select(*a.columns)).isEmpty()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_bad_and_repeated_files_change_nothing(spark, data_dir, scratch, zone):
    """The cut-off, empty and repeated files are made up from the given polls."""
    folder = str(data_dir / "sf0.001")
    polls = spark.read.parquet(f"{folder}/polls.parquet").filter("http_status = 200 and body is not null")
    rows = polls.collect()
    for r in rows:
        put(scratch + "/polls", poll_file_name(r.feed_id, r.polled_at, r.landed_at, r.poll_id), r.body)
    first, day = min(rows, key=lambda r: r.polled_at), rows[0].polled_at.replace(year=2025)
    put(scratch + "/polls", poll_file_name(first.feed_id, first.polled_at, day, 900001), "[]")
    put(scratch + "/polls", poll_file_name(first.feed_id, day, day, 900002), "")
    put(scratch + "/polls", poll_file_name(first.feed_id, day.replace(year=2026), day, 900003), first.body[:300])
    os.makedirs(scratch + "/legacy")
    header = ",".join(title for _, title in LEGACY_CSV_HEADER)
    put(scratch + "/legacy", "1/history.csv", header + "\n")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = jobs.ingest_files_job(spark, scratch + "/legacy", scratch + "/polls", scratch + "/out")
        want = jobs.ingest_polls_job(spark, polls, scratch + "/want")
        assert same(found.history, want.history)
        rejected = {r.poll_id: r.file_name for r in read_latest(spark, scratch + "/out/rejected_polls").collect()}
        assert 900002 not in rejected and rejected[900003].startswith(f"{first.feed_id}/2026")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_legacy_files_are_read_by_their_headers(spark, scratch):
    """Lines are made up: another order of columns, odd texts, a repeated key and a bad date."""
    names = [title for _, title in LEGACY_CSV_HEADER]
    line = dict.fromkeys(names, "x") | {"fecha_consulta": "2023-01-02 00:00:00", "fecha_reporte": "2023-01-01 00:00:00", "fecha_fin": "", "latitud": "1.5", "longitud": "-2"}
    odd = line | {"sector": '" a, ""b""\n c "', "clima": ""}
    for feed, order in (7, names), (8, names[::-1]):
        lines = [odd, line, line | {"latitud": "9", "fecha_reporte": "soon"}]
        put(scratch + "/files", f"{feed}/h.csv", "\n".join(",".join(r[n] for n in order) for r in [dict(zip(names, names)), *lines]) + "\n")
    archive = read_legacy_folder(spark, scratch + "/files")
    found = import_archive(archive).orderBy("feed_id").collect()
    assert [(r.feed_id, r.latitude, r.longitude, r.sector, r.weather) for r in found] == [(f, 1.5, -2.0, ' a, "b"\n c ', "") for f in (7, 8)]
    assert sorted(r.row_no.file[-7:] for r in quarantined_archive_rows(archive).collect()) == ["7/h.csv", "8/h.csv"]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_an_export_can_be_imported(spark, data_dir, scratch, name):
    history = q.archive_history(spark, str(data_dir / name)).checkpoint()
    path, _ = write_history_csv(history, scratch + "/export")
    assert same(import_archive(read_legacy_folder(spark, path)), history)
