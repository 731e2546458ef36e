"""Import of legacy archive rows, code lookup and union, on rows made up for the tests."""

from rows import history, ts

from snaphist.operators.ingest import decode_codes
from snaphist.schema import ARCHIVE_COLUMN_MAP
from snaphist.sources.archive import import_archive, quarantined_archive_rows, read_history_typed


def archive(spark, rows):
    """rows: (observed, started, ended, latitude, longitude, weather), numbered from 1."""
    names = ["observed_at", "started_at", "ended_at", "latitude", "longitude", "weather"]
    schema = "row_no long, feed_id long, " + ", ".join(f"{c} string" for c in ARCHIVE_COLUMN_MAP.values())
    data = [(n, 1, *[dict(zip(names, r)).get(c, " Text ") for c in ARCHIVE_COLUMN_MAP]) for n, r in enumerate(rows, 1)]
    return spark.createDataFrame(data, schema)


def test_archive_rows_become_typed_history(spark):
    seen, start = "2023-05-02 10:00:00", "2023-05-01 08:30:00"
    rows = archive(spark, [
        (seen, start, "", " -16.5 ", "-68.123456", "Rain"),
        (seen, start, "NA", "-16.50000", "-68.12346", "the same key again"),
        (seen, start, "", "-16,5", "-68.1", "comma decimal"),
        (seen, "null", None, "NA", "", None),
        (seen, "soon", "", "-16.5", "-68.1", "no date"),
        (seen, start, "2023-04-01 00:00:00", "99999999999999999999", "0", "an end before the start"),
    ])
    found = {r.weather: r for r in import_archive(rows).collect()}
    assert set(found) == {"Rain", "", "an end before the start"}
    first, empty, early = found["Rain"], found[""], found["an end before the start"]
    assert (first.started_at, first.ended_at, first.latitude, first.longitude) == (ts(start), None, -16.5, -68.12346)
    assert first.section == " Text "
    assert (empty.observed_at, empty.started_at, empty.ended_at, empty.latitude, empty.longitude) == (ts(seen), None, None, None, None)
    assert early.ended_at == ts("2023-04-01 00:00:00") and early.latitude == 1e20
    assert {r.row_no for r in quarantined_archive_rows(rows).collect()} == {3, 5}


def test_codes_without_a_label_are_dropped(spark):
    snapshots = spark.createDataFrame([(1, 0, "A"), (1, 1, None), (2, 0, "X"), (2, 1, "A")], "poll_id long, src_ord int, estado_code string")
    codes = spark.createDataFrame([("A", "open"), ("B", "closed")], "code string, label string")
    assert {tuple(r) for r in decode_codes(snapshots, codes).collect()} == {(1, 0, "A", "open"), (2, 1, "A", "open")}


def test_reports_read_missing_tokens_as_null_and_round_nothing(spark):
    rows = archive(spark, [
        ("2023-05-02 10:00:00", "NA", "n/a", " -16.1234567 ", "null", "NA"),
        ("2023-05-02", "2023-05-01 08:30:00", "", "-16,5", "", " Rain "),
    ])
    one, two = read_history_typed(rows).orderBy("row_no").collect()
    assert (one.row_no, one.feed_id, one.observed_at, one.started_at, one.ended_at) == (1, 1, ts("2023-05-02 10:00:00"), None, None)
    assert (one.latitude, one.longitude, one.weather, one.section) == (-16.1234567, None, None, " Text ")
    assert (two.observed_at, two.started_at, two.latitude, two.longitude, two.weather) == (None, ts("2023-05-01 08:30:00"), None, None, " Rain ")
