"""Poll bodies: parsing, validation and flattening of hand-made responses."""

import datetime as dt
import json
import os

from snaphist.operators.ingest import flatten_records
from snaphist.operators.keys import with_key
from snaphist.sources.polls import read_landed_files, read_snapshots, rejected_polls, snapshot_sizes, usable_polls

# A made-up feed record.
RECORD = {
    "fecha_registro_hora": "2024-03-01 08:00:00",
    "latitud_inicio_seccion": " -17.100004 ",
    "longitud_inicio_seccion": -66.2,
    "inicio_seccion": "Río Alto",
    "fin_seccion": "Peña Baja ",
    "descr_sector": None,
    "estado": {"codigo_estado": "E", "descripcion_estado": "NO TRANSITABLE POR CONFLICTOS SOCIALES"},
    "evento": {"descripcion_evento": " BLOQUEO "},
    "clima": {"descripcion_clima": "Despejado"},
    "horario_corte": {"descripcion_horario_de_corte": "Ninguno"},
    "tipo_carretera": {"descripcion_tipo_carretera": "Asfalto"},
    "transitable_con_desvio": {"descripcion_transitable_con_desvio": "Sin DESVÍO"},
    "restriccion_vehicular": {"descripcion_restriccion_vehicular": "Buses, camiones"},
    "trabajos_conservacion": {"descripcion_trabajos_conservacion_vial": "Ninguno"},
    "usuario_registro": "op_0001",
}


def polls(spark, bodies, status=200):
    rows = []
    for i, body in enumerate(bodies):
        t = dt.datetime(2024, 3, 1, 10) + dt.timedelta(hours=2 * i)
        rows.append((i, 1, t, t, f"f/{i}.json", status if i else 200, body))
    return spark.createDataFrame(rows, "poll_id bigint, feed_id bigint, polled_at timestamp_ntz, landed_at timestamp_ntz, file_name string, http_status int, body string")


def test_good_record_flattens(spark):
    df = polls(spark, [json.dumps([RECORD])])
    row = flatten_records(df).first()
    assert row["latitude"] == -17.1 and row["longitude"] == -66.2
    assert row["status"] == "e - no transitable por conflictos sociales"
    assert row["section"] == "río alto - peña baja"
    assert (row["event"], row["detour"], row["vehicle_restriction"], row["sector"]) == ("bloqueo", "sin desvío", "buses, camiones", "")
    assert row["started_at"] == dt.datetime(2024, 3, 1, 8)


def test_bad_bodies_are_unusable(spark):
    no_weather = dict(RECORD, clima=None)
    comma = dict(RECORD, latitud_inicio_seccion="-17,1")
    bodies = [json.dumps([RECORD]), "[]", '{"message": "x"}', "<html>502</html>", json.dumps([no_weather]),
              '[{"fecha_registro_hora": "2024', None, json.dumps([comma]), json.dumps([RECORD, 5])]
    verdicts = {r["poll_id"]: r["usable"] for r in usable_polls(polls(spark, bodies)).collect()}
    assert verdicts == {0: True, **{i: False for i in range(1, len(bodies))}}
    reasons = {r["poll_id"]: r["reason"] for r in rejected_polls(polls(spark, bodies)).collect()}
    assert reasons[1] == "empty array" and reasons[2] == "not an array" and reasons[4] == "malformed record"


def test_sizes_and_snapshots(spark):
    bodies = [json.dumps([RECORD, RECORD]), "[]", '{"message": "x"}', json.dumps([RECORD, "text"])]
    sizes = {r["poll_id"]: r["n_records"] for r in snapshot_sizes(polls(spark, bodies)).collect()}
    assert sizes == {0: 2, 1: 0, 2: None, 3: 2}
    snaps = read_snapshots(polls(spark, bodies)).collect()
    assert len(snaps) == 4
    odd = [r for r in snaps if r["poll_id"] == 3 and r["src_ord"] == 1][0]
    assert all(odd[c] is None for c in ("fecha_registro_hora", "latitud", "estado_code"))
    first = [r for r in snaps if r["poll_id"] == 0 and r["src_ord"] == 0][0]
    assert first["longitud"] == "-66.2" and first["latitud"] == " -17.100004 "


def test_redelivered_file_counts_once(spark):
    body = json.dumps([RECORD])
    t = dt.datetime(2024, 3, 1, 10)
    rows = [(1, 1, t, t + dt.timedelta(minutes=1), "f/a.json", 200, body), (2, 1, t, t + dt.timedelta(days=1), "f/a.json", 200, body)]
    df = spark.createDataFrame(rows, "poll_id bigint, feed_id bigint, polled_at timestamp_ntz, landed_at timestamp_ntz, file_name string, http_status int, body string")
    assert [r["poll_id"] for r in usable_polls(df).collect()] == [1]
    assert flatten_records(df).count() == 1


def test_blank_times_are_usable_and_trailing_text_is_not(spark):
    body = json.dumps([RECORD])
    bodies = [body, json.dumps([dict(RECORD, fecha_registro_hora=" ")]), json.dumps([dict(RECORD, fecha_registro_hora=None)]), body + " <html>", "[1],[2]"]
    df = polls(spark, bodies, status=200)
    assert {r["poll_id"]: r["usable"] for r in usable_polls(df).collect()} == {0: True, 1: True, 2: True, 3: False, 4: False}
    assert {r["poll_id"]: r["n_records"] for r in snapshot_sizes(df).collect()} == {0: 1, 1: 1, 2: 1, 3: None, 4: None}


def test_numbers_keep_their_text(spark):
    body = json.dumps([RECORD]).replace("-66.2", "-66.20").replace('" -17.100004 "', "0.0001")
    df = polls(spark, [body])
    row = read_snapshots(df).first()
    assert (row["latitud"], row["longitud"]) == ("0.0001", "-66.20")
    assert usable_polls(df).first()["usable"]


def test_huge_coordinates_stay_apart(spark):
    far = [dict(RECORD, latitud_inicio_seccion=x) for x in ("99999999999999999999", "88888888888888888888", "99999999999999999999")]
    keys = with_key(flatten_records(polls(spark, [json.dumps(far)])))
    assert keys.select("_k").distinct().count() == 2


def test_a_response_landed_twice_counts_once(spark, scratch):
    for i, folder in enumerate(["first", "again"]):
        os.makedirs(f"{scratch}/{folder}")
        path = f"{scratch}/{folder}/20240301T100000.json"
        with open(path, "w") as f:
            f.write("[]")
        os.utime(path, (1_709_301_700 + i, 1_709_301_700 + i))
    landed = read_landed_files(spark, f"{scratch}/*", 3)
    rows = sorted(landed.collect(), key=lambda r: r["landed_at"])
    assert len({r["poll_id"] for r in rows}) == 2
    assert [str(r["landed_at"]) for r in rows] == ["2024-03-01 10:01:40", "2024-03-01 10:01:41"]
    assert [r["poll_id"] for r in rejected_polls(landed).collect()] == [rows[0]["poll_id"]]


def test_snapshot_rows_carry_the_poll_time_and_stay_open(spark):
    """The poll and its records are made up; the second copy of the file landed later."""
    import json

    from rows import ts
    from snaphist.operators.ingest import stamp_snapshot
    from snaphist.schema import DESCRIPTION_FIELDS

    record = {o: {f: " Some Text"} for o, f in DESCRIPTION_FIELDS.items()} | {
        "estado": {"codigo_estado": "E", "descripcion_estado": "Closed "}, "fecha_registro_hora": "2024-01-01T08:00:00",
        "latitud_inicio_seccion": " -16.123456", "longitud_inicio_seccion": -68, "inicio_seccion": "A", "fin_seccion": None,
    }
    body, polled = json.dumps([record, record | {"fecha_registro_hora": ""}]), ts("2024-01-01 10:00:00")
    schema = "poll_id long, feed_id long, polled_at timestamp_ntz, landed_at timestamp_ntz, file_name string, http_status int, body string"
    polls = spark.createDataFrame([(n, 3, polled, ts(f"2024-01-01 1{n}:00:00"), "f", 200, body) for n in (1, 2)], schema)
    found = stamp_snapshot(polls).orderBy("src_ord").collect()
    assert [(r.src_ord, r.feed_id, r.polled_at, r.observed_at, r.ended_at, r.started_at) for r in found] == [
        (0, 3, polled, polled, None, ts("2024-01-01 08:00:00")), (1, 3, polled, polled, None, None),
    ]
    assert (found[0].latitude, found[0].longitude, found[0].status, found[0].section) == (-16.12346, -68.0, "e - closed", "a - none")
    assert (found[0].sector, found[0].weather) == ("", "some text")
