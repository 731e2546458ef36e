"""A plain-Python restatement of poll validation, flattening and the merge fold.

It reads the tables with DuckDB, handles one poll at a time in memory, and
shares no code with the Spark implementation; the tests compare the two on
small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import duckdb

DESCRIPTIONS = [
    ("evento", "descripcion_evento", "event"),
    ("clima", "descripcion_clima", "weather"),
    ("horario_corte", "descripcion_horario_de_corte", "closure_hours"),
    ("tipo_carretera", "descripcion_tipo_carretera", "road_type"),
    ("transitable_con_desvio", "descripcion_transitable_con_desvio", "detour"),
    ("restriccion_vehicular", "descripcion_restriccion_vehicular", "vehicle_restriction"),
    ("trabajos_conservacion", "descripcion_trabajos_conservacion_vial", "maintenance_work"),
]
TS = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$")
DEC = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")


def norm(x):
    return None if x is None else x.lower().strip()


def text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(float(v)) if isinstance(v, float) else str(v)
    return json.dumps(v, separators=(",", ":"))


def parse_ts(v):
    s = None if v is None else text(v).strip()
    if not s:
        return None, True
    if not TS.match(s):
        return None, False
    try:
        return dt.datetime.strptime(s.replace("T", " "), "%Y-%m-%d %H:%M:%S"), True
    except ValueError:
        return None, False


def parse_coord(v):
    s = None if v is None else text(v).strip()
    if not s:
        return None, True
    if not DEC.match(s):
        return None, False
    return round(float(s) * 1e5) / 1e5, True


def leaf(rec, obj, field):
    o = rec.get(obj)
    return text(o.get(field)) if isinstance(o, dict) else None


def record_ok(rec):
    if not isinstance(rec, dict):
        return False
    if leaf(rec, "estado", "codigo_estado") is None or leaf(rec, "estado", "descripcion_estado") is None:
        return False
    if any(leaf(rec, o, f) is None for o, f, _ in DESCRIPTIONS):
        return False
    return parse_ts(rec.get("fecha_registro_hora"))[1] and parse_coord(rec.get("latitud_inicio_seccion"))[1] and parse_coord(rec.get("longitud_inicio_seccion"))[1]


def usable(status, body):
    if status != 200 or body is None:
        return False
    try:
        arr = json.loads(body)
    except ValueError:
        return False
    return isinstance(arr, list) and len(arr) > 0 and all(record_ok(r) for r in arr)


def flatten(rec):
    def lab(a, b):
        return norm(f"{'None' if a is None else a} - {'None' if b is None else b}")

    sector = text(rec.get("descr_sector"))
    row = {
        "started_at": parse_ts(rec.get("fecha_registro_hora"))[0],
        "latitude": parse_coord(rec.get("latitud_inicio_seccion"))[0],
        "longitude": parse_coord(rec.get("longitud_inicio_seccion"))[0],
        "status": lab(leaf(rec, "estado", "codigo_estado"), leaf(rec, "estado", "descripcion_estado")),
        "section": lab(text(rec.get("inicio_seccion")), text(rec.get("fin_seccion"))),
        "sector": norm(sector) if sector else "",
    }
    for o, f, name in DESCRIPTIONS:
        row[name] = norm(leaf(rec, o, f))
    return row


def usable_snapshots(folder):
    """[(feed_id, polled_at, [flat records])] for the first landing of every usable poll, in poll order."""
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT feed_id, polled_at, landed_at, poll_id, http_status, body FROM read_parquet('{folder}/polls.parquet')"
    ).fetchall()
    first = {}
    for feed, polled, landed, pid, status, body in rows:
        k = (feed, polled)
        if k not in first or (landed, pid) < first[k][0]:
            first[k] = ((landed, pid), status, body)
    out = []
    for (feed, polled), (_, status, body) in sorted(first.items(), key=lambda kv: (kv[0][1], kv[0][0])):
        if usable(status, body):
            out.append((feed, polled, [flatten(r) for r in json.loads(body)]))
    return out


def fold(start_rows, snapshots):
    """Merge each snapshot in turn into a dict keyed by (feed, started_at, latitude, longitude)."""
    hist = {(r["feed_id"], r["started_at"], r["latitude"], r["longitude"]): dict(r) for r in start_rows}
    for feed, polled, recs in snapshots:
        snap = {}
        for r in recs:
            snap.setdefault((feed, r["started_at"], r["latitude"], r["longitude"]), r)
        for k, row in hist.items():
            if k[0] == feed and k not in snap and row["ended_at"] is None:
                row["ended_at"] = polled
        for k, r in snap.items():
            if k not in hist:
                hist[k] = {"feed_id": feed, "observed_at": polled, "ended_at": None, **r}
    return hist
