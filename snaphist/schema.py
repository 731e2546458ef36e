"""Column names, schemas and the road-incident preset.

The history table holds one row per incident key.  An incident has no source
id; it is identified within its feed by its report time and its coordinates,
so the key is ``(feed_id, started_at, latitude, longitude)`` with missing
parts comparing equal.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY_COLUMNS = ["feed_id", "started_at", "latitude", "longitude"]

ATTRIBUTE_COLUMNS = [
    "status",
    "section",
    "event",
    "weather",
    "closure_hours",
    "road_type",
    "detour",
    "vehicle_restriction",
    "sector",
    "maintenance_work",
]

HISTORY_COLUMNS = [
    "feed_id",
    "observed_at",
    "started_at",
    "ended_at",
    "latitude",
    "longitude",
    *ATTRIBUTE_COLUMNS,
]

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        *[T.StructField(c, T.StringType()) for c in ATTRIBUTE_COLUMNS],
    ]
)

# Coordinates are kept to this many decimals everywhere, so that a key read
# from the archive and the same key read from a poll compare equal.
COORDINATE_SCALE = 5

# Legacy archive columns (text) -> history columns.
ARCHIVE_COLUMN_MAP = {
    "observed_at": "fecha_consulta",
    "started_at": "fecha_reporte",
    "ended_at": "fecha_fin",
    "latitude": "latitud",
    "longitude": "longitud",
    "status": "estado",
    "section": "seccion",
    "event": "evento",
    "weather": "clima",
    "closure_hours": "horario_de_corte",
    "road_type": "tipo_de_carretera",
    "detour": "alternativa_de_circulacion_o_desvios",
    "vehicle_restriction": "restriccion_vehicular",
    "sector": "sector",
    "maintenance_work": "trabajos_de_conservacion_vial",
}
ARCHIVE_DATE_COLUMNS = ["observed_at", "started_at", "ended_at"]
ARCHIVE_COORDINATE_COLUMNS = ["latitude", "longitude"]

# Header of the legacy CSV export, in its fixed order (history column, header).
LEGACY_CSV_HEADER = [
    ("observed_at", "fecha_consulta"),
    ("started_at", "fecha_reporte"),
    ("ended_at", "fecha_fin"),
    ("latitude", "latitud"),
    ("longitude", "longitud"),
    ("status", "estado"),
    ("section", "sección"),
    ("event", "evento"),
    ("weather", "clima"),
    ("closure_hours", "horario_de_corte"),
    ("road_type", "tipo_de_carretera"),
    ("detour", "alternativa_de_circulación_o_desvios"),
    ("vehicle_restriction", "restricción_vehicular"),
    ("sector", "sector"),
    ("maintenance_work", "trabajos_de_conservación_vial"),
]

# Leaves of one feed record, all read as text.  Nested objects hold a single
# description (or, for the status, a code and a description).
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("fecha_registro_hora", T.StringType()),
        T.StructField("latitud_inicio_seccion", T.StringType()),
        T.StructField("longitud_inicio_seccion", T.StringType()),
        T.StructField("inicio_seccion", T.StringType()),
        T.StructField("fin_seccion", T.StringType()),
        T.StructField("descr_sector", T.StringType()),
        T.StructField(
            "estado",
            T.StructType(
                [
                    T.StructField("codigo_estado", T.StringType()),
                    T.StructField("descripcion_estado", T.StringType()),
                ]
            ),
        ),
        T.StructField("evento", T.StructType([T.StructField("descripcion_evento", T.StringType())])),
        T.StructField("clima", T.StructType([T.StructField("descripcion_clima", T.StringType())])),
        T.StructField(
            "horario_corte",
            T.StructType([T.StructField("descripcion_horario_de_corte", T.StringType())]),
        ),
        T.StructField(
            "tipo_carretera",
            T.StructType([T.StructField("descripcion_tipo_carretera", T.StringType())]),
        ),
        T.StructField(
            "transitable_con_desvio",
            T.StructType([T.StructField("descripcion_transitable_con_desvio", T.StringType())]),
        ),
        T.StructField(
            "restriccion_vehicular",
            T.StructType([T.StructField("descripcion_restriccion_vehicular", T.StringType())]),
        ),
        T.StructField(
            "trabajos_conservacion",
            T.StructType(
                [T.StructField("descripcion_trabajos_conservacion_vial", T.StringType())]
            ),
        ),
    ]
)

# Nested object -> the description leaf that becomes a history attribute.
DESCRIPTION_FIELDS = {
    "evento": "descripcion_evento",
    "clima": "descripcion_clima",
    "horario_corte": "descripcion_horario_de_corte",
    "tipo_carretera": "descripcion_tipo_carretera",
    "transitable_con_desvio": "descripcion_transitable_con_desvio",
    "restriccion_vehicular": "descripcion_restriccion_vehicular",
    "trabajos_conservacion": "descripcion_trabajos_conservacion_vial",
}

# Snapshot leaf column (as read by read_snapshots) -> history attribute.
DESCRIPTION_ATTRIBUTES = {
    "evento": "event",
    "clima": "weather",
    "horario_corte": "closure_hours",
    "tipo_carretera": "road_type",
    "transitable_con_desvio": "detour",
    "restriccion_vehicular": "vehicle_restriction",
    "trabajos_conservacion": "maintenance_work",
}

# Status that the daily report counts as a social conflict (exact match).
CONFLICT_STATUSES = ["e - no transitable por conflictos sociales"]
CONFLICT_CLASS = "conflicto"
OTHER_CLASS = "no_conflicto"
CLASSES = [CONFLICT_CLASS, OTHER_CLASS]

# Substring that the map timeline uses to pick conflict incidents.
CONFLICT_SUBSTRING = "conflictos"

# Missing-value tokens that the report readers turn into nulls.
MISSING_TOKENS = ["", "NA", "n/a", "null"]

# Fixed offset of the feeds' local wall-clock time.
LOCAL_OFFSET = "-04:00"
