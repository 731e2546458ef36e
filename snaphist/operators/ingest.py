"""From landed polls to flat, typed snapshot rows.

``flatten_records`` picks the nested leaves of each record of a usable poll,
renames them to history attributes and normalises them; ``stamp_snapshot``
adds the poll time as ``observed_at`` and an open end.  Everything is a
projection of the parsed body, so it runs map-side with no shuffle apart from
choosing the first landing of a redelivered file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaphist.functions.parse import parse_coordinate, parse_timestamp
from snaphist.functions.text import join_labels, normalize_text, text_or_empty
from snaphist.schema import ATTRIBUTE_COLUMNS, DESCRIPTION_ATTRIBUTES, DESCRIPTION_FIELDS, HISTORY_COLUMNS
from snaphist.sources.polls import parse_bodies

RECORD_COLUMNS = ["feed_id", "polled_at", "src_ord", "started_at", "latitude", "longitude", *ATTRIBUTE_COLUMNS]


def first_landing_ids(polls: DataFrame) -> DataFrame:
    """poll_id of the first landing of every poll (earliest landed_at, then lowest poll_id).

    Reads only metadata columns; the result has one small row per poll.
    """
    pick = F.min(F.struct("landed_at", "poll_id")).alias("p")
    return polls.groupBy("feed_id", "polled_at").agg(pick).select(F.col("p.poll_id").alias("poll_id"))


def flatten_parsed(parsed: DataFrame, extra: list[str] | None = None, keep_unusable: bool = False) -> DataFrame:
    """Explode the records of usable parsed polls into flat history attributes.

    With ``keep_unusable`` every poll row is kept: an unusable poll gives one
    row with null ``src_ord`` and null attributes, so one pass yields both the
    verdict of every poll and the records of the usable ones.
    """
    extra = extra or []
    r = F.col("r")
    if keep_unusable:
        exploded = parsed.select(
            "feed_id", "polled_at", *extra,
            F.posexplode_outer(F.when(F.col("usable"), F.col("records"))).alias("src_ord", "r"),
        )
    else:
        # No filter on ``usable``: the optimizer would push it, and with it the
        # parse, below a repartition that spreads the bodies over the cores.
        exploded = parsed.select(
            "feed_id", "polled_at", *extra,
            F.posexplode(F.when(F.col("usable"), F.col("records"))).alias("src_ord", "r"),
        )
    cols = {
        "started_at": parse_timestamp(r["fecha_registro_hora"])[0],
        "latitude": parse_coordinate(r["latitud_inicio_seccion"])[0],
        "longitude": parse_coordinate(r["longitud_inicio_seccion"])[0],
        "status": join_labels(r["estado"]["codigo_estado"], r["estado"]["descripcion_estado"]),
        "section": join_labels(r["inicio_seccion"], r["fin_seccion"]),
        "sector": text_or_empty(r["descr_sector"]),
    }
    for obj, attr in DESCRIPTION_ATTRIBUTES.items():
        cols[attr] = normalize_text(r[obj][DESCRIPTION_FIELDS[obj]])
    return exploded.select(
        "feed_id",
        "polled_at",
        *extra,
        F.col("src_ord").cast("int").alias("src_ord"),
        *[cols[c].alias(c) for c in RECORD_COLUMNS[3:]],
    )


def flatten_records(polls: DataFrame) -> DataFrame:
    """One flat row per record of every usable poll (first landing of each poll).

    Repeated records are kept; ``src_ord`` is the record's array position.
    """
    # Parse where the bodies are read, then drop redelivered copies: joining the
    # raw bodies first would shuffle them and parse them in fewer, larger tasks.
    parsed = parse_bodies(polls, keep=["poll_id", "feed_id", "polled_at", "http_status"])
    flat = flatten_parsed(parsed, extra=["poll_id"])
    return flat.join(first_landing_ids(polls), "poll_id", "left_semi").drop("poll_id")


def stamp(records: DataFrame) -> DataFrame:
    """Snapshot rows: records stamped with ``observed_at`` = poll time and an open end."""
    return records.withColumns(
        {"observed_at": F.col("polled_at"), "ended_at": F.lit(None).cast("timestamp_ntz")}
    ).select("polled_at", "src_ord", *HISTORY_COLUMNS)


def stamp_snapshot(polls: DataFrame) -> DataFrame:
    """Flat records of every usable poll as snapshot rows, plus polled_at and src_ord."""
    return stamp(flatten_records(polls))


def decode_codes(snapshots: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace status codes with their labels; records with a null or unknown code are dropped.

    The lookup is a short code list, which Spark broadcasts by its size.
    """
    lookup = codes.select(F.col("code"), F.col("label"))
    return snapshots.join(lookup, snapshots["estado_code"] == lookup["code"], "inner").select(
        "poll_id", "src_ord", "code", "label"
    )
