"""Landed poll bodies: parse, validate and explode them into records.

A poll body is the raw response text of one request to a feed.  A good body is
a JSON array of objects.  Anything else (an error object, an HTML error page,
a cut-off array, an empty array, a record with a missing description or an
unreadable time or coordinate) must change nothing in the history, because an
incident closes when a poll no longer lists it: a bad poll would close every
open incident at once.  So a poll is applied whole or not at all.

Parsing is done once per body, JVM-side, with ``from_json`` against a declared
schema; the array is validated with higher-order functions before it is
exploded, so no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaphist.functions.parse import parse_coordinate, parse_timestamp
from snaphist.functions.timecols import to_wall_clock
from snaphist.schema import DESCRIPTION_FIELDS, RECORD_SCHEMA

POLL_META = ["poll_id", "feed_id", "polled_at", "landed_at"]

# Flat leaf columns of a record as read_snapshots gives them: (name, path).
SNAPSHOT_LEAVES = [
    ("fecha_registro_hora", "fecha_registro_hora"),
    ("latitud", "latitud_inicio_seccion"),
    ("longitud", "longitud_inicio_seccion"),
    ("inicio_seccion", "inicio_seccion"),
    ("fin_seccion", "fin_seccion"),
    ("descr_sector", "descr_sector"),
    ("estado_code", "estado.codigo_estado"),
    ("estado_label", "estado.descripcion_estado"),
    *[(obj, f"{obj}.{leaf}") for obj, leaf in DESCRIPTION_FIELDS.items()],
]


#: The most bodies that one task should parse. Bodies are far larger than the files that hold them.
BODIES_PER_TASK = 256
#: With more tasks than this, Spark gathers all bodies of a file part in memory before it deals them out.
MOST_TASKS = 200


def deal_out(polls: DataFrame, tasks: int) -> DataFrame:
    """Spread polls over so many tasks by all that names them.

    Without columns to go by, Spark would first sort the bodies of every file part in memory.
    """
    return polls.repartition(tasks, *[c for c in polls.columns if c != "body"])


def read_polls(spark: SparkSession, path: str) -> DataFrame:
    """Read the landed-poll table (one row per landed file), spread for parsing.

    Tasks get about the same number of polls until there are :data:`MOST_TASKS` of them, so that
    what one of them sorts or holds stays small. The number of rows is in the files' footers.
    """
    polls = spark.read.parquet(path)
    tasks = max(min(-(-polls.count() // BODIES_PER_TASK), MOST_TASKS), spark.sparkContext.defaultParallelism)
    return deal_out(polls, tasks) if polls.rdd.getNumPartitions() < tasks else polls


def spread_for_parsing(polls: DataFrame) -> DataFrame:
    """Spread poll rows over every core when the scan yields fewer partitions than that.

    Parsing bodies is the costly step of ingest.  A large table split into
    many files or row groups already scans in parallel and is left alone; a
    table stored as one large row group would otherwise be parsed by a
    single task.
    """
    cores = polls.sparkSession.sparkContext.defaultParallelism
    if polls.rdd.getNumPartitions() < cores:
        return deal_out(polls, cores)
    return polls


def read_landed_files(spark: SparkSession, path: str, feed_id: int) -> DataFrame:
    """Read raw poll files landed as ``<yyyyMMddTHHmmss>.json`` into the poll-table layout.

    Each file holds one complete response body.  The poll time comes from the
    file name (it is fixed before the request is sent); the landing time from
    the file's modification time, as local wall-clock time. A response delivered
    twice is two files with an id each, of which the first to land counts.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("body"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("mtime"),
    )
    stamp = F.regexp_extract("file_name", r"(\d{8}T\d{6})", 1)
    polled = F.to_timestamp_ntz(stamp, F.lit("yyyyMMdd'T'HHmmss"))
    return raw.select(
        F.xxhash64("file_path", "mtime").alias("poll_id"),
        F.lit(feed_id).cast("bigint").alias("feed_id"),
        polled.alias("polled_at"),
        to_wall_clock("mtime").alias("landed_at"),
        "file_name",
        F.lit(200).alias("http_status"),
        "body",
    )


#: ``<feed id>/<poll time>_<landing time>_<poll id>.json``, times as digits with a T in the middle.
POLL_FILE = r"/(\d+)/(\d{8}T\d{6,12})_(\d{8}T\d{6,12})_(\d+)\.json$"


def poll_file_name(feed_id: int, polled_at: dt.datetime, landed_at: dt.datetime, poll_id: int) -> str:
    """Path of a poll file inside the folder that :func:`read_poll_files` reads."""
    return f"{feed_id}/{polled_at:%Y%m%dT%H%M%S%f}_{landed_at:%Y%m%dT%H%M%S%f}_{poll_id}.json"


def _digits_to_time(c: Column) -> Column:
    text = F.regexp_replace(c, r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)(\d*)$", "$1-$2-$3 $4:$5:$6.$7")
    return text.try_cast("timestamp_ntz")


def read_poll_files(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Read a tree of landed poll files, or follow it as a stream, in the layout of the poll table.

    A file is one poll, whatever line breaks it holds. Its path tells feed, poll time, landing
    time and poll id, see :data:`POLL_FILE`; the times are wall-clock times and no time zone
    shifts them. Files with other names are ignored, and so are
    files without a byte, for which Spark gives no row.
    """
    reader = spark.readStream if stream else spark.read
    files = reader.option("wholetext", True).option("recursiveFileLookup", True).option("pathGlobFilter", "*.json").text(path)
    file = F.col("_metadata.file_path")
    named = files.select(F.col("value").alias("body"), *[F.regexp_extract(file, POLL_FILE, n).alias(f"_{n}") for n in range(5)])
    return named.filter("_0 <> ''").select(
        F.col("_4").cast("bigint").alias("poll_id"),
        F.col("_1").cast("bigint").alias("feed_id"),
        _digits_to_time(F.col("_2")).alias("polled_at"),
        _digits_to_time(F.col("_3")).alias("landed_at"),
        F.substring("_0", 2, 1 << 30).alias("file_name"),
        F.lit(200).alias("http_status"),
        "body",
    )


#: A field with a number, which is read as its text: as a number, 0.0001 would come back as 1.0E-4.
NUMBER_FIELD = r'"(?<=[A-Za-z_]")(\s*:\s*)(-?[0-9][0-9.eE+-]*)(?=\s*[,}])'
#: A number that may come back as another text. Other bodies need no rewriting, which takes as long as parsing them.
CHANGING_NUMBER = r'"\s*+:\s*+(?=[-0-9])(?!-?[1-9][0-9]{0,6}+\.(?:0|[0-9]{0,7}[1-9])\s*+[,}])'

#: Texts that are readable as they are, which spares most records the full parse of a time or coordinate.
PLAIN_TIME = r"^[12]\d{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d$"
PLAIN_DECIMAL = r"^-?\d{1,9}\.\d{1,9}$"


def _record_ok(r: Column) -> Column:
    """True when one parsed record may enter the history."""
    ok = r.isNotNull() & r["estado"]["codigo_estado"].isNotNull() & r["estado"]["descripcion_estado"].isNotNull()
    for obj, leaf in DESCRIPTION_FIELDS.items():
        ok = ok & r[obj][leaf].isNotNull()
    ok = ok & (r["fecha_registro_hora"].rlike(PLAIN_TIME) | parse_timestamp(r["fecha_registro_hora"])[1])
    for c in ("latitud_inicio_seccion", "longitud_inicio_seccion"):
        ok = ok & (r[c].rlike(PLAIN_DECIMAL) | parse_coordinate(r[c])[1])
    return ok


def is_one_array(body: Column) -> Column:
    """Whether a body is one JSON array and nothing else."""
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.coalesce(body.rlike(r"^\s*\[") & alone, F.lit(False))


def array_length(body: Column) -> Column:
    """Elements of a body that is one JSON array and nothing else; null for any other."""
    return F.when(is_one_array(body), F.json_array_length(body))


def parse_bodies(polls: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse every body once and judge the poll.

    Adds ``n_records`` (array length, null when the body is not a JSON array),
    ``records`` (the parsed array; non-object elements become null records),
    ``usable`` and ``reason`` (the first failed test, null when usable).
    """
    keep = keep if keep is not None else [c for c in polls.columns if c != "body"]
    is_array = F.col("_array")
    numbers_as_text = F.regexp_replace("body", NUMBER_FIELD, '"$1"$2"')
    body = F.when(F.col("body").rlike(CHANGING_NUMBER), numbers_as_text).otherwise(F.col("body"))
    whole = F.from_json(body, T.ArrayType(RECORD_SCHEMA))
    # from_json nulls the whole array when one element is not an object; only
    # then fall back to reading element by element (coalesce short-circuits).
    by_element = F.transform(F.from_json(body, T.ArrayType(T.StringType())), lambda e: F.from_json(e, RECORD_SCHEMA))
    # Each step uses the column of the one before, so that a body is read once for each.
    parsed = polls.select(*keep, "body", is_one_array(F.col("body")).alias("_array"))
    parsed = parsed.select(*keep, "body", "_array", F.when(is_array, whole).alias("_whole"))
    length = F.when(F.col("_whole").isNotNull(), F.size("_whole")).when(is_array, F.json_array_length("body"))
    parsed = parsed.select(*keep, length.alias("n_records"), "_whole", F.coalesce("_whole", F.when(is_array, by_element)).alias("records"))
    all_objects = F.col("_whole").isNotNull() & F.forall("_whole", lambda r: r.isNotNull())
    reason = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("status"))
        .when(F.col("n_records").isNull(), F.lit("not an array"))
        .when(F.col("n_records") == 0, F.lit("empty array"))
        .when(~all_objects, F.lit("malformed record"))
        .when(~F.forall("records", _record_ok), F.lit("malformed record"))
    )
    if "http_status" not in keep:
        raise ValueError("parse_bodies needs the http_status column")
    return parsed.withColumn("reason", reason).withColumn("usable", F.col("reason").isNull()).drop("_whole")


def read_snapshots(polls: DataFrame) -> DataFrame:
    """One row per element of every body that is a JSON array, all leaves as text.

    Unusable polls and redelivered files are included; ``src_ord`` is the
    0-based array position.  A JSON number is given as its text; absent or
    null fields (or a null object) give null; an element that is not an
    object gives a row of nulls.
    """
    parsed = parse_bodies(polls, keep=["poll_id", "feed_id", "polled_at", "http_status"])
    exploded = parsed.select(
        "poll_id", "feed_id", "polled_at", F.posexplode("records").alias("src_ord", "r")
    )
    return exploded.select(
        "poll_id",
        F.col("src_ord").cast("int").alias("src_ord"),
        "feed_id",
        "polled_at",
        *[F.col("r." + path).alias(name) for name, path in SNAPSHOT_LEAVES],
    )


def snapshot_sizes(polls: DataFrame) -> DataFrame:
    """Records per landed poll: array length, 0 for '[]', null for anything that is not an array."""
    return polls.select(
        "poll_id", "feed_id", "polled_at", array_length(F.col("body")).cast("int").alias("n_records")
    )


def poll_verdicts(polls: DataFrame) -> DataFrame:
    """Per landed file: whether it may change the history, and why not."""
    return parse_bodies(polls, keep=["poll_id", "feed_id", "polled_at", "landed_at", "http_status"]).select(
        "poll_id", "feed_id", "polled_at", "landed_at", "usable", "reason",
        F.col("n_records").cast("int").alias("n_records"),
    )


def first_landings(verdicts: DataFrame) -> DataFrame:
    """One row per poll (feed_id, polled_at): the earliest landing, then the lowest poll_id.

    A file delivered twice is the same poll; only its first landing counts.
    Only small metadata columns are shuffled, with map-side partial aggregation.
    """
    pick = F.min(F.struct("landed_at", "poll_id", "usable", "reason", "n_records")).alias("p")
    return verdicts.groupBy("feed_id", "polled_at").agg(pick).select(
        "feed_id", "polled_at", "p.poll_id", "p.landed_at", "p.usable", "p.reason", "p.n_records"
    )


def usable_polls(polls: DataFrame) -> DataFrame:
    """One row per poll (feed_id, polled_at) saying whether it may change the history."""
    return first_landings(poll_verdicts(polls)).select("feed_id", "polled_at", "poll_id", "usable", "n_records")


def rejected_polls(polls: DataFrame) -> DataFrame:
    """Polls set aside as unusable, with the first failed test as the reason."""
    return (
        first_landings(poll_verdicts(polls))
        .filter(~F.col("usable"))
        .select("feed_id", "polled_at", "poll_id", "reason")
    )
