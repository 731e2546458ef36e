"""Named queries over a folder of input tables, each a function of (spark, folder).

The folder holds one Parquet table per input: ``polls`` (landed poll files),
``archive_rows`` (the legacy history, as text), ``map_pages`` (legacy HTML
map pages), ``status_codes`` (status code lookup) and ``feeds``.  Every query
reads whole tables; the fixed instants below are the parameters the queries
are defined with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaphist.functions import (
    format_template,
    format_time,
    join_labels,
    localize,
    midnight_of,
    noon_of,
    normalize_key,
    normalize_text,
    parse_coordinate,
    parse_timestamp,
    text_or_empty,
    to_wall_clock,
)
from snaphist.operators import  corrections, intervals
from snaphist.operators.ingest import decode_codes as _decode_codes
from snaphist.operators.ingest import flatten_records as _flatten_records
from snaphist.operators.ingest import stamp_snapshot as _stamp_snapshot
from snaphist.plans import jobs
from snaphist.plans.store import write_version
from snaphist.session import ensure_checkpoint_dir, work_dir
from snaphist.sources import archive as archive_src
from snaphist.sources import polls as polls_src
from snaphist.sources import sinks

# End of the archive period: the instant the archive-only reports look at.
ARCHIVE_AS_OF = "2024-01-01 00:00:00"
# Instant for the point-in-time slice of the archive.
ARCHIVE_SLICE_AT = "2023-12-01 12:00:00"
# End of the live poll period: the instant the live reports look at.
LIVE_AS_OF = "2024-04-01 00:00:00"
# The first live poll on or after this instant is the snapshot merged into the archive.
FIRST_LIVE_POLL_FROM = "2024-01-01 00:00:00"
# Seed of the reproducible shuffle.
SHUFFLE_SEED = 42
# An incident lasting at least this many hours counts as long-running.
LONG_RUNNING_HOURS = 168.0


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if name == "polls":
        return polls_src.read_polls(spark, path)
    return spark.read.parquet(path)


def landed_records(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Usable records and polls, from one checkpointed parse of every poll body.

    Used where the records feed several branches of a plan, so that the
    bodies are parsed once rather than once per branch.
    """
    return jobs.usable_records(jobs.land_polls(table(spark, folder, "polls")))


# -- sources -------------------------------------------------------------------

def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return polls_src.read_snapshots(table(spark, folder, "polls"))


def snapshot_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return polls_src.snapshot_sizes(table(spark, folder, "polls"))


def usable_polls(spark: SparkSession, folder: str) -> DataFrame:
    return polls_src.usable_polls(table(spark, folder, "polls"))


def rejected_polls(spark: SparkSession, folder: str) -> DataFrame:
    return polls_src.rejected_polls(table(spark, folder, "polls"))


def read_history_csv(spark: SparkSession, folder: str) -> DataFrame:
    return archive_src.read_history_csv(table(spark, folder, "archive_rows"))


def read_history_typed(spark: SparkSession, folder: str) -> DataFrame:
    return archive_src.read_history_typed(table(spark, folder, "archive_rows"))


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    """Conforms the already conformed archive again: must equal read_history_csv."""
    once = archive_src.read_history_csv(table(spark, folder, "archive_rows"))
    return archive_src.conform_types(once).select(*once.columns)


def archive_history(spark: SparkSession, folder: str) -> DataFrame:
    """The imported archive, computed in the plan (not written)."""
    return archive_src.import_archive(table(spark, folder, "archive_rows"))


def import_archive(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.import_archive_job(table(spark, folder, "archive_rows"), work_dir(spark, "import"))


# -- ingest --------------------------------------------------------------------

def flatten_records(spark: SparkSession, folder: str) -> DataFrame:
    return _flatten_records(table(spark, folder, "polls"))


def stamp_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _stamp_snapshot(table(spark, folder, "polls"))


def decode_codes(spark: SparkSession, folder: str) -> DataFrame:
    return _decode_codes(read_snapshots(spark, folder), table(spark, folder, "status_codes"))


def first_live_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, the stamped rows of its first usable poll at or after FIRST_LIVE_POLL_FROM.

    All polls are judged, but only the chosen ones are flattened. Their ids are written
    first, so that Spark knows how few they are and leaves the bodies where they are read.
    """
    polls = table(spark, folder, "polls").filter(F.col("polled_at") >= F.lit(FIRST_LIVE_POLL_FROM).cast("timestamp_ntz"))
    usable = polls_src.first_landings(polls_src.poll_verdicts(polls)).filter("usable")
    first = usable.groupBy("feed_id").agg(F.min_by("poll_id", "polled_at").alias("poll_id")).select("poll_id")
    chosen = spark.read.parquet(write_version(first, work_dir(spark, "first-polls")))
    return _stamp_snapshot(polls.join(chosen, "poll_id", "left_semi"))


def parsed_archive_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_history_csv(spark, folder).filter(F.col("parsed")).drop("parsed")


def ingest_polls(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "ingest")
    imported = archive_history(spark, folder)
    return jobs.ingest_polls_job(spark, table(spark, folder, "polls"), out, history=imported).history


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.full_refresh_job(
        table(spark, folder, "archive_rows"), table(spark, folder, "polls"), LIVE_AS_OF, work_dir(spark, "refresh")
    )


# -- intervals over the archive ------------------------------------------------

def classify(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.classify(archive_history(spark, folder)).select("feed_id", "started_at", "latitude", "longitude", "class")


def filter_matching(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.filter_matching(archive_history(spark, folder))


def open_rows(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.open_rows(archive_history(spark, folder))


def active_at(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.active_at(archive_history(spark, folder), ARCHIVE_SLICE_AT).select(
        "feed_id", "started_at", "latitude", "longitude", "strict", "inclusive"
    )


def earliest_start(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.earliest_start(archive_history(spark, folder))


def daily_grid(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.daily_grid(archive_history(spark, folder), ARCHIVE_AS_OF)


def step_grid(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.step_grid(intervals.filter_matching(archive_history(spark, folder)), ARCHIVE_AS_OF)


def archive_ids(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.assign_ids(intervals.filter_matching(archive_history(spark, folder)))


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    return archive_ids(spark, folder).select("feed_id", "started_at", "latitude", "longitude", "id")


def locations(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.locations(archive_ids(spark, folder))


def join_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.join_ticks(archive_ids(spark, folder), ARCHIVE_AS_OF, carry=["id"])


def open_counts(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.open_counts(archive_history(spark, folder))


def active_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.active_counts_at(archive_history(spark, folder), ARCHIVE_SLICE_AT)


def daily_active_counts(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.daily_active_counts(archive_history(spark, folder), ARCHIVE_AS_OF)


def pivot_counts(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.pivot_counts(daily_active_counts(spark, folder))


def open_id_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.open_id_timeline(archive_ids(spark, folder), ARCHIVE_AS_OF)


def order_by_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.order_by_frequency(open_counts(spark, folder))


# -- scalar functions over table columns -----------------------------------------

def normalize_text_query(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "archive_rows").select("row_no", normalize_text("seccion").alias("value"))


def normalize_key_query(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "archive_rows").select("row_no", normalize_key("estado").alias("value"))


def join_labels_query(spark: SparkSession, folder: str) -> DataFrame:
    return read_snapshots(spark, folder).select("poll_id", "src_ord", join_labels("estado_code", "estado_label").alias("value"))


def text_or_empty_query(spark: SparkSession, folder: str) -> DataFrame:
    return read_snapshots(spark, folder).select("poll_id", "src_ord", text_or_empty("descr_sector").alias("value"))


def parse_timestamp_query(spark: SparkSession, folder: str) -> DataFrame:
    value, ok = parse_timestamp("fecha_registro_hora")
    return read_snapshots(spark, folder).select("poll_id", "src_ord", value.alias("value"), ok.alias("ok"))


def parse_coordinate_query(spark: SparkSession, folder: str) -> DataFrame:
    lat, lat_ok = parse_coordinate("latitud")
    lon, lon_ok = parse_coordinate("longitud")
    return read_snapshots(spark, folder).select(
        "poll_id", "src_ord", lat.alias("lat"), lat_ok.alias("lat_ok"), lon.alias("lon"), lon_ok.alias("lon_ok")
    )


def to_wall_clock_query(spark: SparkSession, folder: str) -> DataFrame:
    """landed_at read as a UTC instant, shown as UTC-4 wall-clock time."""
    as_instant = localize("landed_at", "+00:00")
    return table(spark, folder, "polls").select("poll_id", to_wall_clock(as_instant).alias("value"))


def localize_query(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "polls").select("poll_id", localize("polled_at").alias("value"))


def _key_cols():
    return ["feed_id", "started_at", "latitude", "longitude"]


def noon_of_query(spark: SparkSession, folder: str) -> DataFrame:
    return archive_history(spark, folder).select(*_key_cols(), noon_of("started_at").alias("value"))


def midnight_of_query(spark: SparkSession, folder: str) -> DataFrame:
    return archive_history(spark, folder).select(*_key_cols(), midnight_of("started_at").alias("value"))


def format_time_query(spark: SparkSession, folder: str) -> DataFrame:
    return archive_history(spark, folder).select(
        *_key_cols(),
        format_time("started_at", "secs").alias("secs"),
        format_time("started_at", "day").alias("day"),
        format_time("started_at", "iso").alias("iso"),
    )


def format_template_query(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "status_codes").select("code", format_template("%s - %s", "code", "label").alias("value"))


# -- pages ---------------------------------------------------------------------


# -- audits and analyses of the live history -------------------------------------

def poll_landings(spark: SparkSession, folder: str) -> DataFrame:
    """One small row per poll, checkpointed, so that the bodies are parsed once for all uses of it."""
    ensure_checkpoint_dir(spark)
    return polls_src.first_landings(polls_src.poll_verdicts(table(spark, folder, "polls"))).checkpoint()


# -- reports and exports ---------------------------------------------------------

def daily_report(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "daily")
    history = jobs.ingest_polls_job(spark, table(spark, folder, "polls"), out, history=archive_history(spark, folder)).history
    return jobs.daily_report_job(history, LIVE_AS_OF, out)


def map_timeline_report(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "map")
    history = jobs.ingest_polls_job(spark, table(spark, folder, "polls"), out, history=archive_history(spark, folder)).history
    return jobs.map_timeline_job(history, LIVE_AS_OF, out)


def export_history_csv(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "export")
    history = jobs.ingest_polls_job(spark, table(spark, folder, "polls"), out, history=archive_history(spark, folder)).history
    return jobs.export_history_csv_job(history, out)


def write_history_csv(spark: SparkSession, folder: str) -> DataFrame:
    _, lines = sinks.write_history_csv(archive_history(spark, folder), work_dir(spark, "history-csv"))
    return lines


def write_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    from snaphist.schema import CLASSES

    _, lines = sinks.write_daily_counts(pivot_counts(spark, folder), work_dir(spark, "daily-csv"), CLASSES)
    return lines


def write_open_counts(spark: SparkSession, folder: str) -> DataFrame:
    _, rows = sinks.write_open_counts(open_counts(spark, folder), work_dir(spark, "open-json"))
    return rows


def write_timeline(spark: SparkSession, folder: str) -> DataFrame:
    _, rows = sinks.write_timeline(open_id_timeline(spark, folder), work_dir(spark, "timeline-json"))
    return rows


def write_locations(spark: SparkSession, folder: str) -> DataFrame:
    _, rows = sinks.write_locations(locations(spark, folder), work_dir(spark, "locations-csv"))
    return rows




# -- streaming -----------------------------------------------------------------


def stable_incident_ids(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.register_ids_job(archive_history(spark, folder), jobs.land_polls(table(spark, folder, "polls")), work_dir(spark, "ids"))
