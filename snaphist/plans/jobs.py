"""End-to-end jobs: import the archive, ingest polls, build the reports, export.

Each job reads its inputs, writes its outputs into versioned folders under
``out_dir`` and returns its main result read back from what it wrote, so the
caller sees exactly what was persisted.  Intermediate results used more than
once are cut from their lineage with ``DataFrame.checkpoint`` (stored in the
cluster's ``spark.checkpoint.dir``), so a lost executor recomputes from the
checkpoint, not from the raw bodies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaphist.operators.ingest import flatten_parsed
from snaphist.operators.intervals import (
    assign_ids,
    daily_active_counts,
    filter_matching,
    locations,
    open_counts,
    open_id_timeline,
    pivot_counts,
)
from snaphist.operators.registry import REGISTRY_SCHEMA, new_ids
from snaphist.operators.replay import apply_polls
from snaphist.plans.store import read_latest, write_version
from snaphist.schema import CLASSES, HISTORY_SCHEMA
from snaphist.session import ensure_checkpoint_dir, work_dir
from snaphist.sources.archive import import_archive, quarantined_archive_rows, read_legacy_folder
from snaphist.sources.polls import first_landings, parse_bodies, read_poll_files, spread_for_parsing
from snaphist.sources.sinks import (
    _fs,
    write_daily_counts,
    write_history_csv,
    write_locations,
    write_open_counts,
    write_timeline,
)

LANDED_META = ["poll_id", "landed_at", "http_status", "usable", "reason", "n_records", "file_name"]


def import_archive_job(archive_rows: DataFrame, out_dir: str) -> DataFrame:
    """Import the legacy archive: write the history table and the quarantined row numbers."""
    spark = archive_rows.sparkSession
    write_version(quarantined_archive_rows(archive_rows), f"{out_dir}/quarantine")
    path = write_version(import_archive(archive_rows), f"{out_dir}/history")
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def land_polls(polls: DataFrame) -> DataFrame:
    """Parse every landed file once: its verdict and, for a usable poll, its flat records.

    The result is checkpointed, since both the poll verdicts and the records
    are read from it. Only unusable files keep their name.
    """
    ensure_checkpoint_dir(polls.sparkSession)
    parsed = parse_bodies(polls, keep=["poll_id", "feed_id", "polled_at", "landed_at", "http_status", "file_name"])
    landed = flatten_parsed(
        parsed.withColumns({"n_records": F.col("n_records").cast("int"), "file_name": F.when(~F.col("usable"), F.col("file_name"))}),
        extra=LANDED_META,
        keep_unusable=True,
    )
    return landed.checkpoint(eager=True)


@dataclass
class IngestResult:
    history: DataFrame
    rejected: DataFrame
    verdicts: DataFrame
    records: DataFrame
    history_path: str


def landed_verdicts(landed: DataFrame) -> DataFrame:
    """One verdict row per landed file, read from the landed table."""
    return landed.filter(F.col("src_ord").isNull() | (F.col("src_ord") == 0)).select(
        "poll_id", "feed_id", "polled_at", "landed_at", "usable", "reason", "n_records"
    )


def with_file_names(verdicts: DataFrame, landed: DataFrame) -> DataFrame:
    """Adds ``file_name`` to the verdicts on unusable polls."""
    return verdicts.join(landed.filter(~F.col("usable")).select("poll_id", "file_name"), "poll_id", "left")


def usable_records(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, polls): flat records and (feed_id, polled_at) of the first landing of every usable poll.

    Both the polls and the ids of later landings are written first. Spark then knows how few
    these ids are, and the records stay where they are instead of moving to be joined with all polls.
    """
    spark = landed.sparkSession
    verdicts = landed_verdicts(landed).filter("usable")
    chosen = first_landings(landed_verdicts(landed)).filter("usable").select("feed_id", "polled_at", "poll_id")
    scratch = work_dir(spark, "usable")
    usable = spark.read.schema(chosen.schema).parquet(write_version(chosen, f"{scratch}/polls"))
    again = verdicts.select("poll_id").join(usable, "poll_id", "left_anti")
    again = spark.read.schema(again.schema).parquet(write_version(again, f"{scratch}/landed_again"))
    records = landed.filter("usable and poll_id is not null").join(again, "poll_id", "left_anti")
    return records, usable.select("feed_id", "polled_at")


def ingest_landed(history: DataFrame, landed: DataFrame, out_dir: str) -> IngestResult:
    """Apply every usable poll of ``landed`` (first landing of each) to ``history`` and write the result."""
    spark = landed.sparkSession
    chosen = first_landings(landed_verdicts(landed))
    rejected = with_file_names(chosen.filter(~F.col("usable")), landed).select("feed_id", "polled_at", "poll_id", "reason", "file_name")
    write_version(rejected, f"{out_dir}/rejected_polls")
    records, usable = usable_records(landed)
    merged = apply_polls(history, records, usable)
    path = write_version(merged, f"{out_dir}/history")
    return IngestResult(
        history=spark.read.schema(HISTORY_SCHEMA).parquet(path),
        rejected=rejected,
        verdicts=chosen,
        records=records,
        history_path=path,
    )


def ingest_polls_job(spark: SparkSession, polls: DataFrame, out_dir: str, history: DataFrame | None = None) -> IngestResult:
    """Apply all usable polls to a history; the history starts empty if none exists.

    ``history`` defaults to the newest version under ``out_dir/history``.
    """
    if history is None:
        history = read_latest(spark, f"{out_dir}/history", HISTORY_SCHEMA)
    if history is None:
        history = spark.createDataFrame([], HISTORY_SCHEMA)
    return ingest_landed(history, land_polls(polls), out_dir)


def daily_report_job(history: DataFrame, as_of, out_dir: str) -> DataFrame:
    """Daily conflict / non-conflict counts at noon per feed, plus open counts now.

    Writes the daily counts as CSV and the open counts as one JSON object per
    feed, both from the same ``history`` version.
    """
    daily = pivot_counts(daily_active_counts(history, as_of))
    path, _ = write_daily_counts(daily, f"{out_dir}/daily_counts", CLASSES)
    write_open_counts(open_counts(history), f"{out_dir}/open_counts")
    return history.sparkSession.read.schema(daily.schema).csv(path, header=True)


def map_timeline_job(history: DataFrame, as_of, out_dir: str) -> DataFrame:
    """Six-hourly lists of open conflict incidents per feed, plus their coordinates.

    The numbering is computed once and checkpointed, so the timeline and the
    locations share the same ids.
    """
    ensure_checkpoint_dir(history.sparkSession)
    ids = assign_ids(filter_matching(history)).checkpoint(eager=True)
    timeline = open_id_timeline(ids, as_of)
    path, _ = write_timeline(timeline, f"{out_dir}/timeline")
    write_locations(locations(ids), f"{out_dir}/locations")
    return history.sparkSession.read.schema(timeline.schema).json(path)


def export_history_csv_job(history: DataFrame, out_dir: str) -> DataFrame:
    """Write the history in the legacy CSV layout; returns the data lines."""
    _, lines = write_history_csv(history, f"{out_dir}/history_csv")
    return lines


def full_refresh_job(archive_rows: DataFrame, polls: DataFrame, as_of, out_dir: str) -> DataFrame:
    """Rebuild everything from raw inputs, all outputs from one history version."""
    spark = polls.sparkSession
    imported = import_archive_job(archive_rows, f"{out_dir}/import")
    result = ingest_polls_job(spark, polls, out_dir, history=imported)
    history = result.history
    daily_report_job(history, as_of, out_dir)
    map_timeline_job(history, as_of, out_dir)
    export_history_csv_job(history, out_dir)
    return history


def register_ids_job(history: DataFrame, landed: DataFrame, path: str) -> DataFrame:
    """Give every incident a lasting id; returns the registry stored at ``path``, one row per incident.

    The registry is only ever added to, so polls may come in several runs, in the order in
    which they landed. Running again on the same polls adds nothing.
    """
    spark = landed.sparkSession
    fs, place = _fs(spark, path)
    registry = spark.read.schema(REGISTRY_SCHEMA)
    known = registry.parquet(path) if fs.exists(place) else spark.createDataFrame([], REGISTRY_SCHEMA)
    new_ids(known, history, usable_records(landed)[0]).write.mode("append").parquet(path)
    return registry.parquet(path)


def import_legacy_job(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Import a folder of legacy CSV files: write the history table and the unreadable lines with their files."""
    return import_archive_job(read_legacy_folder(spark, path), out_dir)


def ingest_files_job(spark: SparkSession, legacy: str, landed: str, out_dir: str) -> IngestResult:
    """Run the ingest on what lies on disk: a folder of legacy CSV files and one of landed poll files."""
    history = import_legacy_job(spark, legacy, f"{out_dir}/import")
    return ingest_polls_job(spark, spread_for_parsing(read_poll_files(spark, landed)), out_dir, history=history)
