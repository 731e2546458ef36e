"""Text exports in the legacy layouts, written as complete, versioned file sets.

Every export goes to a fresh version folder under its base folder.  Spark's
commit protocol only writes the ``_SUCCESS`` marker once every part file is
in place, and readers take the newest version that has it, so a reader never
sees a half-written export and the previous one stays readable until the new
one is complete.  Each writer also returns the data lines it wrote, so a
caller can check them without reading the files back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaphist.functions.formatting import csv_field, csv_line, format_fixed, shortest_decimal
from snaphist.functions.timecols import format_time
from snaphist.schema import LEGACY_CSV_HEADER


def new_version(base: str) -> str:
    """A new version folder name under ``base``; names sort by creation time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def latest_version(spark: SparkSession, base: str) -> str | None:
    """The newest complete version folder under ``base`` (one holding ``_SUCCESS``), or None."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith("v-")),
        reverse=True,
    )
    for name in names:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{name}/_SUCCESS")):
            return f"{base.rstrip('/')}/{name}"
    return None


def write_text_lines(lines: DataFrame, header: str, order: list[Column], path: str) -> None:
    """Write the ``line`` column in ``order`` as text part files that each start with the header line.

    A global sort keeps the order across part files (part-00000 first).  With the
    header in every part file, CSV readers can take them one by one.
    """
    spark = lines.sparkSession
    head = spark.range(1).select(F.lit(0).alias("_h"), F.lit(None).cast("string").alias("line"))
    keys = [f"_o{i}" for i in range(len(order))]
    body = lines.select(F.lit(1).alias("_h"), "line", *[o.alias(k) for o, k in zip(order, keys)])
    for k in keys:
        head = head.withColumn(k, F.lit(None).cast(dict(body.dtypes)[k]))
    allrows = head.unionByName(body).orderBy("_h", *[F.col(k).asc_nulls_last() for k in keys])
    # The low 33 bits of the id number the rows of a partition, which becomes one file.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    allrows.select(F.when(first, F.concat_ws("\n", F.lit(header), "line")).otherwise(F.col("line")).alias("line")).write.mode(
        "errorifexists"
    ).text(path)


def history_csv_lines(history: DataFrame, with_feed: bool = True) -> DataFrame:
    """History rows as legacy CSV lines: seconds, five decimals, blank for missing, fields quoted as needed."""
    fields = []
    for col, _ in LEGACY_CSV_HEADER:
        if col in ("observed_at", "started_at", "ended_at"):
            fields.append(format_time(col, "secs"))
        elif col in ("latitude", "longitude"):
            fields.append(format_fixed(col))
        else:
            fields.append(F.col(col))
    if with_feed:
        fields.append(F.col("feed_id").cast("string"))
    return history.withColumn("line", csv_line(*fields))


def history_csv_header(with_feed: bool = True) -> str:
    names = [h for _, h in LEGACY_CSV_HEADER] + (["feed_id"] if with_feed else [])
    return ",".join(names)


def write_history_csv(history: DataFrame, base: str) -> tuple[str, DataFrame]:
    """Write the history as a new complete legacy CSV version; returns (folder, data lines).

    Rows are in ascending started_at, then section, nulls last.
    """
    path = new_version(base)
    lines = history_csv_lines(history)
    order = [F.col("started_at"), F.col("section"), F.col("latitude"), F.col("longitude"), F.col("feed_id")]
    write_text_lines(lines, history_csv_header(), order, path)
    return path, lines.select("line")


def read_history_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a legacy CSV export back as text columns (blank fields as '')."""
    return spark.read.csv(path, header=True, multiLine=True, escape='"', quote='"', emptyValue="", nullValue=None)


def daily_counts_lines(daily: DataFrame, classes: list[str]) -> DataFrame:
    """'feed_id,fecha,<class>...' lines with fecha as yyyy-MM-dd and plain integers."""
    return daily.withColumn(
        "line",
        F.concat_ws(",", F.col("feed_id").cast("string"), F.col("fecha").cast("string"), *[F.col(c).cast("string") for c in classes]),
    )


def write_daily_counts(daily: DataFrame, base: str, classes: list[str]) -> tuple[str, DataFrame]:
    """Daily class counts as CSV with a header, ordered by feed_id, fecha."""
    path = new_version(base)
    lines = daily_counts_lines(daily, classes)
    write_text_lines(lines, ",".join(["feed_id", "fecha", *classes]), [F.col("feed_id"), F.col("fecha")], path)
    return path, lines.select("line")


def _json_string(c: Column) -> Column:
    escaped = F.regexp_replace(F.regexp_replace(c, r"\\", r"\\\\"), '"', '\\\\"')
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def _largest_first() -> Column:
    return F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("neg"), F.col("class"), F.col("n"))))


def open_counts_json(counts: DataFrame) -> DataFrame:
    """One JSON object per feed, class -> count, largest count first, ties by class name.

    Each feed has a handful of classes, so the per-feed list is small.
    """
    pairs = F.transform(_largest_first(), lambda e: F.concat(_json_string(e["class"]), F.lit(": "), e["n"].cast("string")))
    return counts.groupBy("feed_id").agg(F.concat(F.lit("{"), F.array_join(pairs, ", "), F.lit("}")).alias("json"))


def write_open_counts(counts: DataFrame, base: str) -> tuple[str, DataFrame]:
    """Write one JSON object per feed, with its id and its counts by class; returns (folder, rows)."""
    path = new_version(base)
    by_class = F.map_from_entries(F.transform(_largest_first(), lambda e: F.struct(e["class"], e["n"])))
    counts.groupBy("feed_id").agg(by_class.alias("open")).orderBy("feed_id").write.mode("errorifexists").json(path)
    return path, open_counts_json(counts)


def timeline_json(timeline: DataFrame) -> DataFrame:
    """{"time": ..., "open": [...]} text per (feed, tick)."""
    ids = F.array_join(F.transform("open", lambda x: x.cast("string")), ", ")
    text = F.concat(F.lit('{"time": '), _json_string(F.col("time")), F.lit(', "open": ['), ids, F.lit("]}"))
    return timeline.select("feed_id", "time", text.alias("json"))


def write_timeline(timeline: DataFrame, base: str) -> tuple[str, DataFrame]:
    """Write the timeline as JSON Lines in time order per feed; returns (folder, rows)."""
    path = new_version(base)
    timeline.select("feed_id", "time", "open").orderBy("feed_id", "time").write.mode("errorifexists").json(path)
    return path, timeline_json(timeline)


def locations_lines(locs: DataFrame) -> DataFrame:
    """'feed_id,id,latitude,longitude' lines; coordinates in shortest round-trip form, '' for null."""
    return locs.withColumn(
        "line",
        F.concat_ws(
            ",", F.col("feed_id").cast("string"), F.col("id").cast("string"),
            shortest_decimal("latitude"), shortest_decimal("longitude"),
        ),
    )


def write_locations(locs: DataFrame, base: str) -> tuple[str, DataFrame]:
    """Write locations as CSV with a header, ordered by feed_id, id."""
    path = new_version(base)
    lines = locations_lines(locs)
    write_text_lines(lines, "feed_id,id,latitude,longitude", [F.col("feed_id"), F.col("id")], path)
    return path, lines.select("feed_id", "id", "line")


__all__ = [
    "csv_field",
    "daily_counts_lines",
    "history_csv_lines",
    "latest_version",
    "locations_lines",
    "new_version",
    "open_counts_json",
    "read_history_export",
    "timeline_json",
    "write_daily_counts",
    "write_history_csv",
    "write_locations",
    "write_open_counts",
    "write_text_lines",
    "write_timeline",
]
