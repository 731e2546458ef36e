"""The legacy history archive: one CSV line per incident, every value as text.

Three ways to read it, matching the three consumers the archive has always had:

* ``read_history_csv`` - as the ingest job reads it: blanks kept as empty text,
  then types conformed; unreadable dates or coordinates flag the row.
* ``read_history_typed`` - as the report jobs read it: missing-value tokens
  become nulls, dates and coordinates parsed, coordinates not rounded.
* ``import_archive`` - the typed history table the engine works on: one row
  per incident key, unreadable rows quarantined instead of imported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaphist.functions.parse import parse_coordinate, parse_decimal, parse_timestamp, round_half_even
from snaphist.functions.text import blank_to_null
from snaphist.operators.keys import key_struct
from snaphist.schema import (
    ARCHIVE_COLUMN_MAP,
    ARCHIVE_COORDINATE_COLUMNS,
    ARCHIVE_DATE_COLUMNS,
    ATTRIBUTE_COLUMNS,
    HISTORY_COLUMNS,
    LEGACY_CSV_HEADER,
    MISSING_TOKENS,
)
from snaphist.sources.sinks import read_history_export

# Tokens the ingest path reads as missing when importing the archive.
IMPORT_NULL_TOKENS = ["NA", "null"]


def read_legacy_csv(spark: SparkSession, path: str, feed_id: int | None = None) -> DataFrame:
    """Read a legacy CSV file, or an exported history, into the layout of the archive table.

    A legacy file holds one feed, named by ``feed_id``; an export has a column for it.
    ``row_no`` rises along the lines of each file.
    """
    header = dict(LEGACY_CSV_HEADER)
    feed = F.col("feed_id") if feed_id is None else F.lit(feed_id)
    return read_history_export(spark, path).select(
        F.monotonically_increasing_id().alias("row_no"),
        feed.cast("bigint").alias("feed_id"),
        *[F.col(header[name]).alias(column) for name, column in ARCHIVE_COLUMN_MAP.items()],
    )


#: More columns than a legacy file or an export has.
MOST_COLUMNS = 32


def read_legacy_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a tree of legacy CSV files and exports into the layout of the archive table.

    Columns are found by the names in each file's own first line, so files may differ in
    their order. The feed comes from a ``feed_id`` column, or else from the folder that holds
    the file, named after it. ``row_no`` is the place of a line: its file, then its number in it.
    """
    values = ", ".join(f"c{n} string" for n in range(MOST_COLUMNS))
    lines = (
        spark.read.schema(values)
        .options(multiLine=True, quote='"', escape='"', emptyValue="", lineSep="\n", recursiveFileLookup=True)
        .csv(path)
        .select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"), F.array(*[f"c{n}" for n in range(MOST_COLUMNS)]).alias("values"))
    )
    heads = lines.groupBy("file").agg(F.min(F.struct("line", "values")).alias("head"))
    rows = lines.join(heads, "file").filter(F.col("line") > F.col("head.line"))

    def named(name: str) -> Column:
        return F.get("values", F.array_position("head.values", F.lit(name)).cast("int") - 1)

    header = dict(LEGACY_CSV_HEADER)
    folder = F.regexp_extract("file", r"/(?:feed_id=)?(\d+)/[^/]*$", 1)
    return rows.select(
        F.struct("file", "line").alias("row_no"),
        F.coalesce(named("feed_id"), folder).try_cast("bigint").alias("feed_id"),
        *[named(header[name]).alias(column) for name, column in ARCHIVE_COLUMN_MAP.items()],
    )


def archive_as_history_names(archive_rows: DataFrame) -> DataFrame:
    """Rename the archive's text columns to history column names (still text)."""
    return archive_rows.select(
        "row_no", "feed_id", *[F.col(src).alias(dst) for dst, src in ARCHIVE_COLUMN_MAP.items()]
    )


def conform_types(df: DataFrame, null_tokens: list[str] | None = None) -> DataFrame:
    """Cast history columns to timestamp, double and text; idempotent.

    Text dates are read as 'yyyy-MM-dd HH:mm:ss' and text coordinates as
    decimals rounded half-to-even to five places; blanks (and ``null_tokens``)
    become null, anything else unreadable becomes null and clears ``parsed``.
    Columns that already have their type are kept (doubles re-rounded), so
    conforming a conformed table returns it unchanged.
    """
    types = dict(df.dtypes)
    ok = F.col("parsed") if "parsed" in df.columns else F.lit(True)
    cols: dict[str, Column] = {}
    for c in ARCHIVE_DATE_COLUMNS:
        if types[c] == "string":
            value, good = parse_timestamp(c, allow_t=False, tokens=null_tokens)
            cols[c] = value
            ok = ok & good
        else:
            cols[c] = F.col(c).cast("timestamp_ntz")
    for c in ARCHIVE_COORDINATE_COLUMNS:
        if types[c] == "string":
            value, good = parse_coordinate(c, tokens=null_tokens)
            cols[c] = value
            ok = ok & good
        else:
            cols[c] = round_half_even(F.col(c).cast("double"))
    for c in ATTRIBUTE_COLUMNS:
        cols[c] = F.coalesce(F.col(c).cast("string"), F.lit(""))
    cols["parsed"] = ok
    return df.withColumns(cols)


def read_history_csv(archive_rows: DataFrame) -> DataFrame:
    """Every archive row, typed as the ingest job reads it, with a ``parsed`` flag."""
    typed = conform_types(archive_as_history_names(archive_rows))
    return typed.select("row_no", *HISTORY_COLUMNS, "parsed")


def read_history_typed(archive_rows: DataFrame) -> DataFrame:
    """Every archive row as the report jobs read it: missing tokens to null, no rounding."""
    named = archive_as_history_names(archive_rows)
    cols: dict[str, Column] = {}
    for c in ARCHIVE_DATE_COLUMNS:
        cols[c] = parse_timestamp(c, allow_t=False, tokens=MISSING_TOKENS)[0]
    for c in ARCHIVE_COORDINATE_COLUMNS:
        cols[c] = parse_decimal(c, tokens=MISSING_TOKENS)[0]
    for c in ATTRIBUTE_COLUMNS:
        cols[c] = blank_to_null(c, MISSING_TOKENS)
    return named.withColumns(cols).select("row_no", *HISTORY_COLUMNS)


def _typed_for_import(archive_rows: DataFrame) -> DataFrame:
    return conform_types(archive_as_history_names(archive_rows), null_tokens=IMPORT_NULL_TOKENS)


def quarantined_archive_rows(archive_rows: DataFrame) -> DataFrame:
    """Archive rows that cannot be imported (an unreadable date or coordinate), by row_no."""
    typed = _typed_for_import(archive_rows)
    return typed.filter(~F.col("parsed")).select(
        "row_no", "feed_id", F.lit("unreadable date or coordinate").alias("reason")
    )


def import_archive(archive_rows: DataFrame) -> DataFrame:
    """The typed history: one row per incident key, from its parsable row with the smallest row_no.

    The key is (feed_id, started_at, latitude, longitude) with nulls equal.
    A key repeated in the archive is reduced with a ``min`` over a struct led
    by row_no: an aggregate with map-side partial aggregation, so a key that
    is repeated very often never gathers its rows in one task.
    """
    typed = _typed_for_import(archive_rows).filter(F.col("parsed")).withColumn("_k", key_struct())
    first = F.min(F.struct("row_no", *HISTORY_COLUMNS)).alias("r")
    return typed.groupBy("_k").agg(first).select(*[F.col("r." + c).alias(c) for c in HISTORY_COLUMNS])


def empty_history(spark) -> DataFrame:
    """A history with no rows, for feeds that have none yet."""
    from snaphist.schema import HISTORY_SCHEMA

    return spark.createDataFrame([], HISTORY_SCHEMA)


__all__ = [
    "archive_as_history_names",
    "conform_types",
    "empty_history",
    "import_archive",
    "quarantined_archive_rows",
    "read_history_csv",
    "read_history_typed",
    "read_legacy_csv",
    "read_legacy_folder",
]
