"""Small hand-made history and snapshot rows for the merge and interval tests.

All names, places and times are made up for the tests.
"""

import datetime as dt

from snaphist.schema import HISTORY_SCHEMA

ATTRS = ("tramo a - tramo b", "bloqueo", "despejado", "ninguno", "asfalto", "sin desvío", "ninguna", "", "ninguno")


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def history_row(feed, observed, started, ended, lat, lon, status, section=None):
    attrs = list(ATTRS)
    if section is not None:
        attrs[0] = section
    return (feed, ts(observed), ts(started), ts(ended), lat, lon, status, *attrs)


def history(spark, rows):
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def snapshot(spark, rows):
    """rows: (feed, polled_at, src_ord, started, lat, lon, status)."""
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("polled_at", T.TimestampNTZType()), T.StructField("src_ord", T.IntegerType()), *HISTORY_SCHEMA.fields])
    data = []
    for feed, polled, src_ord, started, lat, lon, status in rows:
        data.append((ts(polled), src_ord, feed, ts(polled), ts(started), None, lat, lon, status, *ATTRS))
    return spark.createDataFrame(data, schema)
