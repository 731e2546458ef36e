"""The incident key and null-safe matching on it.

An incident is identified within its feed by (started_at, latitude,
longitude); a missing part compares equal to another missing part.  The key
is carried as one struct column whose coordinates are scaled to integers:
struct equality treats null fields as equal, integer fields need no
floating-point normalisation, and so a join on the key reuses the hash
partitioning of an aggregation on the same key instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaphist.schema import COORDINATE_SCALE

KEY = "_k"


def _scaled(c: str) -> Column:
    return F.rint(F.col(c) * F.lit(float(10**COORDINATE_SCALE))).try_cast("bigint")


def _beyond(c: str) -> Column:
    """The text of a coordinate too large for a scaled integer, so that such values stay apart."""
    return F.when(_scaled(c).isNull(), F.col(c).cast("string"))


def key_struct(
    feed: str = "feed_id", start: str = "started_at", lat: str = "latitude", lon: str = "longitude"
) -> Column:
    """Struct key (feed_id, started_at, latitude*1e5, longitude*1e5); equal when nulls coincide."""
    return F.struct(
        F.col(feed).alias("feed_id"),
        F.col(start).alias("started_at"),
        _scaled(lat).alias("lat"),
        _scaled(lon).alias("lon"),
        F.struct(_beyond(lat).alias("lat"), _beyond(lon).alias("lon")).alias("beyond"),
    )


def with_key(df: DataFrame) -> DataFrame:
    """Add the struct key column ``_k``."""
    return df.withColumn(KEY, key_struct())
