"""Incident ids that never change.

Numbers in the order of the incidents' own times shift whenever an older report arrives. These
ids follow the order of arrival instead, and are kept in a table that is only added to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaphist.operators.keys import KEY, with_key
from snaphist.operators.sequence import positions
from snaphist.schema import KEY_COLUMNS

REGISTRY_SCHEMA = "feed_id bigint, started_at timestamp_ntz, latitude double, longitude double, id bigint, poll_id bigint"


def new_ids(known: DataFrame, history: DataFrame, records: DataFrame) -> DataFrame:
    """Registry rows for the incidents of ``history`` and ``records`` that ``known`` lacks.

    The history's come first, then those of each poll by landing time and poll id. Within the
    history and within a poll they are numbered by start, section and coordinates, nulls last.
    Ids go on from the highest known one of the feed.
    """
    columns = ["landed_at", "poll_id", "src_ord", "section", *KEY_COLUMNS]
    long_ago = F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    arrivals = records.select(*columns).unionByName(history.select("section", *KEY_COLUMNS).withColumn("landed_at", long_ago), allowMissingColumns=True)
    first = with_key(arrivals).groupBy(KEY).agg(F.min(F.struct(*columns)).alias("r")).select(KEY, "r.*")
    fresh = first.join(with_key(known).select(KEY), KEY, "left_anti")

    old = F.col("poll_id").isNull()
    buckets = [F.col("landed_at").cast("date"), F.when(old, F.col("started_at").cast("date")), F.when(old & F.col("started_at").isNull(), F.col("section"))]
    order = ["landed_at", "poll_id", *[F.col(c).asc_nulls_last() for c in ("started_at", "section", "latitude", "longitude")]]
    numbered = positions(fresh, ["feed_id"], buckets, order)
    highest = known.groupBy("feed_id").agg(F.max("id").alias("_highest"))
    return numbered.join(highest, "feed_id", "left").select(
        *KEY_COLUMNS, (F.coalesce("_highest", F.lit(0)) + F.col("pos")).alias("id"), "poll_id"
    )
