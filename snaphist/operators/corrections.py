"""Incidents that the history splits, because the source corrected their coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaphist.functions.text import normalize_text
from snaphist.functions.timecols import wall_clock_micros
from snaphist.operators.components import components
from snaphist.operators.keys import KEY, with_key


def correction_links(history: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between the keys of rows that continue each other.

    A row continues another if both have the same feed, start and section, and it was first
    seen in the poll that closed the other. All rows that meet at such a poll are linked to
    the smallest key among them, so that there are no more links than ends of rows.
    """
    rows = with_key(history).select(KEY, "feed_id", "started_at", normalize_text("section").alias("section"), "observed_at", "ended_at")
    ends = F.explode(F.array(
        F.struct(F.col("ended_at").alias("at"), F.lit(True).alias("closes")),
        F.struct(F.col("observed_at").alias("at"), F.lit(False).alias("closes")),
    ))
    place = ["feed_id", "started_at", "section", "at"]
    meeting = Window.partitionBy(*place)
    ends = rows.select(KEY, "feed_id", "started_at", "section", ends.alias("e")).select(KEY, "feed_id", "started_at", "section", "e.*")
    ends = ends.dropna(subset=place).withColumns({
        "_both": F.max("closes").over(meeting) & ~F.min("closes").over(meeting), "_first": F.min(KEY).over(meeting),
    })
    return ends.filter(F.col("_both") & (F.col(KEY) != F.col("_first"))).select(F.col(KEY).alias("a"), F.col("_first").alias("b"))


def merge_corrected_incidents(history: DataFrame) -> DataFrame:
    """One row per real incident, with the place that the source gave last.

    ``n_rows`` says how many history rows it joins. The incident is open if one of
    them is. Rows with a missing start, section or time stand for themselves.
    """
    roots = components(correction_links(history)).withColumnRenamed("node", KEY)
    rows = with_key(history).join(roots, KEY, "left").withColumn("_incident", F.coalesce("root", KEY))
    last = F.struct(
        F.col("observed_at").isNull(), -wall_clock_micros("observed_at"),
        F.col("latitude").isNull(), F.col("latitude").alias("lat"), F.col("longitude").isNull(), F.col("longitude").alias("lon"),
    )
    merged = rows.groupBy("_incident").agg(
        F.first("feed_id").alias("feed_id"), F.first("started_at").alias("started_at"), F.min(last).alias("_last"),
        F.min("observed_at").alias("first_observed_at"),
        F.when(~F.bool_or(F.col("ended_at").isNull()), F.max("ended_at")).alias("ended_at"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return merged.select("feed_id", "started_at", F.col("_last.lat").alias("latitude"), F.col("_last.lon").alias("longitude"), "first_observed_at", "ended_at", "n_rows")
