"""Questions over validity intervals: what was open, and when.

Two samplings of the history are used by the reports:

* daily counts: ticks at 12:00 of every date from the first report's date,
  strictly before ``as_of``; a row is active at ``t`` when
  ``started_at < t`` and (``t < ended_at`` or still open);
* the map timeline: ticks every six hours from 00:00 of the first conflict
  report's date, up to and including ``as_of``; a row is open at ``t`` when
  ``started_at <= t`` and (``t <= ended_at`` or still open).

A range predicate between rows and ticks would plan as a nested-loop join.
Instead each row's interval is turned into the range of tick indices it
covers (integer arithmetic on microseconds), which is exploded for the
(tick, id) pairs, or turned into +1/-1 deltas and a running sum for counts,
whose cost is linear in the rows, not in rows x ticks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaphist.functions.timecols import format_time, midnight_of, noon_of, wall_clock_micros
from snaphist.operators.sequence import ceil_div, floor_div, positions, start_buckets
from snaphist.schema import CLASSES, CONFLICT_CLASS, CONFLICT_STATUSES, CONFLICT_SUBSTRING, OTHER_CLASS

DAY = 24 * 3600 * 1_000_000
SIX_HOURS = 6 * 3600 * 1_000_000


def _ts(value: str | dt.datetime | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("timestamp_ntz")


def classify(
    df: DataFrame,
    col: str = "status",
    values: list[str] = CONFLICT_STATUSES,
    labels: tuple[str, str] = (CONFLICT_CLASS, OTHER_CLASS),
    name: str = "class",
) -> DataFrame:
    """Label rows by an exact match of ``col`` against ``values``; anything else (null too) gets the second label."""
    return df.withColumn(name, F.when(F.col(col).isin(*values), F.lit(labels[0])).otherwise(F.lit(labels[1])))


def filter_matching(df: DataFrame, substring: str = CONFLICT_SUBSTRING, col: str = "status") -> DataFrame:
    """Rows whose ``col`` contains ``substring`` (case-sensitive; null dropped)."""
    return df.filter(F.col(col).contains(substring))


def open_rows(df: DataFrame) -> DataFrame:
    """Rows with no end, whatever their start."""
    return df.filter(F.col("ended_at").isNull())


def strictly_active(t: Column) -> Column:
    return F.col("started_at").isNotNull() & (F.col("started_at") < t) & (
        F.col("ended_at").isNull() | (F.col("ended_at") > t)
    )


def inclusively_active(t: Column) -> Column:
    return F.col("started_at").isNotNull() & (F.col("started_at") <= t) & (
        F.col("ended_at").isNull() | (t <= F.col("ended_at"))
    )


def active_at(df: DataFrame, t) -> DataFrame:
    """Rows active at ``t`` under either bound rule, with one flag per rule."""
    t = _ts(t)
    flagged = df.withColumns(
        {"strict": F.coalesce(strictly_active(t), F.lit(False)), "inclusive": F.coalesce(inclusively_active(t), F.lit(False))}
    )
    return flagged.filter(F.col("strict") | F.col("inclusive"))


def earliest_start(df: DataFrame) -> DataFrame:
    """Earliest non-null started_at per feed (feeds with none are absent)."""
    return df.filter(F.col("started_at").isNotNull()).groupBy("feed_id").agg(F.min("started_at").alias("value"))


def daily_anchor(df: DataFrame, as_of) -> DataFrame:
    """Per feed: the first daily tick ``t0`` (noon of the earliest start) and the last tick index."""
    as_of = _ts(as_of)
    anchor = earliest_start(df).select("feed_id", noon_of("value").alias("t0"))
    span = wall_clock_micros(as_of) - wall_clock_micros("t0")
    return anchor.withColumn("last_idx", ceil_div(span, DAY) - 1).withColumn("step", F.lit(DAY))


def step_anchor(df: DataFrame, as_of, step: int = SIX_HOURS) -> DataFrame:
    """Per feed: the first tick (00:00 of the earliest start's date) and the last index with ``t <= as_of``."""
    as_of = _ts(as_of)
    anchor = earliest_start(df).select("feed_id", midnight_of("value").alias("t0"))
    span = wall_clock_micros(as_of) - wall_clock_micros("t0")
    return anchor.withColumn("last_idx", floor_div(span, step)).withColumn("step", F.lit(step))


def grid(anchor: DataFrame) -> DataFrame:
    """Expand an anchor into its ticks (feed_id, idx, t); no ticks when the last index is negative."""
    idx = F.explode(F.sequence(F.lit(0), F.col("last_idx").cast("int")))
    ticks = anchor.filter(F.col("last_idx") >= 0).select("feed_id", "t0", "step", idx.alias("idx"))
    return ticks.select(
        "feed_id", F.col("idx").cast("int").alias("idx"), F.timestamp_add("MICROSECOND", F.col("idx") * F.col("step"), F.col("t0")).alias("t")
    )


def daily_grid(df: DataFrame, as_of) -> DataFrame:
    """Noon ticks per feed from the first report's date, strictly before ``as_of``."""
    return grid(daily_anchor(df, as_of))


def step_grid(df: DataFrame, as_of, step: int = SIX_HOURS) -> DataFrame:
    """Six-hourly ticks per feed from midnight of the first report's date, up to and including ``as_of``."""
    return grid(step_anchor(df, as_of, step))


def tick_time(number: Column, step: int, offset: int) -> Column:
    """The time of a tick: ``offset + number * step`` microseconds after the start of 1970."""
    return F.timestamp_add("MICROSECOND", number * F.lit(step) + F.lit(offset), _ts("1970-01-01 00:00:00"))


def tick_range(rows: DataFrame, as_of, step: int, offset: int, inclusive: bool) -> DataFrame:
    """Attach to each row the numbers of the first and last tick at which it is active (``lo``, ``hi``).

    All feeds tick at the same clock times, and no row is active before the first tick
    of its feed, so that rows are not joined with their feed's grid. Rows with a null
    start, or active at no tick up to ``as_of``, are dropped.
    """
    start, end, until = (wall_clock_micros(c) - F.lit(offset) for c in ("started_at", "ended_at", _ts(as_of)))
    if inclusive:
        lo, hi, last = ceil_div(start, step), floor_div(end, step), floor_div(until, step)
    else:
        lo, hi, last = floor_div(start, step) + 1, ceil_div(end, step) - 1, ceil_div(until, step) - 1
    hi = F.when(F.col("ended_at").isNull(), last).otherwise(F.least(hi, last))
    return rows.filter(F.col("started_at").isNotNull()).withColumns({"lo": lo, "hi": hi}).filter(F.col("lo") <= F.col("hi"))


def join_ticks(rows: DataFrame, as_of, carry: list[str], step: int = SIX_HOURS) -> DataFrame:
    """Pair every tick of the step grid with the rows open at it: one row per (feed, tick, row).

    Implemented as an exploded range of ticks per row, never as a range join.
    ``carry`` lists row columns to keep (e.g. the id).
    """
    if DAY % step:
        raise ValueError("feeds share their ticks only if the step divides a day")
    ticks = F.explode(F.sequence("lo", "hi")).alias("_tick")
    paired = tick_range(rows, as_of, step, 0, inclusive=True).select("feed_id", *carry, ticks)
    return paired.select("feed_id", tick_time(F.col("_tick"), step, 0).alias("t"), *carry)


def assign_ids(df: DataFrame, name: str = "id") -> DataFrame:
    """Number rows 1..n per feed by started_at (nulls last), section, latitude, longitude."""
    order = [
        F.col("started_at").asc_nulls_last(),
        F.col("section").asc_nulls_last(),
        F.col("latitude").asc_nulls_last(),
        F.col("longitude").asc_nulls_last(),
    ]
    return positions(df, ["feed_id"], start_buckets(), order, name)


def locations(ids: DataFrame) -> DataFrame:
    """Id and coordinates of every numbered row."""
    return ids.select("feed_id", "id", "latitude", "longitude")


def open_counts(df: DataFrame) -> DataFrame:
    """Open rows per feed and class; classes with none are absent."""
    return classify(open_rows(df)).groupBy("feed_id", "class").agg(F.count(F.lit(1)).alias("n"))


def active_counts_at(df: DataFrame, t) -> DataFrame:
    """Rows strictly active at ``t`` per feed and class; classes with none are absent."""
    t = _ts(t)
    return classify(df.filter(strictly_active(t))).groupBy("feed_id", "class").agg(F.count(F.lit(1)).alias("n"))


def daily_active_counts(df: DataFrame, as_of, classes: list[str] = CLASSES) -> DataFrame:
    """Rows active at each daily noon tick, per feed and class, quiet ticks kept as zeros."""
    ticks = daily_grid(df, as_of).withColumn("class", F.explode(F.array(*[F.lit(c) for c in classes])))
    return counts_at_noon(noon_range(classify(df), as_of), ticks, ["class"]).select("feed_id", "t", "class", "n")


def noon_range(rows: DataFrame, as_of) -> DataFrame:
    """The first and last day at whose noon each row is active (``lo``, ``hi``), as days since 1970 began."""
    return tick_range(rows, as_of, DAY, DAY // 2, inclusive=False)


def counts_at_noon(ranged: DataFrame, ticks: DataFrame, by: list[str]) -> DataFrame:
    """Add to ``ticks`` (feed_id, t and the columns ``by``) how many rows of :func:`noon_range` are active.

    Each row contributes +1 at its first active tick and -1 after its last;
    a running sum over ticks then gives the counts.  The window per feed and ``by``
    holds one row per tick, not per incident.
    """
    change = lambda tick, d: F.struct(tick.alias("tick"), F.lit(d).alias("d"))
    changes = F.inline(F.array(change(F.col("lo"), 1), change(F.col("hi") + 1, -1)))
    summed = ranged.select("feed_id", *by, changes).groupBy("feed_id", *by, "tick").agg(F.sum("d").alias("d"))
    summed = summed.select("feed_id", *by, tick_time(F.col("tick"), DAY, DAY // 2).alias("t"), "d")
    w = Window.partitionBy("feed_id", *by).orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    return ticks.join(summed, ["feed_id", *by, "t"], "left").withColumn(
        "n", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(w).cast("bigint")
    )


def pivot_counts(counts: DataFrame, classes: list[str] = CLASSES) -> DataFrame:
    """One integer column per declared class, per feed and tick date; zeros where no rows."""
    wide = counts.groupBy("feed_id", F.col("t").cast("date").alias("fecha")).pivot("class", classes).agg(F.sum("n"))
    return wide.select("feed_id", "fecha", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in classes])


def open_id_timeline(ids: DataFrame, as_of, step: int = SIX_HOURS) -> DataFrame:
    """Ascending ids open at every tick of the step grid per feed; ``[]`` at ticks with none.

    The array for one tick holds the incidents open at one instant;
    :func:`join_ticks` gives the same content as (tick, id) rows when even
    that should not be gathered.
    """
    pairs = join_ticks(ids, as_of, ["id"], step)
    lists = pairs.groupBy("feed_id", "t").agg(F.array_sort(F.collect_list("id")).alias("open"))
    timeline = step_grid(ids, as_of, step).join(lists, ["feed_id", "t"], "left")
    return timeline.select(
        "feed_id",
        format_time("t", "iso").alias("time"),
        F.coalesce(F.col("open"), F.array().cast("array<bigint>")).alias("open"),
    )


def order_by_frequency(counts: DataFrame) -> DataFrame:
    """Rank classes per feed by count, largest first, ties by class name."""
    w = Window.partitionBy("feed_id").orderBy(F.col("n").desc(), F.col("class").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))
