"""Ordered computations over groups that may be very large.

A window partitioned only by feed puts a whole feed in one task, and a feed
may hold a large share of all rows.  These helpers split each group into
buckets (a date, or a hash prefix) whose order agrees with the row order,
work inside each bucket with an ordinary window, and stitch the buckets
together through a per-bucket summary that is small (one row per bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding towards minus infinity (b > 0)."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("bigint")


def ceil_div(a: Column, b: int) -> Column:
    """Integer division rounding towards plus infinity (b > 0)."""
    return -floor_div(-a, b)


def positions(
    df: DataFrame,
    group_cols: list[str],
    bucket: list[Column],
    order_cols: list[Column],
    name: str = "pos",
) -> DataFrame:
    """Add 1-based positions per group in ``order_cols`` order.

    ``bucket`` must not decrease along the order, with nulls for the rows that
    sort last, e.g. the date of a leading timestamp sorted nulls last, and then
    the next column for rows without a timestamp.  Rows are numbered inside each
    (group, bucket); each bucket's offset is the running count of earlier
    buckets, computed over one row per bucket.
    """
    b = "_bucket"
    # Structs led by a null flag: null buckets sort last and still join to their offset.
    with_b = df.withColumn(b, F.struct(*[F.struct(c.isNull().alias("null"), c.alias("value")).alias(f"b{i}") for i, c in enumerate(bucket)]))
    inner = Window.partitionBy(*group_cols, b).orderBy(*order_cols)
    numbered = with_b.withColumn("_rn", F.row_number().over(inner))
    counts = with_b.groupBy(*group_cols, b).agg(F.count(F.lit(1)).alias("_n"))
    outer = Window.partitionBy(*group_cols).orderBy(F.col(b)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(outer), F.lit(0))).drop("_n")
    joined = numbered.join(offsets, [*group_cols, b], "inner") if group_cols else numbered.join(offsets, b)
    return joined.withColumn(name, (F.col("_off") + F.col("_rn")).cast("bigint")).drop(b, "_rn", "_off")


def start_buckets() -> list[Column]:
    """Buckets for rows ordered by ``started_at``, then ``section``: dates, and sections where there is no date."""
    return [F.col("started_at").cast("date"), F.when(F.col("started_at").isNull(), F.col("section"))]


def min_after(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_col: str,
    bucket: Column,
    name: str,
) -> DataFrame:
    """Add, per row, the minimum of ``value_col`` over rows of its group with a larger ``order_col``.

    ``bucket`` must not decrease along ``order_col`` and must not be null.
    The next poll time of a poll is ``min_after(order=value=polled_at)``.
    """
    b = "_bucket"
    with_b = df.withColumn(b, bucket)
    # A range frame needs a numeric order; order by the column's microseconds when it is a time.
    order_key = F.col(order_col)
    if dict(df.dtypes)[order_col].startswith("timestamp"):
        from snaphist.functions.timecols import wall_clock_micros

        order_key = wall_clock_micros(order_col)
    with_b = with_b.withColumn("_ok", order_key)
    inner = Window.partitionBy(*group_cols, b).orderBy("_ok").rangeBetween(1, Window.unboundedFollowing)
    local = with_b.withColumn("_in", F.min(value_col).over(inner))
    per_bucket = with_b.groupBy(*group_cols, b).agg(F.min(value_col).alias("_bmin"))
    later = Window.partitionBy(*group_cols).orderBy(b).rowsBetween(1, Window.unboundedFollowing)
    per_bucket = per_bucket.withColumn("_later", F.min("_bmin").over(later)).drop("_bmin")
    joined = local.join(per_bucket, [*group_cols, b], "inner")
    return joined.withColumn(name, F.least("_in", "_later")).drop(b, "_ok", "_in", "_later")
