"""Time helpers for zone-less wall-clock times.

Feed times are local wall-clock readings at a fixed offset with no daylight
saving, stored as ``TIMESTAMP_NTZ``.  Everything here is independent of the
session time zone: no function goes through ``date_format`` or a cast between
zoned and zone-less timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snaphist.functions.text import _col
from snaphist.schema import LOCAL_OFFSET



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _offset_micros(offset: str) -> int:
    sign = -1 if offset.startswith("-") else 1
    hours, minutes = offset.lstrip("+-").split(":")
    return sign * (int(hours) * 3600 + int(minutes) * 60) * 1_000_000


def wall_clock_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less time."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _col(c))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from one zone-less time to another, negative if ``end`` comes first."""
    return (wall_clock_micros(end) - wall_clock_micros(start)) / F.lit(3600e6)


def to_wall_clock(instant: Column | str, offset: str = LOCAL_OFFSET) -> Column:
    """Convert an instant (``TIMESTAMP``) to the zone-less wall-clock time at ``offset``."""
    micros = F.unix_micros(_col(instant)) + F.lit(_offset_micros(offset))
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def localize(c: Column | str, offset: str = LOCAL_OFFSET) -> Column:
    """Read a zone-less wall-clock time as the instant it denotes at ``offset``.

    The clock reading is not shifted: comparisons between localized values
    order exactly as the wall-clock values do.
    """
    return F.timestamp_micros(wall_clock_micros(c) - F.lit(_offset_micros(offset)))


def midnight_of(c: Column | str) -> Column:
    """00:00:00 of the same date, zone-less."""
    return _col(c).cast("date").cast("timestamp_ntz")


def noon_of(c: Column | str) -> Column:
    """12:00:00 of the same date, zone-less."""
    return F.timestamp_add("HOUR", F.lit(12), midnight_of(c))


def format_time(c: Column | str, style: str = "secs", offset: str = LOCAL_OFFSET) -> Column:
    """Format a zone-less time.

    ``secs``: 'yyyy-MM-dd HH:mm:ss'; ``day``: 'yyyy-MM-dd';
    ``iso``: 'yyyy-MM-ddTHH:mm:ss' followed by the fixed ``offset``.
    Built from the cast to text, so the session time zone never shifts it.
    """
    text = _col(c).cast("string")
    if style == "secs":
        return F.substring(text, 1, 19)
    if style == "day":
        return F.substring(text, 1, 10)
    if style == "iso":
        return F.concat(F.replace(F.substring(text, 1, 19), F.lit(" "), F.lit("T")), F.lit(offset))
    raise ValueError(f"unknown time style {style!r}")
