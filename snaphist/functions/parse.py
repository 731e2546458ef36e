"""Parsing of report times and coordinates sent as text.

Each parser returns a ``(value, ok)`` pair of columns: ``ok`` is false only
for text that is present but unreadable, so callers can reject a record (or a
whole poll) instead of silently turning bad text into a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snaphist.functions.text import _col, strip_text
from snaphist.schema import COORDINATE_SCALE

_TIMESTAMP_SPACE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_TIMESTAMP_SPACE_OR_T = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def parse_timestamp(
    c: Column | str, allow_t: bool = True, tokens: list[str] | None = None
) -> tuple[Column, Column]:
    """Parse 'yyyy-MM-dd HH:mm:ss' (or with 'T' for the space) as a zone-less time.

    Null or blank text (or one of ``tokens``) gives a null value with ok true;
    any other layout, or an impossible date, gives null with ok false.
    """
    s = strip_text(_col(c))
    blank = s.isNull() | (s == F.lit(""))
    if tokens:
        blank = blank | s.isin(*tokens)
    layout = _TIMESTAMP_SPACE_OR_T if allow_t else _TIMESTAMP_SPACE
    value = F.when(~blank & s.rlike(layout), s.try_cast("timestamp_ntz"))
    ok = blank | value.isNotNull()
    return value, ok


def round_half_even(x: Column, scale: int = COORDINATE_SCALE) -> Column:
    """Round a double to ``scale`` decimals, halves to even on the scaled double.

    ``round``/``bround`` work on the decimal expansion and disagree with the
    binary rounding the history has always used; ``rint(x * 10^scale)`` does not.
    From 2^52 on doubles have no decimals and stay as they are.
    """
    factor = float(10**scale)
    return F.when(F.abs(x) < 2.0**52, F.rint(x * F.lit(factor)) / F.lit(factor)).otherwise(x)


def parse_decimal(c: Column | str, tokens: list[str] | None = None) -> tuple[Column, Column]:
    """Parse a decimal with a point (sign allowed) after stripping; not rounded."""
    s = strip_text(_col(c))
    blank = s.isNull() | (s == F.lit(""))
    if tokens:
        blank = blank | s.isin(*tokens)
    value = F.when(~blank & s.rlike(_DECIMAL), s.try_cast("double"))
    ok = blank | value.isNotNull()
    return value, ok


def parse_coordinate(
    c: Column | str, scale: int = COORDINATE_SCALE, tokens: list[str] | None = None
) -> tuple[Column, Column]:
    """Parse coordinate text: strip, blank to null, decimal rounded half-to-even to ``scale`` places."""
    value, ok = parse_decimal(c, tokens)
    return round_half_even(value, scale), ok
