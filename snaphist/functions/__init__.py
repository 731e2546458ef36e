"""Column expressions: text, parsing, time and formatting."""
from snaphist.functions.parse import parse_coordinate, parse_decimal, parse_timestamp, round_half_even
from snaphist.functions.text import (
    blank_to_null,
    format_template,
    join_labels,
    normalize_key,
    normalize_text,
    strip_text,
    text_or_empty,
)
from snaphist.functions.timecols import (
    format_time,
    localize,
    midnight_of,
    noon_of,
    to_wall_clock,
    wall_clock_micros,
)

__all__ = [
    "blank_to_null",
    "format_template",
    "format_time",
    "join_labels",
    "localize",
    "midnight_of",
    "noon_of",
    "normalize_key",
    "normalize_text",
    "parse_coordinate",
    "parse_decimal",
    "parse_timestamp",
    "round_half_even",
    "strip_text",
    "text_or_empty",
    "to_wall_clock",
    "wall_clock_micros",
]
