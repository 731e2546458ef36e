"""Text normalisation used on every attribute of a feed record.

All functions return Spark ``Column`` expressions built from JVM built-ins, so
they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space: every Unicode White_Space character plus the four
# information separators U+001C..U+001F, which Python's str.strip also removes.
_OUTER_SPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    Unlike ``trim`` without characters this also removes tabs, no-break spaces,
    ideographic spaces and the other White_Space characters.
    """
    return F.trim(_col(c), F.lit(_OUTER_SPACE))


def normalize_text(c: Column | str) -> Column:
    """Lower-case, then strip outer Unicode white space; inner spaces and accents stay."""
    return strip_text(F.lower(_col(c)))


def one_space(c: Column | str) -> Column:
    """Each run of Unicode white space as one space; null stays null."""
    return F.regexp_replace(_col(c), r"(?U)\s+", " ")


def normalize_key(c: Column | str) -> Column:
    """Turn a label into a field name: delete ':', each space to '_', then normalise.

    Spaces become underscores before stripping, so outer spaces survive as
    underscores (' Clima: ' -> '_clima_').
    """
    return normalize_text(F.translate(_col(c), " :", "_"))


def join_labels(a: Column | str, b: Column | str) -> Column:
    """Build 'a - b' and normalise it; a null part reads 'None' (so 'none' after lower-casing).

    The parts are not stripped individually, only the joined text.
    """
    return normalize_text(
        F.concat(F.coalesce(_col(a), F.lit("None")), F.lit(" - "), F.coalesce(_col(b), F.lit("None")))
    )


def text_or_empty(c: Column | str) -> Column:
    """Normalised text, or '' for a null or empty input."""
    c = _col(c)
    return F.when(c.isNull() | (c == F.lit("")), F.lit("")).otherwise(normalize_text(c))


def format_template(template: str, *cols: Column | str) -> Column:
    """Fill a printf-style template with several columns and lower-case the result."""
    return F.lower(F.format_string(template, *[_col(c) for c in cols]))


def blank_to_null(c: Column | str, tokens: list[str] | None = None) -> Column:
    """Null when the stripped text is blank or one of ``tokens``; the text unchanged otherwise."""
    c = _col(c)
    stripped = strip_text(c)
    cond = stripped == F.lit("")
    if tokens:
        cond = cond | stripped.isin(*tokens)
    return F.when(c.isNull() | cond, F.lit(None).cast("string")).otherwise(c)
