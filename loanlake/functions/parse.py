"""Parsers that turn dirty text cells into numbers and timestamps.

Each parser is a guarded Catalyst expression: a regular expression decides
whether a cell has an accepted shape, and only then is it cast.  Spark's own
casts are more permissive than the feed's rules (they accept ``1d``, ``0x1p3``,
``NaN`` or a bare ``2024`` as a year), so the guards make the accepted language
explicit and the same on every engine version.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlake.functions.text import strip_text

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# An integer literal: optional sign and digits only.
INTEGER_LITERAL = r"^[+-]?\d+$"

# Accepted timestamp shapes, tried in this order, each as (guard, Spark datetime pattern).
# ISO date with optional time (space or T) and optional offset; offsets are converted to UTC.
ISO_DATE_TIME = (r"^\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:\d{2}(:\d{2})?)?$", "yyyy-M-d[ H:mm[:ss]]")
ISO_T_TIME = (r"^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{2}(:\d{2})?$", "yyyy-M-d'T'H:mm[:ss]")
ISO_OFFSET = (
    r"^\d{4}-\d{1,2}-\d{1,2}[ T]\d{1,2}:\d{2}(:\d{2})?([+-]\d{2}:\d{2}|Z)$",
    "yyyy-M-d['T'][ ]H:mm[:ss]XXX",
)
# Year first with slashes, then month first with slashes, each with an optional H:mm[:ss].
SLASH_YMD = (r"^\d{4}/\d{1,2}/\d{1,2}( \d{1,2}:\d{2}(:\d{2})?)?$", "yyyy/M/d[ H:mm[:ss]]")
SLASH_MDY = (r"^\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2}(:\d{2})?)?$", "M/d/yyyy[ H:mm[:ss]]")

# Fractional seconds of any length, kept to the microsecond; Spark's cast reads them, as patterns need a fixed length.
ISO_FRACTION = r"^\d{4}-\d{1,2}-\d{1,2}[ T]\d{1,2}:\d{2}:\d{2}\.\d{1,9}$"
ISO_FRACTION_OFFSET = r"^\d{4}-\d{1,2}-\d{1,2}[ T]\d{1,2}:\d{2}:\d{2}\.\d{1,9}([+-]\d{2}:\d{2}|Z)$"

TIMESTAMP_FORMATS = (ISO_DATE_TIME, ISO_T_TIME, ISO_OFFSET, SLASH_YMD, SLASH_MDY)

# Longest text any accepted timestamp shape can have (ISO with nanoseconds and an offset).
TIMESTAMP_MAX_CHARS = 35


def looks_numeric_start(text: Column, max_chars: int) -> Column:
    """Short text whose first character is a digit."""
    first = F.substring(text, 1, 1)
    return (F.length(text) <= max_chars) & (first >= F.lit("0")) & (first <= F.lit("9"))


def number_text(col: Column, remove_commas: bool = True) -> Column:
    """The stripped cell text, with thousands separators deleted when asked."""
    text = strip_text(col.cast("string"))
    return F.translate(text, ",", "") if remove_commas else text


def _number_start(text: Column) -> Column:
    """First character a plain number can start with (digit, sign or point): a cheap test
    that spares the regular expression on ids and free text."""
    first = F.substring(text, 1, 1)
    return ((first >= F.lit("0")) & (first <= F.lit("9"))) | first.isin("+", "-", ".")


def is_plain_number(col: Column, remove_commas: bool = True) -> Column:
    """True when the cell is a plain decimal number (null for null cells)."""
    text = number_text(col, remove_commas)
    return _number_start(text) & text.rlike(PLAIN_NUMBER)


def is_integer_literal(col: Column, remove_commas: bool = True) -> Column:
    """True when the cell is written as an integer that fits in 64 bits."""
    text = number_text(col, remove_commas)
    return text.rlike(INTEGER_LITERAL) & text.try_cast("bigint").isNotNull()


def parse_double(col: Column, remove_commas: bool = True) -> Column:
    """Parse a plain decimal number as double; anything else becomes null."""
    text = number_text(col, remove_commas)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def parse_bigint(col: Column, remove_commas: bool = True) -> Column:
    """Parse an integer literal straight to bigint, keeping all 64 bits of precision."""
    text = number_text(col, remove_commas)
    return F.when(text.rlike(INTEGER_LITERAL), text.try_cast("bigint"))


def parse_timestamp(col: Column) -> Column:
    """Parse a cell as a zone-less timestamp, or give null.

    The stripped text is tried as ISO (``yyyy-MM-dd[ HH:mm[:ss[.fraction]]]`` or with ``T``,
    an offset converted to UTC), then ``yyyy/M/d[ H:mm[:ss]]``, then
    ``M/d/yyyy[ H:mm[:ss]]``.  Impossible dates such as 2024-02-30 give null.
    A column that is already a timestamp or date keeps its value.
    """
    text = strip_text(col.cast("string"))
    parsed = None
    for guard, pattern in TIMESTAMP_FORMATS:
        value = F.try_to_timestamp(text, F.lit(pattern)).cast("timestamp_ntz")
        parsed = F.when(text.rlike(guard), value) if parsed is None else parsed.when(text.rlike(guard), value)
    parsed = parsed.when(text.rlike(ISO_FRACTION), text.try_cast("timestamp_ntz"))
    parsed = parsed.when(text.rlike(ISO_FRACTION_OFFSET), text.try_cast("timestamp").cast("timestamp_ntz"))
    # Every accepted shape is short and starts with a digit; this cheap test spares the
    # regular expressions on ids and free text.
    return F.when(looks_numeric_start(text, TIMESTAMP_MAX_CHARS), parsed)


def is_temporal(col: Column) -> Column:
    """True when the cell parses as a timestamp under :func:`parse_timestamp`."""
    return parse_timestamp(col).isNotNull()


def is_boolean_text(col: Column) -> Column:
    """True when the stripped cell reads true or false (any case)."""
    return F.lower(strip_text(col)).isin("true", "false")


def parse_boolean(col: Column) -> Column:
    """Parse true/false text as boolean; anything else becomes null."""
    text = F.lower(strip_text(col))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
