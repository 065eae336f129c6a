"""Text cell expressions.

All of these build Catalyst expressions, so they run inside whole-stage codegen
on the executors; none of them calls back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlake.schema import MISSING_TEXTS, NA_TOKENS

# Every code point Python's str.isspace() accepts: the outer white space a
# cleaned cell must not keep (ASCII controls, NEL, no-break and Unicode spaces).
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(col: Column) -> Column:
    """Remove outer Unicode white space; null stays null."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def clean_text(col: Column) -> Column:
    """Strip outer white space and turn the exact text ``nan`` into null."""
    return F.nullif(strip_text(col), F.lit("nan"))


def clean_column(name: str) -> Column:
    """:func:`clean_text` of a stored column, for whole tables.

    Stripping walks over every character of a text.  Text that begins and ends with a visible ASCII
    character, as nearly all does, has nothing to strip, and its first and last byte show that.
    """
    text, data = F.col(name), F.col(name).cast("binary")
    first, last = F.lit(bytearray(b"!")), F.lit(bytearray(b"~"))
    tight = F.substring(data, 1, 1).between(first, last) & F.substring(data, -1, 1).between(first, last)
    return F.when(tight, F.when(text != "nan", text)).otherwise(clean_text(text))


def is_missing(col: Column, tokens: Iterable[str] = MISSING_TEXTS) -> Column:
    """True when the value is null or its stripped text is a missing token."""
    return F.coalesce(strip_text(col.cast("string")).isin(list(tokens)), F.lit(True))


def null_na_tokens(col: Column, tokens: Iterable[str] = NA_TOKENS) -> Column:
    """Turn a cell whose exact text is one of the NA tokens into null."""
    return F.when(~col.isin(list(tokens)), col)
