"""Canonical form of free-typed names (NFC, upper case, stripped).

Spark has no Unicode normalisation function, so NFC runs in a vectorised
pandas UDF.  Callers apply it to *distinct* values only (a region column has a
handful of spellings), never to every row, and join the mapping back.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.functions.text import strip_text


def _make_nfc_upper():
    # Built inside a function so the UDF is shipped to executors by value and
    # needs nothing but the standard library there.
    def nfc_upper(values: pd.Series) -> pd.Series:
        from unicodedata import normalize

        out = [None if not isinstance(v, str) else normalize("NFC", v).upper() for v in values]
        return pd.Series(out, index=values.index, dtype=object)

    return F.pandas_udf(nfc_upper, T.StringType())


_nfc_upper = _make_nfc_upper()


def canonical_text(col: Column) -> Column:
    """Outer white space stripped, NFC normalised, upper-cased by Unicode rules."""
    return _nfc_upper(strip_text(col))
