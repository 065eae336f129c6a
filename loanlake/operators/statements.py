"""Wide statements, with columns per month, turned into one row per month."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions.parse import parse_bigint, parse_double

MONTH_COLUMN = re.compile(r"^(.*\S)\s+(\d{4}-\d{2})$")
PARSERS = {"bigint": parse_bigint, "double": parse_double}


def months_to_rows(statements: DataFrame, measures: Mapping[str, tuple[str, str]], keys: list[str]) -> DataFrame:
    """One row per statement and month from columns named ``<measure> yyyy-MM``.

    The months come from the column names, so there may be any number of them.  ``measures`` gives each
    measure's output name and type (``bigint`` or ``double``).  Months without any value are left
    out; a measure without a column for a month is null there.  Columns with other names are ignored
    unless they are ``keys``.
    """
    months: dict[str, dict[str, str]] = {}
    for column in statements.columns:
        found = MONTH_COLUMN.match(column)
        if found and found[1] in measures:
            months.setdefault(found[2], {})[found[1]] = column
    if not months:
        raise ValueError(f"no column is named after a month and one of {sorted(measures)}")
    cells = F.array(*[
        F.struct(F.lit(month).alias("month"), *[
            (F.col(f"`{of[m]}`") if m in of else F.lit(None)).cast("string").alias(name) for m, (name, _) in measures.items()
        ]) for month, of in sorted(months.items())
    ])
    rows = statements.select(*keys, F.inline(cells))
    typed = {name: PARSERS[kind](F.col(name)) for name, kind in measures.values()}
    return rows.withColumns(typed).where(F.coalesce(*[F.col(name).cast("string") for name, _ in measures.values()]).isNotNull())
