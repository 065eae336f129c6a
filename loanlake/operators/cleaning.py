"""Generic refinement of any table: names, empty data, type inference, trimming, dedup.

The data-dependent steps (which columns are empty, which text columns are
numbers, timestamps or booleans) need facts about the data before the plan can
be written.  They are split into a *profile*, one aggregate over all rows that
returns a single row to the driver, and an *apply* step that is a plain
projection.  No step samples, so a threshold never flips on a subset.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.functions.parse import (
    is_boolean_text,
    is_integer_literal,
    is_plain_number,
    is_temporal,
    parse_bigint,
    parse_boolean,
    parse_double,
    parse_timestamp,
)
from loanlake.functions.text import clean_column, is_missing
from loanlake.schema import TEMPORAL_NAME_WORDS

NUMERIC_THRESHOLD = 0.9
TEMPORAL_THRESHOLD = 0.8


class ColumnCollisionError(ValueError):
    """Two raw column names normalise to the same name."""


class MissingColumnsError(ValueError):
    """A later step needs columns that an earlier step removed."""


def normalize_name(name: str) -> str:
    """Strip, lower-case, turn each space and ``/`` into ``_`` and delete every ``.``."""
    return name.strip().lower().replace(" ", "_").replace("/", "_").replace(".", "")


def column_name_map(columns: Sequence[str]) -> list[tuple[int, str, str]]:
    """(1-based position, raw name, clean name) per column; fails on collisions."""
    mapping = [(i + 1, raw, normalize_name(raw)) for i, raw in enumerate(columns)]
    seen: dict[str, str] = {}
    for _, raw, clean in mapping:
        if clean in seen:
            raise ColumnCollisionError(
                f"columns {seen[clean]!r} and {raw!r} both normalise to {clean!r}"
            )
        seen[clean] = raw
    return mapping


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name."""
    return df.toDF(*[clean for _, _, clean in column_name_map(df.columns)])


def require_columns(df: DataFrame, columns: Iterable[str], step: str) -> None:
    """Raise a clear error when columns a step needs are absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{step} needs columns {missing} that the input lacks")


def cell_missing(name: str, dtype: str, trimmed: bool = False) -> Column:
    """A cell is missing when null or, for text, when its stripped text is a missing token.

    A number, date or timestamp is never written as such a token, so for typed
    columns the test is a null check.  ``trimmed`` says the text has already
    been stripped with ``nan`` turned into null.
    """
    col = F.col(name)
    if dtype != "string":
        return col.isNull()
    if trimmed:
        return col.isNull() | col.isin("", "None")
    return is_missing(col)


def not_empty_row(df: DataFrame, business: Sequence[str], trimmed: bool = False) -> Column:
    """False for rows whose business cells are all null or missing text."""
    if not business:
        return F.lit(True)
    dtypes = dict(df.dtypes)
    return ~reduce(and_, [cell_missing(c, dtypes[c], trimmed) for c in business])


@dataclass
class ColumnProfile:
    name: str
    dtype: str
    non_null_all: int
    non_null: int
    non_missing: int = 0
    numeric: int = 0
    non_integer: int = 0
    temporal: int = 0
    boolean: int = 0
    inferable: bool = False
    chosen_type: str = "string"


@dataclass
class TableProfile:
    rows: int
    kept_rows: int
    columns: list[ColumnProfile] = field(default_factory=list)

    def by_name(self) -> dict[str, ColumnProfile]:
        return {c.name: c for c in self.columns}


def _has_temporal_word(name: str) -> bool:
    return any(word in TEMPORAL_NAME_WORDS for word in name.split("_"))


def choose_type(p: ColumnProfile) -> str:
    """The type a profiled column becomes."""
    if p.non_null_all == 0:
        return "dropped"
    if not p.inferable or p.non_missing == 0:
        return p.dtype
    if p.numeric >= NUMERIC_THRESHOLD * p.non_missing:
        return "bigint" if p.non_integer == 0 else "double"
    if p.temporal >= TEMPORAL_THRESHOLD * p.non_missing or (
        _has_temporal_word(p.name) and p.temporal > 0
    ):
        return "timestamp_ntz"
    if p.boolean == p.non_missing:
        return "boolean"
    return "string"


def profile_table(
    df: DataFrame,
    exclude: Iterable[str] = (),
    business: Sequence[str] | None = None,
) -> TableProfile:
    """Profile every column in one aggregate over all rows.

    ``exclude`` names columns (such as lineage) whose types never change.
    ``business`` names the columns that decide whether a row is empty; by
    default all columns not excluded.  Only text columns are candidates for
    inference; typed columns keep their types.
    """
    excluded = set(exclude)
    if business is None:
        business = [c for c in df.columns if c not in excluded]
    keep = not_empty_row(df, business)
    dtypes = dict(df.dtypes)
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows"), F.count_if(keep).alias("__kept")]
    inferable = {}
    for i, name in enumerate(df.columns):
        col = F.col(name)
        aggs.append(F.count(col).alias(f"nn_all_{i}"))
        aggs.append(F.count_if(keep & col.isNotNull()).alias(f"nn_{i}"))
        inferable[name] = dtypes[name] == "string" and name not in excluded
        if inferable[name]:
            present = keep & ~is_missing(col)
            number = present & is_plain_number(col)
            aggs += [
                F.count_if(present).alias(f"nm_{i}"),
                F.count_if(number).alias(f"num_{i}"),
                F.count_if(number & ~is_integer_literal(col)).alias(f"nonint_{i}"),
                F.count_if(present & is_temporal(col)).alias(f"tmp_{i}"),
                F.count_if(present & is_boolean_text(col)).alias(f"bool_{i}"),
            ]
    row = df.agg(*aggs).first()
    profile = TableProfile(rows=row["__rows"], kept_rows=row["__kept"])
    for i, name in enumerate(df.columns):
        p = ColumnProfile(
            name=name, dtype=dtypes[name], non_null_all=row[f"nn_all_{i}"],
            non_null=row[f"nn_{i}"], inferable=inferable[name],
        )
        if inferable[name]:
            p.non_missing = row[f"nm_{i}"]
            p.numeric = row[f"num_{i}"]
            p.non_integer = row[f"nonint_{i}"]
            p.temporal = row[f"tmp_{i}"]
            p.boolean = row[f"bool_{i}"]
        p.chosen_type = choose_type(p)
        if profile.rows == 0 and p.chosen_type == "dropped":
            p.chosen_type = p.dtype
        profile.columns.append(p)
    return profile


def profile_frame(spark: SparkSession, profile: TableProfile) -> DataFrame:
    """The profile as a DataFrame, one row per column."""
    schema = (
        "column_name string, non_null bigint, non_missing bigint, numeric bigint, "
        "temporal bigint, chosen_type string"
    )
    rows = [
        (p.name, p.non_null, p.non_missing, p.numeric, p.temporal, p.chosen_type)
        for p in profile.columns
    ]
    return spark.createDataFrame(rows, schema)


def typed_column(name: str, chosen: str, dtype: str) -> Column | None:
    """The expression that turns a column into its chosen type (None when dropped)."""
    col = F.col(name)
    if chosen == "dropped":
        return None
    if dtype == "string" and chosen != "string":
        converters = {
            "bigint": parse_bigint,
            "double": parse_double,
            "timestamp_ntz": parse_timestamp,
            "boolean": parse_boolean,
        }
        return converters[chosen](col).alias(name)
    if chosen == "string":
        return clean_column(name).alias(name)
    return col


def drop_empty_columns(df: DataFrame, profile: TableProfile) -> DataFrame:
    """Drop the columns null in every row (all columns stay when there are no rows)."""
    kept = [p.name for p in profile.columns if p.chosen_type != "dropped"]
    return df.select(*kept)


def drop_empty_rows(df: DataFrame, business: Sequence[str] | None = None, trimmed: bool = False) -> DataFrame:
    """Drop rows whose business cells are all null or hold only missing text."""
    business = list(df.columns) if business is None else [c for c in business if c in df.columns]
    return df.where(not_empty_row(df, business, trimmed))


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip outer Unicode white space from every text column; exact ``nan`` becomes null."""
    return df.select(*[
        clean_column(name).alias(name) if dtype == "string" else F.col(name)
        for name, dtype in df.dtypes
    ])


def dedup_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep one row of each group of rows equal in all (or the given) columns; nulls equal.

    Exact copies are rare, so rows are hash-partitioned on the key first and
    deduplicated after the shuffle: no map-side hash table is built for keys
    that almost never repeat, and the one shuffle also serves the dedup.
    """
    keys = list(subset) if subset else list(df.columns)
    return df.repartition(*keys).dropDuplicates(keys)


@dataclass
class Refined:
    frame: DataFrame
    profile: TableProfile


def refine(
    df: DataFrame,
    exclude: Iterable[str] = (),
    business: Sequence[str] | None = None,
    dedup_subset: Sequence[str] | None = None,
) -> Refined:
    """The generic Silver refinement of one table.

    Names are normalised (failing on collisions), empty columns and rows are
    dropped, text columns are typed by the profile, the remaining text is
    trimmed, and rows equal in all columns are kept once.  ``exclude`` names
    columns (lineage) whose types never change; they are still trimmed.
    """
    df = normalize_columns(df)
    excluded = {normalize_name(c) for c in exclude}
    if business is not None:
        business = [normalize_name(c) for c in business]
    profile = profile_table(df, exclude=excluded, business=business)
    if business is None:
        business = [c for c in df.columns if c not in excluded]
    keep = not_empty_row(df, business)
    projected = [
        e for p in profile.columns
        if (e := typed_column(p.name, p.chosen_type, p.dtype)) is not None
    ]
    refined = df.where(keep).select(*projected)
    return Refined(dedup_rows(refined, dedup_subset), profile)


def clean_events(df: DataFrame, business: Sequence[str] | None = None, distinct: bool = True) -> DataFrame:
    """Silver rows of an already typed table: trim text, null ``nan``, drop empty rows, dedup.

    Without ``distinct`` equal rows stay, which spares the shuffle of whole rows where copies
    can't change the answer (a top row, a minimum or maximum, a distinct count).

    This is :func:`refine` for a table whose types are already settled (Bronze
    written by a typed source), without the profiling pass.
    """
    trimmed = trim_strings(df)
    if business is not None:
        trimmed = drop_empty_rows(trimmed, business, trimmed=True)
    return dedup_rows(trimmed) if distinct else trimmed


def string_schema(columns: Iterable[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
