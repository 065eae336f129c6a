"""Top-1 per key: keep the whole latest row of each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order) -> DataFrame:
    """The first row of each key group under ``order``; nulls in keys form one group.

    ``row_number() == 1`` over the key window is planned with a partial
    WindowGroupLimit before the shuffle, so every map task sends at most one
    row per key: a key holding a large share of rows costs no more shuffle
    than any other.  ``order`` is a list of sort expressions, or a function of
    the frame's column names returning one.
    """
    if callable(order):
        order = order(df.columns)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


# Event columns that settle the rare ties left after the ordering keys, so that the
# chosen row never depends on how rows were partitioned.
TIEBREAK_COLUMNS = (
    "customer_id", "region", "principal_amount", "installment_amount", "outstanding_balance",
    "interest_rate", "days_past_due", "term_months", "event_type", "notes",
)


def tiebreak(columns: Sequence[str] | None = None, descending: bool = True) -> list[Column]:
    """Remaining event columns (those present in ``columns``), non-null values first."""
    names = [c for c in TIEBREAK_COLUMNS if columns is None or c in columns]
    return [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last() for c in names]


def latest_event_keys(null_time_wins: bool = True) -> list[Column]:
    """Newest event first: a null time counts as newest (when asked), then the highest
    event_id (null lowest), the latest ingest_timestamp and the greatest source_file."""
    t = F.col("event_time")
    return [
        t.desc_nulls_first() if null_time_wins else t.desc_nulls_last(),
        F.col("event_id").desc_nulls_last(),
        F.col("ingest_timestamp").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
    ]


def latest_event_order(columns: Sequence[str] | None = None, null_time_wins: bool = True) -> list[Column]:
    """:func:`latest_event_keys`, then the deterministic tiebreak."""
    return latest_event_keys(null_time_wins) + tiebreak(columns)


def earliest_event_order(columns: Sequence[str] | None = None) -> list[Column]:
    """Oldest event first: earliest time, then the lowest event_id (null last),
    the earliest ingest_timestamp and the smallest source_file, then the tiebreak."""
    return [
        F.col("event_time").asc_nulls_last(),
        F.col("event_id").asc_nulls_last(),
        F.col("ingest_timestamp").asc_nulls_last(),
        F.col("source_file").asc_nulls_last(),
    ] + tiebreak(columns, descending=False)
