"""Credit-risk fields derived from loan events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlake.schema import DEFAULT_DPD_THRESHOLD


def cohort_month(event_time: Column) -> Column:
    """The ``yyyy-MM`` month of the event; null for a null time."""
    return F.date_format(event_time, "yyyy-MM")


def month_index(ts: Column) -> Column:
    """Months since year 0 of a timestamp, so consecutive months differ by 1."""
    return F.year(ts) * 12 + F.month(ts) - 1


def month_text_index(month: Column) -> Column:
    """Months since year 0 of a ``yyyy-MM`` text."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def is_in_default(days_past_due: Column, threshold: int = DEFAULT_DPD_THRESHOLD) -> Column:
    """Days past due strictly above the threshold; a null count is not a default."""
    return F.coalesce(days_past_due > F.lit(threshold), F.lit(False))


def balance_at_risk(in_default: Column, outstanding_balance: Column) -> Column:
    """The outstanding balance of an event in default (null stays null), else 0."""
    return F.when(in_default, outstanding_balance.cast("double")).otherwise(F.lit(0.0))


def dpd_bucket(days_past_due: Column) -> Column:
    """Delinquency bucket of a days-past-due count."""
    d = days_past_due
    return (
        F.when(d.isNull(), F.lit("unknown"))
        .when(d < 0, F.lit("negative"))
        .when(d == 0, F.lit("current"))
        .when(d <= 30, F.lit("1-30"))
        .when(d <= 60, F.lit("31-60"))
        .when(d <= 90, F.lit("61-90"))
        .otherwise(F.lit("91+"))
    )


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a zone-less timestamp (read as UTC)."""
    return F.unix_micros(ts.cast("timestamp"))


def floor_days_between(start: Column, end: Column) -> Column:
    """Whole days from start to end, floored (negative when end is earlier)."""
    return F.floor((epoch_micros(end) - epoch_micros(start)) / F.lit(86_400_000_000)).cast("bigint")


def percent(part: Column, total: Column) -> Column:
    """100 x part / total rounded half to even at two decimals; 0 for a zero total."""
    return F.coalesce(F.bround(F.try_divide(part * F.lit(100.0), total), 2), F.lit(0.0))
