"""Group-by measures of the Gold marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_or_zero(col: Column) -> Column:
    """Sum that gives 0 instead of null when every value is null."""
    return F.coalesce(F.sum(col), F.lit(0.0)).cast("double")


def cohort_measures() -> list[Column]:
    """The five cohort measures over enriched events."""
    return [
        F.count_distinct("loan_id").alias("loans"),
        sum_or_zero(F.col("outstanding_balance")).alias("total_balance"),
        sum_or_zero(F.col("balance_at_risk")).alias("balance_at_risk"),
        F.avg("days_past_due").alias("avg_dpd"),
        F.avg(F.col("is_in_default").cast("int")).alias("default_rate"),
    ]


def cohort_metrics(
    enriched: DataFrame,
    keys: Sequence[str] = ("cohort_month", "macro_region", "risk_segment"),
) -> DataFrame:
    """Per group (null keys kept as groups): distinct loans, balances, mean dpd, default rate.

    Partial aggregation runs before the shuffle; the one exact distinct count is
    planned as a two-level aggregate keyed by (group, loan), which also absorbs
    a loan holding a large share of events map-side.
    """
    return enriched.groupBy(*keys).agg(*cohort_measures())


def risk_trend(cohorts: DataFrame) -> DataFrame:
    """Balance at risk per event month, rolled up from the cohort mart."""
    return cohorts.groupBy("cohort_month").agg(sum_or_zero(F.col("balance_at_risk")).alias("balance_at_risk"))


def ordered(df: DataFrame, *keys: str) -> DataFrame:
    """Present rows in ascending key order with nulls last (stored tables promise no order)."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])
