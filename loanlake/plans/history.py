"""Event-history jobs: point-in-time state, monthly panels, roll rates and vintages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loanlake.operators import history
from loanlake.plans.common import silver_event_copies, silver_events

AS_OF = dt.datetime(2025, 6, 30, 23, 59, 59, 999999)


def portfolio_snapshot_asof(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Each loan's latest event at or before the as-of time."""
    return history.state_as_of(silver_event_copies(spark, tables_dir), as_of)


def month_end_loan_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan's latest event in every month in which it has events (the monthly panel)."""
    return history.month_end_state(silver_event_copies(spark, tables_dir))


def loan_level_default_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event month: loans with events, loans with an event in default, and their ratio."""
    return history.loan_level_default_rate(silver_event_copies(spark, tables_dir))


def delinquency_bucket_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, distinct loans and balance per event month and days-past-due bucket."""
    return history.delinquency_distribution(silver_events(spark, tables_dir))


def roll_rate_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transitions of loans between delinquency buckets from one calendar month to the next."""
    return history.roll_rates(history.month_end_state(silver_event_copies(spark, tables_dir)))


def vintage_default_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative share of each first-event-month vintage defaulted by every month on book."""
    return history.vintage_curves(silver_event_copies(spark, tables_dir))


def first_default_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each defaulted loan's first event in default and the days since its first event."""
    return history.first_default_events(silver_event_copies(spark, tables_dir))


def cured_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans that fell into default and later returned to at most 30 days past due."""
    return history.cured(silver_events(spark, tables_dir))


def customer_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: current loans, their balance, loans now in default and all events."""
    return history.customer_exposure(silver_events(spark, tables_dir))


def top_loans_by_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten loans with the largest current outstanding balance."""
    return history.top_loans_by_balance(silver_event_copies(spark, tables_dir))


def rule_violations_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows and business-rule violations per event month."""
    return history.rule_violations_by_month(silver_events(spark, tables_dir))


def late_arriving_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event month: rows ingested after the month closed and the longest ingestion delay."""
    return history.late_arrivals(silver_events(spark, tables_dir))
