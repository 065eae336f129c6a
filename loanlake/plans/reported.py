"""Jobs that explain past reports: loan states and cohort figures as they were known, and drifting deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlake.operators import reported
from loanlake.plans.common import loan_events, silver_event_copies, silver_events

DRIFT_NUMBERS = ["principal_amount", "installment_amount", "outstanding_balance", "interest_rate", "days_past_due", "term_months"]
DRIFT_TEXTS = ["region", "event_type"]


def loan_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state in which a loan was ever reported and the time span it stood."""
    return reported.state_versions(silver_event_copies(spark, tables_dir))


def cohort_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event month's figures as every month-end report gave them: how far late deliveries restate them."""
    return reported.restatements(silver_events(spark, tables_dir))


def feed_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months whose deliveries differ from the month before, by nulls and by values, per column."""
    return reported.monthly_drift(loan_events(spark, tables_dir), DRIFT_NUMBERS, DRIFT_TEXTS)
