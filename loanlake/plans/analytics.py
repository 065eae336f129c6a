"""Portfolio analytics: customer-loan components, delinquency steady state, default-risk model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlake.operators import history
from loanlake.operators.graph import loan_customer_components
from loanlake.operators.markov import steady_state
from loanlake.operators.model import fit_default_model, monthly_panel, score_current_book
from loanlake.plans.common import loan_events, silver_event_copies, silver_events
from loanlake.session import checkpoint_root


def customer_loan_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of loans and customers that share events."""
    checkpoint_root(spark)
    return loan_customer_components(loan_events(spark, tables_dir))


def delinquency_steady_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-run share of loans per delinquency bucket under the observed roll rates."""
    rates = history.roll_rates(history.month_end_state(silver_event_copies(spark, tables_dir)))
    return steady_state(spark, rates)


def default_risk_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = silver_events(spark, tables_dir)
    return monthly_panel(history.month_end_state(silver), silver)


def default_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the next-month default model on the event history and score every loan's latest month."""
    checkpoint_root(spark)
    panel = default_risk_panel(spark, tables_dir).checkpoint()
    fitted = fit_default_model(panel)
    return score_current_book(fitted, panel)
