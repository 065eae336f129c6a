"""Physical plans: broadcast enrichment, pre-shuffle top-1, no Python in the hot path, pushdown."""

import datetime as dt

from loanlake.operators.history import state_as_of
from loanlake.plans import gold
from loanlake.plans.common import loan_events


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_the_dimension(spark, sf001):
    plan = plan_text(gold.enriched_events(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_current_state_limits_before_the_shuffle(spark, sf001):
    plan = plan_text(gold.current_state_mart(gold.enriched_events(spark, sf001)))
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan


def test_cohort_mart_has_no_python(spark, sf001):
    plan = plan_text(gold.cohort_mart(gold.enriched_events(spark, sf001)))
    assert "Python" not in plan
    assert "HashAggregate" in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = state_as_of(loan_events(spark, sf001), dt.datetime(2025, 6, 30))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(loan_id), IsNotNull(event_time)" in plan
    assert "ReadSchema" in plan and "notes" not in plan.split("ReadSchema")[1].split("\n")[0]
