"""The marts and quality figures on a hand-sized event history with every edge in it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanlake.operators import quality
from loanlake.operators.enrich import enrich_events
from loanlake.plans.common import silver_events_of
from loanlake.plans.gold import cohort_mart, current_state_mart
from loanlake.operators.aggregates import risk_trend

# Made-up events covering the edge cases: null times, null balances, ties, a null loan.
EVENTS = [
    # event_id, loan_id, event_time, region, outstanding_balance, days_past_due, interest_rate
    (1, "L1", "2024-01-05", "NORTH", 1000.50, 30, 0.0),
    (2, "L1", "2024-01-20", "NORTH", 900.25, 31, 1.0),
    (3, "L2", "2024-01-10", "EAST", 500.00, None, 0.2),
    (4, "L2", None, "EAST", 400.00, 45, 0.2),
    (5, "L3", "2024-02-01", "north", None, 60, 1.5),
    (6, "L4", "2024-02-03", "SOUTH", -10.00, -1, -0.1),
    (7, "L4", "2024-02-03", "SOUTH", 200.00, 0, None),
    (7, None, "2024-02-09", "SOUTH", 50.00, 90, 0.3),
]
REGIONS = [("NORTH", "UPPER", "BAJO"), ("EAST", "UPPER", "BAJO"), ("SOUTH", "LOWER", "MEDIO")]


@pytest.fixture()
def silver(spark):
    rows = [
        (e, l, dt.datetime.fromisoformat(t) if t else None, r, b, d, i, "C1", dt.datetime(2024, 3, 1), "f.csv")
        for e, l, t, r, b, d, i in EVENTS
    ]
    df = spark.createDataFrame(rows, "event_id bigint, loan_id string, event_time timestamp_ntz, region string, "
                               "outstanding_balance double, days_past_due bigint, interest_rate double, "
                               "customer_id string, ingest_timestamp timestamp_ntz, source_file string")
    return silver_events_of(df.withColumn("ingest_date", F.to_date("ingest_timestamp")))


@pytest.fixture()
def regions(spark):
    return spark.createDataFrame(REGIONS, "region string, macro_region string, risk_segment string")


def test_cohort_mart(silver, regions):
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in cohort_mart(enrich_events(silver, regions)).collect()}
    expected = {
        ("2024-01", "UPPER", "BAJO"): (2, 2400.75, 900.25, 30.5, 1 / 3),
        ("2024-02", "LOWER", "MEDIO"): (1, 240.0, 50.0, 89 / 3, 1 / 3),
        ("2024-02", None, None): (1, 0.0, 0.0, 60.0, 1.0),
        (None, "UPPER", "BAJO"): (1, 400.0, 400.0, 45.0, 1.0),
    }
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values)


def test_trend_sums_to_event_level_risk(silver, regions):
    enriched = enrich_events(silver, regions)
    trend = risk_trend(cohort_mart(enriched))
    total = enriched.agg(F.sum("balance_at_risk")).first()[0]
    assert trend.agg(F.sum("balance_at_risk")).first()[0] == pytest.approx(total)
    assert trend.count() == 3


def test_current_state(silver, regions):
    state = {r["loan_id"]: r["event_id"] for r in current_state_mart(enrich_events(silver, regions)).collect()}
    assert state == {"L1": 2, "L2": 4, "L3": 5, "L4": 7, None: 7}


def test_quality_figures(silver):
    dup = quality.duplicate_event_ids(silver).first()
    assert (dup["rows"], dup["duplicate_ids"]) == (8, 1)
    rules = {r["rule"]: r["violations"] for r in quality.rule_violation_counts(silver).collect()}
    assert rules == {"negative_days_past_due": 1, "negative_balance": 1, "interest_rate_out_of_range": 2}
    nulls = {r["column_name"]: r["null_pct"] for r in quality.critical_null_rates(silver).collect()}
    assert nulls == {"loan_id": 12.5, "customer_id": 0.0, "event_time": 12.5}
    buckets = {r["bucket"]: r["rows"] for r in quality.quality_breakdown(silver).collect()}
    assert buckets == {"valid": 7, "quarantined": 0, "duplicate": 1}


def test_join_matches_null_keys_and_fans_out(spark):
    events = spark.createDataFrame(
        [(1, "L", None, 1.0, 0, dt.datetime(2024, 1, 1)), (2, "L", "A", 1.0, 0, dt.datetime(2024, 1, 1))],
        "event_id bigint, loan_id string, region string, outstanding_balance double, days_past_due bigint, event_time timestamp_ntz",
    )
    dim = spark.createDataFrame(
        [("A", "M1", "BAJO"), ("A", "M1", "ALTO"), (None, "MN", "MEDIO")],
        "region string, macro_region string, risk_segment string",
    )
    out = enrich_events(events, dim)
    assert out.where("region = 'A'").count() == 2
    assert [r["macro_region"] for r in out.where("region IS NULL").collect()] == ["MN"]
