"""Event-history results worked out by hand on a few loans."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanlake.operators import history

# Made-up events: a loan that defaults, cures and defaults again, one with a month without events,
# one in default from its first event, one without a customer, and one that improves.
EVENTS = [
    # event_id, loan_id, customer_id, event_time, days_past_due, outstanding_balance
    (1, "L1", "C1", "2024-01-10", 0, 100.0),
    (2, "L1", "C1", "2024-01-31", 10, 90.0),
    (3, "L1", "C1", "2024-02-15", 45, 90.0),
    (4, "L1", "C1", "2024-03-01", 95, 90.0),
    (5, "L1", "C1", "2024-04-02", 5, 80.0),
    (6, "L1", "C1", "2024-05-01", 40, 70.0),
    (7, "L2", "C1", "2024-01-05", 0, 200.0),
    (8, "L2", "C1", "2024-03-05", 0, 150.0),
    (9, "L3", "C2", "2024-02-01", 31, 50.0),
    (10, "L4", None, "2024-02-20", None, 10.0),
    (11, "L4", None, "2024-03-02", -1, 10.0),
    (12, "L5", "C3", "2024-01-01", 20, 5.0),
    (13, "L5", "C3", "2024-02-01", 0, 5.0),
]


@pytest.fixture(scope="module")
def events(spark):
    rows = []
    for event_id, loan, customer, day, dpd, balance in EVENTS:
        time = dt.datetime.fromisoformat(day)
        # Event 7 comes a day after its month closed on the 5th; all others take three days.
        ingested = dt.datetime(2024, 2, 6) if event_id == 7 else time + dt.timedelta(days=3)
        rows.append((event_id, loan, customer, time, dpd, balance, ingested, "f.csv"))
    df = spark.createDataFrame(rows, "event_id bigint, loan_id string, customer_id string, event_time timestamp_ntz, "
                               "days_past_due bigint, outstanding_balance double, ingest_timestamp timestamp_ntz, source_file string")
    return df.withColumn("ingest_date", F.to_date("ingest_timestamp"))


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_roll_rates_skip_missing_months(events):
    got = rows_of(history.roll_rates(history.month_end_state(events)), "from_bucket", "to_bucket", "transitions", "share")
    assert got == sorted([
        ("1-30", "31-60", 2, 2 / 3), ("1-30", "current", 1, 1 / 3), ("31-60", "91+", 1, 1.0),
        ("91+", "1-30", 1, 1.0), ("unknown", "negative", 1, 1.0),
    ], key=str)


def test_vintages_accumulate_defaults(events):
    got = rows_of(history.vintage_curves(events), "vintage", "months_on_book", "loans", "defaulted")
    assert got == [("2024-01", m, 3, int(m > 0)) for m in range(5)] + [("2024-02", m, 2, 1) for m in range(2)]


def test_first_default_and_cure(events):
    assert rows_of(history.first_default_events(events), "loan_id", "event_id", "days_since_first_event") == [("L1", 3, 36), ("L3", 9, 0)]
    assert rows_of(history.cured(events), "loan_id", "first_default_time", "first_cure_time", "events_in_default") == [
        ("L1", dt.datetime(2024, 2, 15), dt.datetime(2024, 4, 2), 2)
    ]


def test_exposure_counts_current_loans(events):
    got = rows_of(history.customer_exposure(events), "customer_id", "loans", "balance", "loans_in_default", "events")
    assert got == [("C1", 2, 220.0, 1, 8), ("C2", 1, 50.0, 1, 1), ("C3", 1, 5.0, 0, 2)]


def test_late_arrivals_after_the_month_closed(events):
    got = rows_of(history.late_arrivals(events), "cohort_month", "rows", "late_rows", "max_delay_days")
    assert got[:2] == [("2024-01", 4, 1, 32), ("2024-02", 4, 0, 3)]


def test_skewed_loan_is_split_when_finding_cures(spark, events):
    """A loan that holds most events doesn't end up in one task: its join partition is split."""
    settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true", "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    base = dt.datetime(2024, 1, 1)
    hot = spark.range(0, 60_000, 1, 8).select(
        F.when(F.col("id") % 4 > 0, "HOT").otherwise(F.concat(F.lit("L"), F.col("id"))).alias("loan_id"),
        (F.lit(base).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("id").cast("int"))).alias("event_time"),
        F.when(F.col("id") < 40_000, 60).otherwise(0).cast("long").alias("days_past_due"),
    )
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = history.cured(hot)
        assert [r.loan_id for r in found.collect()] == ["HOT"]
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
