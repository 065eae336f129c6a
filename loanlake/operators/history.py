"""Loan event-history analytics: point-in-time state, month-end panels, roll rates,
vintages, first defaults and cures.

Every step reduces events per loan (or per loan and month) with partial
aggregation or a pre-shuffle top-1 before anything is joined, so a loan that
holds a large share of all events costs no more shuffle than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.credit import (
    cohort_month,
    dpd_bucket,
    floor_days_between,
    is_in_default,
    month_index,
    month_text_index,
)
from loanlake.operators.latest import earliest_event_order, latest_event_order, latest_per_key
from loanlake.session import broadcast_if_small


def known_loan_events(silver: DataFrame) -> DataFrame:
    """Events with a loan and a time."""
    return silver.where(F.col("loan_id").isNotNull() & F.col("event_time").isNotNull())


def state_as_of(silver: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each loan's latest event at or before ``as_of``."""
    cutoff = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    events = known_loan_events(silver).where(F.col("event_time") <= cutoff)
    latest = latest_per_key(events, ["loan_id"], latest_event_order)
    return latest.select(
        "loan_id", "event_id", "event_time", "outstanding_balance", "days_past_due",
        is_in_default(F.col("days_past_due")).alias("is_in_default"),
    )


def month_end_state(silver: DataFrame) -> DataFrame:
    """Each loan's latest event in every month in which it has events."""
    events = known_loan_events(silver).withColumn("month", cohort_month(F.col("event_time")))
    latest = latest_per_key(events, ["loan_id", "month"], latest_event_order)
    return latest.select("loan_id", "month", "event_id", "event_time", "outstanding_balance", "days_past_due")


def roll_rates(month_end: DataFrame) -> DataFrame:
    """Bucket-to-bucket transitions of loans between consecutive calendar months.

    The month-end panel holds one row per loan and month, so the window per
    loan sees at most one row per month of history.
    """
    w = Window.partitionBy("loan_id").orderBy("month")
    panel = month_end.select(
        "loan_id", "month", month_text_index(F.col("month")).alias("m"),
        dpd_bucket(F.col("days_past_due")).alias("bucket"),
    )
    steps = panel.select(
        F.lag("m").over(w).alias("prev_m"), F.lag("bucket").over(w).alias("from_bucket"),
        "m", F.col("bucket").alias("to_bucket"),
    ).where(F.col("prev_m") == F.col("m") - 1)
    counts = steps.groupBy("from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("transitions"))
    total = F.sum("transitions").over(Window.partitionBy("from_bucket"))
    return counts.withColumn("share", F.col("transitions") / total)


def loan_month_bounds(silver: DataFrame) -> DataFrame:
    """Per loan: vintage month index, first defaulting month index, last month index."""
    events = known_loan_events(silver)
    m = month_index(F.col("event_time"))
    return events.groupBy("loan_id").agg(
        F.min(m).alias("vintage_m"),
        F.min(F.when(F.col("days_past_due") > 30, m)).alias("default_m"),
        F.max(m).alias("last_m"),
    )


def vintage_curves(silver: DataFrame) -> DataFrame:
    """Cumulative share of each vintage's loans defaulted by every month on book."""
    loans = loan_month_bounds(silver).select(
        "vintage_m",
        (F.col("default_m") - F.col("vintage_m")).alias("default_mob"),
        (F.col("last_m") - F.col("vintage_m")).alias("last_mob"),
    )
    per_vintage = loans.groupBy("vintage_m").agg(
        F.count(F.lit(1)).alias("loans"), F.max("last_mob").alias("max_mob")
    )
    defaults = loans.where(F.col("default_mob").isNotNull()).groupBy("vintage_m", "default_mob").agg(
        F.count(F.lit(1)).alias("new_defaults")
    )
    grid = per_vintage.select(
        "vintage_m", "loans", F.explode(F.sequence(F.lit(0), F.col("max_mob"))).alias("months_on_book")
    )
    joined = grid.join(
        defaults.withColumnRenamed("default_mob", "months_on_book"), ["vintage_m", "months_on_book"], "left"
    )
    cum = F.sum(F.coalesce(F.col("new_defaults"), F.lit(0))).over(
        Window.partitionBy("vintage_m").orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, 0)
    )
    vintage = F.format_string("%04d-%02d", F.floor(F.col("vintage_m") / 12), F.col("vintage_m") % 12 + 1)
    return joined.select(
        vintage.alias("vintage"), F.col("months_on_book").cast("bigint"),
        F.col("loans").cast("bigint"), cum.cast("bigint").alias("defaulted"),
    ).withColumn("cum_default_rate", F.col("defaulted") / F.col("loans"))


def first_default_events(silver: DataFrame) -> DataFrame:
    """Each defaulted loan's first event in default and the whole days since its first event."""
    events = known_loan_events(silver)
    first_seen = events.groupBy("loan_id").agg(F.min("event_time").alias("__first_time"))
    first_default = latest_per_key(
        events.where(F.col("days_past_due") > 30), ["loan_id"], earliest_event_order
    )
    joined = first_default.join(broadcast_if_small(first_seen), "loan_id")
    return joined.select(
        "loan_id", "event_id", "event_time", "days_past_due", "outstanding_balance",
        floor_days_between(F.col("__first_time"), F.col("event_time")).alias("days_since_first_event"),
    )


def cured(silver: DataFrame) -> DataFrame:
    """Loans that defaulted and later returned to at most 30 days past due."""
    events = known_loan_events(silver).select("loan_id", "event_time", "days_past_due")
    first_default = events.groupBy("loan_id").agg(
        F.min(F.when(F.col("days_past_due") > 30, F.col("event_time"))).alias("first_default_time")
    ).where(F.col("first_default_time").isNotNull())
    with_default = events.join(broadcast_if_small(first_default), "loan_id")
    cure = with_default.groupBy("loan_id", "first_default_time").agg(
        F.min(F.when(
            (F.col("event_time") > F.col("first_default_time"))
            & F.col("days_past_due").between(0, 30),
            F.col("event_time"),
        )).alias("first_cure_time")
    ).where(F.col("first_cure_time").isNotNull())
    counted = with_default.join(cure.select("loan_id", "first_cure_time"), "loan_id").groupBy("loan_id").agg(
        F.count_if((F.col("days_past_due") > 30) & (F.col("event_time") <= F.col("first_cure_time")))
        .cast("bigint").alias("events_in_default")
    )
    return cure.join(counted, "loan_id").select("loan_id", "first_default_time", "first_cure_time", "events_in_default")


def current_rows(silver: DataFrame) -> DataFrame:
    """The current (latest) row of every non-null loan; a null time counts as latest."""
    return latest_per_key(silver.where(F.col("loan_id").isNotNull()), ["loan_id"], latest_event_order)


def customer_exposure(silver: DataFrame) -> DataFrame:
    """Per customer: current loans, their balance, loans in default and all events."""
    current = current_rows(silver).where(F.col("customer_id").isNotNull())
    per_customer = current.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.coalesce(F.sum("outstanding_balance"), F.lit(0.0)).cast("double").alias("balance"),
        F.count_if(F.col("days_past_due") > 30).cast("bigint").alias("loans_in_default"),
    )
    events = silver.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("events")
    )
    return per_customer.join(events, "customer_id", "left").select(
        "customer_id", "loans", "balance", "loans_in_default", "events"
    )


def top_loans_by_balance(silver: DataFrame, top: int = 10) -> DataFrame:
    """The loans with the largest current outstanding balance, ties by loan_id."""
    current = current_rows(silver).where(F.col("outstanding_balance").isNotNull())
    best = current.orderBy(F.col("outstanding_balance").desc(), F.col("loan_id").asc()).limit(top)
    w = Window.orderBy(F.col("outstanding_balance").desc(), F.col("loan_id").asc())
    return best.select(
        F.row_number().over(w).cast("bigint").alias("rank"), "loan_id", "customer_id",
        "outstanding_balance", "days_past_due", "event_time",
    )


def loan_level_default_rate(silver: DataFrame) -> DataFrame:
    """Per event month: distinct loans, distinct loans with an event in default, their ratio."""
    per_loan = known_loan_events(silver).groupBy(
        cohort_month(F.col("event_time")).alias("month"), "loan_id"
    ).agg(F.max(F.coalesce(F.col("days_past_due") > 30, F.lit(False))).alias("defaulted"))
    return per_loan.groupBy("month").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if("defaulted").cast("bigint").alias("loans_in_default"),
    ).withColumn("default_rate", F.col("loans_in_default") / F.col("loans"))


def delinquency_distribution(silver: DataFrame) -> DataFrame:
    """Events, distinct loans and balance per (event month, delinquency bucket)."""
    return silver.groupBy(
        cohort_month(F.col("event_time")).alias("month"), dpd_bucket(F.col("days_past_due")).alias("bucket")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("loan_id").alias("loans"),
        F.coalesce(F.sum("outstanding_balance"), F.lit(0.0)).cast("double").alias("balance"),
    )


def rule_violations_by_month(silver: DataFrame) -> DataFrame:
    """Silver rows and the three rule violations per event month."""
    from loanlake.operators.quality import rule_flags

    flags = rule_flags()
    return silver.groupBy(cohort_month(F.col("event_time")).alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(flags["negative_days_past_due"]).cast("bigint").alias("negative_dpd"),
        F.count_if(flags["negative_balance"]).cast("bigint").alias("negative_balance"),
        F.count_if(flags["interest_rate_out_of_range"]).cast("bigint").alias("rate_out_of_range"),
    )


def late_arrivals(silver: DataFrame) -> DataFrame:
    """Per event month: rows, rows ingested after the month closed (5th of the next month),
    and the largest whole-day delay from event to ingestion."""
    events = silver.where(F.col("event_time").isNotNull())
    close = F.date_add(F.add_months(F.trunc(F.col("event_time").cast("date"), "month"), 1), 4)
    return events.groupBy(cohort_month(F.col("event_time")).alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ingest_date") > close).cast("bigint").alias("late_rows"),
        F.max(floor_days_between(F.col("event_time"), F.col("ingest_timestamp"))).alias("max_delay_days"),
    )
