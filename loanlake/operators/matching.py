"""Nearest match of dated rows within a span of days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nearest_event(payments: DataFrame, events: DataFrame, days: int = 5) -> DataFrame:
    """Adds to each payment (``loan_id``, ``fecha_pago``) the loan's event that is nearest in days.

    ``event_id``, ``event_time`` and ``days_apart`` (event date minus payment date) come from the event
    at most ``days`` days away with the fewest days between; ties go to the earliest time, then the
    lowest id, null last.  They are null for a payment without such an event.

    Events are reduced to the best one per loan and date before anything is joined, and every payment
    date asks for the few dates around it, so the join is an equality on loan and date: a loan with a
    large share of all rows spreads over its dates.
    """
    best = F.min(F.struct("event_time", F.col("event_id").isNull().alias("nameless"), "event_id"))
    daily = events.where(F.col("loan_id").isNotNull() & F.col("event_time").isNotNull()).groupBy(
        "loan_id", F.to_date("event_time").alias("event_date")
    ).agg(best.alias("event"))
    paid = payments.withColumn("paid_on", F.to_date("fecha_pago"))
    asked = paid.select("loan_id", "paid_on").distinct().withColumn(
        "days_apart", F.explode(F.sequence(F.lit(-days), F.lit(days)))
    ).withColumn("event_date", F.date_add("paid_on", F.col("days_apart")))
    order = F.struct(F.abs("days_apart").alias("distance"), "event", "days_apart")
    nearest = asked.join(daily, ["loan_id", "event_date"]).groupBy("loan_id", "paid_on").agg(F.min(order).alias("match"))
    return paid.join(nearest, ["loan_id", "paid_on"], "left").select(
        *payments.columns, "match.event.event_id", "match.event.event_time", F.col("match.days_apart").cast("bigint").alias("days_apart")
    )
