"""What was known when: states and cohort figures as earlier reports gave them, and drift between deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.credit import is_in_default, month_index
from loanlake.operators.balances import AMOUNT
from loanlake.operators.slices import running_sums

STATE = ("event_id", "event_time", "outstanding_balance", "days_past_due")


def state_versions(silver: DataFrame) -> DataFrame:
    """Every state in which a loan was ever reported, and the span of ingest times for which it stood.

    The reported state at any moment is the latest event ingested until then; an event without a time
    counts as latest.  Late events that change nothing open no version.  Events are reduced to the latest
    one per loan and ingest time before the shuffle, so a loan has one row per delivery in the windows.
    All events without a loan are one loan; rows without an ingest time were never reported.
    """
    rank = F.struct(
        F.col("event_time").isNull().alias("timeless"), "event_time", "event_id", "ingest_timestamp", "source_file",
        "outstanding_balance", "days_past_due",
    )
    delivered = silver.where("ingest_timestamp IS NOT NULL").groupBy("loan_id", F.col("ingest_timestamp").alias("valid_from")).agg(F.max(rank).alias("latest"))
    order = Window.partitionBy("loan_id").orderBy("valid_from")
    reported = delivered.withColumn("latest", F.max("latest").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    state = F.struct(*[F.col(f"latest.{c}").alias(c) for c in STATE])
    reported = reported.select("loan_id", "valid_from", state.alias("state"))
    changed = reported.withColumn("opens", ~F.col("state").eqNullSafe(F.lag("state").over(order))).where("opens")
    return changed.select(
        "loan_id", F.row_number().over(order).cast("long").alias("version"), "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"), *[f"state.{c}" for c in STATE],
    )


def month_text(month: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(month / 12), month % 12 + 1)


def restatements(silver: DataFrame) -> DataFrame:
    """Each event month's figures as of the end of every month since its first delivery.

    Every figure is a sum over what arrived in a month; a loan counts in the month that first brought it.
    Months without deliveries repeat the figures before.  Events without a time are left out.
    """
    at_risk = is_in_default(F.col("days_past_due"))
    timed = silver.where("event_time IS NOT NULL AND ingest_date IS NOT NULL").select(
        month_index(F.col("event_time")).alias("cohort"), month_index(F.col("ingest_date")).alias("month"),
        "loan_id", F.col("outstanding_balance").cast(AMOUNT).alias("balance"), at_risk.alias("at_risk"),
    )
    per_loan = timed.groupBy("cohort", "loan_id", "month").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("at_risk").alias("defaults"),
        F.sum("balance").alias("balance"), F.sum(F.when(F.col("at_risk"), F.col("balance"))).alias("risk"),
    )
    first = timed.where("loan_id IS NOT NULL").groupBy("cohort", "loan_id").agg(F.min("month").alias("month"))
    loans = first.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("loans"))
    sums = per_loan.groupBy("cohort", "month").agg(*[F.sum(c).alias(c) for c in ("events", "defaults", "balance", "risk")])
    # A row per event month and delivery month from here on.
    arrived = sums.join(loans, ["cohort", "month"], "left")
    last = sums.agg(F.max("month").alias("last"))
    calendar = sums.groupBy("cohort").agg(F.min("month").alias("first")).join(F.broadcast(last))
    calendar = calendar.select("cohort", F.explode(F.sequence("first", "last")).alias("month"))
    until = Window.partitionBy("cohort").orderBy("month")
    so_far = lambda c: F.coalesce(F.sum(c).over(until), F.lit(0))
    cents = lambda c: F.round(c, 2).cast("double")
    return calendar.join(arrived, ["cohort", "month"], "left").select(
        month_text(F.col("cohort")).alias("cohort_month"), month_text(F.col("month")).alias("report_month"),
        so_far("loans").alias("loans"), cents(so_far("balance")).alias("total_balance"), cents(so_far("risk")).alias("balance_at_risk"),
        (so_far("defaults") / so_far("events")).alias("default_rate"), cents(F.coalesce("risk", F.lit(0))).alias("restated"),
    )


def monthly_drift(table: DataFrame, numbers: list[str], texts: list[str]) -> DataFrame:
    """Per delivery month and column: share of nulls and how far the values moved since the month before.

    Numbers are compared by the largest gap between the two months' cumulative shares, texts by half the
    sum of differences between shares.  NaN counts as null.  Equal values are counted before they are
    shuffled, and numbers are added up slice by slice, so neither a frequent value nor a month is one task.
    """
    month = F.date_format("ingest_date", "yyyy-MM")
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("number"), F.lit(None).cast("string").alias("text")) for c in numbers],
        *[F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("number"), F.col(c).alias("text")) for c in texts],
    )
    values = table.where("ingest_date IS NOT NULL").select(month.alias("month"), F.explode(cells).alias("cell")).groupBy("month", "cell.column_name", "cell.number", "cell.text").agg(F.count(F.lit(1)).alias("rows"))
    known = F.col("number").isNotNull() | F.col("text").isNotNull()
    totals = values.groupBy("month", "column_name").agg(F.sum("rows").alias("rows"), F.coalesce(F.sum(F.when(known, F.col("rows"))), F.lit(0)).alias("known"))
    by_month = Window.partitionBy("column_name").orderBy("month")
    totals = totals.select("*", *[F.lag(c).over(by_month).alias(f"previous_{c}") for c in ("rows", "known")], F.lead("month").over(by_month).alias("next"))

    # Each count speaks for its own month and, as the month before, for the next one.
    following = F.broadcast(totals.select("month", "column_name", "next"))
    roles = F.array(
        F.struct(F.col("month").alias("month"), F.col("rows").alias("now"), F.lit(0).cast("long").alias("before")),
        F.struct(F.col("next").alias("month"), F.lit(0).cast("long").alias("now"), F.col("rows").alias("before")),
    )
    paired = values.where(known).join(following, ["month", "column_name"]).select("column_name", "number", "text", F.explode(roles).alias("role"))
    paired = paired.where("role.month IS NOT NULL").groupBy("role.month", "column_name", "number", "text").agg(F.sum("role.now").alias("now"), F.sum("role.before").alias("before"))
    sizes = F.broadcast(totals.select("month", "column_name", "known", "previous_known"))
    gap = lambda now, before: F.abs(F.col(now) / F.nullif("known", F.lit(0)) - F.col(before) / F.nullif("previous_known", F.lit(0)))
    summed = running_sums(paired.where("number IS NOT NULL").drop("text"), ["month", "column_name"], "number", ["now", "before"])
    keys = ["month", "column_name"]
    moved = summed.join(sizes, keys).groupBy(*keys).agg(F.max(gap("now_so_far", "before_so_far")).alias("drift"))
    moved = moved.union(paired.where("text IS NOT NULL").join(sizes, keys).groupBy(*keys).agg((F.sum(gap("now", "before")) / 2).alias("drift")))
    return totals.where("previous_rows IS NOT NULL").join(moved, keys, "left").select(
        *keys, "rows", (1 - F.col("known") / F.col("rows")).alias("null_share"),
        (1 - F.col("previous_known") / F.col("previous_rows")).alias("previous_null_share"), "drift",
    )
