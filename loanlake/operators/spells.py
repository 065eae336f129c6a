"""Order-dependent facts of long event histories, worked out day by day.

A window over a whole loan would put a loan with a tenth of all events into one task.  Here events
are ordered within a loan's day; one summary row per loan and day then carries what the next day
needs, so only as many rows as there are days come together for one loan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.credit import dpd_bucket

EVENT_ORDER = ("event_time", "event_id", "ingest_timestamp", "source_file")


def with_previous(events: DataFrame, value: str, order: Sequence[str], name: str) -> DataFrame:
    """Adds ``name``: ``value`` of the loan's event before this one, null for the first.

    Events follow ``order``, nulls first; ``loan_id``, ``event_time`` and ``value`` must not be null.
    """
    dated = events.withColumn("day", F.to_date("event_time"))
    days = dated.groupBy("loan_id", "day").agg(F.max_by(value, F.struct(*order)).alias("last"))
    carried = days.select("loan_id", "day", F.lag("last").over(Window.partitionBy("loan_id").orderBy("day")).alias("carried"))
    within = Window.partitionBy("loan_id", "day").orderBy(*order)
    joined = dated.withColumn(name, F.lag(value).over(within)).join(carried, ["loan_id", "day"])
    return joined.withColumn(name, F.coalesce(name, "carried")).drop("carried", "day")


def delinquency_spells(events: DataFrame) -> DataFrame:
    """One row per longest run of a loan's successive events in one delinquency bucket.

    Events without loan, time or a count of 0 or more days past due are left out.  Spells are numbered
    per loan; each ends when the next begins, the last is open.
    """
    known = events.where(F.col("loan_id").isNotNull() & F.col("event_time").isNotNull() & (F.col("days_past_due") >= 0))
    order = [*EVENT_ORDER, "days_past_due"]
    rows = known.select("loan_id", *order, F.to_date("event_time").alias("day"), dpd_bucket(F.col("days_past_due")).alias("bucket"))
    within = Window.partitionBy("loan_id", "day").orderBy(*order)
    starts = F.coalesce(F.lag("bucket").over(within) != F.col("bucket"), F.lit(True)).cast("int")
    runs = rows.withColumn("starts", starts).withColumn("run", F.sum("starts").over(within)).groupBy("loan_id", "day", "run").agg(
        F.min("bucket").alias("bucket"), F.min("event_time").alias("start_time"),
        F.count("bucket").alias("events"), F.max("days_past_due").alias("max_days_past_due"),
    )
    # A few runs a day are left of all events; they are read twice below.
    runs = runs.checkpoint()
    days = runs.groupBy("loan_id", "day").agg(
        F.max("run").alias("runs"), F.min_by("bucket", "run").alias("first"), F.max_by("bucket", "run").alias("last")
    )
    # A day's first run goes on with the last spell of the day before when both are in one bucket.
    by_day = Window.partitionBy("loan_id").orderBy("day")
    goes_on: Column = F.coalesce(F.lag("last").over(by_day) == F.col("first"), F.lit(False)).cast("int")
    numbered = days.withColumn("goes_on", goes_on).withColumn("begun", F.sum(F.col("runs") - F.col("goes_on")).over(by_day))
    spells = runs.join(numbered.select("loan_id", "day", (F.col("begun") - F.col("runs")).alias("before")), ["loan_id", "day"])
    spells = spells.groupBy("loan_id", (F.col("before") + F.col("run")).alias("spell")).agg(
        F.min("bucket").alias("bucket"), F.min("start_time").alias("start_time"),
        F.sum("events").alias("events"), F.max("max_days_past_due").alias("max_days_past_due"),
    )
    following = spells.select("loan_id", (F.col("spell") - 1).alias("spell"), F.col("start_time").alias("end_time"))
    return spells.join(following, ["loan_id", "spell"], "left").select(
        "loan_id", "spell", "bucket", "start_time", "end_time", "events", "max_days_past_due"
    )
