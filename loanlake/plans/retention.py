"""Erasing customers past the retention period from every layer."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.functions.text import strip_text
from loanlake.plans.common import silver_events_of, silver_regions_of
from loanlake.plans.compaction import replace_through_copy, resume_replacement
from loanlake.plans.gold import build_gold_marts
from loanlake.session import prepare, work_dir
from loanlake.sources.files import remove_own_folder
from loanlake.sources.sinks import write_snapshot

# Up to this many ids are sent to every task, which spares a shuffle of whole events.
BROADCAST_IDS = 1_000_000


@dataclass
class Layers:
    """Where the tables lie that hold customers' data, and the region dimension."""

    bronze: str  # typed loan events, partitioned by ingest_date
    sheet: str
    silver: str
    marts: str
    regions: str

    def tables(self) -> dict[str, str]:
        return {
            "bronze": self.bronze, "silver": self.silver, "gold_cohort": f"{self.marts}/loan_cohort_metrics",
            "gold_current": f"{self.marts}/loan_current_state", "collection_sheet": self.sheet,
        }


def build_silver_and_marts(spark: SparkSession, layers: Layers) -> None:
    """Rebuilds the Silver events and both marts from Bronze."""
    write_snapshot(silver_events_of(spark.read.parquet(layers.bronze)), layers.silver)
    build_gold_marts(spark, spark.read.parquet(layers.silver), silver_regions_of(spark.read.parquet(layers.regions)), layers.marts)


def expired_customers(events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Customers whose events all happened before ``cutoff``; an event without a time keeps its customer."""
    recent = F.coalesce(F.col("event_time") >= F.lit(cutoff).cast("timestamp_ntz"), F.lit(True))
    known = events.where(F.col("customer_id").isNotNull())
    return known.groupBy("customer_id").agg(F.max(recent).alias("recent")).where(~F.col("recent")).select("customer_id")


def loans_of_expired(events: DataFrame, expired: DataFrame) -> DataFrame:
    """Loans that occur with expired customers and with no other."""
    pairs = events.where(F.col("loan_id").isNotNull() & F.col("customer_id").isNotNull()).select("loan_id", "customer_id").distinct()
    kept = pairs.join(expired.withColumn("expired", F.lit(True)), "customer_id", "left")
    return kept.groupBy("loan_id").agg(F.count_if(F.col("expired").isNull()).alias("others")).where("others = 0").select("loan_id")


def _counts(spark: SparkSession, layers: Layers) -> dict[str, int]:
    return {name: spark.read.parquet(path).count() for name, path in layers.tables().items()}


def erase_expired_customers(spark: SparkSession, layers: Layers, cutoff: dt.datetime) -> DataFrame:
    """Removes expired customers from Bronze, the collections sheet, Silver and both marts.

    With a customer go its events, its rows of the sheet, and events without a customer whose loan
    otherwise occurs with expired customers only.  Bronze is rewritten only on the ingest dates that lose
    rows; a date that loses all keeps an empty file.  Silver and the marts are rebuilt from what is left.
    What stays is first written to a copy.  If a run stops, run it again: Bronze is finished from its copy, and
    all else follows.  Only a sheet lost while it was being replaced must be put back by hand, from
    ``sheet`` in the job's work folder.  Copies and the list of erased customers are deleted at the end.

    One row per layer: ``rows_before``, ``rows_erased``, ``rows_after``.
    """
    prepare(spark)
    resume_replacement(spark, layers.bronze)
    before, work = _counts(spark, layers), work_dir(spark, "erasure")
    events = spark.read.parquet(layers.bronze)
    expired_customers(events, cutoff).write.parquet(f"{work}/customers")
    expired = spark.read.parquet(f"{work}/customers")
    loans_of_expired(events, expired).write.parquet(f"{work}/loans")
    loans = spark.read.parquet(f"{work}/loans")

    # The sheet first: the events that show who is expired stay until all else is done.
    sheet, listed = spark.read.parquet(layers.sheet), expired.withColumnRenamed("customer_id", "__customer")
    sheet.join(listed, strip_text(sheet["cust_no"]) == listed["__customer"], "left_anti").write.parquet(f"{work}/sheet")
    write_snapshot(spark.read.parquet(f"{work}/sheet"), layers.sheet)

    orphans = events.where(F.col("customer_id").isNull())
    few = max(expired.count(), loans.count()) <= BROADCAST_IDS
    if few:
        expired, loans = F.broadcast(expired), F.broadcast(loans)
    lost = events.join(expired, "customer_id", "left_semi").select("ingest_date").unionAll(
        orphans.join(loans, "loan_id", "left_semi").select("ingest_date")
    )
    dates = {r["ingest_date"]: r["count"] for r in lost.groupBy("ingest_date").count().collect()}
    held = {r["ingest_date"]: r["count"] for r in events.groupBy("ingest_date").count().collect()}
    left = [date for date, rows in dates.items() if rows < held[date]]
    touched = F.col("ingest_date").isin([d for d in left if d is not None])
    touched = F.coalesce(touched, F.lit(None in left))
    owned = events.where(touched & F.col("customer_id").isNotNull()).join(expired, "customer_id", "left_anti")
    remaining = owned.select(*events.columns).unionByName(orphans.where(touched).join(loans, "loan_id", "left_anti").select(*events.columns))
    if left:
        # With broadcast lists the rows stay in the order of their files, one date after the other.
        replace_through_copy(spark, remaining if few else remaining.hint("rebalance", "ingest_date"), layers.bronze, left)
    for date in set(dates) - set(left):
        folder = f"{layers.bronze}/ingest_date={date or '__HIVE_DEFAULT_PARTITION__'}"
        write_snapshot(spark.createDataFrame([], events.drop("ingest_date").schema), folder)
    spark.catalog.refreshByPath(layers.bronze)
    build_silver_and_marts(spark, layers)

    after = _counts(spark, layers)
    remove_own_folder(spark, work)
    rows = [(name, before[name], before[name] - after[name], after[name]) for name in before]
    return spark.createDataFrame(rows, "layer string, rows_before long, rows_erased long, rows_after long")
